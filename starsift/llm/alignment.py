"""Token alignment between two tokenizers using pointer jumping.

Both tokenizations decode to the same bytes. Tokens with overlapping byte spans belong to the same
group, and a group ends at every token boundary the two sides share. Each token points to the rightmost
overlapping token on the other side, forming a chain to the end of its group. Pointer jumping resolves
all chains in a logarithmic number of vectorized operations, for a whole block of documents at once.

A link is the pair of tokens that ends a group. Link counts over the corpus show which tokens of one
vocabulary correspond to which tokens of the other.
"""

import os
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, explode, shiftright
from sentencepiece import SentencePieceProcessor

from starsift.llm.batches import blocks, get_block_ranges
from starsift.llm.bpe import Codec, OffsetTable, Vocabulary
from starsift.llm.rows import null_to_empty, pack_rows, append_struct_fields
from starsift.llm.storage import keep

DEFAULT_SENTENCEPIECE_FILE = "piece_bpe_32k.model"

# Output columns available from ``align_tokens``. A link is encoded as a_id * 2 ** 32 + b_id.
ALIGNMENT_COLUMNS = {
    "a_ids": "array<int>",
    "b_ids": "array<int>",
    "a_groups": "array<int>",
    "b_groups": "array<int>",
    "n_a": "long",
    "n_b": "long",
    "n_groups": "long",
    "groups": "string",
    "links": "array<long>",
}

_ID_BITS = 32
_LINKS_PER_BATCH = 2**18
_TOKENS_PER_CHUNK = 2**16
_CHUNK_CHARS = 4096
_SPACE_MARK = "▁"
# Serialized protobuf that overrides a model's ``normalizer_spec`` when appended to it: clears
# ``precompiled_charsmap`` and disables ``add_dummy_prefix`` and ``remove_extra_whitespaces``.
_NO_NORMALISATION = bytes.fromhex("1a06 1200 1800 2000")
# Byte-level BPE always starts a new pre-token at whitespace that follows a non-whitespace character.
_WORD_END = re.compile(r"\S(?=[ \n])")
# Separator after an id in ``groups``: within a side, after side A, after a group, and at the end of the text.
_SEPARATORS = (",", "|", ";", "")
_NO_TOKENS = np.empty(0, np.int32)


class Encoder(NamedTuple):
    """A loaded tokenizer. The ids from ``encode`` should decode, via ``spellings``, to a space plus the text."""

    encode: Callable[[str], np.ndarray]
    spellings: OffsetTable


class Tokenizer(Protocol):
    """A serializable tokenizer that is sent to the executors and loaded once per Python worker."""

    def load(self) -> Encoder: ...


def _split_at_word_boundaries(text: str, chunk_chars: int) -> Iterator[str]:
    """Split text into chunks of ``chunk_chars`` characters, extending each to the end of a word."""
    start = 0
    while word_end := _WORD_END.search(text, start + chunk_chars - 1):
        yield text[start : word_end.end()]
        start = word_end.end()
    yield text[start:]


@dataclass(frozen=True)
class ByteLevelTokenizer:
    """A byte-level BPE tokenizer that treats special tokens as plain text.

    Text is encoded in chunks of whole words, so the chunk size ``stretch_chars`` never affects the ids.
    """

    vocabulary: Vocabulary
    stretch_chars: int = _CHUNK_CHARS

    def load(self) -> Encoder:
        codec = Codec(self.vocabulary)

        def encode(text: str) -> np.ndarray:
            chunks = _split_at_word_boundaries(f" {text}", self.stretch_chars)
            return np.concatenate(
                [codec.encode(chunk, special_tokens=False) for chunk in chunks]
            )

        return Encoder(encode, codec.token_bytes)


def _split_at_piece_boundaries(
    text: str, piece_bigrams: set[str], chunk_chars: int
) -> Iterator[str]:
    """Split text into chunks of ``chunk_chars`` characters, extended to avoid splitting any of ``piece_bigrams``."""
    start = 0
    while start < len(text):
        end = start + chunk_chars
        while text[end - 1 : end + 1] in piece_bigrams:
            end += 1
        yield text[start:end]
        start = end


@dataclass(frozen=True)
class PieceTokenizer:
    """A SentencePiece tokenizer whose model adds the leading space itself.

    SentencePiece uses far more memory than the size of its input, so the text is normalized as a whole
    and then encoded in chunks. Chunks are split only between characters that are never adjacent within a
    piece. No token can span such a split, so the chunk size ``stretch_chars`` never affects the ids.
    """

    model: bytes
    stretch_chars: int = _CHUNK_CHARS

    @classmethod
    def from_file(cls, path: str | None = None) -> "PieceTokenizer":
        """Load a model file, defaulting to ``DEFAULT_SENTENCEPIECE_FILE`` in ``$TOKENIZER_DIR``."""
        return cls(
            Path(
                path
                or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_SENTENCEPIECE_FILE)
            ).read_bytes()
        )

    def load(self) -> Encoder:
        normalizer = SentencePieceProcessor(model_proto=self.model)
        processor = SentencePieceProcessor(model_proto=self.model + _NO_NORMALISATION)
        piece_bigrams = {
            left + right
            for i in range(len(processor))
            for left, right in pairwise(processor.id_to_piece(i))
        }

        def encode(text: str) -> np.ndarray:
            chunks = _split_at_piece_boundaries(
                normalizer.normalize(text), piece_bigrams, self.stretch_chars
            )
            return np.fromiter(
                chain.from_iterable(map(processor.encode, chunks)), np.int32
            )

        def get_piece_bytes(piece_id: int) -> bytes:
            piece = processor.id_to_piece(piece_id)
            return (
                bytes.fromhex(piece[3:5])
                if processor.is_byte(piece_id)
                else piece.replace(_SPACE_MARK, " ").encode()
            )

        return Encoder(
            encode,
            OffsetTable(
                [get_piece_bytes(piece_id) for piece_id in range(len(processor))]
            ),
        )


def label_groups(
    a_ends: np.ndarray, b_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the group index of every token on each side, given the tokens' end offsets in bytes."""
    a_to_b = np.searchsorted(b_ends, a_ends)
    b_to_a = np.searchsorted(a_ends, b_ends)
    # The last two tokens of a group would form a cycle, so the side A token points to itself instead.
    is_terminal = b_ends[a_to_b] == a_ends
    successors = np.concatenate(
        [np.where(is_terminal, np.arange(len(a_ends)), len(a_ends) + a_to_b), b_to_a]
    )
    while not np.array_equal(next_successors := successors[successors], successors):
        successors = next_successors
    groups = (np.cumsum(is_terminal) - 1)[successors]
    return groups[: len(a_ends)], groups[len(a_ends) :]


def label_groups_chunked(
    a_ends: np.ndarray, b_ends: np.ndarray, chunk_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run ``label_groups`` on chunks of about ``chunk_size`` side A tokens, split at group boundaries."""
    a_groups = np.empty(len(a_ends), np.int32)
    b_groups = np.empty(len(b_ends), np.int32)
    a_start = b_start = group_offset = 0
    while a_start < len(a_ends):
        a_stop = min(a_start + chunk_size, len(a_ends))
        while (
            b_ends[(b_stop := b_ends.searchsorted(a_ends[a_stop - 1]) + 1) - 1]
            != a_ends[a_stop - 1]
        ):
            a_stop += 1
        a_labels, b_labels = label_groups(
            a_ends[a_start:a_stop], b_ends[b_start:b_stop]
        )
        a_groups[a_start:a_stop], b_groups[b_start:b_stop] = (
            group_offset + a_labels,
            group_offset + b_labels,
        )
        a_start = a_stop
        b_start = b_stop
        group_offset = group_offset + a_labels[-1] + 1
    return a_groups, b_groups


def _to_list_array(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


@dataclass
class _TokenizedBlock:
    """One tokenizer's concatenated ids for a block of documents. Groups are numbered across the whole block."""

    ids: np.ndarray
    offsets: np.ndarray
    groups: np.ndarray

    @cached_property
    def group_offsets(self) -> np.ndarray:
        return np.r_[0, np.cumsum(np.bincount(self.groups))].astype(np.int32)

    @property
    def last_of_groups(self) -> np.ndarray:
        return self.group_offsets[1:] - 1


class Aligner:
    """Aligns the output of two tokenizers over blocks of texts."""

    def __init__(self, a: Tokenizer, b: Tokenizer):
        self._encoders = a.load(), b.load()
        ids = range(max(len(encoder.spellings) for encoder in self._encoders))
        self._numerals = OffsetTable(
            [
                f"{token}{separator}".encode()
                for token in ids
                for separator in _SEPARATORS
            ]
        )

    def _encode(self, text: bytes) -> list[np.ndarray]:
        encoded = [
            encoder.encode(text.decode(errors="replace")) for encoder in self._encoders
        ]
        decoded = {
            encoder.spellings.join(ids) for encoder, ids in zip(self._encoders, encoded)
        }
        return (
            encoded if text and decoded == {b" " + text} else [_NO_TOKENS, _NO_TOKENS]
        )

    def _spell_groups(self, a: _TokenizedBlock, b: _TokenizedBlock) -> pa.Array:
        # A token's output position is its own index plus the number of other-side tokens written before it.
        a_positions = np.arange(len(a.ids), dtype=np.int32) + b.group_offsets[a.groups]
        b_positions = (
            np.arange(len(b.ids), dtype=np.int32) + a.group_offsets[b.groups + 1]
        )
        indices = np.empty(len(a.ids) + len(b.ids), np.int32)
        indices[a_positions], indices[b_positions] = a.ids * len(
            _SEPARATORS
        ), b.ids * len(_SEPARATORS)
        indices[a_positions[a.last_of_groups]] += _SEPARATORS.index("|")
        indices[b_positions[b.last_of_groups]] += _SEPARATORS.index(";")
        doc_offsets = a.offsets + b.offsets
        indices[np.unique(doc_offsets)[1:] - 1] += 1
        return pa.array(
            map(self._numerals.join, np.split(indices, doc_offsets[1:-1])), pa.binary()
        ).view(pa.string())

    def align(self, texts: Sequence[bytes], columns: Sequence[str]) -> pa.StructArray:
        """Compute ``columns`` for one or more texts. The end of a text is an ordinary group boundary."""
        encoded = list(zip(*map(self._encode, texts)))
        ids = [np.concatenate(side) for side in encoded]
        ends = (
            np.cumsum(encoder.spellings.lengths[side])
            for encoder, side in zip(self._encoders, ids)
        )
        offsets = (np.cumsum([0, *map(len, side)]) for side in encoded)
        a, b = map(
            _TokenizedBlock,
            ids,
            offsets,
            label_groups_chunked(*ends, _TOKENS_PER_CHUNK),
        )
        first_groups = np.searchsorted(a.group_offsets, a.offsets)

        def build_doc_groups(side: _TokenizedBlock) -> pa.Array:
            base_groups = np.repeat(first_groups[:-1], np.diff(side.offsets))
            return _to_list_array(
                side.offsets, (side.groups - base_groups).astype(np.int32)
            )

        def build_links() -> pa.Array:
            return _to_list_array(
                first_groups,
                a.ids[a.last_of_groups].astype(np.int64) << _ID_BITS
                | b.ids[b.last_of_groups],
            )

        column_builders = {
            "a_ids": lambda: _to_list_array(a.offsets, a.ids),
            "b_ids": lambda: _to_list_array(b.offsets, b.ids),
            "a_groups": lambda: build_doc_groups(a),
            "b_groups": lambda: build_doc_groups(b),
            "n_a": lambda: np.diff(a.offsets),
            "n_b": lambda: np.diff(b.offsets),
            "n_groups": lambda: np.diff(first_groups),
            "groups": lambda: self._spell_groups(a, b),
            "links": build_links,
        }
        return pa.StructArray.from_arrays(
            [column_builders[name]() for name in columns], list(columns)
        )


def _get_aligner(broadcast: Broadcast) -> Aligner:
    cache = broadcast.value
    if "aligner" not in cache:
        cache["aligner"] = Aligner(*cloudpickle.loads(cache["tokenizers"]))
    return cache["aligner"]


def align_tokens(
    docs: DataFrame,
    a: Tokenizer,
    b: Tokenizer,
    columns: Sequence[str] = tuple(ALIGNMENT_COLUMNS),
) -> DataFrame:
    """Add the selected ``ALIGNMENT_COLUMNS`` for each full text, in a single pass with no shuffle.

    ``a_ids`` and ``b_ids`` hold the token ids; ``a_groups`` and ``b_groups`` hold their zero-based group indices.
    ``groups`` serializes the alignment as ``a1,a2|b1;a3|b2,b3``, and ``links`` holds each group's last id pair.

    A text yields zero counts and empty values if it is null or empty, or if either tokenization does not
    decode to exactly a space plus the text. Duplicate rows get identical results. Runtime is nearly linear
    in text length. A worker needs about 40 bytes of memory per byte of the longest text, and up to 200
    for a run that cannot be split between tokens, such as a run of equals signs.
    """
    if unknown := set(columns) - set(ALIGNMENT_COLUMNS):
        raise ValueError(
            f"unknown columns {sorted(unknown)}; choose from {list(ALIGNMENT_COLUMNS)}"
        )
    # The broadcast size depends only on the tokenizer files.
    broadcast = docs.sparkSession.sparkContext.broadcast(
        {"tokenizers": cloudpickle.dumps((a, b))}
    )

    def align(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for start, stop in get_block_ranges(texts):
                yield _get_aligner(broadcast).align(
                    texts[start:stop].to_pylist(), columns
                )

    return_type = (
        f"struct<{', '.join(f'{name}: {ALIGNMENT_COLUMNS[name]}' for name in columns)}>"
    )
    result = arrow_udf(align, return_type).asNondeterministic()(
        null_to_empty("text").cast("binary")
    )
    return append_struct_fields(pack_rows(docs, result=result))


def count_links(aligned_df: DataFrame) -> DataFrame:
    """Return each ``link`` with its ``count``, ``a_id``, ``b_id`` and a ``best`` flag.

    ``best`` marks the most frequent link for each B id, including ties. Map-side aggregation means a
    frequent pair is shuffled only once per task.
    """
    link = col("link")
    counts_df = aligned_df.select(explode("links").alias("link")).groupBy(link).count()
    counts_df = counts_df.withColumns(
        {"a_id": shiftright(link, _ID_BITS), "b_id": link % 2**_ID_BITS}
    )
    return counts_df.withColumn(
        "best", col("count") == F.max("count").over(Window.partitionBy("b_id"))
    )


def score_links(aligned_df: DataFrame) -> DataFrame:
    """Add ``n_links``, ``n_best`` and ``count_sum``, which measure how common each row's ``links`` are in the table.

    ``aligned_df`` is materialized to avoid encoding any text twice, so drop unneeded columns first.
    The link counts are broadcast. In any link, one token's bytes are a suffix of the other's, so the number
    of distinct links is bounded by the total bytes of the two vocabularies, regardless of corpus size.
    Null and empty lists yield zeros, and duplicate rows are each counted.
    """
    materialized_df = keep(pack_rows(aligned_df), "aligned")
    link_counts = (
        count_links(materialized_df.select("row.links"))
        .select("link", "best", "count")
        .toArrow()
        .sort_by("link")
    )
    broadcast = aligned_df.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in link_counts.columns]
    )

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        sorted_links, is_best, counts = broadcast.value
        for links in batches:
            all_sizes = (
                pc.list_value_length(links).fill_null(0).to_numpy().astype(np.int64)
            )
            for start, stop in blocks(all_sizes + 1, _LINKS_PER_BATCH):
                indices, sizes = (
                    np.searchsorted(
                        sorted_links, links[start:stop].flatten().to_numpy()
                    ),
                    all_sizes[start:stop],
                )
                offsets = np.cumsum(sizes) - sizes
                sums = [
                    np.add.reduceat(np.r_[values[indices], 0], offsets) * (sizes > 0)
                    for values in (is_best, counts)
                ]
                yield pa.StructArray.from_arrays(
                    [sizes, *sums], ["n_links", "n_best", "count_sum"]
                )

    score_udf = arrow_udf(
        score, "struct<n_links: long, n_best: long, count_sum: long>"
    ).asNondeterministic()
    return append_struct_fields(
        materialized_df.withColumn("result", score_udf("row.links"))
    )
