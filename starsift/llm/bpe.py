"""Linear-time byte-level BPE using longest-match search with backtracking.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is the encoding
of its own text. The encoder therefore never applies merges: it takes the longest token at each position,
and tries shorter ones or backtracks when that token is incompatible with the previous one.

Pre-tokens (pieces) are never split, regardless of length. Encoding one takes about 10 bytes of memory per
input byte plus 8 per token, so a 10 MB run of a single character needs about 100 MB.
"""

import json
import os
import re
from array import array
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import ahocorasick
import numpy as np
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws

from starsift.llm.batches import apply_row_udf
from starsift.llm.rows import (
    null_to_empty,
    pack_rows,
    unpack_rows,
    append_struct_fields,
)

# Byte-level pre-tokenization regex. Merges never cross the boundaries of the pieces it matches.
PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Letters and numbers added after Unicode 16, which the tokenizers library does not classify as such.
_POST_UNICODE_16_CODE_POINTS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686
    16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191
    191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE
    1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479
"""

DEFAULT_VOCAB_FILE = "byte_bpe_50k.json"

_BMP_SIZE = 0x10000
_NON_BMP_PATTERN = re.compile("[\U00010000-\U0010ffff]")
_NUM_BYTE_VALUES = 256

# These limits keep the two caches under 200 MB combined per Python worker.
_PIECE_CACHE_SIZE = 700_000
_MAX_CACHED_PIECE_LENGTH = 32
_PAIR_CACHE_SIZE = 500_000

_NO_TOKEN = -1
_ENTRIES_PER_BATCH = 2**14


def _build_byte_decoder() -> dict[int, int]:
    """Map tokenizer-file code points to bytes. Printable bytes map to themselves; the rest start at U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(_NUM_BYTE_VALUES)) - set(printable))
    return {byte: byte for byte in printable} | {
        _NUM_BYTE_VALUES + i: byte for i, byte in enumerate(non_printable)
    }


def _compile_pretokenize_patterns() -> tuple["regex.Pattern", re.Pattern]:
    """Compile ``PRETOKENIZE_PATTERN`` for Unicode 16, returning a general pattern and a faster BMP-only one."""
    excluded = "".join(
        "-".join(chr(int(end, 16)) for end in run.split("-"))
        for run in _POST_UNICODE_16_CODE_POINTS.split()
    )
    char_classes = {
        r"\p{L}": f"[\\p{{L}}--[{excluded}]]",
        r"\p{N}": f"[\\p{{N}}--[{excluded}]]",
        r"\s": r"\s",
    }
    bmp_chars = "".join(map(chr, range(_BMP_SIZE)))
    letters, numbers, spaces = (
        "".join(
            f"{re.escape(run[0])}-{re.escape(run[-1])}"
            for run in regex.findall(f"(?V1){char_class}+", bmp_chars)
        )
        for char_class in char_classes.values()
    )
    general_pattern = re.sub(
        r"\\p\{[LN]\}", lambda match: char_classes[match[0]], PRETOKENIZE_PATTERN
    )
    bmp_classes = {
        r"[^\s\p{L}\p{N}]": f"[^{spaces}{letters}{numbers}]",
        r"\p{L}": f"[{letters}]",
        r"\p{N}": f"[{numbers}]",
        r"\s": f"[{spaces}]",
        r"\S": f"[^{spaces}]",
    }
    bmp_pattern = re.sub(
        "|".join(map(re.escape, bmp_classes)),
        lambda match: bmp_classes[match[0]],
        PRETOKENIZE_PATTERN,
    )
    return regex.compile(general_pattern, regex.V1), re.compile(bmp_pattern)


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary in merge order: the 256 byte tokens, followed by one token per merge.

    A token's rank is its index in that order. ``spellings`` stores each token with one Latin-1 character per byte.
    """

    spellings: list[str]
    ids: list[int]
    merges: list[tuple[int, int]]
    special_ids: dict[str, int]

    @classmethod
    def from_file(cls, path: str | None = None) -> "Vocabulary":
        """Load a ``tokenizers`` JSON file, defaulting to ``DEFAULT_VOCAB_FILE`` in ``$TOKENIZER_DIR``."""
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCAB_FILE),
            encoding="utf-8",
        ) as file:
            spec = json.load(file)
        model = spec["model"]
        pre_tokenizer = spec.get("pre_tokenizer") or {}
        unsupported = (
            spec.get("normalizer"),
            pre_tokenizer.get("add_prefix_space"),
            not pre_tokenizer.get("use_regex", True),
            *(
                model.get(option)
                for option in ("dropout", "end_of_word_suffix", "ignore_merges")
            ),
            *(
                token.get(option)
                for token in spec["added_tokens"]
                for option in ("lstrip", "rstrip", "single_word")
            ),
        )
        if (
            model.get("type") != "BPE"
            or pre_tokenizer.get("type") != "ByteLevel"
            or any(unsupported)
        ):
            raise ValueError("only plain byte-level BPE tokenizers are supported")

        byte_decoder = _build_byte_decoder()
        token_to_id = {
            token.translate(byte_decoder): token_id
            for token, token_id in model["vocab"].items()
        }
        token_to_rank = {chr(byte): byte for byte in range(_NUM_BYTE_VALUES)}
        merges = []
        for merge in model["merges"]:
            left, right = (
                part.translate(byte_decoder)
                for part in (merge.split(" ") if isinstance(merge, str) else merge)
            )
            if (
                left + right in token_to_rank
                or left not in token_to_rank
                or right not in token_to_rank
            ):
                raise ValueError(
                    "each merge must make a new token out of two earlier ones"
                )
            merges.append((token_to_rank[left], token_to_rank[right]))
            token_to_rank[left + right] = len(token_to_rank)
        special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
        return cls(
            list(token_to_rank),
            [token_to_id[token] for token in token_to_rank],
            merges,
            special_ids,
        )


class _BoundedCache(dict):
    """A cache that computes missing values on demand and is cleared when full to bound memory use."""

    def __init__(self, compute, capacity: int, should_cache=None):
        super().__init__()
        self._compute = compute
        self._capacity = capacity
        self._is_worth_keeping = should_cache

    def __missing__(self, key):
        value = self._compute(key)
        if self._is_worth_keeping is None or self._is_worth_keeping(key):
            if len(self) >= self._capacity:
                self.clear()
            self[key] = value
        return value


class OffsetTable:
    """Byte strings stored in one contiguous buffer and indexed by start offset."""

    def __init__(self, entries: Sequence[bytes]):
        self._bytes = np.frombuffer(b"".join(entries), np.uint8)
        self.lengths = np.fromiter(map(len, entries), np.int64, len(entries))
        self._starts = np.cumsum(self.lengths) - self.lengths

    def __len__(self) -> int:
        return len(self.lengths)

    def join(self, indices: np.ndarray) -> bytes:
        """Concatenate the entries at the given indices."""
        chunks = []
        for start in range(0, len(indices), _ENTRIES_PER_BATCH):
            batch = indices[start : start + _ENTRIES_PER_BATCH]
            lengths = self.lengths[batch]
            source_offsets = np.repeat(
                self._starts[batch] - (np.cumsum(lengths) - lengths), lengths
            )
            chunks.append(
                self._bytes[source_offsets + np.arange(len(source_offsets))].tobytes()
            )
        return b"".join(chunks)


class Codec:
    """BPE encoder and decoder for a vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        self._ids = vocabulary.ids
        # Store each piece's ids as packed bytes so that a text's encoding can be built with a single join.
        self._special_ids = {
            token: np.int32(token_id).tobytes()
            for token, token_id in vocabulary.special_ids.items()
        }
        self._parts = [
            (byte, byte) for byte in range(_NUM_BYTE_VALUES)
        ] + vocabulary.merges
        self._merged = {
            pair: _NUM_BYTE_VALUES + i for i, pair in enumerate(vocabulary.merges)
        }
        self._lengths = [len(token) for token in vocabulary.spellings]
        self._compatible = _BoundedCache(self._stays_apart, _PAIR_CACHE_SIZE)
        self._encoded = _BoundedCache(
            self._encode_piece,
            _PIECE_CACHE_SIZE,
            lambda piece: len(piece) <= _MAX_CACHED_PIECE_LENGTH,
        )
        self._any_pieces, self._basic_pieces = _compile_pretokenize_patterns()
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._specials = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        self._index_tokens(vocabulary.spellings)
        self.token_bytes = self._lay_out_bytes(vocabulary)

    def _index_tokens(self, tokens: list[str]) -> None:
        """Build the Aho-Corasick automaton and map each token to its longest proper prefix token.

        The automaton scans reversed text, so the matches ending at a position are the tokens that start there.
        """
        token_to_rank = {}
        for rank, token in enumerate(tokens):
            left, right = self._parts[rank]
            # Skip unreachable tokens: one whose own text encodes differently never appears in an encoding.
            if rank < _NUM_BYTE_VALUES or (
                tokens[left] in token_to_rank
                and tokens[right] in token_to_rank
                and self._stays_apart((left, right), until=rank)
            ):
                token_to_rank[token] = rank
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        self._shorter = [_NO_TOKEN] * len(tokens)
        for token, rank in token_to_rank.items():
            self._automaton.add_word(token[::-1], rank)
            prefixes = (token[:length] for length in range(len(token) - 1, 0, -1))
            self._shorter[rank] = next(
                (
                    token_to_rank[prefix]
                    for prefix in prefixes
                    if prefix in token_to_rank
                ),
                _NO_TOKEN,
            )
        self._automaton.make_automaton()

    @staticmethod
    def _lay_out_bytes(vocabulary: Vocabulary) -> OffsetTable:
        id_to_bytes = {
            token_id: token.encode()
            for token, token_id in vocabulary.special_ids.items()
        }
        id_to_bytes |= {
            token_id: token.encode("latin-1")
            for token, token_id in zip(vocabulary.spellings, vocabulary.ids)
        }
        return OffsetTable(
            [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)]
        )

    def _stays_apart(self, pair: tuple[int, int], until: int | None = None) -> bool:
        """Return True if no merge with a rank below ``until`` crosses the boundary between the two tokens.

        Undoes the merges that built the tokens in reverse order. Among equal-rank merges, the leftmost applies first.
        """
        left, right = pair
        until = len(self._parts) if until is None else until
        while self._merged.get((left, right), until) >= until:
            if max(left, right) < _NUM_BYTE_VALUES:
                return True
            if left > right:
                until, left = left, self._parts[left][1]
            else:
                until, right = right + 1, self._parts[right][0]
        return False

    def _encode_piece(self, piece: str) -> bytes:
        reversed_piece = piece.encode()[::-1].decode("latin-1")
        lengths = self._lengths
        longest_prefix = self._shorter
        compatible = self._compatible
        # Positions count from the end of the piece. Keep the first match at each position, which is the longest.
        longest_match, pos = array("i"), -1
        for match_pos, token in self._automaton.iter(reversed_piece):
            if match_pos != pos:
                pos = match_pos
                longest_match.append(token)

        # Only one compatible sequence can reach a position, so a dead end can be ruled out permanently.
        ranks, token = array("i"), longest_match[pos]
        while pos >= 0:
            if token == _NO_TOKEN:
                longest_match[pos] = _NO_TOKEN
                previous = ranks.pop()
                pos = pos + lengths[previous]
                token = longest_prefix[previous]
            elif not ranks or compatible[ranks[-1], token]:
                ranks.append(token)
                pos -= lengths[token]
                token = longest_match[pos]
            else:
                token = longest_prefix[token]
        return array("i", map(self._ids.__getitem__, ranks)).tobytes()

    def encode(self, text: str, special_tokens: bool = True) -> np.ndarray:
        """Encode text as token ids. If ``special_tokens`` is true, special tokens in the text map to their ids."""
        is_bmp = text.isascii() or not _NON_BMP_PATTERN.search(text)
        pretokenize = (self._basic_pieces if is_bmp else self._any_pieces).findall
        encoded = []
        for i, part in enumerate(
            self._specials.split(text) if special_tokens else [text]
        ):
            encoded += (
                [self._special_ids[part]]
                if i % 2
                else map(self._encoded.__getitem__, pretokenize(part))
            )
        return np.frombuffer(b"".join(encoded), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text, skipping unknown ids and replacing invalid UTF-8 with U+FFFD."""
        return self.token_bytes.join(
            ids[(ids >= 0) & (ids < len(self.token_bytes))]
        ).decode(errors="replace")


def _broadcast_vocabulary(spark: SparkSession, vocabulary: Vocabulary) -> Broadcast:
    """Broadcast the vocabulary as plain values. Its size depends only on the tokenizer file."""
    return spark.sparkContext.broadcast({"vocabulary": vars(vocabulary)})


def _get_codec(shared: Broadcast) -> Codec:
    """Return the Python worker's codec, which is built once and reused, with its caches, across tasks."""
    cache = shared.value
    if "codec" not in cache:
        cache["codec"] = Codec(Vocabulary(**cache["vocabulary"]))
    return cache["codec"]


def _encode(shared: Broadcast, text: bytes) -> np.ndarray:
    return _get_codec(shared).encode(text.decode(errors="replace"))


def _round_trip(shared: Broadcast, text: bytes) -> tuple[np.ndarray, str]:
    ids = _encode(shared, text)
    return ids, _get_codec(shared).decode(ids)


def _decode(shared: Broadcast, ids: bytes) -> str:
    return _get_codec(shared).decode(np.array(ids.split(), np.int64))


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``token_ids``, the encoding of the full text. Null or empty text yields an empty array."""
    text = null_to_empty("text").cast("binary")
    ids = apply_row_udf(
        partial(_encode, _broadcast_vocabulary(docs.sparkSession, vocabulary)),
        "array<int>",
        text,
    )
    return unpack_rows(pack_rows(docs, ids=ids), token_ids=col("ids"))


def decode_documents(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``decoded_text`` by decoding ``token_ids``. Null and unknown ids are skipped."""
    ids = concat_ws(" ", col("token_ids").cast("array<string>")).cast("binary")
    text = apply_row_udf(
        partial(_decode, _broadcast_vocabulary(encoded_df.sparkSession, vocabulary)),
        "string",
        ids,
    )
    return unpack_rows(pack_rows(encoded_df, text=text), decoded_text=col("text"))


def round_trip_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode each text in a single pass, adding ``token_ids`` and ``decoded_text``."""
    return_type = "struct<token_ids: array<int>, decoded_text: string>"
    result = apply_row_udf(
        partial(_round_trip, _broadcast_vocabulary(docs.sparkSession, vocabulary)),
        return_type,
        null_to_empty("text").cast("binary"),
    )
    return append_struct_fields(pack_rows(docs, result=result))
