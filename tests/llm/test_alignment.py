import os
import re
import tracemalloc
from collections import Counter
from dataclasses import replace
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from starsift.llm import plans
from starsift.llm.alignment import (
    DEFAULT_SENTENCEPIECE_FILE,
    Aligner,
    ByteLevelTokenizer,
    PieceTokenizer,
    align_tokens,
    count_links,
    label_groups,
    label_groups_chunked,
    score_links,
)
from starsift.llm.bpe import DEFAULT_VOCAB_FILE, Vocabulary
from tests.helpers import get_physical_plan, records
from tests.llm.brute_force import sha256
from tests.llm.samples import (
    as_counter,
    assert_conflicting_columns_preserved,
    documents,
    make_edge_case_documents,
    collect_row_counts,
    read_sample_table,
    with_conflicting_columns,
)

METRIC_COLUMNS = ("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
EDGE_CASE_TEXTS = [
    "a<|endoftext|>b <s> </s><unk>",
    "  two  spaces ",
    "mark ▁ here",
    "お茶🍵👍🏽 <0x41>",
    "=" * 500,
    "12345",
]


@pytest.fixture(scope="module")
def tokenizers():
    return ByteLevelTokenizer(Vocabulary.from_file()), PieceTokenizer.from_file()


def reference_groups(
    texts: list[str | None],
) -> list[list[tuple[list[int], list[int]]]]:
    """Compute each text's alignment groups directly with the tokenizers and sentencepiece libraries."""
    a_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCAB_FILE)
    )
    a_tokenizer.encode_special_tokens = True
    b_tokenizer = SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_SENTENCEPIECE_FILE)
    )

    def piece_to_bytes(piece: str) -> bytes:
        is_byte = re.fullmatch("<0x[0-9A-F]{2}>", piece)
        return (
            bytes([int(piece[1:-1], 16)])
            if is_byte
            else piece.replace("▁", " ").encode()
        )

    def compute_groups(text: str) -> list:
        a_encoding = a_tokenizer.encode(f" {text}", add_special_tokens=False)
        b_ids = b_tokenizer.encode(text)
        b_bytes = [
            piece_to_bytes(b_tokenizer.id_to_piece(token_id)) for token_id in b_ids
        ]
        if b"".join(b_bytes) != f" {text}".encode():
            return []
        offset_maps = dict(
            zip(accumulate(map(len, a_encoding.tokens)), a_encoding.ids)
        ), dict(zip(accumulate(map(len, b_bytes)), b_ids))
        groups = [([], [])]
        for end in sorted({*offset_maps[0], *offset_maps[1]}):
            for id_by_end, ids in zip(offset_maps, groups[-1]):
                ids += [id_by_end[end]] if end in id_by_end else []
            if all(end in id_by_end for id_by_end in offset_maps):
                groups.append(([], []))
        return groups[:-1]

    return [compute_groups(text) if text else [] for text in texts]


def reference_metrics(docs: list[tuple]) -> list[tuple]:
    groups_per_doc = reference_groups([text for _, text in docs])
    links_per_doc = [[(a[-1], b[-1]) for a, b in groups] for groups in groups_per_doc]
    link_counts = Counter(link for links in links_per_doc for link in links)
    max_counts = Counter()
    for (_, b_id), count in link_counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    return [
        (
            doc_id,
            sum(len(a) for a, _ in groups),
            sum(len(b) for _, b in groups),
            len(groups),
            len(links),
            sum(link_counts[link] == max_counts[link[1]] for link in links),
            sum(link_counts[link] for link in links),
            ";".join(
                "|".join(",".join(map(str, ids)) for ids in group) for group in groups
            ),
        )
        for (doc_id, _), groups, links in zip(docs, groups_per_doc, links_per_doc)
    ]


@given(st.sets(st.integers(1, 60)), st.sets(st.integers(1, 60)))
def test_groups_end_at_shared_token_boundaries(a_boundaries, b_boundaries):
    end_offsets = [
        sorted({*boundaries, 61}) for boundaries in (a_boundaries, b_boundaries)
    ]
    for token_ends, groups in zip(
        end_offsets, label_groups(*map(np.array, end_offsets))
    ):
        assert groups.tolist() == [
            sum(boundary < end for boundary in a_boundaries & b_boundaries)
            for end in token_ends
        ]


@given(st.sets(st.integers(1, 60)), st.sets(st.integers(1, 60)), st.integers(1, 9))
def test_chunked_labelling_matches_unchunked(a_boundaries, b_boundaries, chunk_size):
    end_offsets = [
        np.array(sorted({*boundaries, 61}))
        for boundaries in (a_boundaries, b_boundaries)
    ]
    assert all(
        map(
            np.array_equal,
            label_groups_chunked(*end_offsets, chunk_size),
            label_groups(*end_offsets),
        )
    )


@pytest.fixture(scope="module")
def finely_cut(tokenizers):
    """Pair each encoder, set to the minimum chunk size, with its library's unchunked encode function."""
    a_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCAB_FILE)
    )
    a_tokenizer.encode_special_tokens = True
    b_tokenizer = SentencePieceProcessor(model_proto=tokenizers[1].model)
    reference_encoders = (
        lambda text: a_tokenizer.encode(f" {text}", add_special_tokens=False).ids,
        b_tokenizer.encode,
    )
    return [
        (replace(tokenizer, stretch_chars=1).load(), encode)
        for tokenizer, encode in zip(tokenizers, reference_encoders)
    ]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [*EDGE_CASE_TEXTS, *" \n\t\r\x1c\x85\xa0\u3000", "'s", "the", "ing"]
        )
        | st.text(max_size=4)
    )
)
def test_chunked_encoding_matches_unchunked(finely_cut, fragments):
    for encoder, reference_encode in finely_cut:
        assert encoder.encode("".join(fragments)).tolist() == reference_encode(
            "".join(fragments)
        )


def test_long_text_matches_reference_group_count_within_memory_limit(
    tokenizers, data_dir
):
    sample_texts = [
        text
        for (text,) in read_sample_table(data_dir, "documents", "text")
        if text and "▁" not in text
    ]
    text = "\n".join(sample_texts)[:20_000] * 25
    aligner = Aligner(*tokenizers)
    aligner.align([text[:20_000].encode()], ["n_groups"])
    tracemalloc.start()
    try:
        group_counts = (
            aligner.align([text.encode()], ["n_groups"]).field("n_groups").to_pylist()
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert group_counts == [len(reference_groups([text])[0])] and peak_bytes < 35 * len(
        text.encode()
    )


def test_million_chained_overlaps_form_one_group():
    last_offset = 2_000_001
    a_groups, b_groups = label_groups(
        np.r_[2:last_offset:2, last_offset], np.arange(1, last_offset + 1, 2)
    )
    assert not a_groups.any() and not b_groups.any()


def test_edge_case_rows_match_reference_tokenizers(spark, tokenizers):
    docs = [*make_edge_case_documents(), *enumerate(EDGE_CASE_TEXTS, 100)]
    aligned_df = align_tokens(
        with_conflicting_columns(documents(spark, docs)), *tokenizers
    )
    scored_df = score_links(aligned_df)
    assert collect_row_counts(scored_df, *METRIC_COLUMNS, "groups") == as_counter(
        reference_metrics(docs)
    )
    assert_conflicting_columns_preserved(scored_df)
    assert collect_row_counts(
        scored_df.where("doc_id IN (5, 6, 102)"), "n_a", "groups"
    ) == as_counter([(0, "")] * 3)

    for row, groups in zip(
        records(scored_df.where("doc_id BETWEEN 100 AND 199").orderBy("doc_id")),
        reference_groups(EDGE_CASE_TEXTS),
    ):
        for side_index, side in enumerate("ab"):
            expected = [
                (token_id, group_id)
                for group_id, group in enumerate(groups)
                for token_id in group[side_index]
            ]
            assert list(zip(row[f"{side}_ids"], row[f"{side}_groups"])) == expected


def test_invalid_utf8_yields_no_tokens_and_plan_has_no_shuffle(spark, tokenizers):
    # The invalid UTF-8 byte is synthetic test data.
    aligned_df = align_tokens(
        spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text"),
        *tokenizers,
        ["n_a", "n_b"],
    )
    assert collect_row_counts(aligned_df, "n_a", "n_b") == as_counter(
        [(0, 0)]
    ) and "Exchange" not in get_physical_plan(aligned_df)


def test_all_links_tied_for_max_count_are_marked_best(spark):
    links = [(a_id << 32) + 7 for a_id in (1, 1, 2, 2, 3)]
    aligned_df = spark.createDataFrame([(links,), (None,)], "links array<long>")
    assert collect_row_counts(
        count_links(aligned_df), "a_id", "b_id", "count", "best"
    ) == as_counter([(1, 7, 2, True), (2, 7, 2, True), (3, 7, 1, False)])
    assert collect_row_counts(
        score_links(aligned_df), "n_links", "n_best", "count_sum"
    ) == as_counter([(5, 4, 9), (0, 0, 0)])


def test_empty_input_returns_empty_output(spark, tokenizers):
    assert score_links(align_tokens(documents(spark, []), *tokenizers)).isEmpty()


def test_plan_matches_brute_force_on_sample_data(spark, data_dir):
    expected = reference_metrics(
        read_sample_table(data_dir, "documents", "doc_id", "text")
    )
    assert collect_row_counts(
        plans.tokenizer_alignment(spark, data_dir), "*"
    ) == as_counter((*row[:-1], row[-1] and sha256(row[-1])) for row in expected)
