"""Tests for substring and suffix-array deduplication, including winnowing and suffix sorting."""

import random
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import size

from starsift.llm import plans, suffix_dedup
from starsift.llm.substring_dedup import remove_repeated_passages
from starsift.llm.suffix_dedup import remove_repeated_bytes
from starsift.llm.suffix_sorting import DIFFERENCE_COVER, PERIOD, SuffixSorter
from starsift.llm.winnowing import Winnower, collapse_runs
from tests.helpers import records
from tests.llm import brute_force
from tests.llm.samples import (
    as_counter,
    assert_conflicting_columns_preserved,
    documents,
    make_edge_case_documents,
    generate_text,
    collect_row_counts,
    read_sample_table,
    with_conflicting_columns,
)

WORD_RESULT_COLUMNS = ("doc_id", "n_words", "n_removed", "kept_text")


def _collect_byte_results(deduped_df):
    return collect_row_counts(
        deduped_df, "doc_id", "n_bytes", "n_removed", size("repeats"), "kept_bytes"
    )


def _make_overlapping_documents(seed: int) -> list[tuple]:
    """Build documents from overlapping fragments of a few texts, so that anchors have many variants."""
    rng = random.Random(seed)
    sources = [generate_text(rng, 60, vocabulary=4).split() for _ in range(3)] + [
        ["ha"] * 60,
        ["tick", "tock"] * 30,
    ]

    def sample_fragment() -> str:
        start = rng.randrange(40)
        return " ".join(
            rng.choice(sources)[start : start + rng.randrange(5, 30)]
        ) + rng.choice(["", " x", "\ny"])

    return [
        (doc_id, " ".join(sample_fragment() for _ in range(rng.randrange(4))))
        for doc_id in rng.sample(range(500), 120)
    ]


@given(
    st.lists(
        st.binary(min_size=12, max_size=60).map(lambda raw: bytes(b % 3 for b in raw)),
        min_size=1,
        max_size=4,
    )
)
def test_each_window_is_in_one_segment_and_identical_windows_share_anchor(texts):
    segments = Winnower(gram=4, window=12, capacity=1024).cut(
        [np.frombuffer(text, np.uint8) for text in texts]
    )
    anchors, seen = {}, []
    for sequence, start, length, anchor_offset, anchor, _ in zip(*segments):
        for offset in range(length - 11):
            seen.append((sequence, start + offset))
            window = texts[sequence][start + offset : start + offset + 12]
            assert anchors.setdefault(window, (anchor, anchor_offset - offset)) == (
                anchor,
                anchor_offset - offset,
            )
    assert seen == [
        (n, start) for n, text in enumerate(texts) for start in range(len(text) - 11)
    ]


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [b"a", b"\x00", b"\xff", b"ab" * 40, b"a" * 150, b"abcdefg" * 20]
        ),
        min_size=1,
        max_size=25,
    )
)
def test_sorts_suffixes_with_long_common_prefixes(parts):
    text, depth = b"".join(parts), 300
    sorter = SuffixSorter(np.frombuffer(text, np.uint8), depth, bucket_size=64)
    order = np.concatenate(list(sorter.sorted_buckets(np.arange(len(text)))))
    prefixes = [text[start : start + depth].ljust(depth, b"\x00") for start in order]
    assert sorted(order) == list(range(len(text))) and prefixes == sorted(prefixes)


@pytest.mark.parametrize("crowd", [1000, 2], ids=["grouped", "crowded"])
def test_passage_dedup_matches_brute_force(spark, crowd):
    docs = _make_overlapping_documents(2)
    deduped_df = remove_repeated_passages(
        documents(spark, docs), min_words=12, crowd=crowd
    )
    assert collect_row_counts(deduped_df, *WORD_RESULT_COLUMNS) == as_counter(
        brute_force.without_passages(docs, 12)
    )


@pytest.mark.parametrize("crowd", [1000, 2], ids=["grouped", "crowded"])
def test_byte_dedup_matches_brute_force(spark, crowd):
    docs = _make_overlapping_documents(3)
    deduped_df = remove_repeated_bytes(
        documents(spark, docs), min_bytes=70, crowd=crowd
    )
    assert _collect_byte_results(deduped_df) == as_counter(
        brute_force.without_repeated_bytes(docs, 70)
    )


def test_byte_dedup_removes_nothing_without_suffix_array_matches(spark, monkeypatch):
    monkeypatch.setattr(
        suffix_dedup, "repeated_suffixes", lambda *_: (np.empty(0, np.int64),) * 2
    )
    docs = [(n, generate_text(random.Random(n % 2), 200)) for n in range(6)] + [
        (9, "=" * 5000)
    ]
    assert (
        remove_repeated_bytes(documents(spark, docs)).where("n_removed > 0").isEmpty()
    )


def test_periodic_run_collapses_to_few_segments():
    segments, extensions = collapse_runs(
        Winnower(133, 400, 60_000).cut([np.frombuffer(b"abc" * 20_000, np.uint8)])
    )
    assert (
        len(extensions) <= 4
        and max(segments.start + segments.length + extensions) == 60_000
    )


def test_deduplicates_two_megabyte_runs_within_time_limit(spark):
    start_time = time.monotonic()
    runs = [
        (1, f"<{'=' * 2_000_000}>"),
        (2, f"<{'ab' * 1_000_000}>"),
        (3, f"<{'a ' * 1_000_000}>"),
    ]
    assert _collect_byte_results(
        remove_repeated_bytes(documents(spark, runs))
    ) == as_counter((n, 2_000_002, 2_000_000, 1, b"<>") for n in (1, 2, 3))
    deduped_df = remove_repeated_passages(
        documents(spark, [(0, "a " * 50), runs[2]])
    ).where("doc_id = 3")
    assert collect_row_counts(deduped_df, *WORD_RESULT_COLUMNS) == as_counter(
        [(3, 1_000_001, 999_999, "<a >")]
    )
    assert time.monotonic() - start_time < 90


def test_passage_dedup_requires_fifty_words_and_keeps_first_occurrence(spark):
    words = [f"w{n}" for n in range(200)]
    docs = [
        (1, " ".join(words)),
        (2, " ".join(["a", *words[:49], "b"])),
        (3, "\t".join(["a", *words[100:150], "b"])),
    ]
    rows_by_id = {
        row["doc_id"]: row
        for row in records(remove_repeated_passages(documents(spark, docs)))
    }
    assert [rows_by_id[n]["repeats"] for n in (1, 2, 3)] == [
        [],
        [],
        [{"start": 1, "end": 51}],
    ]
    assert rows_by_id[3]["kept_text"] == "a b"


def test_passage_dedup_handles_edge_cases(spark):
    deduped_df = remove_repeated_passages(
        with_conflicting_columns(documents(spark, make_edge_case_documents()))
    )
    assert collect_row_counts(deduped_df, *WORD_RESULT_COLUMNS) == as_counter(
        brute_force.without_passages(make_edge_case_documents(), 50)
    )
    assert_conflicting_columns_preserved(deduped_df, replaced=["n_words"])


def test_byte_dedup_handles_edge_cases(spark):
    docs = [
        *make_edge_case_documents(),
        (20, "z" * 400),
        (21, "y" * 401),
        (22, "é" * 150),
        (23, "é" * 150),
    ]
    deduped_df = remove_repeated_bytes(with_conflicting_columns(documents(spark, docs)))
    assert _collect_byte_results(deduped_df) == as_counter(
        brute_force.without_repeated_bytes(docs, 400)
    )
    assert_conflicting_columns_preserved(deduped_df)


@pytest.mark.parametrize("operator", [remove_repeated_passages, remove_repeated_bytes])
def test_empty_input_returns_empty_output(spark, operator):
    assert operator(documents(spark, [])).isEmpty()


def test_dedup_plans_match_brute_force_on_sample_data(spark, data_dir):
    docs = read_sample_table(data_dir, "documents", "doc_id", "text")
    for plan, expected in (
        (plans.substring_dedup, brute_force.without_passages(docs, 50)),
        (plans.suffix_array_dedup, brute_force.without_repeated_bytes(docs, 400)),
    ):
        assert collect_row_counts(plan(spark, data_dir), "*") == as_counter(
            (*row[:-1], brute_force.sha256(row[-1])) for row in expected
        )
