import re
import sys
import unicodedata
from datetime import datetime, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, corr, lit

from starsift.functions import labels, numbers, text, times
from starsift.functions.draws import uniform_draw
from starsift.functions.rows import explode_to_rows
from starsift.operators.corpus import with_clean_text
from starsift.sources.tables import open_stream, open_table
from starsift.streaming.runner import AVAILABLE_NOW, append_to_table
from tests import awkward
from tests.helpers import clean, records, to_sorted_tuples, values

few_examples = settings(max_examples=5, deadline=None, database=None, derandomize=True)


@pytest.mark.parametrize(
    ("raw", "cleaned"),
    [
        (None, ""),
        ("Tasty, FRESH tea!", "tasty fresh tea"),
        ("good.<br />Cheap", "goodbr cheap"),
        ("Café 5 stars", "caf  stars"),
        (" a\xa0b\n", " a\xa0b\n"),
    ],
)
def test_normalize_text_removes_characters_without_replacing_or_trimming(
    spark, raw, cleaned
):
    assert values(spark, text.normalize_text, [raw]) == [cleaned]


def test_normalize_text_matches_python_on_every_code_point(spark):
    characters = [
        chr(n)
        for n in range(sys.maxunicode + 1)
        if unicodedata.category(chr(n)) != "Cs"
    ]
    texts = [
        "x".join(characters[start : start + 2000])
        for start in range(0, len(characters), 2000)
    ]
    assert values(spark, text.normalize_text, texts) == list(map(clean, texts))


def test_normalize_text_is_idempotent(spark):
    normalized_twice = values(
        spark, lambda raw: text.normalize_text(text.normalize_text(raw)), awkward.TEXTS
    )
    assert normalized_twice == list(map(clean, awkward.TEXTS))


def test_truncation_counts_code_points(spark):
    assert values(
        spark, lambda raw: text.truncate_text(raw, 2), ["🍵🍪🍵", "a", None]
    ) == ["🍵🍪", "a", ""]


def test_cleaner_udf_accepts_and_returns_nulls(spark):
    cleaner = text.make_cleaner_udf(
        lambda raw: "was null" if raw is None else raw[::-1] or None
    )
    assert values(spark, cleaner, [None, "abc", ""]) == ["was null", "cba", None]


def test_cleaner_udf_streaming_output_matches_batch(spark, awkward_dir, tmp_path):
    cleaner = text.make_cleaner_udf(lambda raw: (raw or "").upper())
    stream_df = with_clean_text(
        open_stream(spark, awkward_dir, "reviews"), clean=cleaner
    )
    append_to_table(stream_df, str(tmp_path), AVAILABLE_NOW).awaitTermination()
    batch_df = with_clean_text(open_table(spark, awkward_dir, "reviews"), clean=cleaner)
    assert to_sorted_tuples(spark.read.parquet(str(tmp_path))) == to_sorted_tuples(
        batch_df
    )


def test_stars_and_label_require_exact_score_match(spark):
    scores = ["1", "2", "3", "4", "5", "5.0", " 5", "05", "0", "", None]
    assert values(spark, labels.stars, scores) == [1, 2, 3, 4, 5] + [None] * 6
    assert (
        values(spark, labels.sentiment_label, scores)
        == [0.0, 0.0, 1.0, 2.0, 2.0] + [None] * 6
    )


def test_stream_label_uses_string_comparison(spark):
    assert values(spark, labels.stream_label, ["4", "n/a", "3", "10", "2", None]) == [
        2,
        2,
        0,
        0,
        0,
        0,
    ]


def test_class_name_is_unknown_for_invalid_index(spark):
    names = values(
        spark, labels.class_name, [0.0, 1.0, 2.0, 7.0, 0.5, awkward.NAN, None], "double"
    )
    assert names == ["negatif", "neutre", "positif"] + ["unknown"] * 4


@few_examples
@given(
    st.lists(st.text("0123456789+- .e\t\n٣", max_size=22), min_size=200, max_size=200)
)
def test_int_or_zero_parses_strictly_and_never_raises(spark, candidates):
    def parse_expected(candidate: str) -> int:
        is_integer = re.fullmatch(r" *[+-]?[0-9]+ *", candidate)
        return (
            int(candidate)
            if is_integer and awkward.SMALLEST <= int(candidate) <= awkward.LARGEST
            else 0
        )

    boundary_values = [
        str(n)
        for n in (
            awkward.SMALLEST - 1,
            awkward.SMALLEST,
            awkward.LARGEST,
            awkward.LARGEST + 1,
        )
    ]
    candidates = [*candidates, *boundary_values, " +007 ", "15.0", "7\n"]
    assert values(spark, numbers.int_or_zero, candidates) == list(
        map(parse_expected, candidates)
    )


def test_shares_and_percentages_round_half_up(spark):
    assert values(
        spark, lambda n: numbers.rounded_share(lit(1), n), [32, 3, 0], "int"
    ) == [0.0313, 0.3333, None]
    formatted = values(
        spark, numbers.format_percent, [0.8, 0.81055, 0.00005, 1.0, 0.0, None], "double"
    )
    assert formatted == ["80.00%", "81.06%", "0.01%", "100.00%", "0.00%", None]


def test_review_dates_are_in_utc(spark):
    epoch_seconds = [0, 86_399, 86_400, 1_609_459_199, 9_999_999_999]
    expected = [datetime.fromtimestamp(s, timezone.utc).date() for s in epoch_seconds]
    assert values(
        spark, times.review_date, [*map(str, epoch_seconds), "1609459200000", " 1"]
    ) == [*expected, None, None]


def test_draws_with_different_salts_are_uniform_and_uncorrelated(spark):
    draws = spark.range(100_000).select(
        uniform_draw(col("id"), "split").alias("a"),
        uniform_draw(col("id"), "fold").alias("b"),
    )
    min_value, max_value, mean, correlation = draws.agg(
        F.min("a"), F.max("a"), avg("a"), corr("a", "b")
    ).first()
    assert 0 <= min_value < 0.001 and 0.999 < max_value < 1
    assert mean == pytest.approx(0.5, abs=0.005)
    assert correlation == pytest.approx(0, abs=0.015)


def test_explode_to_rows_fills_missing_columns_with_null(spark):
    df = spark.range(1).select(
        explode_to_rows([{"name": "a", "n": col("id")}, {"name": "b", "note": "x"}])
    )
    assert records(df) == [
        {"name": "a", "n": 0, "note": None},
        {"name": "b", "n": None, "note": "x"},
    ]
