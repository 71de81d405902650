import math
from collections import Counter

import pytest
from pyspark.sql.functions import col

from starsift.functions.draws import uniform_draw
from starsift.jobs import ingest
from starsift.operators import corpus
from starsift.plans import corpus as plans
from starsift.sources.tables import open_table
from tests import awkward
from tests.helpers import records, to_sorted_tuples


def _ids(spark, count):
    return spark.range(count).select(
        col("id").alias("review_id"), (col("id") % 3).alias("label")
    )


def test_split_fractions_hold_across_id_ranges_and_labels(spark, data_dir):
    rows = sorted(
        records(plans.split_corpus(spark, data_dir)), key=lambda row: row["review_id"]
    )
    midpoint = len(rows) // 2
    by_label = [[row for row in rows if row["label"] == label] for label in (0, 1, 2)]
    for subset in (rows, rows[:midpoint], rows[midpoint:], *by_label):
        sizes = Counter(row["split"] for row in subset)
        for name, fraction in {"train": 0.8, "validation": 0.1, "test": 0.1}.items():
            assert abs(sizes[name] - len(subset) * fraction) <= 4 * math.sqrt(
                len(subset) * fraction * (1 - fraction)
            )


def test_split_assignment_is_independent_of_partitioning_and_other_rows(spark):
    before = set(to_sorted_tuples(corpus.with_split(_ids(spark, 2000))))
    repartitioned_df = _ids(spark, 3000).where(col("review_id") % 5 != 0).repartition(7)
    after = set(
        to_sorted_tuples(
            corpus.with_split(repartitioned_df).where(col("review_id") < 2000)
        )
    )
    assert after < before
    assert (
        set(to_sorted_tuples(corpus.with_split(_ids(spark, 2000), seed=43))) != before
    )


def test_split_weights_are_validated_and_normalized(spark):
    sizes = (
        corpus.with_split(_ids(spark, 4000), shares=(1, 0, 1))
        .agg(*corpus.split_counts())
        .first()
    )
    assert sizes.val_size == 0 and sizes.train_size == pytest.approx(2000, abs=130)
    with pytest.raises(ValueError):
        corpus.split_name(shares=(0.9, 0.1))


def test_split_sizes_sum_to_corpus_size(spark, awkward_dir):
    sizes = plans.split_sizes(spark, awkward_dir).first()
    splits = Counter(
        row["split"] for row in records(plans.split_corpus(spark, awkward_dir))
    )
    assert tuple(sizes) == (
        splits.total(),
        splits["train"],
        splits["validation"],
        splits["test"],
    )


@pytest.mark.parametrize(
    ("available", "size"), [(0, 5), (3, 5), (5, 5), (1000, 1), (20_000, 700)]
)
def test_sample_selects_reviews_with_lowest_uniform_draws(spark, available, size):
    reviews = _ids(spark, available)
    draws = reviews.select(
        uniform_draw(col("review_id"), "sample"), "review_id"
    ).collect()
    expected = [
        (review_id, rank) for rank, (_, review_id) in enumerate(sorted(draws)[:size])
    ]
    sample = corpus.sample_reviews(reviews.repartition(5), size)
    assert to_sorted_tuples(sample.select("review_id", "seq_no")) == sorted(expected)


def test_sample_preserves_label_distribution(spark, data_dir):
    corpus_rows = records(plans.split_corpus(spark, data_dir))
    sample = records(plans.capped_sample(spark, data_dir))
    assert sorted(row["seq_no"] for row in sample) == list(range(5000))
    for label in (0, 1, 2):
        fractions = [
            sum(row["label"] == label for row in rows) / len(rows)
            for rows in (corpus_rows, sample)
        ]
        assert fractions[0] == pytest.approx(fractions[1], abs=0.01)


def test_rejected_reviews_are_quarantined_unchanged(spark, awkward_dir, tmp_path):
    reviews = open_table(spark, awkward_dir, "reviews")
    counts = {
        row.outcome: row.n_reviews
        for row in ingest.quarantine_reviews(reviews, str(tmp_path)).collect()
    }
    quarantined = to_sorted_tuples(spark.read.parquet(str(tmp_path)))
    assert {row[:-1] for row in quarantined} <= set(awkward.TABLES["reviews"])
    assert (
        Counter(row[-1] for row in quarantined) + Counter(kept=counts["kept"]) == counts
    )


def test_store_corpus_overwrites_existing_data(spark, awkward_dir, tmp_path):
    reviews = open_table(spark, awkward_dir, "reviews")
    ingest.store_corpus(reviews, str(tmp_path))
    subset_df = reviews.where(col("review_id") > 300)
    assert to_sorted_tuples(
        ingest.store_corpus(subset_df, str(tmp_path))
    ) == to_sorted_tuples(corpus.build_corpus(subset_df))
