from starsift.llm.positional_index import find_probe_starts
from starsift.llm.sieves import bloom_left_join, bloom_prefilter
from starsift.session import settings
from tests.helpers import get_physical_plan, to_sorted_tuples


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    large_df = spark.range(100_000)
    small_df = spark.range(0, 200_000, 10).selectExpr("id", "-id AS partner")
    assert 10_000 <= bloom_prefilter(large_df, small_df, "id").count() < 10_100
    assert to_sorted_tuples(
        bloom_left_join(large_df, small_df, ["id"])
    ) == to_sorted_tuples(large_df.join(small_df, "id", "left"))


def test_postings_are_prefiltered_before_shuffle_join_with_large_probe_table(spark):
    postings = spark.range(777).selectExpr("id AS term", "3 AS position")
    probes = spark.range(1_000_000).selectExpr("id * 100 AS term", "1 AS back")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        starts = find_probe_starts(postings, probes)
        plan = get_physical_plan(starts)
        assert to_sorted_tuples(starts.select("term", "start")) == [
            (term, 2) for term in range(0, 777, 100)
        ]
    operators = (
        "SortMergeJoin",
        "Exchange hashpartitioning(term",
        "BroadcastHashJoin",
        "Range (0, 777",
    )
    assert list(map(plan.index, operators)) == sorted(map(plan.index, operators))
