import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from starsift.sources.upserts import KeyedTable
from tests import awkward
from tests.helpers import (
    get_data_file_mtimes,
    make_df,
    get_physical_plan,
    read_with_external_readers,
    to_sorted_tuples,
)
from tests.stops import FAILURE_POINTS, stopped

SCHEMA = "key bigint, rank int, seen bigint"
COLUMNS = ("key", "rank", "seen")


@pytest.fixture
def path(tmp_path):
    return tmp_path / "table"


def _table(spark, path, **options):
    return KeyedTable(
        spark, str(path), SCHEMA, "key", [col("rank")], {"seen": F.sum}, **options
    )


def _make_rows_df(spark, *keys, rank=5):
    return make_df(spark, [(key, rank, 1) for key in keys], SCHEMA)


def test_merge_upserts_and_all_readers_see_one_row_per_key(spark, path):
    table = _table(spark, path)
    table.merge(_make_rows_df(spark, 1, 11, 13, 21), 0)
    table.merge(_make_rows_df(spark, 11, 11, 12, None, rank=2), 1)
    expected = [(1, 5, 1), (11, 2, 3), (12, 2, 1), (13, 5, 1), (21, 5, 1)]
    assert (
        to_sorted_tuples(table.read())
        == read_with_external_readers(spark, path, COLUMNS)
        == expected
    )
    assert "Exchange" not in get_physical_plan(table.read())


def test_merge_rewrites_only_affected_ranges_regardless_of_table_size(spark, tmp_path):
    def measure_bytes_written(n_rows: int) -> int:
        table_dir = tmp_path / str(n_rows)
        table = _table(spark, table_dir, max_range_rows=10_000)
        table.load(
            spark.range(n_rows).selectExpr("id AS key", "hash(id) AS rank", "1 AS seen")
        )
        mtimes_before = get_data_file_mtimes(table_dir)
        table.merge(
            _make_rows_df(spark, 0, -7, n_rows - 1, n_rows + 1), table.next_batch()
        )
        mtimes_after = get_data_file_mtimes(table_dir)
        assert (
            table.read().count() == n_rows + 2
            and len(mtimes_before) == len(mtimes_after) == n_rows // 5000
        )
        assert len(mtimes_after.items() - mtimes_before.items()) == 2
        return sum(
            (table_dir / name).stat().st_size
            for name in mtimes_after.keys() - mtimes_before.keys()
        )

    assert measure_bytes_written(200_000) == pytest.approx(
        measure_bytes_written(20_000), rel=0.05
    )


def test_growing_ranges_split_and_rows_match_reference_merge(spark, path):
    rng, expected = random.Random(3), {}
    for batch_no in range(4):
        keys = [
            *rng.choices(range(-60, 60), k=50),
            *rng.sample(awkward.SEQUENCE_NUMBERS, 8),
            rng.getrandbits(62),
        ]
        rows = [(key, rng.randrange(100), 1) for key in keys]
        for _ in range(2):
            _table(spark, path, max_range_rows=20).merge(
                make_df(spark, rows, SCHEMA), batch_no
            )
        for key, rank, _ in rows:
            min_rank, seen = expected.get(key, (rank, 0))
            expected[key] = min(min_rank, rank), seen + 1
    assert read_with_external_readers(spark, path, COLUMNS) == [
        (key, *expected[key]) for key in sorted(expected)
    ]

    range_stats = to_sorted_tuples(
        spark.read.parquet(str(path))
        .groupBy("keys_from")
        .agg(F.min("key"), F.max("key"), count("*"))
    )
    boundaries = [
        boundary
        for lower_bound, min_key, max_key, _ in range_stats
        for boundary in (lower_bound, min_key, max_key)
    ]
    assert boundaries == sorted(boundaries) and all(
        10 <= n_rows <= 20 for *_, n_rows in range_stats
    )


@pytest.mark.parametrize(
    "max_range_rows", [4, 100], ids=["several ranges", "one range"]
)
def test_merge_shuffles_existing_rows_once_and_preaggregates_hot_keys(
    spark, path, monkeypatch, max_range_rows
):
    table = _table(spark, path, max_range_rows=max_range_rows)
    written_dfs = []
    table.load(_make_rows_df(spark, *range(8)))
    monkeypatch.setattr(table, "_replace", written_dfs.append)
    table.merge(_make_rows_df(spark, 0, *[7] * 1000, rank=2), 1)
    post_union_plan, _, union_inputs_plan = get_physical_plan(written_dfs[0]).partition(
        "Union"
    )
    existing_plan, _, incoming_plan = union_inputs_plan.partition("FileScan")
    assert [
        subplan.count("Exchange")
        for subplan in (post_union_plan, existing_plan, incoming_plan)
    ] == [1, 0, 1]
    assert to_sorted_tuples(written_dfs[0].where("rank = 2").select(*COLUMNS)) == [
        (0, 2, 2),
        (7, 2, 1001),
    ]


def test_merge_with_only_null_keys_is_noop(spark, path):
    table = _table(spark, path)
    table.merge(_make_rows_df(spark, None), 0)
    table.merge(_make_rows_df(spark, 1), 1)
    table.merge(_make_rows_df(spark, None), 2)
    assert to_sorted_tuples(table.read()) == [(1, 5, 1)]


def test_sparse_keys_do_not_create_extra_files(spark, path):
    table = _table(spark, path)
    keys = sorted(set(awkward.SEQUENCE_NUMBERS))
    table.merge(_make_rows_df(spark, *keys), 0)
    assert [row[0] for row in to_sorted_tuples(table.read())] == keys
    assert len(get_data_file_mtimes(path)) == 1


def test_load_rejects_existing_table(spark, path):
    _table(spark, path).merge(_make_rows_df(spark, 11), 0)
    with pytest.raises(FileExistsError):
        _table(spark, path).load(_make_rows_df(spark, 12))


def test_merge_is_idempotent_across_restart_rewrite_and_compaction(spark, path):
    for batch_no in (0, 0, 1):
        _table(spark, path).merge(_make_rows_df(spark, 1, 2), batch_no)
    _table(spark, path).rewrite(lambda df: df.withColumn("rank", lit(9)).repartition(2))
    assert _table(spark, path).compact() and len(get_data_file_mtimes(path)) == 1
    for batch_no in (1, 0):
        _table(spark, path).merge(_make_rows_df(spark, 1, 2), batch_no)
    assert read_with_external_readers(spark, path, COLUMNS) == [(1, 9, 2), (2, 9, 2)]


@pytest.mark.parametrize("moment", FAILURE_POINTS)
def test_interrupted_range_split_does_not_lose_or_duplicate_rows(spark, path, moment):
    _table(spark, path, max_range_rows=4).merge(_make_rows_df(spark, 1, 2, 3, 4), 0)
    with stopped(moment):
        _table(spark, path, max_range_rows=4).merge(_make_rows_df(spark, 2, 4, 5, 6), 1)
    _table(spark, path, max_range_rows=4).merge(_make_rows_df(spark, 2, 4, 5, 6), 1)
    assert read_with_external_readers(spark, path, ("key", "seen")) == [
        (1, 1),
        (2, 2),
        (3, 1),
        (4, 2),
        (5, 1),
        (6, 1),
    ]


def test_merge_leaves_no_stale_files(spark, path, tmp_path):
    for batch_no in range(3):
        _table(spark, path).merge(_make_rows_df(spark, 1, batch_no), batch_no)
    assert len(list(tmp_path.rglob("*.parquet"))) == 1


def test_externally_written_unpartitioned_table_is_read_only(spark, path):
    _make_rows_df(spark, 1).write.parquet(str(path))
    mtimes_before = get_data_file_mtimes(path)
    with pytest.raises(ValueError, match="not partitioned"):
        _table(spark, path).merge(_make_rows_df(spark, 2), 0)
    assert (
        to_sorted_tuples(_table(spark, path).read()) == [(1, 5, 1)]
        and get_data_file_mtimes(path) == mtimes_before
    )
