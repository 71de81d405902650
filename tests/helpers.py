"""Helpers for comparing Spark results with SQL and pure-Python reference implementations."""

import json
import math
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from starsift import schemas
from tests import awkward


def sql(data_dir: str, statement: str) -> pa.Table:
    """Run a statement in DuckDB with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in schemas.TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(statement).to_arrow_table()


def records(result: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dictionaries, converting timestamps to naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [
        {name: _normalize_value(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def to_sorted_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples in a deterministic order."""
    return sorted((tuple(row.values()) for row in records(result)), key=_sort_key)


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first so that floating-point error cannot misalign two results."""
    non_float_keys = [
        (value is None, value if isinstance(value, int) else 0, str(value))
        for value in row
        if not isinstance(value, float)
    ]
    return non_float_keys, [value for value in row if isinstance(value, float)]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order. JSON payloads are compared after parsing."""
    tables = [
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    ]
    assert tables[0].column_names == tables[1].column_names
    actual_rows, expected_rows = (
        to_sorted_tuples(_with_canonical_json(table)) for table in tables
    )
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _with_canonical_json(table: pa.Table) -> pa.Table:
    if "payload" not in table.column_names or pa.types.is_binary(table["payload"].type):
        return table
    canonical = [
        json.dumps(json.loads(text), sort_keys=True)
        for text in table["payload"].to_pylist()
    ]
    return table.set_column(
        table.column_names.index("payload"), "payload", pa.array(canonical, pa.string())
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema string."""
    return spark.createDataFrame(awkward.arrow_table(list(rows), schema), schema)


def values(
    spark: SparkSession,
    column_fn: Callable[[Column], Column],
    inputs: list,
    dtype: str = "string",
) -> list:
    """Apply a column function to each input and return the results in input order."""
    indexed_df = make_df(spark, enumerate(inputs), f"position int, value {dtype}")
    results = records(
        indexed_df.select("position", column_fn(col("value")).alias("result"))
    )
    return [row["result"] for row in sorted(results, key=lambda row: row["position"])]


def make_reviews_df(
    spark: SparkSession, rated_texts: Iterable[tuple[str, str | None]]
) -> DataFrame:
    """Create a DataFrame of valid reviews from ``(score, text)`` pairs, with IDs starting at 0."""
    rows = [
        (
            review_id,
            f"P{review_id % 7}",
            "user",
            "name",
            "0",
            "0",
            score,
            "1600000000",
            None,
            text,
        )
        for review_id, (score, text) in enumerate(rated_texts)
    ]
    return make_df(spark, rows, schemas.REVIEWS)


def clean(text: str | None) -> str:
    """Lowercase the text and keep only ASCII letters and whitespace (reference for text cleaning)."""
    return "".join(c for c in (text or "").lower() if "a" <= c <= "z" or c.isspace())


def majority_class_share(labels: Iterable) -> float:
    """Return the fraction of labels that belong to the majority class."""
    counts = Counter(labels)
    return max(counts.values()) / counts.total()


def get_data_file_mtimes(directory: str | Path) -> dict[str, int]:
    """Map each data file under ``directory`` to its modification time, excluding Spark metadata and hidden paths."""
    part_files = (
        path.relative_to(directory)
        for path in Path(directory).rglob("part-*")
        if path.is_file()
    )
    data_files = (
        path
        for path in part_files
        if not any(part.startswith(("_", ".")) for part in path.parts)
    )
    return {str(path): (directory / path).stat().st_mtime_ns for path in data_files}


def read_with_external_readers(
    spark: SparkSession, table_path: str | Path, columns: Sequence[str]
) -> list[tuple]:
    """Return the rows of a Parquet directory, asserting that ``spark.read``, PyArrow and DuckDB agree."""
    rows = to_sorted_tuples(spark.read.parquet(str(table_path)).select(*columns))
    assert (
        to_sorted_tuples(
            pq.read_table(
                table_path, columns=list(columns), coerce_int96_timestamp_unit="us"
            )
        )
        == rows
    )
    assert (
        to_sorted_tuples(
            duckdb.sql(f"FROM '{table_path}/**/*.parquet'")
            .to_arrow_table()
            .select(columns)
        )
        == rows
    )
    return rows


def uncommit_last_batch(output_dir: str | Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash just before the last batch was committed."""
    commits_dir = Path(output_dir) / "_checkpoint" / "commits"
    last_batch_no = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in commits_dir.iterdir():
        if path.name.strip(".").partition(".")[0] == str(last_batch_no):
            path.unlink()
