"""Upserts into a plain file-based table with one row per key, range-partitioned by key.

Partition ``keys_from=K`` holds the keys from K up to the next partition's lower bound. A merge rewrites
only the partitions with incoming keys and splits any that grow too large, so the ranges adapt to dense
or sparse keys. Every row stores its partition's ``last_batch``, which makes merges idempotent: a
replayed batch skips that partition. Reading the table requires neither a shuffle nor this library.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, coalesce, col, count, expr, get, lit, when

from starsift.frames import conform_to_schema
from starsift.functions.numbers import constant_array
from starsift.operators.ordering import Aggregations, first_per_key, number_rows
from starsift.session import cached
from starsift.sources.partitions import PartitionedTable
from starsift.sources.tables import PARQUET, TableFormat

MAX_RANGE_ROWS = 500_000

_RANGE_COLUMN = "keys_from"
_MIN_KEY = -(2**63)


def _find_range_start(key: Column, bounds: Sequence[int]) -> Column:
    """Return the greatest bound less than or equal to the key, using binary search."""
    bounds = sorted({_MIN_KEY, *bounds})
    if len(bounds) == 1:
        return lit(_MIN_KEY)
    bounds_array = constant_array(bounds, "bigint")
    strides = constant_array(
        (2**n for n in reversed(range(len(bounds).bit_length()))), "int"
    )

    def advance(index: Column, stride: Column) -> Column:
        return when(get(bounds_array, index + stride) <= key, index + stride).otherwise(
            index
        )

    return get(bounds_array, aggregate(strides, lit(0), advance))


def _is_in_ranges(bounds: Iterable[int]) -> Column:
    """Return a predicate for rows in these ranges, built as one SQL string to avoid a Py4J call per bound."""
    return expr(f"{_RANGE_COLUMN} IN ({', '.join(f'{bound}L' for bound in bounds)})")


class KeyedTable(PartitionedTable):
    """A table deduplicated on an integer ``key``, keeping the first row in ascending ``order``.

    Columns in ``aggregations`` are instead aggregated over all rows with the same key. Each aggregate
    must be one that can be applied incrementally.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str,
        order: Sequence[Column],
        aggregations: Aggregations | None = None,
        table_format: TableFormat = PARQUET,
        max_range_rows: int = MAX_RANGE_ROWS,
    ):
        super().__init__(
            spark,
            path,
            f"{schema}, last_batch bigint",
            _RANGE_COLUMN,
            key,
            table_format,
        )
        self._row_schema = schema
        self._max_range_rows = max_range_rows
        self._key = key
        self._order = order
        self._folded = aggregations

    def read(self) -> DataFrame:
        return super().read().drop("last_batch")

    def next_batch(self) -> int:
        """Return the next unused batch number."""
        self._prepare()
        return super().read().agg(coalesce(F.max("last_batch") + 1, lit(0))).first()[0]

    def load(self, df: DataFrame) -> None:
        """Bulk-load an empty table. The keys in ``df`` must already be unique."""
        if self.next_batch():
            raise FileExistsError(f"{self.folder.path} has rows already")
        keyed_df = df.where(col(self._key).isNotNull()).withColumn(
            _RANGE_COLUMN, lit(_MIN_KEY)
        )
        with cached(keyed_df.select(_RANGE_COLUMN, self._key)) as keys_df:
            self._store(
                self._by_range(keyed_df, keys_df, {_MIN_KEY: keys_df.count()}), 0
            )

    def merge(self, df: DataFrame, batch_no: int) -> None:
        """Upsert a batch, skipping partitions that have already applied it. Rows with a null key are dropped.

        The batch is deduplicated by key first, so a hot key does not skew its partition. Existing rows
        are then shuffled once and merged with the new rows in the task that writes their partition.
        """
        existing_bounds = self._settled_partitions()
        key = col(self._key)
        with cached(conform_to_schema(df, self._row_schema)) as batch_df:
            updates_df = batch_df.where(key.isNotNull()).withColumn(
                _RANGE_COLUMN, _find_range_start(key, existing_bounds)
            )
            row_counts = dict(updates_df.groupBy(_RANGE_COLUMN).count().collect())
            existing_df = self._read(
                [bound for bound in existing_bounds if bound in row_counts]
            )
            for bound, row_count, last_batch in (
                existing_df.groupBy(_RANGE_COLUMN)
                .agg(count("*"), F.max("last_batch"))
                .collect()
            ):
                row_counts[bound] += row_count
                if last_batch >= batch_no:
                    del row_counts[bound]
            if row_counts:
                combined_df = (
                    existing_df.drop("last_batch")
                    .unionByName(self._settled(updates_df))
                    .where(_is_in_ranges(row_counts))
                )
                self._store(
                    self._settled(self._by_range(combined_df, combined_df, row_counts)),
                    batch_no,
                )

    def _settled(self, df: DataFrame) -> DataFrame:
        return first_per_key(df, [_RANGE_COLUMN, self._key], self._order, self._folded)

    def _by_range(
        self, df: DataFrame, keys_df: DataFrame, row_counts: dict[int, int]
    ) -> DataFrame:
        """Repartition ``df`` by key range, splitting oversized ranges. ``row_counts`` are per-range upper bounds."""
        oversized = [
            bound
            for bound, row_count in row_counts.items()
            if row_count > self._max_range_rows
        ]
        bounds = [
            *row_counts,
            *(
                self._splits(keys_df.where(_is_in_ranges(oversized)))
                if oversized
                else ()
            ),
        ]
        return df.withColumn(
            _RANGE_COLUMN, _find_range_start(col(self._key), bounds)
        ).repartition(len(bounds), _RANGE_COLUMN)

    def _store(self, partitioned_df: DataFrame, batch_no: int) -> None:
        """Write one sorted file per range."""
        self._replace(
            partitioned_df.withColumn("last_batch", lit(batch_no)).sortWithinPartitions(
                _RANGE_COLUMN, self._key
            )
        )

    def _splits(self, keys_df: DataFrame) -> list[int]:
        """Return the keys that split oversized ranges into equal parts, leaving headroom for growth."""
        numbered_df = number_rows(
            keys_df.select(_RANGE_COLUMN, col(self._key).alias("key")).distinct(),
            [col("key")],
        )
        split_positions = []
        for _, start, key_count in (
            numbered_df.groupBy(_RANGE_COLUMN)
            .agg(F.min("seq_no"), count("*"))
            .collect()
        ):
            num_parts = (
                2 * key_count // self._max_range_rows
                if key_count > self._max_range_rows
                else 1
            )
            split_positions += [
                start + key_count * part // num_parts for part in range(1, num_parts)
            ]
        return [
            key
            for (key,) in numbered_df.where(col("seq_no").isin(split_positions))
            .select("key")
            .collect()
        ]
