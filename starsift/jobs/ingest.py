"""Review ingestion: validate deliveries, maintain the review table and build the corpus."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from starsift import schemas
from starsift.frames import conform_to_schema
from starsift.operators import corpus, deliveries
from starsift.operators.ordering import descending_key
from starsift.session import cached
from starsift.sources.folders import Folder
from starsift.sources.review_csv import quarantine_lines
from starsift.sources.tables import replace_table
from starsift.sources.upserts import KeyedTable

# Each stored review also records the version that inserted it, and the version and line of its last write.
_STORED_REVIEWS_SCHEMA = (
    f"{schemas.REVIEWS}, added_in bigint, written_in bigint, line_id bigint"
)
_INITIAL_LOAD_VERSION = -1


def ingest_delivery(
    lines: DataFrame, records_path: str, quarantine_path: str
) -> DataFrame:
    """Write a delivery's valid records, quarantine its malformed lines and return all parsed lines."""
    status = col("status")
    with cached(deliveries.parse_lines(lines)) as parsed:
        replace_table(
            parsed.where(status == deliveries.OK),
            records_path,
            schemas.DELIVERED_REVIEWS,
        )
        quarantine_lines(
            conform_to_schema(
                parsed.where(status == deliveries.MALFORMED), schemas.REVIEW_LINES
            ),
            quarantine_path,
        )
    return parsed


def open_review_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the review table, keyed by ``review_id``. Duplicates resolve to the latest delivery's last line."""
    order = [descending_key("written_in"), descending_key("line_id")]
    return KeyedTable(
        spark, path, _STORED_REVIEWS_SCHEMA, "review_id", order, {"added_in": F.min}
    )


def read_reviews(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows of a review table, which may be a keyed table or plain Parquet."""
    if not Folder(spark, path).exists():
        raise FileNotFoundError(f"no review table at {path}")
    return conform_to_schema(open_review_table(spark, path).read(), schemas.REVIEWS)


def _with_change_version(reviews: DataFrame, version: int) -> DataFrame:
    return reviews.withColumns({"added_in": lit(version), "written_in": lit(version)})


def load_reviews(reviews: DataFrame, table_path: str) -> None:
    """Initialise a review table from an export with unique ids."""
    initial_rows = _with_change_version(reviews, _INITIAL_LOAD_VERSION).withColumn(
        "line_id", lit(None)
    )
    open_review_table(reviews.sparkSession, table_path).load(initial_rows)


def merge_delivery(
    lines: DataFrame, table_path: str, quarantine_path: str
) -> DataFrame:
    """Upsert a delivery into the review table and return the table.

    An incoming review overwrites the whole stored row. ``origin`` records this delivery's effect on
    each review: ``inserted``, ``updated`` or ``kept``. Rejected lines are appended to the
    quarantine. Merging the same delivery again leaves the reviews unchanged.
    """
    table = open_review_table(lines.sparkSession, table_path)
    if table.is_foreign():
        raise ValueError(
            f"{table_path} has no key ranges; start a table that takes deliveries with load_reviews"
        )
    version = table.next_batch()
    with cached(deliveries.parse_lines(lines)) as parsed:
        quarantine_lines(deliveries.get_rejected_lines(parsed), quarantine_path)
        table.merge(
            _with_change_version(deliveries.extract_reviews(parsed), version), version
        )
    origin = (
        when(col("added_in") == version, "inserted")
        .when(col("written_in") == version, "updated")
        .otherwise("kept")
    )
    return (
        table.read()
        .withColumn("origin", origin)
        .drop("added_in", "written_in", "line_id")
    )


def store_corpus(reviews: DataFrame, corpus_path: str) -> DataFrame:
    """Overwrite the stored modelling corpus and return it."""
    return replace_table(corpus.build_corpus(reviews), corpus_path, schemas.CORPUS)


def quarantine_reviews(reviews: DataFrame, quarantine_path: str) -> DataFrame:
    """Quarantine the reviews that training would drop, and return the counts by reason."""
    replace_table(corpus.get_rejected_reviews(reviews), quarantine_path)
    return corpus.count_outcomes(reviews)
