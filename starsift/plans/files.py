"""Plans for exporting reviews to CSV and ingesting incremental CSV deliveries."""

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs import ingest
from starsift.session import scratch_folder, settings
from starsift.sources.folders import Folder
from starsift.sources.review_csv import read_review_csv, write_review_csv
from starsift.sources.tables import open_table, open_texts

_OUTPUT_FIELDS = ("product_id", "profile_name", "score", "review_time", "review_text")
_SPLITS_PER_FILE = 8


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the reviews to CSV files and read them back."""
    csv_dir = scratch_folder(spark, "review-csv")
    write_review_csv(open_texts(spark, data_dir), csv_dir)
    return read_review_csv(spark, csv_dir).select("review_id", *_OUTPUT_FIELDS)


def split_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the CSV round trip with 8+ input splits per file to simulate large files. The rows must not change."""
    csv_folder = Folder(spark, scratch_folder(spark, "review-csv"))
    write_review_csv(open_table(spark, data_dir, "reviews"), csv_folder.path)
    file_count, total_bytes = csv_folder.extent()
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": str(
                total_bytes // file_count // _SPLITS_PER_FILE + 1
            )
        },
    ):
        return read_review_csv(spark, csv_folder.path).select(
            "review_id", *_OUTPUT_FIELDS
        )


def ingest_review_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a CSV delivery, quarantine malformed lines and return each line with its parse status."""
    output_dir = scratch_folder(spark, "delivery")
    lines_df = open_texts(spark, data_dir, "review_lines")
    parsed_df = ingest.ingest_delivery(
        lines_df, f"{output_dir}/records", f"{output_dir}/quarantine"
    )
    return parsed_df.select("line_id", "status", "raw_id", *_OUTPUT_FIELDS)


def merge_review_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivery into a copy of the reviews, and return the merged table."""
    output_dir = scratch_folder(spark, "merge")
    ingest.load_reviews(open_table(spark, data_dir, "reviews"), f"{output_dir}/reviews")
    lines_df = open_texts(spark, data_dir, "review_lines")
    merged_df = ingest.merge_delivery(
        lines_df, f"{output_dir}/reviews", f"{output_dir}/quarantine"
    )
    return merged_df.select(
        "review_id", "origin", "product_id", "score", "review_time", "review_text"
    )
