"""Corpus pipeline: filter, deduplicate, decontaminate, redact and tokenize raw documents.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the schema of ``docs``. ``run`` checkpoints each result to shared storage, so
losing an executor recomputes at most part of one stage. Nulls and duplicate rows are handled as
described in ``starsift.llm.rows``, and an empty input produces an empty output.

When run as a script, ``corpus_pipeline.py DATA_DIR OUTPUT`` persists every stage's table, resumes
from the last completed stage, and prints the row count after each stage.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from starsift.llm.batches import limit_arrow_batch_size
from starsift.llm.bpe import Vocabulary, round_trip_documents
from starsift.llm.decontamination import drop_contaminated
from starsift.llm.pii import redact_personal_data
from starsift.llm.quality import filter_by_quality
from starsift.llm.rows import null_to_empty
from starsift.llm.simhash import drop_near_duplicates
from starsift.llm.storage import keep, load_or_compute, workspace
from starsift.llm.tables import open_corpus_table
from starsift.session import build_session
from starsift.sources.folders import Folder


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines and documents that fail the quality rules, including null and empty documents."""
    limit_arrow_batch_size(spark)
    return filter_by_quality(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest id in each SimHash group."""
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, open_corpus_table(spark, sf_dir, "benchmark"))


def pii_redaction(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders. No rows are dropped."""
    return redact_personal_data(docs)


def tokenization(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_tokens`` and a ``round_trip`` check. Null text yields no tokens."""
    limit_arrow_batch_size(spark)
    return round_trip_documents(docs, Vocabulary.from_file()).select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        (col("decoded_text") == null_to_empty("text")).alias("round_trip"),
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("pii_redaction", pii_redaction),
    ("tokenization", tokenization),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing to Parquet between stages."""
    docs = open_corpus_table(spark, sf_dir, "documents")
    *intermediate_stages, (last_name, last_stage) = STAGES
    with workspace(spark, "corpus-pipeline") as scratch:
        for name, stage in intermediate_stages:
            docs = scratch.store(stage(spark, docs, sf_dir), name)
        return keep(last_stage(spark, docs, sf_dir), last_name)


def run_pipeline(spark: SparkSession, sf_dir: str, output: str) -> dict[str, int]:
    """Write each stage's table to ``<output>/<number>-<stage>`` and return the row counts by stage.

    Stages whose table already exists are skipped, so use a new ``output`` when the documents change.
    """
    docs = open_corpus_table(spark, sf_dir, "documents")
    row_counts = {"documents": docs.count()}
    for stage_no, (name, stage) in enumerate(STAGES, 1):
        docs = load_or_compute(
            Folder(spark, output) / f"{stage_no}-{name}",
            partial(stage, spark, docs, sf_dir),
        )
        row_counts[name] = docs.count()
    return row_counts


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="the folder for the stages' tables")
    args = parser.parse_args()
    for name, count in run_pipeline(
        build_session("starsift corpus pipeline"), args.data_dir, args.output
    ).items():
        print(f"{name:<16}{count:>16,}")


if __name__ == "__main__":
    main()
