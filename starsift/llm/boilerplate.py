"""Language-agnostic boilerplate detection: find lines shared by many otherwise different documents.

Copies of a document also share lines, but those lines are real content. Identical texts are therefore counted
once, and a text votes to flag its shared lines only if at least half of its bytes are in lines that are not widely shared.
Lines are trimmed of whitespace, compared by 64-bit hash, and counted across the whole corpus.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    collect_set,
    count_distinct,
    lit,
    octet_length,
    posexplode,
    split,
    xxhash64,
)
from xxhash import xxh64_digest

from starsift.llm.rows import (
    WHITE_SPACE,
    add_codegen_barrier,
    join_skewed_aggregate,
    null_to_empty,
    pack_rows,
)
from starsift.llm.sieves import bloom_left_join
from starsift.llm.storage import keep, workspace

_SPARK_HASH_SEED = 42


def line_hash(line: bytes) -> int:
    """Hash a trimmed line, matching the Spark ``xxhash64`` value used in this module."""
    return int.from_bytes(
        xxh64_digest(line.strip(), _SPARK_HASH_SEED), "big", signed=True
    )


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Return ``text_hash``, ``line_no``, ``line`` (the line hash) and ``size`` for each non-blank line."""
    texts_df = add_codegen_barrier(
        docs.select(
            xxhash64(null_to_empty("text")).alias("text_hash"),
            null_to_empty("text").alias("text"),
        )
    )
    lines_df = texts_df.select(
        "text_hash", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    trimmed = btrim("line", lit(WHITE_SPACE))
    hashed_df = lines_df.withColumns(
        {"line": xxhash64(trimmed), "size": octet_length(trimmed).cast("long")}
    )
    return add_codegen_barrier(hashed_df).where("size > 0")


def find_boilerplate(docs: DataFrame, min_documents: int) -> DataFrame:
    """Return each ``line`` hash flagged by at least ``min_documents`` texts and at least half of those containing it."""
    with workspace(docs.sparkSession, "boilerplate") as work:
        lines_df = work.store(_hash_lines(docs).distinct(), "lines")
        doc_freq_df = lines_df.groupBy("line").agg(
            count_distinct("text_hash").alias("holders")
        )
        shared_df = work.store(
            join_skewed_aggregate(
                lines_df, doc_freq_df.where(col("holders") >= min_documents), "line"
            ),
            "shared",
        )

        sizes_df = lines_df.select("text_hash", "size").union(
            shared_df.select("text_hash", -2 * col("size"))
        )
        mostly_unique_df = (
            sizes_df.groupBy("text_hash")
            .agg(F.sum("size").alias("own_surplus"))
            .where("own_surplus >= 0")
        )
        votes_df = (
            shared_df.join(mostly_unique_df, "text_hash")
            .groupBy("line", "holders")
            .agg(count_distinct("text_hash").alias("votes"))
        )
        boilerplate_df = votes_df.where(
            (col("votes") >= min_documents) & (2 * col("votes") >= col("holders"))
        )
        return keep(boilerplate_df.select("line"), "boilerplate")


def join_boilerplate(docs: DataFrame, boilerplate_df: DataFrame) -> DataFrame:
    """Return the packed rows with a ``boilerplate`` array of their boilerplate line hashes, or null if there are none."""
    matched_df = _hash_lines(docs).join(boilerplate_df, "line")
    hashes_df = keep(
        matched_df.groupBy("text_hash").agg(collect_set("line").alias("boilerplate")),
        "boilerplate-lists",
    )
    return bloom_left_join(
        pack_rows(docs, text_hash=xxhash64(null_to_empty("text"))),
        hashes_df,
        ["text_hash"],
    )
