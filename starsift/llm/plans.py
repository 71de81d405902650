"""Plans that run each operator on a full table in a data directory: ``plan(spark, data_dir) -> DataFrame``.

Plans return counts and SHA-256 digests instead of long texts and arrays, so results are cheap to
store and to compare across runs. Call the operators directly to get the full texts.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    regexp_extract,
    sha2,
    size,
    transform,
    when,
)

from starsift.frames import create_local_df
from starsift.llm.alignment import (
    ByteLevelTokenizer,
    PieceTokenizer,
    align_tokens,
    score_links,
)
from starsift.llm.batches import limit_arrow_batch_size
from starsift.llm.bpe import Vocabulary, round_trip_documents
from starsift.llm.decontamination import find_contamination
from starsift.llm.html_extraction import extract_main_text
from starsift.llm.mixing import assign_cyclic_weights, plan_mix
from starsift.llm.pii import find_personal_data
from starsift.llm.pii_mentions import BASE_KINDS
from starsift.llm.quality import assess_quality
from starsift.llm.rows import null_to_empty
from starsift.llm.sharding import assign_shards, build_uniform_tree, shard_for_id
from starsift.llm.simhash import group_near_duplicates
from starsift.llm.substring_dedup import remove_repeated_passages
from starsift.llm.suffix_dedup import remove_repeated_bytes
from starsift.llm.tables import open_corpus_table
from starsift.llm.url_filters import (
    ALLOW,
    BLOCK,
    LISTED_RULES_SCHEMA,
    judge_urls,
    mine_url_rules,
)

SHARDS = 16
SOURCE_WEIGHTS = (1, 2, 3)

# Explicit allow/block rules by host and path prefix.
SITE_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)

# Extracts the document ID from the end of a page's URL path.
_URL_DOC_ID_PATTERN = r"^[^?#]*/([0-9]+)(?:/|\.html)?(?:[?#]|$)"


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    limit_arrow_batch_size(spark)
    return open_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _sha256(content: Column | str) -> Column:
    return sha2(content, 256)


def _array_size(values: Column | str) -> Column:
    return size(values).cast("long")


def html_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, excluding menus, ads, comments and markup."""
    limit_arrow_batch_size(spark)
    return extract_main_text(open_corpus_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 50-word passages that occur in an earlier document."""
    deduplicated = remove_repeated_passages(_load_documents(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", _sha256("kept_text").alias("kept_sha256")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``SITE_RULES``, falling back to rules mined from the labels.

    A page is a training example for blocking if its document is labelled low-quality or toxic.
    """
    pages = open_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    url_doc_ids = pages.select(
        "url",
        regexp_extract("url", _URL_DOC_ID_PATTERN, 1).try_cast("long").alias("doc_id"),
    )
    labelled_urls = url_doc_ids.distinct().join(
        open_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    mined_rules = mine_url_rules(
        labelled_urls.withColumn("blocked", (col("quality") == 0) | (col("toxic") == 1))
    )
    return judge_urls(
        pages, create_local_df(spark, SITE_RULES, LISTED_RULES_SCHEMA), mined_rules
    ).select(
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        array_join("mined_rule.tokens", " ").alias("mined_tokens"),
        col("mined_rule.confidence").alias("mined_confidence"),
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot with 16 shards, and its shard after scaling out to 17."""
    text_bytes = null_to_empty("text").cast("binary")
    doc_sizes = _load_documents(spark, data_dir).select(
        "doc_id",
        (length(text_bytes) + 1).cast("long").alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    return assign_shards(doc_sizes, build_uniform_tree(SHARDS)).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("key").alias("law"),
        "shard",
        "slot",
        shard_for_id(col("doc_id"), build_uniform_tree(SHARDS + 1)).alias(
            "grown_shard"
        ),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest ID in its near-duplicate connected component."""
    grouped = group_near_duplicates(_load_documents(spark, data_dir))
    return grouped.select(
        "doc_id",
        lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 400-byte substrings that are repeated in the corpus."""
    return remove_repeated_bytes(_load_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        _array_size("repeats").alias("n_spans"),
        _sha256("kept_bytes").alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark and the items it matches."""
    contamination = find_contamination(
        _load_documents(spark, data_dir),
        open_corpus_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        _sha256(array_join("item_ids", ",")).alias("items_sha256"),
        "contaminated",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII: counts and a digest for the base kinds, plus all spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    return find_personal_data(_load_documents(spark, data_dir)).select(
        "doc_id",
        *(_array_size(filter_spans(kind)).alias(f"n_{kind}") for kind in BASE_KINDS),
        _sha256(serialize_spans(filter_spans(*BASE_KINDS))).alias("base_sha256"),
        serialize_spans(col("pii_spans")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, its failed line counts per rule, and whether it is kept."""
    return assess_quality(_load_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_navigation_lines",
        "n_boilerplate_lines",
        "n_punctuation_lines",
        "lost_share",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with the default vocabulary, returning its token count and digests."""
    return round_trip_documents(
        _load_documents(spark, data_dir), Vocabulary.from_file()
    ).select(
        "doc_id",
        _array_size("token_ids").alias("n_tokens"),
        _sha256(array_join(col("token_ids").cast("array<string>"), ",")).alias(
            "ids_sha256"
        ),
        _sha256("decoded_text").alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document for a corpus-sized mix, cycling ``SOURCE_WEIGHTS`` over the sources."""
    docs = open_corpus_table(spark, data_dir, "documents")
    return (
        plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
        .documents()
        .select("doc_id", "size", "source_size", "target", "taken", "source")
    )


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the two default tokenizers' output into groups per document, and score the links by frequency."""
    aligned = align_tokens(
        _load_documents(spark, data_dir),
        ByteLevelTokenizer(Vocabulary.from_file()),
        PieceTokenizer.from_file(),
        ("n_a", "n_b", "n_groups", "groups", "links"),
    )
    digest = when(col("n_groups") > 0, _sha256("groups")).otherwise("")
    return score_links(
        aligned.withColumn("groups_sha256", digest).drop("text", "groups")
    ).select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )
