"""Positional inverted index with phrase and proximity search, implemented with DataFrame operations.

The index is a table of postings: term hash, document and position. It is written without a shuffle
and can be reused across searches. A search reads only the posting lists of each phrase's rarest
terms, subtracts each term's offset in the phrase from its positions, and intersects the resulting
start positions. The few remaining candidates are verified against the text, so the long posting
lists of common terms are never shuffled and hash collisions cannot cause false positives.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_remove,
    array_sort,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    get,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from starsift.llm.rows import (
    DOC_KEY,
    ascii_lower,
    broadcast_if_small,
    add_codegen_barrier,
    pack_keyed_rows,
    select_keyed_texts,
    null_to_empty,
    unpack_rows,
)
from starsift.llm.sieves import bloom_left_join, bloom_prefilter
from starsift.llm.storage import Workspace, keep, store, workspace

POSTINGS_SCHEMA = "doc long, tag int, position int, term long"

# Words consist of digits, letters and any non-ASCII characters.
_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Maximum number of posting lists to intersect per phrase.
NUM_PROBE_TERMS = 2


def split_raw_words(text: Column) -> Column:
    """Split text into words, preserving case."""
    return array_remove(split(text, _SEPARATORS), "")


def tokenize_for_index(text: Column) -> Column:
    """Split text into index tokens, lowercasing ASCII letters only."""
    return transform(split_raw_words(text), ascii_lower)


def build_index(docs: DataFrame, path: str) -> DataFrame:
    """Write one posting per word occurrence (``POSTINGS_SCHEMA``) to a new directory and return the postings."""
    words = add_codegen_barrier(select_keyed_texts(docs)).select(
        *DOC_KEY, posexplode(split_raw_words(col("text"))).alias("position", "word")
    )
    return store(
        words.select(
            *DOC_KEY, "position", xxhash64(ascii_lower(col("word"))).alias("term")
        ),
        path,
    )


def open_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the postings written by ``build_index``."""
    return spark.read.schema(POSTINGS_SCHEMA).parquet(path)


def _build_probes(
    index: DataFrame, phrases: DataFrame, slack: int, ws: Workspace
) -> DataFrame:
    """Return each phrase's rarest terms, with the offsets (``back``) to subtract from their positions."""
    words = phrases.dropDuplicates(["phrase"]).select(
        "phrase", posexplode("words").alias("offset", "word")
    )
    terms = words.select("phrase", "offset", xxhash64("word").alias("term"))
    frequencies = bloom_prefilter(index, terms, "term").groupBy("term").count()

    phrase_window = Window.partitionBy("phrase")
    ranked_terms = terms.join(
        frequencies.hint("rebalance"), "term", "left"
    ).withColumns(
        {
            "list": row_number().over(phrase_window.orderBy("count", "offset")) - 1,
            "lists": least(count("*").over(phrase_window), lit(NUM_PROBE_TERMS)).cast(
                "int"
            ),
            "possible": count("count").over(phrase_window)
            == count("*").over(phrase_window),
        }
    )
    term_slack = when(col("list") == 0, 0).otherwise(slack)
    probe_offset = explode(
        sequence(col("offset") - term_slack, col("offset") + term_slack)
    )
    return ranked_terms.where("possible AND list < lists").select(
        "phrase", "term", "list", "lists", probe_offset.alias("back")
    )


def find_probe_starts(index: DataFrame, probes: DataFrame) -> DataFrame:
    """Return the postings of the probe terms, each with its implied phrase ``start``.

    Other postings are prefiltered during the scan, even when the probes are too large to broadcast.
    """
    matched_postings = bloom_prefilter(index, probes, "term").join(
        broadcast_if_small(probes), "term"
    )
    return matched_postings.withColumn("start", col("position") - col("back"))


def _find_candidates(
    index: DataFrame, phrases: DataFrame, slack: int, ws: Workspace
) -> DataFrame:
    """Return ``DOC_KEY`` and each document's ``candidates``, an array of ``start``, ``query_id`` and ``words``."""
    starts = find_probe_starts(
        index, ws.store(_build_probes(index, phrases, slack, ws), "probes")
    )
    hit_masks = starts.groupBy(*DOC_KEY, "phrase", "lists", "start").agg(
        bit_or(expr("shiftleft(1, list)")).alias("found")
    )
    candidates = hit_masks.where(bit_count("found") == col("lists")).join(
        phrases, "phrase"
    )
    return candidates.groupBy(*DOC_KEY).agg(
        collect_list(struct("start", "query_id", "words")).alias("candidates")
    )


def _matches_candidate(doc_words: Column, candidate: Column, slack: int) -> Column:
    """Check that every word of the candidate occurs within ``slack`` positions of its expected position."""

    def is_within_slack(word: Column, offset: Column) -> Column:
        expected_position = candidate["start"] + offset
        comparisons = [
            ascii_lower(get(doc_words, expected_position + delta)).eqNullSafe(word)
            for delta in range(-slack, slack + 1)
        ]
        return array_contains(array(*comparisons), True)

    return ~array_contains(transform(candidate["words"], is_within_slack), False)


def with_matches(
    docs: DataFrame, queries: DataFrame, slack: int = 0, index: DataFrame | None = None
) -> DataFrame:
    """Return packed rows with their ``matches``, as described in ``search_phrases``."""
    if slack < 0:
        raise ValueError("slack must not be negative")
    with workspace(docs.sparkSession, "phrase-search") as ws:
        if index is None:
            index = build_index(docs, ws.path("postings"))
        phrases = (
            queries.select("query_id", "words").where(size("words") > 0).distinct()
        )
        phrases = ws.store(phrases.withColumn("phrase", xxhash64("words")), "phrases")
        candidates = keep(
            _find_candidates(index, phrases, slack, ws), "phrase-candidates"
        )

    rows = bloom_left_join(pack_keyed_rows(docs), candidates, DOC_KEY)
    rows = rows.withColumn(
        "words",
        when(col("candidates").isNotNull(), split_raw_words(null_to_empty("row.text"))),
    )
    # Bind the words to a lambda argument so the text is split once rather than once per candidate.
    verified = transform(
        array("words"),
        lambda words: F.filter(
            "candidates", lambda candidate: _matches_candidate(words, candidate, slack)
        ),
    )[0]

    def to_match(candidate: Column) -> Column:
        return struct(
            candidate["start"].alias("start"),
            size(candidate["words"]).alias("length"),
            candidate["query_id"].alias("query_id"),
        )

    return rows.select(
        *DOC_KEY,
        "row",
        coalesce(array_sort(transform(verified, to_match)), array()).alias("matches")
    )


def search_phrases(
    docs: DataFrame, queries: DataFrame, slack: int = 0, index: DataFrame | None = None
) -> DataFrame:
    """Add ``matches`` with the ``start`` and ``length`` (in words) and ``query_id`` of each occurrence.

    ``queries`` must have ``query_id`` and ``text`` columns. With zero ``slack``, the phrase must match
    exactly. Otherwise its rarest word anchors the start, and every other word may be up to ``slack``
    positions from its expected position. Pass ``index`` to reuse an existing index of ``docs``. Null
    texts and texts without words match nothing, and duplicate queries are counted once.
    """
    tokenized_queries = queries.select(
        "query_id", tokenize_for_index(null_to_empty("text")).alias("words")
    )
    return unpack_rows(
        with_matches(docs, tokenized_queries, slack, index), matches=col("matches")
    )
