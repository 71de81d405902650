"""PII detection by bootstrapped contextual extraction, implemented with DataFrame operations.

Emails, IP addresses, card numbers and phone numbers are detected by format and used as seeds. The
tokens preceding a mention form a lexical pattern, and patterns and values form a bipartite graph
that is scored iteratively:

* A pattern's confidence is the fraction of its occurrences in the corpus that are followed by a
  trusted value. So "reach me at" can reach high confidence, while "of the" cannot.
* A value's confidence is the highest score among the confident patterns that precede it.

Values trusted in one iteration support more patterns in the next, until the scores converge. Every
mention of a trusted value is then reported as PII, whether or not it has a known format. A value
without a digit may be an ordinary word, so it is only reported in the context where it was trusted.
The entire value following a seed pattern is also reported, regardless of its format.
"""

from dataclasses import dataclass
from itertools import count, islice

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_position,
    array_prepend,
    array_sort,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    explode,
    floor,
    inline,
    least,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    size,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
    xxhash64,
)

from starsift.llm.pii_mentions import (
    BASE_KINDS,
    CUED,
    IDENTIFIER,
    KINDS,
    extract_context_tokens,
    find_mentions,
)
from starsift.llm.rows import (
    DOC_KEY,
    join_skewed_aggregate,
    pack_keyed_rows,
    null_to_empty,
    unpack_rows,
    replace_text,
)
from starsift.llm.sieves import bloom_left_join, bloom_prefilter
from starsift.llm.storage import Workspace, keep, workspace

# Config keys that hold credentials, written as context tokens. Their values have no fixed format to seed from.
_CREDENTIAL_NAMES = (
    "access _ key",
    "access _ token",
    "api _ key",
    "api - key",
    "api key",
    "apikey",
    "auth _ token",
    "client _ secret",
    "passwd",
    "password",
    "private _ key",
    "pwd",
    "secret _ key",
)
# "the key: ..." and "the secret: ..." also occur in prose, so such patterns must be learned rather than seeded.
CREDENTIAL_CUES = (
    *(f"{name} {separator}" for name in _CREDENTIAL_NAMES for separator in ":="),
    "secret =",
    "token =",
)

# Scores are integer percentages and never decrease between iterations, which guarantees convergence.
_MAX_CONFIDENCE = 100


@dataclass(frozen=True)
class BootstrapSettings:
    """Settings for pattern bootstrapping. If ``rounds`` is None, scoring iterates until convergence."""

    rounds: int | None = None
    min_confidence: float = 0.5
    # Minimum distinct trusted values per pattern, so duplicates of one document add no support.
    min_values: int = 3
    seed_patterns: tuple[str, ...] = CREDENTIAL_CUES
    # Known identifiers that match none of the base formats.
    seed_values: tuple[str, ...] = ()


def _build_seed_instances(
    spark: SparkSession, settings: BootstrapSettings
) -> DataFrame:
    seed_values = array(*map(lit, settings.seed_values)).cast("array<string>")
    return spark.range(1, numPartitions=1).select(
        explode(seed_values).alias("instance")
    )


def _instance_key(settings: BootstrapSettings) -> Column:
    """Return a mention's graph node key: its value if distinctive, otherwise its context and value."""
    value = col("value")
    is_distinctive = (
        col("kind").isin(*BASE_KINDS)
        | value.rlike("[0-9]")
        | value.isin(list(settings.seed_values))
    )
    return when(is_distinctive, value).otherwise(concat_ws("\n", "context", value))


def _count_pattern_occurrences(docs: DataFrame, patterns: DataFrame) -> DataFrame:
    """Count all corpus occurrences of each ``pattern``, with partial aggregation before the shuffle."""
    tokens = docs.select(extract_context_tokens(null_to_empty("text")).alias("last"))
    bigrams = tokens.select(
        inline(arrays_zip(array_prepend("last", "").alias("before"), "last"))
    )
    ngram_hashes = bigrams.where("last IS NOT NULL").selectExpr(
        "stack(2, xxhash64(last), xxhash64(before, last)) AS hash"
    )
    hashed_patterns = patterns.withColumn("hash", xxhash64(split("pattern", " ")))
    counts = (
        bloom_prefilter(ngram_hashes, hashed_patterns, "hash").groupBy("hash").count()
    )
    return hashed_patterns.join(counts, "hash").select(
        "pattern", col("count").alias("occurrences")
    )


def _find_trusted_instances(
    docs: DataFrame, mentions: DataFrame, settings: BootstrapSettings, ws: Workspace
) -> DataFrame:
    """Return each seed or bootstrapped ``instance`` with its ``score``."""
    detected_seeds = mentions.where(col("kind") != IDENTIFIER).select("instance")
    seeds = detected_seeds.union(
        _build_seed_instances(docs.sparkSession, settings)
    ).withColumn("score", lit(_MAX_CONFIDENCE))
    trusted = seeds = ws.store(seeds.distinct(), "seeds")

    # Count each position once per pattern, even if mentions of several kinds start there.
    positions = mentions.select(
        *DOC_KEY, "start", explode("context").alias("pattern"), "instance", "kind"
    )
    preferred_instance = F.max(struct(col("kind") != IDENTIFIER, "instance"))[
        "instance"
    ]
    positions = positions.groupBy(*DOC_KEY, "start", "pattern").agg(
        preferred_instance.alias("instance")
    )
    edges = ws.store(
        positions.groupBy("pattern", "instance").agg(F.count("*").alias("mentions")),
        "edges",
    )

    # Prune patterns that would miss the thresholds even if all their instances were fully trusted.
    upper_bounds = edges.groupBy("pattern").agg(
        F.count("*").alias("instances"), F.sum("mentions").alias("at_most")
    )
    supported_patterns = ws.store(
        upper_bounds.where(col("instances") >= settings.min_values), "varied"
    )
    candidates = _count_pattern_occurrences(docs, supported_patterns).join(
        supported_patterns, "pattern"
    )
    candidates = candidates.where(
        col("at_most") / col("occurrences") >= settings.min_confidence
    )
    graph = ws.store(
        join_skewed_aggregate(
            edges, candidates.select("pattern", "occurrences"), "pattern"
        ),
        "graph",
    )

    prev_total = None
    for _ in islice(count(), settings.rounds):
        pattern_stats = (
            graph.join(trusted, "instance")
            .groupBy("pattern", "occurrences")
            .agg(
                F.sum(col("mentions") * col("score")).alias("weight"),
                F.count("*").alias("instances"),
            )
        )
        score = least(floor(col("weight") / col("occurrences")), lit(_MAX_CONFIDENCE))
        is_confident = (col("instances") >= settings.min_values) & (
            score / _MAX_CONFIDENCE >= settings.min_confidence
        )
        confident_patterns = ws.store(
            pattern_stats.where(is_confident).select("pattern", score.alias("score")),
            "patterns",
        )
        if (total := confident_patterns.agg(F.sum("score")).first()[0]) == prev_total:
            break
        instance_scores = (
            graph.join(confident_patterns, "pattern")
            .select("instance", "score")
            .union(seeds)
        )
        trusted = ws.store(
            instance_scores.groupBy("instance").agg(F.max("score").alias("score")),
            "trusted",
        )
        prev_total = total
    return trusted


def _drop_nested_identifiers(mentions: DataFrame) -> DataFrame:
    """Drop identifiers that are fully contained in another mention."""
    is_identifier = col("kind") == IDENTIFIER
    span_window = Window.partitionBy(*DOC_KEY).orderBy(
        "start", desc("end"), is_identifier, desc("confidence")
    )
    max_prev_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    mentions = mentions.withColumn("reach", coalesce(max_prev_end, lit(0)))
    return mentions.where(~is_identifier | (col("end") > col("reach"))).drop("reach")


def _with_spans(docs: DataFrame, settings: BootstrapSettings) -> DataFrame:
    """Return packed rows with sorted ``spans``. ``covered_to`` is the maximum byte end of the preceding spans."""
    with workspace(docs.sparkSession, "pii") as ws:
        mentions = find_mentions(docs, settings.seed_patterns).withColumn(
            "instance", _instance_key(settings)
        )
        mentions = ws.store(mentions, "mentions")
        trusted = mentions.join(
            _find_trusted_instances(docs, mentions, settings, ws), "instance"
        )
        trusted = trusted.replace(CUED, IDENTIFIER, ["kind"]).withColumn(
            "confidence", col("score") / _MAX_CONFIDENCE
        )
        trusted = _drop_nested_identifiers(trusted)
        kind_order = array_position(lit(list(KINDS)), col("kind"))
        preceding_window = (
            Window.partitionBy(*DOC_KEY)
            .orderBy("start", "order", "end")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        trusted = trusted.withColumns(
            {"order": kind_order, "byte_end": col("byte_start") + octet_length("value")}
        )
        trusted = trusted.withColumn(
            "covered_to", coalesce(F.max("byte_end").over(preceding_window), lit(0))
        )
        span = struct(
            "start",
            "order",
            "end",
            "kind",
            "confidence",
            "byte_start",
            "byte_end",
            "covered_to",
        )
        spans = keep(
            trusted.groupBy(*DOC_KEY).agg(
                array_sort(collect_list(span)).alias("spans")
            ),
            "pii-spans",
        )
    return bloom_left_join(pack_keyed_rows(docs), spans, DOC_KEY).withColumn(
        "spans", coalesce("spans", array())
    )


def find_personal_data(
    docs: DataFrame, settings: BootstrapSettings = BootstrapSettings()
) -> DataFrame:
    """Add ``pii_spans`` with the ``kind``, ``start``, ``end`` and ``confidence`` of each detection.

    Offsets are in code points and ends are exclusive. Spans are sorted by start, then by their order
    in ``KINDS``. Base-kind spans are the leftmost matches of each format that pass its validation,
    and may overlap spans of another kind. An ``identifier`` overlaps one only when the value after
    a seed pattern extends beyond it. Null or empty text has no spans. Without seed instances, only
    the seed patterns produce detections.
    """

    def to_public_span(span: Column) -> Column:
        return struct(
            *(span[name].alias(name) for name in ("kind", "start", "end", "confidence"))
        )

    return unpack_rows(
        _with_spans(docs, settings), pii_spans=transform("spans", to_public_span)
    )


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a placeholder. Slicing by byte offset avoids rescanning the text for each span."""

    def redact_bytes(text_bytes: Column) -> Column:
        def slice_bytes(start: Column, end: Column) -> Column:
            return substr(
                text_bytes, (start + 1).cast("int"), (end - start).cast("int")
            ).cast("string")

        def redact_span(span: Column) -> Column:
            gap = slice_bytes(span["covered_to"], span["byte_start"])
            placeholder = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(
                span["byte_start"] >= span["covered_to"], concat(gap, placeholder)
            )

        suffix = slice_bytes(array_max(spans["byte_end"]), length(text_bytes))
        return concat(array_join(transform(spans, redact_span), ""), suffix)

    return transform(array(make_valid_utf8(text).cast("binary")), redact_bytes)[0]


def redact_personal_data(
    docs: DataFrame, settings: BootstrapSettings = BootstrapSettings()
) -> DataFrame:
    """Replace each PII span with a placeholder such as ``[EMAIL]``, preserving the rows and columns of ``docs``.

    Overlapping spans share the first span's placeholder. Texts without PII, including nulls, are unchanged.
    """
    text = when(
        size("spans") > 0, _redact_spans(col("row.text"), col("spans"))
    ).otherwise(col("row.text"))
    return unpack_rows(
        replace_text(
            _with_spans(docs, settings).withColumn("redacted", text), col("redacted")
        )
    )
