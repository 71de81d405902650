"""Complaint topics: clusters of words that co-occur in negative reviews.

Most words in a negative review are unrelated to the complaint, so only words that are significantly
overrepresented in negative reviews are kept. Two such words are linked if they co-occur in a large share
of their reviews, well above chance, and each connected component forms a topic. The words for even a
rare defect occur together and seldom apart, so it is detected alongside the common complaints.

All statistics derive from exact counts, so the topics do not depend on partitioning or row order.
"""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    array_remove,
    asc,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    ln,
    monotonically_increasing_id,
    signum,
    sort_array,
    struct,
    try_divide,
)

from starsift.frames import create_empty_df
from starsift.model.classifier import DEFAULT_SETTINGS, ModelSettings
from starsift.operators.components import connected_components
from starsift.operators.ordering import first_per_key, number_rows, top_rows_per_group
from starsift.session import checkpoint_dataframe

NO_TOPIC = 0


@dataclass(frozen=True)
class TopicThresholds:
    """Thresholds for selecting complaint words, co-occurrence edges and each topic's products."""

    min_reviews: int = 3
    min_lift: float = 2.0
    # Minimum G statistic against the null hypothesis of equal usage. One word in 10,000 exceeds 15 by chance.
    min_evidence: float = 15.0
    # Minimum Jaccard similarity of two linked words' reviews, and minimum lift of their co-occurrence.
    min_overlap: float = 0.2
    min_pair_lift: float = 1.5


def _signed_g_statistic(
    successes: Column, trials: Column, base_rate: Column | float
) -> Column:
    """Compute the G statistic of ``successes`` in ``trials`` against ``base_rate``; negative if below the expected count."""

    def term(observed: Column, expected: Column) -> Column:
        return coalesce(observed * ln(try_divide(observed, expected)), lit(0.0))

    expected = trials * base_rate
    return (
        2
        * signum(successes - expected)
        * (term(successes, expected) + term(trials - successes, trials - expected))
    )


def _find_complaint_words(
    review_words: DataFrame, n_negative: int, n_other: int, thresholds: TopicThresholds
) -> DataFrame:
    """Return each ``word`` that meets the thresholds, with its negative review count ``n``."""
    if not n_negative:
        return create_empty_df(review_words.sparkSession, "word string, n bigint")
    word_counts = (
        review_words.select("negative", explode("words").alias("word"))
        .groupBy("word")
        .agg(count_if("negative").alias("n"), count("*").alias("n_all"))
    )
    negative_count = col("n")
    other_count = col("n_all") - col("n")
    scored = word_counts.withColumn(
        "evidence",
        _signed_g_statistic(
            negative_count, col("n_all"), n_negative / (n_negative + n_other)
        ),
    )
    significant = scored.where(
        (negative_count >= thresholds.min_reviews)
        & (negative_count / n_negative * n_other >= thresholds.min_lift * other_count)
        & (col("evidence") >= thresholds.min_evidence)
    )
    return checkpoint_dataframe(significant.select("word", "n"))


def _find_cooccurrence_edges(
    mentions: DataFrame,
    complaint_words: DataFrame,
    n_negative: int,
    thresholds: TopicThresholds,
) -> DataFrame:
    """Return the word pairs (``left``, ``right``) that meet the co-occurrence thresholds, with their ``lift``."""
    left_words = mentions.select(explode("words").alias("left"), "words")
    pairs = left_words.select("left", explode("words").alias("right")).where(
        "left < right"
    )
    pair_counts = (
        pairs.groupBy("left", "right")
        .count()
        .where(col("count") >= thresholds.min_reviews)
    )
    for side in ("left", "right"):
        pair_counts = pair_counts.join(complaint_words.toDF(side, f"n_{side}"), side)
    n_both = col("count")
    n_left = col("n_left")
    n_right = col("n_right")
    edges = pair_counts.withColumn(
        "lift", n_both / n_left / n_right * n_negative
    ).where(
        (col("lift") >= thresholds.min_pair_lift)
        & (n_both >= thresholds.min_overlap * (n_left + n_right - n_both))
    )
    return checkpoint_dataframe(edges.select("left", "right", "lift"))


def _cluster_topic_words(complaint_words: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each word's ``topic_no``: its connected component, numbered by descending cohesion."""
    components = connected_components(
        edges, lambda df, _: checkpoint_dataframe(df)
    ).withColumnRenamed("node", "word")
    # Round to integers so that the sum does not depend on aggregation order.
    edge_weight = F.round(1e6 * ln("lift")).cast("long")
    cohesion = edges.groupBy(col("left").alias("word")).agg(
        F.sum(edge_weight).alias("cohesion")
    )
    word_components = (
        complaint_words.join(components, "word", "left")
        .join(cohesion, "word", "left")
        .fillna({"cohesion": 0})
    )
    word_components = checkpoint_dataframe(
        word_components.withColumn("component", coalesce("component", "word"))
    )
    component_stats = word_components.groupBy("component").agg(
        F.sum("cohesion").alias("cohesion"),
        F.max("n").alias("n"),
        F.min("word").alias("word"),
        count("*").alias("n_words"),
    )
    ranked = number_rows(component_stats, [desc("cohesion"), desc("n"), asc("word")])
    topic_numbers = ranked.select(
        "component", "n_words", (col("seq_no") + 1).cast("int").alias("topic_no")
    )
    return word_components.join(topic_numbers, "component").select(
        "word", "n", "topic_no", "n_words"
    )


def assign_topics(
    corpus: DataFrame,
    settings: ModelSettings = DEFAULT_SETTINGS,
    thresholds: TopicThresholds = TopicThresholds(),
) -> DataFrame:
    """Return each negative review's 1-based ``topic_no``, its complaint ``words``, and those in its topic (``own_words``).

    A review is assigned to the topic whose words in it have the highest total IDF, or to ``NO_TOPIC`` if
    it has no complaint words. ``n_words`` is the number of words in that topic.
    """
    tokenized = PipelineModel(settings.text_steps()[:2]).transform(corpus)
    words = array_remove(array_distinct("kept_tokens"), "").alias("words")
    review_words = tokenized.select(
        "review_id", "product_id", (col("label") == 0).alias("negative"), words
    )
    n_negative, n_all = review_words.agg(count_if("negative"), count("*")).first()
    complaint_words = _find_complaint_words(
        review_words, n_negative, n_all - n_negative, thresholds
    )

    negatives = checkpoint_dataframe(
        review_words.where("negative").withColumn(
            "row_no", monotonically_increasing_id()
        )
    )
    matched_words = negatives.select("row_no", explode("words").alias("word")).join(
        complaint_words, "word", "left_semi"
    )
    mentions = checkpoint_dataframe(
        matched_words.groupBy("row_no").agg(
            sort_array(collect_list("word")).alias("words")
        )
    )
    topic_words = checkpoint_dataframe(
        _cluster_topic_words(
            complaint_words,
            _find_cooccurrence_edges(mentions, complaint_words, n_negative, thresholds),
        )
    )

    idf_weight = F.round(1000 * ln((n_negative + 1) / col("n"))).cast("long")
    topic_mentions = mentions.select("row_no", explode("words").alias("word")).join(
        topic_words, "word"
    )
    topic_scores = topic_mentions.groupBy("row_no", "topic_no", "n_words").agg(
        F.sum(idf_weight).alias("weight"),
        sort_array(collect_list("word")).alias("own_words"),
    )
    best_topics = first_per_key(
        topic_scores, ["row_no"], [-col("weight"), col("topic_no")]
    )
    return (
        negatives.drop("words")
        .join(mentions, "row_no", "left")
        .join(best_topics, "row_no", "left")
        .select(
            "review_id",
            "product_id",
            coalesce("words", array()).alias("words"),
            coalesce("topic_no", lit(NO_TOPIC)).alias("topic_no"),
            coalesce("own_words", array()).alias("own_words"),
            coalesce("n_words", lit(0)).alias("n_words"),
        )
    )


def _score_topic_items(
    mentions: DataFrame,
    topic_sizes: DataFrame,
    thresholds: TopicThresholds,
    item_col: str,
    *extra_cols: str,
) -> DataFrame:
    """Score each topic's items by the ``evidence`` (signed G statistic) that they are overrepresented in that topic."""
    counts = mentions.groupBy("topic_no", item_col, *extra_cols).agg(
        count("*").alias("n")
    )
    with_totals = counts.withColumn(
        "n_all", F.sum("n").over(Window.partitionBy(item_col))
    ).join(topic_sizes, "topic_no")
    evidence = F.round(_signed_g_statistic(col("n"), col("n_all"), col("share")), 6)
    return with_totals.withColumn("evidence", evidence).where(
        col("n") >= thresholds.min_reviews
    )


def _format_top_items(scored_items: DataFrame, item_col: str, limit: int) -> DataFrame:
    """Return each topic's top ``limit`` items by evidence as a comma-separated string."""
    ranked = top_rows_per_group(
        scored_items,
        "topic_no",
        [desc("evidence"), desc("n"), asc(item_col)],
        limit,
        "rank_no",
    )
    sorted_items = sort_array(collect_list(struct("rank_no", item_col)))[item_col]
    return ranked.groupBy("topic_no").agg(array_join(sorted_items, ", "))


def summarize_complaint_topics(
    corpus: DataFrame,
    topics: int | None = None,
    max_words: int = 8,
    products: int = 5,
    settings: ModelSettings = DEFAULT_SETTINGS,
    thresholds: TopicThresholds = TopicThresholds(),
) -> DataFrame:
    """Return one row per topic with its review count and its most distinctive words and products.

    ``top_words`` are among the ``n_words`` that define the topic, while ``other_words`` only co-occur with
    them. ``kind`` is ``linked words``, ``single word`` (which may not be a distinct complaint) or
    ``unassigned``. ``topics`` filters out rows with a higher ``topic_no`` without affecting the others.
    """
    assignments = checkpoint_dataframe(assign_topics(corpus, settings, thresholds))
    topic_sizes = assignments.groupBy("topic_no", "n_words").agg(
        count("*").alias("n_reviews")
    )
    report = topic_sizes = topic_sizes.withColumn(
        "share", col("n_reviews") / assignments.count()
    )
    mentions = assignments.select(
        "topic_no", "own_words", explode("words").alias("word")
    )
    mentions = mentions.withColumn("own", array_contains("own_words", col("word")))
    scored_words = checkpoint_dataframe(
        _score_topic_items(mentions, topic_sizes, thresholds, "word", "own")
    )
    top_items_by_column = {
        "top_words": _format_top_items(scored_words.where("own"), "word", max_words),
        "top_products": _format_top_items(
            _score_topic_items(assignments, topic_sizes, thresholds, "product_id"),
            "product_id",
            products,
        ),
        "other_words": _format_top_items(
            scored_words.where("NOT own AND evidence > 0"), "word", max_words
        ),
    }
    for name, top_items in top_items_by_column.items():
        report = report.join(top_items.toDF("topic_no", name), "topic_no", "left")
    kind = expr(
        "CASE n_words WHEN 0 THEN 'unassigned' WHEN 1 THEN 'single word' ELSE 'linked words' END AS kind"
    )
    report = report.select(
        "topic_no", "n_reviews", "share", *top_items_by_column, "n_words", kind
    )
    return report if topics is None else report.where(col("topic_no") <= topics)
