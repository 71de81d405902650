"""URL filtering with listed rules first, then association rules mined from labelled URLs.

FP-growth finds the sets of URL tokens that frequently occur with one verdict. Rules that meet the
support and confidence thresholds, and are more confident than their subsets, go into an inverted
index keyed by their rarest token. A URL is only compared with the rules indexed under its own tokens.

FP-growth enumerates every subset of a frequent basket, so ten URLs that share forty tokens would be
intractable. Such long URLs are excluded from it, and their itemsets are grown one token at a time
instead, as long as another token can still change a verdict. All candidate itemsets are then counted
over all labelled URLs, so the rules do not depend on the length cutoff.
"""

from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_max,
    array_min,
    array_remove,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    create_map,
    desc,
    explode,
    greatest,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    row_number,
    split,
    startswith,
    struct,
    substring_index,
    transform,
    when,
)

from starsift.frames import create_empty_df
from starsift.llm.rows import (
    ascii_lower,
    broadcast_if_small,
    join_skewed_aggregate,
    null_to_empty,
    pack_rows,
    unpack_rows,
)
from starsift.llm.storage import Workspace, keep, workspace
from starsift.session import cached

ALLOW, BLOCK = "allow", "block"

LISTED_RULES_SCHEMA = "host string, path string, verdict string"
MINED_RULES_SCHEMA = "tokens array<string>, verdict string, confidence double, support long, rarest string"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"

# Prefix of the verdict item in a labelled URL's basket. It sorts before every token.
_VERDICT_ITEM = "="


@dataclass(frozen=True)
class MiningThresholds:
    """Rule mining thresholds. Every rule needs ``min_urls``; multi-token rules also need the fraction ``min_support``."""

    min_support: float = 0.001
    min_urls: int = 10
    min_confidence: float = 0.7
    # Maximum number of tokens in a rule.
    rule_tokens: int = 3
    # URLs with more frequent tokens than this bypass FP-growth. Affects performance only, never the rules.
    basket_tokens: int = 10


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if there is none."""
    return ascii_lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)


def url_tokens(url: Column) -> Column:
    """Return the distinct words of a URL, each prefixed with its component: ``host``, ``path`` or ``query``.

    Numbers are excluded because they identify individual pages.
    """

    def tokenize(component: str, text: Column) -> Column:
        words = regexp_extract_all(lower(text), lit(r"\p{L}+"), 0)
        return transform(words, lambda word: concat(lit(f"{component}:"), word))

    query = regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    return array_distinct(
        concat(
            tokenize("host", url_host(url)),
            tokenize("path", url_path(url)),
            tokenize("query", query),
        )
    )


def _join_on_token_subset(df: DataFrame, index: DataFrame) -> DataFrame:
    """Join each row to the index entries whose ``tokens`` are a subset of its ``has``, using ``rarest`` as the join key."""
    lookups = df.withColumn("rarest", explode("has"))
    return lookups.join(index, "rarest").where(
        F.size(array_except("tokens", "has")) == 0
    )


def _explode_subsets(itemsets: DataFrame) -> DataFrame:
    """Explode each itemset into one row per subset (``part``) with one token removed."""
    return itemsets.withColumn(
        "part",
        explode(transform("tokens", lambda token: array_remove("tokens", token))),
    )


def _majority_support() -> Column:
    """Return the number of URLs that have the majority verdict."""
    return greatest("n_blocked", col("urls") - col("n_blocked"))


def _count_verdicts(examples: DataFrame, min_count: float, *keys: str) -> DataFrame:
    """Count ``urls`` and ``n_blocked`` per key, keeping keys whose majority verdict has at least ``min_count`` examples."""
    counts = examples.groupBy(*keys).agg(
        count("*").alias("urls"), count_if("blocked").alias("n_blocked")
    )
    return counts.where(_majority_support() >= min_count)


def _to_singleton_itemsets(token_counts: DataFrame) -> DataFrame:
    """Convert per-token counts to counts of single-token itemsets."""
    return token_counts.select(
        array("token").alias("tokens"),
        col("token").alias("rarest"),
        "urls",
        "n_blocked",
    )


def _mine_frequent_itemsets(
    examples: DataFrame, min_count: float, max_rule_tokens: int, work: Workspace
) -> DataFrame:
    """Run FP-growth to find sets of two or more ``tokens`` that occur with one verdict in at least ``min_count`` examples."""
    verdict = concat(lit(_VERDICT_ITEM), when(col("blocked"), BLOCK).otherwise(ALLOW))
    with cached(
        examples.select(array_append("has", verdict).alias("items"))
    ) as baskets:
        if (total := baskets.count()) < min_count:
            return create_empty_df(examples.sparkSession, "tokens array<string>")
        itemsets = (
            FPGrowth(itemsCol="items", minSupport=(min_count - 1e-6) / total)
            .fit(baskets)
            .freqItemsets
        )
        is_candidate = array_min("items").startswith(_VERDICT_ITEM) & F.size(
            "items"
        ).between(3, max_rule_tokens + 1)
        tokens = F.slice(array_sort("items"), 2, max_rule_tokens).alias("tokens")
        return work.store(itemsets.where(is_candidate).select(tokens), "combinations")


def _find_extendable_itemsets(itemset_counts: DataFrame, size: int) -> DataFrame:
    """Return the itemsets of ``size`` tokens that an additional token could improve.

    An itemset qualifies if its URLs include both verdicts and no subset matches exactly the same URLs.
    """
    candidates = itemset_counts.where(
        (F.size("tokens") == size) & col("n_blocked").between(1, col("urls") - 1)
    )
    redundant = _explode_subsets(candidates).join(
        itemset_counts.selectExpr("tokens AS part", "urls"), ["part", "urls"]
    )
    return candidates.join(redundant, "tokens", "left_anti").select("tokens", "rarest")


def _count_candidate_itemsets(
    examples: DataFrame,
    frequent_tokens: DataFrame,
    min_count: float,
    thresholds: MiningThresholds,
    work: Workspace,
) -> DataFrame:
    """Return ``tokens``, ``rarest``, ``urls`` and ``n_blocked`` for every itemset that could become a rule."""

    def count_itemsets(itemsets: DataFrame) -> DataFrame:
        itemset_tokens = (
            itemsets.distinct()
            .withColumn("token", explode("tokens"))
            .join(frequent_tokens, "token")
        )
        index = itemset_tokens.groupBy("tokens").agg(
            F.min(struct("urls", "token"))["token"].alias("rarest")
        )
        matches = _join_on_token_subset(
            examples, broadcast_if_small(work.store(index, "index"))
        )
        return work.store(
            _count_verdicts(matches, min_count, "tokens", "rarest"), "tallies"
        )

    is_long = F.size("has") > thresholds.basket_tokens
    long_examples = examples.where(is_long)
    singletons = _to_singleton_itemsets(frequent_tokens)
    counts = singletons.union(
        count_itemsets(
            _mine_frequent_itemsets(
                examples.where(~is_long), min_count, thresholds.rule_tokens, work
            )
        )
    )
    for size in () if long_examples.isEmpty() else range(1, thresholds.rule_tokens):
        cooccurrences = _join_on_token_subset(
            long_examples, _find_extendable_itemsets(counts, size)
        ).select("tokens", explode("has").alias("token"))
        extended = cooccurrences.where(col("token") > array_max("tokens")).select(
            array_append("tokens", col("token"))
        )
        counts = counts.union(
            count_itemsets(extended.toDF("tokens").join(counts, "tokens", "left_anti"))
        )
    return counts


def _select_confident_rules(
    itemset_counts: DataFrame, min_count: Column, min_confidence: float
) -> DataFrame:
    """Return the rules (``MINED_RULES_SCHEMA``) that meet the thresholds and are more confident than every sub-rule one token shorter."""
    support_by_verdict = create_map(
        lit(BLOCK), col("n_blocked"), lit(ALLOW), col("urls") - col("n_blocked")
    )
    rules = itemset_counts.select(
        "*", explode(support_by_verdict).alias("verdict", "support")
    )
    rules = rules.selectExpr(
        "tokens", "verdict", "support / urls AS confidence", "support", "rarest"
    )
    rules = rules.where(
        (col("support") >= min_count) & (col("confidence") >= min_confidence)
    )
    subrules = rules.selectExpr(
        "tokens AS part", "verdict", "confidence AS part_confidence"
    )
    redundant = (
        _explode_subsets(rules)
        .join(subrules, ["part", "verdict"])
        .where("part_confidence >= confidence")
    )
    return rules.join(redundant, ["tokens", "verdict"], "left_anti")


def mine_url_rules(
    labelled_urls: DataFrame, thresholds: MiningThresholds = MiningThresholds()
) -> DataFrame:
    """Mine rules (``MINED_RULES_SCHEMA``) from a table of ``url`` and ``blocked``, using all tokens of all URLs.

    Rows are deduplicated, so a URL counts once per verdict. Rows with a null in either column are
    ignored, and too few labels produce no rules.
    """
    with workspace(labelled_urls.sparkSession, "url-mining") as work:
        deduplicated = (
            labelled_urls.select(
                col("url").cast("string"), col("blocked").cast("boolean")
            )
            .dropna()
            .distinct()
        )
        deduplicated = work.store(deduplicated, "labelled")
        min_singleton_count = max(thresholds.min_urls, 1)
        min_count = max(
            min_singleton_count, thresholds.min_support * deduplicated.count()
        )

        tokens = deduplicated.withColumn("token", explode(url_tokens(col("url"))))
        token_counts = work.store(
            _count_verdicts(tokens, min_singleton_count, "token"), "tokens"
        )
        frequent_tokens = token_counts.where(_majority_support() >= min_count)
        filtered_tokens = tokens.join(
            broadcast_if_small(frequent_tokens), "token", "left_semi"
        )
        examples = (
            filtered_tokens.groupBy("url", "blocked")
            .agg(collect_list("token").alias("has"))
            .drop("url")
        )

        itemset_counts = _count_candidate_itemsets(
            work.store(examples, "examples"),
            frequent_tokens,
            min_count,
            thresholds,
            work,
        )
        itemset_counts = itemset_counts.union(
            _to_singleton_itemsets(token_counts.where(_majority_support() < min_count))
        )
        required_count = when(F.size("tokens") == 1, min_singleton_count).otherwise(
            min_count
        )
        return keep(
            _select_confident_rules(
                itemset_counts, required_count, thresholds.min_confidence
            ),
            "url-rules",
        )


def _select_best_match(
    matches: DataFrame, columns: list[Column], order_by: list[Column]
) -> DataFrame:
    is_first = row_number().over(Window.partitionBy("url").orderBy(*order_by)) == 1
    return matches.withColumn("first", is_first).where("first").select("url", *columns)


def _match_listed_rules(urls: DataFrame, listed_rules: DataFrame) -> DataFrame:
    """Return each URL's longest matching listed rule. Host suffixes are only generated up to the most labels in any rule."""
    rules = listed_rules.dropna(subset=["host", "verdict"]).select(
        ascii_lower(col("host")).alias("suffix"),
        null_to_empty("path").alias("prefix"),
        "verdict",
    )
    max_labels = rules.agg(F.max(F.size(split("suffix", r"\.")))).first()[0] or 1
    host = url_host(col("url"))
    suffixes = array_distinct(
        array(*(substring_index(host, ".", -n) for n in range(1, max_labels + 1)))
    )
    candidates = urls.select(
        "url", url_path(col("url")).alias("path"), explode(suffixes).alias("suffix")
    )
    matches = candidates.join(rules, "suffix").where(startswith("path", "prefix"))
    rule = concat("suffix", "prefix")
    columns = [rule.alias("rule"), col("verdict").alias("listed_verdict")]
    return _select_best_match(
        matches, columns, [length(rule).desc(), desc("verdict"), rule]
    )


def _match_mined_rules(urls: DataFrame, mined_rules: DataFrame) -> DataFrame:
    """Return, for each URL, the most confident mined rule whose tokens all occur in it."""
    matches = _join_on_token_subset(
        urls.select("url", url_tokens(col("url")).alias("has")),
        broadcast_if_small(mined_rules),
    )
    rule = struct("tokens", "verdict", "confidence").alias("mined_rule")
    return _select_best_match(
        matches,
        [rule],
        [desc("confidence"), desc("support"), desc("verdict"), col("tokens")],
    )


def judge_urls(
    pages: DataFrame, listed_rules: DataFrame, mined_rules: DataFrame
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``mined_rule`` and ``verdict`` based on the ``url`` column.

    ``listed_rules`` follows ``LISTED_RULES_SCHEMA``. A listed rule matches its host and all subdomains
    if its path is a prefix of the URL's path. The longest match is applied and reported in ``rule``.
    If none matches, the most confident mined rule applies; failing that, the URL is allowed. Ties
    resolve to block. A null URL, or one without ``://``, has an empty host and path. Each distinct
    URL is evaluated once.
    """
    rows = pack_rows(pages, url=null_to_empty("url"))
    urls = rows.select("url").distinct()
    matches = _match_listed_rules(urls, listed_rules).join(
        _match_mined_rules(urls, mined_rules), "url", "full"
    )
    return unpack_rows(
        join_skewed_aggregate(rows, matches, "url", "left"),
        host=url_host(col("url")),
        path=url_path(col("url")),
        rule=col("rule"),
        mined_rule=col("mined_rule"),
        verdict=coalesce("listed_verdict", "mined_rule.verdict", lit(ALLOW)),
    )
