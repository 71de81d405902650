"""Mix sources to target weights with a low-discrepancy schedule, using DataFrame operations.

1. The budget is allocated to sources by weight. A source that would need too many epochs is capped,
   and the excess is redistributed among the others.
2. Each source's documents are reshuffled for every epoch, concatenated, and split into blocks with
   a fixed word count until the source's target is reached.
3. The unit interval is divided among the sources by cumulative block count. Each point of the van der
   Corput sequence assigns the next slot to the source whose range contains it. Every source therefore gets
   exactly one slot per block, and the first n slots match the proportions to within about log2(n), not sqrt(n).
4. Each source's slots are ranked, and the slot with rank r is joined to that source's block r.

Ranks and offsets are computed with range-partitioned sorts, so a very large source causes no skew, and neither
documents nor sources are collected to the driver. Planning reads the text to count words but never shuffles it.
"""

import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    collect_list,
    conv,
    count,
    desc,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    lpad,
    monotonically_increasing_id,
    regexp_extract_all,
    reverse,
    sequence,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)

from starsift.functions.draws import DEFAULT_SEED
from starsift.llm.rows import (
    DOC_KEY,
    WHITE_SPACE,
    broadcast_if_small,
    add_codegen_barrier,
    pack_keyed_rows,
    select_keyed_texts,
    null_to_empty,
)
from starsift.llm.storage import keep, workspace
from starsift.operators.ordering import with_running_totals

Materializer = Callable[[DataFrame, str], DataFrame]

_WORD_PATTERN = f"[^{WHITE_SPACE}]+"
# Running totals are computed within buckets of 2 ** 20 rows, then carried over from each bucket to the next.
_STRETCH_BITS = 20
_MIN_BINS = 4096


@dataclass(frozen=True)
class MixSettings:
    """Mix parameters. ``budget`` is a multiple of the corpus size, and no word is used more than ``max_epochs`` times."""

    budget: float = 1.0
    max_epochs: int = 3
    block_words: int = 2048
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if not self.budget >= 0 or self.max_epochs < 1 or self.block_words < 1:
            raise ValueError(
                "the budget must not be negative, and epochs and blocks must be at least 1"
            )


@dataclass(frozen=True)
class MixPlan:
    """The materialized tables of a planned mix.

    ``sources`` has one row per ``source``, with its ``weight``, ``source_size`` and ``target``. ``pieces`` is
    the schedule: each row places ``n_words`` words of a document, starting at ``first_word``, at ``offset``
    in the block for ``slot``. Slots are numbered consecutively from 0, and only a source's last block may be partial.
    """

    sized: DataFrame
    sources: DataFrame
    pieces: DataFrame

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and words ``taken`` per input row."""
        words_taken = self.pieces.groupBy("row_no").agg(F.sum("n_words").alias("taken"))
        return _join_sources(
            self.sized.join(words_taken, "row_no", "left"), self.sources
        ).select(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            coalesce("taken", lit(0)).alias("taken"),
        )

    def blocks(self, docs: DataFrame) -> DataFrame:
        """Build the mix from the planned ``docs``: one row per ``slot``, with ``source``, ``doc_ids`` and ``text``.

        Words are joined with a space, and segments from different documents with a newline.
        """
        segment = struct("slot", "offset", "source", "doc_id", "first_word", "n_words")
        segments_by_doc = self.pieces.groupBy("row_no", *DOC_KEY).agg(
            collect_list(segment).alias("pieces")
        )
        texts = select_keyed_texts(docs).dropDuplicates(DOC_KEY).hint("rebalance")
        tokenized = add_codegen_barrier(
            segments_by_doc.join(texts, DOC_KEY).select(
                "pieces", _split_words(col("text")).alias("words")
            )
        )
        segment_words = F.slice(
            "words", (col("first_word") + 1).cast("int"), col("n_words").cast("int")
        )
        segments = tokenized.select("words", inline("pieces")).withColumn(
            "text", array_join(segment_words, " ")
        )
        sorted_segments = array_sort(
            collect_list(struct("offset", "doc_id", "text"))
        ).alias("parts")
        return (
            segments.groupBy("slot", "source")
            .agg(sorted_segments)
            .select(
                "slot",
                "source",
                col("parts.doc_id").alias("doc_ids"),
                array_join("parts.text", "\n").alias("text"),
            )
        )


def _split_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(_WORD_PATTERN), 0)


def _int_div(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _join_sources(df: DataFrame, sources: DataFrame, how: str = "inner") -> DataFrame:
    """Null-safe join on ``source``. If ``sources`` is too large to broadcast, Spark shuffles it and splits skewed keys."""
    lookup = broadcast_if_small(sources.withColumnRenamed("source", "its_source"))
    return df.join(lookup, col("source").eqNullSafe(col("its_source")), how).drop(
        "its_source"
    )


def _with_prefix_sums(
    df: DataFrame,
    order_by: Sequence[Column | str],
    materialize: Materializer,
    **summands: Column,
) -> DataFrame:
    """Add one column per summand with its exclusive prefix sum over the rows sorted by ``order_by``."""
    value_cols = {f"own_{name}": summand for name, summand in summands.items()}
    sorted_df = materialize(
        df.orderBy(*order_by).withColumns(
            {**value_cols, "place": monotonically_increasing_id()}
        ),
        "sorted",
    )
    totals = with_running_totals(
        sorted_df,
        "place",
        shiftright("place", _STRETCH_BITS),
        dict(zip(summands, value_cols)),
    )
    return totals.select(
        *df.columns,
        *((col(name) - col(f"own_{name}")).alias(name) for name in summands),
    )


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` to the sources round-robin, in code-point order with nulls last."""
    sources = docs.select(col("source").cast("string")).distinct()
    ranked = _with_prefix_sums(sources, [asc_nulls_last("source")], keep, rank=lit(1))
    weight = get(
        lit([float(value) for value in cycle]), (col("rank") % len(cycle)).cast("int")
    )
    return ranked.select("source", weight.alias("weight"))


def _compute_targets(
    doc_sizes: DataFrame,
    weights: DataFrame,
    settings: MixSettings,
    materialize: Materializer,
) -> DataFrame:
    """Compute each source's ``target`` by water-filling: its weight times a common level, limited to its cap.

    Sources reach their caps in order of cap / weight. Assuming that exactly the sources before a given one
    are capped yields a lower bound on the level, which is exact for the first uncapped source.
    The level is therefore the maximum of these candidates, and no iterative redistribution is needed.
    """
    weight = col("weight").cast("double")
    valid_weights = weights.where(weight.between(0, sys.float_info.max)).groupBy(
        col("source").cast("string").alias("source")
    )
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = _join_sources(
        source_sizes,
        materialize(valid_weights.agg(F.max(weight).alias("weight")), "weights"),
        "left",
    )
    weighted = weighted.fillna({"weight": 0.0}).withColumn(
        "cap", col("source_size") * settings.max_epochs
    )
    sources = materialize(weighted, "sources")

    cap_ratio_desc = [desc(col("cap") / weight), "source"]
    ranked = _with_prefix_sums(
        sources.where(weight > 0),
        cap_ratio_desc,
        materialize,
        later_weight=weight,
        later_cap=col("cap"),
    )
    budget = sources.agg(F.sum("source_size") * float(settings.budget)).scalar()
    earlier_cap = (
        sources.where(weight > 0).agg(F.sum("cap")).scalar()
        - col("later_cap")
        - col("cap")
    )
    candidate_levels = ranked.select(
        ((budget - earlier_cap) / (col("later_weight") + weight)).alias("level")
    )
    level = candidate_levels.agg(F.max("level")).first()[0] or 0.0
    return sources.withColumn(
        "target", least(weight * level, col("cap").cast("double"))
    ).drop("cap")


def _compute_source_layout(
    targets: DataFrame, settings: MixSettings, materialize: Materializer
) -> DataFrame:
    """Add each source's word ``quota``, ``epochs`` and ``n_blocks``, and its starting block and word offsets."""
    quota = F.round("target").cast("long")
    source_size = col("source_size")
    block_size = settings.block_words
    quotas = targets.withColumns(
        {
            "quota": quota,
            "epochs": when(
                quota > 0, _int_div(quota + source_size - 1, source_size)
            ).otherwise(0),
            "n_blocks": _int_div(quota + block_size - 1, block_size),
        }
    )
    return _with_prefix_sums(
        quotas,
        ["source"],
        materialize,
        first_block=col("n_blocks"),
        words_before=col("epochs") * source_size,
    )


def _assign_slots(sources: DataFrame, materialize: Materializer) -> DataFrame:
    """Map each ``slot`` to a ``block``. Blocks are numbered globally across all sources.

    The unit interval is divided into 2 ** k cells, so the first 2 ** k van der Corput points hit each cell
    exactly once. A source owns one cell per block, and points that fall in unused cells are skipped.
    """
    n_blocks, n_sources = sources.agg(
        coalesce(F.sum("n_blocks"), lit(0)), count("*")
    ).first()
    n_bits = max(n_blocks - 1, 1).bit_length()
    bit_reversed = conv(reverse(lpad(F.bin("id"), n_bits, "0")), 2, 10).cast("long")
    points = sources.sparkSession.range(2**n_bits).select(
        "id", bit_reversed.alias("cell"), lit(1).alias("one")
    )
    points = points.where(col("cell") < n_blocks)
    numbered = with_running_totals(
        points, "id", shiftright("id", _STRETCH_BITS), {"slots": "one"}
    )

    # Binned range join: with about as many bins as sources, the cost is linear in points and sources.
    bin_width = n_blocks // max(n_sources, _MIN_BINS) + 1
    first_block = col("first_block")
    last_block = col("first_block") + col("n_blocks") - 1
    bins = sources.select(
        first_block,
        "n_blocks",
        explode(
            sequence(_int_div(first_block, bin_width), _int_div(last_block, bin_width))
        ).alias("bin"),
    )
    candidates = numbered.withColumn("bin", _int_div(col("cell"), bin_width)).join(
        broadcast_if_small(bins), "bin"
    )
    source_slots = candidates.where(
        col("cell").between(first_block, last_block)
    ).select(first_block, (col("slots") - 1).alias("slot"))
    return _with_prefix_sums(
        source_slots, [first_block, "slot"], materialize, block=lit(1)
    ).select("slot", "block")


def _split_into_blocks(
    doc_sizes: DataFrame,
    sources: DataFrame,
    settings: MixSettings,
    materialize: Materializer,
) -> DataFrame:
    """Return the document segments that make up each ``block``."""
    quotas = sources.select("source", "quota", "epochs", "first_block", "words_before")
    doc_epochs = _join_sources(doc_sizes.where("size > 0"), quotas)
    doc_epochs = doc_epochs.withColumn(
        "epoch", explode(sequence(lit(0), col("epochs") - 1))
    )
    shuffle_order = [
        "first_block",
        "epoch",
        xxhash64(lit(settings.seed), "epoch", *DOC_KEY),
        "size",
        "row_no",
    ]
    with_offsets = _with_prefix_sums(
        doc_epochs, shuffle_order, materialize, start=col("size")
    )

    block_size = settings.block_words
    start = col("start")
    end = col("end")
    within_quota = with_offsets.withColumn("start", start - col("words_before")).where(
        start < col("quota")
    )
    within_quota = within_quota.withColumn("end", least(start + col("size"), "quota"))
    segments = within_quota.withColumn(
        "rank",
        explode(sequence(_int_div(start, block_size), _int_div(end - 1, block_size))),
    )
    block_start = col("rank") * block_size
    segment_start = greatest(start, block_start)
    return segments.select(
        (col("first_block") + col("rank")).alias("block"),
        (segment_start - block_start).alias("offset"),
        "source",
        "doc_id",
        "epoch",
        (segment_start - start).alias("first_word"),
        (least(end, block_start + block_size) - segment_start).alias("n_words"),
        "row_no",
        *DOC_KEY,
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> MixPlan:
    """Plan a mix of ``docs`` in which each ``source`` contributes words in proportion to ``weights``.

    ``weights`` has ``source`` and ``weight`` columns. A source without a finite positive weight is excluded,
    and if a source has several weights the maximum is used. Each source contributes its target, rounded to
    a whole word. If the caps sum to less than the budget, the mix is correspondingly smaller.

    Words are delimited by ASCII whitespace, so a null or empty text has size 0 and is never scheduled.
    A null source is treated like any other. Duplicate rows are counted and scheduled separately. The result
    depends only on the rows and the seed, not on row order. Empty input produces an empty mix.
    """
    word_counts = pack_keyed_rows(docs).select(
        *DOC_KEY,
        col("row.doc_id").alias("doc_id"),
        col("row.source").cast("string").alias("source"),
        size(_split_words(null_to_empty("row.text"))).cast("long").alias("size"),
    )
    with workspace(docs.sparkSession, "mix") as scratch:
        # Materialize before assigning row IDs, so that a retried task reads the rows in the same order.
        doc_sizes = keep(
            scratch.store(word_counts, "sizes").withColumn(
                "row_no", monotonically_increasing_id()
            ),
            "mix-sizes",
        )
        targets = _compute_targets(doc_sizes, weights, settings, scratch.store)
        sources = keep(
            _compute_source_layout(targets, settings, scratch.store), "mix-sources"
        )
        active_sources = sources.where("n_blocks > 0")
        segments = _assign_slots(active_sources, scratch.store).join(
            _split_into_blocks(doc_sizes, active_sources, settings, scratch.store),
            "block",
        )
        return MixPlan(
            doc_sizes,
            sources.select("source", "weight", "source_size", "target"),
            keep(segments, "mix-pieces"),
        )
