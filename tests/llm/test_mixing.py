import math
import random
from collections import Counter, defaultdict

import pytest

from starsift.llm import plans
from starsift.llm.mixing import MixSettings, plan_mix
from tests.helpers import make_df, get_physical_plan, records
from tests.llm.brute_force import split_words
from tests.llm.samples import (
    make_edge_case_documents,
    collect_row_counts,
    read_sample_table,
    with_conflicting_columns,
)

SOURCE_DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
WEIGHTS = {
    "web": 1.0,
    "books": 2.0,
    "rare": 4.0,
    "scarce": 1.0,
    None: 1.5,
    "silent": 3.0,
    "unwanted": 0.0,
}
SMALL_BLOCKS = MixSettings(block_words=8)


def compute_capped_targets(
    sizes: dict, weights: dict, budget: float, max_epochs: int
) -> dict:
    """Allocate the budget by weight, redistributing any excess until no source exceeds its epoch cap."""
    capped = {source: 0 for source in sizes if not weights.get(source)}
    while uncapped := [source for source in sizes if source not in capped]:
        words_per_weight = (budget - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        over_cap = {
            source: max_epochs * sizes[source]
            for source in uncapped
            if words_per_weight * weights[source] > max_epochs * sizes[source]
        }
        if not over_cap:
            return capped | {
                source: words_per_weight * weights[source] for source in uncapped
            }
        capped |= over_cap
    return capped


def _make_corpus() -> list[tuple]:
    """Build a corpus whose words are ``doc_id:position``. ``scarce`` reaches its cap only after ``rare`` has."""
    rng = random.Random(2)
    doc_counts = {
        "web": 150,
        "books": 60,
        "rare": 2,
        "scarce": 12,
        None: 40,
        "unwanted": 5,
        "unlisted": 5,
    }
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    docs = [
        (
            doc_id,
            " ".join(f"{doc_id}:{position}" for position in range(rng.randrange(40))),
            source,
        )
        for doc_id, source in enumerate(sources)
    ]
    return [*docs, (1000, None, "silent")]


def _build_mix_plan(spark, docs_df, settings=SMALL_BLOCKS, weights=WEIGHTS):
    return plan_mix(
        docs_df,
        make_df(spark, weights.items(), "source string, weight double"),
        settings,
    )


def _assert_targets_are_met(
    rows: list[dict], docs: list[tuple], weights: dict, budget: float = 1.0
) -> None:
    source_sizes = Counter()
    sampled_counts = Counter()
    for _, text, source in docs:
        source_sizes[source] += len(split_words(text))
    targets = compute_capped_targets(
        source_sizes, weights, budget * source_sizes.total(), 3
    )
    assert Counter((row["doc_id"], row["size"]) for row in rows) == Counter(
        (doc[0], len(split_words(doc[1]))) for doc in docs
    )
    for row in rows:
        source, epochs = row["source"], row["target"] / (row["source_size"] or 1)
        assert (row["source_size"], row["target"]) == (
            source_sizes[source],
            pytest.approx(targets[source], rel=1e-12),
        )
        assert (
            math.floor(epochs) * row["size"]
            <= row["taken"]
            <= min(3, math.ceil(epochs)) * row["size"]
        )
        sampled_counts[source] += row["taken"]
    assert all(
        abs(sampled_counts[source] - target) <= 0.5
        for source, target in targets.items()
    )


@pytest.fixture(scope="module")
def mixed(spark):
    docs_df = make_df(spark, _make_corpus(), SOURCE_DOCUMENTS_SCHEMA)
    mix_plan = _build_mix_plan(spark, docs_df)
    return mix_plan, records(mix_plan.blocks(docs_df).orderBy("slot"))


def test_each_source_meets_its_target_after_redistribution(mixed):
    rows = records(mixed[0].documents())
    _assert_targets_are_met(rows, _make_corpus(), WEIGHTS)
    assert {
        row["source"] for row in rows if row["target"] == 3 * row["source_size"]
    } == {"rare", "scarce", "silent"}


def test_blocks_are_fully_packed_with_exactly_the_sampled_words(mixed):
    mix_plan, blocks = mixed
    assert [block["slot"] for block in blocks] == list(range(len(blocks)))
    words_by_source = defaultdict(list)
    docs_by_id = {row["doc_id"]: row for row in records(mix_plan.documents())}
    for block in blocks:
        assert (
            len(words_by_source[block["source"]]) % 8 == 0
            and len(block["text"].split()) <= 8
        )
        words_by_source[block["source"]] += [
            tuple(map(int, word.split(":"))) for word in block["text"].split()
        ]
    for source, words in words_by_source.items():
        assert {docs_by_id[doc_id]["source"] for doc_id, _ in words} == {source}
        for (doc_id, position), next_word in zip(words, words[1:]):
            assert next_word == (doc_id, position + 1) or (
                position + 1 == docs_by_id[doc_id]["size"] and next_word[1] == 0
            )
    word_counts = Counter(
        doc_id for words in words_by_source.values() for doc_id, _ in words
    )
    assert word_counts == Counter(
        {doc_id: row["taken"] for doc_id, row in docs_by_id.items()}
    )

    doc_order = [
        doc_id for doc_id, position in words_by_source["scarce"] if position == 0
    ]
    epochs = [
        tuple(doc_order[n * len(doc_order) // 3 : (n + 1) * len(doc_order) // 3])
        for n in range(3)
    ]
    assert len(set(epochs)) == 3 and len(set(map(frozenset, epochs))) == 1


def test_schedule_follows_van_der_corput_order_and_prefixes_preserve_proportions(mixed):
    schedule = [block["source"] for block in mixed[1]]
    sorted_sources = sorted(schedule, key=lambda source: source or "")
    n_bits = (len(sorted_sources) - 1).bit_length()
    bit_reversed_indices = (int(f"{n:0{n_bits}b}"[::-1], 2) for n in range(2**n_bits))
    assert schedule == [
        sorted_sources[index]
        for index in bit_reversed_indices
        if index < len(sorted_sources)
    ]

    totals = Counter(schedule)
    prefix_counts = Counter()
    for n, source in enumerate(schedule, 1):
        prefix_counts[source] += 1
        assert all(
            abs(prefix_counts[name] - n * total / len(schedule)) < n_bits / 2
            for name, total in totals.items()
        )


def test_mix_depends_on_seed_but_not_row_order_or_partitioning(spark, mixed):
    docs_df = make_df(spark, _make_corpus()[::-1], SOURCE_DOCUMENTS_SCHEMA).repartition(
        7
    )
    columns = ("slot", "offset", "doc_id", "first_word", "n_words")
    baseline = collect_row_counts(mixed[0].pieces, *columns)
    assert (
        collect_row_counts(_build_mix_plan(spark, docs_df).pieces, *columns) == baseline
    )
    assert (
        collect_row_counts(
            _build_mix_plan(spark, docs_df, MixSettings(block_words=8, seed=1)).pieces,
            *columns,
        )
        != baseline
    )


def test_edge_case_rows_with_budget_exceeding_all_caps(spark):
    docs = [
        (*doc, ["web", "web", None, "books"][n % 4])
        for n, doc in enumerate(make_edge_case_documents())
    ]
    docs += [(1, "same again", "web")] * 5
    mix_plan = _build_mix_plan(
        spark,
        with_conflicting_columns(make_df(spark, docs, SOURCE_DOCUMENTS_SCHEMA)),
        MixSettings(budget=5),
    )
    rows = records(mix_plan.documents())
    _assert_targets_are_met(rows, docs, WEIGHTS, budget=5)
    assert all(row["taken"] == 3 * row["size"] for row in rows)


def test_empty_input_returns_empty_mix(spark):
    docs_df = make_df(spark, [], SOURCE_DOCUMENTS_SCHEMA)
    mix_plan = _build_mix_plan(spark, docs_df)
    assert mix_plan.documents().isEmpty() and mix_plan.blocks(docs_df).isEmpty()


def test_plan_meets_targets_on_sample_data_without_python_udfs(spark, data_dir):
    docs = read_sample_table(data_dir, "documents", "doc_id", "text", "source")
    weights = {
        source: n % 3 + 1
        for n, source in enumerate(sorted({source for *_, source in docs}))
    }
    result_df = plans.source_mix(spark, data_dir)
    _assert_targets_are_met(records(result_df), docs, weights)
    assert "Python" not in get_physical_plan(result_df)
