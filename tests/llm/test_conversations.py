"""Conversation repair tests. All chat turns are synthetic, and many are intentionally corrupted."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, shiftright

from starsift.llm.conversations import (
    plan_repairs,
    repair_conversations,
    summarise_repairs,
)
from starsift.llm.dialogue_grammar import EditCosts, DialogueGrammar, paths_to_moves
from starsift.llm.tables import TABLE_SCHEMAS
from starsift.session import settings as session_settings
from tests.helpers import make_df, records
from tests.llm import plain_repair
from tests.llm.samples import (
    as_counter,
    assert_conflicting_columns_preserved,
    collect_row_counts,
    with_conflicting_columns,
)

MESSAGES_SCHEMA = TABLE_SCHEMAS["conversations"]
ROLES = (
    "user",
    "assistant",
    "user",
    "assistant",
    "system",
    "tool",
    "agent",
    "",
    "User",
)
CHEAP_INSERTIONS = EditCosts(rerole=3, delete=2, insert=1, truncated=1)

CONVERSATIONS = st.lists(
    st.tuples(
        st.sampled_from(ROLES),
        st.sampled_from(["a.", "b!", "c? ", "d.", "e.", "cut", "off", " \n"]),
    ),
    max_size=5,
)
COSTS = st.just(EditCosts()) | st.builds(
    EditCosts, *(st.integers(min_cost, 4) for min_cost in (0, 0, 1, 0))
)


def _moves(grammar: DialogueGrammar, messages: list[tuple[str, str]]) -> list:
    return [
        grammar.moves(role[:1], fault)
        for (role, _), fault in zip(
            messages, plain_repair.find_message_faults(messages)
        )
    ]


def _format_audit(steps) -> str:
    return "".join(filter(str.isupper, "".join(steps)))


def _generate_messages(
    rng: random.Random, conv_id: int | None, length: int
) -> list[tuple]:
    def generate_text() -> str | None:
        return rng.choice(
            [f"Line {rng.randrange(2 * length)}{rng.choice('...!?,')}"] * 9
            + [None, "", "\t"]
        )

    turns = [None, *range(length + 3)]
    return [
        (conv_id, rng.choice(turns), rng.choice([*ROLES, None]), generate_text())
        for _ in range(length)
    ]


@settings(deadline=None, max_examples=150)
@given(CONVERSATIONS, COSTS)
def test_decoder_matches_exhaustive_search_including_tie_breaks(messages, costs):
    grammar = DialogueGrammar(costs)
    expected = plain_repair.find_min_cost_repair(messages, costs, exhaustive=True)
    steps = list(grammar.cheapest_steps(_moves(grammar, messages)))
    assert (len(steps), _format_audit(steps)) == (len(messages), expected[1])
    assert plain_repair.find_min_cost_repair(messages, costs) == expected


@settings(deadline=None)
@given(st.randoms(use_true_random=False), COSTS, st.integers(1, 7))
def test_chunked_decoding_matches_reference(rng, costs, chunk_size):
    messages = [
        (role or "", text or "") for _, _, role, text in _generate_messages(rng, 1, 25)
    ]
    grammar = DialogueGrammar(costs)
    transitions = _moves(grammar, messages)
    chunks = (
        paths_to_moves(grammar.passages(transitions[start : start + chunk_size]))
        for start in range(0, len(transitions), chunk_size)
    )
    assert (
        _format_audit(grammar.cheapest_steps(chunks))
        == plain_repair.find_min_cost_repair(messages, costs)[1]
    )


def test_survivor_paths_merge_to_limit_memory_on_long_conversations():
    rng = random.Random(5)
    grammar = DialogueGrammar(EditCosts())
    survivors = grammar.survivors()
    n_emitted = 0
    max_unresolved = 0
    for turn in range(20_000):
        role_initial = "ua"[turn % 2] if rng.random() < 0.9 else rng.choice("sua")
        n_emitted += len(
            survivors.advance(
                grammar.moves(
                    role_initial, rng.choice([None] * 8 + ["blank", "truncated"])
                )
            )
        )
        max_unresolved = max(max_unresolved, survivors.unresolved_steps)
    assert max_unresolved < 100 and n_emitted == 20_000 - survivors.unresolved_steps


@pytest.mark.parametrize(
    ("last", "first_edit"), [(("assistant", "Yes."), "K"), (("assistant", ""), "D")]
)
def test_last_message_can_determine_first_edit_in_long_conversation(last, first_edit):
    grammar = DialogueGrammar(EditCosts())
    messages = [("user", "Well?"), *[("user", "")] * 3000, last]
    assert (
        _format_audit(grammar.cheapest_steps(_moves(grammar, messages)))
        == first_edit + "D" * 3000 + first_edit
    )


@pytest.mark.parametrize(
    "costs", [EditCosts(), CHEAP_INSERTIONS], ids=["default", "cheap-insertions"]
)
def test_edge_case_conversations_match_brute_force_across_partitions_and_batches(
    spark, costs
):
    rng = random.Random(8)
    rows = [
        row
        for conv_id in range(150)
        for row in _generate_messages(rng, conv_id, rng.randrange(1, 9))
    ]
    rows += (
        _generate_messages(rng, 77, 400)
        + _generate_messages(rng, None, 30)
        + [(5, 1, "user", "Again.")] * 60
    )
    rows += [
        (200, 0, "user", "Long 🍵 " * 200_000 + "?"),
        (200, 2**62, "assistant", "So it is."),
    ]
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        edits_df = plan_repairs(
            make_df(spark, rows, MESSAGES_SCHEMA).repartition(5),
            costs,
            part_messages=16,
        )
        summary_df = summarise_repairs(
            edits_df, make_df(spark, [(999,), (999,), (3,)], "conv_id bigint")
        )
        assert collect_row_counts(summary_df, "*") == as_counter(
            plain_repair.build_repair_summaries(rows, costs, expected=[999])
        )


def test_large_conversation_is_decoded_across_multiple_tasks(spark):
    turns_df = spark.range(30_000).selectExpr(
        "7L AS conv_id",
        "id AS turn",
        "if(id % 2 = 0, 'user', 'assistant') AS role",
        "concat(id, '.') AS text",
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        edits_df = plan_repairs(turns_df.where("turn <> 12345"))
    assert edits_df.select(shiftright("position", 36)).distinct().count() == 8
    assert collect_row_counts(
        edits_df.where("edit <> 'keep'"), "turn", "edit"
    ) == as_counter([(12344, "delete")])


def test_repair_preserves_extra_columns(spark):
    rows = [
        (1, 0, "system", "Be kind."),
        (1, 1, "user", "Hi!"),
        (1, 2, "user", "Hello."),
        (1, 3, "user", None),
    ]
    repaired_df = repair_conversations(
        with_conflicting_columns(make_df(spark, rows, MESSAGES_SCHEMA)).withColumn(
            "edit", lit(0)
        )
    )
    assert [
        (row["role"], row["text"], row["edit"])
        for row in records(repaired_df.orderBy("position"))
    ] == [
        ("system", "Be kind.", 0),
        ("user", "Hi!", 0),
        ("assistant", "Hello.", 0),
    ]
    assert_conflicting_columns_preserved(repaired_df)


def test_insertion_produces_separate_row(spark):
    edits_df = plan_repairs(
        with_conflicting_columns(
            make_df(spark, [(1, 4, "user", "Hi!")], MESSAGES_SCHEMA)
        ),
        CHEAP_INSERTIONS,
    )
    actual_df = edits_df.orderBy("position").select(
        "conv_id", "turn", "new_role", "text", "edit", "cost", "row"
    )
    assert list(map(tuple, actual_df.collect())) == [
        (1, 4, "user", "Hi!", "keep", 0, "mine"),
        (1, None, "assistant", "", "insert", 1, None),
    ]


def test_empty_input_returns_empty_output(spark):
    assert summarise_repairs(
        plan_repairs(make_df(spark, [], MESSAGES_SCHEMA))
    ).isEmpty()
