"""Repair conversation structure using Viterbi decoding with survivor path merging.

Messages have ``conv_id``, ``turn``, ``role`` and ``text`` columns. They are range-partitioned and sorted,
which distributes even a single very large conversation across many tasks, then processed in batches:

* A conversation in the interior of a batch is decoded directly.
* A conversation that touches a batch boundary may be arbitrarily long. It is split into chunks, each
  chunk is decoded from every possible entry state, and the same decoder then runs over the chunks
  to select the best path through each. Message text is not needed for this step.

Messages are ordered by turn (nulls first), with ties broken by role and then text. A null role or
text is treated as an empty string, and all messages with a null ``conv_id`` form one conversation.
"""

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, islice, tee
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    inline,
    left,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    right,
    rtrim,
    sha2,
    shiftleft,
    spark_partition_id,
    split,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starsift.llm.dialogue_grammar import (
    BLANK,
    DELETE,
    DUPLICATE,
    EDITS,
    FAULTS,
    INSERT,
    KEEP,
    REROLE,
    SPEAKER_ROLES,
    TRUNCATED,
    EditCosts,
    DialogueGrammar,
    paths_to_moves,
)
from starsift.llm.rows import (
    WHITE_SPACE,
    join_skewed_aggregate,
    null_to_empty,
    pack_rows,
    unpack_rows,
)
from starsift.llm.storage import keep

MESSAGES_PER_CHUNK = 1024
SENTENCE_TERMINATORS = (".", "!", "?")
VALID_ROLE_TRANSITIONS = ("su", "ua", "au")

_PATHS_SCHEMA = (
    "passages array<struct<entry: string, state: string, cost: long, steps: string>>"
)
_SUMMARY_SCHEMA = (
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
    "audit string, repaired_sha256 string"
)
_ROWS_PER_BATCH = 256


def _map_rows(df: DataFrame, func, added_ddl: str, *retained_cols: str) -> DataFrame:
    """Stream each partition through ``func``, which yields tuples of ``retained_cols`` then ``added_ddl`` columns."""
    schema = StructType(
        [*(df.schema[name] for name in retained_cols), *StructType.fromDDL(added_ddl)]
    )
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch.slice(i, _ROWS_PER_BATCH)
            for batch in batches
            for i in range(0, len(batch), _ROWS_PER_BATCH)
        )
        results = func(
            row for rows in slices for row in zip(*rows.to_pydict().values())
        )
        while rows := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.record_batch(list(map(list, zip(*rows))), arrow_schema)

    return df.mapInArrow(map_partition, schema)


def _prepare_sorted_messages(messages: DataFrame) -> DataFrame:
    """Pack and sort the messages, adding an increasing ID (``place``) and the decoder's input columns."""
    role = null_to_empty("row.role")
    text = null_to_empty("row.text")
    # Use the input partition ID as the last sort key, so that even identical rows spread across partitions.
    sorted_df = pack_rows(
        messages, conv_id=col("conv_id"), origin=spark_partition_id()
    ).orderBy("conv_id", "row.turn", role, text, "origin")
    last_char = right(rtrim(text, lit(WHITE_SPACE)), lit(1))
    return sorted_df.select(
        "conv_id",
        "row",
        monotonically_increasing_id().alias("place"),
        make_valid_utf8(left(role, lit(1))).alias("initial"),
        unhex(sha2(concat_ws(":", length(role), role, text), 256)).alias("content"),
        when(last_char == "", BLANK)
        .when(~last_char.isin(*SENTENCE_TERMINATORS), TRUNCATED)
        .alias("flaw"),
    )


def _detect_faults(
    content_hashes: list[bytes], text_faults: list[str | None]
) -> Iterator[str | None]:
    seen = set()
    for content_hash, text_fault in zip(content_hashes, text_faults):
        yield DUPLICATE if content_hash in seen and text_fault != BLANK else text_fault
        seen.add(content_hash)


def _decode_interior_conversations(
    grammar: DialogueGrammar, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add ``fault`` and ``step`` columns, leaving both null for the first and last conversation of each batch."""
    for batch in batches:
        ids, initials, hashes, text_faults = (
            batch.select(["conv_id", "initial", "content", "flaw"]).to_pydict().values()
        )
        faults = [None] * len(batch)
        steps = [None] * len(batch)
        starts = [i for i in range(1, len(ids)) if ids[i] != ids[i - 1]]
        for span in map(slice, starts, starts[1:]):
            faults[span] = _detect_faults(hashes[span], text_faults[span])
            steps[span] = grammar.cheapest_steps(
                map(grammar.moves, initials[span], faults[span])
            )
        with_faults = batch.append_column("fault", pa.array(faults, pa.string()))
        yield with_faults.append_column("step", pa.array(steps, pa.string()))


def _decode_chunks(grammar: DialogueGrammar, parts: Iterable[tuple]) -> Iterator[tuple]:
    for conv_key, chunk_start, initials, faults in parts:
        yield conv_key, chunk_start, list(
            grammar.passages(list(map(grammar.moves, initials, faults)))
        )


def _select_best_paths(
    grammar: DialogueGrammar, parts: Iterable[tuple]
) -> Iterator[tuple]:
    for _, chunks in groupby(parts, itemgetter(0)):
        decode_iter, output_iter = tee(chunks)
        best_steps = grammar.cheapest_steps(
            paths_to_moves(map(dict.values, paths)) for _, _, paths in decode_iter
        )
        yield from (
            (chunk_start, steps)
            for steps, (_, chunk_start, _) in zip(best_steps, output_iter)
        )


def _decode_long_conversations(
    messages: DataFrame, grammar: DialogueGrammar, part_messages: int
) -> DataFrame:
    """Compute ``fault`` and ``step`` in chunks, without collecting a whole conversation, however long it is."""
    # Wrap the ID in a struct to make the join key null-safe.
    messages = messages.withColumn("conversation", struct("conv_id"))
    first_occurrences = messages.groupBy("conversation", "content").agg(
        F.min("place").alias("first")
    )
    is_duplicate = (col("place") > col("first")) & ~col("flaw").eqNullSafe(BLANK)
    with_faults = join_skewed_aggregate(
        messages, first_occurrences, ["conversation", "content"]
    ).select(
        "conversation",
        "place",
        "initial",
        when(is_duplicate, DUPLICATE).otherwise(col("flaw")).alias("fault"),
    )
    chunks = with_faults.groupBy(
        "conversation", col("place") - col("place") % part_messages
    ).agg(
        array_sort(collect_list(struct("place", "initial", "fault"))).alias("messages")
    )
    chunks = keep(
        chunks.withColumn("first", col("messages.place")[0]), "conversation-parts"
    )
    candidate_paths = _map_rows(
        chunks.select("conversation", "first", "messages.initial", "messages.fault"),
        partial(_decode_chunks, grammar),
        _PATHS_SCHEMA,
        "conversation",
        "first",
    )
    sorted_paths = candidate_paths.repartition("conversation").sortWithinPartitions(
        "first"
    )
    best_paths = _map_rows(
        sorted_paths, partial(_select_best_paths, grammar), "steps string", "first"
    )
    decoded = chunks.join(best_paths, "first").select(
        inline(arrays_zip("messages.place", "messages.fault", split("steps", " ")))
    )
    return messages.select("row", "place").join(
        decoded.toDF("place", "fault", "step"), "place"
    )


def _map_values(key: Column, mapping: dict) -> Column:
    return coalesce(*(when(key == k, v) for k, v in mapping.items()))


def plan_repairs(
    messages: DataFrame,
    costs: EditCosts = EditCosts(),
    part_messages: int = MESSAGES_PER_CHUNK,
) -> DataFrame:
    """Return one row per message or insertion, with ``position``, ``fault``, ``edit``, ``cost`` and ``new_role``.

    A message's fault is the first that applies: ``blank`` (whitespace only), ``duplicate`` (the same
    role and text appear earlier in the conversation), ``truncated`` (it does not end in one of
    ``SENTENCE_TERMINATORS``). Blank and duplicate messages are always deleted. The plan is the
    minimum-cost edit sequence that produces a well-formed conversation, with ties broken alphabetically
    by edit initials. Roles are identified by their first letter. An inserted row has its ``conv_id``,
    an empty text and nulls in the other input columns.

    ``position`` increases within each conversation but is not consecutive. Among identical rows, all but
    one are duplicates. Empty input returns no rows. The chunk size, ``part_messages``, does not affect the result.
    """
    grammar = DialogueGrammar(costs)
    sorted_df = _prepare_sorted_messages(messages)
    schema = StructType(
        [*sorted_df.schema, *StructType.fromDDL("fault string, step string")]
    )
    first_pass = keep(
        sorted_df.mapInArrow(partial(_decode_interior_conversations, grammar), schema),
        "messages",
    )
    boundary_decoded = _decode_long_conversations(
        first_pass.where("step IS NULL"), grammar, part_messages
    )
    decoded = (
        first_pass.where("step IS NOT NULL")
        .select(*boundary_decoded.columns)
        .union(boundary_decoded)
    )

    codes = decoded.select(
        "*", posexplode(regexp_extract_all("step", lit(".."), 0)).alias("nth", "code")
    )
    edits = codes.withColumn(
        "edit",
        _map_values(left("code", lit(1)), {edit[0].upper(): edit for edit in EDITS}),
    )
    edit = col("edit")
    is_inserted = col("edit") == INSERT
    insert_values = {"conv_id": col("row.conv_id"), "text": lit("")}
    row_fields = [
        when(is_inserted, insert_values.get(name.lower()))
        .otherwise(col("row")[name])
        .alias(name)
        for name in messages.columns
    ]
    edit_cost = _map_values(
        edit,
        {KEEP: 0, REROLE: costs.rerole, DELETE: costs.delete, INSERT: costs.insert},
    )
    penalty = when(
        edit.isin(KEEP, REROLE) & (col("fault") == TRUNCATED), costs.truncated
    ).otherwise(0)
    return unpack_rows(
        edits.withColumn("row", struct(*row_fields)),
        position=shiftleft("place", 3) + col("nth"),
        fault=when(~is_inserted, col("fault")),
        edit=edit,
        cost=(edit_cost + penalty).cast("long"),
        new_role=when(edit == KEEP, col("row.role")).otherwise(
            _map_values(right("code", lit(1)), SPEAKER_ROLES)
        ),
    )


def repair_conversations(
    messages: DataFrame, costs: EditCosts = EditCosts()
) -> DataFrame:
    """Apply the edits from ``plan_repairs`` and return the input columns plus ``position``."""
    packed = pack_rows(
        messages, **{name: col(name) for name in ("conv_id", "turn", "role", "text")}
    )
    retained = plan_repairs(packed, costs).where(col("edit") != DELETE)
    repaired_cols = {
        "conv_id": col("conv_id"),
        "role": col("new_role"),
        "text": col("text"),
    }
    row_fields = [
        repaired_cols.get(name.lower(), col("row")[name]).alias(name)
        for name in messages.columns
    ]
    return unpack_rows(
        retained.withColumn("row", struct(*row_fields)), position=col("position")
    )


def _summarise_edits(edits: Iterable[tuple]) -> Iterator[tuple]:
    for conv_id, rows in groupby(edits, itemgetter(0)):
        fault_counts, audit, hasher = Counter(), bytearray(), hashlib.sha256()
        gaps = illegal = total_cost = 0
        prev_turn = None
        prev_initial = None
        separator = b""
        for _, turn, initial, fault, edit, cost, line in rows:
            if edit is None:
                continue
            audit.append(ord(edit[0].upper()))
            total_cost += cost
            fault_counts[fault] += 1
            if edit != DELETE:
                hasher.update(separator + line)
                separator = b"\n"
            if edit != INSERT:
                illegal += (
                    prev_initial is not None
                    and prev_initial + initial not in VALID_ROLE_TRANSITIONS
                )
                gaps += 0 if prev_turn is None else max(0, turn - prev_turn - 1)
                prev_turn, prev_initial = turn, initial
        counts = (fault_counts[fault] for fault in FAULTS)
        yield conv_id, min(
            gaps, 2**63 - 1
        ), *counts, illegal, total_cost, audit.decode(), hasher.hexdigest()


def summarise_repairs(edits: DataFrame, expected: DataFrame | None = None) -> DataFrame:
    """Return one summary row per ``conv_id`` in the ``plan_repairs`` output or in ``expected``.

    ``gaps`` counts missing turns between the first and last turn. ``blank``, ``duplicate`` and
    ``truncated`` count faults, and ``illegal`` counts invalid role transitions between adjacent input
    messages. ``audit`` concatenates the edit initials, and ``repaired_sha256`` hashes the repaired
    ``role:text`` lines. A conversation with no messages has zero counts and the hash of the empty string.

    SHA-256 is sequential, so a single task streams each conversation. Only the audit string accumulates in memory.
    """
    rows = edits.select(
        "conv_id",
        "position",
        col("turn").cast("long"),
        make_valid_utf8(left(null_to_empty("role"), lit(1))).alias("initial"),
        "fault",
        "edit",
        "cost",
        concat("new_role", lit(":"), null_to_empty("text"))
        .cast("binary")
        .alias("line"),
    )
    if expected is not None:
        rows = rows.unionByName(
            expected.select("conv_id").distinct(), allowMissingColumns=True
        )
    sorted_rows = (
        rows.repartition("conv_id")
        .sortWithinPartitions("conv_id", "position")
        .drop("position")
    )
    return _map_rows(sorted_rows, _summarise_edits, _SUMMARY_SCHEMA, "conv_id")
