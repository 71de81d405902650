import hashlib
import math
import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from starsift.llm import plans
from starsift.llm.batches import mix
from starsift.llm.sharding import (
    assign_shards,
    route_keys,
    build_uniform_tree,
    build_weighted_tree,
    write_shards,
)
from tests.helpers import records
from tests.llm.samples import (
    as_counter,
    assert_conflicting_columns_preserved,
    documents,
    make_edge_case_documents,
    collect_row_counts,
    read_sample_table,
    with_conflicting_columns,
)

KEYS = mix(np.arange(200_000, dtype=np.uint64))


def _assign_test_keys(tree) -> np.ndarray:
    return route_keys(tree, KEYS)[0]


def _make_regions(first_weight: float = 1.0) -> dict:
    return {
        "east": {"a": {0: first_weight, 1: 2.0}, "b": {2: 1.0}},
        "west": {"a": {3: 3.0}, "b": {4: 1.0, 5: 2.0}},
    }


def _assert_contiguous_slots(rows) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize("shards", [1, 2, 4, 7, 8, 16, 17, 21])
def test_adding_shard_rebalances_evenly_and_moves_keys_only_to_new_shard(shards):
    before = _assign_test_keys(build_uniform_tree(shards))
    after = _assign_test_keys(build_uniform_tree(shards + 1))
    assert set(after[before != after]) == {shards}
    assert np.bincount(after) / len(KEYS) == pytest.approx(
        [1 / (shards + 1)] * (shards + 1), rel=0.05
    )


def test_key_distribution_matches_active_shard_weights():
    assert np.bincount(_assign_test_keys(build_weighted_tree(_make_regions()))) / len(
        KEYS
    ) == pytest.approx([0.1, 0.2, 0.1, 0.3, 0.1, 0.2], rel=0.03)
    assignments = _assign_test_keys(
        build_weighted_tree(_make_regions(), vacant=frozenset({1, 3}))
    )
    assert np.bincount(assignments) / len(KEYS) == pytest.approx(
        [0.2, 0, 0.2, 0, 0.2, 0.4], rel=0.03
    )


def test_increasing_shard_weight_moves_keys_only_into_ancestor_subtrees():
    before = _assign_test_keys(build_weighted_tree(_make_regions()))
    after = _assign_test_keys(build_weighted_tree(_make_regions(first_weight=3.0)))
    moves = set(zip(before[before != after].tolist(), after[before != after].tolist()))
    assert moves == {
        (1, 0),
        (2, 0),
        (2, 1),
        *((source, target) for source in (3, 4, 5) for target in (0, 1, 2)),
    }


@pytest.mark.parametrize(
    "regions",
    [
        {},
        {"r": {"a": {}}},
        {"r": {"a": {0: 0.0}}},
        {"r": {"a": {0: 1.0}, "b": {0: 1.0}}},
    ],
)
def test_rejects_invalid_tree(regions):
    with pytest.raises(ValueError):
        build_weighted_tree(regions)


def test_edge_case_assignments_are_independent_of_partitioning(spark):
    first_df, second_df = (
        assign_shards(
            with_conflicting_columns(documents(spark, make_edge_case_documents(), n)),
            build_uniform_tree(3),
            ranges=2,
        )
        for n in (1, 5)
    )
    assert collect_row_counts(
        first_df, "doc_id", "text", "shard", "slot"
    ) == collect_row_counts(second_df, "doc_id", "text", "shard", "slot")
    assert collect_row_counts(first_df, "doc_id", "text") == as_counter(
        make_edge_case_documents()
    )
    assert len(collect_row_counts(first_df, "doc_id", "shard")) == len(
        collect_row_counts(first_df, "doc_id")
    )
    _assert_contiguous_slots(records(first_df))
    assert_conflicting_columns_preserved(first_df, replaced=["shard"])
    assert assign_shards(documents(spark, []), build_uniform_tree(3)).isEmpty()


def test_each_output_file_has_contiguous_slots(spark, tmp_path):
    write_shards(
        documents(spark, [(n, "text") for n in range(300)]),
        build_uniform_tree(2),
        f"{tmp_path}/shards",
        rows_per_file=40,
    )
    file_slots = [
        pq.read_table(path)["slot"].to_pylist()
        for path in (tmp_path / "shards").glob("shard=*/*.parquet")
    ]
    assert sum(map(len, file_slots)) == 300
    assert all(
        slots[0] % 40 == 0 and slots == list(range(slots[0], slots[0] + len(slots)))
        for slots in file_slots
    )


def test_shard_assignment_plan_assigns_every_sample_document(spark, data_dir):
    rows = records(plans.shard_assignment(spark, data_dir))
    encoded = [
        (n, (text or "").encode())
        for n, text in read_sample_table(data_dir, "documents", "doc_id", "text")
    ]
    assert sorted((r["doc_id"], r["size"], r["text_crc32"]) for r in rows) == sorted(
        (n, len(t) + 1, zlib.crc32(t)) for n, t in encoded
    )
    assert {row["shard"] for row in rows} == set(range(16))
    assert {
        row["grown_shard"] for row in rows if row["grown_shard"] != row["shard"]
    } == {16}
    _assert_contiguous_slots(rows)


def test_shard_assignment_matches_scalar_tree_traversal(spark):
    regions = {
        "east": {"a": {0: 1.0, 1: 3.0}, "b": {2: 2.0}},
        "west": {"c": {3: 0.5, 4: 1.0, 5: 1.5}},
    }

    def sum_weights(subtree) -> float:
        return (
            sum(map(sum_weights, subtree.values()))
            if isinstance(subtree, dict)
            else subtree
        )

    def compute_rendezvous_score(key: int, name: str, subtree) -> float:
        bits = key ^ int.from_bytes(hashlib.sha256(name.encode()).digest()[:8], "big")
        for shift, factor in (
            (30, 0xBF58476D1CE4E5B9),
            (27, 0x94D049BB133111EB),
            (31, 1),
        ):
            bits = (bits ^ bits >> shift) * factor % 2**64
        return -math.log(((bits >> 11) + 1) / 2**53) / sum_weights(subtree)

    def get_expected_shard(doc_id: int) -> int:
        key, path, node = (
            xxhash.xxh64_intdigest(doc_id.to_bytes(8, "little", signed=True), 42),
            "",
            regions,
        )
        while isinstance(node, dict):
            _, chosen = min(
                (compute_rendezvous_score(key, f"{path}{name}", subtree), name)
                for name, subtree in node.items()
            )
            path, node = f"{path}{chosen}/", node[chosen]
        return chosen

    assigned_df = assign_shards(
        spark.range(-500, 1500).toDF("doc_id"), build_weighted_tree(regions)
    )
    assert collect_row_counts(assigned_df, "doc_id", "shard") == as_counter(
        (n, get_expected_shard(n)) for n in range(-500, 1500)
    )
