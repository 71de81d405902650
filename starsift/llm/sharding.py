"""Sharding by hierarchical weighted rendezvous hashing.

A document is routed from the root through a region and a rack to a shard. At each level, every
child gets an exponentially distributed score, derived from a hash of the document id and the child's
name and divided by the child's weight. The lowest score wins. A child is therefore selected in
proportion to its weight, and a weight change only moves documents into or out of the affected subtrees.

Rack and region weights include their vacant (out-of-service) shards. If a subtree would select a
vacant shard, its score is penalized by the gap to its best active shard. Because the exponential
distribution is memoryless, documents are still distributed across active shards by weight, and
activating a shard only moves documents to that shard.
"""

import hashlib
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    floor,
    lit,
    pmod,
    to_json,
    xxhash64,
)

from starsift.llm.batches import mix
from starsift.llm.rows import NULL_ID_SENTINEL, pack_rows, unpack_rows

SHARDS_PER_RACK = 4
RACKS_PER_REGION = 2

_RANDOM_BITS = 53


@dataclass(frozen=True)
class Node:
    """A subtree, or a leaf for a single shard. A leaf whose ``shard`` is None is vacant."""

    name: str
    weight: float
    children: tuple["Node", ...] = ()
    shard: int | None = None

    @cached_property
    def has_vacancy(self) -> bool:
        return (
            any(child.has_vacancy for child in self.children)
            if self.children
            else self.shard is None
        )

    def waits(self, keys: np.ndarray) -> np.ndarray:
        seed = int.from_bytes(hashlib.sha256(self.name.encode()).digest()[:8], "big")
        random_bits = mix(keys ^ np.uint64(seed)) >> np.uint64(64 - _RANDOM_BITS)
        return -np.log((random_bits + 1.0) / 2**_RANDOM_BITS) / self.weight


def _make_parent_node(name: str, children: list[Node]) -> Node:
    if not children:
        raise ValueError(f"{name or 'the tree'} has no shard")
    return Node(name, sum(child.weight for child in children), tuple(children))


def build_weighted_tree(
    regions: Mapping[str, Mapping[str, Mapping[int, float]]],
    vacant: frozenset[int] = frozenset(),
) -> Node:
    """Build a tree from ``{region: {rack: {shard: weight}}}``, marking the ``vacant`` shards as out of service."""
    shards = [
        (shard, weight)
        for racks in regions.values()
        for rack in racks.values()
        for shard, weight in rack.items()
    ]
    shard_ids = {shard for shard, _ in shards}
    if (
        len(shard_ids) < len(shards)
        or shard_ids <= vacant
        or any(weight <= 0 for _, weight in shards)
    ):
        raise ValueError(
            "shards need distinct numbers and positive weights, and one must be in service"
        )

    def build_rack_node(name: str, weights: Mapping[int, float]) -> Node:
        leaves = [
            Node(f"{name}/{n}", weight, shard=None if n in vacant else n)
            for n, weight in weights.items()
        ]
        return _make_parent_node(name, leaves)

    def build_region_node(name: str, racks: Mapping[str, Mapping[int, float]]) -> Node:
        return _make_parent_node(
            name,
            [
                build_rack_node(f"{name}/{rack}", weights)
                for rack, weights in racks.items()
            ],
        )

    return _make_parent_node(
        "", [build_region_node(region, racks) for region, racks in regions.items()]
    )


def build_uniform_tree(
    num_shards: int,
    shards_per_rack: int = SHARDS_PER_RACK,
    racks_per_region: int = RACKS_PER_REGION,
) -> Node:
    """Build a tree of equally weighted shards, numbered from 0, filling racks and regions in order."""
    shards_per_region = shards_per_rack * racks_per_region
    shard_ids = range(-(-num_shards // shards_per_region) * shards_per_region)
    regions = {}
    for shard_id in shard_ids:
        racks = regions.setdefault(f"region-{shard_id // shards_per_region}", {})
        racks.setdefault(f"rack-{shard_id // shards_per_rack}", {})[shard_id] = 1.0
    return build_weighted_tree(regions, frozenset(shard_ids[num_shards:]))


def route_keys(node: Node, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's shard in the subtree and the score penalty caused by vacant shards."""
    if not node.children:
        is_vacant = node.shard is None
        return np.full(len(keys), -1 if is_vacant else node.shard, np.int32), np.full(
            len(keys), np.inf if is_vacant else 0.0
        )
    scores = np.array([child.waits(keys) for child in node.children])
    min_base_scores = scores.min(axis=0)
    for child_scores, child in zip(scores, node.children):
        if child.has_vacancy:
            child_scores += route_keys(child, keys)[1]
    selected_children = scores.argmin(axis=0)
    shards = np.empty(len(keys), np.int32)
    for child_index in np.unique(selected_children):
        mask = selected_children == child_index
        shards[mask] = route_keys(node.children[child_index], keys[mask])[0]
    return shards, scores.min(axis=0) - min_base_scores


def shard_for_id(doc_id: Column, tree: Node) -> Column:
    """Return the shard for each id. All null ids map to the same shard."""

    @arrow_udf("int")
    def route_hashes(hashes: pa.Array) -> pa.Array:
        return pa.array(route_keys(tree, hashes.to_numpy().view(np.uint64))[0])

    return route_hashes(xxhash64(coalesce(doc_id.cast("long"), lit(NULL_ID_SENTINEL))))


def assign_shards(docs: DataFrame, tree: Node, ranges: int = 4096) -> DataFrame:
    """Add ``shard``, which depends only on the id and the tree, and ``slot``, the row's index in its shard.

    Slots are contiguous from 0, in a deterministic pseudorandom order based on a hash of the id.
    Rows with the same id are adjacent. Each shard is numbered in ``ranges`` buckets, so no task
    sorts a whole shard. Only ``doc_id`` is required; other columns only break ties within an id.
    """
    id_hash = xxhash64(lit("slot"), col("doc_id"))
    packed_df = pack_rows(
        docs,
        shard=shard_for_id(col("doc_id"), tree),
        part=pmod(id_hash, lit(ranges)),
        draw=id_hash,
    )
    preceding_buckets = (
        Window.partitionBy("shard")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = packed_df.groupBy("shard", "part").count()
    offsets_df = offsets_df.select(
        "shard",
        "part",
        coalesce(F.sum("count").over(preceding_buckets), lit(0)).alias("first"),
    )
    sort_keys = ("draw", "row.doc_id", xxhash64(to_json("row")))
    row_number = F.row_number().over(
        Window.partitionBy("shard", "part").orderBy(*sort_keys)
    )
    return unpack_rows(
        packed_df.join(offsets_df, ["shard", "part"]),
        shard=col("shard"),
        slot=col("first") + row_number - 1,
    )


def write_shards(
    docs: DataFrame, tree: Node, path: str, rows_per_file: int = 100_000
) -> None:
    """Write a new Parquet table partitioned by shard, with a contiguous range of slots in each file."""
    sharded_df = assign_shards(docs, tree)
    file_index = floor(col("slot") / rows_per_file)
    sorted_df = sharded_df.repartition("shard", file_index).sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").option(
        "maxRecordsPerFile", rows_per_file
    ).parquet(path)
