"""SimHash near-duplicate detection, with exact Hamming distances computed in tiles.

Two tiles of fingerprints are compared with one XOR and a popcount. All fingerprints in a tile have
the same popcount. If two popcounts differ by more than the radius, the Hamming distance also
exceeds it, so those tile pairs are never generated.

Popcount pruning alone still leaves a constant fraction of all pairs. Fingerprints within the radius
also match exactly in at least one of ``radius + 1`` bit bands, so for each band they are hash-partitioned
by band value into cells of a few thousand, and tiles are compared only within a cell. No match is
missed, and the work scales linearly.
"""

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    nullif,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from starsift.llm.batches import apply_row_udf
from starsift.llm.components import connected_components
from starsift.llm.rows import (
    DOC_KEY,
    NULL_ID_SENTINEL,
    join_skewed_aggregate,
    pack_keyed_rows,
    select_keyed_texts,
    unpack_rows,
)
from starsift.llm.storage import Workspace, keep, workspace

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
HASH_SEED = 42

CELL_SIZE = 4096
TILE_SIZE = 1024

_FINGERPRINT_BITS = 64


def fingerprint_text(shingle_words: int, text: bytes) -> int:
    """Return the SimHash as a signed integer. A bit is set if more than half of the shingle hashes set it."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), ">u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, _FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "big", signed=True
    )


def _build_tiles(
    fingerprints_df: DataFrame, radius: int, cell_size: int, tile_size: int
) -> DataFrame:
    """Group distinct fingerprints into tiles of ``members``, splitting oversized cells as needed."""
    num_cells = max(1, fingerprints_df.count() // cell_size)
    num_bands = radius + 1 if num_cells > 1 else 1

    def cell_for_band(band: int) -> Column:
        band_bits = sum(1 << bit for bit in range(band, _FINGERPRINT_BITS, num_bands))
        mask = lit(int.from_bytes(band_bits.to_bytes(8, "big"), "big", signed=True))
        return (
            pmod(xxhash64(col("fingerprint").bitwiseAND(mask)), lit(num_cells))
            * num_bands
            + band
        )

    cell_id = explode(array(*map(cell_for_band, range(num_bands))))
    banded_df = fingerprints_df.select(
        "fingerprint", bit_count("fingerprint").alias("ones"), cell_id.alias("cell")
    )
    tile_counts_df = (
        banded_df.groupBy("cell", "ones")
        .agg(ceil(count("*") / tile_size).alias("cuts"))
        .where("cuts > 1")
    )
    tile_id = pmod(xxhash64(lit("tile"), "fingerprint"), coalesce("cuts", lit(1)))
    tiled_df = join_skewed_aggregate(
        banded_df, tile_counts_df, ["cell", "ones"], "left"
    ).withColumn("tile", tile_id)
    return (
        tiled_df.repartition("cell", "ones", "tile")
        .groupBy("cell", "ones", "tile")
        .agg(collect_list("fingerprint").alias("members"))
    )


def _spanning_forest_edges(pairs: Iterator[tuple[int, int]]) -> list[tuple[int, int]]:
    """Return a spanning forest of ``pairs``, using union-find to skip already connected nodes."""
    parents: dict[int, int] = {}

    def find(node: int) -> int:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parents[node]
        return node

    edges = []
    for left, right in pairs:
        if (left_root := find(left)) != (right_root := find(right)):
            parents[right_root] = left_root
            edges.append((left, right))
    return edges


def _compare_tiles(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges = []
        for left, right in zip(batch["members"], batch["others"]):
            left = left.values.to_numpy()
            right = right.values.to_numpy()
            distances = np.bitwise_count(
                np.bitwise_xor.outer(left.view(np.uint64), right.view(np.uint64))
            )
            left_indices, right_indices = np.nonzero(
                (distances <= radius) & (distances > 0)
            )
            edges += _spanning_forest_edges(
                zip(left[left_indices].tolist(), right[right_indices].tolist())
            )
        yield pa.record_batch(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["left", "right"]
        )


def _find_similarity_edges(tiles_df: DataFrame, radius: int) -> DataFrame:
    """Return enough edges to connect all fingerprints within Hamming distance ``radius`` of each other."""
    left_df = tiles_df.withColumn(
        "other_ones", explode(sequence("ones", col("ones") + radius))
    )
    right_df = tiles_df.selectExpr(
        "cell", "ones AS other_ones", "tile AS other_tile", "members AS others"
    )
    pairs_df = left_df.join(right_df, ["cell", "other_ones"]).where(
        "ones < other_ones OR tile <= other_tile"
    )
    return pairs_df.select("members", "others").mapInArrow(
        partial(_compare_tiles, radius), "left long, right long"
    )


def _cluster_documents(
    docs: DataFrame,
    ws: Workspace,
    shingle_words: int,
    radius: int,
    cell_size: int,
    tile_size: int,
) -> DataFrame:
    """Return ``DOC_KEY``, ``fingerprint`` and ``first``, the smallest document key in the cluster."""
    fingerprint = apply_row_udf(
        partial(fingerprint_text, shingle_words), "long", col("text").cast("binary")
    )
    hashed_df = ws.store(
        select_keyed_texts(docs)
        .select(*DOC_KEY, fingerprint.alias("fingerprint"))
        .distinct(),
        "fingerprints",
    )
    distinct_df = ws.store(hashed_df.select("fingerprint").distinct(), "distinct")
    tiles_df = ws.store(
        _build_tiles(distinct_df, radius, cell_size, tile_size), "tiles"
    )
    components_df = connected_components(
        _find_similarity_edges(tiles_df, radius), ws
    ).withColumnRenamed("node", "fingerprint")
    labelled_df = join_skewed_aggregate(hashed_df, components_df, "fingerprint", "left")
    labelled_df = ws.store(
        labelled_df.withColumn("component", coalesce("component", "fingerprint")),
        "labelled",
    )
    representatives_df = labelled_df.groupBy("component").agg(
        F.min(struct(*DOC_KEY)).alias("first")
    )
    return join_skewed_aggregate(labelled_df, representatives_df, "component").drop(
        "component"
    )


def _materialize_clusters(
    docs: DataFrame, shingle_words: int, radius: int, cell_size: int, tile_size: int
) -> DataFrame:
    if shingle_words < 1 or not 0 <= radius < _FINGERPRINT_BITS:
        raise ValueError(
            "shingles need a word or more, and the radius must be from 0 to 63"
        )
    with workspace(docs.sparkSession, "simhash") as ws:
        return keep(
            _cluster_documents(docs, ws, shingle_words, radius, cell_size, tile_size),
            "simhash-classes",
        )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = MAX_HAMMING_DISTANCE,
    cell_size: int = CELL_SIZE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Add the 64-bit ``fingerprint`` and ``component_id``, the smallest id in the connected component.

    Fingerprints are connected if they differ in at most ``radius`` bits. Shingles are word n-grams,
    split on ASCII whitespace with A-Z lowercased; a text shorter than ``shingle_words`` is one shingle.
    A null or empty text has fingerprint zero and is matched like any other. A component with only null
    ids has a null ``component_id``. ``cell_size`` and ``tile_size`` affect task size, never the result.
    """
    clustered_df = pack_keyed_rows(docs).join(
        _materialize_clusters(docs, shingle_words, radius, cell_size, tile_size),
        DOC_KEY,
    )
    return unpack_rows(
        clustered_df,
        fingerprint=col("fingerprint"),
        component_id=nullif(col("first.doc"), lit(NULL_ID_SENTINEL)),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep one row per cluster, the one with the smallest id, preserving the schema of ``docs``."""
    representatives_df = (
        _materialize_clusters(docs, shingle_words, radius, CELL_SIZE, TILE_SIZE)
        .select("first.*")
        .distinct()
    )
    # The join output is already partitioned by key, so deduplicating it needs no second shuffle.
    return unpack_rows(
        pack_keyed_rows(docs)
        .join(representatives_df, DOC_KEY, "left_semi")
        .dropDuplicates(DOC_KEY)
    )
