"""Connected components by randomised contraction."""

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, greatest, least, lit, min_by, xxhash64

from starsift.frames import create_empty_df


def _to_undirected_edges(edges: DataFrame) -> DataFrame:
    normalized_df = edges.select(
        least("left", "right").alias("left"), greatest("left", "right").alias("right")
    )
    return normalized_df.where("left != right").distinct()


def _find_min_hash_neighbours(edges: DataFrame, round_no: int) -> DataFrame:
    """Return each node's ``leader``: the node with this round's smallest hash among itself and its neighbours."""
    candidates = edges.selectExpr(
        "stack(4, left, left, left, right, right, left, right, right) AS (node, choice)"
    )
    return candidates.groupBy("node").agg(
        min_by("choice", xxhash64(lit(round_no), "choice")).alias("leader")
    )


def connected_components(
    edges: DataFrame, materialize: Callable[[DataFrame, str], DataFrame]
) -> DataFrame:
    """Return ``node`` and ``component`` for each node connected to another by ``edges`` (``left``, ``right``).

    A component is identified by one of its nodes. Each round merges every node into its leader, which
    shrinks every component by a constant fraction, so even a path graph takes a logarithmic number of
    rounds. No step builds a node's adjacency list. Each round's results are passed to ``materialize``,
    which takes a DataFrame and a name and returns the materialized DataFrame.
    """
    leaders_by_round = []
    for round_no in count():
        edges = materialize(_to_undirected_edges(edges), "links")
        if edges.isEmpty():
            break
        leaders_by_round.append(
            leaders := materialize(
                _find_min_hash_neighbours(edges, round_no), "leaders"
            )
        )
        for endpoint in ("left", "right"):
            edges = (
                edges.join(leaders.toDF(endpoint, "leader"), endpoint)
                .drop(endpoint)
                .withColumnRenamed("leader", endpoint)
            )

    node_type = edges.schema["left"].dataType.simpleString()
    labels = create_empty_df(
        edges.sparkSession, f"node {node_type}, component {node_type}"
    )
    for leaders in reversed(leaders_by_round):
        joined_df = leaders.join(labels.toDF("leader", "component"), "leader", "left")
        labels = joined_df.select(
            "node", coalesce("component", "leader").alias("component")
        )
    return labels
