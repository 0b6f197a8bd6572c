"""Connected components of the teammate graph, in which players are linked by shared lineups."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoutline.models.iteration import IterationCheckpointer
from scoutline.operators.skew import skew_join
from scoutline.operators.teams import GAME_TEAM_KEY

LINKS_PER_CHUNK = 2_000_000
_EDGE_SCHEMA = "child bigint, parent bigint"


def _contract_to_stars(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Replace the given edges with one edge from each non-root node to the minimum node of its local component."""
    edges = pa.Table.from_batches(batches)
    nodes, endpoints = np.unique(
        [edges["child"].to_numpy(), edges["parent"].to_numpy()], return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    is_child = nodes[root] != nodes
    return pa.record_batch({"child": nodes[is_child], "parent": nodes[root[is_child]]})


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges into stars, one bounded chunk at a time.

    Chunks overlap by one edge, so a child's edges are merged even if they span a chunk boundary.
    """
    chunk, num_rows = [], 0
    for batch in batches:
        chunk.append(batch)
        num_rows += batch.num_rows
        if num_rows >= LINKS_PER_CHUNK:
            yield _contract_to_stars(chunk)
            chunk = [batch.slice(batch.num_rows - 1)]
            num_rows = 0
    if num_rows:
        yield _contract_to_stars(chunk)


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each node (``child``) to the minimum node of its component (``parent``), omitting rows for the roots.

    Each iteration contracts the edges within every partition and then points every child at its minimum
    grandparent. These are the small-star and large-star steps of Kiveris et al. (2014), so long paths
    shrink geometrically. No step needs to collect all children of a parent, regardless of its degree.
    """
    checkpointer = IterationCheckpointer("components")
    edges = edges.select("child", "parent")
    while True:
        stars = checkpointer.advance(
            edges.mapInArrow(_contract_partition, _EDGE_SCHEMA).distinct()
        )
        endpoints = stars.selectExpr("stack(2, child, 1, parent, 0) AS (node, parents)")
        degrees = endpoints.groupBy("node").agg(
            F.sum("parents").alias("parents"), F.count("*").alias("links")
        )
        if degrees.filter("parents > 0 AND links > 1").isEmpty():
            return stars
        grandparents = stars.groupBy(F.col("child").alias("parent")).agg(
            F.min("parent").alias("grandparent")
        )
        reparented = skew_join(stars, grandparents, ["parent"], "left").selectExpr(
            "child", "nvl(grandparent, parent) AS parent"
        )
        edges = reparented.repartition("child").sortWithinPartitions("child", "parent")


def find_teammate_components(stats: DataFrame) -> DataFrame:
    """Return each player's component id (its minimum player id) and component size."""
    # Linking each player to the lineup's minimum id connects the lineup without generating all pairs.
    lineup_roots = stats.groupBy(GAME_TEAM_KEY).agg(F.min("player_id").alias("parent"))
    edges = (
        skew_join(stats, lineup_roots, GAME_TEAM_KEY)
        .selectExpr("player_id AS child", "parent")
        .distinct()
    )
    components = find_connected_components(edges).withColumnRenamed(
        "child", "player_id"
    )
    players = stats.select("player_id").distinct().join(components, "player_id", "left")
    child_counts = components.groupBy(F.col("parent").alias("circle_id")).agg(
        F.count("*").alias("others")
    )
    members = players.selectExpr("player_id", "nvl(parent, player_id) AS circle_id")
    return skew_join(members, child_counts, ["circle_id"], "left").selectExpr(
        "player_id", "circle_id", "1 + nvl(others, 0) AS circle_size"
    )
