"""Exact k-nearest-neighbour search over player profiles, without an all-pairs comparison.

A k-d tree partitions the space into cells of a few hundred players. Searching a player's own cell gives an upper
bound on the distance to their nearest neighbours. The full search then visits only the cells within that radius.

The tree is a list of DataFrames. Each holds a small subtree for every cell that was still oversized, fitted by one
task on a bounded sample of that cell. Sampling affects load balancing but never the result.
"""

from functools import reduce
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoutline.models.profiles import PROFILE_COLUMNS
from scoutline.operators.ordering import top_n_per_group
from scoutline.operators.skew import skew_join
from scoutline.sources.scratch import materialize

NUM_NEIGHBOURS = 5
PLAYERS_PER_CELL = 400
SUBTREE_DEPTH = 6
SAMPLES_PER_CELL = 16
_DISTANCES_PER_CHUNK = 1_000_000

_POINT_COLUMNS = ["player_id", *PROFILE_COLUMNS, "radius", "cell"]
# Subtree nodes and cells use binary heap numbering: the root is 1, and node n has children 2n and 2n + 1.
_SPLIT_OFFSET_SQL = f"array({', '.join(PROFILE_COLUMNS)})[axes[node]] - cuts[node]"
_REACHED_NODES_SQL = f"""
    CASE WHEN cuts IS NULL OR node >= size(cuts) THEN array(node)
         WHEN {_SPLIT_OFFSET_SQL} > radius THEN array(2 * node + 1)
         WHEN {_SPLIT_OFFSET_SQL} <= -radius THEN array(2 * node)
         ELSE array(2 * node, 2 * node + 1) END
"""


def _fit_subtree(sample: pd.DataFrame) -> pd.DataFrame:
    num_leaves = 2 ** sample.depth.iloc[0]
    points_by_node = {1: sample[PROFILE_COLUMNS].to_numpy()}
    axes = np.zeros(num_leaves, np.int32)
    thresholds = np.full(num_leaves, np.inf)
    for node in range(1, num_leaves):
        points = points_by_node.pop(node)
        if len(points) and np.ptp(points, axis=0).any():
            axes[node] = (points - points[0]).var(axis=0).argmax()
            values = points[:, axes[node]]
            thresholds[node] = min(
                np.median(values), values[values < values.max()].max()
            )
        is_above = points[:, axes[node]] > thresholds[node]
        points_by_node[2 * node], points_by_node[2 * node + 1] = (
            points[~is_above],
            points[is_above],
        )
    return pd.DataFrame(
        {"cell": [sample.cell.iloc[0]], "axes": [axes], "cuts": [thresholds]}
    )


def _assign_to_subcells(points: DataFrame, subtrees: DataFrame) -> DataFrame:
    """Replicate each point to every subcell within its ``radius``; radius 0 selects only the containing subcell."""
    points = skew_join(points, subtrees, ["cell"], "left").withColumn("node", F.lit(1))
    for _ in range(SUBTREE_DEPTH):
        points = points.withColumn("node", F.explode(F.expr(_REACHED_NODES_SQL)))
    return points.withColumn(
        "cell", F.expr("(cell - 1) * nvl(array_size(cuts), 1) + node")
    ).select(_POINT_COLUMNS)


def _build_kd_tree(
    points: DataFrame, players_per_cell: int
) -> tuple[list[DataFrame], DataFrame]:
    """Split cells until none exceeds ``2 * players_per_cell``. Return the tree and the points with their cell ids."""
    tree = []
    for level in count():
        depth = F.least(
            F.ceil(F.log2(F.col("count") / players_per_cell)), F.lit(SUBTREE_DEPTH)
        )
        oversized_cells = (
            points.groupBy("cell")
            .count()
            .where(F.col("count") > 2 * players_per_cell)
            .withColumn("depth", depth)
        )
        if oversized_cells.isEmpty():
            return tree, points
        hash_bucket = F.pmod(F.xxhash64("player_id", F.lit(level)), F.col("count"))
        is_sampled = hash_bucket < SAMPLES_PER_CELL * 2 ** F.col("depth")
        samples = (
            skew_join(points, oversized_cells, ["cell"])
            .where(is_sampled)
            .groupBy("cell")
        )
        subtrees = samples.applyInPandas(
            _fit_subtree, "cell bigint, axes array<int>, cuts array<double>"
        )
        tree.append(materialize(subtrees, "subtrees"))
        points = materialize(_assign_to_subcells(points, tree[-1]), "cells")


def _find_nearest_neighbours(
    queries: pd.DataFrame, candidates: pd.DataFrame, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return ids and distances of up to ``k`` nearest candidates per query point; self-matches have infinite distance."""
    candidates = candidates.sort_values("player_id")
    ids = candidates.player_id.to_numpy()
    points = candidates[PROFILE_COLUMNS].to_numpy()
    neighbour_ids, neighbour_distances = [], []
    chunk_size = max(_DISTANCES_PER_CHUNK // len(candidates), 1)
    for start in range(0, len(queries), chunk_size):
        chunk = queries.iloc[start : start + chunk_size]
        distances = np.sqrt(
            sum(
                (chunk[[name]].to_numpy() - points[:, i]) ** 2
                for i, name in enumerate(PROFILE_COLUMNS)
            )
        )
        distances[chunk[["player_id"]].to_numpy() == ids] = np.inf
        nearest_indices = np.argsort(distances, axis=1, kind="stable")[:, :k]
        neighbour_ids.append(ids[nearest_indices])
        neighbour_distances.append(
            np.take_along_axis(distances, nearest_indices, axis=1)
        )
    return np.vstack(neighbour_ids), np.vstack(neighbour_distances)


def _search(players: DataFrame, k: int, players_per_cell: int) -> DataFrame:
    points = players.selectExpr(
        "player_id", *PROFILE_COLUMNS, "0D AS radius", "1L AS cell"
    )
    tree, indexed_points = _build_kd_tree(points, max(players_per_cell, k))

    def with_search_radius(cell_points: pd.DataFrame) -> pd.DataFrame:
        return cell_points.assign(
            radius=_find_nearest_neighbours(cell_points, cell_points, k)[1][:, -1]
            * (1 + 1e-9),
            cell=1,
        )

    def search_cell(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or candidates.empty:
            return pd.DataFrame()
        ids, distances = _find_nearest_neighbours(queries, candidates, k)
        in_radius = np.isfinite(distances) & (
            distances <= queries[["radius"]].to_numpy()
        )
        query_ids = np.broadcast_to(queries[["player_id"]].to_numpy(), ids.shape)
        return pd.DataFrame(
            {
                "player_id": query_ids[in_radius],
                "neighbour_id": ids[in_radius],
                "distance": distances[in_radius],
            }
        )

    queries = reduce(
        _assign_to_subcells,
        tree,
        indexed_points.groupBy("cell").applyInPandas(
            with_search_radius, indexed_points.schema
        ),
    )
    cogrouped = queries.groupBy("cell").cogroup(indexed_points.groupBy("cell"))
    neighbours = cogrouped.applyInPandas(
        search_cell, "player_id bigint, neighbour_id bigint, distance double"
    )
    return top_n_per_group(
        neighbours, ["player_id"], ["distance", "neighbour_id"], k, "neighbour_rank"
    )


def find_similar_players(
    profiles: DataFrame,
    k: int = NUM_NEIGHBOURS,
    players_per_cell: int = PLAYERS_PER_CELL,
) -> DataFrame:
    """Find each player's ``k`` nearest other players by Euclidean distance, breaking ties by lowest id."""
    # The tree cannot split identical profiles. Only their k + 1 lowest ids can be anyone's neighbours,
    # so search only those and assign the first k as the neighbours of the remaining duplicates.
    representatives = materialize(
        top_n_per_group(profiles, PROFILE_COLUMNS, ["player_id"], k + 1, "twin_no"),
        "twins",
    )
    duplicate_groups = (
        representatives.groupBy(PROFILE_COLUMNS)
        .agg(F.sort_array(F.collect_list("player_id")).alias("ids"))
        .where(F.size("ids") > k)
    )
    duplicate_neighbours = (
        skew_join(profiles, duplicate_groups, PROFILE_COLUMNS)
        .where(F.col("player_id") > F.array_max("ids"))
        .select(
            "player_id", F.posexplode(F.slice("ids", 1, k)).alias("pos", "neighbour_id")
        )
        .selectExpr(
            "player_id", "pos + 1 AS neighbour_rank", "neighbour_id", "0D AS distance"
        )
    )
    return duplicate_neighbours.unionByName(
        _search(representatives, k, players_per_cell)
    )
