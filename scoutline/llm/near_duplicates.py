"""Near-duplicate detection using b-bit MinHash LSH, verified against the full shingle sets.

1. Documents with identical shingle sets are linked directly, and only the first goes on to LSH.
2. Documents whose signatures share a band go into the same bucket. Each is compared only with the bucket's leader,
   which resolves even a very large cluster of variants in linear time.
3. A bucket that still spans several components is split into tiles of bounded size, where documents outside the
   leader's component are compared with all others. A tile emits a spanning forest instead of all matching pairs.

Every pair in a bucket is therefore either connected or compared, with no cap on bucket size. Steps 2 and 3 both
prefilter pairs by signature and reread only the documents that pass.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoutline.llm.corpus import private_name, with_struct_fields
from scoutline.llm.joins import sparse_join, materialize_compact
from scoutline.llm.minhash import MinHash
from scoutline.llm.tasks import (
    list_array,
    flatten_lists,
    map_texts,
    sizes_to_offsets,
    concat_ranges,
    iter_sorted_groups,
    struct_array,
)
from scoutline.llm.words import shingle_sets
from scoutline.models.components import find_connected_components
from scoutline.operators.ordering import first_per_group, top_n_per_group
from scoutline.operators.skew import skew_join

_TILE_KEY = ["bucket", "low_block", "high_block"]
_SIGNATURE_SCHEMA = "n_shingles bigint, set_digest binary, signature array<bigint>"
_ROWS_PER_CHUNK = 16


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Links documents whose shingle sets (see ``shingle_sets``) have a Jaccard similarity of at least ``percent``.

    With the default signature, the false negative rate is below one in a million at exactly 80 percent similarity,
    and far lower for more similar pairs. Each side of a tile is limited to roughly ``block_docs`` documents or
    ``block_shingles`` shingles. These two settings affect only partitioning, not results.
    """

    shingle_words: int = 5
    percent: int = 80
    minhash: MinHash = MinHash()
    block_docs: int = 500
    block_shingles: int = 500_000

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs one word or more, and the percentage must be from 1 to 100"
            )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every input row.

        The component id is the lowest id in the connected component, and that document is kept. Texts are never
        truncated. Null texts and texts without words are not linked. Rows with a null id are not linked either,
        and are kept with a null component. Rows that share an id are treated as one document with the links of
        all their texts. Other columns are ignored.
        """
        texts = docs.select(F.col("doc_id").cast("bigint"), "text")
        signatures = materialize_compact(
            with_struct_fields(
                texts, map_texts("text", self._sign, _SIGNATURE_SCHEMA)
            ).drop("text"),
            "signed",
        )
        linkable = signatures.filter("doc_id IS NOT NULL AND n_shingles > 0")
        unique_docs = materialize_compact(
            first_per_group(linkable, ["set_digest"], ["doc_id"]), "originals"
        )
        exact_matches = skew_join(
            linkable,
            unique_docs.selectExpr("set_digest", "doc_id AS parent"),
            ["set_digest"],
        )
        exact_links = exact_matches.selectExpr("doc_id AS child", "parent").filter(
            "child != parent"
        )

        candidates, memberships = self._buckets(unique_docs)
        roots = find_connected_components(
            materialize_compact(
                exact_links.union(self._leader_links(texts, candidates, memberships)),
                "links",
            )
        )
        tiles = self._open_tiles(candidates, memberships, roots)
        if not tiles.isEmpty():
            with_shingles = skew_join(tiles, self._sets(texts, tiles), ["doc_id"])
            links = materialize_compact(
                _map_tiles(with_shingles, self._forest, "child bigint, parent bigint"),
                "links",
            )
            roots = (
                roots
                if links.isEmpty()
                else find_connected_components(roots.union(links))
            )

        with_roots = signatures.join(roots, F.col("doc_id") == F.col("child"), "left")
        component_id = F.coalesce("parent", "doc_id").alias("component_id")
        is_kept = F.isnull("parent").alias("kept")
        return with_roots.select("doc_id", "n_shingles", component_id, is_kept)

    def remove(self, docs: DataFrame) -> DataFrame:
        """Deduplicate to one document per group, with all columns. For duplicate ids, keep the first row by text."""
        id_counts = self.groups(docs).dropna().groupBy("doc_id", "kept").count()
        duplicate_ids = materialize_compact(
            id_counts.filter("NOT kept OR count > 1"), "duplicates"
        )
        doc_id = F.col("doc_id").cast("bigint")
        rank_col = private_name("rank")
        repeated_rows = sparse_join(
            docs, doc_id, duplicate_ids.filter("kept").select("doc_id"), "inner"
        )
        first_rows = top_n_per_group(
            repeated_rows, ["doc_id"], [F.asc_nulls_last("text")], 1, rank_col
        ).drop(rank_col)
        return sparse_join(docs, doc_id, duplicate_ids.select("doc_id"), "anti").union(
            first_rows
        )

    def _sign(self, texts: pa.Array) -> pa.StructArray:
        hashes, offsets = shingle_sets(texts, self.shingle_words)
        signatures = self.minhash.signatures(hashes, offsets)
        return struct_array(
            n_shingles=np.diff(offsets),
            set_digest=pa.array(
                map(xxhash.xxh3_128_digest, np.split(hashes, offsets[1:-1])),
                pa.binary(),
            ),
            signature=list_array(
                signatures.ravel(), np.arange(len(offsets)) * self.minhash.bands
            ),
        )

    def _buckets(self, unique_docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the documents that share any band, and their memberships: ``bucket``, ``doc_id`` and ``leader``.

        A bucket's leader is the member with the largest total size of shared buckets across all bands. In a cluster
        of variants, that is the one closest to their common source.
        """
        bands = unique_docs.select(
            "doc_id", F.posexplode("signature").alias("band", "value")
        )
        bucketed = bands.select(
            "doc_id",
            (F.col("value") * self.minhash.bands + F.col("band")).alias("bucket"),
        )
        shared_buckets = materialize_compact(
            bucketed.groupBy("bucket").count().filter("count > 1"), "buckets"
        )
        members = materialize_compact(
            sparse_join(bucketed, F.col("bucket"), shared_buckets, "inner"), "members"
        )
        collision_counts = members.groupBy("doc_id").agg(
            F.sum("count").alias("company")
        )
        candidates = materialize_compact(
            unique_docs.drop("set_digest").join(collision_counts, "doc_id"),
            "candidates",
        )
        leader = F.min_by("doc_id", F.struct(-F.col("company"), "doc_id")).alias(
            "leader"
        )
        leaders = members.join(candidates, "doc_id").groupBy("bucket").agg(leader)
        return candidates.drop("company"), materialize_compact(
            skew_join(members.drop("count"), leaders, ["bucket"]), "seats"
        )

    def _sets(self, texts: DataFrame, doc_ids: DataFrame) -> DataFrame:
        """Compute ``shingles`` for each document in ``doc_ids``."""
        selected = sparse_join(
            texts, F.col("doc_id"), doc_ids.select("doc_id").distinct(), "inner"
        ).distinct()
        shingles = map_texts(
            "text",
            lambda chunk: list_array(*shingle_sets(chunk, self.shingle_words)),
            "array<bigint>",
        )
        return selected.select("doc_id", shingles.alias("shingles"))

    def _leader_links(
        self, texts: DataFrame, candidates: DataFrame, memberships: DataFrame
    ) -> DataFrame:
        def join_both_sides(
            pairs: DataFrame, lookup: DataFrame, column: str
        ) -> DataFrame:
            with_doc_value = pairs.join(
                lookup.selectExpr("doc_id", f"{column} AS own"), "doc_id"
            )
            return skew_join(
                with_doc_value,
                lookup.selectExpr("doc_id AS leader", f"{column} AS other"),
                ["leader"],
            )

        pairs = (
            memberships.select("doc_id", "leader").filter("doc_id != leader").distinct()
        )
        is_similar = self.minhash.similarity(
            "own", "other"
        ) >= self.minhash.lowest_estimate(self.percent / 100)
        similar_pairs = materialize_compact(
            join_both_sides(pairs, candidates, "signature")
            .filter(is_similar)
            .select("doc_id", "leader"),
            "close",
        )
        shingles = materialize_compact(
            self._sets(
                texts,
                similar_pairs.selectExpr("explode(array(doc_id, leader)) AS doc_id"),
            ),
            "sets",
        )
        n_shared = F.size(F.array_intersect("own", "other")).cast("bigint")
        total_size = F.size("own") + F.size("other")
        verified = join_both_sides(similar_pairs, shingles, "shingles").filter(
            self._is_link(n_shared, total_size.cast("bigint"))
        )
        return verified.selectExpr("doc_id AS child", "leader AS parent")

    def _is_link(self, n_shared, total_size):
        """Check that 100 * intersection >= percent * union, using integer arithmetic."""
        return n_shared * (100 + self.percent) >= total_size * self.percent

    def _open_tiles(
        self, candidates: DataFrame, memberships: DataFrame, roots: DataFrame
    ) -> DataFrame:
        """Split unresolved buckets into tiles, keeping members whose signature is similar to one in another component."""
        with_doc_root = memberships.join(
            roots.selectExpr("child AS doc_id", "parent AS root"), "doc_id", "left"
        )
        with_roots = skew_join(
            with_doc_root,
            roots.selectExpr("child AS leader", "parent"),
            ["leader"],
            "left",
        )
        components = with_roots.selectExpr(
            "bucket",
            "doc_id",
            "nvl(root, doc_id) AS component",
            "nvl(parent, leader) AS led",
        )
        members = components.join(candidates.drop("signature"), "doc_id")

        is_outer = F.col("component") != F.col("led")
        cost = F.greatest(
            F.col("n_shingles"), F.lit(-(-self.block_shingles // self.block_docs))
        )
        outer_blocks, inner_blocks = (
            F.ceil(F.sum(F.when(side, cost)) / self.block_shingles)
            for side in (is_outer, ~is_outer)
        )
        block_counts = (
            members.groupBy("bucket")
            .agg(outer_blocks.alias("n_outer"), inner_blocks.alias("n_inner"))
            .filter("n_outer > 0")
        )
        doc_hash = F.xxhash64("doc_id")
        n_outer = F.col("n_outer")
        n_inner = F.col("n_inner")
        block = F.when(is_outer, F.pmod(doc_hash, n_outer)).otherwise(
            n_outer + F.pmod(doc_hash, n_inner)
        )
        partner_blocks = F.sequence(
            F.lit(0), F.when(is_outer, n_outer + n_inner).otherwise(n_outer) - 1
        )
        blocked = skew_join(members, block_counts, ["bucket"]).withColumns(
            {"block": block, "partner": F.explode(partner_blocks)}
        )
        tiled = blocked.join(candidates.drop("n_shingles"), "doc_id").selectExpr(
            "bucket",
            "least(block, partner) AS low_block",
            "greatest(block, partner) AS high_block",
            *("block", "doc_id", "component", "signature"),
        )
        return materialize_compact(
            _map_tiles(tiled, self._close_members, tiled.schema.toNullable()), "tiles"
        )

    def _close_pairs(
        self, tile: pa.RecordBatch, threshold: float
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield low-block rows with their similar high-block rows. A pair is emitted only for its first shared band."""
        bucket, low_block, high_block = (tile[key][0].as_py() for key in _TILE_KEY)
        blocks = tile["block"].to_numpy()
        components = tile["component"].to_numpy()
        signatures = tile["signature"].flatten().to_numpy().reshape(len(tile), -1)
        low_rows = np.flatnonzero(blocks == low_block)
        high_rows = np.flatnonzero(blocks == high_block)
        for start in range(0, len(low_rows), _ROWS_PER_CHUNK):
            rows = low_rows[start : start + _ROWS_PER_CHUNK]
            is_candidate = components[rows, None] != components[high_rows]
            if low_block == high_block:
                is_candidate &= rows[:, None] < high_rows
            if is_candidate.any():
                xor = signatures[rows, None] ^ signatures[high_rows]
                is_candidate &= xor[..., : bucket % self.minhash.bands].all(axis=2)
                is_candidate[is_candidate] = (
                    self.minhash.similarities(xor[is_candidate]) >= threshold
                )
                yield from (
                    (row, high_rows[mask])
                    for row, mask in zip(rows, is_candidate)
                    if mask.any()
                )

    def _close_members(
        self, tiles: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        threshold = self.minhash.lowest_estimate(self.percent / 100)
        for tile in tiles:
            has_neighbor = np.zeros(len(tile), bool)
            for row, neighbors in self._close_pairs(tile, threshold):
                has_neighbor[row] = has_neighbor[neighbors] = True
            if has_neighbor.any():
                yield tile.filter(has_neighbor)

    def _forest(self, tiles: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each tile's spanning forest, verifying pairs on their full shingle sets unless already connected."""
        threshold = self.minhash.lowest_estimate(self.percent / 100)
        for tile in tiles:
            hashes, offsets = flatten_lists(tile["shingles"])
            unique_hashes, shingle_ids = np.unique(hashes, return_inverse=True)
            sizes = np.diff(offsets)
            marked_by = np.full(len(unique_hashes), -1, np.int32)
            components = tile["component"].to_numpy()
            roots = components.copy()
            for row, neighbors in self._close_pairs(tile, threshold):
                neighbors = neighbors[roots[neighbors] != roots[row]]
                marked_by[shingle_ids[offsets[row] : offsets[row + 1]]] = row
                is_shared = (
                    marked_by[
                        shingle_ids[concat_ranges(offsets[neighbors], sizes[neighbors])]
                    ]
                    == row
                )
                n_shared = np.add.reduceat(
                    is_shared, sizes_to_offsets(sizes[neighbors])[:-1], dtype=np.int64
                )
                merged_roots = roots[
                    [
                        row,
                        *neighbors[
                            self._is_link(n_shared, sizes[row] + sizes[neighbors])
                        ],
                    ]
                ]
                roots[np.isin(roots, merged_roots)] = merged_roots.min()
            if (changed := roots != components).any():
                yield pa.record_batch(
                    {"child": components[changed], "parent": roots[changed]}
                )


def _map_tiles(
    members: DataFrame, func: Callable[[Iterator], Iterator], schema: object
) -> DataFrame:
    partitioned = members.repartition(*_TILE_KEY).sortWithinPartitions(*_TILE_KEY)
    return partitioned.mapInArrow(
        lambda batches: func(iter_sorted_groups(batches, _TILE_KEY)), schema
    )
