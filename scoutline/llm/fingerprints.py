"""Bottom-k sketches, which summarize a text by its ``k`` smallest shingle hashes.

Each sketch is a uniform sample taken with the same hash function, so sketches can be compared and merged without
the original texts (Broder, 1997; Beyer et al., 2007). A sketch with fewer than ``k`` hashes holds the full set and
gives exact results. Otherwise, resemblance (Jaccard similarity) has a standard error of at most 0.5 / sqrt(k), and
distinct counts have a relative standard error of about 1 / sqrt(k).
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoutline.llm.corpus import private_name
from scoutline.llm.tasks import (
    list_array,
    sizes_to_offsets,
    concat_ranges,
    summarise_texts,
)
from scoutline.llm.words import shingle_sets

_HASH_RANGE = 2.0**63
_MAX_HASH = 2**63 - 1
_HEX_DIGITS = 16


@dataclass(frozen=True)
class BottomKSketcher:
    """Column functions for sketches (ascending integer arrays). Only sketches with the same settings are compatible.

    Null texts and texts with no words produce an empty sketch. Two empty sketches have a resemblance of 1, and an
    empty sketch is fully contained in any other. Estimates from a null sketch are null.
    """

    k: int = 128
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if self.k < 2 or self.shingle_words < 1:
            raise ValueError(
                "A sketch needs two hashes or more, and a shingle one word or more"
            )

    def sketch(self, text: Column | str) -> Column:
        """Compute the sketch of an entire text of any length. See ``shingle_sets`` for how shingles are built."""

        def compute_bottom_k(texts: pa.Array) -> pa.ListArray:
            hashes, offsets = shingle_sets(texts, self.shingle_words)
            sizes = np.minimum(np.diff(offsets), self.k)
            return list_array(
                hashes[concat_ranges(offsets[:-1], sizes)], sizes_to_offsets(sizes)
            )

        return summarise_texts(text, compute_bottom_k, "array<bigint>")

    def merge(self, left: Column, right: Column) -> Column:
        """Merge two sketches. The result is identical to sketching the union of their shingle sets."""
        return F.slice(F.sort_array(F.array_union(left, right)), 1, self.k)

    def merge_groups(
        self, df: DataFrame, group_cols: Sequence[str], sketch_col: str = "sketch"
    ) -> DataFrame:
        """Merge the sketches in each group, such as the pages of a book or all documents from a source.

        Each task emits only its ``k`` smallest distinct hashes per group. Null keys form their own group, and
        null sketches are ignored.
        """
        hash_col = private_name("hash")
        rank_col = private_name("rank")
        hashes = df.select(
            *group_cols, F.explode_outer(sketch_col).alias(hash_col)
        ).distinct()
        window = Window.partitionBy(*group_cols).orderBy(F.asc_nulls_last(hash_col))
        bottom_k = hashes.withColumn(rank_col, F.row_number().over(window)).filter(
            F.col(rank_col) <= self.k
        )
        return bottom_k.groupBy(*group_cols).agg(
            F.sort_array(F.collect_list(hash_col)).alias(sketch_col)
        )

    def distinct_shingles(self, sketch: Column) -> Column:
        """Return an unbiased estimate of the number of distinct shingles."""
        size = F.array_size(sketch)
        return F.when(size < self.k, size).otherwise(
            (self.k - 1) * _HASH_RANGE / F.get(sketch, self.k - 1)
        )

    def resemblance(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity of two texts' shingle sets, from 0 to 1."""
        intersection_size = F.array_size(F.array_intersect(left, right))
        union_size = (
            self._known_to_both(left, right)
            + self._known_to_both(right, left)
            - intersection_size
        )
        return F.when(union_size == 0, 1.0).otherwise(intersection_size / union_size)

    def containment(self, query: Column, reference: Column) -> Column:
        """Estimate the fraction of shingles in ``query`` that also occur in ``reference``.

        Returns null if ``reference`` is so much larger that no hash in ``query`` falls within its sketch's range.
        """
        intersection_size = F.array_size(F.array_intersect(query, reference))
        is_empty = (F.array_size(query) == 0) & reference.isNotNull()
        return F.when(is_empty, 1.0).otherwise(
            F.try_divide(intersection_size, self._known_to_both(query, reference))
        )

    def _known_to_both(self, sketch: Column, other: Column) -> Column:
        """Count the hashes in ``sketch`` that fall within the hash range fully covered by ``other``."""
        threshold = F.coalesce(F.get(other, self.k - 1), F.lit(_MAX_HASH))
        return F.array_size(F.filter(sketch, lambda value: value <= threshold))


def to_hex(sketch: Column) -> Column:
    """Encode a sketch as a hex string, for tables and tools that do not support arrays."""
    return F.lower(
        F.array_join(
            F.transform(sketch, lambda value: F.lpad(F.hex(value), _HEX_DIGITS, "0")),
            "",
        )
    )


def from_hex(fingerprint: Column) -> Column:
    """Decode a hex string produced by ``to_hex`` into a sketch."""
    hex_hashes = F.regexp_extract_all(fingerprint, F.lit(f".{{{_HEX_DIGITS}}}"), 0)
    return F.transform(hex_hashes, lambda digits: F.conv(digits, 16, 10).cast("bigint"))
