"""Window calculations over groups that are too large for one task.

A standard window sends a whole group to one task, and one league or very active player can account for a third
of a table. Here each group is split into consecutive slices. The window runs within each slice, and one
summary row per slice carries forward the aggregate of the preceding slices.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from scoutline.sources.scratch import materialize

ROWS_PER_TASK = 250_000

_SLICE, _CARRIED = "slice_no", "carried"


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, ranked from 1. Spark limits each group before the shuffle."""
    window = Window.partitionBy(*group_cols).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(window)).filter(
        F.col(rank_col) <= n
    )


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    return top_n_per_group(df, group_cols, order_by, 1, "group_rank").drop("group_rank")


def _take_last(values: Column, n: int) -> Column:
    return F.reverse(F.slice(F.reverse(values), 1, n))


@dataclass(frozen=True)
class Ordered:
    """Rows with a total order within each group. Group columns must be non-null; wrap nullable ones in a struct."""

    sliced: DataFrame
    groups: Sequence[str]
    order: Sequence[Column | str]
    tasks: int | None = None

    @classmethod
    def by_range(
        cls, df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
    ) -> "Ordered":
        """Slice by range partitioning. The bounds are sampled, so the slices are materialized to keep them stable."""
        sliced = df.repartitionByRange(*group_cols, *order_by).withColumn(
            _SLICE, F.spark_partition_id()
        )
        return cls(materialize(sliced, "ordered"), group_cols, order_by)

    @classmethod
    def by_position(
        cls, df: DataFrame, group_cols: Sequence[str], position_col: str, bits: int = 14
    ) -> "Ordered":
        """Slice by the high-order bits of an integer column that is unique within its group. ``df`` is read twice."""
        return cls(
            df.withColumn(_SLICE, F.shiftright(position_col, bits)),
            group_cols,
            [position_col],
        )

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(_SLICE)

    def in_small_tasks(self) -> "Ordered":
        """Sort about ``ROWS_PER_TASK`` rows per task. Spark sizes tasks by compressed bytes and would assign far more."""
        parallelism = self.sliced.sparkSession.sparkContext.defaultParallelism
        return replace(
            self, tasks=max(self.sliced.count() // ROWS_PER_TASK + 1, parallelism)
        )

    def with_row_number(self, output_col: str) -> "Ordered":
        """Add a 64-bit row number that starts at 1 in each group."""
        return self.with_running_total(output_col, F.lit(1))

    def with_running_total(self, output_col: str, value: Column) -> "Ordered":
        """Add the cumulative sum of a non-null ``value``, including the current row."""
        local_sum = F.sum(value).over(
            self._in_slice.rowsBetween(Window.unboundedPreceding, 0)
        )
        return self._with_carry(
            output_col,
            self._carry(F.sum, value),
            local_sum + F.coalesce(_CARRIED, F.lit(0)),
        )

    def with_earlier_max(self, output_col: str, value: Column) -> "Ordered":
        """Add the maximum ``value`` over all preceding rows; null for the first row of a group."""
        local_max = F.max(value).over(
            self._in_slice.rowsBetween(Window.unboundedPreceding, -1)
        )
        return self._with_carry(
            output_col,
            self._carry(F.max, value),
            F.greatest(local_max, F.col(_CARRIED)),
        )

    def with_previous(self, output_col: str, value: Column, n: int = 1) -> "Ordered":
        """Add an array of the non-null ``value`` from up to ``n`` preceding rows, oldest first."""
        tails = self.sliced.select(
            *self.groups,
            _SLICE,
            F.collect_list(value)
            .over(self._in_slice.rowsBetween(1 - n, 0))
            .alias("tail"),
            F.lead(_SLICE).over(self._in_slice).isNull().alias("ends_slice"),
        ).filter("ends_slice")
        preceding_tails = F.flatten(
            F.collect_list("tail").over(self._across_slices.rowsBetween(-n, -1))
        )
        carry = tails.select(
            *self.groups, _SLICE, preceding_tails.alias(_CARRIED)
        ).filter(F.size(_CARRIED) > 0)
        local_values = F.collect_list(value).over(self._in_slice.rowsBetween(-n, -1))
        return self._with_carry(
            output_col,
            carry,
            _take_last(F.concat(F.coalesce(_CARRIED, F.array()), local_values), n),
        )

    @property
    def _in_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.groups, _SLICE).orderBy(*self.order)

    @property
    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.groups).orderBy(_SLICE)

    def _carry(
        self, agg_func: Callable[[Column | str], Column], value: Column
    ) -> DataFrame:
        slice_aggs = self.sliced.groupBy(*self.groups, _SLICE).agg(
            agg_func(value).alias(_CARRIED)
        )
        preceding_agg = agg_func(_CARRIED).over(
            self._across_slices.rowsBetween(Window.unboundedPreceding, -1)
        )
        return slice_aggs.withColumn(_CARRIED, preceding_agg).filter(
            F.col(_CARRIED).isNotNull()
        )

    def _with_carry(
        self, output_col: str, carry: DataFrame, result: Column
    ) -> "Ordered":
        sliced = (
            self.sliced.repartition(self.tasks, *self.groups, _SLICE)
            if self.tasks
            else self.sliced
        )
        joined = sliced.join(carry, [*self.groups, _SLICE], "left")
        return replace(
            self, sliced=joined.withColumn(output_col, result).drop(_CARRIED)
        )
