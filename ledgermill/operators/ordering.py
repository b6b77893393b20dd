"""Skew-tolerant row numbers, running aggregates and as-of joins.

A window processes an entire group in one task, and one voucher, code or name may account for a
third of all rows. Large groups are therefore range-partitioned by group *and* sort order into even
slices, spreading each over many tasks. Windows run within each slice and are combined with partial
aggregates from the group's other slices. Only groups that cross a slice boundary need these, so
there are fewer carry-over values than slices, regardless of data size.

Slicing costs a shuffle and a write, which is unnecessary for groups that fit in one task. When most
do, callers pass a `sized_by` table that is cheap to scan and has roughly as many rows per group or
more, such as the source lines of an aggregate. Only groups that are large in that table are sliced.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgermill.functions.money import null_to_zero
from ledgermill.operators.partitioning import in_large_group
from ledgermill.sources.scratch import materialize

_SLICE = "_slice"
_ONLY_GROUP = "_only_group"

SortOrder = Sequence[Column | str]


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped rows sorted ascending by `order`, which must be unique within each group.

    Create instances with `of`. `whole` and `sliced` hold the rows of the small and large groups,
    including any columns added so far. Partial aggregates are computed from the materialized slices
    in `stored`, which do not have those columns.
    """

    group: Sequence[str]
    order: SortOrder
    whole: DataFrame
    sliced: DataFrame | None = None
    stored: DataFrame | None = None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        group_by: Sequence[str],
        order_by: SortOrder,
        sized_by: DataFrame | None = None,
    ) -> "OrderedGroups":
        """Range-partition the groups that are large in `sized_by`, or all groups if it is None.

        An empty `group_by` treats all rows as one group. `sized_by` may omit some grouping columns.
        """
        if not group_by:
            rows, group_by = rows.withColumn(_ONLY_GROUP, F.lit(True)), [_ONLY_GROUP]
        if sized_by is None:
            is_large = F.lit(True)
        else:
            is_large = in_large_group(
                sized_by, [key for key in group_by if key in sized_by.columns]
            )
        if is_large is None:
            return cls(group_by, order_by, rows)

        # Range boundaries are sampled, so materialize the slices to keep them stable across reads.
        partitioned = rows.where(is_large).repartitionByRange(*group_by, *order_by)
        stored = materialize(partitioned.withColumn(_SLICE, F.spark_partition_id()))
        # Partition by slice ID, as hashing would often put several slices in the same window task.
        sliced = stored.repartitionById(len(stored.inputFiles()) + 1, _SLICE)
        return cls(group_by, order_by, rows.where(~is_large), sliced, stored)

    @property
    def rows(self) -> DataFrame:
        """All rows, including the columns added so far."""
        if self.sliced is None:
            return self.whole
        return self.whole.unionByName(self.sliced.drop(_SLICE)).drop(_ONLY_GROUP)

    def where(self, condition: Column) -> "OrderedGroups":
        """Filter the rows and make the columns added so far available to later steps."""
        filtered = (
            None if self.sliced is None else materialize(self.sliced.where(condition))
        )
        return replace(
            self, whole=self.whole.where(condition), sliced=filtered, stored=filtered
        )

    def running_sum(self, output_col: str, value: Column) -> "OrderedGroups":
        """Add the cumulative sum of `value` within each group, including the current row."""
        return self._scan(
            output_col,
            F.sum,
            null_to_zero(value),
            lambda local_sum, offset: local_sum + null_to_zero(offset),
        )

    def running_max(
        self, output_col: str, value: Column, include_own: bool = True
    ) -> "OrderedGroups":
        """Add the maximum non-null `value` over the group's preceding rows.

        The current row is included if `include_own` is set. For a struct that starts with the sort
        columns, the maximum is the most recent value.
        """
        return self._scan(output_col, F.max, value, F.greatest, include_own)

    def following_min(
        self, output_col: str, value: Column, include_own: bool = True
    ) -> "OrderedGroups":
        """Add the minimum non-null `value` over the group's following rows.

        The current row is included if `include_own` is set.
        """
        return self._scan(
            output_col, F.min, value, F.least, include_own, direction=F.desc
        )

    def _scan(
        self,
        output_col: str,
        aggregate: Callable[[Column | str], Column],
        value: Column,
        combine: Callable[[Column, Column], Column],
        include_own: bool = True,
        direction: Callable[[Column | str], Column] = F.asc,
    ) -> "OrderedGroups":
        def apply_window(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
            running_window = (
                Window.partitionBy(*partition_by)
                .orderBy(*map(direction, self.order))
                .rowsBetween(Window.unboundedPreceding, 0 if include_own else -1)
            )
            return rows.withColumn(output_col, aggregate(value).over(running_window))

        result = replace(self, whole=apply_window(self.whole, self.group))
        if self.sliced is None:
            return result

        slice_key = [*self.group, _SLICE]
        preceding_slices_window = (
            Window.partitionBy(*self.group)
            .orderBy(direction(_SLICE))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carry_overs = (
            self.stored.groupBy(*slice_key)
            .agg(aggregate(value).alias("_summary"))
            .select(
                F.struct(*slice_key).alias("_part"),
                aggregate("_summary").over(preceding_slices_window).alias("_carried"),
            )
            .where(F.col("_carried").isNotNull())
        )
        sliced = (
            apply_window(self.sliced, slice_key)
            .join(
                F.broadcast(carry_overs), F.struct(*slice_key) == F.col("_part"), "left"
            )
            .withColumn(output_col, combine(F.col(output_col), F.col("_carried")))
            .drop("_part", "_carried")
        )
        return replace(result, sliced=sliced)


def number_rows(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: SortOrder,
    output_col: str,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Number each group's rows 1..n without gaps, ascending by `order_by`."""
    return (
        OrderedGroups.of(rows, group_by, order_by, sized_by)
        .running_sum(output_col, F.lit(1))
        .rows
    )


def as_of_join(
    rows: DataFrame, changes: DataFrame, key: str, time_col: str, value_col: str
) -> DataFrame:
    """Add `value_col` from the key's latest change at or before each row's time, or null if none.

    `changes` contains `key`, `time_col` (null means always effective), `value_col` and a `step`
    that increases with time and breaks ties. Rows and changes are unioned and forward-filled per
    key rather than joined, so the cost for a hot key grows with rows + changes, not rows * changes.
    """
    change_events = materialize(
        changes.select(key, time_col, F.struct("step", value_col).alias("_change"))
    )
    timeline = rows.unionByName(change_events, allowMissingColumns=True)
    # The hash acts as a salt, letting rows with the same key and time spread across slices.
    order_by = [time_col, F.col("_change").isNull(), F.xxhash64(*timeline.columns)]
    ordered_groups = OrderedGroups.of(timeline, [key], order_by, sized_by=timeline)
    forward_filled = ordered_groups.running_max("_last", F.col("_change")).rows
    return forward_filled.where(F.col("_change").isNull()).select(
        *rows.columns, f"_last.{value_col}"
    )
