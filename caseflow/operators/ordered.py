"""Skew-tolerant window functions: row numbers, running sums and previous values.

A window function sorts each group in a single task. That is fastest for typical groups but does not scale to a skewed
key, such as a case that holds a third of the table. `with_window_measures` detects skewed groups, range-partitions
them into consecutive slices, evaluates the window per slice and then merges in the other slices' partial aggregates.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from caseflow.operators.keyed import broadcast_if_small, lookup_join
from caseflow.session import checkpointed

GROUP_LIMIT_SETTING = "spark.caseflow.window.maxGroupRows"
_GROUP_LIMIT = 100_000


class WindowMeasure(Protocol):
    """A window function that can be computed per slice and then merged."""

    def over(self, window: WindowSpec) -> Column:
        """Evaluate the measure over an ordered window that covers a whole group or one slice."""

    def of_slice(self) -> Column:
        """Return the partial aggregate that summarizes this slice for the other slices."""

    def carried(self, partial_agg: Column, slice_window: WindowSpec) -> Column:
        """Compute a slice's carry-over value from the `of_slice` aggregates in the ordered ``slice_window``."""

    def combined(self, local_value: Column, carry_over: Column) -> Column:
        """Merge a row's slice-local value with the slice's carry-over value to get the final result."""


@dataclass(frozen=True)
class RunningSum:
    """The cumulative sum of a non-null ``value`` from the start of the group through the current row."""

    value: Column

    def over(self, window: WindowSpec) -> Column:
        return F.sum(self.value).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    def of_slice(self) -> Column:
        return F.sum(self.value)

    def carried(self, partial_agg: Column, slice_window: WindowSpec) -> Column:
        return RunningSum(partial_agg).over(slice_window) - partial_agg

    def combined(self, local_value: Column, carry_over: Column) -> Column:
        return local_value + carry_over


@dataclass(frozen=True)
class GroupSum:
    """The sum of ``value`` over the whole group."""

    value: Column

    def over(self, window: WindowSpec) -> Column:
        return F.sum(self.value).over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )

    def of_slice(self) -> Column:
        return F.sum(self.value)

    def carried(self, partial_agg: Column, slice_window: WindowSpec) -> Column:
        return GroupSum(partial_agg).over(slice_window)

    def combined(self, local_value: Column, carry_over: Column) -> Column:
        return carry_over


@dataclass(frozen=True)
class PreviousValue:
    """The last non-null ``value`` before the current row. Wrap the value in a struct to avoid skipping nulls."""

    value: Column

    def over(self, window: WindowSpec) -> Column:
        return last(self.value, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def of_slice(self) -> Column:
        return max_by(self.value, when(self.value.isNotNull(), col("_sequence")))

    def carried(self, partial_agg: Column, slice_window: WindowSpec) -> Column:
        return PreviousValue(partial_agg).over(slice_window)

    def combined(self, local_value: Column, carry_over: Column) -> Column:
        return coalesce(local_value, carry_over)


def position() -> RunningSum:
    """Return a measure for the 1-based row number within a group, as a 64-bit integer."""
    return RunningSum(lit(1))


def with_window_measures(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    sized_by: DataFrame | None = None,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, partitioned by ``by`` and sorted by ``order``. An empty ``by`` spans all rows.

    ``order`` must be unique within each group. Group sizes are counted eagerly. If ``df`` is expensive to compute,
    pass a cheaper DataFrame with at least as many rows in every group as ``sized_by``.
    """
    if not by:
        return _compute_over_slices(df, lit(0), order, measures)
    skewed_keys = _find_skewed_groups(df if sized_by is None else sized_by, by)
    window = Window.partitionBy(*by).orderBy(*order)
    window_columns = {name: measure.over(window) for name, measure in measures.items()}
    if skewed_keys.isEmpty():
        return df.withColumns(window_columns)
    hashed, skewed_keys = df.withColumn("_hash", xxhash64(*by)), broadcast_if_small(
        checkpointed(skewed_keys)
    )
    regular, skewed = (
        lookup_join(hashed, skewed_keys, ["_hash"], how).drop("_hash")
        for how in ("left_anti", "left_semi")
    )
    return regular.withColumns(window_columns).unionByName(
        _compute_over_slices(skewed, struct(*by), order, measures)
    )


def top_n_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    A large group is never shuffled in full to one task. Spark pushes a small limit down to every task before the
    shuffle; for limits above its threshold, large groups are sliced.
    """
    if limit <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = df.withColumn(
            rank_col, row_number().over(Window.partitionBy(*by).orderBy(*order))
        )
    else:
        ranked = with_window_measures(df, by, order, **{rank_col: position()})
    return ranked.filter(col(rank_col) <= limit).withColumn(
        rank_col, col(rank_col).cast("int")
    )


def _find_skewed_groups(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the key ``_hash`` of every group that is too large for one task."""
    max_group_rows = int(
        df.sparkSession.conf.get(GROUP_LIMIT_SETTING, str(_GROUP_LIMIT))
    )
    return (
        df.groupBy(xxhash64(*by).alias("_hash"))
        .count()
        .filter(col("count") > max_group_rows)
        .drop("count")
    )


def _compute_over_slices(
    df: DataFrame,
    group_key: Column,
    order: Sequence[Column | str],
    measures: Mapping[str, WindowMeasure],
) -> DataFrame:
    """Compute the measures after a global sort, treating a group's rows in each partition as one slice."""
    # A sort resamples its range boundaries on every run, so checkpoint to keep slice assignments stable.
    sorted_df = df.withColumn("_group", group_key).orderBy("_group", *order)
    sliced = checkpointed(
        sorted_df.withColumns(
            {"_slice": spark_partition_id(), "_sequence": monotonically_increasing_id()}
        )
    )
    keys = ["_group", "_slice"]
    partial_aggs = sliced.groupBy(*keys).agg(
        *[measure.of_slice().alias(name) for name, measure in measures.items()]
    )
    slice_window = Window.partitionBy("_group").orderBy("_slice")
    carry_over = struct(
        *[
            measure.carried(col(name), slice_window).alias(name)
            for name, measure in measures.items()
        ]
    )
    # Safe to broadcast: at most one row per sort partition plus one per sliced group.
    joined = sliced.join(
        broadcast(partial_aggs.select(*keys, carry_over.alias("_carried"))), keys
    )
    window = Window.partitionBy(*keys).orderBy("_sequence")
    return joined.withColumns(
        {
            name: measure.combined(measure.over(window), col("_carried")[name])
            for name, measure in measures.items()
        }
    ).drop(*keys, "_sequence", "_carried")
