"""Exact percentiles computed without collecting a group's values into a single buffer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, try_divide, when

from caseflow.operators.ordered import GroupSum, RunningSum, with_window_measures
from caseflow.session import checkpointed


def compute_distribution(
    df: DataFrame,
    group_by: Sequence[str],
    value_column: str,
    percents: Sequence[int],
    **extra_counts: Column,
) -> DataFrame:
    """Compute ``samples``, ``mean`` and ``p<percent>`` over each group's non-null values.

    Each condition in ``extra_counts`` adds a count of the rows that match it.

    A percentile is the smallest value with at least that share of the values at or below it. Spark's built-in exact
    percentile collects all distinct values of a group into one buffer; here they remain rows of a histogram.
    """
    count_conditions = {"samples": col(value_column).isNotNull(), **extra_counts}
    histogram = df.groupBy(*group_by, value_column).agg(
        *[
            count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ]
    )
    samples = col("samples")
    cumulative = with_window_measures(
        checkpointed(histogram),
        group_by,
        [value_column],
        _through=RunningSum(samples),
        _total=GroupSum(samples),
    )
    return cumulative.groupBy(*group_by).agg(
        *[F.sum(name).alias(name) for name in count_conditions],
        try_divide(
            F.sum(col(value_column).cast("double") * samples), F.sum(samples)
        ).alias("mean"),
        *[
            F.min(
                when(
                    col("_through") * 100 >= col("_total") * percent, col(value_column)
                )
            ).alias(f"p{percent}")
            for percent in percents
        ],
    )
