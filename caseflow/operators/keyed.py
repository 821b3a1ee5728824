"""Skew-resistant joins and per-key row selection."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    expr,
    lit,
    max_by,
    min_by,
    octet_length,
    struct,
    xxhash64,
)

BROADCAST_LIMIT_SETTING = "spark.caseflow.broadcast.maxKeyBytes"
_BROADCAST_LIMIT = 64 * 2**20
_MAX_PUSHDOWN_KEY_BYTES = 32 * 2**10
_ROW_OVERHEAD = 64


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a ``lookup`` with one row per key. Null keys never match, and key filters push down to both sides.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle and no later
    step relies on the join's partitioning. A lookup just grouped by the key would prevent that, so the key's hash is
    added as an extra join column to force a repartition. A small lookup is still broadcast as usual.
    """
    # Cast to string so that equal numbers hash the same even if their type widths differ between the two sides.
    key_hash = F.hash(*[col(column).cast("string") for column in on])
    left, right = (side.withColumn("_key_hash", key_hash) for side in (df, lookup))
    joined = left.join(right, [*on, "_key_hash"], how)
    return joined.select(*dict.fromkeys(df.columns + joined.columns)).drop("_key_hash")


def semi_join(df: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in ``other``."""
    return lookup_join(df, other.select(*on).distinct(), on, "left_semi")


def anti_join(
    df: DataFrame, other: DataFrame, on: Sequence[str], via: str | None = None
) -> DataFrame:
    """Return the rows whose key does not exist in ``other``.

    If ``via`` is set, a match also requires equality on that column, and the join is partitioned by it instead of
    by the key.
    """
    if via is None:
        return lookup_join(df, other.select(*on).distinct(), on, "left_anti")
    keys = collect_set(struct(*on)).over(Window.partitionBy(via))
    key_sets = other.dropna(subset=list(on)).select(
        col(via).alias("_via"), keys.alias("_keys")
    )
    join_condition = (col(via) == col("_via")) & array_contains("_keys", struct(*on))
    return df.join(key_sets.dropDuplicates(["_via"]), join_condition, "left_anti")


def flagged(
    df: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    flag_column: str,
    grouped: bool = False,
) -> DataFrame:
    """Add a boolean ``flag_column`` indicating whether each row's key exists in ``other``.

    Set ``grouped`` if ``df`` was just grouped by the key: it has no hot keys, so the join reuses its partitioning.
    """
    if grouped:
        # Unlike ``distinct``, this leaves the keys sorted, so the join task does not need to buffer them again.
        flagged_keys = first_by(
            other.select(*on).withColumn(flag_column, lit(True)), on, [flag_column]
        )
        joined = df.join(flagged_keys, list(on), "left").select(
            *df.columns, flag_column
        )
    else:
        joined = lookup_join(
            df, other.select(*on).distinct().withColumn(flag_column, lit(True)), on
        )
    return joined.withColumn(flag_column, col(flag_column).isNotNull())


def may_overlap(df: DataFrame, other: DataFrame, on: Sequence[str]) -> bool:
    """Eagerly check whether the DataFrames may share a key, with no false negatives. Only key hashes are shuffled."""
    key_hash = xxhash64(*[col(column).cast("string") for column in on]).alias(
        "key_hash"
    )
    return (
        not df.select(key_hash)
        .join(other.select(key_hash), "key_hash", "left_semi")
        .isEmpty()
    )


def size_in_bytes(*columns: str) -> Column:
    """Return an aggregate expression that estimates the broadcast size of ``columns``."""
    string_columns = [col(column).cast("string") for column in columns]
    return coalesce(
        F.sum(octet_length(concat_ws("", *string_columns)) + _ROW_OVERHEAD), lit(0)
    )


def fits_broadcast(spark: SparkSession, size: int) -> bool:
    """Check whether a `size_in_bytes` estimate is within the session's broadcast limit."""
    return size <= int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(_BROADCAST_LIMIT)))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Eagerly estimate the size of ``df`` and add a broadcast hint if it fits; otherwise a join shuffles it.

    AQE would only learn its size after shuffling the large table that it is meant to filter.
    """
    size = df.agg(size_in_bytes(*df.columns)).first()[0]
    return broadcast(df) if fits_broadcast(df.sparkSession, size) else df


def get_distinct_keys(df: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct keys of ``df`` for `semi_join` or `anti_join`, with a broadcast hint if small enough."""
    return broadcast_if_small(df.select(*columns).distinct())


def build_key_filter(keys: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Build a function that keeps the rows matching a row of ``keys`` on all of its columns, before any shuffle.

    The size of the keys is estimated once. A small key set is also pushed down to the scan, where Parquet statistics
    and Bloom filters skip non-matching row groups; a larger set would match nearly every row group.
    """
    distinct_keys = keys.distinct()
    size = distinct_keys.agg(size_in_bytes(*keys.columns)).first()[0]
    pushdown_predicate = lit(True)
    if size <= _MAX_PUSHDOWN_KEY_BYTES:
        values_by_column = keys.agg(
            *[collect_set(column) for column in keys.columns]
        ).first()
        pushdown_predicate = reduce(
            and_,
            [
                _build_in_predicate(column, values)
                for column, values in zip(keys.columns, values_by_column)
            ],
        )
    lookup = (
        broadcast(distinct_keys)
        if fits_broadcast(keys.sparkSession, size)
        else distinct_keys
    )
    return lambda df: lookup_join(
        df.filter(pushdown_predicate), lookup, keys.columns, "left_semi"
    )


def _build_in_predicate(column: str, values: Sequence[str | int]) -> Column:
    # Build one SQL expression for the whole list; ``isin`` would make a JVM call per value.
    literals = [
        (
            f"string(X'{value.encode().hex()}')"
            if isinstance(value, str)
            else f"{value:d}L"
        )
        for value in values
    ]
    return expr(f"`{column}` IN ({', '.join(literals)})") if values else lit(False)


def filter_by_ids(
    df: DataFrame, ids: DataFrame | Sequence[str] | None, column: str = "case_id"
) -> DataFrame:
    """Filter by ``ids``: a short list (pushed down to the scan) or a DataFrame of any size. None keeps all rows."""
    if ids is None:
        return df
    if isinstance(ids, DataFrame):
        return semi_join(df, get_distinct_keys(ids, column), [column])
    return df.filter(col(column).isin(*ids))


def first_by(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per group. With partial aggregation, each task emits at most one row per group."""
    return _select_row_per_group(df, group_by, min_by, order_by)


def last_by(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per group. With partial aggregation, each task emits at most one row per group."""
    return _select_row_per_group(df, group_by, max_by, order_by)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _select_row_per_group(
    df: DataFrame, group_by: Sequence[str], agg_func, order_by: Sequence[str]
) -> DataFrame:
    value_struct = struct(*[name for name in df.columns if name not in group_by])
    return (
        df.groupBy(*group_by)
        .agg(agg_func(value_struct, struct(*order_by)).alias("_row"))
        .select(*group_by, "_row.*")
    )
