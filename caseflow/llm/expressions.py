"""Array expressions that scale to very long arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    get,
    lit,
    log2,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark would otherwise re-evaluate it per element in a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_sums(numbers: Column) -> Column:
    """Return the prefix sums of a non-empty array. Stride doubling takes O(n log n), versus O(n^2) for appending."""

    def add_stride(totals: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            totals, lambda total, i: total + coalesce(get(totals, i - stride), lit(0))
        )

    def scan(terms: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(terms)).cast("int")), terms, add_stride
        )

    return bind(numbers, scan)


def value_counts(values: Column) -> Column:
    """Return an array's distinct values and their counts as ``(value, frequency)`` structs."""

    def run_length_encode(sorted_values: Column) -> Column:
        run_ends = F.filter(
            sequence(lit(0), size(sorted_values)),
            lambda end: (end > 0)
            & ~get(sorted_values, end - 1).eqNullSafe(get(sorted_values, end)),
        )
        return bind(
            run_ends,
            lambda ends: transform(
                ends, lambda end, i: encode_run(sorted_values, get(ends, i - 1), end)
            ),
        )

    def encode_run(sorted_values: Column, start: Column, end: Column) -> Column:
        return struct(
            sorted_values[end - 1].alias("value"),
            (end - coalesce(start, lit(0))).alias("frequency"),
        )

    return bind(sort_array(values), run_length_encode)
