"""Adding results to a table whose other columns are unknown."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import batched, count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from caseflow.llm.shipping import ship_library
from caseflow.operators.keyed import broadcast_if_small
from caseflow.session import checkpointed

_ROWS_PER_BATCH = 1024


def sanitize_text(column: str = "text") -> Column:
    """A text column with nulls as empty texts and malformed UTF-8 as replacement characters."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def document_key() -> Column:
    """Identifies a document by id and text. It is never null, and a retried task computes the same one."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def batched_udf(function: Callable, returns: str) -> Callable[..., Column]:
    """Turn a function of one row's values into a column function that is fed in Arrow batches."""
    ship_library()
    kind = DataType.fromDDL(returns)
    arrow_kind = to_arrow_type(kind)

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            [function(*(value.as_py() for value in row)) for row in zip(*columns)],
            arrow_kind,
        )

    return arrow_udf(apply, kind)


def map_partition_rows(
    rows: DataFrame, function: Callable[[Iterator[dict]], Iterable[dict]], returns: str
) -> DataFrame:
    """Stream each partition's rows, in their order, through a generator of rows with the columns ``returns``."""
    ship_library()
    schema = DataType.fromDDL(returns)
    arrow_schema = to_arrow_schema(schema)

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = function(
            row.as_py() for batch in batches for row in batch.to_struct_array()
        )
        for some in batched(results, _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(some), arrow_schema)

    return rows.mapInArrow(apply, schema)


def unused_column_name(rows: DataFrame, *reserved: str) -> str:
    """A column name that is neither used by ``rows`` nor ``reserved``."""
    taken = {name.lower() for name in (*rows.columns, *reserved)}
    return next(name for number in count() if (name := f"_work{number}") not in taken)


def with_struct_fields(rows: DataFrame, fields: Column) -> DataFrame:
    """Add a struct's fields as columns. The generator keeps a later filter from computing the struct again."""
    name = unused_column_name(rows)
    widened = rows.withColumn(name, explode(array(fields)))
    return widened.withColumns(
        {field: col(name)[field] for field in widened.schema[name].dataType.names}
    ).drop(name)


def with_lookup(
    rows: DataFrame,
    key: Column,
    table: DataFrame,
    columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Add ``columns(match)``, where ``match`` is the one row of ``table`` with that ``key``, or null."""
    name = unused_column_name(rows)
    return (
        _join_on_key(rows, key, table, name, "left")
        .withColumns(columns(col(name)))
        .drop(name)
    )


def semi_join(rows: DataFrame, key: Column, table: DataFrame) -> DataFrame:
    """The rows whose ``key`` is in the column of that name in ``table``."""
    return _join_on_key(rows, key, table, unused_column_name(rows), "left_semi")


def anti_join(rows: DataFrame, key: Column, table: DataFrame) -> DataFrame:
    """The rows whose ``key`` is not in the column of that name in ``table``."""
    return _join_on_key(rows, key, table, unused_column_name(rows), "left_anti")


def materialize_lookup(table: DataFrame) -> DataFrame:
    """Compute a side table once and measure it: a small one is broadcast, so the texts it joins stay in place."""
    return broadcast_if_small(checkpointed(table))


def _join_on_key(
    rows: DataFrame, key: Column, table: DataFrame, name: str, how: str
) -> DataFrame:
    # The key is computed ahead of the join, or the text that it is made from would be carried through the shuffle.
    probe = unused_column_name(rows, name)
    # Packing the table hides its names and its partitioning, which leaves adaptive execution free to split a hot key.
    packed = table.select(struct("*").alias(name))
    return (
        rows.withColumn(probe, key)
        .join(packed, col(probe) == col(name)["key"], how)
        .drop(probe)
    )
