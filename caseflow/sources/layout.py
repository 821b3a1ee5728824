"""Physical table layout: partitioned by day, partitioned by key hash, or unpartitioned with one folder per write."""

from __future__ import annotations

import secrets
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql.functions import lit, now, pmod, xxhash64

from caseflow.functions.times import utc_day
from caseflow.sources.folders import Folder
from caseflow.sources.tables import Table

NUM_BUCKETS = 32


def get_partition_columns(table: Table) -> list[str]:
    """Return the table's partition column as a list, which is empty for an unpartitioned table."""
    return ["day"] if table.time else ["key_bucket"] if table.bucket else []


def partition_expr(table: Table) -> Column:
    """Return an expression for a row's partition value: its UTC day, its hash bucket, or null if unpartitioned."""
    if table.time:
        return utc_day(table.time)
    return (
        pmod(xxhash64(table.bucket), lit(NUM_BUCKETS)).cast("int")
        if table.bucket
        else lit(None).cast("int")
    )


def placed(table: Table, rows: DataFrame) -> DataFrame:
    """Conform ``rows`` to the table schema and add the partition column, if any."""
    return table.conformed(rows).withColumns(
        {name: partition_expr(table) for name in get_partition_columns(table)}
    )


def balanced(table: Table, rows: DataFrame) -> DataFrame:
    """Apply `placed` and rebalance for writing, coalescing small partitions and splitting skewed ones."""
    return placed(table, rows).hint("rebalance", *get_partition_columns(table))


def repartition_by_range(
    table: Table, rows: DataFrame, *tie_breakers: str
) -> DataFrame:
    """Range-partition by partition, cluster and key columns to get even file sizes despite skewed days or cases."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartitionByRange(
        num_partitions,
        *get_partition_columns(table),
        *table.cluster,
        *table.key,
        *tie_breakers,
    )


def write_rows(folder: Folder, table: Table, rows: DataFrame) -> None:
    """Append rows prepared by `placed` to a folder. The write is atomic for unpartitioned tables."""
    sort_columns = [*get_partition_columns(table), *table.cluster]
    writer = _create_writer(
        table,
        (rows.sortWithinPartitions(*sort_columns) if sort_columns else rows).withColumn(
            "written_at", now()
        ),
    )
    if get_partition_columns(table):
        writer.partitionBy(*get_partition_columns(table)).parquet(folder.path)
    else:
        folder.publish(writer.parquet)


def read_rows(
    folder: Folder, table: Table, partitions: Collection | None = None
) -> DataFrame | None:
    """Read the output of `write_rows`, or return None if there is none. ``partitions`` restricts file listing."""
    if not folder.exists():
        return None
    reader = folder.spark.read
    schema = f"{table.ddl}, written_at timestamp"
    if get_partition_columns(table):
        [column] = get_partition_columns(table)
        reader = reader.option("basePath", folder.path)
        schema = f"{schema}, {column} {'date' if table.time else 'int'}"
        input_folders = (
            [folder]
            if partitions is None
            else folder.children(f"{column}={{{','.join(map(str, partitions))}}}")
        )
    else:
        input_folders = folder.all_editions()
    paths = [input_folder.path for input_folder in input_folders]
    return reader.schema(schema).parquet(*paths) if paths else None


def _create_writer(table: Table, rows: DataFrame) -> DataFrameWriter:
    options = {
        f"parquet.bloom.filter.enabled#{column}": True for column in table.searched
    }
    options["parquet.bloom.filter.adaptive.enabled"] = True
    # With the default attempt ID, this write would also commit completed task output left by a killed job.
    options["mapreduce.job.application.attempt.id"] = 1 + secrets.randbelow(2**30)
    return rows.write.mode("append").options(**options)
