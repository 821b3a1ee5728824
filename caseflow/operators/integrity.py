"""Checks on the tables themselves: size, copies, dangling ids and differences between two versions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
    xxhash64,
)

from caseflow.functions import payloads
from caseflow.functions.times import utc_day
from caseflow.operators.corrections import UNKNOWN_EXTRACTION
from caseflow.operators.keyed import broadcast_if_small, having, stacked
from caseflow.session import checkpointed
from caseflow.sources.tables import AUDIT, CASES, CORRECTIONS, DOCUMENTS, FIELDS, Table

# The columns by which each table points at a case, a document or a field. An upload event names its document in JSON.
FOREIGN_KEYS = {
    DOCUMENTS: ["case_id"],
    FIELDS: ["case_id", "document_id"],
    CORRECTIONS: ["case_id", "document_id", "extraction_id"],
    AUDIT: ["case_id", "document_id"],
}


def table_health(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Per table: rows, exact copies, ids shared by different rows, and the oldest and newest time."""
    return stacked(_health(table, rows) for table, rows in tables.items())


def _health(table: Table, rows: DataFrame) -> DataFrame:
    # The check does not trust the key. Rows that agree on it are told apart by a hash, which spares the shuffle
    # their wide columns. The hash skips nulls, so it is also told where they are.
    content = xxhash64(*table.columns, *map(isnull, table.columns))
    identifier = table.columns[0]
    return (
        rows.groupBy(*dict.fromkeys([*table.key, table.time]), content)
        .count()
        .groupBy(identifier)
        .agg(
            F.sum("count").alias("rows"),
            count("*").alias("variants"),
            F.min(table.time).alias("oldest_at"),
            F.max(table.time).alias("newest_at"),
        )
        .agg(
            lit(table.name).alias("table_name"),
            F.sum("rows").alias("row_count"),
            F.sum(col("rows") - col("variants")).alias("repeated_rows"),
            count_if(col("variants") > 1).alias("colliding_ids"),
            F.min("oldest_at").alias("oldest_at"),
            F.max("newest_at").alias("newest_at"),
        )
        .fillna(0)
    )


def extent(table: Table, rows: DataFrame) -> DataFrame:
    """One row with the table's name, number of rows and newest time."""
    return rows.agg(
        lit(table.name).alias("table_name"),
        count("*").alias("row_count"),
        F.max(table.time).alias("newest_at"),
    )


def daily_inventory(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Per table and UTC day: rows, distinct cases and the first and last time."""
    rows = stacked(
        frame.select(
            lit(table.name).alias("table_name"),
            "case_id",
            col(table.time).alias("time"),
        )
        for table, frame in tables.items()
    )
    return rows.groupBy("table_name", utc_day("time").alias("day")).agg(
        count("*").alias("row_count"),
        count_distinct("case_id").alias("case_count"),
        F.min("time").alias("first_at"),
        F.max("time").alias("last_at"),
    )


def orphans(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """The ids that child rows point to and their parent table lacks, along every relationship of the five tables.

    The distinct ids are checked first. Only the few rows that hold a missing one are then shuffled to be counted.
    """
    upload_payload = when(col("event_type") == "DOCUMENT_UPLOADED", col("payload"))
    events = payloads.with_json(
        tables[AUDIT].withColumn("payload", upload_payload), "payload", "document_id"
    )
    pointing = {
        **tables,
        AUDIT: events.withColumn("document_id", payloads.string("json.document_id")),
        CORRECTIONS: tables[CORRECTIONS].replace(
            UNKNOWN_EXTRACTION, None, "extraction_id"
        ),
    }
    pointer = ["reference", "missing_id"]
    children = stacked(
        pointing[child]
        .unpivot(list(child.key), columns, *pointer)
        .withColumn("child_table", lit(child.name))
        for child, columns in FOREIGN_KEYS.items()
    ).filter(isnotnull("missing_id"))
    parents = stacked(
        tables[parent].unpivot([], parent.key[0], *pointer)
        for parent in (CASES, DOCUMENTS, FIELDS)
    )
    seen = (
        stacked([children, parents])
        .groupBy(*pointer)
        .agg(bool_or(isnull("child_table")).alias("exists"))
    )
    missing = checkpointed(seen.filter(~col("exists")).select(*pointer))
    orphaned = having(children, broadcast_if_small(missing), pointer).distinct()
    return orphaned.groupBy("child_table", *pointer).agg(count("*").alias("child_rows"))


def differences(restored: DataFrame, live: DataFrame) -> DataFrame:
    """The rows that one version of a table holds more often than the other, with that ``side`` and the ``surplus``."""
    weighted = restored.withColumn("_weight", lit(1)).unionByName(
        live.withColumn("_weight", lit(-1))
    )
    balance = col("_balance")
    return (
        weighted.groupBy(*live.columns)
        .agg(F.sum("_weight").alias("_balance"))
        .filter(balance != 0)
        .select(
            when(balance > 0, "restored").otherwise("live").alias("side"),
            *live.columns,
            F.abs(balance).alias("surplus"),
        )
    )
