"""Table maintenance jobs: loads, retention purges, snapshots and restores."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull

from caseflow.operators.audit import build_daily_sketches
from caseflow.operators.integrity import diff_tables, summarize_table
from caseflow.operators.keyed import union_by_name
from caseflow.operators.logs import parse_entries
from caseflow.operators.retention import (
    RETENTION_DAYS,
    build_expiry_report,
    get_retention_cutoff,
)
from caseflow.session import checkpointed, run_concurrently
from caseflow.sources.formats import read_json_lines
from caseflow.sources.tables import AUDIT, LOGS, RECORD_TABLES, Table
from caseflow.sources.warehouse import Days, Warehouse

SNAPSHOT_DAYS = 90
PURGE_REPORT = "purge_report"
PARSED_LOGS = Table(
    "parsed_logs",
    f"""{LOGS.ddl}, payload_kind string, message string, case_id string, document_id string, page_count bigint,
    is_error boolean""",
    LOGS.key,
    LOGS.time,
    cluster=("service", "logged_at"),
)
AUDIT_SKETCHES = Table(
    "audit_sketches",
    "event_type string, day date, events bigint, cases binary, actors binary",
    ("event_type", "day"),
)


def rejected_table_name(table: Table) -> str:
    """Return the name of the table that stores rows rejected while loading ``table``."""
    return f"refused_{table.name}"


def load_tables(warehouse: Warehouse, tables: Mapping[Table, DataFrame]) -> None:
    """Load each table deduplicated, partitioned by day and clustered. Rows missing a required value are quarantined."""

    def load_table(table: Table, rows: DataFrame) -> None:
        validated = rows.withColumn("missing_column", table.first_missing())
        rejected = validated.filter(isnotnull("missing_column"))
        if not rejected.isEmpty():
            warehouse.save(rejected_table_name(table), rejected)
        warehouse.load(table, rows.filter(isnull(table.first_missing())).distinct())

    run_concurrently(
        warehouse.spark,
        *[partial(load_table, table, rows) for table, rows in tables.items()],
    )


def import_lines(warehouse: Warehouse, table: Table, path: str) -> DataFrame:
    """Insert new rows from the JSON Lines data at ``path``, then quarantine and return the malformed lines."""
    rows = checkpointed(read_json_lines(warehouse.spark, path, table))
    warehouse.insert(table, rows.filter(isnull("unreadable")).distinct())
    return warehouse.save(
        f"unreadable_{table.name}",
        rows.select(col("unreadable").alias("line")).dropna(),
    )


def ingest_logs(warehouse: Warehouse, logs: DataFrame) -> None:
    """Parse and append new log entries, partitioned by day. The raw payload is kept for keys that have no column."""
    warehouse.append(PARSED_LOGS, parse_entries(warehouse.absent(PARSED_LOGS, logs)))


def refresh_audit_sketches(warehouse: Warehouse, days: Days = None) -> DataFrame:
    """Recompute the audit log sketches for ``days`` (all by default) and return the sketches for every day."""
    warehouse.update(AUDIT_SKETCHES, build_daily_sketches(warehouse.read(AUDIT, days)))
    return warehouse.read(AUDIT_SKETCHES)


def purge(
    warehouse: Warehouse,
    today: date,
    retention_days: int = RETENTION_DAYS,
    tables: Sequence[Table] = RECORD_TABLES,
) -> DataFrame:
    """Drop daily partitions past the retention period. The report is saved first, as a record of what was deleted."""
    cutoffs = {
        table: get_retention_cutoff(table, today, retention_days) for table in tables
    }
    reports = [
        build_expiry_report(table, warehouse.read(table), cutoff)
        for table, cutoff in cutoffs.items()
    ]
    report = warehouse.save(PURGE_REPORT, union_by_name(reports))
    for table, cutoff in cutoffs.items():
        if cutoff is not None:
            warehouse.expire(table, cutoff)
    return report


def take_snapshot(
    warehouse: Warehouse, table: Table, rows: DataFrame, day: date
) -> None:
    """Save ``rows`` as the table's snapshot for ``day`` and release the snapshots that have expired by that day."""
    warehouse.save(_snapshot_name(table, day), rows)
    for snapshot in (warehouse.folder / "snapshots" / table.name).children(
        "????-??-??"
    ):
        if snapshot.name < str(day - timedelta(SNAPSHOT_DAYS)):
            warehouse.release(snapshot)


def read_snapshot(warehouse: Warehouse, table: Table, day: date) -> DataFrame:
    """Read the table's snapshot for ``day``. Raise FileNotFoundError if it is missing or has expired."""
    return warehouse.spark.read.schema(table.schema).parquet(
        (warehouse.folder / _snapshot_name(table, day)).current()
    )


def restore_snapshot(warehouse: Warehouse, table: Table, day: date) -> DataFrame:
    """Copy the snapshot for ``day`` into the new table ``restored_<table>``, verify the copy and return it."""
    snapshot = read_snapshot(warehouse, table, day)
    restored = warehouse.save(f"restored_{table.name}", snapshot)
    verify_restore(table, restored, snapshot)
    return restored


def verify_restore(table: Table, restored: DataFrame, snapshot: DataFrame) -> None:
    """Raise ValueError if the restored table and its snapshot differ in row count, latest timestamp or contents."""
    actual, expected = (
        summarize_table(table, df).first() for df in (restored, snapshot)
    )
    if actual != expected:
        raise ValueError(
            f"The restored table has {actual.asDict()}, its snapshot {expected.asDict()}"
        )
    if not diff_tables(restored, snapshot).isEmpty():
        raise ValueError(f"Restored {table.name} has other rows than its snapshot")


def _snapshot_name(table: Table, day: date) -> str:
    return f"snapshots/{table.name}/{day}"
