"""Table loading, integrity checks and retention."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from caseflow.jobs import extraction, outreach, reading, recovery, review, upkeep
from caseflow.jobs.intake import DEFAULT_BUCKET, FILES_FOLDER, ISSUED_IDS
from caseflow.operators import integrity, retention
from caseflow.operators.keyed import union_by_name
from caseflow.operators.retention import RETENTION_DAYS
from caseflow.operators.uploads import check_files
from caseflow.plans.inputs import TODAY, Source, table, resolve_warehouse
from caseflow.session import run_concurrently, create_string_dataframe
from caseflow.sources.document_files import path_from_gcs_uri, read_files
from caseflow.sources.tables import (
    CASES,
    DOCUMENTS,
    FIELDS,
    INPUT_TABLES,
    RECORD_TABLES,
    Table,
)
from caseflow.sources.warehouse import read_table
from caseflow.streaming import chat, histories, monitors, worker

COMPACTED_TABLES = (
    # Tables whose rows are updated.
    CASES,
    DOCUMENTS,
    FIELDS,
    chat.QUEUE_TRANSITIONS,
    reading.MODEL_READINGS,
    upkeep.AUDIT_SKETCHES,
    histories.CASE_STATES,
    histories.DEADLINES,
    monitors.SAME_IP_ALERTS.result,
    monitors.MASS_EXPORT_ALERTS.result,
    monitors.REQUEST_FLOODS.result,
    monitors.QUOTA_USAGE,
    # Tables where every write adds a folder.
    ISSUED_IDS,
    outreach.TICKETS,
    extraction.EXHAUSTED_DOCUMENTS,
    extraction.FIELD_VERSIONS,
    reading.UNREADABLE_UPLOADS,
    recovery.HANDLED_DEAD_LETTERS,
    review.DECISION_NOTICES,
    # Bucketed tables where every batch adds files to the buckets.
    histories.STATUS_EVENTS,
    chat.CHAT_EVENTS,
    worker.EXTRACTED,
    worker.OUTCOMES,
    worker.RESULTS,
)


def _read_record_tables(spark: SparkSession, source: Source) -> dict[Table, DataFrame]:
    warehouse = resolve_warehouse(spark, source)
    return {table_def: warehouse.read(table_def) for table_def in RECORD_TABLES}


def warehouse_load(spark: SparkSession, source: Source) -> DataFrame:
    """Load the five record tables into clustered day partitions, register SQL views and summarize each day.

    Rows are deduplicated on load so downstream reports can skip that step, and reloading appends only new rows.
    Rows missing a required value are written to ``refused_<table>``. Returns one row per table and day.
    """
    warehouse = resolve_warehouse(spark, source)
    upkeep.load_tables(
        warehouse,
        {
            table_def: read_table(spark, warehouse.base, table_def)
            for table_def in RECORD_TABLES
        },
    )
    return integrity.build_daily_inventory(
        {table_def: warehouse.create_view(table_def) for table_def in RECORD_TABLES}
    )


def import_json_lines(
    spark: SparkSession, source: Source, into: str, path: str
) -> DataFrame:
    """Append a JSON Lines feed, such as requests or log entries, to a table and return the invalid lines.

    ``into`` is the target table name and ``path`` is the input location. Rows already in the table are skipped.
    """
    return upkeep.import_lines(
        resolve_warehouse(spark, source),
        {table_def.name: table_def for table_def in INPUT_TABLES}[into],
        path,
    )


def compact_tables(spark: SparkSession, source: Source) -> DataFrame:
    """Compact tables that have accumulated updates or small files so that reads are plain scans again.

    Run periodically while no other job is writing. Replaced files are marked for deletion but not deleted. Returns
    the row count of each compacted table. Source files delivered afterwards are read as usual.
    """
    warehouse = resolve_warehouse(spark, source)
    run_concurrently(
        spark,
        *[partial(warehouse.compact, table_def) for table_def in COMPACTED_TABLES],
    )
    return union_by_name(
        warehouse.read(table_def).agg(
            lit(table_def.name).alias("table_name"), count("*").alias("row_count")
        )
        for table_def in COMPACTED_TABLES
    )


def released_folders(spark: SparkSession, source: Source) -> DataFrame:
    """List the warehouse's expired and superseded folders so an authorized user can delete them.

    The library never deletes a lender's records itself. Returns one row per folder that still exists.
    """
    return create_string_dataframe(
        spark,
        ["path"],
        [(path,) for path in resolve_warehouse(spark, source).released()],
    )


def retention_purge(
    spark: SparkSession,
    source: Source,
    today: date = TODAY,
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Drop day partitions past their legal retention period from the warehouse and report what was purged.

    The audit log is retained three years beyond ``retention_days``, and corrections indefinitely. Retained partitions
    are not rewritten, and source files are never modified: given only the source folder, the job purges a copy.
    Returns one row per table.
    """
    expiring_tables = [
        table_def
        for table_def in RECORD_TABLES
        if retention.get_retention_cutoff(table_def, today)
    ]
    return upkeep.purge(
        resolve_warehouse(spark, source, copied=expiring_tables), today, retention_days
    )


def storage_tiering(
    spark: SparkSession,
    source: Source,
    today: date = TODAY,
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Assign each document a storage class based on its age, or flag it for deletion.

    Files move to cheaper storage after 90 days and again after a year. Returns one row per document with its
    ``next_change`` date.
    """
    return retention.assign_storage_classes(
        table(spark, source, DOCUMENTS), today, retention_days
    )


def snapshot_tables(
    spark: SparkSession, source: Source, today: date = TODAY
) -> DataFrame:
    """Take today's snapshot of each record table and expire snapshots older than 90 days.

    Snapshots are stored under ``snapshots/<table>/<day>``. Returns each new snapshot's row count and latest timestamp.
    """
    warehouse = resolve_warehouse(spark, source)
    table_dfs = _read_record_tables(spark, warehouse)
    run_concurrently(
        spark,
        *[
            partial(
                upkeep.take_snapshot, warehouse, table_def, table_dfs[table_def], today
            )
            for table_def in table_dfs
        ],
    )
    return union_by_name(
        integrity.summarize_table(
            table_def, upkeep.read_snapshot(warehouse, table_def, today)
        )
        for table_def in table_dfs
    )


def restore_case_snapshot(
    spark: SparkSession, source: Source, day: date = TODAY
) -> DataFrame:
    """Restore a day's snapshot of the cases to a new, verified table and diff it against the live table.

    The live table is not modified; the restored table is ``restored_loan_cases``. Returns one row per case version
    that occurs more often on one ``side`` than on the other.
    """
    warehouse = resolve_warehouse(spark, source)
    diff = integrity.diff_tables(
        upkeep.restore_snapshot(warehouse, CASES, day), warehouse.read(CASES)
    )
    return diff.select(
        "side", "case_id", "created_at", "status", "updated_at", "surplus"
    )


def check_document_files(
    spark: SparkSession,
    source: Source,
    root: str | None = None,
    bucket: str = DEFAULT_BUCKET,
) -> DataFrame:
    """Hash every file under ``root`` (by default the warehouse's files) and reconcile it with the documents table.

    Detects orphaned files and files modified after they were recorded. Returns one row per file; an empty file is
    detected only if a document row references it.
    """
    warehouse = resolve_warehouse(spark, source)
    documents = warehouse.read(DOCUMENTS)
    empty_file_paths = documents.filter(col("file_size_bytes") == 0).select(
        path_from_gcs_uri(bucket).alias("path")
    )
    return check_files(
        read_files(root or (warehouse.folder / FILES_FOLDER).path, empty_file_paths),
        documents,
    )


def table_integrity_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report each record table's row count, duplicates, id collisions and freshness for post-restore validation.

    Returns one row per table. An id collision means that distinct rows share an id.
    """
    return integrity.profile_tables(_read_record_tables(spark, source))


def orphan_report(spark: SparkSession, source: Source) -> DataFrame:
    """Find foreign keys that reference a nonexistent case, document or field.

    Returns one row per child table, column and missing id, with the number of referencing rows.
    """
    return integrity.find_orphan_keys(_read_record_tables(spark, source))
