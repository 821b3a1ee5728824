"""The end-to-end case lifecycle as a single restartable pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct
from pyspark.sql.streaming import StreamingQuery

from caseflow.jobs.intake import accept_uploads, open_cases
from caseflow.jobs.review import apply_decisions, apply_reviews
from caseflow.operators.audit import EVENT_ORDER
from caseflow.operators.cases import get_latest_cases
from caseflow.operators.keyed import union_by_name
from caseflow.operators.statuses import status_events
from caseflow.sources.tables import (
    AUDIT,
    CASES,
    CORRECTIONS,
    DOCUMENTS,
    FIELDS,
    MESSAGES,
    REPLIES,
    REQUESTS,
)
from caseflow.sources.warehouse import Warehouse
from caseflow.streaming.runner import read_batch_files, start, trigger_on_new_files
from caseflow.streaming.worker import ExtractionWorker


def start_lifecycle(
    worker: ExtractionWorker, every: str | None = None
) -> StreamingQuery:
    """Run each micro-batch of new requests through intake, upload, extraction, review and decision.

    The stages run sequentially on the ``worker``'s warehouse, so each sees the output of earlier stages and no table
    has concurrent writers. Reviews and decisions use the worker's ``strict`` setting for state machine validation.
    """
    warehouse = worker.warehouse

    def process_batch(batch_df: DataFrame, _: int) -> None:
        requests = read_batch_files(warehouse, REQUESTS, batch_df)
        if requests is not None:
            open_cases(warehouse, requests)
            accept_uploads(warehouse, requests, worker.bucket)
        worker.start().awaitTermination()
        if requests is not None:
            apply_reviews(warehouse, requests, worker.strict)
            apply_decisions(warehouse, requests, worker.strict)

    trigger_stream = trigger_on_new_files(
        warehouse.stream(REQUESTS).select("source_file"), warehouse, MESSAGES, REPLIES
    )
    return start(warehouse, "lifecycle", trigger_stream, process_batch, every)


def reconcile_cases(warehouse: Warehouse) -> DataFrame:
    """Return each case's row counts per table and whether its status matches the latest one in the audit log."""
    child_tables = {
        "documents": DOCUMENTS,
        "fields": FIELDS,
        "corrections": CORRECTIONS,
        "audit_events": AUDIT,
    }
    child_dfs = [
        table.once(warehouse.read(table), "case_id").select(
            "case_id", lit(True).alias(name)
        )
        for name, table in child_tables.items()
    ]
    corrected_fields = FIELDS.once(
        warehouse.read(FIELDS).filter("is_corrected"), "case_id"
    )
    logged_statuses = status_events(warehouse.read(AUDIT)).select(
        "case_id", struct(*EVENT_ORDER, "status").alias("event")
    )
    totals = (
        union_by_name([*child_dfs, corrected_fields, logged_statuses])
        .groupBy("case_id")
        .agg(
            *[count(name).alias(name) for name in child_tables],
            count("extraction_id").alias("corrected_fields"),
            F.max("event")["status"].alias("logged_status"),
        )
    )
    return (
        get_latest_cases(warehouse.read(CASES), "status", "updated_at")
        .join(totals, "case_id", "left")
        .fillna(0)
        .withColumn("consistent", col("status").eqNullSafe(col("logged_status")))
    )
