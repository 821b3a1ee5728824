"""Batch jobs for the extraction service's replies: field storage, retries, status updates and re-extraction."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from caseflow.functions.scores import REVIEW_THRESHOLD
from caseflow.jobs.effects import update_case_statuses, update_document_statuses
from caseflow.operators import extraction
from caseflow.operators.cases import is_newer, merge_statuses
from caseflow.operators.extraction import RetryPolicy
from caseflow.session import checkpointed, run_concurrently
from caseflow.sources.tables import CASES, CHATS, DOCUMENTS, FIELDS, REPLIES, Table
from caseflow.sources.warehouse import Days, Warehouse

PENDING_RETRIES = "pending_retries"
EXHAUSTED_DOCUMENTS = Table(
    "exhausted_documents",
    "document_id string, attempts int, error_message string, replied_at timestamp",
    key=("document_id",),
)
FIELD_VERSIONS = Table(
    "field_versions",
    "document_id string, call_id bigint, replied_at timestamp, version_id string",
    key=("document_id", "call_id"),
)


def store_new_fields(warehouse: Warehouse) -> DataFrame:
    """Insert and return the field rows for documents that have a successful reply but no stored fields."""
    replies, documents, fields = map(warehouse.read, (REPLIES, DOCUMENTS, FIELDS))
    new_fields = checkpointed(
        extraction.build_new_field_rows(replies, documents, fields)
    )
    warehouse.insert(FIELDS, new_fields, likely_new=True)
    return new_fields


def schedule_retries(
    warehouse: Warehouse, policy: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Record the documents with pending or exhausted retries, and return all attempts."""
    replies = warehouse.read(REPLIES).drop("entities", "page_count")
    attempts = checkpointed(extraction.attempts(replies, policy))
    pending = attempts.filter("pending").select(
        "document_id", "attempt", "next_attempt_at", "error_message"
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.save(PENDING_RETRIES, pending),
        lambda: warehouse.insert(
            EXHAUSTED_DOCUMENTS, attempts.filter(col("action") == "dead_letter")
        ),
    )
    return attempts


def merge_extraction_outcomes(
    warehouse: Warehouse, threshold: float = REVIEW_THRESHOLD
) -> DataFrame:
    """Update each case's status from its latest extraction, and return every application's old and new status."""
    cases = warehouse.read(CASES).select(*CASES.key, "status", "updated_at")
    scored_extractions = extraction.score_readings(
        warehouse.read(REPLIES), warehouse.read(DOCUMENTS)
    )
    changes = checkpointed(
        extraction.derive_case_status_changes(scored_extractions, threshold)
    )
    update_case_statuses(warehouse, changes, is_newer())
    return merge_statuses(cases, changes, is_newer())


def reextract(warehouse: Warehouse, threshold: float = REVIEW_THRESHOLD) -> DataFrame:
    """Store each requested re-extraction as a new version of the document's fields, keeping the previous version."""
    tables = map(warehouse.read, (CHATS, DOCUMENTS, REPLIES, FIELDS, FIELD_VERSIONS))
    reextractions = checkpointed(extraction.compare_reextractions(*tables, threshold))
    completed = reextractions.filter(isnotnull("call_id"))

    def store_version() -> None:
        warehouse.insert(FIELDS, extraction.flatten_to_field_rows(completed))
        warehouse.insert(
            FIELD_VERSIONS, completed.withColumn("version_id", extraction.version_id())
        )

    statuses = completed.select("document_id", col("status").alias("new_status"))
    run_concurrently(
        warehouse.spark,
        store_version,
        lambda: update_document_statuses(warehouse, statuses),
    )
    return reextractions


def current_fields(
    warehouse: Warehouse, days: Days = None, since: date | None = None
) -> DataFrame:
    """Read the latest version of each document's fields, marked as deduplicated if a load has removed duplicates."""
    fields = warehouse.read(FIELDS, days, since=since)
    if warehouse.has(FIELD_VERSIONS):
        fields = extraction.filter_latest_version_fields(
            fields, warehouse.read(FIELD_VERSIONS)
        )
    return FIELDS.vouch_for(fields) if warehouse.holds_rows_once(FIELDS) else fields
