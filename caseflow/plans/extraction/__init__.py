"""Upload message processing and field extraction."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from caseflow.functions.scores import REVIEW_THRESHOLD
from caseflow.jobs import extraction as jobs
from caseflow.jobs import reading, recovery
from caseflow.jobs.intake import DEFAULT_BUCKET
from caseflow.models.document_types import classify_uploads
from caseflow.operators.extraction import RetryPolicy
from caseflow.plans.inputs import (
    NOW,
    Source,
    load_document_model,
    get_tier_quota,
    resolve_warehouse,
)
from caseflow.sources.tables import REQUESTS
from caseflow.sources.warehouse import Days
from caseflow.streaming.histories import DEADLINES, start_deadlines
from caseflow.streaming.validation import start_validation, get_validated_messages
from caseflow.streaming.worker import ExtractionWorker


def extraction_worker_stream(
    spark: SparkSession,
    source: Source,
    threshold: float = REVIEW_THRESHOLD,
    model: str | None = None,
    tier: str = "standard",
    bucket: str = DEFAULT_BUCKET,
    every: str | None = None,
) -> DataFrame:
    """Consume upload messages: store fields, update statuses, publish completions and dead-letter failures.

    Documents that already have fields are skipped. The rest get at most five attempts and require review if their mean
    confidence is below ``threshold``. Returns one row per document in the message stream with its ``result``. Also
    writes ``completion_messages`` and ``dead_letters``.
    """
    worker = ExtractionWorker(
        resolve_warehouse(spark, source),
        threshold,
        model=load_document_model(model),
        quota=get_tier_quota(tier),
        bucket=bucket,
    )
    worker.start(every).awaitTermination()
    return worker.results()


def upload_message_validation_stream(
    spark: SparkSession, source: Source, every: str | None = None
) -> DataFrame:
    """Split the upload stream into valid and invalid messages, recording each validation error.

    An invalid message never stops the stream. Returns one row per message with its ``deliveries`` count, and writes
    the messages to ``parsed_messages`` and ``faulty_messages``.
    """
    warehouse = resolve_warehouse(spark, source)
    start_validation(warehouse, every).awaitTermination()
    return get_validated_messages(warehouse)


def extraction_deadline_stream(
    spark: SparkSession, source: Source, every: str | None = None
) -> DataFrame:
    """Correlate the message and response streams to find uploads that were not extracted within five minutes.

    A late-arriving response still resolves its message. Returns the ``extraction_deadlines`` table, with one row per
    valid message; ``on_time`` is false for overdue messages.
    """
    warehouse = resolve_warehouse(spark, source)
    start_deadlines(warehouse, every=every).awaitTermination()
    return warehouse.read(DEADLINES)


def extraction_field_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Flatten extraction service responses for unprocessed documents into field rows, and store them.

    Uses each document's first successful response. Returns only the rows appended to the fields table, one per
    entity, so a rerun returns no rows.
    """
    return jobs.store_new_fields(resolve_warehouse(spark, source)).withColumnRenamed(
        "processor_id", "processor"
    )


def extraction_retry_schedule(
    spark: SparkSession,
    source: Source,
    max_attempts: int = RetryPolicy.max_attempts,
    first_wait_seconds: int = RetryPolicy.first_wait_seconds,
    max_wait_seconds: int = RetryPolicy.max_wait_seconds,
) -> DataFrame:
    """Determine the action after each attempt: acknowledge, fail, retry with backoff, or stop retrying.

    The backoff doubles after each transient failure. Returns one row per attempt, and writes ``pending_retries`` with
    their due times and ``exhausted_documents`` with their last errors.
    """
    policy = RetryPolicy(max_attempts, first_wait_seconds, max_wait_seconds)
    return jobs.schedule_retries(resolve_warehouse(spark, source), policy).select(
        "document_id",
        "attempt",
        "call_id",
        "action",
        "wait_seconds",
        "next_attempt_at",
        "pending",
    )


def dead_letter_replay(
    spark: SparkSession, source: Source, now: datetime = NOW, batch_size: int = 100
) -> DataFrame:
    """Replay dead-letter messages in order and in batches, skipping work that is already completed or queued.

    Run this after fixing the root cause of the failures. Returns one row per dead letter with its ``action``. Actions
    are recorded in ``handled_dead_letters`` so that nothing is republished twice; invalid payloads remain there for
    manual review.
    """
    handled_df = recovery.replay_dead_letters(
        resolve_warehouse(spark, source), now, batch_size
    )
    return handled_df.drop("body", "place", "handled_at")


def stuck_document_requeue(
    spark: SparkSession, source: Source, now: datetime = NOW
) -> DataFrame:
    """Diagnose why overdue documents were never extracted, and publish any missing upload messages.

    A document is overdue after ten minutes without fields. Returns one row per overdue document, with a ``reason`` of
    dead_lettered, unfinished or never_published. Only never_published documents are requeued.
    """
    return recovery.requeue_stuck_documents(resolve_warehouse(spark, source), now)


def document_reextraction(
    spark: SparkSession, source: Source, threshold: float = REVIEW_THRESHOLD
) -> DataFrame:
    """Store a new version of the fields for each document that an administrator submitted for re-extraction.

    The first successful response after the request supersedes the old fields in all reports, even if its quality is
    lower; the old rows are retained for auditing. Returns one row per document with both versions' scores and its new
    status.
    """
    return jobs.reextract(resolve_warehouse(spark, source), threshold).select(
        "document_id",
        "requested_at",
        "call_id",
        "old_fields",
        "new_fields",
        "old_confidence",
        "new_confidence",
        "status",
    )


def case_status_merge(
    spark: SparkSession, source: Source, threshold: float = REVIEW_THRESHOLD
) -> DataFrame:
    """Merge extraction results into the stored cases, taking each status from the case's latest extracted document.

    A result applies only if it is newer than the case's last update, so the merge is idempotent. Returns every
    application with its status before and after the merge. Each transition is recorded in the audit log.
    """
    return jobs.merge_extraction_outcomes(
        resolve_warehouse(spark, source), threshold
    ).select(
        "case_id", "created_at", "previous_status", "status", "updated_at", "written"
    )


def text_field_extraction(
    spark: SparkSession, source: Source, days: Days = None
) -> DataFrame:
    """Extract fields from the labelled lines of uploaded text files, and quarantine non-text files.

    Returns one row per ``Label: value`` line, reading each file in full. Files that are not UTF-8 go to
    ``unreadable_uploads``. To customize extraction for a document type, pass an extractor to
    `caseflow.jobs.reading.read_text_uploads`.
    """
    warehouse = resolve_warehouse(spark, source)
    return reading.read_text_uploads(warehouse, warehouse.read(REQUESTS, days))


def read_with_document_model(
    spark: SparkSession,
    source: Source,
    model: str,
    tier: str = "standard",
    minutes: int | None = None,
    days: Days = None,
) -> DataFrame:
    """Extract fields, confidence scores and positions from uploads with a custom document model, within its quota.

    Specify ``model`` as ``module:function``; no model is bundled. Returns one row per field, or a single row for a file
    with no fields. Responses are cached in ``model_readings`` to avoid paying for a file twice. ``minutes`` caps a run
    at that many minutes of quota.
    """
    warehouse = resolve_warehouse(spark, source)
    requests_df = warehouse.read(REQUESTS, days)
    return reading.read_uploads_with_model(
        warehouse,
        requests_df,
        model,
        load_document_model(model),
        get_tier_quota(tier),
        minutes,
    )


def document_type_classifier(
    spark: SparkSession, source: Source, days: Days = None, retrain: bool = True
) -> DataFrame:
    """Train a document type classifier on the text of labelled uploads so that unlabelled uploads can be routed.

    A hash-based split holds out 3/16 of the labelled files for testing. Returns one row per text upload with its
    ``predicted_type``. Saves ``models/document_types`` and the ``document_type_accuracy`` report.
    """
    warehouse = resolve_warehouse(spark, source)
    return classify_uploads(warehouse, warehouse.read(REQUESTS, days), retrain)
