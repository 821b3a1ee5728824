"""Extraction worker that consumes upload messages and writes fields, statuses, completion messages and dead letters."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from caseflow.functions.scores import REVIEW_THRESHOLD
from caseflow.jobs.effects import update_case_statuses, update_document_statuses
from caseflow.jobs.intake import DEFAULT_BUCKET, FILES_FOLDER
from caseflow.jobs.reading import read_stored_documents
from caseflow.jobs.recovery import DEAD_LETTERS, republished_messages
from caseflow.operators import extraction
from caseflow.operators.audit import audit_events
from caseflow.operators.cases import is_newer, is_not_older
from caseflow.operators.extraction import RetryPolicy
from caseflow.operators.keyed import (
    first_by,
    flagged,
    semi_join,
    anti_join,
    last_by,
    union_by_name,
)
from caseflow.operators.messages import (
    DOCUMENT_KEY,
    LIVE_TOPIC,
    PUBLISH_ORDER,
    parse_messages,
)
from caseflow.operators.reviews import WAITING_STATUSES
from caseflow.operators.routing import STANDARD_QUOTA, Quota
from caseflow.operators.scans import DocumentModel
from caseflow.session import checkpointed, run_concurrently
from caseflow.sources.document_files import path_from_gcs_uri
from caseflow.sources.tables import FIELDS, MESSAGES, REPLIES, Table
from caseflow.sources.warehouse import Warehouse, collect_distinct_days
from caseflow.streaming.runner import start

# ``stirred`` is a dirty flag: set when a document is enqueued or gets a reply, and cleared once a batch processes it.
QUEUE = Table(
    "extraction_queue",
    """case_id string, document_id string, document_type string, gcs_uri string, message_id bigint,
    published_at timestamp, body string, replies_from timestamp, result string, attempts int, stirred boolean""",
    key=DOCUMENT_KEY,
)
# Lookup tables for all fields, replies and results so far, bucketed and clustered so a batch reads only its own keys.
EXTRACTED = Table(
    "extracted_documents",
    "case_id string, document_id string",
    key=DOCUMENT_KEY,
    cluster=("document_id",),
    bucket="document_id",
    searched=("document_id",),
)
OUTCOMES = Table(
    "reply_outcomes",
    "call_id bigint, replied_at timestamp, document_id string, outcome string, error_message string",
    key=REPLIES.key,
    cluster=("document_id",),
    bucket="document_id",
    searched=("document_id",),
)
RESULTS = Table(
    "extraction_results",
    """case_id string, document_id string, published_at timestamp, result string, attempts int,
    fields_extracted bigint, avg_confidence double, replied_at timestamp, call_id bigint""",
    key=(*DOCUMENT_KEY, "published_at"),
    cluster=DOCUMENT_KEY,
    bucket="case_id",
    searched=("case_id",),
)
COMPLETIONS = Table(
    "completion_messages",
    "case_id string, document_id string, replied_at timestamp, body string",
    key=DOCUMENT_KEY,
    time="replied_at",
)


@dataclass(frozen=True)
class ExtractionWorker:
    """Runs extraction in two idempotent steps: `accept` enqueues documents and `settle` processes them.

    Whether a document already has fields is recorded at enqueue time, so partial output from an interrupted batch
    is never mistaken for completed work. A document is dequeued only after all of its writes finish. Duplicate
    messages do not cause reprocessing, but replaying a document's dead letter resets its attempt count.

    Attributes:
        threshold: Confidence score below which a document needs review.
        policy: Maximum attempts per document and the backoff between them.
        model: Model for the images and PDFs in the warehouse's file store. The worker parses text files in that
            store itself. All other documents wait for a reply from an external service.
        quota: Rate limit for model calls, or None for a model that runs on the executors.
        bucket: Bucket that messages use to refer to the warehouse's file store.
        strict: Whether to transition cases through EXTRACTING and leave reviewed or decided cases unchanged.
    """

    warehouse: Warehouse
    threshold: float = REVIEW_THRESHOLD
    policy: RetryPolicy = RetryPolicy()
    model: DocumentModel | None = None
    quota: Quota | None = STANDARD_QUOTA
    bucket: str = DEFAULT_BUCKET
    strict: bool = False

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start consuming messages, replies (which may complete pending documents) and fields from other writers."""
        warehouse = self.warehouse
        if self.model and not self._queue().isEmpty():
            self.settle()

        def process_batch(batch_df: DataFrame, _: int) -> None:
            self.accept(batch_df)
            self.settle()

        live_messages = warehouse.stream(MESSAGES).filter(col("topic") == LIVE_TOPIC)
        messages = parse_messages(live_messages).select(
            *DOCUMENT_KEY, *PUBLISH_ORDER, "document_type", "gcs_uri", "body", "problem"
        )
        # Messages must be checked against all existing fields and replies, so these streams have no batch size limit.
        replies = warehouse.stream(REPLIES, files_per_batch=None).select(
            *OUTCOMES.columns
        )
        fields = warehouse.stream(FIELDS, files_per_batch=None).select(*DOCUMENT_KEY)
        return start(
            warehouse,
            "extraction_worker",
            union_by_name([messages, replies, fields]),
            process_batch,
            every,
        )

    def accept(self, batch_df: DataFrame) -> None:
        """Record new replies and fields, enqueue documents that need processing, and dead-letter invalid messages."""
        warehouse = self.warehouse
        batch_df = checkpointed(batch_df.distinct())
        messages = batch_df.filter(isnotnull("message_id"))
        invalid = messages.filter(isnotnull("problem")).withColumns(
            {"error": col("problem"), "attempts": lit(0)}
        )
        replies = batch_df.filter(isnotnull("call_id"))
        extracted = batch_df.filter(isnull("message_id") & isnull("call_id")).select(
            *DOCUMENT_KEY
        )
        run_concurrently(
            warehouse.spark,
            lambda: self._enqueue(
                messages.filter(isnull("problem")), replies, extracted
            ),
            lambda: warehouse.insert(EXTRACTED, extracted),
            lambda: warehouse.insert(OUTCOMES, replies),
            lambda: warehouse.insert(DEAD_LETTERS, invalid),
        )

    def settle(self) -> None:
        """Apply replies to queued documents. Documents without a terminal outcome stay queued for the next batch."""
        warehouse, queue = self.warehouse, self._queue()
        is_pending = col("result") == "EXTRACTING"
        is_dead_letter = col("result") == "DEAD_LETTER"
        # With a model, check every pending document: a retry can become due without any new input.
        should_process = col("stirred") | lit(self.model is not None)
        pending_docs = queue.filter(is_pending & should_process).drop(
            "result", "attempts"
        )
        run_concurrently(
            warehouse.spark,
            lambda: self._mark_cases(pending_docs),
            lambda: self._read_files(pending_docs),
        )
        last_attempts, successful_replies = self._last_attempts(pending_docs)
        results = checkpointed(
            extraction.with_extraction_results(
                pending_docs, last_attempts, successful_replies, self.threshold
            )
        )
        extracted = results.filter(isnotnull("avg_confidence")).withColumn(
            "body", extraction.completion_message()
        )
        status = when(is_dead_letter, "FAILED").otherwise(col("result"))
        statuses = results.select("document_id", status.alias("new_status")).distinct()
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.insert(
                FIELDS, extraction.flatten_to_field_rows(extracted), likely_new=True
            ),
            lambda: update_document_statuses(warehouse, statuses),
            lambda: self._change_cases(extracted),
            lambda: warehouse.insert(
                DEAD_LETTERS,
                results.filter(is_dead_letter).withColumnRenamed(
                    "error_message", "error"
                ),
            ),
        )
        # Publish completion messages only after the data they refer to has been written.
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.insert(COMPLETIONS, extracted),
            lambda: warehouse.insert(
                RESULTS, union_by_name([results, queue]).filter(~is_pending)
            ),
        )
        self._save_queue(
            union_by_name([results, queue.filter(~should_process)])
            .filter(is_pending)
            .withColumn("stirred", lit(False))
        )

    def results(self) -> DataFrame:
        """Return the latest extraction status of every document the worker has received."""
        result_cols = ("result", "attempts", "fields_extracted", "avg_confidence")
        all_results = union_by_name(
            [self.warehouse.read(RESULTS), self._queue()]
        ).select(*DOCUMENT_KEY, "published_at", *result_cols)
        return last_by(all_results, DOCUMENT_KEY, ["published_at"]).drop("published_at")

    def _enqueue(
        self, messages: DataFrame, replies: DataFrame, newly_extracted: DataFrame
    ) -> None:
        """Enqueue documents that are neither queued nor finished, or that were replayed after being dead-lettered."""
        warehouse = self.warehouse
        queue = self._queue()
        document_keys = messages.select(*DOCUMENT_KEY)
        latest_results = (
            warehouse.read(RESULTS, matching=document_keys)
            .groupBy(*DOCUMENT_KEY)
            .agg(F.max(struct("published_at", "result")).alias("last"))
        )
        replays = semi_join(messages, republished_messages(warehouse), MESSAGES.key)
        latest_replays = replays.groupBy(*DOCUMENT_KEY).agg(
            F.max(struct(*PUBLISH_ORDER)).alias("replay")
        )
        should_requeue = (col("last.result") == "DEAD_LETTER") & (
            col("replay.published_at") > col("last.published_at")
        )
        extracted = union_by_name(
            [newly_extracted, warehouse.read(EXTRACTED, matching=document_keys)]
        )
        candidates = flagged(
            first_by(messages, DOCUMENT_KEY, PUBLISH_ORDER),
            extracted,
            DOCUMENT_KEY,
            "has_fields",
            grouped=True,
        )
        new_entries = (
            anti_join(candidates, queue, DOCUMENT_KEY)
            .join(latest_results, list(DOCUMENT_KEY), "left")
            .join(latest_replays, list(DOCUMENT_KEY), "left")
            .filter(isnull("last") | should_requeue)
        )
        entry_cols = {
            **{name: coalesce(f"replay.{name}", name) for name in PUBLISH_ORDER},
            "replies_from": col("replay.published_at"),
            "result": when(col("has_fields"), "SKIPPED").otherwise("EXTRACTING"),
            "attempts": lit(0),
            "stirred": lit(True),
        }
        queue_with_reply_flag = flagged(queue, replies, ["document_id"], "answered")
        existing_entries = queue_with_reply_flag.withColumn(
            "stirred", col("stirred") | col("answered")
        )
        self._save_queue(
            union_by_name([existing_entries, new_entries.withColumns(entry_cols)])
        )

    def _queue(self) -> DataFrame:
        return self.warehouse.saved(QUEUE.name, QUEUE.schema)

    def _save_queue(self, documents: DataFrame) -> None:
        self.warehouse.save(QUEUE.name, documents.select(*QUEUE.columns))

    def _outcomes(self, pending_docs: DataFrame) -> DataFrame:
        return self.warehouse.read(
            OUTCOMES, matching=pending_docs.select("document_id")
        )

    def _stored_replies(self, calls: DataFrame) -> DataFrame:
        return self.warehouse.read(
            REPLIES,
            collect_distinct_days(calls, REPLIES.time),
            matching=calls.select("call_id"),
        )

    def _last_attempts(self, pending_docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return each document's last attempt from the outcomes, plus full replies for the successful ones only."""
        last_attempts = checkpointed(
            extraction.get_last_attempts(
                pending_docs, self._outcomes(pending_docs), self.policy
            )
        )
        return last_attempts, self._stored_replies(
            last_attempts.filter(col("action") == "ack")
        )

    def _read_files(self, pending_docs: DataFrame) -> None:
        warehouse = self.warehouse
        if not (warehouse.folder / FILES_FOLDER).exists():
            return
        stored_docs = pending_docs.withColumn(
            "path", path_from_gcs_uri(self.bucket)
        ).filter(isnotnull("path"))
        due_attempts = extraction.get_due_attempts(
            stored_docs, self._outcomes(stored_docs), self.policy
        )
        for replies in map(
            checkpointed,
            read_stored_documents(warehouse, due_attempts, self.model, self.quota),
        ):
            warehouse.insert(REPLIES, replies)
            warehouse.insert(OUTCOMES, self._stored_replies(replies))

    def _mark_cases(self, pending_docs: DataFrame) -> None:
        if self.strict:
            change_cols = lit("EXTRACTING").alias("new_status"), F.min(
                "published_at"
            ).alias("changed_at")
            changes = pending_docs.groupBy("case_id").agg(*change_cols)
            is_submitted = col("status") == "SUBMITTED"
            update_case_statuses(
                self.warehouse, changes, is_newer() & is_submitted, newest_only=True
            )

    def _change_cases(self, extracted: DataFrame) -> None:
        # Include results from earlier batches, since they may have later completion times than this batch's.
        case_results = union_by_name(
            [
                extracted,
                self.warehouse.read(RESULTS, matching=extracted.select("case_id")),
            ]
        )
        changes = extraction.derive_case_status_changes(
            case_results.filter(isnotnull("avg_confidence")), self.threshold
        )
        events = audit_events(
            extracted,
            "EXTRACTION_COMPLETED",
            [*DOCUMENT_KEY, "call_id"],
            "replied_at",
            col("body"),
        )
        update_condition = (
            is_not_older() & col("status").isin(*WAITING_STATUSES)
            if self.strict
            else is_not_older()
        )
        update_case_statuses(
            self.warehouse, changes, update_condition, [events], newest_only=self.strict
        )
