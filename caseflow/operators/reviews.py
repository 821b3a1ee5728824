"""Loan officer reviews, the review queue and loan decisions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    exists,
    get,
    isnull,
    lit,
    posexplode,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    when,
)

from caseflow.functions import payloads
from caseflow.functions.ids import derive_id
from caseflow.functions.scores import REVIEW_THRESHOLD
from caseflow.functions.times import HOUR, SECOND, WEEK, later
from caseflow.operators.cases import get_latest_cases
from caseflow.operators.corrections import filter_uncorrected_fields
from caseflow.operators.keyed import (
    flagged,
    semi_join,
    get_distinct_keys,
    anti_join,
    lookup_join,
    union_by_name,
)
from caseflow.operators.ordered import with_window_measures, position
from caseflow.operators.requests import ARRIVAL_ORDER, get_requests_for_route
from caseflow.operators.statuses import is_valid_transition
from caseflow.session import checkpointed
from caseflow.sources.tables import AUDIT, DOCUMENTS, FIELDS

REVIEW_SLA = 24 * HOUR
URGENT_WITHIN = 2 * HOUR
WAITING_STATUSES = ("SUBMITTED", "EXTRACTING", "NEEDS_REVIEW", "READY_FOR_REVIEW")
DECISIONS = ("APPROVED", "REJECTED")

# Maps each correction column to its JSON key in the review request and its default value.
_CORRECTION_KEYS = {
    "extraction_id": ("extraction_id", "unknown"),
    "field_name": ("field_name", None),
    "original_value": ("extracted_value", None),
    "corrected_value": ("corrected_value", None),
    "correction_reason": ("reason", "Human review"),
}


def parse_reviews(requests: DataFrame) -> DataFrame:
    """Parse each review request into a list of ``corrections``, or an ``error`` that rejects the whole request."""
    entry_schema = ", ".join(f"{key}: string" for key, _ in _CORRECTION_KEYS.values())
    body_schema = f"reviewer_id string, document_id string, field_corrections array<struct<{entry_schema}>>"
    reviews = get_requests_for_route(requests, "review", "case_id", "body")
    parsed = payloads.with_parsed_json(
        reviews, "body", "reviewer_id", "document_id", "field_corrections"
    ).withColumns(
        {
            "spelled": payloads.parse_numbers_as_strings("body", body_schema),
            "entries": payloads.try_cast_variant(
                "json.field_corrections", "array<variant>"
            ),
        }
    )
    error = (
        when(isnull("case_id"), "Missing case id")
        .when(isnull("json"), "Malformed body")
        .when(
            isnull("entries") & ~payloads.is_missing("json.field_corrections"),
            "field_corrections is not a list",
        )
        .when(
            exists("entries", _is_incomplete),
            "A correction lacks field_name or corrected_value",
        )
        .when(
            (array_size("entries") > 0) & payloads.is_missing("json.document_id"),
            "Missing document_id",
        )
    )
    reviewer_id = coalesce(
        payloads.text("json.reviewer_id", col("spelled.reviewer_id")), lit("anonymous")
    )
    is_accepted = isnull("error")
    return parsed.withColumn("error", error).select(
        *reviews.columns,
        "error",
        when(is_accepted, reviewer_id).alias("reviewer_id"),
        when(
            is_accepted, coalesce(transform("entries", _parse_correction), array())
        ).alias("corrections"),
    )


def _is_incomplete(entry: Column) -> Column:
    # A corrected_value of JSON null clears the field; only a missing key is invalid.
    name = payloads.member(entry, "field_name")
    value = payloads.member(entry, "corrected_value")
    return payloads.is_missing(name) | value.isNull()


def _parse_correction(entry: Column, index: Column) -> Column:
    raw_entry = get("spelled.field_corrections", index)
    return struct(
        payloads.text("json.document_id", col("spelled.document_id")).alias(
            "document_id"
        ),
        *[
            coalesce(
                payloads.text(payloads.member(entry, key), raw_entry[key]), lit(default)
            ).alias(column)
            for column, (key, default) in _CORRECTION_KEYS.items()
        ],
    )


def review_id() -> Column:
    """Derive the review ID from the row's ``request_id``."""
    return derive_id("rev", "request_id")


def extract_requested_corrections(reviews: DataFrame) -> DataFrame:
    """Explode accepted reviews into correction rows, including ``review_id``, ``request_id`` and ``position``."""
    return reviews.select(
        "*", posexplode("corrections").alias("position", "correction")
    ).select(
        derive_id("corr", "request_id", "position").alias("correction_id"),
        review_id().alias("review_id"),
        "request_id",
        "position",
        "case_id",
        "reviewer_id",
        col("received_at").alias("review_timestamp"),
        "correction.*",
    )


def with_case_status(reviews: DataFrame, cases: DataFrame) -> DataFrame:
    """Add the ``case_status`` resulting from each review; null for rejected reviews and unknown cases."""
    next_status = when(isnull("error") & col("case_known"), "READY_FOR_DECISION")
    return (
        flagged(reviews, cases, ["case_id"], "case_known")
        .withColumn("case_status", next_status)
        .drop("case_known")
    )


def build_review_responses(reviews: DataFrame) -> DataFrame:
    """Explode `with_case_status` output to one row per correction; a request with none gets one row at position -1."""
    return reviews.select(
        "*", posexplode_outer("corrections").alias("index", "correction")
    ).select(
        "request_id",
        coalesce("index", lit(-1)).alias("position"),
        "case_id",
        isnull("error").alias("accepted"),
        "reviewer_id",
        array_size("corrections").alias("corrections_applied"),
        "case_status",
        "correction.*",
    )


def review_queue(
    cases: DataFrame,
    fields: DataFrame,
    now: datetime,
    threshold: float = REVIEW_THRESHOLD,
) -> DataFrame:
    """Rank the cases that need review: those near or past the SLA deadline first, then by lowest confidence."""
    pending_cases = get_latest_cases(cases, "status", "created_at").filter(
        col("status") == "NEEDS_REVIEW"
    )
    # Only low-confidence fields are shuffled individually; the rest reduce map-side to a minimum per case.
    confidence_stats = fields.groupBy("case_id").agg(
        F.min("confidence").alias("min_confidence"),
        count_distinct(when(col("confidence") < threshold, col("extraction_id"))).alias(
            "low_fields"
        ),
    )
    queue = (
        pending_cases.select("case_id", later("created_at", REVIEW_SLA).alias("due_at"))
        .withColumn("urgent", col("due_at") < now + URGENT_WITHIN)
        .join(confidence_stats, "case_id", "left")
        .fillna(0, ["low_fields"])
    )
    order_by = [desc("urgent"), asc_nulls_first("min_confidence"), "due_at", "case_id"]
    return with_window_measures(queue, [], order_by, position=position()).select(
        "case_id", "position", *queue.columns[1:]
    )


def build_worklist(
    queue: DataFrame,
    documents: DataFrame,
    fields: DataFrame,
    corrections: DataFrame,
    threshold: float = REVIEW_THRESHOLD,
) -> DataFrame:
    """Expand the `review_queue` into numbered items, one per document with uncorrected low-confidence fields.

    A case with no such fields gets one item with a null document. Only the low-confidence fields of queued cases
    are shuffled.
    """
    field_columns = (
        "extraction_id",
        "field_name",
        "value",
        "confidence",
        "page_number",
        "bounding_box",
    )
    low_confidence = fields.filter(
        (col("confidence") < threshold) & ~coalesce("is_corrected", lit(False))
    )
    queued_fields = FIELDS.once(
        semi_join(low_confidence, get_distinct_keys(queue, "case_id"), ["case_id"]),
        "case_id",
        "document_id",
        *field_columns,
    )
    entry = struct("confidence", struct(*field_columns).alias("field"))
    tasks = checkpointed(
        filter_uncorrected_fields(queued_fields, corrections)
        .groupBy("case_id", "document_id")
        .agg(
            F.min("confidence").alias("least"),
            sort_array(collect_list(entry))["field"].alias("fields"),
        )
    )
    task_documents = semi_join(
        documents, get_distinct_keys(tasks, "document_id"), ["document_id"]
    )
    enriched_tasks = lookup_join(
        tasks,
        DOCUMENTS.once(task_documents, "document_type", "gcs_uri"),
        ["document_id"],
    )
    items = union_by_name(
        [
            lookup_join(enriched_tasks, queue, ["case_id"]),
            anti_join(queue, tasks, ["case_id"]),
        ]
    )
    return (
        with_window_measures(
            items, [], ["position", "least", "document_id"], item=position()
        )
        .withColumn("fields", coalesce("fields", array()))
        .select(
            "item",
            "position",
            "case_id",
            "due_at",
            "urgent",
            "document_id",
            "document_type",
            "gcs_uri",
            "fields",
        )
        .orderBy("item")
    )


def estimate_completion_times(
    cases: DataFrame, audit: DataFrame, now: datetime
) -> DataFrame:
    """Estimate when each waiting case will be reviewed, based on the past week's throughput.

    If no reviews were completed in that week, fall back to the 24-hour SLA measured from ``now``.
    """
    in_last_week = (col("timestamp") > now - WEEK) & (col("timestamp") <= now)
    review_count = AUDIT.once(
        audit.filter((col("event_type") == "REVIEW_COMPLETED") & in_last_week)
    ).count()
    waiting_cases = get_latest_cases(cases, "status", "created_at").filter(
        col("status").isin(*WAITING_STATUSES)
    )
    wait_seconds = (
        ceil(col("place") * (WEEK / SECOND / review_count))
        if review_count
        else lit(REVIEW_SLA // SECOND)
    )
    due_at = later("created_at", REVIEW_SLA)
    return with_window_measures(
        waiting_cases, [], ["created_at", "case_id"], place=position()
    ).select(
        "case_id",
        (col("place") - 1).alias("cases_ahead"),
        due_at.alias("due_at"),
        (due_at < now).alias("overdue"),
        lit(review_count).cast("long").alias("reviews_last_week"),
        later(lit(now), SECOND, wait_seconds).alias("estimated_at"),
    )


def parse_decisions(requests: DataFrame, cases: DataFrame) -> DataFrame:
    """Parse the ``status`` of each loan origination system callback, setting ``error`` if the callback is invalid."""
    parsed = payloads.with_parsed_json(
        get_requests_for_route(requests, "decision", "case_id", "body"),
        "body",
        "status",
    )
    callbacks = parsed.select(
        *ARRIVAL_ORDER,
        "case_id",
        isnull("json").alias("malformed"),
        payloads.string("json.status").alias("status"),
    )
    error = (
        when(~col("case_known"), "Case not found")
        .when(col("malformed"), "Malformed body")
        .when(isnull("status") | ~col("status").isin(*DECISIONS), "Invalid status")
    )
    return flagged(callbacks, cases, ["case_id"], "case_known").select(
        *ARRIVAL_ORDER, "case_id", "status", error.alias("error")
    )


def reject_premature_callbacks(
    callbacks: DataFrame, cases: DataFrame, recorded: DataFrame
) -> DataFrame:
    """Set ``error`` on callbacks that arrived before their case was ready, unless they are already in ``recorded``."""
    states = get_latest_cases(cases, "status", "updated_at").withColumnRenamed(
        "status", "case_status"
    )
    enriched_callbacks = flagged(
        lookup_join(callbacks, states, ["case_id"]),
        recorded,
        ["request_id"],
        "recorded",
    )
    is_ready = is_valid_transition("case_status", "status") & (
        col("received_at") >= col("updated_at")
    )
    not_ready_error = when(
        ~col("recorded") & ~is_ready, "The case is not ready for this decision"
    )
    return enriched_callbacks.withColumn(
        "error", coalesce("error", not_ready_error)
    ).select(*callbacks.columns)


def get_final_decisions(decisions: DataFrame, cases: DataFrame) -> DataFrame:
    """Return the latest of the valid ``decisions`` for each case, with a conflict flag and the notification email."""
    case_decisions = decisions.groupBy("case_id").agg(
        F.max(struct(*ARRIVAL_ORDER, "status")).alias("last"),
        count("*").alias("decisions"),
        (F.min("status") != F.max("status")).alias("conflicting"),
    )
    return case_decisions.join(
        get_latest_cases(cases, "status", "member_contact_email"), "case_id"
    ).select(
        "case_id",
        "last.status",
        "last.request_id",
        col("last.received_at").alias("updated_at"),
        "decisions",
        "conflicting",
        col("status").alias("previous_status"),
        col("member_contact_email").alias("notify_email"),
    )
