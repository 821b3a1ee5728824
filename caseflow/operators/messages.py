"""Build and parse upload messages, and recover failed or lost ones."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    get,
    isnotnull,
    isnull,
    lit,
    split,
    struct,
    substr,
    when,
)

from caseflow.functions import payloads
from caseflow.functions.ids import derive_id
from caseflow.functions.times import SECOND, format_iso_timestamp, whole_units_between
from caseflow.operators.keyed import flagged, anti_join, lookup_join
from caseflow.operators.ordered import with_window_measures, position
from caseflow.session import checkpointed
from caseflow.sources.tables import DOCUMENTS

LIVE_TOPIC = "uploaded"
DEAD_LETTER = "dead_letter"
DOCUMENT_KEY = ("case_id", "document_id")
PUBLISH_ORDER = ("published_at", "message_id")
ACKNOWLEDGEMENT_DEADLINE = timedelta(seconds=600)

_SCHEME = "gs://"
_REQUIRED_KEYS = ("case_id", "document_id", "gcs_uri")
_KEYS = (*_REQUIRED_KEYS, "document_type", "correlation_id")


def upload_message(publish_reason: str) -> Column:
    """Build the JSON upload message for a document row. Each ``publish_reason`` yields a different correlation ID."""
    return payloads.to_json_object(
        *_REQUIRED_KEYS,
        "document_type",
        format_iso_timestamp("uploaded_at").alias("timestamp"),
        derive_id("req", lit(publish_reason), "document_id").alias("correlation_id"),
    )


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse and validate the message bodies in a batch or streaming DataFrame.

    Invalid messages get their first validation error in ``problem`` and null payload columns.
    ``named_document`` holds the document ID from the body even if the message is invalid.
    """
    raw_columns = {key: payloads.string(f"json.{key}") for key in _KEYS}
    validation_error = coalesce(
        when(isnull("json"), "malformed"),
        *[when(isnull(key), f"missing_{key}") for key in _REQUIRED_KEYS],
        when(~col("gcs_uri").startswith(_SCHEME), "invalid_uri"),
    )
    uri_parts = split(substr("gcs_uri", lit(len(_SCHEME) + 1)), "/", 2)
    payload_columns = {
        **{key: col(key) for key in _KEYS},
        "document_type": coalesce("document_type", lit("unknown")),
        "bucket": get(uri_parts, 0),
        "object_path": get(uri_parts, 1),
    }
    return (
        payloads.with_parsed_json(messages, "body", *_KEYS)
        .withColumns(raw_columns)
        .withColumns(
            {"problem": validation_error, "named_document": col("document_id")}
        )
        .withColumns(
            {
                name: when(isnull("problem"), value)
                for name, value in payload_columns.items()
            }
        )
        .drop("json")
    )


def plan_replay(
    messages: DataFrame, fields: DataFrame, batch_size: int = 100
) -> DataFrame:
    """Assign each dead letter an ``action``: invalid, already_extracted, already_queued, duplicate or republish.

    Messages to republish also get their position in publish order (``place``) and a ``batch_number``.
    """
    dead_letters = parse_messages(
        messages.filter(col("topic") == DEAD_LETTER).distinct()
    )
    queued = (
        parse_messages(messages.filter(col("topic") == LIVE_TOPIC))
        .groupBy(*DOCUMENT_KEY)
        .agg(F.max("published_at").alias("queued_at"))
    )
    skip_reason = (
        when(isnotnull("problem"), "invalid")
        .when(col("extracted"), "already_extracted")
        .when(col("queued_at") > col("published_at"), "already_queued")
    )
    classified = checkpointed(
        lookup_join(
            flagged(dead_letters, fields, DOCUMENT_KEY, "extracted"),
            queued,
            DOCUMENT_KEY,
        ).select(*PUBLISH_ORDER, *DOCUMENT_KEY, "body", skip_reason.alias("obstacle"))
    )
    earliest = (
        classified.filter(isnull("obstacle"))
        .groupBy(*DOCUMENT_KEY)
        .agg(F.min(struct(*PUBLISH_ORDER)).alias("first"))
    )
    batches = with_window_measures(
        earliest.select("first.*"), [], PUBLISH_ORDER, place=position()
    ).select(
        "message_id", "place", ceil(col("place") / batch_size).alias("batch_number")
    )
    action = coalesce(
        "obstacle", when(isnull("batch_number"), "duplicate").otherwise("republish")
    )
    return classified.join(batches, "message_id", "left").select(
        *PUBLISH_ORDER,
        *DOCUMENT_KEY,
        "body",
        action.alias("action"),
        "place",
        "batch_number",
    )


def find_stuck_documents(
    documents: DataFrame,
    fields: DataFrame,
    messages: DataFrame,
    now: datetime,
    timeout: timedelta = ACKNOWLEDGEMENT_DEADLINE,
) -> DataFrame:
    """Return the documents still awaiting extraction after ``timeout``, with the ``reason`` for each.

    Documents that were never published also get a new upload ``message``.
    """
    is_overdue = col("status").isin("UPLOADED", "EXTRACTING") & (
        col("uploaded_at") < now - timeout
    )
    pending = DOCUMENTS.once(
        documents.filter(is_overdue),
        "case_id",
        "gcs_uri",
        "document_type",
        "uploaded_at",
    )
    published = (
        parse_messages(messages)
        .groupBy(col("named_document").alias("document_id"))
        .agg(bool_or(col("topic") == DEAD_LETTER).alias("given_up"))
    )
    is_unpublished = isnull("given_up")
    reason = (
        when(is_unpublished, "never_published")
        .when(col("given_up"), "dead_lettered")
        .otherwise("unfinished")
    )
    return lookup_join(
        anti_join(pending, fields, DOCUMENT_KEY), published, ["document_id"]
    ).select(
        "document_id",
        "case_id",
        whole_units_between("uploaded_at", lit(now), SECOND).alias("waiting_seconds"),
        reason.alias("reason"),
        when(is_unpublished, upload_message("requeue")).alias("message"),
    )
