"""Transform document extraction service replies into field rows, retries and statuses."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat_ws,
    desc_nulls_last,
    get,
    isnotnull,
    isnull,
    least,
    lit,
    now,
    posexplode,
    struct,
    transform,
    when,
)

from caseflow.functions import payloads, scores
from caseflow.functions.ids import derive_id
from caseflow.functions.scores import REVIEW_THRESHOLD
from caseflow.functions.times import (
    MICROSECOND,
    MILLISECOND,
    SECOND,
    format_iso_timestamp,
    later,
    whole_units_between,
)
from caseflow.operators.confidence import compute_document_scores
from caseflow.operators.keyed import (
    first_by,
    build_key_filter,
    anti_join,
    last_by,
    lookup_join,
    union_by_name,
)
from caseflow.operators.messages import DOCUMENT_KEY
from caseflow.operators.ordered import (
    PreviousValue,
    with_window_measures,
    top_n_per_group,
)
from caseflow.operators.routing import processor
from caseflow.session import checkpointed
from caseflow.sources.tables import DOCUMENTS

REPLY_ORDER = ("replied_at", "call_id")
EXTRACTION_DEADLINE = timedelta(minutes=5)

_RETRY_DOCUMENT_COLUMNS = ("case_id", "document_type", "status", "requested_at")


@dataclass(frozen=True)
class RetryPolicy:
    """Per-document attempt limit and capped exponential backoff settings."""

    max_attempts: int = 5
    first_wait_seconds: int = 10
    max_wait_seconds: int = 600

    def wait_after(self, attempt: Column) -> Column:
        backoff_seconds = self.first_wait_seconds * F.pow(lit(2), attempt - 1)
        return least(backoff_seconds, lit(self.max_wait_seconds)).cast("int")


def filter_successful_replies(replies: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the document ID, reply time, call ID and ``columns`` of replies with outcome ``ok``."""
    return replies.filter(col("outcome") == "ok").select(
        "document_id", *REPLY_ORDER, *columns
    )


def version_id() -> Column:
    """Derive the ID of a document's extraction version, which is also the prefix of its field IDs."""
    return derive_id("ext", *DOCUMENT_KEY, "call_id")


def entity_columns() -> list[Column]:
    """Map the ``entity`` struct to field columns, using only its first page and defaulting missing coordinates to 0."""
    page = get("entity.page_refs", 0)
    vertices = transform(
        page["vertices"],
        lambda vertex: struct(
            *[coalesce(vertex[axis], lit(0)).alias(axis) for axis in "xy"]
        ),
    )
    bounding_box = when(
        array_size(page["vertices"]) > 0,
        payloads.to_json_object(vertices.alias("vertices")),
    )
    return [
        col("entity.entity_type").alias("field_name"),
        col("entity.mention_text").alias("value"),
        col("entity.confidence"),
        when(isnotnull("entity"), coalesce(page["page"], lit(0))).alias("page_number"),
        bounding_box.alias("bounding_box"),
    ]


def flatten_to_field_rows(extractions: DataFrame) -> DataFrame:
    """Flatten replies, joined with ``case_id`` and ``document_type``, into one field row per typed entity."""
    return (
        extractions.withColumn("version_id", version_id())
        .select("*", posexplode("entities").alias("position", "entity"))
        .filter(isnotnull("entity.entity_type"))
        .select(
            "document_id",
            "position",
            concat_ws("-", "version_id", "position").alias("extraction_id"),
            "case_id",
            *entity_columns(),
            processor().alias("processor_id"),
            col("replied_at").alias("extracted_at"),
            lit(False).alias("is_corrected"),
        )
    )


def build_new_field_rows(
    replies: DataFrame, documents: DataFrame, fields: DataFrame
) -> DataFrame:
    """Build field rows from the first successful reply for each document that has no fields yet."""
    unprocessed = DOCUMENTS.once(
        anti_join(documents, fields, DOCUMENT_KEY),
        "case_id",
        "document_type",
        by_key=True,
    )
    first_replies = first_by(
        filter_successful_replies(replies, "entities"), ["document_id"], REPLY_ORDER
    )
    return flatten_to_field_rows(unprocessed.join(first_replies, "document_id"))


def attempts(replies: DataFrame, policy: RetryPolicy = RetryPolicy()) -> DataFrame:
    """Return the replies that count as attempts, each with its ``action``: ack, fail, retry or dead_letter.

    A document's attempts end at its first success, permanent failure or the attempt limit. A retry is ``pending``
    until the next reply arrives.
    """
    ranked_replies = top_n_per_group(
        replies, ["document_id"], REPLY_ORDER, policy.max_attempts, "attempt"
    )
    document_window = Window.partitionBy("document_id")
    terminal_attempt = when(col("outcome").isin("ok", "permanent"), col("attempt"))
    action = (
        when(col("outcome") == "ok", "ack")
        .when(col("outcome") == "permanent", "fail")
        .when(col("attempt") == policy.max_attempts, "dead_letter")
        .otherwise("retry")
    )
    is_retry = col("action") == "retry"
    return (
        ranked_replies.withColumn(
            "attempts",
            coalesce(
                F.min(terminal_attempt).over(document_window),
                F.max("attempt").over(document_window),
            ),
        )
        .filter(col("attempt") <= col("attempts"))
        .withColumn("action", action)
        .withColumn("wait_seconds", when(is_retry, policy.wait_after(col("attempt"))))
        .withColumn("next_attempt_at", later("replied_at", SECOND, col("wait_seconds")))
        .withColumn("pending", is_retry & (col("attempt") == col("attempts")))
    )


def get_last_attempts(
    work_items: DataFrame, replies: DataFrame, policy: RetryPolicy
) -> DataFrame:
    """Return the latest `attempts` row for each document in ``work_items`` that has been attempted.

    Replies before a document's ``replies_from``, if set, belong to abandoned attempts and are ignored.
    """
    restarts = work_items.groupBy("document_id").agg(
        F.max("replies_from").alias("since")
    )
    matched_replies = lookup_join(replies, restarts, ["document_id"], "inner")
    current_replies = matched_replies.filter(
        isnull("since") | (col("replied_at") >= col("since"))
    )
    return attempts(current_replies, policy).filter(col("attempt") == col("attempts"))


def get_due_attempts(
    work_items: DataFrame, replies: DataFrame, policy: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Return one row, with ``due_at``, per document in ``work_items`` that is unattempted or past its backoff."""
    last_attempts = get_last_attempts(work_items, replies, policy).select(
        "document_id", "action", "next_attempt_at"
    )
    due_items = lookup_join(work_items, last_attempts, ["document_id"]).filter(
        isnull("action") | (col("next_attempt_at") <= now())
    )
    due_at = coalesce("next_attempt_at", later("published_at", MICROSECOND))
    return first_by(
        due_items.select(*work_items.columns, due_at.alias("due_at")),
        ["document_id"],
        ["due_at", "case_id"],
    )


def with_extraction_results(
    work_items: DataFrame,
    last_attempts: DataFrame,
    successful_replies: DataFrame,
    threshold: float = REVIEW_THRESHOLD,
) -> DataFrame:
    """Enrich each work item with its `get_last_attempts` row, that call's ``entities``, and the ``result``.

    The entities come from ``successful_replies``. They are larger than all other columns, so they are joined last.
    """
    attempt_details = last_attempts.select(
        "document_id", *REPLY_ORDER, "action", "attempts", "error_message"
    )
    # Include document_id in the join key to avoid skew from documents whose call_id is still null.
    join_keys = ["document_id", "call_id"]
    enriched = lookup_join(
        lookup_join(work_items, attempt_details, ["document_id"]),
        successful_replies.select(*join_keys, "entities"),
        join_keys,
    )
    is_extracted = col("action") == "ack"
    result = (
        when(is_extracted, scores.document_status(col("avg_confidence"), threshold))
        .when(col("action") == "fail", "FAILED")
        .when(col("action") == "dead_letter", "DEAD_LETTER")
        .otherwise("EXTRACTING")
    )
    metrics = {
        "attempts": coalesce("attempts", lit(0)),
        "fields_extracted": when(is_extracted, scores.entity_count()),
        "avg_confidence": when(is_extracted, scores.entity_confidence()),
    }
    return enriched.withColumns(metrics).withColumn("result", result).drop("action")


def completion_message() -> Column:
    """Build the JSON completion message for an extracted document from `with_extraction_results`."""
    return payloads.to_json_object(
        *DOCUMENT_KEY,
        lit("success").alias("extraction_status"),
        "fields_extracted",
        "avg_confidence",
        (col("result") == "NEEDS_REVIEW").alias("needs_review"),
        format_iso_timestamp("replied_at").alias("timestamp"),
    )


def derive_case_status_changes(
    extractions: DataFrame, threshold: float = REVIEW_THRESHOLD
) -> DataFrame:
    """Derive each case's status from its latest extraction.

    Requires the columns ``case_id``, ``replied_at``, ``call_id`` and ``avg_confidence``.
    """
    latest_extractions = last_by(
        extractions.select("case_id", *REPLY_ORDER, "avg_confidence"),
        ["case_id"],
        REPLY_ORDER,
    )
    return latest_extractions.select(
        "case_id",
        scores.case_status(col("avg_confidence"), threshold).alias("new_status"),
        col("replied_at").alias("changed_at"),
    )


def score_readings(replies: DataFrame, documents: DataFrame) -> DataFrame:
    """Return each successful reply for a known document with its case ID and average confidence."""
    scored_replies = filter_successful_replies(
        replies, scores.entity_confidence().alias("avg_confidence")
    )
    return lookup_join(
        scored_replies, DOCUMENTS.once(documents, "case_id"), ["document_id"], "inner"
    )


def get_retry_requests(chats: DataFrame) -> DataFrame:
    """Return each ``document_id`` with a re-extraction request, and its latest ``requested_at``."""
    retry_requests = chats.filter(col("tag") == "retry_extraction")
    return retry_requests.groupBy("params.document_id").agg(
        F.max("received_at").alias("requested_at")
    )


def match_retry_replies(
    retry_requests: DataFrame, documents: DataFrame, replies: DataFrame
) -> DataFrame:
    """Left join each known document from `get_retry_requests` to its first successful reply since the request."""
    matched_replies = lookup_join(
        filter_successful_replies(replies, "entities"),
        retry_requests,
        ["document_id"],
        "inner",
    )
    retry_replies = matched_replies.filter(
        col("replied_at") >= col("requested_at")
    ).drop("requested_at")
    requested_documents = DOCUMENTS.once(
        lookup_join(documents, retry_requests, ["document_id"], "inner"),
        *_RETRY_DOCUMENT_COLUMNS,
    )
    return requested_documents.join(
        first_by(retry_replies, ["document_id"], REPLY_ORDER), "document_id", "left"
    )


def compare_reextractions(
    chats: DataFrame,
    documents: DataFrame,
    replies: DataFrame,
    fields: DataFrame,
    versions: DataFrame,
    threshold: float = REVIEW_THRESHOLD,
) -> DataFrame:
    """Compare the scores of each re-extraction from `match_retry_replies` with those of the previous version.

    The previous version remains the baseline even if the re-extraction is already stored.
    """
    retry_requests = get_retry_requests(chats)
    documents, replies, fields = map(
        build_key_filter(retry_requests.select("document_id")),
        (documents, replies, fields),
    )
    reextractions = checkpointed(
        match_retry_replies(retry_requests, documents, replies)
    )
    has_reply = isnotnull("call_id")
    versioned_fields = lookup_join(
        fields,
        reextractions.select("document_id", version_id().alias("new_version")),
        ["document_id"],
    )
    other_version_fields = versioned_fields.filter(
        ~col("extraction_id").startswith(col("new_version"))
    )
    previous_fields = filter_latest_version_fields(
        other_version_fields,
        anti_join(versions, reextractions, ["document_id", "call_id"]),
    )
    new_status = when(
        has_reply, scores.document_status(col("new_confidence"), threshold)
    )
    return (
        reextractions.withColumn("new_fields", when(has_reply, scores.entity_count()))
        .withColumn("new_confidence", when(has_reply, scores.entity_confidence()))
        .join(compute_document_scores(previous_fields), "document_id", "left")
        .withColumnsRenamed(
            {"fields_extracted": "old_fields", "avg_confidence": "old_confidence"}
        )
        .fillna(0, ["old_fields", "old_confidence"])
        .withColumn("status", coalesce(new_status, "status"))
    )


def filter_latest_version_fields(fields: DataFrame, versions: DataFrame) -> DataFrame:
    """Drop fields superseded by a later entry in ``versions``."""
    latest_versions = last_by(versions, ["document_id"], REPLY_ORDER).select(
        "document_id", "version_id"
    )
    is_current = isnull("version_id") | col("extraction_id").startswith(
        col("version_id")
    )
    return (
        lookup_join(fields, latest_versions, ["document_id"])
        .filter(is_current)
        .drop("version_id")
    )


def match_replies_within_deadline(
    messages: DataFrame,
    extractions: DataFrame,
    deadline: timedelta = EXTRACTION_DEADLINE,
) -> DataFrame:
    """Match each distinct message with its document's first successful reply within ``deadline``.

    Messages and replies are unioned and ordered newest first, so the previous reply in the window is the next one in
    time. This avoids a many-to-many join between a document's messages and replies.
    """
    timeline = union_by_name(
        [
            messages.select("message_id", "document_id", "published_at"),
            extractions.select("document_id", struct(*REPLY_ORDER).alias("reply")),
        ]
    )
    event_time = coalesce("published_at", "reply.replied_at")
    descending_order = [
        event_time.desc(),
        desc_nulls_last("reply.call_id"),
        "message_id",
    ]
    with_next_reply = with_window_measures(
        timeline,
        ["document_id"],
        descending_order,
        next_reply=PreviousValue(col("reply")),
    )
    on_time = coalesce(
        col("next_reply.replied_at") <= later("published_at", deadline), lit(False)
    )
    return with_next_reply.filter(isnotnull("message_id")).select(
        "message_id",
        "document_id",
        "published_at",
        on_time.alias("on_time"),
        when(on_time, col("next_reply.call_id")).alias("call_id"),
        when(
            on_time,
            whole_units_between("published_at", "next_reply.replied_at", MILLISECOND),
        ).alias("delay_ms"),
    )
