"""Member notifications: case status updates and missing-document reminders."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    format_string,
    greatest,
    isnull,
    lit,
    nullif,
    size,
    struct,
    trim,
    when,
)

from caseflow.functions.text import map_value
from caseflow.functions.times import DAY, whole_units_between
from caseflow.operators.audit import EVENT_ORDER, filter_by_event_type
from caseflow.operators.cases import get_latest_cases
from caseflow.operators.checklists import INTAKE, Checklist, display_names
from caseflow.operators.keyed import lookup_join
from caseflow.operators.ordered import PreviousValue, with_window_measures
from caseflow.operators.reviews import DECISIONS
from caseflow.operators.statuses import STATUS_EVENT_TYPES, status_events

STALLED_AFTER_DAYS = 3

# Notice wording for each application status. Other statuses default to "is in progress".
NOTICE_PHRASES = {
    "SUBMITTED": "has been received",
    **dict.fromkeys(
        ("EXTRACTING", "NEEDS_REVIEW", "READY_FOR_REVIEW"), "is under review"
    ),
    "READY_FOR_DECISION": "has been reviewed and awaits our decision",
    "APPROVED": "has been approved",
    "REJECTED": "could not be approved",
}

# Contact channels in priority order, each mapped to the case column that holds its address.
_CHANNELS = {"email": "member_contact_email", "sms": "member_contact_phone"}


def _preferred_contact_columns() -> list[Column]:
    """Return the highest-priority available ``channel`` and its ``address``, or nulls if all contacts are blank."""
    addresses = {
        channel: nullif(trim(column), lit("")) for channel, column in _CHANNELS.items()
    }
    channel = coalesce(
        *[when(address.isNotNull(), name) for name, address in addresses.items()]
    )
    return [channel.alias("channel"), coalesce(*addresses.values()).alias("address")]


def _notice_phrase(status: Column) -> Column:
    return when(
        status.isNotNull(),
        coalesce(map_value(status, NOTICE_PHRASES), lit("is in progress")),
    )


def notice_message() -> Column:
    """Build the message that notifies a member of their case's new ``status``."""
    return format_string(
        "Your application %s %s.", "case_id", _notice_phrase(col("status"))
    )


def status_notices(
    audit: DataFrame, cases: DataFrame, queued_notices: DataFrame
) -> DataFrame:
    """Build one notice per status event that changes the member-facing message of a known case.

    Transitions between statuses with the same wording are skipped, as are late-arriving events that predate the
    case's latest entry in ``queued_notices``.
    """
    latest_notices = queued_notices.groupBy("case_id").agg(
        F.max(struct(*EVENT_ORDER, "status")).alias("last")
    )
    events = lookup_join(status_events(audit).distinct(), latest_notices, ["case_id"])
    new_events = events.filter(
        isnull("last") | (struct(*EVENT_ORDER, "status") > col("last"))
    )
    candidates = filter_by_event_type(audit, *STATUS_EVENT_TYPES)
    transitions = with_window_measures(
        new_events,
        ["case_id"],
        EVENT_ORDER,
        sized_by=candidates,
        before=PreviousValue(col("status")),
    )
    to_notify = transitions.filter(
        ~_notice_phrase(col("status")).eqNullSafe(
            _notice_phrase(coalesce("before", "last.status"))
        )
    )
    return lookup_join(
        to_notify, get_latest_cases(cases, *_CHANNELS.values()), ["case_id"], "inner"
    ).select(
        "event_id",
        "case_id",
        "timestamp",
        "status",
        *_preferred_contact_columns(),
        notice_message().alias("message"),
    )


def find_stalled_applications(
    cases: DataFrame,
    documents: DataFrame,
    now: datetime,
    idle_days: int = STALLED_AFTER_DAYS,
    checklist: Checklist = INTAKE,
) -> DataFrame:
    """Return undecided cases with missing required documents and no upload for ``idle_days``, each with a reminder."""
    required_type = when(
        col("document_type").isin(sorted(checklist.document_types)),
        col("document_type"),
    )
    uploads = documents.groupBy("case_id").agg(
        F.max("uploaded_at").alias("uploaded_at"),
        collect_set(required_type).alias("received"),
    )
    missing_names = array_join(display_names("missing_documents"), ", ")
    return (
        get_latest_cases(
            cases, "status", "loan_type", "created_at", *_CHANNELS.values()
        )
        .filter(~col("status").isin(*DECISIONS))
        .join(uploads, "case_id", "left")
        .withColumns(
            {
                "received": coalesce("received", array()),
                "active": greatest("created_at", "uploaded_at"),
            }
        )
        .select(
            "case_id",
            "status",
            col("active").alias("last_activity_at"),
            whole_units_between("active", lit(now), DAY).alias("idle_days"),
            checklist.missing().alias("missing_documents"),
            *_preferred_contact_columns(),
        )
        .filter((col("idle_days") >= idle_days) & (size("missing_documents") > 0))
        .withColumn(
            "reminder",
            format_string(
                "To go on with application %s we still need: %s.",
                "case_id",
                missing_names,
            ),
        )
    )
