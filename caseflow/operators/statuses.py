"""The case state machine and the status transitions recorded in the audit log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    isnull,
    max_by,
    struct,
)

from caseflow.functions import payloads
from caseflow.functions.times import as_seconds, micros_between
from caseflow.operators.audit import EVENT_ORDER, filter_by_event_type
from caseflow.operators.cases import get_latest_cases
from caseflow.operators.distributions import compute_distribution
from caseflow.operators.keyed import last_by
from caseflow.operators.ordered import PreviousValue, with_window_measures

# Maps each status to its allowed next statuses. Self-transitions are always valid.
VALID_TRANSITIONS = {
    "SUBMITTED": ("EXTRACTING",),
    "EXTRACTING": ("NEEDS_REVIEW", "READY_FOR_REVIEW"),
    "NEEDS_REVIEW": ("READY_FOR_REVIEW", "READY_FOR_DECISION"),
    "READY_FOR_REVIEW": ("NEEDS_REVIEW", "READY_FOR_DECISION"),
    "READY_FOR_DECISION": ("APPROVED", "REJECTED"),
}
STATUS_EVENT_TYPES = ("CASE_CREATED", "STATUS_CHANGED")


def status_events(audit: DataFrame, *columns: str) -> DataFrame:
    """Return the events that set a case's ``status`` from a batch or streaming audit log, without deduplicating."""
    candidates = filter_by_event_type(audit, *STATUS_EVENT_TYPES).filter(
        isnotnull("case_id")
    )
    return (
        payloads.with_parsed_json(candidates, "payload", "status")
        .select(
            "event_id",
            "case_id",
            "timestamp",
            *columns,
            payloads.string("json.status").alias("status"),
        )
        .filter(isnotnull("status"))
    )


def is_valid_transition(from_column: str, to_column: str) -> Column:
    """Return whether the status in ``from_column`` may transition to the status in ``to_column``."""
    is_valid = col(from_column) == col(to_column)
    for status, next_statuses in VALID_TRANSITIONS.items():
        is_valid |= (col(from_column) == status) & col(to_column).isin(*next_statuses)
    return is_valid


def with_status_transitions(
    events: DataFrame, sized_by: DataFrame | None = None
) -> DataFrame:
    """Add ``from_status`` and ``illegal`` to deduplicated status events; both are null for a case's first event."""
    transitions = with_window_measures(
        events,
        ["case_id"],
        EVENT_ORDER,
        sized_by=sized_by,
        from_status=PreviousValue(col("status")),
    )
    return transitions.withColumn(
        "illegal", ~is_valid_transition("from_status", "status")
    )


def illegal_moves(audit: DataFrame) -> DataFrame:
    """Return the status transitions that the state machine does not allow."""
    transitions = with_status_transitions(
        status_events(audit, "actor").distinct(),
        sized_by=filter_by_event_type(audit, *STATUS_EVENT_TYPES),
    )
    return transitions.filter("illegal").select(
        "event_id",
        "case_id",
        "timestamp",
        "actor",
        "from_status",
        col("status").alias("to_status"),
    )


def case_states(events: DataFrame) -> DataFrame:
    """Return each case's latest status and invalid transition count, given all its deduplicated `status_events`."""
    return (
        with_status_transitions(events)
        .groupBy("case_id")
        .agg(
            max_by("status", struct(*EVENT_ORDER)).alias("status"),
            F.max("timestamp").alias("updated_at"),
            count("*").alias("events"),
            count_if("illegal").alias("illegal_moves"),
        )
    )


def compute_dwell_times(audit: DataFrame) -> DataFrame:
    """Compute dwell time statistics per status. A case's latest status interval is open and has no duration yet."""
    candidates = filter_by_event_type(audit, *STATUS_EVENT_TYPES)
    transitions = with_status_transitions(
        status_events(audit).distinct(), sized_by=candidates
    )
    status_changes = transitions.filter(~col("status").eqNullSafe(col("from_status")))
    descending_order = [desc(name) for name in EVENT_ORDER]
    intervals = with_window_measures(
        status_changes,
        ["case_id"],
        descending_order,
        sized_by=candidates,
        left_at=PreviousValue(col("timestamp")),
    )
    durations = intervals.withColumn("micros", micros_between("timestamp", "left_at"))
    return compute_distribution(
        durations, ["status"], "micros", [50, 95], open_stays=isnull("left_at")
    ).select(
        "status",
        col("samples").alias("closed_stays"),
        "open_stays",
        *[as_seconds(name).alias(f"{name}_seconds") for name in ("mean", "p50", "p95")],
    )


def cases_as_of(cases: DataFrame, audit: DataFrame, as_of: datetime) -> DataFrame:
    """Return the cases that existed at ``as_of``, with their audit log status at that time and their current status."""
    loan_columns = ("member_id", "loan_type", "loan_amount")
    existing_cases = get_latest_cases(
        cases.filter(col("created_at") <= as_of), *loan_columns, "created_at", "status"
    )
    latest_events = last_by(
        status_events(audit.filter(col("timestamp") <= as_of)), ["case_id"], EVENT_ORDER
    )
    return (
        existing_cases.withColumnRenamed("status", "current_status")
        .join(latest_events, "case_id", "left")
        .fillna("SUBMITTED", ["status"])
        .select(
            "case_id",
            *loan_columns,
            "status",
            coalesce("timestamp", "created_at").alias("status_since"),
            "current_status",
            (col("status") != col("current_status")).alias("differs"),
        )
    )
