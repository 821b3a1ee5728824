"""Point-in-time snapshots of the evidence on file for each loan decision."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from caseflow.operators.audit import filter_by_event_type
from caseflow.operators.checklists import INTAKE, Checklist
from caseflow.operators.keyed import lookup_join, union_by_name
from caseflow.operators.ordered import PreviousValue, RunningSum, with_window_measures
from caseflow.operators.reviews import DECISIONS
from caseflow.operators.statuses import status_events
from caseflow.session import checkpointed
from caseflow.sources.tables import AUDIT, CASES, CORRECTIONS, DOCUMENTS

# Tie-break order for a case's events that share a timestamp.
_FILED, _REVIEWED, _DECIDED = range(3)


def build_decision_evidence(
    audit: DataFrame,
    cases: DataFrame,
    documents: DataFrame,
    corrections: DataFrame,
    checklist: Checklist = INTAKE,
) -> DataFrame:
    """Return the case's loan type, documents, review and corrections as of each approval or rejection.

    Each case's events are processed in one chronological pass, which avoids joining decisions to individual documents.
    """

    def to_events(
        df: DataFrame,
        time_column: str,
        step: int,
        id_column: str,
        *columns: Column | str,
    ) -> DataFrame:
        sort_key = struct(
            col(time_column).alias("at"),
            lit(step).alias("step"),
            col(id_column).alias("id"),
        )
        return df.select("case_id", sort_key.alias("place"), *columns)

    decisions = (
        status_events(filter_by_event_type(audit, "STATUS_CHANGED"))
        .filter(col("status").isin(*DECISIONS))
        .distinct()
    )
    reviews = AUDIT.once(
        filter_by_event_type(audit, "REVIEW_COMPLETED").dropna(subset=["case_id"]),
        "case_id",
        "timestamp",
        "actor",
    )
    uploads = DOCUMENTS.once(documents, "case_id", "uploaded_at")
    distinct_corrections = CORRECTIONS.once(corrections, "case_id")
    event_sources = [
        to_events(
            CASES.once(cases, "loan_type"), "created_at", _FILED, "case_id", "loan_type"
        ),
        to_events(
            uploads, "uploaded_at", _FILED, "document_id", lit(1).alias("upload")
        ),
        to_events(
            distinct_corrections,
            "review_timestamp",
            _FILED,
            "correction_id",
            lit(1).alias("change"),
        ),
        to_events(reviews, "timestamp", _REVIEWED, "event_id", "actor"),
        to_events(decisions, "timestamp", _DECIDED, "event_id", "status"),
    ]
    history = checkpointed(union_by_name(event_sources))
    running_totals = with_window_measures(
        history,
        ["case_id"],
        ["place"],
        documents=RunningSum(zeroifnull("upload")),
        corrections=RunningSum(zeroifnull("change")),
        type_on_file=PreviousValue(col("loan_type")),
    )
    step = col("place.step")
    previous_review = PreviousValue(
        when(step == _REVIEWED, struct("actor", "documents"))
    )
    reviews_and_decisions = with_window_measures(
        running_totals.filter(step > _FILED),
        ["case_id"],
        ["place"],
        history.filter(step > _FILED),
        review=previous_review,
    )
    required_documents = documents.filter(
        col("document_type").isin(sorted(checklist.document_types))
    )
    corrections_with_reason = corrections.filter(col("correction_reason") != "")
    decision_snapshots = lookup_join(
        reviews_and_decisions.filter(step == _DECIDED),
        _collect_first_seen(required_documents, "document_type", "uploaded_at"),
        ["case_id"],
    )
    return (
        lookup_join(
            decision_snapshots,
            _collect_first_seen(
                corrections_with_reason, "correction_reason", "review_timestamp"
            ),
            ["case_id"],
        )
        .withColumns(
            {
                "loan_type": col("type_on_file"),
                "received": _values_as_of_event("document_type"),
            }
        )
        .select(
            col("place.id").alias("event_id"),
            "case_id",
            col("status").alias("decision"),
            col("place.at").alias("decided_at"),
            "loan_type",
            "documents",
            checklist.missing().alias("missing_documents"),
            col("review.actor").alias("reviewer"),
            (col("documents") - zeroifnull("review.documents")).alias(
                "unreviewed_documents"
            ),
            "corrections",
            _values_as_of_event("correction_reason").alias("reasons"),
        )
    )


def _collect_first_seen(df: DataFrame, column: str, time_column: str) -> DataFrame:
    """Collect each case's distinct ``column`` values and first-seen timestamps into a sorted array named ``column``."""
    first_seen = df.groupBy("case_id", col(column).alias("value")).agg(
        F.min(time_column).alias("since")
    )
    return first_seen.groupBy("case_id").agg(
        sort_array(collect_list(struct("value", "since"))).alias(column)
    )


def _values_as_of_event(column: str) -> Column:
    return coalesce(
        F.filter(column, lambda x: x["since"] <= col("place.at"))["value"], array()
    )
