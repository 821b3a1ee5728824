"""Jobs that apply officer reviews and loan-origination system decisions.

By default, each job sets the status it returns, regardless of the case's current status and timestamp. With ``strict``,
as used in the lifecycle, invalid transitions and stale updates are skipped, so a decided case is never reopened.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit

from caseflow.jobs.corrections import REVIEW_CORRECTIONS, flag_corrected_fields
from caseflow.jobs.effects import update_case_statuses, quarantine_requests
from caseflow.operators import reviews
from caseflow.operators.audit import audit_events
from caseflow.operators.cases import is_not_older
from caseflow.operators.keyed import semi_join, anti_join
from caseflow.operators.notices import notice_message
from caseflow.operators.statuses import is_valid_transition
from caseflow.session import checkpointed, run_concurrently
from caseflow.sources.tables import CASES, CORRECTIONS, Table
from caseflow.sources.warehouse import Warehouse

# A review or decision is recorded only after all its side effects complete. Replaying it then never updates a case.
REVIEWS = Table(
    "reviews",
    "review_id string, request_id bigint, received_at timestamp, case_id string, reviewer_id string",
    key=("request_id",),
    time="received_at",
)
DECISIONS = Table(
    "decisions",
    "request_id bigint, received_at timestamp, case_id string, status string",
    key=("request_id",),
    time="received_at",
    searched=("case_id",),
)
# Keyed so that a member is notified once per outcome, even if the origination system resends it.
DECISION_NOTICES = Table(
    "decision_notices",
    "case_id string, status string, notify_email string, updated_at timestamp, message string",
    key=("case_id", "status"),
)


def apply_reviews(
    warehouse: Warehouse, requests: DataFrame, strict: bool = False
) -> DataFrame:
    """Write corrections, audit events and case status updates for valid reviews, and quarantine invalid ones."""
    cases = _read_requested_cases(warehouse, requests, "review")
    parsed = checkpointed(
        reviews.with_case_status(reviews.parse_reviews(requests), cases)
    )
    new_reviews = checkpointed(
        warehouse.absent(REVIEWS, parsed.filter(isnull("error")))
    )
    corrections = reviews.extract_requested_corrections(new_reviews)
    events = audit_events(
        new_reviews,
        "REVIEW_COMPLETED",
        ["request_id"],
        "received_at",
        col("body"),
        "reviewer_id",
    )
    changes = (
        new_reviews.filter(isnotnull("case_status"))
        .groupBy("case_id", col("case_status").alias("new_status"))
        .agg(F.max("received_at").alias("changed_at"))
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.insert(CORRECTIONS, corrections),
        lambda: warehouse.insert(REVIEW_CORRECTIONS, corrections),
        lambda: flag_corrected_fields(warehouse, corrections),
        lambda: update_case_statuses(
            warehouse,
            changes,
            _is_transition_allowed(strict),
            [events],
            newest_only=strict,
        ),
        lambda: quarantine_requests(warehouse, requests, "review", parsed),
    )
    warehouse.append(REVIEWS, new_reviews.withColumn("review_id", reviews.review_id()))
    return reviews.build_review_responses(parsed)


def apply_decisions(
    warehouse: Warehouse, requests: DataFrame, strict: bool = False
) -> DataFrame:
    """Apply each case's latest decision, from this run or a previous one, then queue a notice to the member.

    With ``strict``, a decision that arrives before its case is ready is quarantined and no notice is queued.
    """
    cases = checkpointed(
        _read_requested_cases(warehouse, requests, "decision").drop("metadata")
    )
    existing = warehouse.read(DECISIONS, matching=cases.select("case_id"))
    callbacks = reviews.parse_decisions(requests, cases)
    callbacks = checkpointed(
        reviews.reject_premature_callbacks(callbacks, cases, existing)
        if strict
        else callbacks
    )
    valid = callbacks.filter(isnull("error")).select(*DECISIONS.columns)
    new_decisions = anti_join(valid, existing, DECISIONS.key)
    final_decisions = checkpointed(
        reviews.get_final_decisions(
            new_decisions.unionByName(semi_join(existing, valid, ["case_id"])), cases
        )
    )
    changes = semi_join(final_decisions, new_decisions, ["case_id"]).select(
        "case_id",
        col("status").alias("new_status"),
        col("updated_at").alias("changed_at"),
    )

    def write_decisions() -> None:
        update_case_statuses(
            warehouse, changes, _is_transition_allowed(strict), newest_only=strict
        )
        warehouse.insert(
            DECISION_NOTICES, final_decisions.withColumn("message", notice_message())
        )
        warehouse.append(DECISIONS, new_decisions)

    run_concurrently(
        warehouse.spark,
        write_decisions,
        lambda: quarantine_requests(warehouse, requests, "decision", callbacks),
    )
    return final_decisions


def _read_requested_cases(
    warehouse: Warehouse, requests: DataFrame, route: str
) -> DataFrame:
    return warehouse.read(
        CASES, matching=requests.filter(col("route") == route).select("case_id")
    )


def _is_transition_allowed(strict: bool) -> Column:
    return (
        is_not_older() & is_valid_transition("status", "new_status")
        if strict
        else lit(True)
    )
