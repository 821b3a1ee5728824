"""Audit trail and case status history queries."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from caseflow.functions.times import DAY, midnight, months_before
from caseflow.jobs.exports import export_audit_log
from caseflow.jobs.upkeep import refresh_audit_sketches
from caseflow.operators import audit, evidence, statuses
from caseflow.operators.keyed import filter_by_ids
from caseflow.plans.inputs import (
    NOW,
    Source,
    read_table_since,
    table,
    tables,
    resolve_warehouse,
)
from caseflow.session import checkpointed
from caseflow.sources.tables import AUDIT, CASES, CORRECTIONS, DOCUMENTS
from caseflow.streaming.histories import CASE_STATES, start_case_states


def audit_trail(
    spark: SparkSession, source: Source, case_ids: Sequence[str] | None = None
) -> DataFrame:
    """List each case's events in chronological order, with the status recorded on each event.

    Returns one row per case event, numbered by ``position`` and optionally filtered to ``case_ids``.
    """
    return audit.audit_trail(filter_by_ids(table(spark, source, AUDIT), case_ids))


def case_access_report(
    spark: SparkSession, source: Source, case_ids: Sequence[str] | None = None
) -> DataFrame:
    """Report who accessed each case and from where, most recent first.

    Every event counts as an access. Returns one row per case and actor; ``recency`` is 1 for the latest.
    """
    return audit.summarize_case_access(
        filter_by_ids(table(spark, source, AUDIT), case_ids)
    )


def quarterly_audit_report(
    spark: SparkSession, source: Source, now: datetime = NOW, months: int = 3
) -> DataFrame:
    """Count the last quarter's events, cases and actors by month and event type for compliance reporting.

    All counts are exact. Returns one row per month and event type, ordered by month and then count, both descending.
    """
    since = months_before(now, months)
    return audit.summarize_monthly_activity(
        read_table_since(spark, source, AUDIT, since), since
    )


def audit_completeness(spark: SparkSession, source: Source) -> DataFrame:
    """Measure how many cases have all the audit events their status requires, and save the incomplete cases.

    Every case requires a creation event, in-progress cases an upload event, and reviewed cases a review event. Returns
    one row per status and writes each case's missing events to ``incomplete_cases``.
    """
    completeness_df = checkpointed(
        audit.find_missing_events(*tables(spark, source, CASES, AUDIT))
    )
    resolve_warehouse(spark, source).save(
        "incomplete_cases", completeness_df.filter(size("lacks") > 0)
    )
    return audit.summarize_completeness(completeness_df)


def audit_reach_approx(
    spark: SparkSession,
    source: Source,
    days: int = 90,
    changed_days: Sequence[date] | None = None,
) -> DataFrame:
    """Estimate distinct cases and actors per event type over a rolling window, using stored daily sketches.

    Returns one row per event type and day for the trailing window of ``days``, typically accurate to within 2%. If
    ``changed_days`` is given, only those days are read from the log and the rest come from ``audit_sketches``.
    """
    return audit.estimate_rolling_distinct_counts(
        refresh_audit_sketches(resolve_warehouse(spark, source), changed_days), days
    )


def audit_csv_export(
    spark: SparkSession, source: Source, since: date = date(2024, 1, 1)
) -> DataFrame:
    """Export the audit log losslessly to CSV for examiners, and read it back.

    Preserves quotes, line breaks, surrounding whitespace and the distinction between null and empty strings. Replaces
    ``exports/audit_log`` with a new version containing the deduplicated events from ``since`` onward.
    """
    return export_audit_log(
        resolve_warehouse(spark, source),
        read_table_since(spark, source, AUDIT, since),
        midnight(since),
    )


def case_status_as_of(
    spark: SparkSession, source: Source, instant: datetime = NOW - 2 * DAY
) -> DataFrame:
    """Build a point-in-time snapshot of the cases and save it as a separate table under ``cases_as_of``.

    The status comes from the latest event up to ``instant``. Returns one row per case that existed at that time,
    including its current status for comparison.
    """
    snapshot_df = statuses.cases_as_of(*tables(spark, source, CASES, AUDIT), instant)
    return resolve_warehouse(spark, source).save(
        f"cases_as_of/{instant:%Y%m%dT%H%M%S%z}", snapshot_df
    )


def decision_evidence(
    spark: SparkSession, source: Source, case_ids: Sequence[str] | None = None
) -> DataFrame:
    """Report each loan decision's evidence for examiners: received and missing documents, the review and its reasons.

    Returns one row per logged approval or rejection, as of the decision time. ``unreviewed_documents`` are those
    received after the case's last review.
    """
    input_dfs = tables(spark, source, AUDIT, CASES, DOCUMENTS, CORRECTIONS)
    return evidence.build_decision_evidence(
        *[filter_by_ids(df, case_ids) for df in input_dfs]
    )


def illegal_status_moves(spark: SparkSession, source: Source) -> DataFrame:
    """List the status transitions that the case state machine does not allow.

    Events are ordered by event time, not arrival time. Returns one row per invalid transition; the rules are defined
    in `caseflow.operators.statuses.VALID_TRANSITIONS`.
    """
    return statuses.illegal_moves(table(spark, source, AUDIT))


def status_dwell(spark: SparkSession, source: Source) -> DataFrame:
    """Measure how long cases stay in each status to identify bottlenecks.

    Returns one row per status with the mean, median and 95th percentile dwell time of completed intervals, and the
    number of intervals still open.
    """
    return statuses.compute_dwell_times(table(spark, source, AUDIT))


def case_state_stream(
    spark: SparkSession, source: Source, every: str | None = None
) -> DataFrame:
    """Maintain each case's status and invalid transition count from the audit stream.

    Late events are inserted in event-time order and the adjacent transitions are revalidated. Returns the
    ``case_states`` table, with one row per case.
    """
    warehouse = resolve_warehouse(spark, source)
    start_case_states(warehouse, every).awaitTermination()
    return warehouse.read(CASE_STATES)
