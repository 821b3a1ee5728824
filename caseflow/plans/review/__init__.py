"""Reviews, corrections and decisions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from caseflow.functions.scores import REVIEW_THRESHOLD
from caseflow.functions.times import WEEK
from caseflow.jobs.corrections import (
    create_current_fields_view,
    merge_corrections,
    record_review_ids,
)
from caseflow.jobs.review import apply_decisions, apply_reviews
from caseflow.operators import audit, corrections, reports, reviews
from caseflow.operators.keyed import filter_by_ids
from caseflow.plans.inputs import (
    NOW,
    TODAY,
    Source,
    read_table_since,
    table,
    tables,
    resolve_warehouse,
)
from caseflow.sources.tables import (
    AUDIT,
    CASES,
    CORRECTIONS,
    DOCUMENTS,
    FIELDS,
    REQUESTS,
)
from caseflow.sources.warehouse import Days


def review_submission(
    spark: SparkSession, source: Source, days: Days = None
) -> DataFrame:
    """Apply officer reviews: record corrections, write audit events and advance the cases to the decision stage.

    A request with any invalid correction is rejected entirely and written to ``refused_requests``. Returns one row per
    correction, or one row at position -1 for a request with none. Each accepted review is assigned an id, stored in
    ``reviews`` and ``review_corrections``, and its corrected fields are flagged.
    """
    warehouse = resolve_warehouse(spark, source)
    return apply_reviews(warehouse, warehouse.read(REQUESTS, days))


def decision_callback_merge(
    spark: SparkSession, source: Source, days: Days = None
) -> DataFrame:
    """Merge the origination system's approvals and rejections into the cases and queue member notices.

    The latest decision per case applies, regardless of arrival order. Returns one row per decided case, flagged
    ``conflicting`` if it was both approved and rejected. Notices are written to ``decision_notices`` and invalid
    callbacks to ``refused_requests``.
    """
    warehouse = resolve_warehouse(spark, source)
    return apply_decisions(warehouse, warehouse.read(REQUESTS, days))


def corrected_fields_merge(spark: SparkSession, source: Source) -> DataFrame:
    """Materialize every field with its latest correction applied, preserving the original value.

    Corrections are matched by field id, or otherwise by document and field name. Returns the ``corrected_fields``
    table; only day partitions with a new field or correction are rewritten. Corrections that match no field are
    written to ``unmatched_corrections``.
    """
    return merge_corrections(resolve_warehouse(spark, source)).drop("extracted_at")


def current_fields_view(spark: SparkSession, source: Source) -> DataFrame:
    """Create the ``current_fields`` view: each document's latest fields with their reviewed and original values.

    The view is not materialized, so it needs no rebuild: an open session picks up new files after
    ``REFRESH TABLE current_fields``. Returns one row per field, with a ``review_id`` if a review request set its
    value. Review ids are stored with their corrections in ``review_corrections``.
    """
    warehouse = resolve_warehouse(spark, source)
    record_review_ids(warehouse)
    return create_current_fields_view(warehouse)


def correction_history(
    spark: SparkSession, source: Source, case_ids: Sequence[str] | None = None
) -> DataFrame:
    """List field corrections with their author, old and new values, timestamp and reason.

    Returns one row per correction, with a per-field ``revision`` number.
    """
    return corrections.build_correction_history(
        filter_by_ids(table(spark, source, CORRECTIONS), case_ids)
    )


def review_queue(spark: SparkSession, source: Source, now: datetime = NOW) -> DataFrame:
    """Rank the cases awaiting review: urgent cases first, then by ascending confidence.

    The review SLA is 24 hours, and a case is urgent when less than two hours remain. Returns one row per case in
    NEEDS_REVIEW with its ``position``.
    """
    return reviews.review_queue(*tables(spark, source, CASES, FIELDS), now)


def reviewer_worklist(
    spark: SparkSession,
    source: Source,
    now: datetime = NOW,
    threshold: float = REVIEW_THRESHOLD,
) -> DataFrame:
    """Build the worklist in queue order: pending cases, their low-confidence documents and the fields to verify.

    Returns one numbered ``item`` per document with uncorrected fields below ``threshold``, including their page
    locations, lowest confidence first. A queued case with no such fields also gets an item.
    """
    cases, documents, fields, corrections_df = tables(
        spark, source, CASES, DOCUMENTS, FIELDS, CORRECTIONS
    )
    return reviews.build_worklist(
        reviews.review_queue(cases, fields, now),
        documents,
        fields,
        corrections_df,
        threshold,
    )


def completion_time_estimate(
    spark: SparkSession, source: Source, now: datetime = NOW
) -> DataFrame:
    """Estimate when each pending case will be reviewed from its queue position and the past week's throughput.

    Returns one row per pending case, with the SLA deadline ``due_at`` and the estimate ``estimated_at``.
    """
    return reviews.estimate_completion_times(
        table(spark, source, CASES),
        read_table_since(spark, source, AUDIT, now - WEEK),
        now,
    )


def reviews_by_officer(
    spark: SparkSession, source: Source, day: date = TODAY
) -> DataFrame:
    """Count each officer's completed reviews on the given day.

    Returns one row per officer, ordered by descending review count.
    """
    return audit.count_reviews_by_officer(table(spark, source, AUDIT, [day]))


def processing_time_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report applicants' time to first response and time to review, by month.

    The targets are ten minutes and two days, respectively. Returns one row per month and metric, with the mean, the
    exact 95th percentile and the number of cases within the target.
    """
    return reports.summarize_processing_times(table(spark, source, AUDIT))
