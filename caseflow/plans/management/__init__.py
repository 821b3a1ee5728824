"""Management reports on staff time, member satisfaction and compliance exams."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from caseflow.operators import management
from caseflow.plans.inputs import Source, table
from caseflow.sources.tables import EXAM_CHECKS, STAFF_ACTIVITIES, SURVEYS


def staff_time_report(
    spark: SparkSession,
    source: Source,
    since: date | None = None,
    shift_minutes: float = management.SHIFT_MINUTES,
) -> DataFrame:
    """Compare weekly timesheets with the targets for data entry, value-added work and status calls.

    The targets are under five minutes of data entry per case, over 70% of time spent on underwriting and advice, and
    fewer than 250 calls. Returns one row per week with its ``missed_targets``. Time entries longer than
    ``shift_minutes`` are counted as ``implausible`` and excluded from the time totals.
    """
    return management.summarize_weekly_staff_time(
        table(spark, source, STAFF_ACTIVITIES, since=since), shift_minutes
    )


def member_satisfaction(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the monthly net promoter score (NPS) from members' latest survey responses for their cases.

    Returns one row per month with at least one in-range response; the target is a score above 60.
    """
    return management.compute_net_promoter_scores(table(spark, source, SURVEYS))


def exam_findings(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize each compliance exam's findings, their topics and the check pass rate.

    Returns one row per exam. Undecided checks are excluded from the pass rate; the target is above 95%.
    """
    return management.summarize_exam_results(table(spark, source, EXAM_CHECKS))
