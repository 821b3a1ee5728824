"""Management metrics for staff time, member satisfaction and compliance exams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lower,
    sort_array,
    struct,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from caseflow.functions.text import matching_condition_names, normalize_whitespace
from caseflow.functions.times import utc_day, utc_month
from caseflow.sources.tables import EXAM_CHECKS, STAFF_ACTIVITIES

VALUE_ADDING_ACTIVITIES = ("underwriting", "advising")
ENTRY_MINUTES_TARGET = 5
VALUE_ADD_TARGET = 0.7
WEEKLY_CALLS_TARGET = 250
PROMOTER_SCORE_TARGET = 60
COMPLIANCE_TARGET = 0.95
# Longer timesheet entries are assumed to come from a timer that was left running.
SHIFT_MINUTES = 8 * 60


def summarize_weekly_staff_time(
    activities: DataFrame, shift_minutes: float = SHIFT_MINUTES
) -> DataFrame:
    """Summarize time worked, data entry time per case, value-add share and status calls per week (starting Monday).

    Entries that are negative or longer than a shift are ``implausible``: they are excluded from time metrics but
    still count toward status calls.
    """
    activity_type = lower(normalize_whitespace("activity"))
    is_plausible = col("minutes").between(0, shift_minutes)
    is_data_entry = (
        is_plausible & (activity_type == "data_entry") & isnotnull("case_id")
    )

    def sum_minutes(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col("minutes"))))

    missed_targets = matching_condition_names(
        data_entry=F.round("entry_minutes_per_case", 9) >= ENTRY_MINUTES_TARGET,
        value_add=F.round("value_add_share", 9) <= VALUE_ADD_TARGET,
        status_calls=col("status_calls") >= WEEKLY_CALLS_TARGET,
    )
    cases_entered = count_distinct(when(is_data_entry, col("case_id")))
    return (
        STAFF_ACTIVITIES.once(
            activities, "started_at", "activity", "case_id", "minutes"
        )
        .groupBy(trunc(utc_day("started_at"), "week").alias("week"))
        .agg(
            sum_minutes(is_plausible).alias("minutes_worked"),
            count_if(~is_plausible).alias("implausible"),
            cases_entered.alias("cases_entered"),
            try_divide(sum_minutes(is_data_entry), cases_entered).alias(
                "entry_minutes_per_case"
            ),
            try_divide(
                sum_minutes(
                    is_plausible & activity_type.isin(*VALUE_ADDING_ACTIVITIES)
                ),
                sum_minutes(is_plausible),
            ).alias("value_add_share"),
            count_if(activity_type == "status_call").alias("status_calls"),
        )
        .withColumn("missed_targets", missed_targets)
    )


def compute_net_promoter_scores(surveys: DataFrame) -> DataFrame:
    """Compute the monthly net promoter score: the percentage of promoters (9-10) minus that of detractors (0-6).

    Out-of-range scores are ignored, and only the latest response per case is counted.
    """
    valid_responses = surveys.filter(col("score").between(0, 10))
    latest_response = F.max(struct("answered_at", "response_id", "score")).alias("last")
    deduplicated = (
        valid_responses.groupBy("case_id", when(isnull("case_id"), col("response_id")))
        .agg(latest_response)
        .select("last.*")
    )
    return (
        deduplicated.groupBy(utc_month("answered_at").alias("month"))
        .agg(
            count("*").alias("answers"),
            count_if(col("score") >= 9).alias("promoters"),
            count_if(col("score") <= 6).alias("detractors"),
        )
        .withColumn(
            "net_promoter_score",
            100 * (col("promoters") - col("detractors")) / col("answers"),
        )
        .withColumn("meets_target", col("net_promoter_score") > PROMOTER_SCORE_TARGET)
    )


def summarize_exam_results(checks: DataFrame) -> DataFrame:
    """Summarize each exam: passed checks, failed checks (``findings``) and their topics, and pass rate.

    Undecided checks are excluded from the pass rate.
    """
    is_failed = ~col("passed")
    return (
        EXAM_CHECKS.once(checks, "exam_id", "checked_at", "topic", "passed")
        .groupBy("exam_id")
        .agg(
            F.min("checked_at").alias("began_at"),
            count_if("passed").alias("passes"),
            count_if(is_failed).alias("findings"),
            count_if(isnull("passed")).alias("undecided"),
            sort_array(collect_set(when(is_failed, col("topic")))).alias("topics"),
        )
        .withColumn(
            "compliance_score", try_divide("passes", col("passes") + col("findings"))
        )
        .withColumn("meets_target", col("compliance_score") > COMPLIANCE_TARGET)
    )
