"""The lender's key performance indicators (KPIs), compared against their targets."""

from __future__ import annotations

import operator
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    inline,
    isnotnull,
    lit,
    size,
    struct,
    try_divide,
    when,
)

from caseflow.functions.times import as_seconds
from caseflow.operators import management, reports
from caseflow.operators.audit import find_missing_events
from caseflow.operators.chat import DEFLECTION_RATE_TARGET, compute_deflection_rate
from caseflow.operators.corrections import with_corrections
from caseflow.operators.costs import cost_per_case, compute_daily_usage
from caseflow.operators.distributions import compute_distribution
from caseflow.operators.keyed import union_by_name
from caseflow.operators.logs import is_server_error
from caseflow.sources.tables import (
    AUDIT,
    CASES,
    CHATS,
    CORRECTIONS,
    DOCUMENTS,
    FIELDS,
    LOGS,
    MANAGEMENT_TABLES,
    QUERY_HISTORY,
    Table,
)

SCORECARD_TABLES = (
    CASES,
    DOCUMENTS,
    FIELDS,
    CORRECTIONS,
    AUDIT,
    CHATS,
    LOGS,
    QUERY_HISTORY,
    *MANAGEMENT_TABLES,
)

_COMPARISONS = {
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
}


class Target(NamedTuple):
    """A KPI target, met when ``value <comparison> bound`` is true."""

    comparison: str
    bound: float


TARGETS = {
    "mean_first_response_seconds": Target(
        "<", reports.MILESTONES["first_response"].target.total_seconds()
    ),
    "mean_review_seconds": Target(
        "<", reports.MILESTONES["review"].target.total_seconds()
    ),
    "document_p95_seconds": Target("<", reports.PROCESSING_SECONDS_TARGET),
    "failed_extraction_rate": Target("<", reports.FAILED_RATE_TARGET),
    "resubmission_rate": Target("<", reports.RESUBMISSION_RATE_TARGET),
    "field_error_rate": Target("<", 0.03),
    "complete_audit_share": Target(">=", 1),
    "self_service_rate": Target(">", DEFLECTION_RATE_TARGET),
    "api_availability": Target(">", 0.995),
    "chat_p95_ms": Target("<", 2_000),
    "usd_per_1000_cases": Target("<=", 500),
    "entry_minutes_per_case": Target("<", management.ENTRY_MINUTES_TARGET),
    "value_add_share": Target(">", management.VALUE_ADD_TARGET),
    "weekly_status_calls": Target("<", management.WEEKLY_CALLS_TARGET),
    "net_promoter_score": Target(">", management.PROMOTER_SCORE_TARGET),
    "findings_per_exam": Target("<=", 0),
    "compliance_score": Target(">", management.COMPLIANCE_TARGET),
}


def build_scorecard(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Build one row per KPI in `TARGETS` from `SCORECARD_TABLES`. ``value`` and ``met`` are null if it has no data."""
    audit_gaps = find_missing_events(tables[CASES], tables[AUDIT])
    monthly_costs = cost_per_case(
        compute_daily_usage(tables[LOGS], tables[QUERY_HISTORY]), tables[CASES]
    )
    return union_by_name(
        [
            _compute_wait_time_indicators(tables[AUDIT]),
            *_compute_document_indicators(
                tables[DOCUMENTS], tables[FIELDS], tables[CORRECTIONS]
            ),
            *_compute_service_indicators(tables[LOGS]),
            *_compute_management_indicators(
                *[tables[table] for table in MANAGEMENT_TABLES]
            ),
            _aggregate_indicators(
                audit_gaps, complete_audit_share=_fraction_where(size("lacks") == 0)
            ),
            _aggregate_indicators(
                compute_deflection_rate(tables[CHATS]),
                self_service_rate=1 - F.sum("escalated") / F.sum("sessions"),
            ),
            _aggregate_indicators(
                monthly_costs,
                usd_per_1000_cases=1000
                * try_divide(F.sum("total_cost_usd"), F.sum("applications")),
            ),
        ]
    )


def _compute_wait_time_indicators(audit: DataFrame) -> DataFrame:
    means = {
        f"mean_{measure}_seconds": avg(
            when(col("measure") == measure, as_seconds("micros"))
        )
        for measure in reports.MILESTONES
    }
    return _aggregate_indicators(reports.compute_milestone_durations(audit), **means)


def _compute_document_indicators(
    documents: DataFrame, fields: DataFrame, corrections: DataFrame
) -> list[DataFrame]:
    latency_stats = reports.compute_extraction_latency(documents, fields, by=[])
    return [
        _aggregate_indicators(
            latency_stats,
            document_p95_seconds=F.max(as_seconds("p95")),
            failed_extraction_rate=F.sum("failed") / F.sum("documents"),
        ),
        _aggregate_indicators(
            reports.flag_resubmissions(documents),
            resubmission_rate=_fraction_where(col("resubmitted")),
        ),
        _aggregate_indicators(
            with_corrections(fields, corrections),
            field_error_rate=_fraction_where(isnotnull("correction")),
        ),
    ]


def _compute_service_indicators(logs: DataFrame) -> list[DataFrame]:
    api_calls = LOGS.once(logs.filter(col("service") == "api"), "http_status")
    chat_calls = LOGS.once(logs.filter(col("service") == "webhook"), "latency_ms")
    return [
        _aggregate_indicators(
            api_calls, api_availability=_fraction_where(~is_server_error())
        ),
        _aggregate_indicators(
            compute_distribution(chat_calls, [], "latency_ms", [95]),
            chat_p95_ms=F.max("p95"),
        ),
    ]


def _compute_management_indicators(
    activities: DataFrame, surveys: DataFrame, checks: DataFrame
) -> list[DataFrame]:
    def weighted_avg(value_column: str, weight_column: str) -> Column:
        return try_divide(
            F.sum(col(value_column) * col(weight_column)), F.sum(weight_column)
        )

    return [
        _aggregate_indicators(
            management.summarize_weekly_staff_time(activities),
            entry_minutes_per_case=weighted_avg(
                "entry_minutes_per_case", "cases_entered"
            ),
            value_add_share=weighted_avg("value_add_share", "minutes_worked"),
            weekly_status_calls=avg("status_calls"),
        ),
        _aggregate_indicators(
            management.compute_net_promoter_scores(surveys),
            net_promoter_score=weighted_avg("net_promoter_score", "answers"),
        ),
        _aggregate_indicators(
            management.summarize_exam_results(checks),
            findings_per_exam=avg("findings"),
            compliance_score=try_divide(
                F.sum("passes"), F.sum("passes") + F.sum("findings")
            ),
        ),
    ]


def _fraction_where(condition: Column) -> Column:
    """Return an aggregate for the fraction of rows where ``condition`` is true, ignoring rows where it is null."""
    return avg(condition.cast("double"))


def _aggregate_indicators(df: DataFrame, **aggregates: Column) -> DataFrame:
    """Compute each named aggregate over ``df`` and return one scorecard row for each."""

    def evaluate_indicator(name: str, value: Column) -> Column:
        comparison, bound = TARGETS[name]
        return struct(
            lit(name).alias("indicator"),
            value.cast("double").alias("value"),
            lit(comparison).alias("comparison"),
            lit(float(bound)).alias("target"),
            _COMPARISONS[comparison](value, bound).alias("met"),
        )

    return df.select(
        inline(
            array(
                *[evaluate_indicator(name, value) for name, value in aggregates.items()]
            )
        )
    )
