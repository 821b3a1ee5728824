"""Daily summary of loan applications for the dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from caseflow.operators.cases import build_daily_summary
from caseflow.sources.tables import CASES, Table
from caseflow.sources.warehouse import Warehouse, collect_distinct_days
from caseflow.streaming.runner import start

CASE_SUMMARY = Table(
    "case_summary",
    "day date, status string, loan_type string, case_count bigint, avg_loan_amount double",
    key=("day", "status", "loan_type"),
)


def start_case_summary(
    warehouse: Warehouse, every: str | None = "15 minutes"
) -> StreamingQuery:
    """Start a query that refreshes the summary incrementally, reading only days with new or updated cases.

    The summary is small and is overwritten in full, so dashboards never see a partial refresh or a stale group
    that no longer has any cases.
    """

    def refresh_summary(batch_df: DataFrame, _: int) -> None:
        affected_days = collect_distinct_days(batch_df, CASES.time)
        unchanged = case_summary(warehouse).filter(~col("day").isin(affected_days))
        warehouse.save(
            CASE_SUMMARY.name,
            unchanged.unionByName(
                build_daily_summary(warehouse.read(CASES, affected_days))
            ),
        )

    return start(
        warehouse,
        CASE_SUMMARY.name,
        warehouse.stream(CASES).select(CASES.time),
        refresh_summary,
        every,
    )


def case_summary(warehouse: Warehouse) -> DataFrame:
    """Return the summary as of the last refresh."""
    return warehouse.saved(CASE_SUMMARY.name, CASE_SUMMARY.schema)
