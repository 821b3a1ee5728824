"""Queries on the cases table and merge logic for status changes."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    lit,
    posexplode,
    struct,
    try_sum,
    unix_micros,
    when,
)

from caseflow.functions import payloads
from caseflow.functions.times import HOUR, floor_time, midnight, utc_day
from caseflow.operators.keyed import last_by, lookup_join
from caseflow.sources.tables import CASES

VEHICLE_ATTRIBUTES = {
    "vehicle_year": "int",
    "vehicle_make": "string",
    "vehicle_model": "string",
    "down_payment": "double",
    "referrer": "string",
}


def get_latest_cases(cases: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from the latest application per ``case_id``, since some IDs have been issued twice."""
    projected = cases.select(*dict.fromkeys(CASES.key + columns))
    return last_by(projected, ["case_id"], ["created_at"]).select("case_id", *columns)


def newest_cases(cases: DataFrame, limit: int = 5) -> DataFrame:
    """Return the ``limit`` newest applications, numbered from 1.

    They must fall within the latest ``limit`` non-empty hourly buckets, so only those buckets are deduplicated.
    """
    hours = (
        cases.select(floor_time("created_at", HOUR).alias("hour"))
        .distinct()
        .orderBy(desc("hour"))
        .limit(limit)
    )
    candidates = cases.filter(col("created_at") >= hours.agg(F.min("hour")).scalar())
    newest = (
        CASES.once(candidates, "status")
        .orderBy(desc("created_at"), "case_id")
        .limit(limit)
    )
    sorted_cases = array_sort(
        collect_list(
            struct(-unix_micros("created_at"), "case_id", "status", "created_at")
        )
    )
    return newest.select(posexplode(sorted_cases).alias("index", "case")).select(
        (col("index") + 1).alias("position"),
        "case.case_id",
        "case.status",
        "case.created_at",
    )


def mean_amount() -> Column:
    """Return the mean loan amount aggregate, using an exact sum and falling back to doubles beyond 38 digits."""
    total = coalesce(
        try_sum("loan_amount").cast("double"), F.sum(col("loan_amount").cast("double"))
    )
    return total / count("loan_amount")


def build_daily_summary(cases: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the application count, mean amount and any ``extra_aggs`` on the amount by day, status and loan type."""
    applications = CASES.once(cases, "loan_type", "status", "loan_amount")
    return applications.groupBy(
        utc_day("created_at").alias("day"), "status", "loan_type"
    ).agg(
        count("*").alias("case_count"),
        mean_amount().alias("avg_loan_amount"),
        *extra_aggs,
    )


def build_recent_summary(cases: DataFrame, today: date, days: int = 30) -> DataFrame:
    """Build the daily summary for the last ``days`` days with min/max amounts, sorted by day and count descending."""
    recent = cases.filter(col("created_at") >= midnight(today - timedelta(days)))
    summary = build_daily_summary(
        recent,
        F.min("loan_amount").alias("min_loan_amount"),
        F.max("loan_amount").alias("max_loan_amount"),
    )
    return summary.select(
        "day",
        "loan_type",
        "status",
        "case_count",
        "avg_loan_amount",
        "min_loan_amount",
        "max_loan_amount",
    ).orderBy(desc("day"), desc("case_count"), "loan_type", "status")


def extract_custom_attributes(
    cases: DataFrame, attributes: Mapping[str, str] = VEHICLE_ATTRIBUTES
) -> DataFrame:
    """Extract a typed column for each metadata key in ``attributes``.

    Supported types are string, int, bigint, double and boolean. Incompatible values become null.
    """
    parsed = payloads.with_parsed_json(
        get_latest_cases(cases, "metadata"), "metadata", *attributes
    )
    return parsed.select(
        "case_id",
        *[
            _safe_cast(col("json")[key], data_type).alias(key)
            for key, data_type in attributes.items()
        ],
    )


def _safe_cast(value: Column, data_type: str) -> Column:
    text = payloads.string(value)
    if data_type == "string":
        return text
    if data_type in ("int", "bigint"):
        is_castable = payloads.is_variant_type(value, "BIGINT") | text.rlike(
            r"\A[0-9]+\z"
        )
    elif data_type == "double":
        is_castable = payloads.is_number(value) | text.rlike(payloads.PLAIN_DECIMAL)
    elif data_type == "boolean":
        is_castable = payloads.is_variant_type(value, "BOOLEAN")
    else:
        raise ValueError(f"Unsupported attribute type: {data_type}")
    return when(is_castable, payloads.try_cast_variant(value, data_type))


def is_newer() -> Column:
    """Check whether a change occurred after its case's last update."""
    return col("changed_at") > col("updated_at")


def is_not_older() -> Column:
    """Check whether a change occurred at or after its case's last update."""
    return col("changed_at") >= col("updated_at")


def merge_statuses(
    cases: DataFrame, changes: DataFrame, update_condition: Column
) -> DataFrame:
    """Merge ``changes`` (``case_id``, ``new_status``, ``changed_at``; one per case) and return all applications.

    A row is updated and flagged as ``written`` if ``update_condition`` holds and it does not yet reflect the change.
    """
    has_changed = (col("changed_at") != col("updated_at")) | (
        col("new_status") != col("status")
    )
    should_update = coalesce(update_condition & has_changed, lit(False))
    return lookup_join(cases.distinct(), changes, ["case_id"]).withColumns(
        {
            "previous_status": col("status"),
            "written": should_update,
            "status": when(should_update, col("new_status")).otherwise(col("status")),
            "updated_at": when(should_update, col("changed_at")).otherwise(
                col("updated_at")
            ),
        }
    )
