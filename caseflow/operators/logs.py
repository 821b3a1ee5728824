"""Parse and search service logs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    isnull,
    lit,
    upper,
    when,
)

from caseflow.functions import payloads
from caseflow.functions.times import MINUTE
from caseflow.operators.keyed import filter_by_ids
from caseflow.operators.ordered import top_n_per_group
from caseflow.sources.tables import LOGS

ERROR_SEVERITIES = ("ERROR", "CRITICAL")

_TEXT_KEYS = ("message", "case_id", "document_id")


def is_server_error() -> Column:
    """Check whether a logged request failed with a server error."""
    return col("http_status") >= 500


def is_error() -> Column:
    """Check whether an entry is an error by severity or HTTP status; services do not always set both consistently."""
    return coalesce(
        upper("severity").isin(*ERROR_SEVERITIES) | is_server_error(), lit(False)
    )


def _newest_first() -> list[Column]:
    return [desc("logged_at"), desc("log_id")]


def _with_payload_columns(logs: DataFrame) -> DataFrame:
    parsed = payloads.with_parsed_json(logs, "payload", *_TEXT_KEYS, "pageCount")
    return parsed.withColumns(
        {key: payloads.string(f"json.{key}") for key in _TEXT_KEYS}
    )


def parse_entries(logs: DataFrame) -> DataFrame:
    """Deduplicate log entries and extract known payload keys into columns. Malformed JSON is kept as plain text."""
    is_json = isnotnull("json")
    derived_columns = {
        "severity": coalesce(upper("severity"), lit("DEFAULT")),
        "payload_kind": when(is_json, "json")
        .when(isnull("payload"), "none")
        .otherwise("text"),
        "message": when(is_json, col("message")).otherwise(col("payload")),
        "page_count": payloads.variant_to_long("json.pageCount"),
        "is_error": is_error(),
    }
    return (
        _with_payload_columns(logs.distinct()).withColumns(derived_columns).drop("json")
    )


def get_recent_errors(
    logs: DataFrame, now: datetime, lookback: timedelta = 10 * MINUTE, limit: int = 50
) -> DataFrame:
    """Return the latest ``limit`` errors per service within the ``lookback`` window."""
    recent_errors = logs.filter(
        (col("logged_at") > now - lookback) & (col("logged_at") <= now) & is_error()
    )
    output_columns = ("logged_at", "severity", "http_status", "payload")
    latest_errors = top_n_per_group(
        LOGS.once(recent_errors, "service", *output_columns),
        ["service"],
        _newest_first(),
        limit,
        "position",
    )
    return latest_errors.select("log_id", "service", "position", *output_columns)


def get_case_traces(
    logs: DataFrame,
    limit: int = 100,
    case_ids: DataFrame | Sequence[str] | None = None,
    document_ids: DataFrame | Sequence[str] | None = None,
) -> DataFrame:
    """Return the latest ``limit`` log entries per case across all services, with the case's total entry count."""
    case_logs = _with_payload_columns(logs).filter(isnotnull("case_id"))
    output_columns = ("logged_at", "service", "severity", "document_id", "message")
    entries = LOGS.once(
        filter_by_ids(filter_by_ids(case_logs, case_ids), document_ids, "document_id"),
        "case_id",
        *output_columns,
    )
    entry_counts = entries.groupBy("case_id").agg(count("*").alias("total_entries"))
    latest_entries = top_n_per_group(
        entries, ["case_id"], _newest_first(), limit, "position"
    )
    return latest_entries.join(entry_counts, "case_id").select(
        "log_id", "case_id", "position", "total_entries", *output_columns
    )
