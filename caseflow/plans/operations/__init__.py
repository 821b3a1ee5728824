"""Log, service health and cost queries."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from caseflow.functions.times import MINUTE, WEEK
from caseflow.jobs.upkeep import PARSED_LOGS, ingest_logs
from caseflow.operators import costs, logs, monitoring
from caseflow.operators.scorecard import SCORECARD_TABLES, build_scorecard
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
    CASES,
    DOCUMENTS,
    LOGS,
    MESSAGES,
    QUERY_HISTORY,
    REPLIES,
    RESOURCE_SAMPLES,
)
from caseflow.sources.warehouse import Days
from caseflow.streaming.monitors import QUOTA_USAGE, start_quota_usage


def service_log_ingest(
    spark: SparkSession, source: Source, days: Days = None
) -> DataFrame:
    """Ingest service logs into a typed, searchable table, including malformed and plain-text entries.

    Known JSON payload keys become columns, and the raw payload is retained for all other keys. Returns one row per
    entry in ``parsed_logs``, optionally filtered to ``days``.
    """
    warehouse = resolve_warehouse(spark, source)
    ingest_logs(warehouse, warehouse.read(LOGS, days))
    return warehouse.read(PARSED_LOGS, days).drop(
        "http_path", "http_status", "latency_ms", "remote_ip", "payload"
    )


def recent_error_logs(
    spark: SparkSession,
    source: Source,
    now: datetime = NOW,
    minutes: int = 10,
    limit: int = 50,
) -> DataFrame:
    """List each service's latest errors for on-call triage.

    Errors are identified by severity or an HTTP status of 500 or above. Returns up to ``limit`` rows per service from
    the last ``minutes``.
    """
    lookback = minutes * MINUTE
    return logs.get_recent_errors(
        read_table_since(spark, source, LOGS, now - lookback), now, lookback, limit
    )


def case_log_trace(
    spark: SparkSession,
    source: Source,
    limit: int = 100,
    case_ids: Sequence[str] | None = None,
    document_ids: Sequence[str] | None = None,
) -> DataFrame:
    """Trace each case across services using its latest log entries.

    Returns up to ``limit`` entries per case with the case's ``total_entries``, optionally filtered to the given IDs.
    """
    return logs.get_case_traces(
        table(spark, source, LOGS), limit, case_ids, document_ids
    )


def service_health_alerts(
    spark: SparkSession, source: Source, days: Days = None
) -> DataFrame:
    """Compute each service's hourly error rate and exact latency percentiles, and the alerts they trigger.

    Returns one row per service and hour with its ``alerts`` and their ``level``. Thresholds are defined in
    `caseflow.operators.monitoring.ALERT_RULES`. If ``days`` is given, only those days' logs are read.
    """
    return monitoring.compute_service_health(table(spark, source, LOGS, days))


def latency_percentiles_approx(
    spark: SparkSession, source: Source, days: Days = None
) -> DataFrame:
    """Compute low-cost estimates of each service's daily and overall latency percentiles for dashboards.

    Returns one row per service and day, plus one for the period ``all``. Each estimate is an observed latency with a
    rank error of at most 0.05 percentile points. If ``days`` is given, only those days' logs are read.
    """
    return monitoring.estimate_latency_percentiles(table(spark, source, LOGS, days))


def processing_throughput(spark: SparkSession, source: Source) -> DataFrame:
    """Count the documents, pages and fields processed per hour, zero-filling idle hours.

    Returns one row per hour from the first response to the last, so outages are visible.
    """
    return monitoring.compute_hourly_throughput(table(spark, source, REPLIES))


def message_backlog(spark: SparkSession, source: Source) -> DataFrame:
    """Track the extraction backlog and dead-letter count per minute against their alert thresholds.

    A document is in the backlog from its first message until it gets a terminal response or is dead-lettered. Returns
    one row per minute with queue activity.
    """
    return monitoring.compute_message_backlog(*tables(spark, source, MESSAGES, REPLIES))


def quota_usage_stream(
    spark: SparkSession, source: Source, every: str | None = None
) -> DataFrame:
    """Track per-minute usage of the extraction service's quotas, and warn before they are exhausted.

    Returns the ``quota_usage`` table, with one row per minute containing the utilization of both tiers. ``level``
    reports a warning above 80% of the standard tier's quota.
    """
    warehouse = resolve_warehouse(spark, source)
    start_quota_usage(warehouse, every).awaitTermination()
    return warehouse.read(QUOTA_USAGE)


def slot_utilization(
    spark: SparkSession, source: Source, slots: int = monitoring.RESERVED_SLOTS
) -> DataFrame:
    """Compute the warehouse's hourly query slot utilization, and warn above 90%.

    Each query's slot time is prorated over its runtime. Returns one row per hour with the fraction of reserved
    ``slots`` in use.
    """
    return monitoring.slot_utilization(table(spark, source, QUERY_HISTORY), slots)


def resource_utilization(
    spark: SparkSession, source: Source, days: Days = None
) -> DataFrame:
    """Compute each service's hourly CPU and query slot utilization from resource samples.

    Returns one row per resource, service and hour, with a warning above 80% CPU utilization or 90% slot
    utilization.
    """
    return monitoring.compute_resource_utilization(
        table(spark, source, RESOURCE_SAMPLES, days)
    )


def kpi_scorecard(
    spark: SparkSession, source: Source, since: date | None = None
) -> DataFrame:
    """Compare service-wide KPIs with their targets for speed, quality, compliance, availability and cost.

    Returns one row per KPI with its ``value``, ``target`` and ``met`` flag. Targets are defined in
    `caseflow.operators.scorecard.TARGETS`. If ``since`` is given, only data from that date onward is included.
    """
    return build_scorecard(
        {
            table_def: table(spark, source, table_def, since=since)
            for table_def in SCORECARD_TABLES
        }
    )


def operations_incidents(
    spark: SparkSession,
    source: Source,
    limits: Mapping[str, float] | None = None,
    now: datetime = NOW,
) -> DataFrame:
    """List each monitored metric's threshold breaches with their start time, peak value and recovery time.

    Returns one row per continuous breach; ``cleared_at`` is null while it is ongoing. An idle period ends a breach for
    rate metrics, whereas backlog and dead-letter counts carry forward until they change. ``limits`` overrides
    thresholds by metric name.
    """
    input_dfs = tables(
        spark, source, LOGS, MESSAGES, REPLIES, QUERY_HISTORY, RESOURCE_SAMPLES
    )
    overrides = {
        name: monitoring.ALERT_RULES[name]._replace(limit=limit)
        for name, limit in (limits or {}).items()
    }
    return monitoring.detect_incidents(
        monitoring.compute_alert_metrics(*input_dfs),
        now,
        monitoring.ALERT_RULES | overrides,
    )


def daily_usage_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report the pages processed, terabytes scanned and resulting cost per day.

    Returns one row per day with any usage.
    """
    return costs.build_usage_report(
        costs.compute_daily_usage(*tables(spark, source, LOGS, QUERY_HISTORY))
    )


def scan_cost_by_user(
    spark: SparkSession, source: Source, now: datetime = NOW
) -> DataFrame:
    """Report query scan volume and cost by user over the last week.

    Scans cost $5 per terabyte. Returns one row per user, ordered by cost descending.
    """
    return costs.scan_cost_by_user(
        read_table_since(spark, source, QUERY_HISTORY, now - WEEK), now
    )


def costly_queries(
    spark: SparkSession,
    source: Source,
    now: datetime = NOW,
    chat_account: str = "webhook@lender.example",
) -> DataFrame:
    """List the slowest queries, the largest scans and the chat service's most resource-intensive queries.

    Returns three rankings: the last hour's 10 ``slowest`` and the last week's 20 ``largest`` among queries scanning
    over 1 GB, and the top 10 queries from ``chat_account`` by slot time in the last hour.
    """
    return costs.costly_queries(
        read_table_since(spark, source, QUERY_HISTORY, now - WEEK), now, chat_account
    )


def cost_per_case(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the monthly cost of pages processed and bytes scanned, in total and per application.

    Prices are $0.015 per page and $5 per terabyte. Returns one row per month with any usage.
    """
    usage_df = costs.compute_daily_usage(*tables(spark, source, LOGS, QUERY_HISTORY))
    return costs.cost_per_case(usage_df, table(spark, source, CASES))


def itemised_bill(
    spark: SparkSession,
    source: Source,
    prices: Mapping[str, float] | None = None,
    today: date = TODAY,
) -> DataFrame:
    """Break down monthly costs into requests, pages, scans, file storage and messages.

    Returns one row per month and line item, up to ``today``; file storage is also billed in months with no activity.
    ``prices`` overrides individual unit prices in `caseflow.operators.costs.UNIT_PRICES_USD`.
    """
    logs_df, queries_df, messages_df, documents_df = tables(
        spark, source, LOGS, QUERY_HISTORY, MESSAGES, DOCUMENTS
    )
    usage_df = costs.compute_daily_usage(logs_df, queries_df)
    return costs.itemised_bill(
        usage_df,
        logs_df,
        messages_df,
        documents_df,
        today,
        {**costs.UNIT_PRICES_USD, **(prices or {})},
    )


def budget_alerts(
    spark: SparkSession, source: Source, budget_usd: float = costs.MONTHLY_BUDGET_USD
) -> DataFrame:
    """Flag the days on which spending reaches 50% or 90% of the monthly budget, or a daily limit.

    Returns one row per day with any usage; ``crossed`` lists the percentage thresholds of ``budget_usd`` that
    month-to-date spending first reached on that day.
    """
    return costs.compute_budget_alerts(
        costs.compute_daily_usage(*tables(spark, source, LOGS, QUERY_HISTORY)),
        budget_usd,
    )
