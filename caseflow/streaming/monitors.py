"""Windowed counts and the alert tables that they populate."""

from __future__ import annotations

from pyspark.sql.functions import col, isnotnull
from pyspark.sql.streaming import StreamingQuery

from caseflow.functions.times import HOUR
from caseflow.operators import anomalies
from caseflow.operators.anomalies import (
    APPLICATIONS_PER_HOUR,
    EXPORTS_PER_HOUR,
    REQUESTS_PER_MINUTE,
)
from caseflow.operators.audit import filter_by_event_type
from caseflow.operators.monitoring import quota_usage
from caseflow.sources.tables import AUDIT, LOGS, REPLIES, Table
from caseflow.sources.warehouse import Warehouse
from caseflow.streaming.runner import Rollup, start_upsert_stream

SAME_IP_ALERTS = Rollup(
    history=Table(
        "counted_applications",
        "event_id string, timestamp timestamp, ip_address string",
        key=AUDIT.key,
        time=AUDIT.time,
        cluster=("ip_address",),
    ),
    result=Table(
        "same_ip_alerts",
        "ip_address string, window_start timestamp, window_end timestamp, case_count bigint",
        key=("ip_address", "window_start"),
        time="window_start",
    ),
    aggregate=anomalies.hourly_applications,
    reach=HOUR,
)
MASS_EXPORT_ALERTS = Rollup(
    history=Table(
        "counted_exports",
        "event_id string, timestamp timestamp, actor string",
        key=AUDIT.key,
        time=AUDIT.time,
        cluster=("actor",),
    ),
    result=Table(
        "mass_export_alerts",
        """actor string, window_start timestamp, window_end timestamp, export_count bigint, first_at timestamp,
        last_at timestamp""",
        key=("actor", "window_start"),
        time="window_start",
    ),
    aggregate=anomalies.hourly_exports,
    reach=HOUR,
)
REQUEST_FLOODS = Rollup(
    history=Table(
        "counted_requests",
        "log_id bigint, logged_at timestamp, remote_ip string, http_status int",
        key=LOGS.key,
        time=LOGS.time,
        cluster=("remote_ip",),
    ),
    result=Table(
        "request_floods",
        "remote_ip string, minute timestamp, requests bigint, refused_or_failed bigint",
        key=("remote_ip", "minute"),
        time="minute",
    ),
    aggregate=anomalies.requests_per_minute,
)
QUOTA_USAGE = Table(
    "quota_usage",
    "minute timestamp, requests bigint, pages bigint, standard_usage double, advanced_usage double, level string",
    key=("minute",),
    time="minute",
)


def start_same_ip_alerts(
    warehouse: Warehouse,
    threshold: int = APPLICATIONS_PER_HOUR,
    every: str | None = None,
) -> StreamingQuery:
    """Alert on every hour in which one IP address submits more than ``threshold`` applications."""
    applications = anomalies.get_applications_with_ip(warehouse.stream(AUDIT))
    return SAME_IP_ALERTS.start(
        warehouse, applications, every, col("case_count") > threshold
    )


def start_mass_export_alerts(
    warehouse: Warehouse, threshold: int = EXPORTS_PER_HOUR, every: str | None = None
) -> StreamingQuery:
    """Alert on every hour in which one actor exports more than ``threshold`` cases."""
    exports = filter_by_event_type(warehouse.stream(AUDIT), "CASE_EXPORTED")
    return MASS_EXPORT_ALERTS.start(
        warehouse, exports, every, col("export_count") > threshold
    )


def start_request_floods(
    warehouse: Warehouse, threshold: int = REQUESTS_PER_MINUTE, every: str | None = None
) -> StreamingQuery:
    """Record every minute in which one IP address sends more than ``threshold`` requests to the case service."""
    requests = warehouse.stream(LOGS).filter(
        (col("service") == "api") & isnotnull("remote_ip")
    )
    return REQUEST_FLOODS.start(warehouse, requests, every, col("requests") > threshold)


def start_quota_usage(warehouse: Warehouse, every: str | None = None) -> StreamingQuery:
    """Track per-minute quota usage of the document extraction service.

    Replies are never duplicated, so the state is only one row per minute, even though it is retained for late data.
    """
    return start_upsert_stream(
        warehouse, QUOTA_USAGE, quota_usage(warehouse.stream(REPLIES)), every
    )
