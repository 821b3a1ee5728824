"""Shared helpers for case service requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col

ARRIVAL_ORDER = ("received_at", "request_id")


def caller_ip_address() -> Column:
    """Return the caller's ``ip_address``: the proxy-forwarded address, falling back to the remote address."""
    return coalesce("forwarded_for", "remote_addr").alias("ip_address")


def get_requests_for_route(
    requests: DataFrame, route: str, *columns: Column | str
) -> DataFrame:
    """Return the distinct requests for ``route`` with ``columns`` and the caller's ``ip_address`` and ``user_agent``."""
    return (
        requests.filter(col("route") == route)
        .select(*ARRIVAL_ORDER, caller_ip_address(), "user_agent", *columns)
        .distinct()
    )
