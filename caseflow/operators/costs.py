"""Cost reporting for document extraction and warehouse queries."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    isnotnull,
    lit,
    make_ym_interval,
    sequence,
    trunc,
    try_divide,
    when,
)

from caseflow.functions import payloads
from caseflow.functions.text import map_value
from caseflow.functions.times import (
    HOUR,
    SECOND,
    WEEK,
    utc_day,
    utc_month,
    whole_units_between,
)
from caseflow.operators.keyed import union_by_name
from caseflow.operators.ordered import top_n_per_group
from caseflow.session import checkpointed
from caseflow.sources.tables import CASES, DOCUMENTS, LOGS, MESSAGES

USD_PER_PAGE = Decimal("0.015")
USD_PER_TB = 5
MONTHLY_BUDGET_USD = 100
BUDGET_PERCENTS = (50, 90)
DAILY_LIMITS_USD = {"dev": 50, "prod": 500}
# Unit price of each billing line item.
UNIT_PRICES_USD = {
    "api_requests": 0.00008,
    "worker_requests": 0.004,
    "webhook_requests": 0.0006,
    "pages_read": float(USD_PER_PAGE),
    "terabytes_scanned": float(USD_PER_TB),
    "gigabytes_stored": 0.05,
    "messages": 0.0000002,
}
BILLED_SERVICES = ("api", "worker", "webhook")

GB = 10**9
TB = 10**12


def _exact_sum(column: str) -> Column:
    """Sum as a decimal, since the bytes scanned by a busy warehouse can overflow a 64-bit integer."""
    return F.sum(col(column).cast("decimal(19,0)"))


def _to_terabytes(byte_count: Column) -> Column:
    return byte_count.cast("double") / TB


def _compute_cost_usd(pages: Column, byte_count: Column) -> Column:
    """Compute the cost in USD, summing in whole trillionths of a dollar to avoid rounding errors at budget limits."""
    return (pages * int(USD_PER_PAGE * TB) + byte_count * USD_PER_TB).cast(
        "double"
    ) / TB


def compute_daily_usage(logs: DataFrame, query_history: DataFrame) -> DataFrame:
    """Compute the ``pages`` billed for extraction, ``bytes`` scanned and ``cost_usd`` for each day with usage."""
    page_usage = payloads.with_parsed_json(
        logs.filter(col("service") == "processor"), "payload", "pageCount"
    ).withColumns(
        {
            "day": utc_day("logged_at"),
            "pages": payloads.variant_to_long("json.pageCount"),
        }
    )
    scan_usage = query_history.select(
        utc_day("creation_time").alias("day"),
        col("total_bytes_processed").alias("bytes"),
    )
    return (
        union_by_name([LOGS.once(page_usage, "day", "pages"), scan_usage])
        .groupBy("day")
        .agg(
            *[
                coalesce(_exact_sum(name), lit(0)).alias(name)
                for name in ("pages", "bytes")
            ]
        )
        .withColumn("cost_usd", _compute_cost_usd(col("pages"), col("bytes")))
    )


def build_usage_report(usage: DataFrame) -> DataFrame:
    """Convert the output of `compute_daily_usage` to billing units."""
    return usage.select(
        "day",
        col("pages").cast("long"),
        _to_terabytes(col("bytes")).alias("tb_scanned"),
        "cost_usd",
    )


def cost_per_case(usage: DataFrame, cases: DataFrame) -> DataFrame:
    """Aggregate the output of `compute_daily_usage` into monthly costs and the cost per application."""
    monthly_costs = usage.groupBy(trunc("day", "month").alias("month")).agg(
        F.sum("pages").cast("long").alias("pages"),
        _compute_cost_usd(F.sum("pages"), lit(0)).alias("page_cost_usd"),
        _to_terabytes(F.sum("bytes")).alias("tb_scanned"),
        _compute_cost_usd(lit(0), F.sum("bytes")).alias("query_cost_usd"),
        _compute_cost_usd(F.sum("pages"), F.sum("bytes")).alias("total_cost_usd"),
    )
    application_counts = (
        CASES.once(cases)
        .groupBy(utc_month("created_at").alias("month"))
        .agg(count("*").alias("applications"))
    )
    return (
        monthly_costs.join(application_counts, "month", "left")
        .fillna(0, ["applications"])
        .withColumn("cost_per_case_usd", try_divide("total_cost_usd", "applications"))
    )


def itemised_bill(
    usage: DataFrame,
    logs: DataFrame,
    messages: DataFrame,
    documents: DataFrame,
    today: date,
    prices: Mapping[str, float] = UNIT_PRICES_USD,
) -> DataFrame:
    """Compute the ``quantity`` and cost per month and ``item``, from the first activity through at least ``today``.

    ``usage`` is the output of `compute_daily_usage`. A request is a log entry with an HTTP status or a latency.
    Storage is charged on all files uploaded by the end of the month, even in months with no activity.
    """
    requests = logs.filter(isnotnull("http_status") | isnotnull("latency_ms"))
    usage_sources = [
        usage.select(
            "day",
            col("pages").alias("pages_read"),
            _to_terabytes(col("bytes")).alias("terabytes_scanned"),
        ),
        LOGS.once(requests.withColumn("day", utc_day("logged_at")), "day", "service"),
        MESSAGES.once(messages.withColumn("day", utc_day("published_at")), "day"),
        DOCUMENTS.once(
            documents.withColumn("day", utc_day("uploaded_at")),
            "day",
            "file_size_bytes",
        ),
    ]
    monthly_usage = (
        union_by_name(usage_sources)
        .groupBy(trunc("day", "month").alias("month"))
        .agg(
            *[
                count_if(col("service") == service).alias(f"{service}_requests")
                for service in BILLED_SERVICES
            ],
            *[F.sum(item).alias(item) for item in ("pages_read", "terabytes_scanned")],
            (_exact_sum("file_size_bytes").cast("double") / GB).alias(
                "gigabytes_stored"
            ),
            count("message_id").alias("messages"),
        )
    )
    # One row per month, so the checkpoint stays small.
    monthly_usage = checkpointed(monthly_usage)
    month_range = sequence(
        F.min("month"),
        greatest(F.max("month"), lit(today)),
        make_ym_interval(months=lit(1)),
    )
    calendar = monthly_usage.select(explode(month_range).alias("month"))
    running_total = F.sum("quantity").over(Window.partitionBy("item").orderBy("month"))
    return (
        calendar.join(monthly_usage, "month", "left")
        .fillna(0)
        .unpivot("month", list(prices), "item", "quantity")
        .withColumn(
            "quantity",
            when(col("item") == "gigabytes_stored", running_total).otherwise(
                col("quantity")
            ),
        )
        .withColumn("cost_usd", col("quantity") * map_value(col("item"), prices))
    )


def compute_budget_alerts(
    usage: DataFrame,
    budget_usd: float = MONTHLY_BUDGET_USD,
    percents: Sequence[int] = BUDGET_PERCENTS,
) -> DataFrame:
    """Return each day's month-to-date cost, newly reached budget thresholds and daily limit flags.

    ``usage`` is the output of `compute_daily_usage`.
    """
    month_window = Window.partitionBy(trunc("day", "month")).orderBy("day")
    mtd_cost = col("month_to_date_usd")
    previous_mtd_cost = coalesce(
        F.max(mtd_cost).over(month_window.rowsBetween(Window.unboundedPreceding, -1)),
        lit(float("-inf")),
    )
    thresholds = {percent: budget_usd * percent / 100 for percent in sorted(percents)}
    crossed = array(
        *[
            when((mtd_cost >= threshold) & (previous_mtd_cost < threshold), percent)
            for percent, threshold in thresholds.items()
        ]
    )
    return usage.withColumn(
        "month_to_date_usd",
        _compute_cost_usd(
            F.sum("pages").over(month_window), F.sum("bytes").over(month_window)
        ),
    ).select(
        "day",
        "cost_usd",
        "month_to_date_usd",
        array_compact(crossed).alias("crossed"),
        *[
            (col("cost_usd") > limit).alias(f"over_{name}_limit")
            for name, limit in DAILY_LIMITS_USD.items()
        ],
    )


def scan_cost_by_user(query_history: DataFrame, now: datetime) -> DataFrame:
    """Compute terabytes scanned and estimated cost per user over the last week, largest first."""
    return (
        query_history.filter(col("creation_time") > now - WEEK)
        .groupBy("user_email")
        .agg(
            count("*").alias("queries"),
            _to_terabytes(_exact_sum("total_bytes_processed")).alias("tb_scanned"),
        )
        .withColumn("estimated_cost_usd", col("tb_scanned") * USD_PER_TB)
        .orderBy(desc("tb_scanned"), "user_email")
    )


def costly_queries(
    query_history: DataFrame, now: datetime, chat_account: str
) -> DataFrame:
    """Rank the most expensive queries.

    Returns the 10 ``slowest`` large queries of the last hour, the 20 ``largest`` of the last week and the chat
    account's top 10 by slot time in the last hour (``chat_slots``).
    """
    in_last_hour = col("creation_time") > now - HOUR
    is_large = col("total_bytes_processed") > GB
    ranking_specs = {
        "slowest": (in_last_hour & is_large, "duration_sec", 10),
        "largest": (is_large, "total_bytes_processed", 20),
        "chat_slots": (
            in_last_hour & (col("user_email") == chat_account),
            "total_slot_ms",
            10,
        ),
    }
    queries = query_history.filter(col("creation_time") > now - WEEK).withColumns(
        {
            "gb_processed": col("total_bytes_processed") / GB,
            "duration_sec": whole_units_between("start_time", "end_time", SECOND),
        }
    )
    ranked = union_by_name(
        top_n_per_group(
            queries.filter(condition), [], [desc(metric), "job_id"], limit, "position"
        ).withColumn("list_name", lit(name))
        for name, (condition, metric, limit) in ranking_specs.items()
    )
    return ranked.select(
        "list_name",
        "position",
        "job_id",
        "user_email",
        "query_text",
        "gb_processed",
        "duration_sec",
        "total_slot_ms",
    )
