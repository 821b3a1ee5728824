"""Service health metrics and alerts for latency, errors, throughput, backlog and quotas."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_overlap,
    broadcast,
    coalesce,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    sequence,
    size,
    struct,
    try_divide,
    when,
    window,
)

from caseflow.functions.text import matching_condition_names
from caseflow.functions.times import (
    DAY,
    HOUR,
    MICROSECOND,
    MILLISECOND,
    MINUTE,
    day_start,
    floor_time,
    later,
    micros_between,
    utc_day,
    whole_units_between,
)
from caseflow.operators.costs import compute_daily_usage
from caseflow.operators.distributions import compute_distribution
from caseflow.operators.keyed import lookup_join, union_by_name
from caseflow.operators.logs import is_server_error
from caseflow.operators.messages import DEAD_LETTER, LIVE_TOPIC, parse_messages
from caseflow.operators.ordered import PreviousValue, RunningSum, with_window_measures
from caseflow.operators.routing import ADVANCED_QUOTA, STANDARD_QUOTA
from caseflow.session import checkpointed
from caseflow.sources.tables import LOGS, MESSAGES, RESOURCE_SAMPLES

LATENCY_PERCENTS = (50, 95, 99)
RESERVED_SLOTS = 100


class AlertRule(NamedTuple):
    """A rule that fires an alert of severity ``level`` when a metric exceeds ``limit``.

    Rate metrics are measured per ``period``, and a period without data counts as healthy. Gauge metrics have no
    period and keep their last value until it changes.
    """

    limit: float
    level: str
    period: timedelta | None = None


ALERT_RULES = {
    "api_error_rate": AlertRule(0.05, "critical", HOUR),
    "api_latency": AlertRule(2_000, "warning", HOUR),
    "worker_time": AlertRule(60_000, "warning", HOUR),
    "backlog": AlertRule(100, "warning"),
    "dead_letters": AlertRule(5, "critical"),
    "quota_usage": AlertRule(0.8, "warning", MINUTE),
    "slot_utilization": AlertRule(0.9, "warning", HOUR),
    "cpu_utilization": AlertRule(0.8, "warning", HOUR),
    "daily_cost": AlertRule(500, "warning", DAY),
}


def _exceeds_limit(column: str, rule_name: str) -> Column:
    return F.col(column) > ALERT_RULES[rule_name].limit


def compute_service_health(logs: DataFrame) -> DataFrame:
    """Compute the error rate, exact latency percentiles and triggered alerts per service and hour."""
    metric_logs = logs.filter(isnotnull("http_status") | isnotnull("latency_ms"))
    entries = LOGS.once(
        metric_logs, "service", "logged_at", "http_status", "latency_ms"
    )
    hourly = compute_distribution(
        entries.withColumn("hour", floor_time("logged_at", HOUR)),
        ["service", "hour"],
        "latency_ms",
        LATENCY_PERCENTS,
        requests=isnotnull("http_status"),
        server_errors=is_server_error(),
    )
    is_api = F.col("service") == "api"
    is_worker = F.col("service") == "worker"
    alerts = matching_condition_names(
        api_error_rate=is_api & _exceeds_limit("error_rate", "api_error_rate"),
        api_latency=is_api & _exceeds_limit("p95_ms", "api_latency"),
        worker_time=is_worker & _exceeds_limit("p95_ms", "worker_time"),
    )
    critical_alerts = lit(
        [name for name, rule in ALERT_RULES.items() if rule.level == "critical"]
    )
    level = when(arrays_overlap("alerts", critical_alerts), "critical").when(
        size("alerts") > 0, "warning"
    )
    return (
        hourly.select(
            "service",
            "hour",
            "requests",
            "server_errors",
            try_divide("server_errors", "requests").alias("error_rate"),
            *[
                F.col(f"p{percent}").alias(f"p{percent}_ms")
                for percent in LATENCY_PERCENTS
            ],
        )
        .withColumn("alerts", alerts)
        .withColumn("level", level.otherwise("ok"))
    )


def estimate_latency_percentiles(
    logs: DataFrame, relative_error: float = 0.0005
) -> DataFrame:
    """Approximate latency percentiles per service, daily and overall (period ``all``), using bounded-size sketches."""
    samples = logs.filter(isnotnull("latency_ms")).withColumn(
        "day", utc_day("logged_at")
    )
    quantiles = [percent / 100 for percent in LATENCY_PERCENTS]
    return (
        LOGS.once(samples, "service", "day", "latency_ms")
        .groupingSets([["service", "day"], ["service"]], "service", "day")
        .agg(
            count("*").alias("samples"),
            F.max("latency_ms").alias("max_ms"),
            percentile_approx("latency_ms", quantiles, round(1 / relative_error)).alias(
                "estimates"
            ),
        )
        .select(
            "service",
            coalesce(F.col("day").cast("string"), lit("all")).alias("period"),
            "samples",
            "max_ms",
            *[
                F.col("estimates")[index].alias(f"p{percent}_ms")
                for index, percent in enumerate(LATENCY_PERCENTS)
            ],
        )
    )


def compute_hourly_throughput(replies: DataFrame) -> DataFrame:
    """Count calls, documents, pages and fields per hour from the first reply to the last, zero-filling idle hours."""
    is_success = F.col("outcome") == "ok"
    bucketed = replies.withColumn("hour", floor_time("replied_at", HOUR))
    hourly_counts = bucketed.groupBy("hour").agg(
        count("*").alias("calls"),
        count_if(~is_success).alias("failed_calls"),
        count_distinct(when(is_success, F.col("document_id"))).alias("documents"),
        F.sum(when(is_success, F.col("page_count"))).alias("pages"),
        F.sum(when(is_success, array_size("entities.confidence"))).alias("fields"),
    )
    # Explode days first, then hours, so an outlier timestamp centuries away does not create one huge array.
    hours_per_day = DAY // HOUR
    hour_spine = (
        bucketed.agg(
            F.min("hour").alias("first"),
            whole_units_between(F.min("hour"), F.max("hour"), HOUR).alias("span"),
        )
        .withColumn("start", explode(sequence(lit(0), "span", lit(hours_per_day))))
        .withColumn(
            "offset",
            explode(
                sequence("start", least(F.col("start") + hours_per_day - 1, "span"))
            ),
        )
        .select(later("first", HOUR, F.col("offset")).alias("hour"))
    )
    return hour_spine.join(hourly_counts, "hour", "left").fillna(0)


def compute_message_backlog(messages: DataFrame, replies: DataFrame) -> DataFrame:
    """Compute the extraction backlog and cumulative dead-letter count for each minute with queue activity."""
    is_dead_letter = F.col("topic") == DEAD_LETTER
    parsed = parse_messages(messages).select(
        "topic", "published_at", F.col("named_document").alias("document_id")
    )
    enqueued = (
        parsed.filter((F.col("topic") == LIVE_TOPIC) & isnotnull("document_id"))
        .groupBy("document_id")
        .agg(F.min("published_at").alias("entered_at"))
    )
    terminal_replies = replies.filter(F.col("outcome").isin("ok", "permanent")).select(
        "document_id", "replied_at"
    )
    terminal_events = terminal_replies.union(
        parsed.filter(is_dead_letter).select("document_id", "published_at")
    ).toDF("document_id", "at")
    dequeued = (
        lookup_join(terminal_events, enqueued, ["document_id"], "inner")
        .filter(F.col("at") >= F.col("entered_at"))
        .groupBy("document_id")
        .agg(F.min("at").alias("finished_at"))
    )
    minute_counts = (
        union_by_name(
            [
                enqueued,
                dequeued,
                MESSAGES.once(messages.filter(is_dead_letter), "published_at"),
            ]
        )
        .groupBy(
            floor_time(
                coalesce("entered_at", "finished_at", "published_at"), MINUTE
            ).alias("minute")
        )
        .agg(
            count("entered_at").alias("entered"),
            count("finished_at").alias("finished"),
            count("message_id").alias("given_up"),
        )
    )
    running_totals = with_window_measures(
        minute_counts,
        [],
        ["minute"],
        backlog=RunningSum(F.col("entered") - F.col("finished")),
        dead_letters=RunningSum(F.col("given_up")),
    )
    return (
        running_totals.drop("given_up")
        .withColumn("backlog_warning", _exceeds_limit("backlog", "backlog"))
        .withColumn(
            "dead_letter_critical", _exceeds_limit("dead_letters", "dead_letters")
        )
    )


def quota_usage(replies: DataFrame) -> DataFrame:
    """Compare requests and pages per minute against both quota tiers.

    Accepts a batch or streaming DataFrame. ``level`` is based on the standard tier.
    """
    level = when(F.col("standard_usage") > 1, "exceeded").when(
        _exceeds_limit("standard_usage", "quota_usage"), "warning"
    )
    return (
        replies.groupBy(window("replied_at", "1 minute"))
        .agg(
            count("*").alias("requests"),
            coalesce(F.sum("page_count"), lit(0)).alias("pages"),
        )
        .select(
            F.col("window.start").alias("minute"),
            "requests",
            "pages",
            STANDARD_QUOTA.usage().alias("standard_usage"),
            ADVANCED_QUOTA.usage().alias("advanced_usage"),
        )
        .withColumn("level", level.otherwise("ok"))
    )


def slot_utilization(
    query_history: DataFrame, reserved_slots: int = RESERVED_SLOTS
) -> DataFrame:
    """Compute mean busy slots and their fraction of ``reserved_slots`` for each hour in which a finished query ran.

    Each query's slot time is prorated evenly over its duration.
    """
    finished = query_history.filter(
        (F.col("end_time") >= F.col("start_time")) & isnotnull("total_slot_ms")
    )
    end = greatest("end_time", later("start_time", MICROSECOND))
    first_hour = floor_time("start_time", HOUR)
    offsets = sequence(
        lit(0), whole_units_between(first_hour, later(end, -MICROSECOND), HOUR)
    )
    overlap_micros = micros_between(
        greatest("start_time", "hour"), least(end, later("hour", HOUR))
    )
    slot_ms = F.col("total_slot_ms") * (
        overlap_micros / micros_between("start_time", end)
    )
    return (
        finished.withColumn("offset", explode(offsets))
        .withColumn("hour", later(first_hour, HOUR, F.col("offset")))
        .groupBy("hour")
        .agg(
            count("*").alias("queries"),
            (F.sum(slot_ms) / (HOUR // MILLISECOND)).alias("busy_slots"),
        )
        .withColumn("utilization", F.col("busy_slots") / reserved_slots)
        .withColumn("warning", _exceeds_limit("utilization", "slot_utilization"))
    )


def compute_resource_utilization(samples: DataFrame) -> DataFrame:
    """Compute capacity-weighted and peak utilization per resource, service and hour.

    Samples are ignored unless they have non-negative usage and positive capacity.
    """
    valid_samples = samples.filter((F.col("used") >= 0) & (F.col("capacity") > 0))
    used, capacity = (
        F.sum(F.col(name).cast("decimal(19,0)")).cast("double")
        for name in ("used", "capacity")
    )
    slot_warning = when(
        F.col("resource") == "slots", _exceeds_limit("utilization", "slot_utilization")
    )
    return (
        RESOURCE_SAMPLES.once(
            valid_samples,
            "resource",
            "service",
            "sampled_at",
            "instance",
            "used",
            "capacity",
        )
        .groupBy("resource", "service", floor_time("sampled_at", HOUR).alias("hour"))
        .agg(
            count_distinct("instance").alias("instances"),
            (used / capacity).alias("utilization"),
            F.max(F.col("used") / F.col("capacity")).alias("peak"),
        )
        .withColumn(
            "warning",
            slot_warning.otherwise(_exceeds_limit("utilization", "cpu_utilization")),
        )
    )


def compute_alert_metrics(
    logs: DataFrame,
    messages: DataFrame,
    replies: DataFrame,
    query_history: DataFrame,
    samples: DataFrame,
) -> DataFrame:
    """Return every `ALERT_RULES` metric as a long-format time series of ``period_start``, ``metric`` and ``value``."""
    backlog = compute_message_backlog(messages, replies)
    cpu_by_service = compute_resource_utilization(
        samples.filter(F.col("resource") == "cpu")
    )
    hourly_max_cpu = cpu_by_service.groupBy("hour").agg(
        F.max("utilization").alias("utilization")
    )

    def unpivot_metrics(
        df: DataFrame, period_start: Column | str, **metrics: Column
    ) -> DataFrame:
        metric_map = map_from_arrays(
            lit(list(metrics)), array(*[col.cast("double") for col in metrics.values()])
        )
        return (
            df.select(period_start, explode(metric_map))
            .toDF("period_start", "metric", "value")
            .dropna()
        )

    def get_service_metric(service: str, column: str) -> Column:
        return when(F.col("service") == service, F.col(column))

    health_metrics = {
        "api_error_rate": get_service_metric("api", "error_rate"),
        "api_latency": get_service_metric("api", "p95_ms"),
        "worker_time": get_service_metric("worker", "p95_ms"),
    }
    return union_by_name(
        [
            unpivot_metrics(compute_service_health(logs), "hour", **health_metrics),
            unpivot_metrics(
                backlog,
                "minute",
                backlog=F.col("backlog"),
                dead_letters=F.col("dead_letters"),
            ),
            unpivot_metrics(
                quota_usage(replies), "minute", quota_usage=F.col("standard_usage")
            ),
            unpivot_metrics(
                slot_utilization(query_history),
                "hour",
                slot_utilization=F.col("utilization"),
            ),
            unpivot_metrics(
                hourly_max_cpu, "hour", cpu_utilization=F.col("utilization")
            ),
            unpivot_metrics(
                compute_daily_usage(logs, query_history),
                day_start("day"),
                daily_cost=F.col("cost_usd"),
            ),
        ]
    )


def detect_incidents(
    metrics: DataFrame, now: datetime, rules: Mapping[str, AlertRule] = ALERT_RULES
) -> DataFrame:
    """Group consecutive threshold breaches in the output of `compute_alert_metrics` into one row per incident.

    ``cleared_at`` is null while an incident is open. For rate metrics, a period without data also clears the
    incident, provided that period has ended by ``now`` or a later period has data.
    """

    def rule_to_struct(rule: AlertRule) -> Column:
        period_micros = lit(rule.period and rule.period // MICROSECOND).cast("long")
        return struct(
            lit(float(rule.limit)).alias("limit"),
            lit(rule.level).alias("level"),
            period_micros.alias("micros"),
        )

    metric_rule = coalesce(
        *[
            when(F.col("metric") == name, rule_to_struct(rule))
            for name, rule in rules.items()
        ]
    )
    is_breach = coalesce(F.col("value") > F.col("rule.limit"), lit(False))
    period_end = later("period_start", MICROSECOND, F.col("rule.micros"))
    with_rules = checkpointed(
        metrics.withColumn("rule", metric_rule).filter(isnotnull("rule"))
    )
    # Safe to broadcast: one row per rule.
    latest_periods = broadcast(
        with_rules.groupBy("metric").agg(F.max("period_start").alias("newest"))
    )
    next_periods = (
        with_rules.filter(is_breach)
        .select("metric", "rule", period_end.alias("period_start"))
        .join(latest_periods, "metric")
    )
    closed_periods = next_periods.filter(
        (period_end <= now) | (F.col("period_start") < F.col("newest"))
    )
    periods = (
        union_by_name([with_rules, closed_periods])
        .groupBy("metric", "rule", "period_start")
        .agg(F.max("value").alias("value"))
    )
    # Gaps and islands: in descending order, all periods of an incident share the healthy period that clears it.
    next_healthy_start = PreviousValue(when(~is_breach, F.col("period_start")))
    return (
        with_window_measures(
            periods, ["metric"], [desc("period_start")], cleared_at=next_healthy_start
        )
        .filter(is_breach)
        .groupBy("metric", "rule", "cleared_at")
        .agg(
            F.min("period_start").alias("raised_at"),
            count("*").alias("periods"),
            F.max("value").alias("peak"),
        )
        .select(
            "metric",
            "raised_at",
            "cleared_at",
            "rule.level",
            "rule.limit",
            "peak",
            "periods",
        )
    )
