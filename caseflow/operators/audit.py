"""Build audit events and query the audit log."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_add,
    desc,
    explode,
    flatten,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    min_by,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from caseflow.functions import payloads
from caseflow.functions.ids import derive_id
from caseflow.functions.text import matching_condition_names
from caseflow.functions.times import utc_day, utc_month
from caseflow.operators.cases import get_latest_cases
from caseflow.operators.ordered import with_window_measures, position
from caseflow.session import checkpointed
from caseflow.sources.tables import AUDIT

EVENT_ORDER = ("timestamp", "event_id")
REVIEWED_STATUSES = ("READY_FOR_DECISION", "APPROVED", "REJECTED")

# 2^14 buckets give a standard error of 0.8 percent and use at most 16 kB.
_SKETCH_PRECISION = 14


def audit_events(
    df: DataFrame,
    event_type: str,
    key_columns: Sequence[Column | str],
    timestamp_column: str,
    payload: Column,
    actor: str | None = None,
) -> DataFrame:
    """Build one audit event per row. ``actor`` names the actor column; without it, the actor is ``system``.

    The event ID is the event type plus a hash of ``key_columns``, so a status change sorts after the event that
    triggered it at the same timestamp. The caller's IP address and user agent are kept if ``df`` has those columns.
    """
    caller_columns = {
        name: col(name) if name in df.columns else lit(None)
        for name in ("ip_address", "user_agent")
    }
    return df.select(
        derive_id(event_type.lower(), *key_columns).alias("event_id"),
        "case_id",
        lit(event_type).alias("event_type"),
        (col(actor) if actor else lit("system")).alias("actor"),
        col(timestamp_column).alias("timestamp"),
        payload.alias("payload"),
        *[value.cast("string").alias(name) for name, value in caller_columns.items()],
    )


def filter_by_event_type(audit: DataFrame, *event_types: str) -> DataFrame:
    """Return the events of the given types."""
    return audit.filter(col("event_type").isin(*event_types))


def audit_trail(audit: DataFrame) -> DataFrame:
    """Return each case's events, numbered chronologically, with the status parsed from each payload."""
    parsed = payloads.with_parsed_json(
        audit.filter(isnotnull("case_id")), "payload", "status"
    )
    status = when(
        ~payloads.is_variant_type("json.status", "OBJECT", "ARRAY"),
        payloads.text(
            "json.status",
            payloads.parse_numbers_as_strings("payload", "status string")["status"],
        ),
    )
    output_columns = ("timestamp", "event_type", "actor", "status_change", "ip_address")
    events = AUDIT.once(
        parsed.withColumn("status_change", status), "case_id", *output_columns
    )
    trail = with_window_measures(
        events, ["case_id"], EVENT_ORDER, sized_by=audit, position=position()
    )
    return trail.select("event_id", "case_id", "position", *output_columns)


def summarize_case_access(audit: DataFrame) -> DataFrame:
    """Return the access count and latest access per case and actor. ``recency`` is 1 for a case's most recent actor."""
    access_stats = checkpointed(
        AUDIT.once(
            audit.filter(isnotnull("case_id")),
            "case_id",
            "actor",
            "timestamp",
            "event_type",
            "ip_address",
        )
        .groupBy("case_id", "actor")
        .agg(
            count("*").alias("accesses"),
            F.min("timestamp").alias("first_at"),
            F.max(struct(*EVENT_ORDER, "event_type", "ip_address")).alias("last"),
        )
    )
    return with_window_measures(
        access_stats, ["case_id"], [desc("last.timestamp"), "actor"], recency=position()
    ).select(
        "case_id",
        "actor",
        "recency",
        "accesses",
        "first_at",
        col("last.timestamp").alias("last_at"),
        col("last.event_type").alias("last_event_type"),
        col("last.ip_address").alias("last_ip_address"),
    )


def summarize_monthly_activity(audit: DataFrame, since: datetime) -> DataFrame:
    """Count distinct events, cases and actors by month and event type, starting at ``since``.

    Results are sorted by month and then event count, both descending.
    """
    return (
        audit.filter(col("timestamp") >= since)
        .groupBy(utc_month("timestamp").alias("month"), "event_type")
        .agg(
            count_distinct("event_id").alias("event_count"),
            count_distinct("case_id").alias("unique_cases"),
            count_distinct("actor").alias("unique_actors"),
        )
        .orderBy(desc("month"), desc("event_count"), "event_type")
    )


def count_reviews_by_officer(audit: DataFrame) -> DataFrame:
    """Count completed reviews per officer, highest count first."""
    review_counts = (
        filter_by_event_type(audit, "REVIEW_COMPLETED")
        .groupBy("actor")
        .agg(count_distinct("event_id").alias("reviews"))
    )
    return review_counts.orderBy(desc("reviews"), "actor")


def summarize_actor_activity(audit: DataFrame) -> DataFrame:
    """Return each actor's event, case and IP address counts, event types, first and last activity, and busiest day."""
    distinct_counts = audit.groupBy("actor").agg(
        count_distinct("case_id").alias("cases"),
        count_distinct("ip_address").alias("addresses"),
    )
    activity = (
        AUDIT.once(audit, "actor", "event_type", "timestamp")
        .groupBy("actor", utc_day("timestamp").alias("day"))
        .agg(
            count("*").alias("events"),
            collect_set("event_type").alias("event_types"),
            F.min("timestamp").alias("first_at"),
            F.max("timestamp").alias("last_at"),
        )
        .groupBy("actor")
        .agg(
            F.sum("events").alias("events"),
            sort_array(array_distinct(flatten(collect_set("event_types")))).alias(
                "event_types"
            ),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            min_by("day", struct(-col("events"), "day")).alias("busiest_day"),
            F.max("events").alias("busiest_day_events"),
        )
    )
    return activity.join(distinct_counts, "actor").select(
        "actor", "events", "cases", "addresses", *activity.columns[2:]
    )


def find_missing_events(cases: DataFrame, audit: DataFrame) -> DataFrame:
    """Return each case's ``status`` and, in ``lacks``, the event types required by that status but not in the log."""
    required_events = {
        "CASE_CREATED": lit(True),
        "DOCUMENT_UPLOADED": col("status") != "SUBMITTED",
        "REVIEW_COMPLETED": col("status").isin(*REVIEWED_STATUSES),
    }
    presence_flags = [
        bool_or(col("event_type") == name).alias(name) for name in required_events
    ]
    flags_by_case = (
        filter_by_event_type(audit, *required_events)
        .groupBy("case_id")
        .agg(*presence_flags)
    )
    cases_with_flags = get_latest_cases(cases, "status").join(
        flags_by_case, "case_id", "left"
    )
    missing_events = matching_condition_names(
        **{
            name: is_required & ~col(name)
            for name, is_required in required_events.items()
        }
    )
    return cases_with_flags.fillna(False).select(
        "case_id", "status", missing_events.alias("lacks")
    )


def summarize_completeness(checked_cases: DataFrame) -> DataFrame:
    """Aggregate the output of `find_missing_events` by case status."""
    num_complete = count_if(size("lacks") == 0)
    return checked_cases.groupBy("status").agg(
        count("*").alias("cases"),
        count_if(array_contains("lacks", "CASE_CREATED")).alias("no_created"),
        count_if(array_contains("lacks", "DOCUMENT_UPLOADED")).alias("no_upload"),
        count_if(array_contains("lacks", "REVIEW_COMPLETED")).alias("no_review"),
        num_complete.alias("complete_cases"),
        (num_complete / count("*")).alias("complete_share"),
    )


def build_daily_sketches(audit: DataFrame) -> DataFrame:
    """Compute exact event counts and mergeable HyperLogLog sketches of cases and actors, per event type and day."""

    def build_sketch(column: str) -> Column:
        # Hash the values first because ``hll_sketch_agg`` ignores empty strings.
        return hll_sketch_agg(
            when(isnotnull(column), xxhash64(column)), _SKETCH_PRECISION
        )

    return (
        AUDIT.once(
            audit.withColumn("day", utc_day("timestamp")),
            "event_type",
            "day",
            "case_id",
            "actor",
        )
        .groupBy("event_type", "day")
        .agg(
            count("*").alias("events"),
            build_sketch("case_id").alias("cases"),
            build_sketch("actor").alias("actors"),
        )
    )


def estimate_rolling_distinct_counts(sketches: DataFrame, days: int = 90) -> DataFrame:
    """Count events and estimate distinct cases and actors over a rolling window of ``days`` ending on each day.

    Only the output of `build_daily_sketches` is needed.
    """
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(days - 1))))
        .groupBy("event_type", date_add("day", "age").alias("day"))
        .agg(
            F.min("age").alias("youngest"),
            F.sum("events").alias("events"),
            hll_sketch_estimate(hll_union_agg("cases")).alias("approx_cases"),
            hll_sketch_estimate(hll_union_agg("actors")).alias("approx_actors"),
        )
        .filter(col("youngest") == 0)
        .drop("youngest")
    )
