"""Detect signs of fraud and misuse: application bursts, bulk exports, request floods and linked cases."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    desc,
    explode,
    isnotnull,
    lit,
    lower,
    trim,
    unix_micros,
    window,
)

from caseflow.functions.times import HOUR, MICROSECOND, floor_time, later
from caseflow.operators.audit import filter_by_event_type
from caseflow.operators.cases import get_latest_cases
from caseflow.operators.components import find_component_roots
from caseflow.operators.keyed import (
    flagged,
    semi_join,
    get_distinct_keys,
    anti_join,
    lookup_join,
)
from caseflow.session import checkpointed
from caseflow.sources.tables import AUDIT

APPLICATIONS_PER_HOUR = 5
EXPORTS_PER_HOUR = 100
REQUESTS_PER_MINUTE = 100


def get_applications_with_ip(audit: DataFrame) -> DataFrame:
    """Return the ``CASE_CREATED`` events that have an IP address."""
    return filter_by_event_type(audit, "CASE_CREATED").filter(isnotnull("ip_address"))


def _find_high_activity_in_last_hour(
    events: DataFrame, now: datetime, key: str, count_column: str, limit: int
) -> DataFrame:
    counts = (
        events.filter(col("timestamp") > now - HOUR)
        .groupBy(key)
        .agg(count_distinct("event_id").alias(count_column))
    )
    return counts.filter(col(count_column) > limit).orderBy(desc(count_column), key)


def same_ip_applications(
    audit: DataFrame, now: datetime, limit: int = APPLICATIONS_PER_HOUR
) -> DataFrame:
    """Return IP addresses with more than ``limit`` applications in the last hour, highest count first."""
    return _find_high_activity_in_last_hour(
        get_applications_with_ip(audit), now, "ip_address", "case_count", limit
    )


def mass_export_suspects(
    audit: DataFrame, now: datetime, limit: int = EXPORTS_PER_HOUR
) -> DataFrame:
    """Return actors with more than ``limit`` case exports in the last hour, highest count first."""
    return _find_high_activity_in_last_hour(
        filter_by_event_type(audit, "CASE_EXPORTED"),
        now,
        "actor",
        "export_count",
        limit,
    )


def _aggregate_sliding_hour_windows(
    events: DataFrame, key: str, *aggregations: Column
) -> DataFrame:
    windowed = events.groupBy(key, window("timestamp", "1 hour", "5 minutes")).agg(
        *aggregations
    )
    return windowed.select(
        key,
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
        *windowed.columns[2:],
    )


def hourly_applications(events: DataFrame) -> DataFrame:
    """Count events per IP address in one-hour windows that slide every five minutes.

    The input may be batch or streaming and must already be deduplicated.
    """
    return _aggregate_sliding_hour_windows(
        events, "ip_address", count("*").alias("case_count")
    )


def hourly_exports(events: DataFrame) -> DataFrame:
    """Count events per actor in one-hour windows that slide every five minutes.

    The input may be batch or streaming and must already be deduplicated.
    """
    time_bounds = F.min("timestamp").alias("first_at"), F.max("timestamp").alias(
        "last_at"
    )
    return _aggregate_sliding_hour_windows(
        events, "actor", count("*").alias("export_count"), *time_bounds
    )


def requests_per_minute(requests: DataFrame) -> DataFrame:
    """Count logged requests per IP address in one-minute tumbling windows.

    The input may be batch or streaming and must already be deduplicated.
    """
    return (
        requests.groupBy("remote_ip", window("logged_at", "1 minute"))
        .agg(
            count("*").alias("requests"),
            count_if(col("http_status") >= 400).alias("refused_or_failed"),
        )
        .select(
            "remote_ip",
            col("window.start").alias("minute"),
            "requests",
            "refused_or_failed",
        )
    )


def find_bulk_exporters(audit: DataFrame, limit: int = EXPORTS_PER_HOUR) -> DataFrame:
    """Return actors with more than ``limit`` case exports in any rolling one-hour window.

    A grouped count finds actors who exceed the limit within a clock hour. For the remaining actors, each clock hour is
    checked together with the previous one, so a window partition has at most ``2 * limit`` rows.
    """
    exports = AUDIT.once(
        filter_by_event_type(audit, "CASE_EXPORTED"), "actor", "timestamp"
    )
    exports = exports.withColumn("hour", floor_time("timestamp", HOUR))
    clock_hour_violations = (
        exports.groupBy("actor", "hour")
        .count()
        .filter(col("count") > limit)
        .select("actor")
    )
    rolling_hour_window = (
        Window.partitionBy("actor", "hour")
        .orderBy(unix_micros("timestamp"))
        .rangeBetween(1 - HOUR // MICROSECOND, 0)
    )
    rolling_hour_violations = (
        anti_join(exports, clock_hour_violations, ["actor"])
        .withColumn("hour", explode(array("hour", later("hour", HOUR))))
        .withColumn("count", count("*").over(rolling_hour_window))
        .filter(col("count") > limit)
    )
    return clock_hour_violations.union(
        rolling_hour_violations.select("actor")
    ).distinct()


def breach_exposure(
    audit: DataFrame, cases: DataFrame, fields: DataFrame, limit: int = EXPORTS_PER_HOUR
) -> DataFrame:
    """Summarize all case accesses per bulk exporter and member, flagging whether any accessed case held an SSN."""
    bulk_exporters = get_distinct_keys(
        checkpointed(find_bulk_exporters(audit, limit)), "actor"
    )
    exporter_events = semi_join(
        audit.filter(isnotnull("case_id")), bulk_exporters, ["actor"]
    )
    accessed_cases = (
        AUDIT.once(exporter_events, "actor", "case_id", "timestamp")
        .groupBy("actor", "case_id")
        .agg(
            count("*").alias("accesses"),
            F.min("timestamp").alias("first_at"),
            F.max("timestamp").alias("last_at"),
        )
    )
    with_members = lookup_join(
        accessed_cases, get_latest_cases(cases, "member_id"), ["case_id"], "inner"
    )
    ssn_fields = fields.filter((col("field_name") == "ssn") & isnotnull("value"))
    return (
        flagged(with_members, ssn_fields, ["case_id"], "has_ssn")
        .groupBy("actor", "member_id")
        .agg(
            count("*").alias("cases"),
            F.sum("accesses").alias("accesses"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            bool_or("has_ssn").alias("ssn_exposed"),
        )
    )


def get_case_link_attributes(cases: DataFrame, documents: DataFrame) -> DataFrame:
    """Return the distinct attributes that can link cases, as ``(case_id, kind, value)`` rows."""
    attribute_map = create_map(
        *(lit("member"), col("member_id")),
        *(lit("email"), lower(trim("member_contact_email"))),
        *(lit("phone"), col("member_contact_phone")),
    )
    member_attributes = get_latest_cases(
        cases, "member_id", "member_contact_email", "member_contact_phone"
    ).select("case_id", explode(attribute_map).alias("kind", "value"))
    file_hashes = documents.select(
        "case_id", lit("file").alias("kind"), col("file_hash_sha256").alias("value")
    )
    return member_attributes.unionByName(
        semi_join(file_hashes.distinct(), cases, ["case_id"])
    ).filter(trim("value") != "")


def find_linked_case_groups(cases: DataFrame, documents: DataFrame) -> DataFrame:
    """Assign each case to a connected component of cases linked by shared members, contact details or files."""
    attributes = checkpointed(get_case_link_attributes(cases, documents))
    # Linking each case to the smallest case ID with the same value gives the same components as linking all pairs.
    attribute_stats = attributes.groupBy("kind", "value").agg(
        F.min("case_id").alias("lesser"), count("*").alias("sharers")
    )
    edges = (
        lookup_join(
            attributes,
            attribute_stats.filter(col("sharers") > 1),
            ["kind", "value"],
            "inner",
        )
        .filter(col("case_id") != col("lesser"))
        .select(col("case_id").alias("node"), "lesser")
        .distinct()
    )
    roots = find_component_roots(checkpointed(edges)).withColumnRenamed(
        "node", "case_id"
    )
    case_groups = (
        get_latest_cases(cases, "member_id")
        .join(roots, "case_id", "left")
        .withColumn("group_id", coalesce("root", "case_id"))
    )
    group_sizes = case_groups.groupBy("group_id").agg(
        count("*").alias("group_cases"),
        count_distinct("member_id").alias("group_members"),
    )
    return lookup_join(
        case_groups.select("case_id", "group_id"), group_sizes, ["group_id"]
    )
