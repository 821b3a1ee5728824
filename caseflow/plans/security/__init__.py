"""Fraud, misuse and access to personal data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from caseflow.functions.times import HOUR
from caseflow.models.fraud import score_applications
from caseflow.operators import anomalies, audit, privacy
from caseflow.operators.anomalies import (
    APPLICATIONS_PER_HOUR,
    EXPORTS_PER_HOUR,
    REQUESTS_PER_MINUTE,
)
from caseflow.operators.keyed import filter_by_ids
from caseflow.plans.inputs import (
    NOW,
    Source,
    read_table_since,
    table,
    tables,
    resolve_warehouse,
)
from caseflow.sources.tables import AUDIT, CASES, DOCUMENTS, FIELDS, MEMBERS
from caseflow.streaming import monitors


def same_ip_applications(
    spark: SparkSession,
    source: Source,
    now: datetime = NOW,
    limit: int = APPLICATIONS_PER_HOUR,
) -> DataFrame:
    """Flag IP addresses that submitted too many applications in the last hour.

    Returns one row per IP address with more than ``limit`` applications, ordered by descending count.
    """
    return anomalies.same_ip_applications(
        read_table_since(spark, source, AUDIT, now - HOUR), now, limit
    )


def mass_export_suspects(
    spark: SparkSession,
    source: Source,
    now: datetime = NOW,
    limit: int = EXPORTS_PER_HOUR,
) -> DataFrame:
    """Flag actors who exported too many cases in the last hour.

    Returns one row per actor with more than ``limit`` exports, ordered by descending count.
    """
    return anomalies.mass_export_suspects(
        read_table_since(spark, source, AUDIT, now - HOUR), now, limit
    )


def same_ip_alert_stream(
    spark: SparkSession,
    source: Source,
    limit: int = APPLICATIONS_PER_HOUR,
    every: str | None = None,
) -> DataFrame:
    """Stream alerts for IP addresses that submit too many applications in a one-hour window.

    Windows slide every five minutes to catch bursts that span an hour boundary. Returns the ``same_ip_alerts`` table:
    one row per IP address and window with more than ``limit`` applications.
    """
    warehouse = resolve_warehouse(spark, source)
    monitors.start_same_ip_alerts(warehouse, limit, every).awaitTermination()
    return warehouse.read(monitors.SAME_IP_ALERTS.result)


def mass_export_alert_stream(
    spark: SparkSession,
    source: Source,
    limit: int = EXPORTS_PER_HOUR,
    every: str | None = None,
) -> DataFrame:
    """Stream alerts for actors who export too many cases in a one-hour window.

    Windows slide every five minutes. Returns the ``mass_export_alerts`` table: one row per actor and window with more
    than ``limit`` exports.
    """
    warehouse = resolve_warehouse(spark, source)
    monitors.start_mass_export_alerts(warehouse, limit, every).awaitTermination()
    return warehouse.read(monitors.MASS_EXPORT_ALERTS.result)


def request_rate_stream(
    spark: SparkSession,
    source: Source,
    limit: int = REQUESTS_PER_MINUTE,
    every: str | None = None,
) -> DataFrame:
    """Stream alerts for IP addresses that send the case service too many requests per minute.

    Returns the ``request_floods`` table: one row per IP address and one-minute tumbling window with more than
    ``limit`` requests, including the number of rejected or failed requests.
    """
    warehouse = resolve_warehouse(spark, source)
    monitors.start_request_floods(warehouse, limit, every).awaitTermination()
    return warehouse.read(monitors.REQUEST_FLOODS.result).select(
        "remote_ip",
        "minute",
        "requests",
        (col("requests") - limit).alias("excess"),
        "refused_or_failed",
    )


def actor_footprint(
    spark: SparkSession, source: Source, actors: Sequence[str] | None = None
) -> DataFrame:
    """Summarize each account's activity as a first step in investigating a compromise.

    Returns one row per actor, optionally filtered to ``actors``, with its cases, IP addresses and most active day.
    """
    return audit.summarize_actor_activity(
        filter_by_ids(table(spark, source, AUDIT), actors, "actor")
    )


def breach_exposure(
    spark: SparkSession, source: Source, limit: int = EXPORTS_PER_HOUR
) -> DataFrame:
    """List members who require a breach notification because a bulk exporter accessed their cases.

    An actor is a suspect if it ever exported more than ``limit`` cases within an hour. Returns one row per suspect
    and member, indicating whether a social security number was exposed.
    """
    return anomalies.breach_exposure(
        *tables(spark, source, AUDIT, CASES, FIELDS), limit
    )


def linked_application_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group cases linked by shared members, contacts or files to surface possible fraud rings.

    Groups are connected components, so links are transitive. Returns one row per case with its ``group_id`` (the
    minimum case id in the group) and the group's case and member counts.
    """
    return anomalies.find_linked_case_groups(*tables(spark, source, CASES, DOCUMENTS))


def application_fraud_scores(
    spark: SparkSession, source: Source, retrain: bool = True
) -> DataFrame:
    """Compute an anomaly score for each case from its amount, timing, contacts, address and documents.

    The model is unsupervised because there are no fraud labels, so a high score warrants review but is not proof of
    fraud. Returns one row per case with its ``fraud_score``, ``reasons`` and signals, and saves ``models/fraud``.
    """
    return score_applications(resolve_warehouse(spark, source), retrain)


def masked_case_view(spark: SparkSession, source: Source) -> DataFrame:
    """Create the ``cases_masked`` view, which gives developers the cases with social security numbers masked.

    Only the last four characters remain visible. Returns the view's rows, one per application.
    """
    masked_cases = privacy.mask_cases(*tables(spark, source, CASES, MEMBERS))
    masked_cases.createOrReplaceTempView("cases_masked")
    return masked_cases


def role_views(spark: SparkSession, source: Source) -> DataFrame:
    """Create a ``cases_for_<role>`` view with each role's permitted columns and return the views combined.

    The roles are auditor, loan_officer and chatbot; any other is rejected. Returns one row per role and case, with
    nulls in the columns that the role cannot access.
    """
    classified_cases = privacy.build_classified_cases(
        *tables(spark, source, CASES, MEMBERS, AUDIT)
    )
    for role in privacy.CLEARANCES:
        privacy.build_role_view(classified_cases, role).createOrReplaceTempView(
            f"cases_for_{role}"
        )
    return privacy.build_all_role_views(classified_cases)
