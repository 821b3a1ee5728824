"""Retention policies and storage class lifecycle rules for records and files."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    date_add,
    datediff,
    lit,
    when,
)

from caseflow.functions.times import midnight, utc_day
from caseflow.sources.tables import AUDIT, CORRECTIONS, DOCUMENTS, Table

RETENTION_DAYS = 2555
EXTRA_AUDIT_DAYS = 1095
# Age in days at which a file transitions to each cheaper storage class.
STORAGE_CLASSES = {"NEARLINE": 90, "COLDLINE": 365}


def get_retention_cutoff(
    table: Table, today: date, retention_days: int = RETENTION_DAYS
) -> date | None:
    """Return the earliest date a table must retain, or None for corrections, which never expire."""
    if table == CORRECTIONS:
        return None
    return today - timedelta(
        retention_days + (EXTRA_AUDIT_DAYS if table == AUDIT else 0)
    )


def build_expiry_report(
    table: Table, df: DataFrame, cutoff_date: date | None
) -> DataFrame:
    """Return a one-row summary of what would be retained and dropped by expiring rows before ``cutoff_date``."""
    is_expired = (
        lit(False) if cutoff_date is None else col(table.time) < midnight(cutoff_date)
    )
    return df.agg(
        lit(table.name).alias("table_name"),
        count_if(~is_expired).alias("rows_kept"),
        count_if(is_expired).alias("rows_dropped"),
        count_distinct(when(is_expired, utc_day(table.time))).alias("days_dropped"),
        F.min(when(~is_expired, col(table.time))).alias("oldest_kept"),
    )


def assign_storage_classes(
    documents: DataFrame, today: date, retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """Assign each document a storage class (or DELETE) by age, along with the date of its next transition."""
    transitions = {
        name: age for name, age in STORAGE_CLASSES.items() if age < retention_days
    } | {"DELETE": retention_days}
    age = col("age_days")
    eligible_classes = [
        when(age >= days, name) for name, days in reversed(transitions.items())
    ]
    next_transition_age = coalesce(
        *[when(age < days, days) for days in transitions.values()]
    )
    return (
        DOCUMENTS.once(documents, "gcs_uri", "file_size_bytes", "uploaded_at")
        .withColumn("age_days", datediff(lit(today), utc_day("uploaded_at")))
        .withColumn("storage_class", coalesce(*eligible_classes, lit("STANDARD")))
        .withColumn(
            "next_change", date_add(utc_day("uploaded_at"), next_transition_age)
        )
        .drop("uploaded_at")
    )
