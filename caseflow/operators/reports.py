"""Reports on processing quality and latency, measured against the lender's targets."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from caseflow.functions.text import matching_condition_names
from caseflow.functions.times import (
    HOUR,
    MICROSECOND,
    MINUTE,
    as_seconds,
    micros_between,
    midnight,
    utc_month,
)
from caseflow.operators.audit import filter_by_event_type
from caseflow.operators.corrections import with_corrections
from caseflow.operators.distributions import compute_distribution
from caseflow.operators.keyed import broadcast_if_small, lookup_join
from caseflow.sources.tables import DOCUMENTS, FIELDS

FAILED_RATE_TARGET = 0.05
RESUBMISSION_RATE_TARGET = 0.20
PROCESSING_SECONDS_TARGET = 30


class Milestone(NamedTuple):
    """The event type that marks a case milestone, and the target duration for reaching it."""

    event_type: str
    target: timedelta


MILESTONES = {
    "first_response": Milestone("EXTRACTION_COMPLETED", 10 * MINUTE),
    "review": Milestone("REVIEW_COMPLETED", 48 * HOUR),
}


def compute_extraction_accuracy(
    documents: DataFrame, fields: DataFrame, today: date, lookback_days: int = 7
) -> DataFrame:
    """Compute mean confidence and field correction rate per document type for uploads in the last ``lookback_days``."""
    recent_docs = DOCUMENTS.once(
        documents.filter(
            col("uploaded_at") >= midnight(today - timedelta(lookback_days))
        ),
        "document_type",
    )
    recent_fields = lookup_join(
        fields, broadcast_if_small(recent_docs), ["document_id"], "inner"
    )
    quality_metrics = (
        FIELDS.once(recent_fields, "document_type", "confidence", "is_corrected")
        .groupBy("document_type")
        .agg(
            avg("confidence").alias("avg_confidence"),
            count_if("is_corrected").alias("corrections_count"),
            (100 * count_if("is_corrected") / count("*")).alias("correction_rate_pct"),
        )
    )
    return (
        recent_docs.groupBy("document_type")
        .agg(count("*").alias("total_documents"))
        .join(quality_metrics, "document_type", "left")
        .fillna(0, ["corrections_count"])
        .orderBy(desc("total_documents"), "document_type")
    )


def compute_correction_rates(
    fields: DataFrame, corrections: DataFrame, documents: DataFrame
) -> DataFrame:
    """Compute the officer correction rate and mean extraction confidence per document type and field."""
    joined_fields = with_corrections(fields, corrections)
    is_corrected = isnotnull("correction")
    return (
        lookup_join(
            joined_fields,
            DOCUMENTS.once(documents, "document_type"),
            ["document_id"],
            "inner",
        )
        .groupBy("document_type", "field_name")
        .agg(
            count("*").alias("fields"),
            count_if(is_corrected).alias("corrected_fields"),
            (count_if(is_corrected) / count("*")).alias("correction_rate"),
            avg(when(is_corrected, col("confidence"))).alias("confidence_corrected"),
            avg(when(~is_corrected, col("confidence"))).alias("confidence_untouched"),
        )
    )


def compute_milestone_durations(audit: DataFrame) -> DataFrame:
    """Compute the time from case creation to each of the `MILESTONES`, with one row per case and ``measure``.

    Each row has the case's creation ``month``, the elapsed ``micros`` (null if not reached) and the ``target``.
    """
    events = audit.filter(isnotnull("case_id")).select(
        "case_id", "event_type", "timestamp"
    )
    start_times = (
        filter_by_event_type(events, "CASE_CREATED")
        .groupBy("case_id")
        .agg(F.min("timestamp").alias("started_at"))
    )
    elapsed = micros_between("started_at", "timestamp")
    measures = [
        struct(
            lit(measure).alias("measure"),
            F.min(
                when((col("event_type") == event_type) & (elapsed >= 0), elapsed)
            ).alias("micros"),
            lit(target // MICROSECOND).cast("long").alias("target"),
        )
        for measure, (event_type, target) in MILESTONES.items()
    ]
    milestone_events = filter_by_event_type(
        events, "CASE_CREATED", *[event_type for event_type, _ in MILESTONES.values()]
    )
    return (
        lookup_join(milestone_events, start_times, ["case_id"], "inner")
        .groupBy("case_id", utc_month("started_at").alias("month"))
        .agg(array(*measures).alias("measures"))
        .select("month", inline("measures"))
    )


def summarize_processing_times(audit: DataFrame) -> DataFrame:
    """Summarize the time to first response and to completed review by application month."""
    durations = compute_milestone_durations(audit)
    is_within_target = col("micros") < col("target")
    monthly = compute_distribution(
        durations,
        ["month", "measure"],
        "micros",
        [95],
        cases=lit(True),
        within_target=is_within_target,
    )
    return monthly.select(
        "month",
        "measure",
        "cases",
        col("samples").alias("reached"),
        "within_target",
        as_seconds("mean").alias("mean_seconds"),
        as_seconds("p95").alias("p95_seconds"),
    )


def compute_extraction_latency(
    documents: DataFrame, fields: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute the ``documents`` count, ``failed`` count and ``p95`` extraction latency per group.

    Latency is measured in microseconds from upload to the first extracted field.
    """
    first_extractions = fields.groupBy("document_id").agg(
        F.min("extracted_at").alias("read_at")
    )
    elapsed = micros_between("uploaded_at", "read_at")
    latencies = (
        DOCUMENTS.once(documents, "document_type", "status", "uploaded_at")
        .join(first_extractions, "document_id", "left")
        .withColumn("micros", when(elapsed >= 0, elapsed))
    )
    return compute_distribution(
        latencies,
        by,
        "micros",
        [95],
        documents=lit(True),
        failed=col("status") == "FAILED",
    )


def flag_resubmissions(documents: DataFrame) -> DataFrame:
    """Flag each document type and case as ``resubmitted`` if it has more than one distinct file.

    A document without a file hash counts as a distinct file.
    """
    file_key = struct(
        "file_hash_sha256", when(isnull("file_hash_sha256"), col("document_id"))
    )
    return documents.groupBy("document_type", "case_id").agg(
        (F.min(file_key) != F.max(file_key)).alias("resubmitted")
    )


def compute_document_kpis(documents: DataFrame, fields: DataFrame) -> DataFrame:
    """Compute the failure rate, resubmission rate, p95 processing time and missed targets per document type."""
    rate = count_if("resubmitted") / count("*")
    resubmission_rates = (
        flag_resubmissions(documents)
        .groupBy("document_type")
        .agg(rate.alias("resubmission_rate"))
    )
    missed_targets = matching_condition_names(
        failed=col("failed_rate") >= FAILED_RATE_TARGET,
        resubmission=col("resubmission_rate") >= RESUBMISSION_RATE_TARGET,
        speed=col("p95_seconds") >= PROCESSING_SECONDS_TARGET,
    )
    return (
        compute_extraction_latency(documents, fields, by=["document_type"])
        .join(resubmission_rates, "document_type")
        .select(
            "document_type",
            "documents",
            (col("failed") / col("documents")).alias("failed_rate"),
            "resubmission_rate",
            as_seconds("p95").alias("p95_seconds"),
        )
        .withColumn("missed_targets", missed_targets)
    )
