"""Document and case scoring based on field extraction confidence."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from caseflow.functions import scores
from caseflow.functions.scores import REVIEW_THRESHOLD
from caseflow.operators.routing import is_identity_document
from caseflow.sources.tables import DOCUMENTS, FIELDS

CRITICAL_THRESHOLD = 0.80
CRITICAL_FIELDS = ("full_name", "date_of_birth", "ssn", "employer_ein")
IDENTITY_THRESHOLD = 0.95
IDENTITY_FIELDS = (
    "full_name",
    "date_of_birth",
    "address",
    "license_number",
    "passport_number",
)
CANDIDATE_PERCENTS = (70, 75, 80, 85, 90, 95)


def compute_document_scores(fields: DataFrame) -> DataFrame:
    """Compute ``fields_extracted`` and ``avg_confidence`` for each document that has fields."""
    return (
        FIELDS.once(fields, "document_id", "confidence")
        .groupBy("document_id")
        .agg(
            count("*").alias("fields_extracted"),
            scores.mean_confidence().alias("avg_confidence"),
        )
    )


def build_extraction_summary(
    documents: DataFrame, fields: DataFrame, threshold: float = REVIEW_THRESHOLD
) -> DataFrame:
    """Return every document with its score. A score of 0 means nothing was extracted yet, so no review is needed."""
    score = col("avg_confidence")
    return (
        DOCUMENTS.once(documents, "case_id", "document_type", "status", "uploaded_at")
        .join(compute_document_scores(fields), "document_id", "left")
        .fillna(0, ["fields_extracted", "avg_confidence"])
        .withColumn("needs_review", (score != 0) & (score < threshold))
    )


def evaluate_confidence_policies(
    documents: DataFrame,
    fields: DataFrame,
    threshold: float = REVIEW_THRESHOLD,
    critical_threshold: float = CRITICAL_THRESHOLD,
    critical_fields: Sequence[str] = CRITICAL_FIELDS,
) -> DataFrame:
    """Derive a case status for each processed document under the average, critical-field and any-field policies."""
    critical_confidence = when(
        col("field_name").isin(*critical_fields), col("confidence")
    )
    confidence_stats = (
        FIELDS.once(
            fields.withColumn("critical", critical_confidence),
            "document_id",
            "confidence",
            "critical",
        )
        .groupBy("document_id")
        .agg(
            scores.mean_confidence().alias("avg_confidence"),
            F.min("confidence").alias("min_confidence"),
            F.min("critical").alias("min_critical"),
        )
    )
    processed = (
        DOCUMENTS.once(documents, "status")
        .join(confidence_stats, "document_id", "left")
        .filter(
            isnotnull("avg_confidence")
            | col("status").isin("EXTRACTED", "NEEDS_REVIEW")
        )
        .fillna(0, ["avg_confidence"])
    )
    needs_review = (col("avg_confidence") < threshold) | (
        col("min_critical") < critical_threshold
    )
    all_fields_pass = col("min_confidence") >= threshold
    return processed.select(
        *confidence_stats.columns,
        scores.case_status(col("avg_confidence"), threshold).alias("by_average"),
        when(needs_review, "NEEDS_REVIEW")
        .otherwise("READY_FOR_DECISION")
        .alias("by_critical"),
        when(all_fields_pass, "READY_FOR_REVIEW")
        .otherwise("NEEDS_HUMAN_REVIEW")
        .alias("by_any_field"),
    )


def compare_case_status_scopes(
    fields: DataFrame, threshold: float = REVIEW_THRESHOLD
) -> DataFrame:
    """Compare each case's status based on its latest document with its status based on all documents.

    ``hidden`` is true when the latest document passes and masks an earlier low-confidence one.
    """
    documents = (
        FIELDS.once(fields, "case_id", "document_id", "confidence", "extracted_at")
        .groupBy("case_id", "document_id")
        .agg(
            scores.mean_confidence().alias("score"),
            F.max("extracted_at").alias("read_at"),
        )
    )
    status_from_latest = scores.case_status(col("last.score"), threshold)
    status_from_all = scores.case_status(col("lowest"), threshold)
    return (
        documents.groupBy("case_id")
        .agg(
            count("*").alias("documents"),
            count_if(col("score") < threshold).alias("weak_documents"),
            F.max(struct("read_at", "document_id", "score")).alias("last"),
            F.min("score").alias("lowest"),
        )
        .select(
            "case_id",
            "documents",
            "weak_documents",
            col("last.document_id").alias("last_document_id"),
            status_from_latest.alias("status_last_document"),
            status_from_all.alias("status_all_documents"),
            (status_from_latest != status_from_all).alias("hidden"),
        )
    )


def _collect_field_names_where(condition: Column) -> Column:
    return sort_array(collect_set(when(condition, col("field_name"))))


def low_confidence_fields(
    fields: DataFrame, threshold: float = REVIEW_THRESHOLD
) -> DataFrame:
    """Return documents with fields below ``threshold``, listing the field names that an officer must verify."""
    is_low_confidence = col("confidence") < threshold
    return (
        FIELDS.once(fields, "case_id", "document_id", "field_name", "confidence")
        .groupBy("case_id", "document_id")
        .agg(
            _collect_field_names_where(is_low_confidence).alias("low_fields"),
            count_if(is_low_confidence).alias("low_count"),
            count("*").alias("field_count"),
            F.min("confidence").alias("min_confidence"),
        )
        .filter(col("low_count") > 0)
    )


def find_low_confidence_identity_documents(
    documents: DataFrame, fields: DataFrame, threshold: float = IDENTITY_THRESHOLD
) -> DataFrame:
    """Return identity documents with an identity field whose confidence is null or at most ``threshold``."""
    identity_fields = fields.filter(col("field_name").isin(*IDENTITY_FIELDS))
    failing_documents = (
        FIELDS.once(identity_fields, "document_id", "field_name", "confidence")
        .groupBy("document_id")
        .agg(
            count("*").alias("identity_fields"),
            _collect_field_names_where(
                isnull("confidence") | (col("confidence") <= threshold)
            ).alias("failing_fields"),
            F.min("confidence").alias("min_confidence"),
        )
        .filter(size("failing_fields") > 0)
    )
    return DOCUMENTS.once(documents.filter(is_identity_document()), "case_id").join(
        failing_documents, "document_id"
    )


def sweep_thresholds(
    fields: DataFrame,
    corrections: DataFrame,
    percents: Sequence[int] = CANDIDATE_PERCENTS,
) -> DataFrame:
    """For each candidate threshold, count the documents flagged for review and how many of them were corrected."""
    corrected = corrections.select(
        "document_id", lit(True).alias("corrected")
    ).distinct()
    documents = compute_document_scores(fields).join(corrected, "document_id", "left")

    def compute_metrics(percent: int) -> Column:
        is_below_threshold = col("avg_confidence") < percent / 100
        flagged_count = count_if(is_below_threshold)
        true_positives = count_if(is_below_threshold & col("corrected"))
        return struct(
            lit(percent).alias("threshold_pct"),
            flagged_count.alias("flagged"),
            true_positives.alias("caught"),
            (count("corrected") - true_positives).alias("missed"),
            try_divide(flagged_count, count("*")).alias("review_share"),
            try_divide(true_positives, count("corrected")).alias("catch_rate"),
        )

    return documents.agg(
        array(*map(compute_metrics, percents)).alias("outcomes")
    ).select(inline("outcomes"))
