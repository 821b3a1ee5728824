"""Extraction confidence and accuracy."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from caseflow.functions.scores import REVIEW_THRESHOLD
from caseflow.functions.times import DAY, midnight
from caseflow.models.correction_risk import score_fields
from caseflow.operators import confidence, reports
from caseflow.plans.inputs import (
    TODAY,
    Source,
    read_table_since,
    table,
    tables,
    resolve_warehouse,
)
from caseflow.sources.tables import CORRECTIONS, DOCUMENTS, FIELDS


def document_extraction_summary(
    spark: SparkSession, source: Source, threshold: float = REVIEW_THRESHOLD
) -> DataFrame:
    """Compute the field count, mean confidence and review flag for each document.

    Returns one row per document. Documents with no extracted fields yet score 0 and are not flagged for review.
    """
    return confidence.build_extraction_summary(
        *tables(spark, source, DOCUMENTS, FIELDS), threshold
    )


def confidence_policies(
    spark: SparkSession,
    source: Source,
    threshold: float = REVIEW_THRESHOLD,
    critical_threshold: float = confidence.CRITICAL_THRESHOLD,
    critical_fields: Sequence[str] = confidence.CRITICAL_FIELDS,
) -> DataFrame:
    """Evaluate each processed document under the mean, critical-field and minimum confidence policies.

    Lets a lender compare the three review policies before choosing one. Returns one row per processed document with
    the case status that each policy would set.
    """
    documents, fields = tables(spark, source, DOCUMENTS, FIELDS)
    return confidence.evaluate_confidence_policies(
        documents, fields, threshold, critical_threshold, critical_fields
    )


def case_confidence_scopes(
    spark: SparkSession, source: Source, threshold: float = REVIEW_THRESHOLD
) -> DataFrame:
    """Find cases where a high-confidence latest document masks an earlier low-confidence one.

    The worker derives a case's status from its latest document. Returns one row per case with that status and the
    status derived from all of its documents; ``hidden`` flags a mismatch.
    """
    return confidence.compare_case_status_scopes(
        table(spark, source, FIELDS), threshold
    )


def low_confidence_fields(
    spark: SparkSession, source: Source, threshold: float = REVIEW_THRESHOLD
) -> DataFrame:
    """List the low-confidence fields that an officer must verify in each document.

    Returns one row per document that has a field below ``threshold``.
    """
    return confidence.low_confidence_fields(table(spark, source, FIELDS), threshold)


def identity_confidence_gate(
    spark: SparkSession,
    source: Source,
    threshold: float = confidence.IDENTITY_THRESHOLD,
) -> DataFrame:
    """Find identity documents whose extraction confidence is too low for anti-money-laundering checks.

    Confidence for name, birth date, address and document number must each exceed ``threshold``; a missing confidence
    fails the check. Returns one row per failing licence or passport.
    """
    return confidence.find_low_confidence_identity_documents(
        *tables(spark, source, DOCUMENTS, FIELDS), threshold
    )


def confidence_threshold_sweep(
    spark: SparkSession,
    source: Source,
    percents: Sequence[int] = confidence.CANDIDATE_PERCENTS,
) -> DataFrame:
    """Compare candidate review thresholds by review workload and errors caught.

    A document counts as an error if it has any officer correction. Returns one row per entry of ``percents``.
    """
    return confidence.sweep_thresholds(
        *tables(spark, source, FIELDS, CORRECTIONS), percents
    )


def extraction_accuracy_report(
    spark: SparkSession, source: Source, today: date = TODAY, days: int = 7
) -> DataFrame:
    """Report confidence and field correction rate for recent uploads, by document type.

    Covers uploads from ``days`` days before ``today`` onward and uses the fields' stored ``is_corrected`` flag.
    Returns one row per document type, most frequent first.
    """
    documents = read_table_since(spark, source, DOCUMENTS, today - days * DAY)
    return reports.compute_extraction_accuracy(
        documents, table(spark, source, FIELDS), today, days
    )


def correction_rate_by_field(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the correction rate for each document type and field.

    Uses the corrections table because the stored flag is set for only some corrections. Returns one row per type and
    field, with the mean confidence of corrected and uncorrected values.
    """
    return reports.compute_correction_rates(
        *tables(spark, source, FIELDS, CORRECTIONS, DOCUMENTS)
    )


def document_kpi_report(spark: SparkSession, source: Source) -> DataFrame:
    """Check each document type against the failure rate, resubmission rate and latency targets.

    The targets are under 5 percent failed, under 20 percent resubmitted, and 95 percent extracted within 30 seconds.
    Returns one row per type with its ``missed_targets``.
    """
    return reports.compute_document_kpis(*tables(spark, source, DOCUMENTS, FIELDS))


def correction_risk_model(
    spark: SparkSession,
    source: Source,
    test_from: date = TODAY.replace(day=1),
    retrain: bool = True,
) -> DataFrame:
    """Predict each field's correction risk from past reviews so officers can prioritize likely errors.

    Fields of reviewed cases form the training set if extracted before ``test_from``, and the test set otherwise.
    Returns every field with its ``risk``. Saves ``models/correction_risk`` and ``correction_risk_quality``, which
    compares the model with a confidence-only ranking baseline.
    """
    return score_fields(resolve_warehouse(spark, source), midnight(test_from), retrain)
