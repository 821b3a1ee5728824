"""Confidence scores and the aggregates built on them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_size,
    avg,
    coalesce,
    col,
    lit,
    min_by,
    size,
    struct,
    try_divide,
    unix_micros,
    when,
)

REVIEW_THRESHOLD = 0.85


def _round_score(mean: Column) -> Column:
    # Round to nine decimal places so floating-point summation order cannot flip the result at the threshold.
    return coalesce(F.round(mean, 9), lit(0.0))


def mean_confidence() -> Column:
    """Aggregate field rows to their mean confidence, or 0 if all confidences are null."""
    return _round_score(avg("confidence"))


def entity_confidence() -> Column:
    """Return the mean confidence of a reply's ``entities``, or 0 if none has a confidence."""
    confidences = array_compact("entities.confidence")
    return _round_score(
        try_divide(
            aggregate(confidences, lit(0.0), lambda acc, x: acc + x), size(confidences)
        )
    )


def entity_count() -> Column:
    """Return the number of ``entities`` in a reply, or 0 for a null array."""
    return coalesce(array_size("entities.confidence"), lit(0)).cast("long")


def field_sort_key() -> Column:
    """Build an ascending sort key that ranks field rows by highest confidence, then latest, then lowest ID."""
    confidence = col("confidence")
    return struct(
        confidence.isNull(), -confidence, -unix_micros("extracted_at"), "extraction_id"
    )


def best_value(field_name: str) -> Column:
    """Aggregate field rows to the top-ranked non-null value of ``field_name``."""
    eligible = (col("field_name") == field_name) & col("value").isNotNull()
    return min_by("value", when(eligible, field_sort_key()))


def document_status(score: Column, threshold: float = REVIEW_THRESHOLD) -> Column:
    """Derive a document's status from its confidence score."""
    return when(score < threshold, "NEEDS_REVIEW").otherwise("EXTRACTED")


def case_status(score: Column, threshold: float = REVIEW_THRESHOLD) -> Column:
    """Derive a case's status from a document's confidence score."""
    return when(score < threshold, "NEEDS_REVIEW").otherwise("READY_FOR_REVIEW")
