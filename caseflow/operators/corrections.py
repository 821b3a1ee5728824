"""Apply officers' corrections to extracted fields while preserving the original values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from caseflow.operators.extraction import flatten_to_field_rows
from caseflow.operators.keyed import anti_join, lookup_join, union_by_name
from caseflow.operators.ordered import (
    GroupSum,
    PreviousValue,
    with_window_measures,
    position,
)
from caseflow.sources.tables import FIELDS

UNKNOWN_EXTRACTION = "unknown"
FIELD_KEY = ("case_id", "document_id", "field_name")
REVISION_ORDER = ("review_timestamp", "correction_id")


def split_corrections_by_join_key(
    corrections: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Split corrections into those joined by extraction ID and those joined by field name.

    A correction with a known ID targets one field; otherwise it applies to every field of that name in the document.
    """
    has_id = col("extraction_id") != UNKNOWN_EXTRACTION
    return corrections.filter(has_id), corrections.filter(~has_id)


def get_latest_corrections(
    fields: DataFrame,
    corrections: DataFrame,
    *detail_columns: str,
    order: Sequence[str] = REVISION_ORDER,
) -> DataFrame:
    """Return the latest ``correction`` per corrected ``extraction_id`` as a struct of ``order`` and ``detail_columns``.

    Name-based corrections are resolved to IDs using only the fields' key columns, so wide rows are joined just once.
    """
    by_id, by_name = split_corrections_by_join_key(
        corrections.withColumn("correction", struct(*order, *detail_columns))
    )
    latest = F.max("correction").alias("correction")
    resolved = lookup_join(
        fields.select("extraction_id", *FIELD_KEY),
        by_name.groupBy(*FIELD_KEY).agg(latest),
        FIELD_KEY,
        "inner",
    )
    return union_by_name([by_id, resolved]).groupBy("extraction_id").agg(latest)


def with_corrections(
    fields: DataFrame, corrections: DataFrame, *detail_columns: str
) -> DataFrame:
    """Left join each distinct field to its latest correction. Deduplication and the join share one shuffle."""
    deduplicated = (
        fields
        if FIELDS.is_vouched_for(fields)
        else fields.dropDuplicates(["extraction_id"])
    )
    return deduplicated.join(
        get_latest_corrections(fields, corrections, *detail_columns),
        "extraction_id",
        "left",
    )


def current_value() -> Column:
    """Return a field's value after applying any ``correction``, which may set it to null."""
    return when(isnotnull("correction"), col("correction.corrected_value")).otherwise(
        col("value")
    )


def corrected_fields(fields: DataFrame, latest_corrections: DataFrame) -> DataFrame:
    """Return each field's current ``value`` and ``original_value``, given the output of `get_latest_corrections`."""
    deduplicated = FIELDS.once(
        fields, *FIELD_KEY, "value", "is_corrected", "extracted_at"
    )
    return deduplicated.join(latest_corrections, "extraction_id", "left").select(
        "extraction_id",
        *FIELD_KEY,
        current_value().alias("value"),
        col("value").alias("original_value"),
        (isnotnull("correction") | coalesce("is_corrected", lit(False))).alias(
            "is_corrected"
        ),
        "correction.reviewer_id",
        col("correction.review_timestamp").alias("corrected_at"),
        "extracted_at",
    )


def apply_corrections(
    fields: DataFrame,
    reextractions: DataFrame,
    corrections: DataFrame,
    requested: DataFrame,
) -> DataFrame:
    """Apply stored and ``requested`` corrections to each document's latest fields, keeping the original values.

    Documents in ``reextractions`` return only their new fields, as ``version`` 2, identified by position. Requested
    corrections take precedence over stored ones with the same timestamp.

    Document-level changes are resolved to IDs using the fields' key columns, so values are shuffled only by ID.
    """
    field_columns = (*FIELD_KEY, "value", "confidence")
    has_id = isnotnull("extraction_id")
    all_corrections = union_by_name([corrections, requested])
    affected_keys = _get_affected_field_keys(
        fields.filter(has_id), reextractions, all_corrections
    )
    stored_fields = FIELDS.once(fields.filter(has_id), *field_columns, by_key=True)
    v1_fields = anti_join(
        stored_fields,
        affected_keys.filter("replaced"),
        ["document_id"],
        via="extraction_id",
    )
    fields_without_id = FIELDS.once(
        anti_join(fields.filter(~has_id), reextractions, ["document_id"]),
        *field_columns,
    )
    v2_fields = flatten_to_field_rows(reextractions).select(
        "extraction_id", *field_columns, "position"
    )
    order = ("review_timestamp", "request_id", "position", "correction_id")
    detail_columns = ("corrected_value", "reviewer_id", "review_id")
    latest_corrections = get_latest_corrections(
        union_by_name([affected_keys, v2_fields]),
        all_corrections,
        *detail_columns,
        order=order,
    )
    # Join each version separately; unioning them first would add a shuffle.
    joined_versions = [
        version.join(latest_corrections, "extraction_id", "left")
        for version in (v1_fields, v2_fields)
    ]
    return union_by_name([*joined_versions, fields_without_id]).select(
        "document_id",
        coalesce(col("position").cast("string"), "extraction_id").alias("field_ref"),
        when(isnull("position"), 1).otherwise(2).alias("version"),
        "case_id",
        "field_name",
        current_value().alias("value"),
        col("value").alias("original_value"),
        "confidence",
        "correction.reviewer_id",
        col("correction.review_timestamp").alias("corrected_at"),
        "correction.review_id",
    )


def _get_affected_field_keys(
    fields: DataFrame, reextractions: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Return the field keys of documents that have a name-based correction or are ``replaced`` by a re-extraction."""
    _, by_name = split_corrections_by_join_key(corrections)
    documents = (
        union_by_name(
            [
                by_name.select("document_id"),
                reextractions.select("document_id", lit(True).alias("replaced")),
            ]
        )
        .groupBy("document_id")
        .agg(bool_or("replaced").alias("replaced"))
    )
    return FIELDS.once(
        lookup_join(fields, documents, ["document_id"], "inner"),
        *FIELD_KEY,
        "replaced",
        by_key=True,
    )


def filter_uncorrected_fields(fields: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return fields with no matching correction."""
    by_id, by_name = split_corrections_by_join_key(corrections)
    return anti_join(anti_join(fields, by_id, ["extraction_id"]), by_name, FIELD_KEY)


def unmatched_corrections(fields: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return corrections with no matching field."""
    by_id, by_name = split_corrections_by_join_key(corrections)
    return (
        anti_join(by_id, fields, ["extraction_id"])
        .unionByName(anti_join(by_name, fields, FIELD_KEY))
        .distinct()
    )


def build_correction_history(corrections: DataFrame) -> DataFrame:
    """Return each field's corrections as numbered revisions, with the value that each one replaced."""
    revisions = with_window_measures(
        corrections.drop("extraction_id").distinct(),
        FIELD_KEY,
        REVISION_ORDER,
        revision=position(),
        revisions=GroupSum(lit(1)),
        before=PreviousValue(struct("corrected_value")),
    )
    previous_value = when(isnull("before"), col("original_value")).otherwise(
        col("before.corrected_value")
    )
    return revisions.select(
        *FIELD_KEY,
        "revision",
        "correction_id",
        previous_value.alias("previous_value"),
        "corrected_value",
        "reviewer_id",
        "review_timestamp",
        "correction_reason",
        (col("revision") == col("revisions")).alias("is_latest"),
    )
