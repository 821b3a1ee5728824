"""Resolve applicant attributes from extracted document fields and build case-level views from them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_distinct,
    isnotnull,
    min_by,
    sort_array,
    struct,
    when,
)

from caseflow.functions import scores
from caseflow.operators.cases import get_latest_cases
from caseflow.operators.checklists import INTAKE, Checklist
from caseflow.operators.confidence import build_extraction_summary
from caseflow.operators.keyed import filter_by_ids, union_by_name
from caseflow.session import create_string_dataframe

APPLICANT_FIELDS = ("full_name", "date_of_birth", "annual_income")


def pivot_best_values(
    fields: DataFrame, key: str, field_names: Sequence[str]
) -> DataFrame:
    """Return one row per ``key``, with a column holding the best value of each field in ``field_names``."""
    candidates = fields.filter(
        col("field_name").isin(*field_names) & isnotnull("value")
    )
    return candidates.groupBy(key).agg(
        *[scores.best_value(name).alias(name) for name in field_names]
    )


def select_best_applicant_values(fields: DataFrame) -> DataFrame:
    """Return the best value for each case and field, with counts of candidates and distinct values."""
    by_field = fields.filter(isnotnull("value")).groupBy("case_id", "field_name")
    # Aggregate separately from the distinct counts so the wide rows are reduced map-side and shuffled only once.
    best_values = by_field.agg(
        min_by(
            struct("value", "confidence", "document_id"), scores.field_sort_key()
        ).alias("best")
    )
    counts = by_field.agg(
        count_distinct("extraction_id").alias("candidates"),
        count_distinct("value").alias("distinct_values"),
    )
    return best_values.select("case_id", "field_name", "best.*").join(
        counts, ["case_id", "field_name"]
    )


def build_case_details(
    cases: DataFrame,
    documents: DataFrame,
    fields: DataFrame,
    case_ids: DataFrame | Sequence[str] | None = None,
    checklist: Checklist = INTAKE,
) -> DataFrame:
    """Build one nested row per case with its documents and their scores, missing documents and applicant fields.

    If ``case_ids`` is given, return one row per requested ID and append a ``found`` column, false for unknown IDs.
    """
    documents = filter_by_ids(documents, case_ids)
    document_fields = (
        fields if case_ids is None else filter_by_ids(fields, documents, "document_id")
    )
    document_columns = "document_id document_type status uploaded_at fields_extracted avg_confidence needs_review".split()
    document_entries = collect_list(
        struct("uploaded_at", struct(*document_columns).alias("document"))
    )
    documents_by_case = (
        build_extraction_summary(documents, document_fields)
        .groupBy("case_id")
        .agg(sort_array(document_entries)["document"].alias("documents"))
    )
    latest_cases = get_latest_cases(
        filter_by_ids(cases, case_ids),
        "status",
        "created_at",
        "updated_at",
        "loan_type",
        "loan_amount",
    )
    details = (
        latest_cases.join(documents_by_case, "case_id", "left")
        .join(
            pivot_best_values(
                filter_by_ids(fields, case_ids), "case_id", APPLICANT_FIELDS
            ),
            "case_id",
            "left",
        )
        .withColumn("documents", coalesce("documents", array()))
        .withColumn("received", col("documents.document_type"))
        .select(
            *latest_cases.columns,
            "documents",
            checklist.missing().alias("missing_documents"),
            *APPLICANT_FIELDS,
        )
    )
    if case_ids is None:
        return details
    if not isinstance(case_ids, DataFrame):
        case_ids = create_string_dataframe(
            cases.sparkSession, ["case_id"], [(case_id,) for case_id in case_ids]
        )
    requested_ids = case_ids.select("case_id").distinct()
    return requested_ids.join(details, "case_id", "left").withColumn(
        "found", isnotnull("status")
    )


def build_origination_records(
    cases: DataFrame, fields: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Build one record per case for a loan origination system.

    A field's latest correction takes precedence over any extracted value.
    """
    extracted_values = fields.filter(isnotnull("value")).select(
        "case_id",
        "field_name",
        struct(scores.field_sort_key().alias("rank"), "value").alias("reading"),
    )
    corrected_values = corrections.select(
        "case_id",
        "field_name",
        struct("review_timestamp", "correction_id", "corrected_value").alias(
            "correction"
        ),
    )
    is_corrected = isnotnull("correction")
    field_entry = struct(
        col("field_name").alias("name"),
        when(is_corrected, col("correction.corrected_value"))
        .otherwise(col("reading.value"))
        .alias("value"),
        is_corrected.alias("corrected"),
    )
    fields_by_case = (
        union_by_name([extracted_values, corrected_values])
        .groupBy("case_id", "field_name")
        .agg(F.min("reading").alias("reading"), F.max("correction").alias("correction"))
        .groupBy("case_id")
        .agg(sort_array(collect_list(field_entry)).alias("fields"))
    )
    latest_cases = get_latest_cases(
        cases, "member_id", "loan_type", "loan_amount", "status"
    )
    return latest_cases.join(fields_by_case, "case_id", "left").withColumn(
        "fields", coalesce("fields", array())
    )
