"""Case, document checklist and member queries."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from caseflow.functions.times import DAY
from caseflow.jobs.exports import export_origination_records
from caseflow.operators import applicants, cases, figures, members
from caseflow.plans.inputs import (
    TODAY,
    Source,
    read_table_since,
    table,
    tables,
    resolve_warehouse,
)
from caseflow.session import checkpointed, create_string_dataframe
from caseflow.sources.tables import CASES, CORRECTIONS, DOCUMENTS, FIELDS, MEMBERS
from caseflow.streaming.summary import case_summary, start_case_summary

PROPOSED_RULES = {"mortgage": ["proof_of_insurance"], "personal": ["utility_bill"]}


def case_detail_view(
    spark: SparkSession, source: Source, case_ids: Sequence[str] | None = None
) -> DataFrame:
    """Build a nested view of each case with its documents, their scores, missing documents and applicant details.

    Returns one row per case. If ``case_ids`` is given, returns one row per requested ID, with ``found`` set to false
    for unknown IDs.
    """
    return applicants.build_case_details(
        *tables(spark, source, CASES, DOCUMENTS, FIELDS), case_ids
    )


def cases_of_day(
    spark: SparkSession, source: Source, day: date = TODAY - DAY
) -> DataFrame:
    """List the applications for one UTC day, reading only that day's data.

    Returns one row per application; distinct applications that share an ID are all retained.
    """
    return CASES.once(
        table(spark, source, CASES, [day]),
        "member_id",
        "loan_type",
        "loan_amount",
        "status",
    )


def newest_cases(spark: SparkSession, source: Source, limit: int = 5) -> DataFrame:
    """List the latest applications as a quick intake health check.

    Returns ``limit`` rows, ranked newest first.
    """
    return cases.newest_cases(table(spark, source, CASES), limit)


def case_summary_report(
    spark: SparkSession, source: Source, today: date = TODAY, days: int = 30
) -> DataFrame:
    """Aggregate recent applications and their amounts by day, loan type and status.

    The date range starts ``days`` before ``today`` and has no upper bound. Returns the count and the mean, minimum
    and maximum amount per group, ordered by day and then count, both descending.
    """
    return cases.build_recent_summary(
        read_table_since(spark, source, CASES, today - days * DAY), today, days
    )


def case_summary_refresh_stream(
    spark: SparkSession, source: Source, every: str | None = None
) -> DataFrame:
    """Incrementally refresh the dashboard's daily application summary from the case stream.

    Only days with new or updated cases are recomputed, regardless of age. Returns the ``case_summary`` table, with
    one row per day, status and loan type. Dashboards typically set ``every`` to 15 minutes.
    """
    warehouse = resolve_warehouse(spark, source)
    start_case_summary(warehouse, every).awaitTermination()
    return case_summary(warehouse)


def metadata_custom_fields(
    spark: SparkSession,
    source: Source,
    attributes: Mapping[str, str] = cases.VEHICLE_ATTRIBUTES,
) -> DataFrame:
    """Extract lender-defined keys from each case's JSON metadata into typed columns.

    ``attributes`` maps each key to string, int, bigint, double or boolean. Returns one row per case; a type mismatch
    produces null in the affected column only.
    """
    return cases.extract_custom_attributes(table(spark, source, CASES), attributes)


def member_enrichment(spark: SparkSession, source: Source) -> DataFrame:
    """Enrich each case with the member's name, address and balances from the core banking profiles.

    Returns one row per case. Cases with no matching member are retained, with ``member_found`` set to false.
    """
    return members.enrich_cases(*tables(spark, source, CASES, MEMBERS))


def identity_profile_match(spark: SparkSession, source: Source) -> DataFrame:
    """Verify that the name and birth date on each identity document match the member's profile.

    Name matching ignores case and whitespace, and dates may be in ISO or US format. Returns one row per licence or
    passport; a check's result is unknown if a value is missing.
    """
    return members.match_identities(
        *tables(spark, source, DOCUMENTS, FIELDS, CASES, MEMBERS)
    )


def extracted_applicant(spark: SparkSession, source: Source) -> DataFrame:
    """Select the best extracted value for each case and field, and report conflicts between documents.

    Values are ranked by confidence, then recency; corrections are not applied. Returns one row per case and field,
    with counts of candidates and distinct values.
    """
    return applicants.select_best_applicant_values(table(spark, source, FIELDS))


def financial_document_figures(spark: SparkSession, source: Source) -> DataFrame:
    """Parse text extracted from paystubs, tax forms and bank statements into typed amounts and dates for underwriting.

    Officer corrections override extracted values, and extraction errors are never fixed automatically. Returns the
    ``financial_figures`` table, with one row per document and one column per figure. Figures that fail to parse are
    listed in ``unreadable`` and saved with their raw text to ``unreadable_figures``.
    """
    warehouse = resolve_warehouse(spark, source)
    parsed_df = checkpointed(
        figures.parse_figures(*tables(spark, warehouse, FIELDS, CORRECTIONS))
    )
    warehouse.save(
        "unreadable_figures",
        parsed_df.filter("unreadable").drop("amount", "date", "unreadable"),
    )
    return warehouse.save(
        "financial_figures", figures.pivot_figures_by_document(parsed_df)
    )


def origination_export(spark: SparkSession, source: Source) -> DataFrame:
    """Export each case with its best extracted or corrected values to JSON, XML and CSV for a loan origination system.

    A field's latest correction overrides any extracted value. Replaces ``exports/origination`` with a new version and
    returns the records read back from the JSON output.
    """
    records_df = applicants.build_origination_records(
        *tables(spark, source, CASES, FIELDS, CORRECTIONS)
    )
    return export_origination_records(resolve_warehouse(spark, source), records_df)
