"""Role-based access control and PII masking for case data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, explode, lit, when

from caseflow.functions.text import mask_ssn
from caseflow.operators.cases import get_latest_cases
from caseflow.operators.keyed import lookup_join
from caseflow.sources.tables import CASES

DATA_CLASSES = {
    "case metadata": ("status", "loan_type"),
    "financial": ("loan_amount",),
    "personal": ("ssn", "date_of_birth"),
    "audit": ("audit_events",),
}
CLEARANCES = {
    "auditor": ("case metadata", "financial", "personal", "audit"),
    "loan_officer": ("case metadata", "financial", "personal"),
    "chatbot": ("case metadata",),
}


def mask_cases(cases: DataFrame, members: DataFrame) -> DataFrame:
    """Build the developer view of cases, with the SSN masked and contact details left unmasked."""
    loan_columns = ("member_id", "loan_type", "loan_amount", "status")
    contact_columns = ("member_contact_email", "member_contact_phone")
    masked_ssns = members.select("member_id", mask_ssn("ssn").alias("ssn_masked"))
    masked_cases = lookup_join(
        CASES.once(cases, *loan_columns, *contact_columns), masked_ssns, ["member_id"]
    )
    return masked_cases.select(
        *CASES.key, *loan_columns, "ssn_masked", *contact_columns
    )


def build_classified_cases(
    cases: DataFrame, members: DataFrame, audit: DataFrame
) -> DataFrame:
    """Return every case with the columns of all data classes.

    Expose the result only through `build_role_view` or `build_all_role_views`.
    """
    event_counts = audit.groupBy("case_id").agg(
        count_distinct("event_id").alias("audit_events")
    )
    enriched = get_latest_cases(
        cases, "member_id", "status", "loan_type", "loan_amount"
    ).join(event_counts, "case_id", "left")
    member_pii = members.select("member_id", *DATA_CLASSES["personal"])
    return (
        lookup_join(enriched, member_pii, ["member_id"])
        .drop("member_id")
        .fillna(0, ["audit_events"])
    )


def get_visible_columns(role: str) -> list[str]:
    """Return the columns a role can access besides ``case_id``. Raise `PermissionError` for an unknown role."""
    if role not in CLEARANCES:
        raise PermissionError(f"The role {role!r} may not see case data")
    return [
        column for data_class in CLEARANCES[role] for column in DATA_CLASSES[data_class]
    ]


def build_role_view(classified_cases: DataFrame, role: str) -> DataFrame:
    """Select only the case columns that ``role`` can access."""
    return classified_cases.select("case_id", *get_visible_columns(role))


def build_all_role_views(classified_cases: DataFrame) -> DataFrame:
    """Return one row per role and case with restricted columns set to null, for auditing the access rules."""
    columns = [column for group in DATA_CLASSES.values() for column in group]
    allowed_roles = {
        column: [role for role in CLEARANCES if column in get_visible_columns(role)]
        for column in columns
    }
    return classified_cases.withColumn("role", explode(lit(list(CLEARANCES)))).select(
        "role",
        "case_id",
        *[
            when(col("role").isin(allowed_roles[name]), col(name)).alias(name)
            for name in columns
        ],
    )
