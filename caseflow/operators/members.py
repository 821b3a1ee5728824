"""Enrich and verify cases using member profiles from the core banking system."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    concat,
    date_format,
    lit,
    lower,
    when,
)

from caseflow.functions.text import normalize_whitespace
from caseflow.operators.applicants import pivot_best_values
from caseflow.operators.cases import get_latest_cases
from caseflow.operators.keyed import lookup_join
from caseflow.operators.routing import is_identity_document
from caseflow.sources.tables import DOCUMENTS

BIRTH_DATE_FORMATS = ("yyyy-MM-dd", "MM/dd/yyyy")


def enrich_cases(cases: DataFrame, members: DataFrame) -> DataFrame:
    """Add the member's name, address and account totals to each case; ``member_found`` is false for unknown members."""
    balance_type = "decimal(28,2)"
    balances = coalesce(array_compact("accounts.balance"), array())
    profiles = members.select(
        "member_id",
        lit(True).alias("member_found"),
        "first_name",
        "last_name",
        "address",
        coalesce(array_size("accounts.balance"), lit(0)).alias("account_count"),
        aggregate(
            balances,
            lit(0).cast(balance_type),
            lambda acc, balance: (acc + balance).cast(balance_type),
        ).alias("total_balance"),
    )
    return lookup_join(
        get_latest_cases(cases, "member_id"), profiles, ["member_id"]
    ).fillna(False, ["member_found"])


def _match_status(is_match: Column) -> Column:
    return when(is_match, "match").when(~is_match, "mismatch").otherwise("unknown")


def match_identities(
    documents: DataFrame, fields: DataFrame, cases: DataFrame, members: DataFrame
) -> DataFrame:
    """Compare the name and birth date extracted from each identity document with the applicant's profile."""
    identity_documents = DOCUMENTS.once(
        documents.filter(is_identity_document()), "case_id"
    )
    extracted_identities = identity_documents.join(
        pivot_best_values(fields, "document_id", ["full_name", "date_of_birth"]),
        "document_id",
        "left",
    )
    profiles = members.select(
        "member_id",
        concat("first_name", lit(" "), "last_name").alias("name_on_file"),
        col("date_of_birth").alias("birth_on_file"),
    )
    name_matches = lower(normalize_whitespace("full_name")) == lower(
        normalize_whitespace("name_on_file")
    )
    birth_date_matches = normalize_whitespace("date_of_birth").isin(
        *[date_format("birth_on_file", fmt) for fmt in BIRTH_DATE_FORMATS]
    )
    return (
        lookup_join(
            lookup_join(
                extracted_identities, get_latest_cases(cases, "member_id"), ["case_id"]
            ),
            profiles,
            ["member_id"],
        )
        .select(
            "document_id",
            "member_id",
            _match_status(name_matches).alias("name_check"),
            _match_status(birth_date_matches).alias("birth_check"),
        )
        .withColumn(
            "verified", (col("name_check") == "match") & (col("birth_check") == "match")
        )
    )
