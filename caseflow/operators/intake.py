"""Parse and validate raw applications and assign case IDs."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    isnull,
    lit,
    regexp_extract,
    to_json,
    when,
    zeroifnull,
)

from caseflow.functions import ids, payloads
from caseflow.functions.times import utc_day
from caseflow.operators.checklists import INTAKE, Checklist
from caseflow.operators.keyed import first_by, lookup_join, union_by_name
from caseflow.operators.ordered import GroupSum, with_window_measures, position
from caseflow.operators.requests import ARRIVAL_ORDER, get_requests_for_route
from caseflow.session import checkpointed
from caseflow.sources.tables import CASES, CHATS

REQUIRED_KEYS = ("member_id", "loan_type", "loan_amount")

_BODY_STRING_SCHEMA = """member_id string, loan_type string, loan_amount string,
    member_contact struct<email: string, phone: string>, metadata struct<source: string>"""
_CASE_ID_PATTERN = r"\ACU-([0-9]{1,6})-([0-9]{1,18})\z"


def parse_applications(requests: DataFrame) -> DataFrame:
    """Parse each create request into case columns, setting ``error`` if it fails validation."""
    parsed = payloads.with_parsed_json(
        get_requests_for_route(requests, "create", "body", "idempotency_key"),
        "body",
        *REQUIRED_KEYS,
        "member_contact",
        "metadata",
    ).withColumn(
        "spelled", payloads.parse_numbers_as_strings("body", _BODY_STRING_SCHEMA)
    )
    error = coalesce(
        when(col("json").isNull(), "Malformed body"),
        *[
            when(payloads.is_missing(f"json.{key}"), f"Missing required field: {key}")
            for key in REQUIRED_KEYS
        ],
        when(col("loan_amount").isNull(), "Invalid loan_amount"),
    )
    metadata = when(payloads.is_missing("json.metadata"), "{}").otherwise(
        to_json("json.metadata")
    )
    return parsed.withColumn("loan_amount", _parse_amount()).select(
        "request_id",
        "received_at",
        "idempotency_key",
        "ip_address",
        "user_agent",
        error.alias("error"),
        _extract_text("member_id").alias("member_id"),
        _extract_text("loan_type").alias("loan_type"),
        "loan_amount",
        lit("SUBMITTED").alias("status"),
        col("received_at").alias("created_at"),
        col("received_at").alias("updated_at"),
        _extract_text("member_contact", "email").alias("member_contact_email"),
        _extract_text("member_contact", "phone").alias("member_contact_phone"),
        coalesce(_extract_text("metadata", "source"), lit("api")).alias(
            "source_channel"
        ),
        metadata.alias("metadata"),
    )


def _extract_text(key: str, nested_key: str | None = None) -> Column:
    value = col("json")[key]
    raw_text = col("spelled")[key]
    if nested_key:
        value = payloads.member(value, nested_key)
        raw_text = raw_text[nested_key]
    return payloads.text(value, raw_text)


def _parse_amount() -> Column:
    """Parse the loan amount from its raw text to avoid floating-point precision loss."""
    value = col("json.loan_amount")
    amount_text = when(
        payloads.is_number(value)
        | payloads.string(value).rlike(payloads.PLAIN_DECIMAL),
        _extract_text("loan_amount"),
    )
    # Check the magnitude first: scaling a decimal by an exponent like 1e-999999999 would stall the task.
    magnitude = F.abs(amount_text.try_cast("double"))
    return (
        when(magnitude < 1e-12, "0")
        .when(magnitude < 1e30, amount_text)
        .try_cast("decimal(38,9)")
    )


def assign_case_ids(
    applications: DataFrame, existing_ids: DataFrame, prior_assignments: DataFrame
) -> DataFrame:
    """Assign each accepted application a ``case_id``, flagging whether it ``is_new`` and ``was_highest`` in its year.

    New IDs continue each year's sequence in ``existing_ids`` (``case_id``), without gaps and in arrival order. A
    request with a duplicate idempotency key reuses the ID of the key's first request; ``prior_assignments`` holds
    the results of earlier runs for these keys.
    """
    requests = applications.select("request_id", "received_at", "idempotency_key")
    # A key's owner is the request that was assigned an ID for it in an earlier run, or else its first request.
    candidates = union_by_name([prior_assignments.filter("is_new"), requests]).filter(
        col("idempotency_key").isNotNull()
    )
    key_owners = first_by(
        candidates.withColumn("unissued", isnull("case_id")),
        ["idempotency_key"],
        ["unissued", *ARRIVAL_ORDER],
    )
    requests_with_owner = checkpointed(
        lookup_join(
            requests,
            key_owners.select("idempotency_key", col("request_id").alias("owner")),
            ["idempotency_key"],
        )
        .withColumn("owner", coalesce("owner", "request_id"))
        .withColumn("is_new", col("owner") == col("request_id"))
    )
    new_ids = _generate_next_ids(requests_with_owner.filter("is_new"), existing_ids)
    owner_ids = union_by_name([new_ids, prior_assignments.filter("is_new")]).select(
        col("request_id").alias("owner"), "case_id", "was_highest"
    )
    was_highest = (col("is_new") & col("was_highest")).alias("was_highest")
    return lookup_join(requests_with_owner, owner_ids, ["owner"]).select(
        *requests.columns, "case_id", "is_new", was_highest
    )


def _generate_next_ids(requests: DataFrame, existing_ids: DataFrame) -> DataFrame:
    requests_with_year = requests.select(
        *ARRIVAL_ORDER, F.year(utc_day("received_at")).cast("string").alias("year")
    )
    # The prefix filters are pushed down to the scan, which skips IDs from other years.
    prefix_filters = [
        col("case_id").startswith(f"CU-{year}-")
        for year in requests_with_year.agg(collect_set("year")).first()[0]
    ]
    max_sequence_by_year = (
        existing_ids.filter(
            reduce(or_, prefix_filters, lit(False))
            & col("case_id").rlike(_CASE_ID_PATTERN)
        )
        .groupBy(regexp_extract("case_id", _CASE_ID_PATTERN, 1).alias("year"))
        .agg(
            F.max(
                regexp_extract("case_id", _CASE_ID_PATTERN, 2).try_cast("long")
            ).alias("highest")
        )
    )
    ranked_requests = with_window_measures(
        requests_with_year,
        ["year"],
        ARRIVAL_ORDER,
        place=position(),
        places=GroupSum(lit(1)),
    )
    return lookup_join(ranked_requests, max_sequence_by_year, ["year"]).select(
        "request_id",
        ids.case_id("year", zeroifnull("highest") + col("place")).alias("case_id"),
        (col("place") == col("places")).alias("was_highest"),
    )


def build_intake_responses(
    applications: DataFrame, checklist: Checklist = INTAKE
) -> DataFrame:
    """Build each application's response: either the error, or the case details and required documents."""
    response_columns = {
        **{
            name: col(name)
            for name in (
                "case_id",
                "member_id",
                "loan_type",
                "loan_amount",
                "status",
                "created_at",
            )
        },
        "email": col("member_contact_email"),
        "phone": col("member_contact_phone"),
        "source_channel": col("source_channel"),
        "required_documents": checklist.required(),
    }
    is_accepted = col("error").isNull()
    return applications.select(
        "request_id",
        "error",
        *[
            when(is_accepted, value).alias(name)
            for name, value in response_columns.items()
        ],
    )


def validate_case_ids(cases: DataFrame, chats: DataFrame) -> DataFrame:
    """Validate each case ID stored or mentioned in chat, count its occurrences and flag IDs issued more than once."""
    chat_mentions = CHATS.once(
        chats.select("request_id", "params.case_id").dropna(), "case_id"
    )
    return (
        union_by_name([CASES.once(cases), chat_mentions])
        .groupBy("case_id")
        .agg(
            count("created_at").alias("applications"),
            count("request_id").alias("chat_mentions"),
        )
        .select(
            "case_id",
            ids.classify_case_id(col("case_id")).alias("verdict"),
            "applications",
            "chat_mentions",
            (col("applications") > 1).alias("collides"),
        )
    )
