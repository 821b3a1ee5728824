"""Apply officers' corrections to the user-facing fields. Original extracted values are never overwritten."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, xxhash64

from caseflow.functions.times import utc_day
from caseflow.jobs.extraction import current_fields
from caseflow.operators import corrections as rules
from caseflow.operators.extraction import match_retry_replies, get_retry_requests
from caseflow.operators.keyed import broadcast_if_small, semi_join, union_by_name
from caseflow.operators.reviews import parse_reviews, extract_requested_corrections
from caseflow.session import checkpointed, run_concurrently
from caseflow.sources import layout
from caseflow.sources.daily import refresh_days
from caseflow.sources.tables import (
    CHATS,
    CORRECTIONS,
    DOCUMENTS,
    FIELDS,
    REPLIES,
    REQUESTS,
    Table,
)
from caseflow.sources.warehouse import Warehouse

REVIEW_CORRECTIONS = Table(
    "review_corrections",
    f"review_id string, request_id bigint, position int, {CORRECTIONS.ddl}",
    CORRECTIONS.key,
    CORRECTIONS.time,
)
CORRECTED_FIELDS = Table(
    "corrected_fields",
    """extraction_id string, case_id string, document_id string, field_name string, value string,
    original_value string, is_corrected boolean, reviewer_id string, corrected_at timestamp, extracted_at timestamp""",
    FIELDS.key,
    FIELDS.time,
)
UNMATCHED_CORRECTIONS = "unmatched_corrections"
CURRENT_FIELDS_VIEW = "current_fields"


def flag_corrected_fields(warehouse: Warehouse, corrections: DataFrame) -> None:
    """Set ``is_corrected`` on the stored fields that match ``corrections``."""
    by_id, by_name = rules.split_corrections_by_join_key(corrections)
    key_dfs = (by_id.select("extraction_id"), by_name.select(*rules.FIELD_KEY))
    matched = union_by_name(
        warehouse.read(FIELDS, matching=key_df) for key_df in key_dfs
    )
    unflagged = matched.filter(~coalesce("is_corrected", lit(False))).distinct()
    warehouse.update(FIELDS, unflagged.withColumn("is_corrected", lit(True)))


def merge_corrections(warehouse: Warehouse) -> DataFrame:
    """Write the current fields with corrections applied, and save unmatched corrections separately.

    A scan of the fields' key columns finds the days with new fields or corrections; only those days are rewritten.
    """
    fields = current_fields(warehouse)
    corrections = warehouse.read(CORRECTIONS)
    latest_corrections = checkpointed(
        rules.get_latest_corrections(
            fields, corrections, "corrected_value", "reviewer_id"
        )
    )
    latest_corrections = broadcast_if_small(latest_corrections)
    digest = F.sum(
        xxhash64("extraction_id", "is_corrected", "correction").cast("decimal(38, 0)")
    ).cast("string")
    daily_digests = (
        fields.join(latest_corrections, "extraction_id", "left")
        .groupBy(utc_day(FIELDS.time))
        .agg(digest)
    )

    def build_partitions(days: list[date]) -> DataFrame:
        stale_fields = current_fields(warehouse, days)
        # Loaded fields are already partitioned by day and deduplicated, so they are rewritten without a shuffle.
        apply_layout = (
            layout.placed if FIELDS.is_vouched_for(stale_fields) else layout.balanced
        )
        return apply_layout(
            CORRECTED_FIELDS, rules.corrected_fields(stale_fields, latest_corrections)
        )

    # Every matched field has a latest correction, so the uncorrected majority can be skipped.
    unmatched = rules.unmatched_corrections(
        semi_join(fields, latest_corrections, ["extraction_id"]), corrections
    )
    merged, _ = run_concurrently(
        warehouse.spark,
        lambda: refresh_days(
            warehouse, CORRECTED_FIELDS, dict(daily_digests.collect()), build_partitions
        ),
        lambda: warehouse.save(UNMATCHED_CORRECTIONS, unmatched),
    )
    return merged


def record_review_ids(warehouse: Warehouse) -> None:
    """Insert the corrections from all accepted reviews with their review IDs, skipping existing rows."""
    requested = checkpointed(
        extract_requested_corrections(parse_reviews(warehouse.read(REQUESTS)))
    )
    warehouse.insert(REVIEW_CORRECTIONS, requested)


def create_current_fields_view(warehouse: Warehouse) -> DataFrame:
    """Register a temporary view of each document's latest fields with all reviews applied.

    The view is not materialised. It reads the requests directly, so it does not depend on the jobs that apply them.
    """
    retries = get_retry_requests(warehouse.read(CHATS))
    replies = match_retry_replies(
        retries, warehouse.read(DOCUMENTS), warehouse.read(REPLIES)
    ).dropna(subset=["call_id"])
    requested = extract_requested_corrections(parse_reviews(warehouse.read(REQUESTS)))
    view = rules.apply_corrections(
        current_fields(warehouse), replies, warehouse.read(CORRECTIONS), requested
    )
    view.createOrReplaceTempView(CURRENT_FIELDS_VIEW)
    return view
