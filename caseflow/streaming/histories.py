"""Streaming jobs in which late-arriving data changes the results for earlier rows.

They need each key's full history, which for a hot key is too large for a state store entry. The history is stored
in a narrow table instead, and each micro-batch recomputes the keys that it affects.
"""

from __future__ import annotations

from datetime import timedelta
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull
from pyspark.sql.streaming import StreamingQuery

from caseflow.functions.times import DAY
from caseflow.operators.extraction import (
    EXTRACTION_DEADLINE,
    match_replies_within_deadline,
    filter_successful_replies,
)
from caseflow.operators.keyed import union_by_name
from caseflow.operators.messages import LIVE_TOPIC, parse_messages
from caseflow.operators.statuses import case_states, status_events
from caseflow.session import checkpointed, run_concurrently
from caseflow.sources.tables import AUDIT, MESSAGES, REPLIES, Table
from caseflow.sources.warehouse import Warehouse, collect_distinct_days
from caseflow.streaming.runner import start

STATUS_EVENTS = Table(
    "status_events",
    "event_id string, case_id string, timestamp timestamp, status string",
    key=("event_id",),
    cluster=("case_id",),
    bucket="case_id",
    searched=("case_id",),
)
CASE_STATES = Table(
    "case_states",
    "case_id string, status string, updated_at timestamp, events bigint, illegal_moves bigint",
    key=("case_id",),
)
UPLOAD_EVENTS = Table(
    "announcements",
    "message_id bigint, document_id string, published_at timestamp",
    ("message_id",),
    "published_at",
)
SUCCESSFUL_REPLIES = Table(
    "readings",
    "call_id bigint, document_id string, replied_at timestamp",
    ("call_id",),
    "replied_at",
)
DEADLINES = Table(
    "extraction_deadlines",
    f"{UPLOAD_EVENTS.ddl}, on_time boolean, call_id bigint, delay_ms bigint",
    UPLOAD_EVENTS.key,
    UPLOAD_EVENTS.time,
)


def start_case_states(warehouse: Warehouse, every: str | None = None) -> StreamingQuery:
    """Maintain each case's status and its count of invalid transitions from the audit stream."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        events = checkpointed(batch_df.distinct())
        stored_events = warehouse.read(STATUS_EVENTS, matching=events.select("case_id"))
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.insert(STATUS_EVENTS, events),
            lambda: warehouse.update(
                CASE_STATES, case_states(events.unionByName(stored_events).distinct())
            ),
        )

    return start(
        warehouse,
        CASE_STATES.name,
        status_events(warehouse.stream(AUDIT)),
        process_batch,
        every,
    )


def start_deadlines(
    warehouse: Warehouse,
    deadline: timedelta = EXTRACTION_DEADLINE,
    every: str | None = None,
) -> StreamingQuery:
    """Track whether each upload message received a successful reply within ``deadline``."""
    valid_messages = parse_messages(
        warehouse.stream(MESSAGES).filter(col("topic") == LIVE_TOPIC)
    ).filter(isnull("problem"))
    input_stream = union_by_name(
        [
            valid_messages.select(*UPLOAD_EVENTS.columns),
            filter_successful_replies(warehouse.stream(REPLIES)),
        ]
    )
    deadline_days = ceil(deadline / DAY)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        deduplicated_df = checkpointed(
            batch_df.distinct().withColumn("at", coalesce("published_at", "replied_at"))
        )
        document_ids = deduplicated_df.select("document_id")
        messages, replies = (
            deduplicated_df.select(*table.columns).dropna()
            for table in (UPLOAD_EVENTS, SUCCESSFUL_REPLIES)
        )
        message_days = {
            day - DAY * offset
            for day in collect_distinct_days(deduplicated_df, "at")
            for offset in range(deadline_days + 1)
        }
        reply_days = {
            day + DAY * offset
            for day in message_days
            for offset in range(deadline_days + 1)
        }
        all_messages = messages.unionByName(
            warehouse.read(UPLOAD_EVENTS, message_days, document_ids)
        ).distinct()
        all_replies = replies.unionByName(
            warehouse.read(SUCCESSFUL_REPLIES, reply_days, document_ids)
        ).distinct()
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.insert(UPLOAD_EVENTS, messages),
            lambda: warehouse.insert(SUCCESSFUL_REPLIES, replies),
            lambda: warehouse.update(
                DEADLINES,
                match_replies_within_deadline(all_messages, all_replies, deadline),
            ),
        )

    return start(warehouse, DEADLINES.name, input_stream, process_batch, every)


def get_overdue_messages(warehouse: Warehouse) -> DataFrame:
    """Return the messages that have no on-time reply so far.

    A late-arriving reply removes its message from the result if its event time is within the deadline.
    """
    return (
        warehouse.read(DEADLINES).filter(~col("on_time")).select(*UPLOAD_EVENTS.columns)
    )
