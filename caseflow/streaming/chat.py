"""Streaming job that generates replies to chat requests."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull
from pyspark.sql.streaming import StreamingQuery

from caseflow.functions.times import DAY, floor_time
from caseflow.operators.chat import (
    build_chat_responses,
    get_queue_requests,
    build_queue_replies,
)
from caseflow.operators.keyed import union_by_name
from caseflow.operators.statuses import status_events
from caseflow.operators.waiting import (
    THROUGHPUT_WINDOW,
    aggregate_queue_flow,
    queue_moves,
)
from caseflow.session import checkpointed, run_concurrently
from caseflow.sources.tables import AUDIT, CASES, CHATS, DOCUMENTS, Table
from caseflow.sources.warehouse import Warehouse, collect_distinct_days, filter_by_days
from caseflow.streaming.histories import STATUS_EVENTS
from caseflow.streaming.runner import start

CHAT_REPLIES = Table(
    "chat_replies",
    """request_id bigint, received_at timestamp, answer string, case_status string, has_missing_docs boolean,
    response string""",
    CHATS.key,
    CHATS.time,
)
# Review queue state owned by this stream: status events by case, queue transitions by day, and daily totals.
CHAT_EVENTS = replace(STATUS_EVENTS, name="chat_status_events")
QUEUE_TRANSITIONS = Table(
    "queue_moves",
    "event_id string, timestamp timestamp, joined bigint, left bigint",
    AUDIT.key,
    AUDIT.time,
)
QUEUE_DAILY_TOTALS = Table(
    "queue_days",
    "timestamp timestamp, joined bigint, left bigint",
    ("timestamp",),
    "timestamp",
)


def start_chat(warehouse: Warehouse, every: str | None = None) -> StreamingQuery:
    """Write one reply per request, based on the cases, documents and audit log as of its first arrival.

    The stream also consumes status events, so each micro-batch reads only the cases and days that its requests need.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        deduplicated_df = checkpointed(batch_df.distinct())
        _update_queue_tables(
            warehouse, deduplicated_df.select(*CHAT_EVENTS.columns).dropna()
        )
        requests = checkpointed(
            warehouse.absent(
                CHAT_REPLIES, deduplicated_df.filter(isnotnull("request_id"))
            )
        )
        queue_requests = get_queue_requests(requests)
        case_ids = requests.select("params.case_id")
        events = warehouse.read(CHAT_EVENTS, matching=queue_requests.select("case_id"))
        days = [
            day
            for request_day in collect_distinct_days(queue_requests, CHATS.time)
            for day in (request_day, request_day - THROUGHPUT_WINDOW)
        ]
        transitions = union_by_name(
            [
                warehouse.read(QUEUE_TRANSITIONS, set(days)),
                _get_totals_excluding_days(warehouse, days),
            ]
        )
        cases = warehouse.read(CASES, matching=case_ids)
        documents = warehouse.read(DOCUMENTS, matching=case_ids)
        queue_replies = build_queue_replies(queue_requests, events, transitions)
        warehouse.append(
            CHAT_REPLIES,
            build_chat_responses(requests, cases, documents, queue_replies),
        )

    chats = warehouse.stream(CHATS).select("request_id", "received_at", "tag", "params")
    input_stream = union_by_name(
        [chats, status_events(warehouse.stream(AUDIT, files_per_batch=None))]
    )
    return start(warehouse, CHAT_REPLIES.name, input_stream, process_batch, every)


def _update_queue_tables(warehouse: Warehouse, events: DataFrame) -> None:
    """Recompute the queue transitions of cases with new ``events``, then the totals of the affected days."""
    if events.isEmpty():
        return
    stored_events = warehouse.read(CHAT_EVENTS, matching=events.select("case_id"))
    transitions = checkpointed(
        queue_moves(events.unionByName(stored_events).distinct())
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.insert(CHAT_EVENTS, events),
        lambda: warehouse.update(QUEUE_TRANSITIONS, transitions),
    )
    days = collect_distinct_days(transitions, QUEUE_TRANSITIONS.time)
    totals = aggregate_queue_flow(
        warehouse.read(QUEUE_TRANSITIONS, days), floor_time("timestamp", DAY)
    )
    warehouse.save(
        QUEUE_DAILY_TOTALS.name,
        totals.unionByName(_get_totals_excluding_days(warehouse, days)),
    )


def _get_totals_excluding_days(warehouse: Warehouse, days: list[date]) -> DataFrame:
    totals = warehouse.saved(QUEUE_DAILY_TOTALS.name, QUEUE_DAILY_TOTALS.schema)
    return totals.subtract(filter_by_days(QUEUE_DAILY_TOTALS, totals, days))
