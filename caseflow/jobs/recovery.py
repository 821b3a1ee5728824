"""Republish failed and missing upload messages to the extraction worker."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, zeroifnull

from caseflow.functions.ids import message_id
from caseflow.functions.times import MICROSECOND, later
from caseflow.jobs.effects import build_live_messages
from caseflow.operators.keyed import anti_join, union_by_name
from caseflow.operators.messages import DEAD_LETTER, plan_replay, find_stuck_documents
from caseflow.session import checkpointed
from caseflow.sources.tables import DOCUMENTS, FIELDS, MESSAGES, Table
from caseflow.sources.warehouse import Warehouse

DEAD_LETTERS = Table(
    "dead_letters",
    "message_id bigint, published_at timestamp, body string, error string, attempts int",
    MESSAGES.key,
    MESSAGES.time,
)
HANDLED_DEAD_LETTERS = Table(
    "handled_dead_letters",
    """message_id bigint, case_id string, document_id string, action string, batch_number bigint, body string,
    place bigint, handled_at timestamp""",
    MESSAGES.key,
)


def republished_messages(warehouse: Warehouse) -> DataFrame:
    """Build the live-topic messages for all dead letters republished so far."""
    republished = warehouse.read(HANDLED_DEAD_LETTERS).filter(
        col("action") == "republish"
    )
    # Timestamp each message one microsecond after the previous one to preserve ordering on the topic.
    published_at = later("handled_at", MICROSECOND, col("place"))
    return build_live_messages(
        republished, message_id("replay", "message_id"), published_at, col("body")
    )


def replay_dead_letters(
    warehouse: Warehouse, now: datetime, batch_size: int = 100
) -> DataFrame:
    """Process new dead letters from the broker and the worker, and return all handled dead letters.

    Replay decisions are persisted first, including those for invalid bodies, and messages are derived from them.
    """
    worker_dead_letters = warehouse.read(DEAD_LETTERS).select(
        message_id("given up", "message_id").alias("message_id"),
        lit(now).alias("published_at"),
        lit(DEAD_LETTER).alias("topic"),
        "body",
    )
    messages = union_by_name(
        [warehouse.read(MESSAGES), worker_dead_letters, republished_messages(warehouse)]
    )
    handled = warehouse.read(HANDLED_DEAD_LETTERS)
    replay_plan = plan_replay(
        anti_join(messages, handled, MESSAGES.key), warehouse.read(FIELDS), batch_size
    )
    position_offset = (
        handled.filter(col("handled_at") == now)
        .agg(zeroifnull(F.max("place")))
        .scalar()
    )
    metadata_cols = {"place": col("place") + position_offset, "handled_at": lit(now)}
    warehouse.insert(HANDLED_DEAD_LETTERS, replay_plan.withColumns(metadata_cols))
    warehouse.insert(MESSAGES, republished_messages(warehouse))
    return warehouse.read(HANDLED_DEAD_LETTERS)


def requeue_stuck_documents(warehouse: Warehouse, now: datetime) -> DataFrame:
    """Publish a message for each overdue document that never had one, and return all overdue documents."""
    stuck = checkpointed(
        find_stuck_documents(*map(warehouse.read, (DOCUMENTS, FIELDS, MESSAGES)), now)
    )
    unpublished = stuck.filter(isnotnull("message"))
    warehouse.insert(
        MESSAGES,
        build_live_messages(
            unpublished, message_id("requeue", "document_id"), lit(now), col("message")
        ),
    )
    return stuck
