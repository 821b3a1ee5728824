"""Validate the upload message stream and quarantine invalid messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit
from pyspark.sql.streaming import StreamingQuery

from caseflow.operators.keyed import union_by_name
from caseflow.operators.messages import LIVE_TOPIC, parse_messages
from caseflow.session import checkpointed, run_concurrently
from caseflow.sources.tables import MESSAGES, Table
from caseflow.sources.warehouse import Warehouse
from caseflow.streaming.runner import start

PARSED_MESSAGES = Table(
    "parsed_messages",
    """message_id bigint, published_at timestamp, case_id string, document_id string, document_type string,
    correlation_id string, bucket string, object_path string""",
    MESSAGES.key,
    MESSAGES.time,
)
FAULTY_MESSAGES = Table(
    "faulty_messages",
    "message_id bigint, published_at timestamp, problem string, body string",
    MESSAGES.key,
    MESSAGES.time,
)
# Counts are keyed by batch so that reprocessing a batch does not double-count deliveries.
DELIVERIES = Table(
    "message_deliveries",
    "message_id bigint, published_at timestamp, batch_id bigint, deliveries bigint",
    ("message_id", "batch_id"),
    MESSAGES.time,
)


def start_validation(warehouse: Warehouse, every: str | None = None) -> StreamingQuery:
    """Start a query that deduplicates and parses messages, quarantines invalid ones, and counts deliveries."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        delivery_counts = batch_df.groupBy(*MESSAGES.columns).agg(
            count("*").alias("deliveries")
        )
        parsed = checkpointed(parse_messages(delivery_counts))
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.insert(PARSED_MESSAGES, parsed.filter(isnull("problem"))),
            lambda: warehouse.insert(
                FAULTY_MESSAGES, parsed.filter(isnotnull("problem"))
            ),
            lambda: warehouse.insert(
                DELIVERIES, parsed.withColumn("batch_id", lit(batch_id))
            ),
        )

    live_messages = warehouse.stream(MESSAGES).filter(col("topic") == LIVE_TOPIC)
    return start(warehouse, "message_validation", live_messages, process_batch, every)


def get_validated_messages(warehouse: Warehouse) -> DataFrame:
    """Return every processed message with its delivery count and its validation error or parsed fields."""
    deliveries = (
        warehouse.read(DELIVERIES)
        .groupBy("message_id")
        .agg(F.sum("deliveries").alias("deliveries"))
    )
    messages = union_by_name(
        [warehouse.read(FAULTY_MESSAGES), warehouse.read(PARSED_MESSAGES)]
    )
    return deliveries.join(messages.drop("published_at", "body"), "message_id")
