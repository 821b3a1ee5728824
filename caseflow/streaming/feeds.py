"""Ingest streams from external systems, such as a message broker, into the warehouse's input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, shiftleft, try_validate_utf8, when
from pyspark.sql.streaming import StreamingQuery

from caseflow.operators.messages import DEAD_LETTER, LIVE_TOPIC
from caseflow.session import checkpointed
from caseflow.sources.tables import Table
from caseflow.sources.warehouse import Warehouse
from caseflow.streaming.runner import start

_OFFSET_BITS = 48


def start_feed(
    warehouse: Warehouse,
    table: Table,
    input_stream: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Deduplicate ``input_stream`` and append it to ``table`` for downstream streams to consume."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        warehouse.insert(table, checkpointed(batch_df.distinct()))

    return start(
        warehouse,
        f"{table.name}_feed",
        input_stream.select(*table.columns),
        process_batch,
        every,
    )


def parse_kafka_messages(records: DataFrame, dead_letter_topic: str) -> DataFrame:
    """Convert Spark Kafka source records from the live and dead-letter topics to upload messages."""
    is_dead_letter = col("topic") == dead_letter_topic
    topic_partition_id = col("partition").cast("long") * 2 + is_dead_letter.cast("long")
    return records.select(
        (shiftleft(topic_partition_id, _OFFSET_BITS) + col("offset")).alias(
            "message_id"
        ),
        col("timestamp").alias("published_at"),
        when(is_dead_letter, DEAD_LETTER).otherwise(LIVE_TOPIC).alias("topic"),
        try_validate_utf8(col("value").cast("string")).alias("body"),
    )
