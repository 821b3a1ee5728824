"""Write operations shared by several jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit, unix_micros

from caseflow.functions.payloads import to_json_object
from caseflow.operators.audit import audit_events
from caseflow.operators.cases import merge_statuses
from caseflow.operators.keyed import (
    broadcast_if_small,
    last_by,
    lookup_join,
    union_by_name,
)
from caseflow.operators.messages import LIVE_TOPIC
from caseflow.session import checkpointed
from caseflow.sources.tables import AUDIT, CASES, DOCUMENTS, MESSAGES, REQUESTS, Table
from caseflow.sources.warehouse import Warehouse

REFUSED_REQUESTS = Table(
    "refused_requests", f"{REQUESTS.ddl}, error string", REQUESTS.key, REQUESTS.time
)


def quarantine_requests(
    warehouse: Warehouse, requests: DataFrame, route: str, validated: DataFrame
) -> None:
    """Quarantine each request that failed validation, in full and with its ``error``. For routes without files."""
    errors = warehouse.absent(
        REFUSED_REQUESTS, validated.filter(isnotnull("error"))
    ).select("request_id", "error")
    route_requests = requests.filter(col("route") == route).withColumn(
        "content", lit(None)
    )
    warehouse.append(
        REFUSED_REQUESTS,
        lookup_join(
            route_requests, broadcast_if_small(errors), ["request_id"], "inner"
        ).distinct(),
    )


def build_live_messages(
    df: DataFrame, message_id: Column, published_at: Column, body: Column
) -> DataFrame:
    """Build one message per row for the topic that the extraction worker consumes."""
    return df.select(message_id, published_at, lit(LIVE_TOPIC), body).toDF(
        *MESSAGES.columns
    )


def update_case_statuses(
    warehouse: Warehouse,
    changes: DataFrame,
    condition: Column,
    trigger_events: Sequence[DataFrame] = (),
    newest_only: bool = False,
) -> None:
    """Merge ``changes`` (see `merge_statuses`) into the cases, and log each transition with its triggering events.

    With ``newest_only``, earlier applications with the same case ID are not updated. The audit log is written first
    because a rerun can no longer detect a transition once the case has been updated.
    """
    affected = warehouse.read(CASES, matching=changes.select("case_id"))
    if newest_only:
        affected = last_by(affected, ["case_id"], ["created_at"])
    updated = checkpointed(
        merge_statuses(affected, changes, condition).filter("written")
    )
    transition_cols = ["case_id", "status", "updated_at"]
    transitions = (
        updated.filter(col("status") != col("previous_status"))
        .select(*transition_cols)
        .distinct()
    )
    event_key = ["case_id", "status", unix_micros("updated_at")]
    status_events = audit_events(
        transitions, "STATUS_CHANGED", event_key, "updated_at", to_json_object("status")
    )
    warehouse.insert(AUDIT, union_by_name([*trigger_events, status_events]))
    warehouse.update(CASES, updated)


def update_document_statuses(warehouse: Warehouse, changes: DataFrame) -> None:
    """Merge ``changes`` (``document_id`` and ``new_status``, one row per document) into the documents."""
    stored = warehouse.read(DOCUMENTS, matching=changes.select("document_id"))
    deduplicated = DOCUMENTS.once(stored, *DOCUMENTS.columns, by_key=True)
    changed = deduplicated.join(changes, "document_id").filter(
        col("status") != col("new_status")
    )
    warehouse.update(DOCUMENTS, changed.withColumn("status", col("new_status")))
