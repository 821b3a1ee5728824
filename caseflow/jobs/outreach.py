"""Outbox tables for member outreach: callback tickets and status notices. Downstream systems handle delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame

from caseflow.jobs.review import DECISION_NOTICES
from caseflow.operators.audit import filter_by_event_type
from caseflow.operators.chat import callback_tickets
from caseflow.operators.keyed import anti_join
from caseflow.operators.notices import status_notices
from caseflow.operators.statuses import STATUS_EVENT_TYPES
from caseflow.session import checkpointed
from caseflow.sources.tables import AUDIT, CASES, CHATS, Table
from caseflow.sources.warehouse import Days, Warehouse, filter_by_days

TICKETS = Table(
    "callback_tickets",
    """request_id bigint, session_id string, case_id string, phone string, call_by timestamp, case_status string,
    phone_on_file string, earlier_requests bigint""",
    key=("request_id",),
)
STATUS_NOTICES = Table(
    "status_notices",
    """event_id string, case_id string, timestamp timestamp, status string, channel string, address string,
    message string""",
    AUDIT.key,
    AUDIT.time,
)


def open_tickets(warehouse: Warehouse) -> DataFrame:
    """Insert a ticket for each escalation that lacks one, and return all tickets."""
    warehouse.insert(
        TICKETS,
        checkpointed(callback_tickets(warehouse.read(CHATS), warehouse.read(CASES))),
    )
    return warehouse.read(TICKETS)


def queue_status_notices(warehouse: Warehouse, days: Days = None) -> DataFrame:
    """Queue the notices due for status events on ``days`` (default: all), and return all notices for those days.

    Events that already have a decision notice are skipped.
    """
    case_ids = (
        None
        if days is None
        else filter_by_event_type(
            warehouse.read(AUDIT, days), *STATUS_EVENT_TYPES
        ).select("case_id")
    )
    notices = status_notices(
        *[
            warehouse.read(table, matching=case_ids)
            for table in (AUDIT, CASES, STATUS_NOTICES)
        ]
    )
    pending = anti_join(
        notices,
        warehouse.read(DECISION_NOTICES, matching=case_ids),
        DECISION_NOTICES.key,
    )
    warehouse.insert(
        STATUS_NOTICES, checkpointed(filter_by_days(STATUS_NOTICES, pending, days))
    )
    return warehouse.read(STATUS_NOTICES, days)
