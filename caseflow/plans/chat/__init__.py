"""Member communication queries: chat, callbacks, notifications and reminders."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from caseflow.jobs.outreach import open_tickets, queue_status_notices
from caseflow.operators import chat, notices
from caseflow.operators.statuses import status_events
from caseflow.operators.waiting import queue_moves
from caseflow.plans.inputs import NOW, Source, table, tables, resolve_warehouse
from caseflow.session import checkpointed
from caseflow.sources.tables import AUDIT, CASES, CHATS, DOCUMENTS, MEMBERS
from caseflow.sources.warehouse import Days
from caseflow.streaming.chat import CHAT_REPLIES, start_chat


def chat_webhook_stream(
    spark: SparkSession, source: Source, every: str | None = None
) -> DataFrame:
    """Generate one reply per request in the chat stream, using the stored cases and documents.

    The request's tag determines the reply type: status, timeline, callback or fallback. Timeline and callback replies
    use the same text as ``chat_queue_replies``. Returns the ``chat_replies`` table, with one row per request
    containing the JSON ``response`` for the chat agent.
    """
    warehouse = resolve_warehouse(spark, source)
    start_chat(warehouse, every).awaitTermination()
    return warehouse.read(CHAT_REPLIES).drop("received_at")


def chat_queue_replies(
    spark: SparkSession, source: Source, days: Days = None
) -> DataFrame:
    """Build replies to timeline and escalation requests from the case status and review queue as of the request time.

    Returns one row per request with its ``queue_depth`` and ``message``, optionally filtered to ``days``. For a queued
    case, ``estimated_at`` is when the queue would be cleared at the preceding week's throughput.
    """
    events_df = checkpointed(status_events(table(spark, source, AUDIT)).distinct())
    return chat.build_queue_replies(
        chat.get_queue_requests(table(spark, source, CHATS, days)),
        events_df,
        queue_moves(events_df),
    )


def chat_status_message(spark: SparkSession, source: Source) -> DataFrame:
    """Build a member-facing chat message describing each case's status and outstanding documents.

    Returns one row per case with the status ``phrase``, the outstanding documents in ``waiting`` and the full
    ``message``.
    """
    return chat.build_status_messages(*tables(spark, source, CASES, DOCUMENTS)).drop(
        "status"
    )


def callback_tickets(spark: SparkSession, source: Source) -> DataFrame:
    """Open a callback ticket with case context for every member who requested a human agent.

    Callbacks are due within two hours. Returns the ``callback_tickets`` table. Reruns are idempotent: each escalation
    gets exactly one ticket.
    """
    return open_tickets(resolve_warehouse(spark, source))


def last_name_case_lookup(spark: SparkSession, source: Source) -> DataFrame:
    """Look up an application by last name alone, unless doing so could expose another member's application.

    Matching ignores case, surrounding whitespace and Unicode normalization form. Returns one row per lookup request,
    with an ``outcome`` of found, not_found or ambiguous.
    """
    return chat.find_by_last_name(*tables(spark, source, CHATS, MEMBERS, CASES))


def chat_deflection(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the daily deflection rate: the share of status inquiries resolved in chat without a human agent.

    Sessions are attributed to their start date. Returns one row per day; the target is above 50%.
    """
    return chat.compute_deflection_rate(table(spark, source, CHATS))


def member_status_notices(
    spark: SparkSession, source: Source, days: Days = None
) -> DataFrame:
    """Queue an email or SMS notification to the member when a case's status changes.

    Skips transitions between statuses with the same display text, late events that predate the last notification, and
    decisions already in ``decision_notices``. Returns the ``status_notices`` outbox, with one row per notification;
    ``channel`` is null if the case has no contact details. If ``days`` is given, only those days' events are processed.
    """
    return queue_status_notices(resolve_warehouse(spark, source), days)


def stalled_applications(
    spark: SparkSession,
    source: Source,
    now: datetime = NOW,
    idle_days: int = notices.STALLED_AFTER_DAYS,
) -> DataFrame:
    """Find applications stalled on missing documents and build a reminder for each.

    Returns one row per undecided case that is missing a required document and has had no upload for ``idle_days``,
    with the ``reminder`` and contact details.
    """
    return notices.find_stalled_applications(
        *tables(spark, source, CASES, DOCUMENTS), now, idle_days
    )
