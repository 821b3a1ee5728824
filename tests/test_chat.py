"""Tests for member chat replies and notifications. All requests are synthetic."""

from __future__ import annotations

import json

import pytest

from caseflow.jobs.review import DECISION_NOTICES
from caseflow.operators.chat import parse_webhook_calls
from caseflow.plans import get_query_sql
from caseflow.plans.chat import (
    chat_queue_replies,
    chat_status_message,
    chat_webhook_stream,
    member_status_notices,
)
from caseflow.plans.review import decision_callback_merge
from caseflow.sources.tables import AUDIT, CHATS
from tests.awkward import generate_edge_case_rows
from tests.building import at, case, chat, document, event, request, write_tables
from tests.comparing import run_sql, collect_sorted_values

PHRASES = {
    "SUBMITTED": "received and is being processed",
    "EXTRACTING": "under review",
    "NEEDS_REVIEW": "under review",
    "READY_FOR_DECISION": "being reviewed by our team",
    "APPROVED": "approved! Congratulations",
    "REJECTED": "been reviewed",
}


def moved(status: str, hours: int, case_id: str = "C1"):
    return event(
        case_id=case_id,
        event_type="STATUS_CHANGED",
        payload={"status": status},
        timestamp=at(hours=hours),
    )


def test_status_message_lists_received_and_missing_documents(spark, given):
    warehouse = given(
        case("C1", status="NEEDS_REVIEW"),
        document(),
        document(),
        document(document_type="form_1099misc"),
    )
    assert collect_sorted_values(chat_status_message(spark, warehouse), "message") == [
        "Your application C1 has been under review.\n\n"
        "Documents received:\n✅ Driver's License\n✅ Form 1099Misc\n\n"
        "Still waiting for:\n⏳ Recent Paystubs (2 most recent)\n⏳ Bank Statement (last 30 days)\n\n"
        "If anything more is needed, we will be in touch within 24 hours."
    ]


def test_redelivered_request_keeps_original_response(spark, given):
    warehouse = given(chat(1, params={"case_id": "C1"}))
    chat_webhook_stream(spark, warehouse)
    write_tables(
        warehouse.base,
        [
            case("C1"),
            chat(1, params={"case_id": "C1"}),
            chat(2, params={"case_id": "C1"}),
        ],
    )
    assert collect_sorted_values(
        chat_webhook_stream(spark, warehouse), "request_id", "answer"
    ) == [(1, "not_found"), (2, "status")]


def test_timeline_uses_queue_state_as_of_request_time(spark, given):
    def make_chat_request(
        request_id: int, hours: int, tag: str = "get_timeline", **params
    ):
        return chat(
            request_id,
            tag=tag,
            received_at=at(hours=hours),
            params={"case_id": "C1", **params},
        )

    history = [
        moved("SUBMITTED", 1),
        *[moved("SUBMITTED", 3, f"other {n}") for n in range(4)],
        moved("APPROVED", 5),
    ]
    requests = [
        make_chat_request(1, 0),
        make_chat_request(2, 1),
        make_chat_request(3, 3),
        make_chat_request(4, 5),
        make_chat_request(5, 3, "escalate_to_human", phone="555"),
    ]
    replies_df = chat_queue_replies(spark, given(*history, *requests))
    assert collect_sorted_values(
        replies_df, "request_id", "case_status", "queue_depth", "due_at", "estimated_at"
    ) == [
        (1, None, 0, None, None),
        (2, "SUBMITTED", 1, at(hours=25), at(hours=2)),
        (3, "SUBMITTED", 5, at(hours=25), at(hours=8)),
        (4, "APPROVED", 4, None, None),
        (5, "SUBMITTED", 5, None, None),
    ]
    assert collect_sorted_values(
        replies_df.filter("request_id IN (3, 5)"), "message"
    ) == [
        "A loan officer will call you about application C1 at 555 within two hours during business hours.",
        "We expect to have reviewed application C1 by 2025-12-31.",
    ]


def test_streaming_queue_replies_match_batch_with_out_of_order_events(spark, given):
    rows = generate_edge_case_rows(seed=11)
    warehouse = given()
    events, chats = (
        [row for row in rows if row.table is table] for table in (AUDIT, CHATS)
    )
    for batch in (events[::2], events[1::2], chats[:40], chats[40:]):
        write_tables(warehouse.base, batch)
        responses = dict(
            collect_sorted_values(
                chat_webhook_stream(spark, warehouse), "request_id", "response"
            )
        )
    for row in run_sql(warehouse.base, get_query_sql(chat_queue_replies)):
        [message] = json.loads(responses[row["request_id"]])["fulfillmentResponse"][
            "messages"
        ]
        assert message["text"]["text"] == [row["message"]]


def test_late_events_and_decisions_do_not_duplicate_notices(spark, given):
    warehouse = given(case("C1"), moved("NEEDS_REVIEW", -2))
    member_status_notices(spark, warehouse)
    rejection = request(route="decision", case_id="C1", body={"status": "REJECTED"})
    write_tables(
        warehouse.base,
        [moved("EXTRACTING", -3), moved("READY_FOR_REVIEW", -1), rejection],
    )
    decision_callback_merge(spark, warehouse)
    assert collect_sorted_values(
        member_status_notices(spark, warehouse), "message"
    ) == ["Your application C1 is under review."]
    assert collect_sorted_values(warehouse.read(DECISION_NOTICES), "message") == [
        "Your application C1 could not be approved."
    ]


def test_daily_notices_account_for_previous_days(spark, given):
    warehouse = given(
        case("C1", member_contact_email=" ", member_contact_phone="555"),
        moved("EXTRACTING", -24),
        moved("NEEDS_REVIEW", -2),
        moved("APPROVED", -1),
    )
    assert collect_sorted_values(
        member_status_notices(spark, warehouse, [at().date()]),
        "channel",
        "address",
        "message",
    ) == [("sms", "555", "Your application C1 has been approved.")]


def test_parses_raw_webhook_calls_into_chat_requests(spark):
    body = {
        "fulfillmentInfo": {"tag": "get_timeline"},
        "sessionInfo": {"session": "s", "parameters": {"case_id": "C1"}},
    }
    calls_df = spark.createDataFrame(
        [(1, at(), json.dumps(body)), (2, at(), "{")],
        "request_id long, received_at timestamp, body string",
    )
    assert collect_sorted_values(
        parse_webhook_calls(calls_df),
        "request_id",
        "session_id",
        "tag",
        "params.case_id",
    ) == [
        (1, "s", "get_timeline", "C1"),
        (2, None, None, None),
    ]
