"""Idempotency tests: rerunning a job after success or any failed write yields the same tables as one clean run."""

from __future__ import annotations

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from caseflow import Warehouse
from caseflow.jobs import (
    corrections,
    effects,
    extraction,
    outreach,
    reading,
    recovery,
    review,
    upkeep,
)
from caseflow.jobs.intake import ISSUED_IDS
from caseflow.plans import get_all_queries
from caseflow.session import run_concurrently
from caseflow.sources.tables import (
    AUDIT,
    CASES,
    CORRECTIONS,
    DOCUMENTS,
    FIELDS,
    MESSAGES,
)
from caseflow.streaming import histories, monitors, validation, worker
from caseflow.streaming.chat import CHAT_EVENTS, CHAT_REPLIES, QUEUE_TRANSITIONS
from tests.building import (
    announcement,
    at,
    case,
    chat,
    document,
    entities,
    event,
    field,
    log,
    message,
    reply,
    request,
)
from tests.comparing import assert_same_rows, collect_rows

APPLICATION = {"member_id": "M-1", "loan_type": "auto", "loan_amount": 5}
REVIEW = {
    "document_id": "D1",
    "field_corrections": [{"field_name": "name", "corrected_value": "y"}],
}
ROWS = [
    case("C1"),
    *[document(f"D{index}") for index in range(1, 7)],
    field(document_id="D4"),
    *[
        event(
            event_type="CASE_CREATED",
            payload={"status": "SUBMITTED"},
            ip_address="192.0.2.1",
        )
        for _ in range(6)
    ],
    *[announcement(f"D{index}") for index in range(1, 5)],
    announcement("D5", topic="dead_letter"),
    message(body="{"),
    reply(entities=entities(0.9, 0.7)),
    *[reply(document_id="D2", outcome="transient") for _ in range(5)],
    *[
        request(route="create", body=APPLICATION, idempotency_key=key)
        for key in ("k", "k", None)
    ],
    *[
        request(route="upload", case_id="C1", content=content)
        for content in (b"A: 1", b"A: 1", b"\xff")
    ],
    request(route="review", case_id="C1", body=REVIEW),
    request(
        route="decision",
        case_id="C1",
        body={"status": "APPROVED"},
        received_at=at(hours=2),
    ),
    *[request(route=route) for route in ("create", "upload", "review", "decision")],
    chat(tag="escalate_to_human"),
    chat(tag="retry_extraction", params={"document_id": "D1"}, received_at=at(days=-1)),
    log(payload="started"),
]
OUTPUT_TABLES_BY_JOB = {
    "case_intake": [ISSUED_IDS, CASES, AUDIT, effects.REFUSED_REQUESTS],
    "document_upload": [DOCUMENTS, MESSAGES, AUDIT, effects.REFUSED_REQUESTS],
    "review_submission": [
        CORRECTIONS,
        corrections.REVIEW_CORRECTIONS,
        FIELDS,
        AUDIT,
        CASES,
        effects.REFUSED_REQUESTS,
        review.REVIEWS,
    ],
    "decision_callback_merge": [
        review.DECISIONS,
        review.DECISION_NOTICES,
        AUDIT,
        CASES,
        effects.REFUSED_REQUESTS,
    ],
    "extraction_worker_stream": [
        recovery.DEAD_LETTERS,
        worker.OUTCOMES,
        AUDIT,
        CASES,
        FIELDS,
        DOCUMENTS,
        worker.COMPLETIONS,
        worker.RESULTS,
    ],
    "extraction_field_rows": [FIELDS],
    "extraction_retry_schedule": [extraction.EXHAUSTED_DOCUMENTS],
    "document_reextraction": [FIELDS, extraction.FIELD_VERSIONS, DOCUMENTS],
    "case_status_merge": [AUDIT, CASES],
    "dead_letter_replay": [recovery.HANDLED_DEAD_LETTERS, MESSAGES],
    "stuck_document_requeue": [MESSAGES],
    "text_field_extraction": [reading.UNREADABLE_UPLOADS],
    "current_fields_view": [corrections.REVIEW_CORRECTIONS],
    "callback_tickets": [outreach.TICKETS],
    "member_status_notices": [outreach.STATUS_NOTICES],
    "service_log_ingest": [upkeep.PARSED_LOGS],
    "chat_webhook_stream": [CHAT_EVENTS, QUEUE_TRANSITIONS, CHAT_REPLIES],
    "upload_message_validation_stream": [
        validation.PARSED_MESSAGES,
        validation.FAULTY_MESSAGES,
        validation.DELIVERIES,
    ],
    "case_state_stream": [histories.STATUS_EVENTS, histories.CASE_STATES],
    "extraction_deadline_stream": [
        histories.UPLOAD_EVENTS,
        histories.SUCCESSFUL_REPLIES,
        histories.DEADLINES,
    ],
    "same_ip_alert_stream": [
        monitors.SAME_IP_ALERTS.history,
        monitors.SAME_IP_ALERTS.result,
    ],
    "quota_usage_stream": [monitors.QUOTA_USAGE],
}


class SimulatedFailure(Exception):
    pass


class FailingWarehouse(Warehouse):
    """Warehouse that raises `SimulatedFailure` on appends and updates to ``fatal_table``; other writes succeed."""

    def __init__(self, warehouse: Warehouse, fatal_table):
        super().__init__(warehouse.spark, warehouse.folder.path, warehouse.base)
        self.fatal_table = fatal_table

    def append(self, table, df):
        if table == self.fatal_table:
            raise SimulatedFailure("stopped on purpose")
        super().append(table, df)

    def update(self, table, df):
        if table == self.fatal_table:
            raise SimulatedFailure("stopped on purpose")
        super().update(table, df)


@pytest.mark.parametrize("name", OUTPUT_TABLES_BY_JOB)
def test_job_is_idempotent_and_recovers_from_any_write_failure(spark, given, name):
    job = get_all_queries()[name]
    tables = OUTPUT_TABLES_BY_JOB[name]
    baseline_warehouse = given(*ROWS)
    job(spark, baseline_warehouse)
    expected = {table: collect_rows(baseline_warehouse.read(table)) for table in tables}
    assert all(expected.values())

    def assert_rerun_matches_baseline(warehouse: Warehouse) -> None:
        job(spark, warehouse)
        for table in tables:
            assert_same_rows(collect_rows(warehouse.read(table)), expected[table])

    def inject_failure_and_rerun(warehouse: Warehouse, fatal_table) -> None:
        with pytest.raises(
            (SimulatedFailure, StreamingQueryException), match="stopped on purpose"
        ):
            job(spark, FailingWarehouse(warehouse, fatal_table))
        assert_rerun_matches_baseline(warehouse)

    failure_scenarios = [
        partial(inject_failure_and_rerun, given(*ROWS), table) for table in tables
    ]
    run_concurrently(
        spark,
        partial(assert_rerun_matches_baseline, baseline_warehouse),
        *failure_scenarios,
    )
