"""Tests that streaming results match batch results regardless of arrival order, batching and restarts."""

from __future__ import annotations

import json
import time
from datetime import timedelta
from pathlib import Path

import pytest

from caseflow import Warehouse
from caseflow.jobs.intake import DEFAULT_BUCKET
from caseflow.jobs.recovery import DEAD_LETTERS
from caseflow.operators.routing import Quota
from caseflow.plans import get_all_queries, get_query_sql
from caseflow.plans.audit import case_state_stream
from caseflow.plans.cases import case_summary_refresh_stream
from caseflow.plans.extraction import (
    dead_letter_replay,
    extraction_deadline_stream,
    extraction_worker_stream,
)
from caseflow.plans.intake import document_upload
from caseflow.plans.review import review_submission
from caseflow.plans.security import same_ip_alert_stream
from caseflow.sources.tables import CASES, DOCUMENTS, FIELDS, MESSAGES
from caseflow.streaming.feeds import parse_kafka_messages, start_feed
from caseflow.streaming.histories import get_overdue_messages
from caseflow.streaming.summary import case_summary, start_case_summary
from caseflow.streaming.worker import COMPLETIONS, ExtractionWorker
from tests.awkward import generate_edge_case_rows
from tests.building import (
    announcement,
    at,
    case,
    document,
    entities,
    event,
    field,
    message,
    reply,
    request,
    write_tables,
)
from tests.comparing import (
    assert_same_rows,
    collect_by_key,
    collect_rows,
    run_sql,
    collect_sorted_values,
)

STREAMS = [
    name
    for name in get_all_queries()
    if name.endswith("_stream")
    and name not in ("chat_webhook_stream", "extraction_worker_stream")
]


def wait_for_streams(streaming_query) -> None:
    """Wait twice, as a trigger that listed files just before a new one arrived can end the first wait early."""
    streaming_query.processAllAvailable()
    streaming_query.processAllAvailable()


def run_in_batches(warehouse: Warehouse, query, rows, num_batches=3):
    for batch_index in range(num_batches):
        write_tables(warehouse.base, rows[batch_index::num_batches])
        result_df = query(warehouse.spark, warehouse)
    return result_df


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_with_out_of_order_input_and_restarts(given, name):
    query = get_all_queries()[name]
    warehouse = given()
    result_df = run_in_batches(warehouse, query, generate_edge_case_rows(seed=11))
    expected = run_sql(warehouse.base, get_query_sql(query))
    assert expected
    assert_same_rows(collect_rows(result_df), expected)


def test_worker_incremental_output_matches_single_batch(spark, given):
    rows = generate_edge_case_rows(seed=11)
    batch_warehouse = given(*rows)
    incremental_warehouse = given(*[row for row in rows if row.table != MESSAGES])
    extraction_worker_stream(spark, batch_warehouse)
    result_df = run_in_batches(
        incremental_warehouse,
        extraction_worker_stream,
        [row for row in rows if row.table == MESSAGES],
    )
    assert_same_rows(
        collect_rows(result_df),
        run_sql(batch_warehouse.base, get_query_sql(extraction_worker_stream)),
    )
    for table in (CASES, DOCUMENTS, COMPLETIONS):
        assert_same_rows(
            collect_rows(incremental_warehouse.read(table)),
            collect_rows(batch_warehouse.read(table)),
        )
    assert collect_sorted_values(
        incremental_warehouse.read(FIELDS), "extraction_id"
    ) == collect_sorted_values(batch_warehouse.read(FIELDS), "extraction_id")


def test_worker_handles_all_extraction_outcomes(spark, given):
    warehouse = given(
        case("C1"),
        *[
            row
            for document_id in ("good", "weak", "done", "bad", "dead", "slow")
            for row in (document(document_id), announcement(document_id))
        ],
        message(body="[]"),
        field(document_id="done"),
        reply(document_id="good", entities=entities(0.8, 0.9), replied_at=at(hours=-2)),
        reply(document_id="weak", entities=None, replied_at=at(hours=-1)),
        reply(document_id="bad", outcome="permanent"),
        *[
            reply(
                document_id="dead", outcome="transient", error_message=f"try {attempt}"
            )
            for attempt in range(1, 7)
        ],
        reply(document_id="slow", outcome="transient"),
    )
    results_df = extraction_worker_stream(spark, warehouse)
    assert collect_sorted_values(
        results_df, "document_id", "result", "attempts", "avg_confidence"
    ) == [
        ("bad", "FAILED", 1, None),
        ("dead", "DEAD_LETTER", 5, None),
        ("done", "SKIPPED", 0, None),
        ("good", "EXTRACTED", 1, 0.85),
        ("slow", "EXTRACTING", 1, None),
        ("weak", "NEEDS_REVIEW", 1, 0.0),
    ]
    assert dict(
        collect_sorted_values(warehouse.read(DOCUMENTS), "document_id", "status")
    ) == {
        "bad": "FAILED",
        "dead": "FAILED",
        "done": "UPLOADED",
        "good": "EXTRACTED",
        "slow": "EXTRACTING",
        "weak": "NEEDS_REVIEW",
    }
    assert collect_sorted_values(warehouse.read(CASES), "status", "updated_at") == [
        ("NEEDS_REVIEW", at(hours=-1))
    ]
    assert collect_sorted_values(warehouse.read(FIELDS), "document_id") == [
        "done",
        "good",
        "good",
    ]
    assert collect_sorted_values(warehouse.read(DEAD_LETTERS), "error", "attempts") == [
        ("malformed", 0),
        ("try 5", 5),
    ]
    assert json.loads(
        collect_by_key(warehouse.read(COMPLETIONS), "document_id")["good"]["body"]
    ) == {
        "case_id": "C1",
        "document_id": "good",
        "extraction_status": "success",
        "fields_extracted": 2,
        "avg_confidence": 0.85,
        "needs_review": False,
        "timestamp": "2025-12-30T16:00:00.000000Z",
    }


def test_pending_document_completes_when_reply_arrives(spark, given):
    warehouse = given(announcement("D1"), reply(outcome="transient"))
    assert collect_sorted_values(
        extraction_worker_stream(spark, warehouse), "result"
    ) == ["EXTRACTING"]
    write_tables(warehouse.base, [reply(entities=entities(0.9), replied_at=at())])
    assert collect_sorted_values(
        extraction_worker_stream(spark, warehouse, threshold=0.95), "result", "attempts"
    ) == [("NEEDS_REVIEW", 2)]


def test_dead_letter_is_retried_only_after_replay(spark, given):
    warehouse = given(
        document("D1"),
        announcement("D1"),
        *[reply(outcome="transient") for _ in range(5)],
    )
    extraction_worker_stream(spark, warehouse)
    write_tables(
        warehouse.base,
        [
            announcement("D1", published_at=at(hours=-1)),
            reply(entities=entities(1.0), replied_at=at(hours=1)),
        ],
    )
    assert collect_sorted_values(
        extraction_worker_stream(spark, warehouse), "result"
    ) == ["DEAD_LETTER"]
    assert collect_sorted_values(dead_letter_replay(spark, warehouse), "action") == [
        "republish"
    ]
    assert collect_sorted_values(
        extraction_worker_stream(spark, warehouse), "result", "attempts"
    ) == [("EXTRACTED", 1)]
    assert collect_sorted_values(warehouse.read(DOCUMENTS), "status") == ["EXTRACTED"]


def test_worker_retries_model_call_after_backoff(spark, given):
    def timeout_model(content: bytes, mime_type: str, processor: str):
        raise TimeoutError("busy")

    def recovered_model(content: bytes, mime_type: str, processor: str):
        return [{"entity_type": "net_pay", "mention_text": "5", "confidence": 1.0}]

    def make_upload_request(case_id: str, days: int):
        return request(
            route="upload",
            case_id=case_id,
            content=b"\xff\xd8",
            received_at=at(days=days),
        )

    warehouse = given(
        case("due"),
        case("not due"),
        make_upload_request("due", -365),
        make_upload_request("not due", 36500),
    )
    document_upload(spark, warehouse)
    for model in (timeout_model, recovered_model):
        worker = ExtractionWorker(warehouse, model=model, quota=None)
        worker.start().awaitTermination()
    assert collect_sorted_values(worker.results(), "case_id", "result", "attempts") == [
        ("due", "EXTRACTED", 2),
        ("not due", "EXTRACTING", 1),
    ]
    assert collect_sorted_values(
        warehouse.read(FIELDS), "field_name", "value", "extracted_at"
    ) == [("net_pay", "5", at(days=-365, seconds=10, microseconds=1))]


def test_worker_does_not_read_files_outside_document_root(spark, given):
    # Synthetic malicious paths, including a path traversal attempt.
    paths = {
        "gone": "cases/C1/gone.txt",
        "upward": "cases/../secret",
        "beside": "secret",
    }
    bodies = [
        {
            "case_id": "C1",
            "document_id": document_id,
            "gcs_uri": f"{DEFAULT_BUCKET}/{paths[document_id]}",
        }
        for document_id in paths
    ]
    warehouse = given(*[message(body=body) for body in bodies])
    Path(warehouse.folder.path, "files/cases").mkdir(parents=True)
    Path(warehouse.folder.path, "files/secret").write_text("Secret: 1")
    results_df = extraction_worker_stream(spark, warehouse)
    assert collect_sorted_values(results_df, "document_id", "result", "attempts") == [
        ("beside", "EXTRACTING", 0),
        ("gone", "FAILED", 1),
        ("upward", "EXTRACTING", 0),
    ]


def test_worker_rate_limits_model_calls(spark, given):
    def timestamp_model(content: bytes, mime_type: str, processor: str):
        return [{"entity_type": "called_at", "confidence": time.time()}]

    warehouse = given(
        case("C1"),
        *[
            request(route="upload", case_id="C1", content=bytes([255, n]))
            for n in range(3)
        ],
    )
    document_upload(spark, warehouse)
    ExtractionWorker(
        warehouse, model=timestamp_model, quota=Quota(2, 60, timedelta(seconds=20))
    ).start().awaitTermination()
    _, second_call_time, third_call_time = collect_sorted_values(
        warehouse.read(FIELDS), "confidence"
    )
    assert third_call_time - second_call_time >= 20


def test_worker_skips_extracted_documents_regardless_of_age_or_writer(spark, given):
    replies = [
        reply(document_id=document_id, entities=entities(1.0))
        for document_id in ("ancient", "meanwhile")
    ]
    warehouse = given(
        announcement("ancient"),
        field(document_id="ancient", extracted_at=at(days=-2500)),
        *replies,
    )
    extraction_worker_stream(spark, warehouse)
    write_tables(
        warehouse.base, [field(document_id="meanwhile"), announcement("meanwhile")]
    )
    assert collect_sorted_values(
        extraction_worker_stream(spark, warehouse), "result"
    ) == ["SKIPPED", "SKIPPED"]


def test_parses_kafka_records_into_upload_messages(spark, given):
    # Synthetic records; the second body is not valid UTF-8.
    body = announcement("D1").values["body"].encode()
    records = [
        ("uploads", 0, 7, at(), body),
        ("uploads", 1, 7, at(), b"\xff"),
        ("failures", 0, 7, at(), body),
    ]
    schema = (
        "topic string, partition int, offset bigint, timestamp timestamp, value binary"
    )
    warehouse = given()
    spark.createDataFrame(records, schema).write.parquet(f"{warehouse.base}/broker")
    stream_df = spark.readStream.schema(schema).parquet(f"{warehouse.base}/broker")
    start_feed(
        warehouse, MESSAGES, parse_kafka_messages(stream_df, "failures")
    ).awaitTermination()
    assert len(collect_by_key(warehouse.read(MESSAGES), "message_id")) == 3
    validated_df = get_all_queries()["upload_message_validation_stream"](
        spark, warehouse
    )
    assert collect_sorted_values(validated_df, "problem", "document_id") == [
        (None, "D1"),
        ("malformed", None),
    ]


def test_late_event_resolves_invalid_status_transition(spark, given):
    def make_status_event(status: str, minute: int):
        return event(
            event_type="STATUS_CHANGED",
            payload={"status": status},
            timestamp=at(minutes=minute),
        )

    warehouse = given(
        make_status_event("SUBMITTED", 1), make_status_event("NEEDS_REVIEW", 3)
    )
    assert collect_sorted_values(
        case_state_stream(spark, warehouse), "status", "illegal_moves"
    ) == [("NEEDS_REVIEW", 1)]
    write_tables(warehouse.base, [make_status_event("EXTRACTING", 2)])
    assert collect_sorted_values(
        case_state_stream(spark, warehouse), "status", "illegal_moves"
    ) == [("NEEDS_REVIEW", 0)]


def test_late_reply_after_midnight_clears_overdue_message(spark, given):
    warehouse = given(announcement("D1", published_at=at(hours=6, seconds=-1)))
    extraction_deadline_stream(spark, warehouse)
    assert collect_sorted_values(get_overdue_messages(warehouse), "document_id") == [
        "D1"
    ]
    write_tables(warehouse.base, [reply(replied_at=at(hours=6, seconds=299))])
    assert collect_sorted_values(
        extraction_deadline_stream(spark, warehouse), "delay_ms"
    ) == [300_000]
    assert get_overdue_messages(warehouse).isEmpty()


def test_same_ip_burst_raises_alerts_regardless_of_lateness(spark, given):
    def make_burst_events(ip_address: str, days: int):
        return [
            event(
                event_type="CASE_CREATED",
                ip_address=ip_address,
                timestamp=at(days=days),
            )
            for _ in range(6)
        ]

    warehouse = given(*make_burst_events("first", 0))
    same_ip_alert_stream(spark, warehouse)
    write_tables(warehouse.base, make_burst_events("late", -3000))
    assert (
        collect_sorted_values(same_ip_alert_stream(spark, warehouse), "ip_address")
        == ["first"] * 12 + ["late"] * 12
    )


def test_running_stream_processes_new_files(given):
    warehouse = given(case("C1"))
    streaming_query = start_case_summary(warehouse, every="100 milliseconds")
    try:
        wait_for_streams(streaming_query)
        write_tables(warehouse.base, [case("C1"), case("C2")])
        wait_for_streams(streaming_query)
    finally:
        streaming_query.stop()
    assert collect_sorted_values(case_summary(warehouse), "case_count") == [2]


def test_new_reply_triggers_running_worker(given):
    worker = ExtractionWorker(given(announcement("D1")))
    streaming_query = worker.start(every="100 milliseconds")
    try:
        wait_for_streams(streaming_query)
        assert collect_sorted_values(worker.results(), "result") == ["EXTRACTING"]
        write_tables(worker.warehouse.base, [reply(entities=entities(0.9))])
        wait_for_streams(streaming_query)
    finally:
        streaming_query.stop()
    assert collect_sorted_values(worker.results(), "result") == ["EXTRACTED"]


def test_summary_reflects_status_changes(spark, given):
    warehouse = given(
        case("C1"),
        case("C2", created_at=at(days=-9)),
        request(route="review", case_id="C1", body={}),
    )
    case_summary_refresh_stream(spark, warehouse)
    review_submission(spark, warehouse)
    summary_df = case_summary_refresh_stream(spark, warehouse)
    assert collect_sorted_values(summary_df, "status", "case_count") == [
        ("READY_FOR_DECISION", 1),
        ("SUBMITTED", 1),
    ]


def test_window_spanning_midnight_keeps_count_when_one_day_is_recomputed(spark, given):
    def make_application_events(count: int, **offset):
        return [
            event(event_type="CASE_CREATED", ip_address="a", timestamp=at(**offset))
            for _ in range(count)
        ]

    warehouse = given(*make_application_events(6, hours=6, minutes=-1))
    for new_events in (
        [],
        make_application_events(6, hours=6),
        make_application_events(1, hours=12),
    ):
        write_tables(warehouse.base, new_events)
        alerts_df = same_ip_alert_stream(spark, warehouse)
    assert collect_sorted_values(alerts_df, "case_count") == [6, 6] + [12] * 11
