"""Integration tests for how applications, uploads, reviews and decisions update the warehouse tables."""

from __future__ import annotations

import json
from decimal import Decimal
from pathlib import Path

from caseflow.jobs.corrections import UNMATCHED_CORRECTIONS
from caseflow.jobs.effects import REFUSED_REQUESTS
from caseflow.jobs.extraction import PENDING_RETRIES
from caseflow.jobs.review import DECISION_NOTICES
from caseflow.operators.applicants import build_case_details
from caseflow.plans import (
    cases,
    extraction,
    intake,
    quality,
    review,
    get_query_sql,
    storage,
)
from caseflow.plans.audit import audit_completeness, audit_trail, illegal_status_moves
from caseflow.sources.tables import (
    AUDIT,
    CASES,
    CORRECTIONS,
    DOCUMENTS,
    FIELDS,
    MESSAGES,
    RECORD_TABLES,
    REQUESTS,
)
from tests.awkward import generate_edge_case_rows
from tests.building import (
    announcement,
    at,
    case,
    chat,
    correction,
    document,
    entities,
    event,
    field,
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

APPLICATION = {"member_id": "M-1", "loan_type": "mortgage", "loan_amount": 250000}


def read_folder_contents(folder: str) -> dict[str, bytes]:
    return {
        str(path.relative_to(folder)): path.read_bytes()
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def test_text_uploads_are_extracted_in_same_run_while_images_await_response(
    spark, given
):
    def make_upload(content: bytes, document_type: str):
        return request(
            route="upload",
            case_id="CU-2025-00001",
            content=content,
            document_type=document_type,
            received_at=at(hours=2),
        )

    warehouse = given(
        request(route="create", body=APPLICATION),
        make_upload(b"Full Name: Al Oak", "passport"),
        make_upload(b"\xff", "paystub"),
    )
    # Use a file name with characters that are special in paths and glob patterns.
    [file] = Path(warehouse.base, "api_requests.parquet").iterdir()
    file.rename(file.with_name("day 1+[a].parquet"))
    result_df = intake.case_lifecycle_run(spark, warehouse)
    assert collect_sorted_values(
        result_df, "status", "documents", "fields", "consistent"
    ) == [("READY_FOR_REVIEW", 2, 1, True)]
    assert collect_sorted_values(warehouse.read(DOCUMENTS), "status") == [
        "EXTRACTED",
        "EXTRACTING",
    ]
    assert collect_sorted_values(
        cases.case_detail_view(spark, warehouse), "full_name"
    ) == ["Al Oak"]


def test_lifecycle_enforces_valid_transitions_and_notifies_only_on_applied_decisions(
    spark, given
):
    statuses = {
        "decided": "APPROVED",
        "unreviewed": "NEEDS_REVIEW",
        "ready": "READY_FOR_DECISION",
    }
    warehouse = given(
        *[case(case_id, status=status) for case_id, status in statuses.items()],
        *[
            event(
                case_id=case_id,
                event_type="CASE_CREATED",
                payload={"status": statuses[case_id]},
            )
            for case_id in statuses
        ],
        *[
            request(route="decision", case_id=case_id, body={"status": "REJECTED"})
            for case_id in statuses
        ],
        request(route="upload", case_id="decided", content=b"A: 1"),
        request(route="review", case_id="decided", body={}),
    )
    assert collect_sorted_values(
        intake.case_lifecycle_run(spark, warehouse),
        "case_id",
        "status",
        "fields",
        "consistent",
    ) == [
        ("decided", "APPROVED", 1, True),
        ("ready", "REJECTED", 0, True),
        ("unreviewed", "NEEDS_REVIEW", 0, True),
    ]
    assert illegal_status_moves(spark, warehouse).isEmpty()
    assert collect_sorted_values(warehouse.read(REFUSED_REQUESTS), "case_id") == [
        "decided",
        "unreviewed",
    ]
    assert collect_sorted_values(warehouse.read(DECISION_NOTICES), "case_id") == [
        "ready"
    ]


def test_lifecycle_handles_edge_cases_and_is_idempotent(spark, given):
    warehouse = given(*generate_edge_case_rows(seed=13))
    first_run_rows = collect_rows(intake.case_lifecycle_run(spark, warehouse))
    stored_rows = {
        table: collect_rows(warehouse.read(table))
        for table in (*RECORD_TABLES, MESSAGES)
    }
    input_rows = {
        table: run_sql(warehouse.base, f"FROM {table.name}") for table in RECORD_TABLES
    }

    def count_inserted(table) -> int:
        key_col = table.columns[0]
        return len(
            {row[key_col] for row in stored_rows[table]}
            - {row[key_col] for row in input_rows[table]}
        )

    def count_expected(query, condition: str) -> int:
        return len(
            run_sql(warehouse.base, f"FROM ({get_query_sql(query)}) WHERE {condition}")
        )

    assert (
        count_inserted(CASES) == count_expected(intake.case_id_assignment, "is_new") > 0
    )
    assert (
        count_inserted(DOCUMENTS)
        == count_expected(intake.document_upload, "upload_status = 'success'")
        > 0
    )
    assert (
        count_inserted(CORRECTIONS)
        == count_expected(review.review_submission, "position >= 0")
        > 0
    )

    write_tables(
        warehouse.base,
        [row for row in generate_edge_case_rows(seed=13) if row.table is REQUESTS],
    )
    assert_same_rows(
        collect_rows(intake.case_lifecycle_run(spark, warehouse)), first_run_rows
    )
    for table, rows in stored_rows.items():
        assert_same_rows(collect_rows(warehouse.read(table)), rows)
        assert warehouse.read(table).filter(table.first_missing().isNotNull()).isEmpty()


def test_intake_stores_case_audit_event_and_rejected_request(spark, given):
    body = {**APPLICATION, "metadata": {"source": "mobile", "vehicle_year": 2020}}
    warehouse = given(
        request(
            1,
            route="create",
            body=body,
            forwarded_for="192.0.2.9",
            remote_addr="192.0.2.1",
            user_agent="app",
        ),
        request(2, route="create", body={"member_id": "M-2", "loan_type": "auto"}),
    )
    intake.case_intake(spark, warehouse)
    [stored_case] = collect_rows(warehouse.read(CASES))
    assert (stored_case["source_channel"], json.loads(stored_case["metadata"])) == (
        "mobile",
        body["metadata"],
    )
    assert collect_sorted_values(
        warehouse.read(AUDIT), "actor", "ip_address", "user_agent"
    ) == [("M-1", "192.0.2.9", "app")]
    assert collect_sorted_values(warehouse.read(REFUSED_REQUESTS), "error", "body") == [
        (
            "Missing required field: loan_amount",
            '{"member_id": "M-2", "loan_type": "auto"}',
        )
    ]


def test_scheduled_run_filters_requests_by_day(spark, given):
    warehouse = given(
        *[
            request(
                days_ago,
                route="create",
                body=APPLICATION,
                received_at=at(days=-days_ago),
            )
            for days_ago in range(3)
        ]
    )
    assert collect_sorted_values(
        intake.case_intake(spark, warehouse, days=[at().date(), at(days=-2).date()]),
        "request_id",
    ) == [0, 2]


def test_loan_amounts_are_parsed_with_exact_decimal_rounding(spark, given):
    max_amount = "9" * 29 + "." + "9" * 9
    expected_amounts = {
        max_amount + "4": Decimal(max_amount),
        max_amount + "5": None,
        "0.12345678949999999999999999999999999999999999": Decimal("0.123456789"),
        '"-0.0000000005"': Decimal("-0.000000001"),
        "2.5e3": Decimal(2500),
        "1e-999999999": Decimal(0),
        "1e999999999": None,
        "true": None,
        '"12\\n"': None,
    }
    bodies = [
        f'{{"member_id": "M-1", "loan_type": "auto", "loan_amount": {amount}}}'
        for amount in expected_amounts
    ]
    responses_df = intake.case_intake(
        spark,
        given(
            *[
                request(index, route="create", body=body)
                for index, body in enumerate(bodies)
            ]
        ),
    )
    assert collect_sorted_values(responses_df, "request_id", "loan_amount") == list(
        enumerate(expected_amounts.values())
    )


def test_case_id_sequence_and_idempotency_keys_persist_across_runs(spark, given):
    def make_application(request_id: int, hours: int, key: str | None = None):
        return request(
            request_id,
            route="create",
            body=APPLICATION,
            received_at=at(hours=hours),
            idempotency_key=key,
        )

    warehouse = given(
        case("CU-2025-99998"), make_application(1, 2, "key"), make_application(2, 3)
    )
    intake.case_id_assignment(spark, warehouse)
    write_tables(
        warehouse.base,
        [
            make_application(3, 1, "key"),
            make_application(4, 1),
            make_application(5, 40),
        ],
    )
    assert collect_sorted_values(
        intake.case_id_assignment(spark, warehouse), "request_id", "case_id", "is_new"
    ) == [
        (1, "CU-2025-99999", True),
        (2, "CU-2025-100000", True),
        (3, "CU-2025-99999", False),
        (4, "CU-2025-100001", True),
        (5, "CU-2026-00001", True),
    ]


def test_duplicate_uploads_are_stored_and_published_once(spark, given):
    def make_upload(request_id: int, hours: int):
        return request(
            request_id,
            route="upload",
            case_id="C1",
            content=b"\x00\xff",
            file_name="a.gz",
            received_at=at(hours=hours),
        )

    warehouse = given(case("C1"), make_upload(1, 2), make_upload(2, 3))
    intake.document_upload(spark, warehouse)
    write_tables(warehouse.base, [make_upload(3, 1)])
    responses_df = intake.document_upload(spark, warehouse)
    [stored_document] = collect_rows(warehouse.read(DOCUMENTS))
    assert collect_sorted_values(responses_df, "request_id", "upload_status") == [
        (1, "success"),
        (2, "duplicate"),
        (3, "duplicate"),
    ]
    assert set(collect_sorted_values(responses_df, "document_id")) == {
        stored_document["document_id"]
    }
    path = f"cases/C1/{stored_document['document_id']}.gz"
    assert read_folder_contents(f"{warehouse.folder.path}/files") == {path: b"\x00\xff"}
    [message_body] = collect_sorted_values(warehouse.read(MESSAGES), "body")
    assert (
        json.loads(message_body)["gcs_uri"]
        == stored_document["gcs_uri"]
        == f"gs://documents.example/{path}"
    )


def test_upload_prevents_path_traversal(spark, given):
    # Synthetic malicious case IDs.
    case_ids = ["../../outside", "..", "_hidden", "a/b*c d%41", ""]
    uploads = [
        request(route="upload", case_id=case_id, content=b"x", file_name="x./etc/name")
        for case_id in case_ids
    ]
    warehouse = given(*map(case, case_ids), *uploads)
    intake.document_upload(spark, warehouse)
    assert [
        path.count("/")
        for path in read_folder_contents(f"{warehouse.folder.path}/files/cases")
    ] == [1] * len(case_ids)
    files_df = storage.check_document_files(spark, warehouse)
    assert collect_sorted_values(files_df, "case_id", "extension", "registered") == [
        (case_id, "/etc/name", True) for case_id in sorted(case_ids)
    ]


def test_upload_preserves_long_names_and_rejects_names_over_storage_limit(spark, given):
    valid_uploads = [("é" * 17, "txt"), ("é" * 100, "~" + "x." * 100 + "y" * 250)]
    uploads = [*valid_uploads, ("é" * 200, "txt")]
    warehouse = given(
        *[case(case_id) for case_id, _ in uploads],
        *[
            request(
                route="upload",
                case_id=case_id,
                content=b"A: 1",
                file_name=f"a.{suffix}",
            )
            for case_id, suffix in uploads
        ],
    )
    assert collect_sorted_values(
        intake.document_upload(spark, warehouse), "upload_status"
    ) == ["name_too_long", *["success"] * 2]
    files_df = storage.check_document_files(spark, warehouse)
    assert collect_sorted_values(files_df, "case_id", "extension", "registered") == [
        (case_id, suffix.rpartition(".")[2], True) for case_id, suffix in valid_uploads
    ]
    assert collect_sorted_values(
        warehouse.read(REFUSED_REQUESTS), "error", "content"
    ) == [("name_too_long", b"A: 1")]
    assert (
        collect_sorted_values(
            extraction.extraction_worker_stream(spark, warehouse), "result"
        )
        == ["EXTRACTED"] * 2
    )


def test_empty_upload_is_stored_and_included_in_file_scan(spark, given):
    warehouse = given(
        case("C1"),
        request(route="upload", case_id="C1", content=b""),
        document(file_size_bytes=0),
    )
    intake.document_upload(spark, warehouse)
    files_df = storage.check_document_files(spark, warehouse)
    assert collect_sorted_values(files_df, "case_id", "size_bytes", "registered") == [
        ("C1", 0, True)
    ]


def test_upload_accepts_staged_file_uri(spark, given):
    def make_staged_upload(file_name: str):
        body = {
            "gcs_uri": f"gs://documents.example/incoming/{file_name}",
            "document_type": "paystub",
        }
        return request(route="upload", case_id="C1", body=body)

    warehouse = given(
        case("C1"), make_staged_upload("pay slip.png"), make_staged_upload("absent.png")
    )
    staged_path = Path(warehouse.folder.path, "files/incoming/pay slip.png")
    staged_path.parent.mkdir(parents=True)
    staged_path.write_bytes(b"bytes")
    responses_df = intake.document_upload(spark, warehouse)
    assert collect_sorted_values(
        responses_df, "upload_status", "document_type", "extension", "file_size_bytes"
    ) == [
        ("no_file", None, None, None),
        ("success", "paystub", "png", 5),
    ]


def test_late_arriving_older_decision_does_not_update_case_or_notice(spark, given):
    def make_decision(status: str, hours: int):
        return request(
            route="decision",
            case_id="C1",
            body={"status": status},
            received_at=at(hours=hours),
        )

    warehouse = given(
        case("C1", member_contact_email="al@mail.example", metadata="{}"),
        make_decision("APPROVED", 2),
    )
    review.decision_callback_merge(spark, warehouse)
    write_tables(warehouse.base, [make_decision("REJECTED", 1)])
    assert collect_sorted_values(
        review.decision_callback_merge(spark, warehouse), "status", "conflicting"
    ) == [("APPROVED", True)]
    assert collect_sorted_values(
        warehouse.read(CASES), "status", "updated_at", "metadata"
    ) == [("APPROVED", at(hours=2), "{}")]
    assert collect_sorted_values(
        warehouse.read(DECISION_NOTICES), "status", "notify_email"
    ) == [("APPROVED", "al@mail.example")]


def test_unmatched_corrections_are_quarantined(spark, given):
    warehouse = given(
        field("F1"),
        correction("fits"),
        correction("by id", extraction_id="F9"),
        correction("by name", field_name="?"),
    )
    review.corrected_fields_merge(spark, warehouse)
    assert collect_sorted_values(
        warehouse.saved(UNMATCHED_CORRECTIONS), "correction_id"
    ) == ["by id", "by name"]


def test_reports_use_only_latest_extraction_per_document(spark, given):
    warehouse = given(
        *[
            row
            for document_id in ("D1", "D2", "D3")
            for row in (document(document_id), field(document_id=document_id))
        ],
        *[
            chat(
                tag="retry_extraction",
                params={"document_id": document_id},
                received_at=at(hours=-3),
            )
            for document_id in ("D1", "D2")
        ],
        reply(document_id="D1", entities=entities(1.0, 1.0)),
        reply(document_id="D2", entities=[]),
    )
    extraction.document_reextraction(spark, warehouse)
    assert warehouse.read(FIELDS).count() == 5
    assert collect_sorted_values(
        quality.document_extraction_summary(spark, warehouse),
        "document_id",
        "fields_extracted",
        "status",
    ) == [
        ("D1", 2, "EXTRACTED"),
        ("D2", 0, "NEEDS_REVIEW"),
        ("D3", 1, "UPLOADED"),
    ]


def test_retries_use_capped_exponential_backoff(spark, given):
    warehouse = given(*[reply(outcome="transient") for _ in range(8)])
    schedule_df = extraction.extraction_retry_schedule(spark, warehouse, max_attempts=9)
    assert collect_sorted_values(schedule_df, "wait_seconds") == [
        10,
        20,
        40,
        80,
        160,
        320,
        600,
        600,
    ]
    assert collect_sorted_values(
        warehouse.saved(PENDING_RETRIES), "attempt", "next_attempt_at"
    ) == [(8, at(hours=-2, seconds=600))]


def test_dead_letter_replay_batches_messages_and_preserves_body_and_order(spark, given):
    dead_letters = [
        announcement(f"D{i}", topic="dead_letter") for i in (3, 7, 0, 1, 6, 5, 4, 2)
    ]
    warehouse = given(*dead_letters[:5])
    assert collect_sorted_values(
        extraction.dead_letter_replay(spark, warehouse, batch_size=2), "batch_number"
    ) == [1, 1, 2, 2, 3]
    write_tables(warehouse.base, dead_letters[5:])
    extraction.dead_letter_replay(spark, warehouse)
    replayed_df = (
        warehouse.read(MESSAGES)
        .filter("topic = 'uploaded'")
        .orderBy("published_at", "message_id")
    )
    assert [row["body"] for row in collect_rows(replayed_df)] == [
        message.values["body"] for message in dead_letters
    ]


def test_case_details_support_lookup_by_id(spark, given):
    warehouse = given(
        case("C1"), case("C2"), document("D1"), field(case_id="filed elsewhere")
    )
    source_dfs = [warehouse.read(table) for table in (CASES, DOCUMENTS, FIELDS)]
    for requested_ids in (
        ["C1", "C9"],
        spark.createDataFrame([("C1",), ("C1",), ("C9",)], "case_id string"),
    ):
        details = collect_by_key(
            build_case_details(*source_dfs, requested_ids), "case_id"
        )
        assert {case_id: row["found"] for case_id, row in details.items()} == {
            "C1": True,
            "C9": False,
        }
        assert details["C1"]["documents"][0]["fields_extracted"] == 1
