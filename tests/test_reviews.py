"""Tests that reviews and decisions propagate to stored cases, current fields, the worklist and the audit log."""

from __future__ import annotations

from pathlib import Path

import pytest

from caseflow import Warehouse
from caseflow.jobs.corrections import REVIEW_CORRECTIONS
from caseflow.jobs.review import DECISION_NOTICES, REVIEWS
from caseflow.plans import extraction, review
from caseflow.sources.tables import AUDIT, CASES
from tests.building import (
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
from tests.comparing import collect_rows, collect_sorted_values

parametrize_stored_times = pytest.mark.parametrize(
    "hours", [0, 1, 2], ids=["earlier", "equal", "later"]
)


def make_review_request(
    request_id: int, corrected_value: str | None, field_name: str = "name", **overrides
):
    body = {
        "document_id": "D1",
        "field_corrections": [
            {"field_name": field_name, "corrected_value": corrected_value}
        ],
    }
    return request(request_id, route="review", case_id="C1", body=body, **overrides)


def make_retry_request(hours: int):
    return chat(
        tag="retry_extraction",
        params={"document_id": "D1"},
        received_at=at(hours=hours),
    )


@parametrize_stored_times
def test_review_updates_case_status_regardless_of_updated_at(spark, given, hours):
    warehouse = given(
        case("C1", status="NEEDS_REVIEW", updated_at=at(hours=hours)),
        make_review_request(1, "y"),
    )
    assert collect_sorted_values(
        review.review_submission(spark, warehouse), "case_status"
    ) == ["READY_FOR_DECISION"]
    assert collect_sorted_values(warehouse.read(CASES), "status", "updated_at") == [
        ("READY_FOR_DECISION", at(hours=1))
    ]
    assert collect_sorted_values(warehouse.read(AUDIT), "event_type") == [
        "REVIEW_COMPLETED",
        "STATUS_CHANGED",
    ]
    [review_id] = collect_sorted_values(warehouse.read(REVIEWS), "review_id")
    assert review_id.startswith("rev-") and collect_sorted_values(
        warehouse.read(REVIEW_CORRECTIONS), "review_id"
    ) == [review_id]


@parametrize_stored_times
def test_decision_is_stored_regardless_of_case_updated_at(spark, given, hours):
    approval = request(route="decision", case_id="C1", body={"status": "APPROVED"})
    warehouse = given(
        case("C1", status="NEEDS_REVIEW", updated_at=at(hours=hours)), approval
    )
    assert collect_sorted_values(
        review.decision_callback_merge(spark, warehouse), "status"
    ) == ["APPROVED"]
    assert collect_sorted_values(warehouse.read(CASES), "status", "updated_at") == [
        ("APPROVED", at(hours=1))
    ]
    assert collect_sorted_values(warehouse.read(AUDIT), "payload") == [
        '{"status":"APPROVED"}'
    ]
    assert collect_sorted_values(warehouse.read(DECISION_NOTICES), "message") == [
        "Your application C1 has been approved."
    ]


def test_rerunning_reviews_does_not_overwrite_decision(spark, given):
    approval = request(
        route="decision",
        case_id="C1",
        body={"status": "APPROVED"},
        received_at=at(hours=2),
    )
    warehouse = given(case("C1"), make_review_request(1, "y"), approval)
    for job in (
        review.review_submission,
        review.decision_callback_merge,
        review.review_submission,
    ):
        job(spark, warehouse)
    assert collect_sorted_values(warehouse.read(CASES), "status") == ["APPROVED"]


def test_merge_rewrites_only_partitions_with_new_fields_or_corrections(spark, given):
    def run_merge() -> list[str]:
        existing_partitions = set(
            Path(warehouse.folder.path, "corrected_fields").glob("*/day=*")
        )
        merge_results.append(
            collect_sorted_values(
                review.corrected_fields_merge(spark, warehouse),
                "extraction_id",
                "value",
            )
        )
        return sorted(
            partition.name
            for partition in set(
                Path(warehouse.folder.path, "corrected_fields").glob("*/day=*")
            )
            - existing_partitions
        )

    warehouse = given(
        *[
            field(f"F{days_ago}", extracted_at=at(days=-days_ago))
            for days_ago in (1, 2, 3)
        ]
    )
    merge_results = []
    assert len(run_merge()) == 3 and run_merge() == []
    write_tables(
        warehouse.base,
        [
            correction(extraction_id="F3", corrected_value="y"),
            field("F4", extracted_at=at(days=-1)),
        ],
    )
    assert run_merge() == ["day=2025-12-27", "day=2025-12-29"]
    assert merge_results[0] == merge_results[1] and merge_results[2] == [
        ("F1", "x"),
        ("F2", "x"),
        ("F3", "y"),
        ("F4", "x"),
    ]
    assert sum("corrected_fields" in path for path in warehouse.released()) == 2


def test_current_fields_view_reflects_new_reviews_and_extractions_without_rebuild(
    spark, given
):
    def read_current_fields() -> list:
        session.sql("REFRESH TABLE current_fields")
        return collect_sorted_values(
            session.table("current_fields"),
            "version",
            "field_ref",
            "value",
            "original_value",
        )

    session = spark.newSession()
    base = given(
        document("D1"),
        field("F1"),
        correction(corrected_value="stored", review_timestamp=at(hours=1)),
    ).base
    review.current_fields_view(session, Warehouse(session, base=base))
    assert read_current_fields() == [(1, "F1", "stored", "x")]
    write_tables(
        base, [make_review_request(2, None), make_review_request(1, "loses the tie")]
    )
    assert read_current_fields() == [(1, "F1", None, "x")]
    write_tables(
        base,
        [
            make_retry_request(-3),
            reply(entities=[None, *entities(0.5, 0.6)]),
            make_review_request(3, "right", "field_1"),
        ],
    )
    assert read_current_fields() == [(2, "1", "x", "x"), (2, "2", "right", "x")]


def test_reextraction_compares_with_previous_version_and_is_idempotent(spark, given):
    def run_reextraction() -> list:
        return collect_sorted_values(
            extraction.document_reextraction(spark, warehouse),
            "old_fields",
            "old_confidence",
            "new_fields",
        )

    warehouse = given(
        document("D1"),
        field(),
        make_retry_request(-3),
        reply(entities=entities(0.5, 0.7)),
    )
    assert run_reextraction() == run_reextraction() == [(1, 0.9, 2)]
    write_tables(
        warehouse.base,
        [
            make_retry_request(-1),
            reply(entities=entities(1.0, 1.0, 1.0), replied_at=at()),
        ],
    )
    assert run_reextraction() == run_reextraction() == [(2, 0.6, 3)]
    assert review.corrected_fields_merge(spark, warehouse).count() == 3


def test_worklist_is_in_queue_order_and_lists_only_fields_needing_review(spark, given):
    warehouse = given(
        case("C1", status="NEEDS_REVIEW", created_at=at(hours=-22)),
        case("urgent", status="NEEDS_REVIEW", created_at=at(hours=-22, seconds=-1)),
        document("D1"),
        *[
            field(extraction_id, confidence=confidence)
            for extraction_id, confidence in {
                "b": 0.6,
                "a": 0.7,
                "sure": 0.85,
                "unrated": None,
            }.items()
        ],
        field("elsewhere", document_id="unknown document", confidence=0.5),
        field("flagged", confidence=0.1, is_corrected=True),
        field("by id", confidence=0.1),
        field("by name", confidence=0.1, field_name="ssn"),
        correction(extraction_id="by id"),
        correction(field_name="ssn"),
    )
    worklist_rows = collect_rows(review.reviewer_worklist(spark, warehouse))
    assert [
        (row["item"], row["position"], row["urgent"], row["document_type"])
        for row in worklist_rows
    ] == [
        (1, 1, True, None),
        (2, 2, False, None),
        (3, 2, False, "drivers_license"),
    ]
    assert [
        [field_row["extraction_id"] for field_row in row["fields"]]
        for row in worklist_rows
    ] == [[], ["elsewhere"], ["b", "a"]]
