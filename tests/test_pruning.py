"""Tests that predicate pushdown and bucket pruning limit a batch to the data it needs."""

from __future__ import annotations

import re
from pathlib import Path

import pytest

from caseflow import Warehouse
from caseflow.operators.keyed import BROADCAST_LIMIT_SETTING, lookup_join
from caseflow.plans.audit import case_state_stream
from caseflow.plans.chat import chat_webhook_stream
from caseflow.plans.extraction import extraction_worker_stream
from caseflow.plans.quality import extraction_accuracy_report
from caseflow.sources.document_files import staged
from caseflow.sources.tables import CASES, DOCUMENTS, FIELDS, REQUESTS
from caseflow.streaming.chat import CHAT_EVENTS
from caseflow.streaming.histories import STATUS_EVENTS
from caseflow.streaming.worker import EXTRACTED, OUTCOMES, RESULTS
from tests.building import (
    announcement,
    case,
    event,
    field,
    reply,
    request,
    create_session_with_settings,
)
from tests.comparing import get_physical_plan, collect_sorted_values

FULL_PLAN_SETTINGS = {
    "spark.sql.maxMetadataStringLength": "2000",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def test_key_filter_is_pushed_down_to_both_sides_of_lookup_join(spark, folders):
    warehouse = Warehouse(
        create_session_with_settings(spark, FULL_PLAN_SETTINGS), base=folders["sample"]
    )
    joined_df = lookup_join(
        warehouse.read(FIELDS),
        warehouse.read(DOCUMENTS).select("document_id", "status"),
        ["document_id"],
    )
    assert (
        get_physical_plan(joined_df.filter("document_id = 'D1'")).count(
            "EqualTo(document_id,D1)"
        )
        == 2
    )


def test_small_key_set_with_special_characters_is_pushed_down(spark, given):
    case_ids = ["C1", "it's", "back\\slash", "${x}", "😀", ""]
    warehouse = Warehouse(
        create_session_with_settings(spark, FULL_PLAN_SETTINGS),
        base=given(case("other"), *map(case, case_ids)).base,
    )
    matched_df = warehouse.read(
        CASES,
        matching=warehouse.spark.createDataFrame(
            zip([*case_ids, None]), "case_id string"
        ),
    )
    assert "In(case_id, [" in get_physical_plan(matched_df)
    assert collect_sorted_values(matched_df, "case_id") == sorted(case_ids)


@pytest.mark.parametrize(
    ("stream", "tables"),
    [
        (extraction_worker_stream, [EXTRACTED, OUTCOMES, RESULTS]),
        (case_state_stream, [STATUS_EVENTS]),
        (chat_webhook_stream, [CHAT_EVENTS]),
    ],
)
def test_stream_history_lookup_by_key_reads_one_bucket(spark, given, stream, tables):
    def make_rows(key: str) -> list:
        created_event = event(
            case_id=key, event_type="CASE_CREATED", payload={"status": "SUBMITTED"}
        )
        return [
            announcement(key, key),
            field(case_id=key, document_id=key),
            reply(document_id=key),
            created_event,
        ]

    warehouse = given(*[row for index in range(20) for row in make_rows(f"K{index}")])
    stream(spark, warehouse)
    for table in tables:
        matched_df = warehouse.read(
            table, matching=spark.createDataFrame([("K7",)], [table.bucket])
        )
        assert collect_sorted_values(matched_df, table.bucket) == ["K7"]
        assert (
            len(matched_df.inputFiles()) == 1
            and len(warehouse.read(table).inputFiles()) > 10
        )


def test_accuracy_report_filters_fields_before_any_shuffle(spark, folders):
    plan = get_physical_plan(
        extraction_accuracy_report(
            create_session_with_settings(spark, FULL_PLAN_SETTINGS), folders["sample"]
        )
    )
    join_to_scan = re.search(
        r"BroadcastHashJoin \[document_id(.*?)FileScan parquet \[extraction_id",
        plan,
        re.DOTALL,
    )
    assert "Exchange" not in join_to_scan[1]


def test_staging_replaces_content_with_file_paths_and_cleans_up_on_exit(spark, given):
    upload = request(1, route="upload", content=b"bytes")
    warehouse = given(upload, upload, request(2, route="upload"))
    session = create_session_with_settings(
        spark, {**FULL_PLAN_SETTINGS, BROADCAST_LIMIT_SETTING: "0"}
    )
    root = Path(warehouse.folder.path)
    with staged(
        Warehouse(session, base=warehouse.base).read(REQUESTS), str(root), "request_id"
    ) as staged_df:
        [(_, path), row_without_file] = collect_sorted_values(
            staged_df, "request_id", "path"
        )
        assert "content" not in staged_df.columns and staged_df.inputFiles() == []
        assert (root / path).read_bytes() == b"bytes" and row_without_file == (2, None)
    assert not (root / path).exists()
