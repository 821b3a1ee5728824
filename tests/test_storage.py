"""Tests for warehouse storage layout, table maintenance and exports."""

from __future__ import annotations

import csv
import re
import shutil
from datetime import timedelta
from pathlib import Path
from xml.etree import ElementTree

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import assert_true, col, lit

from caseflow import Warehouse
from caseflow.jobs import upkeep
from caseflow.jobs.outreach import TICKETS, open_tickets
from caseflow.plans import (
    get_all_queries,
    audit,
    cases,
    extraction,
    security,
    get_query_sql,
    storage,
)
from caseflow.plans.inputs import TODAY
from caseflow.sources.tables import AUDIT, CASES, CORRECTIONS, INPUT_TABLES, LOGS
from tests.building import (
    at,
    case,
    chat,
    correction,
    event,
    field,
    create_session_with_settings,
    write_tables,
)
from tests.comparing import (
    assert_same_rows,
    collect_by_key,
    get_physical_plan,
    collect_rows,
    run_sql,
    collect_sorted_values,
)

# Synthetic strings that commonly break exports.
EDGE_CASE_TEXTS = [
    "",
    " ",
    " x ",
    '"',
    '""',
    ",",
    "\\",
    '\\"',
    "a\r\nb",
    "\r",
    "#x",
    "\ufeffx",
    "null",
    "é😀",
    "<&>",
    "x" * 300_000,
]
EDGE_CASE_TEXTS += ["\x00", "a\fb\x01", "_x000C_"]
FULL_PLAN_SETTINGS = {"spark.sql.maxMetadataStringLength": "2000"}


def get_parquet_mtimes(folder: str) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder.removeprefix("file:")).rglob("*.parquet")
    }


def delete_released_folders(warehouse: Warehouse) -> int:
    """Delete the released folders, as the storage owner would, and return the number deleted."""
    released_paths = collect_sorted_values(
        storage.released_folders(warehouse.spark, warehouse), "path"
    )
    for path in released_paths:
        shutil.rmtree(path)
    return len(released_paths)


@pytest.mark.alone
def test_load_deduplicates_partitions_and_clusters_valid_rows(spark, given):
    statuses = ["SUBMITTED", "APPROVED", "REJECTED"] * 20
    rows = [case(f"C{index}", status=status) for index, status in enumerate(statuses)]
    warehouse = given(
        *rows,
        *rows,
        case("old", created_at=at(days=-9)),
        case("incomplete", loan_type=None),
    )
    for _ in range(2):
        assert collect_sorted_values(
            storage.warehouse_load(spark, warehouse), "row_count"
        ) == [1, 60]
    files = get_parquet_mtimes(f"{warehouse.folder.path}/loan_cases")
    assert {path.parent.name for path in files} == {"day=2025-12-21", "day=2025-12-28"}
    for path in files:
        stored_statuses = pq.read_table(path)["status"].to_pylist()
        assert stored_statuses == sorted(stored_statuses) and len(stored_statuses) < 30
    assert collect_sorted_values(
        warehouse.saved(upkeep.rejected_table_name(CASES)), "case_id", "missing_column"
    ) == [("incomplete", "loan_type")]
    daily_cases_df = spark.sql(
        "SELECT case_id FROM loan_cases WHERE day = :day", {"day": "2025-12-21"}
    )
    assert collect_sorted_values(daily_cases_df, "case_id") == ["old"]


def test_skewed_duplicate_rows_are_written_by_multiple_tasks(given):
    warehouse = given(*[case("C1")] * 800)
    for _ in range(2):
        warehouse.adopt(CASES)
    row_counts = [
        pq.read_metadata(path).num_rows
        for path in get_parquet_mtimes(warehouse.folder.path)
    ]
    assert sum(row_counts) == 800 and max(row_counts) < 400
    assert not warehouse.holds_rows_once(CASES)


def test_reads_files_added_after_merge_or_purge(spark, given):
    warehouse = given(case("C1"))
    extraction.case_status_merge(spark, warehouse)
    storage.retention_purge(spark, warehouse)
    write_tables(warehouse.base, [case("C2")])
    assert collect_sorted_values(warehouse.read(CASES), "case_id") == ["C1", "C2"]


def test_single_day_query_reads_one_partition(spark, given):
    warehouse = given(
        *[case(f"C{days}", created_at=at(days=-days)) for days in range(3)]
    )
    warehouse.adopt(CASES)
    daily_cases_df = cases.cases_of_day(spark, warehouse)
    assert collect_sorted_values(daily_cases_df, "case_id") == ["C1"]
    assert {Path(path).parent.name for path in daily_cases_df.inputFiles()} == {
        "day=2025-12-29"
    }


@pytest.mark.parametrize(
    ("name", "first_day"),
    [
        ("same_ip_applications", "2025-12-30"),
        ("mass_export_suspects", "2025-12-30"),
        ("quarterly_audit_report", "2025-09-30"),
        ("case_summary_report", "2025-11-30"),
        ("extraction_accuracy_report", "2025-12-23"),
        ("recent_error_logs", "2025-12-30"),
        ("scan_cost_by_user", "2025-12-23"),
        ("costly_queries", "2025-12-23"),
    ],
)
def test_lookback_prunes_older_partitions_without_losing_rows(
    spark, folders, name, first_day
):
    session = create_session_with_settings(spark, FULL_PLAN_SETTINGS)
    query = get_all_queries()[name]
    warehouse = Warehouse(session, base=folders["awkward"])
    warehouse.adopt(
        *[table for table in INPUT_TABLES if table.name in get_query_sql(query)]
    )
    result_df = query(session, warehouse)
    assert re.search(
        rf"PartitionFilters: \[[^]]*day#\d+ >= {first_day}",
        get_physical_plan(result_df),
    )
    assert_same_rows(
        collect_rows(result_df), run_sql(warehouse.base, get_query_sql(query))
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, folders):
    plan = get_physical_plan(
        security.same_ip_applications(
            create_session_with_settings(spark, FULL_PLAN_SETTINGS), folders["sample"]
        )
    )
    assert (
        "EqualTo(event_type,CASE_CREATED)" in plan and "GreaterThan(timestamp," in plan
    )
    assert "payload" not in plan


def test_write_does_not_commit_temp_files_from_interrupted_write(given):
    completed_warehouse = given(case("C1"))
    interrupted_warehouse = given(case("C1"))
    completed_warehouse.adopt(CASES)
    stale_task_dir = Path(
        interrupted_warehouse.folder.path,
        "loan_cases/rows/_temporary/0/task_202501010000000000_0001_m_000000",
    )
    shutil.copytree(
        Path(completed_warehouse.folder.path, "loan_cases/rows"), stale_task_dir
    )
    interrupted_warehouse.adopt(CASES)
    assert interrupted_warehouse.read(CASES).count() == 1


def test_failed_save_keeps_previous_version_current(spark, given):
    warehouse = given()
    warehouse.save("numbers", spark.range(3))
    with pytest.raises(Exception, match="lost"):
        warehouse.save(
            "numbers",
            spark.range(9).filter(assert_true(col("id") < 8, "lost").isNull()),
        )
    assert warehouse.saved("numbers").count() == 3
    assert warehouse.released() == []


def test_superseded_versions_can_be_deleted(spark, given):
    warehouse = given()
    for row_count in (1, 2, 3):
        warehouse.save("numbers", spark.range(row_count))
    assert delete_released_folders(warehouse) == 2
    assert warehouse.saved("numbers").count() == 3


def test_compaction_preserves_rows_and_avoids_shuffle_on_read(spark, given):
    def set_status(case_id: str, status: str) -> None:
        case_df = warehouse.read(CASES).filter(col("case_id") == case_id)
        warehouse.update(CASES, case_df.withColumn("status", lit(status)))

    warehouse = given(case("C1"), case("C2", created_at=at(days=-9)))
    for case_id, expected_statuses in (
        ("C1", ["APPROVED", "SUBMITTED"]),
        ("C2", ["APPROVED", "APPROVED"]),
    ):
        set_status(case_id, "NEEDS_REVIEW")
        set_status(case_id, "APPROVED")
        warehouse.compact(CASES)
        assert delete_released_folders(warehouse) > 0
        assert collect_sorted_values(
            warehouse.read(CASES), "case_id", "status"
        ) == list(zip(["C1", "C2"], expected_statuses))
        assert "Exchange" not in get_physical_plan(warehouse.read(CASES))
        assert (
            collect_sorted_values(
                cases.case_summary_refresh_stream(spark, warehouse), "status"
            )
            == expected_statuses
        )


def test_compaction_merges_small_files_and_skips_other_tables(spark, given):
    warehouse = given(case("C1"))
    for request_id in (1, 2):
        write_tables(warehouse.base, [chat(request_id, tag="escalate_to_human")])
        open_tickets(warehouse)
    row_counts = dict(
        collect_sorted_values(
            storage.compact_tables(spark, warehouse), "table_name", "row_count"
        )
    )
    assert (row_counts[TICKETS.name], row_counts[CASES.name]) == (2, 1)
    assert delete_released_folders(warehouse) == 1
    assert collect_sorted_values(open_tickets(warehouse), "request_id") == [1, 2]


def test_base_rows_added_after_load_or_compaction_are_deduplicated(spark, given):
    def refresh_summary() -> list:
        return collect_sorted_values(
            cases.case_summary_refresh_stream(spark, warehouse), "status", "case_count"
        )

    warehouse = given(case("C1"))
    upkeep.load_tables(warehouse, {CASES: warehouse.read(CASES)})
    write_tables(warehouse.base, [case("C1"), case("C2"), case("C2")])
    assert refresh_summary() == [("SUBMITTED", 2)]
    warehouse.update(CASES, warehouse.read(CASES).withColumn("status", lit("APPROVED")))
    warehouse.compact(CASES)
    write_tables(warehouse.base, [case("C1"), case("C3")])
    assert refresh_summary() == [("APPROVED", 2), ("SUBMITTED", 1)]
    warehouse.compact(CASES)
    assert collect_sorted_values(warehouse.read(CASES), "case_id") == ["C1", "C2", "C3"]
    assert not any(
        warehouse.base in path for path in warehouse.read(CASES).inputFiles()
    )


def test_purge_releases_change_records_of_expired_rows(spark, given):
    warehouse = given(case("old", created_at=at(days=-11)), case("new"))
    warehouse.update(CASES, warehouse.read(CASES).withColumn("status", lit("APPROVED")))
    storage.retention_purge(spark, warehouse, retention_days=10)
    assert delete_released_folders(warehouse) == 1
    assert collect_sorted_values(
        spark.read.parquet(f"{warehouse.folder.path}/loan_cases/changes"), "case_id"
    ) == ["new"]


@pytest.mark.parametrize("own_folder", [True, False])
def test_purge_drops_expired_partitions_and_deletes_only_owned_folders(
    spark, given, own_folder
):
    warehouse = given(
        *[case(f"C{age_days}", created_at=at(days=-age_days)) for age_days in (10, 11)],
        *[
            event(f"E{age_days}", timestamp=at(days=-age_days))
            for age_days in (1105, 1106)
        ],
        correction(review_timestamp=at(days=-9000)),
    )
    warehouse = Warehouse(spark, base=warehouse.base) if own_folder else warehouse
    warehouse.adopt(CASES, AUDIT)
    table_path = f"{warehouse.folder.path}/loan_cases"
    base_mtimes_before = get_parquet_mtimes(warehouse.base)
    table_mtimes_before = get_parquet_mtimes(table_path)

    assert (
        sum(
            collect_sorted_values(
                storage.retention_purge(spark, warehouse, retention_days=10),
                "rows_dropped",
            )
        )
        == 2
    )
    assert collect_sorted_values(warehouse.read(CASES), "case_id") == ["C10"]
    assert collect_sorted_values(warehouse.read(AUDIT), "event_id") == ["E1105"]
    assert warehouse.read(CORRECTIONS).count() == 1
    assert get_parquet_mtimes(warehouse.base) == base_mtimes_before
    retained_mtimes = {
        path: mtime
        for path, mtime in table_mtimes_before.items()
        if path.parent.name == "day=2025-12-20"
    }
    assert get_parquet_mtimes(table_path) == (
        retained_mtimes if own_folder else table_mtimes_before
    )
    assert [path.rpartition("/")[2] for path in warehouse.released()] == (
        [] if own_folder else ["day=2022-12-20", "day=2025-12-19"]
    )
    assert (
        sum(
            collect_sorted_values(
                storage.retention_purge(spark, warehouse, retention_days=10),
                "rows_dropped",
            )
        )
        == 0
    )


def test_snapshots_can_be_restored_for_ninety_days(spark, given):
    warehouse = given(case("C1"), case("C1"))
    for age_days in (91, 90, 0):
        upkeep.take_snapshot(
            warehouse, CASES, warehouse.read(CASES), TODAY - timedelta(age_days)
        )
    assert storage.restore_case_snapshot(spark, warehouse).isEmpty()
    warehouse.update(
        CASES, warehouse.read(CASES).distinct().withColumn("status", lit("APPROVED"))
    )
    diff_df = storage.restore_case_snapshot(spark, warehouse, TODAY - timedelta(90))
    assert collect_sorted_values(diff_df, "side", "status", "surplus") == [
        ("live", "APPROVED", 1),
        ("restored", "SUBMITTED", 2),
    ]
    with pytest.raises(FileNotFoundError):
        storage.restore_case_snapshot(spark, warehouse, TODAY - timedelta(91))


def test_verify_restore_rejects_mismatched_rows(given):
    expected_df = given(case("C1"), case("C2")).read(CASES)
    for corrupted_df in (
        expected_df.limit(1),
        expected_df.withColumn("metadata", lit("")),
    ):
        with pytest.raises(ValueError):
            upkeep.verify_restore(CASES, corrupted_df, expected_df)


def test_audit_export_writes_standard_csv_and_supersedes_previous_run(spark, given):
    warehouse = given(event("first"))
    audit.audit_csv_export(spark, warehouse)
    write_tables(
        warehouse.base,
        [
            event(str(index), payload=text, user_agent=text)
            for index, text in enumerate(EDGE_CASE_TEXTS)
        ],
    )
    exported = collect_by_key(audit.audit_csv_export(spark, warehouse), "event_id")
    expected = {"first": None} | {
        str(index): text for index, text in enumerate(EDGE_CASE_TEXTS)
    }
    for column in ("payload", "user_agent"):
        assert {event_id: row[column] for event_id, row in exported.items()} == expected

    csv.field_size_limit(2**20)
    csv_payloads = {}
    for path in Path(
        (warehouse.folder / "exports/audit_log").current().removeprefix("file:")
    ).glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            csv_payloads |= {
                row["event_id"]: row["payload"] for row in csv.DictReader(file)
            }
    assert csv_payloads == expected | {"first": ""}


def test_origination_export_values_match_across_formats(spark, given):
    expected = {f"field {index:02}": text for index, text in enumerate(EDGE_CASE_TEXTS)}
    warehouse = given(
        case("C1"),
        case("C2"),
        *[field(field_name=name, value=value) for name, value in expected.items()],
    )
    records = collect_by_key(cases.origination_export(spark, warehouse), "case_id")
    assert {
        entry["name"]: entry["value"] for entry in records["C1"]["fields"]
    } == expected
    assert records["C2"]["fields"] == []

    export_dir = Path(
        (warehouse.folder / "exports/origination").current().removeprefix("file:")
    )
    xml_values = {
        element.findtext("name"): re.sub(
            "_x([0-9A-F]{4})_",
            lambda match: chr(int(match[1], 16)),
            element.findtext("value"),
        )
        for path in export_dir.glob("xml/*.xml")
        for element in ElementTree.parse(path).findall("case/fields/field")
    }
    assert xml_values == expected
    csv.field_size_limit(2**20)
    csv_rows = []
    for path in export_dir.glob("csv/*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            csv_rows += csv.DictReader(file)
    assert {
        row["name"]: row["value"] for row in csv_rows if row["case_id"] == "C1"
    } == expected


def test_json_lines_import_deduplicates_and_retains_invalid_lines(
    spark, given, tmp_path
):
    # The last two lines are intentionally invalid.
    valid_line = '{"log_id": 1, "logged_at": "2025-12-30T18:00:00Z", "service": "api", "payload": {"a": 1}}'
    (tmp_path / "api.log").write_text(
        "\n".join([valid_line, valid_line, "{}", '{"log'])
    )
    warehouse = given()
    for _ in range(2):
        invalid_df = storage.import_json_lines(
            spark, warehouse, "service_logs", str(tmp_path)
        )
        assert collect_sorted_values(invalid_df, "line") == ['{"log', "{}"]
        assert collect_sorted_values(warehouse.read(LOGS), "logged_at", "payload") == [
            (at(), '{"a":1}')
        ]


def test_missing_base_path_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Warehouse(spark, base=str(tmp_path / "misspelt"))
