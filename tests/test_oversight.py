"""Tests for approximation error bounds, incident detection and role-based access control."""

from __future__ import annotations

from collections import defaultdict
from datetime import date

import pytest

from caseflow.operators import privacy
from caseflow.plans import audit, operations, security, get_query_sql
from caseflow.plans.inputs import TODAY
from tests.building import (
    at,
    case,
    document,
    event,
    log,
    member,
    message,
    query_history_entry,
    reply,
    write_tables,
)
from tests.comparing import collect_rows, run_sql, collect_sorted_values

EXACT_REACH_SQL = """
    WITH dated AS (SELECT DISTINCT *, (timestamp AT TIME ZONE 'UTC')::DATE AS day FROM audit_log)
    SELECT ends.event_type, ends.day, count(*) AS events,
        count(DISTINCT case_id) AS cases, count(DISTINCT actor) AS actors
    FROM (SELECT DISTINCT event_type, day FROM dated) ends
    JOIN dated ON dated.event_type = ends.event_type AND dated.day BETWEEN ends.day - 89 AND ends.day
    GROUP BY 1, 2
"""

parametrize_datasets = pytest.mark.parametrize("tables", ["large", "awkward", "empty"])


@parametrize_datasets
def test_approx_reach_is_within_five_percent(spark, folders, tables):
    data_dir = folders[tables]
    estimates = {
        (row["event_type"], row["day"]): row
        for row in collect_rows(audit.audit_reach_approx(spark, data_dir))
    }
    exact_rows = run_sql(data_dir, EXACT_REACH_SQL)
    assert len(estimates) == len(exact_rows)
    for row in exact_rows:
        estimate = estimates[row["event_type"], row["day"]]
        assert estimate["events"] == row["events"]
        for column in ("cases", "actors"):
            assert estimate[f"approx_{column}"] == pytest.approx(
                row[column], rel=0.05, abs=2 if row[column] else 0
            )


def test_approx_reach_reuses_stored_sketches_and_rescans_only_changed_days(
    spark, given
):
    warehouse = given(event(case_id="C1", timestamp=at(days=-1)))
    audit.audit_reach_approx(spark, warehouse)
    write_tables(
        warehouse.base,
        [event(case_id="C2"), event(case_id="not rescanned", timestamp=at(days=-1))],
    )
    assert collect_sorted_values(
        audit.audit_reach_approx(spark, warehouse, changed_days=[TODAY]), "approx_cases"
    ) == [1, 2]
    assert collect_sorted_values(
        audit.audit_reach_approx(spark, warehouse, days=1, changed_days=[]),
        "approx_cases",
    ) == [1, 1]


@parametrize_datasets
def test_approx_latencies_are_within_half_a_percentile(spark, folders, tables):
    data_dir = folders[tables]
    latencies = defaultdict(list)
    for row in run_sql(
        data_dir, "SELECT DISTINCT * FROM service_logs WHERE latency_ms IS NOT NULL"
    ):
        for period in ("all", str(row["logged_at"].date())):
            latencies[row["service"], period].append(row["latency_ms"])
    estimates = collect_rows(operations.latency_percentiles_approx(spark, data_dir))
    assert len(estimates) == len(latencies)
    for row in estimates:
        values = latencies[row["service"], row["period"]]
        assert (row["samples"], row["max_ms"]) == (len(values), max(values))
        for percentile in (50, 95, 99):
            estimate = row[f"p{percentile}_ms"]
            assert estimate in values
            assert (
                sum(value <= estimate for value in values) / len(values)
                >= percentile / 100 - 0.005
            )
            assert (
                sum(value < estimate for value in values) / len(values)
                <= percentile / 100 + 0.005
            )


def test_consecutive_hourly_breaches_merge_into_one_incident(spark, given):
    latencies = [100, 2500, 3000, 2000, 9000]
    warehouse = given(
        *[
            log(latency_ms=latency, logged_at=at(hours=hour))
            for hour, latency in enumerate(latencies)
        ]
    )
    incidents_df = operations.operations_incidents(spark, warehouse)
    assert collect_sorted_values(
        incidents_df, "metric", "raised_at", "cleared_at", "peak"
    ) == [
        ("api_latency", at(hours=1), at(hours=3), 3000),
        ("api_latency", at(hours=4), None, 9000),
    ]
    assert collect_sorted_values(
        operations.operations_incidents(spark, warehouse, {"api_latency": 1000}),
        "periods",
    ) == [4]


def test_idle_period_clears_rate_incidents_but_not_gauge_incidents(spark, given):
    bursts = [
        reply(replied_at=at(hours=hours), page_count=60) for hours in (-72, -1, 0)
    ]
    dead_letters = [
        message(topic="dead_letter", published_at=at(days=-9)) for _ in range(6)
    ]
    assert collect_sorted_values(
        operations.operations_incidents(spark, given(*bursts, *dead_letters)),
        "raised_at",
        "cleared_at",
    ) == [
        (at(days=-9), None),
        (at(hours=-72), at(hours=-72, minutes=1)),
        (at(hours=-1), at(minutes=-59)),
        (at(), None),
    ]


@parametrize_datasets
def test_incident_period_counts_match_alert_counts(spark, folders, tables):
    data_dir = folders[tables]

    def count_alerts(query, condition: str) -> int:
        return sum(
            bool(row["raised"])
            for row in run_sql(
                data_dir, f"SELECT {condition} AS raised FROM ({get_query_sql(query)})"
            )
        )

    utilization_rows = run_sql(data_dir, get_query_sql(operations.resource_utilization))
    hourly_metrics = ("api_error_rate", "api_latency", "worker_time")
    expected = {
        **{
            metric: count_alerts(
                operations.service_health_alerts, f"'{metric}' IN alerts"
            )
            for metric in hourly_metrics
        },
        "backlog": count_alerts(operations.message_backlog, "backlog_warning"),
        "dead_letters": count_alerts(
            operations.message_backlog, "dead_letter_critical"
        ),
        "quota_usage": count_alerts(operations.quota_usage_stream, "level <> 'ok'"),
        "slot_utilization": count_alerts(operations.slot_utilization, "warning"),
        "cpu_utilization": len(
            {
                row["hour"]
                for row in utilization_rows
                if row["warning"] and row["resource"] == "cpu"
            }
        ),
        "daily_cost": count_alerts(operations.budget_alerts, "over_prod_limit"),
    }
    period_counts = (
        operations.operations_incidents(spark, data_dir)
        .groupBy("metric")
        .sum("periods")
        .collect()
    )
    assert dict(period_counts) == {
        metric: alert_count for metric, alert_count in expected.items() if alert_count
    }


def test_slot_time_is_prorated_across_query_execution_hours(spark, given):
    warehouse = given(
        query_history_entry(
            start_time=at(minutes=-30),
            end_time=at(hours=1),
            total_slot_ms=150 * 3_600_000,
        )
    )
    assert collect_sorted_values(
        operations.slot_utilization(spark, warehouse), "hour", "busy_slots", "warning"
    ) == [
        (at(hours=-1), pytest.approx(50), False),
        (at(), pytest.approx(100), True),
    ]


def test_scorecard_excludes_records_before_since_date(spark, given):
    warehouse = given(log(http_status=500, logged_at=at(days=-1)), log(http_status=200))
    for source in (warehouse, warehouse.base):
        non_null_kpis_df = operations.kpi_scorecard(spark, source, since=TODAY).filter(
            "value IS NOT NULL"
        )
        assert collect_sorted_values(non_null_kpis_df, "indicator", "value", "met") == [
            ("api_availability", 1.0, True)
        ]


def test_storage_is_billed_every_month_including_idle_months(spark, given):
    warehouse = given(
        document(file_size_bytes=100 * 10**9, uploaded_at=at(days=-100)),
        log(http_status=200),
    )
    bill_df = operations.itemised_bill(
        spark, warehouse, prices={"api_requests": 2}, today=date(2026, 1, 1)
    )
    assert [
        (str(month), item, cost)
        for month, item, cost in collect_sorted_values(
            bill_df, "month", "item", "cost_usd"
        )
        if cost
    ] == [
        ("2025-09-01", "gigabytes_stored", 5),
        ("2025-10-01", "gigabytes_stored", 5),
        ("2025-11-01", "gigabytes_stored", 5),
        ("2025-12-01", "api_requests", 2),
        ("2025-12-01", "gigabytes_stored", 5),
        ("2026-01-01", "gigabytes_stored", 5),
    ]


def test_incomplete_cases_are_saved_with_missing_event_types(spark, given):
    warehouse = given(
        case("C1", status="APPROVED"), event(event_type="DOCUMENT_UPLOADED")
    )
    audit.audit_completeness(spark, warehouse)
    assert collect_sorted_values(warehouse.saved("incomplete_cases"), "lacks") == [
        ["CASE_CREATED", "REVIEW_COMPLETED"]
    ]


def test_audit_trail_and_log_trace_filter_by_id(spark, given):
    log_entries = [
        log(payload={"case_id": case_id, "document_id": f"of {case_id}"})
        for case_id in ("C1", "C2")
    ]
    warehouse = given(event(case_id="C1"), event(case_id="C2"), *log_entries)
    assert collect_sorted_values(
        audit.audit_trail(spark, warehouse, ["C2"]), "case_id"
    ) == ["C2"]
    assert collect_sorted_values(
        operations.case_log_trace(spark, warehouse, case_ids=["C1"]), "case_id"
    ) == ["C1"]
    assert collect_sorted_values(
        operations.case_log_trace(spark, warehouse, document_ids=["of C2"]), "case_id"
    ) == ["C2"]


@pytest.mark.alone
def test_views_restrict_columns_by_role_and_mask_pii(spark, given):
    # The social security number is synthetic.
    warehouse = given(case("C1"), member("M-1", ssn="900-12-3456"))
    security.role_views(spark, warehouse)
    security.masked_case_view(spark, warehouse)
    assert spark.table("cases_for_chatbot").columns == [
        "case_id",
        "status",
        "loan_type",
    ]
    assert set(spark.table("cases_for_auditor").columns) - set(
        spark.table("cases_for_loan_officer").columns
    ) == {"audit_events"}
    assert "900-12" not in str(collect_rows(spark.table("cases_masked")))
    with pytest.raises(PermissionError):
        privacy.build_role_view(spark.table("cases_for_auditor"), "developer")
