"""Test each report's boundary conditions on small inputs against hand-computed expected values."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from caseflow.plans import (
    audit,
    cases,
    extraction,
    intake,
    management,
    operations,
    quality,
    review,
    security,
    storage,
)
from caseflow.plans import chat as talk
from tests.building import (
    activity,
    announcement,
    at,
    case,
    chat,
    correction,
    document,
    entities,
    event,
    exam_check,
    field,
    log,
    member,
    message,
    survey_response,
    query_history_entry,
    reply,
    sample,
)
from tests.comparing import collect_rows, collect_sorted_values

DECEMBER = date(2025, 12, 1)


def collect_in_order(df, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, preserving the query's row order."""
    return [tuple(row[column] for column in columns) for row in collect_rows(df)]


def moved(status: str, case_id: str = "C1", **offset):
    return event(
        case_id=case_id,
        event_type="STATUS_CHANGED",
        payload={"status": status},
        timestamp=at(**offset),
    )


def events(count: int, event_type: str, **overrides) -> list:
    return [event(event_type=event_type, **overrides) for _ in range(count)]


def test_case_summary_sorts_by_day_then_count_descending(spark, given):
    rows = [case(), case(loan_type="boat"), case(loan_type="boat")]
    rows += [
        case(created_at=at(days=-30, hours=-18, microseconds=-offset))
        for offset in (0, 0, 0, 1)
    ]
    assert collect_in_order(
        cases.case_summary_report(spark, given(*rows)), "day", "loan_type", "case_count"
    ) == [
        (date(2025, 12, 28), "boat", 2),
        (date(2025, 12, 28), "auto", 1),
        (date(2025, 11, 30), "auto", 3),
    ]


def test_accuracy_report_sorts_by_document_count_descending(spark, given):
    rows = [
        document("D1"),
        field(is_corrected=True),
        field(),
        *[document(document_type="w2") for _ in range(2)],
    ]
    report_df = quality.extraction_accuracy_report(
        spark, given(*rows, document(uploaded_at=at(days=-7, hours=-19)))
    )
    assert collect_in_order(report_df, "document_type", "correction_rate_pct") == [
        ("w2", None),
        ("drivers_license", 50),
    ]


def test_quarterly_report_sorts_by_month_then_count_descending(spark, given):
    rows = [
        *events(1, "A"),
        *events(2, "B", case_id=None),
        *events(3, "A", timestamp=at(days=-91)),
    ]
    report_df = audit.quarterly_audit_report(
        spark, given(*rows, event(timestamp=at(days=-91, microseconds=-1)))
    )
    assert collect_in_order(report_df, "month", "event_count", "unique_cases") == [
        (DECEMBER, 2, 0),
        (DECEMBER, 1, 1),
        (date(2025, 9, 1), 3, 1),
    ]


def test_reviews_by_officer_sorts_by_daily_count_descending(spark, given):
    rows = [
        *events(1, "REVIEW_COMPLETED", actor="Ann"),
        *events(2, "REVIEW_COMPLETED", actor="ann"),
    ]
    rows += events(5, "REVIEW_COMPLETED", actor="Ann", timestamp=at(hours=6))
    assert collect_in_order(
        review.reviews_by_officer(spark, given(*rows)), "actor", "reviews"
    ) == [("ann", 2), ("Ann", 1)]


def test_ips_above_threshold_sort_by_case_count_descending(spark, given):
    rows = [
        row
        for count, ip in enumerate("abc", 5)
        for row in events(count, "CASE_CREATED", ip_address=ip)
    ]
    rows += events(1, "CASE_CREATED", ip_address="a", timestamp=at(hours=-1))
    assert collect_in_order(
        security.same_ip_applications(spark, given(*rows)), "ip_address", "case_count"
    ) == [("c", 7), ("b", 6)]


def test_scan_cost_by_user_sorts_by_weekly_cost_descending(spark, given):
    rows = [
        query_history_entry(user_email=email, total_bytes_processed=size)
        for email, size in zip("abc", (10**12, None, 10**13))
    ]
    rows.append(
        query_history_entry(
            user_email="a", total_bytes_processed=10**14, creation_time=at(days=-7)
        )
    )
    report_df = operations.scan_cost_by_user(spark, given(*rows))
    assert collect_in_order(report_df, "user_email", "estimated_cost_usd") == [
        ("c", 50),
        ("a", 5),
        ("b", None),
    ]


def test_access_report_ranks_by_latest_event_even_with_null_ip(spark, given):
    rows = [
        event("1", actor="bo", ip_address="192.0.2.1"),
        event("2", actor="bo"),
        event(actor="al"),
        event(case_id=None),
    ]
    assert collect_sorted_values(
        audit.case_access_report(spark, given(*rows)),
        "recency",
        "actor",
        "accesses",
        "last_ip_address",
    ) == [
        (1, "al", 1, None),
        (2, "bo", 2, None),
    ]


def test_status_as_of_cutoff_is_inclusive(spark, given):
    rows = [case("C1"), case("C2", created_at=at(days=-2, microseconds=1))]
    rows += [moved("EXTRACTING", days=-2), moved("APPROVED", days=-2, microseconds=1)]
    assert collect_sorted_values(
        audit.case_status_as_of(spark, given(*rows)), "status", "differs"
    ) == [("EXTRACTING", True)]


def test_status_dwell_merges_consecutive_repeats_and_leaves_last_interval_open(
    spark, given
):
    rows = [
        moved(status, seconds=second)
        for status, second in zip("AABA", (0, 5, 10.5, 12))
    ]
    assert collect_sorted_values(
        audit.status_dwell(spark, given(*rows)),
        "status",
        "closed_stays",
        "open_stays",
        "p95_seconds",
    ) == [
        ("A", 1, 1, 10.5),
        ("B", 1, 0, 1.5),
    ]


def test_newest_cases_deduplicates_and_breaks_ties_by_id(spark, given):
    rows = [case("z", created_at=at()), *map(case, "aabcde")]
    assert collect_sorted_values(
        cases.newest_cases(spark, given(*rows)), "position", "case_id"
    ) == list(enumerate("zabcd", 1))


def test_invalid_metadata_value_nulls_only_its_own_column(spark, given):
    rows = [
        case(metadata={"vehicle_year": year, "down_payment": "7.5"})
        for year in ("2020", 2020.5, 2**31)
    ]
    parsed_df = cases.metadata_custom_fields(spark, given(*rows))
    assert collect_sorted_values(parsed_df, "vehicle_year", "down_payment") == [
        (None, 7.5),
        (None, 7.5),
        (2020, 7.5),
    ]


def test_enrichment_distinguishes_member_without_accounts_from_unknown_member(
    spark, given
):
    enriched_df = cases.member_enrichment(
        spark, given(case(), case(member_id="m-1"), member("M-1"))
    )
    assert collect_sorted_values(
        enriched_df, "member_found", "account_count", "total_balance"
    ) == [(False, None, None), (True, 0, 0)]


def test_identity_match_ignores_case_and_whitespace_but_not_accents(spark, given):
    extracted = {
        "D1": (" ÁL\t oak", "02/03/1980\n"),
        "D2": ("Al Oak", "03/02/1980"),
        "D3": ("Ál Oak", None),
    }
    rows = [
        case("C1"),
        member("M-1", first_name="Ál", last_name="Oak", date_of_birth=date(1980, 2, 3)),
    ]
    for document_id, (full_name, birth_date) in extracted.items():
        rows += [
            document(document_id),
            field(document_id=document_id, field_name="full_name", value=full_name),
        ]
        rows.append(
            field(document_id=document_id, field_name="date_of_birth", value=birth_date)
        )
    assert collect_sorted_values(
        cases.identity_profile_match(spark, given(*rows)),
        "name_check",
        "birth_check",
        "verified",
    ) == [
        ("match", "match", True),
        ("match", "unknown", False),
        ("mismatch", "mismatch", False),
    ]


def test_best_value_is_selected_by_confidence_then_recency_then_id(spark, given):
    rows = [
        field("a"),
        field("b", value="", extracted_at=at()),
        field("c", extracted_at=at()),
    ]
    rows += [
        field(value=None, confidence=1.0),
        field(confidence=None, extracted_at=at(days=1)),
    ]
    best_values_df = cases.extracted_applicant(spark, given(*rows))
    assert collect_sorted_values(
        best_values_df, "value", "candidates", "distinct_values"
    ) == [("", 4, 2)]


def test_financial_figures_are_parsed_only_when_well_formed(spark, given):
    raw_values = {
        "gross_pay": " $-1,234.5\n",
        "net_pay": "-$5",
        "wages": "9" * 15,
        "ytd_gross": "9" * 16,
        "withholdings": "12,34",
        "annual_income": "7",
        "beginning_balance": " ",
        "pay_period_start": "2024-02-29",
        "pay_period_end": "2025-02-29",
        "statement_date": "1899-12-31",
    }
    warehouse = given(
        *[field(field_name=name, value=text) for name, text in raw_values.items()],
        field(field_name="wages", value=None, confidence=1.0),
        correction(field_name="annual_income"),
        correction(field_name="ending_balance", corrected_value="0.10"),
        correction(field_name="wages", corrected_value="1", document_id="never read"),
    )
    [row] = collect_rows(cases.financial_document_figures(spark, warehouse))
    invalid_fields = [
        "net_pay",
        "pay_period_end",
        "statement_date",
        "withholdings",
        "ytd_gross",
    ]
    assert {
        name: value for name, value in list(row.items())[2:] if value is not None
    } == {
        "gross_pay": Decimal("-1234.5"),
        "wages": Decimal("9" * 15),
        "ending_balance": Decimal("0.1"),
        "pay_period_start": date(2024, 2, 29),
        "unreadable": invalid_fields,
    }
    assert collect_sorted_values(
        warehouse.saved("unreadable_figures"), "field_name", "text"
    ) == [(n, raw_values[n]) for n in invalid_fields]


def test_callback_ticket_counts_earlier_requests_in_session(spark, given):
    rows = [
        chat(1, session_id="s"),
        chat(2, session_id="s", tag="escalate_to_human"),
        chat(3, session_id="s"),
    ]
    assert collect_sorted_values(
        talk.callback_tickets(spark, given(*rows)),
        "phone",
        "call_by",
        "earlier_requests",
    ) == [("the number on file", at(minutes=115), 1)]


def test_last_name_lookup_requires_exactly_one_matching_applicant(spark, given):
    last_names = {"M-1": "Núñez ", "M-2": "Oak", "M-3": "oak", "no case": "Núñez"}
    rows = [
        *[member(key, last_name=last_names[key]) for key in last_names],
        *[case(f"C{n}", member_id=f"M-{n}") for n in (1, 2, 3)],
    ]
    rows += [
        chat(n, params={"last_name": user_input})
        for n, user_input in enumerate(["NÚÑEZ", "Nunez", "OAK", " "])
    ]
    assert collect_sorted_values(
        talk.last_name_case_lookup(spark, given(*rows)),
        "request_id",
        "outcome",
        "case_id",
    ) == [
        (0, "found", "C1"),
        (1, "not_found", None),
        (2, "ambiguous", None),
        (3, "not_found", None),
    ]


def test_deflection_rate_of_exactly_50_percent_misses_target(spark, given):
    rows = [
        *[chat(session_id=sid) for sid in "ab"],
        *[chat(session_id=sid, tag="escalate_to_human") for sid in "bc"],
        chat(),
    ]
    assert collect_sorted_values(
        talk.chat_deflection(spark, given(*rows)),
        "sessions",
        "requests",
        "meets_target",
    ) == [(2, 3, False)]


def test_undecided_cases_are_stalled_after_three_idle_days(spark, given):
    rows = [
        case(status, status=status, created_at=at(days=-3))
        for status in ("READY_FOR_DECISION", "APPROVED", "REJECTED")
    ]
    rows += [
        case("C1", created_at=at(days=-9)),
        document(uploaded_at=at(days=-3, microseconds=1)),
    ]
    assert collect_sorted_values(
        talk.stalled_applications(spark, given(*rows)), "status", "idle_days"
    ) == [("READY_FOR_DECISION", 3)]


def test_message_validation_reports_first_error(spark, given):
    ids = {"case_id": "C1", "document_id": "D1"}
    bodies = [
        "[]",
        {"case_id": 1},
        {**ids, "gcs_uri": "GS://b"},
        {**ids, "gcs_uri": "gs://b"},
    ]
    rows = [message(message_id, body=body) for message_id, body in enumerate(bodies)]
    validated_df = extraction.upload_message_validation_stream(
        spark, given(*rows, rows[3])
    )
    assert collect_sorted_values(
        validated_df, "message_id", "deliveries", "problem", "bucket", "object_path"
    ) == [
        (0, 1, "malformed", None, None),
        (1, 1, "missing_case_id", None, None),
        (2, 1, "invalid_uri", None, None),
        (3, 2, None, "b", None),
    ]


def test_field_rows_use_first_successful_reply(spark, given):
    entity_with_bbox = {
        "entity_type": "ssn",
        "page_refs": [{"vertices": [{"y": 2}]}, {"page": 9}],
    }
    rows = [
        document("D1"),
        reply(1, outcome="transient"),
        reply(2, entities=[{}, entity_with_bbox]),
        reply(3, entities=entities(1.0)),
    ]
    fields_df = extraction.extraction_field_rows(spark, given(*rows))
    assert collect_sorted_values(
        fields_df, "position", "page_number", "bounding_box", "processor"
    ) == [(1, 0, '{"vertices":[{"x":0,"y":2}]}', "identity")]


def test_document_is_stuck_only_after_ten_minutes(spark, given):
    rows = [
        document(document_id, uploaded_at=at(seconds=-600.5))
        for document_id in ("dead", "lost", "slow")
    ]
    rows += [
        document(uploaded_at=at(seconds=-600)),
        announcement("slow"),
        announcement("dead", topic="dead_letter"),
    ]
    assert collect_sorted_values(
        extraction.stuck_document_requeue(spark, given(*rows)),
        "document_id",
        "reason",
        "waiting_seconds",
    ) == [
        ("dead", "dead_lettered", 600),
        ("lost", "never_published", 600),
        ("slow", "unfinished", 600),
    ]


def test_case_ids_are_validated_untrimmed_and_collide_only_across_applications(
    spark, given
):
    rows = [
        *map(case, ["CU-2025-00001", "CU-2025-100000", "CU-2025-100000"]),
        case("CU-2025-00001", created_at=at()),
    ]
    validated_df = intake.case_id_check(
        spark, given(*rows, chat(params={"case_id": "CU-2025-00001\n"}))
    )
    assert collect_sorted_values(validated_df, "verdict", "collides") == [
        ("malformed", False),
        ("overflow", False),
        ("valid", True),
    ]


def test_duplicate_documents_require_same_hash_and_case(spark, given):
    rows = [
        *[document(document_id, file_hash_sha256="h") for document_id in "abb"],
        document(case_id="C2", file_hash_sha256="h"),
    ]
    duplicates_df = intake.duplicate_documents(
        spark, given(*rows, document(), document())
    )
    assert collect_sorted_values(
        duplicates_df, "document_id", "survivor_id", "group_size"
    ) == [("b", "a", 2)]


def test_log_ingest_keeps_truncated_json_as_text_and_flags_server_errors(spark, given):
    rows = [
        log(payload='{"a', http_status=500),
        log(payload={"pageCount": "3"}, severity="info", http_status=499),
    ]
    parsed_df = operations.service_log_ingest(spark, given(*rows))
    assert collect_sorted_values(
        parsed_df, "severity", "payload_kind", "message", "page_count", "is_error"
    ) == [
        ("DEFAULT", "text", '{"a', None, True),
        ("INFO", "json", None, None, False),
    ]


def test_recent_errors_window_excludes_start_and_includes_end(spark, given):
    rows = [
        log(second, severity="error", logged_at=at(seconds=second))
        for second in (-600, -599, 0, 1)
    ]
    assert collect_sorted_values(
        operations.recent_error_logs(spark, given(*rows)), "position", "log_id"
    ) == [(1, 0), (2, -599)]


def test_health_alerts_fire_only_above_thresholds(spark, given):
    healthy_logs = [
        log(http_status=200, latency_ms=2000, logged_at=at(hours=hour))
        for hour in (0, 1)
        for _ in range(19 - hour)
    ]
    error_logs = [
        log(http_status=500, latency_ms=2001, logged_at=at(hours=hour))
        for hour in (0, 1)
    ]
    assert collect_sorted_values(
        operations.service_health_alerts(spark, given(*healthy_logs, *error_logs)),
        "p95_ms",
        "alerts",
        "level",
    ) == [
        (2000, [], "ok"),
        (2001, ["api_error_rate", "api_latency"], "critical"),
    ]


def test_throughput_includes_idle_hours_and_counts_distinct_documents(spark, given):
    rows = [
        *[reply(page_count=2, entities=entities(1.0)) for _ in range(2)],
        reply(outcome="transient", replied_at=at()),
    ]
    assert collect_sorted_values(
        operations.processing_throughput(spark, given(*rows)),
        "hour",
        "calls",
        "documents",
        "pages",
    ) == [
        (at(hours=-2), 2, 1, 4),
        (at(hours=-1), 0, 0, 0),
        (at(), 1, 0, 0),
    ]


def test_backlog_ignores_reply_that_predates_its_message(spark, given):
    rows = [
        *map(announcement, ["D1", "D1", "D2"]),
        reply(),
        reply(document_id="D2", replied_at=at(hours=-4)),
    ]
    assert collect_sorted_values(
        operations.message_backlog(spark, given(*rows)),
        "minute",
        "entered",
        "finished",
        "backlog",
    ) == [
        (at(hours=-3), 2, 0, 2),
        (at(hours=-2), 0, 1, 1),
    ]


def test_quota_level_thresholds_are_exclusive(spark, given):
    rows = [
        reply(page_count=pages, replied_at=at(minutes=pages))
        for pages in (48, 49, 60, 61)
    ]
    assert collect_sorted_values(
        operations.quota_usage_stream(spark, given(*rows)), "pages", "level"
    ) == [
        (48, "ok"),
        (49, "warning"),
        (60, "warning"),
        (61, "exceeded"),
    ]


def test_budget_alert_fires_when_total_cost_equals_threshold(spark, given):
    processor_logs = [log(1, service="processor", payload={"pageCount": 3000})] * 2
    warehouse = given(
        *processor_logs,
        query_history_entry(total_bytes_processed=10**12),
        case(),
        case(),
    )
    assert collect_sorted_values(
        operations.daily_usage_report(spark, warehouse), "pages", "cost_usd"
    ) == [(3000, 50)]
    assert collect_sorted_values(
        operations.cost_per_case(spark, warehouse), "month", "cost_per_case_usd"
    ) == [(DECEMBER, 25)]
    assert collect_sorted_values(
        operations.budget_alerts(spark, warehouse), "crossed", "over_dev_limit"
    ) == [([50], False)]


def test_costly_queries_exceed_one_gigabyte_and_running_queries_sort_last(spark, given):
    completed_times = {"start_time": at(), "end_time": at(seconds=2.9)}
    rows = [
        query_history_entry(job_id, total_bytes_processed=10**9 + extra_bytes, **times)
        for job_id, extra_bytes, times in [
            (1, 0, completed_times),
            (2, 1, {}),
            (3, 1, completed_times),
        ]
    ]
    assert collect_sorted_values(
        operations.costly_queries(spark, given(*rows)),
        "list_name",
        "position",
        "job_id",
        "duration_sec",
    ) == [
        ("largest", 1, 2, None),
        ("largest", 2, 3, 2),
        ("slowest", 1, 3, 2),
        ("slowest", 2, 2, None),
    ]


def test_confidence_rules_at_thresholds(spark, given):
    confidences = {"full_name": 0.95, "address": None, "ssn": 0.85, "memo": 0.6}
    rows = [
        field(name, field_name=name, confidence=confidence)
        for name, confidence in confidences.items()
    ]
    warehouse = given(
        document("D1"), *rows, field(document_id="D2"), correction(extraction_id="memo")
    )
    assert collect_sorted_values(
        quality.low_confidence_fields(spark, warehouse), "low_fields", "field_count"
    ) == [(["memo"], 4)]
    assert collect_sorted_values(
        quality.identity_confidence_gate(spark, warehouse), "failing_fields"
    ) == [["address", "full_name"]]
    assert collect_sorted_values(
        quality.case_confidence_scopes(spark, warehouse), "last_document_id", "hidden"
    ) == [("D2", True)]
    sweep_df = quality.confidence_threshold_sweep(spark, warehouse, [80, 81, 91])
    assert collect_sorted_values(
        sweep_df, "threshold_pct", "flagged", "caught", "missed"
    ) == [(80, 0, 0, 1), (81, 1, 1, 0), (91, 2, 1, 0)]
    rates_df = quality.correction_rate_by_field(spark, warehouse)
    assert dict(collect_sorted_values(rates_df, "field_name", "correction_rate")) == {
        **dict.fromkeys(confidences, 0),
        "memo": 1,
    }


def test_document_kpi_targets_are_missed_at_exact_thresholds(spark, given):
    rows = [document(case_id=f"C{i % 5}", file_hash_sha256="h") for i in range(19)]
    rows += [
        document("D1", status="FAILED"),
        field(extracted_at=at(days=-1, seconds=30)),
    ]
    assert collect_sorted_values(
        quality.document_kpi_report(spark, given(*rows)), "missed_targets"
    ) == [["failed", "resubmission", "speed"]]


def test_previous_value_comes_from_prior_revision_even_if_null(spark, given):
    rows = [
        correction("a", original_value="x"),
        correction("b", original_value="stale", corrected_value="y"),
    ]
    history_df = review.correction_history(spark, given(*rows))
    assert collect_sorted_values(
        history_df, "revision", "previous_value", "is_latest"
    ) == [(1, "x", False), (2, None, True)]


def test_review_queue_prioritizes_urgent_cases_then_cases_without_extractions(
    spark, given
):
    age_hours = {"C1": 22, "unread": 1, "urgent": 22.001}
    rows = [
        case(case_id, status="NEEDS_REVIEW", created_at=at(hours=-age))
        for case_id, age in age_hours.items()
    ]
    queue_df = review.review_queue(
        spark,
        given(*rows, field(confidence=0.1), field(case_id="urgent", confidence=0.85)),
    )
    assert collect_sorted_values(queue_df, "position", "case_id", "low_fields") == [
        (1, "urgent", 0),
        (2, "unread", 0),
        (3, "C1", 1),
    ]


def test_completion_estimates_grow_linearly_in_long_queue(spark, given):
    rows = [*[case(f"C{i:03}") for i in range(600)], *events(1, "REVIEW_COMPLETED")]
    estimates_df = review.completion_time_estimate(
        spark, given(*rows, *events(9, "REVIEW_COMPLETED", timestamp=at(days=-7)))
    )
    assert collect_sorted_values(estimates_df, "cases_ahead", "estimated_at") == [
        (i, at(weeks=i + 1)) for i in range(600)
    ]


def test_response_time_of_exactly_ten_minutes_misses_target(spark, given):
    rows = [
        *events(1, "CASE_CREATED", timestamp=at()),
        *events(1, "EXTRACTION_COMPLETED", timestamp=at(minutes=10)),
    ]
    report_df = review.processing_time_report(
        spark, given(*rows, *events(1, "REVIEW_COMPLETED"))
    )
    assert collect_sorted_values(
        report_df, "measure", "reached", "within_target", "mean_seconds"
    ) == [
        ("first_response", 1, 0, 600),
        ("review", 0, 0, None),
    ]


def test_mass_export_requires_over_100_exports_within_one_hour(spark, given):
    rows = [
        row
        for actor in ("al", "bo")
        for row in events(100, "CASE_EXPORTED", actor=actor, timestamp=at())
    ]
    rows += events(1, "CASE_EXPORTED", actor="al", timestamp=at(hours=-1))
    rows += events(1, "CASE_EXPORTED", actor="bo", timestamp=at(minutes=-55))
    warehouse = given(*rows, case("C1"), field(field_name="ssn"))
    assert collect_sorted_values(
        security.mass_export_suspects(spark, warehouse), "actor", "export_count"
    ) == [("bo", 101)]
    assert collect_sorted_values(
        security.mass_export_alert_stream(spark, warehouse), "actor", "window_start"
    ) == [("bo", at(minutes=-55))]
    assert collect_sorted_values(
        security.breach_exposure(spark, warehouse), "actor", "member_id", "ssn_exposed"
    ) == [("bo", "M-1", True)]


def test_request_rate_flags_over_100_requests_per_clock_minute(spark, given):
    rows = [
        log(remote_ip=ip, logged_at=at(), http_status=399)
        for ip in "ab"
        for _ in range(100)
    ]
    rows += [
        log(remote_ip="a", logged_at=at(seconds=60)),
        log(remote_ip="b", logged_at=at(seconds=59), http_status=400),
    ]
    violations_df = security.request_rate_stream(spark, given(*rows))
    assert collect_sorted_values(
        violations_df, "remote_ip", "excess", "refused_or_failed"
    ) == [("b", 1, 1)]


def test_busiest_day_breaks_ties_by_earliest_date(spark, given):
    footprint_df = security.actor_footprint(
        spark, given(event(), event(case_id=None, timestamp=at(days=-1)))
    )
    assert collect_sorted_values(
        footprint_df, "events", "cases", "addresses", "busiest_day"
    ) == [(2, 1, 0, date(2025, 12, 29))]


def test_storage_class_age_thresholds_are_inclusive(spark, given):
    class_by_age = {
        89: "STANDARD",
        90: "NEARLINE",
        364: "NEARLINE",
        365: "COLDLINE",
        2554: "COLDLINE",
        2555: "DELETE",
    }
    tiers_df = storage.storage_tiering(
        spark, given(*[document(uploaded_at=at(days=-age)) for age in class_by_age])
    )
    assert (
        dict(collect_sorted_values(tiers_df, "age_days", "storage_class"))
        == class_by_age
    )


def test_integrity_report_separates_duplicates_from_id_collisions_and_snapshot_keeps_both(
    spark, given
):
    warehouse = given(case("C1"), case("C1"), case("C2"), case("C2", created_at=at()))
    report_df = storage.table_integrity_report(spark, warehouse).filter("row_count > 0")
    assert collect_sorted_values(
        report_df, "row_count", "repeated_rows", "colliding_ids", "newest_at"
    ) == [(4, 1, 1, at())]
    assert collect_sorted_values(
        storage.snapshot_tables(spark, warehouse), "row_count"
    ) == [0, 0, 0, 0, 4]


def test_utilization_warns_above_80_percent_for_cpu_and_90_percent_for_slots(
    spark, given
):
    rows = [
        sample(used=600),
        sample(used=1000),
        sample(used=9, capacity=0),
        sample(used=801, service="worker"),
    ]
    utilization_df = operations.resource_utilization(
        spark, given(*rows, sample(used=900, resource="slots"))
    )
    assert collect_sorted_values(utilization_df, "utilization", "peak", "warning") == [
        (0.8, 1, False),
        (0.801, 0.801, True),
        (0.9, 0.9, False),
    ]


def test_staff_time_excludes_implausibly_long_durations(spark, given):
    rows = [
        activity(minutes=2),
        activity(minutes=3, activity=" DATA_ENTRY"),
        activity(minutes=481),
    ]
    report_df = management.staff_time_report(
        spark, given(*rows, activity(minutes=15, activity="advising"))
    )
    assert collect_sorted_values(
        report_df,
        "week",
        "implausible",
        "entry_minutes_per_case",
        "value_add_share",
        "missed_targets",
    ) == [(date(2025, 12, 29), 1, 5, 0.75, ["data_entry"])]


def test_satisfaction_uses_latest_valid_score_per_case(spark, given):
    rows = [
        *[survey_response(case_id="C1", score=score) for score in (0, 9, 11)],
        *[survey_response(score=n) for n in (6, 7, 10)],
    ]
    scores_df = management.member_satisfaction(spark, given(*rows))
    assert collect_sorted_values(
        scores_df, "answers", "net_promoter_score", "meets_target"
    ) == [(4, 25, False)]


def test_exam_target_requires_passing_over_95_percent_of_decided_checks(spark, given):
    rows = [
        *[exam_check(passed=True) for _ in range(19)],
        exam_check(passed=False, topic="privacy"),
        exam_check(),
    ]
    exams_df = management.exam_findings(spark, given(*rows))
    assert collect_sorted_values(
        exams_df, "topics", "undecided", "compliance_score", "meets_target"
    ) == [(["privacy"], 1, 0.95, False)]
