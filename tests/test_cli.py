"""Tests for the command-line interface."""

from __future__ import annotations

from datetime import date, datetime, timezone

import pytest

from caseflow.cli import build_parser, main
from caseflow.plans import get_all_queries
from tests.building import at, case
from tests.comparing import collect_sorted_values


def options(*args: str):
    return build_parser().parse_args([*args, "--tables", "somewhere"])


def test_help_includes_docstring_for_every_query(capsys):
    parser = build_parser()
    for name, query in get_all_queries().items():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "".join(query.__doc__.split()) in "".join(
            capsys.readouterr().out.split()
        )


def test_now_and_today_default_to_current_time():
    start_time = datetime.now(timezone.utc)
    assert start_time <= options("review_queue").now <= datetime.now(timezone.utc)
    assert options("retention_purge").today >= start_time.date()


def test_options_are_parsed_using_query_parameter_types():
    assert options("review_queue", "--now", "2025-12-30T19:00+01:00").now == at()
    assert options("cases_of_day", "--day", "2025-01-02").day == date(2025, 1, 2)
    assert options("confidence_threshold_sweep", "--percents", "60", "99").percents == [
        60,
        99,
    ]
    assert options("extraction_worker_stream", "--threshold", "0.9").threshold == 0.9
    assert options("application_fraud_scores", "--no-retrain").retrain is False
    assert options("audit_trail").case_ids is None


def test_query_writes_result_to_output_path(spark, given, tmp_path):
    tables_path = given(case("C1", metadata={"insured": True})).base
    output_path = str(tmp_path / "result")
    main(
        [
            "metadata_custom_fields",
            "--tables",
            tables_path,
            "--attributes",
            '{"insured": "boolean"}',
            "--output",
            output_path,
        ]
    )
    assert collect_sorted_values(
        spark.read.parquet(output_path), "case_id", "insured"
    ) == [("C1", True)]


def test_sql_command_runs_parameterized_statement(given, capsys):
    statement = "SELECT member_id FROM loan_cases WHERE case_id = :id"
    tables_path = given(
        case("C1", member_id="wanted"), case("C2", member_id="other")
    ).base
    main(
        [
            "sql",
            "--tables",
            tables_path,
            "--statement",
            statement,
            "--values",
            '{"id": "C1"}',
        ]
    )
    stdout = capsys.readouterr().out
    assert "wanted" in stdout and "other" not in stdout
