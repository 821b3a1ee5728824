"""Compare each query with its reference SQL on sample, edge-case and empty tables."""

from __future__ import annotations

import pytest
from caseflow.plans import get_all_queries, get_query_sql
from tests.comparing import assert_same_rows, collect_rows, run_sql

parametrize_queries = pytest.mark.parametrize(
    "query",
    [
        pytest.param(query, id=name)
        for name, query in get_all_queries().items()
        if get_query_sql(query)
    ],
)
DEDUPLICATING_REPORTS = """
    actor_footprint audit_trail breach_exposure case_access_report case_confidence_scopes case_detail_view
    case_id_check case_summary_report cases_of_day completion_time_estimate confidence_policies
    confidence_threshold_sweep correction_rate_by_field cost_per_case document_extraction_summary document_kpi_report
    documents_received duplicate_documents extraction_accuracy_report identity_confidence_gate identity_profile_match
    itemised_bill kpi_scorecard low_confidence_fields masked_case_view newest_cases storage_tiering
""".split()


@parametrize_queries
def test_matches_sql_on_sample_tables(spark, folders, query):
    assert_same_rows(
        collect_rows(query(spark, folders["sample"])),
        run_sql(folders["sample"], get_query_sql(query)),
    )


@parametrize_queries
def test_matches_sql_on_edge_case_tables_treated_as_large(as_if_huge, folders, query):
    expected = run_sql(folders["awkward"], get_query_sql(query))
    assert expected
    assert_same_rows(collect_rows(query(as_if_huge, folders["awkward"])), expected)


@parametrize_queries
def test_matches_sql_on_empty_tables(spark, folders, query):
    assert_same_rows(
        collect_rows(query(spark, folders["empty"])),
        run_sql(folders["empty"], get_query_sql(query)),
    )
