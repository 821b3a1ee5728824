"""Tests for skew-handling operators: compare results with brute force and inspect Spark's physical plans."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, spark_partition_id, when

from caseflow.operators.components import find_component_roots
from caseflow.operators.distributions import compute_distribution
from caseflow.operators.keyed import (
    BROADCAST_LIMIT_SETTING,
    flagged,
    semi_join,
    get_distinct_keys,
    anti_join,
    lookup_join,
)
from caseflow.operators.ordered import (
    GroupSum,
    PreviousValue,
    RunningSum,
    with_window_measures,
    position,
    top_n_per_group,
)
from caseflow.plans.security import linked_application_groups
from tests.building import create_session_with_settings
from tests.comparing import (
    get_final_plan,
    collect_by_key,
    run_sql,
    collect_sorted_values,
)


def readings() -> list[tuple]:
    rng = random.Random(3)
    return [
        (
            row_id,
            rng.choice(["hot", "hot", None, f"g{rng.randrange(30)}"]),
            rng.choice([None] * 9 + [rng.randrange(9)]),
        )
        for row_id in rng.sample(range(999), 300)
    ]


def reference_connected_components(edges) -> dict:
    components = {}
    for edge in edges:
        merged = set(edge).union(*[components.get(node, ()) for node in edge])
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


@pytest.mark.parametrize("by", [["name"], []])
def test_window_measures_match_python_reference(as_if_huge, by):
    result_df = with_window_measures(
        as_if_huge.createDataFrame(readings(), "id int, name string, value int"),
        by,
        [desc("id")],
        place=position(),
        so_far=RunningSum(col("id")),
        total=GroupSum(col("id")),
        before=PreviousValue(col("value")),
    )
    groups = defaultdict(list)
    for row_id, name, value in sorted(readings(), reverse=True):
        groups[name if by else None].append((row_id, value))
    expected = []
    for rows in groups.values():
        running_sum, previous_value = 0, None
        for row_number, (row_id, value) in enumerate(rows, start=1):
            running_sum += row_id
            expected.append(
                (row_id, row_number, running_sum, sum(dict(rows)), previous_value)
            )
            previous_value = previous_value if value is None else value
    assert collect_sorted_values(
        result_df, "id", "place", "so_far", "total", "before"
    ) == sorted(expected)


def test_large_group_is_split_across_partitions(as_if_huge):
    ranked_df = with_window_measures(
        as_if_huge.range(8000).withColumn("name", lit("hot")),
        ["name"],
        ["id"],
        place=position(),
    )
    partition_counts_df = ranked_df.groupBy(spark_partition_id()).agg(
        count("place").alias("rows")
    )
    assert max(collect_sorted_values(partition_counts_df, "rows")) < 4000


def test_percentiles_match_nearest_rank_reference(as_if_huge):
    df = as_if_huge.createDataFrame(readings(), "id int, name string, value int")
    stats_by_name = collect_by_key(
        compute_distribution(df, ["name"], "id", [1, 50, 95, 100]), "name"
    )
    for name, stats in stats_by_name.items():
        sorted_ids = sorted(row_id for row_id, group, _ in readings() if group == name)
        for percentile in (1, 50, 95, 100):
            assert (
                stats[f"p{percentile}"]
                == sorted_ids[math.ceil(len(sorted_ids) * percentile / 100) - 1]
            )
        assert stats["mean"] == pytest.approx(sum(sorted_ids) / len(sorted_ids))


def test_connected_components_handle_long_chains_and_large_star_graphs(spark):
    nodes = random.Random(5).sample(range(1000), 400)
    edges = [
        *zip(nodes[:200], nodes[1:200]),
        *[(nodes[200], node) for node in nodes[201:350]],
    ]
    edges += zip(nodes[350::2], nodes[351::2])
    roots_df = find_component_roots(
        spark.createDataFrame(
            [(max(edge), min(edge)) for edge in edges], "node int, lesser int"
        )
    )
    assert collect_sorted_values(roots_df, "node", "root") == sorted(
        pair
        for pair in reference_connected_components(edges).items()
        if pair[0] != pair[1]
    )


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_linked_groups_match_pairwise_transitive_closure(spark, folders, tables):
    folder = folders[tables]
    cases = run_sql(
        folder,
        "SELECT DISTINCT ON (case_id) * FROM loan_cases ORDER BY case_id, created_at DESC",
    )
    documents = run_sql(folder, "SELECT case_id, file_hash_sha256 FROM case_documents")

    def get_link_keys(case: dict) -> set:
        identifiers = [
            case["member_id"],
            (case["member_contact_email"] or "").strip(" ").lower(),
            case["member_contact_phone"],
        ]
        hashes = [
            ("file", doc["file_hash_sha256"])
            for doc in documents
            if doc["case_id"] == case["case_id"]
        ]
        return {
            (key_type, value)
            for key_type, value in [*enumerate(identifiers), *hashes]
            if value and value.strip(" ")
        }

    link_keys = {case["case_id"]: get_link_keys(case) for case in cases}
    group_by_case = reference_connected_components(
        (src, dst)
        for src in link_keys
        for dst in link_keys
        if src == dst or link_keys[src] & link_keys[dst]
    )
    members = defaultdict(list)
    for case in cases:
        members[group_by_case[case["case_id"]]].append(case["member_id"])
    result_df = linked_application_groups(spark, folder)
    assert collect_sorted_values(
        result_df, "case_id", "group_id", "group_cases", "group_members"
    ) == sorted(
        (case_id, group_id, len(members[group_id]), len(set(members[group_id])))
        for case_id, group_id in group_by_case.items()
    )


def test_null_join_keys_never_match(spark):
    df = spark.createDataFrame([("a",), (None,)], "name string")
    assert collect_sorted_values(semi_join(df, df, ["name"]), "name") == ["a"]
    assert collect_sorted_values(anti_join(df, df, ["name"]), "name") == [None]
    assert collect_sorted_values(
        flagged(df, df, ["name"], "found"), "name", "found"
    ) == [(None, False), ("a", True)]


def test_int_and_bigint_join_keys_match(spark):
    assert (
        semi_join(
            spark.range(3), spark.range(2).selectExpr("int(id) AS id"), ["id"]
        ).count()
        == 2
    )


def test_aqe_skew_join_applies_between_two_aggregations(spark):
    skew_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    ids_df = create_session_with_settings(spark, skew_settings).range(
        0, 60_000, numPartitions=8
    )
    facts_df = ids_df.withColumn(
        "name", when(col("id") % 3 > 0, col("id")).otherwise(0)
    )
    lookup_df = facts_df.groupBy("name").agg(F.max("id").alias("newest"))
    assert "skew=true" in get_final_plan(
        lookup_join(facts_df, lookup_df, ["name"]).groupBy("name").sum("id", "newest")
    )


def test_top_n_applies_partial_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("name", col("id") % 3)
    plan = get_final_plan(top_n_per_group(df, ["name"], ["id"], 5, "place"))
    assert "row_number(), 5, Partial" in plan


def test_top_n_with_large_limit_is_split_across_partitions(as_if_huge):
    top_df = top_n_per_group(
        as_if_huge.range(8000).withColumn("name", lit("hot")),
        ["name"],
        ["id"],
        5000,
        "place",
    )
    assert collect_sorted_values(top_df, "id", "place") == [
        (row_id, row_id + 1) for row_id in range(5000)
    ]
    assert (
        max(
            collect_sorted_values(top_df.groupBy(spark_partition_id()).count(), "count")
        )
        < 4000
    )


@pytest.mark.parametrize(("limit", "broadcast"), [("1000000", True), ("100", False)])
def test_join_keys_are_broadcast_only_within_size_limit(spark, limit, broadcast):
    session = create_session_with_settings(
        spark,
        {BROADCAST_LIMIT_SETTING: limit, "spark.sql.autoBroadcastJoinThreshold": "-1"},
    )
    filtered_df = semi_join(
        session.range(1000), get_distinct_keys(session.range(50), "id"), ["id"]
    )
    assert ("Broadcast" in get_final_plan(filtered_df)) == broadcast
    assert filtered_df.count() == 50
