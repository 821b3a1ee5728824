"""Test budget allocation against hand-computed and recursive references, and sampling against the seeded order."""

from __future__ import annotations

import random
import re
from collections import Counter
from dataclasses import replace
from fractions import Fraction
from itertools import accumulate

import pytest
from pyspark.sql.functions import array, lit, posexplode, xxhash64

from caseflow.llm.mixing import Level, Mixture, allocate_leaf_budgets, sample_mixture
from tests.llm.corpus import get_physical_plan

LEVELS = (Level("lang", {"en": 3, "de": 1, "xx": 0}), Level("source"))
DOCS_SCHEMA = "doc_id long, text string, lang string, source string"


def collect_budgets(
    spark, available: dict[tuple, int], mixture: Mixture
) -> dict[tuple, int]:
    leaves_df = spark.createDataFrame(
        [(list(path), n) for path, n in available.items()],
        "key array<string>, available long",
    )
    return {
        tuple(row.key): row.budget
        for row in allocate_leaf_budgets(leaves_df, mixture).collect()
    }


def reference_budgets(
    available: dict[tuple, int], levels, remaining: Fraction, depth: int = 0
) -> dict[tuple, Fraction]:
    if depth == len(levels):
        return dict.fromkeys(available, remaining)
    branches = {
        name: {path: n for path, n in available.items() if path[depth] == name}
        for name in {p[depth] for p in available}
    }
    weights = {name: Fraction(levels[depth].weights.get(name, 1)) for name in branches}
    allocations = dict.fromkeys(branches, Fraction(0))
    while remaining and (
        unsaturated := [
            name
            for name in branches
            if allocations[name] < sum(branches[name].values())
        ]
    ):
        budget_per_weight = remaining / sum(weights[name] for name in unsaturated)
        for name in unsaturated:
            increment = min(
                budget_per_weight * weights[name],
                sum(branches[name].values()) - allocations[name],
            )
            allocations[name] += increment
            remaining -= increment
    subtree_budgets = [
        reference_budgets(branches[name], levels, allocations[name], depth + 1)
        for name in branches
    ]
    return {
        path: budget for subtree in subtree_budgets for path, budget in subtree.items()
    }


def test_shortfall_is_reallocated_to_siblings_first(spark):
    available = {
        ("en", "a"): 50,
        ("en", "b"): 1000,
        ("de", "a"): 1000,
        ("xx", "a"): 1000,
    }
    assert collect_budgets(spark, available, Mixture(LEVELS, 400)) == {
        ("en", "a"): 50,
        ("en", "b"): 250,
        ("de", "a"): 100,
    }


def test_shortfall_propagates_to_parent_when_siblings_reach_max_epochs(spark):
    available = {
        ("en", "a"): 50,
        ("en", "b"): 60,
        ("de", "a"): 1000,
        (None, None): 1000,
    }
    budgets = collect_budgets(spark, available, Mixture(LEVELS, 500, max_epochs=2))
    assert budgets == {
        ("en", "a"): 100,
        ("en", "b"): 120,
        ("de", "a"): 140,
        (None, None): 140,
    }


def test_large_budgets_in_deep_tree_match_reference_implementation(as_if_huge):
    rng = random.Random(4)
    levels = [
        Level(column, {name: rng.randint(1, 9) for name in "abcdefghij"})
        for column in ("domain", "lang", "source")
    ]
    paths = {
        (rng.choice("abc"), rng.choice("abc"), rng.choice("abcdefghij"))
        for _ in range(200)
    }
    available = {
        path: rng.randint(1, 10 ** rng.randint(10, 13)) for path in sorted(paths)
    }
    total = sum(available.values()) * 2 // 3
    budgets = collect_budgets(as_if_huge, available, Mixture(levels, total))
    expected = reference_budgets(available, levels, Fraction(total))
    assert sum(budgets.values()) == total
    assert all(abs(budgets[path] - expected[path]) < len(levels) for path in available)


@pytest.mark.parametrize("huge", [False, True])
def test_each_leaf_samples_full_epochs_then_prefix_closest_to_budget(
    spark, as_if_huge, huge
):
    rng = random.Random(8)
    rows = [
        (
            n,
            "w " * rng.randint(1, 30),
            "en" if n < 30 else "de",
            "hot" if n % 5 else "cold",
        )
        for n in range(300)
    ]
    docs = (as_if_huge if huge else spark).createDataFrame(rows, DOCS_SCHEMA)
    sampled_rows = sample_mixture(
        docs, Mixture(LEVELS, 1400, max_epochs=3, seed=5)
    ).collect()
    sort_keys = [
        xxhash64(lit(5), lit(epoch), xxhash64("doc_id", "text")) for epoch in range(3)
    ]
    ordered_rows = (
        docs.select("*", posexplode(array(*sort_keys))).orderBy("pos", "col").collect()
    )
    budgets = {(row.lang, row.source): row.leaf_budget for row in sampled_rows}
    assert sum(budgets.values()) == 1400 and {row.epoch for row in sampled_rows} == {
        0,
        1,
        2,
    }
    for leaf, budget in budgets.items():
        leaf_rows = [row for row in ordered_rows if (row.lang, row.source) == leaf]
        deviations = [
            abs(tokens - budget)
            for tokens in accumulate(
                (len(row.text) // 2 for row in leaf_rows), initial=0
            )
        ]
        expected = sorted(
            (row.doc_id, row.pos)
            for row in leaf_rows[: deviations.index(min(deviations))]
        )
        assert (
            sorted(
                (row.doc_id, row.epoch)
                for row in sampled_rows
                if (row.lang, row.source) == leaf
            )
            == expected
        )


def test_sample_depends_on_seed_but_not_partitioning(spark):
    docs = spark.createDataFrame([(n, "w", "en", "a") for n in range(100)], DOCS_SCHEMA)
    mixture = Mixture(LEVELS, corpus_share=0.5)
    runs = [
        (docs, mixture),
        (docs.repartition(5), mixture),
        (docs, replace(mixture, seed=1)),
    ]
    baseline, repartitioned, reseeded = (
        {row.doc_id for row in sample_mixture(*run).collect()} for run in runs
    )
    assert (
        baseline == repartitioned != reseeded and len(baseline) == len(reseeded) == 50
    )


def test_budget_exceeding_corpus_size_samples_all_rows_with_tokens(spark):
    rows = [
        (1, "a b", "en", "s"),
        (1, "a b", "en", "s"),
        (None, "c", None, None),
        (2, None, "de", "s"),
        (3, "", "en", "t"),
    ]
    sampled_df = sample_mixture(
        spark.createDataFrame([*rows, (4, "w " * 500_000, "de", "u")], DOCS_SCHEMA),
        Mixture(LEVELS, 10**9, max_epochs=2),
    )
    assert Counter(row.doc_id for row in sampled_df.select("doc_id").collect()) == {
        1: 4,
        None: 2,
        4: 2,
    }


def test_rejects_negative_weights():
    with pytest.raises(ValueError):
        Level("lang", {"en": -1})


def test_plan_has_no_python_udfs_or_hash_shuffle(spark, folders):
    plan = get_physical_plan(
        sample_mixture(
            spark.read.parquet(f"{folders['sample']}/documents.parquet"),
            Mixture(LEVELS, 1000),
        )
    )
    assert not re.search("Python|Arrow|Pandas|Exchange hash", plan)
