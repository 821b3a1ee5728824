"""Test SimHash fingerprints, bit-sliced Hamming distances and grouping against brute-force references."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from caseflow.llm.bit_slices import find_close_pairs
from caseflow.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    fingerprint_of,
    near_duplicate_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    prose,
    create_docs_df,
    create_texts_df,
    with_extra_columns,
)

UINT64_MASK = 2**64 - 1


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
    )


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) & UINT64_MASK).bit_count()


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(component) for node, component in components.items()}


def generate_clustered_fingerprints(
    count: int, seed: int, free_bits: int = 64
) -> list[int]:
    """Generate signed 64-bit fingerprints by flipping a few bits of previously generated ones."""
    rng = random.Random(seed)
    bits = rng.sample(range(64), free_bits)
    fingerprints = [rng.getrandbits(64), 0, UINT64_MASK]
    while len(fingerprints) < count:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(0, 4)))
        )
    return np.array(fingerprints, np.uint64).view(np.int64).tolist()


def test_fingerprints_match_reference():
    for text in [
        *EDGE_CASE_TEXTS[1:],
        "A b",
        "a b c d",
        "É é X x y",
        prose(1),
        "go " * 70_000 + prose(2, 3000),
    ]:
        assert fingerprint_of(text) & UINT64_MASK == reference_fingerprint(text)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 8])
def test_close_pairs_match_brute_force_within_each_bucket(radius):
    sizes = [1, 2, 61, 64, 1, 65, 130, 3, 200]
    fingerprints = generate_clustered_fingerprints(sum(sizes), radius)
    buckets = np.repeat(range(len(sizes)), sizes)
    actual = [
        pair
        for batch in find_close_pairs(np.array(fingerprints), np.array(sizes), radius)
        for pair in zip(*batch)
    ]
    pairs = combinations(range(len(fingerprints)), 2)
    assert sorted(actual) == [
        (a, b)
        for a, b in pairs
        if buckets[a] == buckets[b]
        and hamming_distance(fingerprints[a], fingerprints[b]) <= radius
    ]


@pytest.mark.parametrize(
    ("radius", "bucket_size"), [(0, 4096), (2, 4096), (2, 16), (3, 64)]
)
def test_splitting_oversized_buckets_preserves_components(
    as_if_huge, radius, bucket_size
):
    fingerprints = generate_clustered_fingerprints(700, seed=1, free_bits=24)
    edges = build_fingerprint_edges(
        as_if_huge.createDataFrame(zip(fingerprints), "fingerprint long"),
        radius,
        bucket_size,
    ).collect()
    all_edges = [
        pair
        for pair in combinations(set(fingerprints), 2)
        if hamming_distance(*pair) <= radius
    ]
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, all_edges)


def test_near_duplicates_are_grouped_transitively(spark):
    revisions = [prose(1, 900).split()]
    rng = random.Random(1)
    for step in range(60):
        position = rng.randrange(900)
        revisions.append(
            [*revisions[-1][:position], f"edit{step}", *revisions[-1][position + 1 :]]
        )
    texts = [
        *map(prose, range(30)),
        *EDGE_CASE_TEXTS,
        *map(" ".join, revisions),
        prose(3).upper(),
    ]
    fingerprints = [reference_fingerprint(text) for text in texts]
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    expected = reference_connected_components(range(len(texts)), edges)
    assert any(
        hamming_distance(fingerprints[doc_id], fingerprints[min_id]) > 2
        for doc_id, min_id in expected.items()
    )
    rows = collect_sorted_by_id(near_duplicate_groups(create_texts_df(spark, texts)))
    assert [(row.fingerprint & UINT64_MASK, row.component_id) for row in rows] == [
        (fingerprints[doc_id], expected[doc_id]) for doc_id in expected
    ]


@pytest.mark.parametrize("huge", [False, True])
def test_deduplication_keeps_one_row_per_group(spark, as_if_huge, huge):
    text_a, text_b, text_c, text_d = map(prose, range(4))
    duplicates = [(doc_id, text_a) for doc_id in range(10, 200)]
    rows = [
        *duplicates,
        (None, text_a),
        (5, text_b),
        (5, text_b),
        (5, text_c),
        (None, text_d),
        (None, text_d),
        (8, None),
        (7, ""),
    ]
    deduplicated = drop_near_duplicates(
        create_docs_df(as_if_huge if huge else spark, rows)
    ).collect()
    assert sorted(map(tuple, deduplicated), key=str) == sorted(
        [(10, text_a), (5, text_b), (5, text_c), (None, text_d), (7, "")], key=str
    )


def test_handles_duplicate_rows_null_ids_and_extra_columns(spark):
    rows = [
        (3, "a b"),
        (3, "a b"),
        (None, "A  B"),
        (None, prose(1, 300_000)),
        (3, prose(2)),
    ]
    docs_df = with_extra_columns(
        create_docs_df(spark, rows),
        ["fingerprint", "component_id", "key", "group", "count", "_work0"],
    )
    groups = near_duplicate_groups(docs_df).select("doc_id", "component_id").collect()
    assert Counter(groups) == {(3, 3): 3, (None, 3): 1, (None, None): 1}
    assert [list(row[2:]) for row in drop_near_duplicates(docs_df).collect()] == [
        docs_df.columns[2:]
    ] * 3
    assert (
        near_duplicate_groups(docs_df.limit(0)).collect()
        == drop_near_duplicates(docs_df.limit(0)).collect()
        == []
    )
