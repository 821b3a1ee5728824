"""Tests for decontamination, checking the suffix automaton against a brute-force n-gram search."""

from __future__ import annotations

import random
import re

import pytest

from caseflow.llm.decontamination import (
    ContaminationThresholds,
    decontaminate,
    find_contamination,
)
from caseflow.llm.suffix_automaton import SuffixAutomaton
from caseflow.llm.window_sieve import (
    WindowBloomFilter,
    build_bloom_filter,
    window_hashes,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    get_physical_plan,
    prose,
    create_docs_df,
    create_texts_df,
    with_extra_columns,
)

QUESTION = "Which of the following twelve words comes last in this invented question"


def create_items_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def reference_occurrences(items, words) -> set[tuple]:
    return {
        (end, width, item_id)
        for item_id, item_words, width in items
        for start in range(len(item_words) - width + 1)
        for end in range(width, len(words) + 1)
        if words[end - width : end] == item_words[start : start + width]
    }


def reference_tokenize(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def test_automaton_finds_all_matching_windows():
    rng = random.Random(6)
    for _ in range(400):
        sequences = [
            "".join(rng.choices("abc", k=rng.randint(1, 12)))
            for _ in range(rng.randint(0, 6))
        ]
        items = [
            (item_id, sequence, rng.randint(1, len(sequence)))
            for item_id, sequence in enumerate(sequences)
        ]
        automaton, words = SuffixAutomaton(items), "".join(
            rng.choices([*"abcd", *sequences], k=12)
        )
        actual = {
            (end, window[1], item_id)
            for end, window in automaton.occurrences(words)
            for item_id in automaton.owners(window)
        }
        assert actual == reference_occurrences(items, words)


@pytest.mark.parametrize("automaton_bytes", [2**20, 150])
def test_results_do_not_depend_on_the_number_of_automata(as_if_huge, automaton_bytes):
    rng = random.Random(9)

    def random_text(n_words: int) -> str:
        return "".join(
            rng.choice(["a", "A", "é", "É"]) + rng.choice([" ", ",\n", "_"])
            for _ in range(n_words)
        )

    items = [(i, random_text(rng.randint(4, 16))) for i in range(14)]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            random_text(8) + rng.choice(items)[1][rng.randint(0, 6) :] + random_text(20)
            for _ in range(150)
        ),
    ]
    tokenized_items = [
        (str(item_id), reference_tokenize(text), min(10, len(reference_tokenize(text))))
        for item_id, text in items
    ]
    items_df = create_items_df(
        as_if_huge, [*items, items[0], (90, None), (91, "..."), (None, items[1][1])]
    )
    for row in find_contamination(
        create_texts_df(as_if_huge, texts), items_df, automaton_bytes=automaton_bytes
    ).collect():
        words = reference_tokenize(row.text)
        expected = reference_occurrences(tokenized_items, words)
        assert (row.n_words, row.n_hit) == (
            len(words),
            len(
                {end - offset for end, width, _ in expected for offset in range(width)}
            ),
        )
        assert row.item_ids == sorted({item_id for *_, item_id in expected})
        assert all(
            reference_tokenize(row.text[span.start : span.end])
            == words[span.first_word : span.end_word]
            for span in row.spans
        )


def test_removes_matching_spans_and_rejects_mostly_contaminated_documents(spark):
    prefix = prose(1, 150_000)
    suffix = prose(2)
    first_nine_words = " ".join(QUESTION.split()[:9])
    texts = [
        f"{prefix} «: {QUESTION.upper().replace(' ', ', ')}? {suffix}",
        f"{first_nine_words} {suffix}",
        f"Q: {QUESTION}",
        None,
        "",
    ]
    rows = collect_sorted_by_id(
        decontaminate(
            create_texts_df(spark, texts), create_items_df(spark, [(1, QUESTION)])
        )
    )
    assert [row.clean_text for row in rows] == [
        f"{prefix} «: […]? {suffix}",
        texts[1],
        "Q: […]",
        None,
        "",
    ]
    assert [row.kept for row in rows] == [True, True, False, True, True]


def test_span_removal_does_not_create_new_matches(spark):
    words = QUESTION.split()
    items_df = create_items_df(spark, [(1, QUESTION)])
    cleaned_df = decontaminate(
        create_texts_df(spark, [" ".join(words[:6] + words + words[6:])]), items_df
    )
    assert (
        find_contamination(
            cleaned_df.selectExpr("doc_id", "clean_text AS text"), items_df
        )
        .first()
        .n_hit
        == 0
    )


def test_short_match_counts_when_it_meets_min_item_coverage(spark):
    texts = [" ".join(QUESTION.split()[2:end]) for end in (7, 8)]
    result_df = find_contamination(
        create_texts_df(spark, texts),
        create_items_df(spark, [(1, QUESTION)]),
        ContaminationThresholds(min_item_coverage=0.5),
    )
    assert [row.n_hit for row in collect_sorted_by_id(result_df)] == [0, 6]


def test_empty_benchmark_yields_no_matches(spark):
    row = decontaminate(
        create_texts_df(spark, [QUESTION]), create_items_df(spark, [])
    ).first()
    assert (row.n_words, row.n_hit, row.item_ids, row.clean_text, row.kept) == (
        12,
        0,
        [],
        QUESTION,
        True,
    )


def test_filtering_result_does_not_reevaluate_python_udf(spark):
    filtered_df = decontaminate(
        create_texts_df(spark, [QUESTION]), create_items_df(spark, [(1, QUESTION)])
    ).filter("kept")
    assert get_physical_plan(filtered_df).count("ArrowEvalPython") == 1


def test_single_automaton_requires_no_shuffle_or_join(as_if_huge):
    plan = get_physical_plan(
        decontaminate(
            create_texts_df(as_if_huge, [QUESTION]),
            create_items_df(as_if_huge, [(1, QUESTION)]),
        )
    )
    assert "Exchange" not in plan and "Join" not in plan


@pytest.mark.parametrize(("automaton_bytes", "passes"), [(2**20, 1), (200, 2)])
def test_corpus_scan_count_does_not_grow_with_benchmark_size(
    spark, automaton_bytes, passes
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    items = [(i, prose(i, 30)) for i in range(8)]
    docs = create_texts_df(
        spark, [prose(100), f"{prose(101)} {items[0][1]} {items[7][1]}", None]
    )
    instrumented_df = docs.mapInArrow(count_rows_read, docs.schema)
    result_df = find_contamination(
        instrumented_df, create_items_df(spark, items), automaton_bytes=automaton_bytes
    )
    assert [(row.n_hit, row.item_ids) for row in collect_sorted_by_id(result_df)] == [
        (0, []),
        (60, ["0", "7"]),
        (0, []),
    ]
    assert rows_read.value == 3 * passes


def test_salted_hot_shard_finds_all_matches(as_if_huge):
    items = [
        (i, f"{prose(i, 20)} {QUESTION}" if i < 3 else prose(i, 30)) for i in range(8)
    ]
    texts = [
        f"{prose(i)} {QUESTION}" if i % 3 == 0 else prose(i) for i in range(100, 400)
    ]
    result_df = find_contamination(
        create_texts_df(as_if_huge, texts),
        create_items_df(as_if_huge, items),
        automaton_bytes=100,
    )
    expected = [
        (12, ["0", "1", "2"]) if text.endswith(QUESTION) else (0, []) for text in texts
    ]
    assert [
        (row.n_hit, row.item_ids) for row in collect_sorted_by_id(result_df)
    ] == expected


def test_sharded_search_handles_duplicate_rows_and_null_ids(spark):
    items = [(1, QUESTION), (2, prose(2, 30)), (None, "Short item")]
    extra_columns = ["key", "shard", "lane", "windows"]
    rows = [
        (1, QUESTION),
        (1, QUESTION),
        (1, prose(3)),
        (None, items[1][1]),
        (None, "a short item"),
        (None, None),
    ]
    docs = with_extra_columns(create_docs_df(spark, rows), [*extra_columns, "spans"])
    result_rows = find_contamination(
        docs, create_items_df(spark, items), automaton_bytes=50
    ).collect()
    expected_hits = [(12, ["1"]), (12, ["1"]), (0, []), (30, ["2"]), (2, []), (0, [])]
    actual = [
        ((row.doc_id, row.text), (row.n_hit, row.item_ids)) for row in result_rows
    ]
    assert sorted(actual, key=str) == sorted(zip(rows, expected_hits), key=str)
    assert all(row[name] == name for row in result_rows for name in extra_columns)


@pytest.mark.parametrize("texts", [[], [prose(50), None]], ids=["empty", "clean"])
def test_shards_without_candidate_documents_yield_no_matches(spark, texts):
    items_df = create_items_df(spark, [(i, prose(i, 30)) for i in range(4)])
    result_df = find_contamination(
        create_texts_df(spark, texts), items_df, automaton_bytes=100
    )
    assert [(row.n_hit, row.item_ids) for row in result_df.collect()] == [
        (0, [])
    ] * len(texts)


def test_distributed_bloom_filter_build_matches_local_build(spark):
    hashes = window_hashes(prose(1, 5000).encode().split(), [7])
    local_filter = WindowBloomFilter(100_000, [7])
    local_filter.add(hashes)
    windows_df = spark.createDataFrame(
        [(7, window_hash) for window_hash in hashes.tolist()], "width int, window long"
    )
    distributed_filter = build_bloom_filter(windows_df, 100_000)
    assert (
        len(local_filter.blocks) > 1
        and distributed_filter.widths == {7}
        and (distributed_filter.blocks == local_filter.blocks).all()
    )


@pytest.mark.parametrize("size", [1, 100, 50_000])
def test_bloom_filter_has_no_false_negatives_at_any_size(size):
    rng = random.Random(size)
    bloom_filter = WindowBloomFilter(size, range(1, 13))
    items = [
        (prose(seed, 20).encode().split(), rng.randint(1, 12)) for seed in range(100)
    ]
    assert not bloom_filter.suspects(items[0][0])
    for words, width in items:
        bloom_filter.add(window_hashes(words, [width]))
    for words, width in items:
        assert all(
            bloom_filter.suspects([b"x", *words[start : start + width]])
            for start in range(len(words) - width + 1)
        )
    assert not bloom_filter.suspects([])


def test_bloom_filter_has_low_false_positive_rate():
    items = [prose(seed, 40).encode() for seed in range(300)]
    bloom_filter = WindowBloomFilter(sum(map(len, items)), [10])
    for item in items:
        bloom_filter.add(window_hashes(item.split(), [10]))
    assert (
        sum(
            bool(bloom_filter.suspects(prose(seed, 500).encode().split()))
            for seed in range(1000, 1200)
        )
        <= 2
    )
