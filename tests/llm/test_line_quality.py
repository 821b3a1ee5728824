"""Tests for line-level quality filtering. All low-quality text in this file is synthetic."""

from __future__ import annotations

import random
import re

from pyspark.sql.functions import avg, col

from caseflow.llm.line_quality import QualityRules, clean_lines
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    prose,
    create_texts_df,
)

WORD_PATTERN = r"[^ \t-\r]+"


def reference_counts(text: str) -> tuple:
    words = re.findall(WORD_PATTERN, text)
    lines = text.split("\n")
    trigrams = [words[i : i + 3] for i in range(len(words) - 2)]
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigrams.count(trigram) > 1
        for offset in range(3)
    }
    n_dup_lines = sum(
        bool(re.search(WORD_PATTERN, line)) and line in lines[:i]
        for i, line in enumerate(lines)
    )
    return (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text)),
        n_dup_lines,
        len(repeated_positions),
    )


def test_counts_match_reference_implementation(spark):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "".join(rng.choices("ab#é😀   \n\n\r\t\x1c\x85\xa0", k=rng.randint(1, 300)))
            for _ in range(300)
        ),
    ]
    for row in clean_lines(create_texts_df(spark, texts)).collect():
        counts = (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
        )
        assert counts == reference_counts(row.text or "")
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert not (row.base_failed and row.kept)


def test_rules_remove_matching_lines_and_preserve_prose(spark):
    paragraph = prose(1, 60).replace("\n", " ") + " It even names a privacy policy."
    lines = [
        "Home | News | About.",
        paragraph,
        "",
        "Read more…",
        "BUY!! NOW!! $$$.",
        "a heading",
        "Fine.",
        "Fine.",
        "All Rights Reserved.",
    ]
    row = clean_lines(create_texts_df(spark, ["\n".join(lines)])).first()
    assert [tuple(line) for line in row.removed_lines] == [
        (0, "navigation"),
        (3, "navigation"),
        (4, "excess_punctuation"),
        (5, "no_sentence_end"),
        (7, "repeated"),
        (8, "boilerplate"),
    ]
    assert (row.clean_text, row.kept) == (f"{paragraph}\n\nFine.", True)


def test_rejects_document_only_when_removed_fraction_exceeds_threshold(spark):
    rows = collect_sorted_by_id(
        clean_lines(
            create_texts_df(spark, ["Good.\nabcde", "Good.\nabcdef"]),
            QualityRules(min_words=2),
        )
    )
    assert [(row.base_failed, row.removed_chars, row.kept) for row in rows] == [
        (False, 5, True),
        (False, 6, False),
    ]


def test_enforces_min_word_count_and_handles_very_long_texts(spark):
    rows = collect_sorted_by_id(
        clean_lines(
            create_texts_df(
                spark,
                [prose(1, 49), prose(1, 50), prose(1, 300_000), "Spam. " * 300_000],
            )
        )
    )
    assert [(row.n_words, row.kept) for row in rows] == [
        (49, False),
        (50, True),
        (300_000, True),
        (300_000, False),
    ]


def test_filter_decisions_match_sample_labels(spark, folders):
    docs, labels_df = (
        spark.read.parquet(f"{folders['large']}/{name}.parquet")
        for name in ("documents", "labels")
    )
    result_df = clean_lines(docs.join(labels_df, "doc_id")).filter("not base_failed")
    keep_rate_by_label = dict(
        result_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rate_by_label[1] > 0.97 and keep_rate_by_label[0] < 0.1
