"""Tests for language ID codewords, decoding and held-out accuracy, using synthetic languages."""

from __future__ import annotations

import random
from itertools import combinations
from string import ascii_lowercase

import numpy as np
import pytest

from caseflow.llm.language_id import (
    LanguageModel,
    codewords,
    identify_languages,
    train_language_model,
)
from tests.llm.corpus import SYLLABLES, collect_sorted_by_id, prose, create_texts_df


def train_model(spark, rows, **options) -> LanguageModel:
    return train_language_model(
        spark.createDataFrame(rows, "text string, lang string"), **options
    )


@pytest.mark.parametrize("languages", [2, 3, 4, 5, 6, 16, 17, 100])
def test_hamming_distance_exceeds_half_codeword_length_and_no_bit_is_constant(
    languages,
):
    codebook = codewords(languages)
    assert (
        min((left != right).sum() for left, right in combinations(codebook, 2))
        > codebook.shape[1] / 2
    )
    assert (codebook.min(axis=0) < codebook.max(axis=0)).all()


def test_decoding_corrects_single_bit_errors_and_downweights_unreliable_bits():
    codebook, languages = codewords(4), list("abcd")
    uniform_model = LanguageModel(
        languages, codebook, np.empty(0), np.ones_like(codebook)
    )
    for bit in range(7):
        assert (
            uniform_model.decode(
                3 * codebook[2] * np.where(np.arange(7) == bit, -1, 1)
            )[0]
            == "c"
        )
    differing_bits = np.flatnonzero(codebook[0] != codebook[1])
    margins = 3 * codebook[0]
    reliability = np.ones_like(codebook)
    margins[differing_bits[:2]] *= -1
    assert uniform_model.decode(margins)[2] == pytest.approx(0)
    reliability[1, differing_bits[2:]] = 0.3
    assert (
        LanguageModel(languages, codebook, np.empty(0), reliability).decode(margins)[0]
        == "b"
    )


def test_handles_rare_languages_edge_cases_and_mixed_language_texts(as_if_huge):
    counts = {"en": 700, "de": 300, "es": 300, "ru": 1}
    rows = [
        (prose(seed, 40, lang), lang)
        for lang, count in counts.items()
        for seed in range(count)
    ]
    model = train_model(
        as_if_huge,
        [*rows, *rows[:50], (None, "xx"), ("123", "xx"), ("words", None)],
        texts_per_language=500,
    )
    assert model.languages == ["de", "en", "es", "ru"]
    german_with_english_prefix = prose(1, 2000, "en") + prose(1, 200_000, "de")
    unseen_texts = [
        *(prose(-1, 30, lang) for lang in SYLLABLES),
        german_with_english_prefix,
        None,
        "",
        "12 + 3 ́",
    ]
    mixed_texts = [
        f"{prose(-2, n_words, 'de')} {prose(-2, 200 - n_words, 'es')}"
        for n_words in range(60, 140)
    ]
    rows = collect_sorted_by_id(
        identify_languages(
            create_texts_df(as_if_huge, unseen_texts + mixed_texts), model
        )
    )
    assert [row.lang_pred for row in rows[:8]] == [
        *SYLLABLES,
        "de",
        "und",
        "und",
        "und",
    ]
    assert [round(row.score) for row in rows[:8]] == [1] * 5 + [0] * 3
    assert not any(row.ambiguous for row in rows[:8]) and any(
        row.ambiguous for row in rows[8:]
    )


def test_distinguishes_many_languages_with_same_alphabet(spark):
    def generate_text(language: int, seed: int) -> str:
        language_rng = random.Random(language)
        text_rng = random.Random(seed)
        syllables = [
            "".join(language_rng.choices(ascii_lowercase, k=2)) for _ in range(30)
        ]
        return " ".join("".join(text_rng.choices(syllables, k=2)) for _ in range(15))

    model = train_model(
        spark,
        [
            (generate_text(language, seed), f"l{language}")
            for language in range(20)
            for seed in range(30)
        ],
    )
    rows = collect_sorted_by_id(
        identify_languages(
            create_texts_df(
                spark, [generate_text(n % 20, 1000 + n) for n in range(200)]
            ),
            model,
        )
    )
    assert sum(row.lang_pred == f"l{row.doc_id % 20}" for row in rows) >= 196


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0, False)), ([("hej", "sv")], ("sv", 1, False))]
)
def test_handles_empty_and_single_language_training_sets(spark, rows, expected):
    assert (
        identify_languages(
            create_texts_df(spark, ["hello"]), train_model(spark, rows)
        ).first()[2:]
        == expected
    )
