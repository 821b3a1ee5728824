"""Tests for PII detection and redaction. All addresses and numbers in this file are fake."""

from __future__ import annotations

import random
import re

import pytest

from caseflow.llm.personal_data import (
    BootstrapConfig,
    find_personal_data,
    redact_personal_data,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    get_physical_plan,
    create_texts_df,
)

CARD = "4111 1111 1111 1111"


def is_luhn_valid(number: str) -> bool:
    digits = [int(digit) for digit in reversed(number)]
    return (
        sum(digits[::2] + [sum(divmod(2 * digit, 10)) for digit in digits[1::2]]) % 10
        == 0
    )


def reference_search(text: str | None) -> list[tuple]:
    def extract_digits(value: str) -> str:
        return re.sub("[^0-9]", "", value)

    detectors = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 16 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    matches = (
        (kind, is_valid, match)
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
    )
    return sorted(
        (*match.span(), kind) for kind, is_valid, match in matches if is_valid(match[0])
    )


def collect_unvalidated_spans(spark, texts, **options) -> list[list[tuple[str, str]]]:
    rows = collect_sorted_by_id(
        find_personal_data(create_texts_df(spark, texts), **options)
    )
    return [
        [
            (span.kind, row.text[span.start : span.end])
            for span in row.spans
            if not span.validated
        ]
        for row in rows
    ]


def make_phone_texts(template: str, count: int = 6) -> list[str]:
    return [template.format(f"+1 202 555 010{i}") for i in range(count)]


@pytest.mark.parametrize("huge", [False, True])
def test_validated_spans_match_reference_implementation(spark, as_if_huge, huge):
    fragments = [
        "a",
        "b.c",
        "@",
        ".",
        "-",
        " ",
        "+",
        "1",
        "25",
        "256",
        "007",
        "(",
        ")",
        "😀",
        "é",
        "\n",
        "x@y.z",
        "1.2.3",
        CARD,
    ]
    rng = random.Random(5)
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "0000000000001.2.3.4",
        *("".join(rng.choices(fragments, k=40)) for _ in range(400)),
    ]
    rows = collect_sorted_by_id(
        find_personal_data(create_texts_df(as_if_huge if huge else spark, texts))
    )
    assert {kind for text in texts for *_, kind in reference_search(text)} == {
        "email",
        "ip",
        "card",
        "phone",
    }
    for row in rows:
        validated = [span[:3] for span in row.spans if span.validated]
        assert validated == reference_search(row.text)
        for span in row.spans:
            assert span.validated or all(
                span.end <= start or end <= span.start for start, end, _ in validated
            )


def test_handles_long_tokens_and_many_matches_without_truncation(spark):
    texts = [
        "7" * 300_000 + " a@b.c",
        "a" * 300_000 + " 1.2.3.4",
        "x@" + "a." * 100_000 + "z",
        "é 10.0.0.1, " * 30_000,
    ]
    rows = collect_sorted_by_id(find_personal_data(create_texts_df(spark, texts)))
    assert [sum(span.validated for span in row.spans) for row in rows] == [
        1,
        1,
        1,
        30_000,
    ]
    assert [row.spans[-1].end for row in rows] == [300_006, 300_008, 200_003, 359_998]


def test_high_confidence_context_detects_unseen_phone_formats(spark):
    texts = [
        "Please call me on 0171 5550123.",
        "Order 0171 5550999 has shipped.",
        *make_phone_texts("Just call me on {} today"),
    ]
    assert collect_unvalidated_spans(spark, texts)[:2] == [
        [("phone", "0171 5550123")],
        [],
    ]


def test_bootstrapping_propagates_one_hop_per_iteration(spark):
    local_phones = [f"(202) 555-014{i}" for i in range(5)]
    texts = [
        "Fax: 202.555.0199",
        *make_phone_texts("ring us at {}", 10),
        *(f"ring us at {phone}\nFax: {phone}" for phone in local_phones),
    ]
    assert (
        collect_unvalidated_spans(
            spark, texts, settings=BootstrapConfig(iterations=1, min_confidence=0.5)
        )[0]
        == []
    )
    assert collect_unvalidated_spans(
        spark, texts, settings=BootstrapConfig(iterations=2, min_confidence=0.5)
    )[0] == [("phone", "202.555.0199")]


def test_bootstrapping_ignores_duplicates_ambiguous_contexts_and_invalid_formats(spark):
    duplicates = ["dial 5550123456", *["dial +1 202 555 0100"] * 20]
    ambiguous = [
        "see 5550123457",
        *make_phone_texts("see {}", 4),
        *(f"see user{i}@example.org" for i in range(4)),
    ]
    invalid_format = ["text me at room12b", *make_phone_texts("text me at {}")]
    assert not any(
        collect_unvalidated_spans(spark, duplicates + ambiguous + invalid_format)
    )


def test_custom_seeds_bootstrap_new_pii_type(spark):
    texts = [f"member number MB-{i}0042 applied" for i in range(6)]
    seeds_df = spark.createDataFrame(
        [("member", f"MB-{i}0042") for i in range(1, 6)], "kind string, value string"
    )
    assert collect_unvalidated_spans(spark, texts, seeds=seeds_df) == [
        [("member", f"MB-{i}0042")] for i in range(6)
    ]


def test_redaction_masks_overlapping_spans_once_and_preserves_other_text(spark):
    texts = ["a@1.2.3.4\ufeff😀 and 10.0.0.1", "é 10.0.0.1, " * 30_000, "nothing", None]
    assert [
        row.clean_text
        for row in collect_sorted_by_id(
            redact_personal_data(create_texts_df(spark, texts), mask="#")
        )
    ] == [
        "#\ufeff😀 and #",
        "é #, " * 30_000,
        "nothing",
        None,
    ]


def test_plan_has_no_python_udfs(spark, folders):
    plan = get_physical_plan(
        redact_personal_data(
            spark.read.parquet(f"{folders['sample']}/documents.parquet")
        )
    )
    assert not re.search("Python|Arrow|Pandas", plan)
