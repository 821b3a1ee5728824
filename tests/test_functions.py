"""Tests for the column helpers, mostly using Python's standard library as the reference."""

from __future__ import annotations

import json
import unicodedata
from datetime import date, datetime, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, isnull, lit

from caseflow.functions import ids, payloads, text, times
from tests.building import create_session_with_settings

batch_settings = settings(
    max_examples=6, deadline=None, derandomize=True, database=None
)
json_values = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(max_size=4),
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(st.sampled_from("aAb"), children, max_size=2),
    max_leaves=3,
)


def evaluate_expression(spark, values, expression, data_type="string") -> list:
    df = spark.createDataFrame(
        [(value,) for value in values], f"value {data_type}"
    ).coalesce(1)
    return [row[0] for row in df.select(expression).collect()]


def parse_json_texts(spark, bodies, *columns) -> list[tuple]:
    df = spark.createDataFrame([(body,) for body in bodies], "body string").coalesce(1)
    return [
        tuple(row)
        for row in payloads.with_parsed_json(df, "body", "a").select(*columns).collect()
    ]


@pytest.mark.alone
@batch_settings
@given(values=st.lists(json_values, min_size=30, max_size=30))
def test_json_parsing_preserves_value_types(spark, values):
    bodies = [json.dumps({"b": value, "a": value}) for value in values]
    columns = (
        payloads.string("json.a"),
        payloads.variant_to_long("json.a"),
        payloads.is_missing("json.a"),
    )
    assert parse_json_texts(spark, bodies, *columns) == [
        (
            value if isinstance(value, str) else None,
            value if type(value) is int and -(2**63) <= value < 2**63 else None,
            value is None,
        )
        for value in values
    ]


def test_json_parsing_requires_single_well_formed_object(spark):
    # Synthetic payloads, deliberately malformed.
    valid_body = '{"a": [1, {"b": "}"}], "c": 2}'
    invalid_bodies = [valid_body[:length] for length in range(len(valid_body))]
    invalid_bodies += [
        valid_body + suffix
        for suffix in (
            "x",
            "}",
            "]",
            ",",
            ",{}",
            ",null",
            ",null] x",
            ',{"_end_of_text":0}]',
            valid_body,
        )
    ]
    invalid_bodies += [
        None,
        f"[{valid_body}]",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
        '{"a": 01}',
        '{"a": "\t"}',
        "null",
        '""',
    ]
    assert set(parse_json_texts(spark, invalid_bodies, isnull("json"))) == {(True,)}
    assert set(
        parse_json_texts(
            spark, [valid_body, f"\n {valid_body}\t", "{}"], isnull("json")
        )
    ) == {(False,)}


def test_duplicate_json_keys_use_last_value_at_any_depth(spark):
    bodies = ['{"a": 1, "a": {"b": 2}}', '{"a": {"b": 1, "b": 2}}']
    assert parse_json_texts(
        spark, bodies, payloads.variant_to_long(payloads.member("json.a", "b"))
    ) == [(2,), (2,)]


def test_numeric_literals_keep_original_formatting(spark):
    literals = ["12.50", "1e3", "-0", "12345678.9", "1" * 45, "true"]
    bodies = [
        f'{{"x": "q\\"7\\\\", "y": [-1, false], "a": {literal}}}'
        for literal in literals
    ]
    text_col = payloads.text(
        "json.a", payloads.parse_numbers_as_strings("body", "a string")["a"]
    )
    assert parse_json_texts(spark, bodies, text_col) == [
        (literal,) for literal in literals
    ]


def test_large_payloads_are_parsed_without_truncation(spark):
    body = json.dumps(
        {"notes": 'a "quoted" 1\n' * 100_000, "list": ["x"] * 100_000, "a": 2.5}
    )
    assert parse_json_texts(
        spark,
        [body],
        payloads.text(
            "json.a", payloads.parse_numbers_as_strings("body", "a string")["a"]
        ),
    ) == [("2.5",)]


@pytest.mark.alone
@batch_settings
@given(values=st.lists(st.text("aZ9 '-éÉßǆΣσ日", max_size=8), min_size=40, max_size=40))
def test_title_case_matches_python_str_title(spark, values):
    def normalize_final_sigma(value: str) -> str:
        return value.replace("ς", "σ")

    actual = evaluate_expression(spark, values, text.title_case(col("value")))
    assert [normalize_final_sigma(value) for value in actual] == [
        normalize_final_sigma(value.title()) for value in values
    ]


def test_normalize_name_handles_case_whitespace_and_unicode_form(spark):
    names = [
        "Núñez",
        " NÚÑEZ ",
        unicodedata.normalize("NFD", "Núñez"),
        "Nunez",
        "  ",
        None,
    ]
    assert evaluate_expression(spark, names, text.normalize_name("value")) == [
        "núñez"
    ] * 3 + ["nunez", None, None]


def test_mask_ssn_reveals_at_most_four_characters(spark):
    # Synthetic SSNs.
    masked = evaluate_expression(
        spark, ["900-12-3456", "12", "", None], text.mask_ssn("value")
    )
    assert masked == ["XXX-XX-3456", "XXX-XX-12", "XXX-XX-", None]


def test_case_ids_are_zero_padded_without_truncation(spark):
    case_ids = evaluate_expression(
        spark, [7, 123456], ids.case_id(lit("2025"), col("value")), "bigint"
    )
    assert case_ids == ["CU-2025-00007", "CU-2025-123456"]


def test_derived_ids_avoid_concatenation_collisions(spark):
    id_cols = [
        ids.derive_id("x", *map(lit, parts)) for parts in (("ab", "c"), ("a", "bc"))
    ]
    first_id, second_id = spark.range(1).select(*id_cols).first()
    assert first_id != second_id


def test_time_helpers_ignore_session_time_zone_and_dst(spark):
    timestamps = [
        datetime(2025, 3, 8, 12, 0, 0, 5, timezone.utc),
        datetime(1969, 12, 31, 23, 59, 59, 0, timezone.utc),
    ]
    new_york_session = create_session_with_settings(
        spark, {"spark.sql.session.timeZone": "America/New_York"}
    )
    assert evaluate_expression(
        new_york_session, timestamps, times.utc_day("value"), "timestamp"
    ) == [date(2025, 3, 8), date(1969, 12, 31)]
    assert evaluate_expression(
        new_york_session,
        timestamps,
        times.format_iso_timestamp(times.later("value", times.DAY)),
        "timestamp",
    ) == [
        "2025-03-09T12:00:00.000005Z",
        "1970-01-01T23:59:59.000000Z",
    ]
