"""String helpers for name normalisation, labelling and masking."""

from __future__ import annotations

from collections.abc import Mapping

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    concat,
    initcap,
    lit,
    lower,
    map_from_arrays,
    nullif,
    pandas_udf,
    regexp_replace,
    right,
    split,
    transform,
    trim,
    try_element_at,
    when,
)

_CASED = r"[\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]"


def map_value(value: Column, mapping: Mapping[str, str | float]) -> Column:
    """Look up ``value`` in ``mapping``, returning null if there is no match."""
    return try_element_at(
        map_from_arrays(lit(list(mapping)), lit(list(mapping.values()))), value
    )


def matching_condition_names(**conditions: Column) -> Column:
    """Return an array of the names of the true conditions, in argument order."""
    return array_compact(
        array(*[when(condition, name) for name, condition in conditions.items()])
    )


def title_case(value: Column) -> Column:
    """Capitalise each sequence of cased letters, including after a digit: ``1099misc`` becomes ``1099Misc``."""
    tokens = split(value, f"(?<!{_CASED})(?={_CASED})")
    return array_join(transform(tokens, lambda token: initcap(token)), "")


def normalize_whitespace(value: Column | str) -> Column:
    """Collapse consecutive ASCII whitespace to a single space and trim both ends."""
    return trim(regexp_replace(value, r"\s+", " "))


def normalize_name(name: Column | str) -> Column:
    """Normalise a name to Unicode NFC, then lowercase and trim it; null if the result is empty."""

    @pandas_udf("string")
    def normalize_nfc(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC")

    return nullif(trim(lower(normalize_nfc(name))), lit(""))


def mask_ssn(ssn: Column | str) -> Column:
    """Mask all but the last four characters of a social security number."""
    return concat(lit("XXX-XX-"), right(ssn, lit(4)))
