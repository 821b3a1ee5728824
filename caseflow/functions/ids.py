"""Deterministic identifiers that stay the same across job reruns and task retries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    format_string,
    lit,
    sha2,
    substring,
    to_json,
    when,
    xxhash64,
)


def derive_id(prefix: str, *parts: Column | str) -> Column:
    """Build ``<prefix>-<hash>`` from the first 128 bits of the SHA-256 of ``parts`` (string or integer columns)."""
    hash_input = to_json(array(lit(prefix), *[concat(part, lit("")) for part in parts]))
    return concat(lit(f"{prefix}-"), substring(sha2(hash_input, 256), 1, 32))


def message_id(namespace: str, *parts: Column | str) -> Column:
    """Build a message ID that is always negative, to avoid colliding with the broker's sequential IDs."""
    return xxhash64(lit(namespace), *parts).bitwiseOR(lit(-(2**63)))


def case_id(year: Column | str, sequence_number: Column) -> Column:
    """Format ``CU-<year>-<number>``, zero-padding the number to five digits without truncating it."""
    return format_string("CU-%s-%05d", year, sequence_number)


def classify_case_id(candidate: Column) -> Column:
    """Return ``valid`` for CU-YYYY-NNNNN, ``overflow`` if the number exceeds five digits, else ``malformed``."""
    return (
        when(candidate.rlike(r"\ACU-[0-9]{4}-[0-9]{5}\z"), "valid")
        .when(candidate.rlike(r"\ACU-[0-9]{4}-[0-9]{6,}\z"), "overflow")
        .otherwise("malformed")
    )
