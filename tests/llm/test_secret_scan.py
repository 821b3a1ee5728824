"""All credentials in this file are fake test data and grant no access."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from string import ascii_lowercase, ascii_uppercase, digits

from caseflow.llm.secret_scan import find_secrets, is_bech32, redact_secrets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    prose,
    create_texts_df,
)

ALPHANUMERIC = digits + ascii_uppercase + ascii_lowercase


def spelled(number: int, alphabet: str) -> str:
    return (
        spelled(number // len(alphabet), alphabet) + alphabet[number % len(alphabet)]
        if number
        else ""
    )


def reference_search(text: str | None) -> list[tuple]:
    rules = [
        (
            "assign",
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            8,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_prefiltered_scan_matches_reference_search(spark):
    keywords = [
        "token",
        "ToKeN",
        "passwd",
        "password",
        "api_key",
        "APIKEY",
        "ſecret",
        "toKen",
        "AKIA",
        "akia",
    ]
    fragments = [
        *keywords,
        *"=:' \"\n😀?",
        "ABCD1234",
        "0123456789abcdef",
        "fedcba9876543210f",
        "x",
    ]
    rng = random.Random(11)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=40)) for _ in range(2000)),
        prose(1, 200_000) + "f" * 50_000,
    ]
    rows = collect_sorted_by_id(find_secrets(create_texts_df(spark, texts)))
    assert [[span[:3] for span in row.secrets] for row in rows] == [
        reference_search(text) for text in texts
    ]
    assert {span.kind for row in rows for span in row.secrets} == {
        "assign",
        "access",
        "hex",
    }


def test_reports_only_tokens_with_valid_checksum(spark):
    body = "MadeUpForThisTest0123456789abc"
    body_with_crc = body + spelled(zlib.crc32(body.encode()), ALPHANUMERIC).rjust(
        6, "0"
    )
    key_bytes = bytes.fromhex("0488ade4") + bytes(41) + bytes(range(33))
    checksum = hashlib.sha256(hashlib.sha256(key_bytes).digest()).digest()[:4]
    wallet_key = spelled(
        int.from_bytes(key_bytes + checksum), re.sub("[0OIl]", "", ALPHANUMERIC)
    )
    age_key = "AGE-SECRET-KEY-1" + "GFPYYSJZ" * 6 + "GFPQ4EGAEX"
    tokens = [f"ghp_{body_with_crc}", f"npm_{body_with_crc}", wallet_key, age_key]
    corrupted = [
        (
            f"{token[:30]}7{token[31:]}"
            if token[30] != "7"
            else f"{token[:30]}8{token[31:]}"
        )
        for token in tokens
    ]
    rows = collect_sorted_by_id(
        find_secrets(
            create_texts_df(spark, [f"é {token}." for token in tokens + corrupted])
        )
    )
    kinds = ["github", "npm", "wallet", "age"]
    assert [row.secrets for row in rows[:4]] == [
        [(kind, 2, 2 + len(token), 2)] for kind, token in zip(kinds, tokens)
    ]
    assert [row.secrets for row in rows[4:]] == [[]] * 4


def test_bech32_accepts_spec_test_vectors():
    assert is_bech32("A12UEL5L") and is_bech32(
        "abcdef1qpzry9x8gf2tvdw0s3jn54khce6mua7lmqqqxw"
    )
    assert not is_bech32("A12UEL5M")


def test_redaction_masks_each_secret_once_and_preserves_other_text(spark):
    texts = [
        f'😀 token = "{"ab12" * 10}" and AKIA{"Z" * 16}!',
        "password: short",
        None,
        "",
    ]
    rows = collect_sorted_by_id(redact_secrets(create_texts_df(spark, texts)))
    assert [row.clean_text for row in rows] == [
        '😀 token = "[SECRET]" and [SECRET]!',
        *texts[1:],
    ]
