"""Detect credentials in text in three stages of increasing cost.

An Aho-Corasick automaton finds the keywords of all rules in one pass. Each rule's regex is then evaluated only at
offsets where one of its keywords starts. Finally, each match must pass the rule's validator, which filters out false
positives for token formats with an embedded checksum.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase, digits

import ahocorasick
from pyspark.sql import DataFrame

from caseflow.llm.frames import batched_udf, sanitize_text, with_struct_fields
from caseflow.llm.spans import with_spans_replaced

_SECRETS_SCHEMA = "struct<secrets: array<struct<kind: string, start: int, end: int, value_start: int>>>"

# Translation tables that normalize text for keyword search: one lowercases letters, the other maps hex digits to "0".
CASE_FOLD = bytes.maketrans(ascii_uppercase.encode(), ascii_lowercase.encode())
HEX_DIGIT_FOLD = bytes.maketrans(b"123456789abcdef", b"0" * 15)

# Alphabets of the checksummed encodings, and the Bech32 checksum generator (BIP 173).
_BASE62 = digits + ascii_uppercase + ascii_lowercase
_BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
_BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


@dataclass(frozen=True)
class SecretRule:
    """Detection rule for one kind of secret.

    Every match of ``pattern`` must start with one of the ASCII ``keywords`` after normalization with ``fold``. The
    secret is the named group ``value`` if present, otherwise the whole match. It is reported if it passes ``valid``.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    valid: Callable[[str], bool]
    fold: bytes = CASE_FOLD


def _decode(text: str, alphabet: str) -> int:
    return reduce(lambda acc, char: acc * len(alphabet) + alphabet.index(char), text, 0)


def has_crc32_suffix(token: str) -> bool:
    """Check that the last six characters are the Base62-encoded CRC-32 of the payload between the prefix and them."""
    body = token.partition("_")[2]
    return _decode(body[-6:], _BASE62) == zlib.crc32(body[:-6].encode())


def is_base58check(token: str) -> bool:
    """Check that the last four decoded bytes match the first four bytes of the payload's double SHA-256."""
    number = _decode(token, _BASE58)
    decoded = number.to_bytes((number.bit_length() + 7) // 8)
    return (
        hashlib.sha256(hashlib.sha256(decoded[:-4]).digest()).digest()[:4]
        == decoded[-4:]
    )


def is_bech32(token: str) -> bool:
    """Check that the Bech32 checksum over the prefix and data is valid."""
    prefix, _, data = token.lower().rpartition("1")
    high_bits, low_bits = zip(*(divmod(ord(char), 32) for char in prefix))
    remainder = 1
    for value in [*high_bits, 0, *low_bits, *map(_BECH32.index, data)]:
        terms = (
            term
            for bit, term in enumerate(_BECH32_GENERATOR, 25)
            if remainder >> bit & 1
        )
        remainder = reduce(int.__xor__, terms, (remainder & 0x1FFFFFF) << 5 | value)
    return remainder == 1


GENERIC_RULES = (
    SecretRule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
        lambda value: len(value) >= 8,
    ),
    SecretRule("access", ("AKIA",), r"AKIA[A-Z0-9]+", lambda value: len(value) >= 16),
    SecretRule(
        "hex",
        ("0" * 32,),
        r"[0-9a-f]+",
        lambda value: len(value) >= 32,
        fold=HEX_DIGIT_FOLD,
    ),
)
# Published token formats with an embedded checksum.
CHECKSUM_RULES = (
    SecretRule(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        r"gh[pousr]_[A-Za-z0-9]{36}",
        has_crc32_suffix,
    ),
    SecretRule("npm", ("npm_",), r"npm_[A-Za-z0-9]{36}", has_crc32_suffix),
    SecretRule(
        "wallet",
        ("xprv", "yprv", "zprv"),
        rf"[xyz]prv[{_BASE58}]{{107}}",
        is_base58check,
    ),
    SecretRule(
        "age",
        ("AGE-SECRET-KEY-1",),
        rf"AGE-SECRET-KEY-1[{_BECH32.upper()}]{{58}}",
        is_bech32,
    ),
)
RULES = GENERIC_RULES + CHECKSUM_RULES


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Add ``secrets``, an array of ``(kind, start, end, value_start)`` sorted by start and then by rule order.

    Offsets are in code points. Each rule yields its leftmost non-overlapping matches; a match that fails validation is
    dropped without rescanning its span. Matches of different rules may overlap. Null and empty texts have no matches.

    Each text is scanned in full without a shuffle; ids, duplicate rows and other columns pass through unchanged.
    """
    scanner = _Scanner(rules)
    return with_struct_fields(
        docs,
        batched_udf(lambda text: (list(scanner.scan(text)),), _SECRETS_SCHEMA)(
            sanitize_text()
        ),
    )


def redact_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, mask: str = "[SECRET]"
) -> DataFrame:
    """Run `find_secrets` and add ``clean_text`` with each secret replaced by ``mask``. Null text stays null."""
    return with_spans_replaced(
        find_secrets(docs, rules), "secrets", mask, start="value_start"
    )


class _Scanner:
    """Secret scanner with one compiled regex per rule and one keyword automaton per ``fold`` translation table."""

    def __init__(self, rules: Sequence[SecretRule]):
        self.rules = [(rule, re.compile(rule.pattern, re.ASCII)) for rule in rules]
        self.automata = defaultdict(ahocorasick.Automaton)
        for rule_index, rule in enumerate(rules):
            automaton = self.automata[rule.fold]
            for keyword in rule.keywords:
                normalized = keyword.encode("ascii").translate(rule.fold).decode()
                automaton.add_word(
                    normalized,
                    (*automaton.get(normalized, ()), (len(normalized), rule_index)),
                )
        for automaton in self.automata.values():
            automaton.make_automaton()

    def scan(self, text: str) -> Iterator[tuple[str, int, int, int]]:
        last_match_ends = [0] * len(self.rules)
        for start, rule_index in sorted(self._hits(text)):
            rule, regex = self.rules[rule_index]
            if start >= last_match_ends[rule_index] and (
                match := regex.match(text, start)
            ):
                last_match_ends[rule_index] = match.end()
                value_group = regex.groupindex.get("value", 0)
                if rule.valid(match[value_group]):
                    yield rule.kind, start, match.end(), match.start(value_group)

    def _hits(self, text: str) -> Iterator[tuple[int, int]]:
        ascii_bytes = text.encode(
            "ascii", "replace"
        )  # One byte per code point, so offsets are preserved.
        for fold, automaton in self.automata.items():
            for end_index, keywords in automaton.iter(
                ascii_bytes.translate(fold).decode()
            ):
                for length, rule_index in keywords:
                    yield end_index + 1 - length, rule_index
