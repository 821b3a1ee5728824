"""Line-level cleaning and document-level quality filtering.

Web pages often contain good prose surrounded by menus and legal notices. Each line is therefore checked against
navigation, boilerplate and punctuation rules, failing lines are removed, and a document is rejected only if too little
content remains. Words are split on ASCII whitespace and lines on line feeds.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from caseflow.llm.frames import batched_udf, sanitize_text, with_struct_fields

# Phrases found in consent banners, legal footers and other boilerplate.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use of cookies",
    "uses cookies",
)
# Link and button labels, matched against the whole line.
NAVIGATION_PHRASES = (
    "back to top",
    "click here",
    "contact us",
    "log in",
    "next page",
    "previous page",
    "read more",
    "sign in",
    "skip to content",
)

_SYMBOLS = b"#*$%&|<>"
_WHITE_SPACE = b" \t\n\v\f\r"
_MENU_SEPARATORS = tuple(f" {separator} " for separator in "|>»›·•/")
_SENTENCE_END = re.compile(r"""[.!?…]["'”’»)\]]*(?:\s|$)|[。！？।؟]""")
_MAX_BOILERPLATE_LENGTH = 200
_FINDINGS_SCHEMA = (
    "struct<n_words: long, word_chars: long, n_symbols: long, n_dup_lines: long, n_repeat_words: long,"
    " removed_chars: long, removed_lines: array<struct<line: int, rule: string>>, clean_text: string>"
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. The ``per_word`` ratios and phrase lists apply per line, the rest per document."""

    max_separators_per_word: float = 0.2
    max_marks_per_word: float = 0.3
    boilerplate: tuple[str, ...] = BOILERPLATE_PHRASES
    navigation: tuple[str, ...] = NAVIGATION_PHRASES
    max_removed_share: float = 0.5
    min_words: int = 50
    max_repeated_share: float = 0.5


def clean_lines(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Remove low-quality lines and flag which documents to keep, without a shuffle. Adds these columns:

    - ``clean_text``, ``removed_lines`` (zero-based line number and first failed rule) and ``removed_chars``;
    - metrics on the original text: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank duplicates
      of an earlier line) and ``n_repeat_words`` (words covered by a repeated trigram);
    - ``base_failed`` if the document is too short or has too many repeated words, and ``kept`` if it passes both
      checks and at most ``max_removed_share`` of its non-whitespace characters were removed.

    Blank lines are preserved. Null or empty text yields zero counts and an empty ``clean_text``, and is too short to
    be kept. Each text is evaluated independently and in full; ids, duplicate rows and other columns pass through.
    """
    metrics_df = with_struct_fields(
        docs,
        batched_udf(partial(_analyze_text, rules=rules), _FINDINGS_SCHEMA)(
            sanitize_text()
        ),
    )
    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        col("n_repeat_words") > rules.max_repeated_share * n_words
    )
    within_removal_limit = col("removed_chars") <= rules.max_removed_share * col(
        "word_chars"
    )
    return metrics_df.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & within_removal_limit}
    )


def _analyze_text(text: str, rules: QualityRules) -> tuple:
    words = []
    retained_lines = []
    removed_lines = []
    seen_lines = set()
    word_chars = n_symbols = n_dup_lines = removed_chars = 0
    for line_number, line in enumerate(text.split("\n")):
        line_bytes, failed_rule = line.encode(), None
        if line_words := line_bytes.split():
            line_symbols = _count_chars(line_bytes, _SYMBOLS)
            line_chars = len(line) - _count_chars(line_bytes, _WHITE_SPACE)
            failed_rule = (
                "repeated"
                if line in seen_lines
                else _first_failed_rule(line, len(line_words), line_symbols, rules)
            )
            seen_lines.add(line)
            words += line_words
            word_chars += line_chars
            n_symbols += line_symbols
            n_dup_lines += failed_rule == "repeated"
            removed_chars += line_chars if failed_rule else 0
        if failed_rule:
            removed_lines.append((line_number, failed_rule))
        else:
            retained_lines.append(line)
    metrics = (
        len(words),
        word_chars,
        n_symbols,
        n_dup_lines,
        _count_repeated_words(words),
    )
    return *metrics, removed_chars, removed_lines, "\n".join(retained_lines)


def _first_failed_rule(
    line: str, n_words: int, n_symbols: int, rules: QualityRules
) -> str | None:
    """Return the name of the first rule that a non-blank line fails, or None if it passes all of them."""
    if sum(map(line.count, _MENU_SEPARATORS)) > rules.max_separators_per_word * n_words:
        return "navigation"
    # Match phrases only in short lines, since a regular paragraph may legitimately mention a privacy policy.
    if len(line) <= _MAX_BOILERPLATE_LENGTH:
        lowered = line.lower()
        if lowered.strip(" \t\r.…!<>«»") in rules.navigation:
            return "navigation"
        if any(phrase in lowered for phrase in rules.boilerplate):
            return "boilerplate"
    if (
        n_symbols + line.count("!!") + line.count("??")
        > rules.max_marks_per_word * n_words
    ):
        return "excess_punctuation"
    return None if _SENTENCE_END.search(line) else "no_sentence_end"


def _count_chars(data: bytes, characters: bytes) -> int:
    return len(data) - len(data.translate(None, characters))


def _count_repeated_words(words: list[bytes]) -> int:
    trigram_counts = Counter(zip(words, words[1:], words[2:]))
    if len(trigram_counts) >= len(words) - 2:
        return 0
    occurrences = np.fromiter(
        map(trigram_counts.__getitem__, zip(words, words[1:], words[2:])),
        np.int64,
        len(words) - 2,
    )
    return int(np.count_nonzero(np.convolve(occurrences > 1, [1, 1, 1])))
