"""Detect personal data (PII) by bootstrapping from the contexts of known identifiers, using only Spark SQL functions.

Well-formed email addresses, IP addresses, card numbers and phone numbers serve as seeds. The words around each mention
yield context patterns such as ``call me _``. Patterns and identifiers form a bipartite graph whose two sides are scored
alternately, as in Snowball (Agichtein and Gravano, 2000): a pattern is trusted if most identifiers it matches are known
to be of one kind, and an identifier matched by trusted patterns is added to the known set.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    forall,
    get,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    product,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from caseflow.llm.expressions import bind, prefix_sums
from caseflow.llm.frames import (
    document_key,
    materialize_lookup,
    sanitize_text,
    with_lookup,
)
from caseflow.llm.spans import with_spans_replaced
from caseflow.operators.keyed import anti_join, lookup_join
from caseflow.session import checkpointed

_SPANS_SCHEMA = "array<struct<start: int, end: int, kind: string, validated: boolean, confidence: double>>"
_CONTEXT_CHARS = 64
_MIN_IDENTIFIER_LENGTH = 6


@dataclass(frozen=True)
class IdentifierRule:
    """Seeds must match ``pattern`` and pass ``valid``; discovered identifiers only need a match for ``resembles``."""

    pattern: str
    valid: Callable[[Column], Column]
    resembles: str


@dataclass(frozen=True)
class BootstrapConfig:
    """Iteration limit and thresholds for propagating labels through the graph.

    A pattern needs ``min_support`` known identifiers. Patterns and identifiers must score at least ``min_confidence``.
    Confidence propagated to an identifier is multiplied by ``damping``, so errors decay with distance from the seeds.
    """

    iterations: int = 3
    min_support: int = 3
    min_confidence: float = 0.6
    damping: float = 0.95


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _has_valid_octets(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 1, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    terms = transform(split(reverse(_extract_digits(value)), ""), luhn_term)
    return when(
        length(_extract_digits(value)).between(16, 19),
        aggregate(terms, lit(0), lambda acc, x: acc + x) % 10 == 0,
    )


# Lookbehinds and possessive quantifiers don't affect matches; they avoid quadratic time or deep stacks on long runs.
IDENTIFIER_RULES = {
    "email": IdentifierRule(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
        resembles="@",
    ),
    "ip": IdentifierRule(
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _has_valid_octets,
        resembles=r"^[0-9a-f]{1,4}(?:[:.-]{1,2}[0-9a-f]{1,4}){2,7}$",
    ),
    "card": IdentifierRule(
        r"[0-9](?:[ -]?[0-9])++",
        _is_card_number,
        resembles=r"^(?:[ .-]?[0-9x]){13,19}$",
    ),
    "phone": IdentifierRule(
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(8, 15),
        resembles=r"^(?:[ ().-]{0,2}[0-9]){7,15}$",
    ),
}

# Candidate identifiers: digit groups, hexadecimal groups, or words containing a digit or an at sign.
_CANDIDATE_PATTERN = (
    r"(?<![\p{L}\p{N}])(?:"
    r"(?:\([0-9]{2,5}\)|[0-9]{2,5})(?:[ .-][0-9]{2,8}){1,5}(?![\p{L}\p{N}])"
    r"|[0-9A-Fa-f]{1,4}(?::{1,2}[0-9A-Fa-f]{1,4}){2,7}(?![\p{L}\p{N}])"
    r"|(?=[A-Za-z._+-]{0,64}+[0-9@])[A-Za-z0-9]++(?:[@._+-]++[A-Za-z0-9]++)*+)"
)


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Add ``spans``, an array of ``(start, end, kind, validated, confidence)`` sorted by start.

    Offsets are in code points. Validated spans are the leftmost non-overlapping matches of each rule in
    `IDENTIFIER_RULES` that pass its validator; spans of different kinds may overlap. The remaining spans come from
    bootstrapping and never overlap a validated span. ``seeds``, with columns ``(kind, value)``, can supply additional
    known identifiers of any kind, such as account numbers.

    Pattern-identifier pairs are deduplicated, so duplicate texts add no evidence. Ties between kinds resolve to the
    one that sorts last. Null and empty texts have no spans, and long texts are scanned in full. Duplicate rows, rows
    with a null id and all other columns are preserved.
    """
    mentions = checkpointed(_extract_mentions(docs))
    validated_mentions = mentions.filter(isnotnull("kind")).withColumns(
        {"validated": lit(True), "confidence": lit(1.0)}
    )
    seed_instances = validated_mentions.select("instance", "kind")
    if seeds is not None:
        seed_instances = seed_instances.unionByName(
            seeds.select(lower("value").alias("instance"), "kind").dropna()
        )
    seed_instances = seed_instances.groupBy("instance").agg(F.max("kind").alias("kind"))
    known_instances = _bootstrap(
        _build_graph(mentions, settings), seed_instances, settings
    )
    discovered_mentions = lookup_join(
        mentions.filter(isnull("kind")).drop("kind"),
        known_instances,
        ["instance"],
        "inner",
    )
    spans = (
        validated_mentions.unionByName(
            discovered_mentions.withColumn("validated", lit(False))
        )
        .groupBy("key")
        .agg(
            sort_array(
                collect_list(struct("start", "end", "kind", "validated", "confidence"))
            ).alias("spans")
        )
    )
    empty_spans = array().cast(_SPANS_SCHEMA)
    return with_lookup(
        docs,
        document_key(),
        materialize_lookup(spans),
        lambda match: {"spans": coalesce(match["spans"], empty_spans)},
    )


def redact_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapConfig = BootstrapConfig(),
    mask: str = "[PERSONAL]",
) -> DataFrame:
    """Run `find_personal_data` and add ``clean_text`` with the spans replaced by ``mask``. Null text stays null."""
    return with_spans_replaced(find_personal_data(docs, seeds, settings), "spans", mask)


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Extract each distinct document's seed mentions, plus candidates (null ``kind``) that overlap no seed."""
    text = col("text")
    seeds = [
        _find_matches(text, rule.pattern, rule.valid, kind)
        for kind, rule in IDENTIFIER_RULES.items()
    ]
    candidates = _find_matches(
        text,
        _CANDIDATE_PATTERN,
        lambda value: length(value) >= _MIN_IDENTIFIER_LENGTH,
        None,
    )
    mentions = (
        docs.select(document_key().alias("key"), sanitize_text().alias("text"))
        .filter(text.rlike("[0-9@:]"))
        .select("key", inline(concat(*seeds, candidates)))
        .distinct()
    )
    is_seed = col("kind").isNotNull()
    doc_window = Window.partitionBy("key")
    prev_seed_end = F.max(when(is_seed, col("end"))).over(doc_window.orderBy("start"))
    next_seed_start = F.min(when(is_seed, col("start"))).over(
        doc_window.orderBy(desc("start"))
    )
    overlaps_seed = coalesce(
        (prev_seed_end > col("start")) | (next_seed_start < col("end")), lit(False)
    )
    return (
        mentions.withColumn("stands", is_seed | ~overlaps_seed)
        .filter("stands")
        .drop("stands")
    )


def _find_matches(
    text: Column, pattern: str, is_valid: Callable[[Column], Column], kind: str | None
) -> Column:
    """Return the valid matches of ``pattern``, deriving offsets and contexts from the gaps between all matches."""

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_mention(end: Column, index: Column) -> Column:
            return struct(
                (end - length(matches[index])).alias("start"),
                end.alias("end"),
                lit(kind).cast("string").alias("kind"),
                lower(matches[index]).alias("instance"),
                _context_patterns(gaps[index], gaps[index + 1]).alias("patterns"),
            )

        end_offsets = prefix_sums(
            transform(matches, lambda value, index: length(gaps[index]) + length(value))
        )
        return array_compact(
            transform(
                end_offsets,
                lambda end, index: when(
                    is_valid(matches[index]), build_mention(end, index)
                ),
            )
        )

    def build_mentions_or_empty(matches: Column) -> Column:
        mentions = bind(
            split(text, pattern), lambda gaps: locate_matches(matches, gaps)
        )
        return when(size(matches) > 0, mentions).otherwise(array())

    return bind(regexp_extract_all(text, lit(pattern), 0), build_mentions_or_empty)


def _context_patterns(text_before: Column, text_after: Column) -> Column:
    """Build a mention's context patterns: previous word, previous two words, both adjacent words and next two words."""

    def tokenize(context: Column) -> Column:
        return regexp_extract_all(
            regexp_replace(lower(context), "[0-9]+", "0"), lit(r"[\p{L}0]+"), 0
        )

    def build_patterns(left: Column, right: Column) -> Column:
        far_left = get(left, size(left) - 2)
        near_left = get(left, size(left) - 1)
        near_right = get(right, 0)
        far_right = get(right, 1)
        return array(
            concat(near_left, lit(" _")),
            concat(far_left, lit(" "), near_left, lit(" _")),
            concat(near_left, lit(" _ "), near_right),
            concat(lit("_ "), near_right, lit(" "), far_right),
        )

    width = lit(_CONTEXT_CHARS)
    context_tokens = array(
        tokenize(F.right(text_before, width)), tokenize(F.left(text_after, width))
    )
    return array_compact(
        bind(context_tokens, lambda tokens: build_patterns(tokens[0], tokens[1]))
    )


def _build_graph(mentions: DataFrame, settings: BootstrapConfig) -> DataFrame:
    """Return ``(pattern, instance, degree)`` edges for patterns with enough identifiers to reach ``min_support``."""
    edges = mentions.select(explode("patterns").alias("pattern"), "instance").distinct()
    degrees = edges.groupBy("pattern").agg(F.count("*").alias("degree"))
    return checkpointed(
        lookup_join(
            edges,
            degrees.filter(col("degree") >= settings.min_support),
            ["pattern"],
            "inner",
        )
    )


def _bootstrap(
    edges: DataFrame, seeds: DataFrame, settings: BootstrapConfig
) -> DataFrame:
    """Return seed and discovered identifiers as ``(instance, kind, confidence)``. Stop early if the count is stable."""
    known_instances = seed_instances = checkpointed(
        seeds.withColumn("confidence", lit(1.0))
    )
    count = 0
    for _ in range(settings.iterations):
        trusted_edges = lookup_join(
            edges,
            _find_trusted_patterns(edges, known_instances, settings),
            ["pattern"],
            "inner",
        )
        discovered_instances = checkpointed(
            anti_join(
                _score_instances(trusted_edges, settings), seed_instances, ["instance"]
            )
        )
        known_instances = seed_instances.unionByName(discovered_instances)
        prev_count = count
        count = discovered_instances.count()
        if count == prev_count:
            break
    return known_instances


def _find_trusted_patterns(
    edges: DataFrame, known_instances: DataFrame, settings: BootstrapConfig
) -> DataFrame:
    """Return trusted patterns, scored by the smoothed fraction of their identifiers known to be of one kind."""
    scores = (
        lookup_join(edges, known_instances, ["instance"], "inner")
        .groupBy("pattern", "kind")
        .agg(
            F.count("*").alias("support"),
            (F.sum("confidence") / (F.max("degree") + 1)).alias("confidence"),
        )
    )
    return _select_best_kind(
        scores.filter(col("support") >= settings.min_support), "pattern", settings
    )


def _score_instances(trusted_edges: DataFrame, settings: BootstrapConfig) -> DataFrame:
    """Score each identifier by the damped probability that at least one of its trusted patterns is correct."""
    format_checks = [
        when(col("kind") == kind, col("instance").rlike(rule.resembles))
        for kind, rule in IDENTIFIER_RULES.items()
    ]
    scores = (
        trusted_edges.filter(coalesce(*format_checks, lit(True)))
        .groupBy("instance", "kind")
        .agg(
            (settings.damping * (1 - product(1 - col("confidence")))).alias(
                "confidence"
            )
        )
    )
    return _select_best_kind(scores, "instance", settings)


def _select_best_kind(
    scores: DataFrame, node_col: str, settings: BootstrapConfig
) -> DataFrame:
    # Round so that floating-point summation order cannot flip a score at the threshold.
    rounded_scores = scores.withColumn("confidence", F.round("confidence", 9))
    accepted_scores = rounded_scores.filter(
        col("confidence") >= settings.min_confidence
    )
    return (
        accepted_scores.groupBy(node_col)
        .agg(F.max(struct("confidence", "kind")).alias("best"))
        .select(node_col, "best.*")
    )
