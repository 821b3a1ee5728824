"""Detection and removal of benchmark contamination in training text.

The benchmark items are tokenised into a generalised suffix automaton, which is used to scan every document. A word is
a run of characters other than ASCII punctuation, whitespace and control characters, with A-Z lowercased, so matching
is insensitive to punctuation and line wrapping.

A benchmark that is too large for one automaton is sharded. A join on window hashes routes each document only to the
shards it may match, and the task that receives a shard builds its automaton.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    flatten,
    isnotnull,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    sort_array,
    xxhash64,
    zeroifnull,
)

from caseflow.llm.frames import (
    batched_udf,
    document_key,
    map_partition_rows,
    materialize_lookup,
    sanitize_text,
    with_struct_fields,
    with_lookup,
)
from caseflow.llm.spans import merge_spans, with_spans_replaced
from caseflow.llm.suffix_automaton import SuffixAutomaton
from caseflow.llm.window_sieve import (
    WindowBloomFilter,
    build_bloom_filter,
    window_hashes,
)
from caseflow.operators.keyed import lookup_join
from caseflow.operators.ordered import RunningSum, with_window_measures
from caseflow.session import checkpointed

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# The ellipsis is tokenised as a word, so the text on either side of a removed span cannot form a new match.
GAP_MARKER = "[…]"

_NORMALIZATION_TABLE = bytes(
    byte if re.match(WORD_PATTERN, chr(byte)) else ord(" ") for byte in range(256)
).lower()
_SPANS_SCHEMA = "array<struct<first_word: int, end_word: int, start: int, end: int>>"
_FINDINGS_SCHEMA = (
    f"struct<n_words: long, spans: {_SPANS_SCHEMA}, item_ids: array<string>>"
)
_MAX_BLOOM_FILTER_BYTES = 2**27
# A task scans this multiple of an automaton's input size in document text, to amortise the cost of building it.
_TEXT_PER_AUTOMATON = 32


@dataclass(frozen=True)
class ContaminationThresholds:
    """A match must have at least ``min_words`` words or cover at least the fraction ``min_item_coverage`` of an item.

    A document is rejected if the fraction of its words in such matches exceeds ``max_hit_share``.
    """

    min_words: int = 10
    min_item_coverage: float = 1.0
    max_hit_share: float = 0.5

    def width(self, item_word_count: int) -> int:
        return max(
            1,
            min(
                self.min_words,
                item_word_count,
                math.ceil(self.min_item_coverage * item_word_count),
            ),
        )


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    limits: ContaminationThresholds = ContaminationThresholds(),
    automaton_bytes: int = 2**20,
) -> DataFrame:
    """Match every document against the benchmark ``items``, which have the columns ``(item_id, text)``. Adds:

    - ``spans``: the matched ranges, as ``(first_word, end_word, start, end)``, the last two in code points;
    - ``item_ids``: the ids of the matched items, as sorted distinct strings;
    - ``n_words`` and ``n_hit``: the total word count and the number of words in spans.

    Null texts and items have no words. An item with a null id produces spans but is not listed, and items that share
    an id are listed once. An empty benchmark produces no matches. Duplicate documents and those with a null id each
    get their own result, and other columns are preserved.

    An automaton holds ``automaton_bytes`` of items, plus at most one more item, and a Python worker needs about 150
    times that in memory. If the benchmark's measured size fits one automaton, it is broadcast at about 8 times that
    size, and the documents are read once with no shuffle. Otherwise only a Bloom filter (at most 128 MiB) is broadcast,
    the documents are read twice, and those that match the filter are shuffled. Both paths give the same result.
    """
    nonempty_items = items.select(
        col("item_id").cast("string"), sanitize_text().alias("text")
    ).filter(col("text").rlike(WORD_PATTERN))
    distinct_items = checkpointed(
        nonempty_items.distinct().withColumn(
            "bytes", octet_length(concat_ws("", "item_id", "text"))
        )
    )
    total_bytes = distinct_items.agg(zeroifnull(F.sum("bytes"))).first()[0]
    if total_bytes <= automaton_bytes:
        scanned = _scan_documents(
            docs,
            _build_automaton(
                distinct_items.select("item_id", "text").collect(), limits
            ),
        )
    else:
        scanned = _scan_documents_sharded(
            docs,
            distinct_items,
            limits,
            automaton_bytes,
            min(total_bytes, _MAX_BLOOM_FILTER_BYTES),
        )
    n_hit = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end_word"] - span["first_word"],
    )
    return scanned.withColumn("n_hit", n_hit)


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    limits: ContaminationThresholds = ContaminationThresholds(),
    automaton_bytes: int = 2**20,
) -> DataFrame:
    """Run `find_contamination`, then add ``clean_text``, with each span replaced by `GAP_MARKER`, and a ``kept`` flag.

    A text with no spans, including a null or empty one, is kept unchanged.
    """
    cleaned = with_spans_replaced(
        find_contamination(docs, items, limits, automaton_bytes), "spans", GAP_MARKER
    )
    return cleaned.withColumn(
        "kept", col("n_hit") <= limits.max_hit_share * col("n_words")
    )


def _tokenize(text: str) -> list[bytes]:
    return text.encode().translate(_NORMALIZATION_TABLE).split()


def _build_automaton(
    items: Iterable[tuple[str | None, str]], limits: ContaminationThresholds
) -> SuffixAutomaton:
    tokenized = ((item_id, _tokenize(text)) for item_id, text in items)
    return SuffixAutomaton(
        [(item_id, words, limits.width(len(words))) for item_id, words in tokenized]
    )


def _scan_documents(docs: DataFrame, automaton: SuffixAutomaton) -> DataFrame:
    """Scan the documents with a single broadcast automaton, adding ``n_words``, ``spans`` and ``item_ids``."""
    broadcast_automaton = docs.sparkSession.sparkContext.broadcast(automaton)
    return with_struct_fields(
        docs,
        batched_udf(
            lambda text: _match_text(text, broadcast_automaton.value), _FINDINGS_SCHEMA
        )(sanitize_text()),
    )


def _scan_documents_sharded(
    docs: DataFrame,
    items: DataFrame,
    limits: ContaminationThresholds,
    automaton_bytes: int,
    bloom_filter_bytes: int,
) -> DataFrame:
    """Like `_scan_documents`, but with one automaton per shard. The corpus is read twice regardless of shard count."""
    shards = checkpointed(_assign_shards(items, automaton_bytes))
    windows = checkpointed(_windows(shards, limits))
    candidates = checkpointed(
        _find_candidates(docs, build_bloom_filter(windows, bloom_filter_bytes))
    )
    lanes = _partition_into_lanes(
        shards,
        checkpointed(_route_to_shards(candidates, windows)),
        candidates,
        _TEXT_PER_AUTOMATON * automaton_bytes,
    )
    output_schema = f"key {candidates.schema['key'].dataType.simpleString()}, spans {_SPANS_SCHEMA}, item_ids array<string>"
    shard_matches = map_partition_rows(
        lanes, partial(_scan_lanes, limits=limits), output_schema
    )
    doc_matches = shard_matches.groupBy("key").agg(
        batched_udf(_merge_shard_spans, _SPANS_SCHEMA)(
            flatten(collect_set("spans"))
        ).alias("spans"),
        sort_array(array_distinct(flatten(collect_list("item_ids")))).alias("item_ids"),
    )

    def build_match_columns(match: Column) -> dict[str, Column]:
        return {name: coalesce(match[name], array()) for name in ("spans", "item_ids")}

    docs_with_counts = with_struct_fields(
        docs,
        batched_udf(lambda text: (len(_tokenize(text)),), "struct<n_words: long>")(
            sanitize_text()
        ),
    )
    return with_lookup(
        docs_with_counts,
        document_key(),
        materialize_lookup(doc_matches),
        build_match_columns,
    )


def _assign_shards(items: DataFrame, shard_bytes: int) -> DataFrame:
    """Assign each item a ``shard``. Sorting co-locates common prefixes, so a matching document goes to few shards."""
    items_with_totals = with_window_measures(
        items, [], ["text", "item_id"], through=RunningSum(col("bytes"))
    )
    shard = call_function("div", col("through") - col("bytes"), lit(shard_bytes))
    return items_with_totals.select(shard.alias("shard"), "item_id", "text")


def _windows(shards: DataFrame, limits: ContaminationThresholds) -> DataFrame:
    """Return the distinct ``(shard, width, window)`` rows for all items, where ``window`` is a word n-gram hash."""

    def hash_windows(text: str) -> tuple[int, list[int]]:
        words = _tokenize(text)
        width = limits.width(len(words))
        return width, window_hashes(words, [width]).tolist()

    hashed = with_struct_fields(
        shards,
        batched_udf(hash_windows, "struct<width: int, windows: array<long>>")("text"),
    )
    return hashed.select(
        "shard", "width", explode("windows").alias("window")
    ).distinct()


def _find_candidates(docs: DataFrame, bloom_filter: WindowBloomFilter) -> DataFrame:
    """Return ``(key, text, windows)`` for each distinct document with windows that match the Bloom filter."""
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(bloom_filter)
    probe_udf = batched_udf(
        lambda text: (broadcast_filter.value.suspects(_tokenize(text)),),
        "struct<windows: array<long>>",
    )
    probed = with_struct_fields(
        docs.select(document_key().alias("key"), sanitize_text().alias("text")),
        probe_udf("text"),
    )
    return probed.filter(size("windows") > 0).distinct()


def _route_to_shards(candidates: DataFrame, windows: DataFrame) -> DataFrame:
    """Return ``(key, bytes, shard)`` for each candidate document and shard that share a window hash."""
    shards_by_window = windows.groupBy("window").agg(
        collect_set("shard").alias("shards")
    )
    candidates_with_size = candidates.select(
        "key", octet_length("text").alias("bytes"), "windows"
    )
    matched = lookup_join(
        candidates_with_size.select("key", "bytes", explode("windows").alias("window")),
        shards_by_window,
        ["window"],
        "inner",
    )
    return matched.select("key", "bytes", explode("shards").alias("shard")).distinct()


def _partition_into_lanes(
    shards: DataFrame, routes: DataFrame, candidates: DataFrame, lane_bytes: int
) -> DataFrame:
    """Co-partition each shard's items and candidate documents, items first. Hot shards are salted across lanes."""
    lane_counts = materialize_lookup(
        routes.groupBy("shard").agg(ceil(F.sum("bytes") / lane_bytes).alias("lanes"))
    )
    lane_ids = explode(sequence(lit(0), col("lanes") - 1))
    replicated_items = lookup_join(shards, lane_counts, ["shard"], "inner").withColumn(
        "lane", lane_ids
    )
    salted_routes = lookup_join(routes, lane_counts, ["shard"], "inner").withColumn(
        "lane", pmod(xxhash64("key"), "lanes")
    )
    routed_docs = with_lookup(
        salted_routes,
        col("key"),
        candidates.drop("windows"),
        lambda match: {"text": match["text"]},
    )
    rows = replicated_items.unionByName(routed_docs, allowMissingColumns=True).select(
        "shard", "lane", "item_id", "key", "text"
    )
    return rows.repartition("shard", "lane").sortWithinPartitions(
        "shard", "lane", isnotnull("key")
    )


def _scan_lanes(
    rows: Iterable[dict], limits: ContaminationThresholds
) -> Iterator[dict]:
    """Scan each lane's documents with an automaton built from its items. Only one automaton is in memory at a time."""
    for _, lane_rows in groupby(rows, itemgetter("shard", "lane")):
        items, automaton = [], None
        for row in lane_rows:
            if row["key"] is None:
                items.append((row["item_id"], row["text"]))
                continue
            automaton = automaton or _build_automaton(items, limits)
            _, spans, item_ids = _match_text(row["text"], automaton)
            if spans:
                yield {"key": row["key"], "spans": spans, "item_ids": item_ids}


def _match_text(
    text: str, automaton: SuffixAutomaton
) -> tuple[int, list[tuple], list[str]]:
    words = _tokenize(text)
    occurrences = list(automaton.occurrences(words))
    if not occurrences:
        return len(words), [], []
    word_offsets = [word.span() for word in re.finditer(WORD_PATTERN, text)]
    word_ranges = merge_spans((end - width, end) for end, (_, width) in occurrences)
    item_ids = set().union(
        *map(automaton.owners, {window for _, window in occurrences})
    )
    spans = [
        (first, end, word_offsets[first][0], word_offsets[end - 1][1])
        for first, end in word_ranges
    ]
    return len(words), spans, sorted(item_ids - {None})


def _merge_shard_spans(spans: list[dict]) -> list[tuple]:
    """Merge the spans that different shards matched in the same document."""
    starts = {span["first_word"]: span["start"] for span in spans}
    ends = {span["end_word"]: span["end"] for span in spans}
    word_ranges = merge_spans((span["first_word"], span["end_word"]) for span in spans)
    return [(first, end, starts[first], ends[end]) for first, end in word_ranges]
