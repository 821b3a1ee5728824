"""Per-document token counts without materializing token ids.

A tokenizer splits text into pre-tokens and never merges across them, so a text's token count is the sum over its
pre-tokens. Spark deduplicates the pre-tokens of the corpus, tokenizes each one once, and joins the resulting piece
counts to the per-document pre-token frequencies.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    count,
    expr,
    floor,
    inline_outer,
    isnull,
    lit,
    log2,
    octet_length,
    struct,
    when,
    zeroifnull,
)

from caseflow.llm.frames import batched_udf, document_key, sanitize_text, with_lookup
from caseflow.llm.shipping import ship_library
from caseflow.llm.vocabularies import PreTokenizer, Vocabulary, load_vocabulary
from caseflow.operators.keyed import lookup_join
from caseflow.session import checkpointed

_MAX_BROADCAST_PRE_TOKEN_BYTES = 32
_MAX_BUFFER_CHARS = 2**24
_MAX_BUFFER_ENTRIES = 2**18
_TERMS_SCHEMA = "array<struct<pre_token: string, amount: long>>"


def count_tokens(
    docs: DataFrame, tokenizer_file: str, broadcast_entries: int = 500_000
) -> DataFrame:
    """Add ``n_tokens``, the token count of the full text under the given tokenizer (see `load_vocabulary`).

    Special tokens are not added, and any that appear in the text follow the tokenizer library's default handling. Null
    or empty text has 0 tokens, and text is never truncated. Duplicate rows and rows that share an id, including a null
    id, are counted independently. Other columns are preserved, and empty input returns no rows.

    The most frequent pre-tokens would skew the join. Up to ``broadcast_entries`` of them, at most 32 bytes each, are
    broadcast and summed map-side; the rest go through a shuffle join.
    """
    vocabulary = load_vocabulary(tokenizer_file)
    pre_token_stats = checkpointed(
        _with_piece_counts(_count_pre_tokens(docs, vocabulary.pre_tokens), vocabulary)
    )
    frequent_pre_tokens = docs.sparkSession.sparkContext.broadcast(
        _collect_frequent_pre_tokens(pre_token_stats, broadcast_entries)
    )
    terms = batched_udf(
        partial(_extract_terms, cut=vocabulary.pre_tokens, common=frequent_pre_tokens),
        _TERMS_SCHEMA,
    )(sanitize_text())
    # Compute the key before exploding the terms to avoid rehashing the text for each one.
    doc_terms = docs.select(document_key().alias("key"), terms.alias("terms"))
    totals = _sum_document_tokens(
        doc_terms.select("key", inline_outer("terms")), pre_token_stats
    )
    return with_lookup(
        docs,
        document_key(),
        totals,
        lambda match: {"n_tokens": zeroifnull(match["n_tokens"])},
    )


def _count_pre_tokens(docs: DataFrame, cut: PreTokenizer) -> DataFrame:
    """Return each distinct ``pre_token`` in the corpus with its ``count``."""
    ship_library()
    partial_counts = docs.select(sanitize_text()).mapInArrow(
        partial(_pre_aggregate_counts, cut=cut), "pre_token string, count long"
    )
    return partial_counts.groupBy("pre_token").agg(F.sum("count").alias("count"))


def _pre_aggregate_counts(
    batches: Iterable[pa.RecordBatch], cut: PreTokenizer
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate pre-token counts within a partition, flushing the buffer when full to bound memory use."""
    texts = (text.as_py() for batch in batches for text in batch[0])
    while True:
        counts, num_chars = Counter(), 0
        for text in texts:
            counts.update(cut(text))
            num_chars += len(text)
            if counts and (
                num_chars >= _MAX_BUFFER_CHARS or len(counts) >= _MAX_BUFFER_ENTRIES
            ):
                break
        if not counts:
            return
        yield pa.record_batch(
            {"pre_token": list(counts), "count": list(counts.values())}
        )


def _with_piece_counts(pre_tokens: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    broadcast_content = pre_tokens.sparkSession.sparkContext.broadcast(
        vocabulary.content
    )
    load_counter = vocabulary.counter

    @arrow_udf("long")
    def count_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        piece_counter = load_counter(broadcast_content.value)
        for batch in batches:
            yield pa.array(map(piece_counter, batch.to_pylist()), pa.int64())

    return pre_tokens.withColumn("pieces", count_pieces("pre_token"))


def _collect_frequent_pre_tokens(
    pre_token_stats: DataFrame, max_entries: int
) -> dict[str, int]:
    """Collect piece counts for up to ``max_entries`` short, frequent pre-tokens, using a histogram to avoid a sort."""
    frequency_bin = floor(log2("count"))
    candidates = pre_token_stats.filter(
        octet_length("pre_token") <= _MAX_BROADCAST_PRE_TOKEN_BYTES
    )
    cumulative_size, selected_bins = 0, []
    for bin_id, entries in sorted(
        candidates.groupBy(frequency_bin).agg(count("*")).collect(), reverse=True
    ):
        if (cumulative_size := cumulative_size + entries) <= max_entries:
            selected_bins.append(bin_id)
    entries = (
        candidates.filter(frequency_bin.isin(selected_bins))
        .select("pre_token", "pieces")
        .toArrow()
        .to_pydict()
    )
    return dict(zip(entries["pre_token"], entries["pieces"]))


def _extract_terms(
    text: str, cut: PreTokenizer, common: Broadcast
) -> list[tuple[str | None, int]]:
    """Return the frequency of each rare pre-token, plus a null-keyed term with the broadcast ones' total pieces."""
    piece_counts = common.value
    common_total = 0
    rare_terms = []
    for pre_token, frequency in Counter(cut(text)).items():
        if (num_pieces := piece_counts.get(pre_token)) is None:
            rare_terms.append((pre_token, frequency))
        else:
            common_total += num_pieces * frequency
    return [(None, common_total), *rare_terms]


def _sum_document_tokens(terms: DataFrame, pre_token_stats: DataFrame) -> DataFrame:
    """Compute ``n_tokens`` per distinct document. Duplicate rows share a key, so the sum is divided by their count."""
    # Every input row has one term with a null pre-token, so salt that join key to avoid skew.
    salt = when(isnull("pre_token"), F.hash("key")).otherwise(0).alias("salt")
    piece_counts = pre_token_stats.select("pre_token", "pieces", lit(0).alias("salt"))
    return (
        lookup_join(
            terms.select("key.*", "pre_token", "amount", salt),
            piece_counts,
            ["pre_token", "salt"],
        )
        .groupBy("doc_id", "text_hash")
        .agg(
            expr(
                "sum(amount * coalesce(pieces, 1)) div count_if(pre_token IS NULL)"
            ).alias("n_tokens")
        )
        .select(struct("doc_id", "text_hash").alias("key"), "n_tokens")
    )
