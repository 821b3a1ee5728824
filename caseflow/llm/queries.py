"""Queries that run each operator on a full table with production settings.

Every query takes ``(spark, tables)``, where ``tables`` is a directory containing ``documents.parquet``,
``pages.parquet`` and ``benchmark.parquet``. Results that can be expressed in SQL have a ``.sql`` file named after the
query next to this module.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    isnull,
    lit,
    lower,
    lpad,
    octet_length,
    regexp_replace,
    sha2,
    size,
    transform,
    when,
    zeroifnull,
)

from caseflow.llm.decontamination import find_contamination
from caseflow.llm.language_id import identify_languages, train_language_model
from caseflow.llm.line_quality import clean_lines
from caseflow.llm.mixing import Level, Mixture, sample_mixture
from caseflow.llm.personal_data import IDENTIFIER_RULES, find_personal_data
from caseflow.llm.secret_scan import GENERIC_RULES, find_secrets
from caseflow.llm.simhash import near_duplicate_groups
from caseflow.llm.token_counts import count_tokens
from caseflow.llm.url_filter import (
    ALLOW,
    BLOCK,
    apply_rules,
    classify_urls,
    train_url_model,
)
from caseflow.llm.warc import read_archives, write_archives
from caseflow.sources.folders import create_temp_folder

TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
URL_RULES = {
    "net/": BLOCK,
    "example.net/en/": ALLOW,
    "example.com/de/": BLOCK,
    "org/fr/": ALLOW,
}
# Sources other than general web text, grouped by domain.
DOMAINS = {"books": ("src1", "src2", "src3"), "news": ("src4", "src5", "src6", "src7")}
TRAINING_MIXTURE = Mixture(
    levels=(
        Level("domain", {"web": 0.5, "books": 0.25, "news": 0.25}),
        Level("lang", {"en": 0.45, "de": 0.2, "fr": 0.2, "es": 0.15}, default=0.05),
        Level("source"),
    ),
    corpus_share=0.8,
    max_epochs=2,
    seed=42,
)


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from the ``tables`` directory."""
    return spark.read.parquet(f"{tables}/{name}.parquet")


def with_domain(docs: DataFrame) -> DataFrame:
    """Add a ``domain`` column by looking up each document's source in `DOMAINS`, defaulting to ``web``."""
    domain_cases = [
        when(col("source").isin(*sources), domain)
        for domain, sources in DOMAINS.items()
    ]
    return docs.withColumn("domain", coalesce(*domain_cases, lit("web")))


def warc_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Write all pages as WARC to a new shared directory and read them back. Duplicate payloads get revisit records."""
    archive_dir = create_temp_folder(spark).path
    write_archives(read_table(spark, tables, "pages"), archive_dir)
    return read_archives(spark, archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Count each document's validated identifiers by kind, and list them along with those inferred from context."""
    docs_with_spans = find_personal_data(read_table(spark, tables, "documents"))
    spans_by_kind = concat(
        *[_filter_by_kind(col("spans"), kind) for kind in IDENTIFIER_RULES]
    )
    return _build_span_report(
        docs_with_spans,
        spans_by_kind,
        F.filter(spans_by_kind, lambda span: span["validated"]),
        IDENTIFIER_RULES,
    )


def token_counts(
    spark: SparkSession, tables: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document. ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    n_bytes = zeroifnull(octet_length("text")).cast("long")
    docs = read_table(spark, tables, "documents").withColumn("n_bytes", n_bytes)
    over_limit = (col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return count_tokens(docs, tokenizer_file).select(
        "doc_id", "n_bytes", "n_tokens", over_limit
    )


def secret_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Count each document's generic secrets by kind, and list them along with checksum-validated tokens."""
    kinds = [rule.kind for rule in GENERIC_RULES]
    secrets = col("secrets")
    generic_secrets = F.filter(secrets, lambda span: span["kind"].isin(kinds))
    return _build_span_report(
        find_secrets(read_table(spark, tables, "documents")),
        secrets,
        generic_secrets,
        kinds,
    )


def line_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Report each document's quality metrics and whether it is kept after low-quality lines are removed."""
    return clean_lines(read_table(spark, tables, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        size("removed_lines").cast("long").alias("n_removed_lines"),
        "removed_chars",
    )


def source_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """Sample documents according to `TRAINING_MIXTURE`, returning one row per sampled document and epoch."""
    sampled_docs = sample_mixture(
        with_domain(read_table(spark, tables, "documents")), TRAINING_MIXTURE
    )
    return sampled_docs.select(
        "doc_id", "domain", "lang", "source", "epoch", "n_tokens", "leaf_budget"
    )


def simhash_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(
        read_table(spark, tables, "documents"), shingle_words=3, max_distance=2
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def language_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Train a language classifier on 80% of the documents and predict on all of them. Null ids are also held out."""
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(True))
    docs = read_table(spark, tables, "documents").withColumn("held_out", held_out)
    model = train_language_model(docs.filter(~col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "ambiguous"
    )


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Classify each page's URL with `URL_RULES`, falling back to a tree-based model that uses only URL features.

    The model is trained on the crawl. A URL's label is its rule's verdict or, if no rule matches, whether its page
    fails the line quality filter. Trained on rule verdicts alone, the model would generalize from one blocked path to
    the entire domain.
    """
    pages = read_table(spark, tables, "pages").select("page_id", "url", "html")
    pages_with_rules = apply_rules(pages, URL_RULES)
    cleaned_pages = clean_lines(
        pages_with_rules.withColumn(
            "text", when(isnull("rule"), _extract_visible_text(col("html")))
        )
    )
    labelled_urls = cleaned_pages.select(
        "url", coalesce(col("verdict") == BLOCK, ~col("kept")).alias("blocked")
    )
    classified_pages = classify_urls(
        pages.drop("html"), URL_RULES, train_url_model(labelled_urls)
    )
    return classified_pages.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def benchmark_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and hash the ids of the matching items."""
    contamination_df = find_contamination(
        read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark")
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def _extract_visible_text(html: Column) -> Column:
    """Strip scripts, styles and tags from HTML, putting block elements on separate lines."""
    line_break_pattern = r"(?is)<(?:(script|style)\b.*?(?:</\1>|\z)|/?(?:p|br|div|li|h[1-6]|tr|title|footer)\b[^<>]*>)"
    return regexp_replace(
        regexp_replace(html, line_break_pattern, "\n"), "<[^<>]*>", ""
    )


def _filter_by_kind(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda span: span["kind"] == kind)


def _build_span_report(
    docs: DataFrame, spans: Column, base: Column, kinds: Iterable[str]
) -> DataFrame:
    """Report counts and a hash of the ``base`` spans, and all ``spans`` as ``kind:start:end``. Omit matched text."""

    def format_spans(span_array: Column) -> Column:
        entries = transform(
            span_array,
            lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return array_join(entries, ",")

    counts = [
        size(_filter_by_kind(base, kind)).cast("long").alias(f"n_{kind}")
        for kind in kinds
    ]
    return docs.select(
        "doc_id",
        *counts,
        sha2(format_spans(base), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    )
