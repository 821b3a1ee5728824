"""URL filtering with explicit rules, falling back to gradient-boosted trees on lexical features."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    lit,
    log1p,
    log2,
    lower,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    struct,
    substring_index,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from caseflow.llm.expressions import bind, value_counts
from caseflow.llm.frames import materialize_lookup, sanitize_text, with_lookup
from caseflow.session import checkpointed

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_NUM_FOLDS = 5
_PRIOR_URLS = 10
_TRAINING_ROWS_PER_TASK = 25_000


@dataclass(frozen=True)
class UrlModel:
    """A URL classifier with labelled and blocked URL counts in ``suffixes`` and the overall block rate in ``prior``.

    ``trees`` is None if there was only one class or no labels. Every URL then scores the prior (0 with no labels).
    """

    trees: GBTClassificationModel | None
    suffixes: DataFrame
    prior: float


def apply_rules(pages: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Add each ``url``'s ``host`` and ``path``, plus the longest matching ``rule`` and its ``verdict`` (null if none).

    ``rules`` maps a host and path prefix, such as ``example.org/shop/``, to `ALLOW` or `BLOCK`. Rules also match
    subdomains, and block rules win ties on length. The host extends from the first ``://`` to the next ``/``, ``?`` or
    ``#``, with A-Z lowercased. Host and path are empty if the URL is null or has no ``://``.
    """
    if unknown := set(rules.values()) - {ALLOW, BLOCK}:
        raise ValueError(f"Unknown verdicts: {sorted(unknown)}")

    def matches_rule(rule: str) -> Column:
        host, slash, path = rule.partition("/")
        return concat(lit("."), "host").endswith(f".{host.lower()}") & col(
            "path"
        ).startswith(slash + path)

    ranked_rules = sorted(
        rules, key=lambda rule: (-len(rule), rules[rule] != BLOCK, rule)
    )
    matched_rule = coalesce(
        *[when(matches_rule(rule), rule) for rule in ranked_rules],
        lit(None).cast("string"),
    )
    is_blocked = col("rule").isin(
        [rule for rule in ranked_rules if rules[rule] == BLOCK]
    )
    return (
        pages.withColumns(
            {"host": _host(sanitize_text("url")), "path": _path(sanitize_text("url"))}
        )
        .withColumn("rule", matched_rule)
        .withColumn(
            "verdict", when(is_blocked, BLOCK).when(col("rule").isNotNull(), ALLOW)
        )
    )


def train_url_model(
    labelled: DataFrame,
    max_training_rows: int = 200_000,
    trees: int = 20,
    depth: int = 4,
    seed: int = 0,
) -> UrlModel:
    """Train a URL classifier on ``(url, blocked)`` rows, after dropping null labels and duplicates.

    Suffix statistics use all rows, while the trees are fitted on a hash-based sample of at most ``max_training_rows``.
    Training rows use out-of-fold statistics to prevent target leakage through rare suffixes.
    """
    url_labels = labelled.select(
        sanitize_text("url").alias("url"), col("blocked").cast("int").alias("label")
    )
    examples = checkpointed(
        url_labels.dropna()
        .distinct()
        .withColumn("fold", pmod(xxhash64("url"), lit(_NUM_FOLDS)))
    )
    num_examples, prior = examples.agg(
        count("*"), coalesce(avg("label"), lit(0.0))
    ).first()
    fold_stats = (
        examples.select(
            explode(array(*_suffixes(col("url")))).alias("key"), "fold", "label"
        )
        .groupBy("key", "fold")
        .agg(count("*").alias("urls"), F.sum("label").alias("blocked"))
    )
    count_cols = ("urls", "blocked")
    suffix_stats = materialize_lookup(
        fold_stats.groupBy("key").agg(*[F.sum(name).alias(name) for name in count_cols])
    )
    if prior in (0, 1):
        return UrlModel(None, suffix_stats, prior)
    out_of_fold_stats = fold_stats.select(
        concat("fold", "key").alias("key"),
        *[
            (F.sum(name).over(Window.partitionBy(fold_stats["key"])) - col(name)).alias(
                name
            )
            for name in count_cols
        ],
    )
    # Pre-filter by hash so that each task does not send a full-size sample to the single task that applies the limit.
    sample_hash = pmod(xxhash64(lit(seed), "url"), lit(num_examples))
    sample = (
        examples.filter(sample_hash < 2 * max_training_rows)
        .orderBy(sample_hash, "url", "label")
        .limit(max_training_rows)
    )
    train_df = _with_features(
        sample, materialize_lookup(out_of_fold_stats), prior, key_prefix=col("fold")
    )
    num_partitions = -(-min(num_examples, max_training_rows) // _TRAINING_ROWS_PER_TASK)
    classifier = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.2, seed=seed)
    return UrlModel(
        classifier.fit(
            checkpointed(
                train_df.select("features", "label").repartition(num_partitions)
            )
        ),
        suffix_stats,
        prior,
    )


def classify_urls(
    pages: DataFrame, rules: Mapping[str, str], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Run `apply_rules`, add the model's ``block_score``, and block unmatched URLs that score above ``threshold``.

    A null URL is scored as an empty string, and a score equal to the threshold is allowed. Rows are classified
    independently, so duplicate rows and other columns are preserved, and empty input returns no rows.
    """
    if model.trees is None:
        scored = pages.withColumn("block_score", lit(model.prior))
    else:
        # Nest the input columns in a struct to avoid name collisions with the model's columns.
        nested = pages.drop("block_score").select(
            struct("*").alias("page"), sanitize_text("url").alias("url")
        )
        predictions = model.trees.transform(
            _with_features(nested, model.suffixes, model.prior, key_prefix=lit(""))
        )
        scored = predictions.select(
            "page.*", vector_to_array("probability")[1].alias("block_score")
        )
    model_verdict = when(col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    return apply_rules(scored, rules).withColumn(
        "verdict", coalesce("verdict", model_verdict)
    )


def lexical_features(url: Column) -> dict[str, Column]:
    """Return the lexical features of a URL, keyed by feature name."""
    host, path = _host(url), _path(url)
    query = regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    return {
        "length": F.length(url),
        "host_length": F.length(host),
        "path_length": F.length(path),
        "host_depth": regexp_count(host, lit("[^.]+")),
        "path_depth": regexp_count(path, lit("[^/]+")),
        "host_hyphens": regexp_count(host, lit("-")),
        "digit_ratio": _digit_ratio(url),
        "host_digit_ratio": _digit_ratio(host),
        "entropy": _entropy(url),
        "host_entropy": _entropy(host),
        "parameters": regexp_count(query, lit("[^&;]+")),
        "query_length": F.length(query),
    }


def _host(url: Column) -> Column:
    return translate(
        regexp_extract(url, _HOST_AND_PATH, 1), ascii_uppercase, ascii_lowercase
    )


def _path(url: Column) -> Column:
    return regexp_extract(url, _HOST_AND_PATH, 2)


def _digit_ratio(text: Column) -> Column:
    return regexp_count(text, lit("[0-9]")) / greatest(F.length(text), lit(1))


def _entropy(text: Column) -> Column:
    """Compute the Shannon entropy in bits per character."""
    frequencies = value_counts(regexp_extract_all(text, lit("(?s)."), 0))["frequency"]
    return bind(
        F.length(text),
        lambda length: aggregate(
            frequencies, lit(0.0), lambda acc, n: acc + n / length * log2(length / n)
        ),
    )


def _suffixes(url: Column) -> list[Column]:
    """Return lookup keys for the top-level domain, the last two host labels, and the file extension."""
    return [
        concat(lit("top:"), substring_index(_host(url), ".", -1)),
        concat(lit("domain:"), substring_index(_host(url), ".", -2)),
        concat(
            lit("file:"),
            lower(regexp_extract(_path(url), r"\.([A-Za-z0-9]{1,8})\z", 1)),
        ),
    ]


def _with_features(
    urls: DataFrame, suffix_stats: DataFrame, prior: float, key_prefix: Column
) -> DataFrame:
    """Add a ``features`` vector of the lexical features plus each suffix's log count and smoothed block rate."""

    def append_suffix_features(match: Column) -> dict[str, Column]:
        url_count = zeroifnull(match["urls"])
        blocked_count = zeroifnull(match["blocked"])
        block_rate = (blocked_count + _PRIOR_URLS * prior) / (url_count + _PRIOR_URLS)
        return {"features": concat("features", array(log1p(url_count), block_rate))}

    lexical_cols = [
        feature.cast("double") for feature in lexical_features(col("url")).values()
    ]
    urls = urls.withColumn("features", array(*lexical_cols))
    for suffix in _suffixes(col("url")):
        urls = with_lookup(
            urls, concat(key_prefix, suffix), suffix_stats, append_suffix_features
        )
    return urls.withColumn("features", array_to_vector("features"))
