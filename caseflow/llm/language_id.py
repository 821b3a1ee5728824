"""Language identification using error-correcting output codes.

Each language has a codeword with a large Hamming distance from all others. Each bit has its own logistic classifier
over hashed character n-grams, so decoding tolerates a few misclassified bits (Dietterich and Bakiri, 1995). Decoding
is loss-weighted (Escalera, Pujol and Radeva, 2008): each bit is weighted by its training accuracy on each language.
"""

from __future__ import annotations

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_position,
    col,
    explode,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from caseflow.llm.frames import (
    batched_udf,
    materialize_lookup,
    sanitize_text,
    with_struct_fields,
)
from caseflow.llm.shipping import ship_library
from caseflow.operators.keyed import lookup_join
from caseflow.session import checkpointed

UNDETERMINED = "und"

_FEATURE_BITS = 14
_NUM_FEATURES = 2**_FEATURE_BITS
_MAX_NGRAM_LENGTH = 4
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CHARS_PER_CHUNK = 2**20
_OTHER, _MARK, _LETTER = range(3)

_MAX_LANGUAGES = 1024
_MAX_EXHAUSTIVE_CODE_SIZE = 5
_EXTRA_SAMPLE_BUCKETS = 32
_SHARD_ROWS = 500
_TRAINING_STEPS = 300
_REG_PARAM = 1e-4


@dataclass(frozen=True)
class LanguageModel:
    """``codewords`` and ``reliability`` have shape (languages, bits); ``weights`` has shape (features, bits)."""

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def decode(self, margins: np.ndarray) -> tuple[str, float, float]:
        """Return the language with the lowest weighted loss, its probability, and its lead over the second best."""
        losses = (self.reliability * np.logaddexp(0, -self.codewords * margins)).sum(
            axis=1
        )
        likelihoods = np.exp(losses.min() - losses)
        *_, second_best, best = 0.0, *np.sort(likelihoods / likelihoods.sum()).tolist()
        return self.languages[losses.argmin()], best, best - second_best


def train_language_model(
    labelled: DataFrame, texts_per_language: int = 1000
) -> LanguageModel:
    """Train a model on ``(text, lang)`` rows, ignoring those with a null ``lang`` or no letters.

    The classifiers are fitted on at most ``texts_per_language`` distinct, untruncated texts per language, sampled by
    hash. Each task fits all bits on a shard of a few hundred texts covering all languages, and the weights are averaged.
    More than 1,024 distinct labels raises ValueError, since such a column cannot be a language column.
    """
    sample = checkpointed(_sample_per_language(labelled, texts_per_language))
    class_counts = dict(
        sample.groupBy("lang").count().orderBy("lang").take(_MAX_LANGUAGES + 1)
    )
    if len(class_counts) > _MAX_LANGUAGES:
        raise ValueError(f"There are more than {_MAX_LANGUAGES} values of lang")
    languages = list(class_counts)
    codebook = codewords(len(class_counts))
    if len(languages) < 2:
        return LanguageModel(
            languages,
            codebook,
            np.zeros((_NUM_FEATURES, 0), np.float32),
            np.ones_like(codebook),
        )
    indexed_sample = sample.select(
        "text", "rank", (array_position(lit(languages), col("lang")) - 1).alias("label")
    )
    weights = _fit_classifiers(indexed_sample, list(class_counts.values()), codebook)
    return LanguageModel(
        languages,
        codebook,
        weights,
        _estimate_reliability(indexed_sample, codebook, weights),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_score_gap: float = 0.2
) -> DataFrame:
    """Add ``lang_pred``, its ``score`` from 0 to 1, and ``ambiguous`` if the second best is within ``min_score_gap``.

    Prediction uses only the text and needs no shuffle. Ties go to the language that sorts first. A text that is null
    or has no letters is ``und`` with score 0 and not ambiguous, as is every text if the model has no languages.
    Each text is classified independently and in full, so duplicate rows and other columns are preserved.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict(text: str) -> tuple[str, float, bool]:
        features = ngram_features(text)
        if features is None or not broadcast_model.value.languages:
            return UNDETERMINED, 0.0, False
        language, score, score_gap = broadcast_model.value.decode(
            features @ broadcast_model.value.weights
        )
        return language, score, score_gap < min_score_gap

    predict_udf = batched_udf(
        predict, "struct<lang_pred: string, score: double, ambiguous: boolean>"
    )
    return with_struct_fields(docs, predict_udf(sanitize_text()))


def codewords(num_languages: int) -> np.ndarray:
    """Build one +1/-1 codeword per language: an exhaustive code for a few languages, otherwise a Hadamard code."""
    if num_languages <= _MAX_EXHAUSTIVE_CODE_SIZE:
        rows = [(1 << language) >> 1 for language in range(num_languages)]
    else:
        rows = range(num_languages)
    columns = range(1, 1 << max(rows, default=0).bit_length())
    signs = [
        [(-1.0) ** (row & column).bit_count() for column in columns] for row in rows
    ]
    return np.array(signs).reshape(num_languages, len(columns))


def ngram_features(text: str) -> np.ndarray | None:
    """Return the square roots of the relative frequencies of a text's hashed 1- to 4-grams, as a unit vector.

    Text is lowercased and separators between words are collapsed to one space. Returns None if it has no letters.
    """
    counts = np.zeros(_NUM_FEATURES, np.float32)
    has_letter = False
    for start in range(0, len(text), _CHARS_PER_CHUNK):
        code_points = np.frombuffer(
            f" {text[start : start + _CHARS_PER_CHUNK].lower()} ".encode("utf-32-le"),
            "<u4",
        )
        classes = _character_classes().take(code_points)
        has_letter = has_letter or classes.max() == _LETTER
        in_word = classes != _OTHER
        code_points = np.where(in_word, code_points, ord(" "))[
            np.append(True, in_word[1:] | in_word[:-1])
        ]
        hashes = [code_points * _HASH_MULTIPLIER]
        for offset in range(1, _MAX_NGRAM_LENGTH):
            hashes.append((hashes[-1][:-1] ^ code_points[offset:]) * _HASH_MULTIPLIER)
        counts += np.bincount(
            np.concatenate(hashes) >> (32 - _FEATURE_BITS), minlength=_NUM_FEATURES
        ).astype(np.float32)
    return np.sqrt(counts / counts.sum()) if has_letter else None


@cache
def _character_classes() -> np.ndarray:
    classes = {"L": _LETTER, "M": _MARK}
    major_categories = (
        unicodedata.category(chr(code_point))[0]
        for code_point in range(sys.maxunicode + 1)
    )
    return np.fromiter(
        (classes.get(category, _OTHER) for category in major_categories), np.uint8
    )


def _sample_per_language(labelled: DataFrame, max_texts: int) -> DataFrame:
    """Sample up to ``max_texts`` distinct texts per language by hash, ranked from 1."""
    texts = labelled.select(
        col("lang").cast("string"),
        sanitize_text().alias("text"),
        xxhash64("text").alias("hash"),
    )
    valid_texts = texts.filter(isnotnull("lang") & col("text").rlike(r"\p{L}"))
    hashes = checkpointed(valid_texts.select("lang", "hash").distinct())
    # Bucket by hash modulo the language's text count. Ranking only the lowest buckets keeps the window small.
    bucketed = lookup_join(
        hashes, materialize_lookup(hashes.groupBy("lang").count()), ["lang"]
    ).withColumn("lot", pmod("hash", "count"))
    rank = row_number().over(Window.partitionBy("lang").orderBy("lot", "hash"))
    ranked = bucketed.filter(col("lot") < 2 * max_texts + _EXTRA_SAMPLE_BUCKETS).select(
        "lang", "hash", rank.alias("rank")
    )
    sampled_keys = materialize_lookup(ranked.filter(col("rank") <= max_texts))
    return lookup_join(
        valid_texts, sampled_keys, ["lang", "hash"], "inner"
    ).dropDuplicates(["lang", "rank"])


def _fit_classifiers(
    sample: DataFrame, class_counts: list[int], codebook: np.ndarray
) -> np.ndarray:
    num_shards = -(-sum(class_counts) // _SHARD_ROWS)
    # Assign texts round-robin. A language with fewer texts than shards is oversampled so it appears in every shard.
    shard = explode(
        sequence(
            (col("rank") - 1) % num_shards,
            lit(num_shards - 1),
            lit(class_counts)[col("label")],
        )
    )

    def fit_shard(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("label", "ascending"), ("rank", "ascending")])
        vectors = (ngram_features(text.as_py()) for text in rows["text"])
        features = np.fromiter(vectors, (np.float32, _NUM_FEATURES), len(rows))
        weights = _fit_logistic_weights(features, rows["label"].to_numpy(), codebook)
        return pa.table(
            {
                "bit": range(codebook.shape[1]),
                "weights": [column.tobytes() for column in weights.T],
            }
        )

    def average_weights(rows: pa.Table) -> pa.Table:
        columns = [
            np.frombuffer(column, np.float32)
            for column in sorted(rows["weights"].to_pylist())
        ]
        return pa.table(
            {"bit": rows["bit"][:1], "weights": [np.mean(columns, axis=0).tobytes()]}
        )

    ship_library()
    shard_weights = (
        sample.withColumn("shard", shard)
        .groupBy("shard")
        .applyInArrow(fit_shard, "bit long, weights binary")
    )
    mean_weights = sorted(
        shard_weights.groupBy("bit")
        .applyInArrow(average_weights, shard_weights.schema)
        .collect()
    )
    return np.column_stack(
        [np.frombuffer(row.weights, np.float32) for row in mean_weights]
    )


def _fit_logistic_weights(
    features: np.ndarray, labels: np.ndarray, codebook: np.ndarray
) -> np.ndarray:
    """Fit all bit classifiers with Nesterov accelerated gradient descent and balanced class weights.

    The weights are a linear combination of the shard's feature vectors, so each step needs only the small Gram matrix.
    """
    targets = codebook[labels]
    gram_matrix = (features @ features.T).astype(np.float64)
    sample_weights = (1 / (np.bincount(labels)[labels] * len(codebook)))[:, None]
    dual_coef = lookahead = np.zeros_like(targets)
    for step in range(_TRAINING_STEPS):
        residuals = targets / (1 + np.exp(targets * (gram_matrix @ lookahead)))
        # On unit vectors the curvature of the loss is at most 1/4, so 4 is a safe learning rate.
        next_coef = lookahead + 4 * (
            sample_weights * residuals - _REG_PARAM * lookahead
        )
        dual_coef, lookahead = next_coef, next_coef + step / (step + 3) * (
            next_coef - dual_coef
        )
    return features.T @ dual_coef.astype(np.float32)


def _estimate_reliability(
    sample: DataFrame, codebook: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Estimate each bit's accuracy per language, with add-one smoothing, normalised to a mean of 1 per language."""
    broadcast_weights = sample.sparkSession.sparkContext.broadcast(weights)

    def find_correct_bits(text: str, label: int) -> list[int]:
        return np.flatnonzero(
            codebook[label] * (ngram_features(text) @ broadcast_weights.value) > 0
        ).tolist()

    correct_bits = sample.select(
        "label",
        explode(batched_udf(find_correct_bits, "array<int>")("text", "label")).alias(
            "bit"
        ),
    )
    correct_counts = np.ones_like(codebook)
    for label, bit, count in correct_bits.groupBy("label", "bit").count().collect():
        correct_counts[label, bit] += count
    return correct_counts / correct_counts.mean(axis=1, keepdims=True)
