"""Classify documents by type from their text, using naive Bayes over unigrams and bigrams.

The model is a table of counts by type and hashed term, so it supports any number of types and terms. To keep names and
amounts from outweighing a form's standard wording, each term is weighted by its highest relative document frequency
within any one type, however rare that type is.
"""

from __future__ import annotations

from pyspark.ml.feature import NGram
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    count_if,
    explode,
    isnull,
    lit,
    log,
    log1p,
    lower,
    map_from_entries,
    max_by,
    posexplode,
    regexp_extract_all,
    sha2,
    struct,
    transform,
    transform_values,
    when,
    xxhash64,
)

from caseflow.operators.keyed import broadcast_if_small, lookup_join
from caseflow.operators.text_fields import get_text_uploads
from caseflow.session import checkpointed
from caseflow.sources.warehouse import Warehouse

MODEL = "models/document_types"
ACCURACY_REPORT = "document_type_accuracy"

_SMOOTHING = 0.01
# Pseudo-count added to each type's example count, so a type with one example does not give all its terms full weight.
_PRIOR_EXAMPLES = 10
# Sentinel term added to every training text, so its count is the number of examples of each type.
_ANY_TEXT = 0
_BILLION = 1e9


def examples(requests: DataFrame) -> DataFrame:
    """Build one example per text upload, with its ``terms`` and ``split``.

    The train/test split is based on a content hash, so duplicate files land in the same split.
    """
    declared_type = col("document_type")
    split = (
        when(_is_undeclared(), "unlabelled")
        .when(sha2("text", 256).rlike("^[012]"), "test")
        .otherwise("train")
    )
    words = regexp_extract_all(lower("text"), lit(r"[\p{L}\p{N}]+"), 0)
    tokenized = (
        get_text_uploads(requests, "document_type")
        .filter(col("text") != "")
        .withColumn("words", words)
    )
    terms = array_distinct(
        transform(concat("words", "pairs"), lambda term: xxhash64(term))
    )
    with_bigrams = NGram(n=2, inputCol="words", outputCol="pairs").transform(tokenized)
    return with_bigrams.select(
        "request_id",
        declared_type.alias("declared_type"),
        split.alias("split"),
        terms.alias("terms"),
    )


def fit(train: DataFrame) -> DataFrame:
    """Fit the model by counting the ``examples`` of each ``type`` that contain each ``term``."""
    term = explode(array_append("terms", lit(_ANY_TEXT).cast("long"))).alias("term")
    occurrences = train.select(col("declared_type").alias("type"), term)
    return occurrences.groupBy("type", "term").agg(F.count("*").alias("examples"))


def predict(model: DataFrame, texts: DataFrame) -> DataFrame:
    """Replace each text's ``terms`` with its ``predicted_type``.

    Choose the most likely type among those that share a term with the text, falling back to the most common type.
    Ties go to the type name that sorts last.
    """
    vocab_size, most_common_type = model.agg(
        count_distinct("term"), F.max(struct("examples", "type"))["type"]
    ).first()
    type_stats = model.groupBy("type").agg(
        F.max("examples").alias("size"),
        log(_SMOOTHING / (F.sum("examples") + _SMOOTHING * vocab_size)).alias("unseen"),
    )
    type_stats = broadcast_if_small(type_stats)
    terms = texts.select("request_id", explode("terms").alias("term"))
    # Spark's size estimate does not grow with ``explode``, so without the hints it would broadcast every text's terms.
    known_terms = lookup_join(
        terms, _compute_term_weights(model, type_stats).hint("merge"), ["term"], "inner"
    )
    # Explode the gains only after the shuffle, and count each term's weight once, on its first exploded row.
    gains = (
        known_terms.repartition("request_id")
        .select(
            "request_id", "weight", posexplode("gains").alias("place", "type", "gain")
        )
        .groupBy("request_id", "type")
        .agg(
            F.sum("gain").alias("gain"),
            F.sum(when(col("place") == 0, col("weight"))).alias("weight"),
        )
        .withColumn("length", F.sum("weight").over(Window.partitionBy("request_id")))
    )
    log_score = (
        log("size") + col("length") / _BILLION * col("unseen") + col("gain") / _BILLION
    )
    best_types = (
        lookup_join(gains, type_stats, ["type"])
        .groupBy("request_id")
        .agg(max_by("type", struct(log_score, "type")).alias("predicted_type"))
    )
    predictions = texts.drop("terms").join(
        best_types.hint("merge"), "request_id", "left"
    )
    return predictions.withColumn(
        "predicted_type", coalesce("predicted_type", lit(most_common_type))
    )


def accuracy_by_type(predictions: DataFrame) -> DataFrame:
    """Compute accuracy on the test split for each declared type."""
    num_correct = count_if(col("predicted_type") == col("declared_type"))
    test_by_type = predictions.filter(col("split") == "test").groupBy("declared_type")
    return test_by_type.agg(
        F.count("*").alias("examples"), (num_correct / F.count("*")).alias("accuracy")
    )


def classify_uploads(
    warehouse: Warehouse, requests: DataFrame, retrain: bool = True
) -> DataFrame:
    """Predict the type of every text upload with the saved model.

    If ``retrain`` is set, fit and save the model first, and also save its accuracy on the test split.
    """
    texts = checkpointed(examples(requests))
    if not retrain:
        return predict(warehouse.saved(MODEL), texts)
    predictions = checkpointed(
        predict(
            warehouse.save(MODEL, fit(texts.filter(col("split") == "train"))), texts
        )
    )
    warehouse.save(ACCURACY_REPORT, accuracy_by_type(predictions))
    return predictions


def infer_document_types(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Return the ``request_id`` and the saved model's ``predicted_type`` for text uploads with no declared type."""
    predictions = classify_uploads(
        warehouse, requests.filter(_is_undeclared()), retrain=False
    )
    return predictions.select("request_id", "predicted_type")


def _compute_term_weights(model: DataFrame, type_stats: DataFrame) -> DataFrame:
    """Compute the ``weight`` and per-type log-likelihood ``gains`` of each ``term``, in fixed point (scaled by 1e9)."""
    max_doc_frequency = F.max(col("examples") / (col("size") + _PRIOR_EXAMPLES))
    counts_by_type = map_from_entries(collect_list(struct("type", "examples")))
    counts = lookup_join(model.filter(col("term") != _ANY_TEXT), type_stats, ["type"])
    term_stats = counts.groupBy("term").agg(
        max_doc_frequency.alias("typical"), counts_by_type.alias("by_type")
    )
    gains = transform_values(
        "by_type",
        lambda _, count: _to_fixed_point(col("typical") * log1p(count / _SMOOTHING)),
    )
    return term_stats.select(
        "term", _to_fixed_point(col("typical")).alias("weight"), gains.alias("gains")
    )


def _to_fixed_point(value: Column) -> Column:
    """Scale by 1e9 and round to a long, so identical texts get identical scores regardless of summation order."""
    return F.round(value * _BILLION).cast("long")


def _is_undeclared() -> Column:
    return isnull("document_type") | (col("document_type") == "unknown")
