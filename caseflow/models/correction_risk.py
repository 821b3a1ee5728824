"""Predict the probability that an extracted field is wrong, using logistic regression on past officer corrections."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    isnotnull,
    length,
    lit,
    log,
    log1p,
    trim,
    try_divide,
    when,
)

from caseflow.operators.audit import filter_by_event_type
from caseflow.operators.corrections import with_corrections
from caseflow.operators.keyed import lookup_join
from caseflow.operators.ordered import RunningSum, with_window_measures
from caseflow.session import checkpointed
from caseflow.sources.tables import AUDIT, CORRECTIONS, FIELDS
from caseflow.sources.warehouse import Warehouse

MODEL = "models/correction_risk"
QUALITY_REPORT = "correction_risk_quality"

_CATEGORICAL_COLUMNS = ["field_name", "processor_id"]
_CATEGORY_BUCKETS = 256


def _field_features() -> dict[str, Column]:
    confidence = when(col("confidence").between(0, 1), col("confidence"))
    value = col("value")
    features = {
        "doubt": 1 - confidence,
        "log_doubt": log(1.01 - confidence),
        "unscored": confidence.isNull(),
        "scored_zero": confidence == 0,
        "blank": value.isNull() | (trim(value) == ""),
        "padded": value != trim(value),
        "letter_in_number": value.rlike("[0-9][OolIS]|[OolIS][0-9]"),
        "digit_in_word": value.rlike("[a-z][0-9]|[0-9][a-z]"),
        "log_length": log1p(length(value)),
    }
    return {
        name: coalesce(feature.cast("double"), lit(0.0))
        for name, feature in features.items()
    }


def examples(
    fields: DataFrame, corrections: DataFrame, audit: DataFrame, test_from: datetime
) -> DataFrame:
    """Build one example per field, with its ``features``, ``corrected`` label and ``split``.

    A label is only meaningful if the case was reviewed after the field was extracted. Reviewed fields extracted before
    ``test_from`` form the training set. Features come from the field and its document, never from corrections.
    """
    features = _field_features()
    reviews = (
        filter_by_event_type(audit, "REVIEW_COMPLETED")
        .groupBy("case_id")
        .agg(F.max("timestamp").alias("reviewed_at"))
    )
    time_split = when(col("extracted_at") < test_from, "train").otherwise("test")
    labelled_fields = checkpointed(
        lookup_join(with_corrections(fields, corrections), reviews, ["case_id"]).select(
            "extraction_id",
            "document_id",
            when(col("reviewed_at") >= col("extracted_at"), time_split)
            .otherwise("unreviewed")
            .alias("split"),
            isnotnull("correction").alias("corrected"),
            *_CATEGORICAL_COLUMNS,
            *[feature.alias(name) for name, feature in features.items()],
        )
    )
    document_features = labelled_fields.groupBy("document_id").agg(
        avg("doubt").alias("document_doubt"),
        avg("letter_in_number").alias("document_misreads"),
        log(count("*")).alias("document_size"),
    )
    hasher = FeatureHasher(
        inputCols=_CATEGORICAL_COLUMNS,
        outputCol="categories",
        numFeatures=_CATEGORY_BUCKETS,
    )
    assembler = VectorAssembler(
        inputCols=[*features, *document_features.columns[1:], "categories"],
        outputCol="features",
    )
    assembled = assembler.transform(
        hasher.transform(
            lookup_join(
                labelled_fields, checkpointed(document_features), ["document_id"]
            )
        )
    )
    return assembled.select("extraction_id", "split", "corrected", "doubt", "features")


def fit(train: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression that predicts ``corrected`` from ``features``.

    The intercept is not regularized, so the mean predicted risk matches the correction rate.
    """
    labelled = train.select("features", col("corrected").cast("double").alias("label"))
    return LogisticRegression(
        family="binomial", regParam=0.005, maxIter=30, tol=1e-4
    ).fit(labelled)


def score(model: LogisticRegressionModel, df: DataFrame) -> DataFrame:
    """Replace the ``features`` column with the predicted ``risk``."""
    return model.transform(df).select(
        *df.drop("features").columns, vector_to_array("probability")[1].alias("risk")
    )


def ranking_quality(scored: DataFrame) -> DataFrame:
    """Compute ROC AUC for the ``model`` and for a baseline that ranks by ``confidence`` alone. Ties count as 0.5."""
    scores_by_ranking = create_map(lit("model"), "risk", lit("confidence"), "doubt")
    label_counts = (
        scored.select("corrected", explode(scores_by_ranking).alias("ranking", "level"))
        .groupBy("ranking", "level")
        .agg(
            count_if("corrected").alias("wrong"),
            count_if(~col("corrected")).alias("right"),
        )
    )
    cumulative = with_window_measures(
        checkpointed(label_counts),
        ["ranking"],
        ["level"],
        right_so_far=RunningSum(col("right")),
    )
    u_statistic = F.sum(col("wrong") * (col("right_so_far") - col("right") / 2))
    return cumulative.groupBy("ranking").agg(
        F.sum("wrong").alias("corrected_fields"),
        F.sum("right").alias("untouched_fields"),
        try_divide(u_statistic, F.sum("wrong").cast("double") * F.sum("right")).alias(
            "area_under_roc"
        ),
    )


def score_fields(
    warehouse: Warehouse, test_from: datetime, retrain: bool = True
) -> DataFrame:
    """Score every field with the saved model and save evaluation metrics for the test split.

    If ``retrain`` is set, fit and save the model first. When retraining finds no training data, the risk falls back
    to one minus the confidence.
    """
    dataset = examples(*map(warehouse.read, (FIELDS, CORRECTIONS, AUDIT)), test_from)
    train = dataset.filter(col("split") == "train")
    if retrain and train.isEmpty():
        scored = dataset.withColumn("risk", col("doubt"))
    else:
        model_path = (
            warehouse.publish(MODEL, fit(train).save)
            if retrain
            else (warehouse.folder / MODEL).current()
        )
        scored = checkpointed(score(LogisticRegressionModel.load(model_path), dataset))
    warehouse.save(
        QUALITY_REPORT, ranking_quality(scored.filter(col("split") == "test"))
    )
    return scored.select("extraction_id", "split", "corrected", "risk")
