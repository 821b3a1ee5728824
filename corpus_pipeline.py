"""Five-stage pipeline that builds a training mixture from raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of input tables. All stages except the
last return the same columns as their input. Text is processed without truncation, extra columns pass through
regardless of their names, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from caseflow import build_session
from caseflow.llm.decontamination import decontaminate
from caseflow.llm.language_id import (
    UNDETERMINED,
    identify_languages,
    train_language_model,
)
from caseflow.llm.mixing import sample_mixture
from caseflow.llm.queries import TRAINING_MIXTURE, read_table, with_domain
from caseflow.llm.secret_scan import redact_secrets
from caseflow.llm.simhash import drop_near_duplicates
from caseflow.sources.folders import create_temp_folder


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Set ``lang`` to the predicted language and drop documents whose text is null, has no letters or is ambiguous.

    The model is trained on the labelled documents. If there are none, all documents containing letters are kept
    unlabelled.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    predictions = identify_languages(_pack_docs(docs), model)
    identified = predictions.filter(
        (col("lang_pred") != UNDETERMINED) & ~col("ambiguous")
    )
    return identified.select(
        col("doc").withField("lang", col("lang_pred")).alias("doc")
    ).select("doc.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop duplicate rows and near-duplicates, keeping the document with the smallest ID in each cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages and drop mostly contaminated documents. Uncontaminated documents are unchanged."""
    return _unpack_cleaned_docs(
        decontaminate(_pack_docs(docs), read_table(spark, sf_dir, "benchmark")).filter(
            "kept"
        )
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets without dropping any documents. Documents with no secrets are unchanged."""
    return _unpack_cleaned_docs(redact_secrets(_pack_docs(docs)))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mixture, one row per document and ``epoch``. A null language or source is its own group."""
    return sample_mixture(with_domain(docs), TRAINING_MIXTURE)


STAGES = [
    ("language_id", keep_identified_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", remove_benchmark_passages),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``. Each one's result is written under ``spark.checkpoint.dir`` and read again."""
    temp_folder = create_temp_folder(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet((temp_folder / name).path)
        docs = spark.read.parquet((temp_folder / name).path)
    return docs


def _pack_docs(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest the full row in a ``doc`` struct to avoid column name collisions."""
    return docs.select("doc_id", "text", struct("*").alias("doc"))


def _unpack_cleaned_docs(cleaned_docs: DataFrame) -> DataFrame:
    """Flatten ``doc``, replacing ``text`` with ``clean_text`` and recomputing ``n_chars`` if the text changed."""
    is_unchanged = col("clean_text").eqNullSafe(col("text"))
    n_chars = when(is_unchanged, col("doc.n_chars")).otherwise(length("clean_text"))
    doc = col("doc").withField("text", col("clean_text")).withField("n_chars", n_chars)
    return cleaned_docs.select(doc.alias("doc")).select("doc.*")


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mixture."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the mixture as Parquet")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
