"""Contract tests for all document operators: empty tables, duplicate rows, null IDs and column name collisions."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import col, left, lit, when

from caseflow.llm.decontamination import decontaminate
from caseflow.llm.language_id import identify_languages, train_language_model
from caseflow.llm.line_quality import clean_lines
from caseflow.llm.mixing import Level, Mixture, sample_mixture
from caseflow.llm.personal_data import find_personal_data
from caseflow.llm.secret_scan import redact_secrets
from caseflow.llm.token_counts import count_tokens
from tests.llm.corpus import prose, create_docs_df, with_extra_columns
from tests.llm.test_token_counts import get_vocabulary_path

# The email address and token are fake.
TEXT = f"{prose(1)} Write to someone@example.org with token=made-up-for-a-test."
ROWS = [
    (1, TEXT),
    (1, TEXT),
    (1, prose(2)),
    (None, TEXT),
    (None, prose(3)),
    (2, prose(4, lang="de")),
]
INTERNAL_COLUMN_NAMES = [
    "key",
    "_key",
    "_work0",
    "_WORK1",
    "count",
    "col",
    "pos",
    "kind",
    "rank",
    "identity",
    "odd.name",
]


def identified(docs):
    labeled_df = docs.withColumn("lang", when(col("doc_id") == 2, "de").otherwise("en"))
    return identify_languages(docs, train_language_model(labeled_df))


def decontaminated(docs):
    return decontaminate(
        docs,
        docs.select(
            col("doc_id").alias("item_id"), left("text", lit(90)).alias("text")
        ),
    )


OPERATORS = {
    "personal data": find_personal_data,
    "token counts": lambda docs: count_tokens(docs, get_vocabulary_path()),
    "secrets": redact_secrets,
    "line quality": clean_lines,
    "mixing": lambda docs: sample_mixture(docs, Mixture([Level("doc_id")])),
    "languages": identified,
    "decontamination": decontaminated,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_returns_one_row_per_input_row_and_preserves_other_columns(spark, name):
    empty_df = OPERATORS[name](create_docs_df(spark, []))
    added_columns = empty_df.columns[2:]
    assert added_columns and empty_df.collect() == []
    result_df = OPERATORS[name](
        with_extra_columns(
            create_docs_df(spark, ROWS), INTERNAL_COLUMN_NAMES + added_columns
        )
    )
    assert sorted(result_df.columns) == sorted(empty_df.columns + INTERNAL_COLUMN_NAMES)
    assert (
        result_df.select(*added_columns).dtypes
        == empty_df.select(*added_columns).dtypes
    )
    rows = result_df.collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(ROWS)
    assert all(
        row[column] == column for row in rows for column in INTERNAL_COLUMN_NAMES
    )
    first, second = (row for row in rows if (row.doc_id, row.text) == ROWS[0])
    assert first == second
