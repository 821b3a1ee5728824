"""Test the queries on full tables and the pipeline on hand-crafted cases."""

from __future__ import annotations

import hashlib
import inspect
import os
import subprocess
import sys
import zlib
from collections import Counter
from importlib import resources

import pytest

import corpus_pipeline
from caseflow.llm import queries
from caseflow.session import checkpointed
from tests.comparing import assert_same_rows, collect_rows, run_sql
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    collect_sorted_by_id,
    write_temp_tables,
    prose,
    create_texts_df,
    with_extra_columns,
)

TABLES = ("documents", "pages", "benchmark")
QUERIES = {
    name: member
    for name, member in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(member).parameters)[:2] == ["spark", "tables"]
    and member is not queries.read_table
} | {"pipeline": corpus_pipeline.run}


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("name", ["warc_round_trip", "benchmark_overlap"])
def test_queries_match_reference_sql(spark, folders, name):
    sql = (resources.files("caseflow.llm") / f"{name}.sql").read_text()
    assert_same_rows(
        collect_rows(QUERIES[name](spark, folders["sample"])),
        run_sql(folders["sample"], sql),
    )


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables_give_empty_results(spark, folders, name):
    empty_tables_dir = write_temp_tables(
        spark,
        **{
            table: queries.read_table(spark, folders["sample"], table).limit(0)
            for table in TABLES
        },
    )
    assert QUERIES[name](spark, empty_tables_dir).collect() == []


def test_span_reports_include_span_list_and_hash(spark):
    # The addresses and keys are fake.
    text = f"😀 10.0.0.1 a@b.example AKIA{'Z' * 12} secret={'0f' * 16}"
    tables_dir = write_temp_tables(
        spark, documents=create_texts_df(spark, [text, None])
    )
    pii_spans = "email:11:22,ip:2:10"
    secret_spans = "access:23:39,assign:40:79,hex:47:79"
    assert collect_sorted_by_id(queries.personal_data_spans(spark, tables_dir)) == [
        (0, 1, 1, 0, 0, sha256(pii_spans), pii_spans),
        (1, 0, 0, 0, 0, sha256(""), ""),
    ]
    assert collect_sorted_by_id(queries.secret_spans(spark, tables_dir)) == [
        (0, 1, 1, 1, sha256(secret_spans), secret_spans),
        (1, 0, 0, 0, sha256(""), ""),
    ]


def test_token_limit_is_exclusive(spark):
    tables_dir = write_temp_tables(
        spark, documents=create_texts_df(spark, [" a" * 512, " a" * 513, "é", None])
    )
    assert collect_sorted_by_id(queries.token_counts(spark, tables_dir)) == [
        (0, 1024, 512, False),
        (1, 1026, 513, True),
        (2, 2, 1, False),
        (3, 0, 0, False),
    ]


def test_urls_are_classified_by_rules_and_content_of_similar_pages(spark):
    # The sites and spam content are synthetic.
    good_pages = [
        (
            n,
            f"https://example.com/en/{n}",
            f"<script>a<b</script><p><b>{prose(n)}</b></p>",
        )
        for n in range(40)
    ]
    spam_pages = [
        (n, f"https://x{n}.invalid/?a=1&b={n}", "<li>BUY!! NOW!!" * 40)
        for n in range(40, 70)
    ]
    rule_blocked_pages = [
        (n, f"https://example.com/de/{n}", prose(n)) for n in range(70, 75)
    ]
    pages_df = spark.createDataFrame(
        [*good_pages, *spam_pages, *rule_blocked_pages],
        "page_id long, url string, html string",
    )
    verdicts = collect_sorted_by_id(
        queries.url_verdicts(spark, write_temp_tables(spark, pages=pages_df)), "page_id"
    )
    assert [row.verdict for row in verdicts] == ["allow"] * 40 + ["block"] * 35


def test_language_predictions_are_accurate_on_held_out_documents(spark, folders):
    labels_df = queries.read_table(spark, folders["large"], "documents").select(
        "doc_id", "lang"
    )
    rows = (
        queries.language_predictions(spark, folders["large"])
        .join(labels_df, "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        and 0 <= row.score <= 1
        for row in rows
    )
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(is_correct) / len(is_correct) > 0.99


def test_mixture_approximates_domain_weights(spark, folders):
    tokens_by_domain = Counter()
    for row in queries.source_mixture(spark, folders["large"]).collect():
        tokens_by_domain[row.domain] += row.n_tokens
    shares = {
        domain: count / tokens_by_domain.total()
        for domain, count in tokens_by_domain.items()
    }
    assert shares == pytest.approx({"web": 0.5, "books": 0.25, "news": 0.25}, abs=0.01)


def test_each_pipeline_stage_affects_only_expected_documents(spark):
    # The benchmark item and password are fake.
    item_text = prose(-1, 30)
    long_text = prose(-2, 3000)
    clean_texts = {
        doc_id: prose(doc_id, lang="de" if doc_id % 3 == 0 else "en")
        for doc_id in range(40)
    }
    injected_texts = {
        50: None,
        51: "123 456",
        52: clean_texts[1],
        53: long_text,
        54: f"{long_text} more",
        55: f"{prose(55)} {item_text}",
        56: item_text,
    }
    texts = (
        clean_texts | injected_texts | {57: f"{prose(57)} password=made-up-for-a-test"}
    )
    langs = {doc_id: "de" if doc_id % 3 == 0 else "en" for doc_id in range(30)}
    rows = [
        (n, text, langs.get(n), f"src{n % 7}" if n % 5 else None, text and len(text))
        for n, text in texts.items()
    ]
    extra_columns = ["doc", "score", "spans", "kept", "clean_text", "key"]
    docs = with_extra_columns(
        spark.createDataFrame([*rows, rows[2]], DOCUMENTS_SCHEMA), extra_columns
    )
    tables_dir = write_temp_tables(
        spark,
        documents=docs,
        benchmark=spark.createDataFrame([(1, item_text)], "item_id long, text string"),
    )
    dropped_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs = docs, checkpointed(stage(spark, docs, tables_dir))
        assert docs.dtypes == input_df.dtypes
        dropped_ids.append(
            sorted(
                row.doc_id
                for row in input_df.select("doc_id")
                .exceptAll(docs.select("doc_id"))
                .collect()
            )
        )
    assert dropped_ids == [[50, 51], [2, 52, 54], [56], []]
    remaining_by_id = {row.doc_id: row for row in docs.collect()}
    expected_texts = {
        53: long_text,
        55: f"{prose(55)} […].",
        57: f"{prose(57)} password=[SECRET]",
    }
    assert {
        doc_id: row.text for doc_id, row in remaining_by_id.items()
    } == clean_texts | expected_texts
    assert all(
        row.n_chars == len(row.text) and list(row[5:]) == extra_columns
        for row in remaining_by_id.values()
    )
    assert (remaining_by_id[33].lang, remaining_by_id[34].lang) == ("de", "en")
    sampled_rows = corpus_pipeline.run(spark, tables_dir).collect()
    assert sampled_rows and all(
        row.text == remaining_by_id[row.doc_id].text for row in sampled_rows
    )


def test_language_filter_without_labels_drops_only_texts_without_letters(spark):
    docs = spark.createDataFrame(
        [(1, "word", None, None, None), (2, "42", None, None, None)], DOCUMENTS_SCHEMA
    )
    assert [
        row.doc_id
        for row in corpus_pipeline.keep_identified_languages(spark, docs, "").collect()
    ] == [1]


def test_pipeline_runs_as_script_when_workers_cannot_import_library(
    spark, folders, tmp_path
):
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    environment["PYSPARK_SUBMIT_ARGS"] = (
        f"--conf spark.checkpoint.dir={tmp_path}/shared pyspark-shell"
    )
    command = [sys.executable, corpus_pipeline.__file__, folders["sample"], "mixture"]
    subprocess.run(command, cwd=tmp_path, env=environment, check=True, timeout=600)
    assert spark.read.parquet(str(tmp_path / "mixture")).count() > 0
