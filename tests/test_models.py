"""Tests for the ML models, evaluated on held-out data."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from decimal import Decimal
from itertools import product

import pandas as pd
import pytest
from pyspark.sql.functions import col, sequence, sha2, when

from caseflow import Warehouse
from caseflow.models import correction_risk, document_types, fraud
from caseflow.plans.extraction import document_type_classifier
from caseflow.plans.intake import document_upload
from caseflow.plans.quality import correction_risk_model
from caseflow.plans.security import application_fraud_scores
from caseflow.sources.tables import REQUESTS
from tests.building import (
    at,
    case,
    correction,
    document,
    event,
    field,
    request,
    create_session_with_settings,
    write_tables,
)
from tests.comparing import (
    assert_same_rows,
    collect_by_key,
    get_physical_plan,
    collect_rows,
    run_sql,
    collect_sorted_values,
)

FIELD_LABELS_SQL = """
    SELECT DISTINCT extraction_id,
        CASE WHEN NOT EXISTS (FROM audit_log a WHERE a.case_id = f.case_id AND event_type = 'REVIEW_COMPLETED'
                AND timestamp >= extracted_at) THEN 'unreviewed'
             WHEN extracted_at < TIMESTAMPTZ '2025-12-01 00:00:00+00' THEN 'train' ELSE 'test' END AS split,
        extraction_id IN (SELECT extraction_id FROM field_corrections) OR (case_id, document_id, field_name) IN (
            SELECT (case_id, document_id, field_name) FROM field_corrections WHERE extraction_id = 'unknown'
        ) AS corrected
    FROM extracted_fields f
"""
UPLOAD_LABELS_SQL = """
    SELECT DISTINCT request_id, document_type AS declared_type,
        CASE WHEN coalesce(document_type, 'unknown') = 'unknown' THEN 'unlabelled'
             WHEN sha256(content) < '3' THEN 'test' ELSE 'train' END AS split
    FROM api_requests WHERE route = 'upload' AND try(decode(content)) <> ''
"""


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    num_positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2)
        / num_positives
        / (~labels).sum()
    )


def test_classifier_meets_accuracy_threshold(spark, folders):
    warehouse = Warehouse(spark, base=folders["large"])
    test_pdf = pd.DataFrame(
        collect_rows(document_type_classifier(spark, warehouse))
    ).query("split == 'test'")
    is_correct = test_pdf.predicted_type == test_pdf.declared_type
    assert is_correct.mean() >= 0.85
    reported_accuracy = dict(
        collect_sorted_values(
            warehouse.saved(document_types.ACCURACY_REPORT), "declared_type", "accuracy"
        )
    )
    assert reported_accuracy == pytest.approx(
        is_correct.groupby(test_pdf.declared_type).mean().to_dict()
    )


def test_classifier_beats_majority_class_baseline_on_small_dataset(spark, folders):
    predictions_pdf = pd.DataFrame(
        collect_rows(document_type_classifier(spark, folders["sample"]))
    )
    majority_class = predictions_pdf.query("split == 'train'").declared_type.mode()[0]
    test_pdf = predictions_pdf.query("split == 'test'")
    assert (test_pdf.declared_type == test_pdf.predicted_type).sum() > (
        test_pdf.declared_type == majority_class
    ).sum()


def test_classifier_predicts_minority_class_from_distinctive_terms(spark, given):
    templates = {
        "paystub": ("Name Date Gross Pay", 1500),
        "statement": ("Name Date Balance", 1500),
    }
    templates["passport"] = ("Name Date Nationality", 30)
    uploads = [
        request(route="upload", content=f"{text} {i}".encode(), document_type=label)
        for label, (text, count) in templates.items()
        for i in range(count)
    ]
    predictions_df = document_type_classifier(spark, given(*uploads))
    assert set(
        collect_sorted_values(predictions_df, "declared_type", "predicted_type")
    ) == {(label, label) for label in templates}


def test_classifier_supports_high_cardinality_labels(spark, given):
    labels = ["".join(letters) for letters in product("abcdefghi", repeat=3)]
    uploads = [
        request(route="upload", content=f"Form {label}".encode(), document_type=label)
        for label in labels
    ]
    train_rows = collect_rows(
        document_type_classifier(spark, given(*uploads)).where("split = 'train'")
    )
    assert len(train_rows) > 550 and all(
        row["predicted_type"] == row["declared_type"] for row in train_rows
    )


def test_predict_broadcasts_only_types_when_input_size_is_underestimated(spark):
    session = create_session_with_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "64k"}
    )
    # Spark underestimates the size of these 50,000 terms as a few kilobytes.
    terms_col = sequence(col("id") * 1000 + 1, col("id") * 1000 + 1000).alias("terms")
    label_col = (col("id") % 2).cast("string").alias("declared_type")
    texts_df = session.range(50).select(
        col("id").alias("request_id"), label_col, terms_col
    )
    predictions_df = document_types.predict(document_types.fit(texts_df), texts_df)
    assert set(
        re.findall(r"BroadcastHashJoin \[(\w+)#", get_physical_plan(predictions_df))
    ) == {"type"}
    assert collect_sorted_values(predictions_df, "request_id", "predicted_type") == [
        (i, str(i % 2)) for i in range(50)
    ]


def test_predictions_with_shared_terms_match_python_reference(as_if_huge):
    rng = random.Random(5)
    rows = [
        (request_id, rng.choice("aaabbcd"), rng.sample(range(1, 60), 6))
        for request_id in range(200)
    ]
    class_sizes = Counter(label for _, label, _ in rows[:40])
    term_counts = Counter(
        (label, term) for _, label, terms in rows[:40] for term in [0, *terms]
    )
    vocab_size = len({term for _, term in term_counts})

    def compute_log_score(label: str, terms: list[int]) -> float:
        smoothed_total = (
            sum(
                count
                for (class_label, _), count in term_counts.items()
                if class_label == label
            )
            + 0.01 * vocab_size
        )
        weights = {
            term: max(
                term_counts[class_label, term] / (size + 10)
                for class_label, size in class_sizes.items()
            )
            for term in terms
        }
        log_likelihood = sum(
            weight * math.log((term_counts[label, term] + 0.01) / smoothed_total)
            for term, weight in weights.items()
        )
        return math.log(class_sizes[label]) + log_likelihood

    def predict_label(terms: list[int]) -> str:
        return max(
            (compute_log_score(label, terms), label)
            for label in class_sizes
            if any(term_counts[label, term] for term in terms)
        )[1]

    texts_df = as_if_huge.createDataFrame(
        rows, "request_id long, declared_type string, terms array<long>"
    )
    predictions_df = document_types.predict(
        document_types.fit(texts_df.where("request_id < 40")), texts_df
    )
    expected = [(request_id, predict_label(terms)) for request_id, _, terms in rows]
    assert (
        collect_sorted_values(predictions_df, "request_id", "predicted_type")
        == expected
    )


def test_held_out_labels_do_not_leak_into_predictions(spark, folders):
    warehouse = Warehouse(spark, base=folders["sample"])
    requests_df = warehouse.read(REQUESTS)
    relabelled_df = requests_df.withColumn(
        "document_type",
        when(sha2("content", 256) < "3", "x").otherwise(col("document_type")),
    )
    expected_df, actual_df = (
        document_types.classify_uploads(warehouse, df)
        for df in (requests_df, relabelled_df)
    )
    assert collect_sorted_values(
        expected_df, "request_id", "predicted_type"
    ) == collect_sorted_values(actual_df, "request_id", "predicted_type")


@pytest.mark.parametrize("tables", ["awkward", "empty"])
def test_classifier_assigns_known_label_to_every_text_upload(spark, folders, tables):
    folder = folders[tables]
    predictions_df = document_type_classifier(spark, folder)
    assert_same_rows(
        collect_rows(predictions_df.drop("predicted_type")),
        run_sql(folder, UPLOAD_LABELS_SQL),
    )
    train_labels = collect_sorted_values(
        predictions_df.where("split = 'train'"), "declared_type"
    )
    assert set(collect_sorted_values(predictions_df, "predicted_type")) <= set(
        train_labels
    )


@pytest.mark.parametrize(
    ("declared", "predicted"), [("paystub", "paystub"), ("", ""), (None, None)]
)
def test_classifier_handles_single_tokenless_example_or_empty_training_set(
    spark, given, declared, predicted
):
    warehouse = given(request(route="upload", content=b"!", document_type=declared))
    assert collect_sorted_values(
        document_type_classifier(spark, warehouse), "predicted_type"
    ) == [predicted]


def test_saved_classifier_infers_missing_document_types(spark, given):
    def make_upload(request_id: int, text: str, declared_type: str | None):
        return request(
            request_id,
            route="upload",
            case_id="C1",
            content=text.encode(),
            document_type=declared_type,
        )

    templates = {
        "paystub": "Gross Pay and Net Pay",
        "passport": "Nationality and Place of Birth",
    }
    warehouse = given(
        case("C1"),
        *[
            make_upload(None, f"{templates[label]} {n}", label)
            for label in templates
            for n in range(9)
        ],
    )
    with pytest.raises(FileNotFoundError):
        document_upload(spark, warehouse, infer_types=True)
    document_type_classifier(spark, warehouse)
    write_tables(
        warehouse.base,
        [
            make_upload(1, "Net Pay", None),
            make_upload(2, "Birth", "unknown"),
            make_upload(3, "Pay", "w2"),
        ],
    )
    responses_df = document_upload(spark, warehouse, infer_types=True).where(
        "request_id <= 3"
    )
    assert collect_sorted_values(responses_df, "request_id", "document_type") == [
        (1, "paystub"),
        (2, "passport"),
        (3, "w2"),
    ]


def test_correction_risk_is_calibrated_and_meets_confidence_baseline_auc(
    spark, folders
):
    warehouse = Warehouse(spark, base=folders["large"])
    baseline_scores = run_sql(
        warehouse.base,
        "SELECT DISTINCT extraction_id, coalesce(1 - confidence, 0) AS doubt FROM extracted_fields",
    )
    scored_pdf = pd.DataFrame(
        collect_rows(correction_risk_model(spark, warehouse))
    ).merge(pd.DataFrame(baseline_scores))
    train_pdf = scored_pdf.query("split == 'train'")
    test_pdf = scored_pdf.query("split == 'test'")
    auc_scores = {
        "model": area_under_roc(test_pdf.risk, test_pdf.corrected),
        "confidence": area_under_roc(test_pdf.doubt, test_pdf.corrected),
    }
    assert auc_scores["model"] >= auc_scores["confidence"] - 0.03
    assert train_pdf.risk.mean() == pytest.approx(train_pdf.corrected.mean(), abs=0.02)
    report_df = warehouse.saved(correction_risk.QUALITY_REPORT)
    assert dict(
        collect_sorted_values(report_df, "ranking", "area_under_roc")
    ) == pytest.approx(auc_scores)


@pytest.mark.parametrize("tables", ["awkward", "empty"])
def test_risk_model_scores_every_field(spark, folders, tables):
    folder = folders[tables]
    scored_df = correction_risk_model(spark, folder)
    assert_same_rows(
        collect_rows(scored_df.drop("risk")), run_sql(folder, FIELD_LABELS_SQL)
    )
    assert all(0 <= risk <= 1 for risk in collect_sorted_values(scored_df, "risk"))


@pytest.mark.parametrize("corrections", [[], [correction()]])
def test_risk_model_handles_single_class_training_set(spark, given, corrections):
    warehouse = given(
        field(extracted_at=at(days=-90), confidence=None),
        event(event_type="REVIEW_COMPLETED"),
        *corrections,
    )
    assert collect_sorted_values(
        correction_risk_model(spark, warehouse), "split", "risk"
    ) == [("train", len(corrections))]
    write_tables(warehouse.base, [correction()])
    assert collect_sorted_values(
        correction_risk_model(spark, warehouse, retrain=False), "risk"
    ) == [len(corrections)]


def test_synthetic_fraud_ring_gets_highest_scores(spark, given):
    # Synthetic fraud ring: different members share a phone, file hash and IP address, all applying within a minute.
    rng, rows = random.Random(2), []
    for i in range(200):
        in_ring = i < 4
        case_id = f"{'ring' if in_ring else 'case'}-{i}"
        link_value = "shared" if in_ring else str(i)
        created_at = (
            at(days=-1)
            if in_ring
            else at(days=-rng.randrange(2, 60), hours=-rng.randrange(8))
        )
        amount = Decimal(rng.randrange(10_000, 40_000))
        rows += [
            case(
                case_id,
                member_id=f"M-{i}",
                member_contact_phone=link_value,
                created_at=created_at,
                loan_amount=amount,
            ),
            event(
                case_id=case_id,
                event_type="CASE_CREATED",
                ip_address=link_value,
                timestamp=created_at,
            ),
            document(case_id=case_id, file_hash_sha256=link_value),
            field(case_id=case_id, confidence=rng.uniform(0.8, 1)),
        ]
    warehouse = given(*rows)
    scores = sorted(
        collect_rows(application_fraud_scores(spark, warehouse)),
        key=lambda row: -row["fraud_score"],
    )
    assert_same_rows(
        collect_rows(application_fraud_scores(spark, warehouse, retrain=False)), scores
    )
    for row in scores[:4]:
        assert row["case_id"].startswith("ring")
        assert {"shared_contact", "shared_file", "address_burst"} <= set(row["reasons"])


@pytest.mark.parametrize("tables", ["awkward", "empty"])
def test_fraud_score_is_sum_of_negative_log_tail_probabilities(spark, folders, tables):
    folder = folders[tables]
    scores = collect_by_key(application_fraud_scores(spark, folder), "case_id")
    assert scores.keys() == {
        row["case_id"] for row in run_sql(folder, "SELECT case_id FROM loan_cases")
    }
    assert all(0 <= row["fraud_score"] < 100 for row in scores.values())

    def get_log_bucket(value: float) -> int:
        return math.ceil(16 * math.log2(1 + round(value, 6)))

    for row in scores.values():
        tail_probs = {
            signal: sum(
                get_log_bucket(other[signal]) >= get_log_bucket(row[signal])
                for other in scores.values()
            )
            / len(scores)
            for signal in fraud.SIGNALS
        }
        assert row["fraud_score"] == pytest.approx(
            -sum(map(math.log, tail_probs.values())), abs=1e-5
        )
        assert set(row["reasons"]) == {
            signal for signal, prob in tail_probs.items() if prob <= fraud.REASON_SHARE
        }
