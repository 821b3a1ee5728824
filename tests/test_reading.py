"""Tests for extracting fields from files and applying confidence policies."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import timedelta

from pyspark.sql.functions import col

from caseflow.jobs.reading import (
    UNREADABLE_UPLOADS,
    read_text_uploads,
    read_uploads_with_model,
)
from caseflow.operators.routing import Quota
from caseflow.operators.scans import schedule_model_calls, with_format
from caseflow.operators.text_fields import make_python_extractor
from caseflow.plans import extraction, quality
from caseflow.sources.tables import REQUESTS
from tests.building import at, document, field, request
from tests.comparing import collect_sorted_values

# Synthetic file headers; neither is a valid image or PDF.
JPEG = b"\xff\xd8\xff\xe0"
TWO_PAGE_PDF = b"%PDF-1.4 /Type /Pages /Type /Page \xff /Type/Page"


def upload(request_id: int, content: bytes, **overrides):
    return request(request_id, route="upload", content=content, **overrides)


def test_document_type_can_use_custom_extractor(given):
    def parse_key_value_pairs(text: str):
        return [(1, *pair.split("="), 0) for pair in text.split(";")]

    warehouse = given(
        upload(1, b"a=1;b=2", document_type="passport"),
        upload(2, b"\fNet Pay: 5"),
        upload(3, JPEG),
    )
    fields_df = read_text_uploads(
        warehouse,
        warehouse.read(REQUESTS),
        {"passport": make_python_extractor(parse_key_value_pairs)},
    )
    assert collect_sorted_values(
        fields_df, "request_id", "processor", "field_name", "value", "page_number"
    ) == [
        (1, "identity", "a", "1", 0),
        (1, "identity", "b", "2", 0),
        (2, "form", "net_pay", "5", 1),
    ]
    assert collect_sorted_values(
        warehouse.read(UNREADABLE_UPLOADS), "request_id", "status"
    ) == [(3, "FAILED")]


def test_long_statement_is_extracted_without_truncation(spark, given):
    statement = "\f".join(
        f"Transaction: {page}\nsmall print\n" for page in range(50_000)
    ).encode()
    fields_df = extraction.text_field_extraction(spark, given(upload(1, statement)))
    assert fields_df.filter(col("value") == col("page_number")).count() == 50_000


def test_schedule_respects_quota_with_few_underutilized_minutes(as_if_huge):
    rng = random.Random(1)
    file_rows = [
        (request_id, at(), rng.choice([1, 1, 2, 4, 5, 9, 31, 60, 100, 180]))
        for request_id in range(500)
    ]
    files_df = as_if_huge.createDataFrame(
        file_rows, "request_id long, received_at timestamp, pages int"
    )
    usage_by_minute = defaultdict(list)
    for minute, pages in collect_sorted_values(
        schedule_model_calls(files_df, Quota(15, 60)), "minute", "pages"
    ):
        for offset, pages_processed in enumerate(range(0, pages, 60)):
            usage_by_minute[minute + offset].append(min(60, pages - pages_processed))
    assert sum(map(sum, usage_by_minute.values())) == sum(
        pages for *_, pages in file_rows
    )
    assert sorted(usage_by_minute) == list(range(len(usage_by_minute)))
    assert all(
        len(pages) <= 15 and sum(pages) <= 60 for pages in usage_by_minute.values()
    )
    assert (
        sum(len(pages) < 15 and sum(pages) <= 30 for pages in usage_by_minute.values())
        <= 3
    )


def test_model_calls_are_batched_by_minute_and_failures_are_classified(given):
    def flaky_model(content: bytes, mime_type: str, processor: str):
        if content.endswith(b"busy"):
            raise TimeoutError("try again")
        if content.endswith(b"torn"):
            raise ValueError("unreadable")
        return [
            {
                "entity_type": mime_type,
                "mention_text": processor,
                "confidence": 0.5,
                "page_refs": [{"page": 1}],
            }
        ]

    def recovered_model(content: bytes, mime_type: str, processor: str):
        return [{"entity_type": "second try"}]

    warehouse = given(
        upload(1, TWO_PAGE_PDF, document_type="passport"),
        upload(2, JPEG + b"torn"),
        upload(3, JPEG + b"busy"),
    )

    def run_extraction(model_fn):
        quota = Quota(2, 60, period=timedelta(0))
        return read_uploads_with_model(
            warehouse, warehouse.read(REQUESTS), "made up", model_fn, quota, minutes=1
        )

    assert collect_sorted_values(
        run_extraction(flaky_model), "request_id", "outcome"
    ) == [(1, "ok"), (2, "permanent"), (3, "waiting")]
    assert collect_sorted_values(
        run_extraction(flaky_model), "request_id", "outcome"
    ) == [(1, "ok"), (2, "permanent"), (3, "transient")]
    assert collect_sorted_values(
        run_extraction(recovered_model),
        "request_id",
        "pages",
        "field_name",
        "value",
        "page_number",
    ) == [
        (1, 2, "application/pdf", "identity", 1),
        (2, 1, None, None, None),
        (3, 1, "second try", None, 0),
    ]


def test_compressed_pdf_page_count_falls_back_to_header_or_image_count(spark):
    contents = [
        b"%PDF- <</Linearized 1/L 9/N 12>> /ObjStm",
        b"%PDF- /ObjStm" + b" /Subtype /Image" * 3,
        b"%PDF-",
    ]
    assert collect_sorted_values(
        with_format(spark.createDataFrame(zip(contents), "content binary")), "pages"
    ) == [1, 3, 12]


def test_confidence_policies_differ_at_threshold_boundaries(spark, given):
    confidences = {
        "even": (0.85, 0.85),
        "critical": (0.79, 1.0),
        "just critical": (0.8, 1.0),
        "weak": (0.9, 0.79),
    }
    field_rows = [
        field(document_id=document_id, field_name=field_name, confidence=confidence)
        for document_id, scores in confidences.items()
        for field_name, confidence in zip(("ssn", "address"), scores)
    ]
    results_df = quality.confidence_policies(
        spark, given(*map(document, confidences), *field_rows)
    )
    assert collect_sorted_values(
        results_df,
        "document_id",
        "avg_confidence",
        "by_average",
        "by_critical",
        "by_any_field",
    ) == [
        ("critical", 0.895, "READY_FOR_REVIEW", "NEEDS_REVIEW", "NEEDS_HUMAN_REVIEW"),
        ("even", 0.85, "READY_FOR_REVIEW", "READY_FOR_DECISION", "READY_FOR_REVIEW"),
        (
            "just critical",
            0.9,
            "READY_FOR_REVIEW",
            "READY_FOR_DECISION",
            "NEEDS_HUMAN_REVIEW",
        ),
        ("weak", 0.845, "NEEDS_REVIEW", "NEEDS_REVIEW", "NEEDS_HUMAN_REVIEW"),
    ]
