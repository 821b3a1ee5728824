"""Extract fields from uploaded files, using extractors for text and a document model for other formats."""

from __future__ import annotations

import time
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, posexplode_outer, when

from caseflow.functions.ids import message_id
from caseflow.jobs.intake import FILES_FOLDER
from caseflow.operators.extraction import entity_columns
from caseflow.operators.keyed import build_key_filter, anti_join, union_by_name
from caseflow.operators.routing import STANDARD_QUOTA, Quota
from caseflow.operators.scans import (
    DocumentModel,
    schedule_model_calls,
    extract_with_model,
    get_upload_metadata,
    with_format,
)
from caseflow.operators.text_fields import (
    Extractor,
    extract_text_fields,
    extract_text_entities,
    unreadable_uploads,
)
from caseflow.session import checkpointed
from caseflow.sources.document_files import with_content
from caseflow.sources.tables import ENTITIES_TYPE, Table
from caseflow.sources.warehouse import Warehouse

UNREADABLE_UPLOADS = Table(
    "unreadable_uploads",
    """request_id bigint, received_at timestamp, case_id string, document_type string, content_type string,
    status string, error string""",
    key=("request_id",),
)
MODEL_READINGS = Table(
    "model_readings",
    f"""model string, request_id bigint, received_at timestamp, case_id string, mime_type string, pages int,
    minute bigint, outcome string, error_message string, entities {ENTITIES_TYPE}""",
    key=("model", "request_id"),
    time="received_at",
)

_FILE_NOT_FOUND_ERROR = "The file is not in the store"


def read_text_uploads(
    warehouse: Warehouse,
    requests: DataFrame,
    extractors: Mapping[str, Extractor] | None = None,
) -> DataFrame:
    """Extract fields from text uploads and record non-text files as failed."""
    warehouse.insert(UNREADABLE_UPLOADS, unreadable_uploads(requests))
    return extract_text_fields(requests, extractors)


def read_stored_documents(
    warehouse: Warehouse,
    attempts: DataFrame,
    model: DocumentModel | None,
    quota: Quota | None,
) -> Iterator[DataFrame]:
    """Run the attempts from `get_due_attempts` on stored files, yielding a batch of replies per quota period.

    Text files are parsed from their labelled lines. Other files go to ``model``, or get no reply if it is None. Replies
    are timestamped with their due time, so processing a backlog produces the same history as processing on schedule.
    """
    root = (warehouse.folder / FILES_FOLDER).path
    call_id = message_id("call", "document_id", "due_at").alias("call_id")
    calls = attempts.select(
        call_id,
        col("due_at").alias("replied_at"),
        "document_id",
        "document_type",
        "path",
    )
    is_text = col("mime_type") == "text/plain"
    is_missing = col("gone")
    loaded = checkpointed(
        with_format(with_content(calls, root))
        .withColumns(
            {
                "text": when(is_text, col("content").cast("string")),
                "gone": isnull("content"),
            }
        )
        .withColumns({"request_id": col("call_id"), "received_at": col("replied_at")})
        .drop("content")
    )
    files = loaded.drop("text")
    entities = extract_text_entities(
        loaded.filter(is_text).select("request_id", "text")
    )
    extracted = (
        files.filter(is_text)
        .join(entities, "request_id", "left")
        .withColumn("outcome", lit("ok"))
    )
    missing = files.filter(is_missing).withColumns(
        {"outcome": lit("permanent"), "error_message": lit(_FILE_NOT_FOUND_ERROR)}
    )
    billed_pages = when(col("outcome") == "ok", col("pages"))
    yield union_by_name([extracted, missing]).withColumn("page_count", billed_pages)
    if model:
        for batch in _iter_throttled_batches(
            _schedule_files(files.filter(~is_text & ~is_missing), quota), quota
        ):
            yield extract_with_model(with_content(batch, root), model).withColumn(
                "page_count", billed_pages
            )


def read_uploads_with_model(
    warehouse: Warehouse,
    requests: DataFrame,
    model_name: str,
    model: DocumentModel,
    quota: Quota | None = STANDARD_QUOTA,
    minutes: int | None = None,
) -> DataFrame:
    """Run the model on files with no final outcome, and return a row per field (one row for a file with no fields).

    Calls are rate-limited by ``quota``, which is None for a model that runs on the executors. If ``minutes`` is given,
    the run stops after that many minutes and reports the remaining files as ``waiting``.
    """

    def read_results() -> DataFrame:
        return warehouse.read(MODEL_READINGS).filter(col("model") == model_name)

    completed = read_results().filter(col("outcome") != "transient")
    scheduled = _schedule_files(
        checkpointed(
            anti_join(get_upload_metadata(requests), completed, ["request_id"])
        ),
        quota,
    )
    contents = requests.filter(col("route") == "upload").select("request_id", "content")
    for batch in _iter_throttled_batches(
        scheduled if minutes is None else scheduled.filter(col("minute") < minutes),
        quota,
    ):
        files = build_key_filter(batch.select("request_id"))(contents).dropDuplicates(
            ["request_id"]
        )
        results = extract_with_model(files.join(batch, "request_id"), model)
        warehouse.update(MODEL_READINGS, results.withColumn("model", lit(model_name)))

    pending = anti_join(scheduled, read_results(), ["request_id"]).withColumn(
        "outcome", lit("waiting")
    )
    metadata_cols = (
        "request_id",
        "case_id",
        "mime_type",
        "pages",
        "minute",
        "outcome",
        "error_message",
    )
    return (
        union_by_name([read_results(), pending])
        .select(
            *metadata_cols, posexplode_outer("entities").alias("position", "entity")
        )
        .select(*metadata_cols, "position", *entity_columns())
    )


def _schedule_files(files: DataFrame, quota: Quota | None) -> DataFrame:
    return (
        checkpointed(schedule_model_calls(files, quota))
        if quota
        else files.withColumn("minute", lit(0).cast("long"))
    )


def _iter_throttled_batches(
    scheduled: DataFrame, quota: Quota | None
) -> Iterator[DataFrame]:
    """Yield a batch per scheduled ``minute``, sleeping for a full quota period after the caller processes each one."""
    last_minute = scheduled.agg(F.max("minute")).first()[0]
    for minute in range(0 if last_minute is None else last_minute + 1):
        yield scheduled.filter(col("minute") == minute)
        if quota:
            time.sleep(quota.period.total_seconds())
