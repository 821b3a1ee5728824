"""Batch extraction from files with a document model, subject to the model's quota."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    decode,
    desc,
    floor,
    greatest,
    least,
    lit,
    nullifzero,
    octet_length,
    regexp_count,
    regexp_extract,
    substring,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from caseflow.operators.ordered import RunningSum, with_window_measures
from caseflow.operators.requests import ARRIVAL_ORDER
from caseflow.operators.routing import Quota, processor
from caseflow.operators.text_fields import is_text
from caseflow.sources.tables import REPLIES

# A model takes a file's bytes, its MIME type and the processor name, and returns entities matching the reply
# table's schema. It raises ValueError for permanent failures and OSError for transient ones.
DocumentModel = Callable[[bytes, str, str], Iterable[dict]]

# Maps each file format's leading magic bytes to its MIME type.
FILE_SIGNATURES = {
    b"%PDF-": "application/pdf",
    b"\xff\xd8": "image/jpeg",
    b"\x89PNG": "image/png",
    b"II*\x00": "image/tiff",
    b"MM\x00*": "image/tiff",
}
_PDF_PAGE_PATTERN = r"/Type\s*/Page\b"
_PDF_IMAGE_PATTERN = r"/Subtype\s*/Image\b"
_PDF_PAGE_COUNT_PATTERN = (
    r"(?:/Linearized[^>]*?/N|/Type\s*/Pages[^>]*?/Count)\s+([0-9]{1,6})"
)


def with_format(files: DataFrame) -> DataFrame:
    """Add ``mime_type`` and ``pages``, inferred from each file's ``content`` rather than client-supplied metadata.

    An image counts as one page. If a PDF's page objects are compressed, fall back to the page count declared in its
    header or page tree, then to its image count, since a scanned document has one image per page.
    """
    signature_matches = [
        when(substring("content", 1, len(magic)) == lit(magic), mime)
        for magic, mime in FILE_SIGNATURES.items()
    ]
    mime_type = coalesce(
        *signature_matches,
        when(is_text(), "text/plain").otherwise("application/octet-stream"),
    )
    decoded = decode("content", "ISO-8859-1")
    page_object_count, image_count = (
        regexp_count(decoded, lit(pattern))
        for pattern in (_PDF_PAGE_PATTERN, _PDF_IMAGE_PATTERN)
    )
    declared_pages = regexp_extract(decoded, _PDF_PAGE_COUNT_PATTERN, 1).try_cast("int")
    pdf_pages = when(
        col("mime_type") == "application/pdf",
        coalesce(nullifzero(page_object_count), declared_pages, image_count),
    )
    text_pages = when(
        col("mime_type") == "text/plain", regexp_count(decoded, lit("\f")) + 1
    )
    return files.withColumn("mime_type", mime_type).withColumn(
        "pages", greatest(pdf_pages, text_pages, lit(1))
    )


def get_upload_metadata(requests: DataFrame) -> DataFrame:
    """Return distinct non-empty uploads with their `with_format` columns and without their content."""
    uploads = requests.where((col("route") == "upload") & (octet_length("content") > 0))
    return (
        with_format(uploads)
        .select(*ARRIVAL_ORDER, "case_id", "document_type", "mime_type", "pages")
        .distinct()
    )


def schedule_model_calls(files: DataFrame, quota: Quota) -> DataFrame:
    """Add the zero-based ``minute`` in which to send each file to the model.

    Sequential bin packing cannot be parallelized, so files are bucketed by how many of their size fit in one
    minute's quota. Each bucket fills its own range of minutes in arrival order, and buckets of shorter files go
    first. A file that exceeds the per-minute page limit gets as many dedicated minutes as its pages require.
    """
    bucketed_files = files.withColumns(
        {
            "fit": greatest(
                least(floor(quota.pages / col("pages")), lit(quota.requests)), lit(1)
            ),
            "slots": ceil(col("pages") / quota.pages),
        }
    )
    buckets = bucketed_files.groupBy("fit").agg(
        ceil(F.sum("slots") / col("fit")).alias("minutes")
    )
    # The unpartitioned window is safe: one row per bucket, and the per-minute request limit caps the bucket count.
    start_minute = F.sum("minutes").over(Window.orderBy(desc("fit"))) - col("minutes")
    bucket_offsets = broadcast(buckets.select("fit", start_minute.alias("start")))
    files_with_offsets = with_window_measures(
        bucketed_files, ["fit"], ARRIVAL_ORDER, taken=RunningSum(col("slots"))
    ).join(bucket_offsets, "fit")
    minute = col("start") + floor((col("taken") - col("slots")) / col("fit"))
    return files_with_offsets.select(*files.columns, minute.alias("minute"))


def extract_with_model(files: DataFrame, model: DocumentModel) -> DataFrame:
    """Run the model on each file, replacing ``content`` with ``outcome``, ``error_message`` and ``entities``."""
    metadata_schema = files.drop("content").schema
    reply_schema = StructType(
        [REPLIES.schema[name] for name in ("outcome", "error_message", "entities")]
    ).toNullable()
    metadata_columns = metadata_schema.names
    reply_arrow_schema = to_arrow_schema(reply_schema)

    def call_model(content: bytes, mime_type: str, processor_name: str) -> dict:
        try:
            return {
                "outcome": "ok",
                "entities": list(model(content, mime_type, processor_name)),
            }
        except ValueError as error:
            return {"outcome": "permanent", "error_message": str(error)}
        except OSError as error:
            return {"outcome": "transient", "error_message": str(error)}

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            model_inputs = zip(
                *[batch[name] for name in ("content", "mime_type", "_processor")]
            )
            replies = [
                call_model(*[arg.as_py() for arg in args]) for args in model_inputs
            ]
            columns = [
                *batch.select(metadata_columns).columns,
                *pa.RecordBatch.from_pylist(replies, reply_arrow_schema).columns,
            ]
            yield pa.RecordBatch.from_arrays(
                columns, [*metadata_columns, *reply_arrow_schema.names]
            )

    return files.withColumn("_processor", processor()).mapInArrow(
        process_batches, StructType([*metadata_schema.toNullable(), *reply_schema])
    )
