"""Upload validation and duplicate file detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    length,
    lit,
    min_by,
    nullif,
    octet_length,
    sha2,
    struct,
    substring_index,
    when,
)

from caseflow.functions import payloads
from caseflow.functions.ids import derive_id
from caseflow.operators.keyed import flagged, lookup_join, union_by_name
from caseflow.operators.requests import ARRIVAL_ORDER, caller_ip_address
from caseflow.sources.document_files import MAX_PATH_LENGTH, file_path
from caseflow.sources.tables import DOCUMENTS

FILE_DEDUP_KEY = ("case_id", "file_hash_sha256")


def with_linked_files(requests: DataFrame, files: DataFrame) -> DataFrame:
    """Fill in missing upload content from ``files`` (``gcs_uri``, ``content``), joining on the request body's URI."""
    is_linked_upload = (col("route") == "upload") & isnull("content")
    parsed = payloads.with_parsed_json(
        requests.filter(is_linked_upload).drop("content"),
        "body",
        "gcs_uri",
        "document_type",
    )
    linked_uploads = parsed.withColumn(
        "gcs_uri", payloads.string("json.gcs_uri")
    ).withColumns(
        {
            "document_type": coalesce(
                "document_type", payloads.string("json.document_type")
            ),
            "file_name": coalesce("file_name", substring_index("gcs_uri", "/", -1)),
        }
    )
    return requests.filter(~is_linked_upload).unionByName(
        lookup_join(linked_uploads, files, ["gcs_uri"]).select(*requests.columns)
    )


def hash_uploads(requests: DataFrame) -> DataFrame:
    """Return the upload requests with each file's SHA-256 hash and size in bytes."""
    return requests.filter(col("route") == "upload").withColumns(
        {
            "file_hash_sha256": sha2("content", 256),
            "file_size_bytes": octet_length("content").cast("long"),
        }
    )


def validate_uploads(
    uploads: DataFrame, cases: DataFrame, documents: DataFrame
) -> DataFrame:
    """Resolve the ``upload_status`` and document for each row of deduplicated, staged `hash_uploads` output.

    The status is case_not_found, no_file, name_too_long (for any file store), duplicate or success. Document IDs are
    derived from request IDs, so a rerun can distinguish its own earlier writes from duplicates.
    """
    is_within_path_limit = (
        length(file_path(_derive_document_id(), _file_extension())) <= MAX_PATH_LENGTH
    )
    uploads_with_ids = uploads.withColumn(
        "own_id", when(is_within_path_limit, _derive_document_id())
    )
    flagged_uploads = flagged(uploads_with_ids, cases, ["case_id"], "case_known")
    earliest_ids = _get_earliest_ids_per_file(documents, uploads_with_ids)

    canonical_id = coalesce("stored_id", "first_id")
    has_file = col("case_known") & isnotnull("file_hash_sha256")
    is_new = has_file & (canonical_id == col("own_id"))
    status = (
        when(is_new, "success")
        .when(has_file & canonical_id.isNotNull(), "duplicate")
        .when(has_file, "name_too_long")
        .when(col("case_known"), "no_file")
    )
    return lookup_join(flagged_uploads, earliest_ids, FILE_DEDUP_KEY).select(
        "request_id",
        "case_id",
        status.otherwise("case_not_found").alias("upload_status"),
        when(has_file, col("file_hash_sha256")).alias("file_hash_sha256"),
        when(has_file, col("file_size_bytes")).alias("file_size_bytes"),
        when(has_file, nullif("stored_id", "first_id")).alias("existing_document_id"),
        when(has_file, canonical_id).alias("document_id"),
        when(is_new, coalesce("document_type", lit("unknown"))).alias("document_type"),
        when(
            is_new, coalesce(nullif("content_type", lit("")), lit("application/pdf"))
        ).alias("mime_type"),
        when(is_new, _file_extension()).alias("extension"),
        "received_at",
        caller_ip_address(),
        "user_agent",
        "path",
    )


def _get_earliest_ids_per_file(documents: DataFrame, uploads: DataFrame) -> DataFrame:
    """Return the earliest document's ``stored_id`` and the earliest upload's ``first_id`` per case and file hash."""

    def first_non_null(column: str, order_by: Sequence[str]) -> Column:
        return min_by(column, when(isnotnull(column), struct(*order_by)))

    document_order = ("uploaded_at", "document_id")
    return (
        union_by_name(
            [
                documents.select(*FILE_DEDUP_KEY, *document_order),
                uploads.select(*FILE_DEDUP_KEY, *ARRIVAL_ORDER, "own_id"),
            ]
        )
        .groupBy(*FILE_DEDUP_KEY)
        .agg(
            first_non_null("document_id", document_order).alias("stored_id"),
            first_non_null("own_id", ARRIVAL_ORDER).alias("first_id"),
        )
    )


def with_predicted_types(uploads: DataFrame, predictions: DataFrame) -> DataFrame:
    """Override the type of each new document from `validate_uploads` with its request's ``predicted_type``, if any."""
    resolved_type = when(
        col("upload_status") == "success", coalesce("predicted_type", "document_type")
    )
    return (
        uploads.join(predictions, "request_id", "left")
        .withColumn("document_type", resolved_type)
        .drop("predicted_type")
    )


def _derive_document_id() -> Column:
    return derive_id("doc", "request_id")


def _file_extension() -> Column:
    return when(
        col("file_name").contains("."), substring_index("file_name", ".", -1)
    ).otherwise("pdf")


def duplicate_documents(documents: DataFrame) -> DataFrame:
    """Return duplicate documents by case and file hash, each with the earliest upload's ID as ``survivor_id``."""
    hashed_documents = DOCUMENTS.once(
        documents.filter(isnotnull("file_hash_sha256")), *FILE_DEDUP_KEY, "uploaded_at"
    )
    groups = hashed_documents.groupBy(*FILE_DEDUP_KEY).agg(
        min_by("document_id", struct("uploaded_at", "document_id")).alias(
            "survivor_id"
        ),
        count("*").alias("group_size"),
    )
    return (
        lookup_join(
            hashed_documents,
            groups.filter(col("group_size") > 1),
            FILE_DEDUP_KEY,
            "inner",
        )
        .filter(col("document_id") != col("survivor_id"))
        .select("document_id", *FILE_DEDUP_KEY, "survivor_id", "group_size")
    )


def check_files(files: DataFrame, documents: DataFrame) -> DataFrame:
    """Hash each file in the document directory tree and flag whether its case has a document row with that hash."""
    hashed_files = files.select(
        "document_id",
        "case_id",
        "extension",
        "size_bytes",
        sha2("content", 256).alias("file_hash_sha256"),
    )
    return flagged(
        hashed_files, documents, FILE_DEDUP_KEY, "registered"
    ).withColumnRenamed("file_hash_sha256", "sha256")
