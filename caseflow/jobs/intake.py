"""Ingest loan applications and their documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, isnull, lit

from caseflow.functions.ids import message_id
from caseflow.functions.payloads import to_json_object
from caseflow.jobs.effects import (
    REFUSED_REQUESTS,
    build_live_messages,
    quarantine_requests,
)
from caseflow.operators.audit import audit_events
from caseflow.operators.intake import (
    assign_case_ids,
    build_intake_responses,
    parse_applications,
)
from caseflow.operators.keyed import anti_join, union_by_name
from caseflow.operators.messages import upload_message
from caseflow.operators.uploads import (
    validate_uploads,
    hash_uploads,
    with_linked_files,
    with_predicted_types,
)
from caseflow.session import checkpointed, run_concurrently
from caseflow.sources.document_files import (
    INCOMING_FOLDER,
    file_path,
    promote_staged_files,
    read_incoming_files,
    staged,
    with_content,
)
from caseflow.sources.tables import AUDIT, CASES, DOCUMENTS, MESSAGES, Table
from caseflow.sources.warehouse import Warehouse

# Written atomically: a partial batch of IDs would leave gaps in the sequence.
ISSUED_IDS = Table(
    "issued_case_ids",
    """request_id bigint, received_at timestamp, idempotency_key string, case_id string, is_new boolean,
    was_highest boolean""",
    key=("request_id",),
    cluster=("was_highest", "request_id"),
    searched=("request_id", "idempotency_key"),
)
FILES_FOLDER = "files"
DEFAULT_BUCKET = "gs://documents.example"


def number_applications(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Parse the applications and assign a ``case_id`` to each accepted one. Issued IDs never change.

    Only the issued IDs that match these requests or were once their year's high-water mark are read.
    """
    applications = checkpointed(parse_applications(requests))
    accepted = applications.filter(isnull("error"))
    used_ids = union_by_name(
        [warehouse.read(CASES), warehouse.read(ISSUED_IDS).filter("was_highest")]
    ).select("case_id")
    existing_ids = warehouse.read(ISSUED_IDS, matching=accepted.select("request_id"))
    retried_ids = warehouse.read(
        ISSUED_IDS, matching=accepted.select("idempotency_key")
    )
    new_ids = checkpointed(
        assign_case_ids(
            anti_join(accepted, existing_ids, ISSUED_IDS.key), used_ids, retried_ids
        )
    )
    warehouse.append(ISSUED_IDS, new_ids)
    return applications.join(
        union_by_name([existing_ids, new_ids]).select(
            "request_id", "case_id", "is_new"
        ),
        "request_id",
        "left",
    )


def open_cases(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Insert a case and an audit event per new application, quarantine rejects, and return a response per request."""
    applications = checkpointed(number_applications(warehouse, requests))
    new_cases = applications.filter("is_new")
    payload = to_json_object(
        "member_id", "loan_type", "loan_amount", "status", "source_channel"
    )
    events = audit_events(
        new_cases,
        "CASE_CREATED",
        ["request_id"],
        "created_at",
        payload,
        actor="member_id",
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.insert(CASES, new_cases),
        lambda: warehouse.insert(AUDIT, events),
        lambda: quarantine_requests(warehouse, requests, "create", applications),
    )
    return build_intake_responses(applications)


def accept_uploads(
    warehouse: Warehouse,
    requests: DataFrame,
    bucket: str = DEFAULT_BUCKET,
    predictions: DataFrame | None = None,
) -> DataFrame:
    """Store, register, audit and enqueue each new file, quarantine rejects, and return a response per request.

    Files are written to the warehouse's ``files`` folder, which the extraction service accesses at the URI ``bucket``.
    An upload may also reference a file already in its ``incoming/`` subfolder. File contents are read once, and those
    of accepted files are never shuffled. Each file is written before its row, and the row before its message, to avoid
    dangling references. ``predictions`` (``request_id``, ``predicted_type``) set the document types of the matching
    uploads.
    """
    root = warehouse.folder / FILES_FOLDER
    if (root / INCOMING_FOLDER).exists():
        requests = with_linked_files(
            requests, read_incoming_files(warehouse.spark, root.path, bucket)
        )
    with staged(hash_uploads(requests), root.path, "request_id") as files:
        cases, documents = (
            warehouse.read(table, matching=files.select("case_id"))
            for table in (CASES, DOCUMENTS)
        )
        uploads = validate_uploads(files, cases, documents)
        uploads = checkpointed(
            uploads
            if predictions is None
            else with_predicted_types(uploads, predictions)
        )
        run_concurrently(
            warehouse.spark,
            lambda: _record_uploads(warehouse, uploads, bucket),
            lambda: _quarantine_uploads(warehouse, files, uploads),
        )
    return uploads.drop("received_at", "ip_address", "user_agent", "path")


def _quarantine_uploads(
    warehouse: Warehouse, files: DataFrame, uploads: DataFrame
) -> None:
    rejected = warehouse.absent(REFUSED_REQUESTS, uploads.filter(isnull("document_id")))
    rejected_requests = files.join(
        rejected.select("request_id", col("upload_status").alias("error")), "request_id"
    )
    warehouse.append(
        REFUSED_REQUESTS,
        with_content(rejected_requests, (warehouse.folder / FILES_FOLDER).path),
    )


def _record_uploads(warehouse: Warehouse, uploads: DataFrame, bucket: str) -> None:
    new_documents = uploads.filter(col("upload_status") == "success").withColumns(
        {
            "gcs_uri": concat(lit(f"{bucket}/"), file_path()),
            "uploaded_at": col("received_at"),
            "status": lit("UPLOADED"),
        }
    )
    payload = to_json_object(
        "document_id",
        "document_type",
        "gcs_uri",
        "file_size_bytes",
        "file_hash_sha256",
        "status",
    )
    events = audit_events(
        new_documents, "DOCUMENT_UPLOADED", ["document_id"], "uploaded_at", payload
    )
    messages = build_live_messages(
        new_documents,
        message_id("upload", "document_id"),
        col("uploaded_at"),
        upload_message("upload"),
    )

    def store_and_publish() -> None:
        promote_staged_files(new_documents, (warehouse.folder / FILES_FOLDER).path)
        warehouse.insert(DOCUMENTS, new_documents)
        warehouse.insert(MESSAGES, messages)

    run_concurrently(
        warehouse.spark, store_and_publish, lambda: warehouse.insert(AUDIT, events)
    )
