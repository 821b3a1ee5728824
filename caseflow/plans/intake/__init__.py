"""Application and upload intake. If ``days`` is given, a job processes only the requests received on those days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from caseflow.functions.scores import REVIEW_THRESHOLD
from caseflow.jobs.intake import (
    DEFAULT_BUCKET,
    accept_uploads,
    number_applications,
    open_cases,
)
from caseflow.models.document_types import infer_document_types
from caseflow.operators import intake, uploads
from caseflow.plans.inputs import (
    Source,
    load_document_model,
    get_tier_quota,
    table,
    tables,
    resolve_warehouse,
)
from caseflow.sources.tables import CASES, CHATS, DOCUMENTS, REQUESTS
from caseflow.sources.warehouse import Days
from caseflow.streaming.lifecycle import reconcile_cases, start_lifecycle
from caseflow.streaming.worker import ExtractionWorker


def case_intake(spark: SparkSession, source: Source, days: Days = None) -> DataFrame:
    """Validate applications, store and audit the new cases, and list each applicant's required documents.

    An application requires a member, a loan type and a parseable amount; ``error`` holds the first validation failure.
    Returns one row per create request. Appends the cases and their CASE_CREATED events, and writes rejected requests
    to ``refused_requests``.
    """
    warehouse = resolve_warehouse(spark, source)
    return open_cases(warehouse, warehouse.read(REQUESTS, days))


def case_id_assignment(
    spark: SparkSession, source: Source, days: Days = None
) -> DataFrame:
    """Assign case IDs to accepted applications from a gapless yearly sequence; retries reuse their original ID.

    Each year's sequence continues from its highest stored number, in arrival order. Requests with the same idempotency
    key share an ID, and ``is_new`` is true only for the first. Returns one row per accepted request, and saves the IDs
    to ``issued_case_ids`` for later runs.
    """
    warehouse = resolve_warehouse(spark, source)
    numbered_df = number_applications(warehouse, warehouse.read(REQUESTS, days))
    return numbered_df.filter(isnull("error")).select("request_id", "case_id", "is_new")


def document_upload(
    spark: SparkSession,
    source: Source,
    days: Days = None,
    bucket: str = DEFAULT_BUCKET,
    infer_types: bool = False,
) -> DataFrame:
    """Ingest uploaded files, skipping uploads for unknown cases and duplicates within a case.

    Files are deduplicated by SHA-256. Returns one row per upload request with its ``upload_status``. Each new file is
    written to ``files/cases/<case>/`` and produces a document row, an upload message and an audit event; rejected
    requests go to ``refused_requests``. If ``infer_types`` is set, the saved classifier predicts the document type of
    text files uploaded without one.
    """
    warehouse = resolve_warehouse(spark, source)
    requests_df = warehouse.read(REQUESTS, days)
    return accept_uploads(
        warehouse,
        requests_df,
        bucket,
        infer_document_types(warehouse, requests_df) if infer_types else None,
    )


def case_lifecycle_run(
    spark: SparkSession,
    source: Source,
    threshold: float = REVIEW_THRESHOLD,
    model: str | None = None,
    tier: str = "standard",
    bucket: str = DEFAULT_BUCKET,
    every: str | None = None,
) -> DataFrame:
    """Process all requests and messages from intake to decision, and reconcile every case with its audit trail.

    Requests are consumed as a stream, so runs are incremental and resume after an interruption. Uploaded text files
    are extracted in the same run; images and PDFs are sent to ``model`` or wait for an external response. Decided cases
    are never reopened, and decisions on cases that are not ready go to ``refused_requests``. Returns one row per case
    with its row counts and whether its status is ``consistent`` with the audit log.
    """
    warehouse = resolve_warehouse(spark, source)
    worker = ExtractionWorker(
        warehouse,
        threshold,
        model=load_document_model(model),
        quota=get_tier_quota(tier),
        bucket=bucket,
        strict=True,
    )
    start_lifecycle(worker, every).awaitTermination()
    return reconcile_cases(warehouse)


def case_id_check(spark: SparkSession, source: Source) -> DataFrame:
    """Check stored case IDs and those entered in chat for invalid formats and duplicate assignment.

    Returns one row per ID, with a ``verdict`` of valid, overflow or malformed. IDs are not trimmed, because lookups do
    not trim them either.
    """
    return intake.validate_case_ids(*tables(spark, source, CASES, CHATS))


def duplicate_documents(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate files within each case and identify the upload to retain.

    Returns one row per duplicate document; ``survivor_id`` identifies the earliest upload with identical content in
    the same case.
    """
    return uploads.duplicate_documents(table(spark, source, DOCUMENTS))
