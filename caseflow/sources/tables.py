"""Table definitions. Schemas are always declared, never inferred."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, isnull, rank, row_number, when
from pyspark.sql.types import StructType

_DEDUPLICATED_KEY = "caseflow.withoutCopies"


@dataclass(frozen=True)
class Table:
    """A table's name, schema and storage layout.

    Delivery is at-least-once, so a row can occur several times: rows with the same ``key`` are duplicates. Data is
    partitioned by the UTC day of ``time`` and sorted by ``cluster`` within each partition. A table queried by key
    instead of by date is partitioned by the hash of the ``bucket`` column. The ``searched`` columns get Bloom filters.
    """

    name: str
    ddl: str
    key: tuple[str, ...]
    time: str | None = None
    cluster: tuple[str, ...] = ()
    bucket: str | None = None
    searched: tuple[str, ...] = ()

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def conformed(self, df: DataFrame) -> DataFrame:
        """Select, reorder and cast the columns of ``df`` to match the table schema. Nullability is not enforced."""
        return df.to(self.schema.toNullable())

    def first_missing(self) -> Column:
        """Return an expression for the name of a row's first null required column, or null if there is none."""
        return coalesce(
            *[
                when(isnull(field.name), field.name)
                for field in self.schema
                if not field.nullable
            ]
        )

    def once(self, df: DataFrame, *columns: str, by_key: bool = False) -> DataFrame:
        """Select the key and ``columns`` and deduplicate. Only those columns are read and shuffled.

        With ``by_key``, the output is partitioned and sorted by the key, so joining on it needs no further shuffle.
        """
        projected_df = df.select(*dict.fromkeys(self.key + columns))
        if not by_key:
            return projected_df if self.is_vouched_for(df) else projected_df.distinct()
        # Duplicates share a rank, which equals the row number of the first occurrence.
        key_window = Window.partitionBy(*self.key).orderBy(*(columns or self.key))
        is_first = rank().over(key_window) == row_number().over(key_window)
        return (
            projected_df.withColumn("_first", is_first).filter("_first").drop("_first")
        )

    def vouch_for(self, df: DataFrame) -> DataFrame:
        """Mark ``df`` as deduplicated so that `once` can skip its shuffle.

        The marker is column metadata. It survives filters and lookups as intended, but would also survive a union,
        which can reintroduce duplicates.
        """
        return df.withMetadata(self.key[0], {_DEDUPLICATED_KEY: self.name})

    def is_vouched_for(self, df: DataFrame) -> bool:
        """Return whether ``df`` was marked as deduplicated by `vouch_for`."""
        return df.schema[self.key[0]].metadata.get(_DEDUPLICATED_KEY) == self.name


# One row per loan application. Some IDs have been issued twice, so ``case_id`` alone is not unique.
CASES = Table(
    "loan_cases",
    """case_id string not null, member_id string not null, loan_type string not null,
    loan_amount decimal(38,9) not null, status string not null, created_at timestamp not null,
    updated_at timestamp not null, member_contact_email string, member_contact_phone string,
    source_channel string, metadata string""",
    key=("case_id", "created_at"),
    time="created_at",
    cluster=("status", "loan_type"),
    searched=("case_id",),
)
# One row per uploaded file; ``gcs_uri`` points to its content.
DOCUMENTS = Table(
    "case_documents",
    """document_id string not null, case_id string not null, document_type string not null,
    gcs_uri string not null, file_size_bytes bigint, mime_type string, uploaded_at timestamp not null,
    status string not null, file_hash_sha256 string""",
    key=("document_id",),
    time="uploaded_at",
    cluster=("case_id", "document_type"),
    searched=("case_id", "document_id"),
)
# One row per value extracted from a document, with a confidence score from 0 to 1. Has by far the most rows.
FIELDS = Table(
    "extracted_fields",
    """extraction_id string not null, case_id string not null, document_id string not null,
    field_name string not null, value string, confidence double, page_number bigint, bounding_box string,
    extracted_at timestamp not null, processor_id string, is_corrected boolean""",
    key=("extraction_id",),
    time="extracted_at",
    cluster=("case_id", "field_name"),
)
# One row per field correction by an officer. ``extraction_id`` is ``unknown`` if only the field name was given.
CORRECTIONS = Table(
    "field_corrections",
    """correction_id string not null, extraction_id string not null, case_id string not null,
    document_id string not null, field_name string not null, original_value string, corrected_value string,
    reviewer_id string not null, review_timestamp timestamp not null, correction_reason string""",
    key=("correction_id", "review_timestamp"),
    time="review_timestamp",
)
# One row per business event, with its details as JSON in ``payload``.
AUDIT = Table(
    "audit_log",
    """event_id string not null, case_id string, event_type string not null, actor string not null,
    timestamp timestamp not null, payload string, ip_address string, user_agent string""",
    key=("event_id",),
    time="timestamp",
    cluster=("case_id", "event_type"),
)
RECORD_TABLES = (CASES, DOCUMENTS, FIELDS, CORRECTIONS, AUDIT)

# One row per member in the core banking system.
MEMBERS = Table(
    "member_profiles",
    """member_id string not null, first_name string, last_name string, date_of_birth date, ssn string,
    address string, accounts array<struct<account_type: string, balance: decimal(18,2)>>""",
    key=("member_id",),
)
# One row per case service request; ``route`` is create, upload, review or decision, and uploads include ``content``.
REQUESTS = Table(
    "api_requests",
    """request_id bigint not null, received_at timestamp not null, route string not null, case_id string,
    body string, idempotency_key string, document_type string, file_name string, content_type string,
    content binary, forwarded_for string, remote_addr string, user_agent string""",
    key=("request_id",),
    time="received_at",
)
# One row per delivery of an upload notification, on the live or dead-letter topic.
MESSAGES = Table(
    "upload_messages",
    "message_id bigint not null, published_at timestamp not null, topic string not null, body string",
    key=("message_id",),
    time="published_at",
    cluster=("published_at",),
)
ENTITIES_TYPE = """array<struct<entity_type: string, mention_text: string, confidence: double,
    page_refs: array<struct<page: bigint, vertices: array<struct<x: int, y: int>>>>>>"""
# One row per reply from the document extraction service; ``outcome`` is ok, transient or permanent.
REPLIES = Table(
    "processor_replies",
    f"""call_id bigint not null, replied_at timestamp not null, document_id string not null,
    outcome string not null, error_message string, page_count bigint, entities {ENTITIES_TYPE}""",
    key=("call_id",),
    time="replied_at",
)
# One row per chat agent request; ``params`` holds the member's raw input.
CHATS = Table(
    "chat_requests",
    """request_id bigint not null, received_at timestamp not null, session_id string, intent string, tag string,
    params struct<case_id: string, phone: string, last_name: string, document_id: string>""",
    key=("request_id",),
    time="received_at",
)
# One row per log entry from the api, webhook, worker or processor service.
LOGS = Table(
    "service_logs",
    """log_id bigint not null, logged_at timestamp not null, service string not null, severity string,
    http_path string, http_status int, latency_ms bigint, remote_ip string, payload string""",
    key=("log_id",),
    time="logged_at",
)
# One row per query that an analyst or a service sent to the lender's SQL warehouse.
QUERY_HISTORY = Table(
    "query_history",
    """job_id bigint not null, creation_time timestamp not null, user_email string, query_text string,
    total_bytes_processed bigint, total_slot_ms bigint, start_time timestamp, end_time timestamp""",
    key=("job_id",),
    time="creation_time",
)
# One row per utilization sample of an instance; ``resource`` is cpu or slots.
RESOURCE_SAMPLES = Table(
    "resource_samples",
    """sample_id bigint not null, sampled_at timestamp not null, resource string not null, service string not null,
    instance string, used bigint, capacity bigint""",
    key=("sample_id",),
    time="sampled_at",
)
# One row per entry in an officer's timesheet.
STAFF_ACTIVITIES = Table(
    "staff_activities",
    """activity_id bigint not null, started_at timestamp not null, officer string, activity string not null,
    case_id string, minutes double not null""",
    key=("activity_id",),
    time="started_at",
)
# One row per Net Promoter Score (NPS) survey response: the member's likelihood to recommend the lender, from 0 to 10.
SURVEYS = Table(
    "member_surveys",
    "response_id bigint not null, answered_at timestamp not null, case_id string, score int, comment string",
    key=("response_id",),
    time="answered_at",
)
# One row per item checked by an examiner; ``passed`` is null while the result is pending.
EXAM_CHECKS = Table(
    "exam_checks",
    """check_id bigint not null, checked_at timestamp not null, exam_id bigint not null, case_id string,
    topic string, passed boolean""",
    key=("check_id",),
    time="checked_at",
)
TRAFFIC_TABLES = (
    REQUESTS,
    MESSAGES,
    REPLIES,
    CHATS,
    LOGS,
    QUERY_HISTORY,
    RESOURCE_SAMPLES,
)
MANAGEMENT_TABLES = (STAFF_ACTIVITIES, SURVEYS, EXAM_CHECKS)
INPUT_TABLES = (*RECORD_TABLES, MEMBERS, *TRAFFIC_TABLES, *MANAGEMENT_TABLES)
