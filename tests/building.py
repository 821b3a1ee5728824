"""Builders for small test tables. All people, numbers and messages in the tests are synthetic."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Mapping
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from caseflow.plans.inputs import NOW
from caseflow.sources import tables
from caseflow.sources.tables import INPUT_TABLES, Table

_id_counter = count(1000)


class TableRow(NamedTuple):
    table: Table
    values: dict


def at(**offset: float) -> datetime:
    """Return a timestamp offset from ``NOW``, the queries' default reference time."""
    return NOW + timedelta(**offset)


def _make_row_builder(table: Table, **defaults) -> Callable[..., TableRow]:
    """Return a row builder that takes an optional positional row ID and JSON-encodes dicts for string columns."""
    id_col, id_type = table.ddl.split()[:2]

    def build_row(row_id=None, /, **values) -> TableRow:
        if row_id is None:
            row_id = (
                next(_id_counter) if id_type == "bigint" else f"id-{next(_id_counter)}"
            )
        json_values = {
            name: json.dumps(value)
            for name, value in values.items()
            if isinstance(value, dict) and name != "params"
        }
        return TableRow(table, {**defaults, id_col: row_id, **values, **json_values})

    return build_row


case = _make_row_builder(
    tables.CASES,
    member_id="M-1",
    loan_type="auto",
    loan_amount=Decimal(1000),
    status="SUBMITTED",
    created_at=at(days=-2),
    updated_at=at(days=-2),
)
document = _make_row_builder(
    tables.DOCUMENTS,
    case_id="C1",
    document_type="drivers_license",
    gcs_uri="gs://bucket.example/file.pdf",
    uploaded_at=at(days=-1),
    status="UPLOADED",
)
field = _make_row_builder(
    tables.FIELDS,
    case_id="C1",
    document_id="D1",
    field_name="name",
    value="x",
    confidence=0.9,
    extracted_at=at(hours=-9),
)
correction = _make_row_builder(
    tables.CORRECTIONS,
    extraction_id="unknown",
    case_id="C1",
    document_id="D1",
    field_name="name",
    reviewer_id="officer",
    review_timestamp=at(hours=-1),
)
event = _make_row_builder(
    tables.AUDIT,
    case_id="C1",
    event_type="CASE_VIEWED",
    actor="system",
    timestamp=at(minutes=-1),
)
member = _make_row_builder(tables.MEMBERS)
request = _make_row_builder(tables.REQUESTS, received_at=at(hours=1))
message = _make_row_builder(
    tables.MESSAGES, published_at=at(hours=-3), topic="uploaded"
)
reply = _make_row_builder(
    tables.REPLIES, replied_at=at(hours=-2), document_id="D1", outcome="ok"
)
chat = _make_row_builder(
    tables.CHATS, received_at=at(minutes=-5), tag="get_case_status"
)
log = _make_row_builder(tables.LOGS, logged_at=at(minutes=-1), service="api")
query_history_entry = _make_row_builder(
    tables.QUERY_HISTORY, creation_time=at(minutes=-1)
)
sample = _make_row_builder(
    tables.RESOURCE_SAMPLES,
    sampled_at=at(),
    resource="cpu",
    service="api",
    capacity=1000,
)
activity = _make_row_builder(
    tables.STAFF_ACTIVITIES, started_at=at(), activity="data_entry", case_id="C1"
)
survey_response = _make_row_builder(tables.SURVEYS, answered_at=at())
exam_check = _make_row_builder(tables.EXAM_CHECKS, checked_at=at(), exam_id=1)


def announcement(document_id: str, case_id: str = "C1", **values) -> TableRow:
    """Build a valid upload message."""
    return message(
        body={
            "case_id": case_id,
            "document_id": document_id,
            "gcs_uri": "gs://b.example/f",
        },
        **values,
    )


def entities(*confidences: float | None) -> list[dict]:
    """Build one reply entity for each confidence score."""
    return [
        {"entity_type": f"field_{index}", "mention_text": "x", "confidence": confidence}
        for index, confidence in enumerate(confidences)
    ]


def write_tables(folder: Path | str, rows: Iterable[TableRow]) -> str:
    """Append ``rows`` to the tables in ``folder`` as new Parquet files. Missing tables are created even if empty."""
    rows = list(rows)
    for table in INPUT_TABLES:
        table_path = Path(folder, f"{table.name}.parquet")
        table_rows = [row.values for row in rows if row.table is table]
        if table_rows or not table_path.exists():
            table_path.mkdir(parents=True, exist_ok=True)
            arrow_table = pa.Table.from_pylist(
                table_rows, to_arrow_schema(table.schema.toNullable())
            )
            pq.write_table(arrow_table, table_path / "_unfinished")
            (table_path / "_unfinished").rename(
                table_path / f"{uuid.uuid4().hex}.parquet"
            )
    return str(folder)


def create_session_with_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Create a session with isolated configuration and temporary views so that other tests are unaffected."""
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    return session
