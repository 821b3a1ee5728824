"""File exports for examiners and the loan-origination system. Each export supersedes the previous one."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline_outer, struct, transform

from caseflow.session import checkpointed, run_concurrently
from caseflow.sources import formats
from caseflow.sources.tables import AUDIT
from caseflow.sources.warehouse import Warehouse

AUDIT_EXPORT = "exports/audit_log"
ORIGINATION_EXPORT = "exports/origination"


def export_audit_log(
    warehouse: Warehouse, audit: DataFrame, since: datetime
) -> DataFrame:
    """Export the events at or after ``since`` as CSV and return them as read back from the files."""
    events = audit.filter(col("timestamp") >= since).distinct()
    path = warehouse.publish(
        AUDIT_EXPORT, lambda version_path: formats.write_csv(events, version_path)
    )
    return formats.read_csv(audit.sparkSession, path, AUDIT.schema)


def export_origination_records(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Export the output of `build_origination_records` as JSON, XML and flattened CSV, then read back the JSON."""
    records = checkpointed(records)
    flattened = records.select("*", inline_outer("fields")).drop("fields")

    def write_all_formats(version_path: str) -> None:
        run_concurrently(
            records.sparkSession,
            lambda: formats.write_json(records, f"{version_path}/json"),
            lambda: formats.write_xml(
                _prepare_for_xml(records), f"{version_path}/xml", "cases", "case"
            ),
            lambda: formats.write_csv(flattened, f"{version_path}/csv"),
        )

    path = warehouse.publish(ORIGINATION_EXPORT, write_all_formats)
    return formats.read_json(records.sparkSession, f"{path}/json", records.schema)


def _prepare_for_xml(records: DataFrame) -> DataFrame:
    fields = transform(
        "fields",
        lambda field: field.withField(
            "name", formats.escape_xml_text(field["name"])
        ).withField("value", formats.escape_xml_text(field["value"])),
    )
    escaped = {
        name: formats.escape_xml_text(col(name))
        for name, dtype in records.dtypes
        if dtype == "string"
    }
    return records.withColumns({**escaped, "fields": struct(fields.alias("field"))})
