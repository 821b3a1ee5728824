"""Shared input helpers and the default reference time for named queries."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timezone
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from caseflow.functions.times import midnight
from caseflow.jobs.extraction import current_fields
from caseflow.operators.routing import ADVANCED_QUOTA, STANDARD_QUOTA, Quota
from caseflow.operators.scans import DocumentModel
from caseflow.sources.tables import FIELDS, Table
from caseflow.sources.warehouse import Days, Warehouse, read_table

Source = str | Warehouse

# Reports never read the system clock, which keeps their results reproducible. This default applies unless the caller
# passes ``now`` or ``today``, as the CLI does.
NOW = datetime(2025, 12, 30, 18, tzinfo=timezone.utc)
TODAY = NOW.date()


def resolve_warehouse(
    spark: SparkSession, source: Source, copied: Sequence[Table] = ()
) -> Warehouse:
    """Return ``source`` if it is a warehouse, or create one over that path with its own copy of the ``copied`` tables."""
    if isinstance(source, Warehouse):
        return source
    warehouse = Warehouse(spark, base=str(source))
    warehouse.adopt(*copied)
    return warehouse


def table(
    spark: SparkSession,
    source: Source,
    table_def: Table,
    days: Days = None,
    since: date | None = None,
) -> DataFrame:
    """Read a table from the source, optionally filtered to specific UTC ``days`` or to dates from ``since`` onward.

    Fields superseded by a later extraction are excluded. Tables deduplicated at load time are marked as unique, so
    reports avoid a full shuffle to deduplicate them again.
    """
    if not isinstance(source, Warehouse):
        df = read_table(spark, source, table_def, days)
        return (
            df if since is None else df.filter(col(table_def.time) >= midnight(since))
        )
    if table_def == FIELDS:
        return current_fields(source, days, since)
    df = source.read(table_def, days, since=since)
    return table_def.vouch_for(df) if source.holds_rows_once(table_def) else df


def read_table_since(
    spark: SparkSession, source: Source, table_def: Table, since: date | datetime
) -> DataFrame:
    """Read a table from the UTC date of ``since`` onward; the caller must apply the exact lower bound.

    A timestamp filter cannot prune the warehouse's date partitions, so earlier partitions are pruned here.
    """
    start_date = (
        since.astimezone(timezone.utc).date() if isinstance(since, datetime) else since
    )
    return table(spark, source, table_def, since=start_date)


def tables(spark: SparkSession, source: Source, *table_defs: Table) -> list[DataFrame]:
    """Read multiple tables from the source, in the order given."""
    return [table(spark, source, table_def) for table_def in table_defs]


def load_document_model(name: str | None) -> DocumentModel | None:
    """Load a model from its ``module:function`` name, or return None if no name is given."""
    return resolve_name(name) if name else None


def get_tier_quota(tier: str) -> Quota | None:
    """Return the extraction service quota for the ``standard`` or ``advanced`` tier, or None for ``unmetered``."""
    return {"standard": STANDARD_QUOTA, "advanced": ADVANCED_QUOTA, "unmetered": None}[
        tier
    ]
