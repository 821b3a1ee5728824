"""Table storage for jobs: append-only Parquet with merge-on-read updates.

::

    base/<table>.parquet                     source tables; read-only
    location/<table>/rows/day=.../           inserted rows
    location/<table>/changes/day=.../        updated rows; the latest version of each key takes precedence
    location/<table>/loaded/                 manifest of the base files already loaded
    location/<table>/compacted/<version>/    location of the three folders above after a compaction

Nothing is rewritten in place, so a job can be interrupted at any point and rerun, and the cost of a status update
scales with the changed rows, not with their partitions. Each table supports one writer at a time.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection
from datetime import date
from functools import partial
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, collect_set, lit
from pyspark.sql.types import StructType

from caseflow.functions.times import DAY, MICROSECOND, midnight, utc_day
from caseflow.operators.keyed import (
    fits_broadcast,
    semi_join,
    build_key_filter,
    get_distinct_keys,
    anti_join,
    last_by,
    may_overlap,
    size_in_bytes,
    union_by_name,
)
from caseflow.session import run_concurrently
from caseflow.sources import layout
from caseflow.sources.folders import Folder, literal_path, create_temp_folder
from caseflow.sources.tables import Table

_HAS_COPIES = "_HAS_COPIES"
_RETENTION_MARKER_PREFIX = "_KEPT_FROM_"
_RELEASED = "_released"
_FILE_LIST = "files.txt"

Days = Collection[date] | None

logger = logging.getLogger(__name__)


class Warehouse:
    """Combines the source tables in ``base`` with everything that jobs have written under ``location``.

    Without a ``location``, writes go to a new folder under ``spark.checkpoint.dir``, which is useful for trial runs.
    """

    def __init__(
        self, spark: SparkSession, location: str | None = None, base: str | None = None
    ):
        if base and not Folder(spark, base).exists():
            raise FileNotFoundError(f"No such folder of tables: {base}")
        self.spark = spark
        self.base = base
        self.folder = Folder(spark, location) if location else create_temp_folder(spark)

    def read(
        self,
        table: Table,
        days: Days = None,
        matching: DataFrame | None = None,
        since: date | None = None,
    ) -> DataFrame:
        """Return the table's current rows.

        Args:
            days: Read only these UTC days; other partitions are not listed.
            matching: Keep only rows that match this DataFrame on all of its columns, which must be immutable strings
                or numbers. Other buckets are not listed. See also `build_key_filter`.
            since: Read only from this UTC day onward; files for earlier days are not opened.
        """
        return table.conformed(self._current(table, days, matching, since))

    def create_view(self, table: Table) -> DataFrame:
        """Register the table's current snapshot as a temp view. Filters on its extra ``day`` column prune partitions."""
        view = self._current(table)
        view.createOrReplaceTempView(table.name)
        return view

    def stream(self, table: Table, files_per_batch: int | None = 100_000) -> DataFrame:
        """Stream the table's existing and future rows, including updates, each with its ``source_file``.

        Every micro-batch reads stored history, so a backlog is best processed in a few large batches.
        """
        partition_globs = ",".join(
            f"{prefix}{part}/day=*"
            for prefix in ("", "compacted/*/")
            for part in ("rows", "changes")
        )
        patterns = [(self.folder / table.name / f"{{{partition_globs}}}").path]
        if self.base:
            # A glob lets the path refer to either a single file or a folder of files.
            patterns.append(f"{self.base}/{{{table.name}.parquet}}")
        options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        reader = self.spark.readStream.schema(table.schema).options(**options)
        source_file = col("_metadata.file_path").alias("source_file")
        return union_by_name(
            reader.parquet(pattern).select(*table.columns, source_file)
            for pattern in patterns
        )

    def has(self, table: Table) -> bool:
        """Return whether the table exists in ``base`` or has been written to."""
        return (self.folder / table.name).exists() or self._handed_over(table)

    def absent(
        self, table: Table, df: DataFrame, likely_new: bool = False
    ) -> DataFrame:
        """Return the rows of ``df`` whose keys are not in the table.

        ``df`` needs only the key and the time or bucket column. These are evaluated more than once, so checkpoint
        ``df`` if that is expensive. Only the partitions it touches are scanned, and if its keys are small enough to
        broadcast, the table is not shuffled. Larger inputs are shuffled in full, unless ``likely_new`` is set and
        the key hashes confirm that there is no overlap.
        """
        if not self.has(table):
            return df
        key_bytes, partitions = df.agg(
            size_in_bytes(*table.key), collect_set(layout.partition_expr(table))
        ).first()
        if not key_bytes:
            return df.limit(0)
        parts = self._parts(
            table, partitions if layout.get_partition_columns(table) else None
        )
        if not parts:
            return df
        existing_keys = union_by_name(
            part.select(*table.key) for part in parts.values()
        )
        if fits_broadcast(self.spark, key_bytes):
            existing_keys = broadcast(
                existing_keys.join(
                    broadcast(df.select(*table.key)), list(table.key), "left_semi"
                )
            )
        elif likely_new and not may_overlap(existing_keys, df, table.key):
            return df
        return anti_join(df, existing_keys, table.key)

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows that are known to be new, without checking for existing keys."""
        layout.write_rows(self._home(table) / "rows", table, layout.balanced(table, df))
        logger.info("Appended to %s", table.name)

    def insert(self, table: Table, df: DataFrame, likely_new: bool = False) -> None:
        """Idempotently insert the rows whose keys are `absent` from the table. ``df`` must have one row per key."""
        self.append(table, self.absent(table, df, likely_new))

    def update(self, table: Table, df: DataFrame) -> None:
        """Upsert ``df``, which must have one row per key."""
        layout.write_rows(
            self._home(table) / "changes", table, layout.balanced(table, df)
        )
        logger.info("Updated %s", table.name)

    def load(self, table: Table, df: DataFrame, *tie_breakers: str) -> None:
        """Bulk load the rows of ``df`` that are not stored yet, and record its base files so later reads skip them.

        Rows must be distinct, unless ``tie_breakers`` distinguish duplicates so that they can be spread across tasks.
        """
        data_folder = self._home(table)
        if tie_breakers:
            data_folder.mark(_HAS_COPIES)
        existing_df = layout.read_rows(data_folder / "rows", table)
        unexpired_df = _filter_from_day(
            table, layout.placed(table, df), self._kept_from(table)
        )
        new_df = (
            unexpired_df
            if existing_df is None
            else anti_join(unexpired_df, existing_df, table.key)
        )
        layout.write_rows(
            data_folder / "rows",
            table,
            layout.repartition_by_range(table, new_df, *tie_breakers),
        )
        _record_loaded_files(
            data_folder,
            {*(_read_loaded_files(data_folder) or ()), *_list_base_files(table, df)},
        )
        logger.info("Loaded %s", table.name)

    def adopt(self, *tables: Table) -> None:
        """Import tables from ``base`` with `load`, preserving duplicates."""

        def load_base_table(table: Table) -> None:
            self.load(
                table, read_table(self.spark, self.base, table), "_metadata.row_index"
            )

        run_concurrently(
            self.spark, *[partial(load_base_table, table) for table in tables]
        )

    def holds_rows_once(self, table: Table) -> bool:
        """Return whether the table is known to be deduplicated, as after a `load` of distinct rows or a compaction."""
        data_folder = self._home(table)
        return (
            any((data_folder / "loaded").editions())
            and not (data_folder / _HAS_COPIES).exists()
        )

    def compact(self, table: Table) -> None:
        """Rewrite a table that has accumulated updates, small writes or late base files, so reads are a plain scan.

        Like `load`, this ingests the current base files. The old files are listed in `released`.
        """
        data_folder = self._home(table)
        parts = self._parts(table, None)
        is_fragmented = (
            not table.time
            and "rows" in parts
            and parts["rows"].select("written_at").distinct().count() > 1
        )
        if not (is_fragmented or "changes" in parts or "late" in parts):
            return
        snapshot_df = (
            self._current(table)
            if self.holds_rows_once(table)
            else self._current(table).distinct()
        )

        def write_compacted(version_path: str) -> None:
            compacted_folder = Folder(self.spark, version_path)
            layout.write_rows(
                compacted_folder / "rows",
                table,
                layout.repartition_by_range(table, snapshot_df),
            )
            _record_loaded_files(
                compacted_folder,
                {
                    *(_read_loaded_files(data_folder) or ()),
                    *_list_base_files(table, snapshot_df),
                },
            )

        (self.folder / table.name / "compacted").publish(write_compacted)
        for part in data_folder.children("{rows,changes}"):
            self.supersede(part)

    def expire(self, table: Table, retention_cutoff: date) -> None:
        """Expire rows and updates before ``retention_cutoff`` and `release` their partitions; others are untouched."""
        (self.folder / table.name).mark(f"{_RETENTION_MARKER_PREFIX}{retention_cutoff}")
        for part in self._home(table).children("{rows,changes}"):
            for partition in part.children("day=*"):
                if partition.name < f"day={retention_cutoff}":
                    self.release(partition)

    def release(self, folder: Folder) -> None:
        """Expire a warehouse folder that is past retention and list it in `released`."""
        self.supersede(folder)
        folder.expire()
        logger.info("Released %s", folder.path)

    def supersede(self, folder: Folder) -> None:
        """List a folder in `released` because a newer one has replaced it; in-flight reads can still finish."""
        (self.folder / _RELEASED).mark(
            quote(folder.path.removeprefix(self.folder.path).lstrip("/"), safe="")
        )

    def released(self) -> list[str]:
        """Return the paths of expired or superseded folders. They are no longer read and can be deleted."""
        folders = [
            self.folder / unquote(marker.name)
            for marker in (self.folder / _RELEASED).children()
        ]
        return sorted(folder.path for folder in folders if folder.exists())

    def publish(self, name: str, write: Callable[[str], object]) -> str:
        """Write a new version of an export, model or table with ``write``, supersede the last, and return the new path."""
        previous_version = next((self.folder / name).editions(), None)
        path = (self.folder / name).publish(write)
        logger.info("Published %s", path)
        if previous_version:
            self.supersede(previous_version)
        return path

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """`publish` a full refresh of a derived table and read it back."""
        return self.spark.read.schema(df.schema).parquet(
            self.publish(name, df.write.parquet)
        )

    def saved(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read the latest version of a table written by `save`. With a ``schema``, a missing table reads as empty."""
        if schema is None:
            return self.spark.read.parquet((self.folder / name).current())
        latest_version = next((self.folder / name).editions(), None)
        return (
            self.spark.read.schema(schema).parquet(latest_version.path)
            if latest_version
            else _create_empty_df(self.spark, schema)
        )

    def _current(
        self,
        table: Table,
        days: Days = None,
        matching: DataFrame | None = None,
        since: date | None = None,
    ) -> DataFrame:
        """Return the rows for `read` with the partition column. Each part is filtered before updates are merged in."""
        partitions = days
        if (
            matching is not None
            and table.bucket in matching.columns
            and self.has(table)
        ):
            partitions = matching.agg(
                collect_set(layout.partition_expr(table))
            ).first()[0]
        parts = self._parts(table, partitions)
        if not parts:
            return layout.placed(table, _create_empty_df(self.spark, table.schema))
        first_day = max(filter(None, (since, self._kept_from(table))), default=None)
        parts = {
            name: _filter_from_day(table, df, first_day) for name, df in parts.items()
        }
        if matching is not None:
            parts = dict(zip(parts, map(build_key_filter(matching), parts.values())))
        if "late" in parts:
            late_df = parts["late"].distinct()
            existing_df = (
                semi_join(
                    parts["rows"], get_distinct_keys(late_df, *table.key), table.key
                )
                if "rows" in parts
                else None
            )
            parts["late"] = (
                late_df
                if existing_df is None
                else anti_join(late_df, existing_df, table.key)
            )
        changes_df = parts.pop("changes", None)
        current_dfs = [union_by_name(parts.values())] if parts else []
        if changes_df is not None:
            current_dfs = [anti_join(df, changes_df, table.key) for df in current_dfs]
            current_dfs.append(
                last_by(
                    changes_df,
                    [*layout.get_partition_columns(table), *table.key],
                    ["written_at"],
                )
            )
        return union_by_name(current_dfs).drop("written_at")

    def _parts(
        self, table: Table, partitions: Collection | None
    ) -> dict[str, DataFrame]:
        """Return a DataFrame for each of ``rows``, ``changes`` and the base files that may contain ``partitions``.

        Base files are returned under ``base`` until the table is loaded. After that, only late-arriving files are
        returned, under ``late``.
        """
        if partitions is not None and not partitions:
            return {}
        data_folder = self._home(table)
        stored_parts = {
            name: layout.read_rows(data_folder / name, table, partitions)
            for name in ("rows", "changes")
        }
        parts = {name: df for name, df in stored_parts.items() if df is not None}
        if self._handed_over(table):
            base_df = read_table(self.spark, self.base, table)
            loaded_files = _read_loaded_files(data_folder)
            if loaded_files is None:
                parts["base"] = layout.placed(
                    table, filter_by_days(table, base_df, partitions)
                )
            elif late_paths := [
                path
                for name, path in _list_base_files(table, base_df).items()
                if name not in loaded_files
            ]:
                late_df = self.spark.read.schema(table.schema).parquet(*late_paths)
                parts["late"] = layout.placed(
                    table, filter_by_days(table, late_df, partitions)
                )
        return parts

    def _home(self, table: Table) -> Folder:
        """Return the folder that currently holds the table's ``rows`` and ``changes``."""
        table_root = self.folder / table.name
        return next((table_root / "compacted").editions(), table_root)

    def _handed_over(self, table: Table) -> bool:
        return (
            bool(self.base)
            and Folder(self.spark, f"{self.base}/{table.name}.parquet").exists()
        )

    def _kept_from(self, table: Table) -> date | None:
        marker = next(
            (self.folder / table.name).children(f"{_RETENTION_MARKER_PREFIX}*"), None
        )
        return (
            date.fromisoformat(marker.name.removeprefix(_RETENTION_MARKER_PREFIX))
            if marker
            else None
        )


def read_table(
    spark: SparkSession, folder: str, table: Table, days: Days = None
) -> DataFrame:
    """Read ``<folder>/<table>.parquet`` with the declared schema, optionally pushing down a filter on ``days``."""
    return filter_by_days(
        table,
        spark.read.schema(table.schema).parquet(f"{folder}/{table.name}.parquet"),
        days,
    )


def collect_distinct_days(df: DataFrame, time_column: str) -> list[date]:
    """Collect the distinct UTC days of ``time_column``. The result is bounded by the date range, not the row count."""
    return df.agg(collect_set(utc_day(time_column))).first()[0]


def filter_by_days(table: Table, df: DataFrame, days: Days) -> DataFrame:
    """Filter ``df`` to ``days`` using predicate pushdown. If ``days`` is None, keep all rows."""
    if not days:
        return df if days is None else df.limit(0)
    in_range = col(table.time).between(
        midnight(min(days)), midnight(max(days)) + (DAY - MICROSECOND)
    )
    # Build one SQL expression for the whole list; ``isin`` would make a JVM call for each day.
    date_literals = ", ".join(f"DATE '{day}'" for day in days)
    return (
        df.filter(in_range)
        .withColumn("_day", utc_day(table.time))
        .filter(f"_day IN ({date_literals})")
        .drop("_day")
    )


def _filter_from_day(table: Table, df: DataFrame, first_day: date | None) -> DataFrame:
    """Keep rows on or after ``first_day``.

    The ``day`` predicate prunes partitions; the timestamp predicate skips row groups in unpartitioned files.
    """
    if first_day is None:
        return df
    return df.filter(
        (col("day") >= first_day) & (col(table.time) >= midnight(first_day))
    )


def _list_base_files(table: Table, df: DataFrame) -> dict[str, str]:
    """Return the paths of the base files that ``df`` reads, keyed by the suffix starting at ``/<table>.parquet``."""
    root = f"/{table.name}.parquet"
    return {
        file[file.index(root) :]: literal_path(file)
        for file in df.inputFiles()
        if root in file
    }


def _read_loaded_files(data_folder: Folder) -> set[str] | None:
    """Return the names of the base files already loaded, or None if the table was never loaded."""
    latest_version = next((data_folder / "loaded").editions(), None)
    return (
        set((latest_version / _FILE_LIST).read_text().splitlines())
        if latest_version
        else None
    )


def _record_loaded_files(data_folder: Folder, file_names: set[str]) -> None:
    manifest = "\n".join(sorted(file_names)).encode()
    (data_folder / "loaded").publish(
        lambda version_path: (
            Folder(data_folder.spark, version_path) / _FILE_LIST
        ).write(manifest)
    )


def _create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return (
        spark.range(0)
        .select(lit(None).cast(schema.toNullable()).alias("row"))
        .select("row.*")
        .limit(0)
    )
