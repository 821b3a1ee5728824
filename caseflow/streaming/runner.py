"""Helpers for starting streaming queries and maintaining incremental aggregates."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, explode, lit, sequence
from pyspark.sql.streaming import StreamingQuery

from caseflow.functions.times import HOUR, floor_time, later, whole_units_between
from caseflow.operators.keyed import broadcast_if_small, semi_join, union_by_name
from caseflow.session import checkpointed, run_concurrently
from caseflow.sources.folders import literal_path
from caseflow.sources.tables import Table
from caseflow.sources.warehouse import Warehouse, collect_distinct_days


def start(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None,
) -> StreamingQuery:
    """Start a streaming query that calls ``process_batch`` on each micro-batch.

    ``every`` is the trigger interval; if None, the query processes all available data and stops. The checkpoint is
    stored in the warehouse under ``name``. The last batch may be reprocessed after a restart.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", (warehouse.folder / "streams" / name).path)
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )


def trigger_on_new_files(
    stream: DataFrame, warehouse: Warehouse, *tables: Table
) -> DataFrame:
    """Make ``stream`` also trigger a micro-batch, possibly empty, whenever a file is added to one of ``tables``."""
    return union_by_name(
        [
            stream,
            *[warehouse.stream(table).select().filter(lit(False)) for table in tables],
        ]
    )


def read_batch_files(
    warehouse: Warehouse, table: Table, batch_df: DataFrame
) -> DataFrame | None:
    """Read the files listed in a micro-batch's ``source_file`` column, or return None if there are none.

    Every action on the micro-batch itself reads all of its columns, whereas a direct scan allows column pruning.
    The collected file list is bounded by the stream's files-per-batch limit.
    """
    files = batch_df.agg(collect_set("source_file")).first()[0]
    return (
        warehouse.spark.read.schema(table.schema).parquet(
            *map(literal_path, sorted(files))
        )
        if files
        else None
    )


def start_upsert_stream(
    warehouse: Warehouse, table: Table, aggregate_df: DataFrame, every: str | None
) -> StreamingQuery:
    """Upsert a stateful streaming aggregate into ``table``. Each micro-batch writes only the changed rows."""
    return start(
        warehouse,
        table.name,
        aggregate_df,
        lambda batch_df, _: warehouse.update(table, batch_df),
        every,
    )


@dataclass(frozen=True)
class Rollup:
    """An aggregation by key and time window over a stream that may contain late and duplicate rows.

    ``history`` stores the input rows and is clustered by the key. ``aggregate`` computes the ``result`` rows from
    deduplicated input. ``reach`` is the furthest a row's windows can extend beyond the hour containing that row.
    """

    history: Table
    result: Table
    aggregate: Callable[[DataFrame], DataFrame]
    reach: timedelta = timedelta(0)

    def start(
        self,
        warehouse: Warehouse,
        stream: DataFrame,
        every: str | None,
        result_filter: Column,
    ) -> StreamingQuery:
        """Start a query that maintains the aggregate rows matching ``result_filter``.

        The filter must be monotonic: once a row matches, further input must not make it stop matching.

        Late rows are never dropped. A state store would therefore grow without bound, so rows are stored in the
        ``history`` table instead, and each micro-batch recomputes the windows it affects.
        """
        input_df = stream.select(*self.history.columns)
        return start(
            warehouse,
            self.result.name,
            input_df,
            lambda batch_df, _: self._recount(warehouse, batch_df, result_filter),
            every,
        )

    def _recount(
        self, warehouse: Warehouse, batch_df: DataFrame, result_filter: Column
    ) -> None:
        new_rows = checkpointed(batch_df.distinct())
        time_col = self.history.time
        key_hours = self._hours_within_reach(new_rows)
        history = warehouse.read(
            self.history, collect_distinct_days(key_hours, "hour")
        ).withColumn("hour", floor_time(time_col, HOUR))
        existing_rows = semi_join(
            history, broadcast_if_small(key_hours), key_hours.columns
        ).drop("hour")
        recomputed = self.aggregate(
            new_rows.unionByName(existing_rows).distinct()
        ).filter(result_filter)
        # Update only affected windows: the rest are unchanged, and those at the edge of the hours read are incomplete.
        affected_windows = semi_join(
            recomputed, self.aggregate(new_rows), self.result.key
        )
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.insert(self.history, new_rows),
            lambda: warehouse.update(self.result, affected_windows),
        )

    def _hours_within_reach(self, df: DataFrame) -> DataFrame:
        """Return the distinct (key, ``hour``) pairs whose rows can share a window with a row of ``df``."""
        first_hour, last_hour = (
            floor_time(later(self.history.time, offset), HOUR)
            for offset in (-self.reach, self.reach)
        )
        steps = explode(
            sequence(lit(0), whole_units_between(first_hour, last_hour, HOUR))
        )
        hour = later(first_hour, HOUR, col("step")).alias("hour")
        return (
            df.withColumn("step", steps).select(*self.history.cluster, hour).distinct()
        )
