"""Incremental refresh of derived tables, rewriting only the day partitions whose input has changed."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import DataFrame

from caseflow.sources import layout
from caseflow.sources.folders import Folder
from caseflow.sources.tables import Table
from caseflow.sources.warehouse import Warehouse

_MANIFEST_FILE = "_days.json"


def refresh_days(
    warehouse: Warehouse,
    table: Table,
    digests: Mapping[date, str],
    build_partitions: Callable[[list[date]], DataFrame],
) -> DataFrame:
    """Rebuild the day partitions with a new input digest using ``build_partitions`` and return the full table.

    Each table version contains the partitions it rewrote and a manifest with the location of every partition.
    Replaced partitions are marked as superseded.
    """
    root = warehouse.folder / table.name
    latest_version = next(root.editions(), None)
    previous_manifest = (
        json.loads((latest_version / _MANIFEST_FILE).read_text())
        if latest_version
        else {}
    )
    manifest = {
        day: entry
        for day, entry in previous_manifest.items()
        if entry["digest"] == digests.get(date.fromisoformat(day))
    }
    superseded_folders = [
        entry["folder"]
        for day, entry in previous_manifest.items()
        if day not in manifest
    ]
    stale_days = [day for day in digests if str(day) not in manifest]

    def write_version(path: str) -> None:
        version = Folder(warehouse.spark, path)
        layout.write_rows(version, table, build_partitions(stale_days))
        manifest.update(
            {
                str(day): {
                    "digest": digests[day],
                    "folder": f"{version.name}/day={day}",
                }
                for day in stale_days
            }
        )
        (version / _MANIFEST_FILE).write(json.dumps(manifest).encode())

    if stale_days or superseded_folders:
        root.publish(write_version)
    for folder in superseded_folders:
        warehouse.supersede(root / folder)
    partition_paths = [(root / entry["folder"]).path for entry in manifest.values()]
    return warehouse.spark.read.schema(table.schema).parquet(*partition_paths)
