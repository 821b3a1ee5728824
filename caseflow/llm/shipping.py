"""Make the library importable in Python workers, whether or not it is installed on the executors."""

from __future__ import annotations

import io
from functools import cache
from pathlib import Path
from zipfile import ZipFile

from pyspark import SparkContext
from pyspark.sql import SparkSession

import caseflow
from caseflow.sources.folders import create_temp_folder


def ship_library() -> None:
    """Distribute the library source to the active session's executors once. Call this before defining a task."""
    _add_library_to_context(SparkSession.active().sparkContext)


@cache
def _add_library_to_context(context: SparkContext) -> None:
    package_dir = Path(caseflow.__file__).parent
    # If the library was imported from an archive, it was submitted with --py-files and is already on the executors.
    if not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with ZipFile(zip_buffer, "w") as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    temp_dir = create_temp_folder(SparkSession.active())
    zip_file = temp_dir / f"{temp_dir.name}.zip"
    zip_file.write(zip_buffer.getvalue())
    context.addPyFile(zip_file.uri())
