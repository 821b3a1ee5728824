"""Folder operations on any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing
from dataclasses import dataclass, replace
from datetime import datetime, timezone
from urllib.parse import unquote

from pyspark.sql import SparkSession

from caseflow.session import get_shared_folder

_COMPLETE = "_COMPLETE"
_EXPIRED = "_EXPIRED"


@dataclass(frozen=True)
class Folder:
    """A file system path; ``folder / "name"`` returns a child path."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return replace(self, path=f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def uri(self) -> str:
        """Return the fully qualified URI, for libraries that do not know Spark's default file system."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toUri().toASCIIString()

    def create(self) -> None:
        fs, path = self._resolve()
        fs.mkdirs(path)

    def children(self, pattern: str = "*") -> Iterator[Folder]:
        """List entries matching a Hadoop glob by descending name (newest first for day partitions and versions)."""
        fs, path = (self / pattern)._resolve()
        return (
            self / status.getPath().getName()
            for status in reversed(fs.globStatus(path) or ())
        )

    def mark(self, marker: str) -> None:
        """Create an empty file named ``marker`` in the folder."""
        fs, path = (self / marker)._resolve()
        fs.createNewFile(path)

    def write(self, content: bytes) -> None:
        """Create a small file at this path."""
        fs, path = self._resolve()
        with closing(fs.create(path, False)) as stream:
            stream.write(content)

    def read_text(self) -> str:
        fs, path = self._resolve()
        with closing(fs.open(path)) as stream:
            return stream.readAllBytes().decode()

    def publish(self, write_version: Callable[[str], object]) -> str:
        """Write a new version to a timestamped subfolder using ``write_version``, commit it and return its path.

        A version is visible only once its completion marker exists, so a partial write does not affect readers.
        """
        version = (
            self
            / f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        )
        write_version(version.path)
        version.mark(_COMPLETE)
        return version.path

    def editions(self) -> Iterator[Folder]:
        """Iterate over committed versions, newest first, checking completion markers lazily."""
        return (
            child for child in self.children("[0-9]*") if (child / _COMPLETE).exists()
        )

    def all_editions(self) -> list[Folder]:
        """List all committed versions with a single glob call."""
        fs, marker_glob = (self / "[0-9]*" / _COMPLETE)._resolve()
        return [
            self / status.getPath().getParent().getName()
            for status in fs.globStatus(marker_glob) or ()
        ]

    def current(self) -> str:
        """Return the path of the latest committed version, which supersedes all earlier ones."""
        latest_version = next(self.editions(), None)
        if latest_version is None or (self / _EXPIRED).exists():
            raise FileNotFoundError(f"There is no current edition in {self.path}")
        return latest_version.path

    def expire(self) -> None:
        """Mark the folder as expired. This is a soft delete: only the storage owner deletes a lender's records."""
        self.mark(_EXPIRED)

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class _TempFolder(Folder):
    """A folder in a temporary directory created and populated by this run, and therefore safe to delete."""

    def expire(self) -> None:
        fs, path = self._resolve()
        fs.delete(path, True)


def create_temp_folder(spark: SparkSession, within: Folder | None = None) -> Folder:
    """Return a uniquely named temporary folder, by default on the cluster's shared storage."""
    return _TempFolder(
        spark,
        f"{within.path if within else get_shared_folder(spark)}/caseflow-{uuid.uuid4().hex}",
    )


def literal_path(uri: str) -> str:
    """Decode a file URI and escape glob characters so that Spark's readers treat it as a literal path."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(uri))
