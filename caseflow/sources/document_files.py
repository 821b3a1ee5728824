"""Storage for uploaded files, laid out as ``cases/{case_id}/{document_id}.{extension}``.

Ids are escaped reversibly. Names too long for one path segment are split, with continuation segments prefixed by ``~``.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress

import pyarrow as pa
import pyarrow.fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_string,
    lit,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    substr,
    substring_index,
    try_url_decode,
    url_encode,
    when,
)
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from caseflow.session import checkpointed
from caseflow.sources.folders import Folder, create_temp_folder

INCOMING_FOLDER = "incoming"
# Object stores limit keys to 1,024 bytes; leave room for the root prefix.
MAX_PATH_LENGTH = 900

_FILE_BATCH_SIZE = 16
_EMPTY_ID_PLACEHOLDER = "%"
_FULL_SEGMENT_PATTERN = "(.{240})(?=.)"
_SEGMENT_CONTINUATION = "/~"
_SAFE_PATH_PATTERN = r"\Acases(/[\w%+~-][\w%+.-]{0,240}){2,8}\z"
_FILE_PATH_PATTERN = rf"/(?:{_EMPTY_ID_PLACEHOLDER}|([^/]+))/([^/.]*)\.?([^/]*)\z"


def _escape_path_segment(value: Column | str) -> Column:
    """Escape untrusted request text to prevent path traversal and hidden file names."""
    escaped = regexp_replace(
        replace(url_encode(value), lit("*"), lit("%2A")), r"\A\.", "%2E"
    )
    return regexp_replace(escaped, r"\A_", "%5F")


def file_path(
    document_id: Column | str = "document_id", extension: Column | str = "extension"
) -> Column:
    """Build a document's file path relative to the root. Requires a ``case_id`` column."""
    case_folder = when(col("case_id") == "", _EMPTY_ID_PLACEHOLDER).otherwise(
        _escape_path_segment("case_id")
    )
    segments = (
        case_folder,
        concat(
            _escape_path_segment(document_id), lit("."), _escape_path_segment(extension)
        ),
    )
    return format_string(
        "cases/%s/%s",
        *[
            regexp_replace(segment, _FULL_SEGMENT_PATTERN, f"$1{_SEGMENT_CONTINUATION}")
            for segment in segments
        ],
    )


def path_from_gcs_uri(bucket: str) -> Column:
    """Extract the `file_path` from ``gcs_uri``, or null if it points outside the document tree in ``bucket``."""
    path = substr("gcs_uri", lit(len(bucket) + 2))
    return when(
        col("gcs_uri").startswith(f"{bucket}/") & path.rlike(_SAFE_PATH_PATTERN), path
    )


@contextmanager
def staged(files: DataFrame, root: str, key: str) -> Iterator[DataFrame]:
    """Write each row's ``content`` to a hidden staging folder under ``root`` and replace the column with ``path``.

    Content is written by the task that reads it, so the yielded rows, deduplicated by ``key``, are cheap to validate
    and shuffle. Null content gives a null path. On exit, the staging folder is deleted along with any files not moved
    by `promote_staged_files`.
    """
    root_folder = Folder(files.sparkSession, root)
    staging_folder = create_temp_folder(
        files.sparkSession, within=root_folder / "_staging"
    )
    root_uri = root_folder.uri()
    staging_prefix = f"_staging/{staging_folder.name}"

    def stage_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = arrow_fs.FileSystem.from_uri(root_uri)

        def write_file(content: pa.BinaryScalar) -> str | None:
            if not content.is_valid:
                return None
            path = f"{staging_prefix}/{uuid.uuid4().hex}"
            with fs.open_output_stream(
                f"{base_path}/{path}", compression=None
            ) as stream:
                stream.write(content.as_buffer())
            return path

        with ThreadPoolExecutor(_FILE_BATCH_SIZE) as pool:
            for batch in batches:
                paths = pa.array(pool.map(write_file, batch["content"]), pa.string())
                yield batch.drop_columns("content").append_column("path", paths)

    staging_folder.create()
    try:
        schema = StructType(
            [*files.drop("content").schema, StructField("path", StringType())]
        )
        yield checkpointed(
            files.mapInArrow(stage_batches, schema).dropDuplicates([key])
        )
    finally:
        staging_folder.expire()


def promote_staged_files(files: DataFrame, root: str) -> None:
    """Move each `staged` file to its `file_path` on the executors. Existing files are not overwritten."""
    root_folder = Folder(files.sparkSession, root)
    (root_folder / "cases").create()
    root_uri = root_folder.uri()

    def promote_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = arrow_fs.FileSystem.from_uri(root_uri)

        def move_if_absent(source_path: str, target_path: str) -> None:
            if (
                fs.get_file_info(f"{base_path}/{target_path}").type
                == arrow_fs.FileType.NotFound
            ):
                fs.create_dir(f"{base_path}/{target_path.rpartition('/')[0]}")
                fs.move(f"{base_path}/{source_path}", f"{base_path}/{target_path}")

        with ThreadPoolExecutor(_FILE_BATCH_SIZE) as pool:
            for batch in batches:
                list(
                    pool.map(
                        move_if_absent,
                        batch["path"].to_pylist(),
                        batch["target"].to_pylist(),
                    )
                )
                yield batch

    moves = files.select("path", file_path().alias("target"))
    moves.mapInArrow(promote_batches, moves.schema).write.format("noop").mode(
        "append"
    ).save()


def with_content(df: DataFrame, root: str) -> DataFrame:
    """Add the ``content`` of the file at each row's ``path``, or null if it is missing, without listing directories."""
    root_uri = Folder(df.sparkSession, root).uri()

    def fetch_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = arrow_fs.FileSystem.from_uri(root_uri)

        def read_file(path: str | None) -> bytes | None:
            if path is None:
                return None
            with suppress(FileNotFoundError), fs.open_input_stream(
                f"{base_path}/{path}", compression=None
            ) as stream:
                return stream.read()

        with ThreadPoolExecutor(_FILE_BATCH_SIZE) as pool:
            for batch in batches:
                for offset in range(0, batch.num_rows, _FILE_BATCH_SIZE):
                    chunk = batch.slice(offset, _FILE_BATCH_SIZE)
                    contents = pa.array(
                        pool.map(read_file, chunk["path"].to_pylist()), pa.binary()
                    )
                    yield chunk.append_column("content", contents)

    # Repartition explicitly: the rows are small but their files are large, so AQE would coalesce to too few tasks.
    repartitioned_df = df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, "path"
    )
    return repartitioned_df.mapInArrow(
        fetch_contents, StructType([*df.schema, StructField("content", BinaryType())])
    )


def read_incoming_files(spark: SparkSession, root: str, bucket: str) -> DataFrame:
    """Read the ``content`` of the bulk import files in ``incoming/``, keyed by their ``gcs_uri`` in ``bucket``."""
    uri = concat(lit(f"{bucket}/{INCOMING_FOLDER}/"), substring_index("path", "/", -1))
    return (
        spark.read.format("binaryFile")
        .load(f"{root}/{INCOMING_FOLDER}")
        .select(uri.alias("gcs_uri"), "content")
    )


def read_files(root: str, empty_file_paths: DataFrame) -> DataFrame:
    """Read every document file, returning the ids parsed from its path, its ``size_bytes`` and its ``content``.

    Spark's scan skips zero-byte files, so each ``path`` in ``empty_file_paths`` is checked directly.
    """
    scanned_files = (
        empty_file_paths.sparkSession.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(f"{root}/cases")
    )
    probed_files = with_content(
        empty_file_paths.select("path").distinct(), root
    ).withColumn("length", octet_length("content"))
    files = scanned_files.select(*probed_files.columns).union(
        probed_files.filter(col("length") == 0)
    )
    column_names = ("case_id", "document_id", "extension")
    path = replace("path", lit(_SEGMENT_CONTINUATION))
    path_parts = {
        name: regexp_extract(path, _FILE_PATH_PATTERN, group)
        for group, name in enumerate(column_names, start=1)
    }
    return files.select(
        *[
            coalesce(try_url_decode(part), part).alias(name)
            for name, part in path_parts.items()
        ],
        col("length").alias("size_bytes"),
        "content",
    )
