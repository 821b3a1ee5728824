"""Text formats for exchanging data with examiners and other systems, configured for lossless round trips."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    format_string,
    from_json,
    inline,
    isnotnull,
    lit,
    split,
    substr,
    transform,
    trim,
    when,
)
from pyspark.sql.types import StructType

from caseflow.sources.tables import Table

_UTC_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_CSV_OPTIONS = {
    **_UTC_TIMESTAMP_OPTIONS,
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Matches characters that are invalid in XML 1.0, and underscores that would be mistaken for the start of an escape.
_XML_ESCAPE_PATTERN = (
    r"(?:[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]|_(?=x[0-9A-F]{4}))"
)


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV with a header and doubled quotes. Nulls are written as empty cells and empty strings as ``""``."""
    df.write.options(**_CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV files written by `write_csv`."""
    # Spark reads any cell equal to nullValue as null, even if quoted, so use a random value that matches no cell.
    return spark.read.options(**_CSV_OPTIONS).csv(
        path, schema, multiLine=True, mode="FAILFAST", nullValue=uuid.uuid4().hex
    )


def write_json(df: DataFrame, path: str) -> None:
    """Write one JSON record per line, including null fields."""
    df.write.options(**_UTC_TIMESTAMP_OPTIONS).json(path, ignoreNullFields=False)


def read_json(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read JSON files written by `write_json`."""
    return spark.read.options(**_UTC_TIMESTAMP_OPTIONS).json(
        path, schema, mode="FAILFAST"
    )


def write_xml(df: DataFrame, path: str, root_tag: str, row_tag: str) -> None:
    """Write one XML element per row. Apply `escape_xml_text` first to text that may contain control characters."""
    df.write.options(**_UTC_TIMESTAMP_OPTIONS).xml(
        path, rowTag=row_tag, rootTag=root_tag
    )


def escape_xml_text(value: Column) -> Column:
    """Escape invalid XML characters as ``_xHHHH_``, following the SQL/XML convention."""

    def escape_leading_char(segment: Column) -> Column:
        escaped = format_string("_x%04X_%s", F.ascii(segment), substr(segment, lit(2)))
        return when(segment.rlike(rf"\A{_XML_ESCAPE_PATTERN}"), escaped).otherwise(
            segment
        )

    segments = split(value, f"(?={_XML_ESCAPE_PATTERN})")
    return when(
        value.rlike(_XML_ESCAPE_PATTERN),
        array_join(transform(segments, escape_leading_char), ""),
    ).otherwise(value)


def read_json_lines(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Parse JSON Lines service logs using the schema of ``table``; invalid lines are returned in ``unreadable``."""
    lines = spark.read.text(path).toDF("_line").filter(trim("_line") != "")
    options = {"timeZone": "UTC", "columnNameOfCorruptRecord": "unreadable"}
    parsed_df = lines.select(
        "_line",
        inline(array(from_json("_line", f"{table.ddl}, unreadable string", options))),
    )
    is_invalid = isnotnull("unreadable") | isnotnull(table.first_missing())
    return parsed_df.select(
        *table.columns, when(is_invalid, col("_line")).alias("unreadable")
    )
