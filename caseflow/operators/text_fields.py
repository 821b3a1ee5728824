"""Reading labelled fields from uploaded text documents."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    collect_list,
    get,
    inline,
    is_valid_utf8,
    lit,
    lower,
    nullif,
    pandas_udf,
    posexplode,
    regexp_count,
    regexp_replace,
    sort_array,
    split,
    struct,
)

from caseflow.operators.keyed import union_by_name
from caseflow.operators.routing import processor
from caseflow.sources.tables import ENTITIES_TYPE

FIELD_COLUMNS = {
    "line_number": "int",
    "field_name": "string",
    "value": "string",
    "page_number": "int",
}

# An extractor turns one row per document, with its ``text``, into one row per field. It adds FIELD_COLUMNS and
# keeps the other columns.
Extractor = Callable[[DataFrame], DataFrame]

_BLANKS = " \t\r\f"


def is_text() -> Column:
    """Whether an upload's ``content`` is valid UTF-8; null without content."""
    return is_valid_utf8(col("content").cast("string"))


def get_text_uploads(requests: DataFrame, *columns: str) -> DataFrame:
    """The id, ``columns`` and ``text`` of each distinct upload that is valid UTF-8."""
    uploads = requests.where((col("route") == "upload") & is_text())
    return uploads.select(
        "request_id", *columns, col("content").cast("string").alias("text")
    ).dropDuplicates(["request_id"])


def unreadable_uploads(requests: DataFrame) -> DataFrame:
    """The uploads that no text extractor can read, marked as failed."""
    return (
        requests.where((col("route") == "upload") & ~is_text())
        .select("request_id", "received_at", "case_id", "document_type", "content_type")
        .distinct()
        .withColumns({"status": lit("FAILED"), "error": lit("Not valid UTF-8")})
    )


def labelled_lines(documents: DataFrame) -> DataFrame:
    """The standard extractor: every line of the form ``Label: value`` is a field, and form feeds separate pages."""

    def page_breaks(text: Column | str) -> Column:
        return regexp_count(text, lit("\f"))

    halves = split("line", ":", 2)
    # A group is the lines of one file, and they are still in the partition where the file was.
    lines_before = (
        Window.partitionBy("request_id")
        .orderBy("index")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        documents.select("*", posexplode(split("text", "\n")).alias("index", "line"))
        .where(col("line").contains(":") | col("line").contains("\f"))
        .withColumn(
            "earlier_breaks",
            coalesce(F.sum(page_breaks("line")).over(lines_before), lit(0)),
        )
        .withColumns({"head": get(halves, 0), "tail": get(halves, 1)})
        .withColumn("label", btrim("head", lit(_BLANKS)))
        .where(
            col("line").contains(":") & col("label").rlike(r"\A[A-Za-z][A-Za-z0-9 ]*\z")
        )
        .select(
            *documents.drop("text").columns,
            (col("index") + 1).alias("line_number"),
            regexp_replace(lower("label"), " +", "_").alias("field_name"),
            nullif(btrim("tail", lit(_BLANKS)), lit("")).alias("value"),
            (col("earlier_breaks") + page_breaks("head"))
            .cast("int")
            .alias("page_number"),
        )
    )


def extract_text_entities(documents: DataFrame) -> DataFrame:
    """The `labelled_lines` of each ``request_id`` that has any, as a reply's ``entities`` of confidence 1."""
    page = struct(col("page_number").alias("page"), lit(None).alias("vertices"))
    entity = struct("field_name", "value", lit(1.0), array(page)).alias("entity")
    in_order = sort_array(collect_list(struct("line_number", entity)))["entity"]
    return (
        labelled_lines(documents)
        .groupBy("request_id")
        .agg(in_order.cast(ENTITIES_TYPE).alias("entities"))
    )


def make_python_extractor(
    read: Callable[[str], Iterable[tuple[int, str, str | None, int]]],
) -> Extractor:
    """An extractor from a function that yields ``(line_number, field_name, value, page_number)`` for one text."""
    names = list(FIELD_COLUMNS)

    @pandas_udf(
        f"array<struct<{', '.join(f'{name}: {kind}' for name, kind in FIELD_COLUMNS.items())}>>"
    )
    def fields_of(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: [dict(zip(names, field)) for field in read(text)])

    return lambda documents: documents.select("*", inline(fields_of("text"))).drop(
        "text"
    )


def extract_text_fields(
    requests: DataFrame,
    extractors: Mapping[str, Extractor] | None = None,
    default: Extractor = labelled_lines,
) -> DataFrame:
    """The fields of all text uploads. ``extractors`` replace the ``default`` for the document types that they name."""
    extractors = extractors or {}
    document_type = col("document_type")
    routes = [
        (document_type == name, extractor) for name, extractor in extractors.items()
    ]
    routes.append((document_type.isNull() | ~document_type.isin(*extractors), default))
    return union_by_name(
        extractor(
            get_text_uploads(requests.where(chosen), "case_id", "document_type")
        ).select(
            "request_id",
            "line_number",
            "case_id",
            processor().alias("processor"),
            *list(FIELD_COLUMNS)[1:],
        )
        for chosen, extractor in routes
    )
