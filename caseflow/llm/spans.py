"""Utilities for merging and replacing text spans."""

from __future__ import annotations

from codecs import BOM_UTF32_BE
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    col,
    concat,
    decode,
    encode,
    length,
    lit,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from caseflow.llm.expressions import bind
from caseflow.llm.frames import sanitize_text, with_struct_fields

_CODE_UNIT_BYTES = 4


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def with_spans_replaced(
    docs: DataFrame, column: str, mask: str, start: str = "start"
) -> DataFrame:
    """Add ``clean_text``, replacing each run of overlapping or adjacent spans in ``column`` with a single ``mask``.

    Text with no spans, including null text, is left unchanged.
    """
    spans = col(column)
    # With starts and ends sorted independently, a gap occurs exactly where an end precedes the next start.
    boundaries = struct(
        encode(sanitize_text(), "UTF-32").alias("units"),
        array_prepend(sort_array(spans["end"]), 0).alias("ends"),
        array_append(sort_array(spans[start]), length(sanitize_text())).alias("starts"),
    )

    def join_gaps(text: Column) -> Column:
        def extract_gap(gap_start: Column, index: Column) -> Column:
            gap_end = text["starts"][index]
            # Fixed-width code units can be sliced without rescanning the text from the start for every gap.
            code_units = substring(
                text["units"],
                gap_start * _CODE_UNIT_BYTES + 1,
                (gap_end - gap_start) * _CODE_UNIT_BYTES,
            )
            is_first_or_last = (index == 0) | (index == size(spans))
            return when(
                (gap_start < gap_end) | is_first_or_last,
                decode(concat(lit(BOM_UTF32_BE), code_units), "UTF-32"),
            )

        return array_join(transform(text["ends"], extract_gap), mask)

    clean_text = when(size(spans) > 0, bind(boundaries, join_gaps)).otherwise(
        col("text")
    )
    return with_struct_fields(docs, struct(clean_text.alias("clean_text")))
