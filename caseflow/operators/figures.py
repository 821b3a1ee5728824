"""Parse amounts and dates from text extracted from financial documents, without inferring or repairing values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    collect_list,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    translate,
    when,
)

from caseflow.functions.scores import field_sort_key
from caseflow.operators.corrections import FIELD_KEY, REVISION_ORDER, current_value
from caseflow.operators.keyed import semi_join, union_by_name
from caseflow.operators.messages import DOCUMENT_KEY

AMOUNT_FIELDS = (
    "gross_pay",
    "net_pay",
    "ytd_gross",
    "wages",
    "withholdings",
    "annual_income",
    "beginning_balance",
    "ending_balance",
)
DATE_FIELDS = ("pay_period_start", "pay_period_end", "statement_date")

_AMOUNT_PATTERN = r"\A\$?-?([0-9]{1,15}|[0-9]{1,3}(,[0-9]{3}){1,4})(\.[0-9]{1,2})?\z"
_DATE_PATTERN = r"\A(19|[2-9][0-9])[0-9]{2}-[0-9]{2}-[0-9]{2}\z"
_WHITE_SPACE = " \t\n\v\f\r"


def parse_figures(fields: DataFrame, corrections: DataFrame) -> DataFrame:
    """Parse the ``text`` of each document's financial fields into an ``amount`` or ``date``, or flag it ``unreadable``.

    The text comes from the field's latest correction, falling back to its highest-confidence extracted value.
    """
    is_financial = col("field_name").isin(*AMOUNT_FIELDS, *DATE_FIELDS)
    ranked_value = when(
        isnotnull("value"), struct(field_sort_key().alias("rank"), "value")
    )
    extracted_values = fields.filter(is_financial).select(
        *FIELD_KEY, ranked_value.alias("reading")
    )
    correction = struct(*REVISION_ORDER, "corrected_value").alias("correction")
    revisions = semi_join(
        corrections.filter(is_financial), extracted_values, DOCUMENT_KEY
    ).select(*FIELD_KEY, correction)
    text = col("text")
    is_date = col("field_name").isin(*DATE_FIELDS)
    return (
        union_by_name([extracted_values, revisions])
        .groupBy(*FIELD_KEY)
        .agg(
            F.min("reading")["value"].alias("value"),
            F.max("correction").alias("correction"),
        )
        .select(*FIELD_KEY, btrim(current_value(), lit(_WHITE_SPACE)).alias("text"))
        .withColumn(
            "amount",
            when(
                ~is_date & text.rlike(_AMOUNT_PATTERN), translate(text, "$,", "")
            ).cast("decimal(18,2)"),
        )
        .withColumn(
            "date", when(is_date & text.rlike(_DATE_PATTERN), text).try_cast("date")
        )
        .withColumn(
            "unreadable",
            (coalesce(text, lit("")) != "") & isnull("amount") & isnull("date"),
        )
    )


def pivot_figures_by_document(figures: DataFrame) -> DataFrame:
    """Pivot `parse_figures` output to one row per document, with a column per field and sorted ``unreadable`` names."""
    field_name = col("field_name")
    value_columns = {
        **dict.fromkeys(AMOUNT_FIELDS, "amount"),
        **dict.fromkeys(DATE_FIELDS, "date"),
    }
    return figures.groupBy(*DOCUMENT_KEY).agg(
        *[
            F.max(when(field_name == field, col(column))).alias(field)
            for field, column in value_columns.items()
        ],
        sort_array(collect_list(when(col("unreadable"), field_name))).alias(
            "unreadable"
        ),
    )
