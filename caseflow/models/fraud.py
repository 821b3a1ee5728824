"""Score applications for fraud by how rare their signal values are across all applications.

There are no fraud labels, so the model is unsupervised. It learns each signal's empirical distribution, and a case's
score is the sum of the surprisals ``-log P(signal >= observed value)``, following Li et al., "ECOD" (2022). Each term
belongs to a named signal, so the score can be explained to an investigator.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    floor,
    greatest,
    lit,
    log1p,
    log2,
    lower,
    pmod,
    sort_array,
    stddev_pop,
    struct,
    try_divide,
    unix_seconds,
    when,
)

from caseflow.functions.text import normalize_whitespace
from caseflow.functions.times import DAY, HOUR, SECOND, floor_time
from caseflow.jobs.extraction import current_fields
from caseflow.operators.anomalies import (
    get_applications_with_ip,
    get_case_link_attributes,
)
from caseflow.operators.cases import get_latest_cases
from caseflow.operators.keyed import lookup_join, union_by_name
from caseflow.session import checkpointed
from caseflow.sources.tables import AUDIT, CASES, DOCUMENTS, FIELDS
from caseflow.sources.warehouse import Warehouse

MODEL = "models/fraud"
# All signals are non-negative, and higher values are more suspicious.
SIGNALS = (
    "unusual_amount",
    "unusual_hour",
    "repeat_applicant",
    "shared_contact",
    "shared_file",
    "address_burst",
    "failed_documents",
    "doubtful_fields",
    "conflicting_identity",
)
# A signal is reported as a reason if its upper-tail probability is at most this threshold.
REASON_SHARE = 0.05

_LEVELS_PER_DOUBLING = 16
# Every signal is a count or a ratio that fits in 64 bits, so none exceeds this level.
_TOP_LEVEL = 64 * _LEVELS_PER_DOUBLING


def _loan_signals(cases: DataFrame) -> DataFrame:
    hour = pmod(floor(unix_seconds("created_at") / (HOUR // SECOND)), DAY // HOUR)
    log_amount = log1p(greatest(col("loan_amount").cast("double"), lit(0.0)))
    loans = cases.select(
        "case_id", "loan_type", log_amount.alias("size"), hour.alias("hour")
    )
    type_stats = loans.groupBy("loan_type").agg(
        avg("size").alias("usual"), stddev_pop("size").alias("spread")
    )
    # One row per hour of the day, so at most 24 rows are broadcast.
    hourly_counts = loans.groupBy("hour").count()
    peak_count = hourly_counts.agg(F.max("count")).scalar()
    return lookup_join(
        lookup_join(loans, type_stats, ["loan_type"]),
        broadcast(hourly_counts),
        ["hour"],
    ).select(
        "case_id",
        try_divide(F.abs(col("size") - col("usual")), F.round("spread", 9)).alias(
            "unusual_amount"
        ),
        (peak_count / col("count") - 1).alias("unusual_hour"),
    )


def _shared_attribute_signals(cases: DataFrame, documents: DataFrame) -> DataFrame:
    attributes = lookup_join(
        get_case_link_attributes(cases, documents),
        cases.select("case_id", "member_id"),
        ["case_id"],
    )
    shared_attributes = (
        attributes.groupBy("kind", "value")
        .agg(
            (count("*") - 1).alias("other_cases"),
            (count_distinct("member_id") - 1).alias("other_members"),
        )
        .filter(col("other_cases") > 0)
    )
    kind = col("kind")
    return lookup_join(
        attributes, shared_attributes, ["kind", "value"], "inner"
    ).select(
        "case_id",
        when(kind == "member", col("other_cases")).alias("repeat_applicant"),
        when(kind.isin("email", "phone"), col("other_members")).alias("shared_contact"),
        when(kind == "file", col("other_members")).alias("shared_file"),
    )


def _ip_address_signals(audit: DataFrame) -> DataFrame:
    case_ips = get_applications_with_ip(audit).select(
        "case_id", "ip_address", floor_time("timestamp", HOUR).alias("hour")
    )
    case_ips = case_ips.distinct()
    burst_counts = case_ips.groupBy("ip_address", "hour").agg(
        (count("*") - 1).alias("address_burst")
    )
    return lookup_join(case_ips, burst_counts, ["ip_address", "hour"]).select(
        "case_id", "address_burst"
    )


def _document_signals(documents: DataFrame, fields: DataFrame) -> DataFrame:
    failed_by_case = documents.filter(col("status") == "FAILED").groupBy("case_id")
    confidences = FIELDS.once(
        fields.filter(col("confidence").between(0, 1)), "case_id", "confidence"
    )
    identity_conflicts = (
        fields.filter(col("field_name").isin("full_name", "ssn"))
        .groupBy("case_id", "field_name")
        .agg(
            (count_distinct(lower(normalize_whitespace("value"))) - 1).alias(
                "conflicting_identity"
            )
        )
    )
    return union_by_name(
        [
            failed_by_case.agg(count_distinct("document_id").alias("failed_documents")),
            confidences.groupBy("case_id").agg(
                (100 - 100 * avg("confidence")).alias("doubtful_fields")
            ),
            identity_conflicts.drop("field_name"),
        ]
    )


def compute_signals(
    cases: DataFrame, audit: DataFrame, documents: DataFrame, fields: DataFrame
) -> DataFrame:
    """Return one row per case, with a column for each signal in `SIGNALS`."""
    member_columns = ("member_id", "member_contact_email", "member_contact_phone")
    cases = checkpointed(
        get_latest_cases(
            cases, "created_at", "loan_type", "loan_amount", *member_columns
        )
    )
    signal_dfs = [
        _loan_signals(cases),
        _shared_attribute_signals(cases, documents),
        _ip_address_signals(audit),
        _document_signals(documents, fields),
    ]
    max_signals = [
        greatest(F.max(name).cast("double"), lit(0.0)).alias(name) for name in SIGNALS
    ]
    return (
        union_by_name(signal_dfs)
        .groupBy("case_id")
        .agg(*max_signals)
        .join(cases, "case_id", "left_semi")
    )


def _quantize_signals(signals: DataFrame) -> DataFrame:
    """Unpivot the signals and quantize them to integer levels on a log scale, which bounds the model's size."""
    level = ceil(log2(1 + F.round("value", 6)) * _LEVELS_PER_DOUBLING)
    unpivoted = signals.unpivot("case_id", list(SIGNALS), "signal", "value")
    return unpivoted.select("case_id", "signal", level.alias("level"))


def fit(signals: DataFrame) -> DataFrame:
    """Compute ``surprise``, the negative log upper-tail probability, for every signal and level.

    Levels above the observed maximum are given a tail count of one.
    """
    level_grid = signals.sparkSession.range(0, _TOP_LEVEL + 1, numPartitions=1).select(
        col("id").alias("level"), explode(lit(list(SIGNALS))).alias("signal")
    )
    counts = (
        union_by_name([_quantize_signals(signals), level_grid])
        .groupBy("signal", "level")
        .agg(count("case_id").alias("cases"))
    )
    signal_window = Window.partitionBy("signal")

    def count_cases(window) -> Column:
        return greatest(F.sum("cases").over(window), lit(1))

    surprisal = F.log(
        count_cases(signal_window) / count_cases(signal_window.orderBy(desc("level")))
    )
    return counts.select("signal", "level", surprisal.alias("surprise"))


def score(model: DataFrame, signals: DataFrame) -> DataFrame:
    """Compute each case's ``fraud_score`` and list its ``reasons`` in descending order of surprisal.

    The model is broadcast because it has one row per signal and level, fewer than 10,000 regardless of data volume.
    """
    reason = when(
        col("surprise") >= -log(REASON_SHARE), struct(-col("surprise"), "signal")
    )
    return (
        _quantize_signals(signals)
        .join(broadcast(model), ["signal", "level"])
        .groupBy("case_id")
        .agg(
            F.round(F.sum("surprise"), 6).alias("fraud_score"),
            sort_array(collect_list(reason))["signal"].alias("reasons"),
        )
    )


def score_applications(warehouse: Warehouse, retrain: bool = True) -> DataFrame:
    """Return each case's fraud score, reasons and signals, using the saved model.

    If ``retrain`` is set, fit and save the model first.
    """
    signals = checkpointed(
        compute_signals(
            *map(warehouse.read, (CASES, AUDIT, DOCUMENTS)), current_fields(warehouse)
        )
    )
    model = warehouse.save(MODEL, fit(signals)) if retrain else warehouse.saved(MODEL)
    return score(model, signals).join(signals, "case_id")
