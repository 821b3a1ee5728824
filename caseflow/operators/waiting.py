"""Point-in-time review queue state, reconstructed from status events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    max_by,
    when,
)

from caseflow.functions.times import HOUR, SECOND, WEEK, later
from caseflow.operators.keyed import lookup_join, union_by_name
from caseflow.operators.ordered import PreviousValue, RunningSum, with_window_measures
from caseflow.operators.reviews import REVIEW_SLA, WAITING_STATUSES
from caseflow.operators.statuses import with_status_transitions

THROUGHPUT_WINDOW = WEEK
# Pseudocount added to the observed departures to keep the estimate finite after an idle week.
_PRIOR_DEPARTURES = THROUGHPUT_WINDOW // HOUR


def _is_waiting(status_column: str) -> Column:
    return coalesce(col(status_column).isin(*WAITING_STATUSES), lit(False))


def queue_moves(events: DataFrame) -> DataFrame:
    """Flag whether each event's case ``joined`` or ``left`` the queue, given all its deduplicated status events."""
    return with_status_transitions(events).select(
        "event_id",
        "timestamp",
        (_is_waiting("status") & ~_is_waiting("from_status"))
        .cast("long")
        .alias("joined"),
        (_is_waiting("from_status") & ~_is_waiting("status"))
        .cast("long")
        .alias("left"),
    )


def aggregate_queue_flow(queue_changes: DataFrame, time_bucket: Column) -> DataFrame:
    """Sum `queue_moves` output by ``time_bucket``, which becomes the ``timestamp`` column."""
    return queue_changes.groupBy(time_bucket.alias("timestamp")).agg(
        F.sum("joined").alias("joined"), F.sum("left").alias("left")
    )


def with_wait_estimates(
    requests: DataFrame, events: DataFrame, queue_changes: DataFrame
) -> DataFrame:
    """Add ``case_status`` and ``queue_depth`` as of ``received_at`` to deduplicated ``requests``.

    Waiting cases also get ``due_at``, the SLA deadline, and ``estimated_at``, when the whole queue would drain at
    the previous week's throughput. ``events`` must cover the requested cases, and ``queue_changes`` all cases.

    The as-of lookup uses a union and a time-ordered window to avoid joining each request to all earlier events.
    """
    timestamped_requests = requests.withColumn("timestamp", col("received_at"))
    order_by = ["timestamp", asc_nulls_last("event_id"), "request_id"]
    timeline = with_window_measures(
        union_by_name([timestamped_requests, events]),
        ["case_id"],
        order_by,
        case_status=PreviousValue(col("status")),
    )
    case_open_times = events.groupBy("case_id").agg(
        F.min("timestamp").alias("opened_at")
    )
    seconds_per_case = (THROUGHPUT_WINDOW / SECOND) / (
        col("departures") + _PRIOR_DEPARTURES
    )
    estimated_at = later(
        "received_at", SECOND, ceil(col("queue_depth") * seconds_per_case)
    )
    return (
        lookup_join(
            timeline.filter(isnotnull("request_id")), case_open_times, ["case_id"]
        )
        .join(_get_queue_state_at_request(requests, queue_changes), "request_id")
        .select(
            *requests.columns,
            "case_status",
            "queue_depth",
            when(_is_waiting("case_status"), later("opened_at", REVIEW_SLA)).alias(
                "due_at"
            ),
            when(_is_waiting("case_status"), estimated_at).alias("estimated_at"),
        )
    )


def _get_queue_state_at_request(
    requests: DataFrame, queue_changes: DataFrame
) -> DataFrame:
    """Return the ``queue_depth`` at each request and the ``departures`` in the preceding `THROUGHPUT_WINDOW`."""
    window_bounds = explode(
        array(later("received_at", -THROUGHPUT_WINDOW), "received_at")
    ).alias("timestamp")
    flow = aggregate_queue_flow(
        queue_changes.filter(col("joined") + col("left") > 0), col("timestamp")
    )
    timeline = union_by_name(
        [flow, requests.select("request_id", window_bounds)]
    ).fillna(0, ["joined", "left"])
    running_totals = {
        "depth": RunningSum(col("joined") - col("left")),
        "gone": RunningSum(col("left")),
    }
    return (
        with_window_measures(
            timeline, [], ["timestamp", asc_nulls_first("request_id")], **running_totals
        )
        .filter(isnotnull("request_id"))
        .groupBy("request_id")
        .agg(
            max_by("depth", "timestamp").alias("queue_depth"),
            (F.max("gone") - F.min("gone")).alias("departures"),
        )
    )
