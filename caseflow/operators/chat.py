"""Responses to member chat requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    format_string,
    from_json,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    when,
)

from caseflow.functions import payloads
from caseflow.functions.text import normalize_name, map_value
from caseflow.functions.times import HOUR, later, utc_day
from caseflow.operators.cases import get_latest_cases
from caseflow.operators.checklists import CHAT, Checklist, display_names, with_received
from caseflow.operators.keyed import semi_join, lookup_join
from caseflow.operators.ordered import with_window_measures, position
from caseflow.operators.requests import ARRIVAL_ORDER
from caseflow.operators.waiting import with_wait_estimates
from caseflow.sources.tables import CHATS

STATUS_TAG = "get_case_status"
ESCALATION_TAG = "escalate_to_human"
TIMELINE_TAG = "get_timeline"
CALLBACK_WITHIN = 2 * HOUR
DEFLECTION_RATE_TARGET = 0.5
DEFAULT_PHONE = "the number on file"

# Member-facing text for each status; unlisted statuses default to "in progress".
STATUS_PHRASES = {
    "SUBMITTED": "received and is being processed",
    "EXTRACTING": "under review",
    "NEEDS_REVIEW": "under review",
    "READY_FOR_DECISION": "being reviewed by our team",
    "APPROVED": "approved! Congratulations",
    "REJECTED": "been reviewed",
}
CLOSING_LINES = {
    **dict.fromkeys(
        ("SUBMITTED", "EXTRACTING", "NEEDS_REVIEW"),
        "If anything more is needed, we will be in touch within 24 hours.",
    ),
    "READY_FOR_DECISION": "Expect our answer within 24 hours.",
}
FIXED_ANSWERS = {
    "ask_number": "Which application is this about? Its number has the form CU-YYYY-NNNNN.",
    "not_found": "There is no application under that number. Could you check it and send it again?",
    "fallback": "Sorry, I did not understand. I can look up an application, give a timeline or arrange a call.",
}

_WEBHOOK_CALL_SCHEMA = """intentInfo struct<displayName: string>, fulfillmentInfo struct<tag: string>,
    sessionInfo struct<session: string,
        parameters: struct<case_id: string, phone: string, last_name: string, document_id: string>>"""


def parse_webhook_calls(calls: DataFrame) -> DataFrame:
    """Parse a table or stream of raw calls (``request_id``, ``received_at``, JSON ``body``) into chat requests."""
    return calls.withColumn("call", from_json("body", _WEBHOOK_CALL_SCHEMA)).select(
        "request_id",
        "received_at",
        col("call.sessionInfo.session").alias("session_id"),
        col("call.intentInfo.displayName").alias("intent"),
        col("call.fulfillmentInfo.tag").alias("tag"),
        col("call.sessionInfo.parameters").alias("params"),
    )


def status_phrase() -> Column:
    """Map ``status`` to its member-facing phrase."""
    return coalesce(map_value(col("status"), STATUS_PHRASES), lit("in progress"))


def status_sentence() -> Column:
    """Format a member-facing sentence from ``case_id`` and ``status``."""
    return format_string("Your application %s has been %s.", "case_id", status_phrase())


def _format_section(heading: str, bullet: str, names: Column) -> Column:
    return when(size(names) > 0, concat_ws(f"\n{bullet} ", lit(heading), names))


def build_status_messages(
    cases: DataFrame, documents: DataFrame, checklist: Checklist = CHAT
) -> DataFrame:
    """Return each case's ``status``, status ``phrase``, missing documents (``waiting``) and full ``message``."""
    message_parts = with_received(
        get_latest_cases(cases, "status", "loan_type"), documents
    ).withColumns(
        {
            "phrase": status_phrase(),
            "arrived": display_names("received"),
            "waiting": display_names(checklist.missing()),
        }
    )
    message = concat_ws(
        "\n\n",
        status_sentence(),
        _format_section("Documents received:", "✅", col("arrived")),
        _format_section("Still waiting for:", "⏳", col("waiting")),
        map_value(col("status"), CLOSING_LINES),
    )
    return message_parts.select(
        "case_id", "status", "phrase", "waiting", message.alias("message")
    )


def get_queue_requests(chats: DataFrame) -> DataFrame:
    """Return the distinct timeline and escalation requests."""
    queue_requests = chats.filter(col("tag").isin(TIMELINE_TAG, ESCALATION_TAG))
    return queue_requests.select(
        *ARRIVAL_ORDER, "tag", "params.case_id", "params.phone"
    ).distinct()


def build_queue_replies(
    requests: DataFrame, events: DataFrame, transitions: DataFrame
) -> DataFrame:
    """Build a ``message`` for each row from `get_queue_requests`, using the queue state as of the request time."""
    is_timeline_request = col("tag") == TIMELINE_TAG
    has_case_id = col("case_id") != ""
    callback_message = format_string(
        "A loan officer will call you%s at %s within two hours during business hours.",
        when(has_case_id, concat(lit(" about application "), "case_id")).otherwise(""),
        coalesce("phone", lit(DEFAULT_PHONE)),
    )
    sla_message = "We aim to review every application within 24 hours and will e-mail you as soon as there is news."
    estimated_day = utc_day("estimated_at").cast("string")
    message = (
        when(~is_timeline_request, callback_message)
        .when(
            estimated_day.isNotNull(),
            format_string(
                "We expect to have reviewed application %s by %s.",
                "case_id",
                estimated_day,
            ),
        )
        .when(
            isnotnull("case_status"),
            format_string("Application %s is not waiting for review.", "case_id"),
        )
        .when(
            has_case_id,
            format_string(
                f"We have no news of application %s yet. {sla_message}", "case_id"
            ),
        )
        .otherwise(sla_message)
    )
    return (
        with_wait_estimates(requests, events, transitions)
        .withColumns(
            {
                name: when(is_timeline_request, col(name))
                for name in ("due_at", "estimated_at")
            }
        )
        .withColumn("message", message)
        .drop("received_at", "phone")
    )


def build_chat_responses(
    chats: DataFrame, cases: DataFrame, documents: DataFrame, replies: DataFrame
) -> DataFrame:
    """Return each request's ``answer`` type and JSON ``response``, given ``replies`` from `build_queue_replies`."""
    queue_replies = replies.select("request_id", col("message").alias("queue_reply"))
    requests = (
        chats.select(*ARRIVAL_ORDER, "tag", "params.case_id")
        .distinct()
        .join(queue_replies, "request_id", "left")
    )
    is_status_request = col("tag") == STATUS_TAG
    answer_type = (
        when(col("tag") == ESCALATION_TAG, "callback")
        .when(col("tag") == TIMELINE_TAG, "timeline")
        .when(is_status_request & (coalesce("case_id", lit("")) == ""), "ask_number")
        .when(is_status_request & isnull("status"), "not_found")
        .when(is_status_request, "status")
        .otherwise("fallback")
    )
    case_found = col("answer") == "status"
    text = coalesce(
        map_value(col("answer"), FIXED_ANSWERS),
        when(case_found, col("message")),
        "queue_reply",
    )
    return (
        lookup_join(requests, build_status_messages(cases, documents), ["case_id"])
        .withColumn("answer", answer_type)
        .withColumn("case_status", when(case_found, col("status")))
        .withColumn(
            "has_missing_docs",
            when(is_status_request, case_found & (size("waiting") > 0)),
        )
        .select(
            *ARRIVAL_ORDER,
            "answer",
            "case_status",
            "has_missing_docs",
            _build_response(text, is_status_request).alias("response"),
        )
    )


def _build_response(text: Column, include_session: Column) -> Column:
    """Build the nested JSON response that the chat agent expects."""
    message = struct(struct(array(text).alias("text")).alias("text"))
    fulfillment = struct(array(message).alias("messages")).alias("fulfillmentResponse")
    session = struct(
        struct("case_status", "has_missing_docs").alias("parameters")
    ).alias("sessionInfo")
    return when(
        include_session, payloads.to_json_object(fulfillment, session)
    ).otherwise(payloads.to_json_object(fulfillment))


def callback_tickets(chats: DataFrame, cases: DataFrame) -> DataFrame:
    """Build one callback ticket per escalation, with case and session context for the loan officer."""
    escalated = chats.filter(col("tag") == ESCALATION_TAG)
    escalations = escalated.select(
        *ARRIVAL_ORDER, "session_id", "params.case_id", "params.phone"
    ).distinct()
    conversations = CHATS.once(
        semi_join(chats, escalated, ["session_id"]), "session_id", "received_at"
    )
    turns = with_window_measures(
        conversations, ["session_id"], ARRIVAL_ORDER, turn=position()
    ).select("request_id", "turn")
    case_details = get_latest_cases(cases, "status", "member_contact_phone")
    return lookup_join(
        escalations.join(turns, "request_id", "left"), case_details, ["case_id"]
    ).select(
        "request_id",
        "session_id",
        "case_id",
        coalesce("phone", lit(DEFAULT_PHONE)).alias("phone"),
        later("received_at", CALLBACK_WITHIN).alias("call_by"),
        col("status").alias("case_status"),
        col("member_contact_phone").alias("phone_on_file"),
        coalesce(col("turn") - 1, lit(0)).alias("earlier_requests"),
    )


def find_by_last_name(
    chats: DataFrame, members: DataFrame, cases: DataFrame
) -> DataFrame:
    """Resolve status requests that give only a last name. A case is returned only if exactly one member matches."""
    needs_name_lookup = (col("tag") == STATUS_TAG) & (
        coalesce("params.case_id", lit("")) == ""
    )
    requests = (
        chats.filter(needs_name_lookup)
        .select("request_id", "params.last_name")
        .dropna()
        .distinct()
    )
    newest_cases = (
        get_latest_cases(cases, "member_id", "created_at", "status")
        .groupBy("member_id")
        .agg(F.max(struct("created_at", "case_id", "status")).alias("case"))
    )
    name_lookup = (
        members.join(newest_cases, "member_id")
        .groupBy("last_name")
        .agg(count("*").alias("members"), F.max("case").alias("case"))
        .groupBy(normalize_name("last_name").alias("name"))
        .agg(F.sum("members").alias("members"), F.max("case").alias("case"))
    )
    is_unique_match = col("members") == 1
    return lookup_join(
        requests.withColumn("name", normalize_name("last_name")), name_lookup, ["name"]
    ).select(
        "request_id",
        coalesce("members", lit(0)).alias("members"),
        when(is_unique_match, "found")
        .when(isnull("members"), "not_found")
        .otherwise("ambiguous")
        .alias("outcome"),
        when(is_unique_match, col("case.case_id")).alias("case_id"),
        when(is_unique_match, col("case.status")).alias("status"),
    )


def compute_deflection_rate(
    chats: DataFrame, target: float = DEFLECTION_RATE_TARGET
) -> DataFrame:
    """Compute the daily share of case status sessions that were not escalated to a human."""
    sessions = (
        CHATS.once(
            chats.filter(isnotnull("session_id")), "session_id", "received_at", "tag"
        )
        .groupBy("session_id")
        .agg(
            F.min("received_at").alias("started_at"),
            count("*").alias("requests"),
            bool_or(col("tag") == STATUS_TAG).alias("about_status"),
            bool_or(col("tag") == ESCALATION_TAG).alias("escalated"),
        )
    )
    return (
        sessions.filter("about_status")
        .groupBy(utc_day("started_at").alias("day"))
        .agg(
            count("*").alias("sessions"),
            count_if("escalated").alias("escalated"),
            F.sum("requests").alias("requests"),
        )
        .withColumn(
            "deflection_rate", (col("sessions") - col("escalated")) / col("sessions")
        )
        .withColumn("meets_target", col("deflection_rate") > target)
    )
