"""Random edge-case data that respects only the tables' key and required-column constraints.

Values are drawn from small pools, so ties, shared keys and exact boundary values are common. All data is synthetic,
including the malformed JSON and the social security numbers.
"""

from __future__ import annotations

import hashlib
import json
import random
from datetime import date, timedelta
from decimal import Decimal

from caseflow.functions.times import midnight
from caseflow.plans.inputs import TODAY
from tests import building
from tests.building import TableRow, at

SKEWED_CASE_ID = "CU-2025-00007"
CASE_IDS = [
    SKEWED_CASE_ID,
    *[f"CU-2025-{number:05}" for number in range(10, 30)],
    "CU-2025-99999",
    "CU-2026-123456",
]
CASE_IDS += ["cu-2025-00010", "CU-2025-00011\n", "", " ", "../up", "_hidden", "日本"]
DOCUMENT_IDS = [f"doc-{number}" for number in range(70)]
LOAN_TYPES = ["auto", "auto", "personal", "mortgage", "Auto", " auto", "boat", ""]
CASE_STATUSES = """SUBMITTED EXTRACTING NEEDS_REVIEW NEEDS_REVIEW READY_FOR_REVIEW READY_FOR_DECISION APPROVED
    REJECTED odd"""
DOCUMENT_TYPES = """drivers_license drivers_license passport paystub_recent_2 paystub bank_statement_30days
    bank_statement_60days w2_2years tax_returns_2years proof_of_insurance utility_bill form_1099misc ÉTAT_civil"""
FIELD_NAMES = "full_name date_of_birth annual_income ssn employer_ein address transaction Full_Name"
EVENT_TYPES = """CASE_CREATED CASE_CREATED STATUS_CHANGED STATUS_CHANGED STATUS_CHANGED DOCUMENT_UPLOADED
    EXTRACTION_COMPLETED REVIEW_COMPLETED CASE_EXPORTED case_created"""
TEXTS = [
    None,
    "",
    " ",
    " x ",
    "a,b",
    'say "hi"',
    "back\\slash\\",
    "two\r\nlines",
    "\f",
    "null",
    "é",
    "😀",
    "<a&b>",
]
NAMES = [
    None,
    "",
    "Núñez",
    "NÚÑEZ ",
    "Nunez",
    "Oak",
    " oak",
    "Elm",
    "Fir",
    "Yew",
    "Ash",
]
CONFIDENCES = [None, 0.0, 0.5, 0.7, 0.8, 0.85, 0.85, 0.9, 0.95, 0.95, 0.96, 1.0, 1.0]
NON_OBJECT_PAYLOADS = [
    None,
    "",
    "null",
    "7",
    '"text"',
    "[]",
    '[{"status": "APPROVED"}]',
    "plain text",
    "{'status': 'x'}",
]
CONTENTS = [
    None,
    b"",
    b"\xff\xd8\x00",
    b"no colon",
    b"Full Name: Al Oak\r\n\fTax  Year :\t2024: x\n\f\n \fB:\n1x: y\n:",
]
CONTENTS += [f"Label {number}: value".encode() for number in range(6)]
ABSENT = object()
BOUNDARY_TIMESTAMPS = [
    *[
        at(seconds=-seconds)
        for seconds in (0, 30, 300, 600, 1800, 3600, 22 * 3600, 24 * 3600, 48 * 3600)
    ],
    *[at(days=-days) for days in (7, 91)],
    *[
        midnight(TODAY - timedelta(days))
        for days in (-2, 0, 1, 7, 30, 89, 90, 365, 729, 2555, 3650)
    ],
]


class _RandomDataGenerator(random.Random):
    def one(self, options):
        return self.choice(options.split() if isinstance(options, str) else options)

    def time(self, boundaries=BOUNDARY_TIMESTAMPS):
        return self.one(boundaries) + timedelta(
            microseconds=self.one([0, 0, 0, -1, 1, 1_500_000])
        )

    def case_id(self):
        return (
            SKEWED_CASE_ID
            if self.random() < 1 / 3
            else self.one([*CASE_IDS, "CU-1999-00001"])
        )

    def document_id(self):
        return (
            DOCUMENT_IDS[0]
            if self.random() < 1 / 4
            else self.one([*DOCUMENT_IDS, "doc-unknown"])
        )

    def keys(self, **pools):
        sampled = {key: self.one(pool) for key, pool in pools.items()}
        return {key: value for key, value in sampled.items() if value is not ABSENT}

    def json(self, **pools):
        text = json.dumps(
            self.keys(**pools),
            ensure_ascii=self.random() < 0.5,
            indent=self.one([None, 1]),
        )
        if self.random() < 0.85:
            return text
        return self.one(
            [*NON_OBJECT_PAYLOADS, text[:-1], text + " x", text + text, f" {text}\n"]
        )

    def some(self, factory, max_size=3):
        if self.random() < 0.1:
            return None
        return [
            factory() if self.random() < 0.9 else None
            for _ in range(self.randint(0, max_size))
        ]


def _with_invalid_values(*values):
    return [*values] * max(1, 16 // len(values)) + [ABSENT, None, 12, True]


def _generate_record_rows(rng: _RandomDataGenerator):
    for case_id in CASE_IDS:
        for created_at in sorted({rng.time() for _ in range(rng.one([1, 1, 3]))}):
            yield building.case(
                case_id,
                member_id=f"M-{rng.randrange(40)}",
                loan_type=rng.one(LOAN_TYPES),
                loan_amount=Decimal(
                    rng.one(["0", "-5.5", "1000.123456789", "25000", "9" * 29])
                ),
                status=rng.one(CASE_STATUSES),
                created_at=created_at,
                updated_at=rng.time(),
                member_contact_email=rng.one(
                    [None] * 9 + ["", " ", "a@x.example", " A@x.example", "555"]
                ),
                member_contact_phone=rng.one([None] * 9 + ["", "555", "555 "]),
                metadata=rng.json(
                    vehicle_year=[
                        ABSENT,
                        2020,
                        -1,
                        "2021",
                        "-1",
                        "20 21",
                        2020.5,
                        2**40,
                        "9" * 12,
                        True,
                    ],
                    vehicle_make=[ABSENT, 7, {"a": 1}, *TEXTS],
                    Vehicle_Model=["x"],
                    down_payment=[
                        ABSENT,
                        5,
                        2.5,
                        1e30,
                        "-7.25",
                        "1e3",
                        "$5",
                        {"amount": 1},
                        False,
                    ],
                ),
            )
    for document_id in DOCUMENT_IDS:
        content = rng.one(CONTENTS + [document_id.encode()] * 8)
        yield building.document(
            document_id,
            case_id=rng.case_id(),
            document_type=rng.one(DOCUMENT_TYPES),
            uploaded_at=rng.time(),
            status=rng.one(
                "UPLOADED UPLOADED EXTRACTING EXTRACTED NEEDS_REVIEW FAILED"
            ),
            file_hash_sha256=(
                None if content is None else hashlib.sha256(content).hexdigest()
            ),
        )
    for number in range(220):
        yield building.field(
            f"x-{number}",
            case_id=rng.case_id(),
            document_id=rng.document_id(),
            field_name=rng.one(FIELD_NAMES),
            value=rng.one([*TEXTS, *[" al\t OAK ", "1980-02-03\n", "02/03/1980"] * 4]),
            confidence=rng.one(CONFIDENCES),
            extracted_at=rng.time(),
            is_corrected=rng.one([None, False, True]),
        )
    for number in range(40):
        for reviewed_at in sorted(
            {rng.time(BOUNDARY_TIMESTAMPS[:2]) for _ in range(2)}
        ):
            yield building.correction(
                f"corr-{number}",
                extraction_id=rng.one(["unknown", f"x-{rng.randrange(250)}"]),
                case_id=rng.one([SKEWED_CASE_ID, rng.case_id()]),
                document_id=rng.one([DOCUMENT_IDS[0], rng.document_id()]),
                field_name=rng.one(["ssn", rng.one(FIELD_NAMES)]),
                original_value=rng.one(TEXTS),
                corrected_value=rng.one(TEXTS),
                review_timestamp=reviewed_at,
            )
    for _ in range(500):
        yield building.event(
            f"{rng.getrandbits(64):x}",
            case_id=rng.case_id() if rng.random() < 0.9 else None,
            event_type=rng.one(EVENT_TYPES),
            actor=rng.one(
                [
                    "system",
                    "system",
                    "ann",
                    "Ann",
                    "",
                    "exporter-0",
                    "exporter-1",
                    "exporter-2",
                ]
            ),
            timestamp=rng.time(),
            payload=rng.json(
                status=[
                    *_with_invalid_values(*CASE_STATUSES.split()),
                    2.5,
                    [1],
                    {"a": 1},
                ],
                document_id=_with_invalid_values(rng.document_id(), "?"),
            ),
            ip_address=rng.one(
                [None, "", "192.0.2.1", "192.0.2.1", "192.0.2.1, 192.0.2.2"]
            ),
            user_agent=rng.one(TEXTS),
        )
    for number, interval_seconds in enumerate([1, 35.999999, 36]):
        for step in range(101):
            exported_at = at(
                days=-4 * number, minutes=-25, seconds=-step * interval_seconds
            )
            yield building.event(
                case_id=rng.case_id(),
                event_type="CASE_EXPORTED",
                actor=f"exporter-{number}",
                timestamp=exported_at,
            )


def _requests(rng: _RandomDataGenerator):
    def generate_correction():
        return rng.keys(
            field_name=_with_invalid_values("ssn", ""),
            corrected_value=_with_invalid_values(*TEXTS, 2.5),
            extracted_value=[ABSENT, *TEXTS],
            extraction_id=[ABSENT, None, "x-1"],
            reason=[ABSENT, *TEXTS],
        )

    body_factories = {
        "create": lambda: rng.json(
            member_id=_with_invalid_values("M-1", ""),
            loan_type=_with_invalid_values(*LOAN_TYPES),
            loan_amount=_with_invalid_values(
                5,
                -0.5,
                1e20,
                1e29,
                10**28,
                "12.50",
                "0.0000000005",
                "1e3",
                " 1",
                "",
                [1],
                "9" * 30,
            ),
            member_contact=[
                ABSENT,
                None,
                "x",
                [],
                {"email": "a@x.example"},
                {"phone": 555, "email": None},
            ],
            metadata=[
                ABSENT,
                None,
                "x",
                {},
                {"source": None},
                {"source": ""},
                {"source": "mobile"},
            ],
        ),
        "upload": lambda: None,
        "review": lambda: rng.json(
            reviewer_id=_with_invalid_values("ann", ""),
            document_id=_with_invalid_values(rng.document_id()),
            field_corrections=[
                *_with_invalid_values(rng.some(generate_correction)),
                "x",
                generate_correction(),
            ],
        ),
        "decision": lambda: rng.json(
            status=_with_invalid_values("APPROVED", "REJECTED", "approved")
        ),
    }
    for request_id in rng.sample(range(-50, 900), 360):
        route = rng.one(list(body_factories))
        yield building.request(
            request_id,
            received_at=rng.time([at(hours=1), at(hours=30)]),
            route=route,
            case_id=rng.case_id() if rng.random() < 0.9 else None,
            body=body_factories[route](),
            idempotency_key=rng.one([None, None, None, "", "a", "a", "b"]),
            document_type=rng.one([None, "unknown", "passport", "paystub"]),
            file_name=rng.one(
                [None, "", "a", "a.", ".b", "a.b.TXT", "x./../../y", "a." + "long" * 99]
            ),
            content_type=rng.one([None, "", "text/plain"]),
            content=rng.one(CONTENTS),
        )


def _generate_traffic_rows(rng: _RandomDataGenerator, records: list[TableRow]):
    document_keys = [
        (row.values["case_id"], row.values["document_id"])
        for row in records
        if "document_id" in row.values
    ]
    recent_timestamps = [
        at(seconds=-seconds) for seconds in (0, 300, 600, 18 * 3600, 18 * 3600 + 100)
    ]
    for message_id in rng.sample(range(900), 170):
        case_id, document_id = rng.one(document_keys[20:100])
        yield building.message(
            message_id,
            published_at=rng.time(recent_timestamps),
            topic=rng.one("uploaded uploaded uploaded dead_letter dead_letter other"),
            body=rng.json(
                case_id=_with_invalid_values(case_id),
                document_id=_with_invalid_values(document_id),
                gcs_uri=_with_invalid_values(
                    "gs://b/c/d\ne",
                    "gs://b/c",
                    "gs://b/",
                    "gs://b",
                    "gs://",
                    "GS://b/c",
                ),
                document_type=_with_invalid_values("passport"),
                correlation_id=_with_invalid_values("req-1"),
            ),
        )

    def generate_page_ref():
        vertices = rng.some(lambda: {"x": rng.one([None, 1]), "y": 2})
        return {"page": rng.one([None, 3]), "vertices": vertices}

    def generate_entity():
        return {
            "entity_type": rng.one([None, "ssn", "ssn", "a"]),
            "mention_text": rng.one(TEXTS),
            "confidence": rng.one(CONFIDENCES),
            "page_refs": rng.some(generate_page_ref, 2),
        }

    for call_id in rng.sample(range(900), 400):
        yield building.reply(
            call_id,
            replied_at=rng.time(recent_timestamps),
            document_id=rng.document_id(),
            outcome=rng.one("ok ok ok permanent OK" + " transient" * 9),
            page_count=rng.one([None, 0, 1, 2]),
            entities=rng.some(generate_entity),
        )
    for request_id in rng.sample(range(900), 200):
        params = {
            "case_id": rng.one([None, "", rng.case_id(), rng.case_id()]),
            "phone": rng.one([None, "", "555"]),
            "last_name": rng.one(NAMES),
            "document_id": rng.document_id(),
        }
        yield building.chat(
            request_id,
            received_at=rng.time(),
            session_id=rng.one([None, "busy", *[f"s-{rng.randrange(40)}"] * 2]),
            tag=rng.one(
                [
                    None,
                    "get_timeline",
                    "retry_extraction",
                    "escalate_to_human",
                    *["get_case_status"] * 3,
                ]
            ),
            params=params if rng.random() < 0.9 else None,
        )


def _generate_operations_rows(rng: _RandomDataGenerator):
    def generate_account():
        return {
            "account_type": "savings",
            "balance": rng.one([None, Decimal("-1.25"), Decimal("9" * 16)]),
        }

    for number in range(30):
        yield building.member(
            f"M-{number}",
            first_name=rng.one([None, "Al", "Al", " AL "]),
            last_name=rng.one(NAMES),
            date_of_birth=rng.one([None, date(1980, 2, 3), date(1980, 2, 3)]),
            ssn=rng.one([None, "", "12", "900-00-0001 "]),
            accounts=rng.some(generate_account),
        )
    for log_id in range(520):
        is_burst = log_id < 330
        yield building.log(
            log_id,
            logged_at=rng.time([at(seconds=-30)] if is_burst else BOUNDARY_TIMESTAMPS),
            service=(
                "api" if is_burst else rng.one("api worker processor processor API")
            ),
            severity=rng.one([None, "INFO", "error", "CRITICAL"]),
            http_status=rng.one([None, 200, 200, 400, 499, 500]),
            latency_ms=rng.one([None, 0, 2000, 2001, 60001, rng.randrange(999)]),
            remote_ip=rng.one([None, "192.0.2.1", "192.0.2.1"]),
            payload=rng.json(
                message=_with_invalid_values(*TEXTS),
                case_id=_with_invalid_values(rng.case_id()),
                document_id=_with_invalid_values("doc-1"),
                pageCount=_with_invalid_values(1001, 4001, -3001, "3", 2.5, 2.0),
            ),
        )
    for job_id in rng.sample(range(900), 120):
        yield building.query_history_entry(
            job_id,
            creation_time=rng.time(),
            user_email=rng.one([None, "webhook@lender.example", "ann@lender.example"]),
            total_bytes_processed=rng.one([None, 0, 10**9, 10**9 + 1, 7 * 10**12 + 1]),
            total_slot_ms=rng.one([None, 5, 6]),
            start_time=rng.one([None, rng.time(BOUNDARY_TIMESTAMPS[:2])]),
            end_time=rng.time(BOUNDARY_TIMESTAMPS[:2]),
        )


def _generate_management_rows(rng: _RandomDataGenerator):
    for _ in range(90):
        case_id = rng.one([None, rng.case_id()])
        yield building.sample(
            sampled_at=rng.time(),
            resource=rng.one("cpu cpu slots"),
            service=rng.one("api worker"),
            instance=rng.one([None, "a", "b"]),
            used=rng.one([None, -1, 0, 800, 900, 1500]),
            capacity=rng.one([None, 0, 1000, 1000, 1000]),
        )
        yield building.activity(
            started_at=rng.time(),
            activity=rng.one(
                [
                    "data_entry",
                    " Data_Entry\t",
                    "advising",
                    "underwriting",
                    "status_call",
                    "",
                ]
            ),
            case_id=case_id,
            minutes=rng.one([-1.0, 0.0, 2.5, 5.0, 480.0, 480.5]),
        )
        yield building.survey_response(
            answered_at=rng.time(),
            case_id=case_id,
            score=rng.one([None, -1, 0, 6, 7, 9, 10, 11]),
        )
        yield building.exam_check(
            exam_id=rng.randrange(30),
            topic=rng.one(TEXTS),
            passed=rng.one([None, False, True, True]),
        )


def generate_edge_case_rows(seed: int) -> list[TableRow]:
    """Generate shuffled rows for all tables, including duplicates in tables that allow them."""
    rng = _RandomDataGenerator(seed)
    records = list(_generate_record_rows(rng))
    rows = [
        *records,
        *_requests(rng),
        *_generate_traffic_rows(rng, records),
        *_generate_operations_rows(rng),
    ]
    unique_key_tables = ("member_profiles", "processor_replies", "query_history")
    rows += [
        row
        for row in rng.choices(rows, k=len(rows) // 5)
        if row.table.name not in unique_key_tables
    ]
    rng.shuffle(rows)
    management_rows = list(_generate_management_rows(rng))
    return [*rows, *management_rows, *management_rows[::7]]
