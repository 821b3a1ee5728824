"""Tests that shuffles of wide columns are minimized without changing the results for edge-case rows."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from caseflow import Warehouse
from caseflow.jobs.corrections import create_current_fields_view
from caseflow.operators.extraction import (
    RetryPolicy,
    get_last_attempts,
    build_new_field_rows,
    with_extraction_results,
)
from caseflow.operators.keyed import BROADCAST_LIMIT_SETTING
from caseflow.plans.extraction import extraction_field_rows, extraction_worker_stream
from caseflow.sources.tables import DOCUMENTS, FIELDS, REPLIES
from caseflow.streaming.worker import QUEUE
from tests.building import (
    announcement,
    at,
    chat,
    correction,
    document,
    entities,
    field,
    message,
    reply,
    create_session_with_settings,
)
from tests.comparing import collect_sorted_values

NON_ADAPTIVE_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
NO_BROADCAST_SETTINGS = {**NON_ADAPTIVE_SETTINGS, BROADCAST_LIMIT_SETTING: "0"}


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Execute ``df`` and count the records written by shuffles that include ``column``. Requires a non-AQE plan."""

    def count_shuffle_records(node) -> int:
        shuffles_column = (
            node.nodeName() == "Exchange" and column in node.schema().fieldNames()
        )
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if shuffles_column
            else 0
        )
        children = node.children()
        return records_written + sum(
            count_shuffle_records(children.apply(index))
            for index in range(children.size())
        )

    df.collect()
    return count_shuffle_records(df._jdf.queryExecution().executedPlan())


class MeteredWarehouse(Warehouse):
    """Warehouse that records `count_shuffled_rows` on the first write to each table in ``watched``.

    ``watched`` maps each table name to the column to measure.
    """

    def __init__(self, spark: SparkSession, base: str, watched_columns: dict[str, str]):
        super().__init__(spark, base=base)
        self.watched, self.shuffled = watched_columns, {}

    def append(self, table, df):
        super().append(table, self._metered(table.name, df))

    def update(self, table, df):
        super().update(table, self._metered(table.name, df))

    def save(self, name, df):
        return super().save(name, self._metered(name, df))

    def _metered(self, table_name: str, df: DataFrame) -> DataFrame:
        if table_name in self.watched and table_name not in self.shuffled:
            self.shuffled[table_name] = count_shuffled_rows(
                df, self.watched[table_name]
            )
        return df


def test_current_fields_view_shuffles_each_value_once(spark, given):
    base = given(*[field() for _ in range(10)], correction()).base
    view_df = create_current_fields_view(
        Warehouse(create_session_with_settings(spark, NON_ADAPTIVE_SETTINGS), base=base)
    )
    assert count_shuffled_rows(view_df, "value") == 10


def test_current_fields_view_preserves_distinct_fields_with_null_keys_or_duplicate_ids(
    spark, given
):
    # Synthetic rows that deliberately violate table constraints.
    base = given(
        document("again"),
        chat(
            tag="retry_extraction",
            params={"document_id": "again"},
            received_at=at(hours=-3),
        ),
        reply(document_id="again", entities=entities(0.5)),
        *[field("copied", value=None, confidence=None, field_name="other")] * 2,
        *[
            field("clashing", value=value, field_name=field_name)
            for value, field_name in (("a", "name"), ("b", "other"))
        ],
        *[
            field("shared", document_id=document_id, field_name=None)
            for document_id in ("again", "D1", None)
        ],
        *[
            field(extraction_id=None, document_id=document_id)
            for document_id in ("again", "D1", "D1")
        ],
        field("replaced", document_id="again", case_id=None),
        *[correction("twice", corrected_value="by name")] * 2,
        correction(
            extraction_id="shared", document_id="elsewhere", corrected_value="by id"
        ),
        correction(document_id="again", field_name="field_0", corrected_value="new"),
        correction(
            document_id=None,
            field_name=None,
            corrected_value="fits nothing",
            review_timestamp=at(),
        ),
    ).base
    view_df = create_current_fields_view(Warehouse(spark.newSession(), base=base))
    assert collect_sorted_values(
        view_df, "document_id", "field_ref", "version", "original_value", "value"
    ) == [
        (None, "shared", 1, "x", "by id"),
        ("D1", None, 1, "x", "x"),
        ("D1", "clashing", 1, "a", "by name"),
        ("D1", "clashing", 1, "b", "by name"),
        ("D1", "copied", 1, None, None),
        ("D1", "shared", 1, "x", "by id"),
        ("again", "0", 2, "x", "new"),
    ]


def test_worker_join_shuffles_each_message_and_document_once(spark, given):
    rows = [
        row
        for document_id in "ABC"
        for row in (
            announcement(document_id),
            document(document_id),
            reply(document_id=document_id),
        )
    ]
    watched_columns = {QUEUE.name: "body", DOCUMENTS.name: "gcs_uri"}
    warehouse = MeteredWarehouse(
        create_session_with_settings(spark, NON_ADAPTIVE_SETTINGS),
        given(*rows, field()).base,
        watched_columns,
    )
    extraction_worker_stream(warehouse.spark, warehouse)
    # Messages are shuffled only inside the aggregate that selects the first one per document, so "body" counts 0.
    assert warehouse.shuffled == {QUEUE.name: 0, DOCUMENTS.name: 3}


def test_extraction_results_shuffle_entities_once(spark, given):
    rows = [
        row
        for document_id in "ABC"
        for row in (
            document(document_id),
            reply(document_id=document_id, entities=entities(0.9)),
        )
    ]
    warehouse = Warehouse(
        create_session_with_settings(spark, NON_ADAPTIVE_SETTINGS),
        base=given(*rows).base,
    )
    documents_df = warehouse.read(DOCUMENTS).withColumn(
        "replies_from", lit(None).cast("timestamp")
    )
    last_attempts_df = get_last_attempts(
        documents_df, warehouse.read(REPLIES).drop("entities"), RetryPolicy()
    )
    assert (
        count_shuffled_rows(
            with_extraction_results(
                documents_df, last_attempts_df, warehouse.read(REPLIES)
            ),
            "entities",
        )
        == 3
    )


@pytest.mark.parametrize("job", [extraction_worker_stream, extraction_field_rows])
def test_existence_check_does_not_shuffle_values_of_large_field_batches(
    spark, given, job
):
    base = given(
        document("D1"),
        announcement("D1"),
        reply(entities=entities(0.9, 0.8)),
        field(document_id="D2"),
    ).base
    warehouse = MeteredWarehouse(
        create_session_with_settings(spark, NO_BROADCAST_SETTINGS),
        base,
        {FIELDS.name: "value"},
    )
    job(warehouse.spark, warehouse)
    assert warehouse.shuffled == {FIELDS.name: 0}
    assert collect_sorted_values(warehouse.read(FIELDS), "document_id") == [
        "D1",
        "D1",
        "D2",
    ]


@pytest.mark.parametrize(
    "offered",
    [[], ["new"], ["stored"], ["new", "stored"], [None, "new", "new"]],
    ids=str,
)
def test_likely_new_hint_still_excludes_existing_rows(spark, given, offered):
    session = create_session_with_settings(spark, NO_BROADCAST_SETTINGS)
    warehouse = Warehouse(
        session,
        base=given(field("stored"), field("stored"), field(extraction_id=None)).base,
    )
    incoming_df = Warehouse(
        session,
        base=given(
            *[field(extraction_id=extraction_id) for extraction_id in offered]
        ).base,
    ).read(FIELDS)
    new_rows_df = warehouse.absent(FIELDS, incoming_df, likely_new=True)
    assert collect_sorted_values(new_rows_df, "extraction_id") == [
        extraction_id for extraction_id in offered if extraction_id != "stored"
    ]


def test_worker_handles_duplicates_null_keys_and_documents_shared_across_cases(
    as_if_huge, given
):
    # Synthetic rows that deliberately violate table constraints.
    base = given(
        *[document("D1"), announcement("D1"), field(case_id="C3")] * 2,
        *[announcement("D1", case_id) for case_id in ("C2", "C3")],
        *[announcement(document_id) for document_id in ("blank", "unanswered")],
        message(body=None),
        field(case_id=None, document_id="blank"),
        reply(entities=entities(0.9)),
        reply(document_id="blank", entities=None),
        reply(document_id=None, entities=entities(0.1)),
    ).base
    warehouse = Warehouse(as_if_huge, base=base)
    results_df = extraction_worker_stream(as_if_huge, warehouse)
    assert collect_sorted_values(
        results_df, "case_id", "document_id", "result", "attempts", "fields_extracted"
    ) == [
        ("C1", "D1", "EXTRACTED", 1, 1),
        ("C1", "blank", "NEEDS_REVIEW", 1, 0),
        ("C1", "unanswered", "EXTRACTING", 0, None),
        ("C2", "D1", "EXTRACTED", 1, 1),
        ("C3", "D1", "SKIPPED", 0, None),
    ]
    assert collect_sorted_values(
        warehouse.read(FIELDS).filter("field_name = 'field_0'"), "case_id"
    ) == ["C1", "C2"]
    assert collect_sorted_values(warehouse.read(DOCUMENTS), "status") == ["EXTRACTED"]


def test_only_unprocessed_documents_are_shuffled_twice(spark, given):
    base = given(
        *map(document, "ABCD"),
        *[field(document_id=document_id) for document_id in "ABC"],
    ).base
    warehouse = Warehouse(
        create_session_with_settings(spark, NON_ADAPTIVE_SETTINGS), base=base
    )
    assert (
        count_shuffled_rows(
            build_new_field_rows(*map(warehouse.read, (REPLIES, DOCUMENTS, FIELDS))),
            "document_type",
        )
        == 4 + 1
    )


def test_extraction_field_rows_handles_duplicates_null_keys_and_reruns(
    as_if_huge, given
):
    # Synthetic rows that deliberately violate table constraints.
    base = given(
        *[document("copied"), document("done"), field(document_id="done")] * 2,
        *[document("shared", case_id=case_id) for case_id in ("C1", "C2", "C3")],
        field(document_id="shared"),
        document("caseless", case_id=None, document_type=None),
        field(document_id="caseless", case_id=None),
        document("blank"),
        document(document_id=None),
        *[
            reply(document_id=document_id, entities=entities(0.9))
            for document_id in ("copied", "done", "shared", "caseless", None)
        ],
        reply(document_id="blank", entities=None),
    ).base
    warehouse = Warehouse(as_if_huge, base=base)
    assert collect_sorted_values(
        extraction_field_rows(as_if_huge, warehouse),
        "document_id",
        "case_id",
        "processor",
    ) == [
        ("caseless", None, "form"),
        ("copied", "C1", "identity"),
        ("shared", "C2", "identity"),
        ("shared", "C3", "identity"),
    ]
    extraction_field_rows(as_if_huge, warehouse)
    assert warehouse.read(FIELDS).filter("field_name = 'field_0'").count() == 4
