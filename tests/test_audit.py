import json
from datetime import UTC, datetime

import pytest

from docferry import StageFailure, extract_stage, load_stage, run_job
from docferry.definition import schema_to_entries
from docferry.frames import create_local_dataframe
from docferry.jobs.reporting import summarize_records_per_collection
from docferry.plans.audit import (
    audit_loads,
    collection_sizes,
    probe_extracts,
    stage_columns,
)
from tests.support import assert_rows_equal


@pytest.fixture
def items(spark, database):
    database.collection("items").write(
        create_local_dataframe(
            spark, [(1, "a"), (1, "a"), (None, "b")], "id int, name string"
        )
    )
    return database.options("items")


def test_probe_extracts_tolerates_only_empty_schema_failures(spark, database, items):
    probe_df = probe_extracts(
        spark, {"absent": database.options("absent"), "items": items}
    )
    assert_rows_equal(
        probe_df.drop("message"), [("absent", True, None, None), ("items", False, 2, 3)]
    )
    with pytest.raises(StageFailure, match="lack uri"):
        probe_extracts(spark, {"nowhere": {}})


def test_stage_columns_lists_output_columns(spark, items):
    reports = run_job(
        spark, [extract_stage(items, "items", name="read", persist=True)]
    ).stages
    expected = [
        ("read", 1, "id", "int", None, 3),
        ("read", 2, "name", "string", None, 3),
    ]
    assert_rows_equal(stage_columns(spark, reports), expected)


def test_loads_are_audited_after_each_stage(spark, database, items):
    target_options = database.options("copy")
    stages = [
        extract_stage(items, "items"),
        load_stage("items", target_options, name="all", partitionBy=["name"]),
        load_stage(
            "items",
            {**target_options, "idField": "id", "onMatch": "remove"},
            name="purge",
            saveMode="Append",
        ),
    ]
    expected = [
        ("all", "items", "overwrite", "name", 3, 3),
        ("purge", "items", "append", "", 0, 1),
    ]
    assert_rows_equal(audit_loads(spark, stages), expected)


def test_collection_sizes_count_duplicates_and_exclude_nulls_from_id_count(
    database, items
):
    assert_rows_equal(
        collection_sizes(database, {"items": "id"}, last="max(name)"),
        [("items", 3, 1, 2, "b")],
    )


def test_report_distinguishes_empty_and_missing_collections(spark, database, tmp_path):
    timestamp = datetime(2024, 1, 1, tzinfo=UTC)
    schema = "record_id int, customer_id int, timestamp_datum timestamp"
    records_df = create_local_dataframe(
        spark, [(1, 7, timestamp), (1, 7, timestamp), (2, None, None)], schema
    )
    database.collection("filled").write(records_df)
    database.collection("empty").write(records_df.limit(0))
    (tmp_path / "schema.json").write_text(
        json.dumps(schema_to_entries(records_df.schema))
    )
    assert_rows_equal(
        summarize_records_per_collection(
            database, ["filled", "empty", "missing"], str(tmp_path / "schema.json")
        ),
        [
            ("filled", 3, 1, timestamp, timestamp, False),
            ("empty", 0, 0, None, None, False),
            ("missing", 0, 0, None, None, True),
        ],
    )
