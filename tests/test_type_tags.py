import base64
import json
import re
from datetime import UTC, datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest

from docferry import StageFailure, extract_stage, load_stage, run_job
from docferry.frames import create_local_dataframe
from docferry.jobs.converting import import_tagged_export
from docferry.operators.quarantine import get_accepted_rows, get_rejected_rows
from docferry.operators.type_tags import resolve_type_tags
from tests.support import (
    assert_rows_equal,
    get_collection_path,
    get_physical_plan,
    collect_rows,
    read_table_rows,
)


def extract_documents(database, *documents):
    export_dir = get_collection_path(database.collection("export"))
    export_dir.mkdir(parents=True)
    (export_dir / "part-0.json").write_text("\n".join(map(json.dumps, documents)))
    options = database.options("export", format="json", typeTags=True)
    return run_job(database.spark, [extract_stage(options, "documents")]).frame


def load(database, query, **settings):
    database.spark.sql(query).createOrReplaceTempView("outgoing")
    options = database.options("items", format="json", typeTags=True)
    return run_job(
        database.spark,
        [load_stage("outgoing", options, **settings), extract_stage(options, "back")],
    ).frame


def test_values_are_written_with_type_tags(database):
    load(
        database,
        "SELECT 1 AS a, 2L AS b, 0.50 AS c, 1E7 AS d, DATE '1969-12-31' AS e, X'00FF' AS f, int(NULL) AS g",
    )
    (line,) = database.collection("items", "text").read().collect()
    assert json.loads(line.value) == {
        "a": {"$numberInt": "1"},
        "b": {"$numberLong": "2"},
        "c": {"$numberDecimal": "0.50"},
        "d": {"$numberDouble": "1.0E7"},
        "e": {"$date": "1969-12-31"},
        "f": {"$binary": {"base64": "AP8=", "subType": "00"}},
    }


def test_round_trip_preserves_nested_types_and_values(spark, database):
    query = """
        SELECT array(named_struct('at', TIMESTAMP '1969-12-31 23:59:59.999Z', 'n', 1), NULL) AS `a.b`,
               array(double('NaN'), double('-0.0'), double('-inf'), NULL) AS b,
               binary(repeat('long', 40)) AS c, 'plain' AS d, 7 AS key
    """
    result_df = load(database, query, partitionBy=["key"])
    assert result_df.dtypes == spark.sql(
        query
    ).dtypes and "Exchange" not in get_physical_plan(result_df)
    assert_rows_equal(result_df, collect_rows(spark.sql(query)))


def test_field_with_mixed_tags_resolves_to_widest_type(database):
    documents_df = extract_documents(
        database,
        {
            "_id": {"$oid": "0a1b" * 6},
            "n": {"$numberInt": "1"},
            "x": {"$numberLong": "2"},
        },
        {
            "_id": {"$oid": "0a1c" * 6},
            "n": {"$numberLong": str(2**63 - 1)},
            "x": {"$numberDecimal": "1E-3"},
        },
    )
    assert documents_df.dtypes == [
        ("_id", "string"),
        ("n", "bigint"),
        ("x", "decimal(38,3)"),
    ]
    assert_rows_equal(
        documents_df,
        [("0a1b" * 6, 1, Decimal(2)), ("0a1c" * 6, 2**63 - 1, Decimal("0.001"))],
    )


def test_parses_iso_and_epoch_millis_timestamps(database):
    raw_values = ["2024-03-10T02:30:00.12+01:00", 1000, {"$numberLong": "-1000"}]
    expected_parts = [
        (2024, 3, 10, 1, 30, 0, 120000),
        (1970, 1, 1, 0, 0, 1),
        (1969, 12, 31, 23, 59, 59),
    ]
    documents_df = extract_documents(
        database, {"at": None}, *({"at": {"$date": value}} for value in raw_values)
    )
    assert_rows_equal(
        documents_df,
        [(None,), *((datetime(*parts, tzinfo=UTC),) for parts in expected_parts)],
    )


def test_tagged_and_plain_numbers_share_type_and_multi_field_objects_are_not_tags(
    database,
):
    documents_df = extract_documents(
        database, {"a": {"$numberInt": "1"}, "b": {"$date": 5, "more": 1}}, {"a": 2}
    )
    assert_rows_equal(documents_df, [(1, {"$date": 5, "more": 1}), (2, None)])


def test_extract_fails_on_invalid_tagged_value(database):
    # Synthetic test data: a number that overflows its tagged type.
    with pytest.raises(StageFailure, match=r"bad \$numberInt.*3000000000"):
        extract_documents(database, {"n": {"$numberInt": "3000000000"}})


def test_round_trip_preserves_decimals_dates_and_microseconds(spark, database):
    query = """
        SELECT CAST(0.123456789012345678901234 AS decimal(38,24)) AS a, 123456789012345678901234567890 AS b,
               DATE '1969-12-31' AS c,
               array(TIMESTAMP '1969-12-31 23:59:59.999999Z', TIMESTAMP '2024-03-10 02:30:00.5Z') AS d
    """
    result_df = load(database, query)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "decimal(38,24)",
        "decimal(38,0)",
        "date",
        "array<timestamp>",
    ]
    assert_rows_equal(result_df, collect_rows(spark.sql(query)))


def resolve_bodies(spark, *bodies):
    return resolve_type_tags(
        create_local_dataframe(spark, enumerate(bodies), "id int, body string"), "body"
    )


def test_field_without_lossless_common_type_falls_back_to_raw_strings(spark):
    pairs = {
        "beyond_double": ("1.50", '{"$numberLong": "9007199254740993"}'),
        "long_decimal": ('{"$numberDecimal": "1E+30"}', '{"$numberDecimal": "1E-30"}'),
        "mixed": ('"{\\"$numberInt\\": \\"1\\"}"', "1e3"),
        "padded_decimal": (
            '{"$numberDecimal": "0E+50"}',
            f'{{"$numberDecimal": "12.5{"0" * 40}"}}',
        ),
        "within_double": ('{"$numberDouble": "-Infinity"}', "9007199254740992"),
    }
    bodies = [
        "{" + ",".join(f'"{name}": {pair[index]}' for name, pair in pairs.items()) + "}"
        for index in (0, 1)
    ]
    expected = [
        (0, "1.50", "1E+30", '{"$numberInt": "1"}', Decimal(0), float("-inf")),
        (1, "9007199254740993", "1E-30", "1e3", Decimal("12.5"), 2.0**53),
    ]
    assert_rows_equal(get_accepted_rows(resolve_bodies(spark, *bodies)), expected)


def test_invalid_rows_are_quarantined_unchanged_and_excluded_from_schema_inference(
    spark,
):
    # Synthetic test data: malformed documents and values that are invalid for their type tags.
    reason_by_body = {
        None: "empty",
        '{"n": "x"} {}': "malformed",
        '{"n": NaN}': "malformed",
        '{"$numberInt": "1"}': "not_object",
        '{"n": "x", "deep": [[{"$date": "2024-02-30T00:00:00Z"}]]}': "bad $date",
        '{"n": {"$date": "2024-02-03T00:00:00"}}': "bad $date",
        '{"n": {"$oid": "5f3a"}}': "bad $oid",
        '{"n": {"$numberLong": 5}}': "bad $numberLong",
        '{"n": {"$numberDecimal": "NaN"}}': "bad $numberDecimal",
        '{"n": {"$binary": {"base64": "?*!"}}}': "bad $binary",
    }
    marked_df = resolve_bodies(
        spark, '{"n": 1, "none": null, "empty": []}', "{}", *reason_by_body
    )
    assert_rows_equal(get_rejected_rows(marked_df).drop("id"), reason_by_body.items())
    assert_rows_equal(
        get_accepted_rows(marked_df), [(0, [], 1, None), (1, None, None, None)]
    )


def test_deeply_nested_document_does_not_fail_import(spark):
    documents_df = get_accepted_rows(
        resolve_bodies(spark, '{"a":' * 500 + '{"$numberLong": "7"}' + "}" * 500)
    )
    assert_rows_equal(
        documents_df.select(".".join("a" * 32)), [('{"a":' * 468 + '"7"' + "}" * 468,)]
    )


def test_import_treats_field_names_as_case_sensitive(spark, database, tmp_path):
    body = '{"note": "a", "Note": 1, "items": [{"SKU": 2, "sku": "b"}, null]}'
    database.collection("tagged_docs").write(
        create_local_dataframe(spark, [(1, body)], "doc_id bigint, body string")
    )
    payments_df = import_tagged_export(spark, database.folder, str(tmp_path / "target"))
    assert_rows_equal(
        payments_df.select("note", "items.sku", "amount"), [("a", ["b", None], None)]
    )


def parse_expected_payment(doc_id, body):
    """Build the expected payment row in plain Python, raising an error if the document should be quarantined."""

    def parse_timestamp(text):
        is_epoch_millis = re.fullmatch(r"-?\d+", text)
        epoch = datetime(1970, 1, 1, tzinfo=UTC)
        return (
            epoch + timedelta(milliseconds=int(text))
            if is_epoch_millis
            else datetime.fromisoformat(text)
        )

    def decode_type_tag(fields):
        parsers = {
            "$numberInt": np.int32,
            "$numberLong": np.int64,
            "$numberDecimal": Decimal,
            "$numberDouble": float,
        }
        match list(fields.items()):
            case [("$oid", text)]:
                return re.fullmatch("[0-9a-f]{24}", text)[0]
            case [("$binary", content)]:
                return base64.b64decode(content["base64"], validate=True).hex()
            case [("$date", text)]:
                return parse_timestamp(text)
            case [(tag, text)] if tag in parsers:
                parsers[tag](text)
                return text
        return fields

    def cast_value(value, dtype):
        if value is None or dtype is None:
            return value
        if isinstance(dtype, dict):
            return {
                name: cast_value(value.get(name), field_type)
                for name, field_type in dtype.items()
            }
        return (
            [cast_value(element, dtype[0]) for element in value]
            if isinstance(dtype, list)
            else dtype(value)
        )

    item_schema = {
        "sku": None,
        "quantity": int,
        "price": Decimal,
        "shipping": {"carrier": None, "sent": None},
    }
    schema = {
        "_id": None,
        "paidAt": None,
        "counter": int,
        "amount": Decimal,
        "rate": float,
    }
    schema |= {
        "reading": None,
        "reference": None,
        "receipt": None,
        "note": None,
        "items": [item_schema],
    }
    return (
        doc_id,
        *cast_value(
            json.loads(
                body, object_hook=decode_type_tag, parse_int=str, parse_float=str
            ),
            schema,
        ).values(),
    )


def test_sample_import_matches_python_reference_implementation(
    spark, sample_dir, database
):
    expected_loaded, expected_quarantined = [], []
    for row in read_table_rows(sample_dir, "tagged_docs"):
        try:
            expected_loaded.append(parse_expected_payment(**row))
        except (ArithmeticError, AttributeError, TypeError, ValueError):
            expected_quarantined.append(row)
    assert_rows_equal(
        import_tagged_export(spark, sample_dir, database.folder), expected_loaded
    )
    assert_rows_equal(
        database.read("quarantined_payments").drop("reason"), expected_quarantined
    )
    assert len(expected_loaded) > len(expected_quarantined) > 0
