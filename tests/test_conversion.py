import random
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from docferry import Database, DocferryError
from docferry.definition import to_struct_type, build_definition, schema_to_entries
from docferry.errors import InvalidDefinitionError
from docferry.frames import create_local_dataframe
from docferry.functions.sums import combine_partial_sums, split_for_sum
from docferry.jobs.converting import rows_to_json, stringify
from docferry.jobs.reconciling import fingerprint_rows
from docferry.operators.conversion import (
    get_valid_rows,
    convert_columns,
    get_failed_rows,
    stringify_columns,
)
from docferry.session import session_settings
from tests.brute_force import format_double
from tests.support import assert_rows_equal, get_physical_plan, collect_rows


@pytest.mark.parametrize(
    ("rule", "text", "value"),
    [
        (
            {"type": "boolean", "trueValues": ["Y", "1"], "falseValues": ["N"]},
            "1",
            True,
        ),
        (
            {"type": "boolean", "trueValues": ["Y", "1"], "falseValues": ["N"]},
            "true",
            None,
        ),
        ({"type": "integer"}, " 1", None),
        ({"type": "integer", "trim": True}, " 1", 1),
        ({"type": "decimal", "precision": 4, "scale": 2}, "99.994", Decimal("99.99")),
        ({"type": "decimal", "precision": 4, "scale": 2}, "99.995", None),
        ({"type": "decimal", "precision": 2, "scale": 2}, "0", Decimal("0.00")),
        (
            {"type": "date", "formatters": ["uuuu-MM-dd", "d MMM yyyy"]},
            "7 Mar 2024",
            date(2024, 3, 7),
        ),
        ({"type": "date", "formatters": ["dd.MM.yyyy"]}, "07x03x2024", None),
        ({"type": "time", "formatters": ["h:mm a"]}, "1:05 PM", "13:05:00"),
        (
            {"type": "time", "formatters": ["HH:mm[:ss.SSS]"]},
            "13:05:01.250",
            "13:05:01.25",
        ),
        (
            {
                "type": "timestamp",
                "formatters": ["yyyy-MM-dd 'at' HH:mm"],
                "timezoneId": "Europe/Paris",
            },
            "2024-07-01 at 12:00",
            datetime(2024, 7, 1, 10, tzinfo=UTC),
        ),
    ],
)
def test_conversion_follows_field_definition(spark, rule, text, value):
    converted_df = convert_columns(
        create_local_dataframe(spark, [(text,)], "`a.b` string"),
        build_definition([{"name": "a.b", **rule}]),
    )
    assert_rows_equal(
        converted_df.drop("raw_values"), [(value, ["a.b"] if value is None else [])]
    )


def test_failed_rows_preserve_raw_values(spark):
    raw_df = create_local_dataframe(
        spark,
        [(1, " 5", "-"), (2, " x", "7"), (3, None, "7")],
        "line int, n string, m string",
    )
    fields = [
        {
            "name": "n",
            "type": "long",
            "trim": True,
            "nullable": False,
            "metadata": {"private": True},
        },
        {"name": "m", "type": "long", "nullableValues": ["-"]},
    ]
    converted_df = convert_columns(raw_df, build_definition(fields))
    assert_rows_equal(get_valid_rows(converted_df), [(1, 5, None)])
    assert_rows_equal(
        get_failed_rows(converted_df), [(2, " x", "7", ["n"]), (3, None, "7", ["n"])]
    )
    assert converted_df.schema["n"].metadata == {"private": True}


def test_missing_declared_column_raises(spark):
    with pytest.raises(DocferryError, match="lacks the declared columns n"):
        convert_columns(
            spark.range(1), build_definition([{"name": "n", "type": "long"}])
        )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_string_round_trip_preserves_values(spark, sample_dir, ansi):
    records_df = Database(spark, sample_dir).read("typed_rows")
    patterns = ["yyyy-MM-dd HH:mm:ss"] + [
        f"yyyy-MM-dd HH:mm:ss.{'S' * digits}" for digits in range(1, 7)
    ]
    fields = [
        {**f, "formatters": patterns} if f["type"] == "timestamp" else f
        for f in schema_to_entries(records_df.schema)
    ]
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        restored_df = get_valid_rows(
            convert_columns(stringify_columns(records_df), build_definition(fields))
        )
        assert_rows_equal(restored_df, collect_rows(records_df))
    assert "Python" not in get_physical_plan(restored_df)


@given(st.lists(st.floats(allow_subnormal=False), min_size=200, max_size=200))
def test_doubles_use_shortest_representation(spark, values):
    df = create_local_dataframe(spark, [(value,) for value in values], "x double")
    assert_rows_equal(
        stringify_columns(df), [(format_double(value),) for value in values]
    )


@pytest.mark.parametrize(
    ("values", "total"),
    [
        (["9e19", "9e19", "-9e19", "1e-18"], "90000000000000000000.000000000000000001"),
        (
            ["-99999999999999999999.999999999999999999"],
            "-99999999999999999999.999999999999999999",
        ),
        (["-5000000.25", "5000000"], "-0.25"),
        (["-5000000.5", "-0.5"], "-5000001"),
        (["9e19", "1e19"], None),
        ([None], None),
    ],
)
def test_decimal_sum_handles_intermediate_overflow(spark, values, total):
    decimal_type = DecimalType(38, 18)
    df = create_local_dataframe(
        spark, [(value and Decimal(value),) for value in values], "x decimal(38, 18)"
    ).coalesce(1)
    sum_df = df.select(
        combine_partial_sums(
            *map(F.sum, split_for_sum(F.col("x"), decimal_type)), decimal_type
        )
    )
    assert_rows_equal(sum_df, [(total and Decimal(total),)])


def test_flat_schema_round_trips_and_nested_schema_is_rejected(spark, sample_dir):
    source = Database(spark, sample_dir)
    schema = source.read("typed_rows").schema
    assert to_struct_type(build_definition(schema_to_entries(schema))) == schema
    with pytest.raises(InvalidDefinitionError, match="address"):
        schema_to_entries(source.read("customer_docs").schema)


def test_invalid_definition_reports_all_errors():
    with pytest.raises(
        InvalidDefinitionError, match="field 1 has no name; field 3 has no known type"
    ):
        build_definition(
            [
                {"type": "long"},
                {"name": "a", "type": "long"},
                {"name": "b", "type": "int"},
            ]
        )


def test_doubles_use_shortest_representation_for_java_formatting_edge_cases(spark):
    rng = random.Random(1)
    values = [2.0**exponent for exponent in range(-1022, 1024)] + [
        -(10 ** rng.uniform(15, 40)) for _ in range(20_000)
    ]
    values += [
        float(f"{mantissa}e{exponent}")
        for mantissa in (1, 2, 9.999999999999999)
        for exponent in range(-307, 308)
    ]
    df = create_local_dataframe(
        spark, [(value,) for value in values], "x double"
    ).repartition(8)
    assert_rows_equal(
        stringify_columns(df), [(format_double(value),) for value in values]
    )


@pytest.mark.parametrize(
    ("job", "condition", "pushed"),
    [
        (stringify, "string_datum = 'a'", "EqualTo(string_datum,a)"),
        (rows_to_json, "record_id = 5", "EqualTo(record_id,5)"),
        (fingerprint_rows, "record_id = 5", "EqualTo(record_id,5)"),
    ],
)
def test_filter_on_serialized_rows_is_pushed_down(
    spark, sample_dir, job, condition, pushed
):
    assert pushed in get_physical_plan(job(spark, sample_dir).filter(condition))
