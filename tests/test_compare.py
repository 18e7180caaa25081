from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from docferry.frames import create_local_dataframe
from docferry.operators.compare import (
    compare,
    datasets_equal,
    diff_counts,
    diff_keys,
    diff_rows,
    distinct_rows,
    verify_copy,
)
from tests.support import assert_rows_equal, comparable, get_physical_plan

SCHEMA = "id bigint, ratio double, `the.text` string"
ROWS = st.lists(
    st.tuples(
        st.sampled_from([None, 1, 2]),
        st.sampled_from([None, 0.0, -0.0, float("nan")]),
        st.sampled_from([None, "", "null"]),
    ),
    max_size=25,
)


@given(expected=ROWS, actual=ROWS)
def test_comparisons_match_python_reference(spark, expected, actual):
    expected_df = create_local_dataframe(spark, expected, SCHEMA)
    actual_df = create_local_dataframe(spark, actual, SCHEMA)
    expected_counts = Counter(map(comparable, expected))
    actual_counts = Counter(map(comparable, actual))
    rows_by_key = {comparable(row): row for row in expected + actual}

    missing = [
        ("expected", *row) for row in expected if comparable(row) not in actual_counts
    ]
    added = [
        ("actual", *row) for row in actual if comparable(row) not in expected_counts
    ]
    assert_rows_equal(diff_rows(expected_df, actual_df), missing + added)
    assert_rows_equal(
        compare(expected_df, actual_df),
        [(not missing + added, len(missing), len(added), len(expected), len(actual))],
    )
    count_mismatches = [
        (*row, expected_counts[key], actual_counts[key])
        for key, row in rows_by_key.items()
        if expected_counts[key] != actual_counts[key]
    ]
    assert_rows_equal(diff_counts(expected_df, actual_df), count_mismatches)
    assert datasets_equal(expected_df, actual_df, multiset=True) == (
        expected_counts == actual_counts
    )
    assert_rows_equal(
        verify_copy(expected_df, actual_df),
        [(expected_counts == actual_counts, len(expected), len(actual))],
    )
    assert (
        verify_copy(expected_df, create_local_dataframe(spark, expected[::-1], SCHEMA))
        .first()
        .is_equal
    )
    assert_rows_equal(
        distinct_rows(expected_df), [rows_by_key[key] for key in expected_counts]
    )


@pytest.mark.parametrize(
    ("expected", "actual", "as_sets", "exactly"),
    [
        ("1 AS a, 'x' AS b", "'x' AS b, 1L AS a", True, True),
        ("1 AS a, NULL AS b", "1 AS a", True, True),
        (
            "explode(array(1, 1, 1)) AS a",
            "explode(array(1, 1, 1, 1)) AS a",
            True,
            False,
        ),
        (
            "TIMESTAMP '2024-01-01 00:00:00.0019' AS a",
            "TIMESTAMP '2024-01-01 00:00:00.001' AS a",
            True,
            False,
        ),
        ("1 AS a WHERE false", "'x' AS b WHERE false", True, True),
        (
            "TIMESTAMP_NTZ '2024-01-01 00:00:00.0019' AS a",
            "TIMESTAMP_NTZ '2024-01-01 00:00:00.001' AS a",
            True,
            False,
        ),
        (
            "array(TIMESTAMP '2024-01-01 00:00:00.0019') a",
            "array(TIMESTAMP '2024-01-01 00:00:00.001') a",
            True,
            False,
        ),
        (
            "DATE '2024-01-01' AS a, array(1) AS b",
            "'2024-01-01' AS a, array(1L) AS b",
            True,
            True,
        ),
        (
            "map(1, 2) AS a, parse_json('[1]') AS b",
            "map(1, 2) AS a, parse_json('[1]') AS b",
            True,
            True,
        ),
        ("map(1, 2) AS a", "map(1, 3) AS a", False, False),
        ("1 AS a, NULL AS b", "NULL AS a, 1 AS b", False, False),
        ("1 AS a, int(NULL) AS b", "int(NULL) AS a, 1 AS b", False, False),
        ("'ab' AS a, '' AS b", "'a' AS a, 'b' AS b", False, False),
        (
            "array(array(1), array(2)) AS element",
            "array(array(1, 2), array()) AS element",
            False,
            False,
        ),
        (
            "array(struct(0D AS x)) AS a",
            "array(struct(double('-0.0') AS x)) AS a",
            False,
            False,
        ),
        ("1 AS a", "'1' AS a", False, False),
        ("array(1, NULL) AS a", "array(NULL, 1) AS a", False, False),
        ("named_struct('x', int(NULL)) AS a", "NULL AS a", False, False),
    ],
)
def test_set_and_exact_equality_semantics(spark, expected, actual, as_sets, exactly):
    expected_df = spark.sql(f"SELECT {expected}")
    actual_df = spark.sql(f"SELECT {actual}")
    assert datasets_equal(expected_df, actual_df) == as_sets
    assert (
        datasets_equal(expected_df, actual_df, multiset=True, microseconds=True)
        == exactly
    )
    assert verify_copy(expected_df, actual_df).first().is_equal == exactly


def test_diff_rows_casts_incompatible_types_to_string(spark):
    diff_df = diff_rows(spark.sql("SELECT 1 AS a"), spark.sql("SELECT 'one' AS a"))
    assert_rows_equal(diff_df, [("expected", "1"), ("actual", "one")])


def test_diff_keys_reports_changed_columns_for_nested_and_duplicate_rows(spark):
    schema = "id int, tags array<int>, ratio double, note string"
    unchanged_row = (2, [], 0.0, None)
    expected = [
        (1, [1, None], 0.0, "a"),
        unchanged_row,
        unchanged_row,
        (3, None, 1.0, ""),
        (None, None, 1.0, ""),
    ]
    actual = [
        (1, [None, 1], 0.0, "a"),
        (1, [1, None], -0.0, "a"),
        unchanged_row,
        (4, [], 1.0, ""),
        (None, None, 1.0, None),
    ]
    assert_rows_equal(
        diff_keys(
            create_local_dataframe(spark, expected, schema),
            create_local_dataframe(spark, actual, schema),
            "id",
        ),
        [
            (1, "changed", 2, "ratio,tags"),
            (3, "lost", 0, None),
            (4, "added", 1, None),
            (None, "changed", 1, "note"),
        ],
    )


def test_comparison_plans_contain_no_joins(spark):
    assert "Join" not in get_physical_plan(compare(spark.range(5), spark.range(6)))
    assert "Join" not in get_physical_plan(
        diff_keys(spark.range(5), spark.range(6), "id")
    )


def test_verify_copy_detects_swapped_values_without_shuffling_rows(spark):
    result_df = verify_copy(
        spark.range(2).selectExpr("id", "id AS n"),
        spark.range(2).selectExpr("id", "1 - id AS n"),
    )
    assert (
        "hashpartitioning" not in get_physical_plan(result_df)
        and not result_df.first().is_equal
    )
