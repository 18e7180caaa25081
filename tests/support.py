"""Test helpers for comparing results and inspecting query plans and data files."""

from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow.parquet as pq


def collect_rows(df):
    """Collect a DataFrame's rows as dictionaries."""
    return df.toArrow().to_pylist()


def read_table_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def comparable(value):
    """Normalize a value to a hashable form where NaN equals NaN, -0.0 differs from 0.0 and field order matters."""
    if isinstance(value, float):
        return repr(value)
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC)
    if isinstance(value, dict):
        return tuple(
            (key, comparable(field_value)) for key, field_value in value.items()
        )
    return tuple(map(comparable, value)) if isinstance(value, list | tuple) else value


def assert_rows_equal(df, expected):
    """Assert that df has exactly the expected rows (dicts or tuples), counting duplicates and ignoring row order."""
    expected, actual = list(expected), collect_rows(df)
    if expected and not isinstance(expected[0], dict):
        actual = [tuple(row.values()) for row in actual]
    actual_counts = Counter(map(comparable, actual))
    expected_counts = Counter(map(comparable, expected))
    unexpected = list(actual_counts - expected_counts)[:3]
    missing = list(expected_counts - actual_counts)[:3]
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected}\nabsent: {missing}"


def assert_matches_sql(df, sql, data_dir):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        expected = connection.sql(sql).to_arrow_table()
    assert df.columns == expected.column_names
    assert_rows_equal(df, expected.to_pylist())


def get_physical_plan(df):
    """Return the DataFrame's formatted physical plan."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def get_collection_path(collection):
    return Path(collection.path.removeprefix("file:"))


def list_data_files(collection):
    """Return the collection's data file paths, relative to its directory."""
    collection_dir = get_collection_path(collection)
    return {
        str(path.relative_to(collection_dir)) for path in collection_dir.rglob("part-*")
    }


def with_failing_task(df):
    """Append a final partition whose task raises an error, to simulate a mid-write failure."""
    failing_df = df.sparkSession.range(0, 1, 1, 1).selectExpr(
        "CAST(raise_error('disk on fire') AS string) AS broken"
    )
    return df.select("*").unionByName(failing_df, allowMissingColumns=True)
