"""Dataset reconciliation. Row equality is defined in ``docferry.functions.digests``.

The two sides are never joined to each other. They are unioned and their digests counted in a single
aggregation, so duplicate rows are partially aggregated within each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    DataType,
    NullType,
    NumericType,
    StringType,
    TimestampType,
)

from docferry.frames import (
    column,
    with_column_computed_once,
    quoted,
    select_columns,
    union_by_name,
)
from docferry.functions.digests import RowDigests, combine_digest_halves
from docferry.functions.instants import truncate_to_milliseconds
from docferry.operators.skew import KeyFilter
from docferry.scratch import Workspace

DIGEST = "_digest"

ONE_SIDED_CONDITION = "expected_copies = 0 OR actual_copies = 0"
TOTAL_COPIES_EXPR = "expected_copies + actual_copies"

_DIGEST_HALF_COLUMNS = ("_first", "_second")
_COPY_COUNT_EXPRS = {
    "expected_copies": "count_if(_expected)",
    "actual_copies": "count_if(NOT _expected)",
}


def with_digests(*dfs: DataFrame, microseconds: bool = False) -> list[DataFrame]:
    """Add a ``DIGEST`` column that is comparable across all the given DataFrames."""
    digests = RowDigests.across([df.schema for df in dfs], microseconds)
    return [
        with_column_computed_once(df, DIGEST, digests.of_row(df.schema)) for df in dfs
    ]


def aggregate_by_digest(df: DataFrame, **measures: str) -> DataFrame:
    """Return one row per ``DIGEST``, with the named SQL aggregates for that digest appended."""
    # Grouping by string and binary columns keeps this a hash aggregation. Other types don't need to be
    # grouping keys, and grouping would normalize some of their values.
    group_keys = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, StringType | BinaryType)
    ]
    agg_exprs = {
        name: f"first({quoted(name)})" for name in df.columns if name not in group_keys
    } | measures
    if not agg_exprs:
        return df.distinct()
    aggregated_df = df.groupBy(*map(quoted, group_keys)).agg(
        *_to_aliased_columns(agg_exprs)
    )
    return select_columns(aggregated_df, [*df.columns, *measures])


def distinct_rows(frame: DataFrame) -> DataFrame:
    """Deduplicate rows. Unlike ``distinct()``, this preserves -0.0 and supports map and variant columns."""
    (hashed_df,) = with_digests(frame, microseconds=True)
    return aggregate_by_digest(hashed_df).drop(DIGEST)


def count_row_copies(
    expected: DataFrame,
    actual: DataFrame,
    by: Sequence[str] = (),
    microseconds: bool = False,
) -> DataFrame:
    """Return the ``by`` columns, ``DIGEST``, ``expected_copies`` and ``actual_copies`` for each distinct row."""
    group_keys = list(map(quoted, by))
    counts_df = (
        _union_digests(expected, actual, by, microseconds)
        .groupBy(*group_keys, *_DIGEST_HALF_COLUMNS)
        .agg(*_to_aliased_columns(_COPY_COUNT_EXPRS))
    )
    return counts_df.select(
        *group_keys,
        combine_digest_halves(*_DIGEST_HALF_COLUMNS).alias(DIGEST),
        *_COPY_COUNT_EXPRS,
    )


def compare(
    expected: DataFrame,
    actual: DataFrame,
    multiset: bool = False,
    microseconds: bool = False,
) -> DataFrame:
    """Return a single-row summary of whether two datasets contain the same rows and how many rows differ.

    ``expected_only`` and ``actual_only`` count rows with no match on the other side. With ``multiset``,
    they also count extra duplicates, so each row must occur the same number of times on both sides.
    """

    def unmatched_count_expr(count_col: str, other_count_col: str) -> str:
        return (
            f"greatest({count_col} - {other_count_col}, 0)"
            if multiset
            else f"if({other_count_col} = 0, {count_col}, 0)"
        )

    count_exprs = {
        "expected_only": unmatched_count_expr("expected_copies", "actual_copies"),
        "actual_only": unmatched_count_expr("actual_copies", "expected_copies"),
        "expected_records": "expected_copies",
        "actual_records": "actual_copies",
    }
    return (
        count_row_copies(expected, actual, microseconds=microseconds)
        .selectExpr(
            *(
                f"coalesce(sum({expr}), 0) AS {name}"
                for name, expr in count_exprs.items()
            )
        )
        .selectExpr("expected_only = 0 AND actual_only = 0 AS is_equal", "*")
    )


def datasets_equal(
    expected: DataFrame,
    actual: DataFrame,
    multiset: bool = False,
    microseconds: bool = False,
) -> bool:
    """Return the ``is_equal`` result of ``compare``. Two empty datasets are equal regardless of schema."""
    return compare(expected, actual, multiset, microseconds).first().is_equal


def verify_copy(original: DataFrame, copy: DataFrame) -> DataFrame:
    """Return a single row with ``is_equal`` and the record counts of the original and the copy.

    The check includes duplicates and uses microsecond precision. Summing the digests gives an
    order-independent checksum, so only one row per task is shuffled, and a false match is no more likely
    than a digest collision. Use ``compare`` to count the differences.
    """
    checksum_diffs = [
        f"sum(CAST({half} AS decimal(26, 0)) * if(_expected, 1Y, -1Y))"
        for half in _DIGEST_HALF_COLUMNS
    ]
    return _union_digests(original, copy, by=(), microseconds=True).selectExpr(
        " AND ".join(f"coalesce({diff}, 0) = 0" for diff in checksum_diffs)
        + " AS is_equal",
        "count_if(_expected) AS original_records",
        "count_if(NOT _expected) AS copied_records",
    )


def diff_rows(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Return all unmatched rows, including duplicates, with their ``side`` and original values.

    If the differences are small enough to broadcast, no full rows are shuffled. Otherwise, rows are
    joined to the differences on the digest, except for heavily duplicated (skewed) rows.
    """
    unmatched_filter = KeyFilter(
        count_row_copies(expected, actual),
        DIGEST,
        TOTAL_COPIES_EXPR,
        ONE_SIDED_CONDITION,
        Workspace(expected.sparkSession),
    )
    unmatched_df = unmatched_filter.inside(
        _union_sides(*with_digests(expected, actual))
    )
    return unmatched_df.selectExpr(
        "if(_expected, 'expected', 'actual') AS side", f"* EXCEPT (_expected, {DIGEST})"
    )


def diff_counts(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Return each distinct row whose counts differ, with both counts and timestamps truncated to milliseconds."""
    counts_df = aggregate_by_digest(
        _union_sides(*with_digests(expected, actual)), **_COPY_COUNT_EXPRS
    )
    mismatched_df = counts_df.filter("expected_copies != actual_copies").drop(
        "_expected", DIGEST
    )
    timestamp_cols = [
        field.name
        for field in mismatched_df.schema
        if isinstance(field.dataType, TimestampType)
    ]
    return mismatched_df.withColumns(
        {name: truncate_to_milliseconds(column(name)) for name in timestamp_cols}
    )


def diff_keys(expected: DataFrame, actual: DataFrame, key: str) -> DataFrame:
    """Return one row per ``lost``, ``added`` or ``changed`` key, ignoring differences in duplicate counts.

    ``versions`` is the number of distinct rows for the key in ``actual``. ``changed_columns`` lists the
    columns whose values vary across the key's rows, detected by comparing their min and max hashes. This
    avoids pairwise comparisons, no matter how many rows share a key.
    """
    digests = RowDigests.across([expected.schema, actual.schema])
    hash_cols = {
        name: f"_hash{i}" for i, name in enumerate(digests.names) if name != key
    }
    hashed_dfs = [
        df.select(
            column(key),
            *(
                digests.of_column(df.schema, name).alias(hash_cols[name])
                for name in hash_cols
            ),
        )
        for df in (expected, actual)
    ]
    changed_exprs = [
        F.when(F.expr(f"min({hash_col}) != max({hash_col})"), name)
        for name, hash_col in hash_cols.items()
    ]
    return (
        _union_sides(*hashed_dfs)
        .groupBy(column(key), *hash_cols.values())
        .agg(*_to_aliased_columns(_COPY_COUNT_EXPRS))
        .groupBy(column(key))
        .agg(
            F.expr(f"bool_or({ONE_SIDED_CONDITION}) AS _differs"),
            F.expr("bool_or(expected_copies > 0) AS _was_there"),
            F.expr("count_if(actual_copies > 0) AS versions"),
            F.concat_ws(",", *changed_exprs).alias("_changed"),
        )
        .filter("_differs")
        .selectExpr(
            quoted(key),
            "CASE WHEN versions = 0 THEN 'lost' WHEN _was_there THEN 'changed' ELSE 'added' END AS status",
            "versions",
            "if(versions > 0 AND _was_there, _changed, NULL) AS changed_columns",
        )
    )


def _to_aliased_columns(expressions: dict[str, str]) -> list[Column]:
    return [F.expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()]


def _union_digests(
    expected: DataFrame, actual: DataFrame, by: Sequence[str], microseconds: bool
) -> DataFrame:
    """Union both sides, projecting each row to its ``by`` columns and two digest halves."""
    digests = RowDigests.across([expected.schema, actual.schema], microseconds)
    hashed_dfs = [
        df.selectExpr(*map(quoted, by), *digests.halves(df.schema))
        for df in (expected, actual)
    ]
    return _union_sides(*(df.toDF(*by, *_DIGEST_HALF_COLUMNS) for df in hashed_dfs))


def _union_sides(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Union both sides with an ``_expected`` flag, casting columns with incompatible types to string."""
    common_cols = set(expected.columns) & set(actual.columns)
    conflicting_cols = [
        name
        for name in common_cols
        if _types_conflict(expected.schema[name].dataType, actual.schema[name].dataType)
    ]
    string_casts = {name: column(name).cast("string") for name in conflicting_cols}
    return union_by_name(
        df.withColumns({**string_casts, "_expected": F.lit(is_expected)})
        for df, is_expected in ((expected, True), (actual, False))
    )


def _types_conflict(left: DataType, right: DataType) -> bool:
    both_numeric = isinstance(left, NumericType) and isinstance(right, NumericType)
    return (
        type(left) is not type(right)
        and not both_numeric
        and NullType() not in (left, right)
    )
