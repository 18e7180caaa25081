"""Schema inference, conformance checks and drift detection for schemaless documents.

Each job scans the documents once and partially aggregates within each task, so only per-field counts are shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docferry.frames import column
from docferry.operators.documents import count_field_kinds, get_parsable_rows
from docferry.plan_facts import repartition_small_scan
from docferry.scratch import materialize
from docferry.strict_json import decode_any_size, strict_decoder
from docferry.workers import ship_library_with_tasks

_KIND_BITS = {int: 1, float: 2, bool: 4, dict: 8, list: 16, str: 32}

# Maps the bitmask of JSON types seen at a path to its merged type. Any other combination falls back to string.
_MERGED_TYPE_EXPR = "decode(kinds, 1, 'bigint', 2, 'double', 3, 'double', 4, 'boolean', 8, 'struct', 16, 'array', 'string')"

_PATH_COUNTS_SCHEMA = pa.schema(
    [("path", pa.list_(pa.string())), ("kinds", pa.int32()), ("documents", pa.int64())]
)

# The JSON types accepted by each declared type.
_CONFORMS_EXPR = """
    CASE
        WHEN declared_type = 'boolean' THEN kind = 'boolean'
        WHEN declared_type IN ('integer', 'long') THEN kind = 'integer'
        WHEN declared_type IN ('decimal', 'double') THEN kind IN ('integer', 'double')
        WHEN declared_type IN ('string', 'date', 'time', 'timestamp') THEN kind = 'string'
    END
"""


def infer_merged_schema(export_df: DataFrame, json_col: str) -> DataFrame:
    """Return each ``field_path`` at any depth, its merged ``field_type`` and its non-null ``documents`` count.

    Paths have the form ``warnings/[]/code``. Descendants of a path with conflicting types are omitted. The
    schema is represented as rows throughout, so it scales to any number of distinct field names.
    """
    ship_library_with_tasks()
    agg_exprs = [
        F.bit_or("kinds").alias("kinds"),
        F.sum("documents").alias("documents"),
    ]
    # Spark expressions cannot recurse to arbitrary depth, so traverse each batch of documents in Python.
    partial_counts_df = repartition_small_scan(
        export_df.select(column(json_col))
    ).mapInArrow(_count_paths, "path array<string>, kinds int, documents bigint")
    counts_df = materialize(partial_counts_df.groupBy("path").agg(*agg_exprs))
    if not counts_df.filter("path IS NULL").isEmpty():
        # An input exceeded the recursion limit. If it is a document, this raises an error identifying its row.
        get_parsable_rows(export_df, json_col).count()
    paths_df = counts_df.filter("path IS NOT NULL")
    conflicts_df = paths_df.filter(
        f"{_MERGED_TYPE_EXPR} = 'string' AND bit_count(kinds) > 1"
    ).selectExpr("path AS ancestor")
    ancestors_df = paths_df.selectExpr(
        "path", "explode(transform(path, (name, i) -> slice(path, 1, i))) AS ancestor"
    )
    return (
        paths_df.join(
            ancestors_df.join(conflicts_df, "ancestor", "left_semi"),
            "path",
            "left_anti",
        )
        .groupBy(F.array_join("path", "/").alias("field_path"))
        .agg(*agg_exprs)
        .selectExpr("field_path", f"{_MERGED_TYPE_EXPR} AS field_type", "documents")
    )


def sample_field_coverage(
    export_df: DataFrame, json_col: str, fraction: float, seed: int = 0
) -> DataFrame:
    """Return each top-level ``field_name`` in a random sample with its non-null rate (``doc_share``).

    Only sampled rows are parsed. If the sample has no populated fields, as can happen with a small
    collection, the full dataset is used instead.
    """
    for input_df in (export_df.sample(fraction, seed), export_df):
        counts_df = materialize(count_field_kinds(input_df, json_col))
        document_count, non_null_count = counts_df.selectExpr(
            "sum(first_fields)", "count(kind)"
        ).first()
        if non_null_count:
            break
    coverage_expr = (F.sum("documents") / F.lit(document_count or 1)).alias("doc_share")
    return counts_df.filter("kind IS NOT NULL").groupBy("field_name").agg(coverage_expr)


def check_schema_conformance(
    export_df: DataFrame, json_col: str, schema_df: DataFrame
) -> DataFrame:
    """Count the documents where each declared or observed top-level field is missing, matching or mismatching.

    ``schema_df`` is a schema view and does not have to be valid. For duplicate field names, the first row is used.
    """
    counts_df = materialize(count_field_kinds(export_df, json_col))
    document_count = counts_df.selectExpr("coalesce(sum(first_fields), 0)").scalar()
    declared_df = (
        schema_df.filter("field_name IS NOT NULL")
        .groupBy("field_name")
        .agg(
            F.min_by("field_type", "field_no").alias("declared_type"),
            F.lit(True).alias("declared"),
        )
    )
    return (
        counts_df.filter("field_name IS NOT NULL")
        .join(declared_df, "field_name", "full")
        .groupBy(
            "field_name", F.expr("declared IS NOT NULL AS is_declared"), "declared_type"
        )
        .agg(
            F.expr("sum(if(kind IS NULL, 0, documents)) AS filled"),
            F.expr(f"sum(if({_CONFORMS_EXPR}, documents, 0)) AS matching"),
        )
        .withColumn("missing", document_count - F.col("filled"))
        .selectExpr(
            "field_name",
            "is_declared",
            "declared_type",
            "missing",
            "matching",
            "filled - matching AS mismatching",
        )
    )


def detect_schema_drift(
    export_df: DataFrame, json_col: str, period_col: str
) -> DataFrame:
    """Return the top-level fields added, removed or retyped between consecutive periods that have documents.

    ``period_col`` names an orderable, low-cardinality column, such as month. Rows where it is null are ignored.
    """
    counts_df = materialize(
        count_field_kinds(export_df, json_col, by=[period_col]).withColumnRenamed(
            period_col, "period"
        )
    )
    periods = (
        counts_df.filter("first_fields > 0")
        .select(F.sort_array(F.collect_set("period")))
        .scalar()
    )
    kinds_template = (
        "nullif(array_join(sort_array(collect_set(if({}, kind, NULL))), ','), '')"
    )
    drift_expr = "CASE WHEN old_kinds IS NULL THEN 'added' WHEN new_kinds IS NULL THEN 'removed' ELSE 'retyped' END"
    # Explode each count into two rows: the new state for its own period and the old state for the next.
    return (
        counts_df.filter("kind IS NOT NULL")
        .withColumn("periods", periods)
        .selectExpr("*", "explode(array(false, true)) AS is_old")
        .withColumn(
            "place", F.expr("int(array_position(periods, period)) + int(is_old)")
        )
        .filter("place BETWEEN 2 AND size(periods)")
        .groupBy(F.expr("element_at(periods, place) AS period"), "field_name")
        .agg(
            F.expr(kinds_template.format("is_old")).alias("old_kinds"),
            F.expr(kinds_template.format("NOT is_old")).alias("new_kinds"),
            F.expr("sum(if(is_old, 0, documents)) AS documents"),
        )
        .filter("old_kinds IS DISTINCT FROM new_kinds")
        .selectExpr(
            "period",
            "field_name",
            "old_kinds",
            "new_kinds",
            f"{drift_expr} AS drift",
            "documents",
        )
        .withColumnRenamed("period", period_col)
    )


class _PathCount:
    """Trie node with per-batch statistics for a path. Traversal is iterative to avoid the recursion limit."""

    __slots__ = ("below", "documents", "kinds", "last_document")

    def __init__(self) -> None:
        self.below: dict[str, _PathCount] = defaultdict(_PathCount)
        self.kinds = self.documents = 0
        self.last_document = -1

    def add(self, document: dict[str, Any], document_index: int) -> None:
        queue = [(self.below, document.items())]
        for children, entries in queue:
            for name, value in entries:
                node = children[name]
                if value is None:
                    continue
                if node.last_document != document_index:
                    node.last_document = document_index
                    node.documents += 1
                value_type = type(value)
                node.kinds |= _KIND_BITS[value_type]
                if value_type is dict:
                    queue.append((node.below, value.items()))
                elif value_type is list:
                    queue.append((node.below, zip(repeat("[]"), value)))

    def rows(self) -> Iterator[dict[str, Any]]:
        queue = [([], self)]
        for parent_path, node in queue:
            for name, child in node.below.items():
                path = [*parent_path, name.encode("utf-8", "replace")]
                queue.append((path, child))
                yield {"path": path, "kinds": child.kinds, "documents": child.documents}


def _count_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    decoder = strict_decoder()
    for batch in batches:
        root = _PathCount()
        for document_index, text in enumerate(batch.column(0).to_pylist()):
            try:
                if isinstance(document := decode_any_size(text, decoder), dict):
                    root.add(document, document_index)
            except RecursionError:
                yield pa.RecordBatch.from_pylist([{"path": None}], _PATH_COUNTS_SCHEMA)
        yield pa.RecordBatch.from_pylist(list(root.rows()), _PATH_COUNTS_SCHEMA)
