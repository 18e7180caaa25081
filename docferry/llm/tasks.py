"""Helpers for running vectorised text processing in Spark tasks, in size-bounded chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from docferry.workers import ship_library_with_tasks

# Intermediate arrays are tens of times larger than the input text. A text over this size starts its own chunk.
CHUNK_BYTES = 2**19

Columns = Mapping[str, Any]


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return slices that split a text column at row boundaries into chunks of about ``chunk_bytes``."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(ends // chunk_bytes)) + 1).tolist(),
        len(texts),
    ]
    return [
        slice(start, stop)
        for start, stop in zip(boundaries, boundaries[1:], strict=False)
        if start < stop
    ]


def make_text_udf(
    func: Callable[[pa.Array], Columns], schema_ddl: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that maps text to a struct. ``func`` returns the schema's columns for a chunk of texts."""
    ship_library_with_tasks()
    spark_type = StructType.fromDDL(schema_ddl)
    schema = to_arrow_schema(spark_type)

    def process_texts(texts: pa.Array) -> pa.Array:
        batches = [
            _to_record_batch(func(texts[chunk]), schema)
            for chunk in chunk_slices(texts)
        ]
        return pa.concat_batches(
            batches or [pa.RecordBatch.from_pylist([], schema)]
        ).to_struct_array()

    return F.arrow_udf(process_texts, spark_type)


def expand_struct(struct: Column) -> Column:
    """Expand an expensive struct into columns, evaluating it once even if a downstream filter uses several fields."""
    return F.inline(F.array(struct))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches and return the resulting rows."""
    ship_library_with_tasks()
    spark_type = StructType.fromDDL(schema_ddl)
    schema = to_arrow_schema(spark_type)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (_to_record_batch(columns, schema) for columns in func(batches))

    return df.mapInArrow(process_partition, spark_type)


def text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks by the byte size of their ``text`` column, preserving row order."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in chunk_slices(batch["text"], chunk_bytes)
    )


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [_to_arrow_array(columns[field.name], field.type) for field in schema],
        schema=schema,
    )


def _to_arrow_array(values: Any, data_type: pa.DataType) -> pa.Array:
    if isinstance(values, np.ndarray) and values.dtype == np.uint64:
        values = values.view(np.int64)
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )
