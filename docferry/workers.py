"""Helpers for running the library's Python functions on Spark executors."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType


def ship_library_with_tasks() -> None:
    """Pickle the library functions that tasks call by value, so executors do not need the library installed."""
    cloudpickle.register_pickle_by_value(sys.modules[__package__])


def flat_map_text(
    func: Callable[[str | None], Iterable[Sequence[Any]]],
    text_col: Column,
    schema_ddl: str,
) -> Column:
    """Return a generator column of the rows that ``func`` produces for each string, using an Arrow UDF."""
    ship_library_with_tasks()
    spark_type = ArrayType(StructType.fromDDL(schema_ddl))
    arrow_type = to_arrow_type(spark_type)

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                [tuple(map(_replace_lone_surrogates, row)) for row in func(text)]
                for text in texts.to_pylist()
            ],
            arrow_type,
        )

    return F.inline(F.arrow_udf(process_batch, spark_type)(text_col))


def _replace_lone_surrogates(value: Any) -> Any:
    """Encode strings as UTF-8, replacing lone surrogates (valid in JSON but not UTF-8) with '?', as Spark does."""
    return value.encode("utf-8", "replace") if isinstance(value, str) else value
