"""Load a view's valid rows and quarantine its invalid rows in a single pass.

Two filtered loads would validate every row twice, and an intermediate table between validation and loading would
write every row twice. Instead, each task writes accepted and rejected rows to separate staging folders. The accepted
folder is committed as the collection without a rewrite, and only the few rejected rows are read again.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docferry.errors import DocferryError, StreamingNotSupportedError
from docferry.operators.views import read_view, refresh_views
from docferry.plans.context import RunContext
from docferry.session import is_case_sensitive
from docferry.sources.collection import Collection
from docferry.sources.database import open_folder, open_sibling
from docferry.sources.folder import FolderCollection
from docferry.sources.partitioning import Partitioning
from docferry.sources.shape import CollectionSchema

# Marker column for rejected rows. It holds the record to quarantine, and is null for accepted rows.
REJECTION = "_rejection"

_IS_BAD = "_is_bad"


def mark_rejections(
    df: DataFrame, is_invalid: Column, *quarantine_columns: Column | str
) -> DataFrame:
    """Mark each invalid row with a struct of the columns to write to the quarantine."""
    return df.withColumn(REJECTION, F.when(is_invalid, F.struct(*quarantine_columns)))


def get_accepted_rows(marked_df: DataFrame) -> DataFrame:
    """Return the accepted rows of a marked DataFrame."""
    return marked_df.filter(f"{REJECTION} IS NULL").drop(REJECTION)


def get_rejected_rows(marked_df: DataFrame) -> DataFrame:
    """Return the rejected rows of a marked DataFrame in the quarantine schema."""
    return marked_df.filter(f"{REJECTION} IS NOT NULL").select(f"{REJECTION}.*")


def write_with_quarantine(
    marked_df: DataFrame, target: FolderCollection, quarantine: Collection
) -> tuple[int | None, int | None]:
    """Overwrite ``target`` with accepted rows and ``quarantine`` with rejected rows, and return both counts.

    The quarantine is written first, so the target is never committed before its rejected rows are recorded.
    """
    if target.files.is_schemaless:
        raise DocferryError(
            "A load with a quarantine needs a target in a format that keeps types."
        )
    flagged_df = marked_df.withColumn(_IS_BAD, F.expr(f"{REJECTION} IS NOT NULL"))
    staging_schema = CollectionSchema(StructType(), (_IS_BAD,)).widened(
        flagged_df.schema, is_case_sensitive(target.spark)
    )
    with target.staged_write() as staged:
        total_count = target.files.write(
            flagged_df, staged.folder, staging_schema, Partitioning(shuffle=False)
        )
        accepted_path = f"{staged.folder}/{_IS_BAD}=false"
        rejected_path = f"{staged.folder}/{_IS_BAD}=true"
        for folder in (accepted_path, rejected_path):
            target.storage.make_folder(folder)
        rejected_count = quarantine.write(
            get_rejected_rows(
                target.files.scan(
                    rejected_path, StructType([staging_schema.schema[REJECTION]])
                )
            )
        )
        target_schema = StructType(
            [
                column
                for column in staging_schema.schema
                if column.name not in (REJECTION, _IS_BAD)
            ]
        )
        target.install(
            staged,
            accepted_path,
            CollectionSchema(target_schema, (), staging_schema.file_prefix),
            replace=target.exists(),
        )
    return (
        None if None in (total_count, rejected_count) else total_count - rejected_count
    ), rejected_count


@dataclass(frozen=True)
class LoadWithQuarantine:
    """A stage that runs ``write_with_quarantine`` on a marked view and returns the loaded rows."""

    input_view: str
    options: Mapping[str, str] = field(repr=False)
    quarantine_collection: str

    @property
    def name(self) -> str:
        return f"load {self.input_view}"

    def detail(self) -> dict[str, Any]:
        return {"inputView": self.input_view}

    def run(
        self, spark: SparkSession, context: RunContext, detail: dict[str, Any]
    ) -> DataFrame:
        if (
            context.is_streaming
            or (marked_df := read_view(spark, self.input_view)).isStreaming
        ):
            raise StreamingNotSupportedError("Load")
        target = open_folder(spark, self.options)
        quarantine = open_sibling(spark, self.options, self.quarantine_collection)
        detail["records"], detail["quarantined"] = write_with_quarantine(
            marked_df, target, quarantine
        )
        refresh_views(target)
        return target.read()
