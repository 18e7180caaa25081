"""Temporary views used to pass data between stages."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any, NamedTuple
from weakref import WeakKeyDictionary

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docferry.errors import DocferryError, ViewExistsError
from docferry.frames import quoted, union_by_name
from docferry.plans.context import RunContext
from docferry.sources.collection import Collection
from docferry.sources.folder import FolderCollection

_log = logging.getLogger("docferry")


class _ViewOrigin(NamedTuple):
    """The source of an extracted view. ``plan_hash`` detects whether the view has since been replaced."""

    folder: str
    plan_hash: int
    extract_again: Callable[[SparkSession], object]


_VIEW_ORIGINS: WeakKeyDictionary[SparkSession, dict[str, _ViewOrigin]] = (
    WeakKeyDictionary()
)


def register_view(df: DataFrame, view: str, context: RunContext) -> None:
    """Register a temp view. An existing view of that name is replaced and uncached, unless views are immutable."""
    if not context.immutable_views:
        df.createOrReplaceTempView(quoted(view))
        return
    try:
        df.createTempView(quoted(view))
    except AnalysisException as error:
        if not df.sparkSession.catalog.tableExists(quoted(view)):
            raise
        raise ViewExistsError(
            f"View {view} already exists, and views are immutable in this run."
        ) from error


def read_view(spark: SparkSession, view: str) -> DataFrame:
    """Read a view. A dotted name that matches no view is resolved as a catalog table."""
    try:
        return spark.table(quoted(view))
    except AnalysisException as error:
        if "." not in view or error.getCondition() != "TABLE_OR_VIEW_NOT_FOUND":
            raise
        return spark.table(view)


def record_view_origin(
    df: DataFrame,
    view: str,
    source: Collection,
    refresh: Callable[[SparkSession], object],
) -> None:
    """Record a view's source folder for later refreshes, since its file listing and schema are fixed at creation."""
    if isinstance(source, FolderCollection):
        _VIEW_ORIGINS.setdefault(df.sparkSession, {})[view] = _ViewOrigin(
            source.path, df.semanticHash(), refresh
        )


def refresh_views(collection: FolderCollection, but: str | None = None) -> None:
    """Drop and re-extract a collection's views after its files were replaced, skipping the view named by ``but``.

    A view whose settings are no longer compatible with the collection stays dropped, so it cannot serve stale data.
    """
    spark = collection.spark
    origins = _VIEW_ORIGINS.get(collection.spark, {})
    for view in [
        view
        for view, origin in origins.items()
        if origin.folder == collection.path and view != but
    ]:
        origin = origins.pop(view)
        if (
            spark.catalog.tableExists(quoted(view))
            and read_view(spark, view).semanticHash() == origin.plan_hash
        ):
            spark.catalog.dropTempView(view)
            try:
                origin.extract_again(spark)
            except (AnalysisException, DocferryError) as error:
                _log.warning(
                    "View %s no longer fits its collection, and was dropped: %s",
                    view,
                    type(error).__name__,
                )


@dataclass(frozen=True)
class Derive:
    """A custom transformation stage that applies ``build`` to the input views and registers the result as a view."""

    output_view: str
    build: Callable[..., DataFrame]
    input_views: tuple[str, ...]

    @property
    def name(self) -> str:
        return f"derive {self.output_view}"

    def detail(self) -> dict[str, Any]:
        return {"inputViews": list(self.input_views), "outputView": self.output_view}

    def run(
        self, spark: SparkSession, context: RunContext, detail: dict[str, Any]
    ) -> DataFrame:
        df = self.build(*(read_view(spark, view) for view in self.input_views))
        register_view(df, self.output_view, context)
        detail["outputColumns"] = len(df.columns)
        return df


def union_views(
    views: Mapping[str, str], label_column: str, output_view: str
) -> Derive:
    """Build a stage that unions views by column name. ``views`` maps each ``label_column`` value to a view name."""

    def union_with_labels(*dfs: DataFrame) -> DataFrame:
        return union_by_name(
            df.withColumn(label_column, F.lit(label)) for label, df in zip(views, dfs)
        )

    return Derive(output_view, union_with_labels, tuple(views.values()))
