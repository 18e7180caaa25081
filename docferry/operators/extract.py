"""Extract stage: reads a collection into a named view."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from docferry.definition import SchemaDefinition, to_struct_type
from docferry.errors import EmptySchemaError, StreamingNotSupportedError
from docferry.frames import has_case_collisions, create_local_dataframe, quoted
from docferry.operators.documents import document_fields, expand_documents
from docferry.operators.metadata import label_columns
from docferry.operators.type_tags import remove_type_tags
from docferry.operators.views import record_view_origin, register_view, read_view
from docferry.plan_facts import input_file_count, partition_count
from docferry.plans.context import RunContext
from docferry.plans.options import ExtractOptions
from docferry.session import CASE_SENSITIVE, session_settings
from docferry.sources.collection import Collection
from docferry.sources.database import open_collection, get_connector_detail
from docferry.sources.definitions import definition_from_view
from docferry.sources.partitioning import Partitioning


@dataclass(frozen=True)
class Extract:
    """Read a collection and register it as ``output_view``.

    The view is a lazy scan, which allows predicate pushdown and column pruning. Its columns come from
    the collection. A declared schema (``schema_view`` if set, otherwise ``definition``) never restructures
    them: it only adds column metadata and serves as a fallback if the collection has no columns.

    The stage consumes the options defined in ``ExtractOptions`` and passes the rest to the collection.
    """

    name: str
    options: Mapping[str, str] = field(repr=False)
    output_view: str
    partitioning: Partitioning = Partitioning()
    persist: bool = False
    definition: SchemaDefinition = ()
    schema_view: str | None = None
    params: Mapping[str, str] = field(default_factory=dict)

    def detail(self) -> dict[str, Any]:
        return {"outputView": self.output_view, "persist": self.persist}

    def run(
        self, spark: SparkSession, context: RunContext, detail: dict[str, Any]
    ) -> DataFrame:
        if context.is_streaming:
            raise StreamingNotSupportedError("Extract")
        declared_schema = self.definition
        if self.schema_view is not None:
            declared_schema = definition_from_view(read_view(spark, self.schema_view))
        return self._extract(spark, declared_schema, context, detail)

    def _extract(
        self,
        spark: SparkSession,
        declared_schema: SchemaDefinition,
        context: RunContext,
        detail: dict[str, Any],
    ) -> DataFrame:
        options = ExtractOptions.split(self.options)
        source = open_collection(spark, options.for_collection)
        detail.update(get_connector_detail(source))
        df = read_documents(source, options, detail)
        if not df.columns:
            detail["records"] = 0
            if not declared_schema:
                raise EmptySchemaError()
            detail["usedFallback"] = True
            df = create_local_dataframe(spark, [], to_struct_type(declared_schema))
        # Planning a scan of columns whose names differ only by case requires a case-sensitive session.
        with session_settings(
            spark, {CASE_SENSITIVE: "true"} if has_case_collisions(df.columns) else {}
        ):
            view_df = self._publish(
                self.partitioning.for_view(label_columns(df, declared_schema)),
                context,
                detail,
            )
            record_view_origin(
                view_df,
                self.output_view,
                source,
                lambda session: self._extract(session, declared_schema, context, {}),
            )
        return view_df

    def _publish(
        self, df: DataFrame, context: RunContext, detail: dict[str, Any]
    ) -> DataFrame:
        spark = df.sparkSession
        detail.update(
            inputFiles=input_file_count(df),
            outputColumns=len(df.columns),
            numPartitions=partition_count(df),
        )
        register_view(df, self.output_view, context)
        if self.persist:
            spark.catalog.cacheTable(quoted(self.output_view), context.storage_level)
            detail["records"] = read_view(spark, self.output_view).count()
        return read_view(spark, self.output_view)


def read_documents(
    source: Collection, options: ExtractOptions, detail: dict[str, Any]
) -> DataFrame:
    """Read a collection, applying the filtering and document parsing configured in ``options``."""
    df = source.read()
    if df.columns and options.type_tags and not options.document_column:
        df = remove_type_tags(df, "value")
    if not df.columns:
        return df
    if options.source_filter:
        df = df.filter(options.source_filter)
    if options.document_column and options.type_tags:
        df = remove_type_tags(df, options.document_column)
    elif options.document_column and options.document_fields:
        df = document_fields(df, options.document_column, options.document_fields)
    elif options.document_column:
        df, detail["unreadable"] = expand_documents(df, options.document_column)
    return df
