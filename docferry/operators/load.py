"""Load stage: writes a named view to a collection."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from docferry.errors import StreamingNotSupportedError
from docferry.frames import column, quoted
from docferry.operators import upsert
from docferry.operators.extract import read_documents
from docferry.operators.type_tags import add_type_tags
from docferry.operators.views import register_view, read_view, refresh_views
from docferry.plan_facts import reads_from
from docferry.plans.context import RunContext
from docferry.plans.options import (
    UpsertOptions,
    ExtractOptions,
    LoadOptions,
    MatchAction,
)
from docferry.scratch import materialize
from docferry.sources.collection import SaveMode
from docferry.sources.database import (
    open_collection,
    open_folder,
    open_sibling,
    get_connector_detail,
)
from docferry.sources.folder import FolderCollection
from docferry.sources.partitioning import Partitioning


@dataclass(frozen=True)
class Load:
    """Write ``input_view`` to a collection and return the same rows for downstream stages.

    The view may read from the collection it overwrites. Since the overwrite deletes the original files, the
    view is then repointed to the new files, which contain the same rows. When loading by ID into its own
    source, the view is instead materialized to a staging table first. Other views extracted from a collection
    whose files were replaced are refreshed, and recached if they were cached before.

    The stage consumes the options defined in ``LoadOptions`` and passes the rest to the collection.
    """

    name: str
    input_view: str
    options: Mapping[str, str] = field(repr=False)
    save_mode: SaveMode = SaveMode.OVERWRITE
    partitioning: Partitioning = Partitioning()
    params: Mapping[str, str] = field(default_factory=dict)

    def detail(self) -> dict[str, Any]:
        return {
            "inputView": self.input_view,
            "saveMode": self.save_mode.spark_name,
            "partitionBy": list(self.partitioning.columns),
            "params": dict(self.params),
        }

    def run(
        self, spark: SparkSession, context: RunContext, detail: dict[str, Any]
    ) -> DataFrame:
        if (
            context.is_streaming
            or (df := read_view(spark, self.input_view)).isStreaming
        ):
            raise StreamingNotSupportedError("Load")
        options = LoadOptions.split(self.options)
        target = open_collection(spark, options.for_collection)
        detail.update(get_connector_detail(target))
        is_overwrite = self.save_mode is SaveMode.OVERWRITE
        may_replace_files = (is_overwrite or options.by_id) and isinstance(
            target, FolderCollection
        )
        replaces_own_source = (
            may_replace_files and target.exists() and reads_from(df, target.path)
        )
        if options.by_id:
            if replaces_own_source:
                df = self._as_input_view(materialize(df))
            _load_by_id(df, options.by_id, options.for_collection, context, detail)
        else:
            output_df = (
                add_type_tags(df, but=self.partitioning.columns)
                if options.type_tags
                else df
            )
            detail["records"] = target.write(
                output_df, self.save_mode, self.partitioning
            )
            if replaces_own_source:
                extract_options = ExtractOptions.split(self.options)
                df = self._as_input_view(
                    read_documents(
                        open_collection(spark, extract_options.for_collection),
                        extract_options,
                        {},
                    )
                )
        if may_replace_files and (is_overwrite or detail.get("rewrittenFiles")):
            refresh_views(target, but=self.input_view)
        return df

    def _as_input_view(self, df: DataFrame) -> DataFrame:
        df.createOrReplaceTempView(quoted(self.input_view))
        return df


def _load_by_id(
    df: DataFrame,
    upsert_options: UpsertOptions,
    collection_options: Mapping[str, str],
    context: RunContext,
    detail: dict[str, Any],
) -> None:
    spark = df.sparkSession
    if upsert_options.reject_collection:
        reject_collection = open_sibling(
            spark, collection_options, upsert_options.reject_collection
        )
        detail["rejected"] = upsert.write_rejects(
            df.filter(column(upsert_options.key).isNull()), reject_collection
        )
    if upsert_options.on_match is MatchAction.KEEP:
        detail["records"] = upsert.insert_new(
            open_collection(spark, collection_options),
            df,
            upsert_options.key,
            upsert_options.order_by,
        )
        return

    target = open_folder(spark, collection_options)
    match upsert_options.on_match:
        case MatchAction.MERGE:
            result = upsert.merge_documents(
                target,
                df,
                upsert_options.key,
                upsert_options.order_by,
                upsert_options.merge_fields,
            )
        case MatchAction.REMOVE:
            result = upsert.remove_documents(target, df, upsert_options.key)
        case replace_action:
            result = upsert.replace_documents(
                target,
                df,
                upsert_options.key,
                upsert_options.order_by,
                replace_action is MatchAction.REPLACE_OLDER,
            )
    detail.update(records=result.records, rewrittenFiles=result.rewritten_files)
    if upsert_options.outcome_view:
        register_view(result.outcomes, upsert_options.outcome_view, context)
    else:
        result.workspace.remove()
