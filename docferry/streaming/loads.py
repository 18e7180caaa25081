"""Streaming loads that tolerate redelivery and restarts.

The load stage rejects streaming DataFrames, so each micro-batch runs as a batch load. The collection is the only
state: there is no growing state store and no watermark to drop late rows. Spark replays the last
micro-batch after a restart, which is safe because loads keyed by id are idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from docferry.plans.job import run_job
from docferry.plans.settings import load_stage
from docferry.sources.files import escape_glob
from docferry.sources.folder import FolderCollection
from docferry.sources.shape import CollectionSchema

BatchLoad = Callable[[DataFrame, int], None]


def read_as_stream(
    source: FolderCollection,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a collection's existing and newly arriving files as a stream with an explicit schema."""
    reader = (
        source.spark.readStream.format(source.files.format)
        .options(**source.files.options)
        .schema(schema)
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if source.storage.is_file(source.path):
        # Spark's file stream source needs a directory or a glob, so match the single file with a glob.
        directory, _, file_name = escape_glob(source.path).rpartition("/")
        return reader.load(f"{directory}/{{{file_name}}}")
    stream_df = reader.load(escape_glob(source.path))
    stored_schema = source.recorded_shape()
    return (
        CollectionSchema(stream_df.schema, stored_schema.layout).from_files(stream_df)
        if stored_schema
        else stream_df
    )


def append_batches(options: Mapping[str, str]) -> BatchLoad:
    """Return a ``foreachBatch`` function that runs a load stage in append mode with the given options."""

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Each streaming query has its own session, so the view name cannot collide.
        batch_df.createOrReplaceTempView("batch")
        run_job(
            batch_df.sparkSession,
            [
                load_stage(
                    "batch", options, name=f"load batch {batch_id}", saveMode="Append"
                )
            ],
        )

    return load_batch


def append_new_messages(options: Mapping[str, str], id_field: str) -> BatchLoad:
    """Return a ``foreachBatch`` function that appends messages whose id is not yet in the target collection."""
    return append_batches({**options, "idField": id_field, "onMatch": "keep"})


def upsert_latest(
    options: Mapping[str, str],
    id_field: str,
    order_by: Sequence[str],
    reject_collection: str,
) -> BatchLoad:
    """Return a ``foreachBatch`` function that upserts the latest document for each id.

    The latest is determined by ``order_by``, regardless of arrival order.
    """
    upsert_options = {
        "idField": id_field,
        "onMatch": "replaceOlder",
        "orderBy": ",".join(order_by),
    }
    return append_batches(
        {**options, **upsert_options, "rejectCollection": reject_collection}
    )


def start_loading(
    stream_df: DataFrame,
    load_batch: BatchLoad,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming load with a trigger interval such as ``"1 minute"``, or ``availableNow`` if none is given.

    Restarting with the same ``checkpoint_dir`` resumes where the query stopped.
    """
    writer = stream_df.writeStream.foreachBatch(load_batch).option(
        "checkpointLocation", checkpoint_dir
    )
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    ).start()
