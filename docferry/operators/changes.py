"""Change data capture (CDC) loads for late and out-of-order events: current state and full history (SCD Type 2).

Both loads persist deletions in a separate tombstone collection, which is written first. The result is therefore
independent of row order and of how rows are batched into runs, and an interrupted run can safely be retried.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docferry.frames import (
    column,
    quoted,
    select_columns,
    columns_to_struct,
    union_by_name,
)
from docferry.operators.upsert import replace_documents, rewrite_documents
from docferry.scratch import Workspace
from docferry.sources.collection import SaveMode
from docferry.sources.folder import FolderCollection

_IS_DELETION = "_is_deletion"


@dataclass(frozen=True)
class ChangeFeed:
    """The change events for one run. Each update is a complete document.

    Attributes:
        key: Document id column in both DataFrames. Rows with a null key are dropped.
        updated_at, deleted_at: Event time columns of ``updates`` and ``deletions``, respectively.
        tie_breakers: Columns that order updates with the same timestamp. A deletion sorts after all of them.
    """

    updates: DataFrame
    deletions: DataFrame
    key: str
    updated_at: str
    deleted_at: str
    tie_breakers: Sequence[str] = ()

    def as_events(self, deletions: DataFrame) -> DataFrame:
        """Convert deletions to flagged events that use the same column names as updates."""
        event_time = column(self.deleted_at).alias(self.updated_at)
        return deletions.select(
            column(self.key), event_time, F.lit(True).alias(_IS_DELETION)
        )

    def ids(self) -> DataFrame:
        all_ids = union_by_name(
            select_columns(df, [self.key]) for df in (self.updates, self.deletions)
        )
        return all_ids.dropna().distinct()


def apply_changes(
    collection: FolderCollection, tombstones: FolderCollection, feed: ChangeFeed
) -> int:
    """Apply the latest event for each id: an update upserts the document, and a deletion removes it.

    Null timestamps sort first. ``tombstones`` stores each id's latest deletion, so that a stale update in a later run
    cannot restore the document. Returns the number of files rewritten in ``collection``.
    """
    deletions = select_columns(feed.deletions, [feed.key, feed.deleted_at])
    replace_documents(
        tombstones, deletions, feed.key, [feed.deleted_at], only_newer=True
    ).workspace.remove()
    matching_tombstones = tombstones.read().join(feed.ids(), feed.key, "left_semi")
    events = union_by_name([feed.updates, feed.as_events(matching_tombstones)])
    order_by = [feed.updated_at, _IS_DELETION, *feed.tie_breakers]
    result = replace_documents(
        collection,
        events,
        feed.key,
        order_by,
        only_newer=True,
        removal_mark=_IS_DELETION,
    )
    result.workspace.remove()
    return result.rewritten_files


def record_history(
    history: FolderCollection, tombstones: FolderCollection, feed: ChangeFeed
) -> int:
    """Record every version of each document with its validity interval. Rows with a null timestamp are dropped.

    Each version gets ``valid_from``, ``valid_to`` (the timestamp of the id's next event, or null) and a ``status``:
    ``current``, ``replaced`` or ``deleted``. Only the last event per id and timestamp is kept. Only files containing
    an id from the feed are rewritten. Returns the number of rewritten files.
    """
    deletions = (
        select_columns(feed.deletions, [feed.key, feed.deleted_at]).dropna().distinct()
    )
    existing_deletions = union_by_name([tombstones.read(), deletions.limit(0)])
    tombstones.write(
        deletions.join(existing_deletions, deletions.columns, "left_anti"),
        SaveMode.APPEND,
    )

    updates = feed.updates.filter(
        column(feed.key).isNotNull() & column(feed.updated_at).isNotNull()
    )
    with Workspace(history.spark) as workspace:
        ids = workspace.table(feed.ids())
        deletion_events = feed.as_events(
            tombstones.read().join(ids, feed.key, "left_semi")
        )

        def merge_events(existing_versions: DataFrame) -> DataFrame:
            events = union_by_name(
                [
                    existing_versions.drop("valid_from", "valid_to", "status"),
                    updates,
                    deletion_events,
                ]
            )
            return _build_versions(
                workspace.table(_deduplicate_events(events, feed)), feed
            )

        return rewrite_documents(
            history, ids, feed.key, merge_events, workspace, then_by=["valid_from"]
        ).rewritten_files


def as_of(history: DataFrame, timestamp: datetime) -> DataFrame:
    """Return the versions that were valid at ``timestamp``, at most one per id."""
    return history.filter(
        (F.col("valid_from") <= timestamp)
        & (F.isnull("valid_to") | (F.col("valid_to") > timestamp))
    )


def _deduplicate_events(events: DataFrame, feed: ChangeFeed) -> DataFrame:
    last_event = F.max_by(
        columns_to_struct(events.columns),
        columns_to_struct([_IS_DELETION, *feed.tie_breakers]),
    )
    return (
        events.groupBy(column(feed.key), column(feed.updated_at))
        .agg(last_event.alias("_event"))
        .select("_event.*")
    )


def _build_versions(events: DataFrame, feed: ChangeFeed) -> DataFrame:
    """Close each version at its id's next event. Events are partitioned by id and hour to avoid skew from hot keys."""
    event_time = column(feed.updated_at)
    event = F.struct(event_time.alias("at"), F.col(_IS_DELETION).alias("deletes"))
    hourly = events.withColumn(
        "_hour", F.floor(F.unix_seconds(event_time.cast("timestamp")) / 3600)
    )
    first_per_hour = hourly.groupBy(column(feed.key), "_hour").agg(
        F.min(event).alias("_first")
    )
    first_in_next_hour = F.lead("_first").over(
        Window.partitionBy(column(feed.key)).orderBy("_hour")
    )
    next_hour_events = first_per_hour.select(
        column(feed.key), "_hour", first_in_next_hour.alias("_later")
    )
    next_in_hour = F.lead(event).over(
        Window.partitionBy(column(feed.key), "_hour").orderBy(event_time)
    )
    with_next_event = hourly.join(next_hour_events, [feed.key, "_hour"]).withColumn(
        "_next", F.coalesce(next_in_hour, "_later")
    )
    return with_next_event.filter(f"{_IS_DELETION} IS NULL").selectExpr(
        *(quoted(name) for name in events.columns if name != _IS_DELETION),
        f"{quoted(feed.updated_at)} AS valid_from",
        "_next.at AS valid_to",
        "CASE WHEN _next IS NULL THEN 'current' WHEN _next.deletes THEN 'deleted' ELSE 'replaced' END AS status",
    )
