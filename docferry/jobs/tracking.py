"""Change data capture (CDC) jobs that apply customer updates and deletions in incremental batches."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import replace
from datetime import UTC, datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docferry.frames import union_by_name
from docferry.jobs.shared import seed_collection, get_source_and_target
from docferry.operators.changes import ChangeFeed, apply_changes, record_history
from docferry.operators.upsert import write_rejects
from docferry.sources.database import Database

_EVENTS_SQL = """
    events AS (
        SELECT *, false AS deletes FROM customer_docs
        UNION ALL BY NAME SELECT *, false AS deletes FROM customer_updates
        UNION ALL BY NAME SELECT customer_id, deleted_at AS updated_at, true AS deletes FROM customer_deletions
    )
"""

SURVIVING_CUSTOMERS_SQL = f"""
    WITH {_EVENTS_SQL}
    SELECT customer_id, full_name, email, segment, balance, address.city AS city, tier, updated_at, update_id
    FROM events
    WHERE customer_id IS NOT NULL
    QUALIFY NOT deletes AND 1 = row_number() OVER (
        PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST, deletes DESC, update_id DESC NULLS LAST
    )
"""


def apply_change_feed(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Apply the change feed in three batches. Stale, late-arriving updates never restore a deleted customer."""
    source, target = get_source_and_target(spark, data_dir, target_dir)
    seed_collection(source, target, "customer_docs")
    for batch in _iter_incremental_batches(
        source, [datetime(2024, 5, 1, tzinfo=UTC), datetime(2024, 9, 1, tzinfo=UTC)]
    ):
        write_rejects(
            batch.updates.filter("customer_id IS NULL"),
            target.collection("unusable_updates"),
        )
        write_rejects(
            batch.deletions.filter("customer_id IS NULL"),
            target.collection("unusable_deletions"),
        )
        apply_changes(
            target.collection("customer_docs"),
            target.collection("deleted_customers"),
            batch,
        )
    attribute_cols = (
        "full_name",
        "email",
        "segment",
        "balance",
        "address.city",
        "tier",
    )
    return target.read("customer_docs").select(
        "customer_id", *attribute_cols, "updated_at", "update_id"
    )


CUSTOMER_VERSIONS_SQL = f"""
    WITH {_EVENTS_SQL},
    counting AS (
        SELECT * FROM events
        WHERE customer_id IS NOT NULL AND updated_at IS NOT NULL
        QUALIFY 1 = row_number() OVER (
            PARTITION BY customer_id, updated_at ORDER BY deletes DESC, update_id DESC NULLS LAST
        )
    )
    SELECT customer_id, updated_at AS valid_from, lead(updated_at) OVER in_turn AS valid_to,
           CASE lead(deletes) OVER in_turn WHEN true THEN 'deleted' WHEN false THEN 'replaced' ELSE 'current' END
               AS status,
           update_id, full_name, email, segment, balance, tier
    FROM counting
    WINDOW in_turn AS (PARTITION BY customer_id ORDER BY updated_at)
    QUALIFY NOT deletes
"""


def load_version_history(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 customer history in two batches. The second merges in late-arriving events."""
    source, target = get_source_and_target(spark, data_dir, target_dir)
    first, second = _iter_incremental_batches(
        source, [datetime(2024, 7, 1, tzinfo=UTC)]
    )
    for batch in (
        replace(
            first, updates=union_by_name([source.read("customer_docs"), first.updates])
        ),
        second,
    ):
        reject_filter = "customer_id IS NULL OR {} IS NULL"
        write_rejects(
            batch.updates.filter(reject_filter.format("updated_at")),
            target.collection("unusable_versions"),
        )
        write_rejects(
            batch.deletions.filter(reject_filter.format("deleted_at")),
            target.collection("unusable_deletions"),
        )
        record_history(
            target.collection("customer_history"),
            target.collection("customer_endings"),
            batch,
        )
    attribute_cols = ("update_id", "full_name", "email", "segment", "balance", "tier")
    return target.read("customer_history").select(
        "customer_id", "valid_from", "valid_to", "status", *attribute_cols
    )


def _iter_incremental_batches(
    source: Database, cutoffs: Sequence[datetime]
) -> Iterator[ChangeFeed]:
    """Split the changes by arrival time, yielding one batch up to each cutoff (exclusive) and one for the rest."""
    change_dfs = (source.read("customer_updates"), source.read("customer_deletions"))
    arrived_at = F.col("arrived_at")
    for start, end in pairwise([None, *cutoffs, None]):
        in_batch = F.lit(start is None or arrived_at >= start) & F.lit(
            end is None or arrived_at < end
        )
        yield ChangeFeed(
            *(df.filter(in_batch) for df in change_dfs),
            "customer_id",
            "updated_at",
            "deleted_at",
            ["update_id"],
        )
