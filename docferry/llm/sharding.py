"""Size-balanced shards that can be rebalanced without reassigning every record.

Each record is hashed to one of a fixed number of virtual slots. A small, versioned map assigns each slot to a
shard. When the corpus or the number of shards changes, the map is updated and only the reassigned slots move.
"""

from __future__ import annotations

import heapq
import json
import re
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docferry.frames import create_local_dataframe
from docferry.scratch import Workspace, materialize
from docferry.sources.storage import Storage

# Bytes a record occupies in a shard in addition to its text.
RECORD_OVERHEAD = 16

# Each shard is split into this many stripes for row numbering, so no task has to hold a whole shard.
_NUM_STRIPES = 256

_ADDED_COLUMNS = ("size", "virtual_slot", "shard", "position")


@dataclass(frozen=True)
class SlotMap:
    """Mapping from virtual slots to shards.

    Records are hashed by text, so identical texts share a shard. ``scattered`` holds the skewed keys: hashes of texts
    whose duplicates exceed one shard's target size. There are fewer of these than shards, and they are salted by id.
    """

    version: int
    shards: int
    owners: tuple[int, ...]
    scattered: tuple[int, ...] = ()

    @classmethod
    def blank(cls, num_slots: int) -> SlotMap:
        return cls(0, 0, (-1,) * num_slots)

    def slot_of(self, doc_id: Column, text_hash: Column) -> Column:
        salted_hash = F.when(
            text_hash.isin(*self.scattered), F.xxhash64(text_hash, doc_id)
        ).otherwise(text_hash)
        return F.pmod(salted_hash, F.lit(len(self.owners))).cast("int")

    def rebalanced(
        self, slot_bytes: np.ndarray, num_shards: int, tolerance: float
    ) -> SlotMap:
        """Return a rebalanced map that moves few slots.

        Returns this map if the shard count is unchanged and all shards are within ``tolerance`` of the target size.
        Otherwise, overloaded shards release the slots that fit within their excess. Released and unassigned slots
        go to the least loaded shard, largest first.
        """
        owners = np.array(
            [owner if owner < num_shards else -1 for owner in self.owners]
        )
        loads = np.bincount(owners[owners >= 0], slot_bytes[owners >= 0], num_shards)
        target_bytes = slot_bytes.sum() / num_shards
        if num_shards == self.shards and np.all(
            np.abs(loads - target_bytes) <= tolerance * target_bytes
        ):
            return self
        slots_by_size = [
            slot for slot in np.argsort(-slot_bytes, kind="stable") if slot_bytes[slot]
        ]
        for slot in slots_by_size:
            if (
                owners[slot] >= 0
                and loads[owners[slot]] - slot_bytes[slot] >= target_bytes
            ):
                loads[owners[slot]] -= slot_bytes[slot]
                owners[slot] = -1
        load_heap = sorted(zip(loads, range(num_shards), strict=True))
        for slot in slots_by_size:
            if owners[slot] < 0:
                load, owners[slot] = load_heap[0]
                heapq.heapreplace(load_heap, (load + slot_bytes[slot], owners[slot]))
        empty_slots = np.flatnonzero(owners < 0)
        owners[empty_slots] = empty_slots % num_shards
        return replace(self, shards=num_shards, owners=tuple(owners.tolist()))


class SlotMapStore:
    """Versioned slot map storage, with one immutable JSON file per version."""

    def __init__(self, spark: SparkSession, folder: str):
        self._storage = Storage(spark, folder)
        self._folder = folder

    def versions(self) -> list[int]:
        matches = (
            re.fullmatch(r"slots-(\d+)\.json", name)
            for name in self._storage.names(self._folder)
        )
        return sorted(int(match[1]) for match in matches if match)

    def read(self, version: int) -> SlotMap:
        text = self._storage.read_text(self._path(version))
        if text is None:
            raise FileNotFoundError(self._path(version))
        payload = json.loads(text)
        return SlotMap(
            payload["version"],
            payload["shards"],
            tuple(payload["owners"]),
            tuple(payload["scattered"]),
        )

    def latest(self) -> SlotMap | None:
        versions = self.versions()
        return self.read(versions[-1]) if versions else None

    def add(self, slot_map: SlotMap) -> None:
        """Write a version atomically. Raises ``FileExistsError`` if another writer has committed that version."""
        temp_path = f"{self._folder}/_draft-{uuid.uuid4().hex}"
        self._storage.write_text(temp_path, json.dumps(asdict(slot_map)))
        self._storage.move(temp_path, self._path(slot_map.version))

    def _path(self, version: int) -> str:
        return f"{self._folder}/slots-{version:06}.json"


def shard_documents(
    docs: DataFrame,
    num_shards: int,
    store: SlotMapStore,
    columns: Sequence[Column | str] = ("*",),
    num_slots: int = 8192,
    tolerance: float = 0.02,
) -> DataFrame:
    """Assign each document a shard and a consecutive position within it, in deterministic hash order.

    Uses the latest map in ``store``, and writes a new version if there is none or it needs rebalancing.
    ``num_slots`` applies only to the first version, and should be a few hundred times the largest expected shard count.

    Returns ``columns`` for each document; other input columns are not shuffled. ``size``, ``virtual_slot``, ``shard``
    and ``position`` are added, replacing any columns with the same names.

    Null text counts as zero bytes, and a null id is treated like any other id. Rows with the same id and text get
    adjacent positions in the same shard. Texts are never split, so one that exceeds the target shard size produces an
    oversized shard. Empty input returns no rows.
    """
    doc_id = F.col("doc_id").cast("bigint")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + RECORD_OVERHEAD
    document = F.struct(*columns).alias("document")
    records = docs.select(
        doc_id.alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
        size.alias("size"),
        document,
    )
    with Workspace(docs.sparkSession) as workspace:
        sizes_df = workspace.table(records.drop("document"))
        previous_map = store.latest() or SlotMap.blank(num_slots)
        slot_map = _resolve_slot_map(sizes_df, previous_map, num_shards, tolerance)
        if slot_map != previous_map:
            store.add(slot_map)
        stripe_counts = (
            _assign_shards(sizes_df, slot_map)
            .groupBy("shard", "stripe")
            .agg(F.count("*").alias("rows"))
        )
        offset = F.sum("rows").over(
            Window.partitionBy("shard").orderBy("stripe")
        ) - F.col("rows")
        stripe_offsets = materialize(
            stripe_counts.select("shard", "stripe", offset.alias("before"))
        )

    stripe_window = Window.partitionBy("shard", "stripe").orderBy(
        F.xxhash64("doc_id"), "doc_id", "text_hash"
    )
    sharded_df = _assign_shards(records, slot_map).join(
        stripe_offsets, ["shard", "stripe"]
    )
    sharded_df = sharded_df.withColumn(
        "position", F.col("before") + F.row_number().over(stripe_window) - 1
    )
    passthrough_cols = [
        name
        for name in docs.select(*columns).columns
        if name.lower() not in _ADDED_COLUMNS
    ]
    return sharded_df.select(
        *(F.col("document")[name].alias(name) for name in passthrough_cols),
        *_ADDED_COLUMNS,
    )


def write_shards(sharded_df: DataFrame, folder: str) -> None:
    """Write the result of ``shard_documents`` to a new folder, partitioned by shard, with no further shuffle."""
    sharded_df.sortWithinPartitions("shard", "position").write.partitionBy(
        "shard"
    ).parquet(folder)


def _resolve_slot_map(
    sizes_df: DataFrame, previous_map: SlotMap, num_shards: int, tolerance: float
) -> SlotMap:
    if not 1 <= num_shards <= len(previous_map.owners):
        raise ValueError(
            f"shards must be between 1 and the number of virtual slots, {len(previous_map.owners)}"
        )
    total_bytes = sizes_df.agg(F.sum("size")).first()[0] or 0
    text_stats = sizes_df.groupBy("text_hash").agg(
        F.sum("size").alias("bytes"), F.count("*").alias("copies")
    )
    skewed_keys = (
        text_stats.filter(f"copies > 1 AND bytes > {total_bytes // num_shards}")
        .select("text_hash")
        .collect()
    )
    salted_map = replace(
        previous_map, scattered=tuple(sorted(row.text_hash for row in skewed_keys))
    )

    slot_totals = (
        sizes_df.groupBy(salted_map.slot_of(F.col("doc_id"), F.col("text_hash")))
        .agg(F.sum("size"))
        .toArrow()
    )
    slot_bytes = np.zeros(len(salted_map.owners), np.int64)
    slot_bytes[slot_totals[0].to_numpy()] = slot_totals[1].to_numpy()
    updated_map = salted_map.rebalanced(slot_bytes, num_shards, tolerance)
    return (
        previous_map
        if updated_map == previous_map
        else replace(updated_map, version=previous_map.version + 1)
    )


def _assign_shards(records: DataFrame, slot_map: SlotMap) -> DataFrame:
    lookup_df = create_local_dataframe(
        records.sparkSession, enumerate(slot_map.owners), "virtual_slot int, shard int"
    )
    slot = slot_map.slot_of(F.col("doc_id"), F.col("text_hash"))
    stripe = F.pmod(F.hash("doc_id", "text_hash"), F.lit(_NUM_STRIPES))
    return records.withColumns({"virtual_slot": slot, "stripe": stripe}).join(
        F.broadcast(lookup_df), "virtual_slot"
    )
