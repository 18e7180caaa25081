import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from docferry.llm.queries import shard_assignments
from docferry.llm.sharding import SlotMap, SlotMapStore, shard_documents, write_shards
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    make_numbered_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_rows, read_table_rows


@pytest.fixture
def store(spark, tmp_path):
    return SlotMapStore(spark, str(tmp_path / "maps"))


def assert_contiguous_positions(rows, position_col="position"):
    positions_by_shard = defaultdict(list)
    for row in rows:
        positions_by_shard[row["shard"]].append(row[position_col])
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


def test_assigns_sample_data_to_shards(spark, sample_dir):
    assignments = shard_assignments(spark, sample_dir)
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_table_rows(sample_dir, "documents")
    }
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert_rows_equal(assignments.select("doc_id", "size", "text_crc32"), expected)
    assert_contiguous_positions(collect_rows(assignments), "slot")
    assert {row["shard"] for row in collect_rows(assignments)} == set(range(40))


def test_duplicates_share_a_shard_unless_they_would_cause_skew(spark, store, tmp_path):
    texts = [prose(20 + seed % 90, seed) for seed in range(1000)] * 2 + [
        prose(60, "hot")
    ] * 1000
    sharded = shard_documents(make_numbered_documents(spark, texts), 10, store)
    write_shards(sharded, str(tmp_path / "shards"))
    rows = collect_rows(spark.read.parquet(str(tmp_path / "shards")))
    shard_bytes = Counter()
    shards_by_text = defaultdict(set)
    for row in rows:
        shard_bytes[row["shard"]] += row["size"]
        shards_by_text[row["text"]].add(row["shard"])
    assert max(shard_bytes.values()) < 1.01 * min(shard_bytes.values()) and len(
        rows
    ) == len(texts)
    assert Counter(map(len, shards_by_text.values())) == {1: 1000, 10: 1}
    assert_contiguous_positions(rows)


def test_stores_new_slot_map_only_when_needed_and_limits_data_movement(spark, store):
    docs = make_numbered_documents(spark, [prose(30, seed) for seed in range(2000)])

    def assign_shards(num_shards):
        return {
            row["doc_id"]: row["shard"]
            for row in collect_rows(
                shard_documents(docs, num_shards, store, ["doc_id"])
            )
        }

    before = assign_shards(9)
    assert assign_shards(9) == before and store.versions() == [1]
    move_targets = [
        shard for doc_id, shard in assign_shards(10).items() if shard != before[doc_id]
    ]
    assert set(move_targets) == {9} and len(move_targets) < 220
    assert [store.read(version).shards for version in store.versions()] == [9, 10]
    with pytest.raises(FileExistsError):
        store.add(store.read(1))


def test_scaling_down_moves_only_slots_of_removed_shards():
    slot_bytes = np.random.default_rng(0).integers(1, 1000, 4096)
    before = SlotMap.blank(4096).rebalanced(slot_bytes, 12, 0.02)
    after = before.rebalanced(slot_bytes, 8, 0.02)
    assert all(
        old == new or old >= 8
        for old, new in zip(before.owners, after.owners, strict=True)
    )
    assert np.ptp(np.bincount(after.owners, slot_bytes)) < 1000


def test_handles_edge_case_rows_and_conflicting_columns(spark, store):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    sharded = shard_documents(docs, 4, store)
    expected = [
        (doc_id, text, "mine", len((text or "").encode()) + 16)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows_equal(sharded.select("doc_id", "text", "document", "size"), expected)
    assert_contiguous_positions(collect_rows(sharded))
    assert shard_documents(docs.limit(0), 3, store).isEmpty()
    with pytest.raises(ValueError, match="virtual slots"):
        shard_documents(docs, 10_000, store)
