"""Tests for change feeds with late, out-of-order or replayed updates and deletions."""

from datetime import UTC, datetime, timedelta

from docferry.frames import create_local_dataframe
from docferry.operators.changes import ChangeFeed, apply_changes, as_of, record_history
from tests.support import assert_rows_equal, list_data_files


def timestamp_at(minutes):
    return (
        None
        if minutes is None
        else datetime(2024, 1, 1, tzinfo=UTC) + timedelta(minutes=minutes)
    )


def create_feed(spark, updates=(), deletions=()):
    update_rows = [
        (key, timestamp_at(minutes), sequence_number)
        for key, minutes, sequence_number in updates
    ]
    deletions_df = create_local_dataframe(
        spark,
        [(key, timestamp_at(minutes)) for key, minutes in deletions],
        "id int, gone timestamp",
    )
    return ChangeFeed(
        create_local_dataframe(spark, update_rows, "id int, edited timestamp, n int"),
        deletions_df,
        "id",
        "edited",
        "gone",
        ["n"],
    )


def test_only_update_newer_than_tombstone_restores_document(spark, database):
    items = database.collection("items")
    tombstones = database.collection("tombstones")
    apply_changes(
        items,
        tombstones,
        create_feed(
            spark, [(1, 5, 1), (4, 20, 2)], [(1, 10), (2, 10), (3, 10), (4, 10)]
        ),
    )
    assert_rows_equal(items.read(), [(4, timestamp_at(20), 2)])

    late_feed = create_feed(
        spark, [(1, None, 3), (2, 10, 4), (3, 11, 5), (None, 50, 6)]
    )
    apply_changes(items, tombstones, late_feed)
    files_before = list_data_files(items)
    assert (
        apply_changes(items, tombstones, late_feed) == 0
        and list_data_files(items) == files_before
    )
    assert_rows_equal(
        items.read(), [(3, timestamp_at(11), 5), (4, timestamp_at(20), 2)]
    )


def test_late_arriving_events_are_merged_into_history(spark, database):
    history = database.collection("history")
    deletions = database.collection("deletions")
    record_history(
        history,
        deletions,
        create_feed(spark, [(1, 0, 1), (1, 500, 2), (2, 0, 3), (3, 0, 4)], [(1, 200)]),
    )
    late_feed = create_feed(
        spark, [(1, 30, 5), (1, 30, 6), (1, 200, 7), (1, None, 8)], [(2, 0)]
    )
    for _ in range(2):
        record_history(history, deletions, late_feed)
    expected = [
        (1, timestamp_at(0), timestamp_at(30), "replaced"),
        (6, timestamp_at(30), timestamp_at(200), "deleted"),
        (2, timestamp_at(500), None, "current"),
        (4, timestamp_at(0), None, "current"),
    ]
    assert_rows_equal(
        history.read().select("n", "valid_from", "valid_to", "status"), expected
    )
    assert_rows_equal(as_of(history.read(), timestamp_at(30)).select("n"), [(6,), (4,)])
    assert_rows_equal(as_of(history.read(), timestamp_at(200)).select("n"), [(4,)])
