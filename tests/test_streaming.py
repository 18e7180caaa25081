import pytest
from pyspark.errors import StreamingQueryException

from docferry import Database, Partitioning, SaveMode
from docferry.frames import create_local_dataframe
from docferry.streaming.loads import (
    append_new_messages,
    upsert_latest,
    read_as_stream,
    start_loading,
)
from tests.support import assert_rows_equal

SCHEMA = "message_id int, person int, edited int"
MICRO_BATCHES = [
    [(1, 10, 5), (1, 10, 5), (2, None, 1)],
    [(3, 10, 9), (4, 11, None), (5, None, 1)],
    [(1, 10, 5), (0, 10, 9), (6, 11, None), (2, None, 1)],
]


def run_stream_with_restart(spark, database, load_batch, failing_batch_id):
    """Queue two micro-batches, fail the query after loading the given one, then add a third and restart."""
    source = database.collection("inbox")
    checkpoint_dir = f"{database.folder}/_progress"
    batch_ids = []

    def append_to_source(rows):
        source.write(
            create_local_dataframe(spark, rows, SCHEMA).coalesce(1), SaveMode.APPEND
        )

    def load_and_fail_once(batch_df, batch_id):
        load_batch(batch_df, batch_id)
        batch_ids.append(batch_id)
        if len(batch_ids) == failing_batch_id + 1:
            raise RuntimeError("power cut")

    append_to_source(MICRO_BATCHES[0])
    append_to_source(MICRO_BATCHES[1])
    stream_df = read_as_stream(source, SCHEMA, files_per_batch=1)
    with pytest.raises(StreamingQueryException, match="power cut"):
        start_loading(stream_df, load_and_fail_once, checkpoint_dir).awaitTermination()
    append_to_source(MICRO_BATCHES[2])
    start_loading(stream_df, load_and_fail_once, checkpoint_dir).awaitTermination()
    assert batch_ids == sorted([0, 1, 2, failing_batch_id])


@pytest.mark.parametrize("stop_after", [0, 1])
def test_messages_are_written_exactly_once_across_restart(spark, database, stop_after):
    run_stream_with_restart(
        spark,
        database,
        append_new_messages(database.options("landed"), "message_id"),
        stop_after,
    )
    assert_rows_equal(
        database.read("landed"), {row for rows in MICRO_BATCHES for row in rows}
    )


@pytest.mark.parametrize("stop_after", [0, 1])
def test_late_arriving_document_does_not_overwrite_newer_version(
    spark, database, stop_after
):
    people = database.collection("people")
    rejects = database.collection("rejects")
    people.write(
        create_local_dataframe(
            spark, [(10, 5), (11, 0), (12, None)], "person int, edited int"
        )
    )
    load_batch = upsert_latest(
        database.options("people"), "person", ["edited", "message_id"], "rejects"
    )
    run_stream_with_restart(spark, database, load_batch, stop_after)
    assert_rows_equal(people.read(), [(10, 9, 3), (11, 0, None), (12, None, None)])
    assert_rows_equal(rejects.read(), [(2, None, 1), (5, None, 1)])


def test_single_file_collection_can_be_streamed(spark, database, awkward_dir):
    source = Database(spark, awkward_dir).collection("customer_updates")
    load_batch = append_new_messages(database.options("landed"), "update_id")
    start_loading(
        read_as_stream(source, source.read().schema),
        load_batch,
        f"{database.folder}/_progress",
    ).awaitTermination()
    assert (
        database.read("landed").count()
        == source.read().select("update_id").distinct().count()
    )


def test_streaming_preserves_partition_values(spark, database):
    rows = [(1, ""), (2, None), (3, "~"), (4, "a/b")]
    source = database.collection("in box")
    source.write(
        create_local_dataframe(spark, rows, "id int, key string"),
        partitioning=Partitioning(columns=("key",)),
    )
    load_batch = append_new_messages(database.options("landed"), "id")
    start_loading(
        read_as_stream(source, "id int, key string"),
        load_batch,
        f"{database.folder}/_progress",
    ).awaitTermination()
    assert_rows_equal(database.read("landed"), rows)
