"""Tests for joining keys and labels to documents using a broadcast, a Bloom filter or a saturated Bloom filter."""

import pytest

from docferry.frames import create_local_dataframe
from docferry.llm import corpus
from docferry.llm.corpus import (
    binary_labels,
    document_key,
    labelled_texts,
    with_keys,
    without_keys,
)
from docferry.scratch import materialize
from docferry.session import session_settings
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal

STATIC_PLAN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}
ROWS = [*EDGE_CASE_ROWS, *((doc_id, f"text {doc_id}") for doc_id in range(100, 3000))]


@pytest.fixture(
    params=[(10_000, 1000), (-1, 1000), (-1, 1)],
    ids=["broadcast", "filter", "full filter"],
)
def each_plan(request, monkeypatch):
    monkeypatch.setattr(corpus, "BROADCAST_ROWS", request.param[0])
    monkeypatch.setattr(corpus, "FILTER_BLOCKS", request.param[1])


def count_shuffled_rows(df):
    """Execute a DataFrame and return the total number of shuffle records written."""

    def sum_shuffle_records(plan):
        written = (
            plan.metrics().apply("shuffleRecordsWritten").value()
            if plan.nodeName() == "Exchange"
            else 0
        )
        return written + sum(
            sum_shuffle_records(plan.children().apply(i))
            for i in range(plan.children().size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def test_with_keys_and_without_keys_are_complementary(spark, each_plan):
    docs = with_conflicting_columns(documents(spark, ROWS)).selectExpr(
        "*", "7 AS block"
    )
    keys = materialize(
        docs.filter("coalesce(doc_id, 0) % 3 = 0").select(document_key().alias("key"))
    )
    expected = [(*row, *["mine"] * len(CONFLICTING_COLUMNS), 7) for row in ROWS]
    assert_rows_equal(
        with_keys(docs, keys), [row for row in expected if not (row[0] or 0) % 3]
    )
    assert_rows_equal(
        without_keys(docs, keys), [row for row in expected if (row[0] or 0) % 3]
    )
    assert_rows_equal(without_keys(docs, keys.limit(0)), expected)


def test_joins_labels_to_texts_across_int_and_bigint_ids(spark, each_plan):
    label_rows = [
        (0, 1),
        (99, 0),
        (100, 0),
        (100, 1),
        (101, 2),
        (102, None),
        (None, 1),
        (2**40, 1),
    ]
    labels = materialize(
        binary_labels(
            create_local_dataframe(spark, label_rows, "doc_id bigint, label int")
        )
    )
    docs = documents(spark, ROWS).selectExpr("int(doc_id) AS doc_id", "text")
    expected_labels = {0: 1, 99: 0, 100: 1}
    assert_rows_equal(
        labelled_texts(docs, labels),
        [(*row, expected_labels[row[0]]) for row in ROWS if row[0] in expected_labels],
    )


@pytest.mark.parametrize("choose", [with_keys, without_keys])
def test_bloom_filter_limits_shuffle_when_keys_exceed_broadcast_limit(
    spark, monkeypatch, choose
):
    monkeypatch.setattr(corpus, "BROADCAST_ROWS", 100)
    docs = materialize(
        spark.range(50_000).selectExpr("id AS doc_id", "string(id) AS text")
    )
    keys = materialize(
        docs.filter("doc_id % 50 = 0").select(document_key().alias("key"))
    )
    with session_settings(spark, STATIC_PLAN_CONF):
        assert 2 * 1000 <= count_shuffled_rows(choose(docs, keys)) < 2 * 1000 + 250
