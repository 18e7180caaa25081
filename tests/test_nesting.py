import random
from itertools import batched

import pytest

from docferry.frames import create_local_dataframe
from docferry.operators.nesting import embed_children, embed_in_buckets, flatten
from tests.support import assert_rows_equal, get_physical_plan


def test_flatten_prefixes_colliding_names_with_field_path(spark):
    documents_df = spark.sql(
        "SELECT 1 AS id, named_struct('id', 2, 'geo', named_struct('a.b', 3)) AS home, array('x', NULL) AS tags"
    )
    row = {"id": 1, "home_id": 2, "a.b": 3}
    expected = [{**row, "tag_no": 1, "tags": "x"}, {**row, "tag_no": 2, "tags": None}]
    assert_rows_equal(flatten(documents_df, "tags", "tag_no"), expected)


def test_embeds_child_with_all_null_fields(spark):
    children_df = create_local_dataframe(
        spark, [(0, None), (0, 1), (7, 1)], "parent bigint, n int"
    )
    documents_df = embed_children(
        spark.range(2), "id", children_df, "parent", ["n"], into="children"
    )
    assert_rows_equal(documents_df, [(0, [{"n": None}, {"n": 1}]), (1, [])])


@pytest.mark.parametrize("splits", [1, 8])
def test_hot_parent_key_yields_one_document_regardless_of_child_partitioning(
    spark, splits
):
    parents_df = create_local_dataframe(
        spark, [(1, -0.0), (2, None), (3, 1.0)], "id int, ratio double"
    )
    owner_expr = "CASE WHEN id % 3 = 0 THEN 1 WHEN id IN (1, 38) THEN 2 WHEN id % 3 = 2 THEN 7 END AS owner"
    children_df = spark.range(0, 30_000, 1, splits).selectExpr(owner_expr, "-id AS n")
    documents_df = embed_children(
        parents_df, "id", children_df, "owner", ["n"], into="list"
    )
    expected = [
        (1, -0.0, list(range(-29_997, 1, 3))),
        (2, None, [-38, -1]),
        (3, 1.0, []),
    ]
    assert_rows_equal(documents_df.select("id", "ratio", "list.n"), expected)


def test_children_are_scanned_once_and_orphans_do_not_trigger_size_limit(
    spark, monkeypatch
):
    monkeypatch.setattr("docferry.operators.nesting._LARGEST_VALUE_BYTES", 1000)
    children_df = spark.range(0, 500, 1, 8).selectExpr(
        "least(id, 2) AS owner", "id AS n"
    )
    documents_df = embed_children(
        spark.range(2), "id", children_df, "owner", ["n"], into="list"
    )
    assert get_physical_plan(documents_df).count("Range (0, 500") == 1
    assert_rows_equal(documents_df.select("id", "list.n"), [(0, [0]), (1, [1])])
    with pytest.raises(Exception, match="use embed_in_buckets: 2"):
        embed_children(
            spark.range(3), "id", children_df, "owner", ["n"], into="list"
        ).collect()


@pytest.mark.parametrize(
    "busy_owner_rows", [0, 50, 10_000], ids=["all busy", "some busy", "none busy"]
)
def test_buckets_are_independent_of_hot_key_threshold(spark, busy_owner_rows):
    rng = random.Random(3)
    sale_ids = {
        *range(100),
        *range(2**62, 2**62 + 100),
        *(rng.randrange(-(2**63), 2**63) for _ in range(200)),
    }
    rows = [
        (rng.choice([None, None, 1, 1, rng.randrange(2, 30)]), sale_id)
        for sale_id in sorted(sale_ids)
    ]
    expected = [
        (
            group_key,
            bucket_no,
            [{"shop": group_key, "sale": sale_id} for sale_id in bucket],
        )
        for group_key in {group_key for group_key, _ in rows}
        for bucket_no, bucket in enumerate(
            batched([sale_id for shop, sale_id in rows if shop == group_key], 7)
        )
    ]
    sales_df = create_local_dataframe(
        spark, rows + rows[::3] + rows[:1] * 200, "shop int, sale bigint"
    )
    assert_rows_equal(
        embed_in_buckets(sales_df, "shop", "sale", 7, "sales", busy_owner_rows),
        expected,
    )


def test_bucketing_without_hot_keys_shuffles_once(spark):
    sales_df = spark.range(100).selectExpr("id % 3 AS shop", "id")
    assert (
        get_physical_plan(embed_in_buckets(sales_df, "shop", "id", 7, "sales")).count(
            ") Exchange"
        )
        == 1
    )


def test_hot_key_rows_are_read_from_one_intermediate_table(spark):
    sales_df = spark.range(100).selectExpr("least(id, 3) AS shop", "id")
    assert (
        get_physical_plan(
            embed_in_buckets(sales_df, "shop", "id", 7, "sales", busy_owner_rows=10)
        ).count("Range (0, 100")
        == 1
    )
