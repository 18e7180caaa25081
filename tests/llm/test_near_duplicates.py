import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from docferry.frames import create_local_dataframe
from docferry.llm import near_duplicates
from docferry.llm.components import connected_components
from docferry.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from docferry.llm.queries import NEAR_DUPLICATE_GROUPS_SQL, near_duplicate_groups
from docferry.llm.similarity import TileMember, SimilarityConfig
from docferry.scratch import Workspace
from docferry.session import session_settings
from tests.llm import brute_force
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    make_numbered_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, assert_rows_equal

MANY_TASKS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def assert_matches_brute_force(spark, texts):
    result = group_near_duplicates(make_numbered_documents(spark, texts)).drop(
        "group_size"
    )
    assert_rows_equal(result, brute_force.near_duplicate_groups(enumerate(texts)))


def unique_words(prefix, count):
    return " ".join(f"{prefix}{i}" for i in range(count))


def test_sample_data_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        near_duplicate_groups(spark, sample_dir), NEAR_DUPLICATE_GROUPS_SQL, sample_dir
    )


def test_edge_cases_chains_and_borderline_pairs_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        "",
        "a b c",
        "A  b\nc",
        "c b a",
        "a b c d",
        replace_random_words(EDGE_CASE_TEXTS[-1], 500, 0),
    ]
    for size in (4, 40, 128, 132, 400, 4000):
        for name, shared in (("at", size * 3 // 4), ("below", size * 3 // 4 - 1)):
            texts += [
                unique_words(f"{name}{size}x", size + 4),
                unique_words(f"{name}{size}x", shared + 4),
            ]
    for step in range(25):
        texts.append(
            replace_random_words(texts[-1], 4, step) if step else prose(200, "chain")
        )
    random.Random(0).shuffle(texts)
    assert_matches_brute_force(spark, texts)


def test_handles_large_group_outliers_and_shared_passage_across_tiles(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "TILE_SHINGLES", 5000)
    monkeypatch.setattr("docferry.llm.corpus.BROADCAST_ROWS", -1)
    original = prose(150, "original")
    passage = prose(100, "passage")
    texts = [
        replace_random_words(original, 1 + seed % 6, seed) for seed in range(300)
    ] + [replace_random_words(original, 2, 7)] * 100
    texts += [f"{passage} {prose(10 + seed % 40, seed)}" for seed in range(150)]
    with session_settings(spark, MANY_TASKS_CONF):
        assert_matches_brute_force(spark, texts)


def test_shared_template_does_not_cause_all_pairs_comparison(spark, monkeypatch):
    member_counts = []
    original_links = near_duplicates._links
    monkeypatch.setattr(near_duplicates, "TILE_SHINGLES", 5000)
    monkeypatch.setattr(
        near_duplicates,
        "_links",
        lambda df, config: member_counts.append(df.count())
        or original_links(df, config),
    )
    texts = [f"{prose(400, 'template')} {prose(85, seed)}" for seed in range(400)]
    groups = group_near_duplicates(
        make_numbered_documents(spark, [*texts, replace_random_words(texts[5], 3, 0)])
    )
    assert_rows_equal(
        groups.filter("NOT kept").select("doc_id", "component_id"), [(400, 5)]
    )
    assert len(texts) < sum(member_counts) < 4 * len(texts)


def test_keeps_one_row_per_group_with_edge_case_ids_and_conflicting_columns(spark):
    first, second, third = (prose(80, seed) for seed in range(3))
    rows = [
        (None, first),
        (7, first),
        (7, first),
        (9, replace_random_words(first, 1, 0)),
        (9, second),
        (None, third),
        (None, third),
    ]
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(documents(spark, [*rows, (1, None), (1, None)]))
    )
    expected = [(7, first), (9, second), (None, third), (1, None), (1, None)]
    assert_rows_equal(
        deduplicated, [(*row, *["mine"] * len(CONFLICTING_COLUMNS)) for row in expected]
    )


def test_empty_input(spark):
    assert group_near_duplicates(documents(spark, [])).isEmpty()


def test_connected_components_of_long_path_and_star_with_high_id_center(
    spark, monkeypatch
):
    monkeypatch.setattr("docferry.llm.components._LINKS_AT_ONCE", 20)
    path = random.Random(1).sample(range(200), 200)
    edges = [
        *zip(path, path[1:], strict=False),
        *((999, leaf) for leaf in range(500, 700)),
        (5, 5),
        (800, 800),
    ]
    with session_settings(
        spark, {**MANY_TASKS_CONF, "spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        roots = connected_components(
            create_local_dataframe(spark, edges, "a bigint, b bigint").repartition(8),
            Workspace(spark),
        )
    assert_rows_equal(
        roots,
        [(node, 0) for node in range(1, 200)]
        + [(node, 500) for node in [*range(501, 700), 999]],
    )


@pytest.mark.parametrize("order", [1, -1])
def test_links_probes_regardless_of_tile_member_order(order):
    shingles = np.arange(100), np.arange(1, 101)
    for indexed_node, probe_node in ((0, 1), (1, 0)):
        tile = [
            TileMember(indexed_node, True, True, shingles[indexed_node]),
            TileMember(probe_node, True, False, shingles[probe_node]),
        ]
        assert list(SimilarityConfig().links(tile[::order])) == [
            (probe_node, indexed_node)
        ]


def test_similarity_estimate_does_not_prune_pairs_at_threshold():
    rng = np.random.default_rng(0)
    for _ in range(2000):
        hashes = rng.integers(-(2**63), 2**63, 8 * rng.integers(1, 200))
        num_unshared = len(hashes) // 8
        members = [
            TileMember(0, True, True, np.sort(hashes[num_unshared:])),
            TileMember(1, False, True, np.sort(hashes[:-num_unshared])),
        ]
        assert list(SimilarityConfig().links(members)) == [(0, 1)]


def test_false_negative_probability_at_threshold_is_within_documented_bound(spark):
    config, size = SimilarityConfig(), F.col("size")
    sizes = create_local_dataframe(
        spark,
        [(size,) for size in (4, 128, 132, 160, 256, 1000, 100_000)],
        "size bigint",
    )
    for total, min_shared in sizes.select(
        size, config.least_shared(size, size * 0.75, size * 0.75)
    ).collect():
        shared, sample_size = total * 3 // 4, min(total, config.sketch_size)
        miss_combinations = sum(
            math.comb(shared, n) * math.comb(total - shared, sample_size - n)
            for n in range(math.ceil(min_shared))
        )
        assert 3 * miss_combinations / math.comb(total, sample_size) < 1e-5


def test_rejects_invalid_config():
    with pytest.raises(ValueError):
        SimilarityConfig(percent=0)
