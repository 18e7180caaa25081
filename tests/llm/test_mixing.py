from collections import Counter
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from docferry import DocferryError
from docferry.frames import create_local_dataframe
from docferry.llm.mixing import mix_sources
from docferry.llm.queries import mix_by_source, mix_shares
from docferry.llm.quotas import capped_targets, route_words
from tests.llm import brute_force
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    sample_tables_at_scale,
    with_conflicting_columns,
)
from tests.support import (
    assert_rows_equal,
    get_physical_plan,
    collect_rows,
    read_table_rows,
)


def test_redistributes_excess_until_no_source_exceeds_its_cap():
    sizes = {"a": 1, "b": 11, "c": 60, "d": 28, "e": 5}
    weights = {"a": 3, "b": 2, "c": 1, "d": 1}
    assert capped_targets(sizes, weights, 100, 3) == {
        "a": 3,
        "b": 33,
        "c": 32,
        "d": 32,
        "e": 0,
    }


@settings(max_examples=60)
@given(
    st.sets(st.sampled_from(["a", "b", "c", "ab", "bc", "ac"]), max_size=4),
    st.tuples(*[st.integers(0, 6)] * 3),
)
def test_route_words_finds_min_cost_max_flow(pattern_names, quota_values):
    patterns = sorted(map(tuple, pattern_names))
    quotas = dict(zip("abc", quota_values, strict=True))
    arcs = [(pattern, source) for pattern in patterns for source in pattern]

    def score_flows(flows):
        outflow, inflow = Counter(), Counter()
        for (pattern, source), words in flows:
            outflow[pattern] += words
            inflow[source] += words
        is_feasible = max(outflow.values(), default=0) <= 3 and all(
            inflow[source] <= quotas[source] for source in inflow
        )
        return (
            is_feasible,
            outflow.total(),
            -sum(words**2 for words in outflow.values()),
        )

    best_score = max(
        score_flows(zip(arcs, amounts, strict=True))
        for amounts in product(range(4), repeat=len(arcs))
    )
    assert (
        score_flows(route_words(dict.fromkeys(patterns, 1), quotas, 3).items())
        == best_score
    )


def test_assigns_shared_documents_to_source_needing_more_upsampling(spark):
    source_lists = (
        [["web"]] * 400
        + [["web", "science", "web"]] * 100
        + [["science"]] * 100
        + [None, [], ["unwanted"]]
    )
    rows = [
        (doc_id, "word " * 10, sources) for doc_id, sources in enumerate(source_lists)
    ]
    docs = create_local_dataframe(
        spark, rows, "doc_id bigint, text string, sources array<string>"
    )
    weights = {"web": 1, "science": 1}
    mix = mix_sources(docs, F.col("sources"), weights, total_words=6000)
    shared_pattern = ("science", "web")
    assert mix.flows == {
        (("web",), "web"): 3000,
        (shared_pattern, "science"): 1500,
        (("science",), "science"): 1500,
    }
    copy_stats = mix.choices.groupBy("pattern").agg(
        F.min("copies"), F.max("copies"), F.sum("copies")
    )
    expected = [
        (["web"], 0, 1, 300),
        (shared_pattern, 1, 2, 150),
        (["science"], 1, 2, 150),
    ]
    assert_rows_equal(copy_stats, [*expected, ([], 0, 0, 0), (["unwanted"], 0, 0, 0)])
    assert "hashpartitioning" not in get_physical_plan(mix.documents)

    same_seed_mix, other_seed_mix = (
        mix_sources(docs.repartition(5), F.col("sources"), weights, 6000, seed=seed)
        for seed in (0, 1)
    )
    assert_rows_equal(same_seed_mix.documents, collect_rows(mix.documents))
    assert not other_seed_mix.choices.exceptAll(mix.choices).isEmpty()
    with pytest.raises(DocferryError, match="max_patterns"):
        mix_sources(docs, F.col("sources"), {}, max_patterns=4)


@pytest.mark.parametrize("wanted", [14_000, 21_000])
def test_short_documents_fill_quota_when_long_document_does_not_fit(spark, wanted):
    sizes = [20_000, *[10] * 1500]
    rows = [
        (doc_id, "a " * size, [source])
        for doc_id, (source, size) in enumerate(product("abcd", sizes))
    ]
    docs = create_local_dataframe(
        spark, rows, "doc_id bigint, text string, sources array<string>"
    )
    mix = mix_sources(
        docs, F.col("sources"), dict.fromkeys("abcd", 1), total_words=4 * wanted
    )
    sampled_words = mix.choices.groupBy("pattern").agg(F.expr("sum(size * copies)"))
    assert_rows_equal(sampled_words, [([source], wanted) for source in "abcd"])


def test_sample_data_mix_meets_weighted_targets(spark):
    data_dir = sample_tables_at_scale(0.01)
    docs = read_table_rows(data_dir, "documents")
    sizes = Counter()
    sampled_words = Counter()
    for row in docs:
        sizes[row["source"]] += len(brute_force.spaced_words(row["text"]))
    weights = {source: 1 + i % 3 for i, source in enumerate(sorted(sizes))}
    rows = collect_rows(mix_shares(spark, data_dir))
    for row in rows:
        sampled_words[row["source"]] += row["taken"]
    for row in rows:
        assert (
            row["source_size"] == sizes[row["source"]]
            and row["taken"] <= 3 * row["size"]
        )
        assert row["target"] == pytest.approx(
            sizes.total() * weights[row["source"]] / sum(weights.values())
        )
        assert sampled_words[row["source"]] == pytest.approx(row["target"], rel=0.03)
    assert len(rows) == len(docs)


def test_edge_case_rows_are_repeated_by_copy_count(spark):
    source = F.expr("CASE WHEN doc_id = 99 THEN 'Z' WHEN doc_id >= 4 THEN 'a' END")
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)).withColumn(
        "source", source
    )
    mix = mix_by_source(docs)
    assert_rows_equal(
        mix.sources.filter("source IS DISTINCT FROM 'a'"),
        [("Z", 180, 540.0, 540), (None, 121, 363.0, 363)],
    )
    choices = collect_rows(mix.choices)
    expected = [
        (row["doc_id"], *["mine"] * len(CONFLICTING_COLUMNS))
        for row in choices
        for _ in range(row["copies"])
    ]
    assert_rows_equal(mix.documents.drop("text", "source"), expected)
    assert (
        len(choices) == len(EDGE_CASE_ROWS)
        and mix_by_source(docs.limit(0)).documents.isEmpty()
    )
