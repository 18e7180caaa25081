import random

import pytest

from docferry.frames import create_local_dataframe
from docferry.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_contamination,
)
from docferry.llm.queries import BENCHMARK_CONTAMINATION_SQL, benchmark_contamination
from tests.llm import brute_force
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    make_numbered_documents,
    prose,
    with_conflicting_columns,
    generate_words,
)
from tests.support import assert_matches_sql, assert_rows_equal


def make_benchmark(spark, items):
    return create_local_dataframe(spark, items, "item_id bigint, text string")


def test_sample_data_matches_reference_sql(spark, sample_dir):
    result = benchmark_contamination(spark, sample_dir)
    assert_matches_sql(result, BENCHMARK_CONTAMINATION_SQL, sample_dir)
    assert not result.filter("contaminated").isEmpty()


def test_edge_case_documents_and_items_match_brute_force(spark):
    item_words = generate_words(30, "item")
    tail = " ".join(EDGE_CASE_ROWS[12][1].split()[-13:])
    items = [
        (10, " ".join(item_words)),
        (9, " ".join(item_words[5:20])),
        (9, "ONE"),
        (None, "go go"),
    ]
    items += [(3, None), (4, "?"), (5, tail)]
    rows = [
        *EDGE_CASE_ROWS,
        (50, ", ".join(item_words).upper()),
        (51, " ".join(item_words[:12])),
        (52, " ".join(item_words[17:] + item_words[:13])),
    ]
    result = find_contamination(
        with_conflicting_columns(documents(spark, rows)),
        make_benchmark(spark, items * 2),
    )
    assert_rows_equal(result.drop("spans"), brute_force.contamination(rows, items))


@pytest.mark.parametrize(
    ("shingle_words", "filter_bits"), [(2, 2**27), (5, 64), (9, 2**27)]
)
def test_result_is_independent_of_shingle_size_and_filter_saturation(
    spark, monkeypatch, shingle_words, filter_bits
):
    monkeypatch.setattr("docferry.llm.decontamination._MOST_FILTER_BITS", filter_bits)
    rng = random.Random(shingle_words)
    texts = [" ".join(rng.choices("abc", k=rng.randrange(80))) for _ in range(150)]
    items = [
        (item_id, " ".join(rng.choices("abc", k=rng.randrange(3, 20))))
        for item_id in range(25)
    ]
    result = find_contamination(
        make_numbered_documents(spark, texts),
        make_benchmark(spark, items),
        OverlapConfig(7, 5, shingle_words),
    )
    assert_rows_equal(
        result.drop("spans"),
        brute_force.contamination(enumerate(texts), items, window=7),
    )


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    texts = [f"{prose(38, 0)} secret answer", f"{prose(39, 0)} secret answer", None]
    items = [(1, "Secret answer!")]
    docs = with_conflicting_columns(make_numbered_documents(spark, texts))
    spans = (
        find_contamination(docs, make_benchmark(spark, items))
        .filter("doc_id = 0")
        .select("spans")
    )
    assert_rows_equal(spans, [([{"start": 38, "end": 40}],)])
    expected = [
        (doc_id, texts[doc_id], *["mine"] * len(CONFLICTING_COLUMNS))
        for doc_id in (1, 2)
    ]
    assert_rows_equal(drop_contaminated(docs, make_benchmark(spark, items)), expected)


def test_empty_tables(spark):
    assert find_contamination(
        documents(spark, []), make_benchmark(spark, [(1, "a")])
    ).isEmpty()
    assert_rows_equal(
        find_contamination(
            make_numbered_documents(spark, ["a b"]), make_benchmark(spark, [])
        ),
        [(0, 2, 0, [], [], False)],
    )
