import os
import zlib
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from docferry.llm.encoding import Encoder
from docferry.llm.queries import TOKENIZER_FILE, token_digests
from docferry.llm.token_files import TokenLayout, read_token_files, write_token_files
from docferry.session import session_settings
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    make_numbered_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import (
    assert_rows_equal,
    get_physical_plan,
    collect_rows,
    read_table_rows,
)

TEXT_FRAGMENTS = [
    *" \n\t\x0b\x1c\x85 '.,=<|>9sAİΣßé̸́ 📦ª中",
    "'ll",
    "word",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


def get_tokenizer_path(name=TOKENIZER_FILE):
    return Path(os.environ["TOKENIZER_DIR"], name)


def encode_texts(texts, tokenizer=None):
    tokenizer = tokenizer or Tokenizer.from_file(str(get_tokenizer_path()))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize(
    ("name", "by_word"), [(TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_reference_tokenizer(monkeypatch, name, by_word):
    monkeypatch.setattr("docferry.llm.encoding._MEMORY_BYTES", 20_000)
    tokenizer_json = get_tokenizer_path(name).read_text()
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(max_examples=400)
    @given(
        st.lists(
            st.none()
            | st.text()
            | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join),
            min_size=1,
        )
    )
    def assert_token_ids_match(texts):
        assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == encode_texts(
            texts, tokenizer
        )

    assert_token_ids_match()
    assert encoder.by_word is by_word


def test_sample_data_digests_match_reference_tokenizer(spark, sample_dir):
    docs = sorted(
        read_table_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
    )
    sequences = [[*ids, 1] for ids in encode_texts(row["text"] for row in docs)]
    docs_with_offsets = zip(
        docs, accumulate(map(len, sequences), initial=0), sequences, strict=False
    )
    expected = [
        (row["doc_id"], start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for row, start, ids in docs_with_offsets
    ]
    assert_rows_equal(token_digests(spark, sample_dir), expected)


def test_edge_case_rows_produce_contiguous_token_stream(spark, tmp_path):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(
            with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)),
            str(tmp_path),
            get_tokenizer_path(),
            7,
        )
    stored = read_token_files(spark, str(tmp_path))
    sequences = encode_texts(text for _, text in EDGE_CASE_ROWS)
    assert_rows_equal(
        stored.select("doc_id", "ids"),
        [
            (row[0], [*ids, 7])
            for row, ids in zip(EDGE_CASE_ROWS, sequences, strict=True)
        ],
    )
    rows = collect_rows(stored.drop("ids").orderBy("start"))
    assert [row["start"] for row in rows] == [
        0,
        *accumulate(row["n_tokens"] for row in rows[:-1]),
    ]
    assert [row["doc_id"] for row in rows] == [
        None,
        None,
        *sorted(row["doc_id"] for row in rows[2:]),
    ]


def test_empty_input(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), get_tokenizer_path(), 1)
    assert read_token_files(spark, str(tmp_path)).isEmpty()


@pytest.mark.parametrize(
    ("encoding", "stored"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_files_support_predicate_pushdown_and_column_pruning(
    spark, tmp_path, encoding, stored
):
    docs = make_numbered_documents(spark, [prose(300, seed) for seed in range(1000)])
    write_token_files(
        docs,
        str(tmp_path),
        get_tokenizer_path(),
        1,
        TokenLayout(encoding, 100_000, page_rows=20),
    )
    footers = [
        pq.read_metadata(path) for path in sorted(tmp_path.glob("tokens/*.parquet"))
    ]
    row_groups = [
        footer.row_group(i) for footer in footers for i in range(footer.num_row_groups)
    ]
    assert len(row_groups) > 3
    assert all(
        prev.column(0).statistics.max < curr.column(0).statistics.min
        for prev, curr in pairwise(row_groups)
    )
    for ids_chunk in (group.column(3) for group in row_groups):
        assert (
            stored in ids_chunk.encodings
            and ids_chunk.has_offset_index
            and ids_chunk.total_compressed_size < 130_000
        )
    assert all(group.column(0).has_column_index for group in row_groups)

    plan = get_physical_plan(
        read_token_files(spark, str(tmp_path))
        .filter("doc_id = 500")
        .select("start", "n_tokens")
    )
    assert "EqualTo(doc_id,500)" in plan and "ids" not in plan.replace(
        str(tmp_path), ""
    )
