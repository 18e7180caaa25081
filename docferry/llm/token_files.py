"""Parquet storage for a tokenised corpus, optimised for selective reads.

``<folder>/tokens`` has one row per document, sorted by ascending ``doc_id`` within and across files. Token ids are
stored in a list column. Row groups and pages are small and every column has a page index, so reading a few documents
scans only their pages, and reading lengths scans no token data.

Each row stores its ``offset`` within its ``part``. ``<folder>/parts`` stores the global token offset of each part.
It is written last, so its presence marks the corpus as complete.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docferry.llm.encoding import Encoder
from docferry.llm.tasks import Columns, map_batches, text_chunks
from docferry.llm.words import list_array, counts_to_offsets
from docferry.sources.files import escape_glob

# Each chunk is matched against the worker's entire word cache, so use larger chunks than the default.
_ENCODING_CHUNK_BYTES = 2**22


@dataclass(frozen=True)
class TokenLayout:
    """Parquet layout options for token files.

    Attributes:
        encoding: Token id encoding: ``dictionary``, which uses only as many bits as a row group's distinct ids
            need, or ``delta``. The other columns increase steadily and are always delta-encoded.
        row_group_bytes: Size of a row group, the unit that a task reads.
        page_rows: Maximum number of documents per page, the unit that the page index can skip.
    """

    encoding: str = "dictionary"
    row_group_bytes: int = 16 * 2**20
    page_rows: int = 128
    compression: str = "zstd"

    def writer_options(self) -> dict[str, str]:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError("encoding must be 'dictionary' or 'delta'")
        return {
            "compression": self.compression,
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": "false",
            "parquet.enable.dictionary#ids.list.element": str(
                self.encoding == "dictionary"
            ).lower(),
            "parquet.block.size": str(self.row_group_bytes),
            "parquet.page.row.count.limit": str(self.page_rows),
            "parquet.page.size.row.check.min": str(min(self.page_rows, 16)),
        }


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str | Path,
    eos_id: int,
    layout: TokenLayout = TokenLayout(),
) -> None:
    """Tokenise each text, append ``eos_id``, and write the token ids to a new folder.

    ``tokenizer_path`` is a ``tokenizers`` JSON file, which is read on the driver and broadcast to the executors. Texts
    are sorted before encoding, so token ids are never shuffled.

    A null or empty text produces only ``eos_id``, and texts are never truncated. Null ``doc_id`` values sort first.
    Rows with a duplicate ``doc_id`` are all written, ordered by text hash. Empty input produces an empty corpus.
    """
    spark = docs.sparkSession
    # Each worker deserialises a broadcast value once, so an encoder cached in it is reused across that worker's tasks.
    broadcast_state = spark.sparkContext.broadcast(
        {"json": Path(tokenizer_path).read_text("utf-8")}
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = Encoder(broadcast_state.value["json"])
        tokens_written = 0
        for chunk in text_chunks(batches, _ENCODING_CHUNK_BYTES):
            encoded = broadcast_state.value["encoder"].encode(chunk["text"])
            boundaries = encoded.offsets.to_numpy()
            counts = np.diff(boundaries) + 1
            ids = list_array(
                np.insert(encoded.values.to_numpy(), boundaries[1:], eos_id), counts
            )
            offsets = tokens_written + counts_to_offsets(counts)
            yield {
                "doc_id": chunk["doc_id"],
                "offset": offsets[:-1],
                "n_tokens": counts,
                "ids": ids,
            }
            tokens_written = offsets[-1]

    sort_keys = ["doc_id", F.xxhash64("text")]
    sorted_df = (
        docs.select("doc_id", "text")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    valid_df = sorted_df.withColumn("text", F.make_valid_utf8("text"))
    tokens_df = map_batches(
        valid_df,
        encode_batches,
        "doc_id bigint, offset bigint, n_tokens bigint, ids array<int>",
    )
    writer = tokens_df.withColumn("part", F.spark_partition_id()).write.options(
        **layout.writer_options()
    )
    try:
        writer.parquet(f"{folder}/tokens")
    finally:
        broadcast_state.destroy()

    parts_df = (
        _read_table(spark, folder, "tokens")
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("part_tokens"))
    )
    part_start = F.sum("part_tokens").over(Window.orderBy("part")) - F.col(
        "part_tokens"
    )
    parts_df.withColumn("part_start", part_start).write.parquet(f"{folder}/parts")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document: ``doc_id``, ``start`` (its global token offset), ``n_tokens`` and ``ids``.

    Supports predicate pushdown on ``doc_id`` and column pruning. The broadcast table has only one row per file.
    """
    joined_df = _read_table(spark, folder, "tokens").join(
        F.broadcast(_read_table(spark, folder, "parts")), "part"
    )
    return joined_df.selectExpr(
        "doc_id", "part_start + offset AS start", "n_tokens", "ids"
    )


def _read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return spark.read.parquet(escape_glob(f"{folder}/{table_name}"))
