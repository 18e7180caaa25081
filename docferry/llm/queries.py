"""The operators with their production settings.

Each query reads full Parquet tables from a directory containing ``documents``, ``labels``, ``benchmark`` and ``pages``.
Where a result can be expressed in SQL, the equivalent DuckDB query is defined next to it and used as a test reference.
"""

from __future__ import annotations

import os
import string
import zlib
from collections.abc import Sequence
from itertools import cycle, pairwise
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docferry.llm.corpus import binary_labels, labelled_texts
from docferry.llm.decontamination import find_contamination
from docferry.llm.licenses import scan_licenses
from docferry.llm.main_text import extract_main_text
from docferry.llm.mixing import MixPlan, mix_sources
from docferry.llm.near_duplicates import group_near_duplicates
from docferry.llm.quality_classifier import score_quality, train_quality_model
from docferry.llm.quality_rules import evaluate_quality
from docferry.llm.quotas import Source
from docferry.llm.sharding import SlotMapStore, shard_documents
from docferry.llm.token_files import read_token_files, write_token_files
from docferry.llm.toxicity import score_toxicity, train_toxicity_model
from docferry.scratch import materialize, new_scratch_path
from docferry.sources.files import escape_glob

SHARDS = 40
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1

_LOWER_TEXT_SQL = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_PLAIN_WORDS_SQL = (
    rf"regexp_extract_all({_LOWER_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)


def read_table(spark: SparkSession, source_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(escape_glob(f"{source_dir}/{table_name}.parquet"))


def trusted_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the texts of the documents labelled as high quality."""
    positive_labels = materialize(
        binary_labels(_labels(spark, source_dir, "quality").filter("label = 1"))
    )
    return labelled_texts(
        read_table(spark, source_dir, "documents"), positive_labels
    ).select("text")


def mix_by_source(docs: DataFrame) -> MixPlan:
    """Plan a mix the size of the corpus, weighting the ``source`` values 1, 2, 3, 1, 2, 3 and so on."""

    def assign_weights(sources: Sequence[Source]) -> dict[Source, float]:
        return dict(zip(sources, cycle((1, 2, 3))))

    return mix_sources(docs, F.array("source"), assign_weights)


NEAR_DUPLICATE_GROUPS_SQL = rf"""
    WITH RECURSIVE
    split AS (SELECT doc_id, regexp_extract_all({_LOWER_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents),
    shingles AS (
        SELECT DISTINCT doc_id,
               unnest(list_transform(range(1, greatest(len(words) - 3, 2)), lambda i: words[i:i + 4])) AS shingle
        FROM split WHERE len(words) > 0
    ),
    sets AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
    links AS (
        SELECT one.doc_id AS one_id, other.doc_id AS other_id FROM sets AS one JOIN sets AS other USING (shingle)
        GROUP BY one.doc_id, other.doc_id, one.size, other.size
        HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))
    ),
    reached(doc_id, other_id) AS (
        SELECT doc_id, doc_id FROM documents
        UNION SELECT doc_id, links.other_id FROM reached JOIN links ON one_id = reached.other_id
    )
    SELECT doc_id, coalesce(max(size), 0) AS n_shingles, min(other_id) AS component_id,
           doc_id = min(other_id) AS kept, count(*) AS group_size
    FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM sets) USING (doc_id)
    GROUP BY doc_id
"""


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps the document."""
    return group_near_duplicates(read_table(spark, source_dir, "documents"))


BENCHMARK_CONTAMINATION_SQL = f"""
    WITH
    texts AS (SELECT doc_id, {_PLAIN_WORDS_SQL} AS words FROM documents),
    items AS (SELECT item_id, {_PLAIN_WORDS_SQL} AS words FROM benchmark),
    windows AS (
        SELECT item_id::VARCHAR AS item,
               unnest(list_transform(range(1, greatest(len(words) - 11, 2)), lambda i: words[i:i + 12])) AS run
        FROM items WHERE len(words) > 0
    ),
    runs AS (
        SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS place,
               unnest(list_transform(range(1, len(words) - width + 2), lambda i: words[i:i + width - 1])) AS run
        FROM texts, (SELECT DISTINCT len(run) AS width FROM windows)
    ),
    hits AS (SELECT doc_id, item, unnest(range(place, place + len(run))) AS word FROM runs JOIN windows USING (run))
    SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
           n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
    FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id)
    GROUP BY doc_id, n_words
"""


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's count of words matching benchmark passages, with a digest of the matched items."""
    matches = find_contamination(
        read_table(spark, source_dir, "documents"),
        read_table(spark, source_dir, "benchmark"),
    )
    digest_exprs = [
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
    ]
    return matches.selectExpr(
        "doc_id", "n_words", "n_hit", *digest_exprs, "contaminated"
    )


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out a quarter of the labels from training."""
    docs = read_table(spark, source_dir, "documents")
    held_out = _in_fold(2, of=4)
    model = train_quality_model(
        docs, _labels(spark, source_dir, "quality").filter(~held_out)
    )
    return _predictions(score_quality(docs, model), held_out, 0.7)


def license_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the licenses each document mentions, their strictest terms and their locations in the text."""
    return scan_licenses(read_table(spark, source_dir, "documents"))


def shard_assignments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign documents to shards balanced by byte size, with consecutive ``slot`` numbers within each shard."""
    store = SlotMapStore(spark, new_scratch_path(spark))
    passthrough_cols = ["doc_id", F.crc32("text").alias("text_crc32")]
    sharded_df = shard_documents(
        read_table(spark, source_dir, "documents"), SHARDS, store, passthrough_cols
    )
    shard_exprs = [
        "'bytes' AS law",
        "shard",
        "position AS slot",
        "CAST(NULL AS int) AS grown_shard",
        "virtual_slot",
    ]
    return sharded_df.selectExpr("doc_id", "size", "text_crc32", *shard_exprs)


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's surface counts and whether it is similar enough to the trusted texts to be kept."""
    return evaluate_quality(
        read_table(spark, source_dir, "documents"), trusted_texts(spark, source_dir)
    )


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, holding out a fifth of the labels from training."""
    docs = read_table(spark, source_dir, "documents")
    held_out = _in_fold(0, of=5)
    model = train_toxicity_model(
        docs, _labels(spark, source_dir, "toxic").filter(~held_out)
    )
    return _predictions(score_toxicity(docs, model), held_out, 0.5)


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    articles = extract_main_text(read_table(spark, source_dir, "pages"))
    return articles.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def token_digests(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the documents as token files, then read back each one's offset, length and token id checksum.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """

    def compute_checksums(ids: pa.Array) -> pa.Array:
        values = ids.values.to_numpy().astype("<i4", copy=False)
        return pa.array(
            [
                zlib.crc32(values[start:end])
                for start, end in pairwise(ids.offsets.to_pylist())
            ],
            pa.int64(),
        )

    folder = new_scratch_path(spark)
    tokenizer = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    write_token_files(
        read_table(spark, source_dir, "documents"), folder, tokenizer, END_OF_DOCUMENT
    )
    checksum = F.arrow_udf(compute_checksums, "bigint")("ids")
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", checksum.alias("ids_crc32")
    )


def mix_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, with its source's size and target."""
    mix = mix_by_source(read_table(spark, source_dir, "documents"))
    joined_df = mix.choices.join(
        F.broadcast(mix.sources.withColumn("pattern", F.array("source"))), "pattern"
    )
    return joined_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _labels(spark: SparkSession, source_dir: str, label_col: str) -> DataFrame:
    return read_table(spark, source_dir, "labels").select(
        "doc_id", F.col(label_col).alias("label")
    )


def _predictions(scores: DataFrame, held_out: Column, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
