"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py SOURCE_DIR TARGET_DIR

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``, ``labels`` and
``benchmark`` tables. All stages except the last preserve their input columns, regardless of name. Any column may
be null, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from docferry import build_session
from docferry.llm.decontamination import drop_contaminated
from docferry.llm.near_duplicates import drop_near_duplicates
from docferry.llm.quality_rules import drop_low_quality
from docferry.llm.queries import SHARDS, mix_by_source, read_table, trusted_texts
from docferry.llm.sharding import SlotMapStore, shard_documents, write_shards
from docferry.scratch import Workspace, new_scratch_path


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, short, repetitive, or unlike the trusted texts. Duplicate rows get the same result."""
    return drop_low_quality(docs, trusted_texts(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate cluster. Texts with no words are all kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% overlap with benchmark passages. Texts with no words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times to approximate the target weight of each source, including null."""
    return mix_by_source(docs).documents


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the ``size``, ``virtual_slot``, ``shard`` and ``position`` columns, replacing any that already exist."""
    return shard_documents(docs, SHARDS, SlotMapStore(spark, new_scratch_path(spark)))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is checkpointed as Parquet in the shared directory, so losing an executor only reruns its
    own tasks. Each checkpoint is deleted once the next one has been written.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_workspace = Workspace(spark)
    for _, stage in STAGES:
        current_workspace = Workspace(spark)
        with previous_workspace:
            docs = current_workspace.table(stage(spark, docs, sf_dir))
        previous_workspace = current_workspace
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("source_dir", help="the folder with the input tables")
    parser.add_argument("target_dir", help="a new folder for the shards")
    args = parser.parse_args()
    write_shards(
        run(build_session("corpus-pipeline"), args.source_dir), args.target_dir
    )


if __name__ == "__main__":
    main()
