"""Detect and group near-duplicate documents using bottom-k MinHash sketches.

1. One scan keeps the k smallest shingle hashes per document. Documents with identical shingle sets are deduplicated.
2. An inverted index maps each retained hash to a posting list of documents. Similar documents share most of their
   sketches, so each is indexed only under its rarest hashes. This prefix filtering prunes boilerplate postings.
3. Documents in the same posting list are candidates. Their overlap is estimated from the sketch of the union, then
   verified on the full sets. Comparisons run in bounded-size tiles that emit only the edges that merge two groups,
   so candidate pairs are never shuffled.
4. Long posting lists would need a quadratic number of tiles, so they are pruned first. Their members are compared only
   with a leader, which merges a large duplicate group in linear time. Lists that remain long, such as those from
   templated documents, are reindexed on full shingle sets, whose bounds are exact. The rest are compared exhaustively.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from dataclasses import replace
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docferry.frames import create_local_dataframe
from docferry.llm.components import connected_components
from docferry.llm.corpus import (
    document_key,
    join_narrow_table,
    broadcast_if_small,
    with_keys,
    without_keys,
)
from docferry.llm.similarity import TileMember, SimilarityConfig
from docferry.llm.tasks import (
    Columns,
    expand_struct,
    map_batches,
    text_chunks,
    make_text_udf,
)
from docferry.llm.words import list_array
from docferry.scratch import Workspace, materialize

# Approximate number of shingles on each side (probes and targets) of a tile.
TILE_SHINGLES = 250_000

_LINKS_PER_BATCH = 10_000


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``group_size``.

    Each group is a connected component of the similarity graph. ``component_id`` is its smallest id, and only that
    row is marked ``kept``.

    Texts that are null or have no words never match. Texts are never truncated. Duplicate rows are treated like any
    other duplicates, so one of them is kept. Null ids sort last, and ties on id are broken by the text hash. Empty
    input produces no rows.
    """
    return _compute_duplicate_groups(docs, similarity).select(
        "key.doc_id", "n_shingles", "component_id", "kept", "group_size"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the document that ``group_near_duplicates`` keeps from each group, preserving all columns."""
    dropped = _compute_duplicate_groups(docs, similarity).filter("NOT kept")
    unique_docs = without_keys(docs, dropped)
    tied_keys = dropped.filter("repeats_kept")
    if tied_keys.isEmpty():
        return unique_docs
    tied_docs = with_keys(docs, tied_keys).select(
        document_key().alias("key"), F.struct("*").alias("document")
    )
    deduplicated = tied_docs.groupBy("key").agg(
        F.min_by("document", F.xxhash64(F.to_json("document"))).alias("document")
    )
    return unique_docs.union(deduplicated.select("document.*"))


def _compute_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    texts = docs.select(document_key().alias("key"), "text")
    with Workspace(docs.sparkSession) as workspace:
        sketches = workspace.table(
            _compute_sketches(texts, similarity).withColumn(
                "node", F.monotonically_increasing_id()
            )
        )
        non_empty = sketches.filter("size > 0")
        fingerprint_groups = non_empty.groupBy("fingerprint").agg(
            F.min("node").alias("first"), F.count("*").alias("rows")
        )
        duplicate_groups = broadcast_if_small(
            workspace.table(fingerprint_groups.filter("rows > 1"))
        )
        duplicates = workspace.table(
            non_empty.join(duplicate_groups, "fingerprint")
            .filter("node != first")
            .select("node", "first")
        )
        distinct_sketches = non_empty.join(
            broadcast_if_small(duplicates), "node", "left_anti"
        )

        postings = _build_inverted_index(distinct_sketches, similarity, workspace)
        roots = _merge_linked_groups(
            postings,
            _fetch_candidate_texts(postings, sketches, texts, workspace),
            similarity,
            workspace,
        )
        duplicate_roots = duplicates.join(
            broadcast_if_small(roots.toDF("first", "root")), "first", "left"
        )
        roots = workspace.table(
            roots.union(duplicate_roots.selectExpr("node", "coalesce(root, first)"))
        )
        return materialize(
            _assign_component_ids(
                _with_roots(sketches.select("node", "key", "size"), roots), workspace
            )
        )


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute the size, 128-bit fingerprint and bottom-k sketch of each document's shingle set."""

    def sketch_chunk(chunk: pa.Array) -> Columns:
        shingle_sets = similarity.sets(chunk)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        min_hashes = np.concatenate(
            [shingles[: similarity.sketch_size] for shingles in shingle_sets]
        )
        checksums = np.array(
            [
                (shingles.sum(), np.bitwise_xor.reduce(shingles))
                for shingles in shingle_sets
            ]
        )
        return {
            "size": sizes,
            "fingerprint": pa.StructArray.from_arrays(
                [checksums[:, 0], checksums[:, 1]], ["sum", "parity"]
            ),
            "sketch": list_array(min_hashes, np.minimum(sizes, similarity.sketch_size)),
        }

    schema = "size bigint, fingerprint struct<sum: bigint, parity: bigint>, sketch array<bigint>"
    return texts.select(
        "*", expand_struct(make_text_udf(sketch_chunk, schema)("text"))
    ).drop("text")


def _build_inverted_index(
    sketches: DataFrame, similarity: SimilarityConfig, workspace: Workspace
) -> DataFrame:
    """Return the postings (``value``, ``node``, ``size``, ``rest``) that could be a matching pair's rarest shared hash.

    ``rest`` counts the document's hashes that are no rarer than this one, an upper bound on such a pair's overlap.
    """
    postings = sketches.select("node", "size", F.explode("sketch").alias("value"))
    doc_frequencies = workspace.table(
        postings.groupBy("value").agg(F.count("*").alias("length")).filter("length > 1")
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("length"), "value")
    ranked = postings.join(doc_frequencies, "value").withColumn(
        "rest", F.row_number().over(frequency_window)
    )
    size, max_overlap = F.col("size"), F.col("rest")
    prefix_postings = workspace.table(
        ranked.filter(
            max_overlap >= similarity.least_shared(size, F.lit(1), F.lit(math.inf))
        )
    )

    size_bounds = prefix_postings.groupBy("value").agg(
        *map(F.expr, ["min(size) AS smallest", "max(size) AS largest", "count(*) AS n"])
    )
    with_bounds = prefix_postings.join(
        workspace.table(size_bounds.filter("n > 1")), "value"
    )
    candidates = with_bounds.filter(
        max_overlap
        >= similarity.least_shared(size, F.col("smallest"), F.col("largest"))
    )
    return workspace.table(candidates.select("value", "node", "size", "rest"))


def _fetch_candidate_texts(
    postings: DataFrame, sketches: DataFrame, texts: DataFrame, workspace: Workspace
) -> DataFrame:
    """Scan the corpus a second time and materialize the text of every document in a posting list."""
    candidate_keys = workspace.table(
        sketches.select("node", "key").join(postings.select("node").distinct(), "node")
    )
    return workspace.table(
        join_narrow_table(texts, candidate_keys, "key")
        .select("node", "text")
        .dropDuplicates(["node"])
    )


def _merge_linked_groups(
    postings: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    workspace: Workspace,
) -> DataFrame:
    """Return the connected component root of every linked node.

    Posting lists are oversized if, on average, the members outside their largest group exceed one tile. Oversized
    lists are pruned for as long as each iteration at least halves the remaining comparison cost.
    """
    roots = create_local_dataframe(
        postings.sparkSession, [], "node bigint, root bigint"
    )
    index_config, prev_cost = similarity, math.inf
    while True:
        weighted_postings = _with_roots(postings, roots).withColumn(
            "weight", F.greatest("size", F.lit(similarity.sketch_size))
        )
        list_stats = workspace.table(
            _summarize_multi_group_lists(weighted_postings, index_config)
        )
        remaining_cost, total_weight = list_stats.selectExpr(
            "sum(double(outside) * total)", "sum(double(total))"
        ).first()
        if not remaining_cost:
            return roots
        weighted_postings = weighted_postings.join(list_stats, "value")
        is_oversized = remaining_cost > total_weight * TILE_SHINGLES

        if is_oversized and index_config is similarity and prev_cost < math.inf:
            index_config = replace(similarity, sketch_size=sys.maxsize)
            prev_cost = math.inf
            unresolved_texts = texts.join(
                weighted_postings.select("node").distinct(), "node"
            )
            postings = _build_inverted_index(
                workspace.table(_compute_sketches(unresolved_texts, index_config)),
                index_config,
                workspace,
            )
            continue

        leaders_only = is_oversized and remaining_cost <= prev_cost / 2
        tiles = _build_comparison_tiles(
            weighted_postings,
            F.expr("node = leader" if leaders_only else "root != main_root"),
            texts,
            workspace,
        )
        roots = connected_components(
            workspace.table(_links(tiles, similarity)).union(roots), workspace
        )
        if not leaders_only:
            return roots
        postings = workspace.table(
            weighted_postings.filter("node != leader").select(postings.columns)
        )
        prev_cost = remaining_cost


def _summarize_multi_group_lists(
    postings: DataFrame, index_config: SimilarityConfig
) -> DataFrame:
    """Return the ``total`` weight, largest group and weight ``outside`` that group for each multi-group posting list.

    The ``leader`` is the most representative member: the one with the smallest fraction of rarer hashes.
    """
    rarer_fraction = 1 - F.col("rest") / F.least(
        "size", F.lit(index_config.sketch_size)
    )
    best_member = F.min(F.struct(rarer_fraction, "node")).alias("best")
    group_stats = postings.groupBy("value", "root").agg(
        F.sum("weight").alias("weight"), best_member
    )
    list_stats = group_stats.groupBy("value").agg(
        F.expr("sum(weight) AS total"),
        F.expr("sum(weight) - max(weight) AS outside"),
        F.expr("max(struct(weight, root)).root AS main_root"),
        F.expr("min(best).node AS leader"),
    )
    return list_stats.filter("outside > 0")


def _build_comparison_tiles(
    postings: DataFrame, is_probe: Column, texts: DataFrame, workspace: Workspace
) -> DataFrame:
    """Merge each leader's posting lists, since they mostly overlap, and partition the result into a grid of tiles.

    Each member is a target in one grid column. Members matching ``is_probe`` are also probes in one grid row.
    """
    members = workspace.table(
        postings.groupBy("leader", "node", "root", "weight").agg(
            F.bool_or(is_probe).alias("probes")
        )
    )
    height = F.expr(f"ceil(sum(if(probes, weight, 0)) / {TILE_SHINGLES}) AS height")
    grids = workspace.table(
        members.groupBy("leader").agg(
            height, F.expr(f"ceil(sum(weight) / {TILE_SHINGLES}) AS width")
        )
    )
    bucket_exprs = [
        "pmod(xxhash64(node), height) AS own_y",
        "pmod(xxhash64(node), width) AS own_x",
    ]
    bucketed = texts.join(
        broadcast_if_small(
            workspace.table(
                members.join(grids, "leader").selectExpr("*", *bucket_exprs)
            )
        ),
        "node",
    )

    # Negative steps replicate the member down its grid column; non-negative steps replicate it across its row.
    replicated = bucketed.withColumn(
        "step", F.expr("explode(sequence(-height, if(probes, width, 0) - 1))")
    )
    cell_exprs = [
        "if(step < 0, height + step, own_y) AS y",
        "if(step < 0, own_x, step) AS x",
    ]
    assignments = replicated.filter("step != own_x").selectExpr("*", *cell_exprs)
    role_exprs = ["probes AND y = own_y AS is_probe", "x = own_x AS is_target"]
    return assignments.selectExpr(
        "array(leader, y, x) AS tile", "root", *role_exprs, "text"
    )


def _links(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def iter_members(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[list[int], TileMember]]:
        for chunk in text_chunks(batches):
            tile_ids, *member_fields = (
                chunk[name].to_pylist()
                for name in ("tile", "root", "is_probe", "is_target")
            )
            yield from zip(
                tile_ids,
                map(TileMember, *member_fields, similarity.sets(chunk["text"])),
                strict=True,
            )

    def compare_members(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        members_by_tile = (
            [member for _, member in group]
            for _, group in groupby(iter_members(batches), key=itemgetter(0))
        )
        links = (
            link for members in members_by_tile for link in similarity.links(members)
        )
        while link_batch := list(islice(links, _LINKS_PER_BATCH)):
            yield dict(zip(("node", "root"), np.array(link_batch).T, strict=True))

    return map_batches(
        tiles.repartition("tile").sortWithinPartitions("tile"),
        compare_members,
        "node bigint, root bigint",
    )


def _assign_component_ids(nodes: DataFrame, workspace: Workspace) -> DataFrame:
    representative = F.expr("min(struct(key.doc_id IS NULL, key, node)) AS first")
    groups = (
        nodes.groupBy("root")
        .agg(representative, F.count("*").alias("rows"))
        .filter("rows > 1")
    )
    return nodes.join(
        broadcast_if_small(workspace.table(groups)), "root", "left"
    ).selectExpr(
        "key",
        "size AS n_shingles",
        "coalesce(first.key, key).doc_id AS component_id",
        "coalesce(first.node = node, true) AS kept",
        "coalesce(rows, 1) AS group_size",
        "first.key = key AND first.node != node AS repeats_kept",
    )


def _with_roots(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return nodes.join(broadcast_if_small(roots), "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
