"""Mix sources according to target weights, where a document may belong to several sources.

Spark aggregates word counts by membership pattern. A min-cost flow over this small aggregate allocates a word budget
to each pattern while minimizing repetition. Every document in a pattern is included once per full epoch, and a seeded
hash (``draw``) samples the final, partial epoch. The result is one compact sampling rule per pattern, which can be
applied to the corpus without shuffling text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docferry.errors import DocferryError
from docferry.frames import create_local_dataframe
from docferry.llm.corpus import broadcast_if_small
from docferry.llm.quotas import Pattern, Source, capped_targets, route_words
from docferry.llm.tasks import Columns, map_batches
from docferry.scratch import Workspace, materialize

Weights = Mapping[Source, float]

# Pre-aggregate draws into 2**12 range buckets, so only one bucket of documents per pattern needs sorting.
_DRAW_BUCKET_EXPR = "shiftright(draw, 52)"

# The gap-filling search initially covers about this many draws, and grows geometrically until it covers all of them.
_INITIAL_SEARCH_RADIUS = 256
_SEARCH_GROWTH_FACTOR = 32


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan and resulting corpus for a source mix.

    Attributes:
        sources: One row per source: ``source``, ``source_size``, ``target`` and the number of words ``routed`` to it.
            A source misses its target only when it competes for documents that have reached the repetition limit.
        flows: The number of words allocated from each membership pattern to each of its sources.
        choices: One row per document: ``doc_id``, ``pattern``, ``size`` in words and the number of ``copies`` sampled.
        documents: The mixed corpus, with all input columns and one row per sampled copy.
    """

    sources: DataFrame
    flows: Mapping[tuple[Pattern, Source], int]
    choices: DataFrame
    documents: DataFrame


def mix_sources(
    docs: DataFrame,
    memberships: Column,
    weights: Weights | Callable[[Sequence[Source]], Weights],
    total_words: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
    max_patterns: int = 100_000,
) -> MixPlan:
    """Plan a weighted mix of whole documents. Words are split on ASCII whitespace.

    Args:
        memberships: The list of sources that each document belongs to. Null is a valid source. Documents with a
            null or empty list are never sampled.
        weights: The weight of each source, or a function that computes the weights from the discovered sources,
            passed in code point order with null last. Sources without a weight are allocated no words.
        total_words: Target size of the mix in words. Defaults to the corpus size.
        max_epochs: Maximum number of copies of any document.
        seed: Hashed with the id and text to compute each document's draw, so results are reproducible regardless of
            input partitioning or order.
        max_patterns: Maximum number of distinct source lists. The flow is solved on the driver, so exceeding this
            raises an error.

    Null or empty texts have size 0, and texts are never truncated. Ids may be null. Rows with the same id and text
    share a draw, so they are included or excluded together. Empty input produces an empty mix.
    """
    spark = docs.sparkSession
    pattern = F.sort_array(
        F.array_distinct(F.coalesce(memberships.cast("array<string>"), F.array()))
    )
    draw = F.xxhash64(
        F.lit(seed).cast("bigint"), F.col("doc_id").cast("bigint"), "text"
    )
    sampling_cols = [pattern.alias("pattern"), draw.alias("draw")]
    word_count = F.coalesce(
        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)
    ).cast("bigint")
    doc_stats = materialize(
        docs.select("doc_id", word_count.alias("size"), *sampling_cols)
    )

    pattern_stats = _collect_pattern_stats(doc_stats, max_patterns)
    pattern_sizes = {members: n_words for members, n_words, _ in pattern_stats}
    source_sizes: Counter[Source] = Counter()
    for members, n_words in pattern_sizes.items():
        source_sizes.update(dict.fromkeys(members, n_words))
    sources = sorted(source_sizes, key=_nulls_last_key)
    word_budget = sum(pattern_sizes.values()) if total_words is None else total_words
    targets = capped_targets(
        source_sizes,
        weights(sources) if callable(weights) else weights,
        word_budget,
        max_epochs,
    )
    flows = route_words(
        pattern_sizes,
        {source: round(targets[source]) for source in sources},
        max_epochs,
    )

    pattern_budgets: Counter[Pattern] = Counter()
    source_budgets: Counter[Source] = Counter()
    for (members, source), n_words in flows.items():
        pattern_budgets[members] += n_words
        source_budgets[source] += n_words
    epoch_plan = [
        (members, n_docs, *divmod(pattern_budgets[members], max(n_words, 1)))
        for members, n_words, n_docs in pattern_stats
    ]
    schema = "pattern array<string>, rows bigint, epochs int, remainder bigint"
    rules = _build_sampling_rules(
        doc_stats, create_local_dataframe(spark, epoch_plan, schema)
    )

    docs_with_counts = _with_copy_counts(
        docs.select(F.struct("*").alias("document"), *sampling_cols), *rules
    )
    summary = [
        (source, source_sizes[source], targets[source], source_budgets[source])
        for source in sources
    ]
    return MixPlan(
        sources=create_local_dataframe(
            spark,
            summary,
            "source string, source_size bigint, target double, routed bigint",
        ),
        flows=flows,
        choices=_with_copy_counts(doc_stats, *rules).select(
            "doc_id", "pattern", "size", "copies"
        ),
        documents=docs_with_counts.select(
            "document", F.explode(F.array_repeat(F.lit(0), "copies"))
        ).select("document.*"),
    )


def _nulls_last_key(source: Source) -> tuple[bool, str]:
    return source is None, source or ""


def _collect_pattern_stats(
    doc_stats: DataFrame, max_patterns: int
) -> list[tuple[Pattern, int, int]]:
    """Collect (pattern, word count, document count) tuples in a deterministic order."""
    rows = (
        doc_stats.groupBy("pattern")
        .agg(F.sum("size"), F.count("*"))
        .limit(max_patterns + 1)
        .collect()
    )
    if len(rows) > max_patterns:
        raise DocferryError(
            f"More than {max_patterns} distinct lists of sources: group them, or raise max_patterns."
        )
    rows.sort(key=lambda row: [_nulls_last_key(source) for source in row.pattern])
    return [(tuple(members), n_words, n_docs) for members, n_words, n_docs in rows]


def _build_sampling_rules(
    doc_stats: DataFrame, epoch_plan: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Build the cutoffs and exceptions that sample each pattern's ``remainder`` of words after its full epochs.

    A document is selected if its draw is at most ``cutoff``; an exception inverts that decision. Two options
    (``side``) are tried for the first document that exceeds the budget: exclude it and add later documents, or include
    it and remove earlier ones. The option with the smaller final gap is chosen, with ties broken by the initial gap.
    """
    bucketed = doc_stats.withColumn("range", F.expr(_DRAW_BUCKET_EXPR))
    boundary_buckets = _find_first_overflow(
        bucketed.join(F.broadcast(epoch_plan.filter("remainder > 0")), "pattern"),
        "range",
    )
    boundary_draws = _find_first_overflow(
        bucketed.join(F.broadcast(boundary_buckets.drop("size")), ["pattern", "range"]),
        "draw",
    )
    options_expr = (
        "stack(2, true, remainder, false, size - remainder) AS (adds, difference)"
    )
    options = boundary_draws.selectExpr("pattern", "draw AS edge", options_expr).join(
        epoch_plan.select("pattern", "rows"), "pattern"
    )
    with Workspace(doc_stats.sparkSession) as workspace:
        options = workspace.table(
            options.withColumn("side", F.monotonically_increasing_id())
        )
        gaps, adjustments = _fill_gaps(doc_stats, options, workspace)
        best = gaps.groupBy("pattern").agg(
            F.expr("min(struct(room, difference, adds, edge, side)) AS best")
        )
        best_cutoffs = best.selectExpr(
            "pattern", "best.side", "best.edge - int(best.adds) AS cutoff"
        )
        cutoffs = materialize(
            epoch_plan.select("pattern", "epochs").join(best_cutoffs, "pattern", "left")
        )
        exceptions = materialize(
            adjustments.join(F.broadcast(cutoffs), "side").select("pattern", "draw")
        )
    return cutoffs.drop("side"), broadcast_if_small(
        exceptions.withColumn("is_exception", F.lit(True))
    )


def _fill_gaps(
    doc_stats: DataFrame, options: DataFrame, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Greedily fill each option's ``difference``, returning the remaining gaps (``room``) and the draws used.

    The search expands outwards from ``edge`` until one of the pattern's options has no gap or all draws have been
    checked. Each iteration sorts only the documents that still fit.
    """
    gaps = options.withColumn("room", F.col("difference"))
    adjustments = create_local_dataframe(
        doc_stats.sparkSession, [], "side bigint, draw bigint, size bigint"
    )
    distance = "abs(double(draw) - double(edge)) / pow(2, 64) * rows"
    prev_radius, radius = -1, _INITIAL_SEARCH_RADIUS
    while True:
        open_gaps = gaps.filter(f"rows > {prev_radius}").join(
            gaps.filter("room = 0").select("pattern"), "pattern", "anti"
        )
        if open_gaps.isEmpty():
            return gaps, adjustments
        eligible = doc_stats.join(F.broadcast(open_gaps), "pattern").filter(
            "if(adds, draw > edge, draw < edge)"
        )
        candidates = eligible.filter(
            f"size BETWEEN 1 AND room AND {distance} > {prev_radius} AND {distance} <= {radius}"
        )
        selected = workspace.table(
            _first_fit(
                candidates.groupBy("side", "adds", "room", "draw").agg(
                    F.sum("size").alias("size")
                )
            )
        )
        filled = gaps.join(
            selected.groupBy("side").agg(F.sum("size").alias("filled")), "side", "left"
        )
        gaps = workspace.table(
            filled.withColumn("room", F.expr("room - coalesce(filled, 0)")).drop(
                "filled"
            )
        )
        adjustments = adjustments.union(selected)
        prev_radius = radius
        radius = radius * _SEARCH_GROWTH_FACTOR


def _first_fit(candidates: DataFrame) -> DataFrame:
    """For each ``side``, greedily select the candidates that fit the remaining ``room``, nearest the cutoff first."""

    def select_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        used: Counter[int] = Counter()
        for batch in batches:
            mask = []
            for side, capacity, size in zip(
                *(batch[name].to_pylist() for name in ("side", "room", "size")),
                strict=True,
            ):
                mask.append(used[side] + size <= capacity)
                used[side] += size * mask[-1]
            yield batch.filter(pa.array(mask, pa.bool_()))

    sorted_candidates = candidates.repartition("side").sortWithinPartitions(
        "side", F.expr("if(adds, draw, ~draw)")
    )
    return map_batches(
        sorted_candidates, select_candidates, "side bigint, draw bigint, size bigint"
    )


def _find_first_overflow(df: DataFrame, order_col: str) -> DataFrame:
    """Find the first ``order_col`` value per pattern at which the cumulative size exceeds ``remainder``.

    The returned ``remainder`` is the budget left just before that value.
    """
    totals = df.groupBy("pattern", "remainder", order_col).agg(
        F.sum("size").alias("size")
    )
    preceding_size = F.sum("size").over(
        Window.partitionBy("pattern").orderBy(order_col)
    ) - F.col("size")
    remaining = totals.withColumn("remainder", F.col("remainder") - preceding_size)
    return remaining.filter("remainder >= 0 AND remainder < size")


def _with_copy_counts(
    df: DataFrame, cutoffs: DataFrame, exceptions: DataFrame
) -> DataFrame:
    is_sampled = "coalesce(draw <= cutoff, false) != coalesce(is_exception, false)"
    joined = df.join(F.broadcast(cutoffs), "pattern").join(
        exceptions, ["pattern", "draw"], "left"
    )
    return joined.withColumn("copies", F.expr(f"epochs + int({is_sampled})"))
