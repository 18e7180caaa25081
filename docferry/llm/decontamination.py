"""Detect benchmark contamination in a corpus using a prefix-filtered set join.

Each window of a benchmark item is a set of shingles, and a document can contain the window only if it has all of
them. With shingles ordered by ascending frequency, the prefix filter therefore needs just the window's rarest
shingle. Only that shingle is used as the join key, so common phrases do not generate candidates.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docferry.llm.corpus import document_key, without_keys
from docferry.llm.tasks import (
    Columns,
    expand_struct,
    map_batches,
    text_chunks,
    make_text_udf,
)
from docferry.llm.words import (
    NOT_ALPHANUMERIC,
    TokenizedTexts,
    list_array,
    concat_ranges,
)
from docferry.scratch import Workspace, materialize

# Cap the filter sent to each task at 16 MB. A fuller filter has more false positives, but no false negatives.
_MOST_FILTER_BITS = 2**27


@dataclass(frozen=True)
class OverlapConfig:
    """Settings for detecting overlap with a benchmark.

    Words are runs of ASCII letters, digits and non-ASCII characters. Only A-Z are lowercased.

    Attributes:
        window_words: Number of consecutive words per window. A shorter item forms a single window.
        percent: Minimum percentage of matched words for a document to be contaminated. At least one word must match.
        shingle_words: Number of words per shingle in the join. Affects performance only, not results.
    """

    window_words: int = 13
    percent: int = 5
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if min(self.window_words, self.shingle_words) < 1:
            raise ValueError("window_words and shingle_words must be at least 1")


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Check documents for overlap with a benchmark (``item_id``, ``text``) of any size.

    Returns one row per document: ``doc_id``, ``n_words``, ``n_hit`` (number of words covered by a matching window),
    ``items`` (distinct ids of matched items, sorted as strings), ``spans`` (matched word ranges, zero-based with
    ``end`` exclusive) and ``contaminated``.

    Documents and items with null or empty text have no words and match nothing. Texts are never truncated. Documents
    with null or duplicate ids are processed normally. Items with null ids contribute hits but are omitted from
    ``items``. An empty benchmark flags no documents, and an empty corpus returns no rows.
    """
    return _compute_contamination(docs, benchmark, config).select(
        "key.doc_id", "n_words", "n_hit", "items", "spans", "contaminated"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination``, preserving all columns."""
    return without_keys(
        docs, _compute_contamination(docs, benchmark, config).filter("contaminated")
    )


def _compute_contamination(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig
) -> DataFrame:
    with Workspace(docs.sparkSession) as workspace:
        windows = workspace.table(_build_benchmark_windows(benchmark, config))
        scanned = workspace.table(
            _scan_candidate_runs(docs, windows, config).withColumn(
                "row", F.monotonically_increasing_id()
            )
        )
        shingles = _shingles_in_context(scanned, config)
        hits = _hits_per_row(
            _find_window_matches(
                shingles, workspace.table(_select_rarest_shingles(windows, shingles))
            )
        )
        results = scanned.join(hits, "row", "left").selectExpr(
            "key",
            "n_words",
            "coalesce(n_hit, 0) AS n_hit",
            "coalesce(items, array()) AS items",
            "coalesce(spans, array()) AS spans",
            f"coalesce(100 * n_hit >= {config.percent} * n_words, false) AS contaminated",
        )
        return materialize(results)


def _build_benchmark_windows(benchmark: DataFrame, config: OverlapConfig) -> DataFrame:
    """Return each distinct window with its ordered ``shingles`` and the ``items`` that contain it."""

    def generate_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in text_chunks(batches):
            words = TokenizedTexts(chunk["text"], NOT_ALPHANUMERIC, lower=True)
            window_lengths = np.minimum(words.counts, config.window_words)
            shingle_widths = np.minimum(window_lengths, config.shingle_words)
            for width in np.unique(shingle_widths[shingle_widths > 0]).tolist():
                selected = np.flatnonzero(shingle_widths == width)
                starts = concat_ranges(
                    words.firsts[selected],
                    (words.counts - window_lengths + 1)[selected],
                )
                item_indices = words.owners[starts]
                yield {
                    "item_id": chunk["item_id"].take(item_indices),
                    **_extract_spans(
                        words, width, starts, window_lengths[item_indices]
                    ),
                }

    items = benchmark.selectExpr("CAST(item_id AS string) AS item_id", "text")
    item_windows = map_batches(
        items,
        generate_windows,
        "item_id string, words array<string>, shingles array<bigint>",
    )
    return item_windows.groupBy("words", "shingles").agg(
        F.collect_set("item_id").alias("items")
    )


def _extract_spans(
    words: TokenizedTexts, width: int, starts: np.ndarray, lengths: np.ndarray
) -> dict[str, pa.Array]:
    """Return the words and shingle hashes of the spans starting at the given word indices."""
    span_words = list_array(words.strings(concat_ranges(starts, lengths)), lengths)
    _, hashes = TokenizedTexts(pc.binary_join(span_words, " ")).ngrams(width)
    return {"words": span_words, "shingles": list_array(hashes, lengths - width + 1)}


def _build_bit_filter(windows: DataFrame) -> np.ndarray:
    """Build a bitmap with one bit set per benchmark shingle, indexed by the low bits of its hash."""
    num_bits = min(2 ** (256 * windows.count() + 1024).bit_length(), _MOST_FILTER_BITS)
    bit_indices = windows.select(F.explode("shingles").alias("shingle")).selectExpr(
        f"shingle & {num_bits - 1} AS place"
    )
    cells = bit_indices.groupBy(F.expr("place div 64 AS cell")).agg(
        F.expr("bit_or(shiftleft(1L, int(place % 64))) AS bits")
    )
    cells_table = cells.toArrow()
    bitmap = np.zeros(num_bits // 64, np.int64)
    bitmap[cells_table["cell"].to_numpy()] = cells_table["bits"].to_numpy()
    return bitmap


def _scan_candidate_runs(
    docs: DataFrame, windows: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Scan the corpus once, returning each document's word count and the ``runs`` that could contain a window.

    A run is a span whose shingles all pass the bit filter. Runs shorter than the shortest window are dropped.
    """
    bitmap = _build_bit_filter(windows)
    by_width = windows.groupBy(F.least(F.size("words"), F.lit(config.shingle_words)))
    min_lengths = dict(by_width.agg(F.min(F.size("words"))).collect()) or {
        config.shingle_words: config.window_words
    }

    def find_runs(words: TokenizedTexts, width: int) -> tuple[np.ndarray, pa.Array]:
        shingle_starts, hashes = words.ngrams(width)
        bit_indices = hashes.view(np.int64) & (64 * len(bitmap) - 1)
        candidates = shingle_starts[
            (bitmap[bit_indices >> 6] >> (bit_indices & 63)) & 1 == 1
        ]
        run_offsets = np.flatnonzero(
            np.diff(candidates + words.owners[candidates], prepend=-2) > 1
        )
        lengths = np.diff(run_offsets, append=len(candidates)) + width - 1
        starts = candidates[run_offsets][lengths >= min_lengths[width]]
        lengths = lengths[lengths >= min_lengths[width]]
        text_indices = words.owners[starts]
        runs = {
            "start": starts - words.firsts[text_indices],
            **_extract_spans(words, width, starts, lengths),
        }
        return text_indices, pa.StructArray.from_arrays(list(runs.values()), list(runs))

    def scan_texts(texts: pa.Array) -> Columns:
        words = TokenizedTexts(texts, NOT_ALPHANUMERIC, lower=True)
        text_indices, runs = zip(
            *(find_runs(words, width) for width in min_lengths), strict=True
        )
        text_indices = np.concatenate(text_indices)
        sorted_runs = pa.concat_arrays(runs).take(
            np.argsort(text_indices, kind="stable")
        )
        return {
            "n_words": words.counts,
            "runs": list_array(
                sorted_runs, np.bincount(text_indices, minlength=len(texts))
            ),
        }

    schema = "n_words bigint, runs array<struct<start: bigint, words: array<string>, shingles: array<bigint>>>"
    return docs.select(
        document_key().alias("key"),
        expand_struct(make_text_udf(scan_texts, schema)("text")),
    )


def _shingles_in_context(scanned: DataFrame, config: OverlapConfig) -> DataFrame:
    """Explode runs into shingles with enough context to cover a window. ``lead`` counts the preceding context words."""
    runs = scanned.select("row", F.inline("runs"))
    exploded = runs.select(
        "row", "start", "words", F.posexplode("shingles").alias("place", "shingle")
    )
    max_lead = max(config.window_words - config.shingle_words, 0)
    return exploded.withColumn("lead", F.least("place", F.lit(max_lead))).selectExpr(
        "row",
        "shingle",
        "lead",
        "start + place AS position",
        f"slice(words, place - lead + 1, lead + {config.window_words}) AS context",
    )


def _select_rarest_shingles(windows: DataFrame, shingles: DataFrame) -> DataFrame:
    """Select each window's rarest ``shingle`` and its ``offset``. Drop windows with a shingle absent from all runs."""
    frequencies = shingles.groupBy("shingle").agg(F.count("*").alias("frequency"))
    exploded = windows.select(
        "words", F.posexplode("shingles").alias("offset", "shingle")
    )
    rarest = F.expr(
        "min(struct(coalesce(frequency, 0) AS frequency, shingle, offset)) AS rarest"
    )
    prefixes = (
        exploded.join(frequencies, "shingle", "left")
        .groupBy("words")
        .agg(rarest)
        .filter("rarest.frequency > 0")
    )
    return prefixes.join(windows, "words").select(
        "rarest.shingle", "rarest.offset", "words", "items"
    )


def _find_window_matches(shingles: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Join on the prefix shingle, then keep windows that fit within the run and match its words exactly."""
    in_bounds = "offset <= lead AND lead - offset + size(words) <= size(context)"
    is_match = f"CASE WHEN {in_bounds} THEN slice(context, lead - offset + 1, size(words)) = words END"
    matches = shingles.join(prefixes, "shingle").filter(is_match)
    return matches.selectExpr(
        "row",
        "items",
        "position - offset AS start",
        "position - offset + size(words) AS end",
    )


def _hits_per_row(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches into spans and aggregate them per document."""
    window_spec = Window.partitionBy("row").orderBy("start", "end")
    max_prev_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_span_starts = matches.withColumn(
        "opens", F.when(F.col("start") <= max_prev_end, 0).otherwise(1)
    )
    with_span_ids = with_span_starts.withColumn(
        "span", F.sum("opens").over(window_spec)
    )
    spans = with_span_ids.groupBy("row", "span").agg(
        F.expr("struct(min(start) AS start, max(end) AS end) AS words"),
        F.expr("flatten(collect_set(items)) AS items"),
    )
    return spans.groupBy("row").agg(
        F.expr("sum(words.end - words.start) AS n_hit"),
        F.expr("sort_array(array_distinct(flatten(collect_set(items)))) AS items"),
        F.expr("sort_array(collect_list(words)) AS spans"),
    )
