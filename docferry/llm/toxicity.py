"""Toxicity scoring by the likelihood ratio of two Kneser-Ney bigram models, trained on toxic and on ordinary texts.

Every word and bigram in the labelled texts is counted for both classes, with no pruning. Most are equally likely in
both, so separate estimates would only add noise. At each order, the class-specific estimate is therefore interpolated
with the pooled estimate, weighted by the probability that the classes really differ. A bigram backs off to its word's
continuation counts, and a word backs off to its stems, which pool the counts of an insult's rare inflections.

A log-probability is a sum of terms: one for the bigram, one for its first word as a context, and one each for its
second word and that word's stems. The terms are stored as a table in the shared folder and joined to score texts.

A text's bigram hashes are larger than the text itself, so large inputs are counted and scored in a few passes. Each
pass handles a disjoint subset of the keys, and its shuffle files are released before the next one starts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docferry.llm.buckets import (
    PartialSums,
    bucket_count,
    lookup_keys,
    build_key_index,
    pack_by_bucket,
    sum_by_owner,
    unpack_column,
)
from docferry.llm.corpus import (
    BROADCAST_ROWS,
    binary_labels,
    document_key,
    join_narrow_table,
    broadcast_if_small,
)
from docferry.llm.tasks import (
    Columns,
    expand_struct,
    map_batches,
    text_chunks,
    make_text_udf,
)
from docferry.llm.words import (
    LOW_BYTE_MASKS,
    NOT_ALPHANUMERIC,
    TokenizedTexts,
    counts_to_offsets,
    concat_ranges,
    mix_bits,
)
from docferry.scratch import Workspace, materialize
from docferry.session import session_settings

_CLASSES = ("ordinary", "toxic")

# Sentinel hash used as the context of a text's first word.
_START_TOKEN_HASH = np.uint64(1)

# Counts are pre-aggregated per chunk, so larger chunks than usual return fewer rows to Spark.
_COUNTING_CHUNK_BYTES = 2**21

# Approximate number of input words per task when merging bigram counts.
_WORDS_PER_BUCKET = 2**20

# Above this word count, bigrams are processed in multiple passes. Each pass rereads the input, so only a few are used.
_ONE_PASS_WORDS = 2**23
_COUNTING_PASSES = 2
_JOINING_PASSES = 2 * _COUNTING_PASSES

# By default, shuffle files are kept until the driver runs garbage collection.
_LOW_DISK_USAGE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}

# Texts are near-duplicates if this many of their smallest bigram hashes match (a bottom-k MinHash sketch).
_SKETCH_SIZE = 4

# Fixed-point unit. Terms are integer multiples of it, so their sum does not depend on summation order.
TERM_UNIT = 2.0**-28


@dataclass(frozen=True)
class SmoothingConfig:
    """Smoothing parameters for the language models.

    Attributes:
        discount: Kneser-Ney discount, subtracted from every count and redistributed to the next lower order.
        shortest_stem: Minimum stem length in bytes. A word's stems are its prefixes, from this length up to eight.
        typical_words: Weight of the per-word log-likelihood ratio relative to the prior odds. For longer texts the
            weight grows with the square root of the word count, like the inverse standard error of a mean.
    """

    discount: float = 0.75
    shortest_stem: int = 4
    typical_words: int = 100

    def __post_init__(self) -> None:
        if not 1 <= self.shortest_stem <= 8 or self.discount <= 0:
            raise ValueError("shortest_stem must be 1 to 8, and discount above 0")

    @property
    def stem_masks(self) -> np.ndarray:
        """Bit masks that extract each stem from ``TokenizedTexts.heads``, starting with the shared empty stem."""
        return LOW_BYTE_MASKS[[0, *range(self.shortest_stem, 9)]]


@dataclass(frozen=True)
class ToxicityModel:
    """The trained ordinary and toxic language models.

    Attributes:
        terms: Materialized table with one row per bigram, context, word and stem: its ``key``, its frequency
            (``uses``), and its contribution to the ``ordinary`` and ``toxic`` log-probabilities, in ``TERM_UNIT``.
            Missing keys contribute zero. ``ngram`` is the order: 1 for words and stems, 2 for bigrams and contexts.
    """

    terms: DataFrame
    prior_log_odds: float
    smoothing: SmoothingConfig


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, smoothing: SmoothingConfig = SmoothingConfig()
) -> ToxicityModel:
    """Train in Spark on all documents that ``labels`` (``doc_id``, ``label``) marks as toxic (1) or ordinary (0).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Exact duplicates with
    the same label count once, and near-duplicates share the weight of one text. Null labels and null ids are ignored.
    If either class has no words, every text gets the same score: the fraction of toxic texts, with add-one smoothing.
    """
    spark = docs.sparkSession
    with session_settings(spark, _LOW_DISK_USAGE_CONF), Workspace(spark) as workspace:
        with Workspace(spark) as examples_workspace:
            examples = _add_example_weights(
                _deduplicate_examples(docs, labels, examples_workspace),
                examples_workspace,
            )
            stat_exprs = [
                "count(*)",
                "count_if(label = 1)",
                "count(DISTINCT label) FILTER (WHERE words > 0)",
                "sum(words)",
            ]
            num_texts, num_toxic, num_classes, total_words, total_weight = (
                examples.selectExpr(*stat_exprs, "sum(words * weight)").first()
            )
            prior = math.log((num_toxic + 1) / (num_texts - num_toxic + 1))
            if num_classes < len(_CLASSES):
                empty_terms = spark.range(0).selectExpr(
                    "id AS key", "0 AS uses", *_format_per_class("0 AS {0}")
                )
                return ToxicityModel(
                    _materialize_terms(empty_terms, 1), prior, smoothing
                )
            count_passes, join_passes = (
                (_COUNTING_PASSES, _JOINING_PASSES)
                if total_words > _ONE_PASS_WORDS
                else (1, 1)
            )
            vocabulary = workspace.table(_build_vocabulary(examples, total_words))
            counts = [
                workspace.table(
                    _count_bigrams(examples, total_words, pass_index, count_passes)
                )
                for pass_index in range(count_passes)
            ]
        with Workspace(spark) as unigram_workspace:
            symbols = _compute_lower_order_probs(
                unigram_workspace.table(
                    _count_continuations(vocabulary, _union(counts))
                ),
                smoothing,
                unigram_workspace,
            )
            unigram_terms = symbols.selectExpr(
                "key",
                "uses",
                *_format_per_class("ln(share * {0}_lift / {0}_parent) AS {0}"),
            )
            terms = [_materialize_terms(unigram_terms, 1)]
            unigram_probs = workspace.table(
                symbols.where("is_word").selectExpr(
                    "key AS word", "share", *_format_per_class("{0}_lift")
                )
            )
        workspace.release(vocabulary)
        for pass_index, pass_counts in enumerate(counts):
            for join_index in range(pass_index, join_passes, count_passes):
                join_counts = pass_counts.where(
                    f"pmod(previous, {join_passes}) = {join_index}"
                )
                terms.append(
                    _compute_higher_order_terms(
                        join_counts, unigram_probs, smoothing.discount, total_weight
                    )
                )
            workspace.release(pass_counts)
    return ToxicityModel(_union(terms), prior, smoothing)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return one row per document: ``doc_id``, ``score`` from 0 to 1, and the per-word ``log_ratio``.

    Text is never shuffled. The most frequent terms are broadcast, which keeps hot keys out of the join on the rest.

    The score depends only on the text, which is never truncated. Texts that are null or have no words get the prior
    probability. Ids may be null or duplicated, and identical texts get identical scores. Empty input yields no rows.
    """
    spark = docs.sparkSession
    stem_masks = model.smoothing.stem_masks
    typical_words = model.smoothing.typical_words

    def sum_word_terms(texts: pa.Array) -> PartialSums:
        return _partial_word_sums(_tokenize(texts), stem_masks, broadcast_terms.value)

    def sum_bigram_terms(
        pass_index: int, num_passes: int, texts: pa.Array
    ) -> PartialSums:
        return _partial_bigram_sums(
            _tokenize(texts), pass_index, num_passes, broadcast_terms.value
        )

    hashed = docs.select("doc_id", "text", F.xxhash64("text").alias("owner"))
    word_count = expand_struct(
        make_text_udf(lambda texts: {"words": _tokenize(texts).counts}, "words bigint")(
            "text"
        )
    )
    with session_settings(spark, _LOW_DISK_USAGE_CONF), Workspace(spark) as workspace:
        common_terms, rare_terms = _split_terms(model.terms)
        broadcast_terms = spark.sparkContext.broadcast(
            build_key_index(
                common_terms["key"].to_numpy(), common_terms["value"].to_numpy()
            )
        )
        doc_lengths = workspace.table(hashed.select("doc_id", "owner", word_count))
        size = (doc_lengths.agg(F.sum("words")).first()[0] or 0) + model.terms.count()
        num_passes = _JOINING_PASSES if size > _ONE_PASS_WORDS else 1
        totals = [
            workspace.table(
                sum_by_owner(
                    hashed,
                    sum_word_terms,
                    rare_terms.where("ngram = 1"),
                    size // num_passes,
                )
            )
        ]
        for pass_index in range(num_passes):
            pass_terms = rare_terms.where(
                f"ngram = 2 AND pmod(key, {num_passes}) = {pass_index}"
            )
            totals.append(
                workspace.table(
                    sum_by_owner(
                        hashed,
                        partial(sum_bigram_terms, pass_index, num_passes),
                        pass_terms,
                        size // num_passes,
                    )
                )
            )

        # Duplicate texts share an owner hash and each adds the same amount, so divide by the number of copies.
        partial_totals = (
            _union(totals)
            .selectExpr("*", "0 AS copies")
            .union(doc_lengths.selectExpr("owner", "0", "1"))
        )
        text_totals = workspace.table(
            partial_totals.groupBy("owner").agg(
                F.expr("sum(total) div sum(copies) AS gain")
            )
        )
        broadcast_terms.destroy()
        per_word = "gain / greatest(words, 1)"
        ratios = doc_lengths.join(broadcast_if_small(text_totals), "owner").withColumn(
            "log_ratio", F.expr(per_word) * TERM_UNIT
        )
        log_odds = model.prior_log_odds + F.expr(
            f"sqrt({typical_words} * greatest(words, {typical_words})) * log_ratio"
        )
        return materialize(
            ratios.select("doc_id", _logistic(log_odds).alias("score"), "log_ratio")
        )


def term_keys(
    words: TokenizedTexts, stem_masks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-padded matrix of term keys with one row per distinct bigram, and each word's row index."""
    previous, bigrams = _hash_bigrams(words)
    unique_keys, unique_indices, codes = _factorize_keys(bigrams)
    stems = _stem_keys(words.heads[unique_indices], stem_masks)
    return (
        np.column_stack(
            [
                unique_keys,
                ~previous[unique_indices],
                words.hashes[unique_indices],
                stems,
            ]
        ),
        codes,
    )


def _stem_keys(heads: np.ndarray, stem_masks: np.ndarray) -> np.ndarray:
    """Return one row of stem keys per word, with zeros for stems longer than the word."""
    stems = mix_bits(heads[:, None] & stem_masks)
    stems[:, 1:][stems[:, 1:] == stems[:, :-1]] = 0
    return stems


def _partial_word_sums(
    words: TokenizedTexts, stem_masks: np.ndarray, common_terms: pd.Series
) -> PartialSums:
    """Compute each text's partial sum over its first-order ``term_keys``, looking up each distinct word once."""
    unique_keys, unique_indices, codes = _factorize_keys(words.hashes)
    key_matrix = np.column_stack(
        [unique_keys, _stem_keys(words.heads[unique_indices], stem_masks)]
    )
    nonzero = np.flatnonzero(key_matrix != 0)
    keys = key_matrix.ravel()[nonzero]
    key_rows = nonzero // key_matrix.shape[1]
    values, missing = lookup_keys(common_terms, keys)
    sums = _sum_by_group(
        _sum_by_group(values, key_rows, len(key_matrix))[codes],
        words.owners,
        len(words.counts),
    )
    sizes = np.bincount(key_rows[missing], minlength=len(key_matrix))
    unresolved = np.flatnonzero((sizes > 0)[codes])
    starts = counts_to_offsets(sizes)[codes[unresolved]]
    sizes = sizes[codes[unresolved]]
    return (
        sums,
        keys[missing[concat_ranges(starts, sizes)]],
        np.repeat(words.owners[unresolved], sizes),
    )


def _partial_bigram_sums(
    words: TokenizedTexts, pass_index: int, num_passes: int, common_terms: pd.Series
) -> PartialSums:
    """Compute each text's partial sum over its second-order ``term_keys`` in the given pass."""
    previous, bigrams = _hash_bigrams(words)
    keys = np.column_stack([bigrams, ~previous]).ravel()
    selected = np.flatnonzero(_is_in_pass(keys, pass_index, num_passes))
    keys = keys[selected]
    owners = words.owners[selected // 2]
    values, missing = lookup_keys(common_terms, keys)
    return (
        _sum_by_group(values, owners, len(words.counts)),
        keys[missing],
        owners[missing],
    )


def _sum_by_group(
    values: np.ndarray, group_ids: np.ndarray, num_groups: int
) -> np.ndarray:
    """Return the exact sum of ``values`` per group. ``group_ids`` must be sorted in ascending order."""
    return np.diff(
        counts_to_offsets(values)[
            counts_to_offsets(np.bincount(group_ids, minlength=num_groups))
        ]
    )


def _is_in_pass(keys: np.ndarray, pass_index: int, num_passes: int) -> np.ndarray:
    """Evaluate Spark's ``pmod(key, num_passes) = pass_index`` by division, which is much faster than NumPy's modulo."""
    signed = keys.view("q")
    return signed - signed // num_passes * num_passes == pass_index


def _union(tables: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, tables)


def _to_fixed_point(terms: DataFrame) -> DataFrame:
    return terms.selectExpr(
        "key",
        "float(uses) AS uses",
        *_format_per_class(f"bigint(rint({{0}} / {TERM_UNIT})) AS {{0}}"),
    )


def _materialize_terms(terms: DataFrame, order: int) -> DataFrame:
    return materialize(_to_fixed_point(terms)).withColumn("ngram", F.lit(order))


def _materialize_bigram_terms(terms: DataFrame) -> DataFrame:
    """Materialize bigram terms as floats to save space, and convert them to fixed point on read."""
    return _to_fixed_point(
        materialize(terms.select("key", "uses", *_CLASSES))
    ).withColumn("ngram", F.lit(2))


def _split_terms(terms: DataFrame) -> tuple[pa.Table, DataFrame]:
    """Split the per-key log ratios into the most frequent terms, up to the broadcast row limit, and the rest."""
    log_ratios = terms.selectExpr("key", "toxic - ordinary AS value", "ngram", "uses")
    by_frequency = (
        terms.groupBy("uses")
        .count()
        .groupBy(F.expr("floor(4 * log2(1 + uses))").alias("level"))
    )
    histogram = sorted(
        by_frequency.agg(F.max("uses"), F.sum("count")).drop("level").collect(),
        reverse=True,
    )
    running_totals = accumulate(count for _, count in histogram)
    cutoff = next(
        (
            frequency
            for (frequency, _), total in zip(histogram, running_totals, strict=True)
            if total > BROADCAST_ROWS
        ),
        -1,
    )
    is_common = F.col("uses") > cutoff
    return log_ratios.where(is_common).select(
        "key", "value"
    ).toArrow(), log_ratios.where(~is_common).drop("uses")


def _deduplicate_examples(
    docs: DataFrame, labels: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return one row per ``text`` and ``label``. Deduplicating by hash avoids shuffling any text twice."""
    texts = docs.select(document_key().alias("key"), "text").select("key.*", "text")
    labelled = texts.drop("text").join(
        broadcast_if_small(workspace.table(binary_labels(labels))), "doc_id"
    )
    canonical_ids = labelled.groupBy(F.col("text_hash").alias("wanted"), "label").agg(
        F.min("doc_id").alias("doc_id")
    )
    selected = join_narrow_table(texts, workspace.table(canonical_ids), "doc_id").where(
        "text_hash = wanted"
    )
    return selected.dropDuplicates(["doc_id", "text_hash"]).select("text", "label")


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts(texts, NOT_ALPHANUMERIC, lower=True)


def _hash_bigrams(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """For each word, return the previous word's hash (or ``_START_TOKEN_HASH``) and the bigram key."""
    previous = np.roll(words.hashes, 1)
    previous[words.firsts[:-1][words.counts > 0]] = _START_TOKEN_HASH
    return previous, _combine_hashes(previous, words.hashes)


def _combine_hashes(previous: np.ndarray, word: np.ndarray) -> np.ndarray:
    return ((previous << np.uint64(1)) | (previous >> np.uint64(63))) ^ word


def _bigram_key() -> Column:
    """Return the Spark SQL equivalent of ``_combine_hashes``."""
    return F.expr("(shiftleft(previous, 1) | shiftrightunsigned(previous, 63)) ^ word")


def _factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the unique keys, the index of one occurrence of each, and each input key's index into the unique keys."""
    codes, unique_keys = pd.factorize(keys)
    unique_indices = np.empty(len(unique_keys), np.int64)
    unique_indices[codes] = np.arange(len(keys))
    return unique_keys, unique_indices, codes


def _add_example_weights(examples: DataFrame, workspace: Workspace) -> DataFrame:
    """Add each text's word count (``words``) and ``weight``, the inverse of its near-duplicate group's size."""

    def compute_sketches(texts: pa.Array) -> Columns:
        words = _tokenize(texts)
        hashes_per_text = np.split(
            mix_bits(_hash_bigrams(words)[1]), words.firsts[1:-1]
        )
        signatures = [
            pd.unique(np.sort(hashes))[:_SKETCH_SIZE].sum()
            for hashes in hashes_per_text
        ]
        return {"words": words.counts, "family": np.array(signatures)}

    sketched = workspace.table(
        examples.select(
            "*",
            expand_struct(
                make_text_udf(compute_sketches, "words bigint, family bigint")("text")
            ),
        )
    )
    duplicate_groups = workspace.table(
        sketched.groupBy("family", "label")
        .agg(F.count("*").alias("copies"))
        .where("copies > 1")
    )
    joined = sketched.join(
        broadcast_if_small(duplicate_groups), ["family", "label"], "left"
    )
    return joined.selectExpr(
        "text", "label", "words", "1 / coalesce(copies, 1) AS weight"
    )


def _sum_weights_by_key(
    keys: np.ndarray, owners: np.ndarray, chunk: pa.RecordBatch
) -> tuple[np.ndarray, Columns]:
    """Return one occurrence index per distinct key, and the key's weighted term and document frequencies per class."""
    unique_keys, unique_indices, codes = _factorize_keys(keys)
    labels = chunk["label"].to_numpy()
    weights = chunk["weight"].to_numpy()

    def sum_weights(codes: np.ndarray, texts: np.ndarray) -> np.ndarray:
        return np.bincount(
            2 * codes + labels[texts], weights[texts], 2 * len(unique_keys)
        )

    key_text_pairs = np.sort(codes << 32 | owners)
    unique_pairs = key_text_pairs[np.diff(key_text_pairs, prepend=-1) > 0]
    return unique_indices, {
        **_split_by_class(sum_weights(codes, owners)),
        **_split_by_class(
            sum_weights(unique_pairs >> 32, unique_pairs & 0xFFFFFFFF), "_texts"
        ),
    }


def _split_by_class(table: np.ndarray, suffix: str = "") -> Columns:
    return {name + suffix: table[label::2] for label, name in enumerate(_CLASSES)}


def _format_per_class(*templates: str) -> list[str]:
    """Format each SQL template once per class, substituting the class name for ``{0}``."""
    return [template.format(name) for template in templates for name in _CLASSES]


def _sum_per_class(*templates: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in _format_per_class(*templates)]


def _aggregate_chunk_counts(
    examples: DataFrame,
    count_chunk: Callable[[pa.RecordBatch], Columns],
    ids: list[str],
    count_columns: list[str],
    words: int,
) -> DataFrame:
    """Sum the per-chunk counts by the two hash columns in ``ids``. Partitioning on both avoids skew from hot words."""
    num_buckets = bucket_count(examples.sparkSession, words, _WORDS_PER_BUCKET)

    def partition_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for counts in map(count_chunk, text_chunks(batches, _COUNTING_CHUNK_BYTES)):
            yield pack_by_bucket(
                _combine_hashes(*(counts[name] for name in ids)),
                num_buckets,
                {name: counts[name] for name in ids + count_columns},
            )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        bucket = list(batches)
        keys = {name: unpack_column(bucket, name, np.uint64) for name in ids}
        _, unique_indices, codes = _factorize_keys(_combine_hashes(*keys.values()))
        unique_indices = unique_indices[np.argsort(keys[ids[0]][unique_indices])]
        sums = {
            name: np.bincount(codes, unpack_column(bucket, name, np.float64))[
                codes[unique_indices]
            ]
            for name in count_columns
        }
        yield {**{name: keys[name][unique_indices] for name in ids}, **sums}

    bucketed = map_batches(
        examples,
        partition_counts,
        ", ".join(["bucket int", *(f"{name} binary" for name in ids + count_columns)]),
    )
    schema = ", ".join(
        [
            *(f"{name} bigint" for name in ids),
            *(f"{name} double" for name in count_columns),
        ]
    )
    return map_batches(
        bucketed.repartitionById(num_buckets, "bucket"), merge_counts, schema
    )


def _count_bigrams(
    examples: DataFrame, total_words: int, pass_index: int, num_passes: int
) -> DataFrame:
    """Count the bigrams whose first word belongs to the given pass."""

    def count_chunk(chunk: pa.RecordBatch) -> Columns:
        words = _tokenize(chunk["text"])
        previous, bigrams = _hash_bigrams(words)
        selected = np.flatnonzero(_is_in_pass(previous, pass_index, num_passes))
        unique_indices, counts = _sum_weights_by_key(
            bigrams[selected], words.owners[selected], chunk
        )
        return {
            "previous": previous[selected[unique_indices]],
            "word": words.hashes[selected[unique_indices]],
            **counts,
        }

    return _aggregate_chunk_counts(
        examples,
        count_chunk,
        ["previous", "word"],
        _format_per_class("{0}", "{0}_texts"),
        total_words // num_passes,
    )


def _build_vocabulary(examples: DataFrame, total_words: int) -> DataFrame:
    """Return each word's prefix (``head``) and weighted document frequency per class."""

    def count_chunk(chunk: pa.RecordBatch) -> Columns:
        words = _tokenize(chunk["text"])
        unique_indices, counts = _sum_weights_by_key(words.hashes, words.owners, chunk)
        return {
            "word": words.hashes[unique_indices],
            "head": words.heads[unique_indices],
            **counts,
        }

    return _aggregate_chunk_counts(
        examples,
        count_chunk,
        ["word", "head"],
        _format_per_class("{0}_texts"),
        total_words,
    )


def _count_continuations(vocabulary: DataFrame, counts: DataFrame) -> DataFrame:
    """Return each word's ``head`` and per-class continuation counts, both raw and capped at its document frequency.

    Each bigram's single continuation is split between the classes by frequency, to avoid overcounting the smaller one.
    A bigram with a total weight below one, such as an edit in a near-duplicate, contributes only that weight.
    """
    continuations = counts.groupBy("word").agg(
        *map(
            F.expr, _format_per_class("sum({0} / greatest(ordinary + toxic, 1)) AS {0}")
        )
    )
    columns = _format_per_class("{0}", "least({0}, {0}_texts) AS {0}_texts")
    return vocabulary.join(continuations, "word").selectExpr("word", "head", *columns)


def _compute_lower_order_probs(
    words: DataFrame, smoothing: SmoothingConfig, workspace: Workspace
) -> DataFrame:
    """Compute the per-class continuation probability of each word and stem, and that of its parent stem.

    A symbol's probability is its ``share`` times the class's lift. A stem represents the unseen words for which it is
    the longest matching stem. Each word's discount is distributed evenly over the word and its stems.
    """
    count_columns = _format_per_class("{0}", "{0}_texts")
    stem_masks = smoothing.stem_masks
    discount = smoothing.discount
    totals = words.agg(*_sum_per_class("{0}", "{0}_texts")).first()
    continuations = totals.ordinary + totals.toxic
    observations = totals.ordinary_texts + totals.toxic_texts

    def expand_stem_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            heads, hashes = (
                batch[name].to_numpy().view("Q") for name in ("head", "word")
            )
            key_matrix = np.column_stack([_stem_keys(heads, stem_masks), hashes])
            keys, sizes = key_matrix[key_matrix != 0], (key_matrix != 0).sum(axis=1)
            depths = concat_ranges(0, sizes)
            lengths = np.repeat(sizes, sizes)
            counts = {
                name: np.repeat(batch[name].to_numpy(), sizes) for name in count_columns
            }
            discount_mass = (
                np.minimum(counts["ordinary"] + counts["toxic"], discount)
                / lengths
                / continuations
            )
            edges = {
                "key": keys,
                "parent": np.roll(keys, 1) * (depths > 0),
                "depth": depths,
            }
            yield {
                **edges,
                "is_word": depths == lengths - 1,
                "spare": discount_mass,
                **counts,
            }

    node_schema = "key bigint, parent bigint, depth int, is_word boolean, spare double"
    nodes = map_batches(
        words,
        expand_stem_paths,
        ", ".join([node_schema, *(f"{name} double" for name in count_columns)]),
    )
    nodes = nodes.groupBy("key", "parent", "depth", "is_word")
    nodes = workspace.table(
        nodes.agg(F.sum("spare").alias("spare"), *_sum_per_class("{0}", "{0}_texts"))
    )
    root_mass, max_depth = nodes.selectExpr(
        "sum(spare) FILTER (WHERE depth = 0)", "max(depth)"
    ).first()

    # Add-one smoothing prevents a word unseen in one class from dominating a text's score.
    class_lifts = {
        name: f"({name} + 1) / (ordinary + toxic + 2) * {continuations / totals[name]}D"
        for name in _CLASSES
    }
    lift_exprs = [
        f"trust * ({class_lifts[name]}) + (1 - trust) * {name}_above AS {name}_lift"
        for name in _CLASSES
    ]
    interpolation_weight = _association_probability(
        F.lit(totals.ordinary_texts), F.lit(totals.toxic_texts), observations
    )
    share_expr = f"if(is_word, greatest(ordinary + toxic - {discount}D, 0), 0) / {continuations}D + spare AS share"
    projection = [
        "key",
        "depth",
        "is_word",
        "ordinary + toxic AS uses",
        "spare",
        share_expr,
        *lift_exprs,
    ]
    projection += _format_per_class("spare_above * {0}_above AS {0}_parent")

    # The empty stem is the root of every path and favours neither class, so it is excluded from the joins.
    weighted_nodes = nodes.withColumn(
        "trust", F.when(F.col("depth") > 0, interpolation_weight).otherwise(0)
    )
    top_nodes = weighted_nodes.where("depth <= 1").selectExpr(
        "*", f"{root_mass}D AS spare_above", *_format_per_class("1D AS {0}_above")
    )
    levels = [workspace.table(top_nodes.selectExpr(*projection))]
    for depth in range(2, max_depth + 1):
        stems = levels[-1].where("NOT is_word")
        parents = stems.selectExpr(
            "key AS parent",
            "spare AS spare_above",
            *_format_per_class("{0}_lift AS {0}_above"),
        )
        levels.append(
            workspace.table(
                weighted_nodes.where(F.col("depth") == depth)
                .join(parents, "parent")
                .selectExpr(*projection)
            )
        )
    workspace.release(nodes)

    symbols = _union(levels)
    masses = (
        symbols.selectExpr(*_format_per_class("sum(share * {0}_lift) AS {0}_mass"))
        .first()
        .asDict()
    )
    normalized_exprs = _format_per_class(
        "{0}_lift / {0}_mass AS {0}_lift",
        "if(depth = 0, 1, {0}_parent / {0}_mass) AS {0}_parent",
    )
    with_masses = symbols.withColumns(
        {name: F.lit(mass) for name, mass in masses.items()}
    )
    return with_masses.selectExpr("key", "uses", "is_word", "share", *normalized_exprs)


def _compute_higher_order_terms(
    counts: DataFrame, lower: DataFrame, discount: float, total_weight: float
) -> DataFrame:
    """Materialize each context's log backoff weight and each bigram's increment over its backoff estimate.

    ``counts`` must contain every bigram of the contexts it covers.
    """
    with Workspace(counts.sparkSession) as workspace:
        backoff_mass = F.expr(
            f"sum(least(ordinary + toxic, {discount}D)) / sum(ordinary + toxic) AS backoff"
        )
        contexts = workspace.table(
            counts.groupBy("previous").agg(
                backoff_mass, *map(F.expr, _format_per_class("sum({0}) AS {0}_total"))
            )
        )
        joined = counts.join(_hint_hash_join(lower), "word").join(
            _hint_hash_join(contexts), "previous"
        )

        class_prob = (
            f"coalesce(try_divide(greatest({{0}} - {discount}D, 0), {{0}}_total), 0)"
        )
        pooled_prob = f"greatest(ordinary + toxic - {discount}D, 0) / (ordinary_total + toxic_total) * {{0}}_lift"
        weighted = joined.withColumn(
            "trust",
            _association_probability(
                *map(F.expr, _format_per_class("{0}_total * {0}_lift")), total_weight
            ),
        )
        interpolated = weighted.selectExpr(
            "*",
            *_format_per_class(
                f"trust * {class_prob} + (1 - trust) * {pooled_prob} AS {{0}}_direct"
            ),
        )
        term_exprs = _format_per_class(
            "float({0}_direct) AS {0}_direct",
            "float(log1p({0}_direct / backoff / share / {0}_lift)) AS {0}",
        )
        keyed = interpolated.withColumn("key", _bigram_key())
        bigrams = workspace.table(
            keyed.selectExpr(
                "previous", "key", "float(ordinary + toxic) AS uses", *term_exprs
            )
        )

        masses = contexts.join(
            bigrams.groupBy("previous").agg(*_sum_per_class("{0}_direct")), "previous"
        )
        weights = _format_per_class("ln(backoff / (backoff + {0}_direct)) AS {0}")
        backoffs = masses.selectExpr(
            "~previous AS key", "ordinary_total + toxic_total AS uses", *weights
        )
        return _materialize_terms(backoffs, 2).union(_materialize_bigram_terms(bigrams))


def _hint_hash_join(table: DataFrame) -> DataFrame:
    """Add a hash join hint to a materialized per-word table, to avoid sorting the much larger bigram table."""
    return table.hint(
        "broadcast" if table.count() <= BROADCAST_ROWS else "shuffle_hash"
    )


def _association_probability(
    ordinary: Column, toxic: Column, observations: float
) -> Column:
    """Estimate the probability that a key's document frequencies deviate from the given class proportions.

    Uses the G statistic with the Bayesian information criterion (BIC).
    """
    scale = F.expr("ordinary_texts + toxic_texts") / (ordinary + toxic)
    cells = zip(
        map(F.col, _format_per_class("{0}_texts")), (ordinary, toxic), strict=True
    )
    g_statistic = sum(
        2 * observed * F.zeroifnull(F.log(F.try_divide(observed, scale * share)))
        for observed, share in cells
    )
    return _logistic((g_statistic - math.log(observations)) / 2)


def _logistic(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
