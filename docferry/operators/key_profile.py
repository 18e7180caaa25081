"""Profiling of candidate partition keys before a large extract or load."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docferry.frames import create_local_dataframe, quoted, union_by_name

# 2^15 HyperLogLog registers give distinct counts with a standard error of 0.6%.
_DISTINCT_SKETCH_BITS = 15

# Enough counters to keep the error in any value's count below 0.1% of the total row count.
_FREQUENT_VALUES_TRACKED = 3000

# Number of groups in the first-level sketch merge: roughly the square root of a very large scan's task count.
_PARTIAL_MERGE_GROUPS = 512


def profile_keys(df: DataFrame, candidate_keys: Sequence[str]) -> DataFrame:
    """Profile the null count, cardinality and skew of each candidate key column.

    ``records`` and ``null_records`` are exact, while ``distinct_values`` and ``top_records`` are estimates.
    ``top_records`` is the row count of the most frequent value, a lower bound on the largest partition's
    size. All columns are profiled in one scan, and each task emits only fixed-size sketches. These are
    merged in two levels to bound the number of sketches the final task receives.
    """
    quoted_names = map(quoted, candidate_keys)
    indices = range(len(candidate_keys))
    hashed_df = df.selectExpr(
        *(
            f"nvl2({name}, xxhash64({name}), NULL) AS v{i}"
            for i, name in enumerate(quoted_names)
        )
    )
    sketch_exprs = [f"""struct(
            count(v{i}) AS filled,
            hll_sketch_agg(v{i}, {_DISTINCT_SKETCH_BITS}) AS distinct_values,
            approx_top_k_accumulate(v{i}, {_FREQUENT_VALUES_TRACKED}) AS frequent
        ) AS v{i}""" for i in indices]
    # Spark fails when combining zero sketches, so add a placeholder row and group the final merge by a constant key.
    placeholder_df = create_local_dataframe(df.sparkSession, [(None,)], "share int")
    merge_input_df = union_by_name(
        [
            hashed_df.withColumn(
                "share", F.spark_partition_id() % _PARTIAL_MERGE_GROUPS
            ),
            placeholder_df,
        ]
    )
    partial_sketches_df = merge_input_df.groupBy("share").agg(
        F.count("share").alias("records"), *map(F.expr, sketch_exprs)
    )
    measures = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.expr(f"sum(v{i}.filled) AS filled"),
            F.expr(
                f"hll_sketch_estimate(hll_union_agg(v{i}.distinct_values)) AS distinct_values"
            ),
            F.expr(
                f"approx_top_k_combine(v{i}.frequent, {_FREQUENT_VALUES_TRACKED}) AS frequent"
            ),
        )
        for i, name in enumerate(candidate_keys)
    ]
    # Take the top two values, since one may be null. If there are no heavy hitters, use the mean frequency.
    max_count_expr = "array_max(filter(approx_top_k_estimate(frequent, 2), v -> v.item IS NOT NULL).count)"
    top_records_expr = f"if(filled = 0, 0, coalesce({max_count_expr}, ceil(filled / distinct_values))) AS top_records"
    return (
        partial_sketches_df.groupBy(F.lit(True))
        .agg(F.sum("records").alias("records"), F.array(measures).alias("measures"))
        .select("records", F.inline("measures"))
        .selectExpr(
            "column_name",
            "records",
            "records - filled AS null_records",
            "distinct_values",
            top_records_expr,
        )
    )
