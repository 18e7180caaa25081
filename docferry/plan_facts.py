"""Helpers that inspect a DataFrame's query plan and metadata without triggering a Spark job.

They need JVM internals that PySpark has no public API for, so that access is confined to this module.
"""

from __future__ import annotations

import time
from typing import Any

from pyspark.sql import DataFrame, Observation

from docferry.session import ADVISORY_BYTES


def input_file_count(df: DataFrame) -> int:
    """Count a DataFrame's input files. ``len(df.inputFiles())`` would fetch each name from the JVM separately."""
    return len(df._jdf.inputFiles())


def input_files(df: DataFrame) -> list[str]:
    """Return the URIs of a DataFrame's input files, fetched from the JVM as a single string."""
    uri_array = df._jdf.inputFiles()
    uri_seq = getattr(
        df.sparkSession._jvm, "scala.collection.immutable.ArraySeq"
    ).unsafeWrapArray(uri_array)
    return [uri for uri in uri_seq.mkString("\0").split("\0") if uri]


def reads_from(df: DataFrame, folder: str) -> bool:
    """Return whether a DataFrame reads files under a folder. ``inputFiles()`` would miss cached sources."""
    as_java = getattr(
        df.sparkSession._jvm, "scala.jdk.javaapi.CollectionConverters"
    ).asJava
    leaves = as_java(df._jdf.queryExecution().analyzed().collectLeaves())
    relations = [
        leaf.relation() for leaf in leaves if leaf.nodeName() == "LogicalRelation"
    ]
    scans = [
        relation
        for relation in relations
        if relation.getClass().getSimpleName() == "HadoopFsRelation"
    ]
    paths = (
        path.toString()
        for scan in scans
        for path in as_java(scan.location().rootPaths())
    )
    return any(f"{path}/".startswith(f"{folder}/") for path in paths)


def partition_count(df: DataFrame) -> int:
    """Return a DataFrame's planned number of partitions.

    ``df.rdd.getNumPartitions()`` would run every upstream shuffle, so the physical plan is checked
    first. Adaptive query execution may still coalesce partitions unless their number was set explicitly.
    """
    execution = df._jdf.queryExecution()
    return (
        execution.sparkPlan().outputPartitioning().numPartitions()
        or execution.toRdd().getNumPartitions()
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a DataFrame's estimated size is within the session's auto-broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimated_bytes(df) <= threshold


def bytes_per_task(df: DataFrame, at_least: int) -> int:
    """Return the advisory shuffle partition size, reduced toward ``at_least`` if it would leave cores idle."""
    spark = df.sparkSession
    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    bytes_per_core = _estimated_bytes(df) // spark.sparkContext.defaultParallelism
    return min(
        parse_bytes(spark.conf.get(ADVISORY_BYTES)), max(bytes_per_core, at_least)
    )


def repartition_small_scan(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan with few splits across all cores, round-robin or by ``keys``, before costly per-row work.

    A large input already has enough splits and is returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores, *keys) if 2 * partition_count(df) < cores else df


def get_observed_metrics(
    observation: Observation, timeout_seconds: float
) -> dict[str, Any]:
    """Return a completed action's metrics, or an empty dict on timeout. ``Observation.get`` could block forever."""
    future = observation._jo.future()
    deadline = time.monotonic() + timeout_seconds
    while not future.isCompleted():
        if time.monotonic() > deadline:
            return {}
        time.sleep(0.005)
    return observation.get if observation._jo.getRow().length() else {}


def _estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, based on file sizes. It is very large when the size is unknown."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
