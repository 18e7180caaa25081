"""Spark's built-in file readers and writers, configured for document collections."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from docferry.frames import create_empty_dataframe
from docferry.functions.variants import MAX_JSON_PARSER_LIMITS
from docferry.plan_facts import bytes_per_task
from docferry.session import ADVISORY_BYTES, CASE_SENSITIVE, session_settings
from docferry.sources.collection import RowCounter
from docferry.sources.partitioning import Partitioning
from docferry.sources.shape import CollectionSchema

TYPED_FORMATS = ("parquet", "orc")
SCHEMALESS_FORMATS = ("json", "csv", "text")

# Unlike Spark's default encoding, TIMESTAMP_MICROS has statistics, so timestamp filters can skip row groups.
_COMMON_WRITE_CONF = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

# Partitioned writes have per-directory overhead, so even small ones are parallelized across tasks.
_SHUFFLED_WRITE_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k"}

# A partition key's rows are never split below this size just to increase parallelism.
_MIN_SPLIT_BYTES = 8 * 2**20

# A task that writes to at most this many partition directories keeps a file open in each and avoids a sort.
_UNSHUFFLED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "4"}


class DataFiles:
    """Reads and writes files of one format with a shared set of Spark options.

    The ``schema`` option, a DDL string like ``"id bigint, at timestamp"``, parses documents directly
    into those columns and skips schema inference. Timestamps in text and in partition directory
    names are in UTC unless the ``timeZone`` option overrides it.
    """

    def __init__(
        self, spark: SparkSession, file_format: str, options: Mapping[str, str]
    ):
        self._spark = spark
        self.format = file_format
        self.options = {
            "timeZone": "UTC",
            **(MAX_JSON_PARSER_LIMITS if file_format == "json" else {}),
            **options,
        }
        self._decode_as = self.options.pop("schema", None)

    @property
    def is_schemaless(self) -> bool:
        return self.format in SCHEMALESS_FORMATS

    @property
    def reads_as_written(self) -> bool:
        """Whether the read schema is the same as the write schema, so no inference is needed."""
        return not (
            self.is_schemaless or self._decode_as or "mergeSchema" in self.options
        )

    @property
    def reads_losslessly(self) -> bool:
        """Whether a read/write round trip preserves rows. An inferred or user-specified schema can alter them."""
        return self.format in (*TYPED_FORMATS, "text") and not self._decode_as

    def discover(self, path: str) -> DataFrame:
        """Read all files, inferring the schema unless one is set. With no files to infer from, there are no columns."""
        if self._decode_as:
            return self.scan(path, self._decode_as)
        try:
            # Without case sensitivity, Spark silently drops one of two fields that differ only by case.
            with session_settings(
                self._spark, {CASE_SENSITIVE: "true"} if self.format == "json" else {}
            ):
                df = self._load([path], None)
                if not df.columns and "samplingRatio" in self.options:
                    df = self._load([path], None, samplingRatio="1.0")
            return df
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return create_empty_dataframe(self._spark)

    def scan(
        self, path: str, schema: StructType | str, files: Sequence[str] | None = None
    ) -> DataFrame:
        """Read a directory, or only the given ``files`` under it, with an explicit schema."""
        if files is None:
            return self._load([path], schema)
        return self._load([f"{path}/{name}" for name in files], schema, basePath=path)

    def schemas_of(self, paths: Sequence[str]) -> list[StructType]:
        """Return the schemas in the file footers. Spark merges them in parallel, but only where types match."""
        try:
            return [self._load(paths, None, mergeSchema="true").schema] if paths else []
        except Py4JJavaError as error:
            if len(paths) == 1 or "CANNOT_MERGE" not in str(error):
                raise
            return self.schemas_of(paths[: len(paths) // 2]) + self.schemas_of(
                paths[len(paths) // 2 :]
            )

    def listing(self, path: str) -> DataFrame:
        """List a directory recursively with Spark's ``binaryFile`` source, returning one row per file."""
        reader = self._spark.read.format("binaryFile").options(**self.options)
        return reader.option("recursiveFileLookup", "true").load(escape_glob(path))

    def write(
        self,
        df: DataFrame,
        path: str,
        collection_schema: CollectionSchema,
        partitioning: Partitioning,
    ) -> int | None:
        """Write to a directory that does not exist yet and return the number of rows written."""
        conf = dict(_COMMON_WRITE_CONF)
        partition_columns = collection_schema.layout
        df = collection_schema.to_files(df)
        if partition_columns and partitioning.shuffle:
            conf |= {
                **_SHUFFLED_WRITE_CONF,
                ADVISORY_BYTES: str(bytes_per_task(df, at_least=_MIN_SPLIT_BYTES)),
            }
        elif partition_columns:
            conf |= _UNSHUFFLED_WRITE_CONF
        counter = RowCounter(partitioning.for_write(df, partition_columns))
        writer = counter.rows.write.format(self.format).options(**self.options)
        writer = writer.option(
            "mapreduce.output.basename", collection_schema.file_prefix
        )
        with session_settings(df.sparkSession, conf):
            writer.save(path, partitionBy=list(partition_columns) or None)
        return counter.total(patience_seconds=120)

    def _load(
        self, paths: Sequence[str], schema: StructType | str | None, **overrides: str
    ) -> DataFrame:
        reader = self._spark.read.format(self.format)
        reader = (
            reader.option("mergeSchema", "true")
            if schema is None
            else reader.schema(schema)
        )
        # Limit partition discovery parallelism: by default Spark runs one task per directory, up to 10,000.
        num_tasks = str(self._spark.sparkContext.defaultParallelism)
        with session_settings(
            self._spark,
            {"spark.sql.sources.parallelPartitionDiscovery.parallelism": num_tasks},
        ):
            return reader.options(**{**self.options, **overrides}).load(
                [escape_glob(path) for path in paths]
            )


def escape_glob(path: str) -> str:
    """Escape characters that Spark's readers would interpret as a glob pattern."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)
