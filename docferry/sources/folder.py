"""Collections stored as directories of data files."""

from __future__ import annotations

import dataclasses
import time
from collections.abc import Iterable, Mapping, Sequence
from datetime import timedelta
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docferry.errors import CollectionExistsError, DocferryError, SchemaConflictError
from docferry.frames import (
    create_local_dataframe,
    create_empty_dataframe,
    select_columns,
)
from docferry.plan_facts import input_files
from docferry.session import is_case_sensitive
from docferry.sources.collection import SaveMode
from docferry.sources.files import DataFiles
from docferry.sources.partitioning import Partitioning
from docferry.sources.shape import SCHEMA_MANIFEST_FILE, CollectionSchema
from docferry.sources.staging import CommitJournal, StagedWrite
from docferry.sources.storage import Storage, with_fs_cache_disabled

# Column added by ``FolderCollection.read_located``: the URI-encoded file path, relative to the collection.
FILE_COLUMN = "_file"

_MAX_READ_ATTEMPTS = 10


class FolderCollection:
    """A collection at ``path``, or at ``path`` plus the format's extension. Options are passed to ``DataFiles``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.storage = Storage(spark, path, options)
        self.files = DataFiles(
            spark, file_format, with_fs_cache_disabled(spark, path, options or {})
        )
        self.path = self.storage.qualify(path)
        self.name = self.path.rpartition("/")[2]
        if not self.storage.exists(self.path) and self.storage.exists(
            f"{self.path}.{file_format}"
        ):
            self.path = f"{self.path}.{file_format}"

    def exists(self) -> bool:
        """Return whether the collection exists, even if empty. Completes any interrupted commit first."""
        CommitJournal(self.storage, self.path).settle()
        return self.storage.exists(self.path)

    def read(self) -> DataFrame:
        """Read all documents. The result has no columns if the collection is missing or has no fields.

        The read is retried if a concurrent commit invalidates the file listing, so partial writes are never visible.
        """
        journal = CommitJournal(self.storage, self.path)
        for _ in range(_MAX_READ_ATTEMPTS):
            snapshot = journal.records()
            try:
                df = self._read_as_found()
            except Exception:
                if not any(swap.outgoing for swap in journal.swaps_since(snapshot)):
                    raise
            else:
                if not any(
                    swap.spoils(map(unquote, input_files(df)))
                    for swap in journal.swaps_since(snapshot)
                ):
                    return df
        raise DocferryError(
            f"Collection {self.name} was changed during each of {_MAX_READ_ATTEMPTS} attempts to read it."
        )

    def read_located(self, files: Sequence[str] | None = None) -> DataFrame:
        """Read all files, or only the given ones, adding each row's source file path as ``FILE_COLUMN``."""
        if files is not None and not files:
            return create_local_dataframe(
                self.spark, [], self.shape().schema
            ).withColumn(FILE_COLUMN, F.lit(None).cast("string"))
        decoded_paths = files and [unquote(name) for name in files]
        if manifest := self.recorded_shape():
            collection_schema, df = self._scanned(manifest, decoded_paths)
        else:
            collection_schema = self.shape()
            df = self.files.scan(
                self.path, collection_schema.file_schema, decoded_paths
            )
        return collection_schema.from_files(
            df.selectExpr("*", _file_path_expr(collection_schema))
        )

    def read_to_rewrite(self, files: Sequence[str], located: bool = False) -> DataFrame:
        """Read the files that ``add`` will replace. Raise ``DocferryError`` if the read would be lossy."""
        if not self.files.reads_losslessly:
            raise DocferryError(
                f"Rewriting files of {self.name} needs a typed format and no schema option."
            )
        return (
            self.read_located(files)
            if located
            else self.read_located(files).drop(FILE_COLUMN)
        )

    def file_sizes(self) -> DataFrame:
        """Return ``FILE_COLUMN`` and ``bytes`` for each data file of an existing collection, without opening any."""
        files_df = self.files.listing(self.path).filter(
            "NOT startswith(_metadata.file_name, '_')"
        )
        return files_df.selectExpr(_file_path_expr(self.shape()), "length AS bytes")

    def shape(self) -> CollectionSchema:
        """Return the schema and partition columns of an existing collection, even if another tool wrote it."""
        if manifest := self.recorded_shape():
            return self._scanned(manifest)[0]
        return CollectionSchema(
            self.files.discover(self.path).schema, self._found_layout()
        )

    def recorded_shape(self) -> CollectionSchema | None:
        """Return the schema manifest from the last load, or None if this library has not written the collection."""
        text = self.storage.read_text(f"{self.path}/{SCHEMA_MANIFEST_FILE}")
        return CollectionSchema.from_json(text, self.files.format) if text else None

    def write(
        self,
        df: DataFrame,
        mode: SaveMode = SaveMode.OVERWRITE,
        partitioning: Partitioning = Partitioning(),
    ) -> int | None:
        """Write a DataFrame and return the row count. A failed write leaves the collection unchanged.

        Cached DataFrames of the collection are invalidated to prevent stale reads. They keep their original schema
        and partition columns, which is why the load stage also re-registers the collection's views.
        """
        exists = self.exists()
        if exists and mode is SaveMode.ERROR_IF_EXISTS:
            raise CollectionExistsError(f"Collection {self.name} already exists.")
        if exists and mode is SaveMode.IGNORE:
            return 0
        if exists and mode is SaveMode.APPEND:
            return self.add(df, partitioning=partitioning)
        collection_schema = self._holding(
            CollectionSchema(StructType(), partitioning.layout), df
        )
        with self.staged_write() as staged:
            row_count = self.files.write(
                df, staged.folder, collection_schema, partitioning
            )
            self.install(staged, staged.folder, collection_schema, replace=exists)
        return row_count

    def add(
        self,
        df: DataFrame,
        replacing: Iterable[str] = (),
        partitioning: Partitioning = Partitioning(),
    ) -> int | None:
        """Append rows to an existing collection, optionally replacing files or partition directories.

        ``replacing`` lists paths in ``FILE_COLUMN`` format; other files are untouched. The rows may add new
        fields. They use the existing partition columns, since Spark cannot read mixed partition layouts.
        """
        if self.storage.is_file(self.path):
            raise DocferryError(
                f"Collection {self.name} is a single file, so nothing can be added to it."
            )
        manifest = self.recorded_shape()
        existing = manifest or self._adopted_shape(partitioning.layout)
        if self.files.format == "csv" and existing.schema:
            if set(df.columns) != set(existing.schema.names):
                raise SchemaConflictError(
                    "CSV files are read by position, so added rows need exactly the stored columns."
                )
            df = select_columns(df, existing.schema.names)
        merged_schema = self._holding(existing, df)
        replaced_paths = [unquote(name) for name in replacing]
        with self.staged_write() as staged:
            row_count = self.files.write(df, staged.folder, merged_schema, partitioning)
            if merged_schema != manifest:
                self.storage.write_text(
                    f"{staged.folder}/{SCHEMA_MANIFEST_FILE}",
                    merged_schema.to_json(self.files.format),
                )
                replaced_paths += [SCHEMA_MANIFEST_FILE] if manifest else []
            if merged_schema != manifest or row_count != 0 or replaced_paths:
                staged.add(len(merged_schema.layout), replaced_paths)
                self.spark.catalog.refreshByPath(self.path)
        return row_count

    def replaced_before(self, retention: timedelta) -> list[str]:
        """List directories of files replaced more than ``retention`` ago. Readers and recovery no longer need them."""
        return CommitJournal(self.storage, self.path).replaced_before(
            time.time() - retention.total_seconds()
        )

    def staged_write(self) -> StagedWrite:
        """Start a staged write to this collection."""
        return StagedWrite(self.storage, self.path)

    def install(
        self,
        staged: StagedWrite,
        staged_dir: str,
        collection_schema: CollectionSchema,
        replace: bool,
    ) -> None:
        """Commit a fully written staging directory as the entire collection."""
        self.storage.write_text(
            f"{staged_dir}/{SCHEMA_MANIFEST_FILE}",
            collection_schema.to_json(self.files.format),
        )
        staged.install(staged_dir, replace)
        self.spark.catalog.refreshByPath(self.path)

    def _read_as_found(self) -> DataFrame:
        if not self.storage.exists(self.path):
            return create_empty_dataframe(self.spark)
        manifest = self.recorded_shape()
        if manifest is None or (self.files.is_schemaless and not manifest.layout):
            return self.files.discover(self.path)
        collection_schema, df = self._scanned(manifest)
        return collection_schema.from_files(df)

    def _holding(self, existing: CollectionSchema, df: DataFrame) -> CollectionSchema:
        """Merge in the schema of ``df``. For schemaless formats, only the partition columns must be compatible."""
        if self.files.is_schemaless:
            partition_schema = StructType(
                [field for field in existing.schema if field.name in existing.layout]
            )
            existing = dataclasses.replace(existing, schema=partition_schema)
        return existing.widened(df.schema, is_case_sensitive(self.spark))

    def _adopted_shape(
        self, default_partition_columns: tuple[str, ...]
    ) -> CollectionSchema:
        inferred = self.shape()
        return (
            inferred
            if inferred.schema
            else CollectionSchema(inferred.schema, default_partition_columns)
        )

    def _scanned(
        self, manifest: CollectionSchema, files: Sequence[str] | None = None
    ) -> tuple[CollectionSchema, DataFrame]:
        """Return the current collection schema and a DataFrame of all files, or only the given ``files``.

        For typed formats, the footer schemas of files added by other tools are merged in. For schemaless formats,
        the schema is inferred from the data.
        """
        if not self.files.reads_as_written:
            inferred = self.files.discover(self.path).schema
            fields = [
                manifest.schema[field.name] if field.name in manifest.layout else field
                for field in inferred
            ]
            current = dataclasses.replace(manifest, schema=StructType(fields))
            return current, self.files.scan(self.path, current.file_schema, files)
        current = manifest
        df = self.files.scan(self.path, manifest.file_schema)
        external_files = [
            uri
            for uri in input_files(df)
            if not uri.rpartition("/")[2].startswith(manifest.file_prefix)
        ]
        for schema in self.files.schemas_of([unquote(uri) for uri in external_files]):
            current = current.widened(schema, case_sensitive=True)
        return current, (
            df
            if current == manifest and not files
            else self.files.scan(self.path, current.file_schema, files)
        )

    def _found_layout(self) -> tuple[str, ...]:
        partition_columns, path = [], self.path
        while partition_dirs := [
            name for name in self.storage.names(path) if "=" in name
        ]:
            path = f"{path}/{partition_dirs[0]}"
            if not self.storage.exists(path) or self.storage.is_file(path):
                break
            partition_columns.append(unquote(partition_dirs[0].partition("=")[0]))
        return tuple(partition_columns)


def collect_file_paths(located: DataFrame) -> list[str]:
    """Collect the distinct source file paths. The result is no larger than the file listing Spark already holds."""
    return [
        row[FILE_COLUMN] for row in located.select(FILE_COLUMN).distinct().collect()
    ]


def _file_path_expr(collection_schema: CollectionSchema) -> str:
    return f"substring_index(_metadata.file_path, '/', {-1 - len(collection_schema.layout)}) AS {FILE_COLUMN}"
