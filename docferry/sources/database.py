"""Resolve a stage's options to the collection they refer to."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from docferry.errors import (
    DocferryError,
    MissingConnectorError,
    CollectionNotFoundError,
)
from docferry.scratch import new_scratch_path
from docferry.sources.collection import Collection
from docferry.sources.connector import ConnectorCollection
from docferry.sources.files import SCHEMALESS_FORMATS, TYPED_FORMATS
from docferry.sources.folder import FolderCollection
from docferry.sources.storage import Storage, is_file_system_uri

_ADDRESS_OPTIONS = ("uri", "database", "collection")

# Prefix of the session configs that hold the cluster's default database connection options.
CONNECTION_PREFIX = "spark.docferry.connection."


def open_collection(spark: SparkSession, options: Mapping[str, str]) -> Collection:
    """Open the collection specified by a stage's options.

    A file-based collection is located at ``path`` if given, otherwise at ``<uri>/<database>/<collection>``. Its
    ``format`` defaults to Parquet. Any format other than a supported file format is treated as a connector name.
    A ``uri`` that is not a file system URI is treated as a database URI: without a format it uses the session's
    connector, and raises ``MissingConnectorError`` if none is configured.
    """
    is_database = not is_file_system_uri(
        spark, options.get("path") or options.get("uri", ""), options
    )
    if is_database and "format" not in options:
        options = _merge_connection_options(spark, options)
    source_format = options.get("format", "parquet")
    source_options = {key: value for key, value in options.items() if key != "format"}
    if source_format.lower() not in TYPED_FORMATS + SCHEMALESS_FORMATS:
        return ConnectorCollection(spark, source_format, source_options)
    if is_database:
        raise MissingConnectorError()
    if path := source_options.pop("path", None):
        return FolderCollection(spark, path, source_format.lower(), source_options)
    if missing := [key for key in _ADDRESS_OPTIONS if not source_options.get(key)]:
        raise DocferryError(f"The options lack {', '.join(missing)}.")
    uri, database, collection = (source_options.pop(key) for key in _ADDRESS_OPTIONS)
    if (
        "/" in database
        or database in (".", "..")
        or "/" in collection
        or collection.startswith(("_", "."))
    ):
        raise DocferryError(
            "A database or collection name is one folder name, and not a hidden one."
        )
    return FolderCollection(
        spark,
        f"{uri.rstrip('/')}/{database}/{collection}",
        source_format.lower(),
        source_options,
    )


def open_folder(spark: SparkSession, options: Mapping[str, str]) -> FolderCollection:
    """Open a file-based collection for a load that operates on its files. Reject connector collections."""
    collection = open_collection(spark, options)
    if not isinstance(collection, FolderCollection):
        raise DocferryError(
            "This load needs a collection of files. A connector has write options of its own."
        )
    return collection


def open_sibling(
    spark: SparkSession, options: Mapping[str, str], name: str
) -> Collection:
    """Open another collection in the database specified by ``options``."""
    option_key = "path" if "path" in options else "collection"
    parent, separator, current_name = (
        options.get(option_key, "").rstrip("/").rpartition("/")
    )
    if current_name in ("", name):
        raise DocferryError(
            "Rows that are set aside need a collection of their own, beside a named one."
        )
    return open_collection(spark, {**options, option_key: parent + separator + name})


def get_connection_options(spark: SparkSession) -> dict[str, str]:
    """Return the session options under ``spark.docferry.connection.``, which must include ``format``."""
    conf = spark.conf.getAll.items()
    options = {
        key.removeprefix(CONNECTION_PREFIX): value
        for key, value in conf
        if key.startswith(CONNECTION_PREFIX)
    }
    if not options.get("format"):
        raise MissingConnectorError()
    return options


def _merge_connection_options(
    spark: SparkSession, options: Mapping[str, str]
) -> dict[str, str]:
    """Merge stage options over session options, which may hold credentials and are never sent to a different URI."""
    session_options = get_connection_options(spark)
    if session_options.get("uri") not in (None, options.get("uri")):
        session_options = {"format": session_options["format"]}
    return {**session_options, **options}


def get_connector_detail(collection: Collection) -> dict[str, str]:
    """Return the ``connector`` entry for a stage's detail, or an empty dict for a file-based collection."""
    return (
        {"connector": collection.connector}
        if isinstance(collection, ConnectorCollection)
        else {}
    )


class Database:
    """A directory of collections."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Storage(spark, path).qualify(path)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Database:
        """Return a new, empty database in the cluster's shared scratch directory."""
        return cls(spark, new_scratch_path(spark))

    def options(self, collection: str, **more: str) -> dict[str, str]:
        """Build the stage options for a collection in this database."""
        uri, _, database = self.folder.rpartition("/")
        return {
            "uri": f"{uri}/",
            "database": database,
            "collection": collection,
            **more,
        }

    def collection(
        self, name: str, file_format: str = "parquet", **options: str
    ) -> FolderCollection:
        """Return the named collection, which need not exist yet."""
        return FolderCollection(
            self.spark, f"{self.folder}/{name}", file_format, options
        )

    def read(self, name: str) -> DataFrame:
        """Read a Parquet collection, raising ``CollectionNotFoundError`` if it does not exist."""
        collection = self.collection(name)
        if not (df := collection.read()).columns and not collection.exists():
            raise CollectionNotFoundError(
                f"There is no collection {name} in {self.folder}."
            )
        return df
