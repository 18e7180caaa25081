"""File and directory operations on any URI supported by Hadoop's ``FileSystem``."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Prefix of options that configure a Hadoop file system, such as ``fs.s3a.endpoint``.
FILE_SYSTEM_PREFIX = "fs."

# Renames are I/O-bound, so many can run concurrently.
_MAX_CONCURRENT_RENAMES = 32

_PYTHON_ERRORS = {
    "FileNotFoundException": FileNotFoundError,
    "FileAlreadyExistsException": FileExistsError,
}

Move = tuple[str, str]


def get_uri_scheme(uri: str) -> str | None:
    """Return the lowercase scheme of a URI, or None for a plain path."""
    match = re.match(r"([a-z][a-z0-9+.-]+):", uri, re.IGNORECASE)
    return match[1].lower() if match else None


def is_file_system_uri(
    spark: SparkSession, uri: str, options: Mapping[str, str]
) -> bool:
    """Check whether a Hadoop file system handles the URI. HTTP is excluded because it has no directory listing."""
    scheme = get_uri_scheme(uri)
    if scheme in (None, "file") or f"fs.{scheme}.impl" in options:
        return True
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    if hadoop_conf.get(f"fs.{scheme}.impl"):
        return True
    with suppress(OSError), _as_os_errors():
        getattr(spark._jvm, "org.apache.hadoop.fs.FileSystem").getFileSystemClass(
            scheme, hadoop_conf
        )
        return scheme not in ("http", "https")
    return False


def with_fs_cache_disabled(
    spark: SparkSession, uri: str, options: Mapping[str, str]
) -> dict[str, str]:
    """Return a copy of the options, disabling Hadoop's file system cache if any of them configure a file system.

    A cached file system would reuse its original credentials for every later caller.
    """
    if not any(key.startswith(FILE_SYSTEM_PREFIX) for key in options):
        return dict(options)
    scheme = get_uri_scheme(uri) or get_uri_scheme(
        spark._jsc.hadoopConfiguration().get("fs.defaultFS")
    )
    return {f"fs.{scheme}.impl.disable.cache": "true", **options}


class Storage:
    """File system client for one URI. Handles paths and small text files; Spark reads and writes the data.

    File system settings in ``options`` override the session's configuration for this instance only.
    """

    def __init__(
        self, spark: SparkSession, uri: str, options: Mapping[str, str] | None = None
    ):
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        for key, value in with_fs_cache_disabled(spark, uri, options or {}).items():
            if key.startswith(FILE_SYSTEM_PREFIX):
                hadoop_conf.set(key, value)
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        with _as_os_errors():
            self._system = self._path(uri).getFileSystem(hadoop_conf)

    def qualify(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def modified_at(self, path: str) -> float | None:
        """Return the modification time in epoch seconds, or None if the path does not exist."""
        with suppress(FileNotFoundError), _as_os_errors():
            return (
                self._system.getFileStatus(self._path(path)).getModificationTime()
                / 1000
            )
        return None

    def names(self, directory: str) -> list[str]:
        """List a directory's entry names, sorted. They are fetched as one string because listings can be large."""
        if not self.exists(directory):
            return []
        statuses = self._system.listStatus(self._path(directory))
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined = (
            getattr(self._jvm, "scala.collection.immutable.ArraySeq")
            .unsafeWrapArray(paths)
            .mkString("\0")
        )
        return sorted(path.rpartition("/")[2] for path in joined.split("\0") if path)

    def make_folder(self, directory: str) -> None:
        self._system.mkdirs(self._path(directory))

    def read_text(self, path: str) -> str | None:
        """Read a small UTF-8 file, or return None if there is no such file."""
        if self.is_file(path):
            with suppress(FileNotFoundError), _as_os_errors():
                stream = self._system.open(self._path(path))
                try:
                    return bytes(stream.readAllBytes()).decode("utf-8")
                finally:
                    stream.close()
        return None

    def write_text(self, path: str, text: str) -> None:
        """Create a small UTF-8 file. Raises ``FileExistsError`` instead of overwriting an existing file."""
        with _as_os_errors():
            stream = self._system.create(self._path(path), False)
            try:
                stream.write(text.encode("utf-8"))
            finally:
                stream.close()

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. The target must not exist."""
        destination = self._path(target)
        if self._system.exists(destination):
            raise FileExistsError(target)
        with _as_os_errors():
            self._system.mkdirs(destination.getParent())
            if not self._system.rename(self._path(source), destination):
                raise OSError(f"Could not move {source} to {target}")

    def move_all(self, moves: Sequence[Move]) -> None:
        """Run independent renames. No rename is still in flight when this returns or raises."""
        if len(moves) <= _MAX_CONCURRENT_RENAMES:
            for move in moves:
                self.move(*move)
            return
        with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
            list(pool.map(lambda move: self.move(*move), moves))

    def remove(self, path: str) -> None:
        """Recursively delete a file or directory. Use only on paths the caller has just created."""
        self._system.delete(self._path(path), True)


@contextmanager
def _as_os_errors() -> Iterator[None]:
    try:
        yield
    except Py4JJavaError as error:
        error_class = _PYTHON_ERRORS.get(
            error.java_exception.getClass().getSimpleName(), OSError
        )
        raise error_class(error.java_exception.toString()) from error
