"""Runtime configuration for a single job run."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel

from docferry.sources.definitions import SchemaFileReader, read_schema_file


@dataclass(frozen=True)
class RunContext:
    """Settings that can vary between runs of the same job.

    Attributes:
        environment: The active environment. Stages that list environments run only if it is among them.
        ignore_environments: Run every stage regardless of its environments.
        is_streaming: Whether the job is part of a streaming application. Extracts and loads fail if it is.
        immutable_views: Raise an error when registering a view whose name is already in use.
        storage_level: Storage level used by extracts with ``persist`` to cache their view.
        schema_files: Reads the contents of the file at a ``schemaURI``.
    """

    environment: str | None = None
    ignore_environments: bool = False
    is_streaming: bool = False
    immutable_views: bool = False
    storage_level: StorageLevel = field(
        default_factory=lambda: StorageLevel.MEMORY_AND_DISK
    )
    schema_files: SchemaFileReader = read_schema_file

    def admits(self, environments: Sequence[str] | None) -> bool:
        """Return whether a stage with these environments should run. A stage without a list always runs."""
        return (
            self.ignore_environments
            or environments is None
            or self.environment in environments
        )
