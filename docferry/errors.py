"""Exceptions raised by the library."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any, NamedTuple


class DocferryError(Exception):
    """Base class for all docferry exceptions."""


class ConfigIssue(NamedTuple):
    """An invalid job setting. Identifies the setting by name and never includes option values."""

    stage_index: int
    stage_name: str
    setting: str
    problem: str
    hint: str = ""
    line: int | None = None

    def __str__(self) -> str:
        location = f" at line {self.line}" if self.line else ""
        message = f"stage {self.stage_index} ({self.stage_name}){location}: {self.setting} is {self.problem}"
        return f"{message} ({self.hint})" if self.hint else message


class InvalidJob(DocferryError):
    """Raised when a job's configuration is invalid, before any stage runs."""

    def __init__(self, issues: Iterable[ConfigIssue]):
        self.faults = tuple(issues)
        super().__init__(
            "\n".join(["The job's settings are invalid:", *map(str, self.faults)])
        )


class InvalidDefinitionError(DocferryError):
    """Raised when a schema definition is missing or invalid."""


class StageLabel(NamedTuple):
    """Identifies a stage in a job. ``index`` is zero-based over all configured stages; names need not be unique."""

    index: int
    type: str
    name: str
    id: str | None = None
    description: str | None = None


class StageFailure(DocferryError):
    """Raised when a stage fails at runtime.

    ``label`` identifies the stage. ``detail`` holds the diagnostics collected before the failure, never the stage's
    options, and ``reason`` is the type of the underlying exception.
    """

    def __init__(
        self,
        message: str,
        label: StageLabel,
        detail: Mapping[str, Any],
        reason: type[Exception],
    ):
        super().__init__(message)
        self.message = message
        self.label = label
        self.detail = dict(detail)
        self.reason = reason

    @property
    def stage_name(self) -> str:
        return self.label.name


class MissingConnectorError(DocferryError):
    """Raised when no connector is configured for a database collection."""

    def __init__(self) -> None:
        super().__init__(
            "No connector is named for this database: set spark.docferry.connection.format or 'format'."
        )


class StreamingNotSupportedError(DocferryError):
    """Raised when a batch-only stage is used in a streaming run or with a streaming view."""

    def __init__(self, stage_type: str):
        super().__init__(f"{stage_type} does not support streaming mode.")


class EmptySchemaError(DocferryError):
    """Raised when a collection has no columns and no fallback schema was provided."""

    def __init__(self) -> None:
        super().__init__(
            "Extract has produced 0 columns and no schema has been provided to create an empty dataframe."
        )


class ViewExistsError(DocferryError):
    """Raised when a run with immutable views tries to replace an existing view."""


class CollectionExistsError(DocferryError):
    """Raised when the load target already exists and the save mode is ``ErrorIfExists``."""


class CollectionNotFoundError(DocferryError):
    """Raised when a required collection does not exist."""


class SchemaConflictError(DocferryError):
    """Raised when new rows have a field type or file format that is incompatible with the existing data."""
