"""Job execution: validate all stages, then run them in order, passing data through named views."""

from __future__ import annotations

import logging
import time
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple, Protocol, runtime_checkable

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from docferry.definition import SchemaDefinition, parse_definition
from docferry.errors import (
    ConfigIssue,
    InvalidDefinitionError,
    InvalidJob,
    StageFailure,
    StageLabel,
)
from docferry.operators.extract import Extract
from docferry.operators.load import Load
from docferry.plans import settings as rules
from docferry.plans.context import RunContext
from docferry.plans.secrets import redact_secrets
from docferry.sources.collection import SaveMode
from docferry.sources.partitioning import Partitioning
from docferry.strict_json import decode_or_none, line_tracking_decoder

_log = logging.getLogger("docferry")


@runtime_checkable
class Stage(Protocol):
    """One step of a job."""

    name: str

    def detail(self) -> dict[str, Any]:
        """Return the metadata available before the stage runs."""

    def run(
        self, spark: SparkSession, context: RunContext, detail: dict[str, Any]
    ) -> DataFrame:
        """Run the stage, add runtime metadata to ``detail``, and return the output DataFrame."""


JobSettings = str | Mapping[str, Any] | Sequence[Mapping[str, Any] | Stage]


class Step(NamedTuple):
    """A stage and the label that identifies it within a job."""

    label: StageLabel
    stage: Stage


@dataclass(frozen=True)
class StageReport:
    """A completed stage's metadata, output DataFrame and duration. The metadata never includes its options."""

    label: StageLabel
    detail: Mapping[str, Any]
    frame: DataFrame
    seconds: float

    @property
    def name(self) -> str:
        return self.label.name


@dataclass(frozen=True)
class JobResult:
    """The reports of the stages that ran, in order."""

    stages: tuple[StageReport, ...]

    @property
    def frame(self) -> DataFrame | None:
        """The last stage's output, or None if no stage was enabled for the run's environment."""
        return self.stages[-1].frame if self.stages else None


def run_job(
    spark: SparkSession, settings: JobSettings, context: RunContext = RunContext()
) -> JobResult:
    """Run a job given as JSON text, a parsed ``{"stages": [...]}`` mapping, or a list of stages.

    A list may also contain ``Stage`` instances, such as a ``Derive`` between an extract and a load.

    Raises:
        InvalidJob: If validation fails. Lists the issues in all stages and is raised before any stage runs.
        StageFailure: For the first stage that fails. Later stages do not run.
    """
    return JobResult(
        tuple(run_stages(spark, prepare_job(spark, settings, context), context))
    )


def check_job(settings: JobSettings) -> None:
    """Validate a job without Spark, raising ``InvalidJob`` with all issues found. Schema files are not checked."""
    if issues := [
        issue
        for index, entry in enumerate(_get_stage_entries(settings))
        for issue in _collect_stage_faults(index, entry)
    ]:
        raise InvalidJob(issues)


def prepare_job(
    spark: SparkSession, settings: JobSettings, context: RunContext = RunContext()
) -> list[Step]:
    """Validate a job, load its schema files, and return the stages enabled for this run."""
    steps, issues = [], []
    for index, entry in enumerate(_get_stage_entries(settings)):
        try:
            stage = (
                entry
                if isinstance(entry, Stage)
                else _prepare_stage(spark, index, entry, context)
            )
        except InvalidJob as error:
            issues += error.faults
            continue
        if stage is not None:
            metadata = rules.stringify_values(
                {
                    key: rules.drop_null_settings(entry).get(key)
                    for key in ("id", "description")
                }
            )
            steps.append(
                Step(
                    StageLabel(index, type(stage).__name__, stage.name, **metadata),
                    stage,
                )
            )
    if issues:
        raise InvalidJob(issues)
    return steps


def run_stages(
    spark: SparkSession, steps: Sequence[Step], context: RunContext = RunContext()
) -> Iterator[StageReport]:
    """Run prepared stages in order, yielding each report so that callers can act between stages."""
    for label, stage in steps:
        detail = stage.detail()
        start_time = time.monotonic()
        try:
            df = stage.run(spark, context, detail)
        except Exception as error:
            message = redact_secrets(str(error), getattr(stage, "options", {}))
            # Chaining an exception that contains a secret would leak it in the traceback.
            cause = error if message == str(error) else None
            raise StageFailure(message, label, detail, type(error)) from cause
        report = StageReport(label, detail, df, time.monotonic() - start_time)
        _log.info(
            "Stage %d (%s) finished in %.1f s: %s",
            label.index,
            label.name,
            report.seconds,
            detail,
        )
        yield report


def _get_stage_entries(settings: JobSettings) -> Sequence[Any]:
    if isinstance(settings, str):
        settings = rules.get_stages(decode_or_none(settings, line_tracking_decoder()))
    elif isinstance(settings, Mapping):
        settings = rules.get_stages(settings)
    if settings is None:
        raise InvalidJob([rules.NO_STAGES_FAULT])
    return settings


def _collect_stage_faults(
    index: int, entry: Any, *extra_issues: ConfigIssue
) -> list[ConfigIssue]:
    """Return a stage's config issues, tagged with its starting line number if it was parsed from text."""
    if isinstance(entry, Stage):
        return []
    issues = [
        *rules.validate_stage(index, entry),
        *rules.validate_deployment(index, entry),
        *extra_issues,
    ]
    return [issue._replace(line=getattr(entry, "line", None)) for issue in issues]


def _prepare_stage(
    spark: SparkSession, index: int, entry: Any, context: RunContext
) -> Stage | None:
    """Validate and build a stage from its settings. Return None if it is not enabled for this run."""
    settings = rules.drop_null_settings(entry)
    definition = ()
    schema_issues = []
    will_run = not rules.validate_deployment(index, entry) and context.admits(
        settings.get("environments")
    )
    if will_run and settings.get("type") == "Extract" and "schemaURI" in settings:
        try:
            definition = _fetch_definition(spark, settings, context)
        except InvalidDefinitionError as error:
            schema_issues.append(
                ConfigIssue(
                    index,
                    rules.get_stage_name(settings),
                    "schemaURI",
                    "invalid",
                    str(error),
                )
            )
    if issues := _collect_stage_faults(index, entry, *schema_issues):
        raise InvalidJob(issues)
    return _build_stage(settings, definition) if will_run else None


def _fetch_definition(
    spark: SparkSession, settings: Mapping[str, Any], context: RunContext
) -> SchemaDefinition:
    try:
        text = context.schema_files(
            spark, settings["schemaURI"], _get_auth_options(settings)
        )
    except (OSError, UnicodeError, Py4JError, PySparkException) as error:
        raise InvalidDefinitionError(
            f"the schema file cannot be read: {type(error).__name__}"
        ) from error
    if text is None:
        raise InvalidDefinitionError("there is no schema file at this address")
    return parse_definition(text)


def _get_auth_options(settings: Mapping[str, Any]) -> dict[str, str]:
    """Return a stage's file system options. They are passed to each read and never modify the session."""
    return rules.stringify_values(
        {**settings.get("authentication", {}), "method": None}
    )


def _build_stage(settings: Mapping[str, Any], definition: SchemaDefinition) -> Stage:
    common_args = {
        "name": settings["name"],
        "options": {
            **_get_auth_options(settings),
            **rules.stringify_values(settings.get("options", {})),
        },
        "params": rules.stringify_values(settings.get("params", {})),
        "partitioning": Partitioning(
            settings.get("numPartitions"), tuple(settings.get("partitionBy", ()))
        ),
    }
    if settings["type"] == "Load":
        return Load(
            input_view=settings["inputView"],
            save_mode=SaveMode(settings.get("saveMode", "Overwrite")),
            **common_args,
        )
    return Extract(
        output_view=settings["outputView"],
        persist=settings.get("persist", False),
        definition=definition,
        schema_view=settings.get("schemaView"),
        **common_args,
    )
