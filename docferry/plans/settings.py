"""Builders and static validation for user-supplied job settings."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Mapping
from typing import Any

from docferry.errors import ConfigIssue
from docferry.plans.options import MatchAction
from docferry.sources.collection import SaveMode
from docferry.sources.storage import FILE_SYSTEM_PREFIX
from docferry.strict_json import decode_or_none

UNNAMED_STAGE = "unnamed stage"
NO_STAGES_FAULT = ConfigIssue(
    -1,
    UNNAMED_STAGE,
    "stages",
    "invalid",
    "expected a JSON object with an array of stages",
)

_SAVE_MODES = tuple(mode.value for mode in SaveMode)
_MATCH_ACTIONS = tuple(action.value for action in MatchAction)

# Allowed and required settings for each stage type.
_COMMON_SETTINGS = (
    "type",
    "id",
    "name",
    "description",
    "environments",
    "options",
    "params",
    "numPartitions",
    "partitionBy",
)
_ALLOWED_SETTINGS = {
    "Extract": (
        *_COMMON_SETTINGS,
        "outputView",
        "inputURI",
        "persist",
        "authentication",
        "schemaURI",
        "schemaView",
    ),
    "Load": (*_COMMON_SETTINGS, "inputView", "saveMode"),
}
_REQUIRED_SETTINGS = {"Extract": ("name", "outputView"), "Load": ("name", "inputView")}

ValidationRules = Mapping[str, tuple[str, Callable[[Any], bool]]]

_STRING_RULE = ("a string", lambda value: isinstance(value, str))
_STRING_ARRAY_RULE = (
    "an array of strings",
    lambda value: isinstance(value, list | tuple)
    and all(isinstance(item, str) for item in value),
)
_OBJECT_RULE = ("an object", lambda value: isinstance(value, Mapping))

_STAGE_RULES: ValidationRules = {
    "name": _STRING_RULE,
    "outputView": _STRING_RULE,
    "inputView": _STRING_RULE,
    "numPartitions": ("an integer", lambda value: type(value) is int),
    "persist": ("a boolean", lambda value: isinstance(value, bool)),
    "partitionBy": _STRING_ARRAY_RULE,
    "saveMode": (
        f"one of {', '.join(_SAVE_MODES)}",
        lambda value: value in _SAVE_MODES,
    ),
}

# Environment-specific settings. Deployment tools fill these in, so they are validated only for a run.
_DEPLOYMENT_RULES: ValidationRules = {
    "authentication": (
        f"file system settings, whose names start with {FILE_SYSTEM_PREFIX}",
        lambda value: value == {"method": "none"}
        or (
            isinstance(value, Mapping)
            and all(key.startswith(FILE_SYSTEM_PREFIX) for key in value)
        ),
    ),
    "environments": _STRING_ARRAY_RULE,
    "numPartitions": ("at least 1", lambda value: type(value) is not int or value >= 1),
    "options": _OBJECT_RULE,
    "params": _OBJECT_RULE,
    "schemaURI": _STRING_RULE,
    "schemaView": _STRING_RULE,
}

# Constraints on an upsert's options and on the stage's other settings.
_UPSERT_RULES: ValidationRules = {
    "onMatch": (
        f"one of {', '.join(_MATCH_ACTIONS)}",
        lambda value: value in _MATCH_ACTIONS,
    ),
    **dict.fromkeys(
        ("idField", "orderBy", "mergeFields", "rejectCollection", "outcomeView"),
        _STRING_RULE,
    ),
    "saveMode": ("Append for a load by id", lambda value: value == "Append"),
    **dict.fromkeys(
        ("numPartitions", "partitionBy", "typeTags"),
        ("none for a load by id", lambda value: not value),
    ),
}


def extract_stage(
    options: Mapping[str, str], view: str, **settings: Any
) -> dict[str, Any]:
    """Build the settings for a stage that reads a collection into a view."""
    return {
        "type": "Extract",
        "name": f"extract {view}",
        "options": options,
        "outputView": view,
        **settings,
    }


def load_stage(
    view: str, options: Mapping[str, str], **settings: Any
) -> dict[str, Any]:
    """Build the settings for a stage that writes a view to a collection."""
    return {
        "type": "Load",
        "name": f"load {view}",
        "inputView": view,
        "options": options,
        **settings,
    }


def get_stages(job: Any) -> list[Any] | None:
    """Return the stages of a parsed job, or None if it has no ``stages`` array."""
    stages = job.get("stages") if isinstance(job, Mapping) else None
    return stages if isinstance(stages, list) else None


def validate_job_text(text: str | None) -> list[ConfigIssue]:
    """Parse a job's JSON text and return the config issues of all its stages."""
    stages = get_stages(decode_or_none(text))
    if stages is None:
        return [NO_STAGES_FAULT]
    return [
        issue
        for index, stage in enumerate(stages)
        for issue in validate_stage(index, stage)
    ]


def validate_stage(index: int, stage: Any) -> list[ConfigIssue]:
    """Return an issue for each unknown, missing or invalid setting of a stage."""
    settings = drop_null_settings(stage)
    name = get_stage_name(settings)
    stage_type = settings.get("type")
    if not isinstance(stage_type, str) or stage_type not in _ALLOWED_SETTINGS:
        return [
            ConfigIssue(
                index,
                name,
                "type",
                "invalid",
                f"expected {' or '.join(_ALLOWED_SETTINGS)}",
            )
        ]
    allowed = {
        key: value
        for key, value in settings.items()
        if key in _ALLOWED_SETTINGS[stage_type]
    }
    return [
        *(
            ConfigIssue(index, name, key, "unknown")
            for key in settings
            if key not in allowed
        ),
        *(
            ConfigIssue(index, name, key, "missing")
            for key in _REQUIRED_SETTINGS[stage_type]
            if key not in settings
        ),
        *_check_rules(index, allowed, _STAGE_RULES),
    ]


def validate_deployment(index: int, stage: Any) -> list[ConfigIssue]:
    """Return the issues in a stage's deployment settings and upsert options, which matter only at run time."""
    settings = drop_null_settings(stage)
    issues = list(_check_rules(index, settings, _DEPLOYMENT_RULES))
    if settings.get("type") == "Load":
        issues += _validate_upsert_options(index, settings)
    return issues


def drop_null_settings(stage: Any) -> dict[str, Any]:
    """Return a stage's non-null settings. A null value is treated as unset."""
    return (
        {key: value for key, value in stage.items() if value is not None}
        if isinstance(stage, Mapping)
        else {}
    )


def get_stage_name(settings: Mapping[str, Any]) -> str:
    """Return the stage name to use in validation messages."""
    return name if isinstance(name := settings.get("name"), str) else UNNAMED_STAGE


def stringify_values(entries: Mapping[str, Any]) -> dict[str, str]:
    """Convert options or parameters to strings for Spark, dropping nulls and JSON-encoding non-string values."""
    return {
        key: value if isinstance(value, str) else json.dumps(value)
        for key, value in drop_null_settings(entries).items()
    }


def _validate_upsert_options(
    index: int, settings: Mapping[str, Any]
) -> Iterator[ConfigIssue]:
    options = drop_null_settings(settings.get("options"))
    if "idField" in options:
        yield from _check_rules(
            index, {**options, "saveMode": None, **settings}, _UPSERT_RULES
        )
    elif "onMatch" in options:
        yield ConfigIssue(
            index,
            get_stage_name(settings),
            "idField",
            "missing",
            "without it no document is matched",
        )
    if options.get("onMatch") == MatchAction.REPLACE_OLDER.value and not options.get(
        "orderBy"
    ):
        yield ConfigIssue(
            index,
            get_stage_name(settings),
            "orderBy",
            "missing",
            "it tells which document is older",
        )


def _check_rules(
    index: int, settings: Mapping[str, Any], rules: ValidationRules
) -> Iterator[ConfigIssue]:
    for key, (expected, is_valid) in rules.items():
        if key in settings and not is_valid(settings[key]):
            yield ConfigIssue(
                index, get_stage_name(settings), key, "invalid", f"expected {expected}"
            )
