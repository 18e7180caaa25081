"""Validate tables of job settings and schema files in bulk, using the same rules as a job run."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame

from docferry.definition import parse_definition
from docferry.errors import InvalidDefinitionError
from docferry.frames import column
from docferry.plans.settings import validate_job_text
from docferry.workers import flat_map_text


def validate_jobs(jobs_df: DataFrame, text_column: str) -> DataFrame:
    """Return one row per invalid job setting, along with the job's other columns. No stages are run."""
    schema = "stage_index int, stage_name string, setting string, problem string"
    return jobs_df.select(
        "*", flat_map_text(_fault_rows, column(text_column), schema)
    ).drop(text_column)


def list_declared_columns(files_df: DataFrame, text_column: str) -> DataFrame:
    """Return one row per field of each valid schema file, and one row with ordinal 0 for each invalid file."""
    schema = "ordinal int, is_valid boolean, field_name string, column_type string, is_nullable boolean"
    return files_df.select(
        "*", flat_map_text(_column_rows, column(text_column), schema)
    ).drop(text_column)


def _fault_rows(text: str | None) -> list[tuple[Any, ...]]:
    return [
        (error.stage_index, error.stage_name, error.setting, error.problem)
        for error in validate_job_text(text)
    ]


def _column_rows(text: str | None) -> list[tuple[Any, ...]]:
    try:
        fields = parse_definition(text)
    except InvalidDefinitionError:
        return [(0, False, None, None, None)]
    return [
        (ordinal, True, f.name, f.column_type.simpleString(), f.nullable)
        for ordinal, f in enumerate(fields, 1)
    ]
