"""Registry of built-in jobs by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from docferry.jobs import (
    connected,
    converting,
    declared_schemas,
    extracting,
    loading,
    reconciling,
    reporting,
    reshaping,
    running,
    schemaless,
    tracking,
    upserting,
)

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    extracting,
    declared_schemas,
    loading,
    upserting,
    tracking,
    connected,
    running,
    schemaless,
    converting,
    reshaping,
    reconciling,
    reporting,
)

JOBS: dict[str, Job] = {
    name: job
    for module in _JOB_MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and not name.startswith("_")
    and "data_dir" in inspect.signature(job).parameters
}


def get_job_summary(job: Job) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0]
