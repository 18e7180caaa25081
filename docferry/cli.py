"""Command-line interface for ``python -m docferry``. Results are printed as JSON Lines for users and schedulers."""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from collections.abc import Sequence
from datetime import timedelta
from pathlib import Path

from docferry.errors import (
    InvalidJob,
    MissingConnectorError,
    CollectionNotFoundError,
    StageFailure,
    StageLabel,
)
from docferry.jobs.catalogue import JOBS, get_job_summary
from docferry.operators.compare import compare
from docferry.plans.context import RunContext
from docferry.plans.job import check_job, prepare_job, run_stages
from docferry.session import build_session
from docferry.sources.folder import FolderCollection

SUCCEEDED, STAGE_FAILED, SETTINGS_INVALID, DATASETS_DIFFER = range(4)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    args = _build_parser().parse_args(argv)
    try:
        return args.command(args)
    except (InvalidJob, MissingConnectorError, CollectionNotFoundError) as error:
        print(error, file=sys.stderr)
        return SETTINGS_INVALID
    except StageFailure as failure:
        print(
            json.dumps(
                {
                    **_stage_label_to_dict(failure.label),
                    "error": failure.message,
                    **failure.detail,
                }
            ),
            file=sys.stderr,
        )
        return STAGE_FAILED


def _stage_label_to_dict(label: StageLabel) -> dict[str, object]:
    return {"stage": label.name, "index": label.index} | (
        {"id": label.id} if label.id else {}
    )


def _check_command(given: argparse.Namespace) -> int:
    check_job(given.settings)
    return SUCCEEDED


def _run_command(given: argparse.Namespace) -> int:
    spark = build_session()
    context = RunContext(
        given.environment,
        given.ignore_environments,
        immutable_views=given.immutable_views,
    )
    for report in run_stages(
        spark, prepare_job(spark, given.settings, context), context
    ):
        print(
            json.dumps(
                {
                    **_stage_label_to_dict(report.label),
                    "seconds": round(report.seconds, 3),
                    **report.detail,
                }
            ),
            flush=True,
        )
    return SUCCEEDED


def _compare_command(given: argparse.Namespace) -> int:
    spark = build_session()
    collections = [
        FolderCollection(spark, path, given.format)
        for path in (given.expected, given.actual)
    ]
    if missing_paths := [
        collection.path for collection in collections if not collection.exists()
    ]:
        raise CollectionNotFoundError(
            f"There is no collection at {' or '.join(missing_paths)}."
        )
    result = compare(
        *(collection.read() for collection in collections),
        multiset=given.exact,
        microseconds=given.exact,
    ).first()
    print(json.dumps(result.asDict()))
    return SUCCEEDED if result.is_equal else DATASETS_DIFFER


def _list_expired_command(given: argparse.Namespace) -> int:
    for folder in FolderCollection(build_session(), given.collection).replaced_before(
        timedelta(days=given.days)
    ):
        print(folder)
    return SUCCEEDED


def _list_jobs_command(_: argparse.Namespace) -> int:
    width = max(map(len, JOBS))
    for name, job in JOBS.items():
        print(f"{name:{width}}  {get_job_summary(job)}")
    return SUCCEEDED


def _run_builtin_job_command(given: argparse.Namespace) -> int:
    job = JOBS[given.name]
    job_kwargs = {"target_dir": given.target} if given.target else {}
    if not job_kwargs.keys() <= inspect.signature(job).parameters.keys():
        print(f"The job {given.name} has no target database.", file=sys.stderr)
        return SETTINGS_INVALID
    spark = build_session(given.name)
    result_df = job(spark, given.database, **job_kwargs)
    if given.output:
        print(
            json.dumps(
                {
                    "job": given.name,
                    "records": FolderCollection(spark, given.output).write(result_df),
                }
            )
        )
    else:
        result_df.show()
    return SUCCEEDED


def _read_text_file(path: str) -> str:
    try:
        return Path(path).read_text(encoding="utf-8")
    except (OSError, UnicodeError) as error:
        raise argparse.ArgumentTypeError(f"cannot be read: {error}") from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="docferry", description="Move document collections in and out of Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    check_parser = subparsers.add_parser(
        "check", help="report every faulty setting of a job, without starting Spark"
    )
    check_parser.set_defaults(command=_check_command)
    run_parser = subparsers.add_parser(
        "run",
        help="check a job, then run its stages in order and print the detail of each",
    )
    run_parser.set_defaults(command=_run_command)
    for subparser in (check_parser, run_parser):
        subparser.add_argument(
            "settings",
            type=_read_text_file,
            help='a JSON file of the form {"stages": [...]}',
        )
    run_parser.add_argument(
        "--environment",
        help="run only the stages that list this environment, or list none",
    )
    run_parser.add_argument(
        "--ignore-environments", action="store_true", help="run every stage"
    )
    run_parser.add_argument(
        "--immutable-views", action="store_true", help="fail rather than replace a view"
    )

    compare_parser = subparsers.add_parser(
        "compare", help="succeed only if two collections hold the same rows"
    )
    compare_parser.set_defaults(command=_compare_command)
    compare_parser.add_argument("expected", help="the folder of the original")
    compare_parser.add_argument("actual", help="the folder of the copy")
    compare_parser.add_argument(
        "--format", default="parquet", choices=("parquet", "orc", "json")
    )
    compare_parser.add_argument(
        "--exact",
        action="store_true",
        help="also compare microseconds, and how often a row repeats",
    )

    expired_parser = subparsers.add_parser(
        "expired", help="list the folders of replaced files that are safe to delete"
    )
    expired_parser.set_defaults(command=_list_expired_command)
    expired_parser.add_argument("collection", help="the folder of the collection")
    expired_parser.add_argument(
        "--days",
        type=float,
        default=7,
        help="how long replaced files are kept (default: 7)",
    )

    subparsers.add_parser(
        "jobs", help="list the ready-made jobs and what each is for"
    ).set_defaults(command=_list_jobs_command)

    job_parser = subparsers.add_parser(
        "job", help="run a ready-made job and show the first rows of its result"
    )
    job_parser.set_defaults(command=_run_builtin_job_command)
    job_parser.add_argument(
        "name", choices=JOBS, metavar="name", help="as the command 'jobs' lists it"
    )
    job_parser.add_argument(
        "database", help="the folder of the collections that the job reads"
    )
    job_parser.add_argument(
        "--target",
        help="the database that the job loads into; by default a new scratch one",
    )
    job_parser.add_argument(
        "--output",
        help="write the whole result to this collection instead of showing it",
    )
    return parser
