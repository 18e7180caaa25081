"""Move collections of documents in and out of Apache Spark."""

from docferry.errors import DocferryError, InvalidJob, StageFailure
from docferry.operators.quarantine import LoadWithQuarantine
from docferry.operators.views import Derive
from docferry.plans.context import RunContext
from docferry.plans.job import JobResult, Stage, StageReport, check_job, run_job
from docferry.plans.settings import extract_stage, load_stage
from docferry.session import build_session
from docferry.sources.collection import SaveMode
from docferry.sources.database import Database, open_collection
from docferry.sources.partitioning import Partitioning

__all__ = [
    "Database",
    "Derive",
    "DocferryError",
    "InvalidJob",
    "JobResult",
    "LoadWithQuarantine",
    "Partitioning",
    "RunContext",
    "SaveMode",
    "Stage",
    "StageFailure",
    "StageReport",
    "build_session",
    "check_job",
    "extract_stage",
    "load_stage",
    "open_collection",
    "run_job",
]
