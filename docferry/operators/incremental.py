"""Watermark-based incremental copy of a collection across scheduled runs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docferry.frames import column, create_local_dataframe
from docferry.sources.collection import SaveMode
from docferry.sources.folder import FolderCollection
from docferry.sources.partitioning import Partitioning

RUN_NO = "run_no"

_RUN_PARTITIONING = Partitioning(columns=(RUN_NO,), shuffle=False)
_LOG_COLUMNS = f"{RUN_NO} int, copied_until bigint"


@dataclass(frozen=True)
class Watermark:
    """The last completed run number and the maximum cursor value copied so far, in epoch microseconds."""

    run_no: int = 0
    copied_until: int | None = None


@dataclass(frozen=True)
class IncrementalCopy:
    """Append source rows to ``target`` if their ``cursor`` timestamp is later than the watermark.

    Each run writes its own partition and then appends an entry to ``log``. Appends are atomic, so a run
    that fails between the two steps detects its existing rows on retry and does not duplicate them.
    Late-arriving rows with a cursor value at or before the watermark are not copied.
    """

    target: FolderCollection
    log: FolderCollection
    cursor: str

    def run(self, source_df: DataFrame) -> Watermark:
        """Copy new rows, if any, and record the run as completed."""
        last_watermark = self.progress()
        run_no = last_watermark.run_no + 1
        lower_bound = self._latest_in(run_no, otherwise=last_watermark.copied_until)
        cursor = column(self.cursor)
        incremental_df = source_df.filter(
            cursor.isNotNull()
            if lower_bound is None
            else cursor > F.timestamp_micros(F.lit(lower_bound))
        )
        copied_count = self.target.write(
            incremental_df.withColumn(RUN_NO, F.lit(run_no)),
            SaveMode.APPEND,
            _RUN_PARTITIONING,
        )
        new_watermark = Watermark(
            run_no,
            (
                lower_bound
                if copied_count == 0
                else self._latest_in(run_no, otherwise=lower_bound)
            ),
        )
        self.note(new_watermark)
        return new_watermark

    def progress(self) -> Watermark:
        """Return the watermark of the last completed run, or the initial watermark if there is none."""
        log_df = self.log.read()
        last_entry = log_df.orderBy(F.desc(RUN_NO)).first() if log_df.columns else None
        return Watermark(*last_entry) if last_entry else Watermark()

    def note(self, watermark: Watermark) -> None:
        """Record a run as completed by appending its watermark to the log."""
        entry_df = create_local_dataframe(
            self.log.spark, [(watermark.run_no, watermark.copied_until)], _LOG_COLUMNS
        )
        self.log.write(entry_df, SaveMode.APPEND)

    def _latest_in(self, run_no: int, otherwise: int | None) -> int | None:
        """Return the maximum cursor value in a run's partition, without scanning earlier runs."""
        if not self.target.exists() or not self.target.storage.exists(
            f"{self.target.path}/{RUN_NO}={run_no}"
        ):
            return otherwise
        run_df = self.target.read().filter(F.col(RUN_NO) == run_no)
        return run_df.select(F.unix_micros(F.max(column(self.cursor)))).first()[0]
