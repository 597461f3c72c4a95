"""One JSON log per stage and run date, replaced when the stage is rerun."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from viewlake.sources.tables import Table, TableStore

SUCCEEDED, FAILED = "succeeded", "failed"

_logger = logging.getLogger("viewlake")


def _utc_now_iso() -> str:
    return datetime.now(timezone.utc).isoformat()


class RunLog:
    """A short run summary, plus detail tables that are written by Spark because they grow with the data."""

    def __init__(self, spark: SparkSession, root: str, stage: str, run_date: date):
        self._store = TableStore(spark, f"{root}/{stage}/{run_date}")
        self._heading = {"stage": stage, "run_date": str(run_date)}

    @property
    def summary(self) -> dict:
        """Status, timestamps and metrics of the stage's latest run; empty if it never ran for this date."""
        return self._store.notes

    def details(self, name: str) -> DataFrame:
        """Read a detail table attached to the log."""
        return self._store.read(Table(name, file_format="json"))

    def note(self, **metrics) -> None:
        """Add metrics to the summary."""
        self._store.notes |= metrics

    def attach(self, name: str, df: DataFrame) -> None:
        """Attach a detail table to the log."""
        self._store.write(Table(name, file_format="json"), df)

    @contextmanager
    def recording(self, **metrics) -> Iterator["RunLog"]:
        """Reset the log on entry and publish it on exit, even if the block raises."""
        self._store.clear()
        self.note(**self._heading, **metrics, started_at=_utc_now_iso())
        _logger.info("%(stage)s of %(run_date)s started", self.summary)
        try:
            yield self
        except Exception as error:
            self._finish(status=FAILED, error=f"{type(error).__name__}: {error}")
            raise
        self._finish(status=SUCCEEDED)

    def _finish(self, **outcome) -> None:
        self._store.publish(**outcome, finished_at=_utc_now_iso())
        _logger.info("%(stage)s of %(run_date)s %(status)s", self.summary)
