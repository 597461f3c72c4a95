"""Data lake layout: the root folder where jobs store their layers, cursors and logs."""

from dataclasses import dataclass
from datetime import date
from operator import itemgetter

from pyspark.sql import SparkSession

from viewlake.ingest.watermarks import CursorStore
from viewlake.sources import files
from viewlake.sources.pages import LandingZone
from viewlake.sources.run_log import RunLog
from viewlake.sources.scratch import create_scratch_folder
from viewlake.sources.tables import TableStore

# Gold metadata key that records the silver version each table was built from.
BUILT_FROM = "built_from"


@dataclass
class Lake:
    """Entry point to a lake's stores. Each call returns a fresh view of the currently published state."""

    spark: SparkSession
    root: str

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in scratch space for trial runs."""
        return cls(spark, create_scratch_folder(spark, "lake"))

    def exists(self) -> bool:
        return any(
            files.exists(self.spark, f"{self.root}/{layer}")
            for layer in ("bronze", "silver")
        )

    def bronze(self) -> LandingZone:
        return LandingZone(self.spark, f"{self.root}/bronze")

    def silver(self) -> TableStore:
        return TableStore(self.spark, f"{self.root}/silver")

    def gold(self) -> TableStore:
        return TableStore(self.spark, f"{self.root}/gold")

    def cursors(self) -> CursorStore:
        return CursorStore(TableStore(self.spark, f"{self.root}/cursors"))

    def log(self, stage: str, run_date: date) -> RunLog:
        return RunLog(self.spark, f"{self.root}/logs", stage, run_date)

    def recent_logs(self, num_runs: int) -> list[dict]:
        """Return all stage summaries for the last ``num_runs`` run dates, ordered by start time."""
        stages = files.list_names(self.spark, f"{self.root}/logs")
        stage_runs = [
            (stage, day)
            for stage in stages
            for day in files.list_names(self.spark, f"{self.root}/logs/{stage}")
        ]
        recent_dates = sorted({day for _, day in stage_runs}, reverse=True)[:num_runs]
        summaries = [
            self.log(stage, date.fromisoformat(day)).summary
            for stage, day in stage_runs
            if day in recent_dates
        ]
        return sorted(filter(None, summaries), key=itemgetter("started_at"))

    def unused_folders(self, keep_versions: int = 2) -> list[str]:
        """List the folders of superseded data. Jobs never delete data, so cleanup is left to the operator.

        The silver versions that gold was built from are retained, as the next update diffs against them.
        """
        bronze = TableStore(self.spark, f"{self.root}/bronze")
        silver = self.silver()
        gold = self.gold()
        return [
            *bronze.unused_folders(keep_versions),
            *silver.unused_folders(
                keep_versions, pinned=gold.notes.get(BUILT_FROM, {}).values()
            ),
            *gold.unused_folders(keep_versions),
        ]
