"""Replay recorded responses to reproduce a past run offline."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewlake.ingest.calls import is_full_page
from viewlake.ingest.http_worker import TIMEOUT
from viewlake.ingest.service import CALL_SCHEMA, OK, RetryPolicy
from viewlake.operators.sequences import top_per_group

_PAGINATION_KEYS = ["feed", "resource"]
_REQUEST_KEYS = [*_PAGINATION_KEYS, "page"]
_ZERO_CALL_METRICS = {"attempts": 0, "seconds": 0.0, "wait_seconds": 0}
_EMPTY_PAGE = {"status": OK, "last_status": OK, "fault": None, "body": "[]"}


@dataclass(frozen=True)
class RecordedService:
    """A ``Service`` backed by recorded responses (feed, resource, page, attempt, status, seconds, body).

    All responses are known up front, so retries and pagination are computed with joins and
    aggregations instead of loops, and a long list's pages are distributed like any other rows.
    An unrecorded request fails, except during pagination, where it is treated as the empty page
    after the end of a list.
    """

    responses: DataFrame
    retry: RetryPolicy = RetryPolicy()

    def recorded_requests(self, feeds: Sequence[str] | None = None) -> DataFrame:
        """Return the distinct requests in the recording."""
        null_date = F.lit(None).cast("date")
        return (
            self._rows(feeds)
            .select(*_REQUEST_KEYS)
            .distinct()
            .withColumns({"start_date": null_date, "end_date": null_date})
        )

    def first_pages(self, feeds: Sequence[str]) -> DataFrame:
        """Build a page 1 request for every recorded resource of the given feeds."""
        return (
            self.recorded_requests(feeds)
            .withColumn("page", F.lit(1).cast("long"))
            .distinct()
        )

    def resources(self, feed: str) -> DataFrame:
        """Return the distinct resources recorded for a feed."""
        return self._rows([feed]).select("resource").distinct()

    def fetch(
        self, requests: DataFrame, feeds: Sequence[str] | None = None
    ) -> DataFrame:
        calls = requests.join(
            self._outcomes(self._rows(feeds), "body"), _REQUEST_KEYS, "left"
        )
        fault = F.when(F.col("attempts").isNull(), "not_recorded").when(
            F.col("last_status").isNull(), TIMEOUT
        )
        return (
            calls.withColumn("fault", fault)
            .fillna(_ZERO_CALL_METRICS)
            .select(*CALL_SCHEMA.names)
        )

    def walk(
        self,
        requests: DataFrame,
        feeds: Sequence[str] | None = None,
        max_pages: int = 0,
    ) -> DataFrame:
        with_last_page = requests.join(
            self._last_pages(feeds, max_pages), _PAGINATION_KEYS, "left"
        )
        pages = F.explode(F.sequence(F.lit(1), F.coalesce("last_page", F.lit(1))))
        calls = self.fetch(with_last_page.withColumn("page", pages), feeds)
        was_recorded = F.col("attempts") > 0
        return calls.withColumns(
            {
                name: F.when(was_recorded, F.col(name)).otherwise(value)
                for name, value in _EMPTY_PAGE.items()
            }
        )

    def _rows(self, feeds: Sequence[str] | None) -> DataFrame:
        return (
            self.responses
            if feeds is None
            else self.responses.filter(F.col("feed").isin(*feeds))
        )

    def _outcomes(self, attempts: DataFrame, response_column: str) -> DataFrame:
        """Return each recorded request's final status and ``response_column`` after applying the retry policy."""
        ranked_attempts = top_per_group(
            attempts, _REQUEST_KEYS, ["attempt"], self.retry.max_attempts
        )
        attempt_window = Window.partitionBy(*_REQUEST_KEYS).orderBy("attempt")
        cumulative_window = attempt_window.rowsBetween(Window.unboundedPreceding, 0)
        is_terminal = ~F.coalesce(
            F.col("status").isin(*self.retry.statuses), F.lit(False)
        )
        first_terminal_rank = F.min(F.when(is_terminal, F.col("rank"))).over(
            cumulative_window
        )
        is_last_attempt = F.lead("rank").over(attempt_window).isNull()
        cumulative_backoff = F.lit(
            list(accumulate(self.retry.backoff_seconds, initial=0))
        )
        return (
            ranked_attempts.select(
                *_REQUEST_KEYS,
                F.col("rank").alias("attempts"),
                F.when(is_terminal, F.col("status")).alias("status"),
                F.col("status").alias("last_status"),
                F.sum("seconds").over(cumulative_window).alias("seconds"),
                F.element_at(cumulative_backoff, F.col("rank")).alias("wait_seconds"),
                F.when(is_terminal, F.col(response_column)).alias(response_column),
                F.coalesce(first_terminal_rank == F.col("rank"), is_last_attempt).alias(
                    "is_last_used"
                ),
            )
            .filter("is_last_used")
            .drop("is_last_used")
        )

    def _last_pages(self, feeds: Sequence[str] | None, max_pages: int) -> DataFrame:
        """Find the first non-full or unrecorded page per feed and resource, without shuffling response bodies.

        That page is page 1 or follows a full page, so each full page emits those two candidates and excludes itself.
        """
        attempts = (
            self._rows(feeds)
            .filter(F.col("page") >= 1)
            .withColumn("full", is_full_page())
        )
        has_next_page = (
            F.col("full") & (F.col("page") < max_pages) if max_pages else F.col("full")
        )
        candidates = F.posexplode(F.array("page", F.col("page") + 1, F.lit(1))).alias(
            "vote", "page"
        )
        return (
            self._outcomes(attempts, "full")
            .filter(has_next_page)
            .select(*_PAGINATION_KEYS, candidates)
            .groupBy(*_REQUEST_KEYS)
            .agg(F.bool_or(F.col("vote") == 0).alias("ruled_out"))
            .filter(~F.col("ruled_out"))
            .groupBy(*_PAGINATION_KEYS)
            .agg(F.min("page").alias("last_page"))
        )
