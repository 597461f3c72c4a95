"""The statistics service interface and schemas, shared by live and recorded ingestion."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlake.schemas import COUNT, DATE, INTEGER, NUMBER, TEXT, struct

OK = 200

# The visitors feed has two endpoints. Every other endpoint is named after its feed.
VISITOR_LIST = "visitor_list"
VISITOR_LOOKUP = "visitor_lookup"
ACCOUNT = "account"

REQUEST_SCHEMA = struct(
    feed=TEXT, resource=TEXT, page=COUNT, start_date=DATE, end_date=DATE
)
# A call is a request with its outcome. The status is null if there was no terminal response; the last attempt
# then had either a retryable ``last_status``, or none because of a ``fault`` such as a timeout.
CALL_SCHEMA = struct(
    *REQUEST_SCHEMA,
    attempts=INTEGER,
    status=INTEGER,
    last_status=INTEGER,
    fault=TEXT,
    seconds=NUMBER,
    wait_seconds=INTEGER,
    body=TEXT,
)

# Parquet options for storing calls. Spark reads thousands of rows per batch, which with full response
# bodies takes hundreds of megabytes per task unless a small row group caps the batch.
SMALL_ROW_GROUPS = {
    "parquet.block.size": str(2 * 2**20),
    "parquet.page.size.row.check.max": "100",
}


@dataclass(frozen=True)
class RetryPolicy:
    """Retryable HTTP statuses and the backoff delay before each retry."""

    statuses: tuple[int, ...] = (429, 502, 503, 504)
    backoff_seconds: tuple[int, ...] = (1, 2, 4, 8)

    @property
    def max_attempts(self) -> int:
        return len(self.backoff_seconds) + 1


class Service(Protocol):
    """Maps a DataFrame of requests to a DataFrame of calls. Failures are returned as rows, never raised."""

    def fetch(
        self, requests: DataFrame, feeds: Sequence[str] | None = None
    ) -> DataFrame:
        """Return one call per request. If given, ``feeds`` must include every feed in ``requests``."""

    def walk(
        self,
        requests: DataFrame,
        feeds: Sequence[str] | None = None,
        max_pages: int = 0,
    ) -> DataFrame:
        """Paginate from page 1 through the first page that is not a full array, returning one call per page.

        Every page uses its request's date range. ``max_pages`` caps the pages per request; 0 means no limit.
        """


def build_requests(resources: DataFrame, *feeds: str) -> DataFrame:
    """Build a page 1 request for each feed and resource, using the resource's date range if present.

    The first column of ``resources`` is the resource ID.
    """
    dates = [
        name if name in resources.columns else F.lit(None).cast("date")
        for name in ("start_date", "end_date")
    ]
    feed = F.explode(F.lit(list(feeds)))
    return resources.select(
        feed, resources.columns[0], F.lit(1).cast("long"), *dates
    ).toDF(*REQUEST_SCHEMA.names)
