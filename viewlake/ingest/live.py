"""Rate-limited client that calls the live service from the executors."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from threading import Lock

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from viewlake.ingest import http_worker
from viewlake.ingest.calls import is_full_page
from viewlake.ingest.service import (
    CALL_SCHEMA,
    REQUEST_SCHEMA,
    SMALL_ROW_GROUPS,
    RetryPolicy,
)
from viewlake.sources.feeds import PAGE_SIZE
from viewlake.sources.scratch import materialize, create_scratch_folder

cloudpickle.register_pickle_by_value(http_worker)


def _read_calls(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(CALL_SCHEMA).parquet(folder, recursiveFileLookup=True)


def _materialize_requests(requests: DataFrame) -> DataFrame:
    return materialize(requests.select(*REQUEST_SCHEMA.names), "requests")


@dataclass(frozen=True)
class LiveService:
    """HTTP implementation of ``Service``.

    The rate limit applies to the whole account. Requests are partitioned across at most ``connections``
    tasks, and each task is throttled to an equal share of the limit, retries included, so the tasks need
    no coordination. Keep speculative execution off, as it would add tasks.

    Requests are sent eagerly, in batches whose responses are written to scratch space. Losing an
    executor therefore repeats minutes of calls rather than hours, and reading the result repeats none.
    Only one batch runs at a time, even across threads.

    Attributes:
        base_url: The base URL of the endpoints.
        token: Called once per task, on the executor, to get the bearer token.
        transport: Sends one HTTP request.
    """

    base_url: str
    token: Callable[[], str]
    requests_per_minute: int = 600
    timeout_seconds: float = 60
    connections: int = 8
    requests_per_wave: int = 6_000
    retry: RetryPolicy = RetryPolicy()
    transport: http_worker.Transport = http_worker.send
    clock: http_worker.Clock = http_worker.Clock()
    _turn: Lock = field(default_factory=Lock, repr=False, compare=False)

    def fetch(
        self, requests: DataFrame, feeds: Sequence[str] | None = None
    ) -> DataFrame:
        spark = requests.sparkSession
        pending = _materialize_requests(requests)
        folder = create_scratch_folder(spark, "answers")
        self._call(pending, pending.count(), folder)
        return _read_calls(spark, folder)

    def walk(
        self,
        requests: DataFrame,
        feeds: Sequence[str] | None = None,
        max_pages: int = 0,
    ) -> DataFrame:
        """Paginate in rounds of about one batch, so losing an executor does not restart a very long list.

        As short lists finish, the remaining ones get more pages per round and a larger share of the rate limit.
        """
        spark = requests.sparkSession
        pending = _materialize_requests(requests)
        last_page = 0
        folder = create_scratch_folder(spark, "answers")
        while last_page < (max_pages or math.inf) and (num_pending := pending.count()):
            last_page = min(
                last_page + max(self.requests_per_wave // num_pending, 1),
                max_pages or math.inf,
            )
            self._call(
                pending, num_pending, f"{folder}/{last_page}", PAGE_SIZE, last_page
            )
            unfinished = _read_calls(spark, f"{folder}/{last_page}").filter(
                (F.col("page") == last_page) & is_full_page()
            )
            pending = _materialize_requests(
                unfinished.withColumn("page", F.col("page") + 1)
            )
        return _read_calls(spark, folder)

    def worker(
        self, page_size: int | None = None, last_page: int = 0
    ) -> http_worker.HttpWorker:
        """Build the worker that each of the ``connections`` tasks runs."""
        return http_worker.HttpWorker(
            base_url=self.base_url,
            token=self.token,
            transport=self.transport,
            clock=self.clock,
            timeout=self.timeout_seconds,
            spacing=60 * self.connections / self.requests_per_minute,
            retry_statuses=self.retry.statuses,
            backoff_seconds=self.retry.backoff_seconds,
            call_schema=to_arrow_schema(CALL_SCHEMA),
            page_size=page_size,
            last_page=last_page,
        )

    def _call(
        self,
        pending: DataFrame,
        size: int,
        folder: str,
        page_size: int | None = None,
        last_page: int = 0,
    ) -> None:
        """Send the ``size`` pending requests in batches, writing each batch's calls under ``folder``."""
        num_tasks = min(self.connections, size)
        num_batches = math.ceil(size / self.requests_per_wave)
        worker = replace(self, connections=num_tasks).worker(page_size, last_page)
        for batch_id in range(num_batches):
            batch = pending.filter(
                F.pmod(F.xxhash64("resource"), F.lit(num_batches)) == batch_id
            ).repartition(num_tasks)
            with self._turn:
                batch.mapInArrow(worker.answer, CALL_SCHEMA).write.options(
                    **SMALL_ROW_GROUPS
                ).parquet(f"{folder}/{batch_id}")
