"""Executor-side code for live ingestion: rate-limited HTTP calls with retries.

This module imports nothing else from the package, so it can be pickled by value and shipped with the task.
"""

import http.client
import json
import socket
import ssl
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from itertools import islice
from pathlib import Path

import pyarrow as pa

# Endpoint paths relative to the service's base URL.
ENDPOINT_PATHS = {
    "media": "medias/{resource}.json",
    "media_stats": "stats/medias/{resource}.json",
    "media_stats_daily": "stats/medias/{resource}/by_date.json",
    "media_engagement": "stats/medias/{resource}/engagement.json",
    "events": "stats/events.json?media_id={resource}",
    "visitor_list": "stats/visitors.json",
    "visitor_lookup": "stats/visitors/{resource}.json",
}

_CALLS_PER_BATCH = 100

# Log categories for network errors. Exception messages are omitted because they may contain an address.
TIMEOUT = "timeout"
_ERROR_CATEGORIES = {
    TimeoutError: TIMEOUT,
    ConnectionRefusedError: "connection_refused",
    socket.gaierror: "unknown_host",
    ssl.SSLError: "tls_error",
    (ConnectionError, http.client.HTTPException): "connection_lost",
}

# Sends one request and returns (status, body). Raises if there is no response, or returns a None status for a timeout.
Transport = Callable[[urllib.request.Request, float], tuple[int | None, str | None]]


def send(request: urllib.request.Request, timeout: float) -> tuple[int, str]:
    """Send one HTTP request and return the response status and body."""
    try:
        response = urllib.request.urlopen(request, timeout=timeout)
    except urllib.error.HTTPError as http_error:
        response = http_error
    with response:
        return response.status, response.read().decode(errors="replace")


def _classify_error(error: Exception) -> str:
    cause = error.reason if isinstance(error, urllib.error.URLError) else error
    return next(
        (
            name
            for exc_types, name in _ERROR_CATEGORIES.items()
            if isinstance(cause, exc_types)
        ),
        "network_error",
    )


@dataclass(frozen=True)
class TokenFile:
    """Reads the API token from a file mounted on each executor, keeping it out of query plans and logs."""

    path: str

    def __call__(self) -> str:
        return Path(self.path).read_text().strip()


class Clock:
    """System clock, injectable so that tests can check delays without sleeping."""

    now = staticmethod(time.monotonic)
    sleep = staticmethod(time.sleep)


@dataclass
class HttpWorker:
    """Sends one partition's requests sequentially, at least ``spacing`` seconds apart."""

    base_url: str
    token: Callable[[], str]
    transport: Transport
    clock: Clock
    timeout: float
    spacing: float
    retry_statuses: tuple[int, ...]
    backoff_seconds: tuple[int, ...]
    call_schema: pa.Schema
    page_size: int | None = None
    last_page: int = 0
    _last_sent: float = field(default=0.0, init=False)

    def answer(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return self.as_batches(
            self.calls(request for batch in batches for request in batch.to_pylist())
        )

    def calls(self, requests: Iterable[dict]) -> Iterator[dict]:
        """Yield one call per request or, if ``page_size`` is set, one per page up to ``last_page`` (0 for no limit)."""
        token = self.token()
        # Throttle the first request too, as the previous task in this slot may have just sent one.
        self._last_sent = self.clock.now()
        for request in requests:
            call = self._call(request, token)
            yield call
            while self._has_next_page(call):
                call = self._call(request | {"page": call["page"] + 1}, token)
                yield call

    def as_batches(self, calls: Iterator[dict]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(calls, _CALLS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, self.call_schema)

    def url(self, request: dict) -> str:
        path = ENDPOINT_PATHS[request["feed"]].format(
            resource=urllib.parse.quote(request["resource"], safe="")
        )
        query = {
            name: request[name]
            for name in ("start_date", "end_date")
            if request[name] is not None
        }
        if self.page_size:
            query |= {"page": request["page"], "per_page": self.page_size}
        separator = "&" if "?" in path else "?"
        return f"{self.base_url.rstrip('/')}/{path}{separator if query else ''}{urllib.parse.urlencode(query)}"

    def _has_next_page(self, call: dict) -> bool:
        if (
            not self.page_size
            or call["status"] != http.client.OK
            or call["page"] == self.last_page
        ):
            return False
        try:
            # ``parse_constant=int`` rejects NaN and Infinity, matching the downstream stages.
            payload = json.loads(call["body"] or "", parse_constant=int)
        except ValueError:
            return False
        return isinstance(payload, list) and len(payload) >= self.page_size

    def _attempt(
        self, http_request: urllib.request.Request
    ) -> tuple[int | None, str | None, str | None]:
        """Send the request once and return its status and body, or an error category if there was no response."""
        try:
            status, body = self.transport(http_request, self.timeout)
        except (OSError, http.client.HTTPException) as error:
            return None, None, _classify_error(error)
        return status, body, TIMEOUT if status is None else None

    def _call(self, request: dict, secret: str) -> dict:
        http_request = urllib.request.Request(
            self.url(request), headers={"Accept": "application/json"}
        )
        # Use an unredirected header so the token is not forwarded to a redirect target.
        http_request.add_unredirected_header("Authorization", f"Bearer {secret}")
        outcome = {
            "attempts": 0,
            "status": None,
            "seconds": 0.0,
            "wait_seconds": 0,
            "body": None,
        }
        for backoff in (0, *self.backoff_seconds):
            self.clock.sleep(
                max(backoff, self._last_sent + self.spacing - self.clock.now())
            )
            self._last_sent = self.clock.now()
            status, body, fault = self._attempt(http_request)
            outcome |= {"last_status": status, "fault": fault}
            outcome["attempts"] += 1
            outcome["wait_seconds"] += backoff
            outcome["seconds"] += self.clock.now() - self._last_sent
            if status not in self.retry_statuses:
                outcome |= {"status": status, "body": body}
                break
        return request | outcome
