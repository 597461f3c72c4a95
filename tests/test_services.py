"""Tests for retries, pagination and rate limiting. The URL, token and all responses are synthetic."""

import http.client
import io
import json
import socket
import ssl
import urllib.error
import urllib.request
from datetime import date
from itertools import pairwise
from urllib.parse import parse_qs, urlsplit

import pytest

from tests.made_up import (
    make_responses,
    create_df,
    utc_datetime,
    recording,
    collect_sorted_rows,
)
from viewlake.ingest import calls, http_worker
from viewlake.ingest.live import LiveService
from viewlake.ingest.queries import advance_watermarks
from viewlake.ingest.service import CALL_SCHEMA, build_requests
from viewlake.session import create_local_df

URL = "https://stats.example/v1/"
TOKEN = "made-up-token"
START, END = date(2026, 6, 1), date(2026, 6, 4)
REQUEST = {
    "feed": "events",
    "resource": "a/b&c",
    "page": 1,
    "start_date": START,
    "end_date": END,
}

# Each case: response statuses, then expected (attempts, final status, backoff seconds).
RETRY_CASES = [
    ([200, 500], (1, 200, 0)),
    ([503, 429, 200], (3, 200, 3)),
    ([502, 504, 429, 503, 200], (5, 200, 15)),
    ([503] * 5 + [200], (5, None, 15)),
    ([500, 200], (1, 500, 0)),
    ([429, 404, 200], (2, 404, 1)),
    ([None, 200], (1, None, 0)),
]
# Each case: available page sizes, page limit, then expected (requests, pages, records, stop reason).
PAGINATION_CASES = [
    ([100, 40, 100], 0, (2, 2, 140, "short")),
    ([100, 0, 100], 0, (2, 1, 100, "empty")),
    ([100, 100], 0, (3, 2, 200, "empty")),
    ([100] * 5, 2, (2, 2, 200, "capped")),
    ([], 0, (1, 0, 0, "empty")),
]


class FakeTransport:
    """Fake HTTP transport and clock that records each request with its send time."""

    def __init__(self, *responses):
        self.replies = list(responses)
        self.sent = []
        self.time = 0.0

    def now(self):
        return self.time

    def sleep(self, seconds):
        self.time += seconds

    def __call__(self, request, timeout):
        self.sent.append((self.time, request, timeout))
        return self.replies.pop(0) if self.replies else (200, "[]")

    def run(self, requests, *pagination_args, **settings) -> list[dict]:
        service = LiveService(
            URL, lambda: TOKEN, transport=self, clock=self, **settings
        )
        return list(service.worker(*pagination_args).calls(requests))


@pytest.mark.parametrize(("statuses", "outcome"), RETRY_CASES)
def test_live_and_recorded_services_retry_identically(spark, statuses, outcome):
    (call,) = FakeTransport(*((status, "{}") for status in statuses)).run([REQUEST])
    assert (call["attempts"], call["status"], call["wait_seconds"]) == outcome
    assert call["last_status"] == statuses[call["attempts"] - 1]
    service = recording(spark, make_responses("media", "m", {}, statuses))
    assert collect_sorted_rows(
        service.fetch(service.recorded_requests()).select(
            "attempts", "status", "wait_seconds"
        )
    ) == [outcome]


@pytest.mark.parametrize(("sizes", "cap", "summary"), PAGINATION_CASES)
def test_live_and_recorded_services_paginate_identically_and_preserve_date_filters(
    spark, sizes, cap, summary
):
    live_calls = FakeTransport(*((200, json.dumps([{}] * size)) for size in sizes)).run(
        [REQUEST], 100, cap
    )
    service = recording(
        spark,
        *(
            make_responses("events", "m", [{}] * size, page=n)
            for n, size in enumerate(sizes, 1)
        ),
    )
    media = create_df(
        spark, "media_id string, start_date date, end_date date", [("m", START, END)]
    )
    recorded_calls = service.walk(build_requests(media, "events"), max_pages=cap)
    common_columns = ["page", "start_date", "end_date", "status", "body"]
    assert collect_sorted_rows(recorded_calls.select(*common_columns)) == [
        tuple(call[name] for name in common_columns) for call in live_calls
    ]
    assert collect_sorted_rows(
        calls.summarize_pagination(calls.with_body_shape(recorded_calls))
    ) == [("events", "m", *summary)]


def test_every_page_request_includes_token_timeout_and_filters():
    transport = FakeTransport((200, json.dumps([{}] * 100)))
    call_log = transport.run([REQUEST], 100)
    filters = {
        "media_id": ["a/b&c"],
        "start_date": ["2026-06-01"],
        "end_date": ["2026-06-04"],
        "per_page": ["100"],
    }
    for page, (_, request, timeout) in enumerate(transport.sent, 1):
        assert urlsplit(request.full_url).path == "/v1/stats/events.json"
        assert parse_qs(urlsplit(request.full_url).query) == filters | {
            "page": [str(page)]
        }
        assert request.unredirected_hdrs == {"Authorization": f"Bearer {TOKEN}"}
        assert timeout == 60
    assert len(call_log) == 2 and TOKEN not in repr(call_log)


def test_per_task_rate_limit_applies_to_requests_and_retries():
    transport = FakeTransport((200, "{}"), (429, ""), (200, "{}"))
    transport.run([REQUEST] * 10, connections=20)
    send_times = [0.0, *(sent_at for sent_at, _, _ in transport.sent)]
    assert [
        later - earlier for earlier, later in pairwise(send_times)
    ] == pytest.approx([60 * 20 / 600] * 11)


def test_audit_trail_classifies_failures_and_omits_response_bodies(spark, monkeypatch):
    def make_failing_call(error):
        def fake_urlopen(request, timeout):
            raise error

        monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
        (call,) = (
            LiveService(URL, lambda: TOKEN, clock=FakeTransport())
            .worker()
            .calls([REQUEST])
        )
        return call

    errors = {
        "timeout": TimeoutError(),
        "connection_refused": urllib.error.URLError(ConnectionRefusedError()),
        "connection_lost": http.client.IncompleteRead(b"made-up answer"),
        "unknown_host": urllib.error.URLError(socket.gaierror()),
        "tls_error": urllib.error.URLError(ssl.SSLCertVerificationError()),
        "network_error": urllib.error.URLError("refused"),
        "not_found": urllib.error.HTTPError(
            URL, 404, "Not Found", {}, io.BytesIO(b"made-up answer")
        ),
    }
    call_log = [
        make_failing_call(error) | {"resource": cause}
        for cause, error in errors.items()
    ]
    assert [(call["status"], call["body"]) for call in call_log] == [
        (None, None)
    ] * 6 + [(404, "made-up answer")]
    audit_trail = calls.build_audit_trail(
        calls.with_body_shape(create_local_df(spark, call_log, CALL_SCHEMA))
    )
    assert collect_sorted_rows(audit_trail.select("resource", "cause", "attempts")) == [
        (cause, cause, 1) for cause in sorted(errors)
    ]
    assert "made-up" not in repr(audit_trail.collect())


def test_executors_read_token_and_send_live_requests(spark, tmp_path):
    (tmp_path / "token").write_text(f"{TOKEN}\n")

    def echo_request(request, timeout):
        return 200, f"{request.full_url} {request.get_header('Authorization')}"

    token = http_worker.TokenFile(str(tmp_path / "token"))
    service = LiveService(
        URL,
        token,
        requests_per_minute=60_000,
        connections=2,
        requests_per_wave=1,
        transport=echo_request,
    )
    call_log = service.fetch(
        build_requests(
            create_df(spark, "key string", [("a/b",), ("c",)]), "visitor_lookup"
        )
    )
    expected = [
        (f"{URL}stats/visitors/{key}.json Bearer {TOKEN}",) for key in ("a%2Fb", "c")
    ]
    assert collect_sorted_rows(call_log.select("body")) == expected


@pytest.mark.parametrize(
    ("cap", "pages"), [(0, {"0": 1, "1": 2, "6": 7}), (4, {"0": 1, "1": 2, "6": 4})]
)
def test_live_pagination_resumes_across_batches_and_requests_each_page_once(
    spark, cap, pages
):
    def serve_pages_by_media_id(request, timeout):
        query = parse_qs(urlsplit(request.full_url).query)
        return 200, json.dumps(
            [{}] * (100 if int(query["page"][0]) <= int(query["media_id"][0]) else 3)
        )

    settings = {
        "requests_per_minute": 60_000,
        "requests_per_wave": 3,
        "transport": serve_pages_by_media_id,
    }
    media = create_df(
        spark,
        "media_id string, start_date date",
        [(media_id, START) for media_id in pages],
    )
    call_log = LiveService(URL, lambda: TOKEN, **settings).walk(
        build_requests(media, "events"), max_pages=cap
    )
    expected = [
        (media_id, page + 1, START)
        for media_id, count in pages.items()
        for page in range(count)
    ]
    assert (
        collect_sorted_rows(call_log.select("resource", "page", "start_date"))
        == expected
    )


def test_live_service_makes_no_calls_for_empty_input(spark):
    service = LiveService(URL, lambda: TOKEN)
    empty_requests = build_requests(create_df(spark, "key string", []), "events")
    assert (
        service.fetch(empty_requests).isEmpty()
        and service.walk(empty_requests).isEmpty()
    )


def test_missing_watermarks_are_initialized_from_fetched_values(spark, tmp_path):
    service = recording(
        spark,
        make_responses(
            "media_stats_daily", "m", [{"date": "2026-06-01"}, {"date": "n/a"}]
        ),
    )
    service.responses.write.parquet(str(tmp_path / "api_responses.parquet"))
    watermarks = advance_watermarks(spark, str(tmp_path))
    assert collect_sorted_rows(watermarks) == [
        ("media_stats_daily", "m", None, utc_datetime("2026-06-01"), True)
    ]
