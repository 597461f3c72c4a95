"""Test data helpers. All keys, names, addresses and malformed response bodies are synthetic."""

import json
import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from viewlake.ingest.recorded import RecordedService
from viewlake.session import create_local_df
from viewlake.sources import archive, feeds

SCHEMAS = {feed.archive_table: feed.raw_schema for feed in feeds.FEEDS} | {
    "api_responses": archive.RESPONSES_SCHEMA,
    "feed_watermarks": archive.WATERMARKS_SCHEMA,
}


def create_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    parsed_schema = StructType.fromDDL(schema)
    return create_local_df(
        spark,
        [dict(zip(parsed_schema.names, row, strict=True)) for row in rows],
        parsed_schema,
    )


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first and timestamps in UTC."""
    rows = [tuple(row.values()) for row in df.toArrow().to_pylist()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def utc_datetime(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def write_archive(archive_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write a Parquet archive. Omitted tables are empty and omitted fields are null."""
    archive_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema)),
            archive_dir / f"{name}.parquet",
        )
    return str(archive_dir)


def make_responses(
    feed: str, resource: str, content, statuses=(200,), page: int = 1
) -> list[dict]:
    """Build one recorded response per request attempt. Content other than a string or None is serialized as JSON."""
    body = (
        content if content is None or isinstance(content, str) else json.dumps(content)
    )
    request = {
        "feed": feed,
        "resource": resource,
        "page": page,
        "seconds": 0.25,
        "body": body,
    }
    return [
        request | {"attempt": attempt, "status": status}
        for attempt, status in enumerate(statuses, 1)
    ]


def recording(spark: SparkSession, *requests: list[dict]) -> RecordedService:
    return RecordedService(
        create_local_df(
            spark, [row for rows in requests for row in rows], archive.RESPONSES_SCHEMA
        )
    )


class EdgeCaseGenerator:
    """Generate random tables from small value pools so ties, nulls, duplicates and unusual strings often co-occur."""

    TRACKED = ("007", "7", "m1", "M1", "a/b=c %20", "", "\U0001f3ac", "￥")
    MEDIA = (*TRACKED, "untracked")
    VISITORS = (None, "", " v1", "V1", *(f"v{i}" for i in range(12)))
    RUNS = tuple(date(2026, 5, day) for day in (26, 27, 29, 31))
    PAGE_SIZES = (
        {},
        {1: 0},
        {1: 3, 2: 2},
        {1: 100},
        {1: 100, 2: 101, 3: 1},
        {1: 100, 3: 5},
        {2: 4},
    )
    BAD_TIMES = (
        "",
        "n/a",
        "0000-00-00T00:00:00Z",
        "2026-02-30T10:00:00Z",
        "2026-05-20T10:00:00",
        "2026-05-20",
        "2026",
    )

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, *options):
        """Return a random option, or occasionally None."""
        return None if self.random.random() < 0.12 else self.random.choice(options)

    def day(self) -> str | None:
        recent_dates = [
            str(date(2026, 5, 31) - timedelta(days=self.random.randrange(35)))
            for _ in range(20)
        ]
        return self.pick(
            *recent_dates, "2023-12-31", "2025-11-02", "2026-02-30", "2026-5-1", "n/a"
        )

    def time(self) -> str | None:
        if self.random.random() < 0.1:
            return self.pick(*self.BAD_TIMES)
        day = self.random.choice(
            [
                "2028-01-01",
                "2024-06-04",
                *(f"2026-05-{d:02}" for d in (3, 4, 14, 15, 29, 30, 31)),
            ]
        )
        time_of_day = self.random.choice(
            [
                "00:00:00",
                "00:30:00",
                "01:00:00.001",
                "00:29:59.5",
                "23:45:00",
                "23:59:59.999",
            ]
        )
        return f"{day}T{time_of_day}{self.random.choice(['Z', 'Z', 'Z', '+05:30', '-08:00'])}"

    def count(self) -> int | None:
        return self.pick(0, 0, 1, 2, 3, 90, 5_000_000_000)

    def email(self) -> str | None:
        addresses = [
            f"user{self.random.randrange(3000)}@example.com",
            " A@Example.com ",
            "a@example.com",
            "É@example.com",
        ]
        return self.pick(*addresses, "é@example.com", " ", *[""] * 150)

    def device(self) -> dict | None:
        labels = {
            "browser": self.pick("B", "b", ""),
            "platform": self.pick("P", "Unknown", ""),
        }
        return self.pick(labels | {"mobile": self.pick(True, False)})

    def media(self, media_id: str) -> dict:
        return {
            "hashed_id": media_id,
            "name": self.pick(
                "Tour",
                "Tour",
                "tour ",
                "",
                "myYOUTUBEcut",
                "facebook & YouTube",
                "Facebook é",
            ),
            "duration": self.pick(0.0, 60.0, 60.0, 90.5),
            "created": self.time(),
            "project": self.pick({"id": self.pick(1, 1, 2), "name": self.pick("p")}),
            "status": self.pick("ready"),
            "archived": self.pick(False),
            "description": self.pick('line\nbreak "quoted" \\'),
        }

    def totals(self) -> dict:
        return {
            "load_count": self.count(),
            "play_count": self.count(),
            "hours_watched": self.pick(0.0, 0.5, 2.25),
        }

    def curve(self) -> dict:
        series = [
            [
                self.pick(0.0, 1.0, 2.0, 4.0, 8.0)
                for _ in range(self.random.randrange(6))
            ]
            for _ in range(2)
        ]
        summary = {"engagement": self.pick(0.5)}
        return summary | {
            "engagement_data": self.pick(series[0]),
            "rewatch_data": self.pick(series[1]),
        }

    def event(self) -> dict:
        key = self.pick(*map(str, range(250)))
        # Most duplicates of a key share their leading fields, which forces later fields to act as tiebreakers.
        generator = (
            EdgeCaseGenerator(int(key or 0)) if self.random.random() < 0.7 else self
        )
        return {
            "event_key": key,
            "media_id": generator.pick(*self.MEDIA),
            "visitor_key": generator.random.choice(self.VISITORS),
            "received_at": generator.time(),
            "percent_viewed": generator.pick(-0.5, 0.0, 0.1, 0.25, 0.3, 0.7, 1.0, 1.4),
            "ip": self.pick("192.0.2.1"),
            "country": self.pick("XA", "xa", "", "Unknown"),
            "city": self.pick("\U0001f3d9", "￥"),
            "user_agent_details": self.device(),
            "conversion_type": self.pick("", "", "link"),
            "embed_url": self.pick(
                "",
                "HTTPS://WWW.A.example:80/x",
                "http://www.a.example?q",
                "https:///",
                "ftp://b",
            ),
            "org": self.pick("Org"),
            "email": self.email(),
        }

    def profile(self) -> dict:
        return {
            "visitor_key": self.random.choice((*self.VISITORS[:-2], "never-played")),
            "created_at": self.time(),
            "last_active_at": self.time(),
            "load_count": self.count(),
            "play_count": self.count(),
            "visitor_identity": self.pick(
                {"name": self.pick("N"), "email": self.email()}
            ),
            "user_agent_details": self.device(),
        }

    def body(self, content) -> str | None:
        """Serialize the content as JSON that is usually valid but sometimes loosely typed or malformed."""
        text = json.dumps(content)
        loosely_typed = text.replace(
            '"load_count": 90', '"load_count": "90.7", "Extra": [1]'
        ).replace(": 0.25", ': "0.25"')
        wrong_shape = (
            json.dumps([1, None, "{}", *content])
            if isinstance(content, list)
            else f"[{text}]"
        )
        duplicate_keys = '{"notice": 1, "notice": "a \\"b\\""}'
        malformed = [
            text[:-1],
            text + " x",
            "<html>",
            "",
            " ",
            "null",
            duplicate_keys,
            "{}",
            wrong_shape,
        ]
        return self.pick(
            *malformed, *[text, loosely_typed, json.dumps(content, indent=1)] * 10
        )

    def request(
        self, feed: str, resource: str, content, must_succeed: bool, page: int = 1
    ) -> list[dict]:
        retry_statuses = self.random.choices(
            [429, 502, 503, 504], k=self.random.choice([0, 0, 1, 4])
        )
        failures = [[401], [404], [500, 200], [None, 200], [503], [429] * 5 + [200]]
        final_statuses = self.random.choice(
            [[200], [200, 500]] * 3 + ([] if must_succeed else failures)
        )
        rows = make_responses(
            feed, resource, self.body(content), retry_statuses + final_statuses, page
        )
        return [row | {"attempt": 2 * row["attempt"]} for row in rows]

    def responses(self) -> list[dict]:
        """Generate recorded API responses. Requests for ingested media always succeed; others may fail."""
        rows = []
        for media_id in (*self.MEDIA, "dropped-1", "dropped-2", "dropped-3"):
            is_ingested = media_id in self.MEDIA
            daily_stats = [
                {"date": self.day(), **self.totals()}
                for _ in range(self.random.randrange(5))
            ]
            payloads = {
                "media_stats": self.totals(),
                "media_engagement": self.curve(),
                "media_stats_daily": daily_stats,
            }
            for feed, content in (
                payloads | ({"media": self.media(media_id)} if is_ingested else {})
            ).items():
                rows += self.request(feed, media_id, content, is_ingested)
            page_sizes = self.random.choice(self.PAGE_SIZES)
            for page, size in page_sizes.items():
                rows += self.request(
                    "events",
                    media_id,
                    [self.event() for _ in range(size)],
                    is_ingested,
                    page,
                )
        for page, size in {1: 100, 2: 7}.items():
            rows += self.request(
                "visitor_list",
                "account",
                [self.profile() for _ in range(size)],
                True,
                page,
            )
        for key in self.VISITORS[3:]:
            rows += self.request(
                "visitor_lookup", key, self.profile(), must_succeed=False
            )
        return self.random.sample(rows, len(rows))

    def tables(self) -> dict[str, list[dict]]:
        def add_metadata(record: dict, **source_fields) -> dict:
            return (
                record | source_fields | {"ingest_date": self.random.choice(self.RUNS)}
            )

        def sample_snapshots(media_ids) -> list[tuple]:
            return [
                (media_id, run)
                for media_id in media_ids
                for run in self.RUNS
                if self.random.random() < 0.8
            ]

        def pick_media_id() -> str:
            return self.random.choice(self.MEDIA)

        events = [
            add_metadata(self.event(), path_media_id=pick_media_id())
            for _ in range(900)
        ]
        media_snapshots = [
            *sample_snapshots(self.TRACKED[1:]),
            (self.TRACKED[0], self.RUNS[-1]),
        ]
        cursors = [("visitors", None, self.time()), ("events", "gone", self.time())]
        cursors += [("events", media_id, self.time()) for media_id in self.MEDIA[2:]]
        cursors += [
            ("media_stats_daily", media_id, self.day()) for media_id in self.MEDIA[:-2]
        ]
        return {
            "raw_media": [
                self.media(m) | {"ingest_date": run} for m, run in media_snapshots
            ],
            "raw_media_stats": [
                self.totals() | {"media_id": m, "ingest_date": d}
                for m, d in sample_snapshots(self.MEDIA)
            ],
            "raw_engagement": [
                self.curve() | {"media_id": m, "ingest_date": run}
                for m, run in sample_snapshots(self.MEDIA)
            ],
            "raw_daily_stats": [
                add_metadata(self.totals(), media_id=pick_media_id(), date=self.day())
                for _ in range(600)
            ],
            "raw_events": events + events[:40],
            "raw_visitors": [add_metadata(self.profile()) for _ in range(150)],
            "api_responses": self.responses(),
            "feed_watermarks": [
                dict(zip(archive.WATERMARKS_SCHEMA.names, cursor)) for cursor in cursors
            ],
        }
