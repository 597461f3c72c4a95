"""Definitions and record schemas for the six feeds of the statistics service."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StructType

from viewlake.schemas import COUNT, DATE, FLAG, NUMBER, TEXT, struct

PAGE_SIZE = 100


@dataclass(frozen=True, eq=False)
class Feed:
    """A record type that a run ingests.

    Attributes:
        name: The feed's identifier in landed pages, watermarks and logs.
        archive_table: The table that holds its records in an archive.
        record: The schema of the fields to read. Timestamps and dates are strings until parsed in the silver layer.
        media_column: The column for the requested media ID, if records need one.
        is_list: Whether a page is an array of records rather than a single record.
        required: Whether a run with no data for this feed indicates a failure rather than a lack of activity.
    """

    name: str
    archive_table: str
    record: StructType
    media_column: str | None = None
    is_list: bool = False
    required: bool = True

    @property
    def raw_schema(self) -> StructType:
        """The record schema plus the ingestion metadata columns."""
        media_field = {self.media_column: TEXT} if self.media_column else {}
        return struct(*self.record, **media_field, ingest_date=DATE)

    def fields(self, *names: str) -> StructType:
        """Return a subset of the record schema, for readers that need only a few fields."""
        return struct(*(self.record[name] for name in names))


class RecordSource(Protocol):
    """A source of raw records: a landing zone or an archive."""

    def records(self, feed: Feed) -> DataFrame:
        """Return all ingested records of the feed, in its raw schema."""


# Field names match the service's JSON.
_USER_AGENT = struct(browser=TEXT, platform=TEXT, mobile=FLAG)

MEDIA = Feed(
    "media",
    "raw_media",
    struct(
        hashed_id=TEXT,
        id=COUNT,
        name=TEXT,
        description=TEXT,
        duration=NUMBER,
        created=TEXT,
        updated=TEXT,
        project=struct(id=COUNT, name=TEXT),
        share_link=TEXT,
        status=TEXT,
        type=TEXT,
        archived=FLAG,
        tags=ArrayType(TEXT),
    ),
)
MEDIA_STATS = Feed(
    "media_stats",
    "raw_media_stats",
    struct(
        load_count=COUNT,
        play_count=COUNT,
        play_rate=NUMBER,
        hours_watched=NUMBER,
        engagement=NUMBER,
        visitors=COUNT,
    ),
    media_column="media_id",
)
DAILY_STATS = Feed(
    "media_stats_daily",
    "raw_daily_stats",
    struct(date=TEXT, load_count=COUNT, play_count=COUNT, hours_watched=NUMBER),
    media_column="media_id",
    is_list=True,
)
ENGAGEMENT = Feed(
    "media_engagement",
    "raw_engagement",
    struct(
        engagement=NUMBER,
        engagement_data=ArrayType(NUMBER),
        rewatch_data=ArrayType(NUMBER),
    ),
    media_column="media_id",
)
EVENTS = Feed(
    "events",
    "raw_events",
    struct(
        event_key=TEXT,
        media_id=TEXT,
        visitor_key=TEXT,
        received_at=TEXT,
        percent_viewed=NUMBER,
        ip=TEXT,
        country=TEXT,
        region=TEXT,
        city=TEXT,
        user_agent_details=_USER_AGENT,
        conversion_type=TEXT,
        embed_url=TEXT,
        lat=NUMBER,
        lon=NUMBER,
        org=TEXT,
        email=TEXT,
        media_url=TEXT,
        media_name=TEXT,
    ),
    media_column="path_media_id",
    is_list=True,
    required=False,
)
VISITORS = Feed(
    "visitors",
    "raw_visitors",
    struct(
        visitor_key=TEXT,
        created_at=TEXT,
        last_active_at=TEXT,
        load_count=COUNT,
        play_count=COUNT,
        identifying_event_key=TEXT,
        last_event_key=TEXT,
        visitor_identity=struct(name=TEXT, email=TEXT, org=TEXT),
        user_agent_details=_USER_AGENT,
    ),
    is_list=True,
    required=False,
)

FEEDS = (MEDIA, MEDIA_STATS, DAILY_STATS, ENGAGEMENT, EVENTS, VISITORS)
