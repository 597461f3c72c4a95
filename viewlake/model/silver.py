"""Silver layer: each feed is typed, flattened and deduplicated to one row per natural key.

Column order matters here. Ties between duplicates from the same run are broken by comparing columns
from left to right, and the columns follow the field order of the source API.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlake.functions.labels import CHANNEL_RULES, channel
from viewlake.functions.times import parse_date, parse_instant
from viewlake.operators.latest import all_not_null, latest_per_key
from viewlake.sources import feeds
from viewlake.sources.tables import Table


def typed_media(
    raw: DataFrame, channel_rules: Sequence[tuple[str, str]] = CHANNEL_RULES
) -> DataFrame:
    """Conform metadata snapshots, flattening the project and deriving the channel from the title."""
    return raw.select(
        F.col("hashed_id").alias("media_id"),
        "ingest_date",
        F.col("id").alias("source_numeric_id"),
        F.col("name").alias("title"),
        channel("name", channel_rules).alias("channel"),
        "description",
        F.col("duration").alias("duration_seconds"),
        parse_instant(F.col("created")).alias("created_at"),
        parse_instant(F.col("updated")).alias("updated_at"),
        F.col("project.id").alias("project_id"),
        F.col("project.name").alias("project_name"),
        F.col("share_link").alias("url"),
        "status",
        "type",
        "archived",
    )


def typed_stats_snapshots(raw: DataFrame) -> DataFrame:
    """Select lifetime totals as reported. The source's play rate is kept because it is not plays / loads."""
    return raw.select(
        "media_id",
        "ingest_date",
        "load_count",
        "play_count",
        "play_rate",
        "hours_watched",
        "engagement",
        F.col("visitors").alias("visitor_count"),
    )


def typed_daily_stats(raw: DataFrame) -> DataFrame:
    """Conform daily media stats, parsing the date."""
    # Exploding a one-element array parses each date once; a plain column is re-parsed by every filter on it.
    parsed_date = F.explode(F.array(parse_date(F.col("date")))).alias("date")
    return raw.select(
        "media_id",
        parsed_date,
        "load_count",
        "play_count",
        "hours_watched",
        "ingest_date",
    )


def curve_positions(raw: DataFrame) -> DataFrame:
    """Explode each engagement curve into one row per position.

    The engagement array determines the rows: a shorter rewatch array is null-padded and a longer one truncated.
    An empty curve yields one row with a null position, which preserves its overall engagement.
    """
    points = raw.select(
        "media_id",
        "ingest_date",
        "rewatch_data",
        F.col("engagement").alias("overall_engagement"),
        F.posexplode_outer("engagement_data").alias("position", "engagement"),
    )
    rewatch = F.get("rewatch_data", "position").alias("rewatch")
    return points.select(
        "media_id",
        "ingest_date",
        "position",
        "engagement",
        rewatch,
        "overall_engagement",
    )


def typed_events(raw: DataFrame) -> DataFrame:
    """Conform viewing sessions. ``media_id`` comes from the record itself, not from the request."""
    return raw.select(
        "event_key",
        "media_id",
        "visitor_key",
        parse_instant(F.col("received_at")).alias("received_at"),
        "percent_viewed",
        F.col("ip").alias("ip_address"),
        "country",
        "region",
        "city",
        "user_agent_details.browser",
        "user_agent_details.platform",
        F.col("user_agent_details.mobile").alias("is_mobile"),
        "conversion_type",
        "embed_url",
        F.col("lat").alias("latitude"),
        F.col("lon").alias("longitude"),
        F.col("org").alias("organization"),
        "email",
        "media_url",
        "media_name",
        "ingest_date",
    )


def typed_visitors(raw: DataFrame) -> DataFrame:
    """Conform visitor profiles, flattening the identity and device fields."""
    return raw.select(
        "visitor_key",
        parse_instant(F.col("created_at")).alias("created_at"),
        parse_instant(F.col("last_active_at")).alias("last_active_at"),
        "load_count",
        "play_count",
        "identifying_event_key",
        "last_event_key",
        "visitor_identity.name",
        "visitor_identity.email",
        F.col("visitor_identity.org").alias("organization"),
        "user_agent_details.browser",
        "user_agent_details.platform",
        "ingest_date",
    )


def _identity(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True, eq=False, kw_only=True)
class SilverTable(Table):
    """A silver table definition and its source feed.

    Rows are partitioned by the run that ingested them. Tables whose keys can be re-ingested are patched,
    so a merge writes only the current run's rows and does not rewrite history.

    Attributes:
        feed: The source feed.
        conform: Types and flattens raw records, producing one row per record.
        unfold: Explodes a conformed record into multiple rows, for tables with a finer grain than the record.
    """

    feed: feeds.Feed
    conform: Callable[[DataFrame], DataFrame] = _identity
    unfold: Callable[[DataFrame], DataFrame] = _identity
    recency: tuple[str, ...] = ("ingest_date",)
    partition_by: str = "ingest_date"

    @property
    def is_snapshot(self) -> bool:
        """Whether each run appends its own rows instead of updating rows from earlier runs."""
        return "ingest_date" in self.keys

    @property
    def is_unfolded(self) -> bool:
        """Whether records are exploded into multiple rows, making them much more expensive to sort or shuffle."""
        return self.unfold is not _identity

    def record_keys(self, conformed: DataFrame) -> list[str]:
        """Return the key columns that identify a conformed record."""
        return [key for key in self.keys if key in conformed.columns]

    def copies(self, raw: DataFrame) -> DataFrame:
        """Return the rows for all records with non-null keys, including duplicates."""
        conformed = self.conform(raw)
        return self.unfold(conformed.filter(all_not_null(self.record_keys(conformed))))

    def deciding_columns(
        self, conformed: DataFrame, columns: Sequence[str]
    ) -> list[str]:
        """Return the minimal set of columns needed to determine the deduplicated values of ``columns``.

        Ties are broken from left to right, so columns after the last requested one cannot
        affect the result and do not need to be read or shuffled.
        """
        required = {*self.keys, *self.recency}
        last_index = max(
            (conformed.columns.index(name) for name in columns if name not in required),
            default=-1,
        )
        return [
            name
            for index, name in enumerate(conformed.columns)
            if index <= last_index or name in required
        ]

    def latest(self, raw: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
        """Build the table from the latest raw record per key, optionally selecting only ``columns``."""
        conformed = self.conform(raw)
        keys = self.record_keys(conformed)
        pruned = conformed.filter(all_not_null(keys)).select(
            *self.deciding_columns(conformed, columns or conformed.columns)
        )
        rows = self.unfold(latest_per_key(pruned, keys, self.recency))
        return rows.select(*columns) if columns else rows


MEDIA = SilverTable(
    "media", ("media_id", "ingest_date"), feed=feeds.MEDIA, conform=typed_media
)
STATS_SNAPSHOTS = SilverTable(
    "media_stats_snapshot",
    ("media_id", "ingest_date"),
    feed=feeds.MEDIA_STATS,
    conform=typed_stats_snapshots,
)
DAILY_STATS = SilverTable(
    "media_stats_daily",
    ("media_id", "date"),
    feed=feeds.DAILY_STATS,
    conform=typed_daily_stats,
    patched=True,
)
CURVES = SilverTable(
    "media_engagement",
    ("media_id", "ingest_date", "position"),
    feed=feeds.ENGAGEMENT,
    unfold=curve_positions,
)
EVENTS = SilverTable(
    "events", ("event_key",), feed=feeds.EVENTS, conform=typed_events, patched=True
)
VISITORS = SilverTable(
    "visitors",
    ("visitor_key",),
    feed=feeds.VISITORS,
    conform=typed_visitors,
    recency=("ingest_date", "last_active_at"),
    patched=True,
)
CALENDAR = Table("date_dim", ("date_key",))

FEED_TABLES = (MEDIA, STATS_SNAPSHOTS, DAILY_STATS, CURVES, EVENTS, VISITORS)
TABLES = (*FEED_TABLES, CALENDAR)
