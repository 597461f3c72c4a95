"""Report entry points that run on a folder containing a lake or an archive of raw tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from viewlake.layers import Layers
from viewlake.reports import (
    audience,
    behaviour,
    concurrency,
    curves,
    estimates,
    performance,
    periods,
)
from viewlake.sources import feeds


def monthly_media_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return loads, plays, play rate and hours watched per video title and month."""
    layers = Layers.open(spark, folder)
    return performance.monthly_by_title(
        layers.media_days(), layers.media("title", "channel")
    )


def channel_project_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up monthly performance at project, channel and account level."""
    layers = Layers.open(spark, folder)
    return performance.monthly_rollup(
        layers.media_days(), layers.media("channel", "project_id")
    )


def rolling_daily_trend(
    spark: SparkSession, folder: str, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Return seven-row moving averages of each media's daily plays and loads in the reporting period."""
    layers = periods.prune_to_period(Layers.open(spark, folder), start, end)
    return performance.rolling_trend(
        periods.filter_to_period(layers.media_days(), start, end)
    )


def load_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Detect days on which a media's loads spiked or dropped relative to the same weekday in previous weeks."""
    return performance.load_anomalies(Layers.open(spark, folder).media_days())


def launch_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return each media's plays in its first 7, 28 and 90 days, to compare videos at the same age."""
    layers = Layers.open(spark, folder)
    return performance.launches(
        layers.media_days(), layers.media("title", "created_at")
    )


def audience_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the audience KPIs: visitors, countries and mobile share."""
    return audience.audience_summary(
        Layers.open(spark, folder).viewers("country", "is_mobile")
    )


def top_countries(spark: SparkSession, folder: str, limit: int = 10) -> DataFrame:
    """Return the top countries by visitor count, using the country of each visitor's latest play."""
    return audience.top_labels(
        Layers.open(spark, folder).viewers("country"), "country", limit
    )


def top_platforms(spark: SparkSession, folder: str, limit: int = 8) -> DataFrame:
    """Return the top platforms by visitor count, using each visitor's most recent platform."""
    return audience.top_labels(
        Layers.open(spark, folder).viewers("platform"), "platform", limit
    )


def top_browsers(spark: SparkSession, folder: str, limit: int = 8) -> DataFrame:
    """Return the top browsers by visitor count, using each visitor's most recent browser."""
    return audience.top_labels(
        Layers.open(spark, folder).viewers("browser"), "browser", limit
    )


def audience_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Count visitors and plays by every combination of country, platform and browser."""
    dimensions = ("country", "platform", "browser")
    return audience.breakdown(
        Layers.open(spark, folder).viewers(*dimensions), dimensions
    )


def watch_depth_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Return a ten-bin histogram of visitor-days by watch depth for each media."""
    layers = Layers.open(spark, folder)
    return audience.watch_depth_histogram(layers.visitor_days(), layers.media())


def viewing_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count, per media, the viewers who reach each quarter of the video and those who convert."""
    return audience.viewing_funnel(
        Layers.open(spark, folder).plays("percent_viewed", "conversion_type")
    )


def embed_site_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the sites that embed the videos on plays, audience, watch depth and conversions."""
    return audience.site_performance(
        Layers.open(spark, folder).plays(
            "percent_viewed", "conversion_type", "embed_url"
        )
    )


def audience_overlap(spark: SparkSession, folder: str, limit: int = 5) -> DataFrame:
    """For each media, return the other media that share the most viewers with it."""
    return audience.shared_audiences(Layers.open(spark, folder).plays(), limit)


def visitor_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster visitor keys linked by any email ever ingested, without exposing the addresses."""
    layers = Layers.open(spark, folder)
    event_emails_df = layers.raw(feeds.EVENTS).select("visitor_key", "email")
    profile_emails_df = layers.raw(feeds.VISITORS).select(
        "visitor_key", "visitor_identity.email"
    )
    return audience.identity_clusters(event_emails_df.unionByName(profile_emails_df))


def visitor_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute retention for weekly cohorts of new viewers."""
    return behaviour.cohort_retention(Layers.open(spark, folder).traceable_plays())


def rolling_active_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct daily, weekly and four-weekly active viewers. Summing daily uniques would overcount."""
    return behaviour.active_visitors(Layers.open(spark, folder).traceable_plays())


def viewing_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each viewer's plays into visits, with their entry and exit videos."""
    return behaviour.visits(Layers.open(spark, folder).traceable_plays("event_key"))


def conversion_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute each viewer's first conversion to the media that led to it."""
    return behaviour.conversion_credit(
        Layers.open(spark, folder).traceable_plays("event_key", "conversion_type")
    )


def next_media(spark: SparkSession, folder: str, limit: int = 3) -> DataFrame:
    """For each media, return the videos that viewers most often play next."""
    return behaviour.next_media(
        Layers.open(spark, folder).traceable_plays("event_key"), limit
    )


def media_journey_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank media by their centrality in the graph of viewers' video-to-video transitions."""
    layers = Layers.open(spark, folder)
    return behaviour.journey_rank(layers.traceable_plays("event_key"), layers.media())


def peak_concurrent_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Return each media's peak number of concurrent plays and when it occurred."""
    plays = Layers.open(spark, folder).plays(
        "received_at", "percent_viewed", "duration_seconds"
    )
    return concurrency.media_peaks(plays)


def shared_visitor_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find visitor keys with three or more concurrent plays, which are likely shared by several people."""
    return concurrency.find_shared_keys(
        Layers.open(spark, folder).traceable_plays("percent_viewed", "duration_seconds")
    )


def approx_media_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate unique viewers per media and month, and across media and months."""
    return estimates.estimate_reach(Layers.open(spark, folder).traceable_plays())


def approx_watch_depth_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the quartiles and 90th percentile of watch depth for each video."""
    return estimates.depth_quantiles(Layers.open(spark, folder).plays("percent_viewed"))


def approx_top_embed_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate which embed pages account for a large share of all plays."""
    return estimates.frequent_pages(Layers.open(spark, folder).plays("embed_url"))
