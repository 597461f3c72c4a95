"""Reports on concurrent plays.

The service reports a play's start time and the fraction watched, but not its end time. Each play is
assumed to run without pauses for that fraction of its media's duration, rounded up to whole seconds.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlake.functions.times import SECONDS_PER_DAY
from viewlake.operators.sequences import peak_overlap


def _peak_concurrency(plays: DataFrame, group_key: str) -> DataFrame:
    valid_plays = plays.filter(
        F.col("received_at").isNotNull()
        & (F.col("percent_viewed") > 0)
        & (F.col("duration_seconds") > 0)
    )
    start = F.unix_seconds("received_at")
    duration = F.least("percent_viewed", F.lit(1.0)) * F.col("duration_seconds")
    intervals = valid_plays.select(
        group_key, start.alias("start"), F.try_add(start, F.ceil(duration)).alias("end")
    )
    peaks = peak_overlap(intervals, group_key, SECONDS_PER_DAY)
    return peaks.select(
        group_key,
        F.col("peak").alias("peak_plays"),
        F.timestamp_seconds("at").alias("peak_at"),
    )


def media_peaks(plays: DataFrame) -> DataFrame:
    """Return each media's peak number of concurrent plays and when it was first reached."""
    return _peak_concurrency(plays, "media_id")


def find_shared_keys(plays: DataFrame, min_concurrency: int = 3) -> DataFrame:
    """Find visitor keys with at least ``min_concurrency`` concurrent plays, which is unlikely for one person.

    Such keys indicate crawlers, kiosks or pages that start several players, and they inflate watch time.
    """
    peaks = _peak_concurrency(
        plays.withColumnRenamed("visitor_key", "visitor_id"), "visitor_id"
    )
    return peaks.filter(F.col("peak_plays") >= min_concurrency)
