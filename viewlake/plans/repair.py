"""Repair cursors whose watermarks are ahead of the landed data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlake.lake import Lake
from viewlake.operators.latest import upsert
from viewlake.quality.feeds import cursor_health
from viewlake.sources import feeds
from viewlake.sources.feeds import RecordSource
from viewlake.sources.scratch import materialize


def rewind_cursors(lake: Lake, source: RecordSource) -> DataFrame:
    """Rewind each cursor that is ahead of the landed data to its latest record, and return the updates.

    The next run then fetches the days it would have skipped. A cursor with no records is cleared, so
    its ingestion restarts from the beginning. Cursors are never advanced here, because a failed run
    may have landed newer records but not the older ones.
    """
    cursors = lake.cursors()
    health = cursor_health(
        cursors.read(), source.records(feeds.DAILY_STATS), source.records(feeds.EVENTS)
    )
    invalid_cursors = health.filter(F.col("status").isin("ahead", "no_data")).select(
        "feed",
        "media_id",
        F.col("watermark").alias("previous"),
        F.col("newest_landed").alias("watermark"),
    )
    updates = materialize(invalid_cursors, "moves")
    cursors.restore(upsert(cursors.read(), updates, ["feed", "media_id"]))
    return updates
