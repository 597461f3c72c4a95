"""Media metadata history: SCD Type 2 versions and as-of joins.

Each window partition holds one media's daily rows, so its size is bounded by the date range regardless of traffic.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewlake.functions.numbers import total
from viewlake.functions.times import utc_date
from viewlake.session import union_all

VERSIONED_COLUMNS = ("title", "duration_seconds", "project_id", "status", "archived")


def build_media_versions(
    snapshots: DataFrame, tracked_columns: tuple[str, ...] = VERSIONED_COLUMNS
) -> DataFrame:
    """Build numbered SCD Type 2 versions with validity dates from daily snapshots.

    A new version starts whenever a tracked column changes, even if it reverts to an earlier value.
    ``valid_to`` is exclusive, and null for the current version.
    """
    date_window = Window.partitionBy("media_id").orderBy("ingest_date")
    state = F.struct(*tracked_columns)
    changes = snapshots.select(
        "media_id",
        "ingest_date",
        *tracked_columns,
        (~state.eqNullSafe(F.lag(state).over(date_window))).alias("changed"),
        F.row_number().over(date_window).alias("place"),
        F.count("*").over(Window.partitionBy("media_id")).alias("places"),
    ).filter("changed")
    next_row_number = F.coalesce(F.lead("place").over(date_window), F.col("places") + 1)
    return changes.select(
        "media_id",
        F.row_number().over(date_window).alias("version"),
        *tracked_columns,
        F.col("ingest_date").alias("valid_from"),
        F.lead("ingest_date").over(date_window).alias("valid_to"),
        (next_row_number - F.col("place")).alias("snapshots"),
    )


def watch_time_as_of(plays: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compute watch time per media using both the duration as of each play date and the latest duration.

    Plays before the first snapshot fall back to that snapshot. Plays are aggregated by day and then
    unioned with the snapshots, so the as-of join needs only a single sort.
    """
    daily_plays = (
        plays.filter(F.col("received_at").isNotNull())
        .groupBy("media_id", utc_date("received_at").alias("date"))
        .agg(F.count("*").alias("plays"), F.sum("percent_viewed").alias("viewed"))
    )
    # Wrap the duration in a struct so snapshots with a null duration are not skipped.
    daily_snapshots = snapshots.select(
        "media_id",
        F.col("ingest_date").alias("date"),
        F.struct("ingest_date", "duration_seconds").alias("snapshot"),
    )
    media_window = Window.partitionBy("media_id")
    running_window = media_window.orderBy("date")
    as_of_snapshot = F.coalesce(
        F.max("snapshot").over(running_window), F.min("snapshot").over(media_window)
    )
    timeline = union_all([daily_plays, daily_snapshots]).select(
        "media_id",
        "plays",
        "viewed",
        as_of_snapshot["duration_seconds"].alias("then"),
        F.max("snapshot").over(media_window)["duration_seconds"].alias("now"),
    )
    return (
        timeline.filter(F.col("plays").isNotNull())
        .groupBy("media_id")
        .agg(
            F.sum("plays").alias("plays"),
            F.sum(F.col("viewed") * F.col("then")).alias("as_of_seconds"),
            F.sum(F.col("viewed") * F.col("now")).alias("latest_seconds"),
            total(
                F.when(~F.col("then").eqNullSafe(F.col("now")), F.col("plays"))
            ).alias("affected_plays"),
        )
    )
