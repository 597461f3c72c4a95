"""Reports on engagement curves, given as one snapshot's (media_id, position, engagement, rewatch) rows.

Each curve arrives as a single record, so the rows per media are bounded by that record's number of positions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def normalize_curves(curves: DataFrame) -> DataFrame:
    """Rescale curves of any length to a common axis from 0 to 100 percent of the video."""
    last_position = F.max("position").over(Window.partitionBy("media_id"))
    percent = F.col("position") * 100.0 / F.greatest(last_position, F.lit(1))
    return curves.select(
        "media_id",
        "position",
        "snapshot_date",
        percent.alias("position_pct"),
        "engagement",
    )


def sample_curves(curves: DataFrame, percents: Sequence[int]) -> DataFrame:
    """Sample each curve at the given percentages of the video, and report its peak, size and null count (``holes``)."""
    last_position = F.max("position").over(Window.partitionBy("media_id")).cast("long")
    sample_positions = [F.floor(percent * F.col("last") / 100) for percent in percents]
    samples = [
        F.max(F.when(F.col("position") == position, F.col("engagement")))
        for position in sample_positions
    ]
    return (
        curves.withColumn("last", last_position)
        .groupBy("media_id")
        .agg(
            F.array(*samples).alias("readings"),
            F.max("engagement").alias("peak"),
            F.count("position").alias("size"),
            F.count_if(F.col("engagement").isNull()).alias("holes"),
        )
    )


def overall_engagement(curves: DataFrame, media: DataFrame) -> DataFrame:
    """Return each media's service-reported mean fraction watched, which is repeated on every row of its curve."""
    first_rows = curves.filter(F.coalesce("position", F.lit(0)) == 0)
    return first_rows.join(media, "media_id", "left").select(
        "media_id", "title", "snapshot_date", "overall_engagement"
    )


def _peak(values: Column) -> Column:
    """Aggregate to the maximum positive value and the earliest position where it occurs."""
    sort_key = F.struct((-values).alias("order"), "position", values.alias("value"))
    return F.min(F.when(values > 0, sort_key))


def drop_offs(curves: DataFrame) -> DataFrame:
    """Find each media's steepest drop, where its initial engagement first halves, and its most rewatched position."""
    window = Window.partitionBy("media_id").orderBy("position")
    points = curves.withColumns(
        {
            "fall": F.lag("engagement").over(window) - F.col("engagement"),
            "opening": F.first("engagement").over(window),
        }
    )
    is_halved = (F.col("opening") > 0) & (F.col("engagement") <= F.col("opening") / 2)
    return points.groupBy("media_id").agg(
        F.count("position").cast("int").alias("positions"),
        _peak(F.col("fall"))["position"].alias("drop_position"),
        _peak(F.col("fall"))["value"].alias("drop_size"),
        F.min(F.when(is_halved, F.col("position"))).alias("half_position"),
        _peak(F.col("rewatch"))["position"].alias("rewatch_position"),
    )
