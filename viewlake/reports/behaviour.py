"""Reports on viewer behaviour over time. Input plays must have a valid visitor key and timestamp.

Plays can be heavily skewed by visitor key, since one key may belong to a crawler or a shared kiosk.
Windows therefore never run over all of a visitor's plays, only over their weeks, days or time buckets,
or over one of many equally sized segments.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewlake.functions.labels import has_text
from viewlake.functions.numbers import total
from viewlake.functions.times import time_bucket, utc_date
from viewlake.operators.joins import lookup_join
from viewlake.operators.page_rank import page_rank
from viewlake.operators.sequences import (
    consecutive_pairs,
    top_per_group,
    with_even_segments,
)
from viewlake.session import union_all
from viewlake.sources.scratch import materialize


def cohort_retention(plays: DataFrame) -> DataFrame:
    """Compute weekly retention for each weekly cohort of new viewers. Weeks start on Monday."""
    active_weeks = plays.select(
        "visitor_key", F.trunc(utc_date("received_at"), "week").alias("week")
    ).distinct()
    weeks_since = (
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since")
    )
    return (
        active_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("visitor_key"))
        )
        .groupBy("cohort_week", weeks_since)
        .agg(F.count("*").alias("visitors"))
        .withColumn(
            "cohort_size",
            F.first("visitors").over(
                Window.partitionBy("cohort_week").orderBy("weeks_since")
            ),
        )
        .withColumn("retention", F.col("visitors") / F.col("cohort_size"))
    )


def active_visitors(
    plays: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """For each day with plays, count new visitors and exact distinct visitors over each trailing window.

    On any day, a visitor is counted only through their latest active day, so each active day is valid
    until the visitor's next one. This turns distinct counts into sums, which are pre-aggregated to a few
    rows per day before being exploded over the following days.
    """
    visitor_window = Window.partitionBy("visitor_key").orderBy("date")
    active_days = plays.select(
        "visitor_key", utc_date("received_at").alias("date")
    ).distinct()
    intervals = active_days.select(
        "date",
        F.least(
            F.datediff(F.lead("date").over(visitor_window), "date"),
            F.lit(max(window_days)),
        ).alias("days"),
        F.lag("date").over(visitor_window).isNull().alias("is_first"),
    )
    counts = intervals.groupBy("date", "days").agg(
        F.count("*").alias("visitors"), F.count_if("is_first").alias("new")
    )
    age = F.col("age")
    return (
        counts.withColumn("age", F.explode(F.sequence(F.lit(0), F.col("days") - 1)))
        .groupBy(F.date_add("date", age).alias("date"))
        .agg(
            F.bool_or(age == 0).alias("has_plays"),
            total(F.when(age == 0, F.col("new"))).alias("new_visitors"),
            *[
                total(F.when(age < days, F.col("visitors"))).alias(f"visitors_{days}d")
                for days in window_days
            ],
        )
        .filter("has_plays")
        .drop("has_plays")
    )


def number_visits(plays: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Sessionize plays by adding ``visit_number``. Inactivity longer than ``gap_seconds`` starts a new visit.

    Time is split into buckets of ``gap_seconds``. A visitor's plays in one bucket always share a visit,
    so visits are numbered on the buckets and then joined back to the plays.
    """
    bucketed = plays.withColumn("slot", time_bucket("received_at", gap_seconds))
    micros = F.unix_micros("received_at")
    buckets = bucketed.groupBy("visitor_key", "slot").agg(
        F.min(micros).alias("first"), F.max(micros).alias("last")
    )
    visitor_window = Window.partitionBy("visitor_key").orderBy("slot")
    exceeds_gap = (
        F.col("first") - F.lag("last").over(visitor_window) > gap_seconds * 1_000_000
    )
    visit_numbers = buckets.withColumn(
        "starts_visit", F.coalesce(exceeds_gap, F.lit(True))
    ).select(
        "visitor_key",
        "slot",
        F.count_if("starts_visit")
        .over(visitor_window)
        .cast("int")
        .alias("visit_number"),
    )
    return lookup_join(bucketed, visit_numbers, ["visitor_key", "slot"]).drop("slot")


def visits(plays: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Return one row per visit, with first and last play times, entry and exit media, and play and media counts."""
    play = F.struct("received_at", "event_key", "media_id")
    return (
        number_visits(plays, gap_seconds)
        .groupBy(F.col("visitor_key").alias("visitor_id"), "visit_number")
        .agg(
            F.min(play)["received_at"].alias("started_at"),
            F.max(play)["received_at"].alias("last_play_at"),
            F.min(play)["media_id"].alias("entry_media_id"),
            F.max(play)["media_id"].alias("exit_media_id"),
            F.count("*").alias("plays"),
            F.count_distinct("media_id").alias("media_count"),
        )
    )


def conversion_credit(plays: DataFrame) -> DataFrame:
    """Attribute viewers' first conversions to media using first-touch, last-touch and linear models.

    A viewer's path is their plays up to and including their first conversion. ``first_touch`` credits
    the media of the first play, ``last_touch`` that of the converting play, and ``shared`` splits the
    conversion evenly among the path's distinct media. ``paths`` counts the paths that include the media.
    """
    sort_key = F.struct("received_at", "event_key")
    touches = plays.groupBy("visitor_key", "media_id").agg(
        F.min(sort_key).alias("met"),
        F.min(F.when(has_text("conversion_type"), sort_key)).alias("converted"),
    )
    bounds = touches.groupBy("visitor_key").agg(
        F.min("met").alias("opened"), F.min("converted").alias("closed")
    )
    paths = materialize(
        lookup_join(touches, bounds, "visitor_key").filter(
            F.col("met") <= F.col("closed")
        ),
        "paths",
    )
    path_lengths = paths.groupBy("visitor_key").agg(F.count("*").alias("length"))
    return (
        lookup_join(paths, path_lengths, "visitor_key")
        .groupBy("media_id")
        .agg(
            F.count("*").alias("paths"),
            F.count_if(F.col("met") == F.col("opened")).alias("first_touch"),
            F.count_if(F.col("converted") == F.col("closed")).alias("last_touch"),
            F.sum(1 / F.col("length")).alias("shared"),
        )
    )


def transitions(plays: DataFrame) -> DataFrame:
    """Return (source, target, weight) edges counting how often a viewer plays one media directly after another."""
    order_by = ["received_at", "event_key"]
    segmented = with_even_segments(
        plays.select("visitor_key", *order_by, "media_id"), ["visitor_key", *order_by]
    )
    pairs = consecutive_pairs(
        segmented, "visitor_key", F.col("segment"), order_by, "media_id"
    )
    return (
        pairs.filter(F.col("earlier") != F.col("later"))
        .groupBy(F.col("earlier").alias("source"), F.col("later").alias("target"))
        .agg(F.count("*").alias("weight"))
    )


def next_media(plays: DataFrame, limit: int = 3) -> DataFrame:
    """For each media, return the other media most often played next and their share of its outgoing transitions."""
    edges = transitions(plays)
    outgoing_totals = edges.groupBy("source").agg(F.sum("weight").alias("departures"))
    return (
        top_per_group(edges, ["source"], [F.desc("weight"), "target"], limit)
        .join(outgoing_totals, "source")
        .select(
            "source", "target", "rank", "weight", F.col("weight") / F.col("departures")
        )
        .toDF("media_id", "next_media_id", "rank", "transitions", "share")
    )


def journey_rank(plays: DataFrame, media: DataFrame) -> DataFrame:
    """Return each media's incoming and outgoing transition counts and its PageRank in the transition graph."""
    edges = materialize(transitions(plays), "transitions")
    node_metrics = [
        edges.select(F.col("target").alias("node"), F.col("weight").alias("arrivals")),
        edges.select(
            F.col("source").alias("node"), F.col("weight").alias("departures")
        ),
        page_rank(media.select(F.col("media_id").alias("node")), edges),
    ]
    return (
        union_all(node_metrics)
        .groupBy(F.col("node").alias("media_id"))
        .agg(*[total(name).alias(name) for name in ("arrivals", "departures", "score")])
    )
