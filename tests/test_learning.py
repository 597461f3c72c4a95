"""Test the ML models for holdout accuracy and data leakage."""

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, run_sql
from tests.made_up import create_df, collect_sorted_rows
from viewlake.layers import Layers
from viewlake.learning import (
    convergence,
    conversion,
    forecast,
    queries,
    recommend,
    shapes,
)
from viewlake.sql_definitions import get_definition_sql

CUTOFF = queries.DEFAULT_CUTOFF
FORECAST_START = queries.DEFAULT_FORECAST_START


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def is_held_out():
    return F.col("received_at") >= F.lit(f"{CUTOFF}T00:00:00Z").cast("timestamp")


def test_conversion_scores_outperform_watch_depth_baseline_and_are_calibrated(
    spark, medium_archive
):
    plays = run_sql(get_definition_sql("plays"), medium_archive).to_pandas()
    scored = (
        queries.conversion_propensity(spark, medium_archive)
        .toPandas()
        .merge(plays, on="event_key")
    )
    assert len(scored) == (plays.received_at >= pd.Timestamp(CUTOFF)).sum()
    baseline_auc = area_under_curve(scored.converted, scored.percent_viewed.fillna(0))
    assert area_under_curve(scored.converted, scored.probability) > max(
        baseline_auc, 0.7
    )
    assert scored.probability.mean() == pytest.approx(scored.converted.mean(), rel=0.2)


def test_holdout_labels_do_not_leak_into_conversion_scores(spark, awkward_archive):
    plays = Layers.open(spark, awkward_archive).plays(*conversion.INPUT_COLUMNS)
    masked_plays = plays.withColumn(
        "conversion_type", F.when(~is_held_out(), F.col("conversion_type"))
    )
    scored_dfs = [
        conversion.score_conversions(df, CUTOFF).drop("converted")
        for df in (plays, masked_plays)
    ]
    original_scores, masked_scores = (
        dict(collect_sorted_rows(df)) for df in scored_dfs
    )
    assert original_scores and all(
        0 <= probability <= 1 for probability in original_scores.values()
    )
    assert masked_scores == pytest.approx(original_scores, rel=1e-6)


def test_fit_raises_convergence_error_at_iteration_limit(
    spark, awkward_archive, monkeypatch
):
    for module in (conversion, convergence):
        monkeypatch.setattr(module, "MAX_ITERATIONS", 2)
    with pytest.raises(convergence.ConvergenceError):
        queries.conversion_propensity(spark, awkward_archive)


def test_forecast_outperforms_mean_baseline(spark, medium_archive):
    predictions = queries.daily_loads_forecast(spark, medium_archive).toPandas()
    assert set(predictions.groupby("media_id").size()) == {7}
    errors = (
        predictions[["forecast_loads", "baseline_loads"]]
        .sub(predictions.actual_loads, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_loads <= 0.9 * errors.baseline_loads


def test_forecast_reports_exact_baselines_and_ignores_holdout_data(
    spark, awkward_archive
):
    daily_stats = Layers.open(spark, awkward_archive).media_days()
    loads = {
        (media_id, day): count
        for media_id, day, count, *_ in collect_sorted_rows(daily_stats)
        if count is not None
    }
    predictions = forecast.forecast_loads(daily_stats, FORECAST_START)
    for media_id, day, baseline, actual, predicted in collect_sorted_rows(predictions):
        history = [
            count
            for (m, d), count in loads.items()
            if m == media_id and 0 < (FORECAST_START - d).days <= 28
        ]
        assert (
            baseline == pytest.approx(np.mean(history))
            and actual == loads.get((media_id, day))
            and predicted >= 0
        )
    train_only_predictions = forecast.forecast_loads(
        daily_stats.filter(F.col("date") < FORECAST_START), FORECAST_START
    )
    assert_same_rows(
        train_only_predictions.drop("actual_loads"), predictions.drop("actual_loads")
    )


@pytest.mark.parametrize("archive", ["awkward_archive", "medium_archive"])
def test_recommendations_fill_top_k_with_unseen_media_and_outperform_popularity(
    spark, request, archive
):
    archive_dir = request.getfixturevalue(archive)
    train = defaultdict(set)
    holdout = defaultdict(set)
    recommendations = defaultdict(list)
    for play in run_sql(get_definition_sql("traceable_plays"), archive_dir).to_pylist():
        (train if play["date"] < CUTOFF else holdout)[play["visitor_key"]].add(
            play["media_id"]
        )
    visitor_counts = Counter(media_id for seen in train.values() for media_id in seen)
    for visitor, *recommendation in collect_sorted_rows(
        queries.media_recommendations(spark, archive_dir)
    ):
        recommendations[visitor].append(recommendation)

    assert recommendations.keys() <= train.keys()
    for visitor, seen in train.items():
        ranks, media, scores, hits = (
            zip(*recommendations[visitor]) if recommendations[visitor] else [()] * 4
        )
        assert list(ranks) == list(
            range(1, min(5, len(visitor_counts) - len(seen)) + 1)
        )
        assert len(set(media) & (visitor_counts.keys() - seen)) == len(media)
        assert list(scores) == sorted(scores, reverse=True)
        assert list(hits) == [media_id in holdout[visitor] for media_id in media]

    if len(train) >= 1000:
        popular = sorted(
            visitor_counts, key=lambda media_id: (-visitor_counts[media_id], media_id)
        )
        baseline_hits = sum(
            bool(holdout[v] & set([m for m in popular if m not in seen][:5]))
            for v, seen in train.items()
        )
        assert (
            sum(any(hit for *_, hit in top_k) for top_k in recommendations.values())
            > baseline_hits
        )


def test_recommendations_ignore_holdout_plays_and_match_exhaustive_scoring(
    spark, small_archive
):
    plays = Layers.open(spark, small_archive).traceable_plays("event_key")
    full_ranking = recommend.recommend(plays.filter(~is_held_out()), CUTOFF, limit=1000)
    assert_same_rows(
        recommend.backtest(plays, CUTOFF, limit=2).drop("hit"),
        full_ranking.filter("rank <= 2"),
    )


def test_shapes_exclude_incomplete_or_zero_curves_and_equal_shapes_share_cluster(spark):
    curves = {
        "a": [2.0, 4.0, 1.0],
        "b": [4.0, 8.0, 2.0],
        "hole": [1.0, None],
        "zeros": [0.0, 0.0],
        "single": [3.0],
    }
    points = [
        (media_id, position, value)
        for media_id, values in curves.items()
        for position, value in enumerate(values)
    ]
    df = create_df(
        spark,
        "media_id string, position int, engagement double",
        [*points, ("empty", None, None)],
    )
    shape = [0.5] * 5 + [1.0] * 5 + [0.25]
    assert collect_sorted_rows(shapes.cluster_shapes(shapes.curve_shapes(df))) == [
        ("a", shape, 0, 0),
        ("b", shape, 0, 0),
    ]


@pytest.mark.parametrize("kinds", [2, 3])
def test_fewer_distinct_shapes_than_clusters_gives_one_cluster_per_shape(spark, kinds):
    rows = [(str(i), [1.0] + [i % kinds / 4 + 0.25] * 10) for i in range(12)]
    clustered = shapes.cluster_shapes(
        create_df(spark, "media_id string, shape array<double>", rows)
    ).toPandas()
    assert clustered.cluster.nunique() == kinds and not clustered.distance.any()
