"""Tests for reports and data quality checks on small synthetic inputs with hand-computed expected results."""

from datetime import date, timedelta

import pytest

from tests.made_up import collect_sorted_rows, write_archive
from viewlake.model import queries as model
from viewlake.quality import queries as quality
from viewlake.reports import queries as reports


def june_date(day: int) -> date:
    """Return the given day of June 2026. Day 1 is a Monday; values below 1 fall in May."""
    return date(2026, 6, 1) + timedelta(days=day - 1)


def media(media_id: str = "m", run: int = 9, **fields) -> dict:
    return {"hashed_id": media_id, "ingest_date": june_date(run), **fields}


def make_play_event(
    key: str | None,
    visitor: str | None = "v",
    at: str = "06-01T12:00:00Z",
    run: int = 9,
    **fields,
) -> dict:
    keys = {"event_key": key, "media_id": "m", "visitor_key": visitor}
    return keys | {"received_at": f"2026-{at}", "ingest_date": june_date(run), **fields}


def make_daily_stats(
    day: int,
    loads: int | None = None,
    plays: int | None = None,
    run: int = 30,
    media_id: str = "m",
) -> dict:
    metrics = {"load_count": loads, "play_count": plays}
    return {
        "media_id": media_id,
        "date": str(june_date(day)),
        "ingest_date": june_date(run),
        **metrics,
    }


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on an archive of the given raw tables. Tracked media defaults to "m"."""

    def run_query(query, **tables) -> list[tuple]:
        raw_tables = {
            f"raw_{name}": rows
            for name, rows in ({"media": [media()]} | tables).items()
        }
        return collect_sorted_rows(query(spark, write_archive(tmp_path, raw_tables)))

    return run_query


def test_load_anomalies_require_three_prior_same_weekdays_and_twofold_change(run):
    weekly_loads = {
        "doubled": [100, 90, 120, 200],
        "nearly-doubled": [100, 90, 120, 199],
        "collapsed": [90, 110, 100, 120, 0],
        "too-young": [100, None, 100, 900],
        "too-small": [1, 1, 1, 4],
        "still-running": [100] * 5 + [0],
    }
    stats = [
        make_daily_stats(1 + 7 * week, loads, media_id=name)
        for name in weekly_loads
        for week, loads in enumerate(weekly_loads[name])
    ]
    assert run(reports.load_anomalies, daily_stats=stats) == [
        ("collapsed", june_date(29), 0, 105, pytest.approx(-19.31, abs=0.01)),
        ("doubled", june_date(22), 200, 100, pytest.approx(8.27, abs=0.01)),
    ]


def test_launch_week_starts_on_utc_creation_date_and_must_be_complete(run):
    created = {
        "m": "2026-06-02T01:00:00+05:30",
        "young": "2026-06-02T00:00:00Z",
        "quiet": "2026-05-01T00:00:00Z",
    }
    tracked_media = [
        *(media(name, created=time) for name, time in created.items()),
        media("undated", created="n/a"),
    ]
    stats = [
        make_daily_stats(day, plays=plays)
        for day, plays in {0: 1000, 1: 1, 2: None, 7: 10, 8: 100}.items()
    ]
    assert run(reports.launch_performance, media=tracked_media, daily_stats=stats) == [
        ("m", None, june_date(1), 11, None, None),
        ("quiet", None, date(2026, 5, 1), 0, 0, None),
        ("young", None, june_date(2), None, None, None),
    ]


def test_attribution_credits_only_touchpoints_up_to_first_conversion(run):
    events = [
        make_play_event("1", "v", "06-01T10:00:00Z", media_id="a", conversion_type=""),
        make_play_event(
            "2", "v", "06-01T11:00:00Z", media_id="b", conversion_type="link"
        ),
        make_play_event(
            "3", "v", "06-01T11:00:00Z", media_id="c", conversion_type="link"
        ),
        make_play_event("4", "w", media_id="b", conversion_type="form"),
        make_play_event("5", "browses", media_id="c"),
        make_play_event("6", "", media_id="c", conversion_type="link"),
    ]
    attribution = run(
        reports.conversion_attribution, media=list(map(media, "abc")), events=events
    )
    assert attribution == [("a", 1, 1, 0, 0.5), ("b", 2, 1, 2, 1.5)]


def test_corrections_compare_deduplicated_events_from_first_and_last_run(
    run, either_sieve
):
    events = [
        make_play_event("a", run=1, city="Lesser", country="XA"),
        make_play_event("a", run=1, city="Winner", country="XB"),
        make_play_event("a", run=2, region="only in between"),
        make_play_event("a", run=3, city="Winner", ip="192.0.2.1"),
        make_play_event("b", run=1, percent_viewed=0.1),
        make_play_event("b", run=2, percent_viewed=0.2),
        *(make_play_event("one-run", city=city) for city in "xy"),
        *(make_play_event(None, run=day, city=str(day)) for day in (1, 2)),
    ]
    corrections = run(quality.event_corrections, events=events)
    assert {compared_count for _, compared_count, *_ in corrections} == {2} and len(
        corrections
    ) == 19
    assert [row for row in corrections if any(row[2:])] == [
        ("country", 2, 0, 0, 1),
        ("ip_address", 2, 0, 1, 0),
        ("percent_viewed", 2, 1, 0, 0),
    ]


def test_completeness_treats_empty_strings_and_invalid_timestamps_as_missing(run):
    events = [
        make_play_event("a", run=1, country="XA"),
        make_play_event("a", run=1, country=""),
        make_play_event("b", at="02-30T10:00:00Z", run=3, country="XA"),
        make_play_event(None, run=3),
    ]
    completeness = run(quality.event_field_completeness, events=events)
    assert [row for row in completeness if row[1] in ("country", "received_at")] == [
        (june_date(1), "country", 2, 1, 0.5, None),
        (june_date(1), "received_at", 2, 2, 1, None),
        (june_date(3), "country", 1, 1, 1, 0.5),
        (june_date(3), "received_at", 1, 0, 0, -1),
    ]


def test_funnel_counts_each_viewer_once_at_max_watch_depth(run):
    events = [
        make_play_event("1", "twice", percent_viewed=0.1, conversion_type="link"),
        make_play_event("2", "twice", percent_viewed=0.75),
        make_play_event("3", "", percent_viewed=1.4, conversion_type=""),
        make_play_event("4", "quarter", percent_viewed=0.25),
        make_play_event("5", "unknown", conversion_type="form"),
        make_play_event("6", None, percent_viewed=1.0),
        make_play_event("7", "elsewhere", media_id="untracked"),
    ]
    assert run(reports.viewing_funnel, events=events) == [("m", 4, 3, 2, 2, 1, 2)]


def test_cohorts_begin_on_monday_in_utc_and_skip_weeks_without_plays(run):
    events = [
        make_play_event("1", "sunday", "06-01T05:29:59+05:30"),
        make_play_event("2", "sunday", "06-01T00:00:00Z"),
        make_play_event("3", "returns", "06-01T00:00:00Z"),
        make_play_event("4", "returns", "06-15T00:00:00Z"),
        make_play_event("5", "returns", "06-21T23:59:59Z"),
        make_play_event("6", "leaves", "06-07T23:59:59Z"),
        make_play_event("7", "", "06-08T00:00:00Z"),
        make_play_event("8", "timeless", "n/a"),
    ]
    assert run(reports.visitor_cohort_retention, events=events) == [
        (june_date(-6), 0, 1, 1, 1),
        (june_date(-6), 1, 1, 1, 1),
        (june_date(1), 0, 2, 2, 1),
        (june_date(1), 2, 1, 2, 0.5),
    ]


def test_media_version_spans_missed_runs_and_reverted_values_start_new_version(run):
    titles = {1: "Tour", 3: "Tour", 4: None, 5: None, 6: "Tour"}
    snapshots = [
        media(run=day, name=title, description=str(day))
        for day, title in titles.items()
    ]
    assert [
        (*row[1:3], *row[7:]) for row in run(model.media_history, media=snapshots)
    ] == [
        (1, "Tour", june_date(1), june_date(4), 2),
        (2, None, june_date(4), june_date(6), 2),
        (3, "Tour", june_date(6), None, 1),
    ]


def test_watch_time_uses_duration_as_of_play_date_or_falls_back_to_earliest(run):
    snapshots = [
        media(run=day, duration=seconds)
        for day, seconds in {2: 100.0, 4: None, 6: 40.0}.items()
    ]
    timestamps = [
        "06-01T12:00:00Z",
        "06-03T23:59:59Z",
        "06-04T00:00:00Z",
        "06-06T00:00:00Z",
        "n/a",
    ]
    events = [
        make_play_event(timestamp, at=timestamp, percent_viewed=0.5)
        for timestamp in timestamps
    ]
    assert run(model.watch_time_as_of, media=snapshots, events=events) == [
        ("m", 4, 50 + 50 + 20, 4 * 20, 3)
    ]


def test_daily_restatements_compare_each_version_with_previous(run):
    stats = [
        make_daily_stats(1, 10, 1, run=1),
        make_daily_stats(1, 15, 1, run=2),
        make_daily_stats(1, 12, 9, run=2),
        make_daily_stats(1, 13, None, run=4),
        make_daily_stats(3, 7, None, run=3),
        make_daily_stats(3, 7, None, run=4),
        make_daily_stats(4, 99, 9, run=4),
    ]
    assert run(quality.daily_restatements, daily_stats=stats) == [
        (1, 2, 1, 5, 0),
        (3, 1, 1, -2, 0),
    ]


def test_late_arrivals_use_first_timestamped_record_and_exclude_backfilled_events(run):
    events = [
        *(make_play_event("backfilled", run=day) for day in (1, 5)),
        *(make_play_event("next-day", run=day) for day in (2, 3)),
        make_play_event("dated-later", at="n/a", run=2),
        make_play_event("dated-later", run=4),
        make_play_event("two-times", at="06-03T00:00:00Z", run=4),
        make_play_event("two-times", at="06-02T01:00:00+05:30", run=4),
        make_play_event("from-the-future", at="06-03T00:00:00Z", run=2),
    ]
    assert run(quality.late_event_arrivals, events=events) == [
        (-1, 1, 0.25),
        (1, 1, 0.5),
        (3, 2, 1),
    ]
