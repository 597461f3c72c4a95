"""End-to-end CLI tests, from importing an archive to running reports on the published lake."""

import json
import re

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.made_up import utc_datetime, collect_sorted_rows
from viewlake.cli import REPORTS, main
from viewlake.sources import feeds
from viewlake.sources.archive import Archive


@pytest.fixture(scope="module")
def imported(spark, small_archive, tmp_path_factory) -> str:
    lake = str(tmp_path_factory.mktemp("imported"))
    run_args = [lake, "--run-date", "2026-06-03"]
    for command in (
        ["import", lake, "--archive", small_archive],
        ["silver", *run_args, "--full-rebuild"],
        ["gold", *run_args],
    ):
        assert main(command, spark) == 0
    return lake


@pytest.mark.parametrize(
    "name",
    [
        "audience_breakdown",
        "watch_depth_histogram",
        "viewing_visits",
        "missing_stat_days",
        "duplicate_event_keys",
        "cursor_health",
    ],
)
def test_lake_report_matches_archive_report(
    spark, imported, small_archive, tmp_path, name
):
    assert (
        main(["report", name, imported, "--output", str(tmp_path / "out")], spark) == 0
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out")), REPORTS[name](spark, small_archive)
    )


def test_schema_drift_profiles_raw_pages_in_lake(spark, imported, small_archive):
    drift_df = REPORTS["feed_schema_drift"](spark, imported).filter(
        "feed = 'events' AND field = 'event_key'"
    )
    json_type = F.when(F.col("event_key").isNull(), "null").otherwise("string")
    expected_df = (
        Archive(spark, small_archive).records(feeds.EVENTS).groupBy(json_type).count()
    )
    assert collect_sorted_rows(
        drift_df.select("kind", "records")
    ) == collect_sorted_rows(expected_df)


def test_sql_queries_gold_views(spark, imported, capsys):
    assert (
        main(
            [
                "sql",
                imported,
                "SELECT day_name FROM dim_date WHERE date_key = 20260604",
            ],
            spark,
        )
        == 0
    )
    assert "Thursday" in capsys.readouterr().out


def test_status_lists_stages_in_execution_order(spark, imported, capsys):
    assert main(["status", imported, "--runs", "1"], spark) == 0
    lines = map(json.loads, capsys.readouterr().out.splitlines())
    assert [(line["stage"], line["status"]) for line in lines] == [
        ("silver", "succeeded"),
        ("gold", "succeeded"),
    ]


def test_rewind_resets_cursors_ahead_of_imported_pages(spark, lake, tmp_path):
    page_path = (
        tmp_path / "tree/events/ingest_date=2026-06-01/media_id=007/page_0001.json"
    )
    page_path.parent.mkdir(parents=True)
    page_path.write_text('[{"received_at": "2026-05-20T12:00:00Z"}]')
    cursors = {
        "by_date": {"007": "2026-06-01"},
        "events": {"007": "2026-06-01T02:00:00+02:00"},
        "visitors": None,
    }
    (tmp_path / "cursors.json").write_text(json.dumps(cursors, indent=2))
    import_args = [
        "--page-files",
        str(tmp_path / "tree"),
        "--cursor-file",
        str(tmp_path / "cursors.json"),
    ]

    assert main(["import", lake.root, *import_args], spark) == 0
    assert [
        watermark for *_, watermark in collect_sorted_rows(lake.cursors().read())
    ] == [utc_datetime("2026-06-01"), utc_datetime("2026-06-01"), None]
    assert main(["rewind", lake.root], spark) == 0
    assert collect_sorted_rows(lake.cursors().read()) == [
        ("events", "007", utc_datetime("2026-05-20T12:00")),
        ("media_stats_daily", "007", None),
        ("visitors", None, None),
    ]


def test_help_describes_every_report(capsys):
    with pytest.raises(SystemExit):
        main(["report", "--help"])
    documented_reports = re.findall(
        r"^  (\w+) +[A-Z].+\.$", capsys.readouterr().out, re.MULTILINE
    )
    assert documented_reports == list(REPORTS)


def test_expected_failures_print_error_and_exit_nonzero(spark, imported, capsys):
    assert main(["silver", imported, "--run-date", "2001-01-01"], spark) == 1
    assert "nothing landed" in capsys.readouterr().err
    assert main(["report", "audience_kpis", imported, "--limit", "3"], spark) == 1
    assert "does not take --limit" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("name", "option"),
    [
        ("media_recommendations", "--cutoff"),
        ("conversion_propensity", "--cutoff"),
        ("daily_loads_forecast", "--start"),
    ],
)
def test_model_reports_require_explicit_training_cutoff(
    spark, small_archive, capsys, name, option
):
    assert main(["report", name, small_archive], spark) == 1
    assert f"needs {option}" in capsys.readouterr().err
