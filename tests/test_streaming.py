"""Micro-batch tests for streaming jobs: retraction of corrected records and exactly-once restarts."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from tests.made_up import create_df, utc_datetime, collect_sorted_rows
from tests.settings import get_physical_plan
from viewlake.model import silver
from viewlake.operators.sieve import KeyFilter
from viewlake.sources.tables import TableStore
from viewlake.streaming import summaries
from viewlake.streaming.jobs import DefectCountJob, MergeJob
from viewlake.streaming.replay import record_stream

EVENTS_SCHEMA = "event_key string, media_id string, visitor_key string, received_at string, ingest_date date"
FIRST_RUN = date(2026, 6, 1)
SECOND_RUN = date(2026, 6, 2)
APRIL = "2026-04-30T10:00:00Z"
MAY = "2026-05-01T10:00:00Z"


@pytest.fixture
def media(spark):
    return create_df(
        spark,
        "media_id string, channel string, duration_seconds double",
        [("m", "Unknown", 60.0)],
    )


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends events to the inbox, runs the job from its checkpoint and collects the result."""
    inbox = str(tmp_path / "inbox")

    def process_events(job, *events):
        if events:
            create_df(spark, EVENTS_SCHEMA, events).coalesce(1).write.mode(
                "append"
            ).parquet(inbox)
        job.writer(record_stream(spark, inbox, job.feed)).trigger(
            availableNow=True
        ).start().awaitTermination()
        return collect_sorted_rows(job.result())

    return process_events


@pytest.fixture
def deliver_many(spark, tmp_path, deliver, monkeypatch):
    """Return a helper that processes 70,000 records and asserts that no keys were broadcast.

    Fields are SQL expressions over sequential ids starting at ``start_id``.
    """
    filtered_dfs = []
    original_passing = KeyFilter.passing
    monkeypatch.setattr(
        KeyFilter,
        "passing",
        lambda key_filter, df: filtered_dfs.append(df)
        or original_passing(key_filter, df),
    )

    def process_large_batch(job, start_id: int, ingest_date: date, **fields: str):
        columns = [
            F.expr(expression).alias(name) for name, expression in fields.items()
        ]
        records_df = spark.range(start_id, start_id + 70_000).select(
            *columns, F.lit(ingest_date).alias("ingest_date")
        )
        records_df.write.mode("append").parquet(str(tmp_path / "inbox"))
        result = deliver(job)
        assert not filtered_dfs and "Broadcast" not in get_physical_plan(job.result())
        return result

    return process_large_batch


def test_correction_moves_event_to_new_day_and_stale_duplicate_is_ignored(
    spark, tmp_path, media, deliver
):
    job = MergeJob(
        spark, str(tmp_path / "job"), silver.EVENTS, summaries.media_day_audience(media)
    )
    original_events = [
        ("moves", "m", "v", APRIL, FIRST_RUN),
        ("gains-time", "m", "v", "n/a", FIRST_RUN),
    ]
    assert deliver(job, *original_events) == [
        ("m", None, 1, 1),
        ("m", date(2026, 4, 30), 1, 1),
    ]
    corrected_rows = [("m", date(2026, 5, 1), 2, 1)]
    assert (
        deliver(
            job,
            ("moves", "m", "v", MAY, SECOND_RUN),
            ("gains-time", "m", "v", MAY, SECOND_RUN),
        )
        == corrected_rows
    )
    assert deliver(job, *original_events) == corrected_rows


def test_retracted_event_recomputes_visitor_first_and_last_timestamps(
    spark, tmp_path, media, deliver
):
    job = MergeJob(
        spark, str(tmp_path / "job"), silver.EVENTS, summaries.visitor_activity(media)
    )
    deliver(
        job,
        ("a", "m", "v", APRIL, FIRST_RUN),
        ("b", "m", "v", MAY, FIRST_RUN),
        ("c", "m", "gone", MAY, FIRST_RUN),
    )
    april = utc_datetime(APRIL)
    may = utc_datetime(MAY)
    assert deliver(
        job,
        ("b", "m", "", MAY, SECOND_RUN),
        ("c", "untracked", "gone", MAY, SECOND_RUN),
    ) == [
        ("", 1, 1, may, may, "m", None),
        ("v", 1, 1, april, april, "m", None),
    ]


def test_duplicate_events_do_not_rewrite_summary_and_scratch_files_are_cleaned_up(
    spark, tmp_path, media, deliver
):
    job = MergeJob(
        spark, str(tmp_path / "job"), silver.EVENTS, summaries.visitor_activity(media)
    )
    original_result = deliver(job, ("a", "m", "v", MAY, FIRST_RUN))
    original_files = job.result().inputFiles()
    assert deliver(job, ("a", "m", "v", MAY, SECOND_RUN)) == original_result
    assert job.result().inputFiles() == original_files
    assert not list(
        Path(spark.conf.get("spark.checkpoint.dir")).glob("viewlake-batch-*")
    )


def test_large_correction_batch_removes_empty_day_without_broadcasting_keys(
    spark, tmp_path, media, deliver_many
):
    job = MergeJob(
        spark, str(tmp_path / "job"), silver.EVENTS, summaries.media_day_audience(media)
    )
    fields = {
        "event_key": "string(id)",
        "media_id": "'m'",
        "visitor_key": "string(id % 9)",
    }
    assert deliver_many(job, 0, FIRST_RUN, received_at=repr(APRIL), **fields) == [
        ("m", date(2026, 4, 30), 70_000, 9)
    ]
    corrected_row = ("m", date(2026, 5, 1), 70_000, 9)
    assert deliver_many(job, 0, SECOND_RUN, received_at=repr(MAY), **fields) == [
        corrected_row
    ]
    assert deliver_many(job, 2, FIRST_RUN, received_at="'n/a'", **fields) == [
        ("m", None, 2, 2),
        corrected_row,
    ]


def test_large_batch_reassigns_events_to_other_visitors_without_broadcasting_keys(
    spark, tmp_path, media, deliver_many
):
    job = MergeJob(
        spark, str(tmp_path / "job"), silver.EVENTS, summaries.visitor_activity(media)
    )
    fields = {"event_key": "string(id)", "media_id": "'m'", "received_at": repr(MAY)}
    may = utc_datetime(MAY)
    deliver_many(job, 0, FIRST_RUN, visitor_key="string(id % 2)", **fields)
    result = deliver_many(job, 1, SECOND_RUN, visitor_key="''", **fields)
    assert result == [
        ("", 70_000, 1, may, may, "m", None),
        ("0", 1, 1, may, may, "m", None),
    ]


def test_visitors_with_no_remaining_plays_are_materialized_once_for_compaction(
    spark, tmp_path, media, deliver, monkeypatch
):
    job = MergeJob(
        spark, str(tmp_path / "job"), silver.EVENTS, summaries.visitor_activity(media)
    )
    compact_calls = []
    original_compact = TableStore.compact

    def spy_compact(store, table, without):
        compact_calls.append(
            ("Join" in get_physical_plan(without), collect_sorted_rows(without))
        )
        original_compact(store, table, without)

    monkeypatch.setattr(TableStore, "compact", spy_compact)
    deliver(
        job, ("a", "m", "gone", MAY, FIRST_RUN), ("b", "m", "other", MAY, FIRST_RUN)
    )
    assert [row[0] for row in deliver(job, ("a", "m", "v", MAY, SECOND_RUN))] == [
        "other",
        "v",
    ]
    assert compact_calls == [(False, [("gone",)])]


def test_large_restatement_replaces_monthly_totals_without_broadcasting_keys(
    spark, tmp_path, deliver_many
):
    job = MergeJob(
        spark,
        str(tmp_path / "job"),
        silver.DAILY_STATS,
        summaries.monthly_media_summary(),
    )
    fields = {
        "media_id": "string(id div 28)",
        "date": "string(make_date(2026, 2, 1 + int(id % 28)))",
        "load_count": "4L",
    }
    deliver_many(job, 0, FIRST_RUN, play_count="3L", **fields)
    restated_rows = deliver_many(job, 0, SECOND_RUN, play_count="1L", **fields)
    assert [row[1:] for row in restated_rows] == [
        (date(2026, 2, 1), 28, 112, 28, 0.25, None)
    ] * 2500


def test_backlog_is_processed_in_bounded_batches(spark, tmp_path):
    job = MergeJob(spark, str(tmp_path / "job"), silver.EVENTS)
    inbox = str(tmp_path / "inbox")
    create_df(
        spark, EVENTS_SCHEMA, [(key, "m", "v", MAY, FIRST_RUN) for key in "abc"]
    ).write.save(inbox, maxRecordsPerFile=1)
    job.writer(record_stream(spark, inbox, job.feed, 1)).trigger(
        availableNow=True
    ).start().awaitTermination()
    assert TableStore(spark, job.folder).version == job.result().count() == 3


@pytest.mark.parametrize("stops_after_publishing", [False, True])
@pytest.mark.parametrize("kind", ["merge", "count"])
def test_interrupted_batch_is_applied_exactly_once(
    spark, tmp_path, media, deliver, monkeypatch, kind, stops_after_publishing
):
    folder = str(tmp_path / "job")
    original_publish = TableStore.publish
    jobs = {
        "merge": MergeJob(spark, folder, silver.EVENTS, summaries.channel_hours(media)),
        "count": DefectCountJob(spark, folder),
    }

    def interrupt_publish(store, **notes):
        if stops_after_publishing:
            original_publish(store, **notes)
        raise InterruptedError

    assert deliver(jobs[kind], ("a", "m", "v", MAY, FIRST_RUN))[0][2] == 1
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(TableStore, "publish", interrupt_publish)
        deliver(jobs[kind], ("b", "m", "v", MAY, FIRST_RUN))
    assert deliver(jobs[kind])[0][2] == 2
