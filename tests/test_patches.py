"""Test that patched (merge-on-read) tables have low write amplification and are transparent to readers."""

import random
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, rows_on_disk
from tests.made_up import create_df, utc_datetime, collect_sorted_rows
from tests.settings import configured, get_physical_plan
from viewlake.model import silver
from viewlake.operators.sieve import SIZE_SETTING
from viewlake.plans.silver_stage import import_silver, write_calendar
from viewlake.sources import tables
from viewlake.sources.archive import Archive
from viewlake.sources.merge import merge_into
from viewlake.sources.tables import Table, TableStore

DAYS = [date(2026, 6, day) for day in range(1, 6)]
REWRITTEN_TABLE = Table("rewritten", ("key",), ("run",), partition_by="run")
PATCHED_TABLE = replace(REWRITTEN_TABLE, name="patched", patched=True)


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path))


@pytest.fixture
def things(spark):
    return lambda rows: create_df(spark, "key string, run date, value int", rows)


def test_small_merge_writes_only_updated_profiles(spark, store, either_sieve):
    def make_profiles(step: int, ingest_date):
        df = spark.range(0, 10_000, step).select(
            F.col("id").cast("string"), F.timestamp_seconds("id"), ingest_date
        )
        return df.toDF("visitor_key", "last_active_at", "ingest_date")

    merge_into(
        store,
        silver.VISITORS,
        make_profiles(1, F.date_sub(F.lit(DAYS[0]), (F.col("id") % 7).cast("int"))),
    )
    merge_into(store, silver.VISITORS, make_profiles(100, F.lit(DAYS[1])))
    assert rows_on_disk(store.root) == 10_100
    before = store.read(silver.VISITORS)
    assert (before.count(), before.filter(F.col("ingest_date") == DAYS[1]).count()) == (
        10_000,
        100,
    )
    files = store.copies(silver.VISITORS).inputFiles()
    store.compact(silver.VISITORS)
    assert_same_rows(store.copies(silver.VISITORS), before)
    assert len(store.copies(silver.VISITORS).inputFiles()) <= len(files)


def test_patched_and_rewritten_tables_have_same_rows_and_changes_for_random_batches(
    store, things, either_sieve
):
    rng = random.Random(7)
    for step in range(4):
        keys, days = (
            rng.choices([None, *"abcdefghij"], k=8),
            [None, *DAYS][step : step + 3],
        )
        batch = things([(key, rng.choice(days), rng.randrange(3)) for key in keys])
        for table in (REWRITTEN_TABLE, PATCHED_TABLE):
            merge_into(store, table, batch)
        store.publish()
    assert_same_rows(store.reopened().read(PATCHED_TABLE), store.read(REWRITTEN_TABLE))
    assert_same_rows(
        store.read(PATCHED_TABLE, DAYS[1:3]), store.read(REWRITTEN_TABLE, DAYS[1:3])
    )
    changes = store.changes_since(
        store.as_of(2), REWRITTEN_TABLE, ["key", "value"]
    ).toArrow()
    assert_same_rows(
        store.changes_since(store.as_of(2), PATCHED_TABLE, ["key", "value"]), changes
    )
    store.compact(PATCHED_TABLE)
    assert_same_rows(
        store.changes_since(store.as_of(2), PATCHED_TABLE, ["key", "value"]), changes
    )
    assert_same_rows(store.copies(PATCHED_TABLE), store.read(REWRITTEN_TABLE))


def test_patched_read_avoids_shuffle_and_prunes_columns(store, things):
    for day in DAYS[:2]:
        merge_into(store, PATCHED_TABLE, things([("a", day, 1)]))
    plan = get_physical_plan(store.read(PATCHED_TABLE).select("run"))
    assert "hashpartitioning" not in plan and "value" not in plan


def test_compaction_skips_unaffected_partitions_and_releases_patches_on_publish(
    store, things
):
    merge_into(
        store, PATCHED_TABLE, things([("old", DAYS[0], 1), ("again", DAYS[1], 1)])
    )
    merge_into(store, PATCHED_TABLE, things([("again", DAYS[2], 2)]))
    store.publish()
    assert store.unused_folders(keep_versions=1) == []
    with pytest.raises(ValueError, match="compact"):
        store.locations(PATCHED_TABLE)
    store.compact(PATCHED_TABLE)
    assert store.reopened().copies(PATCHED_TABLE).count() == 3
    store.publish()
    assert DAYS[0] not in store.rewritten_since(store.as_of(1), PATCHED_TABLE)
    assert sorted(Path(folder).name for folder in store.unused_folders(1)) == [
        f"run={day}" for day in DAYS[1:3]
    ]


def test_compaction_shuffles_few_extra_rows_when_keys_exceed_broadcast_limit(
    spark, store, things, monkeypatch
):
    store.write(PATCHED_TABLE, things((str(key), DAYS[0], 0) for key in range(5000)))
    store.patch(PATCHED_TABLE, things((str(key), DAYS[1], 1) for key in range(200)))
    before = store.read(PATCHED_TABLE)
    shuffled_counts = []
    original_gathered = Table.gathered
    monkeypatch.setattr(
        Table,
        "gathered",
        lambda table, df: shuffled_counts.append(df.count())
        or original_gathered(table, df),
    )
    with configured(spark, {SIZE_SETTING: "100"}):
        store.compact(PATCHED_TABLE)
    assert 200 <= sum(shuffled_counts) < 250
    assert_same_rows(store.copies(PATCHED_TABLE), before)


def test_import_discovers_partitions_without_deduplicating(
    spark, lake, awkward_archive, monkeypatch
):
    archive = Archive(spark, awkward_archive)
    plans = []
    original_partition_sizes = Table.partition_sizes
    import_silver(lake, archive, {silver.EVENTS: ()})
    before = lake.silver().read(silver.EVENTS)
    monkeypatch.setattr(
        Table,
        "partition_sizes",
        lambda table, df: plans.append(get_physical_plan(df))
        or original_partition_sizes(table, df),
    )
    import_silver(lake, archive, {silver.EVENTS: ()})
    assert plans and not any("Exchange" in plan for plan in plans)
    assert_same_rows(lake.silver().read(silver.EVENTS), before)


def test_exceeding_max_patches_triggers_compaction_regardless_of_patch_size(
    store, things, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_PATCHES", 2)
    store.write(PATCHED_TABLE, things((str(key), DAYS[0], 0) for key in range(60)))
    base_files = set(store.read(PATCHED_TABLE).inputFiles())
    for value in (1, 2):
        store.patch(PATCHED_TABLE, things([("0", DAYS[1], value)]))
    assert (
        base_files < set(store.read(PATCHED_TABLE).inputFiles())
        and store.copies(PATCHED_TABLE).filter("key = '0'").count() == 3
    )
    store.patch(PATCHED_TABLE, things([("0", DAYS[1], 3)]))
    assert collect_sorted_rows(store.copies(PATCHED_TABLE).drop("run")) == sorted(
        (str(key), 0 if key else 3) for key in range(60)
    )


def test_deleted_keys_are_purged_and_do_not_reappear(store, things, either_sieve):
    expected = dict.fromkeys([None, *map(str, range(60))], 0)
    store.write(
        PATCHED_TABLE, things((key, DAYS[0], value) for key, value in expected.items())
    )
    for value, (updated_keys, deleted_key) in enumerate(
        [([], None), (["0", "1"], "1"), (list(map(str, range(20, 60))), "5")], 1
    ):
        store.patch(
            PATCHED_TABLE, things((key, DAYS[1], value) for key in updated_keys)
        )
        store.compact(
            PATCHED_TABLE, without=things([(deleted_key, None, 0)]).select("key")
        )
        expected.update(dict.fromkeys(updated_keys, value))
        del expected[deleted_key]
        assert collect_sorted_rows(store.copies(PATCHED_TABLE).drop("run")) == sorted(
            expected.items()
        )


def test_calendar_expands_for_out_of_range_event_and_shrinks_after_correction(
    spark, store
):
    store.write(
        silver.DAILY_STATS,
        create_df(spark, "media_id string, date date, ingest_date date", []),
    )
    date_ranges = []
    for day, received_at in zip(
        DAYS,
        [
            "2026-06-01",
            "2029-01-01",
            "2029-01-01T23:59",
            "2023-12-31T23:59",
            "2026-06-01",
        ],
    ):
        event = create_df(
            spark,
            "event_key string, received_at timestamp, ingest_date date",
            [("e", utc_datetime(received_at), day)],
        )
        merge_into(store, silver.EVENTS, event)
        write_calendar(store)
        date_ranges += collect_sorted_rows(
            store.read(silver.CALENDAR).agg(F.min("date_key"), F.max("date_key"))
        )
    assert date_ranges == [
        (20240101, 20271231),
        *[(20240101, 20290101)] * 2,
        (20231231, 20271231),
        (20240101, 20271231),
    ]
