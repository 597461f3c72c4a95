"""Tests for table storage, raw page ingestion, run logs and scratch storage."""

import json
import re
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.made_up import create_df, collect_sorted_rows
from tests.settings import configured
from viewlake.sources import feeds
from viewlake.sources.merge import Merge, merge_into
from viewlake.sources.pages import inspect_pages, pack_pages
from viewlake.sources.pieces import PartialRefresh
from viewlake.sources.scratch import (
    materialize,
    create_scratch_folder,
    scoped_scratch_folder,
)
from viewlake.sources.tables import MissingTableError, Table, TableStore

MONDAY, TUESDAY, WEDNESDAY = (date(2026, 6, day) for day in (1, 2, 3))
PARTITIONED_TABLE = Table("things", ("key",), ("run",), partition_by="run")
UNPARTITIONED_TABLE = Table("others")
PAGES_SCHEMA = "ingest_date date, media_id string, page int, body string"


@pytest.fixture
def opened(spark, tmp_path):
    return lambda: TableStore(spark, str(tmp_path))


@pytest.fixture
def things(spark):
    return lambda *rows: create_df(spark, "key string, run date, value int", rows)


def write_and_publish(store: TableStore, df, table: Table = PARTITIONED_TABLE) -> None:
    merge_into(store, table, df)
    store.publish()


def test_tables_become_visible_atomically_on_publish(opened, things):
    store = opened()
    store.write(PARTITIONED_TABLE, things(("007", MONDAY, 1)))
    store.write(UNPARTITIONED_TABLE, things())
    with pytest.raises(MissingTableError):
        opened().read(PARTITIONED_TABLE)
    store.publish(reason="test")
    assert collect_sorted_rows(opened().read(PARTITIONED_TABLE)) == [("007", MONDAY, 1)]
    assert opened().read(UNPARTITIONED_TABLE).dtypes == things().dtypes
    assert opened().notes == {"reason": "test"}


def test_merge_rewrites_only_partitions_with_matching_keys(
    opened, things, either_sieve
):
    write_and_publish(opened(), things(("old", MONDAY, 1), ("again", TUESDAY, 1)))
    original_files = opened().read(PARTITIONED_TABLE, [MONDAY]).inputFiles()
    write_and_publish(opened(), things(("again", WEDNESDAY, 2), ("new", WEDNESDAY, 2)))
    assert collect_sorted_rows(opened().read(PARTITIONED_TABLE)) == [
        ("again", WEDNESDAY, 2),
        ("new", WEDNESDAY, 2),
        ("old", MONDAY, 1),
    ]
    assert opened().read(PARTITIONED_TABLE, [MONDAY]).inputFiles() == original_files
    assert not opened().has_data(PARTITIONED_TABLE, [TUESDAY])
    changes_df = opened().changes_since(
        opened().as_of(1), PARTITIONED_TABLE, ["key", "value"]
    )
    assert collect_sorted_rows(changes_df) == [("again", 1), ("again", 2), ("new", 2)]
    assert not set(changes_df.inputFiles()) & set(original_files)


def test_key_filter_false_positives_do_not_rewrite_partitions(
    opened, things, either_sieve
):
    write_and_publish(opened(), things(*((f"old-{i}", MONDAY, 1) for i in range(300))))
    original_files = opened().read(PARTITIONED_TABLE).inputFiles()
    write_and_publish(opened(), things(*((f"new-{i}", TUESDAY, 1) for i in range(300))))
    assert opened().read(PARTITIONED_TABLE, [MONDAY]).inputFiles() == original_files
    assert opened().read(PARTITIONED_TABLE).count() == 600


def test_merge_changes_exclude_unchanged_and_stale_records(
    opened, things, either_sieve
):
    write_and_publish(
        opened(),
        things(
            ("repeated", MONDAY, 1), ("corrected", MONDAY, 1), ("stale", WEDNESDAY, 1)
        ),
    )
    batch_df = things(
        ("repeated", TUESDAY, 1),
        ("corrected", TUESDAY, 2),
        ("stale", TUESDAY, 2),
        ("new", TUESDAY, None),
    )
    changes_df = Merge(opened(), PARTITIONED_TABLE, batch_df).changes(["key", "value"])
    assert collect_sorted_rows(changes_df) == [
        ("corrected", 1),
        ("corrected", 2),
        ("new", None),
    ]


@pytest.mark.parametrize(
    "table",
    [
        Table("monthly", partition_by="run", monthly=True),
        Table(
            "patched", ("key", "run"), partition_by="run", monthly=True, patched=True
        ),
        UNPARTITIONED_TABLE,
    ],
    ids=lambda table: table.name,
)
def test_partial_refresh_matches_full_recompute(opened, things, either_sieve, table):
    days = (None, date(2026, 5, 31), MONDAY, TUESDAY)
    before = {(key, day): 1 for key in (None, *map(str, range(40))) for day in days}
    changed_keys = [
        (key, day) for key in (None, *map(str, range(30, 50))) for day in (None, MONDAY)
    ]
    after = before | dict.fromkeys(changed_keys, 2)
    del after["35", MONDAY]
    source_df = things(*((*row_key, value) for row_key, value in after.items()))
    store = opened()
    store.write(
        table, things(*((*row_key, value) for row_key, value in before.items()))
    )
    for refresh_keys in (changed_keys, []):
        refresh = PartialRefresh(
            things(*((*row_key, 0) for row_key in refresh_keys)).drop("value"),
            table.partition_by,
        )
        refresh.replace(store, table, refresh.select(source_df))
        assert_same_rows(store.read(table), source_df)


def test_merge_evolves_schema_including_untouched_partitions(
    spark, opened, things, either_sieve
):
    write_and_publish(opened(), things(("old", MONDAY, 1)))
    write_and_publish(
        opened(),
        create_df(spark, "note string, key string, run date", [("hi", "new", TUESDAY)]),
    )
    assert collect_sorted_rows(opened().read(PARTITIONED_TABLE)) == [
        ("new", TUESDAY, None, "hi"),
        ("old", MONDAY, 1, None),
    ]


@pytest.mark.parametrize(
    "table",
    [
        PARTITIONED_TABLE,
        Table("flat", ("key",), ("run",)),
        Table("patched", ("key",), ("run",), patched=True),
    ],
    ids=lambda table: table.name,
)
def test_merge_preserves_unmatched_and_newer_rows_even_with_empty_batch(
    opened, things, either_sieve, table
):
    write_and_publish(
        opened(),
        things(("bystander", TUESDAY, 1), ("newer", TUESDAY, 1), ("tied", TUESDAY, 9)),
        table,
    )
    write_and_publish(
        opened(),
        things(("newer", MONDAY, 2), ("tied", TUESDAY, 2), ("tied", TUESDAY, 3)),
        table,
    )
    write_and_publish(opened(), things(), table)
    assert collect_sorted_rows(opened().read(table)) == [
        ("bystander", TUESDAY, 1),
        ("newer", TUESDAY, 1),
        ("tied", TUESDAY, 3),
    ]


def test_keys_match_across_integer_widths(spark, opened, either_sieve):
    write_and_publish(opened(), create_df(spark, "key int, run date", [(7, MONDAY)]))
    write_and_publish(
        opened(), create_df(spark, "key bigint, run date", [(7, TUESDAY)])
    )
    assert collect_sorted_rows(opened().read(PARTITIONED_TABLE)) == [(7, TUESDAY)]


def test_monthly_partitions_preserve_rows_with_null_date(opened, things, either_sieve):
    table = Table("monthly", ("key", "run"), partition_by="run", monthly=True)
    write_and_publish(
        opened(),
        things(("a", None, 1), ("a", MONDAY, 1), ("a", date(2026, 5, 31), 1)),
        table,
    )
    write_and_publish(opened(), things(("a", None, 0), ("a", TUESDAY, 2)), table)
    assert [value for _, _, value in collect_sorted_rows(opened().read(table))] == [
        0,
        1,
        1,
        2,
    ]


def test_failed_write_leaves_table_unchanged(opened, things):
    write_and_publish(opened(), things(("a", MONDAY, 1)))
    with pytest.raises(Exception, match="staged failure"):
        write_and_publish(
            opened(),
            opened()
            .read(PARTITIONED_TABLE)
            .withColumn("value", F.raise_error("staged failure").cast("int")),
        )
    assert collect_sorted_rows(opened().read(PARTITIONED_TABLE)) == [("a", MONDAY, 1)]


def test_unreadable_table_is_not_treated_as_missing(opened, things, tmp_path):
    write_and_publish(opened(), things(("a", MONDAY, 1)))
    version_file = tmp_path / "_versions" / "00000002.json"
    # Simulate corruption: first a missing data folder, then a truncated version file.
    version_file.write_text(
        version_file.with_name("00000001.json")
        .read_text()
        .replace("write=", "write=lost")
    )
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        merge_into(opened(), PARTITIONED_TABLE, things(("b", TUESDAY, 1)))
    version_file.write_text('{"tables": {')
    with pytest.raises(json.JSONDecodeError):
        opened()


def test_second_concurrent_writer_is_rejected(opened, things):
    first_store, second_store = opened(), opened()
    write_and_publish(first_store, things(("first", MONDAY, 1)))
    with pytest.raises(FileExistsError):
        write_and_publish(second_store, things(("second", MONDAY, 1)))
    assert collect_sorted_rows(opened().read(PARTITIONED_TABLE)) == [
        ("first", MONDAY, 1)
    ]


def test_unused_folders_are_unreferenced_by_retained_versions(opened, things):
    write_and_publish(opened(), things(("old", MONDAY, 1), ("again", TUESDAY, 1)))
    write_and_publish(opened(), things(("again", WEDNESDAY, 2)))
    assert opened().unused_folders(keep_versions=2) == []
    assert [
        Path(folder).name for folder in opened().unused_folders(keep_versions=1)
    ] == [f"run={TUESDAY}"]
    assert opened().unused_folders(keep_versions=1, pinned=[1]) == []


def test_pages_are_full_except_last_per_media(spark):
    rows = [
        (MONDAY, media_id, "{}")
        for media_id, size in (("hot", 250), (None, 100), ("few", 1))
        for _ in range(size)
    ]
    df = create_df(
        spark,
        "ingest_date date, media_id string, text string, n int",
        [(*row, n) for n, row in enumerate(rows)],
    )
    page_sizes = [
        (media_id, page, len(json.loads(body)))
        for _, media_id, page, body in collect_sorted_rows(pack_pages(df, F.hash("n")))
    ]
    assert page_sizes == [
        (None, 1, 100),
        ("few", 1, 1),
        ("hot", 1, 100),
        ("hot", 2, 100),
        ("hot", 3, 50),
    ]


@pytest.mark.parametrize("spread", ["xxhash64(id)", "xxhash64(id % 500)", "0"])
def test_skewed_media_is_packed_into_contiguous_pages_with_one_payload_shuffle(
    spark, capsys, spread
):
    media_col = (
        F.when(F.col("id") < 5000, "hot")
        .when(F.col("id") < 5004, "few")
        .alias("media_id")
    )
    text_col = F.col("id").cast("string").alias("text")
    records_df = spark.range(7005).select(
        "id", F.lit(MONDAY).alias("ingest_date"), media_col, text_col
    )
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        packed_df = pack_pages(records_df, F.expr(spread), page_size=3)
        packed_df.explain("formatted")
        pages = [
            (media_id, page, json.loads(body))
            for _, media_id, page, body in collect_sorted_rows(packed_df)
        ]
    assert (
        len(
            re.findall(
                r"\) Exchange\nInput .*\b(?:text|page#\w+, buf)#",
                capsys.readouterr().out,
            )
        )
        == 1
    )
    assert sorted(record for _, _, records in pages for record in records) == list(
        range(7005)
    )
    record_counts = (None, 2001), ("few", 4), ("hot", 5000)
    expected = [
        (media_id, start // 3 + 1, min(3, size - start))
        for media_id, size in record_counts
        for start in range(0, size, 3)
    ]
    assert [
        (media_id, page, len(records)) for media_id, page, records in pages
    ] == expected


def test_empty_rerun_clears_only_its_own_ingest_date(spark, lake):
    # A deliberately malformed body that must round-trip unchanged.
    retained_page = (MONDAY, "007", 1, '[{"a":\r\n "é\\"\x00')
    for pages, overwrite_dates in (
        ([retained_page, (TUESDAY, "007", 1, "[]")], []),
        ([], [TUESDAY]),
    ):
        bronze = lake.bronze()
        bronze.land(
            feeds.EVENTS, create_df(spark, PAGES_SCHEMA, pages), overwrite_dates
        )
        bronze.publish()
    assert collect_sorted_rows(lake.bronze().pages(feeds.EVENTS)) == [retained_page]
    assert not lake.bronze().has_pages(feeds.EVENTS, TUESDAY)


def test_inspect_pages_returns_one_row_per_corrupt_page(spark):
    # The last two bodies are deliberately corrupt.
    bodies = [
        "[]",
        '{"event_key":"lone"}',
        '[{"event_key":"a","media_id":"own"},{}]',
        '[{"event_key":"cut"',
        "[{},1]",
    ]
    pages_df = create_df(
        spark,
        PAGES_SCHEMA,
        [(MONDAY, str(i), 1, body) for i, body in enumerate(bodies)],
    )
    assert collect_sorted_rows(
        inspect_pages(pages_df, feeds.EVENTS).select(
            "path_media_id", "corrupt", "event_key", "media_id"
        )
    ) == [
        ("1", False, "lone", None),
        ("2", False, None, None),
        ("2", False, "a", "own"),
        ("3", True, None, None),
        ("4", True, None, None),
    ]


def test_run_log_records_failure_and_is_overwritten_on_rerun(lake, things):
    with pytest.raises(KeyError), lake.log("stage", MONDAY).recording(attempt=1) as log:
        log.attach("first", things(("a", MONDAY, 1)))
        raise KeyError("oops")
    assert (
        lake.log("stage", MONDAY).summary.items()
        >= {"status": "failed", "error": "KeyError: 'oops'"}.items()
    )
    with lake.log("stage", MONDAY).recording() as log:
        log.attach("second", things(("b", MONDAY, None)))
    saved_log = lake.log("stage", MONDAY)
    assert (
        saved_log.summary["status"] == "succeeded"
        and not {"error", "attempt"} & saved_log.summary.keys()
    )
    assert collect_sorted_rows(saved_log.details("second")) == [("b", MONDAY, None)]
    with pytest.raises(MissingTableError):
        saved_log.details("first")


def test_scratch_storage_uses_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path
        for path in materialize(spark.range(3), "test").inputFiles()
    )


def test_scoped_scratch_folder_is_deleted_on_exit(spark):
    with scoped_scratch_folder(spark, "test") as folder:
        assert materialize(spark.range(3), "numbers", folder).count() == 3
        assert Path(folder).exists()
    assert not Path(folder).exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "test")
