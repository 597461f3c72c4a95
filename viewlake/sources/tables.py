"""Versioned Spark table storage with atomic multi-table commits.

Spark cannot overwrite a folder that it is reading, and a job that fails mid-overwrite leaves a
partial table. Every write therefore goes to a new folder, and a small versioned JSON manifest lists
the folders that make up each table::

    <root>/<table>/write=<id>/<partition>/part-...
    <root>/_versions/00000007.json

Readers use the latest manifest, so creating that file publishes all tables atomically. Nothing
is ever overwritten or deleted. A store expects one writer at a time.

Updates to a few keys scattered across a large table can be written as a *patch*: an extra folder whose
rows supersede all earlier rows with the same keys. Patches are merged on read until the table is compacted.
"""

import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from viewlake.operators.joins import estimate_size
from viewlake.operators.latest import changed_rows
from viewlake.schemas import TEXT, struct
from viewlake.session import create_local_df, union_all
from viewlake.sources import files
from viewlake.sources.patches import LAYER, PatchKeys

# A table with more patches than this is compacted.
MAX_PATCHES = 16

# Parquet tables are about 30% smaller than with Snappy, at little extra CPU cost.
_FAST_ZSTD = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

Partitions = Iterable[date | None]
# Data locations as (write folder, partition folder) pairs.
_Locations = Iterable[tuple[str, str]]


class MissingTableError(LookupError):
    """The table has never been written to this store."""


def _parse_partition_date(folder: str) -> date | None:
    value = folder.partition("=")[2]
    return None if value in ("", _NULL_PARTITION) else date.fromisoformat(value)


def _patch_locations(patches: Iterable[dict]) -> _Locations:
    return [
        (patch["write"], folder) for patch in patches for folder in patch["folders"]
    ]


def _table_locations(entry: dict) -> _Locations:
    """Return all base and patch locations in a table's manifest entry."""
    base_locations = [
        (write_dir, folder) for folder, write_dir in entry.get("partitions", {}).items()
    ]
    return [*base_locations, *_patch_locations(entry.get("patches", []))]


def _filter_locations(places: _Locations, folders: set[str]) -> _Locations:
    return [(write_dir, folder) for write_dir, folder in places if folder in folders]


@dataclass(frozen=True, eq=False)
class Table:
    """A table's keys and storage layout.

    Attributes:
        name: The table's folder name.
        keys: The merge key columns.
        recency: The ordering columns that determine the latest record for a key.
        partition_by: The date column to partition by.
        monthly: Whether to partition by month, named by its first day, rather than by day.
        sort_by: The sort order within a partition's files, which enables data skipping via file statistics.
        patched: Whether merges add patches (merge-on-read) rather than rewrite partitions (copy-on-write).
        file_format: Any file format supported by Spark.
        write_options: Options for Spark's writer, such as compression.
    """

    name: str
    keys: tuple[str, ...] = ()
    recency: tuple[str, ...] = ()
    partition_by: str | None = None
    monthly: bool = False
    sort_by: tuple[str, ...] = ()
    patched: bool = False
    file_format: str = "parquet"
    write_options: Mapping[str, str] = field(default_factory=dict)

    @property
    def folder_column(self) -> str | None:
        """The column name used in partition paths."""
        return f"{self.partition_by}_month" if self.monthly else self.partition_by

    def _partition(self) -> Column:
        if not self.partition_by:
            return F.lit(None).cast("date")
        return (
            F.trunc(self.partition_by, "month")
            if self.monthly
            else F.col(self.partition_by)
        )

    def folders(self, partitions: Partitions) -> set[str]:
        """Return the partition folders for these dates. An unpartitioned table has one folder with an empty name."""
        if not self.partition_by:
            return {""}
        partition_dates = (
            day.replace(day=1) if day and self.monthly else day for day in partitions
        )
        return {
            f"{self.folder_column}={day or _NULL_PARTITION}" for day in partition_dates
        }

    def partition_sizes(self, rows: DataFrame) -> dict[date | None, int]:
        """Return the row count for each table partition present in ``rows``."""
        return dict(rows.groupBy(self._partition()).count().collect())

    def gathered(self, rows: DataFrame) -> DataFrame:
        """Rebalance the rows so that each partition is written as a few evenly sized files."""
        return (
            rows.withColumn("_partition", self._partition())
            .hint("rebalance", "_partition")
            .drop("_partition")
        )

    def save(
        self, rows: DataFrame, path: str, carried: DataFrame | None = None
    ) -> StructType:
        """Write rows in this layout to a folder that does not exist yet, and return their schema.

        ``carried`` holds additional rows read from files already in this layout, which need no rebalancing.
        """
        if self.monthly:
            # Every task holds rows for every month, so rebalance first to avoid writing many small files.
            rows = self.gathered(rows)
        rows = rows if carried is None else union_all([carried, rows])
        output_df = (
            rows.withColumn(self.folder_column, self._partition())
            if self.monthly
            else rows
        )
        if self.sort_by:
            output_df = output_df.sortWithinPartitions(
                *filter(None, [self.folder_column]), *self.sort_by
            )
        options = {
            **(_FAST_ZSTD if self.file_format == "parquet" else {}),
            **self.write_options,
        }
        output_df.write.save(
            path, self.file_format, partitionBy=self.folder_column, **options
        )
        return rows.schema


class TableStore:
    """A snapshot of the tables under a root folder, at the latest published or a given ``version``.

    Writes are visible through this instance immediately, and to other readers after ``publish``.
    Different tables may be written from different threads.
    """

    def __init__(self, spark: SparkSession, root: str, version: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.version = self._last_version() if version is None else version
        self.notes: dict = {}
        self._tables: dict[str, dict] = {}
        if self.version:
            manifest = json.loads(
                files.read_text(spark, self._version_file(self.version))
            )
            self._tables = manifest["tables"]
            self.notes = manifest["notes"]

    def __contains__(self, table: Table) -> bool:
        return table.name in self._tables

    def as_of(self, version: int) -> "TableStore":
        """Open the store at the given version; version 0 is the empty store."""
        return TableStore(self.spark, self.root, version)

    def reopened(self) -> "TableStore":
        """Open the latest version, probing forward from this one to avoid listing all manifests."""
        version = self.version
        while files.exists(self.spark, self._version_file(version + 1)):
            version += 1
        return self.as_of(version)

    def locations(self, table: Table) -> dict[date | None, str]:
        """Return each partition's path, keyed by date (the month start for monthly tables)."""
        if self._patches(table):
            raise ValueError(
                f"{table.name} has patches; compact it before reading its folders directly"
            )
        base_path = f"{self.root}/{table.name}"
        return {
            _parse_partition_date(folder): f"{base_path}/{write_dir}/{folder}"
            for folder, write_dir in self._writes(table).items()
        }

    def partitions(self, table: Table) -> set[date | None]:
        """Return the dates of the stored partitions (month starts for monthly tables)."""
        return {
            _parse_partition_date(folder)
            for _, folder in _table_locations(self._entry(table))
        }

    def has_data(self, table: Table, partitions: Partitions | None = None) -> bool:
        """Return whether any of the given partitions (by default, any partition) has been written."""
        stored_folders = {folder for _, folder in _table_locations(self._entry(table))}
        return bool(
            stored_folders
            if partitions is None
            else stored_folders & table.folders(partitions)
        )

    def read(self, table: Table, partitions: Partitions | None = None) -> DataFrame:
        """Read the table, or only the given partitions, preserving the written column order and types."""
        return self._current(table, _table_locations(self._entry(table)), partitions)

    def copies(self, table: Table) -> DataFrame:
        """Read every row in the table's current files, including rows superseded by a patch."""
        return self._load(table, _table_locations(self._entry(table))).select(
            *self._schema(table).names
        )

    def rewritten_since(
        self, baseline: "TableStore", table: Table
    ) -> list[date | None]:
        """Return the partitions added, replaced or emptied since ``baseline``, ignoring patches."""
        return list(
            {
                _parse_partition_date(folder)
                for folder, _ in self._writes(table).items()
                ^ baseline._writes(table).items()
            }
        )

    def changes_since(
        self, baseline: "TableStore", table: Table, columns: Sequence[Column | str]
    ) -> DataFrame:
        """Return the values of ``columns`` that were added or removed since ``baseline``.

        Only partitions rewritten and keys patched between the two versions are compared.
        """
        if table not in baseline:
            return self.read(table).select(*columns)
        rewritten = self.rewritten_since(baseline, table)
        old_patches = baseline._patches(table)
        new_patches = self._patches(table)
        patches = [
            patch
            for patch in old_patches + new_patches
            if (patch in old_patches) != (patch in new_patches)
        ]

        def read_candidates(store: TableStore) -> DataFrame:
            candidate_dfs = [store.read(table, rewritten)]
            if patches:
                other_partitions_df = store.read(
                    table, store.partitions(table).difference(rewritten)
                )
                candidate_dfs.append(
                    self._keys(table, patches).sieve.passing(other_partitions_df)
                )
            return union_all(candidate_dfs).select(*columns)

        return changed_rows(read_candidates(baseline), read_candidates(self))

    def write(
        self,
        table: Table,
        rows: DataFrame,
        replacing: Partitions | None = None,
        carried: DataFrame | None = None,
    ) -> None:
        """Overwrite the whole table and its patches, or only the partitions in ``replacing`` and those receiving rows.

        A partition in ``replacing`` that receives no rows ends up empty. Pass existing rows to retain
        in the overwritten partitions as ``carried``; they are copied without a shuffle.
        """
        write_dir, folders, schema = self._save(table, rows, carried)
        existing = self._writes(table)
        dropped, patches = (
            (existing, [])
            if replacing is None
            else (table.folders(replacing), self._patches(table))
        )
        retained = {
            folder: previous_dir
            for folder, previous_dir in existing.items()
            if folder not in dropped
        }
        partitions = retained | dict.fromkeys(folders, write_dir)
        self._tables[table.name] = {
            "schema": schema.jsonValue(),
            "partitions": partitions,
            "patches": patches,
        }

    def write_by_day(
        self,
        table: Table,
        rows: DataFrame,
        days: Partitions,
        replacing: Partitions | None = None,
    ) -> None:
        """Like ``write``, but one daily partition at a time, for input that is cheap to filter to each of ``days``.

        This avoids Spark's sort by partition column, which can spill to disk and is skipped if the column is constant.
        """
        for day in sorted(days, key=str) or [None]:
            day_literal = F.lit(day).cast("date")
            day_df = rows.filter(F.col(table.partition_by).eqNullSafe(day_literal))
            self.write(
                table, day_df.withColumn(table.partition_by, day_literal), replacing
            )
            replacing = []
        self._tables[table.name]["schema"] = rows.schema.jsonValue()

    def patch(self, table: Table, rows: DataFrame) -> DataFrame:
        """Upsert ``rows`` as a patch, superseding all stored rows with the same keys, and return them as written.

        Only these rows are written, unless the patch count exceeds ``MAX_PATCHES`` and triggers compaction.
        """
        write_dir, folders, schema = self._save(
            table, union_all([self._current(table, []), rows]), None
        )
        self._tables[table.name]["schema"] = schema.jsonValue()
        written_df = self._load(
            table, [(write_dir, folder) for folder in folders]
        ).select(*schema.names)
        row_count, key_bytes = estimate_size(written_df.select(*table.keys))
        if row_count:
            patch = {
                "write": write_dir,
                "folders": folders,
                "rows": row_count,
                "key_bytes": key_bytes,
            }
            self._tables[table.name]["patches"] = [*self._patches(table), patch]
        if len(self._patches(table)) > MAX_PATCHES:
            self.compact(table)
        return written_df

    def is_costly_to_read(self, table: Table) -> bool:
        """Return whether so many keys are patched that every read would shuffle much of the table."""
        patches = self._patches(table)
        return bool(patches) and self._keys(table, patches).sieve.is_overfull

    def compact(self, table: Table, without: DataFrame | None = None) -> None:
        """Merge the patches into the base files so that they contain only current rows.

        Rows matching the keys in ``without`` are deleted by the same anti-join that drops superseded rows.
        Only partitions that gain or lose rows are rewritten. Patch rows are rebalanced into a few files.
        Base rows are copied without a shuffle, except those that match the key filter of a very large key set.
        """
        patches = self._patches(table)
        if not patches and without is None:
            return
        base_locations = _table_locations({"partitions": self._writes(table)})
        patch_locations = _patch_locations(patches)
        keys = self._keys(table, patches, without)
        days = {_parse_partition_date(folder) for _, folder in patch_locations}
        if without is not None or table.partition_by not in (None, *table.keys):
            days.update(
                table.partition_sizes(
                    keys.superseded(self._load(table, base_locations))
                )
            )
        if not days:
            return
        base_df = self._load(
            table, _filter_locations(base_locations, table.folders(days))
        )
        patch_df = self._load(table, patch_locations)
        if keys.are_few:
            to_rebalance_df = keys.current(patch_df)
            carried_df = keys.current(base_df)
        else:
            candidates_df = union_all([keys.sieve.passing(base_df), patch_df])
            to_rebalance_df = keys.standing(candidates_df)
            carried_df = keys.sieve.held_back(base_df)
        columns = self._schema(table).names
        self.write(
            table,
            table.gathered(to_rebalance_df.select(*columns)),
            days,
            carried_df.select(*columns),
        )
        self._tables[table.name]["patches"] = []
        if not keys.are_few:
            # Key filter false positives go to separate files, so rebalance if the file count has grown.
            compacted_df = self.read(table, days)
            if len(compacted_df.inputFiles()) > len(base_df.inputFiles()) + len(
                patch_df.inputFiles()
            ):
                self.write(table, table.gathered(compacted_df), days)

    def clear(self) -> None:
        """Reset the tables and notes so that the next version starts empty."""
        self._tables, self.notes = {}, {}

    def publish(self, **notes) -> None:
        """Atomically commit all pending writes, with ``notes`` as JSON-serializable metadata.

        Raises ``FileExistsError`` if another writer has published since this instance was opened.
        """
        self.notes |= notes
        temp_path = f"{self.root}/_versions/{uuid.uuid4().hex}.draft"
        files.create_text(
            self.spark,
            temp_path,
            json.dumps({"notes": self.notes, "tables": self._tables}, indent=1),
        )
        files.rename(self.spark, temp_path, self._version_file(self.version + 1))
        self.version += 1

    def unused_folders(
        self, keep_versions: int = 2, pinned: Iterable[int] = ()
    ) -> list[str]:
        """List data folders not referenced by the most recent or ``pinned`` versions, for manual cleanup.

        In-progress writes also count as unused, so call this only while no job is running.
        """
        retained_versions = {
            *range(self.version, max(self.version - max(keep_versions, 1), 0), -1),
            *pinned,
        }
        referenced = {
            (name, write_dir, folder)
            for version in retained_versions
            for name, entry in self.as_of(version)._tables.items()
            for write_dir, folder in _table_locations(entry)
        }
        existing = {
            (name, write_dir, folder)
            for name in files.list_names(self.spark, self.root)
            for write_dir in self._subfolders(f"{self.root}/{name}")
            for folder in self._subfolders(f"{self.root}/{name}/{write_dir}") or [""]
        }
        return sorted(
            "/".join([self.root, *location]).rstrip("/")
            for location in existing - referenced
        )

    def _entry(self, table: Table) -> dict:
        return self._tables.get(table.name, {})

    def _schema(self, table: Table) -> StructType:
        if table not in self:
            raise MissingTableError(f"{self.root} has no table {table.name}")
        return StructType.fromJson(self._entry(table)["schema"])

    def _writes(self, table: Table) -> dict[str, str]:
        """Map each partition folder to the write folder that contains it."""
        return self._entry(table).get("partitions", {})

    def _patches(self, table: Table) -> list[dict]:
        """Return each patch's write folder, partition folders and size, oldest first."""
        return self._entry(table).get("patches", [])

    def _load(self, table: Table, places: _Locations) -> DataFrame:
        """Read the given locations and tag each row with its layer."""
        schema = struct(*self._schema(table), write=TEXT)
        base_path = f"{self.root}/{table.name}"
        if paths := [
            f"{base_path}/{write_dir}/{folder}" for write_dir, folder in places
        ]:
            df = self.spark.read.load(
                paths, table.file_format, schema, basePath=base_path
            )
        else:
            df = create_local_df(self.spark, [], schema)
        patch_write_ids = ",".join(
            patch["write"].removeprefix("write=") for patch in self._patches(table)
        )
        return df.withColumn(
            LAYER, F.find_in_set("write", F.lit(patch_write_ids))
        ).drop("write")

    def _keys(
        self,
        table: Table,
        patches: Sequence[dict],
        deleted_keys: DataFrame | None = None,
    ) -> PatchKeys:
        keys = self._load(table, _patch_locations(patches)).select(*table.keys, LAYER)
        sizes = [(patch["rows"], patch["key_bytes"]) for patch in patches]
        if deleted_keys is not None:
            keys = keys.unionByName(
                deleted_keys.withColumn(LAYER, F.lit(len(self._patches(table)) + 1))
            )
            sizes.append(estimate_size(deleted_keys))
        return PatchKeys(keys, *map(sum, zip(*sizes)))

    def _current(
        self, table: Table, places: _Locations, partitions: Partitions | None = None
    ) -> DataFrame:
        if partitions is not None:
            places = _filter_locations(places, table.folders(partitions))
        df = self._load(table, places)
        patches = self._patches(table)
        if places and patches:
            df = self._keys(table, patches).current(df)
        return df.select(*self._schema(table).names)

    def _save(
        self, table: Table, rows: DataFrame, carried: DataFrame | None
    ) -> tuple[str, list[str], StructType]:
        write_dir = (
            f"write={datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
        )
        path = f"{self.root}/{table.name}/{write_dir}"
        schema = table.save(rows, path, carried)
        return write_dir, self._subfolders(path) if table.partition_by else [""], schema

    def _subfolders(self, path: str) -> list[str]:
        return [name for name in files.list_names(self.spark, path) if "=" in name]

    def _last_version(self) -> int:
        names = files.list_names(self.spark, f"{self.root}/_versions")
        return max(
            (
                int(name.removesuffix(".json"))
                for name in names
                if name.endswith(".json")
            ),
            default=0,
        )

    def _version_file(self, version: int) -> str:
        return f"{self.root}/_versions/{version:08d}.json"
