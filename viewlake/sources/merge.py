"""Upsert a batch into a stored table while reading and rewriting as little of the table as possible."""

from collections.abc import Collection, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlake.operators.joins import key_hash
from viewlake.operators.latest import changed_rows, latest_per_key, upsert
from viewlake.operators.sieve import KeyFilter
from viewlake.sources.tables import Table, TableStore

# A batch is large if it reaches both this row count and this fraction of the stored row count.
LARGE_BATCH_ROWS, LARGE_BATCH_SHARE = 2**16, 1 / 8


class Merge:
    """An upsert into an existing table by its keys, planned but not yet written.

    For a ``patched`` table, only the inserted and updated rows are written, as a patch. Only stored rows
    recent enough to supersede incoming ones are read, so a new day's batch reads none.

    For other tables, the partitions that receive rows or contain an incoming key are rewritten. Within
    them, only rows that match a filter on those keys are shuffled; the rest are copied unchanged.

    The batch's keys and partitions are read several times. If ``incoming`` is expensive to compute, pass its
    rows before deduplication as ``copies``, to be read instead. See ``upsert`` for conflict resolution.
    """

    def __init__(
        self,
        store: TableStore,
        table: Table,
        incoming: DataFrame,
        prefer_incoming: bool = True,
        copies: DataFrame | None = None,
    ):
        self._store = store
        self._table = table
        self._incoming = incoming
        self._copies = incoming if copies is None else copies
        self._upsert = partial(
            upsert,
            keys=table.keys,
            recency=table.recency,
            prefer_incoming=prefer_incoming,
        )
        self._arriving = table.partition_sizes(self._copies)
        self._sieve = KeyFilter(
            self._copies.select(*table.keys), sum(self._arriving.values())
        )
        self._keys_can_move = table.partition_by not in (None, *table.keys)

    def write(self) -> None:
        """Write the merge result. It takes effect when the store is published."""
        store = self._store
        table = self._table
        key_filter = self._sieve
        if table.patched:
            candidates_df = key_filter.passing(
                store.read(table, self._partitions_that_may_win())
            )
            merged_df = self._upsert(
                candidates_df, self._incoming.withColumn("_is_new", F.lit(True))
            )
            store.patch(table, merged_df.filter("_is_new").drop("_is_new"))
        else:
            partitions = self._arriving.keys() | self._partitions_holding_keys()
            existing_df = store.read(table, partitions)
            store.write(
                table,
                self._upsert(key_filter.passing(existing_df), self._incoming),
                partitions,
                key_filter.held_back(existing_df),
            )

    def is_large(self) -> bool:
        """Return whether the batch is so large relative to the table that broadcasting its keys saves little work."""
        row_count = sum(self._arriving.values())
        return (
            row_count >= LARGE_BATCH_ROWS
            and row_count >= LARGE_BATCH_SHARE * self._store.copies(self._table).count()
        )

    def rewrite(self) -> None:
        """Like ``write``, but rewrite the whole table in one shuffle, with no key filter and no patch."""
        self._store.write(
            self._table, self._upsert(self._store.read(self._table), self._incoming)
        )

    def changes(self, columns: Sequence[str]) -> DataFrame:
        """Return the values of ``columns`` that ``write`` will add or remove. Stale or unchanged rows yield none."""
        candidates_df = self._sieve.passing(
            self._store.read(
                self._table, None if self._keys_can_move else self._arriving
            )
        )
        return changed_rows(
            candidates_df.select(*columns),
            self._upsert(candidates_df, self._incoming).select(*columns),
        )

    def _partitions_that_may_win(self) -> Collection[date | None]:
        """Return the partitions whose rows may supersede incoming rows.

        If the table is partitioned by its leading recency column, partitions older than the whole batch are pruned.
        """
        if not self._keys_can_move:
            return self._arriving
        existing_partitions = self._store.partitions(self._table)
        if (
            self._table.recency[:1] != (self._table.partition_by,)
            or None in self._arriving
        ):
            return existing_partitions
        return {
            day
            for day in existing_partitions - {None}
            if day >= min(self._arriving, default=date.max)
        }

    def _partitions_holding_keys(self) -> set[date | None]:
        """Return the partitions that already contain incoming keys, if keys can move between partitions."""
        if not self._keys_can_move:
            return set()
        matched_df = self._sieve.passing(self._store.read(self._table))
        keys_df = self._copies.select(*self._table.keys)
        if not self._sieve.is_exact:
            # Drop the key filter's false positives so they do not trigger a partition rewrite.
            hash_col = key_hash(keys_df.schema)
            matched_df = matched_df.join(
                keys_df.select(hash_col.alias("_key")).distinct(),
                hash_col == F.col("_key"),
                "left_semi",
            )
        return set(self._table.partition_sizes(matched_df))


def merge_into(
    store: TableStore,
    table: Table,
    incoming: DataFrame,
    reduced: bool = False,
    copies: DataFrame | None = None,
) -> None:
    """Upsert rows by the table's keys, creating the table if it does not exist.

    Set ``reduced`` if rows are already unique per key, to skip deduplication on creation. See ``Merge`` for ``copies``.
    """
    if table in store:
        Merge(store, table, incoming, copies=copies).write()
    else:
        store.write(
            table,
            (
                incoming
                if reduced
                else latest_per_key(incoming, table.keys, table.recency)
            ),
        )
