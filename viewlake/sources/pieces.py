"""Incremental refresh of a derived table for selected keys, such as a few media-days or visitors.

A job filters its inputs with ``select``, applies its usual transformation, and passes the result
to ``replace``. Full and incremental refreshes therefore share the same code.
"""

from collections.abc import Collection, Sequence
from datetime import date
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlake.operators.sieve import KeyFilter
from viewlake.session import union_all
from viewlake.sources.scratch import materialize, scoped_scratch_folder
from viewlake.sources.tables import Table, TableStore


class RefreshScope(Protocol):
    """The subset of a derived table to recompute."""

    def select(self, df: DataFrame) -> DataFrame:
        """Filter any table to the rows in scope."""

    def replace(self, store: TableStore, table: Table, refreshed_df: DataFrame) -> None:
        """Replace the table's in-scope rows with ``refreshed_df``."""


class FullRefresh:
    """A refresh scope that covers the entire table."""

    def select(self, df: DataFrame) -> DataFrame:
        return df

    def replace(self, store: TableStore, table: Table, refreshed_df: DataFrame) -> None:
        store.write(table, refreshed_df)


def _is_one_of(column: str, days: Collection[date | None]) -> Column:
    # Use a SQL string because building hundreds of literals one by one is slow.
    date_literals = ", ".join(f"DATE '{day}'" for day in days if day) or "NULL"
    return F.expr(f"{column} IN ({date_literals})") | (
        F.col(column).isNull() & F.lit(None in days)
    )


class PartialRefresh:
    """A refresh scope limited to the keys in ``listed``, matched by column name.

    With very large key sets, false positives cause extra keys to be recomputed, which is harmless. If
    the derived table is partitioned, ``day`` must name the partition column. Only partitions for the
    listed days are then rewritten, and scans can skip other days using file statistics. A ``patched``
    table must be keyed by the columns of ``listed``. Only the refreshed rows are written to it, unless
    a stored key has no rows left, in which case the table is compacted to delete that key.
    """

    def __init__(self, listed: DataFrame, day: str | None = None):
        counts_by_day = dict(listed.groupBy(day or F.lit(None)).count().collect())
        self._sieve = KeyFilter(listed, sum(counts_by_day.values()))
        self._listed = listed
        self._days = list(counts_by_day)
        self._on_listed_day = _is_one_of(day, self._days) if day else F.lit(True)

    def select(self, df: DataFrame) -> DataFrame:
        return self._sieve.passing(df.filter(self._on_listed_day))

    def replace(self, store: TableStore, table: Table, refreshed_df: DataFrame) -> None:
        """Replace the in-scope rows, deleting keys missing from ``refreshed_df``. An empty scope is a no-op."""
        if self._days and table.patched:
            stored_df = self.select(store.copies(table))
            deleted_keys = self._emptied(
                table.keys, stored_df, store.patch(table, refreshed_df)
            )
            with scoped_scratch_folder(store.spark, "batch") as folder:
                deleted_keys = materialize(deleted_keys, "emptied", folder)
                if not deleted_keys.isEmpty():
                    store.compact(table, without=deleted_keys)
        elif self._days:
            retained_df = self._sieve.held_back(
                store.read(table, self._days), may_pass=self._on_listed_day
            )
            store.write(table, refreshed_df, replacing=self._days, carried=retained_df)

    def _emptied(
        self, keys: Sequence[str], stored_df: DataFrame, written_df: DataFrame
    ) -> DataFrame:
        """Return the listed keys that are in ``stored_df`` but not in ``written_df``.

        Avoids a join: keys compress so well that Spark would underestimate their size and broadcast millions.
        """
        sources = {
            "_listed": self._listed,
            "_stored": stored_df,
            "_written": written_df,
        }
        flagged_df = union_all(
            [df.select(*keys, F.lit(True).alias(flag)) for flag, df in sources.items()]
        )
        is_deleted = (
            (F.count("_listed") > 0)
            & (F.count("_stored") > 0)
            & (F.count("_written") == 0)
        )
        return (
            flagged_df.groupBy(*keys)
            .agg(is_deleted.alias("_is_emptied"))
            .filter("_is_emptied")
            .select(*keys)
        )
