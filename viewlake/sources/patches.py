"""Merge-on-read filtering of rows superseded by later patches.

Base rows are layer 0 and each patch adds a higher layer. A row is current unless a higher layer
contains its key. The check needs only the keys, so column pruning and predicate pushdown still apply.
"""

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlake.operators.joins import MAX_BROADCAST_BYTES
from viewlake.operators.sieve import KeyFilter

LAYER = "_layer"


class PatchKeys:
    """The keys in a set of patches. Small key sets are broadcast; larger ones pre-filter the rows to shuffle."""

    def __init__(self, keys: DataFrame, count: int, broadcast_bytes: int):
        """``keys`` holds the key columns and ``LAYER``; ``count`` and ``broadcast_bytes`` are write-time statistics."""
        self.sieve = KeyFilter(keys.drop(LAYER), count)
        self.are_few = self.sieve.is_exact and broadcast_bytes <= MAX_BROADCAST_BYTES
        self._keys = keys.toDF(*(f"_patch_{name}" for name in keys.columns))
        key_conditions = [
            F.col(name).eqNullSafe(F.col(f"_patch_{name}"))
            for name in keys.columns
            if name != LAYER
        ]
        self._replaces = reduce(
            operator.and_, key_conditions, F.col(LAYER) < F.col(f"_patch_{LAYER}")
        )

    def current(self, df: DataFrame) -> DataFrame:
        """Return the rows not superseded by a higher layer."""
        if self.are_few:
            return df.join(F.broadcast(self._keys), self._replaces, "left_anti")
        return self.sieve.held_back(df).union(self.standing(self.sieve.passing(df)))

    def standing(self, df: DataFrame) -> DataFrame:
        """Return the current rows using a shuffle anti-join, for candidates the key filter cannot rule out."""
        return df.join(self._keys, self._replaces, "left_anti")

    def superseded(self, df: DataFrame) -> DataFrame:
        """Return the rows superseded by a higher layer."""
        return self.sieve.passing(df).join(self._keys, self._replaces, "left_semi")
