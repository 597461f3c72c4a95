"""Filter a table by a large set of keys without shuffling the table."""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlake.operators.joins import key_hash

# Maximum number of rows a KeyFilter broadcasts, about 100 MB in memory. Increase it for very large batches.
SIZE_SETTING = "spark.viewlake.sieveSize"
DEFAULT_SIZE = 2**21

_WORD_BITS, _MAX_PROBES = 64, 6
# Above this many keys per word, the false positive rate starts to exceed 1%.
_KEYS_PER_WORD = 5


def _bloom_mask(hashed_key: Column, keys_per_word: float) -> Column:
    """Build a key's single-word Bloom filter bitmask from the high bits of its hash."""
    num_probes = min(math.ceil(math.log(2) * _WORD_BITS / keys_per_word), _MAX_PROBES)
    bit_positions = [
        F.shiftrightunsigned(hashed_key, 58 - 6 * probe) % _WORD_BITS
        for probe in range(num_probes)
    ]
    one = F.lit(1).cast("long")
    return reduce(
        Column.bitwiseOR,
        [F.call_function("shiftleft", one, pos.cast("int")) for pos in bit_positions],
    )


class KeyFilter:
    """Splits a table into rows that may match the given keys and rows that definitely do not.

    Up to the ``SIZE_SETTING`` limit, keys are broadcast as hashes and false positives are negligible.
    Larger key sets use a Bloom filter with that many 64-bit words, whose false positive rate is
    under 1% at five keys per word and about 30% at 25. In both cases the broadcast size is
    bounded, equal keys always get the same result, and null is treated as a regular key.
    """

    def __init__(self, keys: DataFrame, key_count: int):
        """Build the filter. All columns of ``keys`` form the key, and ``key_count`` is its row count."""
        size = int(keys.sparkSession.conf.get(SIZE_SETTING, str(DEFAULT_SIZE)))
        self.is_exact = key_count <= size
        self.is_overfull = key_count > _KEYS_PER_WORD * size
        hashed_key = key_hash(keys.schema)
        if self.is_exact:
            self._words = keys.select(hashed_key.alias("_word"))
            self._passes = hashed_key == F.col("_word")
        else:
            word_index = F.pmod(hashed_key, F.lit(size))
            mask = _bloom_mask(hashed_key, key_count / size)
            self._words = keys.groupBy(word_index.alias("_word")).agg(
                F.bit_or(mask).alias("_bits")
            )
            self._passes = (word_index == F.col("_word")) & (
                F.col("_bits").bitwiseAND(mask) == mask
            )

    def passing(self, df: DataFrame) -> DataFrame:
        """Return all rows that match a key, possibly with false positives."""
        return df.join(F.broadcast(self._words), self._passes, "left_semi")

    def held_back(self, df: DataFrame, may_pass: Column | bool = True) -> DataFrame:
        """Return the rows rejected by the filter, plus those that fail the additional ``may_pass`` condition."""
        return df.join(F.broadcast(self._words), self._passes & may_pass, "left_anti")
