"""A suffix array over one shard of training text, with vectorized binary search."""

import numpy as np

from viewlake.llm.chunks import sizes_to_offsets, batch_slices, concat_ranges

# Maximum number of occurrences processed per batch.
_OCCURRENCES_PER_BATCH = 2**20


def sorted_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Return the start position of every suffix, in lexicographic order. The last symbol must be unique.

    Suffixes are first sorted by as many symbols as fit in one int64 key. Ties are then resolved by
    prefix doubling, reusing the ranks from the previous round.
    """
    size = len(symbols)
    bits_per_symbol = int(symbols.max()).bit_length() or 1
    depth = min(63 // bits_per_symbol, size)
    keys = np.zeros(size, np.int64)
    for offset in range(depth):
        keys <<= bits_per_symbol
        keys[: size - offset] |= symbols[offset:]

    order = np.arange(size)
    ranks = np.empty(size, np.int64)
    tied = np.arange(size)
    while len(tied):
        by_key = np.argsort(keys)
        order[tied] = suffixes = order[tied][by_key]
        is_group_start = np.diff(keys[by_key], prepend=-1) != 0
        ranks[suffixes] = np.maximum.accumulate(tied * is_group_start)
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        keys = ranks[order[tied]] * size + ranks[order[tied] + depth]
        depth *= 2
    return order


class SuffixArray:
    """A suffix array over non-negative integer symbols, where each document ends with a unique sentinel."""

    def __init__(self, symbols: np.ndarray):
        self._symbols = symbols
        self._order = sorted_suffixes(symbols)
        self._first_with_symbol = sizes_to_offsets(np.bincount(symbols))

    def _bisect(
        self, low: np.ndarray, high: np.ndarray, depth: int, targets: np.ndarray
    ) -> np.ndarray:
        """Return the lower bound in each range: the first suffix whose symbol at ``depth`` is at least the target."""
        low, high = low.copy(), high.copy()
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            is_below = self._symbols[self._order[middle] + depth] < targets[active]
            low[active[is_below]] = middle[is_below] + 1
            high[active[~is_below]] = middle[~is_below]
        return low

    def _search(
        self, query: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the range of suffixes that begin with each ``query[start:start + length]``."""
        low = self._first_with_symbol[query[starts]]
        high = self._first_with_symbol[query[starts] + 1]
        for depth in range(1, lengths.max(initial=0)):
            active = np.flatnonzero((low < high) & (depth < lengths))
            targets = query[starts[active] + depth]
            low[active] = self._bisect(low[active], high[active], depth, targets)
            high[active] = self._bisect(low[active], high[active], depth, targets + 1)
        return low, high

    def longest_matches(
        self, query: np.ndarray, min_lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (shard start, query start, length) for all maximal exact matches, sorted by shard start.

        Each query suffix is looked up by its first ``min_lengths`` symbols; a length of 0 skips it. The
        query uses -1 for symbols missing from the shard and to terminate each item. When consecutive
        suffixes match at consecutive shard positions, the first and last of them delimit a single match.
        """
        starts = np.flatnonzero((min_lengths > 0) & (query >= 0))
        low, high = self._search(query, starts, min_lengths[starts])
        first_hits = [np.empty((2, 0), np.int64)]
        last_hits = [np.empty((2, 0), np.int64)]
        for batch in batch_slices(high - low, _OCCURRENCES_PER_BATCH, len(starts)):
            counts = high[batch] - low[batch]
            shard_pos, query_pos = pairs = np.stack(
                [
                    self._order[concat_ranges(low[batch], counts)],
                    np.repeat(starts[batch], counts),
                ]
            )
            first_hits.append(
                pairs[:, self._symbols[shard_pos - 1] != query[query_pos - 1]]
            )
            last_hits.append(
                pairs[
                    :,
                    self._symbols[shard_pos + min_lengths[query_pos]]
                    != query[query_pos + min_lengths[query_pos]],
                ]
            )

        (shard_pos, query_pos), (_, last_pos) = (
            pairs[:, np.lexsort((pairs[1], pairs[0] - pairs[1]))]
            for pairs in (np.hstack(first_hits), np.hstack(last_hits))
        )
        by_start = np.argsort(shard_pos, kind="stable")
        return (
            shard_pos[by_start],
            query_pos[by_start],
            (last_pos + min_lengths[last_pos] - query_pos)[by_start],
        )
