"""Compact binary encoding for storing arrays of numbers or word hashes in a single row."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_COLUMNS = "codes binary, low_bytes binary, other_words binary"
MAX_CODED_WORDS = 2**19

# Codes below _SHORT_CODES are word ranks. Each higher code covers 256 ranks; _NO_CODE marks an unencoded word.
_SHORT_CODES, _NO_CODE = 2**16 - 2**11, 2**16 - 1


def pack_values(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each slice of ``values`` between consecutive offsets into one binary value."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def unpack_values(column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Unpack a binary column into a flat array, in row order."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def word_counts(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Return the number of words packed in each row's ``WORD_COLUMNS``."""
    return pc.binary_length(batch["codes"]).to_numpy() // 2


class WordCodec:
    """Lossless dictionary codec for 64-bit word hashes. Frequent words take two or three bytes, others ten."""

    def __init__(self, vocabulary: np.ndarray):
        """``vocabulary`` holds the most frequent word hashes in descending order of frequency. It may be empty."""
        self._names = np.append(vocabulary[:MAX_CODED_WORDS], 0)
        self._ranks = np.zeros(2 ** (4 * (len(self._names) - 1)).bit_length(), np.int32)
        # On a slot collision, only the most frequent word gets a code.
        slots, first_indices = np.unique(
            self._names & (len(self._ranks) - 1), return_index=True
        )
        self._ranks[slots] = first_indices

    def ranks(self, word_hashes: np.ndarray) -> np.ndarray:
        """Return each word's frequency rank, or -1 if it has no code."""
        ranks = self._ranks[word_hashes & (len(self._ranks) - 1)]
        return np.where(self._names.take(ranks) == word_hashes, ranks, -1)

    def pack(self, word_hashes: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        """Encode the words between consecutive offsets as ``WORD_COLUMNS``. ``codes`` uses two bytes per word."""
        ranks = self.ranks(word_hashes)
        long_indices = np.flatnonzero(ranks >= _SHORT_CODES)
        literal_indices = np.flatnonzero(ranks < 0)
        codes = ranks.astype(np.uint16)
        codes[long_indices], codes[literal_indices] = (
            _SHORT_CODES + (ranks[long_indices] - _SHORT_CODES) // 256,
            _NO_CODE,
        )
        return [
            pack_values(codes, offsets),
            pack_values(
                ranks[long_indices].astype(np.uint8),
                np.searchsorted(long_indices, offsets),
            ),
            pack_values(
                word_hashes[literal_indices], np.searchsorted(literal_indices, offsets)
            ),
        ]

    def unpack(self, batch: pa.Table | pa.RecordBatch) -> np.ndarray:
        """Decode a batch into a flat array of word hashes, in row order."""
        ranks = unpack_values(batch["codes"], np.uint16).astype(np.int32)
        literal_indices = np.flatnonzero(ranks == _NO_CODE)
        ranks[literal_indices] = 0
        long_indices = np.flatnonzero(ranks >= _SHORT_CODES)
        ranks[long_indices] = (
            _SHORT_CODES
            + (ranks[long_indices] - _SHORT_CODES) * 256
            + unpack_values(batch["low_bytes"], np.uint8)
        )
        word_hashes = self._names.take(ranks)
        word_hashes[literal_indices] = unpack_values(batch["other_words"], np.int64)
        return word_hashes
