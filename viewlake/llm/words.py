"""Vectorized word tokenization for a chunk of texts."""

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from viewlake.llm.chunks import sizes_to_offsets

# Maps a buffer to a boolean mask of the bytes that belong to a character class.
ByteMatcher = Callable[[bytes], np.ndarray]


def byte_class(pattern: bytes) -> ByteMatcher:
    """Build a ``ByteMatcher`` from a single-byte regular expression."""
    table = bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))
    return lambda data: np.frombuffer(data.translate(table), bool)


not_space = byte_class(rb"[^\x20\x09-\x0D]")


def as_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets that delimit each text."""
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(texts)], texts), "")
    return joined[0].as_buffer().to_pybytes(), sizes_to_offsets(
        pc.binary_length(texts).to_numpy()
    )


def slice_strings(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Return the strings between consecutive offsets of a buffer, without copying it."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


class Words:
    """The words (maximal runs of word bytes) in a chunk of texts, indexed consecutively across the chunk.

    ``data`` holds the newline-terminated texts, and text t begins at ``offsets[t]``. Word w is
    ``data[starts[w]:ends[w]]``, and text t has ``counts[t]`` words starting at index ``bounds[t]``.
    """

    def __init__(self, texts: pa.Array, is_word_byte: ByteMatcher = not_space):
        self.data, self.offsets = as_buffer(
            pc.binary_join_element_wise(texts, "", "\n")
        )
        boundaries = np.flatnonzero(np.diff(is_word_byte(self.data), prepend=False))
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)
        self._words_and_gaps = slice_strings(
            self.data, np.append(boundaries, len(self.data))
        )

    def __len__(self) -> int:
        return len(self.starts)

    def strings(self) -> pa.Array:
        return self._words_and_gaps.take(2 * np.arange(len(self)))

    def gaps_after(self, word_indices: np.ndarray) -> pa.Array:
        """Return the separator between each given word and the next one."""
        return self._words_and_gaps.take(2 * word_indices + 1)

    def coded(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct words and each word's dictionary index."""
        encoded = self.strings().dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def runs(self, starts: np.ndarray, stops: np.ndarray) -> Iterator[bytes]:
        """Yield the words in each [start, stop) index range, joined by single spaces."""
        joined, offsets = as_buffer(
            pc.binary_join_element_wise(self.strings(), "", " ")
        )
        return (
            joined[start:end]
            for start, end in zip(
                memoryview(offsets[starts]), memoryview(offsets[stops] - 1)
            )
        )
