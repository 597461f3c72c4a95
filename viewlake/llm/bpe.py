"""Byte-pair encoding and decoding that matches the output of the tokenizers library."""

import json
import os
import re
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from viewlake.llm.chunks import (
    SMALL_CHUNK_BYTES,
    sizes_to_offsets,
    map_texts,
    batch_slices,
)
from viewlake.llm.pretokens import Pretokenizer, gather_lists

DEFAULT_TOKENIZER = "word_bpe_49k.json"

# Per-task pre-token cache limits: maximum entries retained between chunks, and maximum pre-token length.
_REMEMBERED, _REMEMBERED_LENGTH = 2**19, 64
# Sentinel for a symbol that was merged into its left neighbour, and for the ends of the list.
_NO_TOKEN = -1
# Each heap entry is a packed integer: merge rank in the high bits, left symbol position in the low bits.
_POSITION_BITS, _POSITION_MASK = 32, 2**32 - 1


def _byte_characters() -> list[str]:
    """Return the byte-to-character mapping: visible characters map to themselves, the rest to U+0100 onwards."""
    substitutes = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    ]


def _check_supported(config: dict) -> None:
    model = config["model"]
    decoder = config["decoder"]
    unsupported = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    unsupported += [
        token[name]
        for token in config["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip")
    ]
    unsupported += [
        token["normalized"] and config["normalizer"] for token in config["added_tokens"]
    ]
    unsupported += [
        not re.fullmatch(r"[<\[][^\s.,]+", token["content"])
        for token in config["added_tokens"]
    ]
    if (
        model["type"] != "BPE"
        or any(unsupported)
        or (decoder and decoder["type"] != "ByteLevel")
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")


class BytePairCodec:
    """Byte-level BPE encoder and decoder with an optional end-of-word suffix."""

    def __init__(self, config_json: str):
        config = json.loads(config_json)
        _check_supported(config)
        self.pretokenizer = Pretokenizer(config, Tokenizer.from_str(config_json))
        model = config["model"]
        byte_chars = _byte_characters()
        vocab = model["vocab"]
        self._specials = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._inner_bytes = [vocab[char] for char in byte_chars]
        self._final_bytes = [
            vocab[char + (model.get("end_of_word_suffix") or "")] for char in byte_chars
        ]

        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        id_to_token = {
            token_id: token for token, token_id in (vocab | self._specials).items()
        }
        # Indexed by left symbol, then right. The extra empty entry at the end handles _NO_TOKEN (index -1).
        self._ranks = [{} for _ in range(max(id_to_token) + 2)]
        for rank, (left, right, _) in enumerate(self._merges):
            self._ranks[left][right] = rank << _POSITION_BITS

        self._restores_bytes = config["decoder"] is not None
        if self._restores_bytes:
            char_to_byte = {char: byte for byte, char in enumerate(byte_chars)}
            id_to_token |= {
                token_id: bytes(map(char_to_byte.get, token))
                for token, token_id in vocab.items()
            }
        self._pieces = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)],
            pa.binary(),
        )
        self._remembered: dict[str, bytes] = {}

    @classmethod
    def load(cls, path: str | None = None) -> "BytePairCodec":
        """Load a tokenizer JSON file, defaulting to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``."""
        return cls(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
            ).read_text(encoding="utf-8")
        )

    def merge(self, pretoken: str) -> list[int]:
        """Apply BPE merges to a pre-token and return its token ids, in O(n log n) for n bytes.

        The bytes form a doubly linked list, and a min-heap orders candidate merges by rank and
        position. Stale entries, whose symbols have changed since they were pushed, are skipped.
        """
        if pretoken in self._specials:
            return [self._specials[pretoken]]
        raw = pretoken.encode()
        ranks = self._ranks
        merges = self._merges
        byte_to_id = self._inner_bytes
        size = len(raw)
        symbols = [byte_to_id[byte] for byte in raw]
        symbols[-1:] = self._final_bytes[raw[-1]], _NO_TOKEN
        prev_links = list(range(-1, size))
        next_links = list(range(1, size + 1))
        heap = [
            rank | i
            for i in range(size - 1)
            if (rank := ranks[symbols[i]].get(symbols[i + 1])) is not None
        ]
        heapify(heap)
        while heap:
            entry = heappop(heap)
            pos = entry & _POSITION_MASK
            left, right, merged = merges[entry >> _POSITION_BITS]
            if symbols[pos] != left or symbols[right_pos := next_links[pos]] != right:
                continue
            symbols[pos], symbols[right_pos] = merged, _NO_TOKEN
            prev_pos = prev_links[pos]
            next_pos = next_links[right_pos]
            next_links[pos], prev_links[next_pos] = next_pos, pos
            if (rank := ranks[symbols[prev_pos]].get(merged)) is not None:
                heappush(heap, rank | prev_pos)
            if (rank := ranks[merged].get(symbols[next_pos])) is not None:
                heappush(heap, rank | pos)
        return [symbol for symbol in symbols if symbol != _NO_TOKEN]

    def _packed_ids(self, pretoken: str) -> bytes:
        packed = array("i", self.merge(pretoken)).tobytes()
        if len(pretoken) <= _REMEMBERED_LENGTH:
            self._remembered[pretoken] = packed
        return packed

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text in a chunk."""
        if len(self._remembered) > _REMEMBERED:
            self._remembered = dict(islice(self._remembered.items(), _REMEMBERED // 2))
        pretokens, indices = self.pretokenizer.split(texts)
        get_cached = self._remembered.get
        packed = [
            get_cached(token) or self._packed_ids(token)
            for token in pretokens.to_numpy(zero_copy_only=False)
        ]
        ids = np.frombuffer(b"".join(packed), np.int32)
        ids_by_pretoken = pa.ListArray.from_arrays(
            sizes_to_offsets(list(map(len, packed))) // ids.itemsize, ids
        )
        return gather_lists(ids_by_pretoken, indices.values, indices.offsets)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text, skipping null and unknown ids.

        With a byte-level decoder, tokens are mapped to bytes and concatenated. Otherwise they are joined by spaces.
        """
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._pieces.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._pieces)))
        )
        offsets = sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        if tokens.null_count:
            offsets = sizes_to_offsets(np.asarray(tokens.is_valid()))[offsets]
            tokens = tokens.drop_null()
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens),
            b"" if self._restores_bytes else b" ",
        )
        if self._restores_bytes:
            return pa.array(
                [raw.decode(errors="replace") for raw in joined.to_pylist()],
                pa.string(),
            )
        return joined.cast(pa.string())


def encode(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Tokenize every row without a shuffle, returning (doc_id, ids, n_tokens).

    No special tokens, padding or truncation are applied; special tokens already in the text map to
    their ids. Null or empty text produces no ids. Rows are encoded independently, even with null or
    duplicate document ids. Other columns are ignored, and empty input produces an empty result.
    """
    encoded = docs.select(
        "doc_id",
        map_texts(
            lambda texts: [codec.encode(texts)], "ids array<int>", SMALL_CHUNK_BYTES
        ),
    )
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


def decode(encoded: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode each (doc_id, ids) row to (doc_id, decoded). A null list decodes to an empty string."""

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            sizes = ids.value_lengths().fill_null(0).to_numpy()
            yield from (
                codec.decode(ids[chunk_slice])
                for chunk_slice in batch_slices(sizes, SMALL_CHUNK_BYTES // 4)
            )

    return encoded.select(
        "doc_id", F.arrow_udf(decode_batches, "string")("ids").alias("decoded")
    )


def round_trip(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Encode and decode in one pass, returning (doc_id, ids, decoded) to check for lossy tokenization."""

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        ids = codec.encode(texts)
        return [ids, codec.decode(ids)]

    return docs.select(
        "doc_id",
        map_texts(
            encode_and_decode, "ids array<int>, decoded string", SMALL_CHUNK_BYTES
        ),
    )
