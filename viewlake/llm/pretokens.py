"""Pre-tokenization for byte-level BPE. Merges never cross pre-token boundaries."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer, decoders

from viewlake.llm.words import as_buffer, byte_class, slice_strings, not_space

# Supported split patterns: the byte-level default, and the one used by tokenizers that drop whitespace.
_KEEP_SPACE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_DROP_SPACE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}

# From the combining marks (U+0300) onward, behavior varies across Unicode versions and normalizers.
_NON_LATIN = r"[^\x00-\x{2FF}]"
# Fast path: most words are already a single pre-token and need no splitting or normalization.
_PLAIN_WORD = "^ ?[a-zß-öø-ÿ]+$"
_is_small_letter = byte_class(rb"[a-z]")
_is_stop_or_comma = byte_class(rb"[.,]")
# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_MULTIBYTE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xC2]


def _component_steps(component: dict | None, steps_key: str) -> list[dict]:
    return [] if component is None else component.get(steps_key, [component])


def _split_pattern(config: dict) -> str:
    """Validate the tokenizer config and return its split pattern.

    Only configs whose pre-tokens never extend from a word into the following whitespace are supported.
    """
    supported_normalizers = [{"type": "NFC"}, {"type": "Lowercase"}]
    match _component_steps(config["pre_tokenizer"], "pretokenizers"):
        case [{"type": "ByteLevel", "add_prefix_space": False} as step] if step.get(
            "use_regex", True
        ):
            pattern = _KEEP_SPACE_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if (
            pattern == _DROP_SPACE_PATTERN
        ):
            supported_normalizers.append(_COLLAPSE_WHITESPACE)
        case _:
            raise ValueError("the tokenizer's pre-tokenizer is not supported")
    if any(
        step not in supported_normalizers
        for step in _component_steps(config["normalizer"], "normalizers")
    ):
        raise ValueError("the tokenizer's normalizer is not supported")
    return pattern


def _word_ends(data: bytes) -> np.ndarray:
    """Return byte offsets that no pre-token crosses: before the whitespace, period or comma that ends a word."""
    byte_values = np.frombuffer(data, np.uint8)
    in_word = not_space(data)
    before_punctuation = _is_small_letter(data)[:-1] & _is_stop_or_comma(data)[1:]
    ends = np.flatnonzero((in_word[:-1] & ~in_word[1:]) | before_punctuation) + 1
    may_be_space = (byte_values[ends - 1] >= 0x80) & np.isin(
        byte_values[ends - 2], _MULTIBYTE_SPACE_BYTES
    )
    return ends[~may_be_space]


def gather_lists(
    lists: pa.ListArray, indices: np.ndarray, bounds: np.ndarray
) -> pa.ListArray:
    """Take the lists at ``indices`` and concatenate them within each group delimited by ``bounds``."""
    gathered = lists.take(indices)
    return pa.ListArray.from_arrays(gathered.offsets.take(bounds), gathered.values)


class Pretokenizer:
    """Normalizes and splits text according to a tokenizer config, once per distinct word in a chunk.

    Latin text is split here. Other scripts go through the tokenizers library's own normalizer and
    pre-tokenizer, so that the result does not depend on this interpreter's Unicode tables.
    """

    def __init__(self, config: dict, tokenizer: Tokenizer):
        self._pattern = regex.compile(_split_pattern(config))
        self._lowers = {"type": "Lowercase"} in _component_steps(
            config["normalizer"], "normalizers"
        )
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._specials = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._around_specials = regex.compile(
            f"({'|'.join(map(regex.escape, self._specials)) or '(?!)'})"
        )

    def _split_any(self, word: str) -> list[str]:
        pretokens, decoder = [], decoders.ByteLevel()
        for index, part in enumerate(self._around_specials.split(word)):
            if index % 2:
                pretokens.append(part)
            else:
                normalized = (
                    self._normalizer.normalize_str(part) if self._normalizer else part
                )
                pretokens += [
                    decoder.decode([piece])
                    for piece, _ in self._splitter.pre_tokenize_str(normalized)
                ]
        return pretokens

    def _split_each(self, words: pa.Array) -> list[list[str]]:
        needs_fallback = pc.match_substring_regex(words, _NON_LATIN)
        for special_token in self._specials:
            needs_fallback = pc.or_(
                needs_fallback, pc.match_substring(words, special_token)
            )
        strings = words.to_numpy(zero_copy_only=False)
        splits = list(
            map(
                self._pattern.findall,
                map(str.lower, strings) if self._lowers else strings,
            )
        )
        for index in np.flatnonzero(needs_fallback):
            splits[index] = self._split_any(strings[index])
        return splits

    def _split_all(self, words: pa.Array) -> pa.ListArray:
        is_plain = np.asarray(pc.match_substring_regex(words, _PLAIN_WORD))
        plain = words.filter(is_plain)
        if self._pattern.pattern == _DROP_SPACE_PATTERN:
            plain = pc.ascii_ltrim_whitespace(plain)
        other_splits = pa.array(
            self._split_each(words.filter(~is_plain)), pa.list_(pa.string())
        )
        splits = pa.concat_arrays(
            [pa.ListArray.from_arrays(np.arange(len(plain) + 1), plain), other_splits]
        )
        return splits.take(
            np.where(is_plain, np.cumsum(is_plain), len(plain) + np.cumsum(~is_plain))
            - 1
        )

    def split(self, texts: pa.Array) -> tuple[pa.Array, pa.ListArray]:
        """Return the chunk's distinct pre-tokens, and each text as a list of indices into them.

        Each special token in a text becomes a separate pre-token.
        """
        data, offsets = as_buffer(texts)
        split_offsets = np.sort(
            np.concatenate([_word_ends(data), offsets]), kind="stable"
        )
        words = slice_strings(data, split_offsets).dictionary_encode()
        splits = self._split_all(words.dictionary)
        pretokens = splits.values.dictionary_encode()
        ids_by_word = pa.ListArray.from_arrays(splits.offsets, pretokens.indices)
        return pretokens.dictionary, gather_lists(
            ids_by_word, words.indices, np.searchsorted(split_offsets, offsets)
        )
