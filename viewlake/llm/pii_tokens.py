"""Tokenize a chunk of texts and build the feature graph for the PII tagger.

A token becomes a node if it is *marked* (contains an uppercase letter, a digit or ``@``), follows a cue
such as "my name is" (whatever its shape or script), or case-insensitively matches such a token in the
same text. All other tokens are fixed as non-PII and affect neighbouring nodes only through features.
"""

import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from viewlake.llm.chunks import group_indices, lookup_indices, concat_ranges
from viewlake.llm.pii_examples import CUES
from viewlake.llm.skip_chain import Graph
from viewlake.llm.words import Words, byte_class

_CONNECTORS = r"[._@+%-]"
_is_connector = byte_class(_CONNECTORS.encode())
_is_alphanumeric = byte_class(rb"[A-Za-z0-9\x80-\xFF]")
_is_continuation_byte = byte_class(rb"[\x80-\xBF]")
# UTF-8 byte sequences for Latin-1 symbols, general punctuation and CJK punctuation.
_MULTIBYTE_PUNCTUATION = re.compile(
    rb"\xC2[\x80-\xBF]|\xE2[\x80\x81].|\xE3\x80.", re.DOTALL
)
# Separators allowed between the tokens of a single name or number.
_JOINING_GAP = r"^[ ()-]{1,3}$"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _token_mask(data: bytes) -> np.ndarray:
    """Return a mask of token bytes: alphanumerics and any connector between two alphanumerics."""
    is_alnum = _is_alphanumeric(
        _MULTIBYTE_PUNCTUATION.sub(lambda match: b" " * len(match[0]), data)
    )
    return is_alnum | (
        _is_connector(data) & np.roll(is_alnum, 1) & np.roll(is_alnum, -1)
    )


def _hash_strings(strings: pa.Array) -> np.ndarray:
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(strings))


def _combine_hashes(parts: Iterable[np.ndarray], seed: int) -> np.ndarray:
    hashes = np.uint64(seed)
    for part in parts:
        hashes = (
            hashes ^ hashes >> np.uint64(29) ^ part.astype(np.uint64) << np.uint64(8)
        ) * _HASH_MULTIPLIER
    return hashes


def _token_shapes(
    tokens: pa.Array, is_marked: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's coarse shape (character classes) and fine shape (classes plus length bucket).

    Unmarked tokens all have shape 0, so weights learned on lowercase text generalize to caseless scripts.
    """
    char_patterns = [r"^\p{Lu}", r".\p{Lu}", r"\p{Ll}", "[0-9]", "@", r"\.", "-"]
    coarse = sum(
        np.asarray(pc.match_substring_regex(tokens, pattern)) * 2**bit
        for bit, pattern in enumerate(char_patterns)
    )
    lengths = pc.utf8_length(tokens).to_numpy()
    fine = coarse + 2 ** len(char_patterns) * np.searchsorted(
        [1, 2, 3, 4, 6, 9, 13, 19], lengths
    )
    return coarse * is_marked, fine * is_marked


class Tokens:
    """A chunk's graph nodes, with their text indices (``texts``) and code point ``starts`` and ``ends``.

    Positions are relative to the chunk, in which text t starts at ``offsets[t]``.
    """

    def __init__(self, texts: pa.Array):
        self._words = words = Words(texts, _token_mask)
        self._terms, self._uses = words.coded()
        self._lowered = pc.utf8_lower(self._terms)
        self._is_marked = np.asarray(
            pc.match_substring_regex(self._terms, r"[\p{Lu}0-9@]")
        )
        is_marked = self._is_marked[self._uses]
        text_indices = group_indices(words.counts)
        mention_keys = (
            text_indices << 32
            | self._lowered.dictionary_encode().indices.to_numpy()[self._uses]
        )
        is_cued = self._follows_cue(text_indices)
        candidate_ids = lookup_indices(
            pa.array(mention_keys[is_marked | is_cued]), mention_keys
        )
        self._nodes = nodes = np.flatnonzero(candidate_ids >= 0)
        self.texts = text_indices[nodes]
        self._is_cued = is_cued[nodes]
        # Whether each node's word also appears in lowercase in the same text, which is rare for names.
        self._also_in_lower_case = np.isin(
            candidate_ids[nodes], candidate_ids[nodes[~is_marked[nodes]]], kind="table"
        )

        continuation_offsets = np.flatnonzero(_is_continuation_byte(words.data))
        byte_offsets = words.starts[nodes], words.ends[nodes], words.offsets
        self.starts, self.ends, self.offsets = (
            offsets - np.searchsorted(continuation_offsets, offsets)
            for offsets in byte_offsets
        )

        left_nodes = np.flatnonzero(
            (np.diff(nodes) == 1) & is_marked[nodes[:-1]] & is_marked[nodes[1:]]
        )
        gaps = words.gaps_after(nodes[left_nodes])
        is_joined = np.asarray(pc.match_substring_regex(gaps, _JOINING_GAP)) & (
            np.diff(self._uses[nodes])[left_nodes] != 0
        )
        self.joined_to_next = left_nodes[is_joined]
        self._parted_from_next = left_nodes[
            ~is_joined & ~np.asarray(pc.match_substring(gaps, "\n"))
        ]

    def labels_of(self, spans: np.ndarray, whole_tokens: bool = False) -> np.ndarray:
        """Label each node by the (start, end, label) span overlapping it (containing it if ``whole_tokens``), else 0."""
        starts, ends, span_labels = spans.T
        if whole_tokens:
            start_nodes = np.searchsorted(self.starts, starts)
            stop_nodes = np.searchsorted(self.ends, ends, "right")
        else:
            start_nodes = np.searchsorted(self.ends, starts, "right")
            stop_nodes = np.searchsorted(self.starts, ends)
        sizes = np.maximum(stop_nodes - start_nodes, 0)
        labels = np.zeros(len(self.starts), np.int64)
        labels[concat_ranges(start_nodes, sizes)] = np.repeat(span_labels, sizes)
        return labels

    def sign_before(self, distance: int = 1) -> np.ndarray:
        """Return the byte ``distance`` positions before each node, or 0 if it is alphanumeric."""
        return self._signs(self._words.starts[self._nodes] - distance)

    def _signs(self, byte_offsets: np.ndarray) -> np.ndarray:
        byte_values = np.frombuffer(self._words.data, np.uint8)[byte_offsets]
        return byte_values * ~_is_alphanumeric(byte_values.tobytes())

    def _neighbours(self, term_values: np.ndarray, distance: int) -> np.ndarray:
        """Return the value of the term ``distance`` tokens from each node, or 0 if outside the node's text."""
        token_indices = self._nodes + distance
        bounds = self._words.bounds
        in_bounds = (bounds[self.texts] <= token_indices) & (
            token_indices < bounds[self.texts + 1]
        )
        return term_values[self._uses[token_indices * in_bounds]] * in_bounds

    def _follows_cue(self, text_indices: np.ndarray) -> np.ndarray:
        """Return a mask of tokens that immediately follow a cue phrase in the same text."""
        cue_words = sorted({word for cue in CUES for word in cue})
        codes = lookup_indices(pa.array(cue_words), self._lowered)[self._uses]
        candidate_starts = np.flatnonzero(codes >= 0)
        is_cued = np.zeros(len(codes), bool)
        for cue in CUES:
            starts = candidate_starts[
                candidate_starts + len(cue)
                < self._words.bounds[text_indices[candidate_starts] + 1]
            ]
            for distance, word in enumerate(cue):
                starts = starts[codes[starts + distance] == cue_words.index(word)]
            is_cued[starts + len(cue)] = True
        return is_cued

    def _repeats(
        self, term_ids: np.ndarray, node_to_term: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return pairs of consecutive mentions within each text, and the first mention for each node.

        Tokens are mentions of the same entity if they match ignoring case and connectors.
        """
        normalized_terms = pc.replace_substring_regex(
            self._lowered.take(term_ids), _CONNECTORS, ""
        )
        mention_keys = (
            self.texts << 32
            | normalized_terms.dictionary_encode().indices.to_numpy()[node_to_term]
        )
        order = np.argsort(mention_keys, kind="stable")
        pairs = np.stack([order[:-1], order[1:]])[:, np.diff(mention_keys[order]) == 0]
        is_nonadjacent = self._nodes[pairs[1]] - self._nodes[pairs[0]] > 1
        return (
            pairs[:, is_nonadjacent],
            order[np.searchsorted(mention_keys[order], mention_keys)],
        )

    def graph(self, pattern_spans: np.ndarray) -> Graph:
        """Build the CRF graph: node features, two chain edge types, and skip edges for exact and normalized matches.

        Only consecutive mentions are linked, which keeps the graph sparse. To compensate, all mentions
        share the context features of the first, where an entity is usually introduced.
        """
        term_ids, node_to_term = np.unique(self._uses[self._nodes], return_inverse=True)
        coarse_shapes = np.zeros(len(self._terms), np.int64)
        coarse_shapes[term_ids], fine_shapes = _token_shapes(
            self._terms.take(term_ids), self._is_marked[term_ids]
        )
        shape, prev_shape, next_shape = (
            self._neighbours(coarse_shapes, distance) for distance in (0, -1, 1)
        )
        hashes = _hash_strings(self._lowered)
        word, prev_word, prev2_word = (
            self._neighbours(hashes, distance) for distance in (0, -1, -2)
        )
        prev_separator = self.sign_before()
        is_marked = self._is_marked[term_ids][node_to_term]

        node_ids = np.arange(len(shape))
        # First node in each node's run of joined tokens, e.g. the given name before a surname.
        run_start = np.maximum.accumulate(
            node_ids * ~np.isin(node_ids, self.joined_to_next + 1, kind="table")
        )
        skip_edges, first_mention = self._repeats(term_ids, node_to_term)
        is_repeat = first_mention != node_ids
        has_later_mention = np.isin(node_ids, skip_edges[0], kind="table")
        # Treat a word that appears in lowercase as a common word unless a cue precedes one of its mentions.
        has_cued_mention = np.isin(
            first_mention, first_mention[self._is_cued[run_start]], kind="table"
        )
        is_common_word = self._also_in_lower_case & ~has_cued_mention
        templates = [
            [is_repeat, has_later_mention, run_start == node_ids, is_common_word],
            # Token shape and surrounding separators.
            [fine_shapes[node_to_term]],
            [self.labels_of(pattern_spans)],
            [prev_shape, shape, next_shape],
            [
                prev_separator,
                self.sign_before(2) * (prev_separator != ord("\n")),
                is_common_word,
                is_repeat,
            ],
            [self._signs(self._words.ends[self._nodes])],
            # Current word and its left context.
            [word],
            [prev_word],
            [prev2_word, prev_word],
            [
                prev_word,
                prev_separator,
                self.sign_before(2) * (prev_separator != ord("\n")),
            ],
            # Left context of the first mention.
            [prev_word[first_mention], shape[first_mention]],
            [prev2_word[first_mention], prev_word[first_mention]],
            [prev_word[run_start][first_mention], shape[first_mention]],
        ]
        # The same context is weaker evidence for unmarked tokens, so they get separate weights.
        features = np.stack(
            [
                _combine_hashes([is_marked, *parts], seed)
                for seed, parts in enumerate(templates)
            ]
        )
        chain_edges = [
            np.stack([left_nodes, left_nodes + 1])
            for left_nodes in (self.joined_to_next, self._parted_from_next)
        ]
        is_exact_match = node_to_term[skip_edges[0]] == node_to_term[skip_edges[1]]
        return Graph(
            features,
            self.texts,
            [
                *chain_edges,
                skip_edges[:, is_exact_match],
                skip_edges[:, ~is_exact_match],
            ],
        )
