"""Tests for SimHash fingerprints and near-duplicate groups against a brute-force pairwise reference."""

import random
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from tests.llm.corpus import ODD_ROWS, by_id, count_rows, count_corpus_rows, split_words
from tests.made_up import create_df
from viewlake.llm import queries
from viewlake.llm.documents import read_documents
from viewlake.llm.hamming_tiles import optimal_segment_count, find_hamming_links
from viewlake.llm.simhash import drop_near_duplicates


def reference_simhash(text: str | None) -> int:
    words = split_words(text)
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_hamming_pairs(values, radius: int) -> set[frozenset]:
    return {
        frozenset((a, b))
        for a, b in combinations(set(values), 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    }


def reference_components(values, links) -> dict[int, frozenset]:
    components = {value: frozenset([value]) for value in values}
    for a, b in links:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    return components


@pytest.fixture(scope="module")
def odd_groups() -> list[tuple]:
    """Return (row, fingerprint, group members sorted by ID) for each edge-case row."""
    fingerprints = [reference_simhash(text) for _, text, _ in ODD_ROWS]
    components = reference_components(
        fingerprints, reference_hamming_pairs(fingerprints, 2)
    )
    assert any(len(group) > 1 for group in components.values())
    return [
        (
            row,
            fp,
            sorted(
                (
                    other
                    for other, other_fp in zip(ODD_ROWS, fingerprints)
                    if other_fp in components[fp]
                ),
                key=by_id,
            ),
        )
        for row, fp in zip(ODD_ROWS, fingerprints)
    ]


def test_fingerprints_and_groups_match_brute_force(spark, odd_corpus, odd_groups):
    expected = Counter(
        (row[0], f"{fp:016x}", group[0][0], len(group)) for row, fp, group in odd_groups
    )
    assert count_rows(queries.simhash_groups(spark, odd_corpus)) == expected


def test_drop_near_duplicates_keeps_one_full_row_per_group(
    spark, odd_corpus, odd_groups
):
    deduplicated_df = drop_near_duplicates(read_documents(spark, odd_corpus))
    assert count_rows(deduplicated_df) == count_corpus_rows(
        {group[0] for _, _, group in odd_groups}
    )


@pytest.mark.parametrize(
    ("radius", "segments", "tile_size"),
    [(2, 1, 16), (2, 3, 4), (3, 7, 2), (2, 16, 9), (0, 2, 9)],
)
def test_tile_pruning_preserves_connected_components(
    spark, radius, segments, tile_size
):
    rng = random.Random(segments)
    values = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(20))]
    for _ in range(400):
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    signed = {(value + 2**63) % 2**64 - 2**63 for value in values}
    links = find_hamming_links(
        create_df(spark, "fingerprint bigint", zip(signed)), radius, tile_size, segments
    ).collect()
    assert reference_components(signed, links) == reference_components(
        signed, reference_hamming_pairs(signed, radius)
    )


def test_dense_group_yields_linear_number_of_links(spark):
    clique_df = create_df(
        spark, "fingerprint bigint", [(1 << bit,) for bit in range(60)]
    )
    assert find_hamming_links(clique_df, 2, segments=1).count() == 59


def test_segment_count_grows_with_fingerprint_count():
    segment_counts = [optimal_segment_count(10**power, 2) for power in range(11)]
    assert (
        segment_counts == sorted(segment_counts)
        and segment_counts[0] == 1
        and segment_counts[-1] >= 12
    )
