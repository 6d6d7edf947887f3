"""Tests that tiled SimHash search misses no matches and yields the same groups as brute force."""

import re
from collections import Counter
from random import Random

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from baseload.llm import queries, simhash
from baseload.llm.components import connected_components, spanning_edges
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    count_row_occurrences,
    documents,
    generate_prose,
    read_sample_rows,
    with_extra_columns,
)


def reference_simhash(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[n : n + 3]) for n in range(max(len(words) - 2, 1)) if words
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(edges):
    """Map each non-root node to its root, the smallest node in its connected component."""
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return {
        node: min(component)
        for node, component in components.items()
        if node != min(component)
    }


def find_near_duplicate_pairs(fingerprints: dict, radius: int):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= radius
    ]


@given(st.lists(st.tuples(st.integers(-9, 20), st.integers(-9, 20))))
def test_spanning_edges_preserve_connectivity(edges):
    nodes, roots = spanning_edges(*np.array(edges, np.int64).reshape(-1, 2).T)
    assert dict(zip(nodes, roots, strict=True)) == reference_connected_components(edges)


def test_connected_components_handles_chains_stars_and_cycles(spark):
    rng = Random(1)
    chain = rng.sample(range(1000, 1200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((500, n) for n in range(400, 600)),
        (7, 7),
        (8, 9),
        (9, 8),
    ]
    edges += [(rng.randrange(-150, 0), rng.randrange(-150, 0)) for _ in range(110)]
    actual = connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        reference_connected_components(edges).items()
    )


@given(st.integers(0, 13), st.sets(st.integers(0, 63), max_size=6))
def test_near_duplicates_share_a_bucket_at_any_corpus_size(size_exponent, flipped_bits):
    diff_mask = sum(1 << bit for bit in flipped_bits)
    assert any(
        not mask & diff_mask
        for mask in simhash.build_bucket_masks(10**size_exponent, len(flipped_bits))
    )


@pytest.mark.parametrize(
    ("n_prints", "n_masks"), [(10**8, 4), (10**11, 10), (10**13, 20)]
)
def test_bucket_size_stays_bounded_as_corpus_grows(n_prints, n_masks):
    masks = simhash.build_bucket_masks(n_prints, 3)
    assert len(masks) == n_masks
    assert all(
        n_prints >> (mask % 2**64).bit_count() <= simhash.BUCKET_SIZE for mask in masks
    )


@pytest.mark.parametrize(
    ("radius", "sheet_size", "tile_size"), [(3, 50, 4), (5, 10_000, 64), (10, 3, 64)]
)
def test_tiled_search_matches_brute_force_components(
    spark, radius, sheet_size, tile_size
):
    rng = Random(2)
    fingerprints = [0, -1, 2**63 - 1, -(2**63)]
    for _ in range(900):
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.choice([1, 3, 4, 5, 6, 30]))
        )
        fingerprints.append(
            ((rng.choice(fingerprints) ^ flip_mask) + 2**63) % 2**64 - 2**63
        )
    fingerprints_df = spark.createDataFrame(
        [(n,) for n in set(fingerprints)], "fingerprint long"
    )
    edges = simhash.find_near_duplicate_edges(
        fingerprints_df, radius, sheet_size, tile_size
    ).collect()
    assert reference_connected_components(edges) == reference_connected_components(
        find_near_duplicate_pairs({n: n for n in fingerprints}, radius)
    )


def test_prunes_tile_pairs_when_popcount_difference_exceeds_radius(spark):
    rows = [(0, popcount, 1, 0, [popcount]) for popcount in (10, 13, 14, 20)]
    tiles_df = spark.createDataFrame(
        rows, "sheet int, ones int, parts int, part int, tile array<int>"
    )
    pairs = {
        (left[0], right[0])
        for left, right in simhash.find_candidate_tile_pairs(tiles_df, 3).collect()
    }
    assert pairs == {(10, 10), (10, 13), (13, 13), (13, 14), (14, 14), (20, 20)}


def test_groups_and_deduplicates_edge_case_rows(spark):
    near_duplicate = (
        11,
        EDGE_CASE_ROWS[-1][1].swapcase().replace("É", "é").replace("Ä", "ä") + " more",
    )
    rows = [*EDGE_CASE_ROWS, near_duplicate, (5, generate_prose(50, 30))]
    docs_df = with_extra_columns(
        documents(spark, rows), "fingerprint", "root", "text_hash", "document"
    )
    grouped_rows = simhash.group_near_duplicates(docs_df).collect()
    expected_component_ids = [1, 1, 1, 4, 5, 5, 5, None, 1, -8, 11, 11, 5]
    assert Counter(
        (r.doc_id, r.fingerprint % 2**64, r.component_id) for r in grouped_rows
    ) == Counter(
        (doc_id, reference_simhash(text), component_id)
        for (doc_id, text), component_id in zip(
            rows, expected_component_ids, strict=True
        )
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert count_row_occurrences(deduplicated_df, "doc_id", "text") == Counter(
        rows[n] for n in (0, 3, 4, 7, 9, 11, 12)
    )


def test_empty_input_produces_no_groups(spark):
    assert simhash.group_near_duplicates(documents(spark, [])).count() == 0


def test_near_duplicates_query_matches_brute_force(spark, medium_dir):
    rows = read_sample_rows(medium_dir, "documents", "doc_id", "text")
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in rows}
    roots = reference_connected_components(find_near_duplicate_pairs(fingerprints, 3))
    assert roots and count_row_occurrences(
        queries.near_duplicates(spark, medium_dir)
    ) == Counter(
        (doc_id, f"{fingerprint:016x}", roots.get(doc_id, doc_id))
        for doc_id, fingerprint in fingerprints.items()
    )
