"""Tests that bucketed suffix array deduplication removes exactly the same bytes as brute force."""

import hashlib
from collections import Counter
from itertools import groupby
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given
from hypothesis import strategies as st

from baseload.llm import queries, suffix_dedup
from baseload.llm.multikey import multikey_quicksort
from baseload.llm.suffix_dedup import SizingConfig
from baseload.llm.suffixes import SuffixFormat
from baseload.llm.texts import Texts
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    count_row_occurrences,
    documents,
    generate_prose,
    read_sample_rows,
    with_extra_columns,
)


def brute_force_dedup(rows, match_bytes=50):
    """Yield (doc ID, byte count, removed byte count, removed span count, kept bytes) per row."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in texts if row[0] is not None), reverse=True
    ):
        min_doc_ids.update(
            (text[n : n + match_bytes], doc_id)
            for n in range(len(text) - match_bytes + 1)
        )
    for doc_id, text in texts:
        removed_mask = bytearray(len(text))
        for n in range(len(text) - match_bytes + 1 if doc_id is not None else 0):
            if min_doc_ids[text[n : n + match_bytes]] < doc_id:
                removed_mask[n : n + match_bytes] = b"\1" * match_bytes
        kept_bytes = bytes(
            byte
            for byte, is_removed in zip(text, removed_mask, strict=True)
            if not is_removed
        )
        yield doc_id, len(text), sum(removed_mask), sum(
            key for key, _ in groupby(removed_mask)
        ), kept_bytes


def collect_dedup_results(df):
    rows = df.collect()
    return Counter(
        (r.doc_id, r.n_bytes, r.n_removed, len(r.spans), bytes(r.kept)) for r in rows
    )


def make_overlapping_texts(seed, n_documents):
    """Build (doc_id, text) rows from overlapping substrings of a few sources, some periodic."""
    rng = Random(seed)
    sources = [
        generate_prose(1, 80),
        generate_prose(2, 30),
        "a" * 200,
        "ab " * 80,
        "".join(rng.choices("xy", k=300)),
    ]
    rows = []
    for doc_id in rng.sample(range(-100, 100), n_documents):
        suffixes = (rng.choice(sources)[rng.randrange(150) :] for _ in range(4))
        rows.append(
            (doc_id, "".join(suffix[: rng.randrange(110)] for suffix in suffixes))
        )
    return rows


@given(st.lists(st.lists(st.sampled_from([0, 1, 255]), min_size=4, max_size=4)))
def test_multikey_quicksort_is_a_stable_sort(rows):
    keys = np.array(rows, np.uint8).reshape(-1, 4).repeat(5, axis=1)
    assert multikey_quicksort(keys).tolist() == sorted(
        range(len(rows)), key=rows.__getitem__
    )


def test_entries_cover_each_window_once_and_serialization_round_trips():
    suffix_format = SuffixFormat(50)
    texts = [generate_prose(1, 30_000), "", "short", "z" * 50, generate_prose(2, 20)]
    doc_metadata = np.arange(-2, 3), np.arange(-2, 3) << 61, np.zeros(5, int)
    batches = list(suffix_format.entries(Texts.of(pa.array(texts)), *doc_metadata))
    entries = np.concatenate(batches, dtype=suffix_format.dtype)
    entry_metadata = entries[["doc_id", "position", "n_before", "n_after"]]
    windows = [
        (doc_id, start)
        for doc_id, position, n_before, n_after in entry_metadata.tolist()
        for start in range(position - n_before, position + n_after - 49)
    ]
    sizes = [len(text.encode()) for text in texts]
    assert windows == [
        (n - 2, start) for n, size in enumerate(sizes) for start in range(size - 49)
    ]
    packed = suffix_format.pack(entries, zstandard.ZstdCompressor())
    assert suffix_format.unpack(*packed).tobytes() == entries.tobytes()


def test_removes_50_byte_match_and_keeps_49_byte_match(spark):
    passage = generate_prose(3, 30).encode("ascii", "ignore").decode()
    rows = [
        (1, f"{passage}|{passage}"),
        (2, f"<{passage[:50]}>"),
        (3, f"[{passage[:49]}]"),
    ]
    actual = (
        suffix_dedup.remove_duplicate_substrings(documents(spark, rows))
        .orderBy("doc_id")
        .collect()
    )
    assert [[tuple(span) for span in row.spans] for row in actual] == [
        [],
        [(1, 51)],
        [],
    ]


@pytest.mark.parametrize(
    ("match_bytes", "sizing"),
    [
        (50, SizingConfig()),
        (50, SizingConfig(bucket_suffixes=150, fan_out=6)),
        (17, SizingConfig(bucket_suffixes=1000, buckets_per_pass=8)),
        (80, SizingConfig(bucket_suffixes=200)),
    ],
)
def test_finds_matches_across_buckets_and_passes(spark, match_bytes, sizing):
    rows = make_overlapping_texts(sizing.bucket_suffixes, 120) + [
        (n, generate_prose(4, 12)) for n in range(200, 600)
    ]
    result_df = suffix_dedup.remove_duplicate_substrings(
        documents(spark, rows), match_bytes, sizing
    )
    assert collect_dedup_results(result_df) == Counter(
        brute_force_dedup(rows, match_bytes)
    )


def test_duplicate_passages_do_not_skew_buckets(spark):
    suffix_format, text = SuffixFormat(50), "x" * 50
    duplicates_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "0L AS variant", f"'{text}' AS text"
    )
    splitters = (
        suffix_dedup.sample_splitters(duplicates_df, suffix_format, 1000)
        .orderBy("key")
        .collect()
    )
    texts = Texts.of(pa.array([text] * 20_000))
    batches = suffix_format.entries(
        texts, np.arange(20_000), *np.zeros((2, 20_000), int)
    )
    keys = np.concatenate([suffix_format.as_keys(batch) for batch in batches])
    bounds = suffix_format.as_keys(b"".join(row.key for row in splitters))
    assert np.bincount(np.searchsorted(bounds, keys)).max() < 1600


def test_suffix_partitioning_is_independent_of_row_order():
    suffix_format = SuffixFormat(50)
    (entries,) = suffix_format.entries(
        Texts.of(pa.array([generate_prose(1, 2000)])), *np.zeros((3, 1), int)
    )
    max_key = suffix_format.as_keys(b"\xff" * suffix_format.dtype.itemsize)
    bounds = np.concatenate([np.sort(suffix_format.as_keys(entries))[::40], max_key])

    def get_task_assignments(batch):
        shuffle_blocks = suffix_dedup.addressed_parcels(
            suffix_format, bounds, 5, 13, batch.copy()
        )
        return {
            (task, entry.tobytes())
            for task, *payload in zip(*shuffle_blocks, strict=True)
            for entry in suffix_format.unpack(*payload)
        }

    assert len(get_task_assignments(entries)) == len(entries)
    assert get_task_assignments(entries) == get_task_assignments(
        entries[::2]
    ) | get_task_assignments(entries[1::2][::-1])


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (2**62 + 1, EDGE_CASE_ROWS[-1][1][-200_000:]),
        (0, generate_prose(7, 40)),
    ]
    docs_df = with_extra_columns(
        documents(spark, rows), "spans", "base", "bucket", "variant", "count"
    )
    assert collect_dedup_results(
        suffix_dedup.remove_duplicate_substrings(docs_df)
    ) == Counter(brute_force_dedup(rows))
    assert suffix_dedup.remove_duplicate_substrings(documents(spark, [])).count() == 0


def test_deduplicates_texts_with_same_doc_id_independently(spark):
    rows = [(1, "p" * 60), (2, "p" * 60), (2, "short"), (2, None)]
    result_df = suffix_dedup.remove_duplicate_substrings(documents(spark, rows)).where(
        "doc_id = 2"
    )
    assert count_row_occurrences(result_df, "n_bytes", "n_removed") == {
        (60, 60): 1,
        (5, 0): 1,
        (0, 0): 1,
    }


def test_handles_low_cardinality_doc_ids(cluster_like):
    rows = [(doc_id % 4, text) for doc_id, text in make_overlapping_texts(1, 60)] + [
        (3, generate_prose(1, 80))
    ] * 30
    result_df = suffix_dedup.remove_duplicate_substrings(
        documents(cluster_like, rows), sizing=SizingConfig(200)
    )
    assert collect_dedup_results(result_df) == Counter(brute_force_dedup(rows))


def test_duplicate_rows_share_one_variant(spark):
    rows = [(1, "alone"), *[(2, "repeated")] * 500, (2, "other"), (None, "unnamed")]
    all_rows_df, distinct_df = suffix_dedup.assign_variants(documents(spark, rows))
    assert count_row_occurrences(all_rows_df, "doc_id", "text") == Counter(rows)
    assert list(count_row_occurrences(distinct_df, "doc_id", "variant").values()) == [
        1,
        1,
        1,
    ]


def test_repeated_passages_query_matches_brute_force(spark, small_dir):
    expected = brute_force_dedup(
        read_sample_rows(small_dir, "documents", "doc_id", "text")
    )
    assert count_row_occurrences(
        queries.repeated_passages(spark, small_dir)
    ) == Counter(
        (*fields, hashlib.sha256(kept_bytes).hexdigest())
        for *fields, kept_bytes in expected
    )
