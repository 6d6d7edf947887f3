"""Tests that best-fit decreasing packs every token once, with no gaps and little padding."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from baseload.llm import queries
from baseload.llm.packing import OpenWindows, assemble_sequences, pack_documents
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    count_row_occurrences,
    documents,
    generate_prose,
    read_sample_rows,
    with_extra_columns,
)


def assert_contiguous_packing(chunks, capacity) -> int:
    """Assert that chunks are contiguous from offset 0 and fit; return the number of sequences."""
    sequences = defaultdict(list)
    for chunk in chunks:
        sequences[chunk.sequence_id].append((chunk.offset, chunk.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans), strict=True)
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= capacity
    return len(sequences)


@given(
    st.integers(1, 20).flatmap(
        lambda n: st.tuples(st.just(n), st.lists(st.integers(1, n)))
    )
)
def test_best_fit_tree_search_matches_linear_scan(case):
    capacity, lengths = case
    windows = OpenWindows(capacity)
    used_capacity = Counter()
    for length in lengths:
        expected_offset = max(
            (n for n in used_capacity.values() if n + length <= capacity), default=0
        )
        window, offset = windows.place(length)
        assert offset == used_capacity[window] == expected_offset
        used_capacity[window] += length


def test_packs_longest_chunks_first_using_best_fit(spark, training_tokenizer):
    # A text of n - 1 words has n tokens, including the EOS token.
    rows = [(n, " a" * (n - 1)) for n in (1, 4, 5, 7, 23)]
    packed_df = pack_documents(documents(spark, rows), training_tokenizer, 10)
    sequences = (
        assemble_sequences(packed_df, 10, pad_id=99).orderBy("sequence_id").collect()
    )
    assert [row.doc_ids for row in sequences] == [[23], [23], [7, 23], [5, 4, 1]]
    assert np.frombuffer(sequences[2].ids, "<u4").tolist() == [257] * 6 + [
        0,
        257,
        257,
        0,
    ]
    padded_sequence = assemble_sequences(
        packed_df.where("doc_id = 5"), 10, pad_id=99
    ).first()
    assert (
        np.frombuffer(padded_sequence.ids, "<u4").tolist() == [257] * 4 + [0] + [99] * 5
    )


def test_packs_all_edge_case_rows(spark, training_tokenizer, true_ids):
    docs_df = with_extra_columns(
        documents(spark, EDGE_CASE_ROWS), "group", "length", "ids"
    )
    chunks = pack_documents(
        docs_df, training_tokenizer, 100, documents_per_group=4
    ).collect()
    assert_contiguous_packing(chunks, 100)
    assert Counter(
        (c.doc_id, c.start, c.doc_tokens, bytes(c.ids)) for c in chunks
    ) == Counter(
        (doc_id, start, len(ids), ids[start : start + 100].tobytes())
        for doc_id, text in EDGE_CASE_ROWS
        for ids in [np.array(true_ids(text), "<u4")]
        for start in range(0, len(ids), 100)
    )
    assert pack_documents(documents(spark, []), training_tokenizer, 100).count() == 0


def test_packing_is_independent_of_row_order_and_partitioning(
    spark, cluster_like, training_tokenizer
):
    rows = [(n, generate_prose(n % 40, n % 25)) for n in range(120)]
    layouts = [
        count_row_occurrences(
            pack_documents(docs_df, training_tokenizer, 64, documents_per_group=50)
        )
        for docs_df in (
            documents(spark, rows, 1),
            documents(cluster_like, rows[::-1], 5),
        )
    ]
    assert layouts[0] == layouts[1]


def test_shared_doc_id_does_not_skew_groups(spark, training_tokenizer):
    docs_df = documents(spark, [(7, generate_prose(n, 5)) for n in range(400)])
    packed_df = pack_documents(docs_df, training_tokenizer, 64, documents_per_group=100)
    assert (
        max(
            count_row_occurrences(
                packed_df.selectExpr("sequence_id % 4 AS group")
            ).values()
        )
        < 150
    )


def test_packed_sequences_query_packs_sample_documents_efficiently(
    spark, medium_dir, true_ids
):
    texts = dict(read_sample_rows(medium_dir, "documents", "doc_id", "text"))
    chunks = queries.packed_sequences(spark, medium_dir).collect()
    for chunk in chunks:
        ids = true_ids(texts[chunk.doc_id])[chunk.start : chunk.start + chunk.length]
        assert chunk.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
    total_tokens = sum(len(true_ids(text)) for text in texts.values())
    assert sum(chunk.length for chunk in chunks) == total_tokens
    assert total_tokens > 0.99 * 1024 * assert_contiguous_packing(chunks, 1024)
