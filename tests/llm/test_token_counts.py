"""Tests that token counts from the compiled transducers exactly match the reference tokenizer."""

from collections import Counter
from functools import reduce
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from baseload.llm import queries
from baseload.llm.token_counts import count_tokens
from baseload.llm.transducers import CompiledTokenizer, compose_prefixes
from baseload.parameters import ParameterError
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    count_row_occurrences,
    documents,
    generate_prose,
    read_sample_rows,
    with_extra_columns,
)

EDGE_CASE_FRAGMENTS = [
    *"'stmdrvleRLSa1.! \n  é́İΣ日½",
    "<|endoftext|>",
    "<|",
    "</w>",
    "ing",
    "가",
]


@pytest.fixture(scope="module")
def file() -> str:
    return queries.get_tokenizer_path(queries.COUNTING_TOKENIZER)


@pytest.fixture(scope="module")
def compiled(file) -> CompiledTokenizer:
    return CompiledTokenizer(Path(file).read_text())


@pytest.fixture(scope="module")
def true_counts(file):
    tokenizer = Tokenizer.from_file(file)
    return lambda texts: [
        len(encoding)
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


def test_prefix_scan_composes_state_maps_in_order():
    state_maps = np.random.default_rng(1).permuted(
        np.tile(np.arange(6), (37, 1)), axis=1
    )
    expected = [
        reduce(lambda acc, state_map: state_map[acc], state_maps[: n + 1])
        for n in range(37)
    ]
    assert np.array_equal(compose_prefixes(state_maps), expected)


@settings(max_examples=300, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
    ),
    chunk_bytes=st.integers(1, 9),
)
def test_counts_are_independent_of_chunk_boundaries(
    compiled, true_counts, texts, chunk_bytes
):
    assert compiled.count(texts, chunk_bytes).tolist() == true_counts(texts)


def test_counts_match_reference_for_first_two_unicode_planes(compiled, true_counts):
    code_points = [cp for cp in range(0x20000) if not 0xD800 <= cp < 0xE000]
    texts = [
        "".join(f"a{chr(cp)}" for cp in code_points[n : n + 32])
        for n in range(0, len(code_points), 32)
    ]
    assert compiled.count(texts).tolist() == true_counts(texts)


def test_counts_stay_exact_with_long_pretokens_and_full_transition_table(
    file, true_counts
):
    texts = [
        "a" * 5001,
        "ab" * 999 + "a",
        "!" * 777,
        generate_prose(1, 2000).replace(" ", ""),
        generate_prose(2, 999),
    ]
    small_cache_tokenizer = CompiledTokenizer(
        Path(file).read_text(), max_transitions=50
    )
    assert small_cache_tokenizer.count(texts).tolist() == true_counts(texts)


def test_handles_edge_case_rows_and_preserves_extra_columns(spark, file, true_counts):
    counts_df = count_tokens(
        with_extra_columns(documents(spark, EDGE_CASE_ROWS), "N_TOKENS"), file
    )
    texts = [text or "" for _, text in EDGE_CASE_ROWS]
    assert counts_df.columns == [
        "doc_id",
        "_0",
        "with.dot",
        "rank",
        "n_bytes",
        "n_tokens",
    ]
    assert count_row_occurrences(
        counts_df, "doc_id", "_0", "n_bytes", "n_tokens"
    ) == Counter(
        (doc_id, "extra _0", len(text.encode()), n)
        for (doc_id, _), text, n in zip(
            EDGE_CASE_ROWS, texts, true_counts(texts), strict=True
        )
    )
    assert count_tokens(documents(spark, []), file).count() == 0


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ParameterError, match="can be compiled"):
        count_tokens(
            documents(spark, []), queries.get_tokenizer_path(queries.TRAINING_TOKENIZER)
        )


def test_token_counts_query_matches_reference(spark, medium_dir, true_counts):
    doc_ids, texts = zip(
        *read_sample_rows(medium_dir, "documents", "doc_id", "text"), strict=True
    )
    assert count_row_occurrences(queries.token_counts(spark, medium_dir)) == Counter(
        (doc_id, len(text.encode()), n, n > 2048)
        for doc_id, text, n in zip(doc_ids, texts, true_counts(texts), strict=True)
    )
