"""Tests that token IDs round-trip through Simple-8b files and match the reference tokenizer."""

import shutil
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from baseload.llm import queries, simple8b, token_ids
from baseload.llm.token_files import (
    TokenFile,
    read_manifest,
    read_token_files,
    write_token_files,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    count_row_occurrences,
    documents,
    generate_prose,
    read_sample_rows,
    with_extra_columns,
)

EDGE_CASE_FRAGMENTS = [
    *"'stdA7.,<|  \n\n\t\x1c\x00 \u0085 　àèЖ日😀",
    "<|endoftext|>",
    "'ll",
    "re",
]
RUNS_STRATEGY = st.lists(
    st.tuples(st.integers(0, 64), st.sampled_from([1, 2, 7, 61, 300, 1100])), max_size=8
)


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join)
        | st.text()
        | st.none(),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(
    training_tokenizer, true_ids, texts
):
    tokenizer_json = Path(training_tokenizer).read_text()
    ids, offsets = token_ids.encode(tokenizer_json, pa.array(texts, pa.string()), 0)
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
        map(true_ids, texts)
    )


def test_encoder_handles_full_cache_and_invalid_utf8(training_tokenizer, true_ids):
    encoder = token_ids.WordEncoder(Path(training_tokenizer).read_text(), memo_bytes=1)
    for raw in (generate_prose(1, 50).encode(), b"cut \xc3 off \xff"):
        ids, _ = encoder.encode(pa.array([raw]).view(pa.string()))
        assert [*ids, 0] == true_ids(raw.decode(errors="replace"))


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    tokenizer_path = queries.get_tokenizer_path(queries.COUNTING_TOKENIZER)
    text = "It's 42 O'Clock"
    ids, _ = token_ids.encode(Path(tokenizer_path).read_text(), pa.array([text]), 9)
    assert ids.tolist() == [*Tokenizer.from_file(tokenizer_path).encode(text).ids, 9]


@settings(max_examples=150, deadline=None)
@given(runs=RUNS_STRATEGY, escape_bits=st.sampled_from([0, 12, 20, 64]), data=st.data())
def test_simple8b_round_trips_arbitrary_slices(runs, escape_bits, data):
    rng = np.random.default_rng(0)
    parts = [rng.integers(0, 1 << bits, size, np.uint64) for bits, size in runs]
    ids = np.concatenate([np.empty(0, np.uint64), *parts])
    encoded = simple8b.encode(ids, escape_bits)
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert np.array_equal(simple8b.decode(encoded, 0, len(ids)), ids)
    assert np.array_equal(simple8b.decode(encoded, start, stop), ids[start:stop])


def test_simple8b_packs_words_greedily_and_escapes_outliers():
    ids = np.array([0] * 240 + [1, 2, 3, 1023, 5, 2**31] + [40_000, 1, 2], np.uint32)
    encoded = simple8b.encode(ids)
    assert encoded.words.tolist() == [
        0,
        10 << 60 | 5 << 40 | 1023 << 30 | 3 << 20 | 2 << 10 | 1,
        13 << 60 | 2 << 40 | 1 << 20 | 40_000,
    ]
    assert (encoded.escape_places.tolist(), encoded.escape_values.tolist()) == (
        [245],
        [2**31],
    )


def test_edge_case_rows_round_trip_in_doc_id_order(
    cluster_like, training_tokenizer, true_ids, tmp_path
):
    rows = [*EDGE_CASE_ROWS, *((n, generate_prose(n, 30)) for n in range(90, 10, -1))]
    output_dir = str(tmp_path / "with space")
    docs_df = with_extra_columns(documents(cluster_like, rows), "ids", "start")
    write_token_files(docs_df, training_tokenizer, output_dir, tokens_per_file=300)
    # An orphaned file from a failed attempt must be ignored.
    written_files = sorted(Path(output_dir, "tokens").iterdir())
    shutil.copy(
        written_files[0], written_files[0].with_name("000000-00000-abandoned.s8b")
    )

    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, row[1] or "")
    )
    expected_ids = [true_ids(text) for _, text in sorted_rows]
    stored_rows = read_token_files(cluster_like, output_dir).orderBy("start").collect()
    assert [row.doc_id for row in stored_rows] == [doc_id for doc_id, _ in sorted_rows]
    assert [
        np.frombuffer(row.ids, "<u4").tolist() for row in stored_rows
    ] == expected_ids
    assert [row.start + row.n_tokens for row in stored_rows] == list(
        accumulate(map(len, expected_ids))
    )
    assert read_manifest(cluster_like, output_dir).count() == len(written_files) > 8


def test_null_doc_ids_do_not_skew_write_tasks(
    cluster_like, training_tokenizer, true_ids, tmp_path
):
    texts = [generate_prose(n, 20) for n in range(200)]
    docs_df = documents(cluster_like, [(None, text) for text in texts])
    write_token_files(docs_df, training_tokenizer, str(tmp_path))
    stored_rows = (
        read_token_files(cluster_like, str(tmp_path)).orderBy("start").collect()
    )
    ids = [np.frombuffer(row.ids, "<u4").tolist() for row in stored_rows]
    assert ids == [true_ids(text) for text in sorted(texts)]
    assert max(
        count_row_occurrences(read_manifest(cluster_like, str(tmp_path)), "n_documents")
    ) < (50,)


def test_empty_input_produces_empty_corpus(spark, training_tokenizer, tmp_path):
    write_token_files(documents(spark, []), training_tokenizer, str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).count() == 0


def test_rejects_corrupt_file():
    token_file = TokenFile(
        pa.array([4, 9]), np.array([0, 2, 5]), simple8b.encode(np.arange(5, dtype="u4"))
    )
    assert TokenFile.from_bytes(token_file.to_bytes()).ids(1, 2).tolist() == [2, 3, 4]
    # Simulate a truncated file and a corrupt header.
    for corrupt_bytes in (token_file.to_bytes()[:-8], b"X" + token_file.to_bytes()[1:]):
        with pytest.raises(ValueError, match="token file"):
            TokenFile.from_bytes(corrupt_bytes)


def test_token_files_query_matches_reference_checksums(spark, small_dir, true_ids):
    expected, start = [], 0
    for doc_id, text in sorted(
        read_sample_rows(small_dir, "documents", "doc_id", "text")
    ):
        ids = np.array(true_ids(text), "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert (
        sorted(map(tuple, queries.token_files(spark, small_dir).collect())) == expected
    )
