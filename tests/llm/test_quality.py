"""Tests that quality metrics match a reference and the line model separates content from noise."""

import re
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from baseload.llm import queries
from baseload.llm.crf import LinearChainCRF, log_loss
from baseload.llm.line_features import compute_text_metrics
from baseload.llm.quality import assess_quality, drop_low_quality, train_line_model
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    count_row_occurrences,
    documents,
    generate_prose,
    read_sample_rows,
    with_extra_columns,
)

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
TEXT_FRAGMENTS = [
    "a ",
    "b ",
    "é",
    "#",
    "\n",
    "\r\n",
    "\t",
    " ",
    "a a a a ",
    "a b a b a b a b ",
]


def plain_counts(text):
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(word_pattern, line)]
    ngrams = [tuple(words[n : n + 8]) for n in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        n + k
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def score_label_sequence(scores, transition_weight, labels):
    return scores @ labels + transition_weight * sum(
        a == b for a, b in pairwise(labels)
    )


@pytest.fixture(scope="module")
def model(spark, medium_dir):
    return queries.build_line_model(spark, medium_dir)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text() | st.none(),
        min_size=1,
    )
)
def test_text_metrics_match_reference(texts):
    metrics = compute_text_metrics(pa.array(texts, pa.string()))
    assert list(zip(*metrics[:5], strict=True)) == list(map(plain_counts, texts))


@given(
    st.lists(st.lists(st.integers(-4, 4), max_size=6), min_size=1), st.integers(-3, 3)
)
def test_viterbi_finds_optimal_labels_for_each_sequence(sequences, transition_weight):
    offsets = np.cumsum([0, *map(len, sequences)])
    scores = np.array([value for sequence in sequences for value in sequence], float)
    labels = LinearChainCRF(np.ones(1), transition_weight).decode(
        scores[:, None], offsets
    )
    for start, end in pairwise(offsets):
        best_score = max(
            score_label_sequence(scores[start:end], transition_weight, y)
            for y in product([0, 1], repeat=end - start)
        )
        assert (
            score_label_sequence(
                scores[start:end], transition_weight, labels[start:end]
            )
            == best_score
        )


def test_forward_backward_loss_and_gradient_match_brute_force():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(3, 5, 2))
    labels = rng.random((3, 5)) < 0.5

    def brute_force_loss(params):
        return sum(
            np.logaddexp.reduce(
                [
                    score_label_sequence(scores, params[-1], y)
                    for y in product([0, 1], repeat=5)
                ]
            )
            - score_label_sequence(scores, params[-1], y_true)
            for scores, y_true in zip(features @ params[:-1], labels, strict=True)
        )

    params = rng.normal(size=3)
    loss, gradient = log_loss(params, features, labels)
    numerical_gradient = [
        (brute_force_loss(params + step) - brute_force_loss(params - step)) / 2e-6
        for step in np.eye(3) * 1e-6
    ]
    assert loss == pytest.approx(
        brute_force_loss(params)
    ) and gradient == pytest.approx(numerical_gradient, abs=1e-5)


def test_classifies_lines_and_keeps_documents_by_content_ratio(spark, model):
    # The noise lines are synthetic test data.
    content_lines = [" ".join(generate_prose(n, 40).split()) for n in range(3)]
    noise_lines = [" | ".join(generate_prose(n, 40).split()) for n in range(10, 13)]
    doc_lines = [noise_lines[0], *content_lines[:2], " ", content_lines[2]], [
        content_lines[0],
        *noise_lines,
    ]
    rows = enumerate(map("\n".join, doc_lines))
    first, second = (
        assess_quality(documents(spark, rows), model).orderBy("doc_id").collect()
    )
    assert (first.line_is_content, first.kept) == ([False, True, True, True], True)
    assert (second.line_is_content, second.kept) == ([True, False, False, False], False)
    assert not second.base_failed


def test_base_rules_at_threshold_boundaries(spark, model):
    def make_text(n_words, n_repeated=0):
        words = [
            f"word{chr(0x430 + n % 30)}{chr(0x430 + n // 30)}"
            for n in range(n_words - n_repeated)
        ]
        return " ".join(words + words[:n_repeated])

    rows = list(
        enumerate([make_text(19), make_text(20), make_text(60, 9), make_text(59, 9)])
    )
    result_df = assess_quality(documents(spark, rows), model)
    assert dict(result_df.select("doc_id", "base_failed").collect()) == {
        0: True,
        1: False,
        2: False,
        3: True,
    }


def test_handles_edge_case_rows_and_column_name_collisions(spark, model):
    docs_df = with_extra_columns(documents(spark, EDGE_CASE_ROWS), "kept", "n_words")
    assert count_row_occurrences(
        assess_quality(docs_df, model), "doc_id", *COUNT_COLUMNS
    ) == Counter((doc_id, *plain_counts(text)) for doc_id, text in EDGE_CASE_ROWS)
    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert count_row_occurrences(filtered_df, "doc_id", "kept") == Counter(
        (n, "extra kept") for n in (5, 5, 6, None, 2**62)
    )
    assert assess_quality(documents(spark, []), model).count() == 0


@pytest.mark.parametrize(
    "labels", [[], [(None, 1), (5, None), (1, 0), (6, 1), (6, 1), (99, 0)]]
)
def test_trains_usable_model_with_few_or_no_labels(spark, labels):
    docs_df = documents(
        spark, [*EDGE_CASE_ROWS[:7], (20, "$$$ ".join(generate_prose(1, 50).split()))]
    )
    model = train_line_model(
        docs_df, spark.createDataFrame(labels, "doc_id long, quality int")
    )
    assert count_row_occurrences(drop_low_quality(docs_df, model), "doc_id") == {
        (5,): 2,
        (6,): 1,
    }


def test_error_rates_on_held_out_documents(spark, model, large_dir):
    labelled_df = spark.read.parquet(f"{large_dir}/documents.parquet").join(
        spark.read.parquet(f"{large_dir}/labels.parquet"), "doc_id"
    )
    held_out_df = assess_quality(labelled_df.where("doc_id >= 1000"), model).where(
        "NOT base_failed"
    )
    confusion_matrix = count_row_occurrences(held_out_df, "quality", "kept")
    assert confusion_matrix[1, False] < 0.005 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] < 0.05 * confusion_matrix[0, False]


def test_quality_verdicts_query_matches_reference_metrics(spark, small_dir):
    result_df = queries.quality_verdicts(spark, small_dir)
    assert count_row_occurrences(result_df, "doc_id", *COUNT_COLUMNS) == Counter(
        (doc_id, *plain_counts(text))
        for doc_id, text in read_sample_rows(small_dir, "documents", "doc_id", "text")
    )
    assert result_df.where("base_failed AND kept").count() == 0
