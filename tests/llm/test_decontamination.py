"""Tests that the automaton matches a brute-force search and reports original-text offsets."""

import re
from random import Random

import duckdb
import pytest

from baseload.llm import queries
from baseload.llm.decontamination import drop_contaminated, find_contamination
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    count_row_occurrences,
    documents,
    generate_prose,
    with_extra_columns,
)


def benchmark(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string").coalesce(1)


def reference_tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_overlap(text, items, ngram_size):
    words = reference_tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = reference_tokenize(item)
        size = min(ngram_size, len(item))
        ngrams = {
            tuple(item[n : n + size]) for n in range(len(item) - size + 1) if size
        }
        for start in range(len(words) - size + 1):
            if tuple(words[start : start + size]) in ngrams:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


@pytest.mark.parametrize("max_pattern_bytes", [1 << 20, 250])
def test_matches_brute_force_with_single_or_multiple_automata(spark, max_pattern_bytes):
    rng = Random(3)

    def generate_text(max_words):
        words = rng.choices(
            ["a", "B", "ab", "É", "é", "7"], k=rng.randint(0, max_words)
        )
        return "".join(word + rng.choice([" ", ", ", "\n", "_"]) for word in words)

    items = [(n, generate_text(9)) for n in range(5, 25)]
    items += [(9, "7 7"), (9, "7 7"), (None, "a a"), (3, None)]
    rows = [(n, generate_text(40)) for n in range(150)]
    result_df = find_contamination(
        documents(spark, rows),
        benchmark(spark, items),
        4,
        max_pattern_bytes=max_pattern_bytes,
    )
    actual = {
        row.doc_id: (row.n_words, row.n_hit, row.item_ids)
        for row in result_df.collect()
    }
    assert actual == {
        doc_id: brute_force_overlap(text, items, 4) for doc_id, text in rows
    }


def test_hits_use_original_offsets_and_ngrams_do_not_span_question_and_answer(spark):
    text = "Ünï 😀 -- WHAT,  is\nthe ANSWER?! I think: forty-two. xwhat is the answer"
    benchmark_df = spark.createDataFrame(
        [("q1", "What is the answer?", "Forty two")],
        "item_id: string, q: string, a: string",
    )
    row = find_contamination(
        documents(spark, [(1, text)]), benchmark_df, parts=["q", "a"]
    ).first()
    assert [text[hit.start : hit.stop] for hit in row.hits] == [
        "WHAT,  is\nthe ANSWER",
        "forty-two",
    ]
    assert (row.n_hit, row.item_ids) == (6, ["q1"])


def test_matches_do_not_cross_document_boundaries(spark):
    docs = documents(spark, [(1, "alpha beta"), (2, "gamma delta")], parts=1)
    assert drop_contaminated(docs, benchmark(spark, [(1, "beta gamma")])).count() == 2


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    items = [
        (1, EDGE_CASE_ROWS[-1][1][-150:]),
        (2, generate_prose(7, 40)),
        (3, ""),
        (4, "?!"),
    ]
    docs = with_extra_columns(documents(spark, EDGE_CASE_ROWS), "n_hit", "hits")
    for row in find_contamination(docs, benchmark(spark, items)).collect():
        assert (row.n_words, row.n_hit, row.item_ids) == brute_force_overlap(
            row.text, items, 10
        )
    clean_df = drop_contaminated(docs, benchmark(spark, items))
    assert clean_df.columns == docs.columns
    assert count_row_occurrences(clean_df, "n_hit") == {
        ("extra n_hit",): len(EDGE_CASE_ROWS) - 2
    }


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        drop_contaminated(
            documents(spark, EDGE_CASE_ROWS[:6]), benchmark(spark, [])
        ).count()
        == 6
    )
    assert (
        find_contamination(documents(spark, []), benchmark(spark, [(1, "a")])).count()
        == 0
    )


def test_query_matches_reference_sql(spark, small_dir):
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.execute(f"CREATE VIEW {table} AS FROM '{small_dir}/{table}.parquet'")
    result = connection.execute(queries.CONTAMINATION_SQL)
    columns = [column[0] for column in result.description]
    expected = [dict(zip(columns, row, strict=True)) for row in result.fetchall()]
    assert any(row["contaminated"] for row in expected)
    assert_same_rows(
        collect_rows(queries.benchmark_contamination(spark, small_dir)), expected
    )
