"""Tests for the corpus pipeline, where each stage consumes the previous stage's output."""

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    count_row_occurrences,
    documents,
    generate_prose,
    with_extra_columns,
)

BENCHMARK_QUESTION = generate_prose(77, 25)
# The low-quality text and PII are synthetic test data.
EMAIL_ADDRESS = "jo.doe@example.com"
INJECTED_DOCS = {
    100: generate_prose(100, 3000),
    101: generate_prose(100, 3000),
    102: generate_prose(100, 3000) + " Fin.",
    103: "### ".join(generate_prose(103, 80).split()),
    104: f"{generate_prose(104, 60)} {BENCHMARK_QUESTION} {generate_prose(105, 60)}",
    105: f"{generate_prose(106, 60)} Write to Mr. Quill at {EMAIL_ADDRESS} today.",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    docs_df = documents(spark, [*EDGE_CASE_ROWS, *INJECTED_DOCS.items()]).selectExpr(
        "*", "string(null) AS lang", "'web' AS source", "0L AS n_chars"
    )
    tables = {
        "documents": with_extra_columns(
            docs_df, "kept", "fingerprint", "n_hit", "surrogates", "offset"
        ),
        "benchmark": spark.createDataFrame(
            [(1, BENCHMARK_QUESTION), (2, None)], "item_id long, text string"
        ),
        "labels": spark.createDataFrame(
            [(100, 1), (103, 0), (5, None)], "doc_id long, quality int"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_each_stage_filters_or_transforms_expected_rows(spark, folder, tmp_path):
    docs_df = original_df = spark.read.parquet(f"{folder}/documents.parquet")
    dropped_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, folder).write.parquet(str(tmp_path / name))
        output_df = spark.read.parquet(str(tmp_path / name))
        assert output_df.dtypes == original_df.dtypes
        dropped_ids[name] = [
            doc_id
            for (doc_id,) in (
                count_row_occurrences(docs_df, "doc_id")
                - count_row_occurrences(output_df, "doc_id")
            ).elements()
        ]
        docs_df = output_df
    assert {name: sorted(ids, key=str) for name, ids in dropped_ids.items()} == {
        "quality_rules": [-8, 1, 103, 2, 3, 4, None],
        "near_dedup": [101, 102, 5, 6],
        "decontamination": [104],
        "pii": [],
    }
    rows_by_id = {row.doc_id: row for row in docs_df.collect()}
    assert (
        EMAIL_ADDRESS not in rows_by_id[105].text
        and "Quill" not in rows_by_id[105].text
    )
    assert rows_by_id[105].n_chars == len(rows_by_id[105].text)
    assert (rows_by_id[100].text, rows_by_id[100].surrogates) == (
        INJECTED_DOCS[100],
        "extra surrogates",
    )


def test_end_to_end_run_packs_retained_documents(spark, folder, true_ids):
    packed_df = corpus_pipeline.run(spark, folder)
    token_counts = dict(packed_df.groupBy("doc_id").sum("length").collect())
    assert token_counts.keys() == {5, None, 100, 105, 2**62}
    assert token_counts[100] == len(true_ids(INJECTED_DOCS[100]))


@pytest.mark.parametrize(
    ("stage", "left_of_four"),
    [
        (stage, n)
        for (_, stage), n in zip(corpus_pipeline.STAGES, [0, 1, 4, 4, 4], strict=True)
    ],
)
def test_each_stage_handles_empty_input_and_blank_text(
    spark, folder, stage, left_of_four
):
    blank_df = documents(spark, [(1, None), (1, None), (2, ""), (None, " ")])
    assert stage(spark, blank_df, folder).count() == left_of_four
    assert stage(spark, blank_df.limit(0), folder).count() == 0
