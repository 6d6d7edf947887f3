"""Tests for the corpus query CLI."""

from baseload.llm.__main__ import main
from tests.llm.corpus import read_sample_rows


def test_runs_named_query_and_writes_output(spark, small_dir, tmp_path):
    main(
        [
            "page_texts",
            "--data-dir",
            small_dir,
            "--output",
            f"{tmp_path}/texts.parquet",
        ],
        spark,
    )
    output_rows = read_sample_rows(str(tmp_path), "texts", "page_id")
    assert sorted(output_rows) == sorted(
        read_sample_rows(small_dir, "pages", "page_id")
    )
