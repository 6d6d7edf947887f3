"""Tests that deduplication and corrections shuffle only the affected billing lines."""

import pytest
from pyspark.sql import DataFrameWriter

from baseload import schemas
from baseload.jobs.billing import CorrectedBill
from baseload.operators import joins
from baseload.operators.lines import deduplicate_lines
from tests.builders import correction, make_df, line
from tests.compare import values
from tests.volumes import get_max_input_rows, make_bill_from_id_ranges


def test_deduplication_shuffles_only_candidate_duplicates(cluster_like):
    bill_df = make_bill_from_id_ranges(cluster_like, range(5000), range(0, 5000, 100))
    deduplicated_df = deduplicate_lines(bill_df, "line_item_usage_amount")

    assert get_max_input_rows("Exchange", deduplicated_df) < 500
    assert values(deduplicated_df, "line_id") == [(n,) for n in range(5000)]


@pytest.mark.parametrize("id_type", ["long", "string"])
def test_deduplication_keeps_one_line_per_id(spark, id_type):
    id_counts = {
        None: 3,
        -(2**63): 2,
        2**63 - 1: 3,
        -1: 2,
        -2: 1,
        64: 4,
        65: 1,
        200: 5,
        201: 2,
        7: 1,
    }
    ids = [(line_id,) for line_id, count in id_counts.items() for _ in range(count)]
    df = spark.createDataFrame(ids, "id long").selectExpr(
        f"cast(id AS {id_type}) AS line_id"
    )

    assert values(deduplicate_lines(df), "line_id") == values(df.distinct(), "line_id")


def test_undersized_bloom_filter_preserves_all_rows_and_matches(spark):
    df = spark.range(2000).selectExpr("id", "nullif(id, 0) AS key")
    unmatched_df, candidates_df = joins.split_by_bloom_filter(
        df, df.where("id % 50 = 0"), ["key"], words=2
    )
    unmatched_ids = values(unmatched_df, "id")
    candidate_ids = values(candidates_df, "id")

    assert sorted(unmatched_ids + candidate_ids) == [(n,) for n in range(2000)]
    assert unmatched_ids and {(n,) for n in range(0, 2000, 50)} < set(candidate_ids)


def test_reading_corrected_bill_does_not_shuffle_unchanged_lines(
    cluster_like, tmp_path
):
    corrected_bill = CorrectedBill(cluster_like, str(tmp_path))
    corrected_bill.create(make_bill_from_id_ranges(cluster_like, range(5000)))
    deletes = [correction(n, 1, "delete", line(0, 1, line_id=n)) for n in range(50)]
    corrected_bill.merge(make_df(cluster_like, deletes, schemas.BILLING_CORRECTIONS))

    assert get_max_input_rows("Exchange", corrected_bill.lines()) < 500
    assert values(corrected_bill.lines(), "line_id") == [(n,) for n in range(50, 5000)]


def test_bill_write_uses_concurrent_writers_to_avoid_sort(spark, tmp_path, monkeypatch):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_write = DataFrameWriter.parquet
    writer_limits = []
    session = spark.newSession()

    def spy_write(writer: DataFrameWriter, path: str) -> None:
        writer_limits.append(int(session.conf.get(conf_key)))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    assert session.conf.get(conf_key) == "0"
    CorrectedBill(session, str(tmp_path)).create(
        make_bill_from_id_ranges(session, range(10))
    )

    assert writer_limits == [16]
    assert (
        session.conf.get(conf_key) == "16"
    ), "a write in another thread may be planned with it"
