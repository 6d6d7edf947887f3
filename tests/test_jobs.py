"""Tests for batch job output, idempotency, failure recovery and out-of-order input."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from baseload import Evaluation, schemas
from baseload.jobs import billing, prices, recommendations
from baseload.plans.billing.queries import billing_lines_load
from baseload.sources.price_csv import PriceFolder
from baseload.sources.tables import read_table
from tests.builders import (
    ONE_DAY,
    PREFIXES,
    at,
    bill,
    correction,
    csv_text,
    make_df,
    hourly,
    line,
    make_capacity_lines_df,
    make_offers_df,
    prefixes,
    price_file,
    price_list,
    rate,
    rates_with_breakevens,
    write_tables,
)
from tests.compare import values


@pytest.fixture
def location(tmp_path: Path) -> str:
    return str(tmp_path / "output")


def price_folder(spark, tmp_path, files) -> PriceFolder:
    folder = PriceFolder(spark, str(tmp_path / "prices"))
    folder.publish(make_df(spark, files, schemas.PRICE_FILES))
    return folder


def test_offer_table_is_gzip_parquet_and_overwritten_on_rerun(spark, location, caplog):
    long_region_df = prefixes(
        spark, [{"abbr": "", "regioncode": "far-too-long-for-it-1"}]
    )
    old_rates_df, new_rates_df = (
        price_list(spark, rates_with_breakevens(x)) for x in (0.5, 0.25)
    )
    prices.create_offers(old_rates_df, prefixes(spark), location, "offers_under_test")
    assert not caplog.messages
    offers_df = prices.create_offers(
        new_rates_df, long_region_df, location, "offers_under_test"
    )

    assert "far-too-long-for-it-1" in caplog.text
    assert values(offers_df, "breakevenpercentage") == [(0.25,)]
    assert values(spark.table("offers_under_test"), "breakevenpercentage") == [(0.25,)]
    for recursive in (False, True):
        parquet_df = spark.read.parquet(location, recursiveFileLookup=recursive)
        assert values(parquet_df, "breakevenpercentage") == [(0.25,)]
    metadata = (pq.read_metadata(file) for file in Path(location).rglob("*.parquet"))
    assert {m.row_group(0).column(0).compression for m in metadata if m.num_rows} == {
        "GZIP"
    }


def test_failed_run_preserves_existing_offer_table(spark, location):
    rates_df = price_list(spark, rates_with_breakevens(0.5))
    prices.create_offers(rates_df, prefixes(spark), location)
    failing_df = rates_df.repartition(2).selectExpr(
        "* EXCEPT (sku)", "coalesce(raise_error('unreadable'), sku) AS sku"
    )
    with pytest.raises(Exception, match="unreadable"):
        prices.create_offers(failing_df, prefixes(spark), location)
    assert spark.read.parquet(location).count() == 1


def test_table_registration_resolves_relative_path(spark, location):
    rates_df = price_list(spark, rates_with_breakevens(0.5))
    prices.create_offers(
        rates_df, prefixes(spark), os.path.relpath(location), "relative_offers"
    )
    assert spark.table("relative_offers").count() == 1


def test_each_file_is_appended_once(spark, tmp_path, location, stopped_after):
    files = [price_file(n, n, rates_with_breakevens(0.5)) for n in (1, 2)]
    folder = price_folder(spark, tmp_path, [*files, price_file(3, 3, [])])
    initial_df = prices.append_offers(folder, prefixes(spark), location, until=at(1))
    with stopped_after(0):
        prices.append_offers(folder, prefixes(spark), location)
    prices.append_offers(folder, prefixes(spark), location)
    final_df = prices.append_offers(folder, prefixes(spark), location)

    assert values(initial_df, "file_id") == [(1,)]
    assert values(final_df, "file_id") == [(1,), (2,)]
    assert set(initial_df.inputFiles()) < set(final_df.inputFiles())


def test_file_without_offers_is_read_only_once(spark, tmp_path, location, monkeypatch):
    folder = price_folder(spark, tmp_path, [price_file(3, 3, [])])
    file_counts = []
    read_lines = folder.lines
    monkeypatch.setattr(
        folder,
        "lines",
        lambda files: file_counts.append(files.count()) or read_lines(files),
    )
    for _ in range(2):
        prices.append_offers(folder, prefixes(spark), location)
    assert file_counts == [1, 0]


def test_download_is_appended_once_per_version(spark, tmp_path, location):
    csv_path = tmp_path / "index.csv"
    for breakeven in (0.5, 0.5, 0.25):
        csv_path.write_text(csv_text(rates_with_breakevens(breakeven)))
        offers_df = prices.append_downloads(
            spark, [str(csv_path)], prefixes(spark), location
        )
    assert values(offers_df, "breakevenpercentage") == [(0.25,), (0.5,)]


def test_rate_upsert_handles_out_of_order_files_and_interruption(
    spark, location, stopped_after
):
    old_file = price_file(9, 0, [rate("kept", "1"), rate("gone", "1")])
    new_file = price_file(
        1, 5, [rate("kept", "2"), rate("kept", "3"), rate("added", "4")]
    )

    def upsert(*files):
        return prices.upsert_rates(make_df(spark, files, schemas.PRICE_FILES), location)

    with stopped_after(1):
        upsert(new_file)
    upsert(new_file)
    assert values(
        upsert(old_file), "ratecode", "priceperunit", "first_published_at", "withdrawn"
    ) == [
        ("added", "4", at(5), False),
        ("gone", "1", at(0), True),
        ("kept", "3", at(0), False),
    ]


def test_reload_overwrites_only_loaded_date_partitions(spark, location):
    duplicate_line = line(0, 5)
    first_batch = [
        duplicate_line,
        duplicate_line,
        duplicate_line,
        line(24, None),
        line(25, 1),
        line(48, 1),
    ]
    counts_df = billing.load_billing_lines(bill(spark, first_batch), location)
    assert values(counts_df.where("status = 'repeat'"), "row_count", "amount") == [
        (2, 10)
    ]

    billing.load_billing_lines(
        bill(spark, [line(24, 7), line(48, 8, sku="")]), location
    )
    amount_col = "line_item_usage_amount"
    assert values(read_table(spark, f"{location}/lines"), amount_col) == [(5,), (7,)]
    assert values(
        read_table(spark, f"{location}/quarantine"), amount_col, "status", "copies"
    ) == [
        (5, "repeat", 2),
        (8, "no_sku", 1),
    ]
    assert any(Path(location).glob("lines/data/*/usage_date=2020-01-02"))


def test_load_rejects_mismatched_column_types(spark, location):
    bill_df = bill(spark, [line(0, 1)]).selectExpr(
        "* EXCEPT (line_id)", "string(line_id) AS line_id"
    )
    with pytest.raises(schemas.SchemaError, match="line_id is string"):
        billing.load_billing_lines(bill_df, location)


def test_load_rejects_amounts_that_require_rounding(spark, tmp_path):
    bill_df = bill(spark, [line(0, 1)]).withColumn(
        "line_item_usage_amount", lit(0.00004)
    )
    bill_df.write.parquet(f"{tmp_path}/billing_lines.parquet")
    with pytest.raises(schemas.SchemaError, match="line_item_usage_amount is double"):
        billing_lines_load(spark, str(tmp_path))


def test_single_day_report_prunes_other_date_partitions(spark, location):
    billing.load_billing_lines(
        bill(spark, hourly([300] * 72, first_hour=-24)), location
    )
    rates_df = price_list(spark, rates_with_breakevens(0.5))
    prices.create_offers(rates_df, prefixes(spark), f"{location}/offers")
    # Deliberately corrupt the other partitions so that reading any of them fails.
    for file in Path(location).glob("lines/data/*/*/*.parquet"):
        if file.parent.name != "usage_date=2020-01-01":
            file.write_bytes(b"no Parquet")
    report_df = recommendations.build_purchase_report(
        spark, f"{location}/lines", f"{location}/offers", Evaluation(ONE_DAY)
    )
    assert values(report_df, "blocks") == [(3,)]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_table(spark, f"{location}/lines").collect()


def test_older_correction_does_not_overwrite_newer_one(spark, location, stopped_after):
    updated_line = line(0, 1)
    deleted_line = line(1, 2)
    unchanged_line = line(1000, 3)
    newer_corrections = [
        correction(
            3, 9, "upsert", {**line(400, 10), "line_id": updated_line["line_id"]}
        ),
        correction(4, 9, "delete", deleted_line),
    ]
    older_corrections = [
        correction(1, 1, "delete", updated_line),
        correction(2, 1, "upsert", deleted_line),
    ]

    def merge(corrections) -> billing.CorrectedBill:
        corrected_bill = billing.CorrectedBill(spark, location)
        corrected_bill.create(
            bill(spark, [updated_line, updated_line, deleted_line, unchanged_line])
        )
        corrected_bill.merge(make_df(spark, corrections, schemas.BILLING_CORRECTIONS))
        return corrected_bill

    with stopped_after(1):
        merge(newer_corrections)
    merge(newer_corrections)
    corrected_bill = merge(older_corrections)

    assert values(
        corrected_bill.lines(), "line_item_usage_amount", "correction_id"
    ) == [(3, None), (10, 3)]


def test_merge_write_volume_is_proportional_to_corrected_lines(spark, location):
    lines = hourly(range(2000))
    corrected_bill = billing.CorrectedBill(spark, location)
    corrected_bill.create(bill(spark, lines))
    upserts = [correction(n, 1, "upsert", row) for n, row in enumerate(lines[::100])]
    corrected_bill.merge(make_df(spark, upserts, schemas.BILLING_CORRECTIONS))

    rows_written = sum(
        pq.read_metadata(file).num_rows for file in Path(location).rglob("*.parquet")
    )
    assert (
        rows_written == 2000 + 2 * 20
    ), "each corrected line adds its new row and a marker"
    assert (
        corrected_bill.lines().count(),
        corrected_bill.lines().where("correction_id >= 0").count(),
    ) == (2000, 20)


def test_incremental_load_counts_each_delivery_once(spark, location, stopped_after):
    bill_df = bill(
        spark, [line(0, 1, delay_hours=10), line(0, 2, delay_hours=500), line(400, 4)]
    )
    billing.take_deliveries(bill_df, location, until=at(10))
    billing.take_deliveries(bill_df, location, until=at(10))
    with stopped_after(0):
        billing.take_deliveries(bill_df, location, until=at(450))
    usage_df = billing.take_deliveries(bill_df, location, until=at(500))

    assert values(
        usage_df, "usage_hour", "units", "line_count", "last_delivered_at"
    ) == [
        (at(0), 3, 2, at(500)),
        (at(400), 4, 1, at(424)),
    ]


def test_report_filters_by_account_and_rejects_missing_columns(spark, location):
    prices.create_offers(
        price_list(spark, rates_with_breakevens(0.5)), prefixes(spark), location
    )
    bill_df = bill(
        spark, hourly([200] * 24, account="a") + hourly([300] * 24, account="b")
    )
    bill_df.select(*schemas.BILLED_USAGE.names).createOrReplaceTempView("complete_bill")
    bill_df.drop("product_sku").createOrReplaceTempView("incomplete_bill")
    evaluation = Evaluation(ONE_DAY, block_size=10, account="b")

    report_df = recommendations.build_purchase_report(
        spark, "complete_bill", location, evaluation
    )
    assert values(report_df, "account_id", "blocks") == [("b", 30)]
    with pytest.raises(schemas.SchemaError, match="product_sku is missing"):
        recommendations.build_purchase_report(
            spark, "incomplete_bill", location, evaluation
        )


def test_invalid_requests_are_quarantined_without_blocking_valid_ones(spark, location):
    dates = {"start_date": "2020-01-01", "end_date": "2020-01-02"}
    valid_request = {**dates, "accountid": "a", "block_size": 5}
    overrides = [
        {},
        {"start_date": "01/01/2020"},
        {"end_date": "2020-01-01"},
        {"block_size": None},
    ]
    requests = [
        {**valid_request, **override, "request_id": i}
        for i, override in enumerate(overrides)
    ]
    results_df = recommendations.process_stored_requests(
        make_df(spark, requests, schemas.EVALUATIONS),
        make_capacity_lines_df(spark, hourly([20] * 24)),
        make_offers_df(spark, rates_with_breakevens(0.5)),
        location,
    )

    assert values(results_df, "request_id", "blocks") == [(0, 4)]
    assert values(read_table(spark, location), "request_id", "reason") == [
        (1, "bad_start_date"),
        (2, "empty_period"),
        (3, "bad_block_size"),
    ]


def test_end_to_end_job_resumes_after_interruption(
    spark, tmp_path, location, stopped_after
):
    write_tables(
        tmp_path,
        {"billing_lines": hourly([200, 500] * 12), "region_prefixes": PREFIXES},
    )
    latest_file = price_file(2, 1, [*rates_with_breakevens(0.9), "cut"])
    files = [price_file(1, 0, rates_with_breakevens(2)), latest_file]
    folder = price_folder(spark, tmp_path, files)

    def run_job():
        table_paths = (
            f"{tmp_path}/region_prefixes.parquet",
            f"{tmp_path}/billing_lines.parquet",
        )
        return recommendations.recommend_from_price_files(
            spark, folder.location, *table_paths, location, Evaluation(ONE_DAY)
        )

    with stopped_after(3):
        run_job()
    assert values(run_job(), "blocks") == [(2,)]
    assert prices.get_offer_table(spark, f"{location}/offers").version == 1
    assert values(read_table(spark, f"{location}/price_quarantine"), "*") == [
        (2, 10, "cut")
    ]

    price_folder(spark, tmp_path, [price_file(3, 2, rates_with_breakevens(0.5))])
    assert values(run_job(), "blocks") == [(5,)]


def test_incremental_recommendation_refresh_matches_full_recompute(spark, location):
    reassigned_line = line(0, 500, account="a")
    unchanged_line = line(0, 300, account="b")
    unmatched_line = line(5, 0, account="b", sku="unlisted")
    bill_df = bill(
        spark,
        [
            reassigned_line,
            reassigned_line,
            unchanged_line,
            unmatched_line,
            unmatched_line,
        ],
    )
    offers_df = make_offers_df(spark, rates_with_breakevens(0.01))
    store = recommendations.StoredRecommendations(
        location, offers_df, Evaluation(ONE_DAY)
    )
    store.create(bill_df)
    corrections = []

    def reassign_to(account):
        updated_line = {**reassigned_line, "line_item_usage_account_id": account}
        corrections.append(correction(len(corrections), 1, "upsert", updated_line))
        changes_df = store.refresh(
            bill_df, make_df(spark, corrections, schemas.BILLING_CORRECTIONS)
        )
        return values(
            changes_df, "account_id", "change_kind", "old_blocks", "new_blocks"
        )

    assert reassign_to(None) == [(None, "added", None, 5), ("a", "removed", 5, None)]
    corrections.append(correction(len(corrections), 1, "delete", unmatched_line))
    assert reassign_to(None) == [("b", "added", None, 3), ("b", "removed", 0, None)]
    assert reassign_to("b") == [(None, "removed", 5, None), ("b", "changed", 3, 8)]
    assert values(store.table.read(), "account_id", "blocks") == [("b", 8)]
