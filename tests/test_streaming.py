"""Test streaming jobs with late data, duplicate input and mid-batch failures."""

from itertools import count

import pyarrow.parquet as pq
import pytest

from baseload import Evaluation, ParameterError, schemas
from baseload.operators.pricing import get_list_prices
from baseload.streaming.base import (
    StreamJob,
    write_replay_files,
    replay_parquet_stream,
    read_parquet_stream,
)
from baseload.streaming.offers import OfferRefreshStream
from baseload.streaming.purchases import IdleReservationStream, RecommendationStream
from baseload.streaming.usage import (
    HourlyUsageStream,
    ResourceSessionStream,
    TrailingSpendStream,
)
from tests.builders import (
    ONE_DAY,
    make_arrow_table,
    at,
    bill,
    make_df,
    hourly,
    line,
    make_offers_df,
    prefixes,
    price_file,
    price_list,
    rate,
    rates_with_breakevens,
    reservation,
)
from tests.compare import values


@pytest.fixture
def location(tmp_path) -> str:
    return str(tmp_path / "job")


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes any rows to a new source file and runs a job until caught up."""
    source_dir = tmp_path / "inbox"
    source_dir.mkdir()
    file_ids = count()

    def write_and_process(job: StreamJob, *rows: dict):
        if rows:
            pq.write_table(
                make_arrow_table(rows, job.input_schema),
                source_dir / f"{next(file_ids)}.parquet",
            )
        return job.catch_up(
            read_parquet_stream(
                spark, str(source_dir), job.input_schema, files_per_batch=1
            )
        )

    return write_and_process


@pytest.mark.parametrize("commits", [1, 2])
def test_counts_on_time_lines_exactly_once(
    spark, location, deliver, stopped_after, commits
):
    on_time = line(0, 1, delay_hours=72)
    late = line(0, 50, delay_hours=72.001)
    deliver(HourlyUsageStream(spark, location), on_time, on_time, late, line(900, 4))
    new_lines = line(0.5, 2), line(1, 60, delay_hours=99)
    with stopped_after(commits):
        deliver(HourlyUsageStream(spark, location), on_time, late, *new_lines)
    job = HourlyUsageStream(spark, location)

    hourly_usage = values(deliver(job), "usage_hour", "units", "line_count")
    assert hourly_usage == [(at(0), 3, 2), (at(900), 4, 1)]
    assert values(job.late_lines.read(), "amount") == [(50,), (60,)]


def test_late_line_merges_sessions_across_weeks(
    spark, location, deliver, stopped_after
):
    job = ResourceSessionStream(spark, location)
    assert (
        deliver(job, line(-200, 8), line(119, 1), line(124, 2), line(126.6, 16)).count()
        == 4
    )
    with stopped_after(0):
        deliver(job, line(121.5, 4, pricing_term="Reserved"))

    resumed_df = deliver(ResourceSessionStream(spark, location))
    assert values(resumed_df, "first_at", "last_at", "units") == [
        (at(-200), at(-200), 8),
        (at(119), at(124), 7),
        (at(126.6), at(126.6), 16),
    ]


def test_batch_retry_is_idempotent_and_checkpoint_loss_is_detected(spark, location):
    job = TrailingSpendStream(
        spark, location, get_list_prices(price_list(spark, [rate("od", "0.5")]))
    )
    first_df = bill(spark, [line(0, 10)])
    second_df = bill(spark, [line(23, 4), line(1, 1, sku=None)])
    job.apply(first_df, 0)
    job.apply(second_df, 1)
    job.apply(second_df, 1)

    assert values(
        job.result(), "window_end", "units", "list_cost", "unpriced_lines"
    ) == [(at(24 * day).date(), 15, 7.0, 1) for day in range(1, 8)]
    with pytest.raises(RuntimeError, match="checkpoint"):
        job.apply(first_df, 0)


def test_new_sku_replaces_offers_for_its_series(
    spark, location, deliver, stopped_after
):
    rates = rates_with_breakevens(0.01, 0.9, sku="A") + rates_with_breakevens(
        0.01, sku="B"
    )

    def make_job():
        return RecommendationStream(
            spark, location, make_offers_df(spark, rates), Evaluation(ONE_DAY)
        )

    deliver(make_job(), line(0, 200, sku="A", region=None), line(0, 700, sku="A"))
    with stopped_after(1):
        deliver(make_job(), line(0, 100, sku="B", region=None))

    assert values(deliver(make_job()), "region", "ratecode", "blocks") == [
        (None, "B0.u", 3),
        ("home-1", "A0.u", 7),
        ("home-1", "A1.u", 0),
    ]


def test_rejects_resume_with_changed_parameters(spark, location):
    offers_df = make_offers_df(spark, [])
    RecommendationStream(spark, location, offers_df, Evaluation(ONE_DAY))
    with pytest.raises(ParameterError, match="new location"):
        RecommendationStream(
            spark, location, offers_df, Evaluation(ONE_DAY.following())
        )


def test_rejects_resume_with_changed_prices_or_reservations(spark, location):
    def init_spend_job(price):
        prices_df = get_list_prices(price_list(spark, [rate("od", str(price))]))
        TrailingSpendStream(spark, f"{location}/spend", prices_df)

    def init_alert_job(units):
        reservations_df = make_df(
            spark, [reservation(1, units, 0, 20)], schemas.RESERVATIONS
        )
        IdleReservationStream(spark, f"{location}/alerts", reservations_df, ONE_DAY)

    for init_job in (init_spend_job, init_alert_job):
        init_job(1)
        with pytest.raises(ParameterError, match="new location"):
            init_job(10)


def test_late_lines_split_and_retract_alerts(spark, location, deliver, stopped_after):
    reservations_df = make_df(
        spark, [reservation(1, 100, 0.5, 20)], schemas.RESERVATIONS
    )
    columns = "alert_start", "alert_hours", "idle_units"
    job = IdleReservationStream(spark, location, reservations_df, ONE_DAY)

    assert values(job.result(), *columns) == [(at(1), 19, 1900)]
    split_alerts_df = deliver(job, line(7, 100, pricing_term="Reserved"), line(8, 40))
    assert values(split_alerts_df, *columns) == [(at(1), 6, 600), (at(8), 12, 1160)]
    with stopped_after(1):
        deliver(job, line(3, 100), *hourly([60, 30], first_hour=8))
    resumed_df = deliver(
        IdleReservationStream(spark, location, reservations_df, ONE_DAY)
    )
    assert values(resumed_df, *columns) == [(at(9), 11, 1070)]


def test_only_newer_file_replaces_catalog(spark, location, deliver, stopped_after):
    rates = rates_with_breakevens(0.5)

    def make_job():
        return OfferRefreshStream(spark, location, prefixes(spark))

    catalogs = ["kept", "tied", "emptied"]
    deliver(
        make_job(), *(price_file(i, 5, rates, name) for i, name in enumerate(catalogs))
    )
    with stopped_after(1):
        deliver(
            make_job(), price_file(7, 5, rates, "tied"), price_file(8, 9, [], "emptied")
        )
    result_df = deliver(
        make_job(), price_file(9, 6, rates, "emptied"), price_file(10, 1, rates, "kept")
    )

    assert values(result_df, "catalog_name", "file_id") == [("kept", 0), ("tied", 7)]


def test_replay_emits_all_rows_across_multiple_batches(spark, tmp_path):
    source_dir = write_replay_files(
        bill(spark, hourly(range(60))).coalesce(1), str(tmp_path / "bill")
    )
    batch_sizes = []
    writer = replay_parquet_stream(spark, source_dir, schemas.BILLING_LINES).writeStream
    writer.foreachBatch(lambda df, _: batch_sizes.append(df.count())).trigger(
        availableNow=True
    )
    writer.start(checkpointLocation=str(tmp_path / "checkpoint")).awaitTermination()

    assert (len(batch_sizes), sum(batch_sizes)) == (3, 60)


def test_backfill_resumes_after_interruption(spark, tmp_path, location, stopped_after):
    source_dir = write_replay_files(
        bill(spark, hourly(range(60))).coalesce(1), str(tmp_path / "bill")
    )
    with stopped_after(2):
        ResourceSessionStream(spark, location).backfill(source_dir)
    assert values(
        ResourceSessionStream(spark, location).backfill(source_dir), "line_count"
    ) == [(60,)]


def test_backfill_ingests_files_added_between_runs(spark, tmp_path, location):
    (source_dir := tmp_path / "bill").mkdir()
    for num_files in (2, 4, 6):
        for hour in (num_files - 1, num_files):
            arrow_table = make_arrow_table([line(hour, 1)], schemas.BILLING_LINES)
            pq.write_table(arrow_table, source_dir / f"{hour}.parquet")
        sessions_df = ResourceSessionStream(spark, location).backfill(str(source_dir))
        assert values(sessions_df, "line_count") == [(num_files,)]


def test_batch_writes_output_only_for_affected_series(spark, location):
    offers_df = make_offers_df(spark, rates_with_breakevens(0.01))
    job = RecommendationStream(spark, location, offers_df, Evaluation(ONE_DAY))
    job.apply(bill(spark, [line(0, 100, account=str(n)) for n in range(300)]), 0)
    job.apply(bill(spark, [line(0, 100, account=str(n)) for n in range(3)]), 1)

    _, written_df = job.output.stored.last_change()
    assert written_df.where("NOT is_marker").count() == 3
    assert values(job.result().groupBy("blocks").count(), "*") == [(1, 297), (2, 3)]
