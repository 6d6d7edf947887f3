"""Test the multi-year schedule on hand-computed cases and its kernels against brute force."""

from datetime import date, timedelta
from itertools import product

import numpy as np
import pytest

from baseload import schemas
from baseload.functions.kernels import ON_DEMAND, optimize_leases, expected_block_usage
from baseload.operators.schedule import (
    Outlook,
    expected_growth,
    multi_year_purchase_schedule,
)
from baseload.plans.reservations import queries
from tests.builders import (
    MONTH,
    ONE_DAY,
    START,
    make_df,
    hourly,
    make_capacity_lines_df,
    make_offers_df,
    rate,
    reservation,
    reserved_rates,
)
from tests.compare import collect_rows, values

DETERMINISTIC_OUTLOOK = Outlook(trend_weight=0, growth_spread=0, yearly_survival=1)
RATES = [
    rate("od", "1"),
    *reserved_rates("short", "100", "0.6"),
    *reserved_rates("short-but-dear", "100", "0.7", location="elsewhere"),
    *reserved_rates("long", "100", "0.3", lease="3yr"),
]


def build_schedule(spark, amounts, outlook, reservations, rates):
    return multi_year_purchase_schedule(
        make_capacity_lines_df(spark, hourly(amounts)),
        make_offers_df(spark, rates),
        make_df(spark, reservations, schemas.RESERVATIONS),
        ONE_DAY,
        outlook,
    )


def collect_schedule(spark, amounts, outlook, reservations=(), rates=RATES):
    schedule_df = build_schedule(spark, amounts, outlook, reservations, rates)
    return values(schedule_df, "purchase_date", "action", "ratecode", "blocks")


def test_optimize_leases_matches_brute_force():
    rng = np.random.default_rng(0)
    avoided_costs = rng.random((40, 7))
    lengths = np.array([2, 3])
    costs = rng.random((40, 2)) * lengths
    lease_types, savings = optimize_leases(avoided_costs, lengths, costs)

    def compute_savings(block: int, schedule) -> float:
        total, lease_end = 0.0, 0
        for start, lease_type in enumerate(schedule):
            if lease_type != ON_DEMAND:
                if start < lease_end:
                    return -np.inf
                lease_end = start + lengths[lease_type]
                total += (
                    avoided_costs[block, start:lease_end]
                    - costs[block, lease_type] / lengths[lease_type]
                ).sum()
        return total

    for block in range(40):
        best = max(
            compute_savings(block, schedule)
            for schedule in product([ON_DEMAND, 0, 1], repeat=7)
        )
        assert (
            compute_savings(block, lease_types[block]),
            savings[block].sum(),
        ) == pytest.approx((best, best))


def test_expected_block_usage_matches_hourly_clipping():
    rng = np.random.default_rng(0)
    usage = np.sort(rng.integers(-200, 900, 50).clip(0)).astype(float)
    scales = rng.uniform(0.5, 2, (3, 4))
    weights = rng.random((3, 4))
    edges = np.arange(12)[:, None] * 100 + rng.uniform(0, 300, 4)
    block_usage = np.clip(
        usage[:, None, None, None] * scales - edges[:-1, None, :], 0, 100
    ).mean(axis=0)
    expected = (block_usage * weights).sum(axis=1)
    assert expected_block_usage(usage, scales, weights, edges) == pytest.approx(
        expected
    )


def test_buys_and_renews_long_lease_for_large_deterministic_load(spark):
    assert collect_schedule(spark, [100_000] * 24, DETERMINISTIC_OUTLOOK) == [
        (date(2020, 1, 2), "buy", "long.u", 1000),
        (date(2023, 1, 1), "renew", "long.u", 1000),
    ]


def test_renews_blocks_when_existing_reservation_expires(spark):
    reservations = [reservation(1, 300, -100, 24 + 8760)]
    short_lease_rates = RATES[:3]
    outlook = Outlook(years=2, trend_weight=0, growth_spread=0, yearly_survival=1)
    assert collect_schedule(
        spark, [500] * 24, outlook, reservations, short_lease_rates
    ) == [
        (date(2020, 1, 2), "buy", "short.u", 2),
        (date(2021, 1, 1), "renew", "short.u", 5),
    ]


@pytest.mark.parametrize(
    "spans, first_purchase",
    [
        ([(1000, -100, 24 * 73)], date(2020, 4, 2)),
        ([(1000, -100, 24 * 8)], date(2020, 1, 2)),
        ([(250, 500.5, 3000), (400, 2800, 12_000.25)], date(2020, 1, 2)),
    ],
)
def test_savings_match_simulation_when_reservations_change_mid_quarter(
    spark, spans, first_purchase
):
    daily_profile = [1000] * 20 + [700, 1300, 0, 2000]
    reservations = [reservation(number, *span) for number, span in enumerate(spans)]
    purchases = collect_rows(
        build_schedule(
            spark, daily_profile, DETERMINISTIC_OUTLOOK, reservations, RATES[:3]
        )
    )

    hours = np.arange(24 * 365 * 6)
    reserved_before = sum(
        units * ((start <= hours) & (hours < end)) for units, start, end in spans
    )
    reserved_after = reserved_before.copy()
    for row in purchases:
        start, end = (
            (row[name] - START) // timedelta(hours=1) for name in ("start_at", "end_at")
        )
        reserved_after[start:end] += 100 * row["blocks"]
    demand = np.resize(daily_profile, len(hours))
    avoided_cost = (
        np.minimum(demand, reserved_after) - np.minimum(demand, reserved_before)
    ).sum()

    assert min(row["purchase_date"] for row in purchases) == first_purchase
    saving, cost = (
        sum(row[name] for row in purchases) for name in ("expected_saving", "term_cost")
    )
    # The schedule values partial days using the full-day profile; the hourly simulation does not.
    assert saving == pytest.approx(avoided_cost - cost, abs=2000)


def test_expected_growth_detects_only_steady_trends(spark):
    period = MONTH.spanning(MONTH.following())
    hours = np.arange(1440)
    noisy_profiles = np.random.default_rng(0).normal(1, 0.2, (20, 1440)).clip(0)
    profiles = [
        np.exp(0.3 * hours / 8760),
        np.where(hours < 700, 1, 2),
        *noisy_profiles,
    ]
    rows = [
        (i, (profile * 1e7).astype(int).tolist()) for i, profile in enumerate(profiles)
    ]
    usage_df = spark.createDataFrame(rows, "number int, hours array<long>")
    growth_df = usage_df.withColumn(
        "growth", expected_growth(period, Outlook(trend_weight=1))
    )
    steady, level_shift, *flat = (
        growth for _, growth in values(growth_df, "number", "growth")
    )

    assert steady == pytest.approx(0.3, abs=1e-3)
    assert abs(level_shift) < 0.03 and np.abs(flat).mean() < 0.03


def test_low_survival_rate_buys_short_lease_for_base_load_only(spark):
    rates = [*RATES[:3], *reserved_rates("long", "100", "0.5", lease="3yr")]
    low_survival_outlook = Outlook(trend_weight=0, growth_spread=0, yearly_survival=0.6)
    assert collect_schedule(
        spark, [200, 200, 900] * 8, low_survival_outlook, rates=rates
    ) == [(date(2020, 1, 2), "buy", "short.u", 2)]


@pytest.mark.parametrize("data", ["medium_dir", "awkward_dir"])
def test_scheduled_purchases_have_positive_expected_savings(request, spark, data):
    rows = collect_rows(
        queries.multi_year_purchase_schedule(spark, request.getfixturevalue(data))
    )
    assert {row["leaseterm"] for row in rows} == {1, 3}
    for row in rows:
        assert row["blocks"] > 0 and row["expected_saving"] > 0
        assert date(2020, 3, 1) <= row["purchase_date"] < date(2024, 3, 1)
