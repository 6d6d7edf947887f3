"""Test scenarios and trends with non-default periods and block sizes."""

from datetime import date, timedelta
from random import Random

import pytest

from baseload import ParameterError, Period
from baseload.operators import forecast, savings, scenarios, trends
from tests.brute_force import compute_breakeven_level
from tests.builders import (
    MONTH,
    ONE_DAY,
    at,
    hourly,
    line,
    make_capacity_lines_df,
    make_offers_df,
    rates_with_breakevens,
)
from tests.compare import values


def first_n_days(num_days: int) -> Period:
    return Period(MONTH.start, MONTH.start + timedelta(num_days))


@pytest.fixture
def offers(spark):
    return make_offers_df(spark, rates_with_breakevens(0.25))


@pytest.mark.parametrize("window_days", [1, 70, 201])
def test_rolling_windows_over_long_period_with_usage_gap(spark, offers, window_days):
    rng = Random(0)
    usage = [
        0 if 90 <= hour // 24 < 95 else rng.randint(1, 999) for hour in range(200 * 24)
    ]
    lines_df = make_capacity_lines_df(
        spark, [row for row in hourly(usage) if row["line_item_usage_amount"]]
    )
    result_df = scenarios.rolling_recommendation(
        lines_df, offers, first_n_days(200), window_days
    )

    windows = {
        end: usage[24 * (end - window_days) : 24 * end]
        for end in range(window_days, 201)
    }
    assert values(result_df, "end_date", "level") == [
        (at(24 * end).date(), compute_breakeven_level(window, 0.25))
        for end, window in windows.items()
        if any(window)
    ]


def test_block_value_curve_reports_marginal_savings(spark, offers):
    lines_df = make_capacity_lines_df(spark, hourly([25] * 12 + [10] * 6 + [-3]))
    curve_df = savings.block_value_curve(lines_df, offers, ONE_DAY, block_size=10)
    columns = "block_no", "full_hours", "used_units", "block_saving", "total_saving"
    assert values(curve_df, *columns) == [
        (1, 18, 180, 120, 120),
        (2, 12, 120, 60, 180),
        (3, 0, 60, 0, 180),
    ]


def test_excludes_outlier_day(spark, offers):
    lines_df = make_capacity_lines_df(
        spark, hourly([100] * 24 + [900] * 24 + [200] * 48)
    )
    result_df = scenarios.outlier_day_recommendation(
        lines_df, offers, first_n_days(4), block_size=50
    )
    assert values(result_df, "blocks", "outlier_days", "clean_blocks") == [(18, 1, 4)]


def test_on_demand_discount_reduces_recommended_blocks(spark, offers):
    rows = hourly([200] * 18 + [900] * 6)
    for row in rows:
        row["line_item_unblended_cost"] = row["line_item_usage_amount"] / 2
    result_df = scenarios.billed_price_recommendation(
        make_capacity_lines_df(spark, rows), offers, ONE_DAY
    )
    assert values(result_df, "blocks", "billed_breakeven", "billed_blocks") == [
        (9, 0.5, 2)
    ]


def test_purchase_ladder_never_reduces_held_blocks(spark, offers):
    lines_df = make_capacity_lines_df(spark, hourly([700] * 336 + [100] * 168))
    dates = [date(2020, 1, day) for day in (22, 8, 15, 29)]
    ladder_df = scenarios.purchase_ladder(lines_df, offers, MONTH, dates)
    rounds = values(
        ladder_df, "round_date", "target_blocks", "bought_blocks", "held_blocks"
    )
    assert [row[1:] for row in rounds] == [(7, 4, 4), (7, 2, 6), (1, 0, 6), (0, 0, 6)]


def test_level_shift_ties_resolve_to_earliest_date(spark):
    # Splitting after day 1 or after day 5 gives exactly the same residual sum of squares.
    daily_totals = [3, -1, 1, 1, 1, -1, -1, -1, -1, -1]
    rows = [
        line(24 * day, f"{total * scale:.4f}", account=str(scale))
        for day, total in enumerate(daily_totals)
        for scale in (0.0007, 1, 3.3, 12345.6789)
    ]
    shifts_df = trends.usage_level_shifts(
        make_capacity_lines_df(spark, rows), first_n_days(10), min_days=1
    )
    assert values(shifts_df, "shift_date") == [(date(2020, 1, 2),)] * 4


def test_trend_fits_linear_usage_exactly(spark):
    lines_df = make_capacity_lines_df(
        spark, [line(24 * day, 24 * (10 + 2 * day)) for day in range(5)]
    )
    trend_df = trends.usage_trend(lines_df, first_n_days(5), days_ahead=3)
    (row,) = values(trend_df, "mean_units", "slope", "r_squared", "projected_units")
    assert row == pytest.approx((14, 2, 1, 22))


@pytest.mark.parametrize(
    "operator", [trends.usage_trend, trends.usage_level_shifts, forecast.usage_forecast]
)
def test_rejects_period_too_short_to_fit_model(spark, operator):
    with pytest.raises(ParameterError):
        operator(make_capacity_lines_df(spark, []), ONE_DAY)
