"""Test existing reservations at their start and end boundaries."""

from datetime import date, timedelta
from decimal import Decimal
from random import Random

import pytest

from baseload import schemas
from baseload.operators import reservations
from tests.builders import (
    MONTH,
    ONE_DAY,
    at,
    make_df,
    hourly,
    line,
    make_capacity_lines_df,
    reservation,
)
from tests.compare import values


def held(spark, rows):
    return make_df(spark, rows, schemas.RESERVATIONS)


def test_reservation_is_active_for_hours_starting_within_its_term(spark):
    reservations_df = held(
        spark, [reservation(1, 100, 0.5, 3), reservation(2, 100, 2, 2.1)]
    )
    lines_df = make_capacity_lines_df(spark, hourly([150] * 4))
    result_df = reservations.reservation_utilization(lines_df, reservations_df, ONE_DAY)
    assert values(result_df, "held_units", "demand_units", "used_units") == [
        (300, 600, 250)
    ]


def test_amortizes_fees_over_months_overlapping_the_term(spark):
    fees = {"upfront_paid": Decimal(300), "hourly_fee": Decimal(1)}
    reservations_df = held(spark, [reservation(1, 1, 720, 1440, **fees)])
    result_df = reservations.reservation_amortization(reservations_df)
    assert values(
        result_df, "cost_month", "upfront_cash", "amortized_upfront", "recurring_cost"
    ) == [
        (date(2020, 1, 1), 300, pytest.approx(10), 24),
        (date(2020, 2, 1), 0, pytest.approx(290), 696),
    ]


def test_idle_units_are_shareable_only_within_same_hour_and_pool(spark):
    rows = [
        line(0, 40),
        *hourly([500, 30, 500], account="b"),
        line(1, 900, account="outsider"),
    ]
    payers_df = make_df(
        spark, [{"account_id": "b", "payer_account_id": "a"}], schemas.ACCOUNTS
    )
    result_df = reservations.reservation_sharing_potential(
        make_capacity_lines_df(spark, rows),
        held(spark, [reservation(1, 100, 0, 2)]),
        payers_df,
        ONE_DAY,
    )
    assert values(result_df, "payer_id", "idle_units", "shareable_units") == [
        ("a", 160, 90)
    ]


@pytest.mark.parametrize("window_days", [3, 30, 31])
def test_free_windows_match_brute_force(spark, window_days):
    rng = Random(window_days)
    accounts = [f"{number:02d}" for number in range(40)]
    spans = [
        (rng.randrange(-96, 800, 12), rng.choice([0, 12, 24, 200])) for _ in range(100)
    ]
    reservation_rows = [
        reservation(number, 100, start, start + hours, account_id=rng.choice(accounts))
        for number, (start, hours) in enumerate(spans)
    ]
    rows = [
        line(24 * day, day, account=account)
        for account in accounts
        for day in range(30)
    ]

    def compute_expected(account: str) -> tuple:
        account_rows = [row for row in reservation_rows if row["account_id"] == account]
        free_start_days = [
            day
            for day in range(31 - window_days)
            for window_start, window_end in [
                (at(24 * day), at(24 * (day + window_days)))
            ]
            if not any(
                max(window_start, row["start_at"]) < min(window_end, row["end_at"])
                for row in account_rows
            )
        ]
        if not free_start_days:
            return account, 0, None, None
        units = sum(range(free_start_days[-1], free_start_days[-1] + window_days))
        return (
            account,
            len(free_start_days),
            MONTH.start + timedelta(free_start_days[-1]),
            units,
        )

    result_df = reservations.reservation_free_windows(
        make_capacity_lines_df(spark, rows),
        held(spark, reservation_rows),
        MONTH,
        window_days,
    )
    columns = "account_id", "free_windows", "start_date", "total_units"
    assert values(result_df, *columns) == [
        compute_expected(account) for account in accounts
    ]
