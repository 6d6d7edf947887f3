"""Tests for parameter validation in Period, Capacity and Evaluation."""

from datetime import date, datetime

import pytest

from baseload import Capacity, Evaluation, ParameterError, Period
from tests.builders import MONTH


def test_period_end_is_exclusive():
    assert (MONTH.days, MONTH.hours) == (30, 720)
    assert MONTH.following() == Period.parse("2020-01-31", "2020-03-01")
    assert Period.ending(date(2020, 1, 31), 30) == MONTH
    assert [day for day in range(7) if MONTH.is_weekend(day)] == [3, 4]


@pytest.mark.parametrize(
    "start, end",
    [
        ("2020-01-01", "2020-01-01"),
        ("2020-02-01", "2020-01-01"),
        ("2020-02-30", "2020-03-05"),
        ("20200101", "2020-03-05"),
        ("2020-01-01", None),
    ],
)
def test_period_rejects_invalid_dates(start, end):
    with pytest.raises(ParameterError):
        Period.parse(start, end)


def test_period_rejects_partial_days():
    with pytest.raises(ParameterError):
        Period(datetime(2020, 1, 1, 12), datetime(2020, 1, 3))


@pytest.mark.parametrize(
    "options",
    [
        {"block_size": 0},
        {"block_size": 2.5},
        {"block_size": True},
        {"account": ""},
        {"account": 7},
    ],
)
def test_evaluation_rejects_invalid_options(options):
    with pytest.raises(ParameterError):
        Evaluation(MONTH, **options)


@pytest.mark.parametrize(
    "options", [{"service": ""}, {"usage_types": ()}, {"usage_types": "Read"}]
)
def test_capacity_rejects_invalid_options(options):
    with pytest.raises(ParameterError):
        Capacity(**options)
