"""Tests for pooled purchases and their proportional and fair-share allocation to accounts."""

import pytest

from baseload import schemas
from baseload.operators import pooling
from tests.builders import (
    ONE_DAY,
    make_df,
    hourly,
    make_capacity_lines_df,
    make_offers_df,
    rates_with_breakevens,
)
from tests.compare import values


@pytest.fixture
def pool(spark):
    """Build inputs for one payer's three accounts, totaling 300 units at night and 750 by day."""
    usage = {"small": (50, 50), "medium": (250, 200), "large": (0, 500)}
    rows = [
        row
        for account, (night_units, day_units) in usage.items()
        for row in hourly(
            [night_units] * 12 + [day_units] * 12, account=account, region=None
        )
    ]
    accounts = [
        {"account_id": account, "payer_account_id": "payer"} for account in usage
    ]
    offers_df = make_offers_df(spark, rates_with_breakevens(0.6))
    return (
        make_capacity_lines_df(spark, rows),
        offers_df,
        make_df(spark, accounts, schemas.ACCOUNTS),
        ONE_DAY,
    )


def test_pooling_recommends_more_blocks_than_separate_accounts(pool):
    result_df = pooling.payer_pooled_blocks(*pool)
    assert values(result_df, "account_count", "blocks", "separate_blocks") == [
        (3, 3, 2)
    ]


def test_chargeback_is_proportional_to_covered_units_and_sums_to_cost(pool):
    rows = values(
        pooling.pooled_chargeback(*pool), "account_id", "covered_units", "charge"
    )
    covered_units = {
        "large": 12 * 200,
        "medium": 12 * (250 + 80),
        "small": 12 * (50 + 20),
    }
    assert rows == [
        (account, pytest.approx(units), pytest.approx(0.6 * units))
        for account, units in covered_units.items()
    ]


def test_fair_share_redistributes_unused_capacity(pool):
    result_df = pooling.fair_share_coverage(*pool)
    assert values(result_df, "account_id", "covered_units", "short_hours") == [
        ("large", 12 * 125, 12),
        ("medium", 12 * (250 + 125), 12),
        ("small", 24 * 50, 0),
    ]
