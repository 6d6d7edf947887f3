"""Test purchase recommendations on series small enough to verify by hand or by brute force."""

from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from baseload import Capacity
from baseload.operators import pricing, recommend
from baseload.operators.lines import filter_capacity_lines
from baseload.schemas import SchemaError
from tests import brute_force
from tests.builders import (
    MONTH,
    ONE_DAY,
    at,
    bill,
    hourly,
    line,
    make_capacity_lines_df,
    make_offers_df,
    prefixes,
    price_list,
    rates_with_breakevens,
)
from tests.compare import collect_rows, values

SIX_HOUR_AMOUNTS = [500, 600, 900, 900, 300, 900]


def collect_recommendations(spark, rows, *breakevens, period=ONE_DAY, **options):
    """Return the recommended (level, blocks) of a single series for each break-even."""
    offers_df = make_offers_df(spark, rates_with_breakevens(*breakevens))
    result_df = recommend.recommended_blocks(
        make_capacity_lines_df(spark, rows), offers_df, period, **options
    )
    return [row[1:] for row in values(result_df, "ratecode", "level", "blocks")]


def test_recommends_level_at_exact_breakeven(spark):
    assert collect_recommendations(
        spark, hourly(SIX_HOUR_AMOUNTS * 4), 0, 0.5, 0.51, 1, 1.2
    ) == [
        (900, 9),
        (900, 9),
        (600, 6),
        (300, 3),
        (0, 0),
    ]


def test_aggregates_usage_by_hour_across_resources(spark):
    rows = [line(0, 100, resource="x"), line(0.12, 200, resource="y"), line(0.5, None)]
    assert collect_recommendations(spark, rows, 0.01) == [(300, 3)]


def test_counts_zero_usage_hours_and_excludes_period_end(spark):
    rows = [line(719, 500), line(720, 900), line(-1, 900)]
    assert collect_recommendations(spark, rows, 0.001, 0.002, period=MONTH) == [
        (500, 5),
        (0, 0),
    ]


def test_rounds_blocks_down_for_any_block_size(spark):
    rows = hourly(["299.9999"] * 24)
    assert collect_recommendations(spark, rows, 0.5) == [(Decimal("299.9999"), 2)]
    assert collect_recommendations(
        spark, rows, 0.5, block_size=7, whole_units=True
    ) == [(299, 42)]


def test_retains_series_without_matching_offer(spark):
    assert collect_recommendations(spark, hourly([500] * 24, sku="unlisted"), 0.5) == [
        (0, 0)
    ]


def test_filters_capacity_by_service_term_and_whole_word_match(spark):
    matching_types = ["Nodes", "AB1-Nodes", "x.Nodes-large", "éNodes"]
    usage_types = [*matching_types, "SubNodes", "_Nodes", None]
    rows = [
        line(0, 1, usage_type=name, product_servicecode="Cache") for name in usage_types
    ]
    rows += [line(0, 1, usage_type="Nodes"), {**rows[0], "pricing_term": "Reserved"}]
    filtered_df = filter_capacity_lines(
        bill(spark, rows), Capacity("Cache", ("Nodes",))
    )
    assert values(filtered_df, "usage_type") == [
        (name,) for name in sorted(matching_types)
    ]


def test_rejects_floating_point_amounts(spark):
    amount = "line_item_usage_amount"
    bill_df = bill(spark, []).selectExpr(
        f"* EXCEPT ({amount})", f"double({amount}) AS {amount}"
    )
    with pytest.raises(SchemaError, match="is double"):
        filter_capacity_lines(bill_df)


def test_peak_mode_recommends_peak_when_offer_can_break_even(spark):
    offers_df = make_offers_df(spark, rates_with_breakevens(0.2, 1, 1.01))
    result_df = recommend.recommendation_peak_mode(
        make_capacity_lines_df(spark, hourly(SIX_HOUR_AMOUNTS)), offers_df, ONE_DAY
    )
    assert values(result_df, "ratecode", "blocks", "peak_blocks", "average_units") == [
        ("S0.u", 5, 9, 4100 / 25),
        ("S1.u", 0, 9, 4100 / 25),
        ("S2.u", 0, 0, 4100 / 25),
    ]


def test_report_includes_block_price_and_hourly_usage(spark):
    offers_df = pricing.build_offer_table(
        price_list(spark, rates_with_breakevens(0.25)), prefixes(spark)
    )
    rows = [
        *hourly(SIX_HOUR_AMOUNTS, resource="b"),
        line(0, 0, resource="a"),
        line(0, 0, resource=None),
    ]
    report_df = recommend.recommendation_report(
        make_capacity_lines_df(spark, rows), offers_df, ONE_DAY, block_size=50
    )

    (row,) = collect_rows(recommend.with_hourly_usage_map(report_df, ONE_DAY))
    assert (row["blocks"], row["ondemand"], row["resourceids"]) == (6, 50, ["a", "b"])
    assert row["recommendedsavingsforterm"] == 6 * 50 * 8760 * 0.75
    assert row["usageperhour"] == [
        (at(hour), x) for hour, x in enumerate(SIX_HOUR_AMOUNTS + [0] * 18)
    ]


HOUR_AMOUNT_STRATEGY = st.tuples(st.integers(0, 23), st.integers(-300, 900))
LINES_STRATEGY = st.lists(HOUR_AMOUNT_STRATEGY, min_size=1, max_size=60)


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    all_series=st.lists(LINES_STRATEGY, min_size=15, max_size=15),
    breakevens=st.lists(st.floats(-0.1, 1.2), min_size=4, max_size=4),
)
def test_levels_match_brute_force(spark, all_series, breakevens):
    rows = [
        line(h, x, account=str(i))
        for i, pairs in enumerate(all_series)
        for h, x in pairs
    ]
    offers_df = make_offers_df(
        spark, rates_with_breakevens(*breakevens, 1 / 24, 2 / 24, 3 / 24)
    )
    result_rows = collect_rows(
        recommend.recommended_blocks(
            make_capacity_lines_df(spark, rows), offers_df, ONE_DAY
        )
    )

    assert len(result_rows) == 15 * 7
    for row in result_rows:
        pairs = all_series[int(row["account_id"])]
        hourly_usage = [sum(x for h, x in pairs if h == hour) for hour in range(24)]
        assert row["level"] == brute_force.compute_breakeven_level(
            hourly_usage, row["breakevenpercentage"]
        )
