"""Test the built-in queries on small inputs against hand-calculated results.

Each example covers an edge case: a tie, a null key or an exact threshold.
"""

from datetime import date
from decimal import Decimal

import pytest

from baseload.plans.catalog import discover_queries
from tests.builders import (
    PREFIXES,
    READS,
    at,
    hourly,
    line,
    price_file,
    rate,
    rates_with_breakevens,
    reservation,
    reserved_rates,
    write_tables,
)
from tests.compare import values

HALF_BREAKEVEN_RATES = rates_with_breakevens(0.5)


@pytest.fixture
def result(spark, tmp_path):
    """Return a helper that runs a query on the given tables and collects space-separated columns."""

    def run_query(query_name: str, columns: str, **tables):
        data_dir = write_tables(
            tmp_path,
            {"price_list": HALF_BREAKEVEN_RATES, "region_prefixes": PREFIXES, **tables},
        )
        return values(discover_queries()[query_name](spark, data_dir), *columns.split())

    return run_query


def test_price_version_closes_when_price_string_changes_or_rate_is_removed(result):
    snapshots = [(0, ["9", "1"]), (5, ["1"]), (7, ["1.0"]), (7, []), (9, ["1.0"])]
    files = [
        price_file(file_id, hour, [rate("r", price) for price in prices])
        for file_id, (hour, prices) in enumerate(snapshots)
    ]
    columns = "version_no priceperunit valid_from valid_to"
    assert result("price_history", columns, price_files=files) == [
        (1, "1", at(0), at(7)),
        (2, "1.0", at(7), at(7)),
        (3, "1.0", at(9), None),
    ]


def test_offer_changes_ignores_differences_within_tolerance(result):
    def make_offers(**breakevens):
        return [
            r
            for sku, breakeven in breakevens.items()
            for r in rates_with_breakevens(breakeven, sku=sku)
        ]

    old_rates = make_offers(same=0.5, moved=0.5, gone=0.5)
    new_rates = make_offers(same=0.5 + 5e-10, moved=0.5 + 2e-9, new=0.25)
    files = [price_file(1, 3, old_rates), price_file(2, 3, new_rates)]
    assert result(
        "offer_changes", "sku change_kind", price_list=old_rates, price_files=files
    ) == [
        ("gone", "removed"),
        ("moved", "repriced"),
        ("new", "added"),
    ]


def test_text_order_repricing_compares_prices_lexicographically(result):
    rates = [rate("a", "8"), rate("b", "10"), *reserved_rates("r", "0", "2")]
    rates += rates_with_breakevens(0.5, sku="unaffected")
    columns = "sku breakeven text_breakeven"
    assert result("text_order_repricing", columns, price_list=rates) == [
        ("S", 0.2, 0.25)
    ]


def test_price_list_faults_reports_every_failed_check_per_row(result):
    rates = [
        *HALF_BREAKEVEN_RATES,
        HALF_BREAKEVEN_RATES[0],
        rate("free", "0", "F"),
        rate("minus", "-0.1", "M", termtype="ondemand"),
    ]
    rates += reserved_rates("ten", None, "1", "F", "10yr", usagetype=f"ZZ9-{READS}")
    assert result("price_list_faults", "ratecode fault", price_list=rates) == [
        ("S.od", "repeated"),
        ("minus", "price"),
        ("minus", "term_type"),
        *(
            ("ten.h", fault)
            for fault in ("lease", "no_ondemand", "no_upfront", "prefix")
        ),
    ]


def test_duplicate_offers_normalizes_lease_terms_and_ignores_identical_rows(result):
    rates = HALF_BREAKEVEN_RATES * 2 + reserved_rates(
        "a", "0", "0.25", lease="3yr", offeringclass=None
    )
    rates += reserved_rates("B", None, "0.1", lease="3 yr", offeringclass=None)
    columns = "leaseterm offeringclass ratecodes min_breakeven max_breakeven"
    assert result("duplicate_offers", columns, price_list=rates) == [
        (3, None, ["B.h", "a.u"], 0.25, 0.25)
    ]


def test_regions_with_equal_cost_share_a_rank(result):
    products = [
        ("a", "", "0.25"),
        ("b", "FAR1-", "0.25"),
        ("c", "", "0.5"),
        ("d", "ZZ9-", "0.1"),
    ]
    rates = [rate(f"{sku}.od", "1", sku) for sku, _, _ in products]
    for sku, prefix, fee in products:
        rates += reserved_rates(sku, "0", fee, sku, usagetype=prefix + READS)
    columns = "ratecode cost_rank cheapest_region cost_ratio"
    assert result("region_price_ranking", columns, price_list=rates) == [
        ("a.u", 1, "far-1", 1.0),
        ("b.u", 1, "far-1", 1.0),
        ("c.u", 3, "far-1", 2.0),
    ]


def test_breakeven_of_exactly_one_counts_as_priced(result):
    rates = [
        *rates_with_breakevens(1, sku="even"),
        *rates_with_breakevens(1.01, sku="dear"),
    ]
    rates += [
        rate("1", "1", "bare"),
        rate("2", "1", "open"),
        *reserved_rates("3", None, "1", "open"),
    ]
    skus = ["even", "dear", "bare", "open", "Even", None]
    lines = [line(0, 5, account=str(sku), sku=sku) for sku in skus]
    assert result(
        "unpriced_usage", "sku reason", price_list=rates, billing_lines=lines
    ) == [
        (None, "no_sku"),
        ("Even", "unknown_sku"),
        ("bare", "no_offer"),
        ("dear", "never_pays"),
        ("open", "no_breakeven"),
    ]


def test_multi_sku_series_ignores_null_skus_and_chooses_lexicographic_max(result):
    lines = [line(0, 1, sku="Z"), line(1, 1, sku=None), line(720, 1, sku="a")]
    lines += [line(hour, 2, region=None, sku=sku) for hour, sku in enumerate("ZaZ")]
    assert result(
        "multi_sku_series", "region sku units last_at chosen", billing_lines=lines
    ) == [
        (None, "Z", 4, at(2), False),
        (None, "a", 2, at(1), True),
    ]


def test_billed_region_must_match_derived_region_exactly(result):
    lines = [
        line(0, 1, region=region) for region in ("home-1", "HOME-1", "", None, None)
    ]
    lines += [
        line(0, 1, region=None, usage_type=f"ZZ9-{READS}"),
        line(0, 1, usage_type=None),
    ]
    columns = "problem billed_region line_count account_count"
    assert result("region_mismatches", columns, billing_lines=lines) == [
        ("differs", "HOME-1", 1, 1),
        ("no_billed_region", None, 2, 1),
        ("no_billed_region", "", 1, 1),
        ("unknown_prefix", None, 1, 1),
    ]


def test_delivery_lag_is_truncated_to_seconds_and_median_is_not_interpolated(result):
    lines = [line(0, 1, delay_hours=delay) for delay in (-1, 10, 72.0002, 72.0003)]
    columns = "line_count within_72_hours median_lag p99_lag"
    assert result(
        "delivery_completeness", columns, billing_lines=lines + lines[3:] * 9
    ) == [(4, 3, 36_000, 259_201)]


def test_billed_cost_audit_allows_one_percent_tolerance(result):
    charges = [
        (100, "101"),
        (100, "101.00001"),
        (100, "99"),
        (100, "98.9"),
        (-100, "-102"),
    ]
    lines = [
        line(0, amount, line_item_unblended_cost=Decimal(cost))
        for amount, cost in charges
    ]
    columns = "line_count list_cost lines_over lines_under"
    assert result(
        "billed_cost_audit", columns, billing_lines=[*lines, *lines, line(0, None)]
    ) == [(5, 300.0, 1, 2)]


def test_as_of_price_lookup_is_inclusive_and_does_not_fall_back_to_older_files(result):
    snapshots = [
        (10, [rate("r", "2")]),
        (10, [rate("r", "3")]),
        (20, [rate("r", "5", "other")]),
    ]
    files = [
        price_file(n, hour, rates, "KeyValueDB")
        for n, (hour, rates) in enumerate(snapshots)
    ]
    lines = [line(9.99, 1), line(10, 10), line(19.99, 100), line(20, 1000)]
    columns = "line_count unpriced_lines list_cost"
    assert result(
        "usage_cost_as_of", columns, billing_lines=lines, price_files=files
    ) == [(4, 2, 330)]


def test_usage_at_tier_boundary_does_not_enter_next_tier(result):
    tiers = [
        ("0", "0", "100"),
        ("2", "100", "200"),
        ("3", "1e2", "200.0"),
        ("1", "200", "Inf"),
    ]
    rates = [
        rate(price, price, startingrange=start, endingrange=end)
        for price, start, end in tiers
    ]
    lines = [
        line(0, 200),
        line(0, 201, account="b"),
        line(0, 9, account="c", sku="unlisted"),
    ]
    columns = "account_id tiered_cost tiers_used"
    assert result(
        "tiered_monthly_cost", columns, billing_lines=lines, price_list=rates
    ) == [
        ("a", 300, 2),
        ("b", 301, 3),
        ("c", None, 0),
    ]


def test_anomaly_is_over_double_or_under_half_baseline_and_deviates_at_least_one_block(
    result,
):
    usage_overrides = {200: 400, 201: "400.0001", 202: 100, 203: "99.9999"}
    lines = hourly(usage_overrides.get(hour, 200) for hour in range(1440))
    lines += [line(5, "99.9999", account="b"), line(6, 100, account="b")]
    assert result(
        "usage_anomalies", "usage_hour usual_units direction", billing_lines=lines
    ) == [
        (at(6), 0, "high"),
        (at(201), 200, "high"),
        (at(203), 200, "low"),
    ]


def test_fully_utilized_hour_is_not_idle(result):
    lines = hourly([150, -10, 200, "199.9999"] + [200] * 715)
    columns = "spell_start spell_hours idle_units min_units"
    assert result("idle_spells", columns, billing_lines=lines) == [
        (at(0), 2, 250, 0),
        (at(3), 1, Decimal("0.0001"), Decimal("199.9999")),
        (at(719), 1, 200, 0),
    ]


def test_savings_rollup_has_subtotals_for_null_region_and_unlisted_account(result):
    # A fully utilized block saves 100 units * 720 hours * 0.5.
    lines = hourly([100] * 720) + hourly([200] * 720, account="unlisted", region=None)
    accounts = [
        {"account_id": a, "payer_account_id": payer} for a, payer in ("ap", "pq")
    ]
    columns = "scope payer_id account_id region saving"
    assert result(
        "savings_rollup", columns, billing_lines=lines, accounts=accounts
    ) == [
        ("account", "p", "a", None, 36_000),
        ("account", "unlisted", "unlisted", None, 72_000),
        ("all", None, None, None, 108_000),
        ("payer", "p", None, None, 36_000),
        ("payer", "unlisted", None, None, 72_000),
        ("region", None, None, None, 72_000),
        ("region", None, None, "home-1", 36_000),
    ]


def test_hours_and_sku_are_resolved_per_lookback_window(result):
    # The last 84 hours are exactly half a week.
    lines = [*hourly([300] * 84, first_hour=1440 - 84), line(719, 1, sku="unlisted")]
    columns = "window_days ratecode blocks"
    assert result("window_length_sensitivity", columns, billing_lines=lines) == [
        (1, "S0.u", 3),
        (7, "S0.u", 3),
        (14, "S0.u", 0),
        (30, "S0.u", 0),
        (60, None, 0),
    ]


def test_price_sensitivity_reserves_only_fully_utilized_blocks_at_half_price(result):
    # The five prices break even at 720, 515, 424, 360 and 314 hours of usage.
    lines = hourly([500] * 314 + [400] * 46 + [300] * 63 + [200] * 92 + [100] * 205)
    rows = result("price_sensitivity", "price_percent blocks", billing_lines=lines)
    assert rows == [(50, 1), (70, 2), (85, 2), (100, 4), (115, 5)]


def test_larger_block_sizes_leave_more_usage_unreserved(result):
    lines = hourly(["999.9"] * 720)
    assert result(
        "block_size_sensitivity", "block_size blocks saving", billing_lines=lines
    ) == [
        (1, 999, 999 * 360),
        (10, 99, 990 * 360),
        (100, 9, 900 * 360),
        (1000, 0, 0),
    ]


def test_resource_loss_impact_retains_lines_with_null_resource_id(result):
    lines = hourly([100] * 360, resource=None) + hourly([250] * 360, resource="large")
    lines += hourly([-50] * 360, resource="refund")
    columns = "resource_id blocks level_without blocks_without"
    assert result("resource_loss_impact", columns, billing_lines=lines) == [
        ("large", 3, 50, 0),
        ("refund", 3, 350, 3),
    ]


def test_only_reservations_covering_entire_next_period_reduce_topup(result):
    specs = [
        (250, 720, 1440),
        (1000, 0, 1439.9),
        (20, 0, 720),
        (40, 720.1, 9000),
        (-80, 0, 9000),
    ]
    reservations = [
        reservation(reservation_id, *spec) for reservation_id, spec in enumerate(specs)
    ]
    lines = hourly([400] * 720) + hourly([300] * 720, pricing_term="Reserved")
    columns = "target_blocks lasting_units expiring_units buy_blocks"
    assert result(
        "reservation_topup", columns, billing_lines=lines, reservations=reservations
    ) == [(7, 250, 1000, 4)]


def test_rounded_peak_requires_enough_hours_at_or_below_it(result):
    # Rounded down, the peak for account "a" has only 361 of 721 values at or below it.
    lines = hourly(["300.4"] * 360) + hourly(["299.5"] * 360, account="b")
    files = [
        price_file(1, 0, HALF_BREAKEVEN_RATES),
        price_file(2, 1, rates_with_breakevens(0, 0.5, 0.51)),
    ]
    columns = "account_id ratecode level documented_level blocks"
    assert result(
        "shipped_report", columns, billing_lines=lines, price_files=files
    ) == [
        ("a", "S0.u", 300, 300, 3),
        ("a", "S1.u", 300, 300, 3),
        ("a", "S2.u", 0, 0, 0),
        ("b", "S0.u", 300, 300, 3),
        ("b", "S1.u", 300, 299, 3),
        ("b", "S2.u", 300, 0, 3),
    ]


def test_amortized_fees_are_charged_once_per_hour(result):
    # Hours 1 and 2 are active and cost 10 + 40 / 2 each; reserved usage exceeds capacity in hour 1.
    reservations = [
        reservation(1, 100, 0.5, 2.5, hourly_fee=Decimal(10), upfront_paid=Decimal(40))
    ]
    usage = [(1, 150, "r"), (1, 50, None), (2, 20, "r"), (2, -70, None), (3, 99, "r")]
    lines = [
        line(hour, units, resource=name, pricing_term="Reserved")
        for hour, units, name in usage
    ]
    lines += [lines[0], line(1, 7)]
    columns = "kind resource_id ondemand_cost reservation_cost"
    assert result(
        "amortized_resource_cost",
        columns,
        billing_lines=lines,
        reservations=reservations,
    ) == [
        ("unused", None, 0, pytest.approx(24)),
        ("usage", None, 0, pytest.approx(7.5)),
        ("usage", "r", Decimal("0.5"), pytest.approx(22.5 + 6)),
    ]


def test_usage_is_allocated_to_earliest_reservation_first(result):
    reservations = [
        reservation(3, 100, -2, 2, product_sku="S", upfront_paid=Decimal(40)),
        reservation(1, 100, 0, 2, product_sku="S", hourly_fee=Decimal(60)),
        reservation(2, 100, 0, 2, product_sku="unlisted"),
        reservation(4, 100, 0.1, 0.9),
    ]
    columns = "reservation_id used_units fees saving"
    tables = {"billing_lines": hourly([230, 40]), "reservations": reservations}
    assert result("reservation_realized_savings", columns, **tables) == [
        (1, 100, 120, -20),
        (2, 30, 0, None),
        (3, 140, 20, 120),
    ]


def test_growth_and_hazard_estimates_use_only_series_with_half_a_year_of_history(
    result,
):
    def make_daily_usage(account, last_day, amounts):
        first_day = last_day + 1 - len(amounts)
        return [
            line(24 * day, units, account=account)
            for day, units in enumerate(amounts, first_day)
        ]

    # Day -30 is 2019-12-02. Before it, the first series is at risk for 9 days and the second for 1.
    history = make_daily_usage("grown", -30, range(1, 192)) + make_daily_usage(
        "ended", -31, [5] * 182
    )
    history += make_daily_usage("short", -31, range(1, 182))
    lines = [line(0, 1, account=account) for account in ("grown", "ended", "short")]
    columns = "quarter account_id growth hazard growth_factor quarter_start"
    rows = result(
        "demand_outlook", columns, billing_history=history * 2, billing_lines=lines
    )
    assert len(rows) == 72 and rows[0][-1].date() == date(2020, 1, 31)
    assert [row[1:5] for row in rows[:3]] == [
        ("ended", 0, 0.1, 1),
        ("grown", pytest.approx(1 / 191), 0.1, pytest.approx(1 + 45.625 / 191)),
        ("short", 0, 0.1, 1),
    ]
