"""Tests that cost amortization aggregates billing lines before shuffling them."""

import pytest

from baseload import schemas
from baseload.operators import true_costs
from baseload.operators.lines import normalize_billing_lines, filter_capacity_lines
from tests.builders import ONE_DAY, bill, make_df, line, reservation
from tests.compare import values
from tests.volumes import get_max_input_rows, make_bill_from_id_ranges


def test_resource_costs_are_computed_without_shuffling_all_lines(
    cluster_like, monkeypatch
):
    steps, original_measured = [], true_costs.measured
    monkeypatch.setattr(
        true_costs, "measured", lambda df: steps.append(df) or original_measured(df)
    )
    lines_df = filter_capacity_lines(
        make_bill_from_id_ranges(cluster_like, range(5000), range(0, 5000, 100))
    )
    reservations_df = make_df(cluster_like, [], schemas.RESERVATIONS)
    amortized_df = true_costs.amortized_resource_cost(
        lines_df, reservations_df, ONE_DAY
    )

    assert get_max_input_rows("Exchange", steps[0]) < 500
    assert values(amortized_df, "kind", "ondemand_cost") == [("usage", 2500)]


@pytest.fixture
def stored_steps(monkeypatch):
    """Capture the intermediate DataFrames written to scratch space during cost amortization."""
    steps, original_measured = [], true_costs.measured
    monkeypatch.setattr(
        true_costs, "measured", lambda df: steps.append(df) or original_measured(df)
    )
    return steps


def compute_amortized_cost(spark, lines, reservations):
    reservations_df = make_df(spark, reservations, schemas.RESERVATIONS)
    return true_costs.amortized_resource_cost(
        normalize_billing_lines(bill(spark, lines)), reservations_df, ONE_DAY
    )


def test_resources_without_reserved_lines_skip_hourly_steps(cluster_like, stored_steps):
    lines = [line(0, 1, account=f"a{n}") for n in range(300)]
    lines.append(line(0, 1, pricing_term="Reserved"))
    amortized_df = compute_amortized_cost(
        cluster_like, lines, [reservation(1, 1, 0, 1, hourly_fee=2)]
    )

    assert max(get_max_input_rows("Exchange", step) for step in stored_steps) == 1
    assert (
        values(amortized_df, "ondemand_cost", "reservation_cost")
        == [(0, 2)] + [(0.5, 0)] * 300
    )


def test_hourly_fees_and_reserved_usage_are_not_broadcast(cluster_like, stored_steps):
    cluster_like.conf.set("spark.sql.autoBroadcastJoinThreshold", "10m")
    lines = [line(0, 1, account=f"a{n}", pricing_term="Reserved") for n in range(100)]
    reservations = [
        reservation(n, 1, 0, 1, account_id=f"a{n}", hourly_fee=2) for n in range(100)
    ]
    amortized_df = compute_amortized_cost(cluster_like, lines, reservations)

    assert (
        max(
            get_max_input_rows("BroadcastExchange", step)
            for step in [*stored_steps, amortized_df]
        )
        == 0
    )
    assert values(amortized_df, "kind", "reservation_cost") == [("usage", 2)] * 100


def test_all_pricing_terms_are_aggregated_into_one_row_before_shuffle(
    cluster_like, stored_steps
):
    terms = ("OnDemand", "Reserved", "Spot", None)
    lines = [line(0, 1, pricing_term=term) for term in terms for _ in range(1000)]
    lines += [*lines[::100], line(0, 1, resource="s", pricing_term=None)]
    amortized_df = compute_amortized_cost(
        cluster_like, lines, [reservation(1, 1000, 0, 1, hourly_fee=2)]
    )

    assert (
        max(
            get_max_input_rows("Exchange", step)
            for step in [*stored_steps, amortized_df]
        )
        < 500
    )
    costs = values(amortized_df, "resource_id", "ondemand_cost", "reservation_cost")
    assert costs == [("r", 500, 2), ("s", 0, 0)]
