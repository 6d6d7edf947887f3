"""Tests that budget allocation matches a greedy reference that buys one block at a time."""

from collections import Counter
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pyarrow as pa
import pytest

from baseload.operators.budget import allocate_budget
from baseload.operators.lines import SERIES_KEY
from baseload.plans.purchasing.queries import budget_purchase_plan
from tests.brute_force import group_rows, get_series_key
from tests.compare import assert_same_rows, collect_rows, run_reference_sql


def round_half_up(value: float, places: int) -> Decimal:
    return Decimal(repr(value)).quantize(Decimal(10) ** -places, ROUND_HALF_UP)


def simulate_greedy_purchases(plan: list[dict], percent: int) -> list[dict]:
    """Return the greedy allocation for plan rows with a `price` and ordered per-block `savings`."""
    bought_blocks = Counter()
    for payer_rows in group_rows(plan, "payer_id").values():
        payer_rows.sort(
            key=lambda row: [(part is not None, part) for part in get_series_key(row)]
        )
        budget = (
            sum(row["price"] * len(row["savings"]) for row in payer_rows)
            * percent
            // 100
        )
        while candidates := [
            row
            for row in payer_rows
            if bought_blocks[get_series_key(row)] < len(row["savings"])
            and row["price"] <= budget
        ]:
            best_candidate = max(
                candidates,
                key=lambda row: round_half_up(
                    row["savings"][bought_blocks[get_series_key(row)]] / row["price"],
                    12,
                ),
            )
            bought_blocks[get_series_key(best_candidate)] += 1
            budget -= best_candidate["price"]
    return [
        {
            **{name: row[name] for name in (*SERIES_KEY, "payer_id", "ratecode")},
            "planned_blocks": len(row["savings"]),
            "bought_blocks": bought_blocks[get_series_key(row)],
            "spent_cents": bought_blocks[get_series_key(row)] * row["price"],
            "saving": sum(row["savings"][: bought_blocks[get_series_key(row)]], 0.0),
        }
        for row in plan
    ]


@pytest.mark.parametrize("data", ["medium_dir", "awkward_dir"])
def test_budget_purchase_plan_matches_greedy_reference(request, spark, data):
    data_dir = request.getfixturevalue(data)
    payer_by_account = {
        row["account_id"]: row["payer_id"]
        for row in run_reference_sql(data_dir, "account_payers")
    }
    upfront_fees = {
        row["ratecode"]: row["upfrontfee"]
        for row in run_reference_sql(data_dir, "offers_create")
    }
    value_curve = sorted(
        run_reference_sql(data_dir, "block_value_curve"),
        key=lambda row: row["block_no"],
    )
    blocks = group_rows(value_curve, *SERIES_KEY, "ratecode")
    plan = [
        {
            **row,
            "payer_id": payer_by_account[row["account_id"]],
            "price": max(
                int(round_half_up(upfront_fees[row["ratecode"]] * 10000, 0)), 1
            ),
            "savings": [
                block["block_saving"]
                for block in blocks[*get_series_key(row), row["ratecode"]][
                    : row["blocks"]
                ]
            ],
        }
        for row in run_reference_sql(data_dir, "best_offer_plan")
    ]
    assert_same_rows(
        collect_rows(budget_purchase_plan(spark, data_dir)),
        simulate_greedy_purchases(plan, 50),
    )


@pytest.mark.parametrize("percent", [13, 50, 100])
def test_handles_tied_and_increasing_yields_with_skewed_payer(
    cluster_like, monkeypatch, percent
):
    monkeypatch.setattr("baseload.operators.budget.RUNS_PER_STRETCH", 3)
    rng = Random(percent)
    plan, runs = [], []
    for series_index in range(900):
        price = rng.choice([1, 2, 3, 7, 50, 400])
        row = {
            "account_id": str(series_index // 3),
            "region": [None, "", "home-1"][series_index % 3],
            "usage_type": "reads",
            "payer_id": "large" if series_index < 300 else str(series_index // 12),
            "ratecode": "r",
            "price": price,
        }
        savings = []
        run_lengths = [rng.randint(1, 6) for _ in range(rng.randint(1, 3))]
        for run_length in run_lengths:
            saving = float(price * rng.randint(-1, 4))
            run = {
                "first_block": len(savings) + 1,
                "blocks": run_length,
                "block_saving": saving,
            }
            runs.append({**row, **run, "planned_blocks": sum(run_lengths)})
            savings += [saving] * run_length
        plan.append({**row, "savings": savings})

    result_df = allocate_budget(
        cluster_like.createDataFrame(pa.Table.from_pylist(runs)), percent
    )
    assert_same_rows(collect_rows(result_df), simulate_greedy_purchases(plan, percent))
