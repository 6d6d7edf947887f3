"""Tests for forecasts and retirement risk against held-out usage, and for load shape clustering."""

from datetime import date, datetime

import numpy as np
import pytest

from baseload.operators import forecast, load_shapes, retirement
from baseload.operators.lines import SERIES_KEY
from baseload.parameters import ALL_CAPACITY
from baseload.plans.inputs import InputTables
from baseload.plans.outlook import queries
from tests.brute_force import group_rows, compute_breakeven_level, get_series_key
from tests.builders import MONTH, hourly, line, make_capacity_lines_df
from tests.compare import assert_same_rows, collect_rows, run_reference_sql, values


def test_forecast_tracks_level_shift_and_weekly_seasonality_but_ignores_spike(spark):
    def baseline_usage(hour: int, level: int) -> float:
        return level * (1 + hour % 24) * (0.5 if MONTH.is_weekend(hour // 24) else 1)

    history = [
        baseline_usage(hour, 10 if hour < 26 * 24 else 30) for hour in range(720)
    ]
    rows = [*hourly(history), line(700, 9000), line(730, 5)]
    result_df = forecast.usage_forecast(make_capacity_lines_df(spark, rows), MONTH)

    assert [
        row[1:]
        for row in values(result_df, "usage_hour", "forecast_units", "actual_units")
    ] == [(baseline_usage(hour, 30), 5 * (hour == 730)) for hour in range(720, 1440)]


def test_forecast_blocks_follow_breakeven_rule(spark, awkward_dir):
    forecasts = group_rows(
        collect_rows(queries.usage_forecast(spark, awkward_dir)), *SERIES_KEY
    )
    offers = {
        row["ratecode"]: row for row in run_reference_sql(awkward_dir, "offers_create")
    }
    expected = []
    for row in run_reference_sql(awkward_dir, "recommendation_backtest"):
        hourly_rows, offer = forecasts[get_series_key(row)], offers[row["ratecode"]]
        forecast_units = [hour["forecast_units"] for hour in hourly_rows]
        level = compute_breakeven_level(forecast_units, offer["breakevenpercentage"])
        reserved_units = int(level // 100) * 100
        covered_units = float(
            sum(
                min(max(hour["actual_units"], 0), reserved_units)
                for hour in hourly_rows
            )
        )
        cost = (
            reserved_units
            * 720
            * offer["reservedinstancecost"]
            / (offer["leaseterm"] * 8760)
        )
        expected.append(
            {
                **{name: row[name] for name in (*SERIES_KEY, "ratecode")},
                "past_blocks": row["blocks"],
                "past_saving": row["realized_saving"],
                "forecast_blocks": reserved_units // 100,
                "forecast_saving": covered_units * offer["ondemandhourlycost"] - cost,
            }
        )
    assert_same_rows(
        collect_rows(queries.forecast_recommendation(spark, awkward_dir)), expected
    )


def test_forecast_recommendation_saves_more_than_historical_baseline(spark, large_dir):
    totals = queries.forecast_recommendation(spark, large_dir).groupBy().sum().first()
    assert totals["sum(forecast_saving)"] > totals["sum(past_saving)"] > 0


def test_risk_ranks_retiring_resources_first_without_data_leakage(spark, large_dir):
    lines_df = InputTables(spark, large_dir).lines(ALL_CAPACITY)
    as_of_date = date(2020, 2, 10)
    history_df = lines_df.where("started_at < TIMESTAMP_NTZ '2020-02-10'")
    columns = "account_id", "resource_id", "risk"
    rows = values(
        retirement.resource_retirement_risk(lines_df, as_of_date), *columns, "retired"
    )

    retired_scores, active_scores = (
        np.array([r[2] for r in rows if r[3] == label]) for label in (True, False)
    )
    assert min(len(retired_scores), len(active_scores)) >= 100
    assert (np.sign(retired_scores[:, None] - active_scores).mean() + 1) / 2 >= 0.8
    history_only_risk_df = retirement.resource_retirement_risk(history_df, as_of_date)
    assert values(history_only_risk_df, *columns) == [row[:3] for row in rows]


def test_every_resource_billed_on_previous_day_has_risk_score_and_label(
    spark, awkward_dir
):
    rows_by_resource = group_rows(
        run_reference_sql(awkward_dir, "demand_lines"), "account_id", "resource_id"
    )
    label_window = datetime(2020, 2, 24), datetime(2020, 3, 2)
    expected = {
        key: not any(
            label_window[0] <= row["started_at"] < label_window[1] for row in rows
        )
        for key, rows in rows_by_resource.items()
        if key[1] is not None
        and any(row["started_at"].date() == date(2020, 2, 9) for row in rows)
    }
    rows = collect_rows(queries.resource_retirement_risk(spark, awkward_dir))

    assert {
        (row["account_id"], row["resource_id"]): row["retired"] for row in rows
    } == expected
    assert all(0 <= row["risk"] <= 1 for row in rows)


def test_clustering_raises_when_not_converged(spark, medium_dir):
    with pytest.raises(RuntimeError, match="did not settle"):
        load_shapes.load_shape_clusters(
            InputTables(spark, medium_dir).lines(), MONTH, max_passes=1
        )


def test_risk_model_raises_when_not_converged(spark, small_dir, monkeypatch):
    monkeypatch.setattr(retirement, "MAX_NEWTON_STEPS", 1)
    demand_df = InputTables(spark, small_dir).lines(ALL_CAPACITY)
    with pytest.raises(RuntimeError, match="did not settle"):
        retirement.resource_retirement_risk(
            demand_df, date(2020, 2, 10), training_days=3
        )
