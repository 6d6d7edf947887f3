"""Tests that estimates stay within their documented error bounds."""

from datetime import date, timedelta
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from baseload import Period
from baseload.functions.kernels import bootstrap_level
from baseload.operators import estimates
from baseload.plans.outlook.queries import approx_distinct_resources
from baseload.plans.scenarios.queries import (
    approx_breakeven_levels,
    level_confidence_interval,
)
from tests.brute_force import group_rows, compute_breakeven_level
from tests.builders import (
    MONTH,
    ONE_DAY,
    hourly,
    make_capacity_lines_df,
    make_offers_df,
    rates_with_breakevens,
)
from tests.compare import collect_rows, run_reference_sql, values


def assert_within_one_percent_of_rank(row: dict, hourly_usage: list) -> None:
    breakeven = row["breakevenpercentage"]
    if breakeven is None:
        assert row["level"] == 0
    else:
        low, high = (
            compute_breakeven_level(hourly_usage, breakeven + error)
            for error in (0.01, -0.01)
        )
        assert low <= row["level"] <= high
    assert (row["window_hours"], row["blocks"]) == (
        len(hourly_usage),
        row["level"] // 100,
    )


@pytest.mark.parametrize("days", [1, 366, 367, 3000])
def test_approx_levels_match_brute_force_across_period_lengths(spark, days):
    hourly_usage = np.random.default_rng(days).permutation(days * 24).tolist()
    period = Period(ONE_DAY.start, ONE_DAY.start + timedelta(days))
    offers_df = make_offers_df(
        spark, rates_with_breakevens(*np.linspace(-0.05, 1.05, 23))
    )
    lines_df = make_capacity_lines_df(spark, hourly(hourly_usage))
    for row in collect_rows(
        estimates.approx_breakeven_levels(lines_df, offers_df, period)
    ):
        assert_within_one_percent_of_rank(row, hourly_usage)
        assert row["level"] == compute_breakeven_level(
            hourly_usage, row["breakevenpercentage"]
        )


def test_approx_distinct_count_is_exact_at_low_cardinality(spark, awkward_dir):
    period_rows = [
        {**row, "period_kind": kind, "period_start": start}
        for row in run_reference_sql(awkward_dir, "ondemand_lines")
        if row["resource_id"] is not None
        for day in [row["started_at"].date()]
        for kind, start in [("day", day), ("month", day.replace(day=1)), ("all", None)]
    ]
    expected = {
        (*key, len(rows), len({row["resource_id"] for row in rows}))
        for key, rows in group_rows(
            period_rows, "region", "period_kind", "period_start"
        ).items()
    }
    assert set(values(approx_distinct_resources(spark, awkward_dir), "*")) == expected


def test_approx_distinct_count_is_close_at_high_cardinality_and_ignores_duplicates(
    spark,
):
    lines_df = spark.range(300_000).select(
        lit("home-1").alias("region"),
        expr(
            "TIMESTAMP_NTZ '2020-01-01' + make_dt_interval(int(id div 100000)) AS started_at"
        ),
        (col("id") % 200_000).cast("string").alias("resource_id"),
    )
    duplicated_df = lines_df.union(lines_df.sample(0.3, seed=1)).repartition(3)
    columns = "period_kind", "period_start", "resource_count"
    counts = values(estimates.approx_distinct_resources(lines_df), *columns)

    for kind, _, count in counts:
        assert count == pytest.approx(100_000 if kind == "day" else 200_000, rel=0.05)
    assert (
        values(estimates.approx_distinct_resources(duplicated_df), *columns) == counts
    )


@pytest.mark.parametrize("quantile", [0.05, 0.3, 0.95])
def test_bootstrap_level_matches_exhaustive_resampling(quantile):
    rng = np.random.default_rng(0)
    usage_by_day = rng.integers(-2, 9, (60, 4, 3))
    ranks = rng.integers(1, 13, 60)
    resamples = usage_by_day[:, list(product(range(4), repeat=4))].reshape(60, 256, 12)
    levels = np.sort(resamples, axis=2)[np.arange(60), :, -ranks].clip(0)
    expected = np.quantile(levels, quantile, axis=1, method="inverted_cdf")
    assert bootstrap_level(usage_by_day, ranks, quantile).tolist() == expected.tolist()


def test_identical_days_give_zero_width_confidence_interval(spark):
    lines_df = make_capacity_lines_df(spark, hourly(list(range(24)) * 3))
    offers_df = make_offers_df(spark, rates_with_breakevens(0.25))
    three_days = Period(MONTH.start, date(2020, 1, 4))
    result_df = estimates.level_confidence_interval(lines_df, offers_df, three_days)
    assert values(result_df, "low_level", "level", "high_level") == [(18, 18, 18)]
