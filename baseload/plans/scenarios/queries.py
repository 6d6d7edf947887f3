"""Queries that measure how sensitive recommendations are to their assumptions."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from baseload.operators import estimates, scenarios
from baseload.plans.inputs import EVALUATION_PERIOD, OBSERVATION_PERIOD, InputTables

PURCHASE_MONDAYS = tuple(date(2020, 1, 6) + timedelta(weeks=week) for week in range(9))


def window_length_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recommendations for lookback windows of 1, 7, 14, 30 and 60 days."""
    tables = InputTables(spark, data_dir)
    return scenarios.window_length_sensitivity(
        tables.lines(), tables.offers(), OBSERVATION_PERIOD.end
    )


def rolling_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recommendations for each day of the billed period from the preceding 30 days."""
    tables = InputTables(spark, data_dir)
    return scenarios.rolling_recommendation(
        tables.lines(), tables.offers(), tables.billed_period()
    )


def recommendation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each recommendation's savings over the next 30 days against the hindsight optimum."""
    tables = InputTables(spark, data_dir)
    return scenarios.recommendation_backtest(
        tables.lines(), tables.offers(), EVALUATION_PERIOD
    )


def price_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many blocks break even at lower and higher on-demand prices."""
    tables = InputTables(spark, data_dir)
    return scenarios.price_sensitivity(
        tables.lines(), tables.offers(), EVALUATION_PERIOD
    )


def billed_price_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend blocks using each series' effective billed price, including discounts."""
    tables = InputTables(spark, data_dir)
    return scenarios.billed_price_recommendation(
        tables.lines(), tables.offers(), EVALUATION_PERIOD
    )


def block_size_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute purchases and savings for block sizes of 1, 10, 100 and 1000 units."""
    tables = InputTables(spark, data_dir)
    return scenarios.block_size_sensitivity(
        tables.lines(), tables.offers(), EVALUATION_PERIOD
    )


def outlier_day_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recommendations excluding days with unusually high or low usage."""
    tables = InputTables(spark, data_dir)
    return scenarios.outlier_day_recommendation(
        tables.lines(), tables.offers(), EVALUATION_PERIOD
    )


def resource_loss_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of a planned purchase still breaks even, leaving out one resource at a time."""
    tables = InputTables(spark, data_dir)
    return scenarios.resource_loss_impact(
        tables.lines(), tables.offers(), EVALUATION_PERIOD
    )


def purchase_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate purchases on nine Mondays, each closing half the gap to the latest recommendation."""
    tables = InputTables(spark, data_dir)
    return scenarios.purchase_ladder(
        tables.lines(), tables.offers(), EVALUATION_PERIOD, PURCHASE_MONDAYS
    )


def approx_breakeven_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate break-even levels over all hours of a bill of any length, within 1% rank error."""
    tables = InputTables(spark, data_dir)
    return estimates.approx_breakeven_levels(
        tables.lines(), tables.offers(), tables.billed_period()
    )


def level_confidence_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a 90% confidence interval per recommended level, treating evaluated days as a sample."""
    tables = InputTables(spark, data_dir)
    return estimates.level_confidence_interval(
        tables.lines(), tables.offers(), EVALUATION_PERIOD
    )
