"""Queries for usage pattern analysis and forecasting."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from baseload.operators import (
    estimates,
    forecast,
    lifetimes,
    load_shapes,
    retirement,
    trends,
)
from baseload.operators.lines import filter_capacity_lines
from baseload.parameters import ALL_CAPACITY, Period
from baseload.plans.inputs import EVALUATION_PERIOD, OBSERVATION_PERIOD, InputTables

ARCHIVE_PERIOD = Period(date(2018, 7, 2), date(2019, 12, 30))
RISK_ASSESSMENT_DATE = date(2020, 2, 10)


def usage_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate growth per series. Growth leaves recommendations based on past usage undersized."""
    return trends.usage_trend(InputTables(spark, data_dir).lines(), OBSERVATION_PERIOD)


def usage_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date of the strongest level shift in each series."""
    return trends.usage_level_shifts(
        InputTables(spark, data_dir).lines(), OBSERVATION_PERIOD
    )


def usage_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours with anomalous usage relative to the series' hour-of-day baseline."""
    return trends.usage_anomalies(
        InputTables(spark, data_dir).lines(), OBSERVATION_PERIOD
    )


def usage_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast hourly usage per series for the next 30 days, alongside actual billed usage."""
    return forecast.usage_forecast(
        InputTables(spark, data_dir).lines(), EVALUATION_PERIOD
    )


def forecast_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend blocks from forecast rather than historical usage and compare the savings."""
    tables = InputTables(spark, data_dir)
    return forecast.forecast_recommendation(
        tables.lines(), tables.offers(), EVALUATION_PERIOD
    )


def load_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster series by daily load shape."""
    return load_shapes.load_shape_clusters(
        InputTables(spark, data_dir).lines(), EVALUATION_PERIOD
    )


def approx_distinct_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of resources using capacity per region: daily, monthly and overall."""
    return estimates.approx_distinct_resources(InputTables(spark, data_dir).lines())


def resource_retirement_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each active resource stops using capacity within two weeks."""
    demand = InputTables(spark, data_dir).lines(ALL_CAPACITY)
    return retirement.resource_retirement_risk(demand, RISK_ASSESSMENT_DATE)


def demand_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project six years of growth and survival per series, fitted to archived billing data."""
    tables = InputTables(spark, data_dir)
    history = filter_capacity_lines(tables["billing_history"], ALL_CAPACITY)
    return lifetimes.demand_outlook(
        history, ARCHIVE_PERIOD, tables.lines(ALL_CAPACITY), EVALUATION_PERIOD
    )
