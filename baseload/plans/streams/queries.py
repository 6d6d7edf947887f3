"""Queries that replay an input table through a streaming job and return its final table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from baseload.operators.pricing import get_list_prices
from baseload.plans.inputs import OBSERVATION_PERIOD, STANDARD_EVALUATION, InputTables
from baseload.sources.scratch import new_scratch_location
from baseload.sources.stored import overwrite_table
from baseload.streaming.offers import OfferRefreshStream
from baseload.streaming.purchases import IdleReservationStream, RecommendationStream
from baseload.streaming.usage import (
    HourlyUsageStream,
    ResourceSessionStream,
    TrailingSpendStream,
)


def stream_usage_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the billing stream into hourly usage, dropping duplicate and very late lines."""
    job = HourlyUsageStream(spark, new_scratch_location(spark, "hourly-usage"))
    return InputTables(spark, data_dir).streamed("billing_lines", job)


def stream_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update block recommendations as billing lines arrive."""
    tables = InputTables(spark, data_dir)
    location = new_scratch_location(spark, "recommendations")
    offers = overwrite_table(tables.offers(), f"{location}/offers")
    job = RecommendationStream(spark, location, offers, STANDARD_EVALUATION)
    return tables.streamed("billing_lines", job).drop(
        "leaseterm", "breakevenpercentage"
    )


def stream_offers_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh offers from each catalog's latest edition as price files arrive."""
    tables = InputTables(spark, data_dir)
    job = OfferRefreshStream(
        spark, new_scratch_location(spark, "offers"), tables["region_prefixes"]
    )
    return tables.streamed("price_files", job)


def stream_resource_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each resource's capacity usage from the billing stream."""
    job = ResourceSessionStream(spark, new_scratch_location(spark, "sessions"))
    return InputTables(spark, data_dir).streamed("billing_lines", job)


def stream_trailing_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price incoming lines and sum on-demand capacity spend per account over a 7-day sliding window."""
    tables = InputTables(spark, data_dir)
    location = new_scratch_location(spark, "trailing-spend")
    prices = overwrite_table(
        get_list_prices(tables["price_list"]), f"{location}/prices"
    )
    return tables.streamed(
        "billing_lines", TrailingSpendStream(spark, location, prices)
    )


def stream_idle_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the underutilized reservation alerts still active after all lines are processed."""
    tables = InputTables(spark, data_dir)
    location = new_scratch_location(spark, "idle-alerts")
    job = IdleReservationStream(
        spark, location, tables["reservations"], OBSERVATION_PERIOD
    )
    return tables.streamed("billing_lines", job)
