"""Queries on capacity usage by series and hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from baseload.jobs.billing import take_deliveries
from baseload.operators.lines import SERIES_KEY, filter_to_period
from baseload.plans.inputs import EVALUATION_PERIOD, InputTables, compute_batch_cutoffs
from baseload.sources.scratch import new_scratch_location


def recommendation_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recommendation's source billing lines, for tracing a figure back to the bill."""
    lines = filter_to_period(InputTables(spark, data_dir).lines(), EVALUATION_PERIOD)
    return lines.select(
        "line_id", *SERIES_KEY, "sku", "resource_id", "started_at", "amount"
    )


def usage_hourly_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all billing deliveries in three incremental runs and return the stored hourly usage."""
    billing = InputTables(spark, data_dir)["billing_lines"]
    location = new_scratch_location(spark, "hourly-usage")
    *earlier_cutoffs, final_cutoff = compute_batch_cutoffs(
        billing, "delivered_at", runs=3
    )
    for cutoff in earlier_cutoffs:
        take_deliveries(billing, location, cutoff)
    return take_deliveries(billing, location, final_cutoff)
