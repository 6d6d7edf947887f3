"""Billing data quality checks that indicate how reliable the recommendations are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, floor, lit, stack, when

from baseload import schemas
from baseload.functions.dates import SECONDS_PER_HOUR, seconds_between
from baseload.functions.text import is_blank
from baseload.operators import pricing
from baseload.operators.joins import join_lookup
from baseload.operators.lines import (
    SERIES_KEY,
    normalize_billing_lines,
    deduplicate_lines,
    filter_to_period,
    split_duplicate_candidates,
    total,
)
from baseload.parameters import Period

ACCEPTED = "accepted"
DUPLICATE = "repeat"
ON_TIME_HOURS = 72


def with_load_status(billing: DataFrame, service: str) -> DataFrame:
    """Return each distinct line with its `status`, plus one row for its duplicates, if any.

    `copies` is the number of input rows that an output row represents. Lines of the `service`
    being planned must also have a usage type, SKU and region.
    """

    def is_missing(column: str) -> Column:
        return (col("product_servicecode") == service) & is_blank(col(column))

    status = (
        when(col("line_item_usage_amount").isNull(), "no_amount")
        .when(is_missing("product_usagetype"), "no_usage_type")
        .when(is_missing("product_sku"), "no_sku")
        .when(is_missing("product_region"), "no_region")
        .otherwise(ACCEPTED)
    )
    status_rows = stack(
        lit(2), status, lit(1).cast("long"), lit(DUPLICATE), col("count") - 1
    )
    columns = schemas.BILLING_LINES.names
    unique_lines, duplicate_candidates = split_duplicate_candidates(
        billing.select(*columns)
    )
    return (
        unique_lines.selectExpr("*", "1L AS count")
        .unionByName(duplicate_candidates.groupBy(*columns).count())
        .select(*columns, status_rows.alias("status", "copies"))
        .where(col("copies") > 0)
    )


def unpriced_usage(lines: DataFrame, rates: DataFrame, period: Period) -> DataFrame:
    """Return the series for which no offer can break even at any usage level, with the reason."""
    usage = (
        _sku_totals(lines, period)
        .groupBy(*SERIES_KEY)
        .agg(
            F.max("sku").alias("sku"),
            F.sum("units").cast(schemas.TOTAL_UNITS).alias("total_units"),
        )
    )
    offer_stats = (
        pricing.price_offers(rates)
        .groupBy("sku")
        .agg(
            count("*").alias("offers"),
            F.min("breakevenpercentage").alias("best_breakeven"),
        )
    )
    skus = (
        rates.groupBy("sku")
        .agg(count("*").alias("rates"))
        .join(offer_stats, "sku", "left")
    )
    reason = (
        when(col("sku").isNull(), "no_sku")
        .when(col("rates").isNull(), "unknown_sku")
        .when(col("offers").isNull(), "no_offer")
        .when(col("best_breakeven").isNull(), "no_breakeven")
        .when(col("best_breakeven") > 1, "never_pays")
    )
    return (
        join_lookup(usage, skus, "sku")
        .select(*SERIES_KEY, "sku", reason.alias("reason"), "total_units")
        .where(col("reason").isNotNull())
    )


def multi_sku_series(lines: DataFrame, period: Period) -> DataFrame:
    """List the SKUs of each multi-SKU series; `chosen` marks the one that prices all its usage."""
    skus = _sku_totals(lines.where(col("sku").isNotNull()), period)
    series_window = Window.partitionBy(*SERIES_KEY)
    return (
        skus.withColumns(
            {
                "chosen": col("sku") == F.max("sku").over(series_window),
                "sku_count": count("*").over(series_window),
            }
        )
        .where(col("sku_count") > 1)
        .drop("sku_count")
    )


def region_mismatches(billing: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return usage whose billed region does not match the region derived from its usage type."""
    usage_by_region = (
        normalize_billing_lines(billing)
        .where(col("usage_type").isNotNull())
        .groupBy("usage_type", col("region").alias("billed_region"))
        .agg(
            count("*").alias("line_count"),
            count_distinct("account_id").alias("account_count"),
            total("cost").alias("cost"),
        )
    )
    billed_region = col("billed_region")
    derived_region = col("region")
    mismatch_reason = (
        when(derived_region.isNull(), "unknown_prefix")
        .when(is_blank(billed_region), "no_billed_region")
        .when(billed_region != derived_region, "differs")
    )
    return (
        pricing.with_region(usage_by_region, prefixes, "usage_type")
        .where(mismatch_reason.isNotNull())
        .select(
            "usage_type",
            billed_region,
            derived_region.alias("derived_region"),
            mismatch_reason.alias("problem"),
            "line_count",
            "account_count",
            "cost",
        )
    )


def delivery_completeness(billing: DataFrame) -> DataFrame:
    """Summarize delivery lag per usage date, with exact percentiles in seconds.

    Percentiles are computed from a histogram with one row per second of lag, so its size depends
    on the range of lags rather than the number of lines.
    """
    lag, line_count = col("lag"), col("lines")
    histogram = (
        deduplicate_lines(
            normalize_billing_lines(billing), "started_at", "delivered_at"
        )
        .groupBy(
            col("started_at").cast("date").alias("usage_date"),
            floor(seconds_between(col("started_at"), col("delivered_at"))).alias("lag"),
        )
        .agg(count("*").alias("lines"), F.max("delivered_at").alias("delivered_at"))
    )
    lag_window = Window.partitionBy("usage_date").orderBy(lag)
    date_window = lag_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def percentile(percent: int) -> Column:
        reaches_percentile = col("lines_so_far") * 100 >= col("all_lines") * percent
        return F.min(when(reaches_percentile, lag)).cast("long")

    on_time_count = when(lag <= ON_TIME_HOURS * SECONDS_PER_HOUR, line_count).otherwise(
        0
    )
    return (
        histogram.withColumns(
            {
                "lines_so_far": F.sum(line_count).over(lag_window),
                "all_lines": F.sum(line_count).over(date_window),
            }
        )
        .groupBy("usage_date")
        .agg(
            F.sum(line_count).alias("line_count"),
            F.sum(on_time_count).alias("within_72_hours"),
            percentile(50).alias("median_lag"),
            percentile(99).alias("p99_lag"),
            F.max("delivered_at").alias("complete_at"),
        )
    )


def _sku_totals(lines: DataFrame, period: Period) -> DataFrame:
    return (
        filter_to_period(lines, period)
        .groupBy(*SERIES_KEY, "sku")
        .agg(
            total("amount").alias("units"),
            F.min("started_at").alias("first_at"),
            F.max("started_at").alias("last_at"),
        )
    )
