"""Price on-demand usage from the price list: by list price, by effective edition, and by tier."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from baseload.functions.dates import epoch_day, month_start
from baseload.functions.text import parse_number
from baseload.operators import pricing
from baseload.operators.editions import get_edition_validity
from baseload.operators.joins import join_lookup
from baseload.operators.lines import normalize_billing_lines, deduplicate_lines, total
from baseload.parameters import DAYS_PER_WEEK, ON_DEMAND
from baseload.schemas import TOTAL_UNITS
from baseload.sources.scratch import measured

# A line counts as billed at list price if it is within the relative plus the absolute tolerance.
RELATIVE_TOLERANCE = 0.01
ABSOLUTE_TOLERANCE = 0.000001


def billed_cost_audit(billing: DataFrame, rates: DataFrame) -> DataFrame:
    """Compare billed and list cost per account, SKU and month, counting lines out of tolerance."""
    valid_lines = _on_demand_lines(billing).where(
        "amount IS NOT NULL AND cost IS NOT NULL"
    )
    lines = deduplicate_lines(
        valid_lines, "account_id", "sku", "usage_month", "amount", "cost"
    )
    list_cost = col("amount") * col("price")
    cost_diff = col("cost") - list_cost
    tolerance = RELATIVE_TOLERANCE * F.abs(list_cost) + ABSOLUTE_TOLERANCE
    return (
        join_lookup(
            lines,
            pricing.get_list_prices(rates).where("price IS NOT NULL"),
            "sku",
            "inner",
        )
        .groupBy("account_id", "sku", "usage_month")
        .agg(
            count("*").alias("line_count"),
            F.sum("cost").alias("billed_cost"),
            (F.sum("amount") * F.max("price")).alias("list_cost"),
            count_if(cost_diff > tolerance).alias("lines_over"),
            count_if(-cost_diff > tolerance).alias("lines_under"),
        )
    )


def usage_cost_as_of(
    billing: DataFrame, rates: DataFrame, editions: DataFrame
) -> DataFrame:
    """Compute monthly list cost using the catalog edition in effect at each line's start time."""
    usage_by_edition = (
        _with_effective_edition(_on_demand_lines(billing), editions)
        .groupBy("account_id", "servicecode", "usage_month", "file_id", "sku")
        .agg(total("amount").alias("units"), count("*").alias("lines"))
    )
    return (
        join_lookup(
            usage_by_edition,
            pricing.get_list_prices(rates, per=["file_id"]),
            ["file_id", "sku"],
        )
        .groupBy("account_id", "servicecode", "usage_month")
        .agg(F.sum("lines").alias("line_count"), _count_unpriced_lines(), _list_cost())
    )


def tiered_monthly_cost(billing: DataFrame, rates: DataFrame) -> DataFrame:
    """Price monthly usage per account and SKU, applying allowances and volume tiers."""
    is_unbounded = col("endingrange") == pricing.UNBOUNDED_RANGE_END
    tiers = (
        rates.where(col("termtype") == ON_DEMAND)
        .select(
            "sku",
            parse_number("startingrange").alias("lower"),
            when(is_unbounded, math.inf)
            .otherwise(parse_number("endingrange"))
            .alias("upper"),
            parse_number("priceperunit").alias("price"),
        )
        .dropna()
        .groupBy("sku", "lower", "upper")
        .agg(F.max("price").alias("price"))
    )
    monthly_usage = (
        _on_demand_lines(billing)
        .where(col("sku").isNotNull())
        .groupBy("account_id", "sku", "usage_month")
        .agg(total("amount").alias("units"))
    )
    tier_units = greatest(
        least(col("units").cast("double"), "upper") - col("lower"), lit(0)
    )
    return (
        join_lookup(monthly_usage, tiers, "sku")
        .groupBy(*monthly_usage.columns)
        .agg(
            F.sum(tier_units * col("price")).alias("tiered_cost"),
            count_if(tier_units > 0).cast("int").alias("tiers_used"),
        )
    )


def trailing_spend(
    lines: DataFrame, prices: DataFrame, days: int = DAYS_PER_WEEK
) -> DataFrame:
    """Sum units and list cost per account over sliding windows of `days` ending at each midnight.

    Lines are pre-aggregated by day and SKU before they are priced and exploded into their windows.
    """
    daily = lines.groupBy(
        "account_id", col("started_at").cast("date").alias("day"), "sku"
    ).agg(total("amount").alias("units"), count("*").alias("lines"))
    return (
        join_lookup(daily, prices, "sku")
        .withColumn("days_to_end", explode(sequence(lit(1), lit(days))))
        .groupBy("account_id", date_add("day", "days_to_end").alias("window_end"))
        .agg(
            F.sum("units").cast(TOTAL_UNITS).alias("units"),
            _list_cost(),
            _count_unpriced_lines(),
        )
    )


def _on_demand_lines(billing: DataFrame) -> DataFrame:
    return (
        normalize_billing_lines(billing)
        .where(col("pricing_term") == ON_DEMAND)
        .withColumn("usage_month", month_start(col("started_at")))
    )


def _with_effective_edition(lines: DataFrame, editions: DataFrame) -> DataFrame:
    """Add the `file_id` in effect for each line, or null before its catalog's first edition.

    The as-of join is an equi-join on catalog and day, so a line is compared only with the editions
    in effect that day. All days after the last publication are equivalent and share one join key.
    """
    (last_day,) = editions.agg(F.max(epoch_day(col("published_at")))).first()
    sentinel_day = lit((last_day or 0) + 1)
    published_at = col("published_at")
    replaced_at = col("replaced_at")
    days = sequence(
        epoch_day(published_at), least(epoch_day(replaced_at), sentinel_day)
    )
    editions_by_day = measured(
        get_edition_validity(editions).withColumn("day_in_force", explode(days))
    )
    started_at = col("started_at")
    join_condition = (
        (col("servicecode") == col("catalog_name"))
        & (least(epoch_day(started_at), sentinel_day) == col("day_in_force"))
        & (started_at >= published_at)
        & (replaced_at.isNull() | (started_at < replaced_at))
    )
    return lines.join(editions_by_day, join_condition, "left").select(
        *lines.columns, "file_id"
    )


def _list_cost() -> Column:
    return coalesce(F.sum(col("units") * col("price")), lit(0.0)).alias("list_cost")


def _count_unpriced_lines() -> Column:
    unpriced = when(col("price").isNull(), col("lines")).otherwise(0)
    return F.sum(unpriced).alias("unpriced_lines")
