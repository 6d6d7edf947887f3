"""Data quality checks and price comparisons to run on the price list before purchasing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    lit,
    min_by,
    sort_array,
    when,
)

from baseload.functions.text import parse_number, region_prefix
from baseload.operators import pricing
from baseload.operators.joins import join_lookup, join_null_safe
from baseload.operators.ordering import split_into_ordered_slices
from baseload.parameters import ON_DEMAND, RESERVED
from baseload.sources.scratch import materialize

VALID_LEASE_PATTERN = r"\A[1-9]yr\z"


def price_list_faults(rates: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return one row per rate and failed check that would exclude it or distort the offer table."""
    is_reserved = col("termtype") == RESERVED
    upfront_offers = (
        rates.where(is_reserved & (col("pricedescription") == pricing.UPFRONT_FEE))
        .select(*pricing.OFFER_KEY, lit(True).alias("has_upfront"))
        .distinct()
    )
    rate_counts = rates.groupBy(
        "ratecode", "termtype", "priceperunit", *pricing.OFFER_KEY
    ).count()
    rates_with_region = pricing.with_region(rate_counts, prefixes, "usagetype")
    rates_with_price = join_lookup(
        rates_with_region, pricing.get_list_prices(rates), "sku"
    )
    enriched_rates = join_null_safe(
        rates_with_price, upfront_offers, pricing.OFFER_KEY, "left"
    )

    validation_rules = {
        "term_type": col("termtype").isin(ON_DEMAND, RESERVED),
        "price": parse_number("priceperunit") >= 0,
        "prefix": col("region").isNotNull(),
        "repeated": col("count") == 1,
        "lease": ~is_reserved | col("leasecontractlength").rlike(VALID_LEASE_PATTERN),
        "no_ondemand": ~is_reserved | (col("price") > 0),
        "no_upfront": ~is_reserved | col("has_upfront"),
    }
    faults = [
        when(~is_valid.eqNullSafe(True), fault)
        for fault, is_valid in validation_rules.items()
    ]
    return enriched_rates.select(
        "ratecode", explode(array(*faults)).alias("fault"), "sku"
    ).where(col("fault").isNotNull())


def duplicate_offers(offers: DataFrame) -> DataFrame:
    """Find groups of offers with the same SKU and terms; each duplicate adds a row to the report."""
    return (
        offers.groupBy("sku", "leaseterm", "purchaseoption", "offeringclass")
        .agg(
            count("*").alias("offer_count"),
            sort_array(collect_list("ratecode")).alias("ratecodes"),
            F.min("breakevenpercentage").alias("min_breakeven"),
            F.max("breakevenpercentage").alias("max_breakeven"),
        )
        .where(col("offer_count") > 1)
    )


def unknown_prefixes(rates: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return prefixes missing from the region lookup, with a location name from the price list."""
    rate_prefixes = rates.groupBy(region_prefix(col("usagetype")).alias("prefix")).agg(
        count_distinct("sku").alias("sku_count"), F.max("location").alias("location")
    )
    return rate_prefixes.join(prefixes, col("prefix") == col("abbr"), "left_anti")


def region_price_ranking(offers: DataFrame) -> DataFrame:
    """Rank offers for the same product and term by total cost over the term."""
    product_key = ["service", "platform", "offer_key"]
    cost = col("reservedinstancecost")
    valid_offers = materialize(
        offers.withColumnRenamed("key", "offer_key")
        .select("ratecode", *product_key, "region", cost)
        .dropna(subset=[*product_key, "region"])
        .where(cost > 0)
    )
    # Equal costs share a rank, so only the distinct costs need to be sorted.
    distinct_costs = valid_offers.groupBy(*product_key, cost).agg(
        count("*").alias("offers"), F.min("region").alias("first_region")
    )
    sliced = split_into_ordered_slices(
        distinct_costs, product_key, [cost], weight=col("offers")
    )
    running_count = F.sum("offers").over(
        Window.partitionBy(*product_key, "slice_no").orderBy(cost)
    )
    cheaper_count = col("weight_before") + running_count - col("offers")
    ranks = sliced.select(
        *product_key, cost, (cheaper_count + 1).cast("int").alias("cost_rank")
    )
    cheapest = sliced.groupBy(*product_key).agg(
        min_by("first_region", cost).alias("cheapest_region"),
        F.min(cost).alias("least_cost"),
    )
    rank_lookup = join_lookup(ranks, cheapest, product_key, "inner")
    return valid_offers.join(
        rank_lookup, [*product_key, "reservedinstancecost"]
    ).select(
        "ratecode",
        *product_key,
        "region",
        cost,
        "cost_rank",
        "cheapest_region",
        (cost / col("least_cost")).alias("cost_ratio"),
    )
