"""Transform the raw price list (one row per rate) into reservation offers with break-even ratios.

The `per` parameter lists extra grouping and join keys, such as the `file_id` of each published
file, so that multiple price lists in one DataFrame are processed independently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_distinct, expr

from baseload import schemas
from baseload.functions.economics import HOURS_PER_YEAR
from baseload.functions.text import parse_number, region_prefix
from baseload.operators.joins import join_lookup
from baseload.parameters import ON_DEMAND, RESERVED

# Price list literals for the one-time fee, the free tier, and a tier with no upper bound.
UPFRONT_FEE = "Upfront Fee"
FREE_TIER = "(free tier)"
UNBOUNDED_RANGE_END = "Inf"

# Grouping key that combines reserved rates into one offer.
OFFER_KEY = (
    "sku",
    "usagetype",
    "leasecontractlength",
    "purchaseoption",
    "location",
    "servicename",
)

# All price list columns required to build offers.
OFFER_INPUT_COLUMNS = (
    *OFFER_KEY,
    "offertermcode",
    "ratecode",
    "termtype",
    "pricedescription",
    "endingrange",
    "priceperunit",
    "offeringclass",
    "product_group",
)


def filter_top_tier_rates(rates: DataFrame) -> DataFrame:
    """Return the on-demand rates in the highest volume tier, excluding free-tier rates."""
    return _with_unit_price(rates).where(
        f"termtype = '{ON_DEMAND}' AND endingrange = '{UNBOUNDED_RANGE_END}' "
        f"AND NOT contains(coalesce(pricedescription, ''), '{FREE_TIER}')"
    )


def get_list_prices(
    rates: DataFrame, per: Sequence[str] = (), text_order: bool = False
) -> DataFrame:
    """Return each SKU's on-demand `price`: its maximum top-tier rate, or null if none is numeric."""
    return (
        filter_top_tier_rates(rates)
        .groupBy(*per, "sku")
        .agg(_max_price("price", text_order))
    )


def ondemand_prices(rates: DataFrame) -> DataFrame:
    """Return each SKU's list price under both numeric and lexicographic comparison."""
    return (
        filter_top_tier_rates(rates)
        .groupBy("sku")
        .agg(
            _max_price("price", text_order=False),
            _max_price("text_price", text_order=True),
            count_distinct("ratecode").alias("rate_count"),
        )
    )


def offer_fees(
    rates: DataFrame, per: Sequence[str] = (), text_order: bool = False
) -> DataFrame:
    """Return upfront, hourly and on-demand prices for each offer whose SKU is also sold on demand.

    Both sides are aggregated before the join, so duplicate rates cannot cause fan-out. With
    `text_order`, the maximum price is chosen lexicographically, so 9.5 ranks above 10.25.
    """
    is_upfront = f"pricedescription = '{UPFRONT_FEE}'"
    fees = (
        _with_unit_price(rates.where(f"termtype = '{RESERVED}'"))
        .groupBy(*per, *OFFER_KEY)
        .agg(
            expr("max(ratecode) AS ratecode"),
            expr("max(offertermcode) AS offertermcode"),
            expr("max(offeringclass) AS offeringclass"),
            expr("max(product_group) AS platform"),
            _max_price("upfrontfee", text_order, among=is_upfront),
            _max_price("adjustedpriceperunit", text_order, among=f"NOT {is_upfront}"),
        )
    )
    # Use a sort-merge join: both sides grow with the price list, and size estimates based on its
    # compressed files are far too low to choose a broadcast join safely.
    prices = get_list_prices(rates, per, text_order).hint("merge")
    return join_lookup(fees, prices, [*per, "sku"], "inner").selectExpr(
        *per,
        "ratecode",
        *OFFER_KEY,
        "offertermcode",
        "offeringclass",
        "platform",
        "price AS ondemandhourlycost",
        "upfrontfee",
        "adjustedpriceperunit",
    )


def price_offers(
    rates: DataFrame, per: Sequence[str] = (), text_order: bool = False
) -> DataFrame:
    """Compute each offer's reserved and on-demand cost per unit over the term.

    `breakevenpercentage` is the ratio of the two: the fraction of all hours in which a reserved
    unit must be used to break even. It is null if a fee is missing or the divisor is zero.
    """
    return offer_fees(rates, per, text_order).selectExpr(
        "*",
        "servicename AS service",
        "try_cast(left(leasecontractlength, 1) AS int) AS leaseterm",
        "upper(leaseterm || '::' || replace(purchaseoption, ' ') || '::' || offeringclass) AS key",
        f"leaseterm * {HOURS_PER_YEAR} * adjustedpriceperunit + upfrontfee AS reservedinstancecost",
        f"leaseterm * {HOURS_PER_YEAR} * ondemandhourlycost AS ondemandcostforterm",
        "try_divide(reservedinstancecost, ondemandcostforterm) AS breakevenpercentage",
        "ondemandcostforterm - reservedinstancecost AS costsavings",
        "try_divide(costsavings, ondemandcostforterm) * 100 AS percentsavings",
    )


def build_offer_table(
    rates: DataFrame,
    prefixes: DataFrame,
    per: Sequence[str] = (),
    text_order: bool = False,
) -> DataFrame:
    """Return the priced offers with their regions, projected to the offer table schema."""
    offers = with_region(price_offers(rates, per, text_order), prefixes, "usagetype")
    return offers.selectExpr(*per, *schemas.OFFERS.names)


def with_region(df: DataFrame, prefixes: DataFrame, usage_type_col: str) -> DataFrame:
    """Add the usage type's `prefix` and `region`; the region is null for an unknown prefix."""
    lookup = prefixes.select(
        col("abbr").alias("prefix"), col("regioncode").alias("region")
    )
    prefixed = df.withColumn("prefix", region_prefix(col(usage_type_col)))
    return prefixed.join(lookup, "prefix", "left")


def usage_type_regions(rates: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return each usage type in the price list with its prefix, region and SKU count."""
    usage_types = rates.groupBy("usagetype").agg(
        count_distinct("sku").alias("sku_count")
    )
    types_with_region = with_region(usage_types, prefixes, "usagetype")
    return types_with_region.select("usagetype", "prefix", "region", "sku_count")


def _with_unit_price(rates: DataFrame) -> DataFrame:
    return rates.withColumn("unit_price", parse_number("priceperunit"))


def _max_price(alias: str, text_order: bool, among: str = "true") -> Column:
    max_expr = "max_by(unit_price, priceperunit)" if text_order else "max(unit_price)"
    return expr(f"{max_expr} FILTER (WHERE {among}) AS {alias}")
