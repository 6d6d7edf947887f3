"""Queries on the price list and the published price files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from baseload.functions.dates import timestamp_literal
from baseload.jobs import prices as jobs
from baseload.operators import editions, price_checks, pricing
from baseload.plans.inputs import InputTables, compute_batch_cutoffs
from baseload.sources.price_csv import (
    parse_price_files,
    filter_malformed_lines,
    split_lines,
)
from baseload.sources.scratch import materialize, new_scratch_location
from baseload.sources.stored import overwrite_table

OFFER_TABLE = "baseload_offers"


def ondemand_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the undiscounted top-tier price per SKU, excluding free tiers."""
    return pricing.ondemand_prices(InputTables(spark, data_dir)["price_list"])


def offer_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reservation offer with its on-demand price, upfront fee and hourly fee."""
    return pricing.offer_fees(InputTables(spark, data_dir)["price_list"])


def usage_type_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each priced usage type to a region by its prefix."""
    tables = InputTables(spark, data_dir)
    return pricing.usage_type_regions(tables["price_list"], tables["region_prefixes"])


def offers_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the offer table, with term costs, savings and break-even."""
    tables = InputTables(spark, data_dir)
    location = new_scratch_location(spark, "offers")
    return jobs.create_offers(
        tables["price_list"], tables["region_prefixes"], location, OFFER_TABLE
    )


def price_files_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw price table from CSV files, quarantining malformed lines."""
    folder = InputTables(spark, data_dir).price_folder()
    return jobs.load_price_lines(
        folder.lines(folder.editions()), new_scratch_location(spark, "prices")
    )


def rejected_price_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return malformed price file lines, whose rates are missing from the offers."""
    lines = split_lines(InputTables(spark, data_dir)["price_files"])
    return filter_malformed_lines(lines).select(
        "file_id", "catalog_name", "line_no", "line"
    )


def offers_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the offers from all published files to one table in two incremental runs."""
    tables = InputTables(spark, data_dir)
    folder = tables.price_folder()
    prefixes = tables["region_prefixes"]
    location = new_scratch_location(spark, "published-offers")
    first_cutoff = compute_batch_cutoffs(folder.editions(), "published_at", runs=2)[0]
    jobs.append_offers(folder, prefixes, location, until=first_cutoff)
    return jobs.append_offers(folder, prefixes, location)


def price_rates_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all published rates in two batches and return the latest record for each rate."""
    files = InputTables(spark, data_dir)["price_files"]
    location = new_scratch_location(spark, "rates")
    is_first_batch = col("published_at") <= timestamp_literal(
        compute_batch_cutoffs(files, "published_at", runs=2)[0]
    )
    jobs.upsert_rates(files.where(is_first_batch), location)
    return jobs.upsert_rates(files.where(~is_first_batch), location).drop(
        "published_at", "line_no"
    )


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the price history of each rate, with validity intervals."""
    files = InputTables(spark, data_dir)["price_files"]
    history = editions.price_history(parse_price_files(files), files)
    return overwrite_table(history, new_scratch_location(spark, "price-history"))


def offer_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offers that were added, removed or changed break-even in the latest price files."""
    tables = InputTables(spark, data_dir)
    latest_rates = parse_price_files(
        editions.select_latest_editions(tables["price_files"])
    )
    materialized_rates = materialize(latest_rates.select(*pricing.OFFER_INPUT_COLUMNS))
    return editions.offer_changes(
        tables.offers(), pricing.price_offers(materialized_rates)
    )


def text_order_repricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offers whose break-even differs in tools that compare prices lexicographically."""
    tables = InputTables(spark, data_dir)
    text_order_offers = pricing.price_offers(tables["price_list"], text_order=True)
    changes = editions.offer_changes(tables.offers(), text_order_offers).drop(
        "change_kind"
    )
    return changes.withColumnsRenamed(
        {"old_breakeven": "breakeven", "new_breakeven": "text_breakeven"}
    )


def price_list_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price rows that would be dropped from the offer table or distort it, with the reason."""
    tables = InputTables(spark, data_dir)
    return price_checks.price_list_faults(
        tables["price_list"], tables["region_prefixes"]
    )


def duplicate_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate offers based on their buyer-facing attributes."""
    return price_checks.duplicate_offers(InputTables(spark, data_dir).offers())


def unknown_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price list prefixes that are missing from the region lookup table."""
    tables = InputTables(spark, data_dir)
    return price_checks.unknown_prefixes(
        tables["price_list"], tables["region_prefixes"]
    )


def region_price_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regions by the total term cost of the same reservation."""
    tables = InputTables(spark, data_dir)
    offers = pricing.build_offer_table(tables["price_list"], tables["region_prefixes"])
    return price_checks.region_price_ranking(offers)
