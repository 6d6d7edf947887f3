"""Price history. Each file is an edition: a full snapshot of a catalog that supersedes the last."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from baseload import schemas
from baseload.operators.joins import join_lookup
from baseload.operators.ordering import with_run_id

EDITION_ORDER = ("published_at", "file_id")
RATE_KEY = ("catalog_name", "ratecode")
RATE_FIELDS = ("sku", "termtype", "priceperunit")
BREAKEVEN_TOLERANCE = 1e-9


def newest_editions(editions: DataFrame) -> DataFrame:
    """Return the `file_id`, `catalog_name` and `published_at` of each catalog's latest file."""
    latest = editions.groupBy("catalog_name").agg(
        F.max(struct(*EDITION_ORDER)).alias("newest")
    )
    return latest.select("newest.file_id", "catalog_name", "newest.published_at")


def select_latest_editions(files: DataFrame) -> DataFrame:
    """Return all columns of each catalog's latest file, selected without reading file contents."""
    return files.join(newest_editions(files).select("file_id"), "file_id", "left_semi")


def get_edition_validity(editions: DataFrame) -> DataFrame:
    """Return each file with its `edition_no` in its catalog and `replaced_at` (null if current)."""
    catalog_window = Window.partitionBy("catalog_name").orderBy(*EDITION_ORDER)
    return editions.select(
        *schemas.EDITIONS.names,
        row_number().over(catalog_window).alias("edition_no"),
        lead("published_at").over(catalog_window).alias("replaced_at"),
    )


def price_history(rates: DataFrame, editions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per rate and run of consecutive editions at one price."""
    edition_prices = (
        rates.where(col("ratecode") != "")
        .groupBy("file_id", "ratecode")
        .agg(max_by("priceperunit", "line_no").alias("priceperunit"))
        .join(get_edition_validity(editions), "file_id")
        .repartition(*RATE_KEY)
    )
    versions = (
        with_run_id(edition_prices, [*RATE_KEY, "priceperunit"], "edition_no")
        .groupBy(*RATE_KEY, "priceperunit", "run_id")
        .agg(
            F.min("edition_no").alias("first_edition"),
            F.min("published_at").alias("valid_from"),
            max_by("replaced_at", "edition_no").alias("valid_to"),
        )
    )
    version_no = row_number().over(
        Window.partitionBy(*RATE_KEY).orderBy("first_edition")
    )
    return versions.select(
        *RATE_KEY,
        version_no.alias("version_no"),
        "priceperunit",
        "valid_from",
        "valid_to",
    )


def merge_latest_rates(rates: DataFrame, latest_editions: DataFrame) -> DataFrame:
    """Keep each rate's latest record, flagged `withdrawn` if absent from the latest edition.

    The output is also a valid input, so files can be merged in any order or replayed.
    """
    latest_rates = rates.groupBy(*RATE_KEY).agg(
        F.max(struct(*EDITION_ORDER, "line_no", *RATE_FIELDS)).alias("latest"),
        F.min("first_published_at").alias("first_published_at"),
    )
    latest_files = latest_editions.select(
        "catalog_name", col("file_id").alias("newest_file_id")
    )
    return join_lookup(latest_rates, latest_files, "catalog_name").select(
        *RATE_KEY,
        "latest.*",
        "first_published_at",
        (col("latest.file_id") != col("newest_file_id")).alias("withdrawn"),
    )


def offer_changes(old_offers: DataFrame, new_offers: DataFrame) -> DataFrame:
    """Return offers added or removed between two price lists, or whose break-even changed."""

    def tag_offers(offers: DataFrame, is_new: bool) -> DataFrame:
        option = coalesce("purchaseoption", lit("")).alias("purchaseoption")
        return offers.select(
            "sku",
            "leaseterm",
            option,
            "breakevenpercentage",
            lit(is_new).alias("is_new"),
        )

    is_new = col("is_new")
    breakeven = col("breakevenpercentage")
    comparison = (
        tag_offers(old_offers, False)
        .unionByName(tag_offers(new_offers, True))
        .groupBy("sku", "leaseterm", "purchaseoption")
        .agg(
            bool_and(is_new).alias("only_new"),
            bool_and(~is_new).alias("only_old"),
            F.min(when(~is_new, breakeven)).alias("old_breakeven"),
            F.min(when(is_new, breakeven)).alias("new_breakeven"),
        )
    )
    old = col("old_breakeven")
    new = col("new_breakeven")
    change_kind = (
        when(col("only_new"), "added")
        .when(col("only_old"), "removed")
        .when(
            (old.isNull() != new.isNull()) | (F.abs(new - old) > BREAKEVEN_TOLERANCE),
            "repriced",
        )
    )
    return comparison.select(
        "sku", "leaseterm", "purchaseoption", change_kind.alias("change_kind"), old, new
    ).where(col("change_kind").isNotNull())
