"""Queries that recommend how many blocks to buy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from baseload.functions.dates import timestamp_literal
from baseload.jobs import recommendations as jobs
from baseload.jobs.prices import append_downloads, create_offers
from baseload.operators import recommend
from baseload.operators.editions import select_latest_editions
from baseload.plans.inputs import (
    EVALUATION_PERIOD,
    STANDARD_EVALUATION,
    InputTables,
    compute_batch_cutoffs,
)
from baseload.sources.price_csv import write_plain_files
from baseload.sources.scratch import new_scratch_location
from baseload.sources.stored import overwrite_table


def recommended_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the largest capacity that breaks even, in whole blocks, per series and offer."""
    tables = InputTables(spark, data_dir)
    return recommend.recommended_blocks(
        tables.lines(), tables.offers(), EVALUATION_PERIOD
    )


def recommendation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full purchase report: blocks, prices, savings, resources and hourly usage."""
    tables = InputTables(spark, data_dir)
    offers_path = new_scratch_location(spark, "offers")
    create_offers(tables["price_list"], tables["region_prefixes"], offers_path)
    return jobs.build_purchase_report(
        spark, tables.path("billing_lines"), offers_path, STANDARD_EVALUATION
    )


def recommendation_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process each stored request using its own account, date range and block size."""
    tables = InputTables(spark, data_dir)
    quarantine_path = new_scratch_location(spark, "rejected-requests")
    return jobs.process_stored_requests(
        tables["evaluations"], tables.lines(), tables.offers(), quarantine_path
    )


def rejected_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid stored requests, with a rejection reason for the requester."""
    return recommend.rejected_requests(InputTables(spark, data_dir)["evaluations"])


def price_files_to_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline from the latest CSV price files to stored recommendations."""
    tables = InputTables(spark, data_dir)
    return jobs.recommend_from_price_files(
        spark,
        price_folder=tables.price_folder().location,
        prefix_table=tables.path("region_prefixes"),
        billing_table=tables.path("billing_lines"),
        output=new_scratch_location(spark, "purchases"),
        evaluation=STANDARD_EVALUATION,
    )


def recommendation_peak_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the extra blocks needed when sizing for peak usage instead of break-even."""
    tables = InputTables(spark, data_dir)
    return recommend.recommendation_peak_mode(
        tables.lines(), tables.offers(), EVALUATION_PERIOD
    )


def shipped_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load downloaded price files in two batches and build the full report, sized for the integer peak."""
    tables = InputTables(spark, data_dir)
    location = new_scratch_location(spark, "peak-report")
    latest_files = select_latest_editions(tables["price_files"])
    offers_path = f"{location}/offers"
    is_first_batch = col("published_at") <= timestamp_literal(
        compute_batch_cutoffs(latest_files, "published_at", runs=2)[0]
    )
    for batch_id, files in enumerate(
        [latest_files.where(is_first_batch), latest_files.where(~is_first_batch)]
    ):
        write_plain_files(files, f"{location}/downloads/{batch_id}")
        append_downloads(
            spark,
            [f"{location}/downloads/{batch_id}"],
            tables["region_prefixes"],
            offers_path,
        )
    billing_path = tables.path("billing_lines")
    return jobs.build_purchase_report(
        spark, billing_path, offers_path, STANDARD_EVALUATION, peak_mode=True
    )


def recommendation_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply billing corrections and return the stored recommendations that changed."""
    tables = InputTables(spark, data_dir)
    billing = tables["billing_lines"]
    location = new_scratch_location(spark, "refresh")
    offers = overwrite_table(tables.offers(), f"{location}/offers")
    store = jobs.StoredRecommendations(location, offers, STANDARD_EVALUATION)
    store.create(billing)
    return store.refresh(billing, tables["billing_corrections"])
