"""Queries that load, correct, validate and price billing data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from baseload import schemas
from baseload.functions.dates import timestamp_literal
from baseload.jobs import billing as jobs
from baseload.operators import billing_checks, costs
from baseload.parameters import ON_DEMAND
from baseload.plans.inputs import EVALUATION_PERIOD, InputTables, compute_batch_cutoffs
from baseload.sources.price_csv import parse_price_files
from baseload.sources.scratch import new_scratch_location
from baseload.sources.tables import read_table


def billing_lines_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the bill and report accepted and rejected rows, amount and cost by date and status."""
    source_path = InputTables(spark, data_dir).path("billing_lines")
    billing_lines = read_table(spark, source_path, schemas.BILLING_LINES)
    return jobs.load_billing_lines(billing_lines, new_scratch_location(spark, "bill"))


def billing_corrections_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge corrections into the stored bill in two batches and return the resulting lines."""
    tables = InputTables(spark, data_dir)
    corrections = tables["billing_corrections"]
    is_first_batch = col("issued_at") <= timestamp_literal(
        compute_batch_cutoffs(corrections, "issued_at", runs=2)[0]
    )
    bill = jobs.CorrectedBill(spark, new_scratch_location(spark, "corrected-bill"))
    bill.create(tables["billing_lines"])
    bill.merge(corrections.where(is_first_batch))
    bill.merge(corrections.where(~is_first_batch))
    return bill.lines()


def unpriced_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the series whose pricing prevents a recommendation, with the reason."""
    tables = InputTables(spark, data_dir)
    return billing_checks.unpriced_usage(
        tables.lines(), tables["price_list"], EVALUATION_PERIOD
    )


def multi_sku_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return series billed under multiple SKUs; only one is used to price the recommendation."""
    return billing_checks.multi_sku_series(
        InputTables(spark, data_dir).lines(), EVALUATION_PERIOD
    )


def region_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return usage whose billed region does not match its usage type prefix."""
    tables = InputTables(spark, data_dir)
    return billing_checks.region_mismatches(
        tables["billing_lines"], tables["region_prefixes"]
    )


def delivery_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each day's delivery lag, which shows how long to wait before evaluating that day."""
    return billing_checks.delivery_completeness(
        InputTables(spark, data_dir)["billing_lines"]
    )


def billed_cost_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report discounts and overcharges against the list price, which shift the true break-even."""
    tables = InputTables(spark, data_dir)
    return costs.billed_cost_audit(tables["billing_lines"], tables["price_list"])


def usage_cost_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price on-demand usage with the price file in effect at the time of use."""
    tables = InputTables(spark, data_dir)
    price_files = tables["price_files"]
    return costs.usage_cost_as_of(
        tables["billing_lines"], parse_price_files(price_files, ON_DEMAND), price_files
    )


def tiered_monthly_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly on-demand cost with all tiers and allowances, which the break-even omits."""
    tables = InputTables(spark, data_dir)
    return costs.tiered_monthly_cost(tables["billing_lines"], tables["price_list"])
