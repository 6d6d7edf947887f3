"""Queries that build a purchase plan from recommendations and allocate its cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from baseload.operators import budget, pooling, savings
from baseload.plans.inputs import EVALUATION_PERIOD, InputTables


def recommendation_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate each purchase to compute covered and idle units, savings and payback days."""
    tables = InputTables(spark, data_dir)
    return savings.recommendation_savings(
        tables.lines(), tables.offers(), EVALUATION_PERIOD
    )


def block_value_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the marginal savings or loss of each block, up to the series' peak usage."""
    tables = InputTables(spark, data_dir)
    return savings.block_value_curve(tables.lines(), tables.offers(), EVALUATION_PERIOD)


def best_offer_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the purchase plan by selecting the offer with the highest savings per series."""
    tables = InputTables(spark, data_dir)
    return savings.best_offer_plan(tables.lines(), tables.offers(), EVALUATION_PERIOD)


def idle_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals of consecutive hours in which a planned purchase would be underutilized."""
    tables = InputTables(spark, data_dir)
    return savings.idle_spells(tables.lines(), tables.offers(), EVALUATION_PERIOD)


def savings_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the purchase plan by account, payer and region, with a grand total."""
    accounts = InputTables(spark, data_dir)["accounts"]
    return pooling.savings_rollup(best_offer_plan(spark, data_dir), accounts)


def payer_pooled_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the blocks recommended for each payer's pooled usage with per-account purchases."""
    tables = InputTables(spark, data_dir)
    return pooling.payer_pooled_blocks(
        tables.lines(), tables.offers(), tables["accounts"], EVALUATION_PERIOD
    )


def pooled_chargeback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate the cost of a pooled purchase to accounts based on their hourly usage."""
    tables = InputTables(spark, data_dir)
    return pooling.pooled_chargeback(
        tables.lines(), tables.offers(), tables["accounts"], EVALUATION_PERIOD
    )


def fair_share_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's coverage under hourly fair-share allocation of a pooled purchase."""
    tables = InputTables(spark, data_dir)
    return pooling.fair_share_coverage(
        tables.lines(), tables.offers(), tables["accounts"], EVALUATION_PERIOD
    )


def budget_purchase_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the blocks to buy with each payer's budget capped at half its plan's upfront fees."""
    tables = InputTables(spark, data_dir)
    return budget.budget_purchase_plan(
        tables.lines(), tables.offers(), tables["accounts"], EVALUATION_PERIOD
    )
