"""Queries on existing reservations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from baseload.operators import pricing, reservations, schedule, true_costs
from baseload.parameters import ALL_CAPACITY
from baseload.plans.inputs import EVALUATION_PERIOD, OBSERVATION_PERIOD, InputTables
from baseload.sources.scratch import new_scratch_location
from baseload.sources.stored import overwrite_table


def reservation_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily reservation utilization and demand coverage."""
    tables = InputTables(spark, data_dir)
    demand = tables.lines(ALL_CAPACITY)
    return reservations.reservation_utilization(
        demand, tables["reservations"], OBSERVATION_PERIOD
    )


def reservation_sharing_potential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the idle reserved units that other accounts under the same payer could have used."""
    tables = InputTables(spark, data_dir)
    demand = tables.lines(ALL_CAPACITY)
    existing_reservations = tables["reservations"]
    return reservations.reservation_sharing_potential(
        demand, existing_reservations, tables["accounts"], OBSERVATION_PERIOD
    )


def reservation_topup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend blocks to add or renew, accounting for existing reservations."""
    tables = InputTables(spark, data_dir)
    demand = tables.lines(ALL_CAPACITY)
    return reservations.reservation_topup(
        demand, tables.offers(), tables["reservations"], EVALUATION_PERIOD
    )


def reservation_amortization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reservation fees per account and month on both a cash and an amortized basis."""
    return reservations.reservation_amortization(
        InputTables(spark, data_dir)["reservations"]
    )


def amortized_resource_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the capacity bill with reservation fees allocated to resources by usage."""
    tables = InputTables(spark, data_dir)
    demand = tables.lines(ALL_CAPACITY)
    existing_reservations = tables["reservations"]
    amortized_costs = true_costs.amortized_resource_cost(
        demand, existing_reservations, OBSERVATION_PERIOD
    )
    return overwrite_table(
        amortized_costs, new_scratch_location(spark, "restated-bill")
    )


def reservation_realized_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute realized savings per reservation by comparing avoided on-demand cost with its fees."""
    tables = InputTables(spark, data_dir)
    demand = tables.lines(ALL_CAPACITY)
    prices = pricing.get_list_prices(tables["price_list"])
    return true_costs.reservation_realized_savings(
        demand, tables["reservations"], prices, OBSERVATION_PERIOD
    )


def reservation_free_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each account's latest 30-day window without reservations, the best period to evaluate."""
    tables = InputTables(spark, data_dir)
    billed_period = tables.billed_period()
    return reservations.reservation_free_windows(
        tables.lines(), tables["reservations"], billed_period
    )


def multi_year_purchase_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule purchases and renewals of one-year and three-year blocks over the next four years."""
    tables = InputTables(spark, data_dir)
    demand = tables.lines(ALL_CAPACITY)
    existing_reservations = tables["reservations"]
    return schedule.multi_year_purchase_schedule(
        demand, tables.offers(), existing_reservations, OBSERVATION_PERIOD
    )
