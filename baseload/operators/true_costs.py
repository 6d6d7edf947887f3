"""What reservations have really cost and saved: per resource, and per reservation.

A reservation costs its hourly fee in each active hour, and an even part of its upfront fee. `lines`
must include the usage that is billed as reserved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_remove,
    coalesce,
    col,
    date_from_unix_date,
    expr,
    lit,
    size,
    transform,
    zip_with,
)

from baseload.functions.vectors import (
    at_least_zero,
    aggregate_by_hour,
    sum_by_hour,
    total_units,
)
from baseload.operators import reservations as held
from baseload.operators import series
from baseload.operators.joins import join_lookup
from baseload.operators.lines import SERIES_KEY, deduplicate_lines, filter_to_period
from baseload.parameters import HOURS_PER_DAY, ON_DEMAND, RESERVED, Period
from baseload.schemas import TOTAL_UNITS
from baseload.sources.scratch import measured

_SERIES_DAY_KEY = [*SERIES_KEY, "day"]
_RESOURCE_DAY_KEY = [*_SERIES_DAY_KEY, "resource_id"]
_HOURLY_COST_SQL = "(double(nvl(hourly_fee, 0)) + double(nvl(upfront_paid, 0)) / (last_hour - first_hour + 1))"
_TOTAL_COST_TYPE = "decimal(28,8)"


def amortized_resource_cost(
    lines: DataFrame, reservations: DataFrame, period: Period
) -> DataFrame:
    """The bill by resource and day, with the fees of reservations charged to those that used them.

    A resource claims its reserved amounts, each line once. Each hour's fees are shared out by
    claim, and what is held beyond all claims is booked in a row of kind 'unused', so that every fee
    is charged exactly once. Only reserved lines are kept by the hour; the others are summed by day.
    """
    content = [
        *SERIES_KEY,
        "resource_id",
        "pricing_term",
        "started_at",
        "amount",
        "cost",
    ]
    is_reserved = col("pricing_term").eqNullSafe(RESERVED)
    reserved, others = (
        series.with_time_slots(
            deduplicate_lines(filter_to_period(lines, period).where(part), *content)
        )
        for part in (is_reserved, ~is_reserved)
    )
    charges, unused = _allocate_reservation_fees(reserved, reservations, period)
    billed = others.selectExpr(
        *_RESOURCE_DAY_KEY,
        f"if(pricing_term = '{ON_DEMAND}', cost, 0) AS ondemand_cost",
    )
    used = (
        billed.unionByName(charges, allowMissingColumns=True)
        .groupBy(_RESOURCE_DAY_KEY)
        .agg(
            *(F.sum(cost).alias(cost) for cost in ("ondemand_cost", "reservation_cost"))
        )
    )
    # With the days of a resource side by side, its long names compress well when they are stored.
    return (
        used.sortWithinPartitions(*SERIES_KEY, "resource_id", "day")
        .withColumn("kind", lit("usage"))
        .unionByName(unused.withColumn("kind", lit("unused")), allowMissingColumns=True)
        .select(
            *SERIES_KEY,
            date_from_unix_date("day").alias("usage_date"),
            "kind",
            "resource_id",
            coalesce("ondemand_cost", lit(0))
            .cast(_TOTAL_COST_TYPE)
            .alias("ondemand_cost"),
            coalesce("reservation_cost", lit(0.0)).alias("reservation_cost"),
        )
    )


def reservation_realized_savings(
    lines: DataFrame, reservations: DataFrame, prices: DataFrame, period: Period
) -> DataFrame:
    """For each reservation, the on-demand cost that it avoided in the period, against its fees.

    In every hour, the demand of a series fills its reservations in the order of their starts, so a
    later purchase never changes the account of an earlier one. `prices` has a `price` per `sku`.
    """
    ahead_of_it = (
        Window.partitionBy(_SERIES_DAY_KEY)
        .orderBy("start_at", "reservation_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ahead = array(
        *(F.sum(col("own")[hour]).over(ahead_of_it) for hour in range(HOURS_PER_DAY))
    )
    left_over = "greatest(hours[{hour}], 0) - nvl(ahead[{hour}], 0)"
    used = aggregate_by_hour(f"least(own[{{hour}}], greatest({left_over}, 0))")
    demand = series.aggregate_daily_usage(
        held.get_reserved_series_usage(lines, reservations, period)
    )
    totals = (
        held.explode_active_days(reservations, period)
        .withColumn("own", aggregate_by_hour(f"if({held.IS_ACTIVE}, ticks, 0)"))
        .join(demand.select(*_SERIES_DAY_KEY, "hours"), _SERIES_DAY_KEY, "left")
        .withColumn("ahead", ahead)
        .groupBy("reservation_id", *SERIES_KEY, col("product_sku").alias("sku"))
        .agg(
            F.sum(_count_nonzero_hours("own")).alias("active_hours"),
            F.sum(total_units(used)).cast(TOTAL_UNITS).alias("used_units"),
            expr(f"max({_HOURLY_COST_SQL}) AS hourly_cost"),
        )
    )
    return join_lookup(totals, prices, "sku").selectExpr(
        "reservation_id",
        *SERIES_KEY,
        "active_hours",
        "used_units",
        "active_hours * hourly_cost AS fees",
        "double(used_units) * price AS avoided_cost",
        "avoided_cost - fees AS saving",
    )


def _allocate_reservation_fees(
    reserved: DataFrame, reservations: DataFrame, period: Period
) -> tuple[DataFrame, DataFrame]:
    """The `reservation_cost` per resource and day of slotted lines, and the rest per series."""
    claim = transform(sum_by_hour("if(hour = {hour}, ticks, 0)"), at_least_zero)
    resources = measured(reserved.groupBy(_RESOURCE_DAY_KEY).agg(claim.alias("claim")))
    claims = resources.groupBy(_SERIES_DAY_KEY).agg(
        sum_by_hour("claim[{hour}]").alias("claims")
    )
    fees = aggregate_by_hour(f"sum(if({held.IS_ACTIVE}, {_HOURLY_COST_SQL}, 0))").alias(
        "fees"
    )
    # Hourly vectors are many times larger in memory than in their files, so neither join may
    # choose a broadcast by the size of these.
    days = measured(
        held.aggregate_daily_reserved_capacity(reservations, period, fees)
        .join(claims.hint("merge"), _SERIES_DAY_KEY, "left")
        .select(
            *_SERIES_DAY_KEY,
            aggregate_by_hour(
                "fees[{hour}] / greatest(held[{hour}], claims[{hour}], 1)"
            ).alias("per_tick"),
            aggregate_by_hour(
                "greatest(held[{hour}] - nvl(claims[{hour}], 0), 0)"
            ).alias("unclaimed"),
        )
    )
    claimed = join_lookup(resources, days.hint("merge"), _SERIES_DAY_KEY)
    return (
        claimed.select(*_RESOURCE_DAY_KEY, _reservation_cost("claim")),
        days.where(array_max("unclaimed") > 0).select(
            *_SERIES_DAY_KEY, _reservation_cost("unclaimed")
        ),
    )


def _reservation_cost(ticks: str) -> Column:
    charges = zip_with(ticks, "per_tick", lambda part, fee: part * fee)
    cost = aggregate(charges, lit(0.0), lambda total, charge: total + charge)
    return cost.alias("reservation_cost")


def _count_nonzero_hours(vector: str) -> Column:
    return size(array_remove(vector, 0))
