"""Schedule purchases and renewals of one-year and three-year blocks over a multi-year horizon.

Demand is forecast from the historical hourly distribution, scaled by an uncertain growth rate, and
may stop entirely. Blocks are stacked on top of existing reservations, up to the highest level that
could break even. Each block is then assigned the sequence of leases and on-demand quarters with the
lowest expected cost: stable base load gets long leases, uncertain peak load short ones or none.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    log1p,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from baseload.functions import kernels
from baseload.functions.dates import hour_of_period
from baseload.functions.economics import (
    HOURS_PER_QUARTER,
    HOURS_PER_YEAR,
    QUARTERS_PER_YEAR,
    breakeven_capacity,
)
from baseload.functions.vectors import (
    TICKS_PER_UNIT,
    at_least_zero,
    int_array,
    evaluate_once,
)
from baseload.operators import series
from baseload.operators.lines import SERIES_KEY
from baseload.operators.recommend import with_offers
from baseload.operators.reservations import with_active_hours
from baseload.parameters import (
    DAYS_PER_WEEK,
    DEFAULT_BLOCK_SIZE,
    HOURS_PER_DAY,
    Period,
    require_positive,
)

LEASE_YEARS = (1, 3)
MIN_WEEKLY_CHANGES = 3
BLOCKS_PER_ROW = 256

_ROWS_PER_KERNEL_CALL = 256
_PASSTHROUGH_COLUMNS = [*SERIES_KEY, "leases"]
_LEASE_CHOICE_SCHEMA = (
    "quarter long, kind long, ending double, blocks long, follow long, saving double"
)


@dataclass(frozen=True)
class Outlook:
    """Forecast assumptions applied to every series."""

    years: int = 4
    """Number of years to schedule purchases for."""
    trend_weight: float = 0.5
    """Fraction of the noise-adjusted historical growth that is expected to continue."""
    usual_growth: float = 0.2
    """Prior standard deviation of annual growth rates, used to shrink noisy estimates."""
    max_growth: float = 0.5
    """Maximum absolute value of the expected annual growth rate."""
    growth_spread: float = 0.2
    """Offset from the expected rate in the high and low scenarios, each with 25% probability."""
    yearly_survival: float = 0.9
    """Probability that a workload still exists a year later."""

    def __post_init__(self) -> None:
        require_positive("years", self.years)

    @property
    def quarters(self) -> int:
        """Planning horizon in quarters, long enough to cover the last scheduled lease in full."""
        return (self.years + max(LEASE_YEARS)) * QUARTERS_PER_YEAR


DEFAULT_OUTLOOK = Outlook()


def multi_year_purchase_schedule(
    lines: DataFrame,
    offers: DataFrame,
    reservations: DataFrame,
    period: Period,
    outlook: Outlook = DEFAULT_OUTLOOK,
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """Return the purchase schedule with the lowest expected cost.

    Purchases are scheduled every quarter (2190 hours) from the end of the period. `action` is
    'renew' for blocks that directly follow a scheduled lease or replace an existing reservation
    expiring less than a quarter before or after the purchase, and 'buy' otherwise. `lines` must
    include usage billed as reserved.
    """
    stacks = _build_block_stacks(
        lines, offers, reservations, period, outlook, block_size
    )
    passthrough_ddl = stacks.select(*_PASSTHROUGH_COLUMNS).schema.toDDL()
    selected_leases = stacks.mapInArrow(
        _make_lease_selector(outlook, block_size),
        f"{passthrough_ddl}, {_LEASE_CHOICE_SCHEMA}",
    )
    lease = col("lease")
    blocks = col("blocks")
    start_hour = col("quarter") * HOURS_PER_QUARTER
    new_blocks = col("all_blocks") - col("follow")
    preceding_new_blocks = (
        F.sum(new_blocks).over(
            Window.partitionBy(*SERIES_KEY, "quarter").orderBy(lease)
        )
        - new_blocks
    )
    expiring_blocks = floor(col("ending") / block_size)
    replacement_blocks = least(
        new_blocks, at_least_zero(expiring_blocks - col("new_before"))
    )
    actions = (
        lit("renew"),
        col("follow") + replacement_blocks,
        lit("buy"),
        new_blocks - replacement_blocks,
    )
    purchase_at = hour_of_period(period.following(), start_hour)
    expiry_at = hour_of_period(
        period.following(), start_hour + lease["leaseterm"] * HOURS_PER_YEAR
    )
    return (
        selected_leases.groupBy(
            *SERIES_KEY, "quarter", "ending", col("leases")[col("kind")].alias("lease")
        )
        .agg(
            F.sum("blocks").alias("all_blocks"),
            F.sum("follow").alias("follow"),
            F.sum("saving").alias("saving"),
        )
        .withColumn("new_before", preceding_new_blocks)
        .select("*", F.stack(lit(2), *actions).alias("action", "blocks"))
        .where(blocks > 0)
        .select(
            *SERIES_KEY,
            purchase_at.cast("date").alias("purchase_date"),
            "action",
            "lease.ratecode",
            "lease.leaseterm",
            purchase_at.alias("start_at"),
            expiry_at.alias("end_at"),
            blocks,
            (blocks * block_size * lease["upfrontfee"]).alias("upfront_total"),
            (blocks * block_size * lease["reservedinstancecost"]).alias("term_cost"),
            (col("saving") * blocks / col("all_blocks")).alias("expected_saving"),
        )
    )


def expected_growth(period: Period, outlook: Outlook) -> Column:
    """Estimate the annual growth rate of a series from its `hours`, which must be non-negative.

    The estimate is the mean week-over-week log change, shrunk according to its standard error so
    that noise or a single jump has little effect. Periods shorter than four weeks return zero.
    """
    week_hours = DAYS_PER_WEEK * HOURS_PER_DAY
    num_changes = period.hours // week_hours - 1
    weeks_per_year = HOURS_PER_YEAR / week_hours
    if num_changes < MIN_WEEKLY_CHANGES:
        return lit(0.0)

    def sum_array(values: Column) -> Column:
        return aggregate(values, lit(0.0), lambda acc, value: acc + value)

    def shrink_mean(rates: Column) -> Column:
        mean = sum_array(rates) / num_changes
        mean_square = (
            sum_array(transform(rates, lambda rate: rate * rate)) / num_changes
        )
        squared_std_error = at_least_zero(mean_square - mean * mean) / (num_changes - 1)
        return (
            mean
            * outlook.usual_growth**2
            / (outlook.usual_growth**2 + squared_std_error)
        )

    def compute_growth_rates(log_totals: Column) -> Column:
        current = F.slice(log_totals, 2, num_changes)
        previous = F.slice(log_totals, 1, num_changes)
        return zip_with(
            current, previous, lambda curr, prev: (curr - prev) * weeks_per_year
        )

    week_starts = int_array(
        range(period.hours % week_hours + 1, period.hours, week_hours)
    )
    weekly_log_totals = transform(
        week_starts, lambda start: log1p(sum_array(F.slice("hours", start, week_hours)))
    )
    rate = (
        evaluate_once(
            evaluate_once(weekly_log_totals, compute_growth_rates), shrink_mean
        )
        * outlook.trend_weight
    )
    limit = outlook.max_growth
    return least(greatest(rate, lit(-limit)), lit(limit))


def _build_block_stacks(
    lines: DataFrame,
    offers: DataFrame,
    reservations: DataFrame,
    period: Period,
    outlook: Outlook,
    block_size: int,
) -> DataFrame:
    """Build the optimizer input: one row per series and range from `first_block` to `last_block`.

    A series with many blocks is split into several rows, which are distributed across the cluster.
    """
    usage = (
        series.build_series_usage(lines, period)
        .withColumn("hours", transform("hours", at_least_zero))
        .withColumn("growth", expected_growth(period, outlook))
        .select(*SERIES_KEY, "sku", "growth", sort_array("hours").alias("ascending"))
    )
    horizon_years = outlook.quarters / QUARTERS_PER_YEAR
    max_growth_factor = exp(
        at_least_zero(col("growth") + outlook.growth_spread) * horizon_years
    )
    # Blocks above the break-even capacity of the highest growth scenario are never worth leasing.
    breakeven_level = breakeven_capacity(
        col("ascending"), col("least_breakeven"), period.hours
    )
    top_block = floor(breakeven_level * max_growth_factor / block_size) + 1
    range_starts = sequence(lit(1), "top_block", lit(BLOCKS_PER_ROW))
    return (
        with_offers(usage, _select_cheapest_leases(offers))
        .where("leases IS NOT NULL")
        .join(
            _get_reservation_changes(reservations, period, outlook),
            list(SERIES_KEY),
            "left",
        )
        .withColumn("top_block", top_block)
        .withColumn("first_block", explode(range_starts))
        .repartition(*SERIES_KEY, "first_block")
        .selectExpr(
            "*",
            f"least(first_block + {BLOCKS_PER_ROW - 1}, top_block) AS last_block",
            "transform(leases.reservedinstancecost, c -> coalesce(c, double('Infinity'))) AS costs",
        )
    )


def _select_cheapest_leases(offers: DataFrame) -> DataFrame:
    """Return each SKU's on-demand `price` and cheapest offer (or null) per `LEASE_YEARS` term."""
    lease = struct("reservedinstancecost", "ratecode", "leaseterm", "upfrontfee")
    cheapest_by_term = [
        F.min(when(col("leaseterm") == years, lease)) for years in LEASE_YEARS
    ]
    return (
        offers.where((col("reservedinstancecost") > 0) & (col("costsavings") > 0))
        .groupBy("sku")
        .agg(
            F.max("ondemandhourlycost").alias("price"),
            F.min("breakevenpercentage").alias("least_breakeven"),
            array(*cheapest_by_term).alias("leases"),
        )
    )


def _get_reservation_changes(
    reservations: DataFrame, period: Period, outlook: Outlook
) -> DataFrame:
    """Collect, per series, the reserved units that start or expire, by hour of the horizon."""
    start_hour = period.end_day * HOURS_PER_DAY
    horizon_hours = outlook.quarters * HOURS_PER_QUARTER
    start_event_sql = f"greatest(first_hour - {start_hour}, 0), double(units), 0D"
    end_event_sql = (
        f"least(last_hour + 1 - {start_hour}, {horizon_hours}), 0D, double(units)"
    )
    return (
        with_active_hours(reservations)
        .where(
            f"last_hour + 1 >= {start_hour} AND first_hour < {start_hour + horizon_hours}"
        )
        .selectExpr(
            *SERIES_KEY,
            f"stack(2, {start_event_sql}, {end_event_sql}) AS (hour, begun, ended)",
        )
        .groupBy(*SERIES_KEY, "hour")
        .agg(F.sum("begun").alias("begun"), F.sum("ended").alias("ended"))
        .groupBy(*SERIES_KEY)
        .agg(collect_list(array("hour", "begun", "ended")).alias("changes"))
    )


def _make_lease_selector(
    outlook: Outlook, block_size: int
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a `mapInArrow` function that maps block stacks to lease counts by quarter and kind."""
    years_ahead = (np.arange(outlook.quarters) + 0.5) / QUARTERS_PER_YEAR
    growth_offsets = np.array(
        [[-outlook.growth_spread], [0.0], [outlook.growth_spread]]
    )
    probabilities = (
        np.array([[0.25], [0.5], [0.25]]) * outlook.yearly_survival**years_ahead
    )
    lease_lengths = np.array(LEASE_YEARS) * QUARTERS_PER_YEAR
    quarter_starts = np.arange(outlook.quarters + 1) * HOURS_PER_QUARTER
    scheduled_quarters = outlook.years * QUARTERS_PER_YEAR

    def to_matrix(stacks: pa.RecordBatch, col_name: str) -> np.ndarray:
        return stacks[col_name].flatten().to_numpy().reshape(len(stacks), -1)

    def compute_block_values(
        stacks: pa.RecordBatch,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each stack's avoided cost per block and expiring reserved units, by quarter."""
        stack_params = stacks.select(
            ["first_block", "last_block", "growth", "price", "changes"]
        )
        for usage, stack in zip(
            to_matrix(stacks, "ascending"), stack_params.to_pylist(), strict=True
        ):
            change_hours, started_units, expired_units = (
                np.array(sorted(stack["changes"] or [])).reshape(-1, 3).T
            )
            # Split quarters where reserved capacity changes and value each segment separately.
            breakpoints = np.union1d(quarter_starts, change_hours)
            reserved_units = np.r_[0, np.cumsum(started_units - expired_units)][
                np.searchsorted(change_hours, breakpoints[:-1], "right")
            ]
            quarter = (breakpoints[:-1] // HOURS_PER_QUARTER).astype(int)
            block_bounds = (
                np.arange(stack["first_block"] - 1, stack["last_block"] + 1)
                * block_size
            )
            growth_factors = np.exp(
                (stack["growth"] + growth_offsets) * years_ahead[quarter]
            )
            edges = block_bounds[:, None] + reserved_units
            expected_usage = kernels.expected_block_usage(
                usage / TICKS_PER_UNIT, growth_factors, probabilities[:, quarter], edges
            )
            quarter_offsets = np.searchsorted(breakpoints, quarter_starts[:-1])
            in_renewal_window = (
                np.abs(change_hours - quarter_starts[:-1, None]) < HOURS_PER_QUARTER
            )
            yield np.add.reduceat(
                expected_usage * np.diff(breakpoints), quarter_offsets, 1
            ) * stack["price"], in_renewal_window @ expired_units

    def compute_avoided_costs(
        block_values: np.ndarray,
        stack_indices: np.ndarray,
        block: np.ndarray,
        start: np.ndarray,
        end: np.ndarray,
    ) -> np.ndarray:
        """Return each lease's avoided cost after shifting it down past unleased blocks."""
        lease_deltas = np.zeros((len(block_values), outlook.quarters + 1), int)
        lease_deltas[block, start] += 1
        lease_deltas[block, end] -= 1
        leased_below = np.pad(
            lease_deltas.cumsum(axis=1).cumsum(axis=0), ((1, 0), (0, 0))
        )[:-1, :-1]
        stack_starts = np.searchsorted(stack_indices, stack_indices)
        avoided_costs = np.take_along_axis(
            block_values,
            stack_starts[:, None] + leased_below - leased_below[stack_starts],
            axis=0,
        )
        prefix_sums = np.pad(avoided_costs.cumsum(axis=1), ((0, 0), (1, 0)))
        return prefix_sums[block, end] - prefix_sums[block, start]

    def select_leases(stacks: pa.RecordBatch) -> pa.RecordBatch:
        block_values, expiring_units = zip(*compute_block_values(stacks), strict=True)
        stack_indices = np.repeat(
            np.arange(len(stacks)), [len(values) for values in block_values]
        )
        costs = to_matrix(stacks, "costs")[stack_indices] * block_size
        block_values = np.concatenate(block_values)
        kinds, _ = kernels.optimize_leases(block_values, lease_lengths, costs)

        block, quarter = np.nonzero(kinds[:, :scheduled_quarters] != kernels.ON_DEMAND)
        kind = kinds[block, quarter]
        stack = stack_indices[block]
        avoided_costs = compute_avoided_costs(
            block_values, stack_indices, block, quarter, quarter + lease_lengths[kind]
        )
        is_renewal = (np.roll(block, 1) == block) & (
            np.roll(quarter + lease_lengths[kind], 1) == quarter
        )
        keys = {
            "quarter": quarter,
            "kind": kind,
            "ending": np.array(expiring_units)[stack, quarter],
        }
        lease_columns = {
            "stack": stack,
            "follow": is_renewal.astype(int),
            "saving": avoided_costs - costs[block, kind],
        }
        totals = (
            pa.table(keys | lease_columns)
            .group_by(["stack", *keys], use_threads=False)
            .aggregate([("saving", "count"), ("follow", "sum"), ("saving", "sum")])
        )
        return pa.record_batch(
            {
                **{
                    name: stacks[name].take(totals["stack"].combine_chunks())
                    for name in _PASSTHROUGH_COLUMNS
                },
                **{name: totals[name].combine_chunks() for name in keys},
                "blocks": totals["saving_count"].combine_chunks(),
                "follow": totals["follow_sum"].combine_chunks(),
                "saving": totals["saving_sum"].combine_chunks(),
            }
        )

    def select_leases_in_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_KERNEL_CALL):
                yield select_leases(batch.slice(start, _ROWS_PER_KERNEL_CALL))

    return select_leases_in_batches
