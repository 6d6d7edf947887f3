"""Break-even sizing and cost formulas, as expressions over offer columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    ceil,
    col,
    greatest,
    lit,
    try_divide,
    try_element_at,
    when,
)

from baseload.functions.vectors import at_least_zero, integer_divide, to_units
from baseload.parameters import require_positive

# A lease year is always 365 days, even in leap years.
HOURS_PER_YEAR = 8760
QUARTERS_PER_YEAR = 4
HOURS_PER_QUARTER = HOURS_PER_YEAR // QUARTERS_PER_YEAR


def breakeven_hours(breakeven: Column, window_hours: Column | int) -> Column:
    """Return the usage hours a unit needs to break even in a window, or null if unreachable."""
    required_hours = breakeven * window_hours
    return when(
        required_hours <= window_hours,
        ceil(greatest(required_hours, lit(1.0))).cast("int"),
    )


def breakeven_capacity(
    sorted_usage: Column, breakeven: Column, window_hours: Column | int
) -> Column:
    """Return the largest capacity, in units, that reaches break-even utilization, or 0.

    The highest level reached in at least k hours is the k-th largest hourly value, so the vector
    needs only one ascending sort for all offers. Hours without usage may be omitted from it.
    """
    rank = breakeven_hours(breakeven, window_hours)
    return to_units(at_least_zero(try_element_at(sorted_usage, -rank)))


def whole_blocks(capacity: Column, block_size: Column | int) -> Column:
    """Return the number of whole purchase blocks that fit in a non-negative capacity."""
    if not isinstance(block_size, Column):
        require_positive("block_size", block_size)
    return integer_divide(capacity, block_size)


def commitment_cost(committed_units: Column | int, window_hours: int) -> Column:
    """Return the reservation cost of the committed units, prorated to the window."""
    unit_hours = lit(committed_units).cast("long") * window_hours
    term_hours = col("leaseterm") * HOURS_PER_YEAR
    return try_divide(unit_hours * col("reservedinstancecost"), term_hours)


def avoided_cost(covered_units: Column) -> Column:
    """Return the on-demand cost of the covered units."""
    return covered_units.cast("double") * col("ondemandhourlycost")


def saving(
    covered_units: Column, committed_units: Column | int, window_hours: int
) -> Column:
    """Return a commitment's net savings over a window, negative below break-even utilization."""
    return avoided_cost(covered_units) - commitment_cost(committed_units, window_hours)
