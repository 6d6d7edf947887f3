"""Expressions on hourly vectors: arrays that hold one amount per hour of a period.

Amounts in a vector are *ticks*, whole ten-thousandths of a unit, which is the precision of the
bill. Ticks are as exact as decimals but are summed, shuffled and sorted as 64-bit integers. One
hour of one series may hold up to 9.2e14 units, and more is an error in any session, never a wrong
number. Sums over several hours are taken as decimals.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    shiftright,
    size,
    sort_array,
    transform,
)

from baseload.parameters import HOURS_PER_DAY

TICKS_PER_UNIT = 10_000
WIDE_TICKS_TYPE = "decimal(28,0)"
TICK_OVERFLOW_MESSAGE = "overflow: one hour of a series holds more than 9.2e14 units"


def to_ticks(units: Column) -> Column:
    """Decimal units as ticks."""
    return (units * TICKS_PER_UNIT).cast("long")


def to_units(ticks: Column) -> Column:
    """Ticks as exact decimal units."""
    return (ticks.cast(WIDE_TICKS_TYPE) * lit(1 / Decimal(TICKS_PER_UNIT))).cast(
        "decimal(28,4)"
    )


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Exact whole-number division, cut toward zero."""
    return call_function("div", dividend, lit(divisor))


def aggregate_by_hour(aggregate: str) -> Column:
    """The vector of a day: the SQL aggregate once for each {hour} from 0 to 23."""
    return expr(
        f"array({', '.join(aggregate.format(hour=h) for h in range(HOURS_PER_DAY))})"
    )


def sum_by_hour(term: str, checked_by_session: bool = False) -> Column:
    """The vector of a day that sums the SQL term, which is never null, for each {hour}.

    A sum beyond 64 bits is an error. A session in ANSI mode sees to that by itself, and faster, so
    the caller may say that it is `checked_by_session`.
    """
    if checked_by_session:
        return aggregate_by_hour(f"coalesce(sum({term}), 0L)")
    return aggregate_by_hour(
        f"coalesce(try_sum({term}), raise_error('{TICK_OVERFLOW_MESSAGE}'), 0L)"
    )


def int_array(values: Iterable) -> Column:
    """A literal array of whole numbers, or of such arrays, sent to the JVM in one call."""

    def as_sql(value: int | Iterable) -> str:
        return (
            str(value)
            if isinstance(value, int)
            else f"array({', '.join(map(as_sql, value))})"
        )

    return expr(as_sql(values))


def zeros(length: int) -> Column:
    """A vector without usage."""
    return expr(f"array_repeat(0L, {length})")


def evaluate_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with the value computed once per row.

    An expression used inside an array lambda is otherwise computed again for every element.
    """
    return transform(array(value), body)[0]


def pushdown_barrier(value: Column) -> Column:
    """The value, for `withColumn`, computed once however often later filters refer to it.

    A filter is pushed below a projection together with a copy of each expression that it uses, but
    it stays above a generator.
    """
    return explode(array(value))


def total_units(vector: Column) -> Column:
    """The exact sum of a vector, in units."""
    return to_units(
        F.aggregate(vector, lit(0).cast("decimal(38,0)"), lambda sum_, x: sum_ + x)
    )


def covered_units(vector: Column, committed_units: Column) -> Column:
    """The units of a vector that a constant commitment covers; negative hours count as 0."""
    ceiling = to_ticks(committed_units)
    return total_units(
        evaluate_once(
            ceiling,
            lambda top: transform(vector, lambda x: least(at_least_zero(x), top)),
        )
    )


def at_least_zero(value: Column) -> Column:
    """The value, or 0 if it is negative or null."""
    return greatest(value, lit(0))


def twice_median(ascending: Column) -> Column:
    """The sum of the two middle values of a sorted array, which keeps the median exact."""
    count = size(ascending)
    return get(ascending, shiftright(count - 1, 1)) + get(
        ascending, shiftright(count, 1)
    )


def median(values: Column) -> Column:
    """The median of an array without nulls; null if it is empty."""
    return evaluate_once(sort_array(values).cast("array<double>"), twice_median) / 2
