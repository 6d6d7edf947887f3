"""Run parameters: the date range, billing line filters and purchase block size.

Parameters are validated on construction and passed to Spark as literals, so date and account
filters are pushed down to the billing scan.
"""

from __future__ import annotations

import calendar
from dataclasses import dataclass, replace
from datetime import date, timedelta

HOURS_PER_DAY = 24
DAYS_PER_WEEK = 7
DEFAULT_BLOCK_SIZE = 100
ON_DEMAND = "OnDemand"
RESERVED = "Reserved"

_EPOCH = date(1970, 1, 1)


class ParameterError(ValueError):
    """Raised when a run parameter is invalid."""


def require_positive(name: str, value: int) -> None:
    """Raise `ParameterError` unless `value` is a positive integer."""
    if isinstance(value, bool) or not isinstance(value, int) or value <= 0:
        raise ParameterError(f"{name} must be a positive whole number, not {value!r}")


def parse_date(text: str) -> date:
    """Parse a date in strict yyyy-MM-dd format."""
    try:
        parsed_date = date.fromisoformat(text)
    except (TypeError, ValueError):
        parsed_date = None
    if parsed_date is None or parsed_date.isoformat() != text:
        raise ParameterError(f"{text!r} is not a date written as yyyy-MM-dd")
    return parsed_date


@dataclass(frozen=True)
class Period:
    """A UTC date range from `start` (inclusive) to `end` (exclusive)."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if type(self.start) is not date or type(self.end) is not date:
            raise ParameterError(
                f"a period needs two dates, not {self.start!r} and {self.end!r}"
            )
        if self.start >= self.end:
            raise ParameterError(
                f"the start {self.start} must lie before the end {self.end}"
            )

    @classmethod
    def parse(cls, start: str, end: str) -> Period:
        """Parse a period from two yyyy-MM-dd dates."""
        return cls(parse_date(start), parse_date(end))

    @classmethod
    def ending(cls, end: date, days: int) -> Period:
        """Return the period covering the given number of days before `end`."""
        return cls(end - timedelta(days), end)

    @property
    def days(self) -> int:
        return (self.end - self.start).days

    @property
    def hours(self) -> int:
        return self.days * HOURS_PER_DAY

    @property
    def first_day(self) -> int:
        """`start` as days since the Unix epoch."""
        return (self.start - _EPOCH).days

    @property
    def end_day(self) -> int:
        """`end` as days since the Unix epoch."""
        return (self.end - _EPOCH).days

    def is_weekend(self, day_offset: int) -> bool:
        """Return whether the day at this zero-based offset is a Saturday or Sunday."""
        return (self.start + timedelta(day_offset)).weekday() >= calendar.SATURDAY

    def following(self) -> Period:
        """Return the period of the same length that starts when this one ends."""
        return Period(self.end, self.end + timedelta(self.days))

    def spanning(self, other: Period) -> Period:
        """Return the shortest period that covers both this period and `other`."""
        return Period(min(self.start, other.start), max(self.end, other.end))


@dataclass(frozen=True)
class Capacity:
    """Filter criteria for billing lines whose capacity a reservation could cover.

    A line's usage type must contain one of `usage_types` at the start of a word. If `usage_pattern`
    is set, it must contain a match for that Java regular expression instead.
    """

    service: str = "KeyValueDB"
    usage_types: tuple[str, ...] = ("ReadCapacityUnit-Hrs", "WriteCapacityUnit-Hrs")
    pricing_terms: tuple[str, ...] = (ON_DEMAND,)
    usage_pattern: str | None = None

    def __post_init__(self) -> None:
        if not self.service:
            raise ParameterError("service must not be empty")
        for name in ("usage_types", "pricing_terms"):
            values = getattr(self, name)
            if isinstance(values, str) or not values or not all(values):
                raise ParameterError(f"{name} must be a tuple of names, not {values!r}")

    def with_reserved(self) -> Capacity:
        """Return a copy that matches both on-demand and reserved usage."""
        return replace(self, pricing_terms=(ON_DEMAND, RESERVED))


ON_DEMAND_CAPACITY = Capacity()
ALL_CAPACITY = ON_DEMAND_CAPACITY.with_reserved()


@dataclass(frozen=True)
class Evaluation:
    """A request for purchase recommendations; covers all accounts if `account` is not set."""

    period: Period
    block_size: int = DEFAULT_BLOCK_SIZE
    account: str | None = None
    capacity: Capacity = ON_DEMAND_CAPACITY

    def __post_init__(self) -> None:
        if not isinstance(self.period, Period):
            raise ParameterError(f"period must be a Period, not {self.period!r}")
        require_positive("block_size", self.block_size)
        if self.account is not None and not (
            isinstance(self.account, str) and self.account
        ):
            raise ParameterError(
                f"account must be an account id as text, not {self.account!r}"
            )
