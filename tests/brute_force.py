"""Pure Python reference for the purchase rule and hourly vectors, used to verify the Spark jobs."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence


def get_series_key(row: dict) -> tuple:
    return row["account_id"], row["region"], row["usage_type"]


def compute_breakeven_level(hourly_usage: Sequence, breakeven: float | None):
    """Return the highest positive usage reached in at least a `breakeven` share of hours, or 0."""
    if breakeven is None:
        return 0
    hours_at_or_above = {
        level: count
        for count, level in enumerate(sorted(hourly_usage, reverse=True), 1)
    }
    eligible_levels = (
        level
        for level, count in hours_at_or_above.items()
        if count >= breakeven * len(hourly_usage)
    )
    return max([0, *eligible_levels])


def group_rows(rows: Iterable[dict], *columns: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[name] for name in columns)].append(row)
    return groups
