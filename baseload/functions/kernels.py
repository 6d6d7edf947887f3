"""NumPy kernels for bootstrap quantiles and lease optimization, vectorized over Arrow batches.

Neither calculation is well suited to column expressions. This module imports nothing from the
package and is pickled by value, so executors need NumPy but do not need baseload installed.
"""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ON_DEMAND = -1


def bootstrap_level(
    usage: np.ndarray, ranks: np.ndarray, quantile: float
) -> np.ndarray:
    """Compute an exact bootstrap quantile of the k-th largest hourly value, resampling whole days.

    `usage` has shape (rows, days, hours), and `ranks` gives each row's k. The resampled level
    reaches a threshold if at least k hours in the sampled days do. That count is a sum of
    independent draws, so its distribution is a convolution power and no random sampling is needed.
    The quantile is found by binary search over the sorted values.
    """
    num_rows, num_days, hours_per_day = usage.shape
    num_hours = num_days * hours_per_day
    sorted_usage = np.sort(usage.reshape(num_rows, num_hours), axis=1)
    fft_length = num_hours + 2 * hours_per_day
    tail_mask = np.arange(fft_length) >= ranks[:, None]
    low = np.zeros(num_rows, int)
    high = np.full(num_rows, num_hours - 1)
    while len(active := np.flatnonzero(low < high)):
        threshold = sorted_usage[active, (low[active] + high[active] + 1) // 2, None]
        daily_counts = (usage[active] >= threshold[:, None]).sum(axis=2)
        daily_pmf = (daily_counts[:, :, None] == np.arange(hours_per_day + 1)).mean(
            axis=1
        )
        total_pmf = np.fft.irfft(
            np.fft.rfft(daily_pmf, fft_length) ** num_days, fft_length
        )
        is_reached = total_pmf.sum(axis=1, where=tail_mask[active]) > 1 - quantile
        # The result applies to every value equal to the threshold, so skip over ties.
        low[active] = np.where(
            is_reached, (sorted_usage[active] <= threshold).sum(axis=1) - 1, low[active]
        )
        high[active] = np.where(
            is_reached, high[active], num_hours - daily_counts.sum(axis=1) - 1
        )
    return np.maximum(sorted_usage[np.arange(num_rows), low], 0)


def expected_block_usage(
    sorted_usage: np.ndarray, scales: np.ndarray, weights: np.ndarray, edges: np.ndarray
) -> np.ndarray:
    """Compute expected hourly usage per block (rows) and period (columns) across demand scenarios.

    Each scenario models a period's demand as `sorted_usage` (ascending) times a scale factor.
    `scales` and `weights` have shape (scenarios, periods), and `edges` holds the block boundaries.
    """
    levels = np.concatenate(([0.0], sorted_usage))
    mean_covered = (np.cumsum(levels) + levels * np.arange(len(levels))[::-1]) / len(
        sorted_usage
    )
    covered = np.interp(edges[:, None, :] / scales, levels, mean_covered) * scales
    return np.diff((covered * weights).sum(axis=1), axis=0)


def optimize_leases(
    values: np.ndarray, durations: np.ndarray, costs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find the lease schedule that maximizes each block's savings, as a longest path over periods.

    `values` holds the value of each block (rows) in each period (columns). `durations` gives each
    lease type's length in periods, and `costs` the cost per block and lease type. Leases that run
    past the planning horizon are prorated to avoid a bias toward those that happen to fit it.

    Returns two arrays indexed by block and period: the lease type that starts in that period (or
    `ON_DEMAND`) and its savings.
    """
    num_blocks, num_periods = values.shape
    block_idx = np.arange(num_blocks)
    prefix_sums = np.pad(np.cumsum(values, axis=1), ((0, 0), (1, 0)))
    best_savings = np.zeros((num_blocks, num_periods + 1))
    lease_types = np.full((num_blocks, num_periods), ON_DEMAND)
    savings = np.zeros((num_blocks, num_periods))
    for start in reversed(range(num_periods)):
        ends = np.minimum(start + durations, num_periods)
        lease_savings = (
            prefix_sums[:, ends]
            - prefix_sums[:, [start]]
            - costs * ((ends - start) / durations)
        )
        totals = lease_savings + best_savings[:, ends]
        best_type = totals.argmax(axis=1)
        lease_types[:, start] = np.where(
            totals[block_idx, best_type] > best_savings[:, start + 1],
            best_type,
            ON_DEMAND,
        )
        savings[:, start] = lease_savings[block_idx, best_type]
        best_savings[:, start] = np.maximum(
            totals[block_idx, best_type], best_savings[:, start + 1]
        )
    next_free_period = np.zeros(num_blocks, int)
    for start in range(num_periods):
        lease_types[next_free_period > start, start] = ON_DEMAND
        starts_lease = lease_types[:, start] != ON_DEMAND
        next_free_period[starts_lease] = (
            start + durations[lease_types[starts_lease, start]]
        )
    return lease_types, np.where(lease_types == ON_DEMAND, 0.0, savings)
