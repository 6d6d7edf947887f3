"""Cluster series by daily load profile to distinguish steady workloads from spiky ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    array_position,
    col,
    expr,
    lit,
    map_entries,
    size,
    struct,
    transform,
    zip_with,
)

from baseload.functions.vectors import (
    WIDE_TICKS_TYPE,
    aggregate_by_hour,
    evaluate_once,
    integer_divide,
)
from baseload.operators import series
from baseload.operators.lines import SERIES_KEY, filter_to_period
from baseload.parameters import DAYS_PER_WEEK, HOURS_PER_DAY, Period, require_positive
from baseload.sources.scratch import materialize

MIN_USED_HOURS = DAYS_PER_WEEK * HOURS_PER_DAY
CONVERGENCE_THRESHOLD = 0.98
MAX_ITERATIONS = 1000
# Round centroids so that floating-point summation order cannot change cluster assignments.
CENTROID_DECIMALS = 9

Centroids = dict[int, list[float]]


def compute_load_profiles(lines: DataFrame, period: Period) -> DataFrame:
    """Compute the fraction of usage in each hour of the day for series with enough usage."""
    days = series.billed_days(filter_to_period(lines, period))
    hourly_totals = days.groupBy(*SERIES_KEY).agg(
        aggregate_by_hour(
            f"double(sum(cast(greatest(hours[{{hour}}], 0L) AS {WIDE_TICKS_TYPE})))"
        ).alias("sums"),
        F.sum(size(F.filter("hours", lambda ticks: ticks > 0))).alias("used_hours"),
    )
    total_ticks = aggregate("sums", lit(0.0), lambda acc, ticks: acc + ticks)
    profile = evaluate_once(
        total_ticks, lambda total: transform("sums", lambda ticks: ticks / total)
    )
    eligible_series = hourly_totals.where(col("used_hours") >= MIN_USED_HOURS)
    return eligible_series.select(*SERIES_KEY, profile.alias("profile"))


def load_shape_clusters(
    lines: DataFrame,
    period: Period,
    num_clusters: int = 4,
    max_passes: int = MAX_ITERATIONS,
) -> DataFrame:
    """Cluster load profiles with k-means, initializing assignments by peak hour.

    This initialization is deterministic and gives a result no worse than grouping by peak time;
    MLlib's k-means does not accept initial centroids. Each iteration is one aggregation that collects
    only per-cluster statistics. Raises RuntimeError if it does not converge within `max_passes`.
    """
    require_positive("clusters", num_clusters)
    profiles = materialize(compute_load_profiles(lines, period))
    peak_hour = array_position("profile", array_max("profile")) - 1
    cluster = integer_divide(peak_hour * num_clusters, HOURS_PER_DAY).cast("int")
    centroids, _ = _update_centroids(profiles, cluster, cluster)
    for _ in range(max_passes):
        next_cluster = _nearest_cluster(centroids)
        next_centroids, unchanged_ratio = _update_centroids(
            profiles, next_cluster, cluster
        )
        if unchanged_ratio >= CONVERGENCE_THRESHOLD:
            break
        cluster, centroids = next_cluster, next_centroids
    else:
        raise RuntimeError(f"the load shapes did not settle in {max_passes} passes")
    return profiles.withColumn("cluster_id", cluster).withColumn(
        "distance", _squared_distance(_centroids_literal(centroids)[col("cluster_id")])
    )


def _update_centroids(
    profiles: DataFrame, cluster: Column, prev_cluster: Column
) -> tuple[Centroids, float]:
    """Return the new centroids and the fraction of profiles whose assignment is unchanged."""
    avg_exprs = ", ".join(f"avg(profile[{hour}])" for hour in range(HOURS_PER_DAY))
    cluster_stats = (
        profiles.select(
            "profile", cluster.alias("cluster"), prev_cluster.alias("previous")
        )
        .groupBy("cluster")
        .agg(
            expr(f"array({avg_exprs}) AS mean"),
            expr("count(*) AS size"),
            expr("count_if(cluster = previous) AS staying"),
        )
        .collect()
    )
    num_profiles = sum(row.size for row in cluster_stats)
    unchanged_ratio = (
        sum(row.staying for row in cluster_stats) / num_profiles
        if num_profiles
        else 1.0
    )
    return {row.cluster: row.mean for row in cluster_stats}, unchanged_ratio


def _nearest_cluster(centroids: Centroids) -> Column:
    rounded = {
        key: [round(x, CENTROID_DECIMALS) for x in centroid]
        for key, centroid in centroids.items()
    }
    distances = transform(
        map_entries(_centroids_literal(rounded)),
        lambda entry: struct(
            _squared_distance(entry["value"]), entry["key"].alias("cluster")
        ),
    )
    return array_min(distances)["cluster"]


def _squared_distance(centroid: Column) -> Column:
    differences = zip_with("profile", centroid, lambda x, y: x - y)
    return aggregate(differences, lit(0.0), lambda acc, x: acc + x * x)


def _centroids_literal(centroids: Centroids) -> Column:
    entries = (
        f"{key}, array({', '.join(f'{x!r}D' for x in xs)})"
        for key, xs in centroids.items()
    )
    return expr(f"cast(map({', '.join(entries)}) AS map<int, array<double>>)")
