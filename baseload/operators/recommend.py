"""Recommend how many blocks to buy, based on the largest capacity that breaks even."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_max,
    col,
    expr,
    floor,
    lit,
    map_from_arrays,
    sort_array,
    transform,
    try_element_at,
    unix_date,
    when,
)

from baseload.functions.dates import hour_of_period
from baseload.functions.economics import (
    breakeven_hours,
    breakeven_capacity,
    whole_blocks,
)
from baseload.functions.text import parse_date
from baseload.functions.vectors import (
    TICKS_PER_UNIT,
    at_least_zero,
    to_units,
    total_units,
)
from baseload.operators import series
from baseload.operators.joins import join_salted, join_uniformly_salted
from baseload.operators.lines import SERIES_KEY, filter_to_period
from baseload.parameters import DEFAULT_BLOCK_SIZE, HOURS_PER_DAY, Period
from baseload.schemas import RECOMMENDATIONS, TOTAL_UNITS
from baseload.sources.scratch import materialize

REQUESTS_PER_SALT = 16

_OWNER_COLUMNS = ("account_id", "payer_id", "request_id")


def with_offers(usage: DataFrame, offers: DataFrame) -> DataFrame:
    """Left join usage to offers on `sku`, returning one row per usage row and offer.

    The offers' `region` column, if present, is renamed to `location`. The data is skewed towards a
    few SKUs, so the join is salted by account, payer or request.
    """
    salt_cols = [name for name in _OWNER_COLUMNS if name in usage.columns]
    return join_uniformly_salted(
        usage, offers.withColumnRenamed("region", "location"), "sku", salt_cols
    )


def size_purchases(
    usage: DataFrame,
    offers: DataFrame,
    window_hours: Column | int,
    block_size: Column | int,
) -> DataFrame:
    """Join usage (with `sku` and `hours` columns) to its offers, and add `level` and `blocks`.

    The hourly vector is sorted once, into `ascending`, before the join fans out the rows.
    """
    level = breakeven_capacity(
        col("ascending"), col("breakevenpercentage"), window_hours
    )
    return (
        with_offers(usage.withColumn("ascending", sort_array("hours")), offers)
        .withColumn("level", level)
        .withColumn("blocks", whole_blocks(col("level"), block_size))
    )


def size_purchases_for_period(
    lines: DataFrame,
    offers: DataFrame,
    period: Period,
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """Run `size_purchases` for every series with a line in the period."""
    return size_purchases(
        series.build_series_usage(lines, period), offers, period.hours, block_size
    )


def filter_fully_priced(purchases: DataFrame) -> DataFrame:
    """Return the rows whose offer has all prices required for a cost comparison."""
    return purchases.where(col("breakevenpercentage").isNotNull())


def recommended_blocks(
    lines: DataFrame,
    offers: DataFrame,
    period: Period,
    block_size: int = DEFAULT_BLOCK_SIZE,
    whole_units: bool = False,
) -> DataFrame:
    """Return the break-even capacity and the whole blocks that fit in it, per series and offer.

    With `whole_units`, `level` is rounded down to an integer instead of being an observed value.
    """
    daily = series.daily_usage(filter_to_period(lines, period))
    blocks = recommend_blocks_from_daily(daily, offers, period, block_size)
    return (
        blocks.withColumn("level", floor("level").cast(TOTAL_UNITS))
        if whole_units
        else blocks
    )


def recommend_blocks_from_daily(
    daily: DataFrame, offers: DataFrame, period: Period, block_size: int
) -> DataFrame:
    """Compute `recommended_blocks` from the period's daily usage, e.g. persisted between job runs."""
    usage = series.with_hourly_vector(series.build_usage_history(daily), period)
    purchases = size_purchases(usage, offers, period.hours, block_size)
    return purchases.selectExpr(*RECOMMENDATIONS.names)


def recommendation_report(
    lines: DataFrame,
    offers: DataFrame,
    period: Period,
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """Build the recommendation report with per-block prices, savings, resources and hourly usage.

    `offers` must follow the offer table schema. Savings over the term assume 100% utilization of
    every block; `savings.recommendation_savings` replays the actual usage instead.
    """
    term_savings = col("costsavings") * block_size * col("blocks")
    return _size_purchases_with_details(lines, offers, period, block_size).select(
        *_report_columns(block_size, period.hours),
        term_savings.alias("recommendedsavingsforterm"),
    )


def peak_mode_report(
    lines: DataFrame,
    offers: DataFrame,
    period: Period,
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """Build the full report in peak mode, which counts hours at or *below* an integer level.

    Midnight at the end of the period counts as an extra zero-usage hour. The count is monotonic in
    the level, so `level` is the rounded peak if enough hours are at or below it, and 0 otherwise.
    `documented_level` is the largest integer allowed by the standard purchase rule.
    """
    num_hours = period.hours + 1
    breakeven = col("breakevenpercentage")
    peak = col("peak")
    max_hours_above = num_hours - breakeven_hours(breakeven, num_hours)
    threshold_ticks = at_least_zero(try_element_at("ascending", -max_hours_above - 1))
    level = when(
        max_hours_above.isNotNull() & (threshold_ticks <= peak * TICKS_PER_UNIT), peak
    )
    # A zero-cost offer breaks even at any level, including a peak that was rounded up.
    documented_level = when(breakeven <= 0, peak).otherwise(col("level").cast("long"))
    return (
        _size_purchases_with_details(lines, offers, period, block_size)
        .withColumn("hours", array_append("hours", lit(0).cast("long")))
        .withColumn("peak", F.round(to_units(array_max("hours"))).cast("long"))
        .withColumns(
            {"level": at_least_zero(level), "documented_level": documented_level}
        )
        .withColumn("blocks", whole_blocks(col("level"), block_size))
        .select(*_report_columns(block_size, num_hours), "level", "documented_level")
    )


def _size_purchases_with_details(
    lines: DataFrame, offers: DataFrame, period: Period, block_size: int
) -> DataFrame:
    usage = series.build_series_usage_with_resources(lines, period)
    total = total_units(col("hours")).alias("totalusage")
    usage_details = materialize(
        usage.select(*SERIES_KEY, "sku", "hours", "resource_ids", total)
    )
    return size_purchases(usage_details, offers, period.hours, block_size)


def _report_columns(block_size: int, num_hours: int) -> list[Column | str]:
    def scale_to_block(price_col: str, alias: str) -> Column:
        return (col(price_col) * block_size).alias(alias)

    return [
        *SERIES_KEY,
        "sku",
        "ratecode",
        "service",
        "platform",
        "location",
        scale_to_block("ondemandhourlycost", "ondemand"),
        scale_to_block("upfrontfee", "upfrontfee"),
        "leaseterm",
        "purchaseoption",
        "offeringclass",
        scale_to_block("adjustedpriceperunit", "adjustedpriceperunit"),
        scale_to_block("reservedinstancecost", "amortizedricost"),
        scale_to_block("ondemandcostforterm", "ondemandcostforterm"),
        scale_to_block("costsavings", "totalcostsavingsforterm"),
        "percentsavings",
        "breakevenpercentage",
        "totalusage",
        "blocks",
        (col("totalusage").cast("double") / num_hours).alias("averageusageperhour"),
        col("resource_ids").alias("resourceids"),
        transform("hours", to_units).alias("usageperhour"),
    ]


def with_hourly_usage_map(report: DataFrame, period: Period) -> DataFrame:
    """Convert the report's `usageperhour` array to a map from each hour's start time to its units."""
    hour_starts = transform(
        "usageperhour", lambda _, offset: hour_of_period(period, offset)
    )
    return report.withColumn(
        "usageperhour", map_from_arrays(hour_starts, "usageperhour")
    )


def recommendation_peak_mode(
    lines: DataFrame,
    offers: DataFrame,
    period: Period,
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """Compare the recommendation with peak mode, which counts hours at or *below* a level.

    Every hour is at or below the peak, so this mode selects the peak whenever an offer can break
    even. It also counts midnight at the end of the period as an extra zero-usage hour.
    """
    usage = series.build_series_usage(lines, period).withColumns(
        {
            "peak": array_max("hours"),
            "average_units": total_units(col("hours")).cast("double")
            / (period.hours + 1),
        }
    )
    peak_level = to_units(
        at_least_zero(when(col("breakevenpercentage") <= 1, col("peak")))
    )
    peak_blocks = whole_blocks(peak_level, block_size)
    return size_purchases(usage, offers, period.hours, block_size).select(
        *SERIES_KEY,
        "ratecode",
        "blocks",
        peak_level.alias("peak_level"),
        peak_blocks.alias("peak_blocks"),
        (peak_blocks - col("blocks")).alias("excess_blocks"),
        "average_units",
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add a rejection `reason` to each stored request, or null if the request is valid."""
    start = parse_date("start_date")
    end = parse_date("end_date")
    reason = (
        when(start.isNull(), "bad_start_date")
        .when(end.isNull(), "bad_end_date")
        .when(start >= end, "empty_period")
        .when(col("accountid").isNull(), "no_account")
        .when(at_least_zero(col("block_size")) == 0, "bad_block_size")
    )
    return requests.withColumn("reason", reason)


def rejected_requests(requests: DataFrame) -> DataFrame:
    """Return the invalid requests, each with its first failed check as the `reason`."""
    return validate_requests(requests).where(col("reason").isNotNull())


def answer_requests(
    requests: DataFrame, lines: DataFrame, offers: DataFrame
) -> DataFrame:
    """Process all valid requests in one pass, each with its own account, dates and block size.

    Usage is filtered to the requested accounts and the date range spanned by each one's requests.
    It is aggregated to one history per series before joining to the requests, so the join yields
    a row per request and series, not per line. Accounts with many requests are salted.
    """
    valid_requests = (
        validate_requests(requests)
        .where(col("reason").isNull())
        .select(
            "request_id",
            col("accountid").alias("account_id"),
            parse_date("start_date").alias("start_date"),
            parse_date("end_date").alias("end_date"),
            "block_size",
        )
    )
    earliest, latest = valid_requests.agg(
        F.min("start_date"), F.max("end_date")
    ).first()
    if earliest is not None:
        lines = filter_to_period(lines, Period(earliest, latest))
    first_day = unix_date("start_date")
    end_day = unix_date("end_date")
    date_ranges = valid_requests.groupBy(col("account_id").alias("asked_account")).agg(
        F.min(first_day).alias("first_day"), F.max(end_day).alias("end_day")
    )
    is_requested = expr(
        "account_id = asked_account AND day >= first_day AND day < end_day"
    )
    history = series.build_usage_history(
        series.daily_usage(lines).join(date_ranges, is_requested, "left_semi")
    )
    request_history = join_salted(
        valid_requests, history, ["account_id"], "request_id", REQUESTS_PER_SALT
    )
    usage = series.slice_history_by_windows(
        request_history, first_day, end_day
    ).withColumns(
        {
            "window_hours": (end_day - first_day).cast("long") * HOURS_PER_DAY,
            "total_units": total_units(col("hours")),
        }
    )
    return size_purchases(usage, offers, col("window_hours"), col("block_size")).select(
        "request_id",
        *SERIES_KEY,
        "sku",
        "ratecode",
        "window_hours",
        "total_units",
        "level",
        "blocks",
    )
