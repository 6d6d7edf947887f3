"""Normalize billing column names and filter line items to capacity eligible for planning.

A *series* is the usage for one account, region and usage type; a null region is treated as a
distinct key value. All planning is done per series.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from baseload.functions.dates import in_period
from baseload.functions.text import contains_word_prefix
from baseload.operators.joins import split_by_bloom_filter
from baseload.parameters import ON_DEMAND_CAPACITY, Capacity, Evaluation, Period
from baseload.schemas import AMOUNT, LONG, TIMESTAMP, validate_schema, struct

SERIES_KEY = ("account_id", "region", "usage_type")
RESOURCE_KEY = ("account_id", "resource_id")

COLUMN_ALIASES = {
    "line_item_usage_start_date": "started_at",
    "line_item_usage_account_id": "account_id",
    "product_servicecode": "servicecode",
    "product_region": "region",
    "product_usagetype": "usage_type",
    "product_sku": "sku",
    "line_item_resource_id": "resource_id",
    "line_item_usage_amount": "amount",
    "line_item_unblended_cost": "cost",
}

_STRICT_TYPE_COLUMNS = struct(
    line_item_usage_start_date=TIMESTAMP, line_item_usage_amount=AMOUNT
)


def normalize_billing_lines(billing: DataFrame) -> DataFrame:
    """Validate the billing schema and rename columns to their short aliases.

    Floating-point amounts and timezone-aware timestamps are rejected because they would silently
    change the results; `sources.tables.read_table` converts them.
    """
    return validate_schema(
        billing, _STRICT_TYPE_COLUMNS, "the bill"
    ).withColumnsRenamed(COLUMN_ALIASES)


def filter_capacity_lines(
    billing: DataFrame, capacity: Capacity = ON_DEMAND_CAPACITY
) -> DataFrame:
    """Return lines for the given capacity, excluding near matches such as MirroredWriteCapacity."""
    usage_type = col("usage_type")
    pattern = capacity.usage_pattern
    matches_usage_type = contains_word_prefix(usage_type, capacity.usage_types)
    return normalize_billing_lines(billing).where(
        col("pricing_term").isin(*capacity.pricing_terms)
        & (col("servicecode") == capacity.service)
        & (usage_type.rlike(pattern) if pattern else matches_usage_type)
    )


def filter_evaluation_lines(billing: DataFrame, evaluation: Evaluation) -> DataFrame:
    """Return capacity lines for the evaluation's period and, if specified, its account."""
    lines = filter_to_period(
        filter_capacity_lines(billing, evaluation.capacity), evaluation.period
    )
    if evaluation.account is None:
        return lines
    return lines.where(col("account_id") == evaluation.account)


def filter_to_period(lines: DataFrame, period: Period) -> DataFrame:
    """Return the lines that start within the period."""
    return lines.where(in_period(col("started_at"), period))


def deduplicate_lines(lines: DataFrame, *columns: str) -> DataFrame:
    """Select `line_id` and the given columns, dropping duplicate lines.

    Rows with the same ID are exact duplicates, so `distinct` on the duplicate candidates is enough.
    Partial aggregation reduces even a heavily duplicated line to one row per task before the shuffle.
    """
    unique, candidates = split_duplicate_candidates(lines.select("line_id", *columns))
    return unique.unionByName(candidates.distinct())


def split_duplicate_candidates(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split lines into those with a guaranteed unique `line_id` and possible duplicates.

    Only the second DataFrame needs a shuffle to deduplicate. `lines` is scanned three times (once
    for its IDs only), so it must be deterministic.
    """
    ids = lines.select("line_id")
    id_expr = (
        "coalesce(line_id, 0L)"
        if ids.schema[0].dataType == LONG
        else "xxhash64(line_id)"
    )
    keyed = lines.selectExpr("*", f"{id_expr} AS id_number")
    unique, candidates = split_by_bloom_filter(
        keyed, _find_duplicate_id_candidates(keyed), ["id_number"]
    )
    return unique.drop("id_number"), candidates.drop("id_number")


def total(column: str) -> Column:
    """Return an aggregate for the exact sum of a decimal column, treating nulls as 0."""
    return coalesce(F.sum(column), lit(0))


def billed_period(billing: DataFrame) -> Period | None:
    """Return the period from the first through the last usage date, or None for an empty bill."""
    started_at = col("line_item_usage_start_date")
    first, last = billing.agg(F.min(started_at), F.max(started_at)).first()
    return None if first is None else Period(first.date(), last.date() + timedelta(1))


def _find_duplicate_id_candidates(df: DataFrame) -> DataFrame:
    """Return every duplicated `id_number`, possibly with false positives from the same bucket.

    IDs are aggregated into bitmaps, 64 per bucket. A bit set in the OR but not in the XOR marks an
    ID with an even count. If IDs occurring once or twice do not explain a bucket's row count, every
    ID seen in that bucket is returned.
    """
    bit_mask = "shiftleft(1L, int(id_number & 63))"
    return (
        df.groupBy(expr("id_number & -64 AS lowest"))
        .agg(
            expr("count(*) AS row_count"),
            expr(f"bit_or({bit_mask}) AS seen"),
            expr(f"bit_or({bit_mask}) & ~bit_xor({bit_mask}) AS even"),
        )
        .withColumn(
            "bits",
            expr("if(row_count = bit_count(seen) + bit_count(even), even, seen)"),
        )
        .where("bits != 0")
        .selectExpr("lowest", "bits", "explode(sequence(0, 63)) AS place")
        .where("getbit(bits, place) = 1")
        .selectExpr("lowest + place AS id_number")
    )
