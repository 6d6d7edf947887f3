"""Load billing data, apply corrections and incrementally update hourly usage."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from baseload import schemas
from baseload.functions.dates import timestamp_literal
from baseload.operators.billing_checks import ACCEPTED, with_load_status
from baseload.operators.corrections import DELETE, get_latest_corrections
from baseload.operators.lines import filter_capacity_lines, deduplicate_lines, total
from baseload.operators.usage import add_up_hours, as_hourly_rows
from baseload.parameters import ON_DEMAND_CAPACITY, Capacity
from baseload.schemas import LONG, STRING, TIMESTAMP
from baseload.sources.files import pin_parameters
from baseload.sources.revised import MergeOnReadTable
from baseload.sources.scratch import measured
from baseload.sources.stored import Partitioning, StoredTable
from baseload.sources.tables import BY_USAGE_DATE

VALIDATED_LINES = schemas.struct(schemas.BILLING_LINES, status=STRING, copies=LONG)

DELIVERED_USAGE = schemas.struct(
    schemas.HOURLY_USAGE, first_delivered_at=TIMESTAMP, last_delivered_at=TIMESTAMP
)


def load_billing_lines(
    billing_df: DataFrame, output: str, service: str = ON_DEMAND_CAPACITY.service
) -> DataFrame:
    """Validate billing lines, write them by usage date, and return reconciliation totals.

    Valid lines go to `<output>/lines` and rejected ones, with their status, to
    `<output>/quarantine`. Both tables overwrite only the date partitions present in `billing_df`,
    so it must contain all lines for those dates. Returns the row count, amount and cost per date
    and status, read back from both tables.
    """
    schemas.validate_schema(billing_df, schemas.BILLING_LINES, "billing lines")
    spark = billing_df.sparkSession
    accepted_table = StoredTable(
        spark, f"{output}/lines", VALIDATED_LINES, BY_USAGE_DATE
    )
    quarantine_table = StoredTable(
        spark, f"{output}/quarantine", VALIDATED_LINES, BY_USAGE_DATE
    )
    usage_date = expr(BY_USAGE_DATE.sql).alias("usage_date")

    partitions = accepted_table.partitions_of(billing_df)
    # Rebalance to avoid small files and to split skewed dates across several tasks.
    validated_df = with_load_status(billing_df, service).select("*", usage_date)
    rebalanced_df = validated_df.hint("rebalance", "usage_date")
    is_valid = col("status") == ACCEPTED
    accepted_table.replace_partitions_with_rejects(
        partitions, rebalanced_df, is_valid, quarantine_table
    )

    return (
        accepted_table.read(partitions)
        .unionByName(quarantine_table.read(partitions))
        .groupBy(usage_date, "status", "copies")
        .agg(
            count("*").alias("lines"),
            total("line_item_usage_amount").alias("amount"),
            total("line_item_unblended_cost").alias("cost"),
        )
        .groupBy("usage_date", "status")
        .agg(
            expr("sum(lines * copies) AS row_count"),
            _sum_weighted_by_copies("amount", schemas.AMOUNT.scale),
            _sum_weighted_by_copies("cost", schemas.COST.scale),
        )
    )


def _sum_weighted_by_copies(column: str, scale: int) -> Column:
    """Sum a decimal column weighted by `copies`, using scaled integers to avoid precision loss."""
    scaled_expr = f"cast({column} * {10**scale} AS decimal(28,0))"
    sum_expr = f"cast(sum({scaled_expr} * copies) AS decimal(28,0))"
    return expr(f"cast({sum_expr} * 1e-{scale}BD AS decimal(28,{scale})) AS {column}")


class CorrectedBill:
    """A merge-on-read billing table with one row per line, updated by corrections.

    The base data is written once. Each merge appends only the corrected lines, which are compacted
    periodically. Every row records its latest correction and deleted lines are kept as tombstones,
    so a late-arriving correction never overwrites a newer one.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.table = MergeOnReadTable(
            spark, location, schemas.BILLING_CORRECTIONS, ["line_id"]
        )

    def create(self, billing_df: DataFrame) -> None:
        """Initialize the table with deduplicated billing lines, unless it already exists."""
        if self.table.version:
            return
        deduplicated_df = deduplicate_lines(billing_df, *schemas.LINE_CONTENT.names)
        missing_columns = {
            field.name: lit(None).cast(field.dataType)
            for field in self.table.schema
            if field.name not in deduplicated_df.columns
        }
        self.table.replace(deduplicated_df.withColumns(missing_columns))

    def merge(self, corrections_df: DataFrame) -> None:
        """Apply a batch of corrections atomically."""
        content_columns = {
            name: expr(f"if(change_type = '{DELETE}', null, {name})")
            for name in schemas.LINE_CONTENT.names
        }
        batch_df = measured(
            get_latest_corrections(
                corrections_df.select(*self.table.schema.names)
            ).withColumns(content_columns)
        )
        line_ids = batch_df.select("line_id")
        prior_corrections_df = self.table.read().where("correction_id IS NOT NULL")
        candidates_df = prior_corrections_df.join(
            line_ids, "line_id", "left_semi"
        ).unionByName(batch_df)
        self.table.replace_groups(line_ids, get_latest_corrections(candidates_df))
        self.table.compact()

    def lines(self) -> DataFrame:
        """Return the non-deleted lines, each with its latest `correction_id`, if any."""
        active_df = self.table.read().where(~col("change_type").eqNullSafe(DELETE))
        return active_df.select("line_id", *schemas.LINE_CONTENT.names, "correction_id")


def take_deliveries(
    billing_df: DataFrame,
    location: str,
    until: datetime,
    capacity: Capacity = ON_DEMAND_CAPACITY,
) -> DataFrame:
    """Incrementally load lines delivered since the last run into the hourly usage table.

    The high-water mark is committed atomically with the data, so no delivery is counted twice.
    `until` is the inclusive cutoff, and `billing_df` must contain all deliveries up to it. Returns
    the updated table.
    """
    spark = billing_df.sparkSession
    pin_parameters(spark, location, capacity)
    table = StoredTable(
        spark, location, DELIVERED_USAGE, Partitioning.by_week("usage_hour")
    )
    delivered_at = col("delivered_at")
    new_lines_df = filter_capacity_lines(billing_df, capacity).where(
        delivered_at <= timestamp_literal(until)
    )
    if table.progress is not None:
        high_water_mark = datetime.fromisoformat(table.progress)
        if until <= high_water_mark:
            return table.read()
        new_lines_df = new_lines_df.where(
            delivered_at > timestamp_literal(high_water_mark)
        )

    delivery_columns = {
        "first_delivered_at": delivered_at,
        "last_delivered_at": delivered_at,
    }
    new_usage_df = (
        as_hourly_rows(new_lines_df)
        .withColumns(delivery_columns)
        .select(*DELIVERED_USAGE.names)
    )
    partitions = table.partitions_of(new_usage_df)
    merged_df = add_up_hours(
        table.read(partitions).unionByName(new_usage_df),
        F.min("first_delivered_at").alias("first_delivered_at"),
        F.max("last_delivered_at").alias("last_delivered_at"),
    )
    table.replace_partitions(partitions, merged_df, progress=until.isoformat())
    return table.read()
