"""Streaming jobs that maintain hourly usage, resource sessions and trailing weekly spend."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from baseload import schemas
from baseload.functions.dates import timestamp_literal
from baseload.operators import costs, sessions
from baseload.operators.billing_checks import ON_TIME_HOURS
from baseload.operators.lines import filter_capacity_lines, split_duplicate_candidates
from baseload.operators.usage import add_up_hours, as_hourly_rows
from baseload.parameters import ALL_CAPACITY, ON_DEMAND_CAPACITY, Capacity
from baseload.schemas import DOUBLE, LONG, STRING, TIMESTAMP, TOTAL_UNITS
from baseload.sources.scratch import materialize
from baseload.sources.stored import Partitioning
from baseload.sources.tables import fingerprint
from baseload.streaming.base import StreamJob, billing_schema, is_batch_pending

USAGE_LINES = schemas.struct(
    schemas.SERIES,
    line_id=LONG,
    started_at=TIMESTAMP,
    delivered_at=TIMESTAMP,
    amount=schemas.AMOUNT,
)

SESSIONS = schemas.struct(
    account_id=STRING,
    resource_id=STRING,
    first_at=TIMESTAMP,
    last_at=TIMESTAMP,
    line_count=LONG,
    units=TOTAL_UNITS,
)

TRAILING_SPEND = schemas.struct(
    account_id=STRING,
    window_end=schemas.DATE,
    units=TOTAL_UNITS,
    list_cost=DOUBLE,
    unpriced_lines=LONG,
)


class HourlyUsageStream(StreamJob):
    """Aggregate deduplicated billing lines by hour, routing late arrivals to a separate table.

    Duplicates share a delivery time, so each batch is deduplicated only against lines delivered
    within its time range. Unlike a watermark, this stays correct when files arrive out of order.
    """

    input_schema = billing_schema("line_id", "delivered_at", "product_region")

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        max_delay: timedelta = timedelta(hours=ON_TIME_HOURS),
        capacity: Capacity = ON_DEMAND_CAPACITY,
    ):
        super().__init__(spark, location, max_delay, capacity)
        self.max_delay = max_delay
        self.capacity = capacity
        partitioning = Partitioning.by_week("delivered_at")
        self.seen = self.table("seen_lines", USAGE_LINES, partitioning)
        self.late_lines = self.table("late_lines", USAGE_LINES, partitioning)
        self.output = self.table(
            "hours", schemas.HOURLY_USAGE, Partitioning.by_week("usage_hour")
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_pending(self.seen, batch_id):
            self.seen.append(self._unseen_lines(batch_df), batch_id)
        _, new_df = self.seen.last_change()

        is_late = col("delivered_at") > col("started_at") + self.max_delay
        if is_batch_pending(self.late_lines, batch_id):
            self.late_lines.append(new_df.where(is_late).hint("rebalance"), batch_id)

        updates_df = as_hourly_rows(new_df.where(~is_late)).select(
            *schemas.HOURLY_USAGE.names
        )
        weeks = self.output.partitions_of(updates_df)
        merged_df = add_up_hours(self.output.read(weeks).unionByName(updates_df))
        self.output.replace_partitions(weeks, merged_df, batch_id)

    def _unseen_lines(self, batch_df: DataFrame) -> DataFrame:
        """Return the batch's new lines, deduplicated. Only duplicate candidates are shuffled."""
        lines_df = filter_capacity_lines(batch_df, self.capacity).selectExpr(
            "*", "true AS is_new"
        )
        seen_df = self._seen_meanwhile(batch_df).selectExpr(
            "line_id", "false AS is_new"
        )
        unique_df, candidates_df = split_duplicate_candidates(
            lines_df.unionByName(seen_df, allowMissingColumns=True)
        )
        deduplicated_df = candidates_df.where("is_new").dropDuplicates(["line_id"])
        unseen_df = deduplicated_df.join(
            candidates_df.where("NOT is_new"), "line_id", "left_anti"
        )
        return unique_df.where("is_new").unionByName(unseen_df)

    def _seen_meanwhile(self, batch_df: DataFrame) -> DataFrame:
        delivered_at = col("delivered_at")
        min_ts, max_ts = batch_df.agg(F.min(delivered_at), F.max(delivered_at)).first()
        if min_ts is None:
            return self.seen.read(())
        recent_df = self.seen.read(self.seen.weeks_since(min_ts))
        return recent_df.where(
            delivered_at.between(timestamp_literal(min_ts), timestamp_literal(max_ts))
        )


class ResourceSessionStream(StreamJob):
    """Sessionize usage per resource. A late line may extend a session or merge two sessions."""

    input_schema = billing_schema("line_item_resource_id")

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        max_pause: timedelta = sessions.MAX_SESSION_GAP,
        capacity: Capacity = ALL_CAPACITY,
    ):
        super().__init__(spark, location, max_pause, capacity)
        self.max_pause = max_pause
        self.capacity = capacity
        self.output = self.table("sessions", SESSIONS, Partitioning.by_week("last_at"))

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        (earliest_start,) = batch_df.agg(F.min("line_item_usage_start_date")).first()
        if earliest_start is None:
            return
        # Sessions that ended more than max_pause before the batch's earliest line cannot change.
        weeks = self.output.weeks_since(earliest_start - self.max_pause)
        new_df = sessions.sessionize_resources(
            filter_capacity_lines(batch_df, self.capacity), self.max_pause
        )
        merged_df = sessions.merge_sessions(
            self.output.read(weeks).unionByName(new_df), self.max_pause
        )
        self.output.replace_partitions(weeks, merged_df, batch_id)


class TrailingSpendStream(StreamJob):
    """Track capacity cost per account at fixed `prices`, in 7-day windows ending each midnight."""

    input_schema = billing_schema("product_sku")

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        prices: DataFrame,
        capacity: Capacity = ON_DEMAND_CAPACITY,
    ):
        super().__init__(spark, location, capacity, fingerprint(prices))
        self.prices = prices
        self.capacity = capacity
        self.output = self.table(
            "windows", TRAILING_SPEND, Partitioning.by_week("window_end")
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        updates_df = materialize(
            costs.trailing_spend(
                filter_capacity_lines(batch_df, self.capacity), self.prices
            )
        )
        weeks = self.output.partitions_of(updates_df)
        merged_df = (
            self.output.read(weeks)
            .unionByName(updates_df)
            .groupBy("account_id", "window_end")
            .agg(
                F.sum("units").cast(TOTAL_UNITS).alias("units"),
                F.sum("list_cost").alias("list_cost"),
                F.sum("unpriced_lines").alias("unpriced_lines"),
            )
        )
        self.output.replace_partitions(weeks, merged_df, batch_id)
