"""Incrementally update purchase recommendations and idle alerts from the billing stream."""

from __future__ import annotations

from abc import abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from baseload import schemas
from baseload.operators import recommend, reservations, series
from baseload.operators.joins import join_null_safe
from baseload.operators.lines import (
    SERIES_KEY,
    filter_capacity_lines,
    filter_evaluation_lines,
)
from baseload.parameters import (
    ALL_CAPACITY,
    Capacity,
    Evaluation,
    Period,
    require_positive,
)
from baseload.sources.scratch import materialize
from baseload.sources.stored import DEFAULT_BUCKETS, Partitioning
from baseload.sources.tables import fingerprint
from baseload.streaming.base import StreamJob, billing_schema, is_batch_pending

IDLE_ALERTS = schemas.struct(
    schemas.SERIES,
    alert_start=schemas.TIMESTAMP,
    alert_hours=schemas.LONG,
    idle_units=schemas.TOTAL_UNITS,
)


class _SeriesStream(StreamJob):
    """Store daily usage for all series and recompute the output for those affected by each batch.

    A batch writes only its own usage and the affected series' output. Historical usage is read from
    the affected accounts' hash buckets, so more `buckets` help when batches contain few accounts.
    """

    input_schema = billing_schema("product_region", "product_sku")
    output_name: ClassVar[str]
    output_schema: ClassVar[StructType]

    def __init__(
        self, spark: SparkSession, location: str, buckets: int, *parameters: object
    ):
        require_positive("buckets", buckets)
        super().__init__(spark, location, buckets, *parameters)
        partitioning = Partitioning.by_hash("account_id", buckets)
        self.usage = self.table("daily_usage", schemas.DAILY_USAGE, partitioning)
        self.output = self.revised_table(
            self.output_name, self.output_schema, SERIES_KEY
        )

    @abstractmethod
    def daily_usage(self, batch_df: DataFrame) -> DataFrame:
        """Aggregate the batch's relevant billing lines into daily usage."""

    @abstractmethod
    def derive(self, affected_keys: DataFrame, daily_df: DataFrame) -> DataFrame:
        """Compute the output for the affected series from their daily usage across all batches."""

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_pending(self.usage, batch_id):
            self.usage.append(self.daily_usage(batch_df), batch_id)
        buckets, new_usage = self.usage.last_change()
        affected_keys = new_usage.select(*SERIES_KEY).distinct()
        daily_df = join_null_safe(
            self.usage.read(buckets), affected_keys, SERIES_KEY, "left_semi"
        )
        self.output.replace_groups(
            affected_keys, self.derive(affected_keys, daily_df), batch_id
        )


class RecommendationStream(_SeriesStream):
    """Recommend blocks for an evaluation from the billing lines seen so far and static `offers`."""

    output_name = "recommendations"
    output_schema = schemas.RECOMMENDATIONS

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        offers: DataFrame,
        evaluation: Evaluation,
        buckets: int = DEFAULT_BUCKETS,
    ):
        super().__init__(spark, location, buckets, evaluation, fingerprint(offers))
        self.offers = offers
        self.evaluation = evaluation

    def daily_usage(self, batch_df: DataFrame) -> DataFrame:
        return series.daily_usage(filter_evaluation_lines(batch_df, self.evaluation))

    def derive(self, affected_keys: DataFrame, daily_df: DataFrame) -> DataFrame:
        period = self.evaluation.period
        block_size = self.evaluation.block_size
        return recommend.recommend_blocks_from_daily(
            daily_df, self.offers, period, block_size
        )


class IdleReservationStream(_SeriesStream):
    """Alert on reservations that stay underused; late data can shorten, split or retract alerts.

    A reservation is considered fully idle until usage arrives, so the table is initialized with an
    alert for every reserved interval in the period.
    """

    output_name = "alerts"
    output_schema = IDLE_ALERTS

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        purchased: DataFrame,
        period: Period,
        min_hours: int = reservations.MIN_ALERT_HOURS,
        capacity: Capacity = ALL_CAPACITY,
        buckets: int = DEFAULT_BUCKETS,
    ):
        parameters = period, min_hours, capacity, fingerprint(purchased)
        super().__init__(spark, location, buckets, *parameters)
        self.purchased = purchased
        self.period = period
        self.min_hours = min_hours
        self.capacity = capacity
        self.held = materialize(
            reservations.aggregate_daily_reserved_capacity(purchased, period)
        )
        if not self.output.version:
            self.output.replace(
                reservations.idle_alerts(self.held, self.usage.read(), min_hours)
            )

    def daily_usage(self, batch_df: DataFrame) -> DataFrame:
        lines = filter_capacity_lines(batch_df, self.capacity)
        return reservations.get_reserved_series_usage(
            lines, self.purchased, self.period
        )

    def derive(self, affected_keys: DataFrame, daily_df: DataFrame) -> DataFrame:
        reserved_df = self.held.join(affected_keys, list(SERIES_KEY), "left_semi")
        return reservations.idle_alerts(
            reserved_df, series.aggregate_daily_usage(daily_df), self.min_hours
        )
