"""Input tables and default periods for the built-in queries."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from baseload.operators import pricing
from baseload.operators.lines import billed_period, filter_capacity_lines
from baseload.parameters import ON_DEMAND_CAPACITY, Capacity, Evaluation, Period
from baseload.sources.price_csv import PriceFolder
from baseload.sources.scratch import new_scratch_location
from baseload.sources.tables import input_path, read_input
from baseload.streaming.base import StreamJob, write_replay_files

# A 30-day window is long enough to smooth out daily noise and short enough to track growth.
EVALUATION_PERIOD = Period(date(2020, 1, 1), date(2020, 1, 31))
OBSERVATION_PERIOD = EVALUATION_PERIOD.spanning(EVALUATION_PERIOD.following())
STANDARD_EVALUATION = Evaluation(EVALUATION_PERIOD)


@dataclass(frozen=True)
class InputTables:
    """Reader for a data directory with one `<name>.parquet` file or directory per input table."""

    spark: SparkSession
    data_dir: str

    def __getitem__(self, name: str) -> DataFrame:
        return read_input(self.spark, self.data_dir, name)

    def path(self, name: str) -> str:
        return input_path(self.data_dir, name)

    def lines(self, capacity: Capacity = ON_DEMAND_CAPACITY) -> DataFrame:
        """Return the billing lines that match the capacity filter."""
        return filter_capacity_lines(self["billing_lines"], capacity)

    def offers(self) -> DataFrame:
        """Build priced offers from the price list."""
        return pricing.price_offers(self["price_list"])

    def billed_period(self) -> Period:
        """Return the billed date range, or a default for an empty bill, where any period gives no rows."""
        return billed_period(self["billing_lines"]) or EVALUATION_PERIOD

    def price_folder(self) -> PriceFolder:
        """Write the price files as CSV to a new scratch directory and return it."""
        folder = PriceFolder(
            self.spark, new_scratch_location(self.spark, "price-files")
        )
        folder.publish(self["price_files"])
        return folder

    def streamed(self, name: str, job: StreamJob) -> DataFrame:
        """Replay an input table through a job as a file stream and return the result."""
        input_df = self[name].select(job.input_schema.names)
        return job.backfill(
            write_replay_files(input_df, new_scratch_location(self.spark, "deliveries"))
        )


def compute_batch_cutoffs(
    df: DataFrame, timestamp_col: str, runs: int
) -> list[datetime]:
    """Split a timestamp column's range into `runs` equal intervals and return their upper bounds."""
    min_ts, max_ts = df.agg(F.min(timestamp_col), F.max(timestamp_col)).first()
    if min_ts is None:
        return [datetime.min]
    return [
        max_ts - (max_ts - min_ts) * remaining / runs
        for remaining in reversed(range(runs))
    ]
