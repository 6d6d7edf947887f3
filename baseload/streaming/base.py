"""Shared streaming utilities: file sources, table replay and exactly-once batch processing."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from baseload.parameters import require_positive
from baseload.schemas import BILLING_LINES
from baseload.sources.files import pin_parameters
from baseload.sources.revised import MergeOnReadTable
from baseload.sources.stored import Partitioning, StoredTable

REPLAY_BATCHES = 3
REPLAY_ROWS_PER_FILE = 500_000


def billing_schema(*extra_columns: str) -> StructType:
    """Return the schema of the billing columns all capacity jobs read, plus `extra_columns`."""
    names = {
        "line_item_usage_start_date",
        "line_item_usage_account_id",
        "line_item_usage_amount",
        "product_servicecode",
        "product_usagetype",
        "pricing_term",
        *extra_columns,
    }
    return StructType([field for field in BILLING_LINES if field.name in names])


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from a folder."""
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        require_positive("files_per_batch", files_per_batch)
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def replay_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    num_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Like `read_parquet_stream`, but split existing files into at most `num_batches` batches."""
    files = spark.read.schema(schema).parquet(folder).inputFiles()
    return read_parquet_stream(
        spark, folder, schema, max(1, math.ceil(len(files) / num_batches))
    )


def write_replay_files(
    df: DataFrame, folder: str, num_files: int = 2 * REPLAY_BATCHES
) -> str:
    """Write `df` in order to a new folder, targeting `num_files` or more files; return the path."""
    rows_per_file = min(math.ceil(df.count() / num_files), REPLAY_ROWS_PER_FILE)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(folder)
    return folder


def is_batch_pending(table: StoredTable | MergeOnReadTable, batch_id: int) -> bool:
    """Return whether the batch still needs to be committed to the table."""
    if table.progress is not None and batch_id < table.progress:
        raise RuntimeError(
            f"{table.location} holds batch {table.progress}, but the stream is at {batch_id}: "
            "its checkpoint was lost or belongs to another job"
        )
    return table.progress != batch_id


class StreamJob(ABC):
    """Base class for jobs that merge each micro-batch into stored tables under one location.

    Each table records its last committed batch ID. On restart, Spark replays the unfinished batch,
    and tables that already committed it skip it. Subclasses declare their input columns in
    `input_schema` and store results in `output`, which each batch must commit last. They pass
    their `parameters`, including a fingerprint of each static input table, so that a run cannot
    resume with a different configuration.
    """

    input_schema: ClassVar[StructType]
    output: StoredTable | MergeOnReadTable

    def __init__(self, spark: SparkSession, location: str, *parameters: object):
        pin_parameters(spark, location, *parameters)
        self.spark = spark
        self.location = location
        self._tables: list[StoredTable | MergeOnReadTable] = []

    @abstractmethod
    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the job's tables with a batch not yet committed to `output`."""

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch idempotently."""
        if is_batch_pending(self.output, batch_id):
            self.merge(batch_df, batch_id)
            for table in self._tables:
                table.compact()

    def result(self) -> DataFrame:
        """Return the job's output for the batches processed so far."""
        return self.output.read()

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as '10 minutes', or else `availableNow`."""
        writer = stream.writeStream.foreachBatch(self.apply)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{self.location}/checkpoint"
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the result."""
        self.start(stream).awaitTermination()
        return self.result()

    def backfill(self, folder: str) -> DataFrame:
        """Process a folder of Parquet files in a few batches; reruns resume from the checkpoint."""
        return self.catch_up(
            replay_parquet_stream(self.spark, folder, self.input_schema)
        )

    def table(
        self,
        name: str,
        schema: StructType,
        partitioning: Partitioning | None = None,
        **options: str,
    ) -> StoredTable:
        """Register and return a stored table for this job."""
        table = StoredTable(
            self.spark, f"{self.location}/{name}", schema, partitioning, **options
        )
        self._tables.append(table)
        return table

    def revised_table(
        self, name: str, schema: StructType, keys: Sequence[str], **options: str
    ) -> MergeOnReadTable:
        """Register and return a merge-on-read table in which batches replace rows by `keys`."""
        table = MergeOnReadTable(
            self.spark, f"{self.location}/{name}", schema, keys, **options
        )
        self._tables.append(table)
        return table
