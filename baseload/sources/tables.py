"""Read tables by catalog name or path, and write plain Parquet tables."""

from __future__ import annotations

from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, xxhash64
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegralType,
    NumericType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from baseload import schemas
from baseload.parameters import Period
from baseload.sources.files import Folder
from baseload.sources.revised import MergeOnReadTable
from baseload.sources.stored import Partitioning, StoredTable

BY_USAGE_DATE = Partitioning.by_date("line_item_usage_start_date", "usage_date")

INPUT_SCHEMAS = {
    "accounts": schemas.ACCOUNTS,
    "billing_corrections": schemas.BILLING_CORRECTIONS,
    "billing_history": schemas.BILLING_HISTORY,
    "billing_lines": schemas.BILLING_LINES,
    "evaluations": schemas.EVALUATIONS,
    "price_files": schemas.PRICE_FILES,
    "price_list": schemas.PRICE_LIST,
    "region_prefixes": schemas.REGION_PREFIXES,
    "reservations": schemas.RESERVATIONS,
}

_PART_FILE_GLOB = "part-*.parquet"


def input_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, stored as `<name>.parquet` under `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from `data_dir` with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(input_path(data_dir, name))


def read_table(
    spark: SparkSession,
    source: str,
    required_schema: StructType | None = None,
    usage_period: Period | None = None,
    round_numbers: bool = False,
) -> DataFrame:
    """Read a catalog table or, if `source` contains a slash, a stored table or Parquet path.

    If `required_schema` is given, select only its columns and raise if any is missing. Timestamps
    are read as UTC. Numeric columns are cast to decimal only if the cast is lossless, unless
    `round_numbers` is set. For billing data partitioned by usage date, partitions outside
    `usage_period` are pruned.
    """
    if "/" not in source:
        df = spark.table(source)
    elif stored := StoredTable.find(spark, source):
        merge_on_read = MergeOnReadTable.over(stored)
        df = (
            merge_on_read.read()
            if merge_on_read
            else stored.read(_prune_date_partitions(stored, usage_period))
        )
    else:
        df = spark.read.parquet(source)
    if required_schema is None:
        return df
    source_types = {field.name.lower(): field.dataType for field in df.schema}
    for field in required_schema:
        converted = _coerce_column(
            field.name, source_types.get(field.name), field.dataType, round_numbers
        )
        if converted is not None:
            df = df.withColumn(field.name, converted)
    return schemas.validate_schema(df, required_schema, source).selectExpr(
        *required_schema.names
    )


def overwrite_parquet(df: DataFrame, location: str, **write_options: str) -> DataFrame:
    """Overwrite the plain Parquet table at `location` with `df` and read it back.

    Data is staged first, so a failed write leaves the existing table intact. The old files are then
    moved to the hidden `_replaced` folder. Unlike a stored table commit, the swap renames each file
    and is not atomic: avoid concurrent reads, and rerun if it is interrupted.
    """
    spark, run_id = df.sparkSession, uuid4().hex
    target = Folder(spark, location)
    staging = Folder(spark, f"{location}/_written/{run_id}")
    df.write.options(**write_options).parquet(staging.uri)
    target.move_files(_PART_FILE_GLOB, f"{location}/_replaced/{run_id}")
    staging.move_files(_PART_FILE_GLOB, location)
    return spark.read.schema(df.schema).parquet(location)


def fingerprint(*tables: DataFrame) -> str:
    """Compute an order-independent checksum of the tables' rows."""
    hashes = (
        table.select(xxhash64("*").cast("decimal(20,0)").alias("hash"))
        for table in tables
    )
    return str(reduce(DataFrame.union, hashes).agg(F.sum("hash")).first()[0])


def _prune_date_partitions(
    table: StoredTable, period: Period | None
) -> list[str] | None:
    if period is None or table.stored_layout != BY_USAGE_DATE.sql:
        return None
    start = period.start.isoformat()
    end = period.end.isoformat()
    return [day for day in table.partitions if start <= day < end]


def _coerce_column(
    name: str, source_type: DataType | None, target_type: DataType, round_numbers: bool
) -> Column | None:
    if source_type == target_type:
        return None
    if isinstance(source_type, NumericType) and isinstance(target_type, DecimalType):
        if round_numbers or _fits_scale(source_type, target_type):
            overflow_error = (
                f"raise_error('{name} is too large for {target_type.simpleString()}')"
            )
            cast_expr = f"try_cast({name} AS {target_type.simpleString()})"
            return expr(
                f"if({name} IS NULL, null, coalesce({cast_expr}, {overflow_error}))"
            )
    if isinstance(source_type, TimestampType) and isinstance(
        target_type, TimestampNTZType
    ):
        epoch_offset = f"unix_micros({name}) * INTERVAL 1 MICROSECOND"
        return expr(f"TIMESTAMP_NTZ '1970-01-01' + {epoch_offset}")
    return None


def _fits_scale(source_type: NumericType, target_type: DecimalType) -> bool:
    """Return whether `source_type` fits the scale of `target_type` without rounding."""
    is_decimal = isinstance(source_type, DecimalType)
    return (
        source_type.scale <= target_type.scale
        if is_decimal
        else isinstance(source_type, IntegralType)
    )
