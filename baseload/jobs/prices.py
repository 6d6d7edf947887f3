"""Load published price files and maintain the offer and rate tables."""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, length, lit

from baseload import schemas
from baseload.functions.dates import timestamp_literal
from baseload.operators import editions, pricing
from baseload.operators.joins import join_lookup
from baseload.parameters import ParameterError
from baseload.schemas import INT, LONG, STRING, TIMESTAMP
from baseload.sources import price_csv
from baseload.sources.files import Folder
from baseload.sources.price_csv import PriceFolder
from baseload.sources.revised import MergeOnReadTable
from baseload.sources.scratch import materialize, measured
from baseload.sources.stored import StoredTable, overwrite_table
from baseload.sources.tables import overwrite_parquet

OFFER_COMPRESSION = "gzip"

PUBLISHED_OFFERS = schemas.struct(schemas.struct(file_id=LONG), schemas.OFFERS)

DOWNLOADED_OFFERS = schemas.struct(schemas.OFFERS, download=STRING)

CURRENT_RATES = schemas.struct(
    catalog_name=STRING,
    ratecode=STRING,
    file_id=LONG,
    sku=STRING,
    termtype=STRING,
    priceperunit=STRING,
    first_published_at=TIMESTAMP,
    withdrawn=schemas.BOOLEAN,
    published_at=TIMESTAMP,
    line_no=INT,
)

log = logging.getLogger(__name__)


def load_price_lines(lines: DataFrame, output: str) -> DataFrame:
    """Load valid price file lines into the raw price table and return it.

    The table is written to `<output>/raw_prices` and malformed lines to
    `<output>/price_quarantine`.
    """
    validated_df = measured(price_csv.validate_lines(lines))
    overwrite_table(
        price_csv.filter_malformed_lines(validated_df), f"{output}/price_quarantine"
    )
    return overwrite_table(
        price_csv.parse_valid_lines(validated_df), f"{output}/raw_prices"
    )


def get_offer_table(spark: SparkSession, location: str) -> StoredTable:
    """Return a job's internal offer table, stored as 19 columns of gzip-compressed Parquet."""
    return StoredTable(spark, location, schemas.OFFERS, compression=OFFER_COMPRESSION)


def create_offers(
    rates: DataFrame,
    prefixes: DataFrame,
    location: str,
    table_name: str | None = None,
    text_order: bool = False,
) -> DataFrame:
    """Build the offer table from raw prices, write it to `location`, and return it.

    The output is plain gzip-compressed Parquet that any tool can read. If `table_name` is given,
    it is also registered in the catalog. A rerun overwrites the table; a failed run leaves the
    previous version intact.
    """
    if table_name is not None and not re.fullmatch(r"\w+(\.\w+){0,2}", table_name):
        raise ParameterError(f"{table_name!r} is not a table name")
    offers_df = pricing.build_offer_table(rates, prefixes, text_order=text_order)
    schemas.validate_schema(offers_df, schemas.OFFERS, location)
    written_df = overwrite_parquet(offers_df, location, compression=OFFER_COMPRESSION)
    _warn_long_region_codes(written_df)
    if table_name is not None:
        _register_external_table(rates.sparkSession, location, table_name)
    return written_df


def append_offers(
    folder: PriceFolder,
    prefixes: DataFrame,
    location: str,
    until: datetime | None = None,
) -> DataFrame:
    """Append offers from unprocessed files in the folder and return the table.

    Each run appends in a single commit, so a file's offers are loaded atomically. Processed files
    are recorded afterwards, so files with no offers are not reprocessed either. If `until` is
    given, files published after it are deferred to a later run.
    """
    table = StoredTable(
        folder.spark, location, PUBLISHED_OFFERS, compression=OFFER_COMPRESSION
    )
    processed_files = StoredTable(
        folder.spark, f"{location}/_taken_files", schemas.EDITIONS
    )
    processed_ids = (
        table.read()
        .select("file_id")
        .union(processed_files.read().select("file_id"))
        .distinct()
    )
    pending_df = folder.editions().join(processed_ids, "file_id", "left_anti")
    if until is not None:
        pending_df = pending_df.where(col("published_at") <= timestamp_literal(until))
    table.append(
        build_offers_per_file(
            price_csv.parse_valid_lines(folder.lines(pending_df)), prefixes
        )
    )
    processed_files.append(pending_df)
    return table.read()


def append_downloads(
    spark: SparkSession, csv_paths: Sequence[str], prefixes: DataFrame, location: str
) -> DataFrame:
    """Append offers from downloaded CSV files or directories and return the table.

    The `download` key combines the file path with a checksum of its lines, so files already loaded
    are skipped, but a new edition at the same path is appended.
    """
    if any(name.endswith(".parquet") for name in Folder(spark, location).names()):
        raise ParameterError(
            f"{location} holds an offer table that is replaced, not appended to"
        )
    table = StoredTable(
        spark, location, DOWNLOADED_OFFERS, compression=OFFER_COMPRESSION
    )
    lines = price_csv.read_lines(spark, csv_paths)
    download_key = expr(
        "concat(file, '#', hex(bit_xor(xxhash64(line_no, line)))) AS download"
    )
    processed_keys = table.read().select("download").distinct()
    pending_df = (
        lines.groupBy("file")
        .agg(download_key)
        .join(processed_keys, "download", "left_anti")
    )
    rates = price_csv.parse_valid_lines(
        join_lookup(lines, measured(pending_df), "file", "inner")
    )
    table.append(build_offers_per_file(rates, prefixes, per=["download"]))
    return table.read()


def build_offers_per_file(
    rates: DataFrame, prefixes: DataFrame, per: Sequence[str] = ("file_id",)
) -> DataFrame:
    """Build offers separately for each file. Rates are materialized because they are read twice."""
    materialized_df = materialize(rates.select(*per, *pricing.OFFER_INPUT_COLUMNS))
    return pricing.build_offer_table(materialized_df, prefixes, per)


def upsert_rates(files: DataFrame, location: str) -> DataFrame:
    """Upsert rates from price files into the current rates table and return it.

    Only catalogs present in `files` are rewritten. Each catalog's latest edition is recorded last.
    The merge is idempotent, so the job is safe to rerun after a failure between the two writes.
    """
    spark = files.sparkSession
    table = MergeOnReadTable(
        spark, f"{location}/rates", CURRENT_RATES, ["catalog_name"]
    )
    editions_table = StoredTable(spark, f"{location}/newest_editions", schemas.EDITIONS)

    latest_editions = editions.newest_editions(
        editions_table.read().unionByName(files.select(*editions_table.schema.names))
    )
    incoming_df = (
        price_csv.parse_price_files(files)
        .where(col("ratecode") != "")
        .withColumns(
            {"first_published_at": col("published_at"), "withdrawn": lit(False)}
        )
        .select(*CURRENT_RATES.names)
    )
    affected_catalogs = files.select("catalog_name").distinct()
    existing_df = join_lookup(
        table.read(), affected_catalogs, "catalog_name", "left_semi"
    )
    table.replace_groups(
        affected_catalogs,
        editions.merge_latest_rates(
            existing_df.unionByName(incoming_df), latest_editions
        ),
    )
    editions_table.replace(latest_editions)
    table.compact()
    return table.read()


def _warn_long_region_codes(offers_df: DataFrame) -> None:
    """Warn about region codes that exceed the column length declared by downstream tools."""
    long_regions_df = offers_df.where(length("region") > schemas.MAX_REGION_LENGTH)
    for region, count in long_regions_df.groupBy("region").count().collect():
        log.warning(
            "region %r of %d offers is longer than %d characters",
            region,
            count,
            schemas.MAX_REGION_LENGTH,
        )


def _register_external_table(
    spark: SparkSession, location: str, table_name: str
) -> None:
    """Register the offer table at `location` as an external table in the catalog."""
    # Use an absolute URI: the catalog resolves relative paths against its warehouse directory.
    sql_params = {"folder": Folder(spark, location).uri}
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table_name} ({schemas.OFFERS.toDDL()}) USING parquet "
        f"OPTIONS (compression '{OFFER_COMPRESSION}') LOCATION :folder",
        sql_params,
    )
    schemas.validate_schema(spark.table(table_name), schemas.OFFERS, table_name)
    spark.sql(f"ALTER TABLE {table_name} SET LOCATION :folder", sql_params)
