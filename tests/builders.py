"""Builders for small test inputs. All accounts, products and prices are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from baseload import Period, schemas
from baseload.operators.lines import filter_capacity_lines
from baseload.operators.pricing import price_offers
from baseload.sources.tables import INPUT_SCHEMAS, input_path

START = datetime(2020, 1, 1)
ONE_DAY = Period(date(2020, 1, 1), date(2020, 1, 2))
MONTH = Period(date(2020, 1, 1), date(2020, 1, 31))
READS = "ReadCapacityUnit-Hrs"
PREFIXES = [
    {"abbr": "", "regioncode": "home-1"},
    {"abbr": "FAR1", "regioncode": "far-1"},
]

_line_ids = count(1)


def at(hour: float) -> datetime:
    """Return the timestamp `hour` hours after the start of 2020."""
    return START + timedelta(hours=hour)


def line(
    hour: float,
    amount: float | str | None,
    account: str = "a",
    region: str | None = "home-1",
    usage_type: str | None = READS,
    sku: str | None = "S",
    resource: str | None = "r",
    delay_hours: float = 24,
    **columns,
) -> dict:
    return {
        "line_id": next(_line_ids),
        "line_item_usage_start_date": at(hour),
        "line_item_usage_account_id": account,
        "product_servicecode": "KeyValueDB",
        "product_region": region,
        "product_usagetype": usage_type,
        "product_sku": sku,
        "pricing_term": "OnDemand",
        "line_item_resource_id": resource,
        "line_item_usage_amount": None if amount is None else Decimal(str(amount)),
        "line_item_unblended_cost": Decimal("0.5"),
        "delivered_at": at(hour + delay_hours),
        **columns,
    }


def hourly(amounts: Iterable[float], first_hour: int = 0, **columns) -> list[dict]:
    """Build one billing line per amount, in consecutive hours starting at `first_hour`."""
    return [
        line(hour, amount, **columns) for hour, amount in enumerate(amounts, first_hour)
    ]


def correction(
    correction_id: int, issued_hour: float, change_type: str, payload: dict
) -> dict:
    metadata = {"correction_id": correction_id, "issued_at": at(issued_hour)}
    return {**payload, **metadata, "change_type": change_type}


def rate(ratecode: str, price: str | None, sku: str = "S", **columns) -> dict:
    """Build a top-tier on-demand rate; `columns` overrides the defaults."""
    return {
        **dict.fromkeys(schemas.PRICE_COLUMNS, ""),
        "sku": sku,
        "offertermcode": "T",
        "ratecode": ratecode,
        "termtype": "OnDemand",
        "pricedescription": "per unit-hour",
        "startingrange": "0",
        "endingrange": "Inf",
        "priceperunit": price,
        "location": "Home",
        "product_group": "Reads",
        "usagetype": READS,
        "servicename": "Key-Value Database",
        **columns,
    }


def reserved_rates(
    code: str,
    upfront: str | None,
    hourly_fee: str,
    sku: str = "S",
    lease: str = "1yr",
    **columns,
) -> list[dict]:
    """Build a reserved offer's hourly rate, plus its upfront rate unless `upfront` is None."""
    term = {
        "termtype": "Reserved",
        "leasecontractlength": lease,
        "purchaseoption": "Heavy Utilization",
        "offeringclass": "standard",
        **columns,
    }
    rates = [rate(f"{code}.h", hourly_fee, sku, **term)]
    if upfront is not None:
        rates.append(
            rate(
                f"{code}.u", upfront, sku, **{**term, "pricedescription": "Upfront Fee"}
            )
        )
    return rates


def rates_with_breakevens(*breakevens: float, sku: str = "S") -> list[dict]:
    """Build an on-demand rate of 1 and one offer (`<sku>0.u`, `<sku>1.u`, ...) per break-even."""
    rates = [rate(f"{sku}.od", "1", sku)]
    for index, breakeven in enumerate(breakevens):
        rates += reserved_rates(
            f"{sku}{index}", "0", str(breakeven), sku, location=str(index)
        )
    return rates


def reservation(
    reservation_id: int, units: int, start_hour: float, end_hour: float, **columns
) -> dict:
    return {
        "reservation_id": reservation_id,
        "account_id": "a",
        "product_region": "home-1",
        "product_usagetype": READS,
        "units": units,
        "start_at": at(start_hour),
        "end_at": at(end_hour),
        **columns,
    }


def csv_line(values: Iterable[str | None], quote_all: bool = False) -> str:
    def format_field(value: str) -> str:
        needs_quotes = quote_all or '"' in value or "," in value
        return '"' + value.replace('"', '""') + '"' if needs_quotes else value

    return ",".join(format_field(value or "") for value in values)


def csv_text(rates: Iterable[dict | str], line_sep: str = "\n") -> str:
    """Serialize rates as a CSV price file, writing string entries verbatim."""
    header = [
        *(f'"Note","{index}"' for index in range(5)),
        csv_line(schemas.PRICE_COLUMNS),
    ]
    body = [
        (
            row
            if isinstance(row, str)
            else csv_line(row[name] for name in schemas.PRICE_COLUMNS)
        )
        for row in rates
    ]
    return line_sep.join(header + body)


def price_file(
    file_id: int, hour: float, rates: Iterable[dict | str], catalog: str = "C"
) -> dict:
    metadata = {"file_id": file_id, "catalog_name": catalog, "published_at": at(hour)}
    return {**metadata, "csv_text": csv_text(rates)}


def make_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark: SparkSession, rows: Iterable[dict], schema: StructType) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def bill(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, rows, schemas.BILLING_LINES)


def make_capacity_lines_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return filter_capacity_lines(bill(spark, rows))


def price_list(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, rows, schemas.PRICE_LIST)


def make_offers_df(spark: SparkSession, rates: Iterable[dict]) -> DataFrame:
    return price_offers(price_list(spark, rates))


def prefixes(spark: SparkSession, rows: Iterable[dict] = tuple(PREFIXES)) -> DataFrame:
    return make_df(spark, rows, schemas.REGION_PREFIXES)


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[dict]]) -> str:
    """Write each input table as Parquet and return the directory path."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows, INPUT_SCHEMAS[name]), input_path(str(data_dir), name)
        )
    return str(data_dir)
