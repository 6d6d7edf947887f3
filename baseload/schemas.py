"""Schema definitions and validation for input tables and shared outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
AMOUNT = DecimalType(18, 4)
COST = DecimalType(18, 8)
TOTAL_UNITS = DecimalType(28, 4)

MAX_REGION_LENGTH = 14


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong data type."""


def struct(*parts: StructType, **columns: DataType) -> StructType:
    """Build a schema by concatenating the schemas in `parts` and appending the named columns."""
    base_fields = [field for part in parts for field in part.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def validate_schema(
    df: DataFrame, expected_schema: StructType, label: str
) -> DataFrame:
    """Return `df` if valid, or raise `SchemaError` listing all missing columns and type mismatches."""
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in df.schema
    }
    errors = []
    for field in expected_schema:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"{field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    if errors:
        raise SchemaError(f"{label}: " + "; ".join(errors))
    return df


# Billing columns required to compute a recommendation.
BILLED_USAGE = struct(
    line_item_usage_start_date=TIMESTAMP,
    line_item_usage_account_id=STRING,
    product_servicecode=STRING,
    product_region=STRING,
    product_usagetype=STRING,
    product_sku=STRING,
    pricing_term=STRING,
    line_item_resource_id=STRING,
    line_item_usage_amount=AMOUNT,
)

LINE_CONTENT = struct(BILLED_USAGE, line_item_unblended_cost=COST)

# Archived billing lines have daily granularity and are timestamped at midnight.
BILLING_HISTORY = struct(struct(line_id=LONG), BILLED_USAGE)

BILLING_LINES = struct(struct(line_id=LONG), LINE_CONTENT, delivered_at=TIMESTAMP)

BILLING_CORRECTIONS = struct(
    struct(correction_id=LONG, issued_at=TIMESTAMP, change_type=STRING, line_id=LONG),
    LINE_CONTENT,
)

# Price file columns, in file order.
PRICE_COLUMNS = (
    "sku",
    "offertermcode",
    "ratecode",
    "termtype",
    "pricedescription",
    "effectivedate",
    "startingrange",
    "endingrange",
    "unit",
    "priceperunit",
    "currency",
    "leasecontractlength",
    "purchaseoption",
    "offeringclass",
    "product_family",
    "servicecode",
    "location",
    "location_type",
    "volume_type",
    "product_group",
    "group_description",
    "usagetype",
    "operation",
    "servicename",
)

PRICE_LIST = struct(**dict.fromkeys(PRICE_COLUMNS, STRING))

EDITIONS = struct(file_id=LONG, catalog_name=STRING, published_at=TIMESTAMP)

PRICE_FILES = struct(EDITIONS, csv_text=STRING)

REGION_PREFIXES = struct(abbr=STRING, regioncode=STRING)

EVALUATIONS = struct(
    request_id=LONG,
    start_date=STRING,
    end_date=STRING,
    accountid=STRING,
    block_size=INT,
)

ACCOUNTS = struct(account_id=STRING, payer_account_id=STRING, account_name=STRING)

RESERVATIONS = struct(
    reservation_id=LONG,
    account_id=STRING,
    product_region=STRING,
    product_usagetype=STRING,
    product_sku=STRING,
    leaseterm=INT,
    units=LONG,
    start_at=TIMESTAMP,
    end_at=TIMESTAMP,
    upfront_paid=DecimalType(18, 2),
    hourly_fee=COST,
)

OFFERS = struct(
    sku=STRING,
    offertermcode=STRING,
    ratecode=STRING,
    platform=STRING,
    usagetype=STRING,
    region=STRING,
    service=STRING,
    adjustedpriceperunit=DOUBLE,
    ondemandhourlycost=DOUBLE,
    breakevenpercentage=DOUBLE,
    upfrontfee=DOUBLE,
    leaseterm=INT,
    purchaseoption=STRING,
    offeringclass=STRING,
    key=STRING,
    reservedinstancecost=DOUBLE,
    ondemandcostforterm=DOUBLE,
    costsavings=DOUBLE,
    percentsavings=DOUBLE,
)

SERIES = struct(account_id=STRING, region=STRING, usage_type=STRING)

HOURLY_USAGE = struct(SERIES, usage_hour=TIMESTAMP, units=TOTAL_UNITS, line_count=LONG)

DAILY_USAGE = struct(
    SERIES, day=INT, sku=STRING, billed=INT, hours=ArrayType(LONG, False)
)

RECOMMENDATIONS = struct(
    SERIES,
    sku=STRING,
    ratecode=STRING,
    leaseterm=INT,
    breakevenpercentage=DOUBLE,
    level=TOTAL_UNITS,
    blocks=LONG,
)
