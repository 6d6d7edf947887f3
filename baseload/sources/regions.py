"""Default region lookup for billing data that has no region prefix table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from baseload import schemas

# Maps public cloud usage type prefixes to region codes. Usage types in the default region
# may have no prefix.
PUBLIC_REGION_PREFIXES = {
    "": "us-east-1",
    "USE1": "us-east-1",
    "USE2": "us-east-2",
    "USW1": "us-west-1",
    "USW2": "us-west-2",
    "UGW1": "us-gov-west-1",
    "UGE1": "us-gov-east-1",
    "CAN1": "ca-central-1",
    "AFS1": "af-south-1",
    "APN1": "ap-northeast-1",
    "APN2": "ap-northeast-2",
    "APN3": "ap-northeast-3",
    "APS1": "ap-southeast-1",
    "APS2": "ap-southeast-2",
    "APS4": "ap-southeast-3",
    "APS3": "ap-south-1",
    "APE1": "ap-east-1",
    "SAE1": "sa-east-1",
    "EU": "eu-west-1",
    "EUC1": "eu-central-1",
    "EUW2": "eu-west-2",
    "EUW3": "eu-west-3",
    "EUN1": "eu-north-1",
    "EUS1": "eu-south-1",
    "MES1": "me-south-1",
    "CNN1": "cn-north-1",
    "CNN2": "cn-northwest-1",
}


def public_region_prefixes(spark: SparkSession) -> DataFrame:
    """Return the default lookup as a DataFrame with `abbr` and `regioncode` columns."""
    return spark.createDataFrame(
        list(PUBLIC_REGION_PREFIXES.items()), schemas.REGION_PREFIXES
    )
