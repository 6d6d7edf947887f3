"""Parse numbers, dates and region prefixes. Malformed numbers and dates give null, not an error."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, regexp_extract

DECIMAL_NUMBER = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Two or three letters and optional digits before a hyphen, as in AVW1-ReadCapacityUnit-Hrs.
REGION_PREFIX = r"\A([A-Za-z]{2,3}[0-9]*)-"


def parse_number(column: str) -> Column:
    """Parse a string as a finite double. A plain cast would also accept 'NaN', 'Inf' or '1d'."""
    cast_expr = f"try_cast({column} AS double)"
    is_number = (
        f"{column} RLIKE r'{DECIMAL_NUMBER}' AND abs({cast_expr}) < double('Infinity')"
    )
    return expr(f"if({is_number}, {cast_expr}, null)")


def parse_date(column: str) -> Column:
    """Parse a strict yyyy-MM-dd date. A plain cast would also accept '2020-1' or a timestamp."""
    return expr(f"if({column} RLIKE r'{ISO_DATE}', try_cast({column} AS date), null)")


def region_prefix(usage_type: Column) -> Column:
    """Extract the region prefix from a usage type, or '' for the default region."""
    return coalesce(regexp_extract(usage_type, REGION_PREFIX, 1), lit(""))


def is_blank(text: Column) -> Column:
    """Check whether the string is null or empty."""
    return text.isNull() | (text == "")


def contains_word_prefix(text: Column, prefixes: Sequence[str]) -> Column:
    """Check whether any prefix occurs in the text, not preceded by a letter, digit or underscore.

    Nearly all matches are at the start of the string or at its end after a hyphen. Checking these
    two cases first short-circuits the regex for most rows.
    """
    fast_paths = [
        text.startswith(prefix) | text.endswith(f"-{prefix}") for prefix in prefixes
    ]
    pattern = "(?<![A-Za-z0-9_])(?:" + "|".join(map(re.escape, prefixes)) + ")"
    return reduce(or_, fast_paths) | text.rlike(pattern)
