"""Numeric and boolean parsers for loosely typed strings, and a sum that defaults to zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal or scientific notation. Spark's cast alone would also accept "NaN", "Infinity" and "12d".
_NUMBER_PATTERN = r"^\s*[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\s*\z"


def parse_number(text: Column) -> Column:
    """Parse a string as a double, returning null if it is not numeric."""
    return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def parse_count(text: Column) -> Column:
    """Parse a string as a bigint, truncating any fraction. Return null if non-numeric or out of range."""
    return text.try_cast("decimal(38,18)").try_cast("bigint")


def parse_flag(text: Column) -> Column:
    """Parse the JSON literals ``true`` and ``false`` as booleans, returning null for anything else."""
    return F.when(text.isin("true", "false"), text == "true")


def total(column: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(column), F.lit(0))
