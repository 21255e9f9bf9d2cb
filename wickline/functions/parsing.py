"""Strict parsers for string fields in API responses.

Spark's casts accept formats the APIs never send, such as ``1d``, ``NaN`` or ``2024-1-5``, so
strings are validated against a regex before casting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wickline.functions.numeric import as_column

INTEGER_PATTERN = r"[+-]?+\d++"
DECIMAL_PATTERN = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"
ISO_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"


def matches(text: Column | str, pattern: str) -> Column:
    """Check whether the entire string matches a regular expression."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def parse_date(text: Column | str) -> Column:
    """Parse a ``yyyy-mm-dd`` date, returning null for other formats and invalid dates."""
    return F.when(matches(text, ISO_DATE_PATTERN), as_column(text).try_cast("date"))


def element_or_default(values: Column, index: int, default: Column) -> Column:
    """Return the element at a zero-based index, or ``default`` if the array is too short."""
    return F.when(F.array_size(values) > index, values[index]).otherwise(default)


def is_json_string(value: Column) -> Column:
    """Check whether a variant holds a JSON string, distinguishing ``"1"`` from ``1``."""
    return F.schema_of_variant(value).eqNullSafe("STRING")
