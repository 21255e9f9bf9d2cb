"""UTC date arithmetic on epoch milliseconds, independent of the session time zone."""

import re
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from wickline.functions.numeric import as_column

EPOCH = date(1970, 1, 1)

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# The first millisecond of year 1 and the last millisecond of year 9999.
MIN_EPOCH_MS = -62_135_596_800_000
MAX_EPOCH_MS = 253_402_300_799_999

_UNIT_MS = {"s": SECOND_MS, "m": MINUTE_MS, "H": HOUR_MS, "D": DAY_MS}


def width_ms(bar: str) -> int:
    """Convert a bar width such as ``30s``, ``5m``, ``4H`` or ``1D`` to milliseconds."""
    match = re.fullmatch(r"([1-9][0-9]*)([smHD])", bar)
    if match is None:
        raise ValueError(
            f"a bar width is a count followed by s, m, H or D, not {bar!r}"
        )
    return int(match[1]) * _UNIT_MS[match[2]]


def bucket_start(ts: Column | str, width: Column | int) -> Column:
    """Round ``ts`` down to the start of its epoch-aligned bucket of ``width`` milliseconds."""
    ts = as_column(ts)
    return ts - F.pmod(ts, F.lit(width))


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of an epoch-millisecond timestamp."""
    return F.date_from_unix_date(F.floor(as_column(ts) / DAY_MS).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Return the UTC hour (0-23) of an epoch-millisecond timestamp."""
    return F.floor(F.pmod(as_column(ts), F.lit(DAY_MS)) / HOUR_MS).cast("int")


def date_literal(day: date) -> Column:
    """Create a date literal that, unlike ``lit``, is exact for every year from 1 to 9999."""
    return F.date_from_unix_date(F.lit((day - EPOCH).days))


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def month_index(day: Column | str) -> Column:
    """Return an index that increases by one per calendar month."""
    return F.year(day) * 12 + F.month(day)
