"""Cleaned daily closes and returns, used as input to the research operators.

Rows are deduplicated first, with map-side aggregation, leaving at most one row per instrument and
date. This bounds partition size, so downstream per-instrument windows need no skew handling.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wickline.functions.dates import month_index, month_start
from wickline.functions.numeric import log_ratio
from wickline.operators.selection import filter_valid_closes
from wickline.support.skew import spread


def instrument_window() -> WindowSpec:
    """Return a window partitioned by instrument and ordered by date."""
    return Window.partitionBy("inst_id").orderBy("dt")


def trailing_window(n_rows: int) -> WindowSpec:
    """Return a per-instrument window of the last ``n_rows`` rows, including the current row."""
    return instrument_window().rowsBetween(1 - n_rows, 0)


def daily_closes(candles: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated daily closes that are finite and positive, plus any extra ``columns``."""
    return (
        filter_valid_closes(candles)
        .select("inst_id", "dt", "close", *columns)
        .distinct()
    )


def closes_with_returns(candles: DataFrame, *columns: str) -> DataFrame:
    """Add ``log_ret`` and ``prev_dt`` to daily closes from the previous close, even across gaps."""
    return spread(daily_closes(candles, *columns), "inst_id").withColumns(
        {
            "log_ret": log_ratio("close", F.lag("close").over(instrument_window())),
            "prev_dt": F.lag("dt").over(instrument_window()),
        }
    )


def daily_returns(candles: DataFrame, *columns: str) -> DataFrame:
    """Compute daily log returns, dropping each instrument's first close, which has no return."""
    return closes_with_returns(candles, *columns).filter(F.col("log_ret").isNotNull())


def get_instrument_returns(
    candles: DataFrame, instrument: str, alias: str
) -> DataFrame:
    """Select ``dt`` and one instrument's log return, renamed to ``alias``.

    The result has one row per date and a broadcast hint.
    """
    returns = daily_returns(candles.filter(F.col("inst_id") == instrument))
    return F.broadcast(returns.select("dt", F.col("log_ret").alias(alias)))


def monthly_returns(candles: DataFrame) -> DataFrame:
    """Compute ``log_ret`` between the last closes of adjacent calendar months, null after a gap."""
    closes = (
        filter_valid_closes(candles)
        .groupBy("inst_id", month_start("dt").alias("month"))
        .agg(F.max_by("close", "dt").alias("close"))
    )
    return closes.withColumn(
        "log_ret", log_ratio("close", lag_by_months("inst_id", "close", 1))
    )


def lag_by_months(key: str, column: str, months: int) -> Column:
    """Return ``column`` from exactly ``months`` calendar months before the row's ``month``."""
    window = (
        Window.partitionBy(key)
        .orderBy(month_index("month"))
        .rangeBetween(-months, -months)
    )
    return F.max(column).over(window)


def histories(df: DataFrame, *columns: str, by: Sequence[str] = ()) -> DataFrame:
    """Collect ``day`` and ``columns`` into date-ordered arrays per instrument and ``by`` group.

    ``day`` is days since the Unix epoch. Each group has one row per date, which bounds array size.
    """
    records = F.sort_array(
        F.collect_list(F.struct(F.unix_date("dt").alias("day"), *columns))
    )
    return (
        df.groupBy(*by, "inst_id")
        .agg(records.alias("steps"))
        .select(
            *by,
            "inst_id",
            *(F.col("steps")[name].alias(name) for name in ("day", *columns))
        )
    )
