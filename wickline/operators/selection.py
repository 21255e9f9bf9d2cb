"""Row filters shared by the other operators. All are pushed down to the Parquet scan."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.functions.numeric import is_finite, is_positive


def filter_instruments(df: DataFrame, instruments: Sequence[str] | None) -> DataFrame:
    """Filter to the given instruments, or return all rows if ``instruments`` is None."""
    return (
        df
        if instruments is None
        else df.filter(F.col("inst_id").isin(list(instruments)))
    )


def of_series(observations: DataFrame, series: Sequence[str] | None) -> DataFrame:
    """Filter to the given series, or return all rows if ``series`` is None."""
    if series is None:
        return observations
    return observations.filter(F.col("series_id").isin(list(series)))


def since(
    observations: DataFrame, start: date, series: Sequence[str] | None = None
) -> DataFrame:
    """Return observations dated on or after ``start``, optionally filtered by series."""
    return of_series(observations, series).filter(F.col("dt") >= start)


def with_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any key column, since stored tables require complete keys."""
    return df.dropna(subset=list(keys))


def filter_quote_currency(candles: DataFrame, currency: str) -> DataFrame:
    """Filter to instruments whose id ends in ``-<currency>``."""
    return candles.filter(F.col("inst_id").endswith(f"-{currency}"))


def filter_valid_closes(candles: DataFrame) -> DataFrame:
    """Return candles with a finite, positive close."""
    return candles.filter(is_positive("close"))


def filter_finite_values(observations: DataFrame) -> DataFrame:
    """Return observations with a finite value."""
    return observations.filter(is_finite("value"))


def valid_trades(trades: DataFrame) -> DataFrame:
    """Return trades whose price and quantity are finite and positive."""
    return trades.filter(is_positive("price") & is_positive("qty"))
