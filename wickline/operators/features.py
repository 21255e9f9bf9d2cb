"""Gold-layer features: close, log return, rolling volatility and same-day macro value."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wickline import defaults, schemas
from wickline.functions.numeric import log_ratio
from wickline.operators.selection import filter_instruments, of_series
from wickline.operators.sequences import WindowStep, apply_trailing_window
from wickline.support.skew import (
    broadcast_if_small,
    deduplicate_with_counts,
    max_broadcast_rows,
    repeat_rows,
)


def add_previous_close(bars: DataFrame, window: WindowSpec) -> DataFrame:
    """Add ``prev_close``, null on an instrument's first row."""
    return bars.withColumn("prev_close", F.lag("close").over(window))


def add_log_return(bars: DataFrame, window: WindowSpec) -> DataFrame:
    """Add ``log_ret`` relative to the previous row's close, regardless of any time gap."""
    return bars.withColumn("log_ret", log_ratio("close", F.lag("close").over(window)))


def rolling_volatility(window: WindowSpec, rows: int) -> Column:
    """Return the population standard deviation of non-null ``log_ret`` in the last ``rows`` rows.

    There is no minimum count, so the first return has volatility 0. The result is not annualised.
    """
    if rows < 1:
        raise ValueError(f"a volatility window needs at least one row, not {rows}")
    return F.stddev_pop("log_ret").over(window.rowsBetween(1 - rows, 0))


def return_and_volatility_step(rows: int) -> WindowStep:
    """Build a window step that adds ``log_ret`` and ``roll_vol``, with a lookback of ``rows``."""

    def step(bars: DataFrame, window: WindowSpec) -> DataFrame:
        return add_log_return(bars, window).withColumn(
            "roll_vol", rolling_volatility(window, rows)
        )

    return step


def apply_bar_window(
    candles: DataFrame, lookback: int, step: WindowStep, *, distinct: bool = False
) -> DataFrame:
    """Apply a window step to each instrument's closes in time order, at any bar width.

    Ties on ``ts`` are broken by close to keep the result deterministic.
    """
    closes = candles.select("ts", "dt", "inst_id", "close")
    return apply_trailing_window(
        closes, ["inst_id"], ["ts", "close"], lookback, step, distinct=distinct
    )


def join_macro(bars: DataFrame, observations: DataFrame, series: str) -> DataFrame:
    """Left join a series on ``dt`` to add ``macro_value``, null for unmatched dates.

    Values are not forward-filled, and duplicate dates in the series fan out the matching rows.
    """
    values = of_series(observations, [series]).select(
        "dt", F.col("value").alias("macro_value")
    )
    if values.count() <= max_broadcast_rows(bars.sparkSession):
        return bars.join(F.broadcast(values), "dt", "left")
    # Only duplicates make a series this large. Collapse them to counts, join, then expand again.
    joined = bars.join(
        broadcast_if_small(deduplicate_with_counts(values, "_copies")), "dt", "left"
    )
    return repeat_rows(joined.fillna({"_copies": 1}), "_copies")


def join_deduplicated_macro(
    bars: DataFrame, observations: DataFrame, series: str
) -> DataFrame:
    """Join like ``join_macro``, but deduplicate the series first, keeping each date's maximum."""
    values = (
        of_series(observations, [series])
        .groupBy("dt")
        .agg(F.max("value").alias("macro_value"))
    )
    # Safe to broadcast: one row per date.
    return bars.join(F.broadcast(values), "dt", "left")


def market_macro_features(
    candles: DataFrame,
    observations: DataFrame,
    *,
    series: str = defaults.VOLATILITY_INDEX,
    instruments: Sequence[str] | None = None,
    rows: int = defaults.VOLATILITY_ROWS,
) -> DataFrame:
    """Compute gold features without cleaning: duplicates and unconfirmed bars are retained."""
    bars = apply_bar_window(
        filter_instruments(candles, instruments), rows, return_and_volatility_step(rows)
    )
    return join_macro(bars, observations, series).select(*schemas.FEATURES.names)


def bar_features(
    candles: DataFrame,
    observations: DataFrame,
    *,
    series: str = defaults.VOLATILITY_INDEX,
    rows: int = defaults.VOLATILITY_ROWS,
) -> DataFrame:
    """Compute gold features with ``ts`` for bars of any width, deduplicating the inputs."""
    bars = apply_bar_window(
        candles, rows, return_and_volatility_step(rows), distinct=True
    )
    return join_deduplicated_macro(bars, observations, series).select(
        "ts", *schemas.FEATURES.names
    )


def daily_features(
    daily_bars: DataFrame,
    observations: DataFrame,
    *,
    series: str = defaults.VOLATILITY_INDEX,
    rows: int = defaults.VOLATILITY_ROWS,
) -> DataFrame:
    """Add the gold features to a table with one close per instrument and date.

    Partition size is bounded by the number of dates, so the window needs no skew handling.
    """
    window = Window.partitionBy("inst_id").orderBy("dt")
    return join_deduplicated_macro(
        return_and_volatility_step(rows)(daily_bars, window), observations, series
    )
