"""Walk-forward backtest of a trend-following strategy, without look-ahead bias.

All windows and aggregations are partitioned by instrument, so they share one shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline import defaults
from wickline.functions.dates import month_index, month_start
from wickline.functions.numeric import snap_to_zero
from wickline.operators.macro import forward_fill_series
from wickline.operators.returns import instrument_window, closes_with_returns

# Cumulative returns within this tolerance of the best count as a tie.
TIE_TOLERANCE = 1e-9


def walk_forward(
    candles: DataFrame,
    observations: DataFrame,
    lookbacks: Sequence[int] = (5, 20, 60),
    cost: float = 0.001,
    index_limit: float = 25.0,
    series: str = defaults.VOLATILITY_INDEX,
) -> DataFrame:
    """Return ``lookback``, ``n_trades``, ``net_ret`` and ``cum_ret`` per instrument and ``month``.

    The strategy is long while the close is above the close ``lookback`` rows earlier, unless the
    last value of ``series`` before that day is at least ``index_limit``. A position earns the next
    log return, and each position change incurs ``cost``. Each month uses the lookback with the
    highest net return over all prior months, breaking ties by the shortest lookback.
    """
    lookbacks = sorted(set(lookbacks))
    if not lookbacks or lookbacks[0] < 1:
        raise ValueError("at least one lookback is needed, and each must be positive")
    index = forward_fill_series(candles, observations, {"index": series}, delay_days=1)
    daily = closes_with_returns(candles).join(index, "dt", "left")

    is_below_limit = F.coalesce(F.col("index") < index_limit, F.lit(True))
    for lookback in lookbacks:
        is_uptrend = F.lag("close", lookback).over(instrument_window()) < F.col("close")
        daily = daily.withColumn(
            f"position_{lookback}", F.when(is_uptrend & is_below_limit, 1).otherwise(0)
        )
    daily = daily.withColumns(
        {f"gain_{n}": _net_return(f"position_{n}", cost) for n in lookbacks}
    )

    prior_months = (
        Window.partitionBy("inst_id")
        .orderBy(month_index("dt"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    prior_returns = {
        n: F.coalesce(F.sum(f"gain_{n}").over(prior_months), F.lit(0.0))
        for n in lookbacks
    }
    tie_threshold = F.array_max(F.array(*prior_returns.values())) - TIE_TOLERANCE
    best_lookback = F.coalesce(
        *(F.when(ret >= tie_threshold, n) for n, ret in prior_returns.items())
    )
    position_cases = (
        F.when(F.col("lookback") == n, F.col(f"position_{n}")) for n in lookbacks
    )
    positions = (
        daily.withColumn("lookback", best_lookback)
        .withColumn("position", F.coalesce(*position_cases))
        .withColumns(
            {"change": _turnover("position"), "gain": _net_return("position", cost)}
        )
    )

    monthly = positions.groupBy(
        "inst_id", month_start("dt").alias("month"), "lookback"
    ).agg(
        F.sum("change").alias("n_trades"), snap_to_zero(F.sum("gain")).alias("net_ret")
    )
    cumulative_window = Window.partitionBy("inst_id").orderBy("month")
    return monthly.withColumn(
        "cum_ret", snap_to_zero(F.sum("net_ret").over(cumulative_window))
    )


def _held(position_col: str) -> Column:
    return F.lag(position_col, default=0).over(instrument_window())


def _turnover(position_col: str) -> Column:
    return F.abs(F.col(position_col) - _held(position_col))


def _net_return(position_col: str, cost: float) -> Column:
    gross_return = F.when(_held(position_col) == 1, F.col("log_ret")).otherwise(0.0)
    return gross_return - cost * _turnover(position_col)
