"""Per-instrument volatility and loss metrics. None are annualised."""

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wickline import defaults, schemas
from wickline.functions.dates import width_ms
from wickline.functions.numeric import is_positive, log_ratio, snap_to_zero
from wickline.operators.features import apply_bar_window
from wickline.operators.moments import with_rolling_covariances
from wickline.operators.returns import (
    instrument_window,
    daily_closes,
    daily_returns,
    trailing_window,
)
from wickline.operators.selection import filter_valid_closes

# The 95% critical value of the chi-squared distribution with one degree of freedom.
CHI_SQUARED_95 = 3.841


def volatility_horizons(
    candles: DataFrame,
    horizons: tuple[int, int, int] = (5, 20, 60),
    peak_days: int = 365,
) -> DataFrame:
    """Compute short, medium and long-horizon volatility, plus the medium horizon's rolling maximum.

    Each volatility is null until the instrument has enough returns to fill its window.
    """
    df = daily_returns(candles)
    vol_cols = [f"vol_{horizon}" for horizon in horizons]
    for horizon, name in zip(horizons, vol_cols):
        pairs = {name: ("log_ret", "log_ret")}
        variances = with_rolling_covariances(df, instrument_window(), horizon, pairs)
        df = variances.withColumn(name, snap_to_zero(F.sqrt(name)))
    return _with_rolling_max(
        df.select("inst_id", "dt", *vol_cols), vol_cols[1], peak_days
    )


def range_volatility(
    candles: DataFrame, window_size: int = defaults.VOLATILITY_ROWS
) -> DataFrame:
    """Compute Parkinson and Garman-Klass volatility and mean true range from valid daily bars."""
    high, low = F.col("high"), F.col("low")
    is_valid = (
        reduce(and_, map(is_positive, schemas.PRICE_COLUMNS))
        & F.col("open").between(low, high)
        & F.col("close").between(low, high)
    )
    prev_close = F.coalesce(F.lag("close").over(instrument_window()), "close")
    bars = (
        candles.filter(is_valid)
        .select("inst_id", "dt", *schemas.PRICE_COLUMNS)
        .distinct()
        .withColumns(
            {
                "range_squared": _square(log_ratio(high, low)),
                "body_squared": _square(log_ratio("close", "open")),
                "true_range": F.greatest(high, prev_close) - F.least(low, prev_close),
            }
        )
    )
    range_squared, body_squared, true_range = (
        F.avg(name).over(trailing_window(window_size))
        for name in ("range_squared", "body_squared", "true_range")
    )
    return bars.select(
        "inst_id",
        "dt",
        F.sqrt(range_squared / (4 * math.log(2))).alias("parkinson_vol"),
        F.sqrt(range_squared / 2 - (2 * math.log(2) - 1) * body_squared).alias(
            "garman_klass_vol"
        ),
        true_range.alias("mean_true_range"),
    )


def realized_volatility(
    candles: DataFrame, bar: str = defaults.INTRADAY_BAR
) -> DataFrame:
    """Compute daily realized volatility from the returns between adjacent intraday bars."""
    log_ret = F.col("log_ret")

    def add_adjacent_return(bars: DataFrame, window: WindowSpec) -> DataFrame:
        is_adjacent = F.col("ts") - F.lag("ts").over(window) == width_ms(bar)
        bar_return = log_ratio("close", F.lag("close").over(window))
        return bars.withColumn("log_ret", F.when(is_adjacent, bar_return))

    return (
        apply_bar_window(
            filter_valid_closes(candles), 1, add_adjacent_return, distinct=True
        )
        .filter(log_ret.isNotNull())
        .groupBy("inst_id", "dt")
        .agg(
            F.count("*").alias("n_returns"),
            F.sqrt(F.sum(_square(log_ret))).alias("realized_vol"),
            F.sqrt(F.sum(_square(F.least(log_ret, F.lit(0.0))))).alias("downside_vol"),
            F.max(F.abs(log_ret)).alias("max_abs_ret"),
        )
    )


def drawdown_episodes(candles: DataFrame) -> DataFrame:
    """Return each drawdown from a peak close, with its trough and recovery dates."""
    close = F.col("close")
    running_max = F.col("record")
    return (
        daily_closes(candles)
        .withColumns(
            {
                "record": F.max(close).over(instrument_window()),
                "next_dt": F.lead("dt").over(instrument_window()),
            }
        )
        .withColumn(
            "peak_dt",
            F.max(F.when(close == running_max, F.col("dt"))).over(instrument_window()),
        )
        .filter(close < running_max)
        .groupBy("inst_id", "peak_dt")
        .agg(
            F.min(F.struct("close", "dt"))["dt"].alias("trough_dt"),
            F.max_by("next_dt", "dt").alias("recovery_dt"),
            (1 - F.min(close) / F.max(running_max)).alias("depth"),
            F.count("*").alias("n_bars"),
        )
    )


def value_at_risk(
    candles: DataFrame, lookback: int = 100, confidence_pct: int = 95
) -> DataFrame:
    """Compute daily historical VaR and expected shortfall from the prior ``lookback`` returns."""
    tail_size = max(lookback * (100 - confidence_pct) // 100, 1)
    prior_returns = F.collect_list("log_ret").over(
        instrument_window().rowsBetween(-lookback, -1)
    )
    threshold = F.col("worst")[tail_size - 1]
    # Average the excess losses so that rounding cannot push expected shortfall below VaR.
    mean_excess_loss = (
        sum(threshold - F.col("worst")[i] for i in range(tail_size)) / tail_size
    )
    return (
        daily_returns(candles)
        .withColumn("earlier", prior_returns)
        .filter(F.array_size("earlier") == lookback)
        .withColumn("worst", F.sort_array("earlier"))
        .select(
            "inst_id",
            "dt",
            "log_ret",
            snap_to_zero(-threshold).alias(f"var_{confidence_pct}"),
            snap_to_zero(mean_excess_loss - threshold).alias(
                f"shortfall_{confidence_pct}"
            ),
            (F.col("log_ret") < threshold).alias("is_breach"),
        )
    )


def backtest_value_at_risk(
    var_estimates: DataFrame, confidence_pct: int = 95
) -> DataFrame:
    """Test whether each instrument's VaR breach rate is consistent with the confidence level.

    ``kupiec_lr`` is the likelihood ratio of the observed breach rate against the expected rate
    (Kupiec, 1995). The test is two-sided: it rejects both too many and too few breaches.
    """
    n_days = F.col("n_days")
    n_breaches = F.col("n_breaches")
    expected_rate = 1 - confidence_pct / 100

    def lr_term(count: Column, probability: float) -> Column:
        return F.when(
            count > 0, count * F.log(count / (n_days * probability))
        ).otherwise(0.0)

    kupiec_lr = 2 * (
        lr_term(n_breaches, expected_rate)
        + lr_term(n_days - n_breaches, 1 - expected_rate)
    )
    excess_loss = F.when(
        F.col("is_breach"), -F.col("log_ret") - F.col(f"var_{confidence_pct}")
    )
    return (
        var_estimates.groupBy("inst_id")
        .agg(
            F.count("*").alias("n_days"),
            F.count_if("is_breach").alias("n_breaches"),
            F.avg(excess_loss).alias("mean_excess_loss"),
        )
        .withColumn("kupiec_lr", snap_to_zero(kupiec_lr))
        .withColumn("is_rejected", F.col("kupiec_lr") > CHI_SQUARED_95)
    )


def _with_rolling_max(df: DataFrame, column: str, window_days: int) -> DataFrame:
    """Add ``<column>_peak``, the maximum over the ``window_days`` calendar days ending on ``dt``.

    Dates are split into blocks of that length, and each row is replicated into the next block.
    A window then consists of a prefix of its own block and a suffix of the previous one, so two
    running maxima replace a full window scan for every row.
    """
    day = F.unix_date("dt")
    is_replica = F.col("is_lent")
    by_block = Window.partitionBy("inst_id", "block")
    prefix_max = F.max(F.when(~is_replica, F.col(column))).over(
        by_block.orderBy("offset")
    )
    suffix_max = F.max(F.when(is_replica, F.col(column))).over(
        by_block.orderBy(F.desc("offset"), is_replica)
    )
    return (
        df.withColumn("is_lent", F.explode(F.lit([False, True])))
        .withColumn("block", F.floor(day / window_days) + is_replica.cast("int"))
        .withColumn("offset", F.pmod(day, F.lit(window_days)))
        .withColumn(f"{column}_peak", F.greatest(prefix_max, suffix_max))
        .filter(~is_replica)
        .drop("is_lent", "block", "offset")
    )


def _square(value: Column) -> Column:
    return value * value
