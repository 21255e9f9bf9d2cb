"""Per-period summaries and cross-sectional statistics of instruments."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickline import defaults
from wickline.functions.dates import month_start, utc_hour
from wickline.functions.numeric import (
    correlation,
    finite_or_null,
    is_finite,
    is_positive,
    log_ratio,
    positive_or_null,
    snap_to_zero,
)
from wickline.operators.returns import (
    instrument_window,
    closes_with_returns,
    daily_closes,
    daily_returns,
    monthly_returns,
    lag_by_months,
)
from wickline.operators.selection import filter_valid_closes, filter_quote_currency
from wickline.operators.sequences import with_row_numbers
from wickline.support.scratch import materialize

RETURN_QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def monthly_performance(candles: DataFrame) -> DataFrame:
    """Compute monthly return, volatility, best and worst day and turnover per instrument."""
    aggregations = {
        "log_ret": F.sum,
        "vol": F.stddev_pop,
        "best_ret": F.max,
        "worst_ret": F.min,
    }
    return (
        closes_with_returns(candles, "vol_ccy_quote")
        .groupBy("inst_id", month_start("dt").alias("month"))
        .agg(
            F.count("*").alias("n_bars"),
            F.max_by("close", "dt").alias("last_close"),
            *(
                snap_to_zero(agg_func("log_ret")).alias(name)
                for name, agg_func in aggregations.items()
            ),
            F.sum(finite_or_null("vol_ccy_quote")).alias("turnover"),
        )
    )


def top_movers(candles: DataFrame, count: int = 10) -> DataFrame:
    """Return each day's top gainers and losers relative to the previous calendar day."""
    rank_window = Window.partitionBy("dt", "direction").orderBy(
        F.abs("log_ret").desc(), "inst_id"
    )
    # Spark also applies the rank limit before the shuffle, so no task receives a full day's rows.
    return (
        daily_returns(candles)
        .filter((F.datediff("dt", "prev_dt") == 1) & (F.col("log_ret") != 0))
        .withColumn("direction", F.when(F.col("log_ret") > 0, "up").otherwise("down"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= count)
        .select("dt", "direction", "place", "inst_id", "close", "log_ret")
    )


def momentum_quintiles(candles: DataFrame) -> DataFrame:
    """Compute mean monthly returns by quintile of the previous month's return."""
    returns = (
        monthly_returns(candles)
        .withColumn("prior", lag_by_months("inst_id", "log_ret", 1))
        .select("month", "inst_id", "log_ret", "prior")
        .filter(F.col("log_ret").isNotNull() & F.col("prior").isNotNull())
    )
    ranked = with_row_numbers(
        materialize(returns, "monthly-returns"), ["month"], ["prior", "inst_id"]
    )
    quintile = F.floor(5 * (F.col("place") - 1) / F.col("group_rows")) + 1
    return ranked.groupBy("month", quintile.cast("int").alias("quintile")).agg(
        F.count("*").alias("n_instruments"),
        snap_to_zero(F.avg("prior")).alias("mean_prior_ret"),
        snap_to_zero(F.avg("log_ret")).alias("mean_ret"),
    )


def market_index(
    candles: DataFrame, currency: str = defaults.SETTLEMENT_CURRENCY
) -> DataFrame:
    """Compute market breadth and a daily base-100 index weighted by the previous day's turnover."""
    close = F.col("close")
    prev_close = F.col("earlier")
    weight = F.col("weight")
    daily = (
        daily_closes(filter_quote_currency(candles, currency), "vol_ccy_quote")
        .select(
            "dt",
            "close",
            F.lag("dt").over(instrument_window()).alias("prev_dt"),
            F.lag("close").over(instrument_window()).alias("earlier"),
            F.lag("vol_ccy_quote").over(instrument_window()).alias("weight"),
        )
        .filter((F.datediff("dt", "prev_dt") == 1) & is_positive(weight))
        .groupBy("dt")
        .agg(
            F.count("*").alias("n_members"),
            F.count_if(close > prev_close).alias("n_up"),
            F.count_if(close < prev_close).alias("n_down"),
            (F.sum(weight * (close / prev_close - 1)) / F.sum(weight)).alias(
                "index_ret"
            ),
        )
    )
    # An unpartitioned window is safe here because there is only one row per date.
    level = 100 * F.product(1 + F.col("index_ret")).over(Window.orderBy("dt"))
    return daily.withColumn("index_level", level).withColumn(
        "index_ret", snap_to_zero("index_ret")
    )


def liquid_correlations(
    candles: DataFrame,
    count: int = 50,
    currency: str = defaults.SETTLEMENT_CURRENCY,
    min_days: int = 30,
) -> DataFrame:
    """Compute pairwise return covariance and correlation for the top ``count`` by turnover."""
    quoted_candles = filter_quote_currency(candles, currency)
    top_instruments = (
        daily_closes(quoted_candles, "vol_ccy_quote")
        .groupBy("inst_id")
        .agg(
            F.coalesce(F.sum(positive_or_null("vol_ccy_quote")), F.lit(0.0)).alias(
                "turnover"
            )
        )
        .orderBy(F.desc("turnover"), "inst_id")
        .limit(count)
        .select("inst_id")
    )
    returns = daily_returns(
        quoted_candles.join(F.broadcast(top_instruments), "inst_id", "left_semi")
    )
    returns_a, returns_b = (
        returns.select(
            "dt", F.col("inst_id").alias(f"inst_{side}"), F.col("log_ret").alias(side)
        )
        for side in "ab"
    )
    # Each side of the self-join has at most ``count`` rows per date, regardless of universe size.
    return (
        returns_a.join(returns_b.hint("shuffle_hash"), "dt")
        .filter(F.col("inst_a") < F.col("inst_b"))
        .groupBy("inst_a", "inst_b")
        .agg(
            F.count("*").alias("n_days"),
            snap_to_zero(F.covar_pop("a", "b")).alias("covariance"),
            snap_to_zero(correlation("a", "b")).alias("correlation"),
        )
        .filter(F.col("n_days") >= min_days)
    )


def return_quantiles(candles: DataFrame, accuracy: int = 5_000) -> DataFrame:
    """Estimate return quantiles across instruments, per month (``yyyy-mm``) and overall (``all``).

    The relative rank error within each period is at most ``1 / accuracy``.
    """
    quantiles = F.percentile_approx(
        "log_ret", list(RETURN_QUANTILES.values()), accuracy
    )
    return (
        daily_returns(candles)
        .withColumn("period", F.substring(F.col("dt").cast("string"), 1, 7))
        .rollup("period")
        .agg(
            F.count("*").alias("n_returns"),
            *(quantiles[i].alias(name) for i, name in enumerate(RETURN_QUANTILES)),
        )
        .fillna({"period": "all"})
    )


def intraday_seasonality(candles: DataFrame) -> DataFrame:
    """Aggregate volume and absolute returns by instrument, UTC hour and weekday versus weekend."""
    total_volume = F.sum("volume")
    return (
        filter_valid_closes(candles)
        .filter(is_positive("open") & is_finite("volume") & (F.col("volume") >= 0))
        .select("inst_id", "dt", "ts", "open", "close", "volume")
        .distinct()
        .groupBy(
            "inst_id",
            (F.weekday("dt") >= 5).alias("is_weekend"),
            utc_hour("ts").alias("hour_utc"),
        )
        .agg(
            F.count("*").alias("n_bars"),
            F.avg("volume").alias("mean_volume"),
            F.avg(F.abs(log_ratio("close", "open"))).alias("mean_abs_move"),
            total_volume.alias("volume"),
        )
        .withColumn(
            "volume_share",
            F.try_divide(
                "volume", total_volume.over(Window.partitionBy("inst_id", "is_weekend"))
            ),
        )
        .drop("volume")
    )
