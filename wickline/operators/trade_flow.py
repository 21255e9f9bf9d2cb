"""Trade-level metrics. Duplicate trades are counted once throughout."""

from datetime import date

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from wickline import schemas
from wickline.functions.dates import DAY_MS, MINUTE_MS, bucket_start, utc_date
from wickline.operators.bars import TRADE_ORDER, trade_sort_key
from wickline.operators.quality import count_rows_per_day
from wickline.operators.selection import valid_trades
from wickline.operators.sequences import with_row_numbers, apply_trailing_window

# A trade that reaches the collector with a longer delay is too late to be included in its bar.
LATE_THRESHOLD_MS = 10 * MINUTE_MS

COVERAGE_SKETCHES_SCHEMA = schemas.build_schema(
    dt=schemas.DATE,
    n_rows=schemas.LONG,
    trades=schemas.BINARY,
    instruments=schemas.BINARY,
)

# Sketches keep 2**14 hashes: exact up to that many values, then a standard error of 0.8%.
_SKETCH_BITS = 14


def arrival_delay() -> Column:
    """Return the delay in milliseconds between a trade's event time and its first arrival."""
    return F.col("received_ts") - F.col("ts")


def daily_trade_flow(trades: DataFrame) -> DataFrame:
    """Compute VWAP, TWAP and volume by side, per instrument and UTC day.

    TWAP weights each price by the time until the next trade, or until midnight for the day's last.
    """

    def add_time_weighted_price(df: DataFrame, window: WindowSpec) -> DataFrame:
        duration_ms = F.col("ts") - F.lag("ts").over(window)
        return df.withColumn("price_ms", F.lag("price").over(window) * duration_ms)

    def sum_quantity_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("qty")).otherwise(0.0))

    valid = valid_trades(trades).select(
        "inst_id", utc_date("ts").alias("dt"), *TRADE_ORDER, "price", "qty", "side"
    )
    weighted = apply_trailing_window(
        valid, ["inst_id", "dt"], TRADE_ORDER, 1, add_time_weighted_price, distinct=True
    )
    side = F.coalesce("side", F.lit(""))
    midnight = bucket_start(F.max("ts"), DAY_MS) + DAY_MS
    closing_price_ms = F.max_by("price", trade_sort_key(DAY_MS)) * (
        midnight - F.max("ts")
    )
    price_ms = F.coalesce(F.sum("price_ms"), F.lit(0.0)) + closing_price_ms
    return weighted.groupBy("inst_id", "dt").agg(
        F.count("*").alias("n_trades"),
        (F.sum(F.col("price") * F.col("qty")) / F.sum("qty")).alias("vwap"),
        (price_ms / (midnight - F.min("ts"))).alias("twap"),
        sum_quantity_if(side == "buy").alias("buy_qty"),
        sum_quantity_if(side == "sell").alias("sell_qty"),
        sum_quantity_if(~side.isin("buy", "sell")).alias("other_qty"),
    )


def off_market_trades(
    trades: DataFrame, lookback: int = 21, factor: float = 1.5
) -> DataFrame:
    """Return trades whose price deviates from the trailing median by a ratio above ``factor``.

    The median covers the previous ``lookback`` trades. Deviations in either direction count.
    """
    price = F.col("price")
    lag_cols = [f"earlier_{lag}" for lag in range(1, lookback + 1)]

    def add_lagged_prices(df: DataFrame, window: WindowSpec) -> DataFrame:
        lags = {
            name: F.lag("price", lag).over(window)
            for lag, name in enumerate(lag_cols, 1)
        }
        return df.withColumns(lags)

    def is_outlier(low: Column, high: Column) -> Column:
        return (price > factor * low) | (price * factor < high)

    valid = valid_trades(trades).select("trade_id", "inst_id", "ts", "price")
    lagged = apply_trailing_window(
        valid, ["inst_id"], TRADE_ORDER, lookback, add_lagged_prices, distinct=True
    )
    sorted_prices = F.sort_array(F.array(*lag_cols))
    median = (sorted_prices[(lookback - 1) // 2] + sorted_prices[lookback // 2]) / 2
    # Prefilter on the min and max to skip most sorts: a price near both is also near the median.
    return (
        lagged.filter(
            F.col(lag_cols[-1]).isNotNull()
            & is_outlier(F.least(*lag_cols), F.greatest(*lag_cols))
        )
        .select("trade_id", "inst_id", "ts", "price", median.alias("ref_price"))
        .filter(is_outlier(F.col("ref_price"), F.col("ref_price")))
    )


def arrival_delays(
    trades: DataFrame, late_after_ms: int = LATE_THRESHOLD_MS
) -> DataFrame:
    """Compute delay statistics (with exact p95) and duplicate counts per instrument and UTC day."""
    keys = ["inst_id", "dt"]
    delay = F.col("delay")
    arrivals = trades.select(
        "inst_id",
        utc_date("ts").alias("dt"),
        "trade_id",
        arrival_delay().alias("delay"),
        (F.col("received_ts") >= bucket_start("ts", DAY_MS) + DAY_MS).alias("next_day"),
    )
    at_or_above_p95 = 100 * F.col("place") >= 95 * F.col("group_rows")
    delay_stats = (
        with_row_numbers(arrivals, keys, ["delay", "trade_id"])
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_trades"),
            F.count_if(delay < 0).alias("n_early"),
            F.count_if(delay > late_after_ms).alias("n_late"),
            F.count_if("next_day").alias("n_next_day"),
            F.min(F.when(at_or_above_p95, delay)).alias("p95_delay_ms"),
            F.max(delay).alias("max_delay_ms"),
        )
    )
    return delay_stats.join(count_rows_per_day(arrivals, "inst_id"), keys).select(
        *keys,
        "n_trades",
        (F.col("n_rows") - F.col("n_trades")).alias("n_repeats"),
        "n_early",
        "n_late",
        "n_next_day",
        "p95_delay_ms",
        "max_delay_ms",
    )


def trade_size_quantiles(trades: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate the median, p90 and p99 trade size for each instrument.

    The rank error is at most ``1 / accuracy`` of the instrument's trade count.
    """
    quantiles = F.percentile_approx("qty", [0.5, 0.9, 0.99], accuracy)
    return (
        valid_trades(trades)
        .select("inst_id", "trade_id", "qty")
        .distinct()
        .groupBy("inst_id")
        .agg(
            F.count("*").alias("n_trades"),
            *(quantiles[i].alias(name) for i, name in enumerate(("p50", "p90", "p99"))),
            F.max("qty").alias("max_qty"),
        )
    )


def build_coverage_sketches(trades: DataFrame) -> DataFrame:
    """Compute the row count and Theta sketches of trade ids and instruments per UTC day.

    Theta sketches keep the smallest hashes, so duplicates and row order do not affect estimates.
    """
    return trades.groupBy(utc_date("ts").alias("dt")).agg(
        F.count("*").alias("n_rows"),
        F.theta_sketch_agg("trade_id", _SKETCH_BITS).alias("trades"),
        F.theta_sketch_agg(F.xxhash64("inst_id"), _SKETCH_BITS).alias("instruments"),
    )


def daily_coverage(sketches: DataFrame) -> DataFrame:
    """Estimate distinct trades and instruments per day, and instruments per trailing week."""
    weekly = (
        sketches.withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy(F.date_add("dt", "ahead").alias("dt"))
        .agg(_estimate_union("instruments").alias("approx_instruments_7d"))
    )
    daily = sketches.groupBy("dt").agg(
        F.sum("n_rows").alias("n_rows"),
        _estimate_union("trades").alias("approx_trades"),
        _estimate_union("instruments").alias("approx_instruments"),
    )
    return daily.join(weekly, "dt")


def coverage_between(sketches: DataFrame, start: date, end: date) -> DataFrame:
    """Estimate distinct trades and instruments in an inclusive date range from stored sketches."""
    return sketches.filter(F.col("dt").between(start, end)).agg(
        F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"),
        _estimate_union("trades").alias("approx_trades"),
        _estimate_union("instruments").alias("approx_instruments"),
    )


def _estimate_union(column: str) -> Column:
    return F.theta_sketch_estimate(F.theta_union_agg(column, _SKETCH_BITS))
