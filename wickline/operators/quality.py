"""Data quality reports on the size, coverage and validity of the stored tables."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wickline import defaults, schemas
from wickline.functions.dates import DAY_MS, bucket_start, width_ms
from wickline.functions.numeric import is_finite, is_positive
from wickline.operators.returns import instrument_window, daily_closes, daily_returns
from wickline.operators.selection import of_series, filter_finite_values
from wickline.operators.sequences import apply_trailing_window
from wickline.support.skew import deduplicate_with_counts

# Scales a median absolute deviation to the standard deviation of a normal distribution.
MAD_TO_SIGMA = 1.4826


def missing_count(column: str) -> Column:
    """Build an aggregate that counts nulls in a column. Empty input yields null, not 0."""
    return F.sum(F.col(column).isNull().cast("long"))


def quality_report(
    gold: DataFrame, column: str = "macro_value", by: Sequence[str] = ()
) -> DataFrame:
    """Report row count, date range and nulls in ``column``, overall or per group in ``by``."""
    return gold.groupBy(*by).agg(
        F.count("*").alias("n_rows"),
        F.min("dt").alias("min_dt"),
        F.max("dt").alias("max_dt"),
        missing_count(column).alias("n_missing"),
    )


def count_rows_per_day(df: DataFrame, key: str) -> DataFrame:
    """Count rows per key and day."""
    return df.groupBy(key, "dt").agg(F.count("*").alias("n_rows"))


def partition_counts(df: DataFrame, key: str) -> DataFrame:
    """Count total and duplicate rows per key and day."""
    return (
        deduplicate_with_counts(df, "copies")
        .groupBy(key, "dt")
        .agg(
            F.sum("copies").alias("n_rows"),
            F.sum(F.col("copies") - 1).alias("n_repeats"),
        )
    )


def instrument_quality(
    candles: DataFrame, observations: DataFrame, series: str = defaults.VOLATILITY_INDEX
) -> DataFrame:
    """Report each instrument's daily candle coverage and the number of days with each issue."""
    daily_stats = candles.groupBy("inst_id", "dt").agg(
        F.count("*").alias("n_rows"),
        F.bool_or(~is_positive("close")).alias("bad_close"),
        F.bool_or(F.col("confirm") == 0).alias("unconfirmed"),
    )
    macro_dates = (
        of_series(observations, [series])
        .filter(F.col("value").isNotNull())
        .select("dt", F.lit(True).alias("has_macro"))
        .distinct()
    )
    min_dt, max_dt = F.min("dt"), F.max("dt")
    # Safe to broadcast: one row per date.
    summary = (
        daily_stats.join(F.broadcast(macro_dates), "dt", "left")
        .groupBy("inst_id")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("*").alias("n_days"),
            min_dt.alias("min_dt"),
            max_dt.alias("max_dt"),
            (F.datediff(max_dt, min_dt) + 1 - F.count("*")).alias("n_gap_days"),
            F.count_if("bad_close").alias("n_bad_close"),
            F.count_if("unconfirmed").alias("n_unconfirmed"),
            F.count_if(F.col("has_macro").isNull()).alias("n_missing_macro"),
        )
    )
    return summary.withColumn(
        "days_behind", F.datediff(_latest_date(candles), "max_dt")
    )


def first_violated_rule() -> Column:
    """Return the first price or volume validation rule that a candle violates, or null."""
    min_price = F.least(*schemas.PRICE_COLUMNS)
    max_price = F.greatest(*schemas.PRICE_COLUMNS)
    volumes_valid = _all_of(
        is_finite(name) & (F.col(name) >= 0) for name in schemas.VOLUME_COLUMNS
    )
    return (
        F.when(~_all_of(map(is_finite, schemas.PRICE_COLUMNS)), "missing_price")
        .when(min_price <= 0, "nonpositive_price")
        .when((F.col("high") < max_price) | (F.col("low") > min_price), "bad_range")
        .when(~volumes_valid, "bad_volume")
    )


def validate_candles(candles: DataFrame) -> DataFrame:
    """Deduplicate daily candles, adding ``n_copies`` and the first violated rule, or ``ok``."""
    is_open = F.col("confirm").eqNullSafe(0)
    latest_dates = candles.groupBy("inst_id").agg(F.max("dt").alias("last_dt"))
    # Only the few open bars need their instrument's latest date, so closed bars skip the join.
    closed_bars = deduplicate_with_counts(candles.filter(~is_open), "n_copies")
    open_bars = deduplicate_with_counts(candles.filter(is_open), "n_copies").join(
        latest_dates, "inst_id"
    )
    status = (
        first_violated_rule()
        .when(F.col("dt") < F.col("last_dt"), "never_confirmed")
        .otherwise("ok")
    )
    return (
        closed_bars.unionByName(open_bars, allowMissingColumns=True)
        .withColumn("verdict", status)
        .drop("last_dt")
    )


def candle_gaps(candles: DataFrame, bar: str) -> DataFrame:
    """Find gaps between existing bars, as inclusive ranges of missing bar start times."""
    bar_ms = width_ms(bar)
    bucket = F.col("slot")
    prev_bucket = F.col("previous")

    def add_prev_bucket(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn("previous", F.lag("slot").over(window))

    buckets = candles.select("inst_id", bucket_start("ts", bar_ms).alias("slot"))
    return (
        apply_trailing_window(
            buckets, ["inst_id"], ["slot"], 1, add_prev_bucket, distinct=True
        )
        .filter(bucket - prev_bucket > bar_ms)
        .select(
            "inst_id",
            (prev_bucket + bar_ms).alias("from_ts"),
            (bucket - bar_ms).alias("to_ts"),
            ((bucket - prev_bucket) / bar_ms - 1).cast("long").alias("n_missing"),
        )
    )


def fill_calendar(candles: DataFrame) -> DataFrame:
    """Add rows for each instrument's missing dates, forward-filling the last valid close."""
    fill_end = F.coalesce(F.date_sub(F.lead("dt").over(instrument_window()), 1), "dt")
    is_filled = F.col("dt") > F.col("source_dt")
    return (
        daily_closes(candles, "volume")
        .withColumns(
            {"source_dt": F.col("dt"), "n_days": F.datediff(fill_end, "dt") + 1}
        )
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("n_days") - 1)))
        .withColumn("dt", F.date_add("source_dt", "age"))
        .select(
            "inst_id",
            "dt",
            "close",
            F.when(is_filled, 0.0).otherwise(F.col("volume")).alias("volume"),
            "source_dt",
            is_filled.alias("is_filled"),
        )
    )


def flat_price_runs(candles: DataFrame, min_bars: int = 3) -> DataFrame:
    """Find runs of identical daily closes, which suggest a trading halt or a stale feed."""
    is_run_start = ~F.col("close").eqNullSafe(F.lag("close").over(instrument_window()))
    return (
        daily_closes(candles, "volume")
        .withColumn(
            "start_dt",
            F.max(F.when(is_run_start, F.col("dt"))).over(instrument_window()),
        )
        .groupBy("inst_id", "start_dt")
        .agg(
            F.max("dt").alias("end_dt"),
            F.count("*").alias("n_bars"),
            F.max("close").alias("close"),
            F.count_if(F.col("volume") == 0).alias("n_idle"),
        )
        .filter(F.col("n_bars") >= min_bars)
    )


def reconcile_daily_candles(
    daily: DataFrame,
    intraday: DataFrame,
    bar: str = defaults.INTRADAY_BAR,
    volume_tolerance: float = 1e-6,
) -> DataFrame:
    """Aggregate intraday candles by day and reconcile them against the daily candles."""
    ohlcv_columns = (*schemas.PRICE_COLUMNS, "volume")
    all_finite = _all_of(map(is_finite, ohlcv_columns))
    intraday_rollup = (
        intraday.select("inst_id", "dt", "ts", *ohlcv_columns)
        .distinct()
        .groupBy("inst_id", "dt")
        .agg(
            F.count("*").alias("n_bars"),
            F.bool_and(all_finite).alias("bars_usable"),
            F.struct(
                F.min_by("open", "ts").alias("open"),
                F.max("high").alias("high"),
                F.min("low").alias("low"),
                F.max_by("close", "ts").alias("close"),
            ).alias("rolled_prices"),
            F.sum("volume").alias("rolled_volume"),
        )
    )
    daily_bars = (
        daily.filter(F.col("dt") >= intraday.agg(F.min("dt")).scalar())
        .select("inst_id", "dt", *ohlcv_columns)
        .dropDuplicates(["inst_id", "dt"])
        .withColumn("day_usable", all_finite)
    )
    volume_diff = F.abs(F.col("rolled_volume") - F.col("volume"))
    status = (
        F.when(F.col("day_usable").isNull(), "no_daily")
        .when(F.col("n_bars") < DAY_MS // width_ms(bar), "incomplete")
        .when(~(F.col("bars_usable") & F.col("day_usable")), "unusable")
        .when(
            F.col("rolled_prices") != F.struct(*schemas.PRICE_COLUMNS), "price_mismatch"
        )
        .when(volume_diff > volume_tolerance * F.abs("volume"), "volume_mismatch")
        .otherwise("match")
    )
    return intraday_rollup.join(daily_bars, ["inst_id", "dt"], "left").select(
        "inst_id", "dt", "n_bars", status.alias("status")
    )


def series_freshness(
    observations: DataFrame, missed_releases: int = 3, grace_days: int = 7
) -> DataFrame:
    """Report each series' staleness relative to its most common interval between observations."""
    gap_days = F.datediff(
        "dt", F.lag("dt").over(Window.partitionBy("series_id").orderBy("dt"))
    )
    return (
        filter_finite_values(observations)
        .select("series_id", "dt")
        .distinct()
        .withColumn("gap", gap_days)
        .groupBy("series_id")
        .agg(
            F.count("*").alias("n_dates"),
            F.max("dt").alias("last_dt"),
            F.mode("gap", deterministic=True).alias("usual_gap"),
            F.max("gap").alias("longest_gap"),
        )
        .withColumn("age_days", F.datediff(_latest_date(observations), "last_dt"))
        .withColumn(
            "is_stale",
            F.col("age_days") > missed_releases * F.col("usual_gap") + grace_days,
        )
    )


def return_outliers(
    candles: DataFrame, threshold: float = 6.0, min_returns: int = 30
) -> DataFrame:
    """Detect outlier returns per instrument using a robust z-score (median and scaled MAD)."""
    window = Window.partitionBy("inst_id")
    return (
        daily_returns(candles)
        .withColumns(
            {
                "n_returns": F.count("*").over(window),
                "distance": F.col("log_ret") - F.median("log_ret").over(window),
            }
        )
        .withColumn("spread", MAD_TO_SIGMA * F.median(F.abs("distance")).over(window))
        .withColumn("score", F.try_divide("distance", "spread"))
        .filter((F.col("n_returns") >= min_returns) & (F.abs("score") > threshold))
        .select("inst_id", "dt", "close", "log_ret", "score")
    )


def _all_of(conditions) -> Column:
    return reduce(and_, conditions)


def _latest_date(df: DataFrame) -> Column:
    return df.agg(F.max("dt")).scalar()
