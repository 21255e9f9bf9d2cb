"""Instrument exposures to the benchmark and to macro series."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline import defaults
from wickline.functions.dates import month_start
from wickline.functions.numeric import correlation, pearson, snap_to_zero
from wickline.operators.macro import forward_fill_series, daily_changes
from wickline.operators.moments import with_rolling_covariances
from wickline.operators.returns import (
    instrument_window,
    daily_returns,
    monthly_returns,
    lag_by_months,
    get_instrument_returns,
)
from wickline.operators.selection import filter_instruments, filter_finite_values

# Volatility index levels that separate the calm, normal and stressed regimes.
CALM_THRESHOLD = 15.0
STRESSED_THRESHOLD = 25.0
MACRO_REGIMES = ["calm", "normal", "stressed", "unknown"]

# Two regressors are treated as collinear if their squared correlation is this close to 1.
_COLLINEARITY_TOLERANCE = 1e-12


def classify_macro_regime(level: Column) -> Column:
    """Classify a volatility index level as ``calm``, ``normal``, ``stressed`` or ``unknown``."""
    return (
        F.when(level < CALM_THRESHOLD, "calm")
        .when(level < STRESSED_THRESHOLD, "normal")
        .when(level.isNotNull(), "stressed")
        .otherwise("unknown")
    )


def rolling_macro_correlation(
    candles: DataFrame,
    observations: DataFrame,
    series: str = defaults.VOLATILITY_INDEX,
    rows: int = 60,
) -> DataFrame:
    """Correlate returns with same-day macro changes over the last ``rows`` matched dates."""
    pairs = {
        "joint": ("log_ret", "macro_change"),
        "own": ("log_ret", "log_ret"),
        "macro": ("macro_change", "macro_change"),
    }
    joined = daily_returns(candles).join(daily_changes(observations, series), "dt")
    return with_rolling_covariances(joined, instrument_window(), rows, pairs).select(
        "inst_id",
        "dt",
        "log_ret",
        "macro_change",
        snap_to_zero(pearson(*map(F.col, pairs))).alias("correlation"),
    )


def rolling_beta(
    candles: DataFrame, benchmark: str = defaults.BENCHMARK, rows: int = 60
) -> DataFrame:
    """Compute benchmark beta and tracking error over the last ``rows`` shared return dates."""
    pairs = {
        "joint": ("log_ret", "market"),
        "base": ("market", "market"),
        "apart": ("gap", "gap"),
    }
    joined = (
        daily_returns(candles)
        .join(get_instrument_returns(candles, benchmark, "market"), "dt")
        .withColumn("gap", F.col("log_ret") - F.col("market"))
        .withColumn("place", F.row_number().over(instrument_window()))
    )
    return (
        with_rolling_covariances(joined, instrument_window(), rows, pairs)
        .filter(F.col("place") >= rows)
        .select(
            "inst_id",
            "dt",
            snap_to_zero(F.try_divide("joint", "base")).alias("beta"),
            snap_to_zero(F.sqrt("apart")).alias("tracking_error"),
        )
    )


def returns_by_regime(
    candles: DataFrame, observations: DataFrame, series: str = defaults.VOLATILITY_INDEX
) -> DataFrame:
    """Aggregate return statistics by instrument and macro regime as of the previous day."""
    levels = forward_fill_series(candles, observations, {"level": series}, delay_days=1)
    return (
        daily_returns(candles)
        .join(levels, "dt", "left")
        .groupBy("inst_id", classify_macro_regime(F.col("level")).alias("regime"))
        .agg(
            F.count("*").alias("n_returns"),
            snap_to_zero(F.avg("log_ret")).alias("mean_ret"),
            snap_to_zero(F.stddev_pop("log_ret")).alias("vol"),
            snap_to_zero(F.min("log_ret")).alias("worst_ret"),
            F.count_if(F.col("log_ret") < 0).alias("n_down"),
        )
    )


def shock_event_study(
    candles: DataFrame,
    observations: DataFrame,
    series: str = defaults.VOLATILITY_INDEX,
    shock_threshold: float = 0.15,
    days_before: int = 5,
    days_after: int = 10,
) -> DataFrame:
    """Compute mean returns by calendar-day offset from each macro shock.

    A shock is a date on which the series' log change exceeds ``shock_threshold``.
    """
    event_days = (
        daily_changes(observations, series)
        .filter(F.col("macro_change") > shock_threshold)
        .withColumn(
            "offset_days", F.explode(F.sequence(F.lit(-days_before), F.lit(days_after)))
        )
        .withColumn("dt", F.date_add("dt", "offset_days"))
    )
    cumulative_window = Window.partitionBy("inst_id").orderBy("offset_days")
    # Safe to broadcast: at most one row per date and offset.
    return (
        daily_returns(candles)
        .join(F.broadcast(event_days), "dt")
        .groupBy("inst_id", "offset_days")
        .agg(F.count("*").alias("n_events"), F.avg("log_ret").alias("mean_ret"))
        .withColumn("cum_ret", F.sum("mean_ret").over(cumulative_window))
        .withColumns({name: snap_to_zero(name) for name in ("mean_ret", "cum_ret")})
    )


def screen_leading_indicators(
    candles: DataFrame,
    observations: DataFrame,
    benchmark: str = defaults.BENCHMARK,
    max_lead_months: int = 3,
    min_pairs: int = 6,
    min_range: float = 1e-9,
) -> DataFrame:
    """Correlate each series' monthly change with the benchmark's return at each monthly lead."""
    forward_returns = (
        monthly_returns(filter_instruments(candles, [benchmark]))
        .filter(F.col("log_ret").isNotNull())
        .withColumn(
            "lead_months", F.explode(F.sequence(F.lit(0), F.lit(max_lead_months)))
        )
        .withColumn("month", F.add_months("month", -F.col("lead_months")))
    )
    change = F.col("last_value") - lag_by_months("series_id", "last_value", 1)
    both_vary = (
        F.least(*(F.max(name) - F.min(name) for name in ("change", "log_ret")))
        >= min_range
    )
    # Safe to broadcast: one row per month and lead.
    return (
        filter_finite_values(observations)
        .groupBy("series_id", month_start("dt").alias("month"))
        .agg(F.max_by("value", "dt").alias("last_value"))
        .withColumn("change", change)
        .filter(F.col("change").isNotNull())
        .join(F.broadcast(forward_returns), "month")
        .groupBy("series_id", "lead_months")
        .agg(
            F.count("*").alias("n_pairs"),
            F.when(both_vary, snap_to_zero(correlation("change", "log_ret"))).alias(
                "correlation"
            ),
        )
        .filter(F.col("n_pairs") >= min_pairs)
    )


def factor_exposures(
    candles: DataFrame,
    observations: DataFrame,
    benchmark: str = defaults.BENCHMARK,
    series: str = defaults.VOLATILITY_INDEX,
    min_days: int = 30,
) -> DataFrame:
    """Fit an OLS regression of each instrument's returns on benchmark returns and macro changes.

    The two normal equations are solved in closed form from covariances computed in a single pass.
    """
    moments = (
        daily_returns(candles.filter(F.col("inst_id") != benchmark))
        .join(get_instrument_returns(candles, benchmark, "market"), "dt")
        .join(daily_changes(observations, series), "dt")
        .groupBy("inst_id")
        .agg(
            F.count("*").alias("n_days"),
            *(
                F.avg(name).alias(f"mean_{name}")
                for name in ("log_ret", "market", "macro_change")
            ),
            F.var_pop("log_ret").alias("var_own"),
            F.var_pop("market").alias("var_market"),
            F.var_pop("macro_change").alias("var_macro"),
            F.covar_pop("market", "macro_change").alias("between"),
            F.covar_pop("log_ret", "market").alias("with_market"),
            F.covar_pop("log_ret", "macro_change").alias("with_macro"),
        )
        .filter(F.col("n_days") >= min_days)
    )
    var_market, var_macro, cov_factors, cov_market, cov_macro = map(
        F.col, ("var_market", "var_macro", "between", "with_market", "with_macro")
    )
    var_product = var_market * var_macro
    determinant = var_product - cov_factors * cov_factors
    determinant = F.when(
        determinant > _COLLINEARITY_TOLERANCE * var_product, determinant
    )
    fitted = moments.withColumns(
        {
            "beta_market": (cov_market * var_macro - cov_macro * cov_factors)
            / determinant,
            "beta_macro": (cov_macro * var_market - cov_market * cov_factors)
            / determinant,
        }
    )
    beta_market = F.col("beta_market")
    beta_macro = F.col("beta_macro")
    results = {
        "alpha": F.col("mean_log_ret")
        - beta_market * F.col("mean_market")
        - beta_macro * F.col("mean_macro_change"),
        "beta_market": beta_market,
        "beta_macro": beta_macro,
        "r2": F.try_divide(
            beta_market * cov_market + beta_macro * cov_macro, "var_own"
        ),
    }
    return fitted.select(
        "inst_id",
        "n_days",
        *(snap_to_zero(value).alias(name) for name, value in results.items()),
    )
