"""Macro series transformations and alignment with market dates.

As-of lookups are resolved once per calendar day on the macro side. The result has one row per date
and is broadcast, so the join never shuffles the market data.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline import defaults
from wickline.functions.dates import date_literal, month_start
from wickline.functions.numeric import is_finite, is_positive, log_ratio, snap_to_zero
from wickline.functions.parsing import parse_date
from wickline.operators.returns import lag_by_months
from wickline.operators.selection import of_series, filter_finite_values


def daily_changes(observations: DataFrame, series: str) -> DataFrame:
    """Compute ``macro_change``, the log change between consecutive positive values of a series.

    Each change takes the later ``dt``. The result has one row per date and a broadcast hint.
    """
    values = of_series(observations, [series]).filter(is_positive("value"))
    prev_value = F.lag("value").over(Window.partitionBy("series_id").orderBy("dt"))
    return F.broadcast(
        values.select("series_id", "dt", "value")
        .distinct()
        .select("dt", log_ratio("value", prev_value).alias("macro_change"))
        .filter(F.col("macro_change").isNotNull())
    )


def forward_fill_series(
    dates: DataFrame,
    observations: DataFrame,
    series: Mapping[str, str],
    delay_days: int = 0,
) -> DataFrame:
    """Forward-fill each series' finite values to every ``dt`` in ``dates``, with no age limit.

    ``series`` maps output column names to series IDs; ``<name>_dt`` is the date of the value used.
    A value becomes available ``delay_days`` after its date. The result has one row per date and a
    broadcast hint.
    """
    series_ids = list(dict.fromkeys(series.values()))
    values = (
        filter_finite_values(of_series(observations, series_ids))
        .groupBy("series_id", F.col("dt").alias("value_dt"))
        .agg(F.max("value").alias("value"))
        .withColumn("dt", F.date_add("value_dt", delay_days))
    )
    lookups = (
        dates.select("dt")
        .distinct()
        .withColumn("series_id", F.explode(F.lit(series_ids)))
    )
    fill_window = Window.partitionBy("series_id").orderBy("dt")
    filled = values.unionByName(lookups, allowMissingColumns=True).select(
        "series_id",
        "dt",
        F.last("value", ignorenulls=True).over(fill_window).alias("value"),
        F.max("value_dt").over(fill_window).alias("value_dt"),
        F.col("value").isNull().alias("is_asked"),
    )
    pivot_columns = (
        F.max(F.when(F.col("series_id") == series_id, F.col(source))).alias(
            name + suffix
        )
        for name, series_id in series.items()
        for source, suffix in (("value", ""), ("value_dt", "_dt"))
    )
    return F.broadcast(filled.filter("is_asked").groupBy("dt").agg(*pivot_columns))


def closes_with_filled_macro(
    candles: DataFrame, observations: DataFrame, series: Mapping[str, str] | None = None
) -> DataFrame:
    """Join daily closes to each series' forward-filled value and its ``<name>_age_days``."""
    series = defaults.HEADLINE_SERIES if series is None else series
    closes = candles.select("inst_id", "dt", "close").distinct()
    return closes.join(
        forward_fill_series(candles, observations, series), "dt", "left"
    ).select(
        "inst_id",
        "dt",
        "close",
        *series,
        *(F.datediff("dt", f"{name}_dt").alias(f"{name}_age_days") for name in series),
    )


def monthly_levels(observations: DataFrame) -> DataFrame:
    """Aggregate each series' finite values to a count, mean and last value per calendar month."""
    return (
        filter_finite_values(observations)
        .select("series_id", "dt", "value")
        .distinct()
        .groupBy("series_id", month_start("dt").alias("month"))
        .agg(
            F.count("*").alias("n_values"),
            F.avg("value").alias("mean_value"),
            F.max_by("value", "dt").alias("last_value"),
        )
    )


def monthly_changes(observations: DataFrame) -> DataFrame:
    """Return monthly levels with month-over-month change and year-over-year growth."""
    level = F.col("last_value")
    year_ago = lag_by_months("series_id", "last_value", 12)
    return monthly_levels(observations).withColumns(
        {
            "mean_value": snap_to_zero("mean_value"),
            "change_1m": snap_to_zero(
                level - lag_by_months("series_id", "last_value", 1)
            ),
            "growth_12m": snap_to_zero(level / F.when(year_ago > 0, year_ago) - 1),
        }
    )


def published_versions(vintages: DataFrame) -> DataFrame:
    """Add ``published_on`` and drop vintages without a valid publication date."""
    parsed = vintages.withColumn("published_on", parse_date("realtime_start"))
    return parsed.filter(F.col("published_on").isNotNull())


def snapshot_as_of(vintages: DataFrame, as_of: date) -> DataFrame:
    """Return the finite values current on ``as_of``, flagging those that were revised later."""
    published_on = F.col("published_on")
    is_current = (published_on <= as_of) & F.coalesce(
        parse_date("realtime_end") >= as_of, F.lit(True)
    )
    current_since = F.when(is_current, published_on)
    is_later = published_on > as_of
    later_value = F.when(is_later, F.col("value"))
    value = F.max_by("value", current_since)
    # A value was revised if and only if a later value is null or the later min or max differs.
    is_revised = (
        F.bool_or(is_later & F.col("value").isNull())
        | (F.min(later_value) != value)
        | (F.max(later_value) != value)
    )
    return filter_finite_values(
        published_versions(vintages)
        .groupBy("series_id", "dt")
        .agg(
            value.alias("value"),
            F.max(current_since).alias("published_on"),
            F.coalesce(is_revised, F.lit(False)).alias("revised_later"),
        )
    )


def summarise_revisions(vintages: DataFrame) -> DataFrame:
    """Return the first and last finite values per series and date, with the first release date."""
    return (
        published_versions(filter_finite_values(vintages))
        .groupBy("series_id", "dt")
        .agg(
            F.min("published_on").alias("released_on"),
            F.min_by("value", "published_on").alias("first_value"),
            F.max_by("value", "published_on").alias("last_value"),
        )
    )


def revision_sizes(vintages: DataFrame) -> DataFrame:
    """Summarise publication lag and absolute revision size per series."""
    abs_revision = F.abs(F.col("last_value") - F.col("first_value"))
    return (
        summarise_revisions(vintages)
        .groupBy("series_id")
        .agg(
            F.count("*").alias("n_dates"),
            F.count_if(abs_revision != 0).alias("n_revised"),
            F.avg(abs_revision).alias("mean_abs_revision"),
            F.max(abs_revision).alias("max_abs_revision"),
            F.avg(F.datediff("released_on", "dt")).alias("mean_lag_days"),
        )
    )


def get_latest_known_values(
    vintages: DataFrame, start_date: Column, end_date: Column
) -> DataFrame:
    """For each series and ``dt`` in a range, return the latest value published before that day.

    A finite version is valid from the day after its publication until the next version of the same
    observation. It is also superseded once a later observation has a value that is never withdrawn.
    Ending its validity interval there keeps the exploded data near one row per series and day.
    """
    published_on = F.col("published_on")
    date_window = Window.partitionBy("series_id", "macro_dt")
    later_dates_window = (
        Window.partitionBy("series_id")
        .orderBy(F.unix_date("macro_dt").desc())
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    withdrawn_until = F.when(
        ~is_finite("value"), F.coalesce("replaced_on", date_literal(date.max))
    )
    available_since = F.coalesce(
        F.max(withdrawn_until).over(date_window), F.min(published_on).over(date_window)
    )
    # Each series' partition is bounded at one version per observation date and publication date.
    versions = (
        published_versions(vintages)
        .select("series_id", F.col("dt").alias("macro_dt"), "published_on", "value")
        .distinct()
        .repartition("series_id")
        .withColumn(
            "replaced_on", F.lead(published_on).over(date_window.orderBy(published_on))
        )
        .withColumn("settled_on", available_since)
        .withColumn("overtaken_on", F.min("settled_on").over(later_dates_window))
    )
    valid_to = F.least("replaced_on", "overtaken_on", end_date)
    candidates = (
        filter_finite_values(versions)
        .withColumn("from_day", F.greatest(F.date_add(published_on, 1), start_date))
        .withColumn("n_more", F.datediff(valid_to, "from_day"))
        .filter(F.col("n_more") >= 0)
        .withColumn("ahead", F.explode(F.sequence(F.lit(0), "n_more")))
    )
    return candidates.groupBy(
        "series_id", F.date_add("from_day", "ahead").alias("dt")
    ).agg(
        F.max("macro_dt").alias("macro_dt"),
        F.max_by("value", "macro_dt").alias("macro_value"),
        F.max_by("published_on", "macro_dt").alias("published_on"),
    )


def closes_point_in_time(
    candles: DataFrame, vintages: DataFrame, series: Sequence[str]
) -> DataFrame:
    """Join each daily close to the latest macro values published before that day.

    The result has one row per close and series, with nulls where no value was available.
    """
    as_of_values = get_latest_known_values(
        of_series(vintages, series),
        candles.agg(F.min("dt")).scalar(),
        candles.agg(F.max("dt")).scalar(),
    )
    # Safe to broadcast: one row per requested series and date.
    return (
        candles.select("inst_id", "dt", "close")
        .distinct()
        .withColumn("series_id", F.explode(F.lit(list(series))))
        .join(F.broadcast(as_of_values), ["series_id", "dt"], "left")
        .select(
            "inst_id",
            "dt",
            "series_id",
            "close",
            "macro_dt",
            "macro_value",
            "published_on",
        )
    )
