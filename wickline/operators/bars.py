"""OHLCV bars aggregated from trades or resampled from finer bars.

Time bars cover epoch-aligned, half-open intervals ``[start, end)`` and are labelled with their
start timestamp. Empty intervals produce no bar.
"""

import math
from collections.abc import Mapping, Sequence
from decimal import Decimal
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline import defaults, schemas
from wickline.functions.dates import bucket_start, utc_date, width_ms
from wickline.functions.numeric import finite_or_null, is_finite
from wickline.operators.selection import valid_trades
from wickline.operators.sequences import with_row_numbers
from wickline.support.skew import split_skewed_groups

TRADE_ORDER = ("ts", "trade_id")


def trade_sort_key(width: int) -> Column:
    """Return a numeric key ordering trades by time, then id, within a bucket of ``width`` ms.

    Unlike a struct, the key is fixed-width, so Spark can use hash aggregation and avoid a sort.
    """
    elapsed = F.pmod("ts", F.lit(width)).cast("decimal(16, 0)")
    return elapsed * F.lit(Decimal(2**64)) + F.col("trade_id")


def build_time_bars(trades: DataFrame, width: int) -> DataFrame:
    """Aggregate valid, deduplicated trades into bars of ``width`` milliseconds."""
    deduplicated = (
        valid_trades(trades).select("inst_id", *TRADE_ORDER, "price", "qty").distinct()
    )
    sort_key = trade_sort_key(width)
    return (
        deduplicated.groupBy("inst_id", bucket_start("ts", width).alias("start"))
        .agg(
            F.min_by("price", sort_key).alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max_by("price", sort_key).alias("close"),
            F.sum("qty").alias("volume"),
            F.sum(F.col("price") * F.col("qty")).alias("vol_ccy_quote"),
            F.count("*").alias("n_trades"),
        )
        .withColumnRenamed("start", "ts")
    )


def bars_from_trades(
    trades: DataFrame,
    widths: Sequence[str] = (defaults.DAILY_BAR,),
    as_of: int | None = None,
) -> DataFrame:
    """Build bars for each width in ``widths``, identified by the ``bar`` column.

    ``confirm`` is 0 if a bar ends after ``as_of``, which defaults to the latest trade timestamp.
    Trades are aggregated only once, at the greatest common divisor of the widths.
    """
    base_bars = build_time_bars(trades, math.gcd(*map(width_ms, widths)))
    if len(widths) == 1:
        bars = _explode_widths(base_bars, widths)
    else:
        aggregations = {
            name: F.sum(name) for name in ("volume", "vol_ccy_quote", "n_trades")
        }
        bars = _resample_bars(base_bars, widths, aggregations)
    cutoff_ts = trades.agg(F.max("ts")).scalar() if as_of is None else F.lit(as_of)
    return bars.select(
        "bar",
        "inst_id",
        "ts",
        utc_date("ts").alias("dt"),
        *schemas.PRICE_COLUMNS,
        "volume",
        "vol_ccy_quote",
        "n_trades",
        (F.col("ts") + F.col("width") <= cutoff_ts).cast("int").alias("confirm"),
    )


def roll_up(
    candles: DataFrame,
    widths: Sequence[str],
    source_width: str = defaults.INTRADAY_BAR,
    as_of: int | None = None,
) -> DataFrame:
    """Resample deduplicated candles with finite OHLC prices to coarser widths.

    ``confirm`` is 0 if a bar contains an unconfirmed source bar or ends after ``as_of``, which
    defaults to the end of the latest source bar.
    """
    source_ms = width_ms(source_width)
    for bar in widths:
        if width_ms(bar) % source_ms:
            raise ValueError(f"{bar} bars cannot be made of whole {source_width} bars")
    valid_candles = candles.filter(reduce(and_, map(is_finite, schemas.PRICE_COLUMNS)))
    aggregations = {
        name: F.sum(finite_or_null(name)) for name in schemas.VOLUME_COLUMNS
    }
    aggregations |= {
        "n_bars": F.count("*"),
        "all_closed": F.bool_and(F.col("confirm") != 0),
    }
    bars = _resample_bars(
        valid_candles.select(*schemas.CANDLES.names).drop("dt").distinct(),
        widths,
        aggregations,
    )
    cutoff_ts = (
        candles.agg(F.max("ts") + source_ms).scalar() if as_of is None else F.lit(as_of)
    )
    is_closed = F.col("all_closed") & (F.col("ts") + F.col("width") <= cutoff_ts)
    return bars.withColumns(
        {"confirm": is_closed.cast("int"), "dt": utc_date("ts")}
    ).select("bar", *schemas.CANDLES.names, "n_bars")


def trade_count_bars(trades: DataFrame, trades_per_bar: int = 100) -> DataFrame:
    """Aggregate valid trades into tick bars numbered from 1. The last bar may be partial."""
    filtered_trades = valid_trades(trades).select(
        "inst_id", *TRADE_ORDER, "price", "qty"
    )
    bar_no = F.floor((F.col("place") - 1) / trades_per_bar) + 1
    return (
        with_row_numbers(filtered_trades, ["inst_id"], TRADE_ORDER)
        .groupBy("inst_id", bar_no.alias("bar_no"))
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.min_by("price", "place").alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max_by("price", "place").alias("close"),
            F.sum("qty").alias("volume"),
            F.count("*").alias("n_trades"),
        )
    )


def latest_bars(candles: DataFrame, count: int = defaults.LATEST_BARS) -> DataFrame:
    """Return the latest ``count`` distinct candles per instrument; ``recency`` 1 is the latest.

    Spark also applies the rank limit before the shuffle, which avoids shuffling older bars.
    Duplicates share a rank and would all pass the limit, so hot keys are deduplicated first.
    """
    if split := split_skewed_groups(candles, ["inst_id"]):
        candles = split.ordinary.unionByName(split.hot.distinct())
    recency_window = Window.partitionBy("inst_id").orderBy(F.desc("ts"))
    return (
        candles.select(F.dense_rank().over(recency_window).alias("recency"), "*")
        .filter(F.col("recency") <= count)
        .distinct()
    )


def _explode_widths(bars: DataFrame, widths: Sequence[str]) -> DataFrame:
    """Replicate each row per width, adding its label (``bar``) and duration in ms (``width``)."""
    width_structs = (
        F.struct(
            F.lit(bar).alias("bar"), F.lit(width_ms(bar)).cast("long").alias("width")
        )
        for bar in widths
    )
    return bars.select("*", F.inline(F.array(*width_structs)))


def _resample_bars(
    bars: DataFrame, widths: Sequence[str], aggregations: Mapping[str, Column]
) -> DataFrame:
    return (
        _explode_widths(bars, widths)
        .groupBy(
            "bar", "width", "inst_id", bucket_start("ts", F.col("width")).alias("start")
        )
        .agg(
            F.min_by("open", "ts").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", "ts").alias("close"),
            *(expr.alias(name) for name, expr in aggregations.items()),
        )
        .withColumnRenamed("start", "ts")
    )
