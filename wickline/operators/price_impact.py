"""Price impact: the signed price change after a trade, a measure of trading cost."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.functions.dates import SECOND_MS, utc_date
from wickline.functions.numeric import log_ratio
from wickline.operators.bars import TRADE_ORDER
from wickline.operators.selection import valid_trades
from wickline.operators.sequences import forward_fill, with_row_numbers
from wickline.support.scratch import materialize, staged

HORIZONS_S = (60, 300, 3600)


def daily_price_impact(
    trades: DataFrame, horizons_s: Sequence[int] = HORIZONS_S
) -> DataFrame:
    """Compute quantity-weighted mean and exact median impact per instrument, UTC day and horizon.

    Valid buys and sells are deduplicated. Impact is null if no later trade is within the horizon.
    """
    keys = ["inst_id", "dt", "horizon_s"]
    impact = F.col("impact_bps")
    deduped = (
        valid_trades(trades)
        .select("inst_id", *TRADE_ORDER, "price", "qty", "side")
        .distinct()
    )
    with staged(deduped, "valid-trades") as deduped:
        impacts = materialize(_compute_trade_impacts(deduped, horizons_s), "impacts")
    impacts = impacts.withColumn("is_matched", impact.isNotNull())
    ranked = with_row_numbers(
        impacts, [*keys, "is_matched"], ["impact_bps", "trade_id"]
    )
    is_median_row = (2 * F.col("place") - F.col("group_rows")).between(0, 2)
    weight = F.when(F.col("is_matched"), F.col("qty"))
    return ranked.groupBy(*keys).agg(
        F.count("*").alias("n_trades"),
        F.count(impact).alias("n_matched"),
        (F.sum(impact * weight) / F.sum(weight)).alias("mean_bps"),
        F.avg(F.when(is_median_row, impact)).alias("median_bps"),
    )


def _compute_trade_impacts(trades: DataFrame, horizons_s: Sequence[int]) -> DataFrame:
    """Compute each buy or sell's signed log return to each horizon's last price, in basis points.

    This is an as-of join: a lookup row at the end of each horizon is sorted among the trades and
    forward-filled from the preceding trade, which avoids a range join.
    """
    sign = F.when(F.col("side") == "buy", 1).when(F.col("side") == "sell", -1)
    horizon = F.col("horizon_s")
    events = (
        trades.withColumn("horizon_s", F.explode(F.lit([0, *horizons_s])))
        .filter((horizon == 0) | sign.isNotNull())
        .withColumn("at", F.col("ts") + horizon.cast("long") * SECOND_MS)
        .withColumn("match", F.when(horizon == 0, F.struct("ts", "price")))
    )
    filled = forward_fill(events, ["inst_id"], ["at", "horizon_s", "trade_id"], "match")
    impact_bps = sign * 10_000 * log_ratio("match.price", "price")
    return filled.filter(horizon > 0).select(
        "inst_id",
        utc_date("ts").alias("dt"),
        "horizon_s",
        "trade_id",
        "qty",
        F.when(F.col("match.ts") > F.col("ts"), impact_bps).alias("impact_bps"),
    )
