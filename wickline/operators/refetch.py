"""Identify data to backfill and failed API requests for the fetcher to retry."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline import defaults
from wickline.functions.dates import width_ms
from wickline.operators.quality import first_violated_rule, candle_gaps
from wickline.sources.responses import is_valid_response


def candle_requests(
    candles: DataFrame, bar: str, page_bars: int = defaults.LATEST_BARS
) -> DataFrame:
    """Build ranges of at most ``page_bars`` bars covering all missing, invalid or unconfirmed bars.

    A range ends at the last millisecond of its final time bucket, since a bar's timestamp may fall
    anywhere in the bucket.
    """
    bar_ms = width_ms(bar)
    is_valid_confirmed = first_violated_rule().isNull() & (F.col("confirm") == 1)
    valid_bars = candles.filter(is_valid_confirmed).select("inst_id", "ts")
    # Add a sentinel one bar beyond each end, so that bad first and last bars also appear as gaps.
    sentinels = (
        candles.groupBy("inst_id")
        .agg(F.array(F.min("ts") - bar_ms, F.max("ts") + bar_ms).alias("ends"))
        .select("inst_id", F.explode("ends").alias("ts"))
    )
    from_ts, to_ts = F.col("from_ts"), F.col("to_ts")
    return (
        candle_gaps(valid_bars.unionByName(sentinels), bar)
        .withColumn(
            "from_ts", F.explode(F.sequence(from_ts, to_ts, F.lit(page_bars * bar_ms)))
        )
        .withColumn("to_ts", F.least(to_ts + bar_ms, from_ts + page_bars * bar_ms) - 1)
        .select(
            "inst_id",
            from_ts,
            to_ts,
            ((to_ts + 1 - from_ts) / bar_ms).cast("long").alias("n_bars"),
        )
    )


def failing_requests(responses: DataFrame, request_keys: list[str]) -> DataFrame:
    """Return requests whose latest response is invalid, with their last success time, if any."""
    latest_response = F.max(F.struct("fetched_at", "payload_id", "verdict"))
    return (
        responses.groupBy(*request_keys)
        .agg(
            latest_response["verdict"].alias("verdict"),
            latest_response["fetched_at"].alias("failed_at"),
            F.max(F.when(is_valid_response(), F.col("fetched_at"))).alias(
                "last_sound_at"
            ),
            F.count_if(~is_valid_response()).alias("n_faulty"),
        )
        .filter(~is_valid_response())
    )
