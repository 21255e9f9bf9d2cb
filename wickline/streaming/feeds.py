"""Streaming ingestion and monitoring of saved API responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wickline import schemas
from wickline.functions.dates import HOUR_MS, bucket_start, utc_date
from wickline.plans.ingest import upsert_latest
from wickline.plans.store import Store, with_lineage_fields
from wickline.sources import responses
from wickline.sources.candle_feed import CANDLE_FEED
from wickline.sources.layouts import PartitionLevel, partition_by_period
from wickline.sources.observation_feed import OBSERVATION_FEED
from wickline.sources.tables import Table
from wickline.streaming import batches

FEED_HEALTH = schemas.build_schema(
    feed=schemas.STRING,
    hour_ts=schemas.LONG,
    n_responses=schemas.LONG,
    n_http_errors=schemas.LONG,
    n_bad_bodies=schemas.LONG,
    n_records=schemas.LONG,
)


def candles_table(store: Store) -> Table:
    """Return the table of streamed candles, partitioned by bar interval and month."""
    schema = with_lineage_fields(
        schemas.extend_schema(schemas.CANDLES, bar=schemas.STRING)
    )
    levels = (PartitionLevel("bar"), partition_by_period("month"))
    return Table(store.path("live", "candles"), schema, levels, CANDLE_FEED.row_order)


def observations_table(store: Store) -> Table:
    """Return the table holding the latest value for each series and date."""
    path = store.path("live", "observations")
    schema = with_lineage_fields(schemas.OBSERVATIONS)
    return store.table_of(OBSERVATION_FEED, path, store.observation_layout, schema)


def health_table(store: Store) -> Table:
    """Return the table of response counts per feed and hour."""
    month_level = partition_by_period("month", lambda: utc_date("hour_ts"))
    return Table(
        store.path("live", "feed_health"),
        FEED_HEALTH,
        (month_level,),
        ("feed", "hour_ts"),
    )


def land_candles(
    store: Store, payloads: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert candles from the latest valid response for each bar interval, instrument and day."""
    table = candles_table(store)
    quarantine = store.quarantine(CANDLE_FEED)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        keys = ["bar", "inst_id", "dt"]
        upsert_latest(
            CANDLE_FEED, batch_df, table, quarantine, keys, responses.newest_response
        )

    return batches.start(store, "land_candles", payloads, upsert_batch, every)


def land_observations(
    store: Store, payloads: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest valid value for each series and date. Retractions do not delete rows."""
    table = observations_table(store)
    quarantine = store.quarantine(OBSERVATION_FEED)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        upsert_latest(
            OBSERVATION_FEED, batch_df, table, quarantine, ["series_id", "dt"]
        )

    return batches.start(store, "land_observations", payloads, upsert_batch, every)


def feed_health(
    candle_payloads: DataFrame, observation_payloads: DataFrame
) -> DataFrame:
    """Count responses, errors and records per feed and UTC fetch hour, in batch or streaming."""
    candles_df, observations_df = (
        feed.inspect(payloads).select(
            F.lit(feed.name).alias("feed"),
            bucket_start(F.unix_millis("fetched_at"), HOUR_MS).alias("hour_ts"),
            "verdict",
            responses.record_count().alias("n_records"),
        )
        for feed, payloads in (
            (CANDLE_FEED, candle_payloads),
            (OBSERVATION_FEED, observation_payloads),
        )
    )
    is_http_error = F.col("verdict") == "http"
    return (
        candles_df.unionByName(observations_df)
        .groupBy("feed", "hour_ts")
        .agg(
            F.count("*").alias("n_responses"),
            F.count_if(is_http_error).alias("n_http_errors"),
            F.count_if(~is_http_error & ~responses.is_valid_response()).alias(
                "n_bad_bodies"
            ),
            F.coalesce(F.sum("n_records"), F.lit(0)).alias("n_records"),
        )
    )


def watch_feeds(
    store: Store,
    candle_payloads: DataFrame,
    observation_payloads: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that updates the feed health table. State grows by two rows per hour."""
    health_df = feed_health(candle_payloads, observation_payloads)
    keys = ["feed", "hour_ts"]
    return batches.start_upserts(
        store, "feed_health", health_df, health_table(store), keys, every
    )
