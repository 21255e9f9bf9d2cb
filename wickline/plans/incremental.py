"""Incremental table updates that rewrite only the data affected by new input."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline import defaults, schemas
from wickline.operators import revisions, trade_flow
from wickline.operators.recompute import (
    Candles,
    features_after_change,
    features_between,
)
from wickline.operators.selection import with_keys
from wickline.plans import layers
from wickline.plans.ingest import write_changes, screened
from wickline.plans.store import Store
from wickline.sources.candle_feed import CANDLE_FEED, filter_by_bar_width
from wickline.sources.generations import PublishedTable
from wickline.sources.layouts import partition_by_period
from wickline.sources.observation_feed import OBSERVATION_FEED, entries
from wickline.sources.responses import newest_row
from wickline.sources.tables import Table
from wickline.support.parallel import meanwhile
from wickline.support.scratch import materialize, staged


def update_gold(
    store: Store,
    candle_payloads: DataFrame,
    *,
    series: str = defaults.VOLATILITY_INDEX,
    rows: int = defaults.VOLATILITY_ROWS,
) -> DataFrame:
    """Apply daily candle responses to raw and gold, and return the affected gold rows.

    For each instrument and date, the last bar in the latest valid response is used. Invalid
    responses are quarantined.
    """
    daily_payloads = filter_by_bar_width(candle_payloads, defaults.DAILY_BAR)
    keys = ["inst_id", "dt"]
    with screened(
        CANDLE_FEED, daily_payloads, store.quarantine(CANDLE_FEED)
    ) as inspected_df:
        bars = newest_row(
            with_keys(CANDLE_FEED.rows(inspected_df), keys), keys
        ).distinct()
        return apply_candle_updates(store, bars, series=series, rows=rows)


def apply_candle_updates(
    store: Store,
    bars: DataFrame,
    *,
    series: str = defaults.VOLATILITY_INDEX,
    rows: int = defaults.VOLATILITY_ROWS,
) -> DataFrame:
    """Upsert daily bars into raw, then update and return the affected gold rows.

    If gold matched a full rebuild before the update, it still does afterwards. If gold does not
    exist yet, it is built in full. Otherwise, only the batch's buckets are read, and only gold
    partitions with changed rows are rewritten.
    """
    keys = ["inst_id", "dt"]
    raw = store.raw_candles()
    gold = store.gold()
    with staged(schemas.conform_to_schema(bars, raw.schema), "bars") as batch_df:
        raw = write_changes(store, CANDLE_FEED, batch_df, raw, defaults.DAILY_BAR)
        affected_df = features_after_change(
            raw.covering,
            batch_df,
            _read_macro_values(store, series),
            series=series,
            rows=rows,
        )
        affected_df = materialize(affected_df, "gold-update")
    if _bootstrap_gold(store, series, rows):
        return affected_df
    diff_df = gold.current(store.spark).compare(affected_df, keys)
    changed_df = affected_df.join(
        diff_df.filter("outcome != 'unchanged'"), keys, "left_semi"
    )
    with staged(changed_df, "gold-news") as changed_df:
        if changed_df.isEmpty():
            gold.point_name(store.spark)
        else:
            gold.replace(changed_df, keys)
    return affected_df


def backfill_store(
    store: Store,
    start: date,
    end: date,
    *,
    series: str = defaults.VOLATILITY_INDEX,
    rows: int = defaults.VOLATILITY_ROWS,
) -> None:
    """Backfill a date range of gold from the raw tables, or build gold in full if it is missing."""
    if not _bootstrap_gold(store, series, rows):
        inputs = _recover_raw_table(
            store, store.raw_candles()
        ).covering, _read_macro_values(store, series)
        backfill_gold(store.gold(), *inputs, start, end, series=series, rows=rows)


def backfill_gold(
    gold: PublishedTable,
    candles: Candles,
    observations: DataFrame,
    start: date,
    end: date,
    *,
    series: str = defaults.VOLATILITY_INDEX,
    rows: int = defaults.VOLATILITY_ROWS,
) -> None:
    """Recompute the gold rows in an inclusive date range, leaving other dates unchanged."""
    if start > end:
        raise ValueError(f"the range starts on {start}, after its end on {end}")
    features = features_between(
        candles, observations, start, end, series=series, rows=rows
    )
    gold.replace_between(features, start, end)


def _bootstrap_gold(store: Store, series: str, rows: int) -> bool:
    """Build gold from the raw tables if it does not exist. Return True if it was built."""
    if store.gold().current(store.spark).build:
        return False
    candles = _recover_raw_table(store, store.raw_candles()).read(store.spark)
    layers.rebuild_gold(
        store, candles, _read_macro_values(store, series), series=series, rows=rows
    )
    return True


def _recover_raw_table(store: Store, raw: Table) -> Table:
    raw.finish_interrupted(store.spark)
    return raw


def _read_macro_values(store: Store, series: str) -> DataFrame:
    return _recover_raw_table(store, store.raw_observations()).select(
        store.spark, series_id=[series]
    )


def history_tables(path: str) -> tuple[Table, Table]:
    """Return the fetched values table and its derived version history table under ``path``."""
    partition_levels = (partition_by_period("year"),)
    sort_columns = ("series_id", "dt")
    return (
        Table(
            f"{path}/sightings",
            revisions.FETCHED_VALUES_SCHEMA,
            partition_levels,
            sort_columns,
        ),
        Table(
            f"{path}/versions",
            revisions.VALUE_HISTORY_SCHEMA,
            partition_levels,
            sort_columns,
        ),
    )


def load_observation_history(
    payloads: DataFrame, path: str, quarantine: Table
) -> Table:
    """Load responses into the macro value history under ``path`` and return the versions table.

    A late-arriving response can split or merge versions, so every fetched value is retained and
    versions are recomputed for the dates in each batch.
    """
    spark = payloads.sparkSession
    keys = ["series_id", "dt"]
    fetched_table, versions_table = history_tables(path)
    with (
        screened(OBSERVATION_FEED, payloads, quarantine) as inspected_df,
        staged(revisions.sightings(entries(inspected_df)), "sightings") as batch_df,
    ):
        existing_df = fetched_table.read(
            spark, fetched_table.folders_touched_by(batch_df)
        )
        matched_df = existing_df.join(
            batch_df.select(*keys).distinct(), keys, "left_semi"
        )
        with meanwhile(
            spark, lambda: fetched_table.add_missing(batch_df, [*keys, "payload_id"])
        ):
            versions_table.replace(
                revisions.build_value_history(matched_df.unionByName(batch_df)),
                keys,
                touched=batch_df,
            )
    return versions_table


def add_coverage_sketches(trades: DataFrame, path: str, batch_id: str) -> Table:
    """Write daily coverage sketches for a batch of trades, keyed by date and batch ID.

    Readers merge sketches across batches, so late-arriving trades count toward their trade date.
    Reprocessing a batch is idempotent.
    """
    schema = schemas.extend_schema(
        trade_flow.COVERAGE_SKETCHES_SCHEMA, batch=schemas.STRING
    )
    sketches_table = Table(path, schema, (partition_by_period("month"),), ("dt",))
    sketches_df = trade_flow.build_coverage_sketches(trades).withColumn(
        "batch", F.lit(batch_id)
    )
    sketches_table.replace(sketches_df, ["dt", "batch"])
    return sketches_table
