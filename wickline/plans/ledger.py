"""Daily runs that keep a store up to date, each recorded as a row in the run ledger."""

from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline import defaults, schemas
from wickline.functions.dates import DAY_MS, EPOCH, date_literal, utc_date
from wickline.operators.quality import quality_report
from wickline.plans.ingest import IngestStats
from wickline.plans.refresh import refresh
from wickline.plans.runs import Run
from wickline.plans.store import QUALITY_REPORT_SCHEMA, Store
from wickline.sources.candle_feed import CANDLE_FEED, filter_by_bar_width
from wickline.sources.layouts import PartitionLevel
from wickline.sources.observation_feed import OBSERVATION_FEED
from wickline.sources.tables import Table

LEDGER_SCHEMA = schemas.build_schema(
    run_dt=schemas.DATE,
    n_responses=schemas.LONG,
    n_rejected=schemas.LONG,
    candle_days_added=schemas.LONG,
    candle_days_replaced=schemas.LONG,
    macro_days_added=schemas.LONG,
    macro_days_replaced=schemas.LONG,
    **{field.name: field.dataType for field in QUALITY_REPORT_SCHEMA},
)

# ``Store`` settings that minimize how much data incremental runs rewrite.
STORE_SETTINGS = {"silver_period": "month", "series_per_bucket": 4096}


def ledger_table(store: Store) -> Table:
    """Return the ledger: one row of ingest stats and gold quality metrics per completed day."""
    return Table(
        store.path("reports", "ledger"), LEDGER_SCHEMA, (PartitionLevel("run_dt"),)
    )


def run_day(
    store: Store,
    run_dt: date,
    candle_payloads: DataFrame,
    observation_payloads: DataFrame,
    *,
    series: str = defaults.VOLATILITY_INDEX,
    rows: int = defaults.VOLATILITY_ROWS,
    incremental: bool = False,
) -> None:
    """Run the daily pipeline on the responses fetched on a UTC date and record it in the ledger.

    The date is the run ID, so an interrupted run resumes and rerunning a completed one is a no-op.
    Ingest stats are saved before any data is written, so they stay the same when a run resumes.
    """
    run = Run(store, run_dt.isoformat())
    fetch_date_filter = _fetched_on(run_dt)
    payloads = candle_payloads.filter(fetch_date_filter), observation_payloads.filter(
        fetch_date_filter
    )
    is_resumed = bool(run.finished_stages())
    options = {
        "series": series,
        "rows": rows,
        "run_id": run.run_id,
        "incremental": incremental,
    }
    latest_report = refresh(store, *payloads, **options)

    def write_ledger_entry() -> None:
        candle_stats, macro_stats = (
            IngestStats(**run.noted(f.name)) for f in (CANDLE_FEED, OBSERVATION_FEED)
        )
        metrics = {
            "n_responses": candle_stats.n_responses + macro_stats.n_responses,
            "n_rejected": candle_stats.n_rejected + macro_stats.n_rejected,
            "candle_days_added": candle_stats.days_added,
            "candle_days_replaced": candle_stats.days_changed
            + candle_stats.days_unchanged,
            "macro_days_added": macro_stats.days_added,
            "macro_days_replaced": macro_stats.days_changed
            + macro_stats.days_unchanged,
        }
        report = latest_report
        if is_resumed:
            # Other jobs may have changed gold and its report since this run published them.
            report = quality_report(
                store.gold().made_by(store.spark, run.run_id).read(store.spark)
            )
        entry_df = report.withColumns(
            {name: F.lit(value) for name, value in metrics.items()}
        )
        ledger_table(store).replace(
            entry_df.withColumn("run_dt", date_literal(run_dt)), ["run_dt"]
        )

    run.stage("ledger", write_ledger_entry)


def catch_up(
    store: Store,
    candle_payloads: DataFrame,
    observation_payloads: DataFrame,
    **options: Any,
) -> None:
    """Call ``run_day`` for each fetch date of daily candles or macro values, oldest first."""
    daily_payloads = filter_by_bar_width(candle_payloads, defaults.DAILY_BAR)
    fetch_times = daily_payloads.select("fetched_at").union(
        observation_payloads.select("fetched_at")
    )
    fetch_dates = (
        fetch_times.select(utc_date(F.unix_millis("fetched_at"))).dropna().distinct()
    )
    for (run_dt,) in sorted(fetch_dates.collect()):
        run_day(store, run_dt, candle_payloads, observation_payloads, **options)


def _fetched_on(day: date) -> Column:
    """Return a ``fetched_at`` filter for a UTC day, as a range to allow predicate pushdown."""
    start_ms = (day - EPOCH).days * DAY_MS
    start, end = (F.timestamp_millis(F.lit(ms)) for ms in (start_ms, start_ms + DAY_MS))
    return (F.col("fetched_at") >= start) & (F.col("fetched_at") < end)
