"""Incremental gold feature updates from daily candles, which may arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wickline import defaults
from wickline.operators.selection import with_keys
from wickline.plans.incremental import apply_candle_updates
from wickline.plans.store import Store
from wickline.streaming import batches


def maintain_gold(
    store: Store,
    candles: DataFrame,
    every: str | None = None,
    *,
    series: str = defaults.VOLATILITY_INDEX,
    rows: int = defaults.VOLATILITY_ROWS,
) -> StreamingQuery:
    """Ingest each candle once, upsert its gold row and recompute subsequent rows.

    The store's raw tables serve as the state, supplying the adjacent rows for a late candle.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        apply_candle_updates(store, batch_df.distinct(), series=series, rows=rows)

    return batches.start(
        store, "gold", with_keys(candles, ["inst_id", "dt"]), process_batch, every
    )
