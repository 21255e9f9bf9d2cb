"""Helpers for streaming queries that update tables with ``foreachBatch``.

On restart, Spark replays the last uncommitted micro-batch with the same rows and batch ID. Every
job in this package is idempotent, so no rows are lost or duplicated. None uses a watermark,
because late rows must not be dropped.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wickline.plans.store import Store
from wickline.sources.tables import Table


def start(
    store: Store,
    name: str,
    stream: DataFrame,
    apply: Callable[[DataFrame, int], None],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch and its ID to ``apply``.

    Checkpoints are saved in the store under ``name``. ``every`` is a trigger interval such as
    ``"1 minute"``. If it is omitted, the query processes all available data and stops.
    """
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", store.path("checkpoints", name))
        .foreachBatch(apply)
    )
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    return writer.trigger(**trigger).start()


def start_upserts(
    store: Store,
    name: str,
    aggregated_df: DataFrame,
    table: Table,
    keys: list[str],
    every: str | None,
) -> StreamingQuery:
    """Start a query that upserts the changed rows of a streaming aggregation into ``table``."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Stateful queries run without adaptive query execution, so repartition explicitly.
        table.replace(
            batch_df.repartition(*(level.text() for level in table.levels)), keys
        )

    return start(store, name, aggregated_df, upsert_batch, every, output_mode="update")
