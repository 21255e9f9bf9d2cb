"""Change detection across repeated fetches of the same candles and observations."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

from wickline import schemas
from wickline.operators.selection import with_keys
from wickline.operators.sequences import with_row_numbers, apply_trailing_window
from wickline.sources.responses import newest_row
from wickline.support.scratch import materialize

FETCHED_VALUES_SCHEMA = schemas.build_schema(
    series_id=schemas.STRING,
    dt=schemas.DATE,
    fetched_at=schemas.TIMESTAMP,
    payload_id=schemas.LONG,
    value=schemas.DOUBLE,
)
VALUE_HISTORY_SCHEMA = schemas.build_schema(
    series_id=schemas.STRING,
    dt=schemas.DATE,
    version=schemas.INT,
    value=schemas.DOUBLE,
    payload_id=schemas.LONG,
    valid_from=schemas.TIMESTAMP,
    valid_to=schemas.TIMESTAMP,
)

_VALUE_COLUMNS = (*schemas.PRICE_COLUMNS, *schemas.VOLUME_COLUMNS)


def preview_batch(fetched: DataFrame, stored: DataFrame) -> DataFrame:
    """Preview the effect of upserting decoded daily candles, per instrument and day.

    ``action`` is ``insert``, ``same``, ``update_open`` for a bar that was still open, or
    ``restate`` for one that had been confirmed.
    """
    keys = ["inst_id", "dt"]
    compare_cols = ("ts", *_VALUE_COLUMNS, "confirm")
    new = newest_row(fetched, keys).select(
        *keys, "payload_id", F.struct(*compare_cols).alias("new")
    )
    old = stored.dropDuplicates(keys).select(
        *keys, F.struct(*compare_cols).alias("old")
    )
    unchanged = reduce(
        and_, (F.col(f"new.{name}") == F.col(f"old.{name}") for name in compare_cols)
    )
    action = (
        F.when(F.col("old").isNull(), "insert")
        .when(unchanged, "same")
        .when(F.col("old.confirm") == 0, "update_open")
        .otherwise("restate")
    )
    return new.join(old, keys, "left").select(
        *keys,
        action.alias("action"),
        F.col("old.close").alias("old_close"),
        F.col("new.close").alias("new_close"),
        "payload_id",
    )


def candle_revisions(fetched: DataFrame) -> DataFrame:
    """Return confirmed bars that have multiple price or volume versions in decoded responses."""
    snapshot = F.struct("fetched_at", "payload_id", "pos", "close")
    first, last = F.min(snapshot), F.max(snapshot)
    return (
        fetched.filter(F.col("confirm") == 1)
        .groupBy("inst_id", "bar", "ts")
        .agg(
            F.count_distinct(*_VALUE_COLUMNS).alias("n_versions"),
            F.count_distinct("payload_id").alias("n_responses"),
            first["close"].alias("first_close"),
            last["close"].alias("last_close"),
            first["payload_id"].alias("first_payload_id"),
            last["payload_id"].alias("last_payload_id"),
        )
        .filter(F.col("n_versions") > 1)
    )


def sightings(entries: DataFrame) -> DataFrame:
    """Return the last listed value for each response and date, or null if it is missing."""
    return (
        with_keys(entries, ["dt"])
        .groupBy("series_id", "dt", "fetched_at", "payload_id")
        .agg(F.max_by("value", "pos").alias("value"))
    )


def build_value_history(fetched_values: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each macro value, with a validity interval per version.

    A date can be fetched any number of times, so skewed keys are split across tasks.
    """
    keys = ["series_id", "dt"]
    order_by = ["fetched_at", "payload_id"]

    def flag_changes(df: DataFrame, window: WindowSpec) -> DataFrame:
        is_first = F.lag("payload_id").over(window).isNull()
        value_changed = ~F.col("value").eqNullSafe(F.lag("value").over(window))
        return df.withColumn("is_change", is_first | value_changed)

    flagged = apply_trailing_window(
        fetched_values, keys, order_by, 1, flag_changes, distinct=True
    )
    changes = materialize(
        flagged.filter("is_change").drop("is_change"), "value-changes"
    )
    versions = with_row_numbers(changes, keys, order_by).select(
        *keys,
        F.col("place").cast("int").alias("version"),
        "value",
        "payload_id",
        F.col("fetched_at").alias("valid_from"),
    )
    end_times = versions.select(
        *keys,
        (F.col("version") - 1).alias("version"),
        F.col("valid_from").alias("valid_to"),
    )
    return versions.join(end_times, [*keys, "version"], "left")
