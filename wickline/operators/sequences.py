"""Skew-aware window operations that stay parallel when one key dominates the table.

A standard window sends all rows of a key to one task. That suits daily data, where the calendar
bounds the rows per key, but not trades. Here non-skewed keys use a standard window with a single
shuffle. Hot keys are range-partitioned into consecutive blocks, and each block receives only the
state it needs from earlier blocks: lookback rows, a row offset or a carried-forward value.

``order_by`` must uniquely order the rows within a key, except for exact duplicates.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wickline.support.scratch import materialize
from wickline.support.skew import (
    broadcast_if_small,
    deduplicate_with_counts,
    join_on_keys,
    repeat_rows,
    split_skewed_groups,
)

WindowStep = Callable[[DataFrame, WindowSpec], DataFrame]


def apply_trailing_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    lookback: int,
    step: WindowStep,
    *,
    distinct: bool = False,
) -> DataFrame:
    """Apply ``step(df, window)`` to add columns, partitioning by ``keys`` and sorting by ``order_by``.

    A computed value may depend on the current row and the preceding ``lookback`` rows. With
    ``distinct``, duplicates are dropped first; otherwise each counts as a separate row.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    split = split_skewed_groups(df, keys)
    non_skewed = df if split is None else split.ordinary
    result = step(
        _drop_adjacent_duplicates(non_skewed, window) if distinct else non_skewed,
        window,
    )
    if split is None:
        return result

    if distinct:
        blocks = _range_partition_blocks(
            split.hot.distinct(), keys, order_by, split.n_hot_blocks
        )
        return result.unionByName(
            _apply_step_by_block(blocks, keys, order_by, lookback, step)
        )

    order_by = [*order_by, "_copy"]
    blocks = _range_partition_blocks(
        _cap_duplicates(split.hot, lookback + 1), keys, order_by, split.n_hot_blocks
    )
    hot_result = _apply_step_by_block(blocks, keys, order_by, lookback, step).drop(
        "_copy"
    )
    return result.unionByName(repeat_rows(hot_result, "_stands_for"))


def with_row_numbers(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``place``, the 1-based row number by ``order_by``, and ``group_rows``, the rows per key.

    Duplicates are dropped first. Spark prunes ``group_rows`` if it is unused.
    """
    split = split_skewed_groups(df, keys)
    window = Window.partitionBy(*keys).orderBy(*order_by)
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    result = _drop_adjacent_duplicates(
        df if split is None else split.ordinary, window
    ).withColumns(
        {
            "place": F.row_number().over(window).cast("long"),
            "group_rows": F.count("*").over(full_frame),
        }
    )
    if split is None:
        return result

    blocks = _range_partition_blocks(
        split.hot.distinct(), keys, order_by, split.n_hot_blocks
    )
    n_rows = F.count("*")
    offsets = blocks.groupBy(*keys, "_block").agg(
        (
            F.sum(n_rows).over(Window.partitionBy(*keys).orderBy("_block")) - n_rows
        ).alias("_before"),
        F.sum(n_rows).over(Window.partitionBy(*keys)).alias("group_rows"),
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order_by)
    numbered = join_on_keys(
        blocks.withColumn("place", F.row_number().over(block_window)),
        broadcast_if_small(materialize(offsets, "block-offsets")),
        [*keys, "_block"],
        "inner",
    )
    return result.unionByName(
        numbered.withColumn("place", F.col("place") + F.col("_before")).drop(
            "_block", "_before"
        )
    )


def forward_fill(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], column: str
) -> DataFrame:
    """Fill nulls in ``column`` with the key's last non-null value, with unbounded lookback."""

    def last_non_null(
        name: str, window: WindowSpec, frame_end: int = Window.currentRow
    ) -> Column:
        frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
        return F.last(name, ignorenulls=True).over(frame)

    split = split_skewed_groups(df, keys)
    by_key = Window.partitionBy(*keys)
    non_skewed = df if split is None else split.ordinary
    result = non_skewed.withColumn(
        column, last_non_null(column, by_key.orderBy(*order_by))
    )
    if split is None:
        return result

    blocks = _range_partition_blocks(split.hot, keys, order_by, split.n_hot_blocks)
    block_keys = [*keys, "_block"]
    last_value = F.max_by(
        column, F.when(F.col(column).isNotNull(), F.struct(*order_by))
    )
    carryover = (
        blocks.groupBy(*block_keys)
        .agg(last_value.alias("_final"))
        .select(
            *block_keys,
            last_non_null("_final", by_key.orderBy("_block"), -1).alias("_handed"),
        )
    )
    block_window = Window.partitionBy(*block_keys).orderBy(*order_by)
    filled = blocks.withColumn(column, last_non_null(column, block_window))
    carryover = broadcast_if_small(materialize(carryover, "carried"))
    joined = join_on_keys(filled, carryover, block_keys, "inner")
    joined = joined.withColumn(column, F.coalesce(column, "_handed"))
    return result.unionByName(joined.drop("_block", "_handed"))


def _drop_adjacent_duplicates(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Deduplicate rows by reusing the window's sort, in which duplicates tie."""
    is_first = F.rank().over(window) == F.row_number().over(window)
    return df.withColumn("_first", is_first).filter("_first").drop("_first")


def _cap_duplicates(df: DataFrame, max_copies: int) -> DataFrame:
    """Keep at most ``max_copies`` copies of each row, weighting the last to represent the rest.

    From that copy on, the lookback window contains only duplicates, so the results are identical.
    """
    n_copies = F.col("_copies")
    copy_number = F.col("_copy")
    return (
        deduplicate_with_counts(df, "_copies")
        .withColumn(
            "_copy",
            F.explode(F.sequence(F.lit(1), F.least(n_copies, F.lit(max_copies)))),
        )
        .withColumn(
            "_stands_for",
            F.when(copy_number == max_copies, n_copies - max_copies + 1).otherwise(1),
        )
        .drop("_copies")
    )


def _range_partition_blocks(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], n_blocks: int
) -> DataFrame:
    """Add ``_block``, increasing with ``order_by``. Materialized because range bounds are sampled."""
    partitioned = df.repartitionByRange(n_blocks, *keys, *order_by)
    return materialize(
        partitioned.withColumn("_block", F.spark_partition_id()), "blocks"
    )


def _apply_step_by_block(
    blocks: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    lookback: int,
    step: WindowStep,
) -> DataFrame:
    """Run ``step`` on each block, padded with the preceding ``lookback`` rows."""
    desc_window = Window.partitionBy(*keys, "_block").orderBy(
        *(F.desc(name) for name in order_by)
    )
    tails = (
        blocks.withColumn("_from_end", F.row_number().over(desc_window))
        .filter(F.col("_from_end") <= lookback)
        .drop("_from_end")
    )
    # A block can be shorter than the lookback, so copy tail rows to every later block needing them.
    lookahead = (
        Window.partitionBy(*keys).orderBy("_block", *order_by).rowsBetween(0, lookback)
    )
    overlap = (
        tails.withColumn("_served", F.collect_set("_block").over(lookahead))
        .withColumn("_block", F.explode(F.array_remove("_served", F.col("_block"))))
        .drop("_served")
    )
    padded = blocks.withColumn("_own", F.lit(True)).unionByName(
        overlap.withColumn("_own", F.lit(False))
    )
    window = Window.partitionBy(*keys, "_block").orderBy(*order_by)
    return step(padded, window).filter("_own").drop("_own", "_block")
