"""Data skew utilities that use row counts to choose between a standard and a skew-aware plan."""

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.support.scratch import materialize

GROUP_ROWS_SETTING = "spark.wickline.maxGroupRows"
BROADCAST_ROWS_SETTING = "spark.wickline.maxBroadcastRows"


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that a single task should sort."""
    return int(spark.conf.get(GROUP_ROWS_SETTING, "2000000"))


def max_broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum row count for broadcasting a narrow table."""
    return int(spark.conf.get(BROADCAST_ROWS_SETTING, "1000000"))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition to the full shuffle partition count, by ``keys`` if given or else round-robin.

    Adaptive query execution coalesces partitions by byte size. An explicit partition count
    prevents that, preserving parallelism for steps that are compute-heavy or generate many rows.
    """
    return df.repartition(shuffle_partitions(df.sparkSession), *keys)


def broadcast_if_small(df: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Add a broadcast hint if ``df`` is within the row limit; otherwise the join shuffles."""
    n_rows = df.count() if n_rows is None else n_rows
    return F.broadcast(df) if n_rows <= max_broadcast_rows(df.sparkSession) else df


def join_on_keys(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe join on ``keys``, keeping the key columns from ``df``."""
    aliases = {key: f"_other_{key}" for key in keys}
    cond = reduce(
        and_, (F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items())
    )
    return df.join(other_df.withColumnsRenamed(aliases), cond, how).drop(
        *aliases.values()
    )


def filter_by_keys(
    df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    how: str,
    max_other_rows: int,
) -> DataFrame:
    """Apply a ``left_semi`` or ``left_anti`` join, avoiding a shuffle of ``df`` where possible.

    ``other_df`` has at most ``max_other_rows`` rows. If that exceeds the broadcast limit and
    ``dt`` is a join key, the dates are packed into bitmaps of 64 days per row.
    """
    keys = list(keys)
    if max_other_rows <= max_broadcast_rows(df.sparkSession):
        return df.join(F.broadcast(other_df.select(*keys)), keys, how)
    if "dt" not in keys:
        return df.join(other_df.select(*keys).distinct(), keys, how)
    bucket = F.shiftright(F.unix_date("dt"), 6)
    mask = F.expr("shiftleft(1L, unix_date(dt) & 63)")
    key_exprs = {f"_other_{key}": bucket if key == "dt" else F.col(key) for key in keys}
    bitmap_df = other_df.groupBy(
        *(expr.alias(name) for name, expr in key_exprs.items())
    )
    bitmap_df = broadcast_if_small(bitmap_df.agg(F.bit_or(mask).alias("_days")))
    cond = reduce(and_, (expr == F.col(name) for name, expr in key_exprs.items()))
    return df.join(bitmap_df, cond & (F.col("_days").bitwiseAND(mask) != 0), how)


def salted_join(
    df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sizes: DataFrame | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Perform an inner or left join, salting hot keys to distribute their rows across tasks.

    A key with more than ``limit`` rows in ``df`` gets one salt value per ``limit`` rows, and its
    rows in ``other_df`` are replicated for every salt. ``sizes`` provides a ``count`` column for
    the join keys or a prefix of them; if omitted, the counts are computed from ``df``.
    """
    limit = limit or max_group_rows(df.sparkSession)
    sizes = df.groupBy(*keys).count() if sizes is None else sizes
    group_keys = [key for key in keys if key in sizes.columns]
    hot_keys_df = sizes.filter(F.col("count") > limit)
    if hot_keys_df.isEmpty():
        return df.join(other_df, list(keys), how)
    hot_keys_df = hot_keys_df.select(
        *group_keys, F.ceil(F.col("count") / limit).alias("_salts")
    )
    hot_keys_df = broadcast_if_small(materialize(hot_keys_df, "hot-keys"))
    n_salts = F.coalesce("_salts", F.lit(1))
    salted_df = df.join(hot_keys_df, group_keys, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(*df.columns), n_salts)
    )
    replicated_df = other_df.join(hot_keys_df, group_keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0).cast("long"), n_salts - 1))
    )
    joined_df = salted_df.drop("_salts").join(
        replicated_df.drop("_salts"), [*keys, "_salt"], how
    )
    return joined_df.drop("_salt")


class SkewSplit(NamedTuple):
    """Rows split into non-skewed and hot keys, with the number of tasks the hot keys need."""

    ordinary: DataFrame
    hot: DataFrame
    n_hot_blocks: int


def split_skewed_groups(df: DataFrame, keys: Sequence[str]) -> SkewSplit | None:
    """Split out groups with more than ``max_group_rows`` rows, or return ``None`` if none exist.

    Runs a single count with partial aggregation that reads only the key columns.
    """
    limit = max_group_rows(df.sparkSession)
    counts_df = (
        df.groupBy(*keys)
        .agg(F.count("*").alias("_rows"))
        .filter(F.col("_rows") > limit)
    )
    if counts_df.isEmpty():
        return None
    counts_df = materialize(counts_df, "hot-keys")
    n_keys, n_rows = counts_df.agg(F.count("*"), F.sum("_rows")).first()
    hot_keys_df = broadcast_if_small(counts_df.select(*keys), n_keys)
    return SkewSplit(
        ordinary=join_on_keys(df, hot_keys_df, keys, "left_anti"),
        hot=join_on_keys(df, hot_keys_df, keys, "left_semi"),
        n_hot_blocks=math.ceil(n_rows / limit),
    )


def deduplicate_with_counts(df: DataFrame, count_col: str) -> DataFrame:
    """Deduplicate rows, storing each row's occurrence count in ``count_col``."""
    return df.groupBy(*df.columns).agg(F.count("*").alias(count_col))


def repeat_rows(df: DataFrame, count_col: str, chunk_rows: int = 100_000) -> DataFrame:
    """Invert ``deduplicate_with_counts``, expanding high-count rows in chunks across tasks."""
    total, offset = F.col(count_col), F.col("_done")
    chunk_df = df.withColumn(
        "_done", F.explode(F.sequence(F.lit(0), total - 1, F.lit(chunk_rows)))
    )
    copy_index = F.explode(
        F.sequence(F.lit(1), F.least(total - offset, F.lit(chunk_rows)))
    )
    return (
        spread(chunk_df)
        .withColumn("_copy", copy_index)
        .drop(count_col, "_done", "_copy")
    )
