"""Partition layouts for stored tables."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions.dates import utc_hour

LAYOUTS = ("key_day", "key", "day", "month", "year", "month_bucket", "year_bucket")
DEFAULT_BUCKET_COUNT = 8

_BUCKET_PREFIX = "bucket_of_"

# Length of the yyyy-mm-dd prefix that identifies each period.
PERIOD_LENGTHS = {"year": 4, "month": 7, "day": 10}


@dataclass(frozen=True)
class PartitionLevel:
    """One level of Hive-style ``name=value`` partition directories.

    The partition column is a table column unless ``derive`` computes it, as a string, from other
    columns. Values of a ``dated`` level are ISO date prefixes. A level with a ``key`` partitions by
    the IDs in that column, either hashed into ``n_buckets`` buckets or with one partition per ID.
    """

    name: str
    derive: Callable[[], Column] | None = None
    dated: bool = False
    key: str | None = None
    n_buckets: int = 0

    @property
    def per_key(self) -> bool:
        """Whether each instrument or series has its own partition."""
        return self.key is not None and not self.n_buckets

    def text(self) -> Column:
        """Return each row's partition value as a string column."""
        return self.derive() if self.derive else F.col(self.name).cast("string")

    def home_of(self, value: Column) -> Column:
        """Return the partition value for an ID."""
        return _bucket(value, self.n_buckets) if self.n_buckets else value

    def bucket_rule(self) -> str:
        """Return a SQL predicate checking that a row's bucket matches the hash of its ID."""
        return f"{self.name} = CAST(pmod(xxhash64(`{self.key}`), {self.n_buckets}) AS STRING)"


@dataclass(frozen=True)
class BucketSizing:
    """Policy for choosing the bucket count on a full table write.

    The count scales with the number of IDs, so the cost of reading or correcting one ID does not
    depend on the universe size. A higher ``ids_per_bucket`` gives fewer, larger files, and ``most``
    caps the count. It is then rounded to the nearest multiple of ``multiple_of``, another table's
    bucket count, so that the buckets of the two tables nest.
    """

    ids_per_bucket: int = 256
    least: int = 2
    most: int = 4096
    multiple_of: int = 1

    def fit(
        self, levels: tuple[PartitionLevel, ...], df: DataFrame
    ) -> tuple[PartitionLevel, ...]:
        """Return ``levels`` with buckets sized for the approximate distinct ID count of ``df``."""
        if not (bucket_keys := [level.key for level in levels if level.n_buckets]):
            return levels
        needs_estimate = self.least < self.most
        n_ids = (
            df.agg(F.approx_count_distinct(bucket_keys[0], 0.1)).first()[0]
            if needs_estimate
            else 0
        )
        n_buckets = max(
            min(math.ceil(n_ids / self.ids_per_bucket), self.most), self.least
        )
        return with_buckets(
            levels, max(round(n_buckets / self.multiple_of), 1) * self.multiple_of
        )


def partition_by_period(
    period: str, get_date_col: Callable[[], Column] = lambda: F.col("dt")
) -> PartitionLevel:
    """Partition by the ``year``, ``month`` or ``day`` of a date column (``dt`` by default)."""
    length = PERIOD_LENGTHS[period]
    return PartitionLevel(
        period,
        lambda: F.substring(get_date_col().cast("string"), 1, length),
        dated=True,
    )


def partition_by_hour(timestamp_col: str) -> PartitionLevel:
    """Partition by the UTC hour of a timestamp, for use below a daily partition level."""
    return PartitionLevel("hour", lambda: utc_hour(timestamp_col).cast("string"))


def partition_by_hash(key: str, n_buckets: int) -> PartitionLevel:
    """Hash-partition by ``key`` into a fixed number of buckets.

    The bucket count is part of the directory names, so a writer using another count is rejected.
    """
    name = f"{_BUCKET_PREFIX}{n_buckets}"
    return PartitionLevel(
        name, lambda: _bucket(F.col(key), n_buckets), key=key, n_buckets=n_buckets
    )


def bucket_count(levels: Sequence[PartitionLevel]) -> int:
    """Return the number of buckets in a layout, or 0 if it is not bucketed."""
    return max((level.n_buckets for level in levels), default=0)


def with_buckets(
    levels: Sequence[PartitionLevel], n_buckets: int
) -> tuple[PartitionLevel, ...]:
    """Return the layout with its bucket count set to ``n_buckets``."""
    return tuple(
        partition_by_hash(level.key, n_buckets) if level.n_buckets else level
        for level in levels
    )


def get_partition_period(levels: Sequence[PartitionLevel]) -> str | None:
    """Return the layout's date granularity (``year``, ``month`` or ``day``), if any."""
    return next(
        (level.name if level.derive else "day" for level in levels if level.dated), None
    )


def with_period(
    levels: Sequence[PartitionLevel], period: str | None
) -> tuple[PartitionLevel, ...]:
    """Return the layout with its date granularity set to ``period``, if given."""
    if period in (None, get_partition_period(levels)):
        return tuple(levels)
    return tuple(
        partition_by_period(period) if level.dated else level for level in levels
    )


def build_layout(
    name: str, key: str, n_buckets: int = DEFAULT_BUCKET_COUNT
) -> tuple[PartitionLevel, ...]:
    """Build the partition levels for a table with the columns ``key`` and ``dt``.

    ``key_day`` can overwrite a day without reading existing data, but stores daily data as one row
    per file. ``day``, ``month`` and ``year`` keep files large and limit a batch of recent days to a
    few partitions. ``key`` suits full-history reads of a few instruments. The ``bucket`` layouts
    support both patterns: reading or writing a few keys touches only part of each period.
    """
    key_level = PartitionLevel(key, key=key)
    day_level = PartitionLevel("dt", dated=True)
    layouts = {
        "key_day": (key_level, day_level),
        "key": (key_level,),
        "day": (day_level,),
        "month": (partition_by_period("month"),),
        "year": (partition_by_period("year"),),
        "month_bucket": (
            partition_by_period("month"),
            partition_by_hash(key, n_buckets),
        ),
        "year_bucket": (partition_by_period("year"), partition_by_hash(key, n_buckets)),
    }
    if name not in LAYOUTS:
        raise ValueError(
            f"the layout must be one of {', '.join(LAYOUTS)}, not {name!r}"
        )
    return layouts[name]


def find_matching_layout(
    level_names: Sequence[str], key: str
) -> tuple[PartitionLevel, ...] | None:
    """Return the predefined layout whose partition columns match ``level_names``, if any."""
    bucket_suffix = level_names[-1].removeprefix(_BUCKET_PREFIX) if level_names else ""
    layouts = (
        build_layout(name, key, int(bucket_suffix) if bucket_suffix.isdecimal() else 1)
        for name in LAYOUTS
    )
    return next(
        (
            layout
            for layout in layouts
            if [level.name for level in layout] == level_names
        ),
        None,
    )


def _bucket(value: Column, n_buckets: int) -> Column:
    return F.pmod(F.xxhash64(value), F.lit(n_buckets)).cast("string")
