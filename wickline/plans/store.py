"""Table locations and partition layouts under a storage root."""

import uuid
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wickline import defaults, schemas
from wickline.functions.dates import utc_date
from wickline.sources import catalog
from wickline.sources.candle_feed import CANDLE_FEED
from wickline.sources.generations import PublishedTable
from wickline.sources.layouts import (
    DEFAULT_BUCKET_COUNT,
    BucketSizing,
    partition_by_period,
    find_matching_layout,
    build_layout,
)
from wickline.sources.observation_feed import OBSERVATION_FEED
from wickline.sources.responses import Feed
from wickline.sources.scans import discover_partition_columns
from wickline.sources.tables import Table
from wickline.support import files
from wickline.support.scratch import new_scratch_path

# A compacted table supersedes the previous one once a sibling marker file with this suffix exists.
LIVE_SUFFIX = ".live"

# Silver is queried by key and date, so it is partitioned on both. Gold also receives updates,
# mostly for recent dates, so it uses shorter partition periods.
SILVER_LAYOUT = "year_bucket"
GOLD_LAYOUT = "month_bucket"

# A live feed needs small partitions, since each batch rewrites those it touches. A multi-day
# backfill performs better with large ones.
LIVE_LAYOUTS = ("hour_bucket", "day_bucket", "day")

# Directory and catalog names of the gold tables: the main table, the output of a daily run on
# selected instruments, and the output of the bundled SQL scripts.
GOLD_NAME = "features"
SELECTION_NAME = "selected_features"
PAIR_NAME = "pair"

QUALITY_REPORT_SCHEMA = schemas.build_schema(
    n_rows=schemas.LONG,
    min_dt=schemas.DATE,
    max_dt=schemas.DATE,
    n_missing=schemas.LONG,
)


def feed_table(
    feed: Feed,
    path: str,
    layout: str,
    schema: StructType | None = None,
    n_buckets: int = DEFAULT_BUCKET_COUNT,
) -> Table:
    """Return a table for a feed's rows with the named partition layout."""
    levels = build_layout(layout, feed.key, n_buckets)
    return Table(path, schema or feed.row_schema, levels, feed.row_order)


def with_lineage_fields(schema: StructType) -> StructType:
    """Extend a schema with each row's source response ID, fetch time and position."""
    return schemas.extend_schema(
        schema, payload_id=schemas.LONG, fetched_at=schemas.TIMESTAMP, pos=schemas.INT
    )


@dataclass(frozen=True)
class Store:
    """The raw, silver and gold layers under one root, which is any path or URI Hadoop can write.

    Layout names are those accepted by ``build_layout``; tables built from trades use one of
    ``LIVE_LAYOUTS``. An existing raw table keeps its stored layout. Each full write of a raw,
    silver or gold table allocates one bucket per ``ids_per_bucket`` IDs. Streaming tables are never
    fully rewritten, so they use ``n_buckets`` for the lifetime of the store.

    Two settings tune a store for incremental runs. Setting ``silver_period`` to ``month``
    partitions silver candles like raw, so a correction copies a month instead of a year. Macro
    responses repeat long histories and therefore touch most buckets regardless of bucket size;
    ``series_per_bucket`` gives the macro tables fewer, larger buckets.
    """

    spark: SparkSession
    root: str
    database: str = "market"
    daily_layout: str = "month_bucket"
    intraday_layout: str = "key_day"
    observation_layout: str = "year_bucket"
    n_buckets: int = DEFAULT_BUCKET_COUNT
    live_layout: str = "hour_bucket"
    ids_per_bucket: int = BucketSizing.ids_per_bucket
    series_per_bucket: int | None = None
    silver_period: str | None = None

    @property
    def sizing(self) -> BucketSizing:
        """The default bucket sizing policy."""
        return BucketSizing(self.ids_per_bucket)

    def sizing_of(self, feed: Feed) -> BucketSizing:
        """Return the bucket sizing policy for a feed's raw and silver tables."""
        has_override = feed is OBSERVATION_FEED and self.series_per_bucket
        return BucketSizing(self.series_per_bucket) if has_override else self.sizing

    def path(self, *parts: str) -> str:
        """Return a path under the storage root."""
        return files.join(self.root, *parts)

    def name(self, table: str) -> str:
        """Return a table's qualified catalog name, creating the database if it does not exist."""
        catalog.ensure_database(self.spark, self.database, self.path("catalog"))
        return f"{self.database}.{table}"

    def table_of(
        self, feed: Feed, path: str, layout: str, schema: StructType | None = None
    ) -> Table:
        """Return a table for a feed's rows with this store's bucket count."""
        return feed_table(feed, path, layout, schema, self.n_buckets)

    def raw_candles(self, bar: str = defaults.DAILY_BAR) -> Table:
        """Return a bar width's raw candle table, using the latest compacted generation if any."""
        if not bar.isalnum():
            raise ValueError(f"{bar!r} is not a bar width")
        compacted_dir = self.compacted_candles(bar)
        live_markers = [
            name
            for name in files.list_child_names(self.spark, compacted_dir)
            if name.endswith(LIVE_SUFFIX)
        ]
        if live_markers:
            generation = live_markers[-1].removesuffix(LIVE_SUFFIX)
            layout = generation.partition("-")[2]
            return self._raw(CANDLE_FEED, files.join(compacted_dir, generation), layout)
        layout = (
            self.daily_layout if bar == defaults.DAILY_BAR else self.intraday_layout
        )
        return self._raw(CANDLE_FEED, self.path("raw", "candles", bar), layout)

    def compacted_candles(self, bar: str) -> str:
        """Return the directory containing the compacted generations of a raw candle table."""
        return self.path("raw", "compacted_candles", bar)

    def raw_observations(self) -> Table:
        """Return the raw table of macro observations."""
        path = self.path("raw", "observations")
        return self._raw(OBSERVATION_FEED, path, self.observation_layout)

    def raw_name(self, feed: Feed, *bar: str) -> str:
        """Return the catalog name used when a raw table is registered."""
        return f"{self.database}.{'_'.join(['raw', feed.name, *bar])}"

    def silver_candles(self) -> PublishedTable:
        """Return the silver table of daily candles as of the last rebuild."""
        return replace(self._silver(CANDLE_FEED), period=self.silver_period)

    def silver_observations(self) -> PublishedTable:
        """Return the silver table of macro observations as of the last rebuild."""
        return self._silver(OBSERVATION_FEED)

    def gold(self) -> PublishedTable:
        """Return the all-instrument feature table. Daily runs replace it; other jobs update it."""
        levels = build_layout(GOLD_LAYOUT, "inst_id")
        return replace(
            self.flat_gold(GOLD_NAME), levels=levels, sort_by=("inst_id", "dt")
        )

    def flat_gold(
        self, name: str, schema: StructType = schemas.FEATURES
    ) -> PublishedTable:
        """Return an unpartitioned gold table with the given name."""
        return self._published(name, self.path("gold", name), schema)

    def pair(self) -> PublishedTable:
        """Return the benchmark and volatility index gold table, with its public column names."""
        return self.flat_gold(
            PAIR_NAME, schemas.rename_fields(schemas.FEATURES, defaults.PAIR_COLUMNS)
        )

    def published_tables(self) -> list[PublishedTable]:
        """Return the tables published by the daily run and the SQL scripts, gold before silver."""
        gold_tables = [self.gold(), self.flat_gold(SELECTION_NAME), self.pair()]
        return [*gold_tables, self.silver_candles(), self.silver_observations()]

    def point_names(self) -> None:
        """Point each table's catalog entry at its latest generation, if it has one."""
        for table in self.published_tables():
            table.point_name(self.spark)

    def quarantine(self, feed: Feed) -> Table:
        """Return the table of a feed's invalid responses to refetch, with body and verdict."""
        fetch_month = partition_by_period(
            "month", lambda: utc_date(F.unix_millis("fetched_at"))
        )
        schema = schemas.extend_schema(feed.payload_schema, verdict=schemas.STRING)
        return Table(self.path("quarantine", feed.name), schema, (fetch_month,))

    def landing_report(self, feed: Feed, *parts: str) -> Table:
        """Return the table of row counts and outcomes by key and date for a feed's latest batch."""
        key_schema = schemas.build_schema(**{feed.key: schemas.STRING}, dt=schemas.DATE)
        schema = schemas.extend_schema(
            key_schema, n_rows=schemas.LONG, outcome=schemas.STRING
        )
        return Table(self.path("reports", "landed", feed.name, *parts), schema)

    def quality_report(self) -> Table:
        """Return the single-row table of gold quality metrics from the latest refresh."""
        return Table(self.path("reports", "quality"), QUALITY_REPORT_SCHEMA)

    def _raw(self, feed: Feed, path: str, layout: str) -> Table:
        table = self.table_of(feed, path, layout)
        existing_levels = find_matching_layout(
            discover_partition_columns(self.spark, path), feed.key
        )
        return replace(table, levels=existing_levels) if existing_levels else table

    def _silver(self, feed: Feed) -> PublishedTable:
        path = self.path("silver", feed.name)
        levels = build_layout(SILVER_LAYOUT, feed.key)
        table = self._published(f"silver_{feed.name}", path, feed.row_schema)
        return replace(
            table, levels=levels, sort_by=feed.row_order, sizing=self.sizing_of(feed)
        )

    def _published(self, name: str, path: str, schema: StructType) -> PublishedTable:
        name = f"{self.database}.{name}"
        database_path = self.path("catalog")
        return PublishedTable(
            name, path, schema, sizing=self.sizing, database_path=database_path
        )


def create_scratch_store(spark: SparkSession, label: str, **settings: Any) -> Store:
    """Create an empty store with its own database in the session's shared scratch directory."""
    return Store(
        spark,
        new_scratch_path(spark, label),
        f"wickline_{uuid.uuid4().hex}",
        **settings,
    )
