"""Read partitioned datasets with partition pruning, listing only the directories needed."""

from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wickline import schemas
from wickline.functions.dates import date_literal
from wickline.sources.layouts import PartitionLevel
from wickline.support import files
from wickline.support.listing import listing_by_core
from wickline.support.skew import filter_by_keys

# The partition value that Spark writes for an empty string and reads back as null.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

PartitionValues = tuple[str, ...]


@dataclass(frozen=True)
class PartitionedDataset:
    """A Parquet dataset with a declared schema, partition levels and a sort order within files."""

    path: str
    schema: StructType
    levels: tuple[PartitionLevel, ...] = ()
    sort_by: tuple[str, ...] = ()

    @property
    def level_names(self) -> list[str]:
        """The names of the partition columns."""
        return [level.name for level in self.levels]

    @property
    def stored_schema(self) -> StructType:
        """The schema with the derived partition columns added."""
        derived_fields = {
            level.name: schemas.STRING for level in self.levels if level.derive
        }
        return schemas.extend_schema(self.schema, **derived_fields)

    def read(
        self, spark: SparkSession, folders: Sequence[str] | None = None
    ) -> DataFrame:
        """Read all rows, or only the given partitions. A missing table is read as empty."""
        return self.restore(self._scan(spark, folders))

    def select(
        self,
        spark: SparkSession,
        start: date = date.min,
        end: date = date.max,
        **key_filters: Sequence[str] | None,
    ) -> DataFrame:
        """Read the rows that match ``key_filters`` within an inclusive ``dt`` range.

        Partitions for other IDs and periods are pruned without being listed or opened.
        """
        active_filters = {
            key: list(values)
            for key, values in key_filters.items()
            if values is not None
        }
        conditions = [F.col(key).isin(values) for key, values in active_filters.items()]
        if (start, end) != (date.min, date.max):
            conditions.append(
                F.col("dt").between(date_literal(start), date_literal(end))
            )
        if not (conditions and self.levels):
            return reduce(DataFrame.where, conditions, self.read(spark))
        key_level = next(
            (level for level in self.levels if level.key in active_filters), None
        )
        partition_values = [""]
        if key_level:
            ids = F.lit(active_filters[key_level.key]).cast("array<string>")
            partition_values = (
                spark.sql("VALUES (0)")
                .select(F.transform(ids, key_level.home_of))
                .first()[0]
            )
        folders = self._folders_within(
            spark, key_level, dict.fromkeys(partition_values, (start, end))
        )
        return reduce(DataFrame.where, conditions, self.read(spark, folders))

    def covering(self, ranges_df: DataFrame) -> DataFrame:
        """Read the partitions covering each ID's ``first`` to ``last`` dates in ``ranges_df``."""
        key_level = next(
            (level for level in self.levels if level.key in ranges_df.columns), None
        )
        by_partition = ranges_df.groupBy(key_level.text() if key_level else F.lit(""))
        date_ranges = {
            row[0]: row[1:]
            for row in by_partition.agg(F.min("first"), F.max("last")).collect()
        }
        spark = ranges_df.sparkSession
        return self.read(
            spark,
            (
                self._folders_within(spark, key_level, date_ranges)
                if self.levels
                else None
            ),
        )

    def restore(self, df: DataFrame) -> DataFrame:
        """Conform scanned rows to the schema, restoring empty partition keys read back as null."""
        string_partition_cols = [
            field.name
            for field in self.schema
            if field.name in self.level_names and field.dataType == schemas.STRING
        ]
        if string_partition_cols:
            df = df.withColumns(
                {name: F.coalesce(name, F.lit("")) for name in string_partition_cols}
            )
        return schemas.conform_to_schema(df, self.schema)

    def folders(
        self,
        spark: SparkSession,
        keep: Callable[[PartitionValues], bool] = lambda values: True,
    ) -> list[str]:
        """List the relative partition paths, using one listing call per level.

        ``keep`` receives the partition values down to the current level. Directories it rejects
        are not traversed.
        """
        partition_paths = [""] if files.exists(spark, self.path) else []
        for level in self.levels:
            partition_paths = [
                folder
                for folder in files.list_child_paths(spark, self.path, partition_paths)
                if folder.rpartition("/")[2].startswith(f"{level.name}=")
                and keep(parse_partition_values(folder))
            ]
        return partition_paths

    def folders_between(self, spark: SparkSession, start: date, end: date) -> list[str]:
        """List the partitions that may contain dates in an inclusive range."""
        self._require_levels()
        return self._folders_within(spark, None, {"": (start, end)})

    def homes_of(self, batch: DataFrame) -> list[PartitionValues]:
        """Return the distinct partition values of the rows in ``batch``."""
        self._require_levels()
        return (
            batch.select(*(level.text() for level in self.levels)).distinct().collect()
        )

    def folders_touched_by(self, batch: DataFrame) -> list[str]:
        """List the existing partitions that rows in ``batch`` map to."""
        return self.folders_with(batch.sparkSession, self.homes_of(batch))

    def folders_with(
        self, spark: SparkSession, partition_values: Iterable[PartitionValues]
    ) -> list[str]:
        """List the existing partitions that match any entry in ``partition_values``."""
        depths = range(1, len(self.levels) + 1)
        prefixes = {values[:depth] for values in partition_values for depth in depths}
        return self.folders(spark, prefixes.__contains__)

    def compare(self, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Diff ``batch`` against the table, returning ``n_rows`` and ``outcome`` per batch key.

        ``n_rows`` is the key's row count in the batch. ``outcome`` is ``added`` if the key is new,
        ``unchanged`` if the stored rows are identical (including duplicate counts), and ``changed``
        otherwise. Only the batch's partitions are read. If ``dt`` is a key, the batch's date range
        is also pushed down to the scan to skip files for other days.
        """
        self._require_levels()
        spark = batch.sparkSession
        epoch_day = F.unix_date("dt") if "dt" in keys else F.lit(None)
        by_partition = batch.groupBy(*(level.text() for level in self.levels))
        partition_stats = by_partition.agg(
            F.count("*"), F.min(epoch_day), F.max(epoch_day)
        ).collect()
        if not (
            folders := self.folders_with(spark, (row[:-3] for row in partition_stats))
        ):
            counts_df = batch.groupBy(*keys).agg(F.count("*").alias("n_rows"))
            return counts_df.withColumn("outcome", F.lit("added"))
        existing_df = self.read(spark, folders)
        if epoch_days := [
            day for row in partition_stats for day in row[-2:] if day is not None
        ]:
            date_bounds = (
                F.date_from_unix_date(F.lit(agg_fn(epoch_days)))
                for agg_fn in (min, max)
            )
            existing_df = existing_df.filter(F.col("dt").between(*date_bounds))
        existing_df = filter_by_keys(
            existing_df,
            batch,
            keys,
            "left_semi",
            sum(row[-3] for row in partition_stats),
        )
        incoming_df = schemas.conform_to_schema(batch, self.schema).withColumn(
            "_is_new", F.lit(True)
        )
        combined_df = incoming_df.unionByName(
            existing_df.withColumn("_is_new", F.lit(False))
        )
        counts_df = combined_df.groupBy(*self.schema.names).agg(
            F.count_if("_is_new").alias("_new"),
            F.count_if(~F.col("_is_new")).alias("_old"),
        )
        outcome = (
            F.when(F.sum("_old") == 0, "added")
            .when(F.bool_and(F.col("_new") == F.col("_old")), "unchanged")
            .otherwise("changed")
        )
        return counts_df.groupBy(*keys).agg(
            F.sum("_new").alias("n_rows"), outcome.alias("outcome")
        )

    def _folders_within(
        self,
        spark: SparkSession,
        key_level: PartitionLevel | None,
        date_ranges: Mapping[str, tuple[date, date]],
    ) -> list[str]:
        """List the partitions that overlap the inclusive date range for their ``key_level`` value.

        If ``key_level`` is None, every partition is checked against the overall span of the ranges.
        """
        if not date_ranges:
            return []
        overall_range = min(start for start, _ in date_ranges.values()), max(
            end for _, end in date_ranges.values()
        )

        def overlaps_date_range(values: PartitionValues) -> bool:
            level_values = list(zip(self.levels, values))
            date_range = next(
                (
                    date_ranges.get(value)
                    for level, value in level_values
                    if level is key_level
                ),
                overall_range,
            )
            if date_range in (None, (date.min, date.max)):
                return date_range is not None
            start, end = (day.isoformat() for day in date_range)
            periods = (value for level, value in level_values if level.dated)
            return all(start[: len(period)] <= period <= end for period in periods)

        return self.folders(spark, overlaps_date_range)

    def _scan(self, spark: SparkSession, folders: Sequence[str] | None) -> DataFrame:
        reader = spark.read.schema(schemas.widen_integer_fields(self.stored_schema))
        with listing_by_core(spark):
            if folders:
                paths = self._paths(self.path, folders)
                return reader.option("basePath", self.path).parquet(*paths)
            if folders is None and files.exists(spark, self.path):
                return reader.parquet(self.path)
        return self._no_rows(spark)

    def _paths(self, root: str, folders: Sequence[str]) -> list[str]:
        """Build globs under ``root``, using a period's directory if all its buckets are selected."""
        n_buckets = self.levels[-1].n_buckets if len(self.levels) > 1 else 0
        parents = {folder: folder.rstrip("/").rpartition("/")[0] for folder in folders}
        child_counts = Counter(parents.values())
        paths = (
            parent if child_counts[parent] == n_buckets else folder
            for folder, parent in parents.items()
        )
        return files.build_glob_patterns(root, list(dict.fromkeys(paths)))

    def _no_rows(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self.schema).parquet().limit(0)

    def _require_levels(self) -> None:
        if not self.levels:
            raise ValueError(
                f"{self.path} has no partition folders; overwrite it instead"
            )


def parse_partition_values(folder: str) -> PartitionValues:
    """Parse the partition values from a relative partition path."""
    escaped_values = (segment.partition("=")[2] for segment in folder.split("/"))
    return tuple(
        "" if value == HIVE_DEFAULT_PARTITION else unquote(value)
        for value in escaped_values
    )


def discover_partition_columns(spark: SparkSession, path: str) -> list[str]:
    """Infer the partition column names from the first partition under ``path``, if any."""
    partition_cols = []
    while name := next(
        (name for name in files.list_child_names(spark, path) if "=" in name), None
    ):
        path = files.join(path, name)
        partition_cols.append(name.partition("=")[0])
    return partition_cols
