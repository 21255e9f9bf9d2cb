"""Parquet tables updated in place by full overwrite, by key or by date range.

New keys are appended as new files. Changed keys need Spark's dynamic partition overwrite, which
deletes a partition and then moves the new one in. If the new partition carries over existing rows,
a failure between the two steps would lose them permanently. Such rewrites are therefore staged
under ``_pending`` first, and the next writer publishes anything an interrupted writer left there.
Full overwrites are likewise staged next to the table. No rows are lost, but concurrent readers can
see a partial commit; use ``generations`` for tables that need atomic commits. Each table supports
only one writer at a time.
"""

import json
import secrets
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from wickline import schemas
from wickline.sources.layouts import BucketSizing
from wickline.sources.scans import (
    PartitionValues,
    PartitionedDataset,
    discover_partition_columns,
)
from wickline.support import files
from wickline.support.parallel import meanwhile
from wickline.support.scratch import staged
from wickline.support.skew import deduplicate_with_counts, filter_by_keys, spread

# Spark skips names that start with an underscore when it reads a table.
_PENDING_DIR = "_pending"
_REPLACES = "_REPLACES"
_READY = "_READY"
_CLEARED = "_CLEARED"
_PUBLISHED = "_PUBLISHED"
_ROWS_DIR = "rows"

_MAX_COPIES_PER_CHUNK = 100_000


class OutcomeCounts(NamedTuple):
    """Per-partition counts of the added, changed and unchanged keys in a batch."""

    added: Mapping[PartitionValues, int]
    changed: Mapping[PartitionValues, int]
    unchanged: Mapping[PartitionValues, int]


@dataclass(frozen=True)
class Table(PartitionedDataset):
    """A writable partitioned dataset."""

    def has_folders(self, spark: SparkSession) -> bool:
        """Return whether any partition exists. Raise if its partition columns do not match."""
        partition_cols = discover_partition_columns(spark, self.path)
        if partition_cols and partition_cols != self.level_names:
            raise ValueError(
                f"{self.path} is laid out by {partition_cols}, not by {self.level_names}"
            )
        return bool(partition_cols)

    def folders_touched_by(self, batch: DataFrame) -> list[str]:
        self._require_levels()
        return (
            super().folders_touched_by(batch)
            if self.has_folders(batch.sparkSession)
            else []
        )

    def sized_for(self, df: DataFrame, sizing: BucketSizing) -> "Table":
        """Return a copy of this table with bucket counts sized for a full write of ``df``."""
        return replace(self, levels=sizing.fit(self.levels, df))

    def create(self, df: DataFrame, shuffle: bool = True) -> None:
        """Write the table to its path, which must not exist. See ``overwrite`` for ``shuffle``."""
        self._writer(df, shuffle).save(self.path)

    def overwrite(self, df: DataFrame, *, shuffle: bool = True) -> None:
        """Replace the whole table once all new rows have been written.

        Pass ``shuffle=False`` if each task already holds rows for only a few table partitions.
        """
        with self.replacement(df.sparkSession) as path:
            self._writer(df, shuffle).save(path)

    @contextmanager
    def replacement(self, spark: SparkSession) -> Iterator[str]:
        """Yield a staging path whose contents replace this table if the block succeeds."""
        self._finish_replacement(spark)
        self._refuse_other_content(spark)
        staging_path = files.join(self._replacements, uuid.uuid4().hex)
        try:
            yield files.qualify_path(spark, files.join(staging_path, _ROWS_DIR))
        except BaseException:
            files.remove_staging_path(spark, staging_path)
            raise
        files.touch(spark, files.join(staging_path, _READY))
        self._switch_to(spark, staging_path)
        files.remove_staging_path(spark, files.join(staging_path, _READY))
        files.remove_staging_path(spark, staging_path)

    def append(self, df: DataFrame) -> None:
        """Append rows without checking for existing keys."""
        # With the default attempt ID, the commit would also pick up files left by a killed job.
        attempt_id = secrets.randbelow(2**31 - 1) + 1
        writer = self._writer(df).option(
            "mapreduce.job.application.attempt.id", attempt_id
        )
        writer.mode("append").save(self.path)

    def add_missing(self, batch: DataFrame, keys: Sequence[str]) -> None:
        """Insert rows whose keys do not exist yet. Equal keys must map to the same partition."""
        if partitions := self.folders_touched_by(batch):
            existing_df = self.read(batch.sparkSession, partitions)
            batch = batch.join(existing_df.select(*keys), list(keys), "left_anti")
        self.append(batch)

    def replace(
        self, batch: DataFrame, keys: Sequence[str], touched: DataFrame | None = None
    ) -> None:
        """Replace all existing rows for each key in ``batch`` with the batch's rows for that key.

        Equal keys must map to the same partition, which is rewritten. If the keys are known without
        computing the batch, pass them as ``touched`` to avoid staging it.
        """
        if set(keys) == set(self.level_names):
            self.finish_interrupted(batch.sparkSession)
            self._overwrite_folders(batch)
            return

        def replace_by_key(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
            # Deduplicate the keys so a hot key is not matched against all its duplicates.
            keys_df = (
                (incoming_df if touched is None else touched).select(*keys).distinct()
            )
            return existing_df.join(keys_df, list(keys), "left_anti").unionByName(
                incoming_df
            )

        self.merge(batch, replace_by_key, touched)

    def upsert(self, batch: DataFrame, keys: Sequence[str]) -> None:
        """Like ``replace``, but only rewrite partitions where an existing key's rows changed."""
        self.finish_interrupted(batch.sparkSession)
        if set(keys) == set(self.level_names) or not self.has_folders(
            batch.sparkSession
        ):
            self.replace(batch, keys)
            return
        with (
            staged(schemas.conform_to_schema(batch, self.schema), "batch") as batch,
            staged(self.compare(batch, keys), "outcomes") as diff_df,
        ):
            self.apply(batch, keys, diff_df, self.tally(diff_df))

    def tally(self, diff_df: DataFrame) -> OutcomeCounts:
        """Count the keys in a ``compare`` result by outcome and partition."""
        counts = {outcome: {} for outcome in OutcomeCounts._fields}
        grouped = diff_df.groupBy("outcome", *(level.text() for level in self.levels))
        for outcome, *partition_values, n_keys in grouped.count().collect():
            counts[outcome][tuple(partition_values)] = n_keys
        return OutcomeCounts(**counts)

    def apply(
        self,
        batch: DataFrame,
        keys: Sequence[str],
        diff_df: DataFrame,
        counts: OutcomeCounts,
    ) -> None:
        """Upsert a batch, given its materialized ``compare`` result and the ``tally`` counts.

        Partitions with changed keys are rewritten together with their added keys. All other added
        keys are appended concurrently, without modifying existing files. Unchanged keys are
        skipped. To recover from an interruption, compare and apply again.
        """
        spark, keys = batch.sparkSession, list(keys)
        upsert_keys_df = diff_df.filter(F.col("outcome") != "unchanged").select(*keys)
        if set(keys) == set(self.level_names):
            self.replace(batch.join(upsert_keys_df, keys, "left_semi"), keys)
            return
        if not counts.changed:
            if counts.added:
                self.append(
                    batch.join(upsert_keys_df, keys, "left_semi")
                    if counts.unchanged
                    else batch
                )
            return

        partition_key = F.concat_ws("/", *(level.text() for level in self.levels))
        needs_rewrite = partition_key.isin(
            ["/".join(values) for values in counts.changed]
        )
        n_keys = sum(counts.changed.values()) + sum(counts.added.values())

        def apply_changes(existing_df: DataFrame) -> DataFrame:
            keys_df = upsert_keys_df.filter(needs_rewrite)
            retained_df = filter_by_keys(
                existing_df, keys_df, keys, "left_anti", n_keys
            )
            return retained_df.unionByName(
                filter_by_keys(batch, keys_df, keys, "left_semi", n_keys)
            )

        def append_to_other_partitions() -> None:
            if counts.added.keys() - counts.changed.keys():
                self.append(
                    batch.join(upsert_keys_df.filter(~needs_rewrite), keys, "left_semi")
                )

        partitions = self.folders_with(spark, counts.changed)
        with meanwhile(spark, append_to_other_partitions):
            self.rewrite(spark, partitions, apply_changes)

    def merge(
        self,
        batch: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
        touched: DataFrame | None = None,
    ) -> None:
        """Rewrite the partitions affected by ``batch`` as ``combine(existing_df, batch)``."""
        spark = batch.sparkSession
        self.finish_interrupted(spark)
        batch = schemas.conform_to_schema(batch, self.schema)
        needs_staging = touched is None and self.has_folders(spark)
        with (
            staged(batch, "batch") if needs_staging else nullcontext(batch)
        ) as incoming_df:
            partitions = self.folders_touched_by(
                incoming_df if touched is None else touched
            )
            self._update(
                spark, partitions, lambda existing_df: combine(existing_df, incoming_df)
            )

    def replace_between(self, df: DataFrame, start: date, end: date) -> None:
        """Overwrite an inclusive date range with the rows of ``df`` that fall within it."""
        spark = df.sparkSession
        in_range = F.col("dt").between(start, end)
        incoming_df = schemas.conform_to_schema(df, self.schema).filter(in_range)
        self.finish_interrupted(spark)
        partitions = self.folders_between(spark, start, end)
        self._update(
            spark,
            partitions,
            lambda existing_df: existing_df.filter(~in_range).unionByName(incoming_df),
        )

    def rewrite(
        self,
        spark: SparkSession,
        partitions: Sequence[str],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Replace ``partitions`` with ``transform(existing_df)`` in an all-or-nothing write.

        The result may create new partitions but must not contain rows for any other existing one.
        Call ``finish_interrupted`` before selecting the partitions.
        """
        self._require_levels()
        staging_path = files.join(self.path, _PENDING_DIR, uuid.uuid4().hex)
        self._writer(transform(self.read(spark, partitions))).save(staging_path)
        files.write_text(
            spark, files.join(staging_path, _REPLACES), json.dumps(list(partitions))
        )
        files.touch(spark, files.join(staging_path, _READY))
        self._publish(spark, staging_path)
        # Delete the marker first so that partially deleted staging data is never republished.
        files.remove_staging_path(spark, files.join(staging_path, _READY))
        files.remove_staging_path(spark, staging_path)

    def finish_interrupted(self, spark: SparkSession) -> None:
        """Validate the partition layout and publish data staged by an interrupted writer."""
        self._finish_replacement(spark)
        self.has_folders(spark)
        for name in files.list_child_names(spark, files.join(self.path, _PENDING_DIR)):
            staging_path = files.join(self.path, _PENDING_DIR, name)
            markers = files.list_child_names(spark, staging_path)
            if _READY in markers and _PUBLISHED not in markers:
                self._publish(spark, staging_path)
                files.touch(spark, files.join(staging_path, _PUBLISHED))

    @property
    def _replacements(self) -> str:
        """The sibling directory where full-table replacements are staged."""
        parent, _, name = self.path.rstrip("/").rpartition("/")
        return f"{parent or '.'}/_{name}.next"

    def _unfinished_replacement(self, spark: SparkSession) -> str | None:
        """Return the path of a fully staged but unpublished replacement, if there is one."""
        for name in files.list_child_names(spark, self._replacements):
            markers = files.list_child_names(
                spark, files.join(self._replacements, name)
            )
            if _READY in markers and _PUBLISHED not in markers:
                return files.join(self._replacements, name)
        return None

    def _finish_replacement(self, spark: SparkSession) -> None:
        if staging_path := self._unfinished_replacement(spark):
            self._switch_to(spark, staging_path)
            files.touch(spark, files.join(staging_path, _PUBLISHED))

    def _switch_to(self, spark: SparkSession, staging_path: str) -> None:
        """Truncate the table and move the staged files in. Idempotent; no data is rewritten."""
        data_path = files.join(staging_path, _ROWS_DIR)
        cleared_marker = files.join(staging_path, _CLEARED)
        if not files.exists(spark, self.path):
            files.touch(spark, cleared_marker)
            files.move(spark, data_path, self.path)
            return
        if not files.exists(spark, cleared_marker):
            # A partitioned write of an empty DataFrame produces no data files.
            empty_df = spark.range(0, numPartitions=1).withColumn("part", F.col("id"))
            writer = empty_df.write.option(
                "partitionOverwriteMode", "static"
            ).partitionBy("part")
            writer.mode("overwrite").parquet(self.path)
            files.touch(spark, cleared_marker)
        for name in files.list_child_names(spark, data_path):
            if not name.startswith(("_", ".")):
                files.move(
                    spark, files.join(data_path, name), files.join(self.path, name)
                )

    def _scan(self, spark: SparkSession, partitions: Sequence[str] | None) -> DataFrame:
        """Read the table, accounting for any interrupted full-table replacement."""
        if not (staging_path := self._unfinished_replacement(spark)):
            return super()._scan(spark, partitions)
        if partitions is not None:
            raise RuntimeError(f"{self.path} is half replaced; run its job again")
        staged_df = PartitionedDataset(
            files.join(staging_path, _ROWS_DIR), self.schema, self.levels
        ).read(spark)
        if not files.exists(spark, files.join(staging_path, _CLEARED)):
            return staged_df
        return staged_df.unionByName(self.restore(super()._scan(spark, None)))

    def _update(
        self,
        spark: SparkSession,
        partitions: Sequence[str],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Run a retryable rewrite, staging it only if existing rows could be lost."""
        if partitions:
            self.rewrite(spark, partitions, transform)
        else:
            self._overwrite_folders(transform(self._no_rows(spark)))

    def _publish(self, spark: SparkSession, staging_path: str) -> None:
        pending = PartitionedDataset(staging_path, self.schema, self.levels)
        self._overwrite_folders(pending.read(spark), shuffle=False)
        # Dynamic overwrite skips partitions that have no rows left, so clear them explicitly.
        replaced = json.loads(
            files.read_text(spark, files.join(staging_path, _REPLACES))
        )
        for partition in sorted(
            {name.rstrip("/") for name in replaced} - set(pending.folders(spark))
        ):
            empty_df = self._no_rows(spark).drop(*self.level_names)
            empty_df.write.mode("overwrite").parquet(files.join(self.path, partition))

    def _overwrite_folders(self, df: DataFrame, shuffle: bool = True) -> None:
        self._require_levels()
        writer = self._writer(df, shuffle).mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").save(self.path)

    def _writer(self, df: DataFrame, shuffle: bool = True) -> DataFrameWriter:
        df = schemas.conform_to_schema(df, self.schema)
        if not self.levels:
            return df.write.format("parquet")
        derived_cols = {
            level.name: level.text() for level in self.levels if level.derive
        }
        df = df.withColumns(derived_cols) if derived_cols else df
        df = self._gather_folders(df) if shuffle else df
        sorted_df = df.sortWithinPartitions(
            *dict.fromkeys([*self.level_names, *self.sort_by])
        )
        return sorted_df.write.format("parquet").partitionBy(*self.level_names)

    def _gather_folders(self, df: DataFrame) -> DataFrame:
        """Shuffle by the partition columns so that tasks write fewer, larger files."""
        partition_cols = self.level_names
        if not any(level.per_key for level in self.levels):
            # Rebalancing splits large partitions across tasks and coalesces small ones.
            return df.hint("rebalance", *partition_cols)
        # A per-key partition is a single file, with distinct rows bounded by the time range.
        # Duplicates are shuffled as a count, which the writing task expands in chunks to keep the
        # arrays small.
        deduped_df = spread(deduplicate_with_counts(df, "_copies"), *partition_cols)
        remaining_counts = F.sequence(
            F.col("_copies"), F.lit(1), F.lit(-_MAX_COPIES_PER_CHUNK)
        )
        copies = F.array_repeat(
            F.lit(0), F.least("_left", F.lit(_MAX_COPIES_PER_CHUNK)).cast("int")
        )
        expanded_df = deduped_df.withColumn(
            "_left", F.explode(remaining_counts)
        ).withColumn("_copy", F.explode(copies))
        return expanded_df.select(*df.columns)

    def _refuse_other_content(self, spark: SparkSession) -> None:
        """Raise if the path holds non-table content, which an overwrite would delete."""
        for name in files.list_child_names(spark, self.path):
            if not (name.startswith(("_", ".", "part-")) or "=" in name):
                raise ValueError(
                    f"{self.path} is not a Parquet table: it holds {name!r}"
                )
