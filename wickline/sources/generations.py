"""Versioned catalog tables with atomic publishing.

Data files are immutable. Every write goes to a new directory under ``builds`` and contains either
the full table or only the partitions changed by an update. The write is committed as a *generation*
(a table snapshot) by adding a small manifest under ``generations``, after which one ``ALTER VIEW``
switches the catalog view to it. If a job fails at any step, the manifest and the view each resolve
to a complete snapshot, either the old one or the new one.

Each manifest records the ID of the run that committed it, and the previous manifest describes what
that run replaced. This allows diffs and rollbacks without copying data. Concurrent writers to the
same table are not supported.
"""

import json
import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wickline import schemas
from wickline.functions.dates import date_literal
from wickline.sources import catalog
from wickline.sources.layouts import (
    PartitionLevel,
    BucketSizing,
    bucket_count,
    get_partition_period,
    with_buckets,
    with_period,
)
from wickline.sources.scans import (
    PartitionValues,
    PartitionedDataset,
    parse_partition_values,
)
from wickline.sources.tables import Table
from wickline.support import files
from wickline.support.listing import listing_by_core

_MANIFEST_NAME_PATTERN = re.compile(r"([0-9]{9})-(.*)\.json")

Provenance = Mapping[str, Any]


@dataclass(frozen=True)
class Generation(PartitionedDataset):
    """A snapshot of a published table, backed by immutable files under ``path``.

    ``build`` is the ID of the last full write. ``updates`` maps each partition changed since then
    to the write that now contains it, or to None if it was emptied. Generation 0 has no build and
    no rows. ``origin`` records the exact provenance of the rows, if known. ``caught_up`` is the
    number of the latest generation since the build that was an incremental refresh in place of a
    full rebuild.
    """

    number: int = 0
    run_id: str = ""
    build: str | None = None
    updates: Mapping[str, str | None] = field(default_factory=dict)
    origin: Provenance = field(default_factory=dict)
    caught_up: int = 0

    @property
    def writes(self) -> set[str]:
        """The write directories under ``path`` that this generation references."""
        return {self.build, *self.updates.values()} - {None}

    def folders(
        self,
        spark: SparkSession,
        keep: Callable[[PartitionValues], bool] = lambda values: True,
    ) -> list[str]:
        base_folders = self.whole_build().folders(spark, keep) if self.build else []
        updated_folders = [
            name
            for name, write_id in self.updates.items()
            if write_id and keep(parse_partition_values(name))
        ]
        return [
            name for name in base_folders if name not in self.updates
        ] + updated_folders

    def read_apart_from(self, spark: SparkSession, other: "Generation") -> DataFrame:
        """Read the partitions whose files are not shared with ``other``."""
        if self.build != other.build:
            return self.read(spark)
        changed_folders = {
            name for name, _ in self.updates.items() ^ other.updates.items()
        }
        return self.read(
            spark, [name for name in self.folders(spark) if name in changed_folders]
        )

    def whole_build(self) -> PartitionedDataset:
        """Return the dataset from the last full write, without later updates."""
        return PartitionedDataset(
            files.join(self.path, self.build), self.schema, self.levels
        )

    def replaced_by(
        self, batch: DataFrame, keys: Sequence[str]
    ) -> tuple[list[str], DataFrame]:
        """Return the affected partitions and their rows after upserting ``batch`` on ``keys``.

        ``batch`` is evaluated more than once, so it should be cheap to read.
        """
        folders = self.folders_touched_by(batch)
        batch_keys_df = batch.select(*keys).distinct()
        retained_df = self.read(batch.sparkSession, folders).join(
            batch_keys_df, list(keys), "left_anti"
        )
        return folders, retained_df.unionByName(
            schemas.conform_to_schema(batch, self.schema)
        )

    def missing_writes(self, spark: SparkSession) -> set[str]:
        """Return the referenced write directories that have been expired."""
        return self.writes - set(files.list_child_names(spark, self.path))

    def require_files(self, spark: SparkSession) -> None:
        """Raise if a write directory was expired, to avoid silently returning partial data."""
        if missing := self.missing_writes(spark):
            raise FileNotFoundError(
                f"generation {self.number} needs {missing} in {self.path}"
            )

    def _scan(self, spark: SparkSession, folders: Sequence[str] | None) -> DataFrame:
        self.require_files(spark)
        if self.build and not self.updates:
            return self.whole_build().read(spark, folders)
        folders_by_root = defaultdict(list)
        for name in self.folders(spark) if folders is None else folders:
            folders_by_root[
                files.join(self.path, self.updates.get(name, self.build))
            ].append(name)
        paths = [
            path
            for root, names in folders_by_root.items()
            for path in self._paths(root, names)
        ]
        reader = spark.read.schema(self.schema).option("recursiveFileLookup", True)
        with listing_by_core(spark):
            return reader.parquet(*paths) if paths else self._no_rows(spark)


@dataclass(frozen=True)
class PublishedTable:
    """A versioned table at ``path`` whose latest generation is exposed as the view ``name``.

    All ``levels`` are derived partition columns. Each full build picks its bucket count using
    ``sizing``, and ``overwrite`` partitions dates by ``period`` if set. A generation is always read
    with the layout it was written with, regardless of these settings. If the database does not
    exist, it is created at ``database_path``.
    """

    name: str
    path: str
    schema: StructType
    levels: tuple[PartitionLevel, ...] = ()
    sort_by: tuple[str, ...] = ()
    sizing: BucketSizing = BucketSizing()
    database_path: str | None = None
    period: str | None = None

    def current(self, spark: SparkSession) -> Generation:
        """Return the latest generation."""
        return self._load(spark, max(self._records(spark), default=None))

    def generation(self, spark: SparkSession, number: int) -> Generation:
        """Return a generation by number. Numbering starts at 1; 0 is the initial empty table."""
        manifest_names = {
            int(_MANIFEST_NAME_PATTERN.match(name)[1]): name
            for name in self._records(spark)
        }
        if number and number not in manifest_names:
            raise ValueError(f"{self.name} has no generation {number}")
        return self._load(spark, manifest_names.get(number))

    def made_by(self, spark: SparkSession, run_id: str) -> Generation | None:
        """Return the generation published by ``run_id``, or None if there is none."""
        run_manifests = [
            name
            for name in self._records(spark)
            if _MANIFEST_NAME_PATTERN.match(name)[2] == run_id
        ]
        return self._load(spark, run_manifests[0]) if run_id and run_manifests else None

    def history(self, spark: SparkSession, limit: int) -> list[Generation]:
        """Return the latest ``limit`` generations, newest first."""
        return [self._load(spark, name) for name in self._records(spark)[::-1][:limit]]

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the current snapshot. The result is unaffected by later writes."""
        return self.current(spark).read(spark)

    def select(
        self,
        spark: SparkSession,
        start: date = date.min,
        end: date = date.max,
        **key_filters: Sequence[str] | None,
    ) -> DataFrame:
        """Read the current rows for the given IDs and date range, with partition pruning."""
        return self.current(spark).select(spark, start, end, **key_filters)

    def read_by_name(self, spark: SparkSession) -> DataFrame:
        """Read the table through its catalog view."""
        return spark.table(catalog.quote_name(self.name)).select(*self.schema.names)

    def overwrite(
        self,
        rows: DataFrame,
        run_id: str = "",
        ids: DataFrame | None = None,
        origin: Provenance | None = None,
        source_partition_cols: Sequence[str] = (),
    ) -> None:
        """Publish ``rows`` as the full table, unless this run has already published it.

        If given, ``ids`` is used as a cheaper substitute for ``rows`` when sizing the buckets.
        The shuffle is skipped when ``source_partition_cols`` matches this table's partitioning.
        """
        spark = rows.sparkSession
        if self.made_by(spark, run_id):
            self.point_name(spark)
            return
        levels = with_period(self.levels, self.period)
        levels = self.sizing.fit(levels, rows if ids is None else ids)
        with self.building(
            spark, bucket_count(levels), run_id, origin, self.period
        ) as path:
            table = Table(path, self.schema, levels, self.sort_by)
            table.create(rows, table.level_names != list(source_partition_cols))

    @contextmanager
    def building(
        self,
        spark: SparkSession,
        n_buckets: int,
        run_id: str = "",
        origin: Provenance | None = None,
        period: str | None = None,
    ) -> Iterator[str]:
        """Yield a new path for a full table write, and publish it if the block succeeds."""
        number = self.current(spark).number + 1
        levels = self._levels(period, n_buckets)
        with self._new_write(spark) as build_id:
            yield files.qualify_path(spark, files.join(self._builds, build_id))
        generation = Generation(
            self._builds, self.schema, levels, self.sort_by, number, run_id, build_id
        )
        self._publish(spark, replace(generation, origin=origin or {}))

    def replace(self, batch: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``batch``, replacing all stored rows for its keys. It should be cheap to read."""
        base = self.current(batch.sparkSession)
        self._update(base, *base.replaced_by(batch, keys))

    def catch_up(
        self,
        base: Generation,
        folders: Sequence[str],
        rows: DataFrame,
        run_id: str,
        origin: Provenance,
        source_partition_cols: Sequence[str] = (),
    ) -> None:
        """Refresh ``folders`` in ``base`` with ``rows`` instead of rebuilding from ``origin``."""
        metadata = {"run_id": run_id, "origin": origin, "caught_up": base.number + 1}
        updated = self._updated(
            base, folders, rows, base.level_names != list(source_partition_cols)
        )
        self._publish(rows.sparkSession, replace(updated, **metadata))

    def replace_between(self, rows: DataFrame, start: date, end: date) -> None:
        """Overwrite an inclusive date range with the ``rows`` that fall within it."""
        spark = rows.sparkSession
        in_range = F.col("dt").between(*map(date_literal, (start, end)))
        base = self.current(spark)
        incoming_df = schemas.conform_to_schema(rows, self.schema).filter(in_range)
        folders = base.folders_between(spark, start, end)
        retained_df = base.read(spark, folders).filter(~in_range.eqNullSafe(True))
        self._update(base, folders, retained_df.unionByName(incoming_df))

    def bring_back(
        self, spark: SparkSession, target: Generation, run_id: str = ""
    ) -> None:
        """Roll back by republishing an earlier generation. This is a metadata-only operation."""
        target.require_files(spark)
        self._publish(
            spark, replace(target, number=self.current(spark).number + 1, run_id=run_id)
        )

    def point_name(self, spark: SparkSession) -> None:
        """Point the view at the latest generation, e.g. after a failure or in a new catalog."""
        if not (recent := self.history(spark, 2)):
            return
        if self.database_path:
            catalog.ensure_database(
                spark, self.name.rpartition(".")[0], self.database_path
            )
        catalog.create_or_alter_view(spark, self.name, self._declare(spark, recent[0]))
        # Retain the previous backing tables for queries that resolved the view before the switch.
        catalog.drop_backing_tables(
            spark, self.name, {name for gen in recent for name in self._parts(gen)}
        )

    def unused_folders(self, spark: SparkSession, keep: int) -> list[str]:
        """List directories unreferenced by the latest ``keep`` generations, for the owner to expire.

        The result also includes the directory of any write still in progress.
        """
        referenced = {
            write_id
            for gen in self.history(spark, max(keep, 1))
            for write_id in gen.writes
        }
        unreferenced = sorted(
            set(files.list_child_names(spark, self._builds)) - referenced
        )
        return [files.join(self._builds, write_id) for write_id in unreferenced]

    @property
    def _builds(self) -> str:
        return files.join(self.path, "builds")

    def _levels(self, period: str | None, n_buckets: int) -> tuple[PartitionLevel, ...]:
        return with_buckets(with_period(self.levels, period), n_buckets)

    def _record_path(self, *parts: str) -> str:
        return files.join(self.path, "generations", *parts)

    def _records(self, spark: SparkSession) -> list[str]:
        return list(
            filter(
                _MANIFEST_NAME_PATTERN.fullmatch,
                files.list_child_names(spark, self._record_path()),
            )
        )

    def _load(self, spark: SparkSession, manifest_name: str | None) -> Generation:
        empty = Generation(self._builds, self.schema, self.levels, self.sort_by)
        if manifest_name is None:
            return empty
        number, run_id = _MANIFEST_NAME_PATTERN.match(manifest_name).groups()
        manifest = json.loads(files.read_text(spark, self._record_path(manifest_name)))
        return replace(
            empty,
            schema=StructType.fromJson(manifest["schema"]),
            levels=self._levels(manifest.get("period"), manifest["n_buckets"]),
            number=int(number),
            run_id=run_id,
            build=manifest["build"],
            updates=manifest["updates"],
            origin=manifest.get("origin", {}),
            caught_up=manifest.get("caught_up", 0),
        )

    @contextmanager
    def _new_write(self, spark: SparkSession) -> Iterator[str]:
        write_id = uuid.uuid4().hex
        try:
            yield write_id
        except BaseException:
            files.remove_staging_path(spark, files.join(self._builds, write_id))
            raise

    def _update(
        self, base: Generation, folders: Sequence[str], rows: DataFrame
    ) -> None:
        if base.build:
            self._publish(rows.sparkSession, self._updated(base, folders, rows))
        else:
            self.overwrite(rows)

    def _updated(
        self,
        base: Generation,
        folders: Sequence[str],
        rows: DataFrame,
        shuffle: bool = True,
    ) -> Generation:
        """Write ``rows`` once and return the next generation, where they replace ``folders``."""
        spark = rows.sparkSession
        with self._new_write(spark) as write_id:
            update_table = Table(
                files.join(self._builds, write_id),
                base.schema,
                base.levels,
                base.sort_by,
            )
            update_table.create(rows, shuffle)
        new_updates = dict.fromkeys(folders) | dict.fromkeys(
            update_table.folders(spark), write_id
        )
        updates = {**base.updates, **new_updates}
        return replace(
            base, number=base.number + 1, run_id="", updates=updates, origin={}
        )

    def _publish(self, spark: SparkSession, generation: Generation) -> None:
        if self.current(spark).number != generation.number - 1:
            raise RuntimeError(f"another job has published {self.name} meanwhile")
        manifest = {
            "build": generation.build,
            "updates": dict(generation.updates),
            "origin": dict(generation.origin),
            "caught_up": generation.caught_up,
            "period": get_partition_period(generation.levels),
            "n_buckets": bucket_count(generation.levels),
            "schema": generation.schema.jsonValue(),
        }
        manifest_path = self._record_path(
            f"{generation.number:09d}-{generation.run_id}.json"
        )
        files.write_text_atomically(spark, manifest_path, json.dumps(manifest))
        self.point_name(spark)

    def _parts(self, generation: Generation) -> tuple[str, str]:
        """Return the external table names for a generation's full build and its updates."""
        build_key = [self.path, generation.build]
        updates = sorted(generation.updates.items())
        return catalog.backing_table_name(
            self.name, build_key
        ), catalog.backing_table_name(self.name, build_key, updates)

    def _declare(self, spark: SparkSession, generation: Generation) -> str:
        """Register a generation's backing tables in the catalog and return the view query."""
        bucket_cols = {level.name for level in generation.levels if level.n_buckets}
        view_fields = [
            column
            for column in generation.stored_schema
            if column.name not in bucket_cols
        ]
        if not generation.build:
            return catalog.build_empty_query(view_fields)
        build_table_name, updates_table_name = self._parts(generation)
        dataset = generation.whole_build()
        updates = generation.updates
        catalog.register_backing_table(spark, build_table_name, dataset)
        queries = [
            catalog.build_backing_table_query(
                build_table_name, dataset, view_fields, leave_out=list(updates)
            )
        ]
        roots = {
            name: files.join(self._builds, write_id)
            for name, write_id in updates.items()
            if write_id
        }
        if roots:
            catalog.register_backing_table(spark, updates_table_name, dataset, roots)
            queries.append(
                catalog.build_backing_table_query(
                    updates_table_name, dataset, view_fields
                )
            )
        return " UNION ALL ".join(queries)
