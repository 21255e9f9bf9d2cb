"""Scratch storage in the shared ``spark.checkpoint.dir`` directory that survives executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from wickline.support import files

SCRATCH_DIR_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Per session: the number of open workspaces and the setting to restore when the last one closes.
_workspaces: dict[SparkSession, tuple[int, str]] = {}
_workspaces_lock = threading.Lock()


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the session's configured directory for intermediate results.

    Local sessions fall back to a temporary directory. Clusters must configure one explicitly,
    because remote executors cannot access a directory that is local to the driver.
    """
    sc = spark.sparkContext
    scratch_dir = spark.conf.get(SCRATCH_DIR_SETTING, None) or sc.getCheckpointDir()
    if scratch_dir:
        return scratch_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SCRATCH_DIR_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wickline-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the scratch directory."""
    return files.join(get_scratch_dir(spark), "wickline", f"{label}-{uuid.uuid4().hex}")


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to the scratch directory and read them back.

    This truncates the lineage, freezes nondeterministic values and gives the planner accurate size
    statistics. The result can be read repeatedly and survives executor loss.
    """
    return _write_and_read(rows, new_scratch_path(rows.sparkSession, label))


@contextmanager
def staged(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files when the block exits."""
    path = new_scratch_path(rows.sparkSession, label)
    try:
        yield _write_and_read(rows, path)
    finally:
        files.remove_staging_path(rows.sparkSession, path)


class Workspace:
    """Context manager that holds a job's intermediate tables and deletes them on exit.

    Within the block, Spark also cleans up shuffle files after each action, so a multi-step job
    only needs enough disk space for its largest step.
    """

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._spark, self._label = spark, label
        self._folder = new_scratch_path(spark, label)

    def __enter__(self) -> "Workspace":
        with _workspaces_lock:
            initial_state = 0, self._spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
            ref_count, original_value = _workspaces.get(self._spark, initial_state)
            _workspaces[self._spark] = ref_count + 1, original_value
            self._spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
        return self

    def __exit__(self, *_) -> None:
        with _workspaces_lock:
            ref_count, original_value = _workspaces.pop(self._spark)
            if ref_count > 1:
                _workspaces[self._spark] = ref_count - 1, original_value
            else:
                self._spark.conf.set(_SHUFFLE_CLEANUP_SETTING, original_value)
        files.remove_staging_path(self._spark, self._folder)

    def save(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` for use until the workspace closes."""
        return _write_and_read(rows, files.join(self._folder, uuid.uuid4().hex))

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` so that they remain readable after the workspace closes."""
        return materialize(rows, self._label)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
