"""Hadoop file system operations that the DataFrame API does not provide."""

import uuid
from collections.abc import Callable, Sequence
from functools import cache, reduce

from py4j.java_gateway import JavaObject, JVMView
from pyspark.sql import SparkSession

_FOLDERS_PER_GLOB = 100


def join(root: str, *parts: str) -> str:
    """Join path components onto ``root``, which may be a local path or a URI."""
    return "/".join([root.rstrip("/"), *parts])


@cache
def _get_jvm_callable(jvm: JVMView, *names: str) -> Callable[..., JavaObject]:
    """Resolve a JVM class or static method. Cached because each lookup is a Py4J call."""
    return reduce(getattr, names, jvm)


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _get_jvm_callable(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def get_hadoop_setting(spark: SparkSession, name: str) -> str | None:
    """Return a Hadoop configuration value as seen by the session's readers and writers."""
    return spark._jsparkSession.sessionState().newHadoopConf().get(name)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_child_paths(
    spark: SparkSession, root: str, folders: Sequence[str]
) -> list[str]:
    """Return the sorted direct children of ``folders``, which must all have the same depth.

    Input and output paths are relative to ``root``. They are passed to and from the JVM as a single
    string, so the number of Py4J calls stays constant.
    """
    if not folders:
        return []
    fs, _ = _get_filesystem_and_path(spark, root)
    split = _get_jvm_callable(
        spark._jvm, "org.apache.commons.lang3.StringUtils", "split"
    )
    path_strings = split("\0".join(join(root, folder) for folder in folders), "\0")
    parent_paths = _get_jvm_callable(
        spark._jvm, "org.apache.hadoop.util.StringUtils", "stringToPath"
    )(path_strings)
    depth = folders[0].count("/") + 2 if folders[0] else 1
    return _extract_path_suffixes(spark, fs.listStatus(parent_paths), depth)


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return (
        _extract_path_suffixes(spark, fs.listStatus(hadoop_path), 1)
        if fs.exists(hadoop_path)
        else []
    )


def _extract_path_suffixes(
    spark: SparkSession, listed: JavaObject, depth: int
) -> list[str]:
    paths = _get_jvm_callable(
        spark._jvm, "org.apache.hadoop.fs.FileUtil", "stat2Paths"
    )(listed)
    joined_paths = _get_jvm_callable(spark._jvm, "scala.Predef", "genericWrapArray")(
        paths
    ).mkString("\0")
    return sorted(
        "/".join(path.split("/")[-depth:]) for path in joined_paths.split("\0") if path
    )


def build_glob_patterns(root: str, folders: Sequence[str]) -> list[str]:
    """Build a compact list of glob patterns matching exactly ``folders`` under ``root``."""
    glob_unsafe = {folder for folder in folders if "," in folder or "}" in folder}
    # A slash in each alternative makes Hadoop look it up directly instead of listing its siblings.
    glob_safe = [f"{folder}/" for folder in folders if folder not in glob_unsafe]
    groups = (
        glob_safe[i : i + _FOLDERS_PER_GLOB]
        for i in range(0, len(glob_safe), _FOLDERS_PER_GLOB)
    )
    return [
        join(root, name)
        for name in (*glob_unsafe, *("{" + ",".join(g) + "}" for g in groups))
    ]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file and any missing parent directories."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.create(hadoop_path, True).close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Atomically write a small text file to ``path``, which must not exist."""
    temp_path = join(path.rpartition("/")[0], f"_draft-{uuid.uuid4().hex}")
    write_text(spark, temp_path, text)
    move(spark, temp_path, path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory to ``target``, which must not exist."""
    fs, source_path = _get_filesystem_and_path(spark, source)
    target_path = _get_jvm_callable(spark._jvm, "org.apache.hadoop.fs.Path")(target)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def remove_staging_path(spark: SparkSession, path: str) -> None:
    """Recursively delete a uniquely named staging path that the caller created in this run."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.delete(hadoop_path, True)
