"""Direct file access from Spark tasks through PyArrow, using the session's storage settings."""

from typing import NamedTuple
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from wickline.support import files

_SCHEMES = ("file", "hdfs", "viewfs", "gs", "s3", "s3a")
# Maps each PyArrow S3 option to the suffix of the equivalent Hadoop config key.
_S3_OPTIONS = {
    "endpoint_override": "endpoint",
    "region": "endpoint.region",
    "access_key": "access.key",
    "secret_key": "secret.key",
    "session_token": "session.token",
}
_READ_AHEAD_BYTES = 1 << 20


class Storage(NamedTuple):
    """File system settings that a task needs to access a fully qualified Hadoop path."""

    scheme: str
    options: dict[str, str]

    @property
    def is_reachable(self) -> bool:
        """Whether PyArrow supports this scheme. Other schemes are only accessible through Spark."""
        return self.scheme in _SCHEMES

    def locate(self, uri: str) -> tuple[fs.FileSystem, str]:
        """Resolve ``uri`` to a PyArrow file system and path."""
        path = uri.partition(":")[2]
        if self.scheme == "file":
            return fs.LocalFileSystem(), path
        if self.scheme in ("s3", "s3a"):
            return fs.S3FileSystem(**self.options), path.lstrip("/")
        return fs.FileSystem.from_uri(f"{self.scheme}:{quote(path, '/:@')}")


def resolve_storage(spark: SparkSession, uri: str) -> Storage:
    """Resolve storage settings for a qualified path. Per-bucket S3 settings take precedence."""
    parsed_uri = urlsplit(uri)
    if parsed_uri.scheme not in ("s3", "s3a"):
        return Storage(parsed_uri.scheme, {})

    def get_setting(name: str) -> str | None:
        bucket_value = files.get_hadoop_setting(
            spark, f"fs.s3a.bucket.{parsed_uri.netloc}.{name}"
        )
        return bucket_value or files.get_hadoop_setting(spark, f"fs.s3a.{name}")

    options = {
        option: value
        for option, name in _S3_OPTIONS.items()
        if (value := get_setting(name))
    }
    if get_setting("connection.ssl.enabled") == "false":
        options["scheme"] = "http"
    if not options.keys() & {"endpoint_override", "region"}:
        options["region"] = fs.resolve_s3_region(parsed_uri.netloc)
    return Storage(parsed_uri.scheme, options)


class RangedBytes:
    """File wrapper with bytes-style slicing, backed by range reads and a read-ahead buffer."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file, self._size = file, file.size()
        self._first, self._held = 0, b""

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, byte_range: slice) -> bytes:
        start, stop, _ = byte_range.indices(self._size)
        if not self._first <= start <= stop <= self._first + len(self._held):
            read_size = min(max(stop - start, _READ_AHEAD_BYTES), self._size - start)
            self._first, self._held = start, self._file.read_at(read_size, start)
        return self._held[start - self._first : stop - self._first]
