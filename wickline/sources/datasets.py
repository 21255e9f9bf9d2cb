"""Readers for exported input tables, each a ``<name>.parquet`` file or directory in ``data_dir``."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wickline import defaults, schemas
from wickline.support import files

SCHEMAS = {
    "candle_payloads": schemas.CANDLE_PAYLOADS,
    "observation_payloads": schemas.OBSERVATION_PAYLOADS,
    "daily_candles": schemas.CANDLES,
    "intraday_candles": schemas.CANDLES,
    "macro_observations": schemas.OBSERVATIONS,
    "macro_vintages": schemas.OBSERVATIONS,
    "trades": schemas.TRADES,
}


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet file, directory or Hive-partitioned dataset with an explicit schema.

    Skipping schema inference avoids a footer scan and keeps a key such as ``007`` as a string.
    """
    return schemas.conform_to_schema(
        spark.read.schema(schemas.widen_integer_fields(schema)).parquet(path), schema
    )


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory as they arrive, using an explicit schema."""
    reader = spark.readStream.schema(schemas.widen_integer_fields(schema))
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default Spark ignores a file that is a week older than the newest one it has seen.
    return schemas.conform_to_schema(
        reader.option("maxFileAge", "36500d").parquet(path), schema
    )


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load an exported table by name."""
    return read_parquet(spark, files.join(data_dir, f"{name}.parquet"), SCHEMAS[name])


def apply_to_daily_and_intraday(
    spark: SparkSession, data_dir: str, operator: Callable[[DataFrame, str], DataFrame]
) -> DataFrame:
    """Apply ``operator(candles, bar)`` to the daily and intraday tables and union the results.

    A ``bar`` column identifies each row's bar width.
    """
    tables_by_bar = {
        defaults.DAILY_BAR: "daily_candles",
        defaults.INTRADAY_BAR: "intraday_candles",
    }
    daily, intraday = (
        operator(load(spark, data_dir, name), bar).select(F.lit(bar).alias("bar"), "*")
        for bar, name in tables_by_bar.items()
    )
    return daily.unionByName(intraday)


def load_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load an exported table as a file stream."""
    # The file stream source needs a directory or a glob, and a glob also matches a single file.
    return stream_parquet(
        spark, files.join(data_dir, f"{{{name}.parquet}}"), SCHEMAS[name]
    )
