"""Load response bodies saved as plain files by a fetcher into a DataFrame of responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline import schemas
from wickline.sources.responses import Feed

_SAVED_HTTP_STATUS = 200


def read_saved_bodies(spark: SparkSession, feed: Feed, path: str) -> DataFrame:
    """Read one response per file, taking the request parameters from its partition path.

    Candles are stored under ``inst_id=<id>/bar=<width>/`` and observations under
    ``series_id=<id>/``. ``fetched_at`` is the file's modification time, and ``payload_id`` is a
    hash of the file path and that time.
    """
    partition_cols = [
        name for name in (feed.key, "bar") if name in feed.payload_schema.names
    ]
    schema = schemas.build_schema(
        **dict.fromkeys(["body", *partition_cols], schemas.STRING)
    )
    modified_at = F.col("_metadata.file_modification_time")
    bodies_df = spark.read.schema(schema).text(path, wholetext=True)
    return schemas.conform_to_schema(
        bodies_df.withColumns(
            {
                "payload_id": F.xxhash64("_metadata.file_path", modified_at),
                "fetched_at": modified_at,
                "http_status": F.lit(_SAVED_HTTP_STATUS),
                "observation_start": F.lit(None),
            }
        ),
        feed.payload_schema,
    )
