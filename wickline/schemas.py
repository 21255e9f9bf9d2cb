"""Explicit schemas for each table type, shared by reads, writes and catalog entries."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()

PRICE_COLUMNS = ("open", "high", "low", "close")
VOLUME_COLUMNS = ("volume", "vol_ccy", "vol_ccy_quote")


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return ``schema`` with ``columns`` appended."""
    return StructType(schema.fields + build_schema(**columns).fields)


def rename_fields(schema: StructType, renames: Mapping[str, str]) -> StructType:
    """Return ``schema`` with fields renamed using the old-to-new mapping ``renames``."""
    return build_schema(
        **{renames.get(field.name, field.name): field.dataType for field in schema}
    )


def widen_integer_fields(schema: StructType) -> StructType:
    """Widen int fields to long for Parquet reads, since pandas writes 64-bit integers.

    Spark can read 32-bit integers as 64-bit, but not the reverse.
    """
    return build_schema(
        **{
            field.name: LONG if field.dataType == INT else field.dataType
            for field in schema
        }
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, reorder and cast the columns of ``df`` to match ``schema``."""
    actual_types = {field.name: field.dataType for field in df.schema}
    casts = {
        field.name: F.col(field.name).cast(field.dataType)
        for field in schema
        if actual_types.get(field.name) != field.dataType
    }
    df = df.withColumns(casts) if casts else df
    return df if list(actual_types) == schema.names else df.select(*schema.names)


CANDLES = build_schema(
    ts=LONG,
    **dict.fromkeys(PRICE_COLUMNS + VOLUME_COLUMNS, DOUBLE),
    confirm=INT,
    inst_id=STRING,
    dt=DATE
)
OBSERVATIONS = build_schema(
    value=DOUBLE, realtime_start=STRING, realtime_end=STRING, series_id=STRING, dt=DATE
)
TRADES = build_schema(
    trade_id=LONG,
    inst_id=STRING,
    ts=LONG,
    price=DOUBLE,
    qty=DOUBLE,
    side=STRING,
    received_ts=LONG,
)
CANDLE_PAYLOADS = build_schema(
    payload_id=LONG,
    inst_id=STRING,
    bar=STRING,
    fetched_at=TIMESTAMP,
    http_status=INT,
    body=STRING,
)
OBSERVATION_PAYLOADS = build_schema(
    payload_id=LONG,
    series_id=STRING,
    observation_start=DATE,
    fetched_at=TIMESTAMP,
    http_status=INT,
    body=STRING,
)
FEATURES = build_schema(
    dt=DATE,
    inst_id=STRING,
    close=DOUBLE,
    log_ret=DOUBLE,
    roll_vol=DOUBLE,
    macro_value=DOUBLE,
)
