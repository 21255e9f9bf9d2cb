"""Test data builders. All prices, values and response bodies are synthetic."""

import json
import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wickline import schemas
from wickline.functions.dates import DAY_MS
from wickline.sources.datasets import SCHEMAS

START = date(2024, 1, 1)
EDGE_CASE_IDS = ("007", "a/b", "x=y%20", "Ø é:*", "it's", "low-usdt", "LOW-USDT", "")


def day(offset: int) -> date:
    return START + timedelta(days=offset)


def midnight_epoch_ms(offset: int) -> int:
    return (day(offset) - date(1970, 1, 1)).days * DAY_MS


def create_arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType
) -> DataFrame:
    """Create a DataFrame from the given rows, filling missing columns with null."""
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def make_candle(
    inst_id: str, offset: int, close: float | None, ms: int = 0, **overrides
) -> dict:
    values = {
        **dict.fromkeys(schemas.PRICE_COLUMNS, close),
        **dict.fromkeys(schemas.VOLUME_COLUMNS, 1.0),
    }
    keys = {"inst_id": inst_id, "dt": day(offset), "ts": midnight_epoch_ms(offset) + ms}
    return {**keys, **values, "confirm": 1, **overrides}


def history(inst_id: str, closes: Sequence[float | None], first: int = 0) -> list[dict]:
    """Build daily candles for consecutive days, starting at day offset ``first``."""
    return [
        make_candle(inst_id, first + offset, close)
        for offset, close in enumerate(closes)
    ]


def make_candles_from_returns(
    inst_id: str, log_returns: Sequence[float], first: int = 0
) -> list[dict]:
    """Build daily candles with the given log returns."""
    return history(
        inst_id, (100 * np.exp(np.cumsum([0.0, *log_returns]))).tolist(), first
    )


def candles(spark: SparkSession, *groups: Iterable[Mapping]) -> DataFrame:
    return create_df(spark, (row for group in groups for row in group), schemas.CANDLES)


def observations(
    spark: SparkSession, values: Iterable[tuple], series: str = "VIXCLS"
) -> DataFrame:
    """Create an observations DataFrame for one series from ``(day offset, value)`` pairs."""
    rows = (
        {"series_id": series, "dt": day(offset), "value": value}
        for offset, value in values
    )
    return create_df(spark, rows, schemas.OBSERVATIONS)


def make_trade(
    trade_id: int,
    inst_id: str,
    ms: int,
    price: float | None = 1.0,
    delay: int = 0,
    **overrides,
) -> dict:
    ts = midnight_epoch_ms(0) + ms
    values = {"price": price, "qty": 1.0, "side": "buy", "received_ts": ts + delay}
    return {"trade_id": trade_id, "inst_id": inst_id, "ts": ts, **values, **overrides}


def bar(offset: int, close: float, ms: int = 0, confirm: str = "1") -> list[str]:
    """Build a bar in the candle API's response format."""
    return [
        str(midnight_epoch_ms(offset) + ms),
        *[str(close)] * 4,
        "1",
        "1",
        "1",
        confirm,
    ]


def make_candle_response(
    payload_id: int,
    inst_id: str,
    bars: Sequence | str | None,
    hour: int | None = None,
    **overrides,
) -> dict:
    """Build a candle response fetched at hour offset ``hour``.

    If ``bars`` is a string, it is used as the raw body.
    """
    body = (
        bars
        if bars is None or isinstance(bars, str)
        else json.dumps({"code": "0", "data": bars})
    )
    return _make_response(payload_id, body, hour) | {
        "inst_id": inst_id,
        "bar": "1D",
        **overrides,
    }


def make_observation_response(
    payload_id: int,
    series_id: str,
    values: Sequence[tuple] | str | None,
    hour: int | None = None,
    **overrides,
) -> dict:
    """Build an observation response from ``(day offset, value)`` pairs.

    If ``values`` is a string, it is used as the raw body.
    """
    body = values
    if not (values is None or isinstance(values, str)):
        records = [
            {"date": str(day(offset)), "value": value} for offset, value in values
        ]
        body = json.dumps({"observations": records})
    return _make_response(payload_id, body, hour) | {
        "series_id": series_id,
        "observation_start": START,
        **overrides,
    }


def _make_response(payload_id: int, body: str | None, hour: int | None) -> dict:
    hours = payload_id if hour is None else hour
    fetched_at = datetime(2024, 6, 1, tzinfo=timezone.utc) + timedelta(hours=hours)
    return {
        "payload_id": payload_id,
        "fetched_at": fetched_at,
        "http_status": 200,
        "body": body,
    }


def write_tables(output_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write the given tables as Parquet and return the directory. Omitted tables are empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, ()), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def write_empty_tables(source_dir: str, output_dir: Path) -> str:
    """Write empty tables with the same schemas as those in ``source_dir``."""
    for name in SCHEMAS:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        pq.write_table(table.slice(0, 0), output_dir / f"{name}.parquet")
    return str(output_dir)


def write_dirty_tables(source_dir: str, output_dir: Path) -> str:
    """Copy the source tables, injecting nulls, NaN, infinities, invalid dates and duplicates.

    Invalid values are chosen by hashing the row key, so duplicates remain identical.
    """
    key_columns = {
        "daily_candles": "inst_id, ts",
        "intraday_candles": "inst_id, ts",
        "macro_observations": "series_id, dt",
        "macro_vintages": "series_id, dt, realtime_start",
        "trades": "trade_id",
    }
    with duckdb.connect() as connection:
        for name, schema in SCHEMAS.items():
            source_sql = f"read_parquet('{source_dir}/{name}.parquet')"
            if name in key_columns:
                replace_exprs = [
                    _inject_invalid_values_sql(field.name, key_columns[name])
                    for field in schema
                    if field.dataType == schemas.DOUBLE
                ]
                if name == "macro_vintages":
                    replace_exprs += [
                        _inject_invalid_dates_sql(column, key_columns[name])
                        for column in ("realtime_start", "realtime_end")
                    ]
                source_sql = f"""(
                    SELECT * REPLACE ({", ".join(replace_exprs)}) FROM (
                        SELECT *, unnest(range(if(hash({key_columns[name]}) % 701 = 0, 30, 1))) FROM {source_sql}
                    ) AS repeated
                )"""
            query = f"SELECT {', '.join(schema.names)} FROM {source_sql}"
            pq.write_table(
                connection.sql(query).to_arrow_table(), output_dir / f"{name}.parquet"
            )
    return str(output_dir)


def _inject_invalid_values_sql(column: str, key_columns: str) -> str:
    invalid_values = (None, math.nan, math.inf, -math.inf, 0.0, -1.0)
    cases = " ".join(
        f"WHEN {index} THEN " + ("NULL" if value is None else f"'{value}'::DOUBLE")
        for index, value in enumerate(invalid_values)
    )
    return f"CASE hash({key_columns}, '{column}') % 900 {cases} ELSE {column} END AS {column}"


def _inject_invalid_dates_sql(column: str, key_columns: str) -> str:
    return f"if(hash({key_columns}, '{column}') % 100 = 0, {column} || ' noon', {column}) AS {column}"
