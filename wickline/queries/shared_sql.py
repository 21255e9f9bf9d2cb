"""Common table expressions (CTEs) and SQL fragments shared by the DuckDB queries."""

CANDLE_COLUMNS = """
    ts, open, high, low, close, volume, vol_ccy, vol_ccy_quote, confirm::INT AS confirm,
    inst_id, dt"""
OBSERVATION_COLUMNS = "value, realtime_start, realtime_end, series_id, dt"
GOLD_COLUMNS = "dt, inst_id, close, log_ret, roll_vol, macro_value"
QUALITY_COLUMNS = """
    count(*) AS n_rows, min(dt) AS min_dt, max(dt) AS max_dt,
    sum((macro_value IS NULL)::INT)::BIGINT AS n_missing"""

ORDER_BY_LATEST_RESPONSE = "ORDER BY fetched_at DESC, payload_id DESC"
ORDER_BY_LATEST_ROW = f"{ORDER_BY_LATEST_RESPONSE}, pos DESC"

_INTEGER_PATTERN = r"'[+-]?[0-9]+'"
_DECIMAL_PATTERN = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"


def utc_date(ts: str) -> str:
    """Return SQL that converts an epoch-millisecond expression to a UTC date."""
    return f"(DATE '1970-01-01' + floor({ts} / 86400000)::INT)"


def try_parse_date(expr: str) -> str:
    """Return SQL that parses a yyyy-mm-dd expression to a date, or null if it is invalid."""
    pattern = "'[0-9]{4}-[0-9]{2}-[0-9]{2}'"
    return f"CASE WHEN regexp_full_match({expr}, {pattern}) THEN try_cast({expr} AS DATE) END"


def _parse_json_array_sql(table: str, field: str, element_type: str) -> str:
    return f"""
    SELECT *, doc IS NULL OR json_type(doc) <> 'OBJECT'
        OR coalesce(json_type(doc, '$.{field}'), 'NULL') NOT IN ('NULL', 'ARRAY')
        OR len([e FOR e IN items IF json_type(e) IS DISTINCT FROM '{element_type}']) > 0
        AS malformed
    FROM (
        SELECT *, coalesce(json_extract(doc, '$.{field}[*]'), []) AS items
        FROM (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM {table})
    )"""


FETCHED_CANDLES = f"""
candle_lists AS ({_parse_json_array_sql("candle_payloads", "data", "ARRAY")}),
candle_verdicts AS (
    SELECT *, CASE
        WHEN http_status IS NULL OR http_status >= 400 THEN 'http'
        WHEN malformed THEN 'json'
        WHEN json_extract(doc, '$.code')::VARCHAR IS DISTINCT FROM '"0"' THEN 'code'
        WHEN len([b FOR b IN bars IF len(b) < 8]) > 0 THEN 'short'
        WHEN len([b FOR b IN bars IF len([
            v FOR v, i IN b[1:9]
            IF regexp_full_match(v, if(i IN (1, 9), {_INTEGER_PATTERN}, {_DECIMAL_PATTERN})) IS NOT TRUE
        ]) > 0]) > 0 THEN 'number'
        WHEN len(bars) = 0 THEN 'empty' ELSE 'ok' END AS verdict
    FROM (SELECT *, [json_extract_string(e, '$[*]') FOR e IN items] AS bars FROM candle_lists)
),
candle_records AS MATERIALIZED (
    SELECT payload_id, fetched_at, inst_id, bar,
        generate_subscripts(bars, 1)::INT - 1 AS pos, unnest(bars) AS b
    FROM candle_verdicts WHERE verdict = 'ok'
),
fetched_candles AS (
    SELECT * EXCLUDE (b), b[1]::BIGINT AS ts, b[2]::DOUBLE AS open, b[3]::DOUBLE AS high,
        b[4]::DOUBLE AS low, b[5]::DOUBLE AS close, b[6]::DOUBLE AS volume, b[7]::DOUBLE AS vol_ccy,
        b[8]::DOUBLE AS vol_ccy_quote, coalesce(b[9], '1')::INT AS confirm,
        {utc_date("b[1]::BIGINT")} AS dt
    FROM candle_records
)"""

FETCHED_OBSERVATIONS = f"""
observation_lists AS ({_parse_json_array_sql("observation_payloads", "observations", "OBJECT")}),
observation_verdicts AS (
    SELECT *, CASE
        WHEN http_status IS NULL OR http_status >= 400 THEN 'http'
        WHEN malformed THEN 'json'
        WHEN len([o FOR o IN items IF (o ->> 'value') <> '.' AND NOT (
            json_type(o, '$.value') = 'VARCHAR' AND regexp_full_match(o ->> 'value', {_DECIMAL_PATTERN})
        )]) > 0 THEN 'number'
        WHEN len(items) = 0 THEN 'empty' ELSE 'ok' END AS verdict
    FROM observation_lists
),
fetched_entries AS (
    SELECT * EXCLUDE (o), try_cast(nullif(o ->> 'value', '.') AS DOUBLE) AS value,
        o ->> 'realtime_start' AS realtime_start, o ->> 'realtime_end' AS realtime_end,
        {try_parse_date("o ->> 'date'")} AS dt
    FROM (
        SELECT payload_id, fetched_at, series_id,
            generate_subscripts(items, 1)::INT - 1 AS pos, unnest(items) AS o
        FROM observation_verdicts WHERE verdict = 'ok'
    )
),
usable_observations AS (SELECT * FROM fetched_entries WHERE value IS NOT NULL AND dt IS NOT NULL)"""


def landed_candles(existing: str, bar: str) -> str:
    """Build the ``landed_candles`` CTE, upserting the fetched instrument-days of one bar size."""
    return f"""{FETCHED_CANDLES},
new_candles AS (
    SELECT {CANDLE_COLUMNS} FROM fetched_candles WHERE bar = '{bar}'
    QUALIFY rank() OVER (PARTITION BY inst_id, dt {ORDER_BY_LATEST_RESPONSE}) = 1
),
landed_candles AS (
    SELECT {CANDLE_COLUMNS} FROM {existing} ANTI JOIN new_candles USING (inst_id, dt)
    UNION ALL SELECT * FROM new_candles
)"""


LANDED_OBSERVATIONS = f"""{FETCHED_OBSERVATIONS},
new_observations AS (
    SELECT {OBSERVATION_COLUMNS} FROM usable_observations
    QUALIFY rank() OVER (PARTITION BY series_id, dt {ORDER_BY_LATEST_RESPONSE}) = 1
),
landed_observations AS (
    SELECT {OBSERVATION_COLUMNS}
    FROM macro_observations ANTI JOIN new_observations USING (series_id, dt)
    UNION ALL SELECT * FROM new_observations
)"""


def gold(
    candles: str = "daily_candles", observations: str = "macro_observations"
) -> str:
    """Build the ``gold`` feature CTE from two tables or subqueries, keeping all candle columns."""
    return f"""
placed AS (
    SELECT *, row_number() OVER in_time AS place, lag(close) OVER in_time AS prev_close
    FROM {candles} WINDOW in_time AS (PARTITION BY inst_id ORDER BY ts, close NULLS FIRST)
),
changed AS (
    SELECT *, CASE WHEN prev_close <> 0 AND close / prev_close > 0
        THEN ln(close / prev_close) END AS log_ret
    FROM placed
),
measured AS (
    SELECT *, CASE WHEN bool_or(NOT isfinite(log_ret)) OVER recent THEN 'NaN'::DOUBLE
        ELSE stddev_pop(if(isfinite(log_ret), log_ret, NULL)) OVER recent END AS roll_vol
    FROM changed WINDOW recent AS (PARTITION BY inst_id ORDER BY place ROWS 19 PRECEDING)
),
gold AS (
    SELECT * FROM measured LEFT JOIN (
        SELECT dt, value AS macro_value FROM {observations} WHERE series_id = 'VIXCLS'
    ) USING (dt)
)"""


UPDATED_CANDLES = f"""{FETCHED_CANDLES},
landed AS (
    SELECT inst_id, dt, ts, close, true AS is_new FROM fetched_candles WHERE bar = '1D'
    QUALIFY row_number() OVER (PARTITION BY inst_id, dt {ORDER_BY_LATEST_ROW}) = 1
),
updated AS (
    SELECT * FROM landed UNION
    SELECT inst_id, dt, ts, close, false FROM daily_candles ANTI JOIN landed USING (inst_id, dt)
)"""

_COLUMNS_WITH_ROW_NUMBER = """*, row_number() OVER (
    PARTITION BY inst_id, dt ORDER BY close, macro_value, log_ret, roll_vol
) AS in_day"""

# Diff two gold snapshots: rows of ``new`` whose instrument-day is missing or different in ``old``.
GOLD_CHANGES = f"""
changed_days AS (
    SELECT inst_id, dt, if(count(a.in_day) = 0, 'insert', 'update') AS change
    FROM (SELECT {_COLUMNS_WITH_ROW_NUMBER} FROM old) a FULL JOIN (SELECT {_COLUMNS_WITH_ROW_NUMBER} FROM new) b
        USING (inst_id, dt, in_day)
    GROUP BY inst_id, dt HAVING bool_or((
        a.in_day = b.in_day AND a.close IS NOT DISTINCT FROM b.close
        AND a.macro_value IS NOT DISTINCT FROM b.macro_value
        AND (a.log_ret IS NOT DISTINCT FROM b.log_ret OR abs(a.log_ret - b.log_ret) <= 1e-9)
        AND (a.roll_vol IS NOT DISTINCT FROM b.roll_vol OR abs(a.roll_vol - b.roll_vol) <= 1e-9)
    ) IS NOT TRUE)
),
gold_changes AS (SELECT change, {GOLD_COLUMNS} FROM new JOIN changed_days USING (inst_id, dt))"""


def select_distinct(table: str) -> str:
    """Return a subquery that deduplicates ``table``."""
    return f"(SELECT DISTINCT * FROM {table})"


RETURNS = """
closes AS (
    SELECT *, lag(dt) OVER by_day AS prev_dt, ln(close / lag(close) OVER by_day) AS log_ret
    FROM (SELECT DISTINCT * FROM daily_candles WHERE isfinite(close) AND close > 0)
    WINDOW by_day AS (PARTITION BY inst_id ORDER BY dt)
),
returns AS (
    SELECT *, row_number() OVER (PARTITION BY inst_id ORDER BY dt) AS place
    FROM closes WHERE log_ret IS NOT NULL
)"""

MONTHLY_RETURNS = """
month_ends AS (
    SELECT inst_id, date_trunc('month', dt)::DATE AS month, arg_max(close, dt) AS close
    FROM daily_candles WHERE isfinite(close) AND close > 0 GROUP BY ALL
),
monthly_returns AS (
    SELECT a.inst_id, a.month, ln(a.close / b.close) AS log_ret
    FROM month_ends a JOIN month_ends b
        ON a.inst_id = b.inst_id AND a.month = b.month + INTERVAL 1 MONTH
)"""

MONTHLY_LEVELS = """
levels AS (
    SELECT series_id, date_trunc('month', dt)::DATE AS month, count(*) AS n_values,
        avg(value) AS mean_value, arg_max(value, dt) AS last_value
    FROM (SELECT DISTINCT * FROM macro_observations WHERE isfinite(value)) GROUP BY ALL
)"""

MACRO_CHANGES = """
changes AS (
    SELECT dt, ln(value / lag(value) OVER (ORDER BY dt)) AS macro_change
    FROM (
        SELECT DISTINCT dt, value FROM macro_observations
        WHERE series_id = 'VIXCLS' AND isfinite(value) AND value > 0
    )
    QUALIFY macro_change IS NOT NULL
)"""

VALID_TRADES = f"""
valid_trades AS (
    SELECT DISTINCT *, {utc_date("ts")} AS dt
    FROM trades WHERE isfinite(price) AND price > 0 AND isfinite(qty) AND qty > 0
)"""

OHLC_AGGREGATES = """
    first(price ORDER BY ts, trade_id) AS open, max(price) AS high, min(price) AS low,
    last(price ORDER BY ts, trade_id) AS close"""

MACRO_VERSIONS = f"""
versions AS (
    SELECT DISTINCT *, {try_parse_date("realtime_start")} AS published_on
    FROM macro_vintages WHERE published_on IS NOT NULL
)"""
