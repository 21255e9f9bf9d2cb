"""Trading strategy and portfolio queries over daily candles."""

from pyspark.sql import DataFrame, SparkSession

from wickline.models.risk_parity import compute_risk_parity_weights
from wickline.operators import barriers
from wickline.operators.backtest import walk_forward
from wickline.queries import shared_sql as sql
from wickline.sources.datasets import load


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a trend strategy per instrument and month, choosing the lookback by past returns."""
    candles = load(spark, data_dir, "daily_candles")
    return walk_forward(candles, load(spark, data_dir, "macro_observations"))


WALK_FORWARD_BACKTEST_SQL = f"""
WITH {sql.RETURNS},
levels AS (
    SELECT DISTINCT dt, value FROM macro_observations WHERE series_id = 'VIXCLS' AND isfinite(value)
),
days AS MATERIALIZED (
    SELECT inst_id, c.dt, close, log_ret, date_trunc('month', c.dt)::DATE AS month,
        (SELECT arg_max(value, l.dt) FROM levels l WHERE l.dt < c.dt) AS level
    FROM closes c
),
positions AS (
    SELECT *, coalesce(
        lag(close, lookback) OVER by_rule < close AND coalesce(level < 25, true), false
    )::INT AS position
    FROM days, (VALUES (5), (20), (60)) rules(lookback)
    WINDOW by_rule AS (PARTITION BY inst_id, lookback ORDER BY dt)
),
records AS (
    SELECT inst_id, month, lookback, coalesce(sum(sum(
        held * coalesce(log_ret, 0) - 0.001 * abs(position - held)
    )) OVER (
        PARTITION BY inst_id, lookback ORDER BY month
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), 0) AS gained
    FROM (
        SELECT *, lag(position, 1, 0) OVER (PARTITION BY inst_id, lookback ORDER BY dt) AS held
        FROM positions
    ) GROUP BY inst_id, month, lookback
),
chosen AS (
    SELECT inst_id, month, min(lookback) AS lookback
    FROM (FROM records QUALIFY gained >= max(gained) OVER (PARTITION BY inst_id, month) - 1e-9)
    GROUP BY ALL
)
SELECT *, sum(net_ret) OVER (PARTITION BY inst_id ORDER BY month) AS cum_ret
FROM (
    SELECT inst_id, month, lookback, sum(abs(position - held))::BIGINT AS n_trades,
        sum(held * coalesce(log_ret, 0) - 0.001 * abs(position - held)) AS net_ret
    FROM (
        SELECT *, lag(position, 1, 0) OVER (PARTITION BY inst_id ORDER BY dt) AS held
        FROM positions JOIN chosen USING (inst_id, month, lookback)
    ) GROUP BY ALL
)"""


def risk_parity_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarterly risk parity weights for USDT-quoted instruments."""
    return compute_risk_parity_weights(load(spark, data_dir, "daily_candles"))


def stop_and_target_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label a long entry at each close by the first barrier hit: target, stop loss or timeout."""
    return barriers.stop_and_target_outcomes(load(spark, data_dir, "daily_candles"))


STOP_AND_TARGET_OUTCOMES_SQL = f"""
WITH {sql.RETURNS},
entries AS (
    SELECT *,
        stddev_pop(log_ret) OVER (PARTITION BY inst_id ORDER BY dt ROWS 19 PRECEDING) AS roll_vol
    FROM returns QUALIFY place >= 20 AND roll_vol > 1e-6
),
exits AS (
    SELECT e.inst_id, e.dt, x.dt AS exit_dt, (x.place - e.place)::INT AS n_bars,
        ln(x.close / e.close) AS gain
    FROM entries e JOIN returns x ON e.inst_id = x.inst_id AND x.place - e.place BETWEEN 1 AND 20
    WHERE abs(gain) >= 2 * roll_vol OR n_bars = 20
    QUALIFY row_number() OVER (PARTITION BY e.inst_id, e.dt ORDER BY x.place) = 1
)
SELECT inst_id, dt, roll_vol, CASE
    WHEN gain >= 2 * roll_vol THEN 'target' WHEN gain <= -2 * roll_vol THEN 'stop'
    WHEN gain IS NOT NULL THEN 'timeout' ELSE 'open' END AS outcome,
    exit_dt, n_bars, gain AS log_ret
FROM entries LEFT JOIN exits USING (inst_id, dt)"""
