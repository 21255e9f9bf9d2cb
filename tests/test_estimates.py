"""Test that approximate queries match exact results within their error bounds."""

import math

import pytest

from tests.compare import assert_same_rows, to_sorted_rows, run_sql
from wickline.operators import trade_flow
from wickline.queries import bars, market
from wickline.queries import shared_sql as sql


def assert_near_quantile(
    estimate: float, sorted_values: list[float], p: float, rank_error: float
) -> None:
    count = len(sorted_values)
    low = math.floor((p - rank_error) * count)
    high = math.ceil((p + rank_error) * count) + 1
    assert (
        sorted_values[max(low, 1) - 1] - 1e-12
        <= estimate
        <= sorted_values[min(high, count) - 1] + 1e-12
    )


def test_return_quantiles(spark, spoiled_dir):
    query = f"""
        WITH {sql.RETURNS}
        SELECT coalesce(period, 'all'), list(log_ret ORDER BY log_ret)
        FROM (SELECT strftime(dt, '%Y-%m') AS period, log_ret FROM returns)
        GROUP BY ROLLUP (period)"""
    exact = dict(to_sorted_rows(run_sql(query, spoiled_dir)))
    actual = market.approx_return_quantiles(spark, spoiled_dir).collect()
    assert {row.period: row.n_returns for row in actual} == {
        period: len(values) for period, values in exact.items()
    }
    for row in actual:
        for estimate, p in zip(row[2:], (0.01, 0.05, 0.5, 0.95, 0.99)):
            assert_near_quantile(estimate, exact[row.period], p, 0.002)


def test_trade_size_quantiles(spark, spoiled_dir):
    query = f"""
        WITH {sql.VALID_TRADES}
        SELECT inst_id, list(qty ORDER BY qty) FROM valid_trades GROUP BY inst_id"""
    exact = dict(to_sorted_rows(run_sql(query, spoiled_dir)))
    actual = bars.approx_trade_size_quantiles(spark, spoiled_dir).collect()
    assert {row.inst_id: (row.n_trades, row.max_qty) for row in actual} == {
        inst_id: (len(sizes), sizes[-1]) for inst_id, sizes in exact.items()
    }
    for row in actual:
        for estimate, p in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
            assert_near_quantile(estimate, exact[row.inst_id], p, 0.005)


def test_coverage_is_exact_below_sketch_capacity(spark, spoiled_dir):
    query = f"""
        WITH dated AS (SELECT *, {sql.utc_date("ts")} AS dt FROM trades)
        SELECT dt, count(*), count(DISTINCT trade_id), count(DISTINCT inst_id), (
            SELECT count(DISTINCT inst_id) FROM dated week
            WHERE week.dt BETWEEN day.dt - 6 AND day.dt
        )
        FROM dated day GROUP BY dt"""
    assert_same_rows(
        bars.approx_daily_coverage(spark, spoiled_dir), run_sql(query, spoiled_dir)
    )


def test_high_cardinality_coverage_is_within_tolerance_and_ignores_duplicates_and_order(
    spark,
):
    trades_df = spark.range(200_000, numPartitions=1).selectExpr(
        "id AS trade_id", "CAST(id DIV 4 AS STRING) AS inst_id", "0L AS ts"
    )
    baseline, with_duplicates = (
        trade_flow.daily_coverage(trade_flow.build_coverage_sketches(df)).first()
        for df in (trades_df, trades_df.union(trades_df).repartition(5))
    )
    assert baseline[2:] == pytest.approx((200_000, 50_000, 50_000), rel=0.03)
    assert with_duplicates[2:] == baseline[2:] and with_duplicates.n_rows == 400_000
