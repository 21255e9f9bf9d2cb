"""Triple-barrier labels for a long entry at each daily close: target, stop or timeout."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline import defaults
from wickline.functions.numeric import log_ratio
from wickline.operators.returns import (
    instrument_window,
    closes_with_returns,
    trailing_window,
)

# Below this volatility the price is effectively flat, and any tick would trigger an exit.
MIN_VOLATILITY = 1e-6


def stop_and_target_outcomes(
    candles: DataFrame,
    width: float = 2.0,
    horizon: int = 20,
    window_size: int = defaults.VOLATILITY_ROWS,
) -> DataFrame:
    """Label each close that has ``window_size`` trailing returns with the first barrier hit.

    The ``target`` and ``stop`` are ``width`` standard deviations above and below the entry, in log
    returns. If neither is hit, the outcome is ``timeout`` after ``horizon`` closes, or ``open`` if
    fewer closes are available.
    """
    vol_window = trailing_window(window_size)
    offsets = range(1, horizon + 1)
    has_full_window = F.count("log_ret").over(vol_window) == window_size
    volatility = F.when(has_full_window, F.stddev_pop("log_ret").over(vol_window))
    lead_columns = {
        f"{name}_{offset}": F.lead(name, offset).over(instrument_window())
        for name in ("dt", "close")
        for offset in offsets
    }
    entries = closes_with_returns(candles).withColumns(
        {"roll_vol": volatility, **lead_columns}
    )

    barrier, exits = width * F.col("roll_vol"), []
    for offset in offsets:
        log_ret = log_ratio(f"close_{offset}", "close")
        is_exit = F.abs(log_ret) >= barrier if offset < horizon else log_ret.isNotNull()
        fields = {
            "exit_dt": F.col(f"dt_{offset}"),
            "n_bars": F.lit(offset),
            "log_ret": log_ret,
        }
        exits.append(
            F.when(
                is_exit,
                F.struct(*(value.alias(name) for name, value in fields.items())),
            )
        )
    log_ret = F.col("exit.log_ret")
    outcome = (
        F.when(log_ret >= barrier, "target")
        .when(log_ret <= -barrier, "stop")
        .when(log_ret.isNotNull(), "timeout")
        .otherwise("open")
    )
    return (
        entries.filter(F.col("roll_vol") > MIN_VOLATILITY)
        .withColumn("exit", F.coalesce(*exits))
        .select("inst_id", "dt", "roll_vol", outcome.alias("outcome"), "exit.*")
    )
