"""The market factor, estimated as the first principal component of all instruments' returns."""

from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickline.operators.returns import instrument_window, daily_returns, histories
from wickline.support.scratch import cached, materialize


def compute_market_factor_loadings(
    candles: DataFrame, min_returns: int = 60
) -> DataFrame:
    """Compute each instrument's loading on the first principal component of standardised returns.

    Returns form a distributed instrument-by-date matrix with missing values set to 0. Its leading
    singular vector is found by Lanczos iteration, so only vectors with one entry per date are
    held on a single node, never an instrument-by-instrument matrix.
    """
    standardised = materialize(
        _build_standardised_rows(candles, min_returns), "standardised-returns"
    )
    # Each instrument's squared z-scores sum to its number of returns.
    total_sum_squares = standardised.agg(F.sum("n_returns")).first()[0]
    if total_sum_squares is None:
        zero = F.lit(0.0)
        return standardised.select(
            "inst_id", "n_returns", zero.alias("loading"), zero.alias("explained_share")
        )

    vectors = MLUtils.convertVectorColumnsFromML(
        standardised.select(array_to_vector("z").alias("z"))
    )
    with cached(vectors):
        svd = RowMatrix(vectors).computeSVD(1)
        singular_value = float(svd.s[0])
        factor = svd.V.toArray()[:, 0]

    products = F.zip_with(
        "z", F.lit(factor / singular_value), lambda z, weight: z * weight
    )
    loadings = standardised.select(
        "inst_id",
        "n_returns",
        F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x).alias("loading"),
    )
    sign = -1 if loadings.agg(F.sum("loading")).first()[0] < 0 else 1
    return loadings.withColumns(
        {
            "loading": sign * F.col("loading"),
            "explained_share": F.lit(singular_value**2 / total_sum_squares),
        }
    )


def _build_standardised_rows(candles: DataFrame, min_returns: int) -> DataFrame:
    """Return one row per instrument with standardised returns ``z``, zero-filled over all dates."""
    # One row per date, so this is small enough for an unpartitioned window and a broadcast.
    calendar = (
        candles.select("dt")
        .distinct()
        .withColumns(
            {
                "column": F.row_number().over(Window.orderBy("dt")),
                "n_columns": F.count("*").over(Window.partitionBy()).cast("int"),
            }
        )
    )
    by_instrument = Window.partitionBy("inst_id")
    deviation = F.col("log_ret") - F.avg("log_ret").over(by_instrument)
    previous_column = F.lag("column", default=0).over(instrument_window())
    is_last = F.lead("column").over(instrument_window()).isNull()
    entries = (
        daily_returns(candles)
        .join(F.broadcast(calendar), "dt")
        .withColumns(
            {
                "n_returns": F.count("*").over(by_instrument),
                "z": F.try_divide(
                    deviation, F.stddev_pop("log_ret").over(by_instrument)
                ),
                "zeros_before": F.col("column") - previous_column - 1,
                "zeros_after": F.when(
                    is_last, F.col("n_columns") - F.col("column")
                ).otherwise(0),
            }
        )
        .filter((F.col("n_returns") >= min_returns) & F.col("z").isNotNull())
    )
    zero = F.lit(0.0)
    padded_entry = F.concat(
        F.array_repeat(zero, "zeros_before"),
        F.array("z"),
        F.array_repeat(zero, "zeros_after"),
    )
    return histories(entries.withColumn("run", padded_entry), "run").select(
        "inst_id",
        F.array_size("day").cast("long").alias("n_returns"),
        F.flatten("run").alias("z"),
    )
