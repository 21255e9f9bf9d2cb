"""Cluster instruments into segments by volatility and turnover."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.functions.numeric import is_positive, positive_or_null
from wickline.operators.returns import closes_with_returns
from wickline.support.scratch import materialize

_FEATURE_COLUMNS = ("mean_abs_ret", "mean_turnover")


def segment_instruments(
    candles: DataFrame, n_segments: int = 5, min_returns: int = 30, seed: int = 1
) -> DataFrame:
    """Run k-means on the standardised logarithms of mean absolute return and mean turnover."""
    profiles = materialize(
        closes_with_returns(candles, "vol_ccy_quote")
        .groupBy("inst_id")
        .agg(
            F.count("log_ret").alias("n_returns"),
            F.avg(F.abs("log_ret")).alias("mean_abs_ret"),
            F.avg(positive_or_null("vol_ccy_quote")).alias("mean_turnover"),
        )
        .filter(
            (F.col("n_returns") >= min_returns)
            & is_positive("mean_abs_ret")
            & is_positive("mean_turnover")
        )
        .drop("n_returns"),
        "profiles",
    )
    feature_stats = profiles.agg(
        *(
            F.struct(F.avg(F.log(name)), F.stddev_pop(F.log(name)))
            for name in _FEATURE_COLUMNS
        )
    ).first()
    if not any(stddev for _, stddev in feature_stats):
        return profiles.withColumn("segment", F.lit(0))

    scaled_features = (
        (F.log(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(_FEATURE_COLUMNS, feature_stats)
    )
    features = profiles.withColumn("point", array_to_vector(F.array(*scaled_features)))
    k_means = KMeans(
        k=n_segments,
        featuresCol="point",
        predictionCol="segment",
        maxIter=200,
        tol=1e-3,
        seed=seed,
    )
    return k_means.fit(features).transform(features).drop("point")
