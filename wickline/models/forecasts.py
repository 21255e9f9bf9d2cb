"""Forecasts of each instrument's volatility and large-move probability.

A single model is pooled across all instruments. It combines mean absolute returns over several
horizons, as in Corsi's heterogeneous autoregression (2009), with the volatility index. Magnitudes
are log-transformed, which limits the impact of bad ticks and makes the forecast a median rather
than a mean.
"""

import math
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline import defaults
from wickline.functions.numeric import clamp, is_positive
from wickline.models.linear import LinearScore, feature_vector
from wickline.operators.macro import forward_fill_series
from wickline.operators.returns import instrument_window, daily_returns, trailing_window

BASELINE_RETURNS = 20
HORIZON_RETURNS = 10
LARGE_MOVE = 0.05

FEATURES = (
    "size_5",
    "size_20",
    "size_60",
    "size_all",
    "index_level",
    "index_known",
    "after_jump",
)

_ABS_RETURN_WINDOWS = (5, 20, 60)
# Before taking logs, absolute returns are capped at the jump threshold and kept above zero.
_JUMP_THRESHOLD = 0.5
_MIN_MAGNITUDE = 1e-6
_DEFAULT_INDEX_LEVEL = 20.0
# Regularisation strength in pseudo-examples, so its effect shrinks as the training set grows.
_PRIOR_EXAMPLES = 5


def examples(
    candles: DataFrame, observations: DataFrame, series: str = defaults.VOLATILITY_INDEX
) -> DataFrame:
    """Build features and targets for each return that has a full baseline window.

    Features use no data dated after ``dt``. The targets ``actual`` and ``label`` are null until
    observed, and ``actual_dt`` and ``label_dt`` hold the dates they became known.
    """
    abs_return = F.least(F.abs("log_ret"), F.lit(_JUMP_THRESHOLD))
    squared_return = F.col("log_ret") * F.col("log_ret")
    expanding_window = instrument_window().rowsBetween(Window.unboundedPreceding, 0)
    actual_dt = F.lead("dt", HORIZON_RETURNS).over(instrument_window())
    future_variance = F.avg(squared_return).over(
        instrument_window().rowsBetween(1, HORIZON_RETURNS)
    )
    level = F.when(is_positive("level"), F.col("level"))
    return (
        daily_returns(candles)
        .withColumns(
            {
                "place": F.row_number().over(instrument_window()),
                "baseline": F.sqrt(
                    F.avg(squared_return).over(trailing_window(BASELINE_RETURNS))
                ),
                **{
                    f"size_{n}": F.avg(abs_return).over(trailing_window(n))
                    for n in _ABS_RETURN_WINDOWS
                },
                "size_all": F.avg(abs_return).over(expanding_window),
                "actual_dt": actual_dt,
                "actual": F.when(actual_dt.isNotNull(), F.sqrt(future_variance)),
                "label_dt": F.lead("dt").over(instrument_window()),
                "label": (
                    F.abs(F.lead("log_ret").over(instrument_window())) > LARGE_MOVE
                ).cast("int"),
            }
        )
        .filter(F.col("place") >= BASELINE_RETURNS)
        .join(
            forward_fill_series(candles, observations, {"level": series}), "dt", "left"
        )
        .select(
            "inst_id",
            "dt",
            "baseline",
            "actual",
            "actual_dt",
            "label",
            "label_dt",
            *(
                _smoothed_log_magnitude(F.col(f"size_{n}"), F.col("size_all")).alias(
                    f"size_{n}"
                )
                for n in _ABS_RETURN_WINDOWS
            ),
            F.log(F.col("size_all") + _MIN_MAGNITUDE).alias("size_all"),
            F.coalesce(F.log(level / _DEFAULT_INDEX_LEVEL), F.lit(0.0)).alias(
                "index_level"
            ),
            level.isNotNull().cast("double").alias("index_known"),
            (F.abs("log_ret") > _JUMP_THRESHOLD).cast("double").alias("after_jump"),
        )
    )


def train_volatility(examples: DataFrame, before: date) -> LinearScore:
    """Fit future log volatility on examples whose target was known prior to ``before``."""
    # Clip targets far from the long-run magnitude, which come from trading halts or bad ticks.
    long_run = F.col("size_all")
    target = clamp(
        F.log(F.col("actual") + _MIN_MAGNITUDE),
        long_run - math.log(4),
        long_run + math.log(8),
    )
    labelled = examples.filter(F.col("actual_dt") < before)
    if not (n_examples := labelled.count()):
        # For normally distributed returns, volatility is the mean absolute return * sqrt(pi / 2).
        return LinearScore(0.5 * math.log(math.pi / 2), {"size_20": 1.0})
    # Fit the difference from size_20 so that regularisation shrinks the forecast towards it.
    training = labelled.select(
        (target - F.col("size_20")).alias("label"), feature_vector(FEATURES)
    )
    # Target windows overlap, so the effective sample size is n_examples / HORIZON_RETURNS.
    penalty = _PRIOR_EXAMPLES * HORIZON_RETURNS / n_examples
    delta_model = LinearScore.of(
        LinearRegression(solver="normal", regParam=penalty).fit(training), FEATURES
    )
    return LinearScore(
        delta_model.intercept,
        {**delta_model.weights, "size_20": delta_model.weights["size_20"] + 1},
    )


def forecast_volatility(examples: DataFrame, model: LinearScore) -> DataFrame:
    """Add ``forecast``, the predicted root mean square of the next ten returns."""
    return examples.withColumn("forecast", F.exp(model.column()))


def train_large_moves(examples: DataFrame, before: date) -> LinearScore:
    """Fit the log odds of a large next return on examples labelled prior to ``before``."""
    labelled = examples.filter(F.col("label_dt") < before)
    n_examples, n_large = labelled.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if n_large in (0, n_examples):
        return LinearScore(
            math.log((n_large + 1) / (n_examples - n_large + 1)), {"size_20": 0.0}
        )
    training = labelled.select("label", feature_vector(FEATURES))
    regression = LogisticRegression(regParam=_PRIOR_EXAMPLES / n_examples, tol=1e-4)
    return LinearScore.of(regression.fit(training), FEATURES)


def score_large_moves(examples: DataFrame, model: LinearScore) -> DataFrame:
    """Add the ``probability`` that the next absolute return exceeds 5%."""
    return examples.withColumn("probability", 1 / (1 + F.exp(-model.column())))


def _smoothed_log_magnitude(magnitude: Column, long_run: Column) -> Column:
    """Floor ``magnitude`` at ``long_run / 10`` to handle trading halts, then take its log."""
    return F.log(F.greatest(magnitude, long_run / 10) + _MIN_MAGNITUDE)
