"""A fitted linear model, stored as one Parquet row and applied as a column expression."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_MODEL_SCHEMA = "intercept DOUBLE, weights ARRAY<STRUCT<feature STRING, weight DOUBLE>>"


def feature_vector(features: Sequence[str]) -> Column:
    """Assemble the named columns into the ``features`` vector that Spark ML estimators expect."""
    return array_to_vector(F.array(*features)).alias("features")


@dataclass(frozen=True)
class LinearScore:
    """A linear model with an intercept and one weight per feature column."""

    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def of(cls, model, features: Sequence[str]) -> "LinearScore":
        """Extract the coefficients of a fitted linear or logistic regression."""
        return cls(
            float(model.intercept), dict(zip(features, map(float, model.coefficients)))
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearScore":
        """Load a model written by ``save``."""
        row = spark.read.schema(_MODEL_SCHEMA).parquet(path).first()
        return cls(row["intercept"], dict(row["weights"]))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as Parquet. Fails if ``path`` exists, to avoid overwriting a model."""
        weights = F.array(
            *(
                F.struct(F.lit(name), F.lit(weight))
                for name, weight in self.weights.items()
            )
        )
        row = F.struct(F.lit(self.intercept), weights).cast(f"STRUCT<{_MODEL_SCHEMA}>")
        spark.range(1, numPartitions=1).select(row.alias("row")).select(
            "row.*"
        ).write.parquet(path)

    def column(self) -> Column:
        """Return a column expression that scores each row."""
        terms = (weight * F.col(name) for name, weight in self.weights.items())
        return sum(terms, F.lit(self.intercept))
