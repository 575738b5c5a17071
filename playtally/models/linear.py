"""Generalised linear models that predict a proportion from an array column named ``features``."""

from dataclasses import astuple, dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_repeat, col, exp, greatest, least, lit
from pyspark.sql.types import ArrayType

from playtally.operators.reuse import materialize
from playtally.schemas import DOUBLE, STRING, build_struct
from playtally.sources.tables import create_small_df, save

# Clip predictions this far from 0 and 1, since visitor behaviour is never certain.
_MARGIN = 1e-6
_RIDGE = 1e-4
# Round weights to this many decimals, since further digits vary with task order.
_DECIMALS = 7

_MODEL_SCHEMA = build_struct(family=STRING, intercept=DOUBLE, weights=ArrayType(DOUBLE))


@dataclass(frozen=True)
class LinearModel:
    """A linear model fitted with MLlib that scores rows using a native column expression."""

    family: str
    intercept: float
    weights: list[float]

    @classmethod
    def fit(cls, examples: DataFrame, num_features: int, family: str) -> "LinearModel":
        """Fit a ``binomial`` or ``gaussian`` model to a ``label`` between 0 and 1.

        Each iteration is one aggregation into a matrix of width ``num_features``, and a few
        iterations suffice. Laplace smoothing adds an all-zero example for each of labels 0 and 1,
        which keeps the fit defined when the training data is empty or has only one outcome.
        """
        prior_df = examples.sparkSession.range(2, numPartitions=1).select(
            array_repeat(lit(0.0), num_features).alias("features"),
            col("id").alias("label"),
        )
        labelled_df = examples.select(
            "features", col("label").cast("double")
        ).unionByName(prior_df)
        training_df = materialize(labelled_df).withColumn(
            "features", array_to_vector("features")
        )
        model = GeneralizedLinearRegression(
            family=family, regParam=_RIDGE, tol=1e-4
        ).fit(training_df)
        weights = model.coefficients.toArray().round(_DECIMALS).tolist()
        return cls(family, round(model.intercept, _DECIMALS), weights)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LinearModel":
        """Load the model saved under ``folder``."""
        return cls(
            *spark.read.schema(_MODEL_SCHEMA).parquet(f"{folder}/weights").first()
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model under ``folder`` as a single-row table."""
        save(
            create_small_df(spark, [astuple(self)], _MODEL_SCHEMA), f"{folder}/weights"
        )

    def predict(self, examples: DataFrame) -> DataFrame:
        """Replace ``features`` with a ``prediction`` strictly between 0 and 1."""
        terms = (
            col("features")[index] * weight for index, weight in enumerate(self.weights)
        )
        score = sum(terms, lit(self.intercept))
        prediction = 1 / (1 + exp(-score)) if self.family == "binomial" else score
        clipped = greatest(lit(_MARGIN), least(prediction, lit(1 - _MARGIN)))
        return examples.withColumn("prediction", clipped).drop("features")
