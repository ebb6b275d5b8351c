"""Least-squares regression with a deterministic train/test split."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPLIT_BUCKETS = 1_000_000


def in_training_set(key: str, train_fraction: float) -> Column:
    """Select training rows by key hash. Unlike ``randomSplit``, this is independent of file layout."""
    return (
        F.pmod(F.xxhash64(key), F.lit(_SPLIT_BUCKETS)) < train_fraction * _SPLIT_BUCKETS
    )


def assemble_features(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Assemble the columns into a ``features`` vector, dropping rows with any missing feature."""
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    return assembler.transform(df.dropna(subset=list(feature_cols)))


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model with an intercept and one weight per feature."""

    intercept: float
    weights: Mapping[str, float]

    def predict(self) -> Column:
        """Return the prediction as an arithmetic expression over the feature columns."""
        terms = (F.col(feature) * weight for feature, weight in self.weights.items())
        return sum(terms, F.lit(self.intercept))


def fit_linear(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> LinearModel | None:
    """Fit ordinary least squares with an intercept. Return ``None`` if there are no complete rows."""
    complete_df = train_df.select(
        *feature_cols, F.col(label_col).cast("double")
    ).dropna()
    if complete_df.isEmpty():
        return None
    # The tolerance only matters for collinear features, where Spark falls back to an iterative solver.
    estimator = LinearRegression(labelCol=label_col, solver="normal", tol=1e-12)
    model = estimator.fit(assemble_features(complete_df, feature_cols))
    return LinearModel(
        model.intercept, dict(zip(feature_cols, map(float, model.coefficients)))
    )


def prediction_errors(df: DataFrame, prediction_col: str, label_col: str) -> DataFrame:
    """Return one row with the mean absolute error (``mae``) and mean squared error (``mse``)."""
    error = F.col(prediction_col) - F.col(label_col).cast("double")
    return df.agg(F.avg(F.abs(error)).alias("mae"), F.avg(error * error).alias("mse"))
