"""Multicollinearity detection using pairwise correlation and variance inflation factors (VIF)."""

import math
from collections.abc import Iterator, Sequence
from itertools import combinations, combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.execution import create_small_dataframe
from millrace.functions.columns import is_true
from millrace.functions.numbers import real_number

# Sums of products accumulate rounding errors. A residual below this fraction of a feature's sum
# of squares counts as a perfect fit, and VIFs within the relative tie tolerance count as equal.
_PERFECT_FIT_TOLERANCE = 1e-12
_TIE_TOLERANCE = 1e-9
_PAIR_SUMS_SCHEMA = """
    pair bigint, n double,
    a double, aa double, low_a double, high_a double,
    b double, bb double, low_b double, high_b double,
    ab double"""


def compute_correlations(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each feature pair over the rows where both are present.

    ``feature_a`` comes before ``feature_b`` in ``features``. The coefficient is null if either is
    constant on those rows. Each task pre-aggregates its rows to a few sums per pair, and only
    those sums are shuffled.
    """
    # Centre the features to avoid catastrophic cancellation between the large sums below.
    sums = _centre_features(_select_numeric_features(df, features)).mapInArrow(
        _compute_pair_sums, _PAIR_SUMS_SCHEMA
    )
    count = F.sum("n")

    def compute_comoment(product_col: str, left_col: str, right_col: str) -> Column:
        return F.sum(product_col) - F.try_divide(
            F.sum(left_col) * F.sum(right_col), count
        )

    def compute_norm(side: str) -> Column:
        has_variance = F.min(f"low_{side}") < F.max(f"high_{side}")
        return F.when(has_variance, F.sqrt(compute_comoment(side * 2, side, side)))

    coefficient = F.try_divide(
        compute_comoment("ab", "a", "b"), compute_norm("a") * compute_norm("b")
    )
    correlations = sums.groupBy("pair").agg(
        count.cast("bigint").alias("pair_rows"), coefficient.alias("correlation")
    )
    indexed_pairs = [(i, *pair) for i, pair in enumerate(combinations(features, 2))]
    pair_names = create_small_dataframe(
        df.sparkSession, indexed_pairs, "pair int, feature_a string, feature_b string"
    )
    return (
        pair_names.join(correlations, "pair", "left")
        .drop("pair")
        .fillna({"pair_rows": 0})
    )


def flag_correlated(pairs: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Add ``drop_b`` to flag features correlated with any earlier feature above ``threshold``."""
    exceeds_threshold = is_true(F.abs("correlation") > threshold)
    return pairs.withColumn(
        "drop_b", F.bool_or(exceeds_threshold).over(Window.partitionBy("feature_b"))
    )


def select_features_by_vif(
    df: DataFrame, features: Sequence[str], threshold: float = 10, centred: bool = False
) -> DataFrame:
    """Repeatedly drop the feature with the highest VIF until none exceeds ``threshold``.

    Regressions use the rows where all features are present, with no intercept unless ``centred``.
    They are all derived from the Gram matrix, so dropping a feature needs no extra scan. On a tie,
    the earlier feature is dropped. ``vif`` is the value at removal, or the final value if retained.
    """
    numeric_df = _select_numeric_features(df, features).dropna()
    gram_matrix = _compute_gram_matrix(
        _centre_features(numeric_df) if centred else numeric_df
    )
    remaining = [i for i in range(len(features)) if gram_matrix[i, i] > 0]
    results = dict.fromkeys(range(len(features)), (None, None))
    for iteration in range(1, len(remaining) + 1):
        vifs = {i: _compute_vif(gram_matrix, i, remaining) for i in remaining}
        max_vif = max(vifs.values())
        if max_vif <= threshold:
            results |= {i: (None, vif) for i, vif in vifs.items()}
            break
        dropped = next(
            i
            for i in remaining
            if math.isclose(vifs[i], max_vif, rel_tol=_TIE_TOLERANCE)
        )
        results[dropped] = (iteration, vifs[dropped])
        remaining.remove(dropped)
    report = [(features[i], *result) for i, result in results.items()]
    schema = "feature string, dropped_in_round int, vif double"
    return create_small_dataframe(df.sparkSession, report, schema)


def _select_numeric_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return df.select([real_number(feature).alias(feature) for feature in features])


def _centre_features(df: DataFrame) -> DataFrame:
    means = dict(zip(df.columns, df.agg(*map(F.avg, df.columns)).first()))
    return df.withColumns(
        {name: F.col(name) - (mean or 0.0) for name, mean in means.items()}
    )


def _compute_pair_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the count, sums, min and max per batch and column pair, where both are present.

    These are too many expressions for Spark to compile as one aggregation, but cheap as matrix
    products. Entry ``[i, j]`` of each matrix describes column i over the rows where j is present.
    """
    for batch in batches:
        values = np.array(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        present = ~np.isnan(values)
        filled = np.where(present, values, 0.0)
        indicators = present.astype(float)
        totals = filled @ indicators.T
        squares = filled**2 @ indicators.T
        mins = np.array(
            [np.fmin.reduce(values, 1, initial=np.inf, where=mask) for mask in present]
        ).T
        maxs = np.array(
            [np.fmax.reduce(values, 1, initial=-np.inf, where=mask) for mask in present]
        ).T

        a, b = np.triu_indices(batch.num_columns, 1)
        stats = {"pair": np.arange(len(a)), "n": (indicators @ indicators.T)[a, b]}
        for side, indices in {"a": (a, b), "b": (b, a)}.items():
            stats |= {side: totals[indices], side * 2: squares[indices]}
            stats |= {f"low_{side}": mins[indices], f"high_{side}": maxs[indices]}
        yield pa.RecordBatch.from_pydict(stats | {"ab": (filled @ filled.T)[a, b]})


def _compute_gram_matrix(df: DataFrame) -> np.ndarray:
    features = df.columns
    pairs = combinations_with_replacement(features, 2)
    sums = df.agg(*(F.sum(F.col(a) * F.col(b)) for a, b in pairs))
    upper = np.zeros((len(features), len(features)))
    upper[np.triu_indices(len(features))] = [total or 0.0 for total in sums.first()]
    if not np.isfinite(upper).all():
        raise ValueError("the features hold infinite values")
    return upper + np.triu(upper, 1).T


def _compute_vif(
    gram_matrix: np.ndarray, target: int, feature_indices: Sequence[int]
) -> float:
    """Regress the target on the other features and return total over residual sum of squares."""
    order = [target, *(i for i in feature_indices if i != target)]
    norms = np.sqrt(gram_matrix[order, order])
    cosines = gram_matrix[np.ix_(order, order)] / np.outer(norms, norms)
    weights = np.linalg.lstsq(
        cosines[1:, 1:], cosines[1:, 0], rcond=_PERFECT_FIT_TOLERANCE
    )[0]
    residual = 1 - float(cosines[0, 1:] @ weights)
    return 1 / residual if residual > _PERFECT_FIT_TOLERANCE else math.inf
