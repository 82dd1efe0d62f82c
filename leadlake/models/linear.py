"""Linear models that are trained by Spark ML and then applied as plain column expressions."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlake.functions.columns import ColumnLike, column

# Light L2 regularization keeps the weights finite on small, separable training sets or with collinear features.
L2_PENALTY = 0.01
# Fraction of non-zero values clipped in each tail for training.
WINSORIZE_QUANTILE = 0.005


def damped(value: ColumnLike) -> Column:
    """Apply log1p to a count or amount to limit the influence of outliers. Negative values are treated as 0."""
    return F.log1p(F.greatest(value, F.lit(0)))


def winsorize(training: DataFrame, *col_names: str) -> list[Column]:
    """Clip each column to lower and upper quantiles computed on the training set.

    Otherwise one outlier, such as a shared account, could dominate a least-squares fit. Zeros are excluded
    from the quantiles so that sparse columns are not clipped to all zeros.
    """
    nonzero_cols = [F.nullif(F.col(name), F.lit(0)) for name in col_names]
    quantiles = training.agg(
        *[
            F.percentile_approx(col, [WINSORIZE_QUANTILE, 1 - WINSORIZE_QUANTILE])
            for col in nonzero_cols
        ]
    ).first()
    return [
        (
            F.least(F.greatest(name, F.lit(min(*bounds, 0))), F.lit(max(*bounds, 0)))
            if bounds
            else F.col(name)
        )
        for name, bounds in zip(col_names, quantiles, strict=True)
    ]


def fit_logistic_regression(
    training: DataFrame, feature_cols: Sequence[Column], label: ColumnLike
) -> Column:
    """Fit a logistic regression and return P(label = 1), or the smoothed base rate if there is only one class."""
    examples = _build_training_examples(training, feature_cols, label)
    total_count, positive_count = examples.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if positive_count in (0, total_count):
        return F.lit((positive_count + 1) / (total_count + 2))
    model = LogisticRegression(regParam=L2_PENALTY, tol=1e-5).fit(examples)
    return 1 / (
        1 + F.exp(-_linear_predictor(model.intercept, model.coefficients, feature_cols))
    )


def fit_linear_regression(
    training: DataFrame, feature_cols: Sequence[Column], label: ColumnLike
) -> Column:
    """Fit a linear regression and return its prediction, or the label's value if the label is constant."""
    examples = _build_training_examples(training, feature_cols, label)
    label_min, label_max, label_stddev = examples.agg(
        F.min("label"), F.max("label"), F.stddev_pop("label")
    ).first()
    if label_min == label_max:
        return F.lit(label_min or 0.0)
    # Spark divides the penalty by the label's standard deviation, so this is `L2_PENALTY` on a standardized label.
    model = LinearRegression(regParam=L2_PENALTY * label_stddev, solver="normal").fit(
        examples
    )
    return _linear_predictor(model.intercept, model.coefficients, feature_cols)


def _build_training_examples(
    training: DataFrame, feature_cols: Sequence[Column], label: ColumnLike
) -> DataFrame:
    features = array_to_vector(F.array(*feature_cols).cast("array<double>"))
    return training.select(
        features.alias("features"), column(label).cast("double").alias("label")
    )


def _linear_predictor(
    intercept: float, weights: Sequence[float], feature_cols: Sequence[Column]
) -> Column:
    return sum(
        (
            float(weight) * value
            for weight, value in zip(weights, feature_cols, strict=True)
        ),
        F.lit(float(intercept)),
    )
