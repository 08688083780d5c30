"""Logistic regression trained on pre-aggregated counts and scored with a native column expression."""

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp

# Regularisation strength: shrinks each weight towards 0 about as much as this many observations would,
# regardless of dataset size.
PRIOR_CASES = 5


def fit_logistic(
    training_counts: DataFrame, feature_count: int
) -> tuple[float, list[float]]:
    """Fit a model to rows of ``features``, ``cases`` (trials) and ``hits`` (successes); return intercept and weights.

    Observations are pre-aggregated by feature vector, so solver iterations never scan the sales table.
    With no observations, all coefficients are 0 and the model predicts a probability of 0.5.
    """
    total_cases = training_counts.select(F.sum("cases")).first()[0]
    if not total_cases:
        return 0.0, [0.0] * feature_count
    regression = GeneralizedLinearRegression(
        family="binomial",
        weightCol="cases",
        regParam=PRIOR_CASES / total_cases,
        tol=1e-3,
    )
    model = regression.fit(
        training_counts.withColumn("label", col("hits") / col("cases"))
    )
    # Round to keep scores reproducible: the trailing digits vary with task completion order.
    return round(model.intercept, 8), model.coefficients.toArray().round(8).tolist()


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability with the logistic function."""
    return 1 / (1 + exp(-log_odds))
