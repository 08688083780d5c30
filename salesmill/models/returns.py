"""Predict the probability that a sale is returned."""

from dataclasses import dataclass
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    create_map,
    floor,
    lit,
    log,
    when,
    xxhash64,
)

from salesmill.functions.labels import COMPLETED, RETURNED, has_status, label_key
from salesmill.functions.money import zero_if_null
from salesmill.models.logistic import PRIOR_CASES, fit_logistic, sigmoid
from salesmill.operators.facts import sales_since
from salesmill.operators.grouping import subtotals
from salesmill.operators.skew import is_broadcastable, lookup_join
from salesmill.sources.scratch import materialize
from salesmill.star import StarSchema

FEATURE_COLUMNS = ("category_trait", "channel_trait", "discount_trait")


@dataclass(frozen=True)
class ReturnModel:
    """Models the log-odds of a return as the intercept plus a ``weight`` for each feature value (``trait``).

    The features are category, channel and discount band. Weights are stored in a DataFrame, so every
    value has its own weight regardless of cardinality.
    """

    intercept: float
    weights: DataFrame

    def score(self, sales: DataFrame, products: DataFrame) -> DataFrame:
        """Add ``return_probability``. The sale's status is not used, and unseen feature values get a weight of 0."""
        encoded = _join_feature_weights(
            _with_features(_with_category(sales, products)), self.weights, "sale_id"
        )
        log_odds = sum(map(col, FEATURE_COLUMNS), lit(self.intercept))
        return encoded.select(
            *sales.columns, sigmoid(log_odds).alias("return_probability")
        )


def train_return_model(sales: DataFrame, products: DataFrame) -> ReturnModel:
    """Train on the ``sales`` with a known outcome, either returned or completed.

    Each feature value is encoded as its weight of evidence (WoE): its log-odds of a return relative
    to that of all sales, smoothed towards 0 for rare values. A logistic regression then rescales the
    three encoded features, since they are correlated.
    """
    labelled_sales = _with_category(
        with_outcome(sales).dropna(subset="was_returned"), products
    )
    group_columns = ["category", "channel", "discount"]
    return_counts = subtotals(
        labelled_sales,
        group_columns,
        cases=lit(1),
        hits=col("was_returned").cast("int"),
    )
    training_counts = materialize(
        _with_features(return_counts).select(*FEATURE_COLUMNS, "cases", "hits")
    )
    total_cases, total_returns = (
        total or 0
        for total in training_counts.select(F.sum("cases"), F.sum("hits")).first()
    )
    base_rate = (total_returns + 0.5) / (total_cases + 1)

    unpivoted = training_counts.unpivot(
        ["cases", "hits"], FEATURE_COLUMNS, "kind", "trait"
    )
    value_counts = subtotals(
        unpivoted, ["kind", "trait"], hits="hits", misses=col("cases") - col("hits")
    )
    odds = (col("hits") + PRIOR_CASES * base_rate) / (
        col("misses") + PRIOR_CASES * (1 - base_rate)
    )
    woe = materialize(
        value_counts.select(
            "kind", "trait", log(odds * (1 - base_rate) / base_rate).alias("weight")
        )
    )
    encoded = _join_feature_weights(
        training_counts.withColumn("cell", xxhash64(*FEATURE_COLUMNS)), woe, "cell"
    )
    intercept, coefficients = fit_logistic(
        encoded.withColumn("features", array_to_vector(array(*FEATURE_COLUMNS))),
        len(FEATURE_COLUMNS),
    )
    coefficient = create_map(
        *(lit(item) for pair in zip(FEATURE_COLUMNS, coefficients) for item in pair)
    )[col("kind")]
    return ReturnModel(
        intercept, woe.select("trait", (coefficient * col("weight")).alias("weight"))
    )


def _join_feature_weights(
    df: DataFrame, weights: DataFrame, id_column: str
) -> DataFrame:
    """Replace each feature value in ``df`` with its weight, or 0 if it has none."""
    can_broadcast = is_broadcastable(weights)
    for feature in FEATURE_COLUMNS:
        lookup = weights.select(col("trait").alias(feature), "weight")
        joined = lookup_join(df, lookup, [feature], id_column, "left", can_broadcast)
        df = joined.withColumn(feature, zero_if_null("weight")).drop("weight")
    return df


def with_outcome(sales: DataFrame) -> DataFrame:
    """Add ``was_returned``, which is null while a sale is neither returned nor completed."""
    return sales.withColumn(
        "was_returned",
        when(has_status(RETURNED), True).when(has_status(COMPLETED), False),
    )


def score_return_risk(star: StarSchema, score_from: date) -> DataFrame:
    """Train on sales dated before ``score_from`` and score all sales on or after that date."""
    model = train_return_model(
        star.sales.filter(col("sale_day") < score_from), star.products
    )
    scored = model.score(sales_since(star.sales, score_from), star.products)
    return with_outcome(scored).select("sale_id", "was_returned", "return_probability")


def _with_category(sales: DataFrame, products: DataFrame) -> DataFrame:
    return sales.join(products.select("product_id", "category"), "product_id", "left")


def _with_features(df: DataFrame) -> DataFrame:
    discount_band = (floor(col("discount") * 20) * 5).cast("string")
    features = {
        "category": label_key("category"),
        "channel": label_key("channel"),
        "discount": discount_band,
    }
    return df.withColumns(
        {
            f"{name}_trait": concat_ws("=", lit(name), value)
            for name, value in features.items()
        }
    )
