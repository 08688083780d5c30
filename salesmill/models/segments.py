"""Customer segmentation based on recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    datediff,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from salesmill.functions.money import money_sum
from salesmill.sources.scratch import materialize

RFM_COLUMNS = ("recency_days", "total_orders", "total_revenue")

# Below this standard deviation, variation is floating-point noise and the feature is treated as constant.
_MIN_STDDEV = 1e-9


def compute_customer_rfm(sales: DataFrame, today: date) -> DataFrame:
    """Compute ``RFM_COLUMNS`` per customer id. Future-dated sales are treated as made today."""
    return sales.groupBy("customer_id").agg(
        greatest(datediff(lit(today), F.max("sale_day")), lit(0)).alias("recency_days"),
        F.count("*").alias("total_orders"),
        money_sum("revenue").alias("total_revenue"),
    )


def cluster_customers(
    sales: DataFrame, today: date, num_clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Add a k-means ``cluster_id`` to the output of ``compute_customer_rfm``; cluster 0 has the highest spend.

    Features are log-transformed so that a few very large accounts do not form their own clusters,
    then standardised so that they carry equal weight.
    """
    customers = materialize(compute_customer_rfm(sales, today))
    log_features = [
        log1p(greatest(F.col(name).cast("double"), lit(0))) for name in RFM_COLUMNS
    ]
    count, *feature_stats = customers.agg(
        F.count("*"), *(struct(avg(col), stddev_pop(col)) for col in log_features)
    ).first()
    if count == 0:
        return customers.withColumn("cluster_id", lit(0))
    scaled_features = [
        (col - mean) / stddev if stddev > _MIN_STDDEV else lit(0.0)
        for col, (mean, stddev) in zip(log_features, feature_stats)
    ]
    training = customers.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    model = KMeans(k=num_clusters, seed=seed, maxIter=100, tol=0.01).fit(training)
    centroid_revenue = [
        centroid[RFM_COLUMNS.index("total_revenue")]
        for centroid in model.clusterCenters()
    ]
    ranked_clusters = sorted(
        range(len(centroid_revenue)), key=centroid_revenue.__getitem__, reverse=True
    )
    cluster_id = array_position(lit(ranked_clusters), F.col("prediction")) - 1
    return model.transform(training).select(
        *customers.columns, cluster_id.cast("int").alias("cluster_id")
    )
