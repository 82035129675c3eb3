"""Customer segmentation by purchase behaviour."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.reports.customers import compute_customer_activity
from starloom.retail.model import parse_line_date

_MEASURES = ["recency_days", "order_count", "total_sales"]


def cluster_customers(
    lines: DataFrame, num_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Return each customer's RFM measures and ``cluster_no``, using k-means on the standardized log measures."""
    purchases = lines.withColumn("ordered_on", parse_line_date("order_date")).dropna(
        subset=["customer_id", "ordered_on"]
    )
    customers = compute_customer_activity(
        purchases, "customer_id", "ordered_on", "order_id", "sales"
    )
    customers = customers.withColumn("total_sales", F.col("total_sales").cast("double"))
    single_cluster_df = customers.withColumn("cluster_no", F.lit(0).cast("long"))
    if customers.isEmpty():
        return single_cluster_df
    log_measures = F.array(
        *(F.log1p(F.greatest(name, F.lit(0.0))) for name in _MEASURES)
    )
    features_df = customers.withColumn("logs", array_to_vector(log_measures))
    scaler = StandardScaler(inputCol="logs", outputCol="features", withMean=True).fit(
        features_df
    )
    if not scaler.std.numNonzeros():
        return single_cluster_df
    features_df = scaler.transform(features_df)
    model = KMeans(k=num_clusters, seed=seed, maxIter=50, tol=0.005).fit(features_df)
    return model.transform(features_df).select(
        *customers.columns, F.col("prediction").cast("long").alias("cluster_no")
    )
