"""Segment customers by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.storage.scratch import materialize

RFM_FEATURES = ("recency_days", "order_count", "total_price")


def segment_customers(
    lines_df: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return each customer's RFM features and ``segment_id``, using k-means on standardised logs."""
    customers_df = lines_df.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order"),
        F.count_distinct("order_id").alias("order_count"),
        F.sum("price").alias("total_price"),
    )
    customers_df = materialize(customers_df, "buyers")
    latest_order_date = customers_df.agg(F.max("last_order")).first()[0]
    rfm_df = customers_df.withColumn(
        "recency_days", F.datediff(F.lit(latest_order_date), "last_order")
    )
    rfm_df = rfm_df.select("customer_id", *RFM_FEATURES)

    log_features = [F.log1p(name) for name in RFM_FEATURES]
    stats = rfm_df.agg(
        *[F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in log_features]
    ).first()
    scaled_features = [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(log_features, stats)
        if stddev and stddev > 1e-12
    ]
    # If all features are constant there is nothing to cluster, and k-means fails on a single point.
    if not scaled_features:
        return rfm_df.withColumn("segment_id", F.lit(0))
    features_df = rfm_df.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    kmeans = KMeans(
        k=num_segments, seed=seed, maxIter=100, tol=0.01, predictionCol="segment_id"
    )
    return kmeans.fit(features_df).transform(features_df).drop("features")
