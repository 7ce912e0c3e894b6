"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from tillflow.functions.money import euros
from tillflow.operators.customers import compute_buyer_rfm

_MEASURES = ("recency_days", "frequency", "monetary")


def segment_customers(transactions: DataFrame, k: int = 5, seed: int = 0) -> DataFrame:
    """Cluster buyers with k-means on log-transformed, standardised RFM features.

    Segments are numbered from 0 by ascending spend, so they are comparable between runs.
    """
    buyers = (
        compute_buyer_rfm(transactions).withColumn("monetary", euros()).drop("cents")
    )
    log_features = [log1p(greatest(name, lit(0))) for name in _MEASURES]
    [feature_stats] = buyers.agg(
        *(struct(avg(feature), stddev_pop(feature)) for feature in log_features)
    ).collect()
    if not any(stddev for _, stddev in feature_stats):
        return buyers.withColumn("segment", lit(0))

    scaled_features = [
        (feature - mean) / (stddev or 1.0)
        for feature, (mean, stddev) in zip(log_features, feature_stats)
    ]
    buyer_features = buyers.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    model = KMeans(k=k, seed=seed, maxIter=100, tol=0.02).fit(buyer_features)
    centroid_spend = [centroid[-1] for centroid in model.clusterCenters()]
    clusters_by_spend = sorted(
        range(len(centroid_spend)), key=centroid_spend.__getitem__
    )
    segment = array_position(lit(clusters_by_spend), col("prediction")).cast("int") - 1
    return model.transform(buyer_features).select(
        *buyers.columns, segment.alias("segment")
    )
