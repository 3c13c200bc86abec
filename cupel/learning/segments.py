"""Segment customers with k-means clustering on recency, frequency and spend (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.sources.scratch import materialize_with_count

_RFM_COLUMNS = ("recency_days", "orders", "revenue")


def learn_segments(
    rfm_df: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Add a `segment` to each buyer's RFM measures, numbered from 1 in ascending order of spend.

    The measures are log-transformed and standardized so that a few very large accounts do not skew
    the clusters.
    """
    buyers, buyer_count = materialize_with_count(rfm_df)
    if buyer_count == 0:
        return buyers.withColumn("segment", F.lit(1))
    log_features = [F.log1p(F.greatest(name, F.lit(0))) for name in _RFM_COLUMNS]
    moments = buyers.agg(
        *(F.struct(F.avg(x), F.stddev_pop(x)) for x in log_features)
    ).first()
    scaled = (
        (x - mean) / (sd or 1)
        for x, (mean, sd) in zip(log_features, moments, strict=True)
    )
    features_df = buyers.withColumn("features", array_to_vector(F.array(*scaled)))

    model = KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.01).fit(features_df)
    centroids = model.clusterCenters()
    clusters_by_spend = sorted(
        range(len(centroids)), key=lambda cluster: centroids[cluster][-1]
    )
    segment = F.array_position(F.lit(clusters_by_spend), F.col("prediction")).cast(
        "int"
    )
    return model.transform(features_df).select(
        *buyers.columns, segment.alias("segment")
    )
