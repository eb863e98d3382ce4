"""Identify coverage profiles by clustering networks on their signal level distributions."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit

from floorwave.functions.coverage import LEVEL_LOWER_BOUNDS, coverage_level
from floorwave.runtime import materialize, alias_columns
from floorwave.settings import NETWORK_KEY

# K-means can produce an empty cluster, in which case it is retried with the next seed.
SEEDS = range(10)


def cluster_coverage_profiles(samples: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Return each network's fraction of samples per coverage level and its zero-based ``cluster_no``."""
    level_fractions = {
        level.lower(): f"avg(int(level = '{level}'))" for level in LEVEL_LOWER_BOUNDS
    }
    samples_with_level = samples.withColumn("level", coverage_level(col("signal_avg")))
    profiles = materialize(
        samples_with_level.groupBy(*NETWORK_KEY).agg(*alias_columns(**level_fractions))
    )
    num_clusters = min(
        num_clusters, profiles.select(*level_fractions).distinct().count()
    )
    if num_clusters < 2:
        return profiles.withColumn("cluster_no", lit(0))
    features_df = profiles.withColumn(
        "features", array_to_vector(array(*level_fractions))
    )
    for seed in SEEDS:
        model = KMeans(
            k=num_clusters, seed=seed, maxIter=300, tol=1e-9, predictionCol="cluster_no"
        ).fit(features_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            break
    return model.transform(features_df).drop("features")
