"""K-means clustering of plants by their seasonal output profile."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from wattledger.operators.joins import broadcast_if_small
from wattledger.operators.reshape import build_month_array
from wattledger.plans.generation.trends import seasonal_profiles
from wattledger.workspace import materialize

NUM_CLUSTERS = 6

# Round shares so that floating-point differences from summation order do not create distinct points.
_SHARE_DECIMALS = 12
_PROFILES_PER_PARTITION = 200_000
_MIN_PARTITIONS = 4
_MAX_ATTEMPTS = 20


def cluster_seasonal_profiles(
    profiles: DataFrame, num_clusters: int = NUM_CLUSTERS, seed: int = 1
) -> DataFrame:
    """Return each plant's cluster, identified by its lowest plant id, and the plant's distance from the centroid.

    No cluster is empty. There are fewer than ``num_clusters`` only if there are fewer distinct profiles.
    """
    shares = build_month_array(
        f"round(max(mean_share) FILTER (WHERE month = {{month}} + 1), {_SHARE_DECIMALS})"
    )
    plant_profiles = materialize(
        profiles.groupBy("plant_id").agg(shares.alias("shape")), "shapes"
    )
    distinct_profiles = plant_profiles.groupBy("shape").agg(
        count("*").alias("plants"), F.min("plant_id").alias("plant_id")
    )
    num_profiles = distinct_profiles.count()
    if num_profiles <= num_clusters:
        assignments = plant_profiles.withColumn("cluster", col("shape"))
    else:
        assignments = _fit_kmeans(
            distinct_profiles, num_profiles, num_clusters, seed
        ).transform(_with_features(plant_profiles))

    centroids = assignments.groupBy("cluster").agg(
        F.min("plant_id").alias("cluster_id"),
        count("*").alias("cluster_plants"),
        build_month_array("avg(shape[{month}])").alias("centre"),
    )
    return assignments.join(broadcast_if_small(centroids), "cluster").selectExpr(
        "plant_id",
        "cluster_id",
        "cluster_plants",
        "sqrt(aggregate(zip_with(shape, centre, (a, b) -> a - b), 0D, (total, gap) -> total + gap * gap)) AS distance",
    )


def seasonal_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster plants by the seasonal shape of their output, such as summer-peaking, spring-peaking or flat."""
    return cluster_seasonal_profiles(seasonal_profiles(spark, data_dir))


def _fit_kmeans(
    distinct_profiles: DataFrame, num_profiles: int, num_clusters: int, seed: int
) -> KMeansModel:
    # Initial centroids are sampled per partition, so partition and sort deterministically for reproducible results.
    num_partitions = _MIN_PARTITIONS + num_profiles // _PROFILES_PER_PARTITION
    training = _with_features(
        distinct_profiles.repartition(num_partitions, "plant_id").sortWithinPartitions(
            "plant_id"
        )
    )
    kmeans = KMeans(
        k=num_clusters,
        weightCol="plants",
        predictionCol="cluster",
        maxIter=200,
        tol=0.0,
    )
    for attempt in range(_MAX_ATTEMPTS):
        model = kmeans.setSeed(seed + attempt).setInitSteps(2 + attempt).fit(training)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return model
    raise RuntimeError(
        f"k-means left a cluster empty from each of {_MAX_ATTEMPTS} starts."
    )


def _with_features(profiles: DataFrame) -> DataFrame:
    return profiles.withColumn("features", array_to_vector(col("shape")))
