"""Customer lifecycle segmentation using k-means."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.analytics.customers import customer_totals
from leadlake.models.linear import damped
from leadlake.runtime import parallel_map, materialize
from leadlake.sources.lake import open_tables

NUM_SEGMENTS = 5
NUM_RESTARTS = 4
FEATURE_COLUMNS = ("activity_count", "call_count", "sessions_attended", "net_revenue")


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users by engagement, attendance and revenue. Segments are numbered from lowest to highest revenue."""
    users = materialize(customer_totals(open_tables(spark, data_dir), *FEATURE_COLUMNS))
    feature_cols = _standardize(users, [damped(name) for name in FEATURE_COLUMNS])
    centers = sorted(
        _find_centers(users, feature_cols), key=lambda center: center[::-1]
    )
    distances = F.array(
        *[
            sum(
                (col - coord) * (col - coord)
                for col, coord in zip(feature_cols, center)
            )
            for center in centers
        ]
    )
    return users.withColumn(
        "segment", (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
    )


def _standardize(df: DataFrame, cols: list[Column]) -> list[Column]:
    """Scale each column to zero mean and unit variance. Constant columns become 0."""
    stats = df.agg(
        *[
            F.struct(F.avg(col), F.stddev_pop(col), F.min(col) < F.max(col))
            for col in cols
        ]
    )
    return [
        (col - mean) / stddev if has_variance else F.lit(0.0)
        for col, (mean, stddev, has_variance) in zip(cols, stats.first(), strict=True)
    ]


def _find_centers(users: DataFrame, feature_cols: list[Column]) -> list[list[float]]:
    """Return the cluster centers of the lowest-cost k-means run.

    Most users share a feature vector with others, so training uses distinct vectors weighted by user count.
    """
    weighted_points = materialize(
        users.groupBy(F.array(*feature_cols).alias("point")).agg(
            F.count("*").alias("users")
        )
    )
    sample_rows = weighted_points.select("point").take(NUM_SEGMENTS + 1)
    if len(sample_rows) <= NUM_SEGMENTS:
        return [row.point for row in sample_rows] or [[0.0] * len(feature_cols)]
    examples = weighted_points.select(
        array_to_vector(F.col("point")).alias("features"), "users"
    )

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(
            k=NUM_SEGMENTS, weightCol="users", seed=seed, maxIter=50, tol=0.01
        ).fit(examples)

    models = parallel_map(users.sparkSession, range(NUM_RESTARTS), fit_kmeans)
    return [
        center.tolist()
        for center in min(
            models, key=lambda model: model.summary.trainingCost
        ).clusterCenters()
    ]
