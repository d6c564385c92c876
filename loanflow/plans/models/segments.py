"""Customer segmentation by application count, credit score and requested amount."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    count,
    isnotnull,
    lit,
    log,
    stddev_pop,
    struct,
)

from loanflow.concurrency import run_concurrently
from loanflow.functions.lending import is_valid_score
from loanflow.sources.workspace import materialize, scratch

_NUM_KMEANS_RUNS = 3
# K-means converges when every centroid moves less than this many standard deviations.
_CONVERGENCE_TOLERANCE = 0.02


def segment_customers(applications: DataFrame, num_segments: int = 5) -> DataFrame:
    """Aggregate valid applications per customer and assign a k-means ``segment_no``.

    Centroids are fitted on all customers, with duplicate feature vectors collapsed into one
    weighted point. Each customer is then assigned to the nearest centroid.
    """
    is_valid = is_valid_score(F.col("credit_score")) & (F.col("requested_amount") > 0)
    customers = materialize(
        applications.filter(is_valid & isnotnull("customer_id"))
        .groupBy("customer_id")
        .agg(
            count("*").alias("applications_count"),
            avg("credit_score").alias("avg_credit_score"),
            avg("requested_amount").alias("avg_requested_amount"),
        ),
        "customers",
    )
    features = [
        log("applications_count"),
        F.col("avg_credit_score"),
        log("avg_requested_amount"),
    ]
    scaled_features = _standardize(customers, features)
    candidates = [
        struct(
            _squared_distance(scaled_features, centroid), lit(index).alias("segment_no")
        )
        for index, centroid in enumerate(
            _fit_centroids(customers, scaled_features, num_segments)
        )
    ]
    return customers.withColumn(
        "segment_no", array_min(array(*candidates))["segment_no"]
    )


def _squared_distance(point: Sequence[Column], centroid: Sequence[float]) -> Column:
    return sum((x - c) ** 2 for x, c in zip(point, centroid))


def _standardize(df: DataFrame, features: Sequence[Column]) -> list[Column]:
    """Scale features to zero mean and unit variance. Constant features become 0."""
    stats = df.agg(*(array(avg(col), stddev_pop(col)) for col in features)).first()
    return [
        (col - mean) / stddev if stddev else lit(0.0)
        for col, (mean, stddev) in zip(features, stats)
    ]


def _fit_centroids(
    df: DataFrame, features: Sequence[Column], k: int
) -> list[list[float]]:
    """Run k-means with several seeds and return the sorted centroids of the lowest-cost model."""
    points = (
        df.groupBy(array(*features).alias("point"))
        .agg(count("*").alias("weight"))
        .select(array_to_vector("point").alias("features"), "weight")
    )
    # Use the row solver because the block solver fails with fewer than k distinct points.
    kmeans = partial(
        KMeans,
        k=k,
        weightCol="weight",
        solver="row",
        maxIter=100,
        tol=_CONVERGENCE_TOLERANCE,
    )
    with scratch(df.sparkSession, "customer-points") as store:
        points = store(points)
        if points.isEmpty():
            return [[0.0] * len(features)]
        jobs = {
            f"seed {seed}": partial(kmeans(seed=seed).fit, points)
            for seed in range(_NUM_KMEANS_RUNS)
        }
        models = run_concurrently(df.sparkSession, jobs).values()
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())
