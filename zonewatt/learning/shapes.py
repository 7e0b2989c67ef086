"""Normalized daily load shapes and clustering of zones by shape."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    lit,
    size,
    sort_array,
    struct,
    transform,
)

from zonewatt.functions.numbers import euclidean_distance
from zonewatt.functions.times import week_slot
from zonewatt.schemas import MODEL_KEY
from zonewatt.session import run_concurrently
from zonewatt.workspace import materialize

MIN_SHAPE_READINGS = 168


def daily_shapes(load: DataFrame) -> DataFrame:
    """Compute each zone's ``shape``: its 24 hourly means divided by their mean absolute value.

    Zones need at least a week's worth of readings, coverage of all 24 hours and a nonzero load.
    """
    hourly_means = sort_array(collect_list(struct("hour", "mean_mw")))["mean_mw"]
    return (
        load.withColumns(week_slot())
        .groupBy(*MODEL_KEY)
        .agg(avg("load_mw").alias("mean_mw"), count("*").alias("n"))
        .groupBy("zone", "hour")
        .agg(avg("mean_mw").alias("mean_mw"), F.sum("n").alias("n"))
        .groupBy("zone")
        .agg(
            hourly_means.alias("means"),
            avg(F.abs("mean_mw")).alias("size"),
            F.sum("n").alias("n"),
        )
        .filter(
            (col("n") >= MIN_SHAPE_READINGS) & (size("means") == 24) & (col("size") > 0)
        )
        .select(
            "zone", transform("means", lambda mean: mean / col("size")).alias("shape")
        )
    )


def cluster_shapes(
    shapes: DataFrame, n_clusters: int = 5, n_starts: int = 3
) -> DataFrame:
    """Add each shape's ``cluster`` and its ``distance`` from the cluster centroid.

    K-means can converge to a poor local optimum, so the lowest-cost of ``n_starts`` runs is used.
    """
    vectors = materialize(shapes).withColumn("features", array_to_vector(col("shape")))
    if vectors.isEmpty():
        assigned = vectors.withColumn("cluster", lit(0))
    else:
        # Unlike the default solver, "row" handles fewer distinct shapes than clusters.
        options = {"maxIter": 100, "solver": "row", "predictionCol": "cluster"}
        estimators = (
            KMeans(k=n_clusters, seed=seed, **options) for seed in range(n_starts)
        )
        models = run_concurrently(
            shapes.sparkSession, *(partial(e.fit, vectors) for e in estimators)
        )
        assigned = min(models, key=lambda model: model.summary.trainingCost).transform(
            vectors
        )
    mean_shape = array(*(avg(col("shape")[hour]) for hour in range(24)))
    centroids = assigned.groupBy("cluster").agg(mean_shape.alias("centre"))
    distance = euclidean_distance(col("shape"), col("centre"))
    return assigned.join(broadcast(centroids), "cluster").select(
        "zone", "shape", "cluster", distance.alias("distance")
    )
