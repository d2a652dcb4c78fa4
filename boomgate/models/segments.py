"""Segmentation of frequently seen plates by time-of-day usage."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boomgate.functions.calendar import BAND_LABELS, time_band
from boomgate.functions.cleaning import normalize_plate
from boomgate.session import run_concurrently
from boomgate.storage.scratch import materialize

# Convergence tolerance on centroid movement. An error is raised if the best fit reaches MAX_ITERATIONS.
TOLERANCE = 1e-3
MAX_ITERATIONS = 1000


def build_usage_profiles(accesses: DataFrame, min_accesses: int = 10) -> DataFrame:
    """Compute the fraction of valid accesses per time band for each plate with at least ``min_accesses`` of them."""
    band_fractions = [
        F.count_if(F.col("band") == label) / F.count("*") for label in BAND_LABELS
    ]
    return (
        accesses.filter("is_valid")
        .select(
            normalize_plate("placa").alias("placa_norm"), F.hour("ts").alias("hour")
        )
        .withColumn("band", time_band(F.col("hour")))
        .groupBy("placa_norm")
        .agg(
            F.count("*").alias("total_accesos"),
            F.array(*band_fractions).alias("profile"),
        )
        .filter(F.col("total_accesos") >= min_accesses)
    )


def segment(
    profiles: DataFrame, num_segments: int = 5, num_seeds: int = 4
) -> DataFrame:
    """Add ``segmento`` by k-means, using the lowest-cost of several seeded runs to avoid poor local minima."""
    features_df = materialize(profiles).withColumn(
        "features", array_to_vector("profile")
    )
    if features_df.isEmpty():
        return features_df.withColumn("segmento", F.lit(0)).drop("features")
    # The default block solver fails when there are fewer distinct profiles than segments.
    params = {
        "k": num_segments,
        "solver": "row",
        "maxIter": MAX_ITERATIONS,
        "tol": TOLERANCE,
    }
    estimators = [
        KMeans(seed=seed, predictionCol="segmento", **params)
        for seed in range(num_seeds)
    ]
    models = run_concurrently(
        features_df.sparkSession,
        {est.uid: partial(est.fit, features_df) for est in estimators},
    )
    best_model = min(models.values(), key=lambda model: model.summary.trainingCost)
    if best_model.summary.numIter >= MAX_ITERATIONS:
        raise RuntimeError(
            f"The segments did not settle in {MAX_ITERATIONS} iterations."
        )
    return best_model.transform(features_df).drop("features")
