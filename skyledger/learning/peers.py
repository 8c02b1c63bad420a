"""Cluster airports into peer groups for like-for-like comparison."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.expressions import literal, named_columns
from skyledger.functions.labels import IS_DELAYED, SHORT_RANGE_MILES
from skyledger.operators.scratch import materialize_with_metrics
from skyledger.session import run_concurrently

_FEATURES = ("ln(flights)", "cancelled_share", "delayed_share", "short_share")
# K-means can converge to a poor local optimum, so try several seeds and keep the best model.
_SEEDS = (1, 2, 3, 4)


def build_origin_profiles(flights: DataFrame, min_flights: int = 20) -> DataFrame:
    """Return each origin's flight count and its shares of cancelled, delayed and short flights.

    Origins with fewer than ``min_flights`` flights are excluded.
    """
    return (
        flights.dropna(subset=["origin_code", "cancelled"])
        .groupBy("origin_code")
        .agg(
            *named_columns(
                flights="count(*)",
                cancelled_share="count_if(cancelled) / count(*)",
                delayed_share=f"count_if({IS_DELAYED}) / count(*)",
                short_share=f"count_if(distance < {SHORT_RANGE_MILES}) / count(*)",
            )
        )
        .where(f"flights >= {min_flights}")
    )


def cluster_origins(flights: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Return origin profiles with a ``cluster_id`` from k-means on standardised features."""
    scaling_exprs = ", ".join(
        f"struct(avg({feature}), if(min({feature}) < max({feature}), 1 / stddev_pop({feature}), 0))"
        for feature in _FEATURES
    )
    profiles, metrics = materialize_with_metrics(
        build_origin_profiles(flights),
        "origin_profiles",
        scales=f"array({scaling_exprs})",
    )
    if not any(scale for _, scale in metrics["scales"]):
        return profiles.selectExpr("*", "0 AS cluster_id")
    scaled_features = ", ".join(
        f"({feature} - {literal(mean)}) * {literal(scale)}"
        for feature, (mean, scale) in zip(_FEATURES, metrics["scales"])
    )
    features_df = profiles.withColumn(
        "features", array_to_vector(F.expr(f"array({scaled_features})"))
    )

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(
            k=num_clusters, seed=seed, maxIter=100, predictionCol="cluster_id"
        ).fit(features_df)

    models = run_concurrently(flights.sparkSession, fit_kmeans, _SEEDS)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("features")
