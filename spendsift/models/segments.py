"""Cluster accounts by their share of spend in each category group."""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    arrays_zip,
    avg,
    broadcast,
    col,
    count,
    from_json,
    inline,
    lit,
    sqrt,
    struct,
    transform,
    var_pop,
    when,
    zip_with,
)

from spendsift.functions.money import share, total
from spendsift.workspace import materialize, run_concurrently

OTHER_GROUPS = "__OTHER__"

# K-means can converge to a poor local optimum, so run several seeds and keep the lowest cost.
_NUM_RESTARTS = 6
# A run converges once no centroid moves more than this fraction of the profiles' standard deviation.
_TOLERANCE = 0.003
_MAX_ITERATIONS = 100
# Refine the best run until this percentage of accounts are nearest to their own segment's mean.
CONVERGENCE_PERCENT = 95


class Segmentation(NamedTuple):
    """Clustering result: ``accounts`` (segment, distance) and ``segments`` (size, mean profile)."""

    accounts: DataFrame
    segments: DataFrame


def build_spending_profiles(labelled: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute each account's total ``spend`` and ``profile``.

    The profile holds the share of spend in each of ``groups``, then in all other groups combined.
    """
    group = col("category_group")
    group_filters = [*(group == name for name in groups), ~group.isin(list(groups))]
    # Scale to whole numbers, which are exact as doubles, so equal shares compare exactly equal.
    scaled_spend = col("spend") * 10_000
    shares = (
        share(total(when(in_group, scaled_spend)), F.sum(scaled_spend))
        for in_group in group_filters
    )
    return labelled.groupBy("source_dir").agg(
        F.sum("spend").alias("spend"), array(*shares).alias("profile")
    )


def segment_accounts(
    labelled: DataFrame, groups: Sequence[str], num_segments: int = 5
) -> Segmentation:
    """Cluster accounts into ``num_segments`` non-empty segments.

    The result has fewer segments only if there are fewer distinct profiles.
    """
    profiles = materialize(build_spending_profiles(labelled, groups))
    assigned = _assign_segments(profiles, num_segments)
    dims = range(len(groups) + 1)
    profile, mean = col("profile"), col("mean")
    segment_means = materialize(
        assigned.groupBy("segment").agg(
            count("*").alias("accounts"),
            array(*(avg(profile[dim]) for dim in dims)).alias("mean"),
        )
    )
    distance = sqrt(sum((profile[dim] - mean[dim]) ** 2 for dim in dims))
    # Safe to broadcast: there are at most ``num_segments`` rows.
    accounts = assigned.join(broadcast(segment_means), "segment").select(
        "source_dir", "spend", "segment", distance.alias("distance")
    )
    group_shares = arrays_zip(
        lit([*groups, OTHER_GROUPS]).alias("category_group"), mean.alias("mean_share")
    )
    return Segmentation(
        accounts, segment_means.select("segment", "accounts", inline(group_shares))
    )


def _assign_segments(profiles: DataFrame, num_segments: int) -> DataFrame:
    profile_counts = materialize(
        profiles.groupBy("profile").agg(count("*").alias("accounts"))
    )
    sample = sorted(row.profile for row in profile_counts.take(num_segments + 1))
    if len(sample) <= num_segments:
        profile_index = (
            array_position(lit(sample).cast("array<array<double>>"), col("profile")) - 1
        )
        return profiles.withColumn("segment", profile_index.cast("int"))
    features = array_to_vector(col("profile"))
    variance = sum(var_pop(col("profile")[dim]) for dim in range(len(sample[0])))
    (stddev,) = profiles.agg(sqrt(variance)).first()
    centroids = _fit_best_k_means(
        profile_counts.withColumn("features", features),
        num_segments,
        _TOLERANCE * stddev,
    )
    return profiles.withColumn(
        "segment",
        _nearest_centroid(refine_centroids(profile_counts, centroids, num_segments))[
            "segment"
        ],
    )


def refine_centroids(
    points: DataFrame, centroids: list[list[float]], num_segments: int
) -> list[list[float]]:
    """Run k-means iterations until they converge on ``num_segments`` non-empty segments.

    ``points`` must have more than ``num_segments`` distinct ``profile`` values, each weighted by
    ``accounts``. An empty segment is reseeded at the profile farthest from its nearest segment
    mean. Every iteration reduces the sum of squared distances, so the loop terminates.
    """
    accounts = col("accounts")
    dims = range(len(centroids[0]))
    weighted_mean = array(
        *(F.sum(col("profile")[dim] * accounts) / F.sum(accounts) for dim in dims)
    )
    while True:
        assigned = points.withColumn("segment", _nearest_centroid(centroids)["segment"])
        means = [
            mean
            for _, mean in sorted(
                assigned.groupBy("segment").agg(weighted_mean).collect()
            )
        ]
        if len(means) < num_segments:
            farthest_profile = F.max(
                struct(_nearest_centroid(means)["distance"], "profile")
            )["profile"]
            centroids = [*means, points.agg(farthest_profile).first()[0]]
            continue
        stable_accounts = when(
            _nearest_centroid(means)["segment"] == col("segment"), accounts
        )
        num_stable, num_accounts = assigned.agg(
            total(stable_accounts), total(accounts)
        ).first()
        if num_stable >= num_accounts * CONVERGENCE_PERCENT // 100:
            return centroids
        centroids = means


def _nearest_centroid(centroids: Sequence[Sequence[float]]) -> Column:
    """Return the squared ``distance`` and ``segment`` of the centroid nearest to ``profile``."""

    def distance_to_centroid(centroid: Column, segment: Column) -> Column:
        squared_diffs = zip_with("profile", centroid, lambda x, y: (x - y) ** 2)
        distance = aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)
        return struct(distance.alias("distance"), segment.alias("segment"))

    centroid_array = from_json(lit(json.dumps(centroids)), "array<array<double>>")
    return array_min(transform(centroid_array, distance_to_centroid))


def _fit_best_k_means(
    points: DataFrame, num_segments: int, tolerance: float
) -> list[list[float]]:
    def fit(seed: int) -> tuple[float, list[list[float]]]:
        k_means = KMeans(
            k=num_segments, seed=seed, maxIter=_MAX_ITERATIONS, tol=tolerance
        )
        model = k_means.setWeightCol("accounts").fit(points)
        return model.summary.trainingCost, [
            centroid.tolist() for centroid in model.clusterCenters()
        ]

    fit_tasks = (partial(fit, seed) for seed in range(_NUM_RESTARTS))
    return min(run_concurrently(points.sparkSession, *fit_tasks))[1]
