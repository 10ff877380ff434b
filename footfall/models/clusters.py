"""K-means clustering of clients by request volume, distinct endpoints, error rate and GET share."""

from __future__ import annotations

from typing import Any

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from footfall.functions.aggregates import aliased_columns
from footfall.functions.http import ANY_ERROR
from footfall.operators.events import filter_traffic_events, filter_not_null
from footfall.sources import folders

_PROFILE_AGGS = {
    "requests": "count(*)",
    "endpoints": "count(DISTINCT endpoint)",
    "error_share": f"count_if({ANY_ERROR}) / count(*)",
    "get_share": "count_if(http_method = 'GET') / count(*)",
}
_FEATURE_EXPRS = ("ln(requests)", "ln(endpoints)", "error_share", "get_share")

POINTS_PER_PARTITION = 200_000
_SEEDS = range(5)


def client_profiles(events: DataFrame) -> DataFrame:
    """Compute each client's request count, distinct endpoints, error rate and GET share."""
    return (
        filter_not_null(filter_traffic_events(events), "client_ip")
        .groupBy("client_ip")
        .agg(*aliased_columns(**_PROFILE_AGGS))
    )


def _standardise_features(scaling: list[dict[str, float]]) -> list[str]:
    return [
        f"({feature} - ({scale['mean']!r}D)) * {scale['factor']!r}D"
        for feature, scale in zip(_FEATURE_EXPRS, scaling)
    ]


def _fit_scaler(profiles: DataFrame) -> list[dict[str, float]]:
    """Compute each feature's mean and unit-variance scale factor (0 for a constant feature)."""
    scale_exprs = [
        f"struct(coalesce(avg({feature}), 0) AS mean,"
        f" if(min({feature}) < max({feature}), 1 / stddev_pop({feature}), 0) AS factor)"
        for feature in _FEATURE_EXPRS
    ]
    return [scale.asDict() for scale in profiles.selectExpr(*scale_exprs).first()]


def fit(profiles: DataFrame, num_clusters: int = 5) -> dict[str, Any]:
    """Fit k-means and return the feature ``scaling`` and cluster ``centres``.

    Identical profiles are collapsed into one weighted point. Points are partitioned and sorted by
    value, so the seeded initialisation does not depend on the input partitioning.
    """
    scaling = _fit_scaler(profiles)
    weighted = profiles.groupBy(*_PROFILE_AGGS).agg(*aliased_columns(weight="count(*)"))
    distinct_profiles = folders.materialize(weighted, "points")
    num_points = distinct_profiles.count()
    points = (
        distinct_profiles.repartition(
            1 + num_points // POINTS_PER_PARTITION, *_PROFILE_AGGS
        )
        .sortWithinPartitions(*_PROFILE_AGGS)
        .selectExpr(
            f"array({', '.join(_standardise_features(scaling))}) AS point", "weight"
        )
    )
    if num_points <= num_clusters:
        return {"scaling": scaling, "centres": [row.point for row in points.collect()]}

    vectors = points.select(array_to_vector(col("point")).alias("features"), "weight")
    for seed in _SEEDS:
        k_means = KMeans(
            k=num_clusters, seed=seed, weightCol="weight", maxIter=200, tol=1e-3
        )
        centres = k_means.fit(vectors).clusterCenters()
        model = {
            "scaling": scaling,
            "centres": sorted(centre.tolist() for centre in centres),
        }
        if (
            assign(distinct_profiles, model).select("cluster_no").distinct().count()
            == num_clusters
        ):
            return model
    raise RuntimeError(
        f"k-means left one of {num_clusters} clusters empty from every start"
    )


def assign(profiles: DataFrame, model: dict[str, Any]) -> DataFrame:
    """Add ``cluster_no``, the index of the nearest cluster centre."""
    features = _standardise_features(model["scaling"])
    distances_sql = ", ".join(
        " + ".join(
            f"pow({feature} - ({value!r}D), 2)"
            for feature, value in zip(features, centre)
        )
        for centre in model["centres"]
    )
    cluster_expr = (
        "int(array_position(_distances, array_min(_distances)) - 1) AS cluster_no"
    )
    with_distances = profiles.selectExpr(
        "*", f"cast(array({distances_sql}) AS array<double>) AS _distances"
    )
    return with_distances.selectExpr(*profiles.columns, cluster_expr)


def cluster_clients(
    events: DataFrame, output_dir: str, num_clusters: int = 5
) -> DataFrame:
    """Each client's profile and cluster. The folder receives the model as ``clusters.json``."""
    profiles = folders.materialize(client_profiles(events), "client-profiles")
    path = f"{output_dir}/clusters.json"
    model = fit(profiles, num_clusters)
    return assign(
        profiles, folders.write_metadata_if_absent(events.sparkSession, path, model)
    )
