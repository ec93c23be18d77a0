"""Cluster songs by mood using all four audio features rather than valence thresholds alone."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelens.functions.scores import mood_distance
from tunelens.plans.scoring.features import build_mood_vectors
from tunelens.schemas import AUDIO_FEATURES, SONG_KEY
from tunelens.session import cached

NUM_MOOD_CLUSTERS = 5

Point = Sequence[float]


def cluster_songs(
    song_features: DataFrame, num_clusters: int = NUM_MOOD_CLUSTERS
) -> DataFrame:
    """Return each fully scored song's k-means ``cluster`` and ``distance`` from the cluster mean.

    Clusters are numbered from 1 in ascending order of mean valence.
    """
    songs = build_mood_vectors(song_features)
    with cached(songs.select("point")) as points:
        centroids, means = _fit_kmeans(points, num_clusters)
    # Valence is the first coordinate, so this sorts by mean valence.
    cluster_ids = {
        index: n for n, index in enumerate(sorted(means, key=means.get), start=1)
    }
    nearest = F.col("nearest.index")
    return songs.withColumn("nearest", _nearest_centroid(centroids)).select(
        *SONG_KEY,
        _select_by_index(nearest, cluster_ids, "int").alias("cluster"),
        mood_distance("point", _select_by_index(nearest, means, "array<double>")).alias(
            "distance"
        ),
    )


def _fit_kmeans(
    points: DataFrame, num_clusters: int
) -> tuple[list[Point], dict[int, Point]]:
    """Fit k-means and return the centroids and the mean of each non-empty cluster."""
    if points.isEmpty():
        return [[0.0] * len(AUDIO_FEATURES)], {}
    vectors = points.select(array_to_vector(F.col("point")).alias("features"))
    # Spark's block solver fails if there are fewer distinct points than clusters.
    model = KMeans(k=num_clusters, seed=0, tol=1e-3, solver="row").fit(vectors)
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    means = _compute_cluster_means(points, centroids)
    while len(means) < num_clusters:
        # K-means left a cluster empty. Seed a new one with the point farthest from its centroid.
        farthest = F.max(F.struct(_nearest_centroid(centroids)["distance"], "point"))
        distance, point = points.agg(farthest).first()[0]
        if distance == 0:
            break
        centroids.append(point)
        means = _compute_cluster_means(points, centroids)
    return centroids, means


def _nearest_centroid(centroids: Sequence[Point]) -> Column:
    """Return a struct with the nearest centroid's ``distance`` and ``index``."""

    def build_candidate(centroid: Column, index: Column) -> Column:
        return F.struct(
            mood_distance("point", centroid).alias("distance"), index.alias("index")
        )

    return F.array_min(F.transform(F.lit(list(centroids)), build_candidate))


def _compute_cluster_means(
    points: DataFrame, centroids: Sequence[Point]
) -> dict[int, Point]:
    mean = F.array(
        *(F.avg(F.col("point")[axis]) for axis in range(len(AUDIO_FEATURES)))
    )
    assigned = points.withColumn("index", _nearest_centroid(centroids)["index"])
    return dict(assigned.groupBy("index").agg(mean).collect())


def _select_by_index(
    index: Column, mapping: dict[int, object], data_type: str
) -> Column:
    cases = (F.when(index == key, F.lit(value)) for key, value in mapping.items())
    return F.coalesce(*cases, F.lit(None).cast(data_type))
