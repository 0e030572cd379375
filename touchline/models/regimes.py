"""K-means clustering of match weather into regimes."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    lit,
    sqrt,
    stddev_pop,
    struct,
)

from touchline.sources.scratch import materialize_with_metrics
from touchline.weather.processed import read_documents_with_kickoff
from touchline.weather.readings import MAIN_MEASURES, compute_observed_means
from touchline.workspace import JobResult, TableSpec, Workspace, job

REGIME_COUNT = 6
SEED = 7

WEATHER_REGIMES = TableSpec("models/weather_regimes")


def cluster_weather_regimes(
    observations: DataFrame, num_clusters: int = REGIME_COUNT
) -> tuple[DataFrame, DataFrame]:
    """Return each match's `regime` and `distance` to its centroid, and each regime's size and means.

    Features are standardized so that no measure dominates the distance because of its scale.
    """
    agg_funcs = {"mean": avg, "spread": stddev_pop, "min": F.min, "max": F.max}
    points, stats = materialize_with_metrics(
        observations.select("match_id", *MAIN_MEASURES).dropna(),
        **{
            f"{stat}_{name}": agg_func(name)
            for stat, agg_func in agg_funcs.items()
            for name in MAIN_MEASURES
        },
    )
    scale_factors = {
        name: (
            0.0
            if stats[f"min_{name}"] == stats[f"max_{name}"]
            else 1 / stats[f"spread_{name}"]
        )
        for name in MAIN_MEASURES
    }
    # K-means cannot produce more clusters than there are distinct points.
    num_clusters = points.select(*MAIN_MEASURES).distinct().limit(num_clusters).count()
    if num_clusters > 1:
        scaled_cols = (
            (col(name) - stats[f"mean_{name}"]) * scale_factors[name]
            for name in MAIN_MEASURES
        )
        features = points.withColumn("features", array_to_vector(array(*scaled_cols)))
        k_means = KMeans(
            k=num_clusters, predictionCol="regime", seed=SEED, maxIter=40, tol=0.01
        )
        clustered = k_means.fit(features).transform(features)
    else:
        clustered = points.withColumn("regime", lit(0))

    regimes = clustered.groupBy("regime").agg(
        count("*").alias("match_count"),
        *(avg(name).alias(name) for name in MAIN_MEASURES),
    )
    centroids = regimes.select("regime", struct(*MAIN_MEASURES).alias("centre"))
    scaled_diffs = (
        (col(name) - col(f"centre.{name}")) * scale_factors[name]
        for name in MAIN_MEASURES
    )
    distance = sqrt(sum(diff**2 for diff in scaled_diffs)).alias("distance")
    # Safe to broadcast: there are at most `num_clusters` centroids.
    assignments = clustered.join(broadcast(centroids), "regime").select(
        "match_id", "regime", distance
    )
    return assignments, regimes


@job
def cluster_weather(workspace: Workspace) -> JobResult:
    """Assign each match with complete weather data to a regime and write per-regime statistics."""
    assignments, regimes = cluster_weather_regimes(
        compute_observed_means(read_documents_with_kickoff(workspace))
    )
    return JobResult(
        assignments, {"regimes": workspace.table(WEATHER_REGIMES).replace(regimes)}
    )
