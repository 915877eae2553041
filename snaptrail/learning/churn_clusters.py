"""K-means clustering of portals by churn metrics."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_position, expr, lit

from snaptrail.learning.convergence import MAX_ITERATIONS, warn_if_not_converged
from snaptrail.operators.calendar import Calendar, filter_history_since
from snaptrail.operators.presence import transitions
from snaptrail.schema import CUTOFF
from snaptrail.scratch import stash

SHARE_COLUMNS = ("new_share", "gone_share", "gap_share")

# K-means converges to a local optimum, so fit with this many seeds and keep the lowest-cost model.
NUM_RESTARTS = 8


def churn_shares(history_df: DataFrame, since: datetime | None = CUTOFF) -> DataFrame:
    """Compute the share of each portal's IDs that were added, removed or temporarily missing."""
    recent_df = filter_history_since(history_df, since)
    calendar = Calendar.of(recent_df)
    return (
        transitions(recent_df, ["domain", "id"], calendar)
        .groupBy("domain", "id")
        .agg(
            expr("min(day_no) > 0 AS is_new"),
            expr(f"max(day_no) <= {calendar.last_no} AS is_gone"),
            expr("count(*) > 2 AS has_gap"),
        )
        .groupBy("domain")
        .agg(
            expr("count_if(is_new) / count(*) AS new_share"),
            expr("count_if(is_gone) / count(*) AS gone_share"),
            expr("count_if(has_gap) / count(*) AS gap_share"),
        )
    )


def cluster_portals(shares_df: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Add a zero-based `cluster` column to the output of `churn_shares`.

    If there are at most `num_clusters` distinct points, each gets its own cluster.
    """
    portals_df = stash(shares_df)
    distinct_points = (
        portals_df.select(*SHARE_COLUMNS).distinct().take(num_clusters + 1)
    )
    if len(distinct_points) <= num_clusters:
        centroids = lit([list(point) for point in sorted(distinct_points)]).cast(
            "array<array<double>>"
        )
        position = array_position(centroids, array(*SHARE_COLUMNS))
        return portals_df.withColumn("cluster", (position - 1).cast("int"))

    features_df = portals_df.withColumn(
        "features", array_to_vector(array(*SHARE_COLUMNS))
    )

    @inheritable_thread_target(features_df.sparkSession)
    def fit_kmeans(seed: int) -> KMeansModel:
        kmeans = KMeans(k=num_clusters, seed=seed, tol=1e-9, maxIter=MAX_ITERATIONS)
        return kmeans.setPredictionCol("cluster").fit(features_df)

    with ThreadPoolExecutor(NUM_RESTARTS) as pool:
        models = list(pool.map(fit_kmeans, range(NUM_RESTARTS)))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    warn_if_not_converged(
        "clustering of portals", best_model.summary.numIter, MAX_ITERATIONS
    )
    return best_model.transform(features_df).drop("features")
