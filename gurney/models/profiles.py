"""K-means clustering of facilities by their day-of-week profile."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    expr,
    get,
    lit,
    log,
    max_by,
    posexplode,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from gurney.functions.columns import array_literal
from gurney.functions.dates import WEEKDAYS
from gurney.operators.figures import get_reported_values
from gurney.schemas import PATIENTS
from gurney.session import materialize

DAY_COLUMNS = tuple(name[:3].lower() for name in WEEKDAYS)
# Number of random k-means initializations. All runs share the same passes over the profiles.
NUM_RESTARTS = 10
# A run has converged when at most this fraction of facilities changes cluster.
CONVERGENCE_TOLERANCE = 0.005

Centroids = list[list[float]]


def build_weekday_profiles(facts: DataFrame, metric: str = PATIENTS) -> DataFrame:
    """Return each facility's seven weekday means, normalized by their average."""
    weekday_means = [
        avg(when(F.weekday("date") == weekday, col("value"))).alias(name)
        for weekday, name in enumerate(DAY_COLUMNS)
    ]
    average = sum(map(col, DAY_COLUMNS)) / len(DAY_COLUMNS)
    return (
        get_reported_values(facts, metric)
        .groupBy("installation_id")
        .agg(*weekday_means)
        .where(average > 0)
        .withColumns({name: col(name) / average for name in DAY_COLUMNS})
    )


def cluster_profiles(profiles: DataFrame, k: int = 4) -> DataFrame:
    """Add a ``cluster`` label from 0 to k - 1, using the lowest-cost of several k-means runs.

    MLlib's k-means initialization depends on the partitioning. This implementation samples by a
    hash of the facility ID instead, so the same input always produces the same clusters. Only
    centroids are collected to the driver.
    """
    profiles = materialize(profiles)
    if profiles.isEmpty():
        return profiles.withColumn("cluster", lit(0))
    _, centroids = min(_run_kmeans(profiles, _init_centroids(profiles, k)))
    with_centroids = profiles.withColumn(
        "centres", array_literal(centroids, "array<double>")
    )
    return with_centroids.withColumn("cluster", _nearest_centroid("centres", k)).drop(
        "centres"
    )


def _squared_distances(centroids_col: str, k: int) -> Column:
    """Return squared distances from the profile to the ``k`` centroids in ``centroids_col``."""
    distance_exprs = (
        " + ".join(
            f"pow({day} - {centroids_col}[{i}][{d}], 2)"
            for d, day in enumerate(DAY_COLUMNS)
        )
        for i in range(k)
    )
    return expr(f"array({', '.join(distance_exprs)})")


def _nearest_centroid(centroids_col: str, k: int) -> Column:
    """Return the index of the nearest centroid, breaking ties by lowest index."""
    distances = _squared_distances(centroids_col, k)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _explode_runs(profiles: DataFrame, runs: list[Centroids]) -> DataFrame:
    all_centroids = array_literal(runs, "array<array<double>>")
    return profiles.select("*", posexplode(all_centroids).alias("run", "centres"))


def _init_centroids(profiles: DataFrame, k: int) -> list[Centroids]:
    """Choose each run's initial centroids with k-means++.

    Profiles are weighted by squared distance to the nearest centroid chosen so far. Taking the
    largest ratio of weight to an exponential variate samples in proportion to the weights.
    """
    runs: list[Centroids] = [[] for _ in range(NUM_RESTARTS)]
    for n_chosen in range(k):
        hash_bits = shiftrightunsigned(
            xxhash64("installation_id", "run", lit(n_chosen)), 12
        )
        weight = (
            array_min(_squared_distances("centres", n_chosen)) if n_chosen else lit(1)
        )
        sample_key = struct(weight / -log((hash_bits + 0.5) / 2**52), "installation_id")
        by_run = _explode_runs(profiles, runs).groupBy("run")
        for run, profile in by_run.agg(
            max_by(array(*DAY_COLUMNS), sample_key)
        ).collect():
            runs[run].append(profile)
    return runs


def _run_kmeans(
    profiles: DataFrame, runs: list[Centroids]
) -> list[tuple[float, Centroids]]:
    """Run Lloyd's algorithm to convergence and return ``(cost, centroids)`` for each run."""
    k, converged, previous = len(runs[0]), [], []
    while runs:
        is_reassigned = ~col("cluster").eqNullSafe(_nearest_centroid("earlier", k))
        cluster_stats = (
            _explode_runs(profiles, runs)
            .withColumn(
                "earlier", get(array_literal(previous, "array<array<double>>"), "run")
            )
            .withColumn("cluster", _nearest_centroid("centres", k))
            .groupBy("run", "cluster")
            .agg(
                count("*").alias("size"),
                count_if(is_reassigned).alias("moved"),
                F.sum(array_min(_squared_distances("centres", k))).alias("cost"),
                array(*(F.round(avg(day), 8) for day in DAY_COLUMNS)).alias("mean"),
            )
            .collect()
        )
        current, runs, previous = runs, [], []
        for run, centroids in enumerate(current):
            stats = [row for row in cluster_stats if row.run == run]
            if sum(row.moved for row in stats) <= CONVERGENCE_TOLERANCE * sum(
                row.size for row in stats
            ):
                # Round the cost so that summation order across tasks cannot break ties between runs.
                converged.append(
                    (float(f"{sum(row.cost for row in stats):.9g}"), sorted(centroids))
                )
            else:
                means = {row.cluster: row.mean for row in stats}
                runs.append(
                    [means.get(i, centroid) for i, centroid in enumerate(centroids)]
                )
                previous.append(centroids)
    return converged
