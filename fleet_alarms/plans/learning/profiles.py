"""Similarity search and clustering of vehicles by alarm distribution."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleet_alarms.model import ALARMS, DEFAULT_RULES, TrackingRules
from fleet_alarms.operators.episodes import episodes_from_telemetry
from fleet_alarms.operators.joins import skew_aware_join
from fleet_alarms.operators.similarity import find_nearest_neighbours
from fleet_alarms.sources.tables import read_telemetry
from fleet_alarms.sources.workspace import materialize


def build_alarm_profiles(episodes: DataFrame) -> DataFrame:
    """Return each vehicle's `n_episodes` and `profile`, an array with the fraction of its episodes per alarm."""
    fractions = ", ".join(
        f"count_if(alarm_no = {i}) / count(*)" for i in range(len(ALARMS))
    )
    return episodes.groupBy("vin").agg(
        F.count("*").alias("n_episodes"), F.expr(f"array({fractions}) AS profile")
    )


def find_similar_vehicles(
    profiles: DataFrame, k: int = 5, tolerance: float = 0.01, min_recall: float = 0.97
) -> DataFrame:
    """Find each vehicle's approximate `k` nearest neighbours by cosine similarity of their profiles.

    At least a `min_recall` fraction of results are within `tolerance` of the exact ones (see `find_nearest_neighbours`).
    Many vehicles have identical profiles, so each distinct profile is queried once and contributes
    at most `k + 1` candidate vehicles, the most that one query can return.
    """
    profiles = materialize(profiles.select("vin", "profile"))
    candidates = materialize(
        profiles.withColumn(
            "rank", F.row_number().over(Window.partitionBy("profile").orderBy("vin"))
        ).filter(F.col("rank") <= k + 1)
    )
    l2_norm = F.sqrt(F.aggregate("profile", F.lit(0.0), lambda acc, x: acc + x * x))
    points = candidates.withColumn("length", l2_norm).selectExpr(
        "vin AS id",
        "transform(profile, part -> part / length) AS vector",
        "rank = 1 AS is_query",
    )
    neighbours_by_profile = (
        find_nearest_neighbours(points, k + 1, tolerance, min_recall)
        .groupBy(F.col("id").alias("vin"))
        .agg(
            F.sort_array(
                F.collect_list(F.struct("similarity", "neighbour_id")), asc=False
            ).alias("nearest")
        )
        .join(candidates, "vin")
        .select("profile", "nearest")
    )
    top_neighbours = F.slice(
        F.filter("nearest", lambda neighbour: neighbour.neighbour_id != F.col("vin")),
        1,
        k,
    )
    return (
        skew_aware_join(profiles, neighbours_by_profile, ["profile"], salt_by="vin")
        .select("vin", F.posexplode(top_neighbours).alias("index", "near"))
        .selectExpr(
            "vin",
            "index + 1 AS place",
            "near.neighbour_id AS neighbour_vin",
            "near.similarity",
        )
    )


def similar_vehicles(
    spark: SparkSession, data_dir: str, rules: TrackingRules = DEFAULT_RULES
) -> DataFrame:
    """For each vehicle, find the five others with the most similar alarm distribution, for comparison."""
    return find_similar_vehicles(
        build_alarm_profiles(
            episodes_from_telemetry(read_telemetry(spark, data_dir), rules)
        )
    )


def cluster_profiles(
    profiles: DataFrame, n_clusters: int = 8, n_runs: int = 4
) -> DataFrame:
    """Assign each vehicle a `cluster_no` from the best of `n_runs` k-means runs, with its `sq_distance` to the centroid."""
    profiles = materialize(profiles)
    weighted_profiles = materialize(
        profiles.groupBy("profile")
        .agg(F.count("*").alias("weight"))
        .withColumn("features", array_to_vector("profile"))
    )
    sample_rows = weighted_profiles.select("profile").take(n_clusters + 1)
    if len(sample_rows) <= n_clusters:
        unique_profiles = F.lit(sorted(row.profile for row in sample_rows)).cast(
            "array<array<double>>"
        )
        assigned = profiles.withColumn(
            "cluster_no",
            F.array_position(unique_profiles, F.col("profile")).cast("int") - 1,
        )
    else:
        model = _fit_best_k_means(weighted_profiles, n_clusters, n_runs)
        assigned = model.transform(
            profiles.withColumn("features", array_to_vector("profile"))
        )

    mean_fractions = ", ".join(f"avg(profile[{i}])" for i in range(len(ALARMS)))
    centroids = assigned.groupBy("cluster_no").agg(
        F.expr(f"array({mean_fractions}) AS mean")
    )
    sq_distance = " + ".join(
        f"pow(profile[{i}] - mean[{i}], 2)" for i in range(len(ALARMS))
    )
    return assigned.join(F.broadcast(centroids), "cluster_no").selectExpr(
        "vin", "n_episodes", "cluster_no", f"{sq_distance} AS sq_distance"
    )


def _fit_best_k_means(
    weighted_profiles: DataFrame, n_clusters: int, n_runs: int
) -> KMeansModel:
    """Fit `n_runs` models and return the one with the fewest empty clusters, breaking ties by lowest training cost.

    Spark's default k-means|| initialization can yield too few centroids when there are few profiles,
    so one run uses random initialization.
    """

    @inheritable_thread_target(weighted_profiles.sparkSession)
    def fit(seed: int) -> tuple[int, float, KMeansModel]:
        k_means = KMeans(
            k=n_clusters,
            weightCol="weight",
            predictionCol="cluster_no",
            tol=1e-2,
            seed=seed,
        )
        model = k_means.setInitMode("k-means||" if seed else "random").fit(
            weighted_profiles
        )
        return model.summary.clusterSizes.count(0), model.summary.trainingCost, model

    with ThreadPoolExecutor(n_runs) as pool:
        *_, best_model = min(
            pool.map(fit, range(n_runs)), key=lambda result: result[:2]
        )
    return best_model


def vehicle_fault_clusters(
    spark: SparkSession, data_dir: str, rules: TrackingRules = DEFAULT_RULES
) -> DataFrame:
    """Group vehicles into eight fault clusters by the distribution of their alarm episodes."""
    return cluster_profiles(
        build_alarm_profiles(
            episodes_from_telemetry(read_telemetry(spark, data_dir), rules)
        )
    )
