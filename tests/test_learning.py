"""Tests for model quality on held-out data and for temporal data leakage."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fleet_alarms import jobs
from fleet_alarms.model import ALARMS, DAY_MS, DEFAULT_CUTOFF_TS, MINUTE_MS
from fleet_alarms.operators.episodes import episodes_from_telemetry
from fleet_alarms.operators.records import valid_records
from fleet_alarms.plans.learning.episode_forecasts import (
    predict_long,
    predict_next_alarm,
)
from fleet_alarms.plans.learning.repair_risk import predict_repairs
from fleet_alarms.plans.reliability.repairs import deduplicate_repairs
from fleet_alarms.sources.tables import read_table, read_telemetry
from tests.builders import A, B, C, make_record, write_tables
from tests.compare import query_rows, assert_same_rows, collect_sorted_rows

EPISODE_KEY = ["vin", "event_name", "start_ts"]


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    n_positive = labels.sum()
    return (
        (scores.rank()[labels].sum() - n_positive * (n_positive + 1) / 2)
        / n_positive
        / (~labels).sum()
    )


def episode_counts(data_dir: str) -> pd.DataFrame:
    episodes = pd.DataFrame(
        query_rows("SELECT vin, event_name FROM episodes", data_dir),
        columns=["vin", "event_name"],
    )
    return pd.crosstab(episodes.vin, episodes.event_name)


def test_long_episode_prediction_meets_auc_threshold(spark, large_sample_dir):
    scored = jobs.long_episode_prediction(spark, large_sample_dir).toPandas()
    labels_sql = f"""SELECT vin, event_name, start_ts, duration_ms >= 30000
                FROM episodes WHERE start_ts >= {DEFAULT_CUTOFF_TS}"""
    assert_same_rows(
        scored[[*EPISODE_KEY, "is_long"]].itertuples(index=False),
        query_rows(labels_sql, large_sample_dir),
    )
    assert scored.p_long.between(0, 1).all()
    assert area_under_roc(scored.is_long, scored.p_long) >= 0.65


def test_next_alarm_prediction_beats_majority_class_baseline(spark, sample_dir):
    scored = jobs.next_alarm_prediction(spark, sample_dir).toPandas()
    labels_sql = f"""SELECT a.vin, a.event_name, a.start_ts, first(b.event_name ORDER BY b.start_ts, b.event_name)
                FROM episodes a JOIN episodes b
                ON a.vin = b.vin AND a.event_name <> b.event_name AND b.start_ts - a.start_ts BETWEEN 1 AND 900000
                WHERE a.start_ts >= {DEFAULT_CUTOFF_TS} GROUP BY 1, 2, 3"""
    assert_same_rows(
        scored[[*EPISODE_KEY, "next_alarm"]].itertuples(index=False),
        query_rows(labels_sql, sample_dir),
    )
    assert (
        scored.predicted_alarm.isin(ALARMS)
        & (scored.predicted_alarm != scored.event_name)
    ).all()
    baseline_accuracy = scored.next_alarm.value_counts(normalize=True).max()
    assert (
        scored.predicted_alarm == scored.next_alarm
    ).mean() >= baseline_accuracy + 0.2


def test_repair_risk_prediction_meets_auc_threshold(spark, large_sample_dir):
    scored = jobs.repair_risk_prediction(spark, large_sample_dir).toPandas()
    labels_sql = f"""SELECT DISTINCT vin, EXISTS (
                    FROM repair_visits r
                    WHERE r.vin = v.vin AND subsystem IS NOT NULL
                    AND visit_ts - {DEFAULT_CUTOFF_TS} BETWEEN 0 AND 604799999)
                FROM valid_rows v WHERE greatest(ts, received_ts) < {DEFAULT_CUTOFF_TS}"""
    assert_same_rows(
        scored[["vin", "repaired"]].itertuples(index=False),
        query_rows(labels_sql, large_sample_dir),
    )
    assert scored.risk.between(0, 1).all()
    assert area_under_roc(scored.repaired, scored.risk) >= 0.63


@pytest.mark.parametrize(
    ("predict", "column"),
    [(predict_long, "p_long"), (predict_next_alarm, "predicted_alarm")],
)
def test_forecasts_do_not_leak_future_data(spark, rough_dir, predict, column):
    as_of_ts = DEFAULT_CUTOFF_TS + 3 * MINUTE_MS
    telemetry = read_telemetry(spark, rough_dir)
    altered = telemetry.withColumns(
        {
            name: F.when(F.col("ts") > as_of_ts, 1).otherwise(F.col(name))
            for name in ALARMS
        }
    )

    def collect_forecasts(records) -> dict:
        predictions = predict(
            episodes_from_telemetry(records), DEFAULT_CUTOFF_TS
        ).where(F.col("start_ts") <= as_of_ts)
        return {
            row[:3]: row[3]
            for row in collect_sorted_rows(predictions, *EPISODE_KEY, column)
        }

    expected = collect_forecasts(telemetry)
    actual = collect_forecasts(altered)
    assert expected
    assert expected == pytest.approx({episode: actual[episode] for episode in expected})


def test_repair_risk_does_not_leak_post_cutoff_data(spark, sample_dir):
    records = valid_records(read_telemetry(spark, sample_dir))
    repairs = deduplicate_repairs(read_table(spark, sample_dir, "repair_visits"))
    pre_cutoff_records = records.where(
        F.greatest("ts", "received_ts") < DEFAULT_CUTOFF_TS
    )
    pre_cutoff_repairs = repairs.where(F.col("visit_ts") < DEFAULT_CUTOFF_TS)
    assert_same_rows(
        collect_sorted_rows(
            predict_repairs(records, repairs, DEFAULT_CUTOFF_TS), "vin", "risk"
        ),
        collect_sorted_rows(
            predict_repairs(pre_cutoff_records, pre_cutoff_repairs, DEFAULT_CUTOFF_TS),
            "vin",
            "risk",
        ),
    )


def test_forecasts_fall_back_to_defaults_without_training_data(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, telemetry=[make_record(8 * DAY_MS, A), make_record(8 * DAY_MS + 1, B)]
    )
    assert collect_sorted_rows(
        jobs.long_episode_prediction(spark, data_dir), "p_long"
    ) == [(0.5,), (0.5,)]
    assert collect_sorted_rows(
        jobs.next_alarm_prediction(spark, data_dir), "predicted_alarm"
    ) == [(B,)]


@pytest.mark.parametrize("tables", ["rough_dir", "large_sample_dir"])
def test_similar_vehicles_match_exact_search_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    counts = episode_counts(data_dir)
    unit_vectors = counts.div(np.linalg.norm(counts, axis=1), axis=0)
    similarity_matrix = unit_vectors @ unit_vectors.T
    actual = jobs.similar_vehicles(spark, data_dir).toPandas().sort_values("place")

    assert set(actual.vin) == set(counts.index)
    for vin, rows in actual.groupby("vin"):
        similarities = similarity_matrix[vin].drop(vin)
        assert list(rows.place) == [1, 2, 3, 4, 5]
        assert rows.neighbour_vin.is_unique
        assert rows.similarity.is_monotonic_decreasing
        assert list(rows.similarity) == pytest.approx(
            list(similarities[rows.neighbour_vin])
        )
        assert (similarities.nlargest(5).to_numpy() - rows.similarity <= 0.01).all()


def k_means_cost(profiles: np.ndarray, rng: np.random.Generator) -> float:
    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((profiles[:, None] - centroids) ** 2).sum(axis=2)

    centroids = rng.choice(profiles, 1)
    while len(centroids) < 8:
        min_sq_distances = squared_distances(centroids).min(axis=1)
        centroids = np.vstack(
            [
                centroids,
                rng.choice(profiles, p=min_sq_distances / min_sq_distances.sum()),
            ]
        )
    for _ in range(50):
        labels = squared_distances(centroids).argmin(axis=1)
        centroids = np.array(
            [profiles[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    return squared_distances(centroids).min(axis=1).sum()


@pytest.mark.parametrize("tables", ["sample_dir", "large_sample_dir"])
def test_clustering_cost_is_close_to_best_of_ten_k_means_runs(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    counts = episode_counts(data_dir)
    profiles = counts.div(counts.sum(axis=1), axis=0)
    actual = (
        jobs.vehicle_fault_clusters(spark, data_dir)
        .toPandas()
        .set_index("vin")
        .loc[counts.index]
    )

    centroids = profiles.groupby(actual.cluster_no).transform("mean")
    assert set(actual.cluster_no) == set(range(8))
    assert list(actual.n_episodes) == list(counts.sum(axis=1))
    assert list(actual.sq_distance) == pytest.approx(
        list(((profiles - centroids) ** 2).sum(axis=1))
    )
    rng = np.random.default_rng(9)
    assert actual.sq_distance.sum() <= 1.15 * min(
        k_means_cost(profiles.to_numpy(), rng) for _ in range(10)
    )


def test_neighbours_and_clusters_handle_fewer_than_k_vehicles(spark, tmp_path):
    records = [
        make_record(0, A, vin="V1"),
        make_record(0, A, vin="V2"),
        make_record(DAY_MS, A, vin="V2"),
        make_record(0, B, vin="V3"),
    ]
    data_dir = write_tables(tmp_path, telemetry=records)
    clusters = collect_sorted_rows(
        jobs.vehicle_fault_clusters(spark, data_dir), "cluster_no", "sq_distance"
    )
    assert clusters == [(0, 0), (1, 0), (1, 0)]
    neighbours = collect_sorted_rows(
        jobs.similar_vehicles(spark, data_dir), "vin", "place", "similarity"
    )
    assert neighbours == [
        ("V1", 1, 1),
        ("V1", 2, 0),
        ("V2", 1, 1),
        ("V2", 2, 0),
        ("V3", 1, 0),
        ("V3", 2, 0),
    ]


def test_anomaly_score_uses_vehicle_model_baseline(spark, tmp_path):
    def make_day(vin: str, day_no: int, alarms: list[str]) -> list[dict]:
        flags = [[alarm] for alarm in alarms] + [[]] * (20 - len(alarms))
        return [
            make_record(day_no * DAY_MS + i * MINUTE_MS, *firing, vin=vin)
            for i, firing in enumerate(flags)
        ]

    vehicles = [
        {"vin": f"{model}{i}", "model_name": model}
        for model in ("calm", "noisy")
        for i in range(6)
    ]
    baseline = {"calm": [A], "noisy": [A] + [C] * 10}
    records = []
    for vehicle in vehicles:
        for day_no in range(4):
            records += make_day(
                vehicle["vin"],
                day_no,
                baseline[vehicle["model_name"]] + [A] * (day_no % 2),
            )
    data_dir = write_tables(
        tmp_path,
        telemetry=records + make_day("calm3", 4, baseline["noisy"]),
        vehicles=vehicles,
    )

    first, second = (
        jobs.unusual_vehicle_days(spark, data_dir).orderBy(F.desc("score")).take(2)
    )

    assert (first.vin, first.place, first.lead_alarm, first.lead_episodes) == (
        "calm3",
        1,
        C,
        10,
    )
    assert first.score > 10 * second.score


def test_every_unusual_day_is_ranked(spark, tmp_path):
    records = [
        make_record(day * DAY_MS + i, *alarms)
        for day in range(80)
        for i, alarms in enumerate([[A] * (day % 2), []])
    ]
    ranked = jobs.unusual_vehicle_days(
        spark, write_tables(tmp_path, telemetry=records)
    ).orderBy("alarm_day")
    assert [row.place for row in ranked.collect()] == list(range(1, 41))
