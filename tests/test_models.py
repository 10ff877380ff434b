"""Evaluate models against simple baselines on holdout data and check for data leakage."""

from __future__ import annotations

import json
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, explode, expr, lit, when

from footfall.functions.times import EPOCH, HOUR, instant, utc_midnight, on_utc_date
from footfall.models import abuse, clusters, forecast, requests
from footfall.plans import learning
from footfall.sources.tables import default_categories, read_table
from tests.awkward import generate_edge_case_tables, store
from tests.building import at, events, collect_sorted_rows
from tests.comparing import query


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def awkward(spark, tmp_path_factory):
    folder = store(
        generate_edge_case_tables(seed=4), tmp_path_factory.mktemp("awkward")
    )
    return [
        read_table(spark, folder, name)
        for name in ("access_events", "endpoint_categories")
    ]


def _get_holdout_labels(data_dir, sql, scores):
    """Return true labels and baseline predictions, asserting their IDs match `scores` in order."""
    ids, y_true, baseline = zip(*sorted(query(data_dir, sql)))
    assert ids == tuple(row[0] for row in scores)
    return np.array(y_true), np.array(baseline)


def test_error_classifier_beats_category_error_rate_baseline(spark, data_dir):
    scores = collect_sorted_rows(learning.server_error_classifier(spark, data_dir))
    y_true, baseline = _get_holdout_labels(
        data_dir, learning.HELD_OUT_FAILURES_SQL, scores
    )
    _, labels, y_prob = map(np.array, zip(*scores))
    assert (labels == y_true).all() and 0 <= y_prob.min() <= y_prob.max() <= 1
    assert ((y_prob - y_true) ** 2).mean() <= ((baseline - y_true) ** 2).mean()


def test_latency_regression_beats_category_geometric_mean_baseline(spark, data_dir):
    scores = collect_sorted_rows(learning.latency_regression(spark, data_dir))
    y_true, baseline = _get_holdout_labels(
        data_dir, learning.HELD_OUT_LOG_LATENCIES_SQL, scores
    )
    _, latency_ms, predicted_ms = zip(*scores)
    assert np.allclose(np.log(latency_ms), y_true)
    assert abs(np.log(predicted_ms) - y_true).mean() <= abs(baseline - y_true).mean()


@pytest.mark.parametrize("target", [requests.SERVER_ERRORS, requests.LOG_LATENCY])
def test_predictions_are_independent_of_holdout_labels_and_partitioning(
    awkward, tmp_path, target
):
    events_df, categories_df = awkward
    is_holdout = col("event_time") >= instant(learning.HOLDOUT_START)
    perturbed_columns = {
        name: when(is_holdout & (col(name) > 0), 555).otherwise(col(name))
        for name in ("status_code", "latency_ms")
    }

    def train_and_predict(df, folder):
        scores_df = requests.train_and_score(
            df, categories_df, target, learning.HOLDOUT_START, folder
        )
        return dict(collect_sorted_rows(scores_df, "record_id", "prediction"))

    original = train_and_predict(events_df, f"{tmp_path}/first")
    perturbed = train_and_predict(
        events_df.withColumns(perturbed_columns).repartition(3), f"{tmp_path}/second"
    )
    assert original and perturbed == pytest.approx(original)
    assert json.loads((tmp_path / "first/report.json").read_text())["held_out"] == len(
        original
    )


def test_rare_endpoint_gets_endpoint_specific_prediction(spark, tmp_path):
    events_df = spark.range(60_000).selectExpr(
        "id AS record_id",
        "if(id < 20, '/rare', '/busy-' || id % 1500) AS endpoint",
        "if(id < 20 OR id % 49 = 0, 500, 200) AS status_code",
        "if(id < 20, 5000, 10) AS latency_ms",
        "'GET' AS http_method",
        "timestamp_seconds(if(id IN (0, 21), 86400, 0)) AS event_time",
    )
    for name, target, min_ratio in [
        ("errors", requests.SERVER_ERRORS, 5),
        ("ms", requests.LOG_LATENCY, 3),
    ]:
        args = (default_categories(spark), target, EPOCH + HOUR, f"{tmp_path}/{name}")
        (_, rare_prediction), (_, busy_prediction) = collect_sorted_rows(
            requests.train_and_score(events_df, *args), "record_id", "prediction"
        )
        assert rare_prediction > min_ratio * busy_prediction


@pytest.mark.parametrize(
    "disturbance", ["sevenfold day", "strays of 1970", "thirty days"]
)
def test_forecast_is_robust_to_anomalous_history(
    spark, data_dir, tmp_path, disturbance
):
    events_df, categories_df = (
        read_table(spark, data_dir, name)
        for name in ("access_events", "endpoint_categories")
    )
    one_day_df = events_df.filter(on_utc_date("event_time", date(2024, 2, 27)))
    six_days_df = events_df.filter(
        col("event_time") < instant(utc_midnight(learning.FORECAST_DAY))
    )
    source_df, days_back = {
        "sevenfold day": (one_day_df, [0] * 6),
        "strays of 1970": (one_day_df, [19_780] * 9),
        "thirty days": (six_days_df, [6, 12, 18, 24]),
    }[disturbance]
    replicated_df = source_df.withColumn("back", explode(lit(days_back)))
    shifted_df = replicated_df.withColumn(
        "event_time", expr("timestampadd(HOUR, -24 * back, event_time)")
    )
    forecast.forecast_day(
        events_df.union(shifted_df.drop("back")),
        categories_df,
        learning.FORECAST_DAY,
        str(tmp_path),
    )
    report = json.loads((tmp_path / "report.json").read_text())
    assert 0 < report["model_error"] <= report["baseline_error"]


def test_forecast_beats_previous_day_baseline(spark, data_dir):
    hourly_rows = query(data_dir, learning.HOURLY_CATEGORY_REQUESTS_SQL)
    counts = {(category, hour): count for category, hour, count in hourly_rows}
    model_error = baseline_error = 0
    for category, start, actual, predicted in collect_sorted_rows(
        learning.traffic_forecast(spark, data_dir)
    ):
        hour = start.replace(tzinfo=None)
        assert actual == counts.get((category, hour), 0) and predicted >= 0
        model_error += abs(predicted - actual)
        baseline_error += abs(
            counts.get((category, hour - timedelta(days=1)), 0) - actual
        )
    assert 0 < model_error <= baseline_error


def test_forecast_has_no_leakage_from_target_day(awkward, tmp_path):
    (events_df, categories_df), day = awkward, learning.FORECAST_DAY
    history_df = events_df.filter(col("event_time") < instant(utc_midnight(day)))
    columns = ("category", "hour_start", "forecast")
    actual = collect_sorted_rows(
        forecast.forecast_day(events_df, categories_df, day, f"{tmp_path}/a"), *columns
    )
    expected = collect_sorted_rows(
        forecast.forecast_day(history_df, categories_df, day, f"{tmp_path}/b"), *columns
    )
    assert (
        actual == expected and len(actual) == 24 * len({row[0] for row in actual}) > 0
    )


def test_clients_are_assigned_to_nearest_centroid(spark, data_dir, tmp_path):
    actual = collect_sorted_rows(learning.client_behaviour_clusters(spark, data_dir))
    assert [row[:5] for row in actual] == sorted(
        query(data_dir, learning.CLIENT_PROFILES_SQL)
    )
    features, labels = np.array([row[1:5] for row in actual]), np.array(
        [row[5] for row in actual]
    )
    features[:, :2] = np.log(features[:, :2])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    nearest = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == labels).mean() >= 0.98

    repartitioned_df = read_table(spark, data_dir, "access_events").repartition(3)
    assert (
        collect_sorted_rows(clusters.cluster_clients(repartitioned_df, str(tmp_path)))
        == actual
    )
    assert len(json.loads((tmp_path / "clusters.json").read_text())["centres"]) == 5


def test_clustering_handles_fewer_distinct_profiles_than_clusters(spark, tmp_path):
    error_event = {"client_ip": "c", "status_code": 404}
    events_df = events(spark, {"client_ip": "a"}, {"client_ip": "b"}, error_event)
    assignments = dict(
        collect_sorted_rows(
            clusters.cluster_clients(events_df, str(tmp_path)),
            "client_ip",
            "cluster_no",
        )
    )
    assert assignments["a"] == assignments["b"] != assignments["c"]


def test_only_abusive_clients_get_high_abuse_scores(spark, tmp_path):
    visits = [
        {
            "client_ip": f"visitor-{client}",
            "endpoint": f"/page/{page}",
            "event_time": at(page),
        }
        for client in range(60)
        for page in range(1 + client % 8)
    ]
    probes = [
        {"client_ip": "scanner", "endpoint": f"/{n}", "status_code": 404}
        for n in range(60)
    ]
    auth_failures = [
        {"client_ip": "guesser", "status_code": 401, "event_time": at(n)}
        for n in range(30)
    ]
    benign_404 = {"client_ip": "visitor-0", "status_code": 404}
    events_df = events(
        spark,
        *visits,
        *probes,
        *auth_failures,
        *[{"client_ip": "flooder"}] * 200,
        benign_404,
    )
    scores_df = abuse.score_clients(events_df, str(tmp_path))
    assert collect_sorted_rows(
        scores_df.filter("score > 0.5"), "client_ip", "reason"
    ) == [
        ("flooder", "bursts"),
        ("guesser", "refusals"),
        ("scanner", "probing"),
    ]
    assert scores_df.filter("score BETWEEN 0 AND 1").count() == 63
