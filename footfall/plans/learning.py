"""Model training and scoring on the stored events.

The accompanying SQL provides the ground truth and baselines that tests use to evaluate the models.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.http import SERVER_ERROR
from footfall.models import abuse, clusters, forecast, requests
from footfall.plans import plain_sql as sql
from footfall.sources.folders import new_scratch_path
from footfall.sources.tables import read_table

HOLDOUT_START = datetime(2024, 3, 2, tzinfo=timezone.utc)
FORECAST_DAY = date(2024, 3, 3)


def _score_holdout(
    spark: SparkSession, data_dir: str, target: requests.Target
) -> DataFrame:
    return requests.train_and_score(
        read_table(spark, data_dir, "access_events"),
        read_table(spark, data_dir, "endpoint_categories"),
        target,
        HOLDOUT_START,
        new_scratch_path(spark, "request-model"),
    )


def _build_holdout_sql(predicate: str, label_expr: str) -> str:
    """Build SQL for each holdout record's label and baseline (category mean in training)."""
    return f"""
WITH {sql.ACCESS_CTES}
SELECT record_id, truth, coalesce(avg(truth) FILTER (training) OVER (PARTITION BY category),
                                  avg(truth) FILTER (training) OVER ()) AS baseline
FROM (SELECT DISTINCT *, {label_expr} AS truth, event_time < '{HOLDOUT_START.date()}' AS training
      FROM timed WHERE {predicate})
LEFT JOIN endpoint_categories USING (endpoint) QUALIFY NOT training
"""


def server_error_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a server error classifier and predict the failure risk of each holdout request."""
    scores = _score_holdout(spark, data_dir, requests.SERVER_ERRORS)
    return scores.selectExpr(
        "record_id", f"{SERVER_ERROR} AS failed", "prediction AS risk"
    )


HELD_OUT_FAILURES_SQL = _build_holdout_sql(
    "status_code IS NOT NULL", "(status_code >= 500)::INT"
)


def latency_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a regression model and predict the expected latency of each holdout request."""
    scores = _score_holdout(spark, data_dir, requests.LOG_LATENCY)
    return scores.selectExpr(
        "record_id", "latency_ms", "exp(prediction) AS expected_ms"
    )


HELD_OUT_LOG_LATENCIES_SQL = _build_holdout_sql("latency_ms > 0", "ln(latency_ms)")


def traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast one day's hourly requests per category from the preceding days."""
    events = read_table(spark, data_dir, "access_events")
    categories = read_table(spark, data_dir, "endpoint_categories")
    work_dir = new_scratch_path(spark, "forecast")
    return forecast.forecast_day(events, categories, FORECAST_DAY, work_dir)


HOURLY_CATEGORY_REQUESTS_SQL = f"""
WITH {sql.ACCESS_CTES}
SELECT category, date_trunc('hour', event_time) AS hour_start, count(*) AS requests
FROM timed LEFT JOIN endpoint_categories USING (endpoint) GROUP BY ALL
"""


def client_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster clients by behaviour to separate visitors from crawlers, scanners and other bots."""
    events = read_table(spark, data_dir, "access_events")
    return clusters.cluster_clients(events, new_scratch_path(spark, "client-clusters"))


CLIENT_PROFILES_SQL = f"""
WITH {sql.ACCESS_CTES}
SELECT client_ip, count(*) AS requests, count(DISTINCT endpoint) AS endpoints,
       count(*) FILTER (status_code >= 400) / requests AS error_share,
       count(*) FILTER (http_method = 'GET') / requests AS get_share
FROM answered WHERE client_ip IS NOT NULL GROUP BY client_ip
"""


def abusive_client_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model of normal client behaviour and compute an abuse score for each client."""
    events = read_table(spark, data_dir, "access_events")
    return abuse.score_clients(events, new_scratch_path(spark, "client-scores"))
