"""Additive models that predict a request's server error probability and latency.

Both models fit one categorical feature at a time, from coarsest to finest. Each effect is fitted to
the residuals of the previous ones and shrunk toward zero when it has few observations. Effects are
stored as lookup tables and joined to requests, so every endpoint can have its own.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from footfall.functions.aggregates import aliased_columns
from footfall.functions.http import SERVER_ERROR, route_template
from footfall.functions.times import instant, utc_hour_of_day
from footfall.operators.events import filter_not_null, with_category
from footfall.operators.joins import join_lookup
from footfall.sources import folders

log = logging.getLogger(__name__)

_WEIGHTED_MEAN_LABEL = "sum(label * weight) / sum(weight)"


@dataclass(frozen=True)
class Target:
    """Definition of a prediction target. String fields are SQL expressions."""

    # Predicate for events with a known outcome, and the label expression.
    known: str
    label: str
    # A typical label value, and the corresponding initial ``total`` used for fitting.
    prior: float
    start: float
    # Maps the ``total`` of the effects to a prediction.
    prediction: str
    # Aggregate that fits the next effect from the training rows and their current ``total``.
    effect: str
    # Error expression template, formatted with the name of the prediction column.
    error: str
    traits: tuple[str, ...]


# Each effect is the log ratio of observed to expected errors, with a pseudocount added to both.
# Hour is excluded as a feature because it would overfit to the timing of past incidents.
SERVER_ERRORS = Target(
    known="status_code IS NOT NULL",
    label=f"double({SERVER_ERROR})",
    prior=0.05,
    start=math.log(0.05),
    prediction="least(exp(total), 1)",
    effect="ln((sum(label * weight) + 8) / (sum(exp(total) * weight) + 8))",
    error="pow({} - label, 2)",
    traits=("site", "category", "route", "endpoint", "http_method"),
)
# Each effect is the mean residual, shrunk toward zero by a pseudocount.
LOG_LATENCY = Target(
    known="latency_ms > 0",
    label="ln(latency_ms)",
    prior=math.log(100),
    start=math.log(100),
    prediction="total",
    effect="sum((label - total) * weight) / (sum(weight) + 8)",
    error="abs({} - label)",
    traits=("site", "category", "route", "endpoint", "http_method", "hour"),
)


def _with_features(
    requests: DataFrame, categories: DataFrame, target: Target
) -> DataFrame:
    derived_columns = {"route": route_template("endpoint"), "total": lit(target.start)}
    return with_category(requests, categories).withColumns(derived_columns)


def _add_effect(rows: DataFrame, feature: str, model_dir: str) -> DataFrame:
    """Add a feature's saved effect to ``total``. Values unseen in training contribute 0."""
    effects = rows.sparkSession.read.parquet(f"{model_dir}/{feature}")
    if feature == "site":
        joined = rows.withColumn("effect", lit(effects.first().effect))
    else:
        joined = join_lookup(rows, effects, [feature], "left")
    return joined.withColumn("total", expr("total + coalesce(effect, 0)")).drop(
        "effect"
    )


def label_requests(events: DataFrame, target: Target) -> DataFrame:
    """Deduplicate requests with a known outcome and add that outcome as ``label``."""
    valid_events = filter_not_null(events, "endpoint", "event_time").filter(
        target.known
    )
    deduplicated = valid_events.drop("arrived_at", "client_ip").distinct()
    return deduplicated.selectExpr("*", f"{target.label} AS label")


def aggregate_training_data(
    training: DataFrame, categories: DataFrame, target: Target
) -> DataFrame:
    """Compute the mean ``label`` and request count (``weight``) per feature combination."""
    hour = (
        [utc_hour_of_day("event_time").alias("hour")] if "hour" in target.traits else []
    )
    train_stats = training.groupBy("endpoint", "http_method", *hour).agg(
        *aliased_columns(label="avg(label)", weight="double(count(*))")
    )
    return folders.materialize(_with_features(train_stats, categories, target), "cells")


def fit(train_stats: DataFrame, target: Target, model_dir: str) -> None:
    """Fit each feature's effects on the aggregated training data and save them to ``model_dir``."""
    for feature in target.traits:
        grouped = (
            train_stats.groupBy() if feature == "site" else train_stats.groupBy(feature)
        )
        grouped.agg(*aliased_columns(effect=target.effect)).write.parquet(
            f"{model_dir}/{feature}"
        )
        train_stats = _add_effect(train_stats, feature, model_dir)


def predict(
    requests: DataFrame, categories: DataFrame, target: Target, base_dir: str
) -> DataFrame:
    """Add ``category`` and ``prediction`` using the model saved under ``base_dir``."""
    with_hour = requests.withColumn("hour", utc_hour_of_day("event_time"))
    scored = _with_features(with_hour, categories, target)
    for feature in target.traits:
        scored = _add_effect(scored, feature, f"{base_dir}/model")
    return scored.selectExpr(
        *requests.columns, "category", f"{target.prediction} AS prediction"
    )


def _evaluate_against_baseline(
    scores: DataFrame, train_stats: DataFrame, target: Target
) -> dict[str, float | None]:
    """Compare model error with a baseline that predicts each category's mean training label."""
    global_mean = train_stats.selectExpr(
        f"coalesce({_WEIGHTED_MEAN_LABEL}, {target.prior}D)"
    ).first()[0]
    baselines = train_stats.groupBy("category").agg(
        *aliased_columns(baseline=_WEIGHTED_MEAN_LABEL)
    )
    error_aggs = aliased_columns(
        held_out="count(*)",
        model_error=f"avg({target.error.format('prediction')})",
        baseline_error=f"avg({target.error.format('baseline')})",
    )
    joined = join_lookup(scores, baselines, ["category"], "left").fillna(
        {"baseline": global_mean}
    )
    return joined.agg(*error_aggs).first().asDict()


def train_and_score(
    events: DataFrame,
    categories: DataFrame,
    target: Target,
    cutoff: datetime,
    output_dir: str,
) -> DataFrame:
    """Train on requests before the cutoff and return the held-out requests with a ``prediction``.

    Writes ``model``, the reloaded model's ``scores`` and ``report.json`` to ``output_dir``.
    """
    requests = label_requests(events, target)
    is_train = col("event_time") < instant(cutoff)
    train_stats = aggregate_training_data(requests.filter(is_train), categories, target)
    fit(train_stats, target, f"{output_dir}/model")

    predictions = predict(requests.filter(~is_train), categories, target, output_dir)
    predictions.write.parquet(f"{output_dir}/scores")
    scores = folders.read_folder(
        events.sparkSession, f"{output_dir}/scores", predictions.schema
    )
    report = _evaluate_against_baseline(scores, train_stats, target)
    folders.write_metadata_if_absent(
        events.sparkSession, f"{output_dir}/report.json", report
    )
    log.info("held-out error for %s: %s", target.label, report)
    return scores
