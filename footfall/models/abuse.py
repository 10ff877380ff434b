"""Unsupervised anomaly scoring to detect abusive clients.

For each signal, the model fits the median and 90th percentile across all clients, both of which are
robust to a small minority of abusers. A client's excess is its distance above the 90th percentile,
scaled by the spread between the two quantiles. Unusually low activity is not penalised.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame

from footfall.functions.aggregates import aliased_columns
from footfall.functions.times import time_bucket_start
from footfall.operators.events import filter_not_null
from footfall.sources import folders

# Pseudocount added to rate denominators, so one mistyped path does not look like a scan.
_SMOOTHING_COUNT = 10

# Signal name -> (SQL expression over client activity, minimum scale for its excess).
SIGNALS = {
    "volume": ("ln(requests)", 0.7),
    "bursts": ("ln(1 + peak_per_minute)", 0.5),
    "crawling": ("ln(1 + endpoints)", 0.5),
    "probing": (f"not_found / (requests + {_SMOOTHING_COUNT})", 0.1),
    "refusals": (f"refused / (requests + {_SMOOTHING_COUNT})", 0.1),
}
# The combined excess that maps to a score of 0.5.
_SCORE_MIDPOINT = 2.0


def client_activity(events: DataFrame) -> DataFrame:
    """Count each client's requests, per-minute peak, distinct endpoints, 404s and refusals."""
    client_events = filter_not_null(events, "client_ip")
    count_aggs = aliased_columns(
        requests="count(*)",
        endpoints="count(DISTINCT endpoint)",
        not_found="count_if(status_code = 404)",
        refused="count_if(status_code IN (401, 403, 429))",
    )
    peak_rates = (
        client_events.groupBy(
            "client_ip", time_bucket_start("event_time", timedelta(minutes=1))
        )
        .agg(*aliased_columns(timed="count(event_time)"))
        .groupBy("client_ip")
        .agg(*aliased_columns(peak_per_minute="max(timed)"))
    )
    return (
        client_events.groupBy("client_ip")
        .agg(*count_aggs)
        .join(peak_rates, "client_ip")
    )


def fit(activity: DataFrame) -> dict[str, dict[str, float]]:
    """Fit each signal's anomaly threshold (``limit``) and scale (``unit``)."""
    signal_quantiles = activity.selectExpr(
        *(f"percentile_approx({sql}, array(0.5, 0.9))" for sql, _ in SIGNALS.values())
    ).first()
    model = {}
    for (name, (_, min_scale)), quantiles in zip(SIGNALS.items(), signal_quantiles):
        median, p90 = quantiles or (0.0, 0.0)
        model[name] = {"limit": p90, "unit": max(p90 - median, min_scale)}
    return model


def score(activity: DataFrame, model: dict[str, dict[str, float]]) -> DataFrame:
    """Add a ``score`` from 0 to 1 and a ``reason`` naming the top anomalous signal, or null."""
    excess_exprs = {
        name: f"greatest({sql} - {model[name]['limit']!r}D, 0) / {model[name]['unit']!r}D"
        for name, (sql, _) in SIGNALS.items()
    }
    l2_norm = f"sqrt({' + '.join(f'pow({name}, 2)' for name in SIGNALS)})"
    signal_structs = ", ".join(
        f"struct({name} AS excess, '{name}' AS signal)" for name in SIGNALS
    )
    return activity.select("*", *aliased_columns(**excess_exprs)).selectExpr(
        *activity.columns,
        f"{l2_norm} / ({l2_norm} + {_SCORE_MIDPOINT}) AS score",
        f"if({l2_norm} > 0, greatest({signal_structs}).signal, NULL) AS reason",
    )


def score_clients(events: DataFrame, output_dir: str) -> DataFrame:
    """Return each client's activity and score, saving the model as ``normal.json``."""
    activity = folders.materialize(client_activity(events), "client-activity")
    model = folders.write_metadata_if_absent(
        events.sparkSession, f"{output_dir}/normal.json", fit(activity)
    )
    return score(activity, model)
