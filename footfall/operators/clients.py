"""Client analytics: sessionization, purchase funnel, top clients and cohort retention.

Each distinct ``client_ip`` string is one client, so a shared gateway can heavily skew the data.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    expr,
    lit,
    posexplode,
    unix_micros,
    when,
)

from footfall.functions.aggregates import aliased_columns
from footfall.functions.http import ANY_ERROR, SERVER_ERROR, SUCCESS
from footfall.functions.times import to_micros, time_bucket_start, utc_date
from footfall.operators.events import attributed
from footfall.operators.joins import join_salted
from footfall.operators.ranking import top_n_per_group

SESSION_GAP = timedelta(minutes=30)
PURCHASE_STEPS = ("/basket/add", "/pay/start", "/pay/card", "/pay/confirm")


def with_session_start(intervals: DataFrame, gap: timedelta) -> DataFrame:
    """Add ``session_start`` to each client's activity intervals, which may overlap.

    Each interval spans ``started_at`` to ``ended_at`` with no idle period longer than ``gap``.
    """
    window = Window.partitionBy("client_ip").orderBy("started_at", "ended_at")
    prev_max_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    idle_us = unix_micros("started_at") - unix_micros(prev_max_end)
    new_session_start = when(idle_us <= to_micros(gap), None).otherwise(
        col("started_at")
    )
    return intervals.withColumn("session_start", new_session_start).withColumn(
        "session_start", F.max("session_start").over(window)
    )


def sessions(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Aggregate each client's events into sessions, splitting on inactivity longer than ``gap``.

    A client's events within one time bucket of width ``gap`` always share a session. Boundaries are
    therefore found from one row per client and bucket, without sorting a client's full history.
    """
    bucketed = attributed(events).withColumn(
        "slot", time_bucket_start("event_time", gap)
    )
    intervals = bucketed.groupBy("client_ip", "slot").agg(
        *aliased_columns(started_at="min(event_time)", ended_at="max(event_time)")
    )
    session_starts = with_session_start(intervals, gap).selectExpr(
        "client_ip", "slot", "session_start AS started_at"
    )
    endpoint_aggs = aliased_columns(
        earliest="min(struct(event_time, record_id))",
        latest="max(struct(event_time, record_id))",
        requests="count(*)",
        errors_5xx=f"count_if({SERVER_ERROR})",
    )
    session_aggs = aliased_columns(
        ended_at="max(latest.event_time)",
        entry_endpoint="min_by(endpoint, earliest)",
        exit_endpoint="max_by(endpoint, latest)",
        requests="sum(requests)",
        endpoints="count(*)",
        errors_5xx="sum(errors_5xx)",
    )
    # These are sort-based aggregates, which run much faster with the timestamp before the IP.
    return (
        join_salted(bucketed, session_starts, ["client_ip", "slot"])
        .groupBy("started_at", "client_ip", "endpoint")
        .agg(*endpoint_aggs)
        .groupBy("started_at", "client_ip")
        .agg(*session_aggs)
        .selectExpr("client_ip", "* EXCEPT (client_ip)")
    )


def compute_funnel(
    events: DataFrame, steps: tuple[str, str, str, str] = PURCHASE_STEPS
) -> DataFrame:
    """Count clients per day that complete each of four funnel steps at strictly increasing times.

    The funnel is evaluated from both ends: a client completes it if and only if the earliest step 2
    after a step 1 precedes the latest step 3 before a step 4. This needs only min and max, which
    Spark partially aggregates before each shuffle.
    """
    group_keys = ["client_ip", "event_date"]
    step_events = (
        attributed(events)
        .filter(expr(SUCCESS) & col("endpoint").isin(*steps))
        .select(
            "client_ip",
            utc_date("event_time").alias("event_date"),
            "event_time",
            *(
                (col("endpoint") == path).alias(f"step_{i}")
                for i, path in enumerate(steps, 1)
            ),
        )
    )
    outer_step_aggs = aliased_columns(
        earliest_1="min(if(step_1, event_time, NULL))",
        latest_4="max(if(step_4, event_time, NULL))",
    )
    inner_step_aggs = aliased_columns(
        earliest_2="min(if(step_2 AND event_time > earliest_1, event_time, NULL))",
        latest_3="max(if(step_3, event_time, NULL))",
        latest_3_before_4="max(if(step_3 AND event_time < latest_4, event_time, NULL))",
    )
    step_counts_expr = (
        "array(count(*), count(earliest_2), count_if(earliest_2 < latest_3),"
        " count_if(earliest_2 < latest_3_before_4))"
    )
    entrants = (
        step_events.groupBy(*group_keys)
        .agg(*outer_step_aggs)
        .filter("earliest_1 IS NOT NULL")
    )
    return (
        join_salted(step_events, entrants, group_keys)
        .groupBy(*group_keys)
        .agg(*inner_step_aggs)
        .groupBy("event_date")
        .agg(*aliased_columns(reached=step_counts_expr))
        .select("*", posexplode(lit(list(steps))).alias("index", "endpoint"))
        .selectExpr(
            "event_date",
            "index + 1 AS step_no",
            "endpoint",
            "reached[index] AS clients",
            "reached[index] / reached[0] AS conversion",
        )
    )


def top_clients_per_day(events: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each day's top clients by request count, with their ``share`` of the daily total."""
    dated_events = attributed(events).withColumn("event_date", utc_date("event_time"))
    aggs = {
        "requests": "count(*)",
        "endpoints": "count(DISTINCT endpoint)",
        "errors_4xx_5xx": f"count_if({ANY_ERROR})",
    }
    client_stats = dated_events.groupBy("event_date", "client_ip").agg(
        *aliased_columns(**aggs)
    )
    daily_totals = dated_events.groupBy("event_date").agg(
        *aliased_columns(total="count(*)")
    )
    return (
        top_n_per_group(client_stats, ["event_date"], "requests DESC, client_ip", top_n)
        .join(daily_totals, "event_date")
        .selectExpr(
            "event_date", "place", "client_ip", *aggs, "requests / total AS share"
        )
    )


def compute_retention(events: DataFrame) -> DataFrame:
    """Compute day-N retention for cohorts of clients grouped by first-seen date."""
    cohort_size = "max(clients) OVER (PARTITION BY cohort_date)"
    return (
        attributed(events)
        .select("client_ip", utc_date("event_time").alias("active_date"))
        .distinct()
        .selectExpr(
            "active_date",
            "min(active_date) OVER (PARTITION BY client_ip) AS cohort_date",
        )
        .groupBy(
            "cohort_date", datediff("active_date", "cohort_date").alias("days_later")
        )
        .agg(*aliased_columns(clients="count(*)"))
        .selectExpr("*", f"clients / {cohort_size} AS retention")
    )
