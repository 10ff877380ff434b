"""Streaming deduplication and rate-limit detection based on arrival time."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.aggregates import aliased_columns
from footfall.functions.times import to_micros
from footfall.operators.events import filter_not_null
from footfall.operators.joins import join_lookup
from footfall.operators.sequences import count_open_intervals
from footfall.sources.folders import Materializer
from footfall.sources.tables import EVENT_FIELDS
from footfall.streaming.batches import MicroBatch, start_stateful_query

BREACH_SCHEMA = (
    "record_id bigint, client_ip string, arrived_at timestamp, recent_requests bigint"
)

_ARRIVAL_US = "unix_micros(arrived_at)"


def start_deduplication(
    events: DataFrame,
    output: str,
    checkpoint: str,
    memory: timedelta = timedelta(minutes=10),
    every: timedelta | None = None,
) -> StreamingQuery:
    """Append each event unless a duplicate arrived within the preceding ``memory`` (the TTL).

    Unlike ``dropDuplicatesWithinWatermark``, every duplicate resets the TTL. The state holds the
    last-seen time of each event that has not yet expired.
    """
    last_seen_aggs = aliased_columns(
        arrived_at="max(arrived_at)", record_id="0L", is_new="false"
    )

    def process_batch(batch: MicroBatch) -> None:
        incoming = batch.rows.selectExpr(
            "record_id", "arrived_at", *EVENT_FIELDS, "true AS is_new"
        )
        combined = incoming.unionByName(batch.carried(incoming))
        order_cols = ["arrived_at", "is_new", "record_id"]
        ordering = batch.order_of(incoming, EVENT_FIELDS, order_cols)
        deduplicated = (
            ordering.preceding(
                ordering.fold_copies(combined), "max", _ARRIVAL_US, "seen_us"
            )
            .filter(
                f"is_new AND (seen_us IS NULL OR {_ARRIVAL_US} - seen_us > {to_micros(memory)})"
            )
            .select("record_id", "arrived_at", *EVENT_FIELDS)
        )
        batch.append(deduplicated, output)
        unexpired = combined.filter(
            f"{_ARRIVAL_US} >= {batch.clock} - {to_micros(memory)}"
        )
        batch.carry(unexpired.groupBy(*EVENT_FIELDS).agg(*last_seen_aggs))

    return start_stateful_query(events, _ARRIVAL_US, process_batch, checkpoint, every)


def _filter_breach_candidates(
    requests: DataFrame, limit: int, period: timedelta, materialize: Materializer
) -> DataFrame:
    """Prefilter to the requests that could contribute to a rate-limit breach, usually few.

    A rolling period overlaps two time buckets of the same length, so a breach puts over half the
    limit into one of them. Counting per bucket is far cheaper than sorting every request.
    """
    size_us = to_micros(period)
    bucket_keys = ["client_ip", "slot_us"]
    bucketed = requests.selectExpr(
        "*", f"start_us - pmod(start_us, {size_us}) AS slot_us"
    )
    hot_buckets = bucketed.groupBy(*bucket_keys).count().filter(f"2 * count > {limit}")
    adjacent_expr = (
        f"explode(array(slot_us - {size_us}, slot_us, slot_us + {size_us})) AS slot_us"
    )
    candidate_buckets = materialize(
        hot_buckets.selectExpr("client_ip", adjacent_expr).distinct()
    )
    return join_lookup(bucketed, candidate_buckets, bucket_keys, "left_semi").drop(
        "slot_us"
    )


def start_rate_limit(
    events: DataFrame,
    output: str,
    checkpoint: str,
    limit: int = 30,
    period: timedelta = timedelta(minutes=1),
    every: timedelta | None = None,
) -> StreamingQuery:
    """Append each request that exceeds the per-client rate limit within a rolling period."""

    def process_batch(batch: MicroBatch) -> None:
        incoming = batch.rows.selectExpr(
            "client_ip",
            "record_id",
            f"{_ARRIVAL_US} AS start_us",
            f"{_ARRIVAL_US} + {to_micros(period)} AS end_us",
        )
        previous_state = batch.carried(incoming)
        requests = incoming.unionByName(previous_state)
        candidates = batch.cache(
            _filter_breach_candidates(requests, limit, period, batch.store)
        )
        breaches = (
            count_open_intervals(
                candidates, ["client_ip"], "recent_requests", batch.store
            )
            .filter(f"recent_requests > {limit}")
            .join(previous_state, "record_id", "left_anti")
            .selectExpr("*", "timestamp_micros(start_us) AS arrived_at")
            .select("record_id", "client_ip", "arrived_at", "recent_requests")
        )
        batch.append(breaches, output)
        batch.carry(requests.filter(f"end_us > {batch.clock}").distinct())

    client_events = filter_not_null(events, "client_ip").select(
        "client_ip", "record_id", "arrived_at"
    )
    return start_stateful_query(
        client_events, _ARRIVAL_US, process_batch, checkpoint, every
    )
