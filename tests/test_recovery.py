"""Test that a crash between a batch write and its Spark commit produces no duplicates."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from footfall.plans import all_plans
from tests.awkward import generate_edge_case_tables, store
from tests.comparing import assert_matches_sql, get_reference_sql

# One plan per write pattern and state management strategy.
NAMES = [
    "ship_logs_to_topic",
    "stream_start_at_latest",
    "stream_running_insights",
    "result_topic_upsert",
    "trend_stream_job",
    "trend_catch_up",
    "trend_sql_stream_job",
    "stream_idle_flush",
    "logs_to_trends",
    "counter_stream_late_split",
    "stream_client_sessions",
]


@pytest.fixture(scope="module")
def outcome(spark, tmp_path_factory):
    """Return the data directory and a future per plan, injecting one failure per streaming run."""
    data_dir = store(
        generate_edge_case_tables(seed=5), tmp_path_factory.mktemp("awkward")
    )
    original_foreach_batch = DataStreamWriter.foreachBatch
    original_start = DataStreamWriter.start

    def fail_after_first_write(writer, write_batch):
        attempts = []

        def write_and_fail_once(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            attempts.append(batch_id)
            if len(attempts) == 1:
                raise OSError("the machine is gone")

        return original_foreach_batch(writer, write_and_fail_once)

    def start_and_restart(writer):
        first_query = original_start(writer)
        with suppress(StreamingQueryException):
            first_query.awaitTermination()
        if first_query.exception() or any(
            progress.numInputRows for progress in first_query.recentProgress
        ):
            assert "the machine is gone" in str(first_query.exception())
        return original_start(writer)

    def run_plan(name):
        return all_plans()[name](spark, data_dir).toArrow()

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        patch.setattr(DataStreamWriter, "foreachBatch", fail_after_first_write)
        patch.setattr(DataStreamWriter, "start", start_and_restart)
        return data_dir, {name: pool.submit(run_plan, name) for name in NAMES}


@pytest.mark.parametrize("name", NAMES)
def test_result_matches_sql_after_recovery(outcome, name):
    data_dir, futures = outcome
    assert_matches_sql(
        futures[name].result(), get_reference_sql(all_plans()[name]), data_dir
    )
