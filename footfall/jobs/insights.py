"""The endpoint insights job and a per-category summary of its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.operators.decode import decode_permissive
from footfall.operators.insights import endpoint_insights
from footfall.sinks.insight_stores import InsightStores
from footfall.sources.topics import Topic
from footfall.streaming.shipping import start_shipper

_CATEGORY_SUMMARY = """
SELECT category,
       count(*) AS endpoints,
       sum(requests) AS requests,
       sum(errors_5xx) AS errors_5xx,
       sum(errors_4xx_5xx) / sum(requests) * 100 AS error_rate_pct,
       min(struct(-requests, endpoint)).endpoint AS busiest_endpoint
FROM IDENTIFIER(:table)
GROUP BY category
"""


def run_insights(
    records: DataFrame,
    categories: DataFrame,
    stores: InsightStores,
    verify: bool = False,
) -> int:
    """Publish insights for all records of a topic and return the number of endpoints.

    If ``verify`` is set, read the three stores back and raise if they are inconsistent.
    """
    endpoint_count = stores.publish(
        endpoint_insights(decode_permissive(records), categories)
    )
    if verify:
        stores.verify()
    return endpoint_count


def run_from_logs(
    lines: DataFrame,
    topic: Topic,
    checkpoint: str,
    categories: DataFrame,
    stores: InsightStores,
) -> int:
    """Ship new log lines from a stream, then run and verify the job on the whole topic.

    Every step is idempotent, so rerunning also completes an interrupted run.
    """
    start_shipper(lines, topic, checkpoint).awaitTermination()
    return run_insights(topic.read(stores.spark), categories, stores, verify=True)


def summarize_categories(spark: SparkSession, table: str) -> DataFrame:
    """Summarize a published insights table by category, including the busiest endpoint of each."""
    return spark.sql(_CATEGORY_SUMMARY, {"table": table})
