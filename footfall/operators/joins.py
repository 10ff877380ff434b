"""Lookup joins that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from footfall.session import get_shuffle_partitions

# A key is hot if it appears at least HOT_SAMPLES times in a sample of this fraction of the rows.
SAMPLED_SHARE = 0.001
HOT_SAMPLES = 50
# Any key outside the top MAX_HOT_KEYS accounts for less than 0.1% of the rows.
MAX_HOT_KEYS = 1000


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to ``lookup`` with null-safe equality. ``lookup`` must have one row per key.

    Adaptive query execution splits a hot key across tasks only if both sides are shuffled for the
    join itself and nothing downstream relies on its partitioning. An input just aggregated by the
    same key, or a later ``groupBy`` on it, would silently disable this optimization. Adding a hash
    of the key to the join condition avoids both cases and gives the sort a cheap prefix. A side
    that turns out to be small is broadcast.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    hashes_match = f"xxhash64({', '.join(key_aliases)}) = xxhash64({', '.join(key_aliases.values())})"
    keys_match = " AND ".join(
        f"{key} <=> {alias}" for key, alias in key_aliases.items()
    )
    join_condition = expr(f"{hashes_match} AND {keys_match}")
    return rows.join(lookup.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def join_salted(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a salted :func:`join_lookup` for unaggregated rows that come directly from a scan.

    Hot keys are detected by sampling, and their lookup rows are replicated for every salt. The salt
    is derived from the row's input partition ID, which distributes even exact duplicates.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    sample_counts = rows.sample(SAMPLED_SHARE, seed=1).groupBy(expr(key_hash)).count()
    hot_keys = (
        sample_counts.filter(f"count >= {HOT_SAMPLES}")
        .orderBy(desc("count"))
        .take(MAX_HOT_KEYS)
    )
    if not hot_keys:
        return join_lookup(rows, lookup, keys, how)

    is_hot = f"{key_hash} IN ({', '.join(f'{value}L' for value, _ in hot_keys)})"
    num_salts = f"if({is_hot}, {get_shuffle_partitions(rows)}, 1)"
    salted_rows = rows.selectExpr("*", f"spark_partition_id() % {num_salts} AS _salt")
    replicated_lookup = lookup.selectExpr(
        "*", f"explode(sequence(0, {num_salts} - 1)) AS _salt"
    )
    return join_lookup(salted_rows, replicated_lookup, [*keys, "_salt"], how).drop(
        "_salt"
    )
