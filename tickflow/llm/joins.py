"""Skew-aware joins to per-key tables, where one key may account for a large share of the rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count

from tickflow.llm.bloom import BloomFilter
from tickflow.llm.staging import materialize_result
from tickflow.session import get_shuffle_partitions

# With rows of at most a few hundred bytes, a broadcast stays within tens of megabytes.
BROADCAST_ROWS = 100_000


def hot_key_threshold(spark: SparkSession, total: int) -> float:
    """Return the row count above which a key is hot: half the average shuffle partition size.

    Given ``total`` rows, fewer than ``BROADCAST_ROWS`` keys can exceed it.
    """
    return total / min(2 * get_shuffle_partitions(spark), BROADCAST_ROWS)


def lookup(
    rows: DataFrame, groups: DataFrame, key: str, size: str, how: str = "inner"
) -> DataFrame:
    """Inner- or left-join ``rows`` to ``groups`` without letting hot keys skew a task.

    ``groups`` is a materialized table of fixed-width rows, whose ``size`` column holds the number
    of ``rows`` with each key. A small table is broadcast in full. For a larger one, only the hot
    keys are broadcast and the remaining keys use a shuffle join.
    """
    n_groups, total_rows, max_size = groups.agg(
        count("*"), F.sum(size), F.max(size)
    ).first()
    if n_groups <= BROADCAST_ROWS:
        return rows.join(broadcast(groups), key, how)
    threshold = hot_key_threshold(rows.sparkSession, total_rows)
    if max_size <= threshold:
        return rows.join(groups, key, how)
    hot_groups = groups.filter(col(size) > threshold)
    cold_rows = rows.join(broadcast(hot_groups.select(key)), key, "anti")
    return rows.join(broadcast(hot_groups), key).unionByName(
        cold_rows.join(groups, key, how)
    )


def anti_join_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows whose ``key`` is not in ``keys``.

    ``keys`` is a materialized table with a single fixed-width ``key`` column. A small table is
    broadcast. A larger one is turned into a Bloom filter, so most rows pass through without a
    shuffle and only possible matches go through an exact join.
    """
    if keys.count() <= BROADCAST_ROWS:
        return rows.join(broadcast(keys), "key", "anti")
    probed = BloomFilter(keys).probe(rows, "key", "_possible")
    candidates = materialize_result(probed.filter("_possible"), "suspects")
    key_counts = candidates.groupBy("key").agg(count("*").alias("_size"))
    matched_keys = materialize_result(
        key_counts.join(keys, "key", "semi"), "listed-keys"
    )
    false_positives = lookup(candidates, matched_keys, "key", "_size", "left").filter(
        col("_size").isNull()
    )
    true_negatives = probed.filter(~col("_possible"))
    return false_positives.drop("_size").unionByName(true_negatives).drop("_possible")
