"""Skew-aware joins of heavily duplicated rows to per-key attributes (``facts``).

Spark can split a skewed join, but not if the result is then numbered or deduplicated by the join
key, so rows with hot keys are split off first. Hot keys are detected in ``listing``, a materialized
table with the ``key`` of every row. The wide rows are scanned again only if hot keys exist.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    xxhash64,
)

from tickflow.llm.joins import hot_key_threshold
from tickflow.llm.staging import materialize_result
from tickflow.session import get_shuffle_partitions


def join_once(rows: DataFrame, facts: DataFrame, listing: DataFrame) -> DataFrame:
    """Inner join ``rows`` to ``facts``, keeping one arbitrary row per ``key``."""
    regular_rows, hot_rows = _split_hot_keys(rows, listing)
    if hot_rows is not None:
        regular_rows = regular_rows.unionByName(hot_rows.dropDuplicates(["key"]))
    return _join_on_key(regular_rows, facts).dropDuplicates(["key"])


def join_numbered(rows: DataFrame, facts: DataFrame, listing: DataFrame) -> DataFrame:
    """Inner join ``rows`` to ``facts`` and add ``repeat``, a zero-based index within each ``key``.

    ``facts`` must have one row per key. The order of rows within a key is unspecified.
    """
    regular_rows, hot_rows = _split_hot_keys(rows, listing)
    numbered = _join_on_key(regular_rows, facts).withColumn(
        "repeat", _row_index_in_group("key")
    )
    if hot_rows is None:
        return numbered

    # Identical rows cannot be salted deterministically, so materialize the salt before using it.
    num_salts = lit(4 * get_shuffle_partitions(rows.sparkSession))
    salt = pmod(xxhash64(monotonically_increasing_id()), num_salts)
    salted = materialize_result(hot_rows.withColumn("_lot", salt), "repeated-rows")
    window = Window.partitionBy("key").orderBy("_lot")
    offset = (F.sum("count").over(window) - col("count")).alias("repeat")
    salt_offsets = (
        salted.groupBy("key", "_lot")
        .count()
        .select("key", "_lot", offset)
        .join(facts, "key")
    )
    hot_numbered = salted.join(salt_offsets, ["key", "_lot"]).withColumn(
        "repeat", col("repeat") + _row_index_in_group("key", "_lot")
    )
    return numbered.unionByName(hot_numbered.drop("_lot"))


def _split_hot_keys(
    rows: DataFrame, listing: DataFrame
) -> tuple[DataFrame, DataFrame | None]:
    """Return the regular rows and the hot-key rows (``None`` if absent), shuffling neither."""
    threshold = max(hot_key_threshold(rows.sparkSession, listing.count()), 1)
    hot_keys = (
        listing.groupBy("key").count().filter(col("count") > threshold).select("key")
    )
    if hot_keys.isEmpty():
        return rows, None
    hot_keys = broadcast(materialize_result(hot_keys, "hot-keys"))
    return rows.join(hot_keys, "key", "anti"), rows.join(hot_keys, "key", "semi")


def _join_on_key(rows: DataFrame, facts: DataFrame) -> DataFrame:
    """Join so that Spark knows the result is partitioned and sorted by ``key``.

    Struct fields are read back from Parquet as nullable. If the join had to cast one side
    implicitly, the next operation on the same key would shuffle all rows again.
    """
    cast_key = col("key").cast(facts.schema["key"].dataType)
    return rows.withColumn("key", cast_key).join(facts, "key")


def _row_index_in_group(*keys: str) -> Column:
    return (
        row_number().over(Window.partitionBy(*keys).orderBy(*keys)).cast("bigint") - 1
    )
