"""Per-group cumulative sums with skew handling.

A few minutes of trades for one symbol normally fit in a single task. ``find_skewed_groups`` detects
the groups that do not, and ``with_cumulative_sum`` range-partitions only those.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id, struct

from tickflow.functions.numbers import ColumnOrName
from tickflow.session import get_shuffle_partitions
from tickflow.storage.workspace import materialize, staged

CUMULATIVE_COL = "_up_to"
TOTAL_COL = "_total"

# Bounds on the skew threshold, in rows. Below the minimum, sorting in one task is faster than
# splitting. Above the maximum, a group is always split.
MIN_CROWD, MAX_CROWD = 100_000, 5_000_000

_MAX_BROADCAST_GROUPS = 100_000

# Ranges are assigned to tasks by hash, so each task needs several to balance the load.
_PARTITIONS_PER_TASK = 8


def get_max_and_total_counts(
    df: DataFrame, keys: Sequence[ColumnOrName]
) -> tuple[int, int]:
    """Return the row count of the largest group and the total row count."""
    max_count, total_count = (
        df.groupBy(*keys).count().agg(F.max("count"), F.sum("count")).first()
    )
    return max_count or 0, total_count or 0


def find_skewed_groups(
    group_counts: DataFrame, keys: Sequence[str]
) -> DataFrame | None:
    """Return the groups whose ``count`` exceeds the skew threshold, or None if there are none.

    The threshold is the average rows per shuffle partition, clamped to ``[MIN_CROWD, MAX_CROWD]``.
    """
    max_count, total_count = group_counts.agg(F.max("count"), F.sum("count")).first()
    rows_per_partition = (total_count or 0) / get_shuffle_partitions(
        group_counts.sparkSession
    )
    threshold = min(max(rows_per_partition, MIN_CROWD), MAX_CROWD)
    if (max_count or 0) <= threshold:
        return None
    groups = materialize(
        group_counts.filter(col("count") > threshold).select(*keys), "crowded-groups"
    )
    return broadcast(groups) if groups.count() <= _MAX_BROADCAST_GROUPS else groups


def with_cumulative_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    weight: Column,
    skewed_groups: DataFrame | None = None,
) -> DataFrame:
    """Add each group's running sum of ``weight`` as ``CUMULATIVE_COL`` and total as ``TOTAL_COL``.

    The running sum includes the current row. ``order_cols`` must be unique within a group.
    Groups in ``skewed_groups`` are distributed across multiple tasks.
    """
    if skewed_groups is None:
        window = Window.partitionBy(*keys).orderBy(*order_cols)
        start = Window.unboundedPreceding
        end = Window.unboundedFollowing
        frames = {
            CUMULATIVE_COL: window.rowsBetween(start, 0),
            TOTAL_COL: window.rowsBetween(start, end),
        }
        return df.withColumns(
            {name: F.sum(weight).over(frame) for name, frame in frames.items()}
        )

    # Compare the keys as a struct to make the join null-safe.
    skewed_keys = skewed_groups.select(struct(*keys).alias("_crowded"))
    is_skewed = struct(*keys) == col("_crowded")
    with staged(df.join(skewed_keys, is_skewed, "semi"), "crowded-rows") as skewed_df:
        skewed_sums = _range_partitioned_cumulative_sum(
            skewed_df, keys, order_cols, weight
        )
    return with_cumulative_sum(
        df.join(skewed_keys, is_skewed, "anti"), keys, order_cols, weight
    ).unionByName(skewed_sums)


def _range_partitioned_cumulative_sum(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], weight: Column
) -> DataFrame:
    """Compute cumulative sums over range partitions, which stay balanced for any distribution.

    The partitions are materialized because recomputing them would change their boundaries. Each
    range's running sum is offset by the total weight of the group's preceding ranges.
    """
    range_id = struct(*keys, spark_partition_id().alias("_number"))
    num_partitions = _PARTITIONS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    partitioned = df.repartitionByRange(num_partitions, *keys, *order_cols)
    materialized = materialize(partitioned.withColumn("_piece", range_id), "pieces")
    range_totals = materialized.groupBy("_piece", *keys).agg(
        F.sum(weight).alias("_own")
    )
    offsets = with_cumulative_sum(
        range_totals, keys, ["_piece._number"], col("_own")
    ).select(
        "_piece",
        (col(CUMULATIVE_COL) - col("_own")).alias("_before"),
        col(TOTAL_COL).alias("_whole"),
    )
    local_sums = with_cumulative_sum(
        materialized.join(offsets, "_piece"), ["_piece"], order_cols, weight
    )
    global_cols = {
        CUMULATIVE_COL: col("_before") + col(CUMULATIVE_COL),
        TOTAL_COL: col("_whole"),
    }
    return local_sums.withColumns(global_cols).select(*df.columns, *global_cols)
