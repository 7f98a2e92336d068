"""Compute globally ordered prefix sums without moving all rows to a single partition."""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    struct,
)

from tickflow.functions.numbers import ColumnOrName
from tickflow.llm.staging import ScratchTables
from tickflow.session import get_shuffle_partitions


def tie_breaker_id() -> Column:
    """Return a unique row id for breaking ties.

    The id is nondeterministic, so materialize it before sorting by it.
    """
    return monotonically_increasing_id().alias("serial")


def with_prefix_sums(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    sums: Mapping[str, Column],
    scratch: ScratchTables,
) -> DataFrame:
    """Add an exclusive prefix sum column for each name and expression in ``sums``.

    Values must be non-null longs or doubles. Rows that tie on ``order_by`` land in one partition in
    arbitrary order, so append a ``tie_breaker_id`` column if many rows can tie. Range partitioning
    scans ``df`` twice, so it should be cheap to read.

    Each task computes prefix sums for its own partition. These are materialized because partition
    boundaries can change on recomputation. Each partition is then offset by the totals of the
    preceding partitions, which requires only one row per partition.
    """
    with_values = df.withColumns(dict(sums) | {"_range": lit(0)})
    partitioned = with_values.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *order_by
    )
    local_sums = partitioned.sortWithinPartitions(*order_by).mapInArrow(
        partial(_prefix_sum_partition, names=list(sums)), with_values.schema
    )
    local_sums = scratch.write(local_sums)

    partition_totals = local_sums.groupBy("_range").agg(
        *(F.sum(sums[name]).alias(name) for name in sums)
    )
    preceding_window = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = [
        coalesce(F.sum(name).over(preceding_window), lit(0)).alias(name)
        for name in sums
    ]
    with_offsets = local_sums.join(
        broadcast(partition_totals.select("_range", struct(*offsets).alias("_offset"))),
        "_range",
    )
    global_sums = {name: col(name) + col("_offset")[name] for name in sums}
    return with_offsets.withColumns(global_sums).drop("_range", "_offset")


def _prefix_sum_partition(
    batches: Iterator[pa.RecordBatch], names: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    running_totals = dict.fromkeys(names, 0)
    for batch in batches:
        columns = dict(zip(batch.column_names, batch.columns))
        columns["_range"] = np.full(
            len(batch), TaskContext.get().partitionId(), np.int32
        )
        for name in names:
            prefix_sums = np.cumsum(
                np.append(running_totals[name], batch[name].to_numpy())
            )
            columns[name], running_totals[name] = prefix_sums[:-1], prefix_sums[-1]
        yield pa.record_batch(columns, schema=batch.schema)
