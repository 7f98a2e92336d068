"""Sessionization: merge consecutive rows into runs, such as bursts of activity."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tickflow.functions.clock import floor_time, shift
from tickflow.series.blocks import BLOCK_COL


def merge_runs(
    df: DataFrame,
    partition_cols: Sequence[str],
    order_col: str,
    continues_run: Callable[[WindowSpec], Column],
    aggregates: Sequence[Column],
) -> DataFrame:
    """Aggregate each run of consecutive rows into one row (gaps and islands).

    ``continues_run`` takes the ordered window and returns whether a row extends the preceding run.
    """
    window = Window.partitionBy(*partition_cols).orderBy(order_col)
    return (
        df.withColumn("_starts", when(continues_run(window), 0).otherwise(1))
        .withColumn("_run", F.sum("_starts").over(window))
        .groupBy(*partition_cols, "_run")
        .agg(*aggregates)
        .drop("_run")
    )


@dataclass(frozen=True)
class Sessionizer:
    """Merges each symbol's ``[first_at, last_at]`` intervals that are at most ``gap`` apart.

    Sessions are first split at ``period`` boundaries, so a task handles at most one period of a
    symbol and each stored period can be rebuilt independently. The columns in ``sums`` are summed.
    """

    gap: timedelta
    period: timedelta
    sums: Sequence[str] = ()

    def within_periods(self, intervals: DataFrame) -> DataFrame:
        """Build sessions within each period. Input intervals must not cross a period boundary."""
        with_period = intervals.withColumn(
            BLOCK_COL, floor_time("first_at", self.period)
        )
        return self._merge(with_period, ["symbol", BLOCK_COL]).drop(BLOCK_COL)

    def across_periods(self, sessions: DataFrame) -> DataFrame:
        """Merge sessions split by ``within_periods``, shuffling only those near a boundary."""
        earliest_period = floor_time(shift("first_at", -self.gap), self.period)
        near_boundary = earliest_period != floor_time(
            shift("last_at", self.gap), self.period
        )
        merged = self._merge(sessions.filter(near_boundary), ["symbol"])
        return sessions.filter(~near_boundary).select(merged.columns).union(merged)

    def _merge(self, intervals: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        def continues_session(window: WindowSpec) -> Column:
            previous_end = F.max("last_at").over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            )
            return col("first_at") <= shift(previous_end, self.gap)

        aggregates = [
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            *(F.sum(name).alias(name) for name in self.sums),
        ]
        return merge_runs(
            intervals, partition_cols, "first_at", continues_session, aggregates
        )
