"""Helpers for inspecting and splitting the time range of stored data."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from tickflow.functions.clock import DAY, floor_time, datetime_from_micros
from tickflow.functions.numbers import ColumnOrName
from tickflow.series.blocks import with_running_aggregates


def get_max_timestamp(df: DataFrame, column: ColumnOrName) -> datetime:
    """Return a column's maximum timestamp, or the epoch if empty. Used as "now" for stored data.

    Collecting this value first lets later time filters use literals that push down to the scan.
    """
    return datetime_from_micros(df.agg(unix_micros(F.max(column))).first()[0] or 0)


def get_max_epoch_millis(df: DataFrame, column: str) -> int:
    """Like ``get_max_timestamp``, for epoch milliseconds that may exceed the timestamp range."""
    return df.agg(F.max(column)).first()[0] or 0


def get_quantile_cutoffs(
    df: DataFrame, time_col: str, num_quantiles: int
) -> list[datetime]:
    """Return the upper bound of each quantile of distinct timestamps, or ``[]`` for empty input."""
    timestamps = df.select(time_col).distinct()
    total = timestamps.count()
    cutoff_ranks = [
        -(-total * quantile // num_quantiles)
        for quantile in range(1, num_quantiles + 1)
        if total
    ]
    ranked = with_running_aggregates(
        timestamps,
        [],
        time_col,
        [floor_time(time_col, DAY)],
        {"position": (F.sum, lit(1))},
    )
    cutoffs = ranked.filter(col("position").isin(cutoff_ranks)).select(
        "position", unix_micros(time_col)
    )
    micros_by_rank = dict(cutoffs.collect())
    return [datetime_from_micros(micros_by_rank[rank]) for rank in cutoff_ranks]


def split_by_time(
    df: DataFrame, time_col: str, num_periods: int
) -> dict[str, DataFrame]:
    """Split rows into ``num_periods`` equal, end-inclusive periods, keyed by name, oldest first."""
    bounds = df.agg(unix_micros(F.min(time_col)), unix_micros(F.max(time_col))).first()
    min_micros, max_micros = (bound or 0 for bound in bounds)
    period_ends = [
        min_micros + (max_micros - min_micros) * period // num_periods
        for period in range(1, num_periods + 1)
    ]

    def to_timestamp(epoch_micros: int) -> Column:
        return timestamp_micros(lit(epoch_micros))

    return {
        f"until-{end}": df.filter(
            col(time_col).between(to_timestamp(start + 1), to_timestamp(end))
        )
        for start, end in zip([min_micros - 1, *period_ends], period_ends)
        if start < end
    }
