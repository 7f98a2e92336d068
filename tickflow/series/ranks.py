"""Exact order statistics from frequency tables, without collecting a group's values in memory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tickflow.functions.numbers import ceil_div, floor_div
from tickflow.series.groups import (
    TOTAL_COL,
    CUMULATIVE_COL,
    find_skewed_groups,
    with_cumulative_sum,
)
from tickflow.storage.workspace import cached

FREQUENCY_COL = "_copies"


def count_values(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count each distinct value per group. Duplicates are aggregated before the shuffle."""
    return df.groupBy(*keys, value_col).agg(count("*").alias(FREQUENCY_COL))


def with_ranks(
    value_counts: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add the cumulative counts used by ``percentile`` and ``median``. Assumes small groups."""
    return with_cumulative_sum(value_counts, keys, [value_col], col(FREQUENCY_COL))


def rank_values(
    df: DataFrame, keys: Sequence[str], value_col: str, sizes: DataFrame | None = None
) -> DataFrame:
    """Build a ranked frequency table for ``percentile`` and ``median``, handling skewed groups.

    If each group's ``count`` is already known, pass it as ``sizes`` to avoid an extra scan.
    """
    with cached(df.groupBy(*keys).count() if sizes is None else sizes) as group_counts:
        skewed_groups = find_skewed_groups(group_counts, keys)
    return with_cumulative_sum(
        count_values(df, keys, value_col),
        keys,
        [value_col],
        col(FREQUENCY_COL),
        skewed_groups,
    )


def percentile(value_col: str, percent: int) -> Column:
    """Aggregate function: return the value at ascending rank ``ceiling(n * percent / 100)``."""
    return _value_at_rank(value_col, ceil_div(col(TOTAL_COL) * percent, 100))


def median(value_col: str, window: WindowSpec | None = None) -> Column:
    """Aggregate or window function: return the middle value, or the mean of the middle two."""
    middle_values = [
        _value_at_rank(value_col, ceil_div(TOTAL_COL, 2)),
        _value_at_rank(value_col, floor_div(TOTAL_COL, 2) + 1),
    ]
    lower, upper = (
        expr if window is None else expr.over(window) for expr in middle_values
    )
    return lower / 2 + upper / 2


def _value_at_rank(value_col: str, rank: Column) -> Column:
    return F.min(when(col(CUMULATIVE_COL) >= rank, col(value_col)))
