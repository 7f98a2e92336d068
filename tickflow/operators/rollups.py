"""Rollups of stored one-minute candles into coarser bars.

A bar takes its open and close from its first and last candle, even if those prices are null. Other
columns ignore null and non-finite values. ``avg_vwap`` is the unweighted mean of the candle VWAPs.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, max_by, min_by, try_divide, when

from tickflow.functions.clock import MINUTE, floor_time
from tickflow.functions.numbers import finite_or_null, is_finite, is_positive
from tickflow.operators.candles import BAR_INTERVALS, explode_intervals

ROLLUP_WIDTH = 5 * MINUTE


def rollup_aggregates(order_col: str = "window_start") -> list[Column]:
    """Return the aggregate expressions that combine candles into a bar."""
    return [
        min_by("open_price", order_col).alias("open"),
        F.max(finite_or_null("high_price")).alias("high"),
        F.min(finite_or_null("low_price")).alias("low"),
        max_by("close_price", order_col).alias("close"),
        F.sum(finite_or_null("volume")).alias("volume"),
        F.sum("trade_count").alias("trades"),
        avg(finite_or_null("vwap")).alias("avg_vwap"),
    ]


def roll_up(candles: DataFrame, width: timedelta = ROLLUP_WIDTH) -> DataFrame:
    """Aggregate candles into one bar per symbol and non-empty bucket."""
    bucket = floor_time("window_start", width).alias("bucket")
    return candles.groupBy(bucket, "symbol").agg(*rollup_aggregates())


def roll_up_intervals(candles: DataFrame, intervals: Sequence[str]) -> DataFrame:
    """Build bars at several intervals, including a true volume-weighted ``vwap``.

    The candles are scanned once into partial aggregates at the finest interval. Wider bars merge
    those and divide last, to avoid averaging averages.
    """
    min_width = min(BAR_INTERVALS[name] for name in intervals)
    weight = when(is_finite("vwap") & is_positive("volume"), col("volume"))
    partial_aggregates = candles.groupBy(
        floor_time("window_start", min_width).alias("part"), "symbol"
    ).agg(
        *rollup_aggregates(),
        F.sum(finite_or_null("vwap")).alias("vwap_sum"),
        count(finite_or_null("vwap")).alias("vwap_count"),
        F.sum(weight * col("vwap")).alias("weighted_sum"),
        F.sum(weight).alias("weight"),
    )
    return (
        partial_aggregates.select("*", explode_intervals("part", intervals))
        .groupBy("bar_interval", "bucket", "symbol")
        .agg(
            min_by("open", "part").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            max_by("close", "part").alias("close"),
            F.sum("volume").alias("volume"),
            F.sum("trades").alias("trades"),
            try_divide(F.sum("vwap_sum"), F.sum("vwap_count")).alias("avg_vwap"),
            try_divide(F.sum("weighted_sum"), F.sum("weight")).alias("vwap"),
        )
    )
