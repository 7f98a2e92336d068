"""Approximate quantiles and distinct counts from compact, mergeable sketches."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    try_subtract,
    unix_millis,
    window,
    xxhash64,
)

from tickflow.functions.clock import (
    DAY,
    MINUTE,
    floor_time,
    from_millis,
    to_interval_string,
    utc_day,
)
from tickflow.functions.numbers import floor_div
from tickflow.operators.trades import notional

# 2 ** 14 registers give a standard error of about 0.8% in at most 16 KB.
_SKETCH_BITS = 14

# The rank errors are about 0.02% for trade sizes and 0.05% for lags.
_NOTIONAL_SKETCH_SIZE = 16_384
_LAG_ACCURACY = 2_000

# Pre-merge sketches in groups of this many partitions, so no single task receives all of them.
_FAN_IN = 256


def notional_quantiles(
    trades: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate notional percentiles of valid trades, per symbol and overall (null symbol)."""
    notionals = trades.select(
        explode(array("symbol", lit(None))).alias("symbol"),
        floor_div(spark_partition_id(), _FAN_IN).alias("lane"),
        notional().alias("value"),
    )
    partial_sketches = notionals.groupBy("symbol", "lane").agg(
        count("*").alias("trades"),
        kll_sketch_agg_double("value", _NOTIONAL_SKETCH_SIZE).alias("sketch"),
    )
    merged_sketch = kll_merge_agg_double("sketch", _NOTIONAL_SKETCH_SIZE)
    estimates = kll_sketch_get_quantile_double(
        merged_sketch, lit([p / 100 for p in percentiles])
    )
    grouped = partial_sketches.groupBy("symbol").agg(
        F.sum("trades").alias("trades"), estimates.alias("estimates")
    )
    exploded = _explode_percentiles(grouped, percentiles, "notional_value")
    return exploded.select("symbol", "percent", "trades", "notional_value")


def message_lags(
    decoded: DataFrame,
    width: timedelta = 15 * MINUTE,
    percentiles: Sequence[int] = (50, 95, 99),
) -> DataFrame:
    """Estimate trade-to-broker latency percentiles per topic partition and arrival window."""
    lag = try_subtract(unix_millis("msg_time"), "trade_time")
    grouped = (
        decoded.filter(col("trade_time").isNotNull())
        .groupBy("msg_partition", window("msg_time", to_interval_string(width)))
        .agg(
            count("*").alias("messages"),
            _approx_percentiles(lag, percentiles, _LAG_ACCURACY),
        )
    )
    exploded = _explode_percentiles(grouped, percentiles, "lag_ms")
    start = col("window.start").alias("window_start")
    return exploded.select("msg_partition", start, "percent", "messages", "lag_ms")


def _approx_percentiles(
    value: Column, percentiles: Sequence[int], accuracy: int
) -> Column:
    probabilities = [p / 100 for p in percentiles]
    return percentile_approx(value, probabilities, accuracy).alias("estimates")


def _explode_percentiles(
    grouped: DataFrame, percentiles: Sequence[int], output_col: str
) -> DataFrame:
    percentile_map = map_from_arrays(lit(list(percentiles)), "estimates")
    return grouped.select("*", explode(percentile_map).alias("percent", output_col))


def daily_trade_sketches(trades: DataFrame) -> DataFrame:
    """Build a row count and a HyperLogLog sketch of the trades per symbol and day.

    The symbol is hashed together with the id, so that sketches of different symbols can be merged.
    """
    day_start = floor_time(from_millis("trade_time"), DAY).alias("day_start")
    sketch = hll_sketch_agg(xxhash64("symbol", "trade_id"), _SKETCH_BITS)
    return (
        trades.select("symbol", "trade_id", day_start)
        .dropna()
        .groupBy("symbol", "day_start")
        .agg(count("*").alias("row_count"), sketch.alias("sketch"))
    )


def distinct_trade_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct trades per symbol and day, per symbol, per day and overall (null = all)."""
    return (
        sketches.withColumn("day", utc_day("day_start"))
        .cube("symbol", "day")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_trades"),
        )
    )
