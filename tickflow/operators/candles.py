"""Aggregate trades into candles. The aggregations support both batch and streaming queries."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    from_json,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    try_divide,
)

from tickflow.functions.clock import DAY, HOUR, MINUTE, WEEK, floor_time, shift
from tickflow.functions.json_records import COMPACT_JSON_OPTIONS, to_messages
from tickflow.functions.numbers import nullify_non_finite
from tickflow.operators.trades import notional
from tickflow.schemas import CANDLE_SCHEMA, CANDLE_KEY, to_ddl

# Supported chart intervals, keyed by their public names.
BAR_INTERVALS = {
    "1min": MINUTE,
    "5min": 5 * MINUTE,
    "15min": 15 * MINUTE,
    "1h": HOUR,
    "1d": DAY,
    "1w": WEEK,
}

SLIDING_LENGTH = 5 * MINUTE


def ohlc_aggregates() -> list[Column]:
    """Return the open, high, low and close aggregates for a group of trades.

    Trades are ordered by time, then id, then price, so the result is independent of arrival order.
    """
    sort_key = struct("trade_time", "trade_id", "price")
    return [
        F.min(sort_key)["price"].alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.max(sort_key)["price"].alias("close_price"),
    ]


def turnover_aggregates() -> list[Column]:
    """Return the trade count, volume and notional value aggregates for a group of trades."""
    return [
        count("*").alias("trade_count"),
        F.sum("quantity").alias("volume"),
        F.sum(notional()).alias("notional_value"),
    ]


TURNOVER_COLUMNS = ("trade_count", "volume", "notional_value")


def summed_turnover() -> list[Column]:
    """Return aggregates that sum the turnover columns of pre-aggregated rows."""
    return [F.sum(name).alias(name) for name in TURNOVER_COLUMNS]


def vwap() -> Column:
    """Return the volume-weighted average price, or null if the volume is zero."""
    return try_divide("notional_value", "volume")


def window_bounds() -> dict[str, Column]:
    """Return the start and end of Spark's ``window`` column."""
    return {"window_start": col("window.start"), "window_end": col("window.end")}


def trade_to_totals() -> dict[str, Column]:
    """Return the columns that represent a single trade as a partial aggregate for its minute."""
    sort_key = struct("trade_time", "trade_id", "price")
    return {
        "first": sort_key,
        "last": sort_key,
        "high_price": col("price"),
        "low_price": col("price"),
        "trade_count": lit(1),
        "volume": col("quantity"),
        "notional_value": notional(),
    }


def merge_totals() -> list[Column]:
    """Return aggregates that merge partial totals. Unlike candles, totals merge in any order."""
    return [
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        *summed_turnover(),
    ]


def totals_to_candles(totals: DataFrame) -> DataFrame:
    """Convert per-minute totals to candles, preserving ``written_at``."""
    derived_cols = {
        "window_end": shift("window_start", MINUTE),
        "open_price": col("first.price"),
        "close_price": col("last.price"),
        "vwap": vwap(),
    }
    return totals.withColumns(derived_cols).select(*CANDLE_SCHEMA, "written_at")


def build_candles(trades: DataFrame, interval: timedelta = MINUTE) -> DataFrame:
    """Build one candle per symbol and non-empty window ``[window_start, window_end)``.

    The trades must have an ``event_ts`` timestamp.
    """
    derived_cols = {"window_end": shift("window_start", interval), "vwap": vwap()}
    return (
        _aggregate_buckets(trades, interval)
        .withColumns(derived_cols)
        .select(*CANDLE_SCHEMA)
    )


def _aggregate_buckets(trades: DataFrame, interval: timedelta) -> DataFrame:
    """Aggregate trades by symbol and time window.

    With map-side aggregation, even a hot symbol shuffles only one row per task and window.
    """
    start = floor_time("event_ts", interval).alias("window_start")
    return trades.groupBy(start, "symbol").agg(
        *ohlc_aggregates(), *turnover_aggregates()
    )


def explode_intervals(time_col: str, intervals: Sequence[str]) -> Column:
    """Explode a timestamp into one ``(bar_interval, bucket, bucket_end)`` row per interval."""
    starts = {name: floor_time(time_col, BAR_INTERVALS[name]) for name in intervals}
    buckets = [
        struct(
            lit(name).alias("bar_interval"),
            start.alias("bucket"),
            shift(start, BAR_INTERVALS[name]).alias("bucket_end"),
        )
        for name, start in starts.items()
    ]
    return inline(array(*buckets))


def build_interval_candles(trades: DataFrame, intervals: Sequence[str]) -> DataFrame:
    """Build candles for several intervals in one pass by rolling up the shortest interval."""
    base_candles = _aggregate_buckets(
        trades, min(BAR_INTERVALS[name] for name in intervals)
    )
    return (
        base_candles.select("*", explode_intervals("window_start", intervals))
        .groupBy("bar_interval", "bucket", "bucket_end", "symbol")
        .agg(
            min_by("open_price", "window_start").alias("open_price"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            max_by("close_price", "window_start").alias("close_price"),
            *summed_turnover(),
        )
        .withColumnsRenamed({"bucket": "window_start", "bucket_end": "window_end"})
        .withColumn("vwap", vwap())
        .select("bar_interval", *CANDLE_SCHEMA)
    )


def sliding_vwap(totals: DataFrame, length: timedelta = SLIDING_LENGTH) -> DataFrame:
    """Aggregate minute totals into turnover and ``vwap`` per symbol, sliding by one minute."""
    starts = array(
        *(shift("window_start", -lag * MINUTE) for lag in range(length // MINUTE))
    )
    windows = totals.withColumn("window_start", explode(starts)).groupBy(*CANDLE_KEY)
    derived_cols = {"window_end": shift("window_start", length), "vwap": vwap()}
    return windows.agg(*summed_turnover()).withColumns(derived_cols)


def newest_revisions(updates: DataFrame) -> DataFrame:
    """Return each candle's latest revision by ``written_at``, dropping rows with a null symbol."""
    value_cols = [name for name in updates.columns if name not in CANDLE_KEY]
    return (
        updates.filter(col("symbol").isNotNull())
        .groupBy(*CANDLE_KEY)
        .agg(*(max_by(name, "written_at").alias(name) for name in value_cols))
    )


def apply_candle_updates(candles: DataFrame, updates: DataFrame) -> DataFrame:
    """Return ``candles`` with the latest revisions from ``updates`` upserted."""
    revisions = newest_revisions(updates).select(*CANDLE_SCHEMA)
    return revisions.unionByName(candles.join(revisions, list(CANDLE_KEY), "left_anti"))


def candle_messages(candles: DataFrame) -> DataFrame:
    """Encode candles as JSON messages keyed by symbol, omitting null and non-finite values."""
    return to_messages(nullify_non_finite(candles), CANDLE_SCHEMA, COMPACT_JSON_OPTIONS)


def decode_candle_updates(messages: DataFrame) -> DataFrame:
    """Decode a batch or stream of ``candle_messages`` output into candle updates.

    Each message's publish time becomes ``written_at``.
    """
    candle = inline(array(from_json("msg_value", to_ddl(CANDLE_SCHEMA))))
    updates = messages.select(col("msg_time").alias("written_at"), candle)
    return updates.filter(col("window_start").isNotNull())
