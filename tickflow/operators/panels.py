"""Queries that back the dashboard panels."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, max_by, when

from tickflow.functions.clock import (
    DAY,
    EPOCH,
    HOUR,
    MILLISECOND,
    MINUTE,
    in_time_range,
)
from tickflow.functions.numbers import finite_or_null, zero_if_null
from tickflow.operators.anomalies import HISTORY, find_volume_anomalies
from tickflow.operators.metadata import get_latest_metadata
from tickflow.operators.rollups import ROLLUP_WIDTH, roll_up
from tickflow.operators.tagging import filter_created_between, current_mentions

# Dashboard defaults: the initial time range and the maximum number of anomalies listed.
DEFAULT_RANGE = HOUR
ANOMALY_ROWS = 50


def filter_by_symbol(df: DataFrame, symbol: str | None) -> DataFrame:
    """Filter to one symbol, or return all rows if ``symbol`` is None."""
    return df if symbol is None else df.filter(col("symbol") == symbol)


def price_panel(
    rollup: DataFrame, start: datetime, end: datetime, symbol: str | None = None
) -> DataFrame:
    """Return the rollup bars that start in ``[start, end)``, with a ``direction`` column."""
    is_up = finite_or_null("close") >= finite_or_null("open")
    return (
        filter_by_symbol(rollup, symbol)
        .filter(in_time_range("bucket", start, end))
        .select(
            "symbol",
            col("bucket").alias("time"),
            "open",
            "high",
            "low",
            "close",
            "volume",
        )
        .withColumn("direction", when(is_up, "up").when(~is_up, "down"))
    )


def price_panel_from_candles(
    candles: DataFrame,
    start: datetime,
    end: datetime,
    symbol: str | None = None,
    width: timedelta = ROLLUP_WIDTH,
) -> DataFrame:
    """Build the price panel without a stored rollup, reading only the candles the range needs."""
    candles_in_range = filter_by_symbol(candles, symbol).filter(
        in_time_range("window_start", start, end + width)
    )
    return price_panel(roll_up(candles_in_range, width), start, end)


def vwap_panel(
    candles: DataFrame, start: datetime, end: datetime, symbol: str | None = None
) -> DataFrame:
    """Return the VWAP of each candle that starts in ``[start, end)``."""
    candles_in_range = filter_by_symbol(candles, symbol).filter(
        in_time_range("window_start", start, end)
    )
    return candles_in_range.select("symbol", col("window_start").alias("time"), "vwap")


def anomaly_panel(
    anomalies: DataFrame, start: datetime, limit: int = ANOMALY_ROWS
) -> DataFrame:
    """Return the latest anomalies since ``start``, rounded for display."""
    return (
        anomalies.filter(col("detected_at") >= lit(start))
        .orderBy(desc("detected_at"), "symbol")
        .limit(limit)
        .select(
            col("detected_at").alias("time"),
            "symbol",
            F.round("anomaly_score", 2).alias("score"),
            F.round(finite_or_null("close_price"), 2).alias("price"),
            F.round("volume", 4).alias("volume"),
        )
    )


def anomaly_panel_from_candles(candles: DataFrame, start: datetime) -> DataFrame:
    """Build the anomaly panel without a stored anomaly table, reading only the history it needs."""
    candles_in_range = candles.filter(
        col("window_start") >= lit(start - MINUTE - HISTORY)
    )
    return anomaly_panel(find_volume_anomalies(candles_in_range), start)


def overview_panel(
    markets: DataFrame,
    candles: DataFrame,
    metadata: DataFrame,
    posts: DataFrame,
    now: datetime,
) -> DataFrame:
    """Return the last price, recent volume, vendor metrics and post count per supported symbol.

    Each feed is aggregated to one row per symbol before the joins, and only the last day's posts
    are searched for keywords.
    """
    recent_volume = when(
        in_time_range("window_start", now - HOUR, now), finite_or_null("volume")
    )
    trading_stats = candles.groupBy("symbol").agg(
        max_by("close_price", "window_start").alias("close_price"),
        F.sum(recent_volume).alias("volume_1h"),
    )
    latest_metadata = get_latest_metadata(
        metadata.filter(col("polled_at") <= (now - EPOCH) // MILLISECOND)
    )
    mentions = current_mentions(filter_created_between(posts, now - DAY, now), markets)
    mention_counts = mentions.groupBy("symbol").count()
    return (
        markets.filter("supported")
        .join(trading_stats, "symbol", "left")
        .join(latest_metadata, "symbol", "left")
        .join(mention_counts, "symbol", "left")
        .select(
            "symbol",
            "close_price",
            zero_if_null("volume_1h").alias("volume_1h"),
            "market_cap_rank",
            "price_change_pct_24h",
            zero_if_null("count").alias("posts_24h"),
        )
    )
