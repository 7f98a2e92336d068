"""Batch API responses, computed by joining the request log with the stored data."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    timestamp_micros,
    unix_micros,
    upper,
    when,
)

from tickflow.functions.clock import HOUR, floor_time, duration_micros
from tickflow.functions.numbers import floor_to_multiple
from tickflow.operators.candles import BAR_INTERVALS
from tickflow.operators.rollups import rollup_aggregates
from tickflow.operators.snapshots import CANDLE_FIELDS, is_live, snapshots_as_of
from tickflow.series.joins import clip_ranges, range_join

# Accepted values and parameter defaults for the history routes.
CHART_INTERVALS = ("1min", "5min", "15min", "1h", "1d")
DEFAULT_CHART_INTERVAL = "5min"
DEFAULT_CHART_HOURS = 6
DEFAULT_ANOMALY_HOURS = 24
DEFAULT_MIN_SCORE = 3.5

_BARS_PER_SLOT = 64
_ANOMALY_SLOT = 12 * HOUR


def _filter_by_route(requests: DataFrame, route: str) -> DataFrame:
    """Filter requests to one route. Symbols are uppercased but not trimmed."""
    return requests.filter(col("route") == route).withColumn("symbol", upper("symbol"))


def _with_lookback_range(requests: DataFrame, default_hours: int) -> DataFrame:
    hours = coalesce("lookback_hours", lit(default_hours)).cast("bigint")
    until = unix_micros("requested_at")
    bounds = {"since": until - hours * duration_micros(HOUR), "until": until}
    return requests.filter(hours > 0).withColumns(bounds)


def live_symbols(updates: DataFrame, markets: DataFrame, now: datetime) -> DataFrame:
    """Return the supported symbols whose latest write has not expired at ``now``."""
    return (
        updates.filter(is_live("written_at", lit(now)))
        .groupBy("symbol")
        .agg(F.max("written_at").alias("refreshed_at"))
        .join(markets.filter("supported"), "symbol", "left_semi")
    )


def lookup_response_columns(now: Column) -> list[Column]:
    """Build ``status`` and candle columns from ``supported``, ``current`` and ``refreshed_at``.

    The status is ``unsupported`` for symbols not on the allow-list, ``no_data`` if the snapshot is
    missing or expired, and ``ok`` otherwise. Stale candles are never served.
    """
    status = (
        when(~col("supported").eqNullSafe(True), "unsupported")
        .when(is_live("refreshed_at", now), "ok")
        .otherwise("no_data")
    )
    live_candle = when(status == "ok", col("current"))
    return [
        status.alias("status"),
        *(live_candle[name].alias(name) for name in CANDLE_FIELDS),
    ]


def answer_lookups(
    requests: DataFrame, markets: DataFrame, updates: DataFrame
) -> DataFrame:
    """Build the response to each latest-candle request from the snapshot as of request time."""
    lookups = _filter_by_route(requests, "indicators").select(
        "request_id", "symbol", "requested_at"
    )
    snapshots = snapshots_as_of(updates, lookups, "requested_at")
    return (
        lookups.join(snapshots, ["requested_at", "symbol"], "left")
        .join(markets.select("symbol", "supported"), "symbol", "left")
        .select(*lookups.columns, *lookup_response_columns(col("requested_at")))
    )


def answer_chart_requests(requests: DataFrame, candles: DataFrame) -> DataFrame:
    """Return the bars that start within each request's lookback, at the requested interval.

    Each bar is computed once, and only at the intervals requested for its symbol.
    """
    interval = coalesce("bar_interval", lit(DEFAULT_CHART_INTERVAL))
    widths = (
        when(interval == name, duration_micros(BAR_INTERVALS[name]))
        for name in CHART_INTERVALS
    )
    chart_requests = (
        _with_lookback_range(_filter_by_route(requests, "ohlcv"), DEFAULT_CHART_HOURS)
        .select(
            "request_id", "symbol", coalesce(*widths).alias("width"), "since", "until"
        )
        .filter(col("width").isNotNull())
    )
    join_keys = ["symbol", "width"]
    width = col("width")
    bucket = timestamp_micros(
        floor_to_multiple(unix_micros("window_start"), width)
    ).alias("bucket")
    requested_candles = candles.join(
        chart_requests.select(join_keys).distinct(), "symbol"
    )
    bars = requested_candles.groupBy(*join_keys, bucket).agg(*rollup_aggregates())
    ranges = clip_ranges(chart_requests, candles, "symbol", "window_start")
    return range_join(ranges, bars, join_keys, "bucket", _BARS_PER_SLOT * width).select(
        "request_id", "bucket", "symbol", "open", "high", "low", "close", "volume"
    )


def answer_anomaly_requests(requests: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Return the stored anomalies within each request's lookback that meet its minimum score."""
    min_score = coalesce("min_score", lit(DEFAULT_MIN_SCORE)).alias("min_score")
    anomaly_requests = _with_lookback_range(
        _filter_by_route(requests, "anomalies"), DEFAULT_ANOMALY_HOURS
    ).select("request_id", "symbol", min_score, "since", "until")
    ranges = clip_ranges(anomaly_requests, anomalies, "symbol", "detected_at")
    matches = range_join(
        ranges,
        anomalies,
        ["symbol"],
        "detected_at",
        lit(duration_micros(_ANOMALY_SLOT)),
    )
    qualifying_matches = matches.filter(col("anomaly_score") >= col("min_score"))
    return qualifying_matches.select("request_id", *anomalies.columns)


def hourly_availability(responses: DataFrame) -> DataFrame:
    """Compute the live-candle hit rate of ``answer_lookups`` per supported symbol and hour."""
    served_count = count_if(col("status") == "ok")
    return (
        responses.filter(col("status") != "unsupported")
        .groupBy("symbol", floor_time("requested_at", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("lookups"),
            served_count.alias("served"),
            (served_count / count("*")).alias("availability"),
        )
    )
