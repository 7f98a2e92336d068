"""Dashboard and API queries. The latest timestamp in the data is used as the current time."""

from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lit, row_number

from tickflow.functions.clock import EPOCH
from tickflow.jobs.candles import merge_updates, rebuild_rollup
from tickflow.operators import panels, requests
from tickflow.operators.anomalies import find_volume_anomalies
from tickflow.operators.panels import DEFAULT_RANGE
from tickflow.operators.snapshots import snapshot_at
from tickflow.plans.run import RunContext
from tickflow.series.extent import get_quantile_cutoffs, get_max_timestamp
from tickflow.serving import Dashboard
from tickflow.sources.datasets import read_dataset, stream_dataset
from tickflow.storage.workspace import materialize
from tickflow.streaming import serving
from tickflow.streaming.runner import AVAILABLE_NOW, await_all


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest candle from the update stream and whether it is still live."""
    run = RunContext(spark, "snapshot")
    updates = stream_dataset(spark, data_dir, "candle_updates")
    await_all(
        serving.start_snapshot_job(updates, run.store, run.checkpoint, AVAILABLE_NOW)
    )
    now = get_max_timestamp(
        read_dataset(spark, data_dir, "candle_updates"), "written_at"
    )
    return snapshot_at(run.store.snapshot.read(), now)


def stream_live_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one live feed message for each update that changes a symbol's current candle."""
    run = RunContext(spark, "live-feed")
    updates = stream_dataset(spark, data_dir, "candle_updates")
    await_all(
        serving.start_live_feed(
            updates, run.topic, run.store, run.checkpoint, AVAILABLE_NOW
        )
    )
    return serving.read_pushes(run.store)


def stream_stale_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals during which each symbol's snapshot was stale."""
    run = RunContext(spark, "outages")
    updates = stream_dataset(spark, data_dir, "candle_updates")
    await_all(
        serving.start_outage_monitor(updates, run.store, run.checkpoint, AVAILABLE_NOW)
    )
    return serving.read_outages(run.store)


def snapshot_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each latest-candle request's response: unsupported, no live data, or the candle."""
    return _get_lookup_responses(spark, data_dir).drop("requested_at")


def lookup_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of lookups that found a live candle, per supported symbol and hour."""
    return requests.hourly_availability(_get_lookup_responses(spark, data_dir))


def _get_lookup_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.answer_lookups(
        read_dataset(spark, data_dir, "api_requests"),
        read_dataset(spark, data_dir, "markets"),
        read_dataset(spark, data_dir, "candle_updates"),
    )


def active_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the supported symbols that have a live snapshot."""
    updates = read_dataset(spark, data_dir, "candle_updates")
    markets = read_dataset(spark, data_dir, "markets")
    return requests.live_symbols(
        updates, markets, get_max_timestamp(updates, "written_at")
    )


def serve_ohlcv_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return OHLCV bars for each chart request's interval and lookback window."""
    return requests.answer_chart_requests(
        read_dataset(spark, data_dir, "api_requests"),
        read_dataset(spark, data_dir, "trade_indicators"),
    )


def serve_anomaly_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anomalies matching each anomaly request's lookback window and minimum score."""
    anomalies = find_volume_anomalies(read_dataset(spark, data_dir, "trade_indicators"))
    return requests.answer_anomaly_requests(
        read_dataset(spark, data_dir, "api_requests"),
        materialize(anomalies, "anomalies"),
    )


def candles_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last hour's five-minute bars with direction for the price and volume panels."""
    candles = read_dataset(spark, data_dir, "trade_indicators")
    now = get_max_timestamp(candles, "window_end")
    return panels.price_panel_from_candles(candles, now - DEFAULT_RANGE, now)


def rollup_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the rollup table, then read only its last hour for the price and volume panels."""
    store = RunContext(spark, "charts").store
    candles = read_dataset(spark, data_dir, "trade_indicators")
    rebuild_rollup(store, candles)
    now = get_max_timestamp(candles, "window_end")
    return Dashboard(store, now - DEFAULT_RANGE, now).prices()


def vwap_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last hour's one-minute volume-weighted average prices for the VWAP panel."""
    candles = read_dataset(spark, data_dir, "trade_indicators")
    now = get_max_timestamp(candles, "window_end")
    return panels.vwap_panel(candles, now - DEFAULT_RANGE, now)


def serve_panels_during_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return snapshots of the price and VWAP panels after each of three update batches.

    Each snapshot is opened after its batch is merged but evaluated only after the last merge.
    """
    store = RunContext(spark, "panels").store
    updates = read_dataset(spark, data_dir, "candle_updates")
    cutoffs = get_quantile_cutoffs(updates, "written_at", 3)
    if not cutoffs:
        return _union_price_and_vwap_panels(Dashboard(store, EPOCH, EPOCH), 0)
    store.candles.replace_periods(read_dataset(spark, data_dir, "trade_indicators"))
    snapshots, written_at = [], col("written_at")
    for batch_number, (previous_cutoff, cutoff) in enumerate(
        pairwise([None, *cutoffs]), 1
    ):
        pending_updates = (
            updates.filter(written_at > lit(previous_cutoff))
            if previous_cutoff
            else updates
        )
        merge_updates(
            store,
            pending_updates.filter(written_at <= lit(cutoff)),
            f"part-{batch_number}",
        )
        snapshots.append(
            _union_price_and_vwap_panels(
                Dashboard(store, cutoff - DEFAULT_RANGE, cutoff), batch_number
            )
        )
    return materialize(reduce(DataFrame.union, snapshots), "served-panels")


def _union_price_and_vwap_panels(dashboard: Dashboard, delivery: int) -> DataFrame:
    prices, vwap = (
        panel_df.withColumn("panel", lit(name))
        for name, panel_df in zip(("price", "vwap"), dashboard.charts())
    )
    panel_window = Window.partitionBy("symbol", "panel").orderBy("time")
    return prices.unionByName(vwap, allowMissingColumns=True).select(
        lit(delivery).alias("delivery"),
        *("symbol", "panel", "time"),
        row_number().over(panel_window).alias("position"),
        *("open", "high", "low", "close", "volume", "vwap"),
    )


def recent_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most recent volume anomalies in the last hour for the anomaly panel."""
    candles = read_dataset(spark, data_dir, "trade_indicators")
    now = get_max_timestamp(candles, "window_end")
    return panels.anomaly_panel_from_candles(candles, now - DEFAULT_RANGE)


def market_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price, volume, vendor rank and social post count for each supported symbol."""
    candles = read_dataset(spark, data_dir, "trade_indicators")
    return panels.overview_panel(
        read_dataset(spark, data_dir, "markets"),
        candles,
        read_dataset(spark, data_dir, "market_metadata"),
        read_dataset(spark, data_dir, "social_posts"),
        get_max_timestamp(candles, "window_end"),
    )
