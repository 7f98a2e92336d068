"""Data quality checks and pipeline audits."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tickflow.functions.clock import floor_time, from_millis
from tickflow.jobs.candles import refresh_start
from tickflow.jobs.monitoring import check_quality
from tickflow.operators import audit, quality
from tickflow.operators.candles import apply_candle_updates
from tickflow.operators.feeds import hourly_poll_health, normalize_frames
from tickflow.operators.rollups import ROLLUP_WIDTH, roll_up
from tickflow.operators.trades import (
    timestamped_trades,
    decode_messages,
    filter_valid_trades,
    validate_trades,
)
from tickflow.plans.run import RunContext
from tickflow.series.extent import get_max_timestamp
from tickflow.sources.datasets import read_dataset
from tickflow.storage.workspace import materialize, staged

# Maps each row-count column in the coverage report to its source dataset.
_FEED_DATASETS = {
    "trade_rows": "trades",
    "candle_rows": "trade_indicators",
    "metadata_rows": "market_metadata",
}


def run_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run not-null, unique-key and value checks on trades and candles; return the stored report."""
    store = RunContext(spark, "quality").store
    check_quality(
        store,
        read_dataset(spark, data_dir, "trades"),
        read_dataset(spark, data_dir, "trade_indicators"),
        read_dataset(spark, data_dir, "candle_updates"),
    )
    return store.quality_report.read()


def quality_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls in every column of the trade, candle and metadata tables."""
    profiles = [
        quality.null_profile(name, read_dataset(spark, data_dir, name))
        for name in _FEED_DATASETS.values()
    ]
    return reduce(DataFrame.union, profiles)


def quality_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each validation rule that a stored candle violates."""
    return quality.find_candle_violations(
        read_dataset(spark, data_dir, "trade_indicators")
    )


def symbol_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare symbol coverage across the feeds, the reference data and the allow-list."""
    feeds = {
        count_col: read_dataset(spark, data_dir, name)
        for count_col, name in _FEED_DATASETS.items()
    }
    return quality.coverage(read_dataset(spark, data_dir, "markets"), feeds)


def reconcile_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored candles against the trade archive.

    Each candle is classified as matching, differing, missing or having no source trades.
    """
    trades = timestamped_trades(read_dataset(spark, data_dir, "trades"))
    return audit.compare_with_trades(
        read_dataset(spark, data_dir, "trade_indicators"), trades
    )


def trade_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of missing trade IDs that need a backfill."""
    trades = read_dataset(spark, data_dir, "trades")
    return audit.missing_trade_ids(
        materialize(audit.find_id_gaps(trades), "id-gaps"), trades
    )


def ingestion_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of exchange-to-collector latency per symbol and hour."""
    return audit.hourly_latency(read_dataset(spark, data_dir, "trades"))


def watermark_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare late trades dropped by the ten-second watermark and by longer watermark delays."""
    return audit.late_trade_losses(
        filter_valid_trades(read_dataset(spark, data_dir, "trades"))
    )


def candle_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged updates that would overwrite a more complete candle with a partial one."""
    return audit.find_trade_count_regressions(
        read_dataset(spark, data_dir, "candle_updates"),
        read_dataset(spark, data_dir, "trade_indicators"),
    )


def quality_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate trade IDs, flagging those with conflicting values."""
    return audit.find_duplicate_trades(read_dataset(spark, data_dir, "trades"))


def rejection_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rejection rates for frames, messages and archived trades by hour and reason."""
    frames = normalize_frames(read_dataset(spark, data_dir, "exchange_frames"))
    messages = decode_messages(read_dataset(spark, data_dir, "trade_messages"))
    trades = validate_trades(read_dataset(spark, data_dir, "trades"))
    return (
        audit.hourly_rejections("exchange_frames", frames, "received_at")
        .union(audit.hourly_rejections("trade_messages", messages, "msg_time"))
        .union(audit.hourly_rejections("trades", trades, from_millis("ingestion_time")))
    )


def topic_partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trade topic skew: the message count and most frequent key per partition."""
    return audit.partition_loads(read_dataset(spark, data_dir, "trade_messages"))


def stale_rollup_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rollup buckets changed by staged updates, and whether a refresh will cover them."""
    updates = read_dataset(spark, data_dir, "candle_updates")
    bucket = floor_time("window_start", ROLLUP_WIDTH)
    affected_keys = updates.select(bucket.alias("bucket"), "symbol").distinct()
    candles = read_dataset(spark, data_dir, "trade_indicators").withColumn(
        "bucket", bucket
    )
    refresh_cutoff = refresh_start(get_max_timestamp(updates, "written_at"))
    with staged(
        candles.join(affected_keys, affected_keys.columns, "semi").drop("bucket"),
        "touched",
    ) as stored_candles:
        outdated_bars = audit.find_outdated_bars(
            roll_up(stored_candles),
            apply_candle_updates(stored_candles, updates),
            refresh_cutoff,
        )
        return materialize(outdated_bars, "outdated-bars")


def vendor_poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly vendor polls by outcome to distinguish rate limiting from outages."""
    return hourly_poll_health(read_dataset(spark, data_dir, "market_polls"))
