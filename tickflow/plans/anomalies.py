"""Queries for volume scoring and for anomaly detection, enrichment and alerting."""

from pyspark.sql import DataFrame, SparkSession

from tickflow.jobs.monitoring import refit_baselines, send_alerts
from tickflow.operators.anomalies import find_volume_anomalies, volume_scores
from tickflow.operators.social import explain_anomalies
from tickflow.operators.tagging import current_mentions
from tickflow.plans.run import RunContext
from tickflow.sources.datasets import read_dataset, stream_dataset
from tickflow.storage.workspace import materialize
from tickflow.streaming.anomalies import (
    compare_anomalies,
    read_anomalies,
    seed_anomalies,
    start_anomaly_job,
)
from tickflow.streaming.runner import AVAILABLE_NOW, await_all


def volume_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candle's volume z-score against its symbol's preceding 30 minutes."""
    candles = read_dataset(spark, data_dir, "trade_indicators")
    return volume_scores(candles.select("symbol", "window_start", "volume"))


def detect_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored candles through the anomaly job and return the anomaly table."""
    run = RunContext(spark, "anomaly-job")
    candles = stream_dataset(spark, data_dir, "trade_indicators")
    await_all(start_anomaly_job(candles, run.store, run.checkpoint, AVAILABLE_NOW))
    return read_anomalies(run.store)


def stream_revised_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream updates to the stored candles and label each anomaly as kept, added or withdrawn."""
    run = RunContext(spark, "anomaly-revisions")
    seed_anomalies(run.store, read_dataset(spark, data_dir, "trade_indicators"))
    initial_anomalies = materialize(read_anomalies(run.store), "first-anomalies")
    updates = stream_dataset(spark, data_dir, "candle_updates")
    await_all(start_anomaly_job(updates, run.store, run.checkpoint, AVAILABLE_NOW))
    return compare_anomalies(initial_anomalies, read_anomalies(run.store))


def send_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate alerts for volume anomalies, subject to a cooldown, and return the outbox."""
    store = RunContext(spark, "alerts").store
    send_alerts(
        store, find_volume_anomalies(read_dataset(spark, data_dir, "trade_indicators"))
    )
    return store.alerts.read()


def anomaly_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each volume anomaly with its recent post count and point-in-time market cap rank."""
    posts = read_dataset(spark, data_dir, "social_posts")
    anomalies = find_volume_anomalies(read_dataset(spark, data_dir, "trade_indicators"))
    return explain_anomalies(
        materialize(anomalies, "anomalies"),
        current_mentions(posts, read_dataset(spark, data_dir, "markets")),
        read_dataset(spark, data_dir, "market_metadata"),
    )


def retrain_volume_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the volume baselines per symbol and hour of day, and return the baseline table."""
    store = RunContext(spark, "baselines").store
    refit_baselines(store, read_dataset(spark, data_dir, "trade_indicators"))
    return store.baselines.read()
