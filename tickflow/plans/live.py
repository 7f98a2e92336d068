"""Queries that run the trade streaming jobs over all available messages."""

from pyspark.sql import DataFrame, SparkSession

from tickflow.functions.clock import HOUR, MILLISECOND
from tickflow.plans.run import RunContext
from tickflow.sources.datasets import read_dataset, stream_dataset
from tickflow.streaming import activity, alerts, candles, replay
from tickflow.streaming.candles import WATERMARK_DELAY, CandleOutputs
from tickflow.streaming.indicators import start_indicator_job
from tickflow.streaming.runner import AVAILABLE_NOW, await_all
from tickflow.streaming.totals import IngestPolicy

# Use a short trigger interval, since a replay does not need to wait between micro-batches.
_REPLAY_TRIGGER = 50 * MILLISECOND


def enrich_trades_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the candle job with table, topic and snapshot sinks, and return the candle table."""
    run = RunContext(spark, "candle-job", HOUR)
    store = run.store
    outputs = CandleOutputs(
        store.candles,
        snapshot=store.snapshot,
        topic=run.topic,
        quarantine=store.bad_messages,
    )
    messages = stream_dataset(spark, data_dir, "trade_messages")
    await_all(
        candles.start_candle_job(messages, outputs, run.checkpoint, AVAILABLE_NOW)
    )
    return store.candles.read()


def enrich_trades_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop and restart the candle job halfway through the messages, and return the candle table."""
    run = RunContext(spark, "candle-restart", HOUR)
    messages = read_dataset(spark, data_dir, "trade_messages")
    outputs = CandleOutputs(run.store.candles)
    replay.replay_with_restarts(messages, run.topic, outputs, run.checkpoint)
    return run.store.candles.read()


def enrich_trades_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all messages to the running candle job in three chunks and return the candle table."""
    run = RunContext(spark, "candle-live", HOUR)
    messages = read_dataset(spark, data_dir, "trade_messages")
    outputs = CandleOutputs(run.store.candles, snapshot=run.store.snapshot)
    replay.replay_live(
        messages, run.topic, outputs, run.checkpoint, trigger=_REPLAY_TRIGGER
    )
    return run.store.candles.read()


def frames_to_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from exchange frames to the five-minute rollup and return the rollup."""
    run = RunContext(spark, "frame-chain", HOUR)
    frames = stream_dataset(spark, data_dir, "exchange_frames")
    await_all(
        candles.start_frame_chain(
            frames, run.topic, run.store, run.checkpoint, AVAILABLE_NOW
        )
    )
    return run.store.rollup.read()


def trades_to_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from trade messages to published candles to alerts and return the alerts."""
    run = RunContext(spark, "alert-chain", HOUR)
    messages = stream_dataset(spark, data_dir, "trade_messages")
    await_all(
        alerts.start_alert_chain(
            messages, run.topic, run.store, run.checkpoint, AVAILABLE_NOW
        )
    )
    return alerts.read_alerts(run.store)


def stream_dedup_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build candles from the trade stream, deduplicating redelivered trades."""
    run = RunContext(spark, "unique-candles", HOUR)
    messages = stream_dataset(spark, data_dir, "trade_messages")
    outputs = CandleOutputs(run.store.candles)
    policy = IngestPolicy(WATERMARK_DELAY, deduplicate=True)
    await_all(
        candles.start_candle_job(
            messages, outputs, run.checkpoint, AVAILABLE_NOW, policy
        )
    )
    return run.store.candles.read()


def stream_closed_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five-minute bars closed by the watermark, each appended once."""
    run = RunContext(spark, "closed-rollup", HOUR)
    messages = stream_dataset(spark, data_dir, "trade_messages", paced=False)
    await_all(
        candles.start_closed_rollup(messages, run.store, run.checkpoint, AVAILABLE_NOW)
    )
    return run.store.closed_rollup.read()


def stream_sliding_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute VWAP per symbol over a five-minute window that slides every minute."""
    run = RunContext(spark, "sliding-vwap", HOUR)
    messages = stream_dataset(spark, data_dir, "trade_messages")
    await_all(
        candles.start_sliding_vwap(messages, run.store, run.checkpoint, AVAILABLE_NOW)
    )
    return run.store.sliding_vwap.read()


def stream_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute streaming VWAP, RSI and volume z-score for each minute with trades."""
    run = RunContext(spark, "live-indicators", HOUR)
    messages = stream_dataset(spark, data_dir, "trade_messages")
    await_all(start_indicator_job(messages, run.store, run.checkpoint, AVAILABLE_NOW))
    return run.store.indicators.read()


def stream_trade_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each symbol's trades into bursts, split on gaps of more than ten seconds."""
    run = RunContext(spark, "bursts", HOUR)
    messages = stream_dataset(spark, data_dir, "trade_messages")
    await_all(
        activity.start_burst_job(messages, run.store, run.checkpoint, AVAILABLE_NOW)
    )
    return activity.read_bursts(run.store)


def approx_stream_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate topic lag percentiles per partition and 15-minute window."""
    run = RunContext(spark, "topic-lag", HOUR)
    messages = stream_dataset(spark, data_dir, "trade_messages", paced=False)
    await_all(
        activity.start_lag_monitor(messages, run.store, run.checkpoint, AVAILABLE_NOW)
    )
    return run.store.topic_lag.read()
