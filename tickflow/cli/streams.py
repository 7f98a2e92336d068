"""Streaming CLI commands. Each blocks until its queries terminate or fail."""

from datetime import timedelta

from pyspark.sql import DataFrame

from tickflow.models.sentiment import load_predictor
from tickflow.operators.anomalies import THRESHOLD
from tickflow.operators.trades import decode_trades
from tickflow.sources.topics import Topic
from tickflow.storage.database import CandleDatabase
from tickflow.storage.store import Store
from tickflow.streaming import (
    activity,
    anomalies,
    candles,
    indicators,
    ingest,
    serving,
    social,
)
from tickflow.streaming.alerts import start_alert_chain
from tickflow.streaming.candles import WATERMARK_DELAY, CandleOutputs
from tickflow.streaming.runner import DEFAULT_TRIGGER, Trigger, await_all
from tickflow.streaming.sentiment import start_sentiment_job
from tickflow.streaming.totals import IngestPolicy


def ingest_trades(
    frames: DataFrame,
    publish: Topic,
    store: Store,
    checkpoint: str,
    trigger: Trigger = DEFAULT_TRIGGER,
) -> None:
    """Publish exchange frames as trade messages."""
    await_all(ingest.start_trade_ingest(frames, publish, store, checkpoint, trigger))


def ingest_metadata(
    polls: DataFrame,
    markets: DataFrame,
    publish: Topic,
    store: Store,
    checkpoint: str,
    trigger: Trigger = DEFAULT_TRIGGER,
) -> None:
    """Publish and store vendor metadata for known coins."""
    await_all(
        ingest.start_metadata_ingest(
            polls, markets, publish, store, checkpoint, trigger
        )
    )


def ingest_posts(
    posts: DataFrame,
    markets: DataFrame,
    publish: Topic,
    checkpoint: str,
    trigger: Trigger = DEFAULT_TRIGGER,
) -> None:
    """Publish each forum post once per symbol it mentions."""
    await_all(ingest.start_post_ingest(posts, markets, publish, checkpoint, trigger))


def archive_trades(
    source: Topic, store: Store, checkpoint: str, trigger: Trigger = DEFAULT_TRIGGER
) -> None:
    """Append every valid trade to the raw trade table."""
    await_all(
        ingest.start_trade_archive(
            source.stream(paced=True), store, checkpoint, trigger
        )
    )


def build_candles(
    source: Topic,
    store: Store,
    checkpoint: str,
    publish: Topic | None = None,
    database: CandleDatabase | None = None,
    trigger: Trigger = DEFAULT_TRIGGER,
    watermark: timedelta = WATERMARK_DELAY,
    from_newest: bool = False,
    deduplicate: bool = False,
    max_lead: timedelta | None = None,
) -> None:
    """Run the main job: write one-minute candles to the table, snapshot and optional sinks."""
    messages = (
        source.stream_newest(f"{checkpoint}/bookmark")
        if from_newest
        else source.stream()
    )
    outputs = CandleOutputs(
        store.candles,
        snapshot=store.snapshot,
        topic=publish,
        database=database,
        quarantine=store.bad_messages,
    )
    ingest_policy = IngestPolicy(watermark, deduplicate, max_lead)
    await_all(
        candles.start_candle_job(messages, outputs, checkpoint, trigger, ingest_policy)
    )


def run_frame_chain(
    frames: DataFrame,
    publish: Topic,
    store: Store,
    checkpoint: str,
    trigger: Trigger = DEFAULT_TRIGGER,
) -> None:
    """Run the pipeline from exchange frames to the five-minute rollup."""
    await_all(candles.start_frame_chain(frames, publish, store, checkpoint, trigger))


def run_alert_chain(
    source: Topic,
    publish: Topic,
    store: Store,
    checkpoint: str,
    trigger: Trigger = DEFAULT_TRIGGER,
) -> None:
    """Run the pipeline from trade messages through published candles to anomalies and alerts."""
    await_all(start_alert_chain(source.stream(), publish, store, checkpoint, trigger))


def close_bars(
    source: Topic,
    store: Store,
    checkpoint: str,
    trigger: Trigger = DEFAULT_TRIGGER,
    watermark: timedelta = WATERMARK_DELAY,
) -> None:
    """Append each five-minute bar once, after its window closes."""
    messages = source.stream(paced=False)
    await_all(
        candles.start_closed_rollup(messages, store, checkpoint, trigger, watermark)
    )


def slide_vwap(
    source: Topic, store: Store, checkpoint: str, trigger: Trigger = DEFAULT_TRIGGER
) -> None:
    """Compute VWAP over a five-minute window that slides every minute."""
    await_all(candles.start_sliding_vwap(source.stream(), store, checkpoint, trigger))


def track_indicators(
    source: Topic, store: Store, checkpoint: str, trigger: Trigger = DEFAULT_TRIGGER
) -> None:
    """Compute VWAP, RSI and volume score for every minute with trades."""
    await_all(
        indicators.start_indicator_job(source.stream(), store, checkpoint, trigger)
    )


def track_bursts(
    source: Topic, store: Store, checkpoint: str, trigger: Trigger = DEFAULT_TRIGGER
) -> None:
    """Sessionize each symbol's trades into bursts of activity."""
    await_all(activity.start_burst_job(source.stream(), store, checkpoint, trigger))


def monitor_lag(
    source: Topic,
    store: Store,
    checkpoint: str,
    trigger: Trigger = DEFAULT_TRIGGER,
    drift: timedelta = activity.PARTITION_DRIFT,
) -> None:
    """Track percentiles of the lag between trade time and message time."""
    messages = source.stream(paced=False)
    await_all(activity.start_lag_monitor(messages, store, checkpoint, trigger, drift))


def detect_anomalies(
    candle_topic: DataFrame,
    store: Store,
    checkpoint: str,
    trigger: Trigger = DEFAULT_TRIGGER,
    threshold: float = THRESHOLD,
) -> None:
    """Flag candles whose volume is far above their symbol's recent mean."""
    await_all(
        anomalies.start_anomaly_job(candle_topic, store, checkpoint, trigger, threshold)
    )


def keep_snapshot(
    candle_topic: DataFrame,
    store: Store,
    checkpoint: str,
    trigger: Trigger = DEFAULT_TRIGGER,
) -> None:
    """Maintain the latest-candle snapshot in a store that the candle job does not write to."""
    await_all(serving.start_snapshot_job(candle_topic, store, checkpoint, trigger))


def push_live_feed(
    candle_topic: DataFrame,
    publish: Topic,
    store: Store,
    checkpoint: str,
    trigger: Trigger = DEFAULT_TRIGGER,
) -> None:
    """Publish an update whenever a symbol's current candle changes."""
    await_all(
        serving.start_live_feed(candle_topic, publish, store, checkpoint, trigger)
    )


def monitor_outages(
    candle_topic: DataFrame,
    store: Store,
    checkpoint: str,
    trigger: Trigger = DEFAULT_TRIGGER,
) -> None:
    """Track the periods in which a symbol's snapshot had expired."""
    await_all(serving.start_outage_monitor(candle_topic, store, checkpoint, trigger))


def count_mentions(
    posts: DataFrame,
    markets: DataFrame,
    store: Store,
    checkpoint: str,
    trigger: Trigger = DEFAULT_TRIGGER,
) -> None:
    """Count the posts that mention each symbol over a one-hour sliding window."""
    await_all(social.start_mention_counts(posts, markets, store, checkpoint, trigger))


def track_post_reactions(
    posts: DataFrame,
    source: Topic,
    markets: DataFrame,
    store: Store,
    checkpoint: str,
    trigger: Trigger = DEFAULT_TRIGGER,
) -> None:
    """Track the trading activity that follows each mention of a symbol."""
    trades = decode_trades(source.stream())
    await_all(
        social.start_post_trade_join(posts, trades, markets, store, checkpoint, trigger)
    )


def track_sentiment(
    posts: DataFrame,
    markets: DataFrame,
    sentiment_model: str,
    store: Store,
    checkpoint: str,
    trigger: Trigger = DEFAULT_TRIGGER,
) -> None:
    """Score forum posts with a saved model and aggregate hourly sentiment per symbol."""
    predict = load_predictor(store.spark, sentiment_model)
    await_all(start_sentiment_job(posts, markets, predict, store, checkpoint, trigger))


COMMANDS = (
    ingest_trades,
    ingest_metadata,
    ingest_posts,
    archive_trades,
    build_candles,
    run_frame_chain,
    run_alert_chain,
    close_bars,
    slide_vwap,
    track_indicators,
    track_bursts,
    monitor_lag,
    detect_anomalies,
    keep_snapshot,
    push_live_feed,
    monitor_outages,
    count_mentions,
    track_post_reactions,
    track_sentiment,
)
