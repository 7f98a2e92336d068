"""Ingest exchange frames, vendor polls and forum posts, and maintain the trade archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join

from tickflow.functions.json_records import from_messages
from tickflow.operators.trades import (
    REJECT_REASON,
    to_raw_trade_rows,
    timestamped_trades,
    decode_messages,
    deduplicate_trades,
    filter_valid_trades,
)
from tickflow.plans.run import RunContext
from tickflow.schemas import TAGGED_POST_SCHEMA, TRADE_SCHEMA
from tickflow.series.extent import get_max_epoch_millis
from tickflow.sources.datasets import read_dataset, stream_dataset
from tickflow.streaming import ingest
from tickflow.streaming.runner import AVAILABLE_NOW, await_all


def ingest_exchange_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise exchange frames into trade messages and return the published messages."""
    run = RunContext(spark, "trade-ingest")
    frames = stream_dataset(spark, data_dir, "exchange_frames")
    await_all(
        ingest.start_trade_ingest(
            frames, run.topic, run.store, run.checkpoint, AVAILABLE_NOW
        )
    )
    return from_messages(run.topic.read(), TRADE_SCHEMA).drop("msg_value")


def ingest_market_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise, publish and store vendor metadata for known coins, and return the stored rows."""
    run = RunContext(spark, "metadata-ingest")
    polls = stream_dataset(spark, data_dir, "market_polls")
    markets = read_dataset(spark, data_dir, "markets")
    await_all(
        ingest.start_metadata_ingest(
            polls, markets, run.topic, run.store, run.checkpoint, AVAILABLE_NOW
        )
    )
    return run.store.metadata.read()


def ingest_social_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag forum posts, publish one message per post and symbol, and return the messages."""
    run = RunContext(spark, "post-ingest")
    posts = stream_dataset(spark, data_dir, "social_posts")
    markets = read_dataset(spark, data_dir, "markets")
    await_all(
        ingest.start_post_ingest(
            posts, markets, run.topic, run.checkpoint, AVAILABLE_NOW
        )
    )
    published = from_messages(run.topic.read(), TAGGED_POST_SCHEMA).drop("msg_value")
    return published.withColumn("symbols", array_join("symbols", ","))


def decode_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all trade messages, setting ``reject_reason`` on invalid ones."""
    decoded = decode_messages(read_dataset(spark, data_dir, "trade_messages"))
    return decoded.select(
        "msg_partition", "msg_offset", *TRADE_SCHEMA, "event_ts", REJECT_REASON
    )


def store_raw_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append valid streamed trades to the raw trade table and return the table."""
    run = RunContext(spark, "trade-archive")
    messages = stream_dataset(spark, data_dir, "trade_messages")
    await_all(
        ingest.start_trade_archive(messages, run.store, run.checkpoint, AVAILABLE_NOW)
    )
    return run.store.raw_trades.read()


def dedupe_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the valid archived trades, removing duplicates from producer retries."""
    table = RunContext(spark, "clean-trades").store.clean_trades
    table.replace_periods(
        deduplicate_trades(filter_valid_trades(read_dataset(spark, data_dir, "trades")))
    )
    return table.read()


def compact_raw_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load archived trades into the raw trade table and compact its completed daily partitions."""
    table = RunContext(spark, "compaction").store.raw_trades
    trades = timestamped_trades(read_dataset(spark, data_dir, "trades"))
    table.append(to_raw_trade_rows(trades), "archive")
    table.compact(get_max_epoch_millis(trades, "ingestion_time"))
    return table.read().drop("ingested_at")
