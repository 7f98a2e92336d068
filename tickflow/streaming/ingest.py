"""Ingestion jobs that normalise raw feeds into records and quarantine rejected input."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from tickflow.concurrency import run_concurrently
from tickflow.functions.json_records import to_messages
from tickflow.operators.feeds import normalize_frames, normalize_polls
from tickflow.operators.tagging import KeywordTagger, explode_post_mentions
from tickflow.operators.trades import (
    REJECT_REASON,
    filter_accepted,
    to_raw_trade_rows,
    decode_messages,
    validate_trade_times,
    filter_rejected,
)
from tickflow.schemas import METADATA_SCHEMA, TAGGED_POST_SCHEMA, TRADE_SCHEMA
from tickflow.sources.topics import Topic
from tickflow.storage.store import Store
from tickflow.streaming.runner import DEFAULT_TRIGGER, Trigger, start_stream


def start_trade_ingest(
    frames: DataFrame,
    topic: Topic,
    store: Store,
    checkpoint: str,
    trigger: Trigger = DEFAULT_TRIGGER,
) -> list[StreamingQuery]:
    """Publish the exchange's trade frames as trade messages, and quarantine malformed frames."""

    def write_batch(batch: DataFrame, batch_name: str) -> None:
        run_concurrently(
            store.spark,
            lambda: topic.publish(
                to_messages(filter_accepted(batch), TRADE_SCHEMA), batch_name
            ),
            lambda: store.bad_frames.append(filter_rejected(batch), batch_name),
        )

    def normalize(batch: DataFrame) -> DataFrame:
        return _keep_raw_text_if_rejected(normalize_frames(batch), "payload")

    return [
        start_stream(
            frames, write_batch, checkpoint, trigger, prepare=normalize, spread=True
        )
    ]


def start_metadata_ingest(
    polls: DataFrame,
    markets: DataFrame,
    topic: Topic,
    store: Store,
    checkpoint: str,
    trigger: Trigger = DEFAULT_TRIGGER,
) -> list[StreamingQuery]:
    """Publish and store vendor metadata for known coins, and quarantine invalid records."""

    def normalize(batch: DataFrame) -> DataFrame:
        return _keep_raw_text_if_rejected(normalize_polls(batch, markets), "text")

    def write_batch(batch: DataFrame, batch_name: str) -> None:
        run_concurrently(
            store.spark,
            lambda: topic.publish(
                to_messages(filter_accepted(batch), METADATA_SCHEMA), batch_name
            ),
            lambda: store.metadata.append(filter_accepted(batch), batch_name),
            lambda: store.bad_polls.append(filter_rejected(batch), batch_name),
        )

    return [
        start_stream(
            polls, write_batch, checkpoint, trigger, prepare=normalize, spread=True
        )
    ]


def start_post_ingest(
    posts: DataFrame,
    markets: DataFrame,
    topic: Topic,
    checkpoint: str,
    trigger: Trigger = DEFAULT_TRIGGER,
) -> list[StreamingQuery]:
    """Publish one message per forum post and mentioned symbol, omitting the post body."""
    tagger = KeywordTagger(markets)

    def encode(batch: DataFrame) -> DataFrame:
        return to_messages(explode_post_mentions(tagger.tag(batch)), TAGGED_POST_SCHEMA)

    return [start_stream(posts, topic.publish, checkpoint, trigger, prepare=encode)]


def start_trade_archive(
    messages: DataFrame,
    store: Store,
    checkpoint: str,
    trigger: Trigger = DEFAULT_TRIGGER,
) -> list[StreamingQuery]:
    """Append every valid trade to the raw trade table, and quarantine all other messages."""

    def write_batch(batch: DataFrame, batch_name: str) -> None:
        run_concurrently(
            store.spark,
            lambda: store.raw_trades.append(
                to_raw_trade_rows(filter_accepted(batch)), batch_name
            ),
            lambda: store.unarchived_messages.append(
                filter_rejected(batch), batch_name
            ),
        )

    def decode(batch: DataFrame) -> DataFrame:
        return _keep_raw_text_if_rejected(
            validate_trade_times(decode_messages(batch)), "msg_value"
        )

    return [
        start_stream(
            messages, write_batch, checkpoint, trigger, prepare=decode, spread=True
        )
    ]


def _keep_raw_text_if_rejected(validated: DataFrame, text_column: str) -> DataFrame:
    """Null out the raw text of accepted rows.

    Only the quarantine needs the raw text, which would otherwise take up most of a cached batch.
    """
    return validated.withColumn(
        text_column, when(col(REJECT_REASON).isNotNull(), col(text_column))
    )
