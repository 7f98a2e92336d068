"""Replay archived messages through the candle job in chunks, in their original arrival order.

Unlike a single backlog, chunked input advances the watermark. A replay therefore shows how a
restart or a live run handles late trades.
"""

from datetime import timedelta

from pyspark.sql import DataFrame

from tickflow.series.extent import split_by_time
from tickflow.sources.topics import Topic
from tickflow.streaming.candles import CandleOutputs, start_candle_job
from tickflow.streaming.runner import (
    AVAILABLE_NOW,
    DEFAULT_TRIGGER,
    stop_all,
    await_all,
)


def replay_with_restarts(
    archive: DataFrame,
    topic: Topic,
    outputs: CandleOutputs,
    checkpoint: str,
    num_runs: int = 2,
) -> None:
    """Publish each chunk in turn and run the job from its checkpoint until it has caught up."""
    for batch_name, messages in split_by_time(archive, "msg_time", num_runs).items():
        topic.publish(messages, batch_name)
        await_all(start_candle_job(topic.stream(), outputs, checkpoint, AVAILABLE_NOW))


def replay_live(
    archive: DataFrame,
    topic: Topic,
    outputs: CandleOutputs,
    checkpoint: str,
    num_chunks: int = 3,
    trigger: timedelta = DEFAULT_TRIGGER,
) -> None:
    """Start the live job at the topic's latest offsets, replay the archive, and stop the job."""
    message_stream = topic.stream_newest(f"{checkpoint}/bookmark")
    queries = start_candle_job(message_stream, outputs, checkpoint, trigger)
    try:
        for batch_name, messages in split_by_time(
            archive, "msg_time", num_chunks
        ).items():
            topic.publish(messages, batch_name)
            for query in queries:
                query.processAllAvailable()
    finally:
        stop_all(queries)
