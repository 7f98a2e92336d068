"""Streaming jobs that maintain the serving layer from candle updates."""

from operator import methodcaller

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tickflow.concurrency import run_concurrently
from tickflow.functions.json_records import to_messages
from tickflow.operators.snapshots import (
    TIME_TO_LIVE,
    updates_to_snapshots,
    current_outages,
    extend_timeline,
    feed_pushes,
    merge_snapshots,
    newest_writes,
    past_outages,
)
from tickflow.schemas import PUSH_SCHEMA
from tickflow.series.extent import get_max_timestamp
from tickflow.series.runs import Sessionizer
from tickflow.sources.topics import Topic
from tickflow.storage.store import Store
from tickflow.storage.workspace import cached
from tickflow.streaming.candles import update_snapshot
from tickflow.streaming.runner import DEFAULT_TRIGGER, Trigger, start_stream


def start_snapshot_job(
    updates: DataFrame,
    store: Store,
    checkpoint: str,
    trigger: Trigger = DEFAULT_TRIGGER,
) -> list[StreamingQuery]:
    """Maintain a snapshot of each symbol's latest candle and last write time."""

    def write_batch(batch: DataFrame, _: str) -> None:
        update_snapshot(store.snapshot, batch)

    snapshots = updates_to_snapshots(updates)
    return [
        start_stream(
            snapshots, write_batch, checkpoint, trigger, prepare=merge_snapshots
        )
    ]


def start_live_feed(
    updates: DataFrame,
    topic: Topic,
    store: Store,
    checkpoint: str,
    trigger: Trigger = DEFAULT_TRIGGER,
) -> list[StreamingQuery]:
    """Publish a push message whenever the values of a symbol's current candle change.

    Updates may arrive out of order: the timeline is recomputed from the earliest period in the
    batch, and only new or changed pushes are published. They are published before the timeline is
    stored, so a failure between the two steps loses none. ``read_pushes`` returns the reconciled
    feed.
    """
    table = store.feed_timeline

    def write_batch(batch: DataFrame, batch_name: str) -> None:
        periods = table.stored_periods()
        earliest_period = periods and table.periods_of(batch)[0]
        stored_timeline = table.read_periods(
            start for start in periods if start >= earliest_period
        )
        with cached(
            extend_timeline(stored_timeline, store.feed_snapshot.read(), batch)
        ) as timeline:
            new_pushes = feed_pushes(timeline).exceptAll(feed_pushes(stored_timeline))
            topic.publish(to_messages(new_pushes, PUSH_SCHEMA), batch_name)
            table.replace_periods(timeline)
        update_snapshot(
            store.feed_snapshot,
            updates_to_snapshots(batch.select("symbol", "current.*")),
        )

    return [
        start_stream(updates, write_batch, checkpoint, trigger, prepare=newest_writes)
    ]


def read_pushes(store: Store) -> DataFrame:
    """Return one push per symbol and timestamp, reflecting all updates received so far."""
    return feed_pushes(store.feed_timeline.read())


def start_outage_monitor(
    updates: DataFrame,
    store: Store,
    checkpoint: str,
    trigger: Trigger = DEFAULT_TRIGGER,
) -> list[StreamingQuery]:
    """Report symbols that have stopped updating, and track past outages for ``read_outages``.

    A symbol is reported as soon as any other write shows that its TTL has expired. History is
    stored as spans of write activity that only ever merge, so out-of-order and duplicate writes
    are safe.
    """
    spans = store.live_spans
    last_writes = store.last_writes
    sessionizer = Sessionizer(TIME_TO_LIVE, store.period)

    def extend_spans(batch: DataFrame) -> None:
        new_spans = batch.filter(col("symbol").isNotNull())
        spans.merge(
            new_spans,
            lambda existing: sessionizer.within_periods(
                existing.unionByName(new_spans)
            ),
        )

    def update_current_outages(batch: DataFrame) -> None:
        combined = last_writes.read().unionByName(batch.drop("first_at"))
        last_writes.replace(
            combined.groupBy("symbol").agg(F.max("last_at").alias("last_at"))
        )
        latest = last_writes.read()
        as_of = get_max_timestamp(latest, "last_at")
        store.silent_symbols.replace(
            current_outages(latest.dropna(subset="symbol"), as_of)
        )

    def write_batch(batch: DataFrame, _: str) -> None:
        run_concurrently(
            store.spark,
            lambda: extend_spans(batch),
            lambda: update_current_outages(batch),
        )

    written_at = col("written_at")
    writes = updates.select(
        "symbol", written_at.alias("first_at"), written_at.alias("last_at")
    )
    return [
        start_stream(
            writes, write_batch, checkpoint, trigger, prepare=methodcaller("distinct")
        )
    ]


def read_outages(store: Store) -> DataFrame:
    """Return the intervals when a symbol's snapshot was expired, up to the latest write overall."""
    return past_outages(store.live_spans.read()).unionByName(
        store.silent_symbols.read()
    )
