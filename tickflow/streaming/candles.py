"""Streaming jobs that build candles and other time-window aggregations from trades."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, lit, window
from pyspark.sql.streaming import StreamingQuery

from tickflow.concurrency import run_concurrently
from tickflow.functions.clock import (
    EPOCH,
    MINUTE,
    SECOND,
    floor_time,
    to_interval_string,
)
from tickflow.operators.candles import (
    SLIDING_LENGTH,
    candle_messages,
    totals_to_candles,
    ohlc_aggregates,
    sliding_vwap,
    turnover_aggregates,
    vwap,
)
from tickflow.operators.rollups import ROLLUP_WIDTH, roll_up, rollup_aggregates
from tickflow.operators.snapshots import updates_to_snapshots, merge_snapshots
from tickflow.operators.trades import decode_trades
from tickflow.sources.topics import Topic
from tickflow.storage.database import CandleDatabase
from tickflow.storage.store import Store
from tickflow.storage.tables import AppendTable, KeyedTable, ReplaceableTable
from tickflow.storage.workspace import cached
from tickflow.streaming.ingest import start_trade_ingest
from tickflow.streaming.runner import (
    DEFAULT_TRIGGER,
    Trigger,
    start_stages,
    start_stream,
)
from tickflow.streaming.totals import IngestPolicy, MinuteTotals

# A window stays open until the latest event time is this far past the window's end.
WATERMARK_DELAY = 10 * SECOND


@dataclass(frozen=True)
class CandleOutputs:
    """Sinks for the candle job. Only ``table`` is required."""

    table: KeyedTable
    rollup: KeyedTable | None = None
    snapshot: ReplaceableTable | None = None
    topic: Topic | None = None
    database: CandleDatabase | None = None
    quarantine: AppendTable | None = None

    def deliver(self, candles: DataFrame, batch_id: str) -> None:
        """Write a batch of updated candles to all sinks. Table writes are idempotent."""
        actions = [lambda: self._store(candles)]
        if self.snapshot:
            actions.append(
                lambda: update_snapshot(self.snapshot, updates_to_snapshots(candles))
            )
        if self.topic:
            actions.append(
                lambda: self.topic.publish(candle_messages(candles), batch_id)
            )
        if self.database:
            actions.append(lambda: self.database.deliver(candles))
        run_concurrently(self.table.spark, *actions)

    def _store(self, candles: DataFrame) -> None:
        changed_periods = self.table.upsert(candles)
        if self.rollup:
            self.rollup.replace_periods(
                roll_up(self.table.read_periods(changed_periods))
            )


def update_snapshot(snapshot: ReplaceableTable, updates_df: DataFrame) -> None:
    """Merge new per-symbol snapshots into the snapshot table."""
    snapshot.replace(merge_snapshots(snapshot.read().unionByName(updates_df)))


def start_candle_job(
    messages: DataFrame,
    outputs: CandleOutputs,
    checkpoint: str,
    trigger: Trigger = DEFAULT_TRIGGER,
    intake: IngestPolicy = IngestPolicy(WATERMARK_DELAY),
) -> list[StreamingQuery]:
    """Build one-minute candles from trade messages and emit each candle whenever it changes.

    Each message is read once for all sinks. Trades within a backlog never make each other late;
    after the backlog, a trade is dropped once the watermark has passed the end of its minute. Writes
    overwrite whole candles, so if the checkpoint is lost, replay from the start of a minute or earlier.
    """
    totals = MinuteTotals(messages.sparkSession, checkpoint, intake, outputs.quarantine)

    def write_batch(updated_totals: DataFrame, batch_id: str) -> None:
        outputs.deliver(totals_to_candles(updated_totals), batch_id)

    return totals.start(messages, write_batch, trigger)


def start_closed_rollup(
    messages: DataFrame,
    store: Store,
    checkpoint: str,
    trigger: Trigger = DEFAULT_TRIGGER,
    delay: timedelta = WATERMARK_DELAY,
) -> list[StreamingQuery]:
    """Append each five-minute bar once, when the watermark has passed its end.

    Spark advances the watermark after every batch, so the message stream must not be rate-limited.
    """
    # The watermark starts at the Unix epoch, so earlier trades go into the first window, grouped by their own minute.
    trades = decode_trades(messages).withColumns(
        {
            "window_start": floor_time("event_ts", MINUTE),
            "clock": greatest("event_ts", lit(EPOCH)),
        }
    )
    minute_candles = (
        trades.withWatermark("clock", to_interval_string(delay))
        .groupBy(window("clock", to_interval_string(MINUTE)), "window_start", "symbol")
        .agg(*ohlc_aggregates(), *turnover_aggregates())
        .withColumns(
            {"vwap": vwap(), "bucket": floor_time("window_start", ROLLUP_WIDTH)}
        )
    )
    buckets = minute_candles.groupBy(
        window("window", to_interval_string(ROLLUP_WIDTH)), "bucket", "symbol"
    )
    bars = buckets.agg(*rollup_aggregates())
    return [start_stream(bars, store.closed_rollup.append, checkpoint, trigger)]


def start_sliding_vwap(
    messages: DataFrame,
    store: Store,
    checkpoint: str,
    trigger: Trigger = DEFAULT_TRIGGER,
) -> list[StreamingQuery]:
    """Maintain each symbol's VWAP over a five-minute window that slides every minute.

    Late trades are never dropped: the windows containing them are recomputed from the minute totals.
    """
    totals = MinuteTotals(store.spark, checkpoint)
    table = store.sliding_vwap

    def write_batch(updated_totals: DataFrame, _: str) -> None:
        totals_table = totals.table
        periods = totals_table.around(
            totals_table.periods_of(updated_totals), SLIDING_LENGTH, SLIDING_LENGTH
        )
        windows = sliding_vwap(
            totals_table.overlaid(totals_table.read_periods(periods), updated_totals)
        )
        with cached(
            windows.join(sliding_vwap(updated_totals), list(table.key), "semi")
        ) as updated_windows:
            table.upsert(updated_windows)

    return totals.start(messages, write_batch, trigger)


def start_frame_chain(
    frames: DataFrame,
    topic: Topic,
    store: Store,
    checkpoint: str,
    trigger: Trigger = DEFAULT_TRIGGER,
) -> list[StreamingQuery]:
    """Start the end-to-end pipeline from exchange frames to the trade topic, candles and rollup.

    Each stage has its own checkpoint, and late data is never dropped.
    """
    outputs = CandleOutputs(
        store.candles, rollup=store.rollup, quarantine=store.bad_messages
    )
    return start_stages(
        trigger,
        lambda: start_trade_ingest(
            frames, topic, store, f"{checkpoint}/ingest", trigger
        ),
        lambda: start_candle_job(
            topic.stream(), outputs, checkpoint, trigger, IngestPolicy()
        ),
    )
