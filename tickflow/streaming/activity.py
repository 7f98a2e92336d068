"""Streaming jobs that monitor trading bursts and topic lag."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickflow.functions.clock import HOUR, SECOND, floor_time, to_interval_string
from tickflow.operators.candles import TURNOVER_COLUMNS, turnover_aggregates
from tickflow.operators.sketches import message_lags
from tickflow.operators.trades import decode_messages, decode_trades
from tickflow.series.runs import Sessionizer
from tickflow.storage.store import Store
from tickflow.streaming.runner import DEFAULT_TRIGGER, Trigger, start_stream

# A burst ends when its symbol does not trade for longer than this.
SESSION_GAP = 10 * SECOND

# Watermark delay for the lag monitor: the maximum time skew tolerated between topic partitions.
PARTITION_DRIFT = HOUR


def start_burst_job(
    messages: DataFrame,
    store: Store,
    checkpoint: str,
    trigger: Trigger = DEFAULT_TRIGGER,
) -> list[StreamingQuery]:
    """Sessionize each symbol's trades into bursts, which can be read with ``read_bursts``.

    A session window would shuffle all trades of a symbol to one task. Instead, trades are
    pre-aggregated into buckets as wide as the session gap, so no bucket can span two bursts. The
    buckets are then merged into the stored bursts of their period. A trade can arrive arbitrarily
    late and still merge two bursts.
    """

    def aggregate_by_bucket(batch_df: DataFrame) -> DataFrame:
        trades = decode_trades(batch_df)
        buckets = trades.groupBy(
            "symbol", floor_time("event_ts", SESSION_GAP).alias("slot")
        ).agg(
            F.min("event_ts").alias("first_at"),
            F.max("event_ts").alias("last_at"),
            *turnover_aggregates(),
        )
        return buckets.drop("slot")

    def write_batch(buckets: DataFrame, batch_id: str) -> None:
        store.bursts.accumulate(
            buckets, batch_id, _create_burst_sessionizer(store).within_periods
        )

    return [
        start_stream(
            messages,
            write_batch,
            checkpoint,
            trigger,
            prepare=aggregate_by_bucket,
            spread=True,
        )
    ]


def read_bursts(store: Store) -> DataFrame:
    """Return all bursts so far, including those that are still open."""
    bursts = _create_burst_sessionizer(store).across_periods(store.bursts.read())
    return bursts.withColumnsRenamed(
        {"first_at": "first_trade_at", "last_at": "last_trade_at"}
    )


def _create_burst_sessionizer(store: Store) -> Sessionizer:
    return Sessionizer(SESSION_GAP, store.period, TURNOVER_COLUMNS)


def start_lag_monitor(
    messages: DataFrame,
    store: Store,
    checkpoint: str,
    trigger: Trigger = DEFAULT_TRIGGER,
    delay: timedelta = PARTITION_DRIFT,
) -> list[StreamingQuery]:
    """Track percentiles of the lag from trade time to message time, per partition and window.

    The state is one sketch per open window. The initial backlog must be processed in one batch.
    After that, messages timestamped more than ``delay`` before the latest are dropped as late.
    """
    lags = message_lags(
        decode_messages(messages).withWatermark("msg_time", to_interval_string(delay))
    )

    def write_batch(batch_df: DataFrame, _: str) -> None:
        store.topic_lag.upsert(batch_df)

    return [start_stream(lags, write_batch, checkpoint, trigger, "update")]
