"""Running totals per symbol and minute, from which the candle streams derive their output.

The totals are stored in a table under the job's checkpoint directory rather than in the state
store. This lets a backlog be processed in bounded batches without dropping trades as late, and
each batch reads only the hourly partitions it affects.
"""

import logging
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    current_timestamp,
    inline,
    lit,
    struct,
    unix_millis,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tickflow.concurrency import run_concurrently
from tickflow.functions.clock import HOUR, MILLISECOND, MINUTE, floor_time
from tickflow.operators.candles import trade_to_totals, merge_totals
from tickflow.operators.trades import (
    REJECT_REASON,
    decode_messages,
    validate_trade_times,
)
from tickflow.schemas import CANDLE_KEY, MESSAGE_SCHEMA, MINUTE_TOTALS_SCHEMA
from tickflow.session import CACHE_COALESCING_CONF, unless_set
from tickflow.storage.tables import AppendTable, KeyedTable, TimePartitionedLog
from tickflow.storage.workspace import cached
from tickflow.streaming.runner import AVAILABLE_NOW, Trigger, start_stream, await_all

log = logging.getLogger(__name__)

_SEEN_TRADE_SCHEMA = {
    "window_start": "timestamp",
    "symbol": "string",
    "trade": "struct<trade_id: bigint, trade_time: bigint, price: double, quantity: double>",
    "delivery": "string",
}

BatchWriter = Callable[[DataFrame, str], object]


@dataclass(frozen=True)
class IngestPolicy:
    """Controls which valid trades a job aggregates. By default, all are included.

    ``delay``: watermark delay. Once the job has caught up, a one-minute window closes when a trade
    this much later than the window end has been seen.
    ``deduplicate``: count a trade that has an id only once, even if it is redelivered.
    ``max_lead``: reject a trade timestamped more than this after its message, since it would
    advance the watermark and close all earlier windows.
    """

    delay: timedelta | None = None
    deduplicate: bool = False
    max_lead: timedelta | None = None


class MinuteTotals:
    """Per-minute running totals for one job, stored under its checkpoint directory."""

    def __init__(
        self,
        spark: SparkSession,
        checkpoint: str,
        intake: IngestPolicy = IngestPolicy(),
        quarantine: AppendTable | None = None,
    ):
        key = ("symbol", "window_start")
        self.table = KeyedTable(
            spark, f"{checkpoint}/totals", MINUTE_TOTALS_SCHEMA, key[1], HOUR, key
        )
        self._seen = TimePartitionedLog(
            spark, f"{checkpoint}/seen", _SEEN_TRADE_SCHEMA, "window_start", HOUR
        )
        self._progress = f"{checkpoint}/messages"
        self._intake = intake
        self._quarantine = quarantine

    def start(
        self, messages: DataFrame, deliver: BatchWriter, trigger: Trigger
    ) -> list[StreamingQuery]:
        """Call ``deliver`` with the cumulative totals and ``written_at`` of each updated minute.

        The backlog is processed first, with the watermark held fixed. Unless the trigger is
        ``AVAILABLE_NOW``, this then returns the live query, which advances the watermark on every
        batch.
        """
        # In a streaming query this is the batch timestamp, which is checkpointed for replays.
        timestamped = messages.withColumn("written_at", current_timestamp())
        # The quarantine and the totals read the batch concurrently, so it must be cached first.
        options = {
            "prepare": self._sum,
            "spread": True,
            "eager": self._quarantine is not None,
        }

        def start_query(query_trigger: Trigger) -> list[StreamingQuery]:
            write_batch = partial(
                self._add, deliver=deliver, is_live=query_trigger is not AVAILABLE_NOW
            )
            return [
                start_stream(
                    timestamped, write_batch, self._progress, query_trigger, **options
                )
            ]

        await_all(start_query(AVAILABLE_NOW))
        manifest = self.table.manifest()
        if (watermark := self._reached(manifest.note)) != manifest.note.get(
            "watermark"
        ):
            manifest.commit(
                manifest.partitions, {**manifest.note, "watermark": watermark}
            )
        return [] if trigger is AVAILABLE_NOW else start_query(trigger)

    def _reached(self, metadata: dict) -> int | None:
        """Compute the watermark, in epoch milliseconds, from the latest trade time seen so far."""
        if self._intake.delay is None or "newest" not in metadata:
            return metadata.get("watermark")
        candidate = metadata["newest"] - self._intake.delay // MILLISECOND
        return (
            candidate
            if metadata["watermark"] is None
            else max(candidate, metadata["watermark"])
        )

    def _sum(self, messages: DataFrame) -> DataFrame:
        """Reduce trades to totals and pass rejected messages through, in a single aggregation.

        Each ``trade`` subject to deduplication keeps its own row. Its totals would be redundant, so
        they stay null in shuffles and caches until ``_with_single_trade_totals`` fills them in.
        """
        validated = validate_trade_times(
            decode_messages(messages), self._intake.max_lead
        )
        is_valid = col(REJECT_REASON).isNull()
        needs_dedup = (
            is_valid & col("trade_id").isNotNull() & lit(self._intake.deduplicate)
        )
        group_keys = {
            "window_start": floor_time("event_ts", MINUTE),
            "symbol": col("symbol"),
            "trade": when(
                needs_dedup, struct("trade_id", "trade_time", "price", "quantity")
            ),
            "refused": when(~is_valid, struct(*MESSAGE_SCHEMA, REJECT_REASON)),
        }
        totals = {
            name: when(~needs_dedup, value) for name, value in trade_to_totals().items()
        }
        grouped = validated.withColumns(group_keys | totals).groupBy(
            *group_keys, "written_at"
        )
        return grouped.agg(*merge_totals())

    def _add(
        self, batch: DataFrame, batch_name: str, deliver: BatchWriter, is_live: bool
    ) -> None:
        is_rejected = col("refused").isNotNull()
        actions = [
            lambda: self._count(
                batch.filter(~is_rejected), batch_name, deliver, is_live
            )
        ]
        if self._quarantine:
            copies = inline(array_repeat("refused", col("trade_count").cast("int")))
            rejected = batch.filter(is_rejected).select(copies)
            actions.append(lambda: self._quarantine.append(rejected, batch_name))
        run_concurrently(batch.sparkSession, *actions)

    def _count(
        self,
        aggregates: DataFrame,
        batch_name: str,
        deliver: BatchWriter,
        is_live: bool,
    ) -> None:
        manifest = self.table.manifest()
        metadata = manifest.note
        is_replay = manifest.note.get("delivery") == batch_name
        watermark = (
            self._reached(metadata)
            if is_live and not is_replay
            else metadata.get("watermark")
        )
        if watermark is not None:
            aggregates = _drop_late_aggregates(aggregates, watermark, batch_name)
        periods = self.table.periods_of(aggregates) if manifest.partitions else []
        stored_totals = self.table.read_periods(periods)
        with (
            self._unseen(aggregates, periods, batch_name) as new_aggregates,
            cached(_merge_totals(stored_totals, new_aggregates, is_replay)) as totals,
        ):
            updated_totals = totals.dropna(subset="written_at")
            # This also populates the cache, which the sinks would otherwise do concurrently.
            (max_trade_time,) = updated_totals.agg(F.max("last.trade_time")).first()
            if max_trade_time is None:
                return
            max_trade_time = max(max_trade_time, metadata.get("newest", max_trade_time))
            new_metadata = {
                "delivery": batch_name,
                "newest": max_trade_time,
                "watermark": watermark,
            }
            deliver(updated_totals, batch_name)
            # Write state last, because writing a table invalidates the caches that read from it.
            # A replay repeats both steps.
            writes = [partial(self.table.replace_periods, totals, new_metadata)]
            if self._intake.deduplicate:
                trades = new_aggregates.dropna(subset="trade").withColumn(
                    "delivery", lit(batch_name)
                )
                writes.append(partial(self._seen.append, trades, batch_name))
            run_concurrently(aggregates.sparkSession, *writes)
        if watermark is not None:
            for table in (self.table, self._seen):
                table.forget_before(watermark - watermark % (HOUR // MILLISECOND))

    @contextmanager
    def _unseen(
        self, aggregates: DataFrame, periods: list[datetime], batch_name: str
    ) -> Iterator[DataFrame]:
        """Yield the aggregates, deduplicated against earlier batches if the policy requires it.

        The result is cached only when duplicates are possible.
        """
        with ExitStack() as stack:
            if self._intake.deduplicate and set(periods) & set(
                self._seen.stored_periods()
            ):
                seen_trades = self._seen.read_periods(periods).filter(
                    col("delivery") != batch_name
                )
                deduplicated = aggregates.join(
                    seen_trades, [*CANDLE_KEY, "trade"], "anti"
                )
                with unless_set(aggregates.sparkSession, CACHE_COALESCING_CONF):
                    aggregates = stack.enter_context(cached(deduplicated))
            yield aggregates


def _with_single_trade_totals(aggregates: DataFrame) -> DataFrame:
    """Fill in the null totals of each single-trade row from its ``trade`` struct."""
    totals = {name: coalesce(name, value) for name, value in trade_to_totals().items()}
    return (
        aggregates.select("*", "trade.*")
        .withColumns(totals)
        .select(*aggregates.columns)
    )


def _drop_late_aggregates(
    aggregates: DataFrame, watermark: int, batch_name: str
) -> DataFrame:
    """Drop aggregates for windows closed by the watermark, and log the number of late trades."""
    is_late = unix_millis("window_start") + MINUTE // MILLISECOND <= watermark
    (dropped_count,) = (
        _with_single_trade_totals(aggregates)
        .filter(is_late)
        .agg(F.sum("trade_count"))
        .first()
    )
    if dropped_count:
        log.warning(
            "batch %s dropped %d late trades; a backfill restores them",
            batch_name,
            dropped_count,
        )
    return aggregates.filter(~is_late)


def _merge_totals(
    stored_totals: DataFrame, aggregates: DataFrame, is_replay: bool
) -> DataFrame:
    """Merge ``aggregates`` into ``stored_totals``, without double counting a replayed batch.

    Only the minutes present in ``aggregates`` have a non-null ``written_at``.
    """
    increments = _with_single_trade_totals(aggregates).select(
        *(CANDLE_KEY if is_replay else MINUTE_TOTALS_SCHEMA), "written_at"
    )
    grouped = stored_totals.unionByName(increments, allowMissingColumns=True).groupBy(
        *CANDLE_KEY
    )
    return grouped.agg(*merge_totals(), F.max("written_at").alias("written_at"))
