"""Table definitions for a deployment: paths, schemas, time columns and keys."""

from datetime import timedelta

from pyspark.sql import SparkSession

from tickflow import schemas
from tickflow.functions.clock import DAY, HOUR
from tickflow.schemas import CANDLE_SCHEMA, CANDLE_KEY, Schema
from tickflow.storage.tables import (
    AppendTable,
    KeyedTable,
    ReplaceableTable,
    Table,
    TimePartitionedLog,
)

_SYMBOL_FIELD = {"symbol": "string"}
_WINDOW_FIELDS = {"window_start": "timestamp", "window_end": "timestamp"}
_TURNOVER_FIELDS = {
    "trade_count": "bigint",
    "volume": "double",
    "notional_value": "double",
}
_SPAN_FIELDS = _SYMBOL_FIELD | {"first_at": "timestamp", "last_at": "timestamp"}
_MENTION_FIELDS = {"post_id": "string", "post_minute": "timestamp"} | _SYMBOL_FIELD
_MENTION_KEY = ("post_minute", "symbol", "post_id")
_REJECT_REASON_FIELD = {"reject_reason": "string"}

_CLEAN_TRADE_SCHEMA = schemas.TRADE_SCHEMA | {"copies": "bigint"}
_MINUTE_TURNOVER_SCHEMA = {"minute": "timestamp"} | _SYMBOL_FIELD | _TURNOVER_FIELDS
_STORED_ANOMALY_SCHEMA = schemas.ANOMALY_SCHEMA | {"withdrawn": "boolean"}
_ALERT_SCHEMA = _SYMBOL_FIELD | {
    "detected_at": "timestamp",
    "anomaly_score": "double",
    "held_back": "bigint",
}
_REVISABLE_ALERT_SCHEMA = _SYMBOL_FIELD | {
    "detected_at": "timestamp",
    "volume": "double",
    "anomaly_score": "double",
    "held_back": "bigint",
    "withdrawn": "boolean",
}
_SCORED_POST_SCHEMA = {
    "post_id": "string",
    "hour_start": "timestamp",
    "ingested_at": "bigint",
    "symbols": "array<string>",
    "predicted": "string",
}
_SENTIMENT_SCHEMA = _SYMBOL_FIELD | {
    "hour_start": "timestamp",
    "posts": "bigint",
    "net_sentiment": "double",
}
_INDICATORS_SCHEMA = schemas.INDICATOR_INPUT_SCHEMA | {
    "rsi": "double",
    "zscore": "double",
}
_SLIDING_VWAP_SCHEMA = (
    _WINDOW_FIELDS
    | _SYMBOL_FIELD
    | {"trade_count": "bigint", "volume": "double", "vwap": "double"}
)
_MENTION_COUNT_SCHEMA = _SYMBOL_FIELD | _WINDOW_FIELDS | {"posts": "bigint"}
_OUTAGE_SCHEMA = _SYMBOL_FIELD | {
    "stale_from": "timestamp",
    "stale_until": "timestamp",
    "stale_seconds": "double",
}
_LAG_SCHEMA = {
    "msg_partition": "int",
    "window_start": "timestamp",
    "percent": "int",
    "messages": "bigint",
    "lag_ms": "bigint",
}
_METADATA_VERSION_SCHEMA = _SYMBOL_FIELD | {
    "valid_from": "timestamp",
    "valid_to": "timestamp",
    "name": "string",
    "market_cap_rank": "bigint",
    "polls": "bigint",
}
_SKETCH_SCHEMA = _SYMBOL_FIELD | {
    "day_start": "timestamp",
    "row_count": "bigint",
    "sketch": "binary",
}
_BASELINE_SCHEMA = _SYMBOL_FIELD | {
    "hour_of_day": "int",
    "candles": "bigint",
    "median_volume": "double",
    "mad_volume": "double",
    "alert_volume": "double",
}
_REJECTED_POLL_SCHEMA = {
    "poll_id": "bigint",
    "polled_at": "bigint",
    "http_status": "int",
    "text": "string",
}
_QUALITY_CHECK_SCHEMA = {
    "table_name": "string",
    "check_name": "string",
    "checked_rows": "bigint",
    "failed_rows": "bigint",
    "passed": "boolean",
}


class Store:
    """Catalog of all tables under a root directory. Each table is created on its first write.

    ``period`` is the partition granularity and must not change for a given root. An upsert rewrites
    every partition it touches, so use hourly partitions for streams that write every few seconds.
    Daily partitions produce fewer, larger files when backfilling weeks of history.
    """

    def __init__(self, spark: SparkSession, root: str, period: timedelta = HOUR):
        self.spark = spark
        self.root = root.rstrip("/")
        self.period = period

        self.raw_trades = self._appended(
            "raw_trades", schemas.STORED_TRADE_SCHEMA, "time"
        )
        self.clean_trades = self._keyed(
            "clean_trades", _CLEAN_TRADE_SCHEMA, "trade_time", "symbol"
        )
        self.trade_sketches = self._keyed(
            "trade_sketches", _SKETCH_SCHEMA, "day_start", "symbol"
        )
        self.bursts = self._keyed(
            "bursts", _SPAN_FIELDS | _TURNOVER_FIELDS, "first_at", "symbol"
        )
        self.turnover = self._keyed(
            "turnover", _MINUTE_TURNOVER_SCHEMA, "minute", "symbol"
        )

        self.candles = self._keyed("trade_indicators", CANDLE_SCHEMA, *CANDLE_KEY)
        self.rollup = self._keyed(
            "ohlcv_5min", schemas.ROLLUP_SCHEMA, "bucket", "symbol"
        )
        self.closed_rollup = self._appended(
            "closed_5min", schemas.ROLLUP_SCHEMA, "bucket"
        )
        self.sliding_vwap = self._keyed(
            "sliding_vwap", _SLIDING_VWAP_SCHEMA, *CANDLE_KEY
        )
        self.indicators = self._keyed(
            "live_indicators", _INDICATORS_SCHEMA, *CANDLE_KEY
        )
        self.indicator_history = self._replaced(
            "indicator_history", schemas.INDICATOR_INPUT_SCHEMA
        )
        self.snapshot = self._replaced("snapshot", schemas.SNAPSHOT_SCHEMA)
        self.feed_snapshot = self._replaced("feed_snapshot", schemas.SNAPSHOT_SCHEMA)
        self.feed_timeline = self._keyed(
            "feed_timeline", schemas.FEED_TRANSITION_SCHEMA, "written_at", "symbol"
        )

        self.anomalies = self._keyed(
            "anomalies", _STORED_ANOMALY_SCHEMA, "detected_at", "symbol"
        )
        self.volume_history = self._keyed(
            "volume_history", schemas.VOLUME_VERSION_SCHEMA, *CANDLE_KEY
        )
        self.alerts = self._keyed(
            "alert_outbox", _ALERT_SCHEMA, "detected_at", "symbol"
        )
        self.standing_alerts = self._keyed(
            "alerts", _REVISABLE_ALERT_SCHEMA, "detected_at", "symbol"
        )
        self.baselines = self._replaced("volume_baselines", _BASELINE_SCHEMA)

        self.metadata = self._appended(
            "market_metadata", schemas.METADATA_SCHEMA, "polled_at"
        )
        self.metadata_history = self._replaced(
            "metadata_history", _METADATA_VERSION_SCHEMA
        )

        self.mentions = self._keyed("mentions", _MENTION_FIELDS, *_MENTION_KEY)
        self.mention_counts = self._keyed(
            "mention_counts", _MENTION_COUNT_SCHEMA, *CANDLE_KEY
        )
        self.watched_mentions = self._keyed(
            "watched_mentions", _MENTION_FIELDS, *_MENTION_KEY
        )
        self.post_reactions = self._keyed(
            "post_reactions", _MENTION_FIELDS | _TURNOVER_FIELDS, *_MENTION_KEY
        )
        self.post_sentiments = self._keyed(
            "post_sentiments", _SCORED_POST_SCHEMA, "hour_start", "post_id"
        )
        self.hourly_sentiment = self._keyed(
            "hourly_sentiment", _SENTIMENT_SCHEMA, "hour_start", "symbol"
        )

        self.topic_lag = self._keyed(
            "topic_lag", _LAG_SCHEMA, "window_start", "msg_partition", "percent"
        )
        self.live_spans = self._keyed("live_spans", _SPAN_FIELDS, "first_at", "symbol")
        self.last_writes = self._replaced(
            "last_writes", _SYMBOL_FIELD | {"last_at": "timestamp"}
        )
        self.silent_symbols = self._replaced("silent_symbols", _OUTAGE_SCHEMA)
        self.quality_report = self._replaced("quality_report", _QUALITY_CHECK_SCHEMA)

        # Quarantine tables for each job's rejected input.
        self.bad_frames = self._quarantine("frames", schemas.FRAME_SCHEMA)
        self.bad_polls = self._quarantine("polls", _REJECTED_POLL_SCHEMA)
        self.bad_messages = self._quarantine("candle_messages", schemas.MESSAGE_SCHEMA)
        self.unarchived_messages = self._quarantine(
            "archive_messages", schemas.MESSAGE_SCHEMA
        )
        self.bad_trades = self._quarantine("trades", schemas.TRADE_SCHEMA)
        self.bad_updates = self._quarantine(
            "candle_updates", schemas.CANDLE_UPDATE_SCHEMA
        )

    def tables(self) -> list[Table]:
        """Return all tables, including those that have not been written yet."""
        return [member for member in vars(self).values() if isinstance(member, Table)]

    def _quarantine(self, name: str, schema: Schema) -> AppendTable:
        return AppendTable(
            self.spark, f"{self.root}/quarantined_{name}", schema | _REJECT_REASON_FIELD
        )

    def _keyed(
        self, name: str, schema: Schema, time_col: str, *other_keys: str
    ) -> KeyedTable:
        key_cols = (*other_keys, time_col)
        return KeyedTable(
            self.spark, f"{self.root}/{name}", schema, time_col, self.period, key_cols
        )

    def _appended(self, name: str, schema: Schema, time_col: str) -> TimePartitionedLog:
        # Appends never rewrite existing data, so finer partitions would not benefit these tables.
        return TimePartitionedLog(
            self.spark, f"{self.root}/{name}", schema, time_col, DAY
        )

    def _replaced(self, name: str, schema: Schema) -> ReplaceableTable:
        return ReplaceableTable(self.spark, f"{self.root}/{name}", schema)
