"""Record schemas, defined as ordered mappings from column name to Spark SQL type."""

from pyspark.sql import DataFrame, SparkSession

Schema = dict[str, str]

# The three time columns are in epoch milliseconds.
TRADE_SCHEMA: Schema = {
    "symbol": "string",
    "trade_id": "bigint",
    "price": "double",
    "quantity": "double",
    "buyer_market_maker": "boolean",
    "trade_time": "bigint",
    "event_time": "bigint",
    "ingestion_time": "bigint",
}

STORED_TRADE_SCHEMA: Schema = {
    "time": "timestamp",
    "symbol": "string",
    "price": "double",
    "quantity": "double",
    "notional_value": "double",
    "buyer_market_maker": "boolean",
    "ingested_at": "timestamp",
}

MESSAGE_SCHEMA: Schema = {
    "msg_offset": "bigint",
    "msg_partition": "int",
    "msg_time": "timestamp",
    "msg_key": "string",
    "msg_value": "string",
}

FRAME_SCHEMA: Schema = {
    "frame_id": "bigint",
    "channel": "string",
    "received_at": "timestamp",
    "payload": "string",
}

CANDLE_SCHEMA: Schema = {
    "window_start": "timestamp",
    "window_end": "timestamp",
    "symbol": "string",
    "open_price": "double",
    "high_price": "double",
    "low_price": "double",
    "close_price": "double",
    "volume": "double",
    "trade_count": "bigint",
    "vwap": "double",
}
CANDLE_KEY = ("window_start", "symbol")
CANDLE_PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")

CANDLE_UPDATE_SCHEMA: Schema = {
    "batch_id": "bigint",
    "written_at": "timestamp",
} | CANDLE_SCHEMA

PUSH_SCHEMA: Schema = {"symbol": "string", "written_at": "timestamp"} | CANDLE_SCHEMA

# written_at is this candle's write time; refreshed_at is the latest write time for its symbol.
SNAPSHOT_SCHEMA: Schema = CANDLE_SCHEMA | {
    "written_at": "timestamp",
    "refreshed_at": "timestamp",
}

# A candle version without its symbol. Fields are ordered so that newer versions compare greater.
CANDLE_VERSION_SCHEMA: Schema = {
    "window_start": "timestamp",
    "written_at": "timestamp",
} | {name: data_type for name, data_type in CANDLE_SCHEMA.items() if name != "symbol"}
_CANDLE_VERSION_TYPE = (
    f"struct<{', '.join(map(': '.join, CANDLE_VERSION_SCHEMA.items()))}>"
)

# A symbol's current candle before and after applying all writes with the same timestamp.
FEED_TRANSITION_SCHEMA: Schema = {
    "symbol": "string",
    "written_at": "timestamp",
    "before": _CANDLE_VERSION_TYPE,
    "current": _CANDLE_VERSION_TYPE,
}

# Candle fields kept in the anomaly detector's state.
VOLUME_VERSION_SCHEMA: Schema = {
    "window_start": "timestamp",
    "symbol": "string",
    "close_price": "double",
    "volume": "double",
    "written_at": "timestamp",
}

# Candle fields required by the streaming indicators.
INDICATOR_INPUT_SCHEMA: Schema = {
    "symbol": "string",
    "window_start": "timestamp",
    "close_price": "double",
    "volume": "double",
    "vwap": "double",
}

# Mergeable partial aggregates of one minute's trades.
_TRADE_SORT_KEY_TYPE = "struct<trade_time: bigint, trade_id: bigint, price: double>"
MINUTE_TOTALS_SCHEMA: Schema = {
    "window_start": "timestamp",
    "symbol": "string",
    "first": _TRADE_SORT_KEY_TYPE,
    "last": _TRADE_SORT_KEY_TYPE,
    "high_price": "double",
    "low_price": "double",
    "trade_count": "bigint",
    "volume": "double",
    "notional_value": "double",
}

ROLLUP_SCHEMA: Schema = {
    "bucket": "timestamp",
    "symbol": "string",
    "open": "double",
    "high": "double",
    "low": "double",
    "close": "double",
    "volume": "double",
    "trades": "bigint",
    "avg_vwap": "double",
}

ANOMALY_SCHEMA: Schema = {
    "detected_at": "timestamp",
    "symbol": "string",
    "anomaly_score": "double",
    "close_price": "double",
    "volume": "double",
}

POLL_SCHEMA: Schema = {
    "poll_id": "bigint",
    "polled_at": "bigint",
    "http_status": "int",
    "response_body": "string",
}

METADATA_SCHEMA: Schema = {
    "symbol": "string",
    "coin_id": "string",
    "name": "string",
    "current_price": "double",
    "market_cap": "double",
    "market_cap_rank": "bigint",
    "total_volume_24h": "double",
    "high_24h": "double",
    "low_24h": "double",
    "price_change_percentage_1h_in_currency": "double",
    "price_change_percentage_24h_in_currency": "double",
    "price_change_percentage_7d_in_currency": "double",
    "circulating_supply": "double",
    "polled_at": "bigint",
}

# created_utc is in epoch seconds, ingested_at in epoch milliseconds.
POST_SCHEMA: Schema = {
    "post_id": "string",
    "subreddit": "string",
    "title": "string",
    "selftext": "string",
    "score": "bigint",
    "upvote_ratio": "double",
    "num_comments": "bigint",
    "url": "string",
    "created_utc": "double",
    "ingested_at": "bigint",
}

TAGGED_POST_SCHEMA: Schema = {
    "post_id": "string",
    "subreddit": "string",
    "title": "string",
    "score": "bigint",
    "upvote_ratio": "double",
    "num_comments": "bigint",
    "symbols": "array<string>",
    "url": "string",
    "created_utc": "bigint",
    "ingested_at": "bigint",
}

POST_LABEL_SCHEMA: Schema = {"post_id": "string", "sentiment": "string"}

REQUEST_SCHEMA: Schema = {
    "request_id": "bigint",
    "requested_at": "timestamp",
    "route": "string",
    "symbol": "string",
    "bar_interval": "string",
    "lookback_hours": "int",
    "min_score": "double",
}

MARKET_SCHEMA: Schema = {
    "symbol": "string",
    "coin_id": "string",
    "supported": "boolean",
    "keywords": "array<string>",
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to the DDL string accepted by Spark's readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from joins and unions."""
    columns = ", ".join(
        f"CAST(NULL AS {data_type}) AS `{name}`" for name, data_type in schema.items()
    )
    return spark.sql(f"SELECT {columns} LIMIT 0")
