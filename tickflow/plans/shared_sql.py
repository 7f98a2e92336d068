"""Shared DuckDB SQL fragments. Timestamps are returned as timezone-naive UTC.

These reference queries favour clarity, using whole-series windows, inequality joins and recursion,
so that they stay independent of the Spark implementations that are tested against them.
"""


def to_utc(column: str) -> str:
    """Convert a stored timestamp to UTC, regardless of the connection's time zone."""
    return f"make_timestamp(epoch_us({column}))"


def time_bucket(width: str, timestamp: str) -> str:
    """Floor a timestamp to the start of its time bucket."""
    return f"time_bucket(INTERVAL '{width}', {timestamp})"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"(CASE WHEN isfinite({value}) THEN {value} END)"


def json_field(document: str, name: str, sql_type: str) -> str:
    """Extract a top-level JSON field as ``sql_type``, or null if its JSON type is incompatible."""
    compatible_json_types = {
        "VARCHAR": "'VARCHAR'",
        "BOOLEAN": "'BOOLEAN'",
        "BIGINT": "'BIGINT', 'UBIGINT'",
        "DOUBLE": "'BIGINT', 'UBIGINT', 'DOUBLE'",
    }
    return (
        f"CASE WHEN json_type({document}, '$.{name}') IN ({compatible_json_types[sql_type]}) "
        f"THEN try_cast(json_extract_string({document}, '$.{name}') AS {sql_type}) END"
    )


def json_document(text: str, json_type: str) -> str:
    """Select the text if it is valid JSON of the given type, otherwise null."""
    return f"CASE WHEN json_valid({text}) THEN if(json_type({text}) = '{json_type}', {text}, NULL) END"


def build_valid_trades_sql(source: str) -> str:
    """Select the valid trades of a table, adding their timestamp ``ts`` and ``minute`` bucket."""
    return f"""
    SELECT *, epoch_ms(trade_time) AS ts, {time_bucket("1 minute", "epoch_ms(trade_time)")} AS minute
    FROM {source}
    WHERE symbol IS NOT NULL AND trade_time IS NOT NULL
      AND isfinite(price) AND price > 0 AND isfinite(quantity) AND quantity >= 0
    """


def build_prior_max_event_time_sql(trades: str, batch_col: str) -> str:
    """For each batch of trades, select the maximum event time of all prior batches as ``newest``."""
    return f"""
    SELECT {batch_col}, max(max(ts)) OVER (
        ORDER BY {batch_col} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
    FROM {trades} GROUP BY {batch_col}
    """


TRADE_REJECT_REASON = """
    CASE WHEN symbol IS NULL OR price IS NULL OR quantity IS NULL OR trade_time IS NULL
              THEN 'missing_field'
         WHEN NOT (isfinite(price) AND price > 0) THEN 'bad_price'
         WHEN NOT (isfinite(quantity) AND quantity >= 0) THEN 'bad_quantity' END
"""

TRADE_AGGREGATES = """
    first(price ORDER BY trade_time, trade_id NULLS FIRST, price) AS open_price,
    max(price) AS high_price,
    min(price) AS low_price,
    last(price ORDER BY trade_time, trade_id NULLS FIRST, price) AS close_price,
    sum(quantity) AS volume,
    count(*) AS trade_count,
    sum(price * quantity) / nullif(sum(quantity), 0) AS vwap
"""

BAR_AGGREGATES = f"""
    first(open_price ORDER BY window_start) AS open,
    max({finite_or_null("high_price")}) AS high,
    min({finite_or_null("low_price")}) AS low,
    last(close_price ORDER BY window_start) AS close,
    sum({finite_or_null("volume")}) AS volume,
    sum(trade_count)::BIGINT AS trades,
    avg({finite_or_null("vwap")}) AS avg_vwap
"""


def build_minute_candles_sql(trades: str) -> str:
    """Aggregate valid trades into one-minute candles."""
    return f"""
    SELECT minute AS window_start, minute + INTERVAL 1 MINUTE AS window_end, symbol,
           {TRADE_AGGREGATES}
    FROM ({trades}) GROUP BY minute, symbol
    """


def build_five_minute_bars_sql(candles: str) -> str:
    """Roll candles up into five-minute bars."""
    return f"""
    SELECT {time_bucket("5 minutes", "window_start")} AS bucket, symbol, {BAR_AGGREGATES}
    FROM ({candles}) GROUP BY ALL
    """


def build_volume_zscores_sql(candles: str) -> str:
    """Add each candle's volume ``zscore`` and the statistics of its preceding thirty minutes."""
    return f"""
    SELECT *, (volume - mean_volume) / nullif(sd_volume, 0) AS zscore
    FROM (
        SELECT *, count(*) OVER history AS history_count, avg(volume) OVER history AS mean_volume,
               CASE WHEN count(*) OVER history < 2 THEN NULL
                    WHEN min(volume) OVER history = max(volume) OVER history THEN 0
                    ELSE stddev_samp(volume) OVER history END AS sd_volume
        FROM ({candles}) WHERE isfinite(volume)
        WINDOW history AS (PARTITION BY symbol ORDER BY epoch_us(window_start)
                           RANGE BETWEEN 1800000000 PRECEDING AND 1 PRECEDING))
    """


def anomalies(candles: str) -> str:
    """Select volume anomalies: candles with a z-score above 3."""
    return f"""
    SELECT window_start + INTERVAL 1 MINUTE AS detected_at, symbol, zscore AS anomaly_score,
           close_price, volume
    FROM ({build_volume_zscores_sql(candles)}) WHERE zscore > 3
    """


def alerts(anomalies_sql: str) -> str:
    """Select the anomalies that occur at least thirty minutes after their symbol's previous alert."""
    return f"""
    WITH RECURSIVE found AS MATERIALIZED ({anomalies_sql}),
    alerts(symbol, raised_at) AS (
        SELECT symbol, min(detected_at) FROM found GROUP BY symbol
        UNION ALL
        SELECT symbol, min(detected_at) FROM alerts JOIN found USING (symbol)
        WHERE detected_at >= raised_at + INTERVAL 30 MINUTE GROUP BY symbol)
    SELECT symbol, raised_at AS detected_at,
           arg_min(anomaly_score, found.detected_at) AS anomaly_score, count(*) - 1 AS held_back
    FROM alerts JOIN found USING (symbol)
    WHERE found.detected_at >= raised_at AND found.detected_at < raised_at + INTERVAL 30 MINUTE
    GROUP BY symbol, raised_at
    """


def build_simple_rsi_sql(closes: str) -> str:
    """Add the 14-period ``rsi`` to close prices."""
    return f"""
    SELECT * EXCLUDE (change), CASE WHEN count(change) OVER recent = 14 THEN coalesce(
               100 * sum(greatest(change, 0)) OVER recent / nullif(sum(abs(change)) OVER recent, 0),
               50) END AS rsi
    FROM (SELECT *, close_price - lag(close_price) OVER (PARTITION BY symbol ORDER BY window_start)
                    AS change
          FROM ({closes}))
    WINDOW recent AS (PARTITION BY symbol ORDER BY window_start ROWS 13 PRECEDING)
    """


CANDLES = f"""
SELECT * REPLACE ({to_utc("window_start")} AS window_start, {to_utc("window_end")} AS window_end)
FROM trade_indicators
"""

UPDATES = f"""
SELECT * REPLACE ({to_utc("window_start")} AS window_start, {to_utc("window_end")} AS window_end,
                  {to_utc("written_at")} AS written_at)
FROM candle_updates
"""

LATEST_UPDATES = f"""
SELECT * EXCLUDE (batch_id, written_at) FROM ({UPDATES}) WHERE symbol IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, window_start ORDER BY written_at DESC) = 1
"""

MERGED_CANDLES = f"""
SELECT * FROM ({LATEST_UPDATES})
UNION ALL
SELECT * FROM ({CANDLES}) ANTI JOIN ({LATEST_UPDATES}) USING (symbol, window_start)
"""

PRICED_CANDLES = (
    f"SELECT * FROM ({CANDLES}) WHERE isfinite(close_price) AND close_price > 0"
)
CLOSES = f"SELECT symbol, window_start, close_price FROM ({PRICED_CANDLES})"
ANOMALIES = anomalies(CANDLES)
TRADES = build_valid_trades_sql("trades")

DECODED_MESSAGES = f"""
SELECT msg_partition, msg_offset, epoch_us(msg_time) AS arrival, document IS NULL AS unreadable,
       {json_field("document", "symbol", "VARCHAR")} AS symbol,
       {json_field("document", "trade_id", "BIGINT")} AS trade_id,
       {json_field("document", "price", "DOUBLE")} AS price,
       {json_field("document", "quantity", "DOUBLE")} AS quantity,
       {json_field("document", "buyer_market_maker", "BOOLEAN")} AS buyer_market_maker,
       {json_field("document", "trade_time", "BIGINT")} AS trade_time,
       {json_field("document", "event_time", "BIGINT")} AS event_time,
       {json_field("document", "ingestion_time", "BIGINT")} AS ingestion_time
FROM (SELECT *, {json_document("msg_value", "OBJECT")} AS document FROM trade_messages)
"""
STREAMED_TRADES = build_valid_trades_sql(f"({DECODED_MESSAGES})")

POST_VERSIONS = """
SELECT *, lower(title || ' ' || coalesce(selftext, '')) AS text,
       make_timestamp(floor(created_utc * 1000000)::BIGINT) AS created_at
FROM social_posts
"""

KEYWORDS = """
SELECT DISTINCT symbol, keyword FROM (SELECT symbol, unnest(keywords) AS keyword FROM markets)
WHERE keyword <> ''
"""

LATEST_POSTS = f"""
SELECT * FROM ({POST_VERSIONS})
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY ingested_at DESC) = 1
"""


def mentions(posts: str) -> str:
    """Select one row per distinct post row and mentioned symbol."""
    return f"""
    SELECT DISTINCT post.* EXCLUDE (text, selftext), symbol
    FROM ({posts}) post JOIN ({KEYWORDS}) ON contains(text, keyword)
    """


MENTIONS = mentions(LATEST_POSTS)
