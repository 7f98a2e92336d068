"""DuckDB reference queries for ``plans.ingestion``."""

from tickflow.plans.shared_sql import (
    DECODED_MESSAGES,
    KEYWORDS,
    POST_VERSIONS,
    STREAMED_TRADES,
    TRADE_REJECT_REASON,
    TRADES,
    json_document,
    json_field,
)

_DECIMAL_PATTERN = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"

VALIDATED_FRAMES = f"""
SELECT {json_field("frame", "s", "VARCHAR")} AS symbol,
       {json_field("frame", "t", "BIGINT")} AS trade_id,
       try_cast(frame ->> '$.p' AS DOUBLE) AS price,
       try_cast(frame ->> '$.q' AS DOUBLE) AS quantity,
       {json_field("frame", "m", "BOOLEAN")} AS buyer_market_maker,
       {json_field("frame", "T", "BIGINT")} AS trade_time,
       {json_field("frame", "E", "BIGINT")} AS event_time,
       epoch_us(received_at) // 1000 AS ingestion_time,
       CASE WHEN frame IS NULL THEN 'unreadable'
            WHEN NOT list_has_all(json_keys(frame), ['s', 't', 'p', 'q', 'm', 'T', 'E'])
                 THEN 'missing_field'
            WHEN (regexp_full_match(frame ->> '$.p', {_DECIMAL_PATTERN}) AND isfinite(price)
                  AND regexp_full_match(frame ->> '$.q', {_DECIMAL_PATTERN}) AND isfinite(quantity))
                 IS NOT TRUE THEN 'not_a_number' END AS reject_reason
FROM (SELECT received_at, {json_document("payload", "OBJECT")} AS frame FROM exchange_frames)
WHERE frame IS NULL OR (frame ->> '$.e') = 'trade'
"""

PUBLISHED_TRADES = f"""
SELECT symbol AS msg_key, * EXCLUDE (reject_reason) FROM ({VALIDATED_FRAMES})
WHERE reject_reason IS NULL
"""

_PRICE_CHANGE_COLUMNS = ", ".join(
    f"{json_field('entry', name, 'DOUBLE')} AS {name}"
    for name in (
        f"price_change_percentage_{period}_in_currency"
        for period in ("1h", "24h", "7d")
    )
)

STORED_METADATA = f"""
WITH entries AS (
    SELECT polled_at,
           unnest(json_extract({json_document("response_body", "ARRAY")}, '$[*]')) AS entry
    FROM market_polls WHERE http_status < 400)
SELECT symbol, coin_id,
       {json_field("entry", "name", "VARCHAR")} AS name,
       {json_field("entry", "current_price", "DOUBLE")} AS current_price,
       {json_field("entry", "market_cap", "DOUBLE")} AS market_cap,
       {json_field("entry", "market_cap_rank", "BIGINT")} AS market_cap_rank,
       {json_field("entry", "total_volume", "DOUBLE")} AS total_volume_24h,
       {json_field("entry", "high_24h", "DOUBLE")} AS high_24h,
       {json_field("entry", "low_24h", "DOUBLE")} AS low_24h,
       {_PRICE_CHANGE_COLUMNS},
       {json_field("entry", "circulating_supply", "DOUBLE")} AS circulating_supply,
       polled_at
FROM entries JOIN markets ON coin_id = {json_field("entry", "id", "VARCHAR")}
WHERE list_has_all(json_keys(entry), ['name', 'current_price', 'market_cap', 'market_cap_rank',
                                      'total_volume', 'high_24h', 'low_24h', 'circulating_supply'])
"""

PUBLISHED_POSTS = f"""
WITH tags AS (
    SELECT text, list(DISTINCT symbol ORDER BY symbol) AS matched
    FROM ({POST_VERSIONS}) JOIN ({KEYWORDS}) ON contains(text, keyword) GROUP BY text)
SELECT unnest(matched) AS msg_key, post_id, subreddit, title, score, upvote_ratio, num_comments,
       array_to_string(matched, ',') AS symbols, url, trunc(created_utc)::BIGINT AS created_utc,
       ingested_at
FROM ({POST_VERSIONS}) JOIN tags USING (text)
"""

DECODED_TRADES = f"""
SELECT * EXCLUDE (arrival, unreadable), epoch_ms(trade_time) AS event_ts,
       if(unreadable, 'unreadable', {TRADE_REJECT_REASON}) AS reject_reason
FROM ({DECODED_MESSAGES})
"""

# Excludes ingested_at because it is set at write time.
_STORED_TRADE_SELECT = """
SELECT ts AS time, symbol, price, quantity, price * quantity AS notional_value, buyer_market_maker
"""
STORED_TRADES = f"{_STORED_TRADE_SELECT} FROM ({STREAMED_TRADES})"
COMPACTED_TRADES = f"{_STORED_TRADE_SELECT} FROM ({TRADES})"

DEDUPLICATED_TRADES = f"""
SELECT * EXCLUDE (ts, minute),
       if(trade_id IS NULL, 1, count(*) OVER (PARTITION BY symbol, trade_id)) AS copies
FROM ({TRADES})
QUALIFY trade_id IS NULL OR row_number() OVER (
    PARTITION BY symbol, trade_id
    ORDER BY ingestion_time, trade_time, price, quantity, event_time NULLS FIRST,
             buyer_market_maker NULLS FIRST) = 1
"""
