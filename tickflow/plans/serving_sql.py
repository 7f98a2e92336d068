"""DuckDB SQL equivalents of the queries in ``plans.serving``."""

from tickflow.plans.shared_sql import (
    ANOMALIES,
    BAR_AGGREGATES,
    CANDLES,
    MENTIONS,
    UPDATES,
    finite_or_null,
    build_five_minute_bars_sql,
    to_utc,
)

_CANDLE_COLUMNS = (
    "window_start, window_end, open_price, high_price, low_price, close_price, volume, "
    "trade_count, vwap"
)
_LAST_WRITE_TIME = f"(SELECT max(written_at) FROM ({UPDATES}))"
_NOW = f"(SELECT max(window_end) FROM ({CANDLES}))"


def _build_requests_sql(route: str) -> str:
    return f"""
    SELECT * REPLACE (upper(symbol) AS symbol, {to_utc("requested_at")} AS requested_at)
    FROM api_requests WHERE route = '{route}'
    """


def _in_last_hours(time_col: str, hours: str = "1", now: str = _NOW) -> str:
    return f"epoch_us({now}) - epoch_us({time_col}) BETWEEN 1 AND {hours}::BIGINT * 3600000000"


def _build_round_sql(value: str, digits: int) -> str:
    return f"round({finite_or_null(value)}::VARCHAR::DECIMAL(38, 18), {digits})::VARCHAR::DOUBLE"


SNAPSHOT = f"""
SELECT symbol, {_CANDLE_COLUMNS}, max(written_at) OVER (PARTITION BY symbol) AS refreshed_at,
       refreshed_at > {_LAST_WRITE_TIME} - INTERVAL 120 SECOND AS live
FROM ({UPDATES}) WHERE symbol IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY window_start DESC, written_at DESC) = 1
"""

FEED_PUSHES = f"""
WITH writes AS (SELECT DISTINCT symbol, written_at AS moment FROM ({UPDATES})),
current_candles AS (
    SELECT symbol, moment, {_CANDLE_COLUMNS}
    FROM writes JOIN ({UPDATES}) USING (symbol) WHERE written_at <= moment
    QUALIFY row_number() OVER (
        PARTITION BY symbol, moment ORDER BY window_start DESC, written_at DESC) = 1)
SELECT symbol, moment AS written_at, {_CANDLE_COLUMNS} FROM current_candles
QUALIFY row({_CANDLE_COLUMNS})
        IS DISTINCT FROM lag(row({_CANDLE_COLUMNS})) OVER (PARTITION BY symbol ORDER BY moment)
"""

STALE_PERIODS = f"""
WITH periods AS (
    SELECT symbol, written_at + INTERVAL 120 SECOND AS stale_from,
           lead(written_at) OVER (PARTITION BY symbol ORDER BY written_at) AS stale_until
    FROM (SELECT DISTINCT symbol, written_at FROM ({UPDATES}) WHERE symbol IS NOT NULL))
SELECT *, (epoch_us(coalesce(stale_until, {_LAST_WRITE_TIME})) - epoch_us(stale_from)) / 1e6
          AS stale_seconds
FROM periods
WHERE stale_until > stale_from OR (stale_until IS NULL AND stale_from <= {_LAST_WRITE_TIME})
"""

LOOKUP_RESPONSES = f"""
WITH asked AS (
    SELECT request_id, symbol, requested_at, supported IS TRUE AS allowed
    FROM ({_build_requests_sql("indicators")}) LEFT JOIN markets USING (symbol)),
served AS (
    SELECT request_id, {_CANDLE_COLUMNS}
    FROM asked JOIN ({UPDATES}) USING (symbol) WHERE allowed AND written_at <= requested_at
    QUALIFY max(written_at) OVER (PARTITION BY request_id) > requested_at - INTERVAL 120 SECOND
        AND row_number() OVER (
            PARTITION BY request_id ORDER BY window_start DESC, written_at DESC) = 1)
SELECT request_id, symbol,
       CASE WHEN NOT allowed THEN 'unsupported' WHEN window_start IS NULL THEN 'no_data'
            ELSE 'ok' END AS status,
       {_CANDLE_COLUMNS}
FROM asked LEFT JOIN served USING (request_id)
"""

LIVE_SYMBOLS = f"""
SELECT symbol, max(written_at) AS refreshed_at FROM ({UPDATES}) JOIN markets USING (symbol)
WHERE supported GROUP BY symbol HAVING refreshed_at > {_LAST_WRITE_TIME} - INTERVAL 120 SECOND
"""

CHART_RESPONSES = f"""
WITH widths(name, minutes) AS (
    VALUES ('1min', 1), ('5min', 5), ('15min', 15), ('1h', 60), ('1d', 1440)),
matched AS (
    SELECT *, time_bucket(to_minutes(minutes), window_start) AS bucket
    FROM ({_build_requests_sql("ohlcv")}) JOIN widths ON name = coalesce(bar_interval, '5min')
    JOIN ({CANDLES}) USING (symbol)
    WHERE {_in_last_hours("bucket", "coalesce(lookback_hours, 6)", "requested_at")})
SELECT * EXCLUDE (trades, avg_vwap)
FROM (SELECT request_id, bucket, symbol, {BAR_AGGREGATES} FROM matched GROUP BY ALL)
"""

ANOMALY_RESPONSES = f"""
SELECT request_id, detected_at, symbol, anomaly_score, close_price, volume
FROM ({_build_requests_sql("anomalies")}) JOIN ({ANOMALIES}) USING (symbol)
WHERE anomaly_score >= coalesce(min_score, 3.5)
  AND {_in_last_hours("detected_at", "coalesce(lookback_hours, 24)", "requested_at")}
"""

PRICE_PANEL = f"""
SELECT symbol, bucket AS time, open, high, low, close, volume,
       CASE WHEN isfinite(open) AND isfinite(close) THEN if(close >= open, 'up', 'down') END
       AS direction
FROM ({build_five_minute_bars_sql(CANDLES)}) WHERE {_in_last_hours("bucket")}
"""

VWAP_PANEL = f"""
SELECT symbol, window_start AS time, vwap FROM ({CANDLES}) WHERE {_in_last_hours("window_start")}
"""

ANOMALY_PANEL = f"""
SELECT detected_at AS time, symbol, {_build_round_sql("anomaly_score", 2)} AS score,
       {_build_round_sql("close_price", 2)} AS price, {_build_round_sql("volume", 4)} AS volume
FROM ({ANOMALIES}) WHERE detected_at >= {_NOW} - INTERVAL 1 HOUR
ORDER BY detected_at DESC, symbol LIMIT 50
"""

OVERVIEW_PANEL = f"""
WITH trading AS (
    SELECT symbol, last(close_price ORDER BY window_start) AS close_price,
           sum(volume) FILTER (isfinite(volume) AND {_in_last_hours("window_start")}) AS volume
    FROM ({CANDLES}) GROUP BY symbol),
vendor AS (
    SELECT * FROM market_metadata WHERE epoch_ms(polled_at) <= {_NOW}
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY polled_at DESC) = 1),
attention AS (
    SELECT symbol, count(*) AS posts FROM ({MENTIONS})
    WHERE {_in_last_hours("created_at", "24")} GROUP BY symbol)
SELECT symbol, close_price, coalesce(volume, 0) AS volume_1h, market_cap_rank,
       price_change_percentage_24h_in_currency AS price_change_pct_24h,
       coalesce(posts, 0) AS posts_24h
FROM markets LEFT JOIN trading USING (symbol) LEFT JOIN vendor USING (symbol)
LEFT JOIN attention USING (symbol)
WHERE supported
"""

HOURLY_AVAILABILITY = f"""
SELECT answer.symbol, time_bucket(INTERVAL 1 HOUR, requested_at) AS hour_start, count(*) AS lookups,
       count(*) FILTER (status = 'ok') AS served, served / lookups AS availability
FROM ({LOOKUP_RESPONSES}) answer JOIN ({_build_requests_sql("indicators")}) USING (request_id)
WHERE status <> 'unsupported' GROUP BY 1, 2
"""

PANELS_AFTER_DELIVERIES = f"""
WITH deliveries AS (
    SELECT delivery::INTEGER AS delivery, moments[ceil(delivery * len(moments) / 3)::BIGINT] AS now
    FROM (SELECT list_sort(list(DISTINCT written_at)) AS moments FROM ({UPDATES})),
         range(1, 4) numbers(delivery)),
versions AS (
    SELECT * FROM ({UPDATES}) WHERE symbol IS NOT NULL
    UNION ALL BY NAME SELECT *, '-infinity'::TIMESTAMP AS written_at FROM ({CANDLES})),
states AS (
    SELECT * FROM deliveries JOIN versions ON written_at <= now
    QUALIFY written_at = max(written_at) OVER (PARTITION BY delivery, symbol, window_start)),
shown AS (
    SELECT delivery, now, symbol, 'price' AS panel,
           time_bucket(INTERVAL 5 MINUTE, window_start) AS time, {BAR_AGGREGATES}
    FROM states GROUP BY ALL
    UNION ALL BY NAME
    SELECT delivery, now, symbol, 'vwap' AS panel, window_start AS time, vwap FROM states)
SELECT delivery, symbol, panel, time,
       row_number() OVER (PARTITION BY delivery, symbol, panel ORDER BY time)::INTEGER AS position,
       open, high, low, close, volume, vwap
FROM shown WHERE time >= now - INTERVAL 1 HOUR AND time < now
"""
