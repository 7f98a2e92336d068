"""DuckDB reference queries for ``plans.candles``."""

from tickflow.plans.shared_sql import (
    BAR_AGGREGATES,
    CANDLES,
    MERGED_CANDLES,
    LATEST_UPDATES,
    PRICED_CANDLES,
    TRADE_AGGREGATES,
    TRADES,
    UPDATES,
    finite_or_null,
    build_five_minute_bars_sql,
    build_minute_candles_sql,
)

MINUTE_CANDLES = build_minute_candles_sql(TRADES)

INTERVAL_CANDLES = " UNION ALL ".join(
    f"""
    SELECT '{label}' AS bar_interval, time_bucket(INTERVAL '{width}', ts) AS window_start,
           time_bucket(INTERVAL '{width}', ts) + INTERVAL '{width}' AS window_end, symbol,
           {TRADE_AGGREGATES}
    FROM ({TRADES}) GROUP BY ALL
    """
    for label, width in (
        ("5min", "5 minutes"),
        ("15min", "15 minutes"),
        ("1h", "1 hour"),
        ("1d", "1 day"),
    )
)

FIVE_MINUTE_BARS = build_five_minute_bars_sql(CANDLES)

_VWAP_FILTER = "FILTER (isfinite(vwap) AND isfinite(volume) AND volume > 0)"

LONG_BARS = " UNION ALL ".join(f"""
    SELECT '{label}' AS bar_interval, date_trunc('{unit}', window_start)::TIMESTAMP AS bucket,
           symbol, {BAR_AGGREGATES},
           sum(vwap * volume) {_VWAP_FILTER} / sum(volume) {_VWAP_FILTER} AS vwap
    FROM ({CANDLES}) GROUP BY ALL
    """ for label, unit in (("1h", "hour"), ("1d", "day"), ("1w", "week")))

_IN_REFRESH_RANGE = """
(bucket >= (FROM clock) - INTERVAL 1 HOUR
 AND bucket + INTERVAL 5 MINUTE <= (FROM clock) - INTERVAL 1 MINUTE) IS TRUE
"""

REFRESHED_BARS = f"""
WITH clock AS (SELECT max(written_at) FROM ({UPDATES}))
SELECT *, true AS refreshed FROM ({build_five_minute_bars_sql(MERGED_CANDLES)}) WHERE {_IN_REFRESH_RANGE}
UNION ALL
SELECT *, false FROM ({FIVE_MINUTE_BARS}) WHERE NOT ({_IN_REFRESH_RANGE})
"""

UPSERTED_CANDLES = MERGED_CANDLES

_FINITE_NUMBERS = ", ".join(
    f"{finite_or_null(name)} AS {name}"
    for name in (
        "open_price",
        "high_price",
        "low_price",
        "close_price",
        "volume",
        "vwap",
    )
)

DATABASE_CANDLES = f"SELECT * REPLACE ({_FINITE_NUMBERS}) FROM ({LATEST_UPDATES})"

# Excludes msg_value because its exact serialization is unspecified.
PUBLISHED_CANDLES = (
    f"SELECT symbol AS msg_key, * REPLACE ({_FINITE_NUMBERS}) FROM ({CANDLES})"
)

BACKFILLED_CANDLES = f"""
WITH rebuilt_candles AS ({MINUTE_CANDLES})
SELECT *, true AS rebuilt FROM rebuilt_candles
UNION ALL
SELECT *, false FROM ({CANDLES}) ANTI JOIN rebuilt_candles USING (symbol, window_start)
"""

RETENTION_REPORT = f"""
WITH days AS (
    SELECT 'raw_trades' AS table_name, ts::DATE AS day, 7 AS kept, count(*) AS rows_before
    FROM ({TRADES}) GROUP BY ALL
    UNION ALL
    SELECT 'trade_indicators', window_start::DATE, 30, count(*) FROM ({CANDLES}) GROUP BY ALL),
judged AS (
    SELECT *, ((day + 1 + kept)::TIMESTAMP <= (SELECT epoch_ms(max(ingestion_time)) FROM trades))
              IS TRUE AS dropped
    FROM days)
SELECT table_name, day, rows_before, if(dropped, 0, rows_before) AS rows_after, dropped FROM judged
"""

GAP_FILLED_CANDLES = f"""
WITH neighbours AS (
    SELECT *, lead(window_start) OVER (PARTITION BY symbol ORDER BY window_start) AS next_start
    FROM ({PRICED_CANDLES})),
minutes AS (
    SELECT *, unnest(range(date_trunc('minute', window_start) + INTERVAL 1 MINUTE, next_start,
                           INTERVAL 1 MINUTE)) AS minute
    FROM neighbours WHERE next_start <= window_start + INTERVAL 60 MINUTE)
SELECT symbol, window_start, close_price, volume, false AS filled FROM neighbours
UNION ALL
SELECT symbol, minute, close_price, 0, true FROM minutes
"""
