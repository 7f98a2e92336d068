"""DuckDB SQL equivalents of the queries in ``plans.live``."""

from tickflow.plans.ingestion_sql import PUBLISHED_TRADES
from tickflow.plans.shared_sql import (
    DECODED_MESSAGES,
    STREAMED_TRADES,
    alerts,
    time_bucket,
    build_five_minute_bars_sql,
    build_minute_candles_sql,
    build_prior_max_event_time_sql,
    build_simple_rsi_sql,
    build_valid_trades_sql,
    build_volume_zscores_sql,
)

STREAMED_CANDLES = build_minute_candles_sql(STREAMED_TRADES)


def _build_batched_candles_sql(num_batches: int) -> str:
    """Build candle SQL that drops trades in windows closed by an earlier batch's watermark."""
    return build_minute_candles_sql(f"""
    WITH span AS (
        SELECT min(epoch_us(msg_time)) AS earliest, max(epoch_us(msg_time)) - earliest AS length
        FROM trade_messages),
    numbered AS (
        SELECT *, len([n FOR n IN range(1, {num_batches}) IF arrival > earliest + length * n // {num_batches}])
                  AS instalment
        FROM ({STREAMED_TRADES}) JOIN span ON arrival >= earliest),
    progress AS ({build_prior_max_event_time_sql("numbered", "instalment")})
    SELECT * FROM numbered JOIN progress USING (instalment)
    WHERE (minute + INTERVAL 1 MINUTE <= newest - INTERVAL 10 SECOND) IS NOT TRUE
    """)


RESTARTED_CANDLES = _build_batched_candles_sql(2)
LIVE_CANDLES = _build_batched_candles_sql(3)

BARS_FROM_FRAMES = build_five_minute_bars_sql(
    build_minute_candles_sql(build_valid_trades_sql(f"({PUBLISHED_TRADES})"))
)

DEDUPLICATED_TRADE_CANDLES = build_minute_candles_sql(f"""
SELECT * FROM ({STREAMED_TRADES})
QUALIFY trade_id IS NULL
     OR row_number() OVER (PARTITION BY symbol, trade_id, trade_time, price, quantity) = 1
""")

CLOSED_BARS = f"""
SELECT * FROM ({build_five_minute_bars_sql(STREAMED_CANDLES)})
WHERE bucket + INTERVAL 5 MINUTE <= (SELECT max(ts) - INTERVAL 10 SECOND FROM ({STREAMED_TRADES}))
"""

SLIDING_VWAP = f"""
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, symbol,
       count(*) AS trade_count, sum(quantity) AS volume,
       sum(price * quantity) / nullif(sum(quantity), 0) AS vwap
FROM (SELECT *, minute - to_minutes(unnest(range(5))) AS window_start FROM ({STREAMED_TRADES}))
GROUP BY window_start, symbol
"""

LIVE_INDICATORS = f"""
SELECT symbol, window_start, close_price, volume, vwap, rsi,
       if(sd_volume > 1e-9 * mean_volume, zscore, NULL) AS zscore
FROM ({build_volume_zscores_sql(build_simple_rsi_sql(STREAMED_CANDLES))})
"""

_STREAMED_ANOMALIES = f"""
SELECT symbol, window_start + INTERVAL 1 MINUTE AS detected_at, volume, zscore AS anomaly_score
FROM ({LIVE_INDICATORS}) WHERE zscore > 3
"""

STREAMED_ALERTS = f"""
SELECT symbol, detected_at, volume, raised.anomaly_score, held_back
FROM ({alerts(_STREAMED_ANOMALIES)}) raised JOIN ({_STREAMED_ANOMALIES}) USING (symbol, detected_at)
"""

TRADE_BURSTS = f"""
WITH marked AS (
    SELECT *, trade_time - lag(trade_time) OVER (PARTITION BY symbol ORDER BY trade_time) AS pause
    FROM ({STREAMED_TRADES})),
numbered AS (
    SELECT *, count(*) FILTER (pause > 10000) OVER (PARTITION BY symbol ORDER BY trade_time)
              AS burst
    FROM marked)
SELECT symbol, min(ts) AS first_trade_at, max(ts) AS last_trade_at, count(*) AS trade_count,
       sum(quantity) AS volume, sum(price * quantity) AS notional_value
FROM numbered GROUP BY symbol, burst
"""

MESSAGE_LAGS = f"""
SELECT msg_partition, {time_bucket("15 minutes", "make_timestamp(arrival)")} AS window_start,
       list_sort(list(arrival // 1000 - trade_time)) AS lags
FROM ({DECODED_MESSAGES}) WHERE trade_time IS NOT NULL GROUP BY ALL
"""

# Exact values of the percentiles that the lag monitor approximates. Its sketches are exact for
# windows of a few hundred messages.
EXACT_LAG_PERCENTILES = f"""
SELECT msg_partition, window_start, percent, len(lags) AS messages,
       lags[(len(lags) * percent + 99) // 100] AS lag_ms
FROM (SELECT *, unnest([50, 95, 99]) AS percent FROM ({MESSAGE_LAGS}))
"""
