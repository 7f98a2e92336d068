"""DuckDB SQL equivalents of the queries in ``plans.metadata``."""

from tickflow.plans.shared_sql import PRICED_CANDLES, TRADES, finite_or_null

_PRICE_CHANGE_24H = finite_or_null("price_change_pct_24h")

BANDED_RECORDS = f"""
SELECT symbol, polled_at, current_price, market_cap_rank,
       price_change_percentage_24h_in_currency AS price_change_pct_24h,
       CASE WHEN {_PRICE_CHANGE_24H} >= 2 THEN 2 WHEN {_PRICE_CHANGE_24H} >= 0 THEN 0 WHEN {_PRICE_CHANGE_24H} >= -5 THEN -5 END
       AS band_floor,
       CASE WHEN {_PRICE_CHANGE_24H} >= 2 THEN 'green' WHEN {_PRICE_CHANGE_24H} >= 0 THEN 'yellow'
            WHEN {_PRICE_CHANGE_24H} < 0 THEN 'red' END AS band
FROM market_metadata
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY polled_at DESC) = 1
"""

MARKET_CAP_SHARES = """
WITH caps AS (
    SELECT date_trunc('hour', epoch_ms(polled_at)) AS hour_start, symbol,
           arg_max(market_cap, polled_at) AS market_cap
    FROM market_metadata WHERE isfinite(market_cap) AND market_cap > 0 GROUP BY ALL)
SELECT *, sum(market_cap) OVER (PARTITION BY hour_start) AS total_market_cap,
       market_cap / total_market_cap AS cap_share,
       rank() OVER (PARTITION BY hour_start ORDER BY market_cap DESC)::INTEGER AS position
FROM caps
"""

VERSION_HISTORY = """
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY polled_at)
              - row_number() OVER (PARTITION BY symbol, name, market_cap_rank ORDER BY polled_at)
              AS run
    FROM (SELECT DISTINCT symbol, polled_at, name, market_cap_rank FROM market_metadata))
SELECT symbol, epoch_ms(min(polled_at)) AS valid_from,
       epoch_ms(lead(min(polled_at)) OVER (PARTITION BY symbol ORDER BY min(polled_at)))
       AS valid_to,
       name, market_cap_rank, count(*) AS polls
FROM numbered GROUP BY symbol, name, market_cap_rank, run
"""

ENRICHED_TRADES = f"""
SELECT trade.symbol, trade_id, trade_time, price, polled_at, market_cap_rank,
       current_price AS vendor_price, trade_time - polled_at AS age_ms
FROM ({TRADES}) trade ASOF LEFT JOIN market_metadata record
  ON record.symbol = trade.symbol AND polled_at <= trade_time
"""

PRICE_DIVERGENCES = f"""
SELECT symbol, polled_at, window_start, current_price AS vendor_price, close_price,
       100 * (current_price / close_price - 1) AS divergence_pct
FROM market_metadata JOIN ({PRICED_CANDLES}) USING (symbol)
WHERE isfinite(current_price) AND current_price > 0
  AND window_end BETWEEN epoch_ms(polled_at) - INTERVAL 5 MINUTE AND epoch_ms(polled_at)
QUALIFY row_number() OVER (PARTITION BY symbol, polled_at ORDER BY window_start DESC) = 1
    AND abs(round(divergence_pct, 6)) > 1
"""

PRICE_INDEX = f"""
WITH prices AS MATERIALIZED ({PRICED_CANDLES}),
supplies AS (
    SELECT DISTINCT symbol, epoch_ms(polled_at) AS polled, circulating_supply AS supply
    FROM market_metadata WHERE isfinite(circulating_supply) AND circulating_supply > 0),
steps AS (
    SELECT window_start AS now, lag(window_start) OVER (ORDER BY window_start) AS previous
    FROM prices GROUP BY window_start),
valued AS (
    SELECT now, count(*) AS members, sum(supply * later.close_price) AS market_value,
           sum(supply * earlier.close_price) AS was_worth
    FROM (FROM steps, (SELECT DISTINCT symbol FROM prices) WHERE previous IS NOT NULL) asked
    ASOF JOIN supplies ON supplies.symbol = asked.symbol AND polled <= previous
    ASOF JOIN prices earlier ON earlier.symbol = asked.symbol AND earlier.window_start <= previous
    ASOF JOIN prices later ON later.symbol = asked.symbol AND later.window_start <= now
    GROUP BY now)
SELECT now AS window_start, coalesce(members, 0) AS members, market_value,
       1000 * product(coalesce(market_value / was_worth, 1)) OVER (ORDER BY now) AS index_level
FROM steps LEFT JOIN valued USING (now)
"""
