"""Exact DuckDB reference queries for ``plans.trading``."""

from tickflow.plans.shared_sql import TRADE_AGGREGATES, TRADES, time_bucket

_TRADE_SORT_ORDER = "trade_time, trade_id NULLS FIRST, price, quantity"

ORDER_FLOW = f"""
WITH minutes AS (
    SELECT symbol, minute AS window_start,
           sum(if(buyer_market_maker IS FALSE, quantity, 0)) AS buy_volume,
           sum(if(buyer_market_maker IS TRUE, quantity, 0)) AS sell_volume,
           sum(if(buyer_market_maker IS NULL, quantity, 0)) AS unknown_volume
    FROM ({TRADES}) GROUP BY ALL)
SELECT *, buy_volume / nullif(buy_volume + sell_volume, 0) AS buy_share,
       sum(buy_volume) OVER so_far AS day_buy_volume,
       sum(sell_volume) OVER so_far AS day_sell_volume
FROM minutes WINDOW so_far AS (PARTITION BY symbol, window_start::DATE ORDER BY window_start)
"""

LARGEST_TRADES = f"""
SELECT symbol, day,
       row_number() OVER (
           PARTITION BY symbol, day ORDER BY notional_value DESC, {_TRADE_SORT_ORDER})::INTEGER
       AS position,
       trade_id, trade_time, price, quantity, notional_value,
       notional_value / nullif(sum(notional_value) OVER (PARTITION BY symbol, day), 0) AS day_share
FROM (SELECT *, ts::DATE AS day, price * quantity AS notional_value FROM ({TRADES}))
QUALIFY position <= 10
"""

VOLUME_PROFILE = f"""
SELECT symbol, day, price_level, exp(price_level / 1000) AS level_price, count(*) AS trade_count,
       sum(quantity) AS volume,
       sum(quantity) / nullif(sum(sum(quantity)) OVER (PARTITION BY symbol, day), 0) AS volume_share
FROM (SELECT *, ts::DATE AS day, floor(1000 * ln(price))::BIGINT AS price_level FROM ({TRADES}))
GROUP BY symbol, day, price_level
"""

VALUE_BARS = f"""
WITH numbered AS (
    SELECT *, (coalesce(sum(floor(price * quantity)::HUGEINT) OVER earlier, 0) // 20000)::BIGINT
              AS bar_number
    FROM ({TRADES})
    WINDOW earlier AS (PARTITION BY symbol ORDER BY {_TRADE_SORT_ORDER}
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT symbol, bar_number, min(trade_time) AS first_time, max(trade_time) AS last_time,
       {TRADE_AGGREGATES}
FROM numbered GROUP BY symbol, bar_number
"""

TRAILING_VWAP = f"""
SELECT symbol, trade_id, trade_time, price, count(*) OVER frame AS prior_trades,
       sum(price * quantity) OVER frame / nullif(sum(quantity) OVER frame, 0) AS trailing_vwap,
       price / trailing_vwap AS price_ratio
FROM ({TRADES})
WINDOW frame AS (PARTITION BY symbol ORDER BY trade_time
                 RANGE BETWEEN 60000 PRECEDING AND 1 PRECEDING)
"""

PRICE_OUTLIERS = f"""
SELECT symbol, trade_id, trade_time, price, median(price) OVER neighbours AS median_price,
       price / median_price - 1 AS deviation
FROM ({TRADES}) WINDOW neighbours AS (PARTITION BY symbol, {time_bucket("5 minutes", "ts")})
QUALIFY count(*) OVER neighbours >= 5 AND abs(deviation) > 0.05
"""

# Exact baselines for validating the two approximate queries.
SORTED_NOTIONALS = f"""
SELECT symbol, list_sort(list(price * quantity)) AS notionals
FROM ({TRADES}) GROUP BY ROLLUP (symbol) HAVING count(*) > 0
"""

DISTINCT_TRADES = """
SELECT symbol, day, count(*) AS row_count, count(DISTINCT trade) AS distinct_trades
FROM (SELECT symbol, epoch_ms(trade_time)::DATE AS day, (symbol, trade_id) AS trade FROM trades
      WHERE symbol IS NOT NULL AND trade_id IS NOT NULL AND trade_time IS NOT NULL)
GROUP BY CUBE (symbol, day) HAVING count(*) > 0
"""
