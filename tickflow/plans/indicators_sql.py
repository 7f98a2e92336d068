"""DuckDB reference queries for ``plans.indicators``."""

from tickflow.plans.shared_sql import (
    CANDLES,
    CLOSES,
    PRICED_CANDLES,
    time_bucket,
    build_simple_rsi_sql,
)

_BY_SYMBOL = "PARTITION BY symbol ORDER BY window_start"
_BY_STRATEGY = "PARTITION BY symbol, period, threshold ORDER BY step"

_STEPS = f"""
steps AS MATERIALIZED (
    SELECT *, row_number() OVER ({_BY_SYMBOL}) AS step,
           lag(close_price) OVER ({_BY_SYMBOL}) AS previous
    FROM ({CLOSES}))
"""

SIMPLE_RSI = build_simple_rsi_sql(CLOSES)

WILDER_RSI = f"""
WITH RECURSIVE {_STEPS},
averages(symbol, step, gain, loss) AS (
    SELECT symbol, 15, avg(greatest(close_price - previous, 0)),
           avg(greatest(previous - close_price, 0))
    FROM steps WHERE step BETWEEN 2 AND 15 GROUP BY symbol
    UNION ALL
    SELECT steps.symbol, steps.step, (13 * gain + greatest(close_price - previous, 0)) / 14,
           (13 * loss + greatest(previous - close_price, 0)) / 14
    FROM averages JOIN steps ON steps.symbol = averages.symbol AND steps.step = averages.step + 1)
SELECT symbol, window_start, close_price,
       if(gain + loss = 0, 50, 100 * gain / (gain + loss)) AS rsi
FROM steps LEFT JOIN averages USING (symbol, step)
"""

MACD_LINES = f"""
WITH RECURSIVE {_STEPS},
averages(symbol, step, fast, slow, signal) AS (
    SELECT symbol, step, close_price, close_price, 0::DOUBLE FROM steps WHERE step = 1
    UNION ALL
    SELECT steps.symbol, steps.step, fast + (close_price - fast) * 2 / 13 AS next_fast,
           slow + (close_price - slow) * 2 / 27 AS next_slow,
           signal + (next_fast - next_slow - signal) * 2 / 10
    FROM averages JOIN steps ON steps.symbol = averages.symbol AND steps.step = averages.step + 1)
SELECT symbol, window_start, fast AS ema_12, slow AS ema_26, fast - slow AS macd,
       signal AS macd_signal
FROM steps JOIN averages USING (symbol, step)
"""

BOLLINGER_BANDS = f"""
SELECT symbol, window_start, close_price,
       if(count(*) OVER recent = 20, avg(close_price) OVER recent, NULL) AS middle_band,
       middle_band + 2 * stddev_pop(close_price) OVER recent AS upper_band,
       middle_band - 2 * stddev_pop(close_price) OVER recent AS lower_band
FROM ({CLOSES}) WINDOW recent AS ({_BY_SYMBOL} ROWS 19 PRECEDING)
"""

CUMULATIVE_DAILY_VWAP = f"""
SELECT symbol, window_start, coalesce(sum(weight) OVER so_far, 0) AS day_volume,
       sum(weight * vwap) OVER so_far / sum(weight) OVER so_far AS day_vwap
FROM (SELECT *, if(isfinite(volume) AND isfinite(vwap) AND volume > 0 AND vwap > 0, volume, NULL)
                AS weight
      FROM ({CANDLES}))
WINDOW so_far AS (PARTITION BY symbol, window_start::DATE ORDER BY window_start)
"""

_VALID_PRICES_CONDITION = " AND ".join(
    f"isfinite({name}) AND {name} > 0"
    for name in ("open_price", "high_price", "low_price")
)

ROLLING_TICKER = f"""
SELECT symbol, window_start, max(high_price) OVER frame AS high_24h,
       min(low_price) OVER frame AS low_24h, sum(volume) OVER frame AS volume_24h,
       count(*) OVER frame AS candles,
       100 * (close_price / first_value(open_price) OVER frame - 1) AS change_pct_24h
FROM ({PRICED_CANDLES}) WHERE {_VALID_PRICES_CONDITION} AND isfinite(volume) AND volume >= 0
WINDOW frame AS (PARTITION BY symbol ORDER BY epoch_us(window_start) RANGE 86399999999 PRECEDING)
"""

SIGNAL_RETURNS = f"""
WITH crossings AS (
    SELECT *, round(rsi, 6) AS level, lag(round(rsi, 6)) OVER ({_BY_SYMBOL}) AS previous,
           CASE WHEN level > 70 AND previous <= 70 THEN 'overbought'
                WHEN level < 30 AND previous >= 30 THEN 'oversold' END AS signal_name
    FROM ({SIMPLE_RSI})),
outcomes AS (
    SELECT signal.symbol, signal_name, later.close_price / signal.close_price - 1 AS outcome
    FROM crossings signal LEFT JOIN ({CLOSES}) later ON later.symbol = signal.symbol
     AND later.window_start = signal.window_start + INTERVAL 15 MINUTE
    WHERE signal_name IS NOT NULL)
SELECT symbol, signal_name, count(*) AS signals, count(outcome) AS measured,
       count(*) FILTER (outcome > 0) AS rises, avg(outcome) AS mean_return
FROM outcomes GROUP BY ALL
"""

PRICE_SHIFTS = f"""
WITH RECURSIVE {_STEPS},
sums(symbol, step, up, down) AS (
    SELECT symbol, step, 0::DOUBLE, 0::DOUBLE FROM steps WHERE step = 1
    UNION ALL
    SELECT steps.symbol, steps.step,
           greatest(0, if(greatest(up, down) >= 0.01, 0, up) + ln(close_price / previous)),
           greatest(0, if(greatest(up, down) >= 0.01, 0, down) - ln(close_price / previous))
    FROM sums JOIN steps ON steps.symbol = sums.symbol AND steps.step = sums.step + 1)
SELECT symbol, window_start, if(up >= 0.01, 'up', 'down') AS direction, close_price,
       if(up >= 0.01, up, down) AS shift_size
FROM steps JOIN sums USING (symbol, step) WHERE greatest(up, down) >= 0.01
"""

DAILY_RISK = f"""
WITH measured AS (
    SELECT symbol, window_start::DATE AS day,
           CASE WHEN lag(window_start) OVER ({_BY_SYMBOL}) = window_start - INTERVAL 1 MINUTE
                THEN ln(close_price / lag(close_price) OVER ({_BY_SYMBOL})) END AS log_return,
           1 - close_price / max(close_price) OVER (
               PARTITION BY symbol, window_start::DATE ORDER BY window_start) AS drawdown
    FROM ({CLOSES}))
SELECT symbol, day, count(*) AS candles, count(log_return) AS return_count,
       sqrt(sum(log_return * log_return)) AS realized_volatility, max(drawdown) AS max_drawdown
FROM measured GROUP BY ALL
"""

HOURLY_MOVERS = f"""
WITH changes AS (
    SELECT date_trunc('hour', window_start) AS hour_start, symbol,
           100 * (arg_max(close_price, window_start) / arg_min(open_price, window_start) - 1)
           AS change_pct
    FROM ({PRICED_CANDLES}) WHERE isfinite(open_price) AND open_price > 0 GROUP BY ALL)
SELECT hour_start, if(change_pct > 0, 'gainer', 'loser') AS side,
       row_number() OVER (PARTITION BY hour_start, change_pct > 0
                          ORDER BY abs(change_pct) DESC, symbol)::INTEGER AS position,
       symbol, change_pct
FROM changes WHERE change_pct <> 0 QUALIFY position <= 5
"""

_RETURNS = f"""
last_closes AS (
    SELECT symbol, {time_bucket("5 minutes", "window_start")} AS bucket,
           arg_max(close_price, window_start) AS price
    FROM ({CLOSES}) GROUP BY ALL),
moves AS (
    SELECT later.symbol, later.bucket, ln(later.price / earlier.price) AS log_return
    FROM last_closes later JOIN last_closes earlier
      ON earlier.symbol = later.symbol AND earlier.bucket = later.bucket - INTERVAL 5 MINUTE),
paired AS (
    SELECT own.symbol, other.symbol AS peer, bucket, own.log_return AS x, other.log_return AS y
    FROM moves own JOIN moves other USING (bucket) WHERE own.symbol <> other.symbol)
"""

_CORRELATIONS = """
correlations AS MATERIALIZED (
    SELECT symbol, peer, count(*) AS shared_buckets, corr(x, y) AS correlation
    FROM paired GROUP BY ALL HAVING count(*) >= 20 AND min(x) < max(x) AND min(y) < max(y))
"""

TOP_CORRELATED_PEERS = f"""
WITH {_RETURNS}, {_CORRELATIONS}
SELECT * FROM correlations
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY round(correlation, 12) DESC, peer) <= 5
"""

CORRELATED_GROUPS = f"""
WITH RECURSIVE {_RETURNS}, {_CORRELATIONS},
reached(symbol, member) AS (
    SELECT DISTINCT symbol, symbol FROM ({CLOSES})
    UNION
    SELECT reached.symbol, peer FROM reached JOIN correlations ON correlations.symbol = member
    WHERE correlation >= 0.5)
SELECT symbol, min(member) AS group_symbol, count(*) AS group_size FROM reached GROUP BY symbol
"""

MARKET_BETAS = f"""
WITH {_RETURNS},
observed AS (SELECT symbol, x AS own, avg(y) AS market FROM paired GROUP BY symbol, bucket, x)
SELECT symbol, count(*) AS observations, regr_intercept(own, market) AS alpha,
       regr_slope(own, market) AS beta,
       if(min(own) < max(own), regr_r2(own, market), NULL) AS r_squared
FROM observed GROUP BY symbol HAVING count(*) >= 20 AND min(market) < max(market)
"""

BACKTEST_RESULTS = f"""
WITH {_STEPS},
judged AS (
    SELECT *, CASE WHEN step > period THEN round(coalesce(
               100 * sum(greatest(close_price - previous, 0)) OVER recent
               / nullif(sum(abs(close_price - previous)) OVER recent, 0), 50), 6) END AS rsi
    FROM steps, (VALUES (7), (14), (28)) periods(period)
    WINDOW recent AS (PARTITION BY symbol, period ORDER BY step ROWS period - 1 PRECEDING)),
wished AS (
    SELECT *, last_value(CASE WHEN rsi < threshold THEN 1 WHEN rsi > 100 - threshold THEN 0 END
                         IGNORE NULLS) OVER ({_BY_STRATEGY}) AS wish
    FROM judged, (VALUES (20), (30), (40)) thresholds(threshold)),
held AS (
    SELECT *, coalesce(lag(wish, 2) OVER ({_BY_STRATEGY}), 0) AS was_in,
           coalesce(lag(wish) OVER ({_BY_STRATEGY}), 0) AS is_in
    FROM wished),
valued AS (
    SELECT *, product(if(was_in = 1, close_price / previous, 1) * if(was_in = is_in, 1, 0.999))
              OVER ({_BY_STRATEGY}) AS equity
    FROM held)
SELECT symbol, period, threshold, count(*) FILTER (was_in <> is_in) AS fills,
       arg_max(equity, step) AS final_equity, max(1 - equity / peak) AS max_drawdown
FROM (SELECT *, max(equity) OVER ({_BY_STRATEGY}) AS peak FROM valued) GROUP BY ALL
"""
