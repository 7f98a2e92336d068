"""DuckDB SQL equivalents of the queries in ``plans.quality``."""

from tickflow.plans.ingestion_sql import VALIDATED_FRAMES
from tickflow.plans.shared_sql import (
    CANDLES,
    DECODED_MESSAGES,
    MERGED_CANDLES,
    TRADE_REJECT_REASON,
    TRADES,
    UPDATES,
    time_bucket,
    finite_or_null,
    build_five_minute_bars_sql,
    json_document,
    build_prior_max_event_time_sql,
)
from tickflow.sources.datasets import DATASET_SCHEMAS

_LOW = finite_or_null("low_price")
_HIGH = finite_or_null("high_price")


def _out_of_range(name: str, tolerance: str = "1e-9") -> str:
    return (
        f"{_LOW} - {finite_or_null(name)} > {tolerance} * abs({_LOW}) "
        f"OR {finite_or_null(name)} - {_HIGH} > {tolerance} * abs({_HIGH})"
    )


def _build_check_queries(
    table: str, required_cols: list[str], key: tuple[str, str], invalid_condition: str
) -> list[str]:
    key_filter = f"FILTER ({key[0]} IS NOT NULL AND {key[1]} IS NOT NULL)"
    failure_count_exprs = {
        "not_null": f"count(*) FILTER ({' IS NULL OR '.join(required_cols)} IS NULL)",
        "unique_key": f"count(*) {key_filter} - count(DISTINCT ({key[0]}, {key[1]})) {key_filter}",
        "sane_values": f"count(*) FILTER ({invalid_condition})",
    }
    return [f"""
        SELECT '{table}' AS table_name, '{check}' AS check_name, count(*) AS checked_rows,
               {count_expr} AS failed_rows, failed_rows = 0 AS passed
        FROM {table}
        """ for check, count_expr in failure_count_exprs.items()]


_CANDLE_RULES = (
    ["window_start", "window_end", "symbol"],
    ("window_start", "symbol"),
    " OR ".join(map(_out_of_range, ("open_price", "close_price", "vwap"))),
)

QUALITY_REPORT = " UNION ALL ".join(
    _build_check_queries(
        "trades",
        ["trade_time", "symbol", "price", "quantity"],
        ("symbol", "trade_id"),
        "NOT isfinite(price) OR price <= 0 OR NOT isfinite(quantity) OR quantity < 0",
    )
    + _build_check_queries("trade_indicators", *_CANDLE_RULES)
    + _build_check_queries("candle_updates", *_CANDLE_RULES)
)

NULL_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS total_rows,
           count(*) - count({column}) AS null_rows, null_rows / nullif(total_rows, 0) AS null_share
    FROM {table}
    """
    for table in ("trades", "trade_indicators", "market_metadata")
    for column in DATASET_SCHEMAS[table]
)

_PRICES = [
    finite_or_null(name)
    for name in ("open_price", "high_price", "low_price", "close_price")
]

CANDLE_RULE_VIOLATIONS = " UNION ALL ".join(
    f"SELECT symbol, window_start, '{rule}' AS rule_name FROM ({CANDLES}) WHERE {condition}"
    for rule, condition in {
        "missing_value": (
            f"{' IS NULL OR '.join([*_PRICES, finite_or_null('volume'), 'trade_count'])} IS NULL "
            f"OR ({finite_or_null('vwap')} IS NULL AND {finite_or_null('volume')} > 0)"
        ),
        "bad_price": f"least({', '.join(_PRICES)}) <= 0",
        "bad_size": f"{finite_or_null('volume')} < 0 OR trade_count < 1",
        "price_order": (
            f"{_HIGH} < {_LOW} OR {_out_of_range('open_price', '0')} "
            f"OR {_out_of_range('close_price', '0')}"
        ),
        "vwap_range": _out_of_range("vwap"),
        "bad_window": (
            "window_start <> date_trunc('minute', window_start) "
            "OR window_end <> window_start + INTERVAL 1 MINUTE"
        ),
    }.items()
)

SYMBOL_COVERAGE = """
SELECT symbol, supported IS NOT NULL AS listed, supported IS TRUE AS supported,
       coin_id IS NOT NULL AS has_coin_id,
       coalesce(list_max(keywords) <> '', false) AS has_keywords,
       coalesce(of_trades.n, 0) AS trade_rows, coalesce(of_candles.n, 0) AS candle_rows,
       coalesce(of_metadata.n, 0) AS metadata_rows
FROM markets
FULL JOIN (SELECT symbol, count(*) AS n FROM trades GROUP BY 1) of_trades USING (symbol)
FULL JOIN (SELECT symbol, count(*) AS n FROM trade_indicators GROUP BY 1) of_candles USING (symbol)
FULL JOIN (SELECT symbol, count(*) AS n FROM market_metadata GROUP BY 1) of_metadata USING (symbol)
WHERE symbol IS NOT NULL
"""

RECONCILED_CANDLES = f"""
WITH traded AS (
    SELECT minute AS window_start, symbol, count(*) AS trades, sum(quantity) AS quantity
    FROM ({TRADES}) GROUP BY ALL),
kept AS (SELECT * FROM ({CANDLES}) SEMI JOIN traded USING (window_start))
SELECT window_start, symbol, coalesce(trades, 0) AS trade_count, coalesce(quantity, 0) AS volume,
       kept.trade_count AS stored_count, kept.volume AS stored_volume,
       CASE WHEN window_end IS NULL THEN 'missing_candle' WHEN trades IS NULL THEN 'no_trades'
            WHEN trades = kept.trade_count AND abs(quantity - kept.volume) <= 1e-9 * quantity
                 THEN 'match'
            ELSE 'differs' END AS status
FROM traded FULL JOIN kept USING (window_start, symbol)
"""

MISSING_TRADE_IDS = """
WITH ids AS (
    SELECT symbol, trade_id, min(trade_time) AS earliest, max(trade_time) AS latest
    FROM trades WHERE symbol IS NOT NULL AND trade_id IS NOT NULL GROUP BY ALL)
SELECT symbol, lag(trade_id) OVER by_id + 1 AS first_missing_id, trade_id - 1 AS last_missing_id,
       trade_id - first_missing_id AS missing_count,
       epoch_ms(lag(latest) OVER by_id) AS time_before, epoch_ms(earliest) AS time_after
FROM ids WINDOW by_id AS (PARTITION BY symbol ORDER BY trade_id) QUALIFY missing_count > 0
"""

HOURLY_LATENCY = """
WITH hours AS (
    SELECT symbol, date_trunc('hour', epoch_ms(ingestion_time)) AS hour_start, count(*) AS trades,
           count(*) FILTER (ingestion_time < event_time) AS negative_trades,
           list_sort(list(ingestion_time - event_time)) AS latencies
    FROM trades WHERE symbol IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL)
SELECT * EXCLUDE (latencies), latencies[(trades * 50 + 99) // 100] AS p50_ms,
       latencies[(trades * 95 + 99) // 100] AS p95_ms,
       latencies[(trades * 99 + 99) // 100] AS p99_ms, latencies[trades] AS max_ms
FROM hours
"""

LATE_TRADE_LOSSES = f"""
WITH batched AS (SELECT *, floor(ingestion_time / 30000) AS batch FROM ({TRADES})),
progress AS ({build_prior_max_event_time_sql("batched", "batch")}),
delayed AS (
    SELECT *, unnest([10, 60, 300, 3600]) AS delay_seconds
    FROM batched JOIN progress USING (batch)),
judged AS (
    SELECT *, minute + INTERVAL 1 MINUTE <= newest - to_seconds(delay_seconds) AS lost FROM delayed)
SELECT symbol, delay_seconds, count(*) AS trades, count(*) FILTER (lost) AS lost_trades,
       sum(if(lost, quantity, 0)) AS lost_volume,
       count(DISTINCT minute) FILTER (lost) AS affected_candles
FROM judged GROUP BY ALL
"""

REGRESSED_UPDATES = f"""
WITH versions AS (
    SELECT symbol, window_start, written_at AS seen_at, trade_count AS seen_count FROM ({UPDATES})
    UNION ALL
    SELECT symbol, window_start, '-infinity'::TIMESTAMP, trade_count FROM ({CANDLES}))
SELECT symbol, window_start, written_at, batch_id, trade_count, max(seen_count) AS best_count,
       max(seen_count) - trade_count AS lost_trades
FROM ({UPDATES}) JOIN versions USING (symbol, window_start)
WHERE seen_at < written_at AND seen_count > trade_count
GROUP BY symbol, window_start, written_at, batch_id, trade_count
"""

DUPLICATE_TRADES = """
SELECT symbol, trade_id, count(*) AS deliveries,
       max(ingestion_time) - min(ingestion_time) AS spread_ms,
       count(DISTINCT (trade_time, price, quantity)) > 1 AS conflicting
FROM trades WHERE symbol IS NOT NULL AND trade_id IS NOT NULL
GROUP BY symbol, trade_id HAVING count(*) > 1
"""

HOURLY_REJECTIONS = f"""
WITH checked AS (
    SELECT 'exchange_frames' AS feed, epoch_ms(ingestion_time) AS ts, reject_reason
    FROM ({VALIDATED_FRAMES})
    UNION ALL
    SELECT 'trade_messages', make_timestamp(arrival), if(unreadable, 'unreadable', {TRADE_REJECT_REASON})
    FROM ({DECODED_MESSAGES})
    UNION ALL
    SELECT 'trades', epoch_ms(ingestion_time), {TRADE_REJECT_REASON} FROM trades),
hourly AS (SELECT feed, {time_bucket("1 hour", "ts")} AS hour_start, reject_reason FROM checked)
SELECT *, rejected_rows / checked_rows AS rejected_share
FROM (SELECT *, count(*) AS rejected_rows FROM hourly WHERE reject_reason IS NOT NULL GROUP BY ALL)
JOIN (SELECT feed, hour_start, count(*) AS checked_rows FROM hourly GROUP BY ALL)
    USING (feed, hour_start)
"""

PARTITION_LOADS = """
SELECT msg_partition, sum(n)::BIGINT AS messages, count(msg_key) AS distinct_keys,
       first(msg_key ORDER BY n DESC, msg_key NULLS FIRST) AS busiest_key,
       max(n) / sum(n) AS busiest_share
FROM (SELECT msg_partition, msg_key, count(*) AS n FROM trade_messages GROUP BY ALL)
GROUP BY msg_partition
"""

_BARS_MATCH_CONDITION = " AND ".join(
    f"(was.{name} IS NOT DISTINCT FROM bar.{name} "
    f"OR (abs(was.{name} - {finite_or_null(f'bar.{name}')}) <= 1e-9 * abs(bar.{name})) IS TRUE)"
    for name in ("open", "high", "low", "close", "volume", "trades", "avg_vwap")
)

OUTDATED_BARS = f"""
SELECT bar.bucket, bar.symbol, if(was.bucket IS NULL, 'missing', 'stale') AS status,
       was.trades AS stored_trades, bar.trades, was.volume AS stored_volume, bar.volume,
       epoch_us(bar.bucket + INTERVAL 1 HOUR)
       < (SELECT epoch_us(max(written_at)) FROM candle_updates)
       AS beyond_policy
FROM ({build_five_minute_bars_sql(MERGED_CANDLES)}) bar
LEFT JOIN ({build_five_minute_bars_sql(CANDLES)}) was ON was.bucket = bar.bucket AND was.symbol = bar.symbol
WHERE was.bucket IS NULL OR NOT ({_BARS_MATCH_CONDITION})
"""

POLL_HEALTH = f"""
SELECT {time_bucket("1 hour", "epoch_ms(polled_at)")} AS hour_start, count(*) AS polls,
       count(body) FILTER (http_status < 400) AS usable,
       count(*) FILTER (http_status < 400 AND body IS NULL) AS unreadable,
       count(*) FILTER (http_status = 429) AS throttled,
       count(*) FILTER (http_status >= 400 AND http_status <> 429) AS failed,
       count(*) FILTER (http_status IS NULL) AS timed_out,
       coalesce(sum(json_array_length(body)) FILTER (http_status < 400), 0)::BIGINT AS entries
FROM (SELECT *, {json_document("response_body", "ARRAY")} AS body FROM market_polls) GROUP BY 1
"""
