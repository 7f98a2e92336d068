"""DuckDB reference queries for ``plans.social``."""

from tickflow.plans.shared_sql import (
    CANDLES,
    KEYWORDS,
    LATEST_POSTS,
    MENTIONS,
    PRICED_CANDLES,
    POST_VERSIONS,
    TRADES,
    time_bucket,
    finite_or_null,
    mentions,
)

_NON_WORD_PATTERN = r"[^\p{L}\p{Nd}_]"

POST_TAGS = f"""
SELECT post_id, symbol,
       bool_or(regexp_matches(
           text, '(^|{_NON_WORD_PATTERN})' || regexp_escape(keyword) || '($|{_NON_WORD_PATTERN})'
       )) AS whole_word,
       count(*)::INTEGER AS matched_keywords
FROM ({LATEST_POSTS}) JOIN ({KEYWORDS}) ON contains(text, keyword) GROUP BY post_id, symbol
"""

HOURLY_BUZZ = f"""
SELECT symbol, date_trunc('hour', coalesce(created_at, window_start)) AS hour_start,
       count(post_id) AS posts, count(DISTINCT subreddit) AS forums,
       coalesce(sum(score), 0)::BIGINT AS total_score,
       coalesce(sum(num_comments), 0)::BIGINT AS total_comments,
       avg({finite_or_null("upvote_ratio")}) AS mean_upvote_ratio, sum({finite_or_null("volume")}) AS volume
FROM (({MENTIONS}) UNION ALL BY NAME ({CANDLES})) GROUP BY ALL
"""

CO_MENTIONS = f"""
WITH mentioned AS MATERIALIZED (
    SELECT post_id, symbol, count(*) OVER (PARTITION BY symbol) AS posts FROM ({MENTIONS}))
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS posts_both, a.posts AS posts_a,
       b.posts AS posts_b,
       count(*) * (SELECT count(DISTINCT post_id) FROM mentioned) / (a.posts * b.posts) AS lift
FROM mentioned a JOIN mentioned b USING (post_id) WHERE a.symbol < b.symbol
GROUP BY a.symbol, b.symbol, a.posts, b.posts
"""


def _build_as_of_price_sql(timestamp: str) -> str:
    return f"""(
    SELECT arg_max(close_price, window_start) FROM priced WHERE priced.symbol = mention.symbol
       AND window_end BETWEEN {timestamp} - INTERVAL 5 MINUTE AND {timestamp})
    """


PRICE_IMPACT = f"""
WITH priced AS ({PRICED_CANDLES}),
mention AS (
    SELECT post_id, symbol, date_trunc('second', created_at) AS created_at FROM ({MENTIONS}))
SELECT *, 100 * (price_after / price_before - 1) AS change_pct
FROM (SELECT *, {_build_as_of_price_sql("created_at")} AS price_before,
             {_build_as_of_price_sql("(created_at + INTERVAL 15 MINUTE)")} AS price_after
      FROM mention)
"""

SLIDING_MENTION_COUNTS = f"""
SELECT symbol, window_start, window_start + INTERVAL 1 HOUR AS window_end,
       count(DISTINCT post_id) AS posts
FROM (SELECT *, {time_bucket("15 minutes", "created_at")} - to_minutes(unnest([0, 15, 30, 45]))
                AS window_start
      FROM ({mentions(POST_VERSIONS)}))
GROUP BY symbol, window_start
"""

TRADING_AFTER_POSTS = f"""
WITH mentioned AS (
    SELECT DISTINCT post_id, date_trunc('minute', created_at) AS post_minute, symbol
    FROM ({mentions(POST_VERSIONS)}))
SELECT post_id, post_minute, symbol, count(*) AS trade_count, sum(quantity) AS volume,
       sum(price * quantity) AS notional_value
FROM mentioned JOIN ({TRADES}) USING (symbol)
WHERE ts >= post_minute + INTERVAL 1 MINUTE AND ts < post_minute + INTERVAL 6 MINUTE
GROUP BY ALL
"""

_WHOLE_WORD_PATTERN = r"'[^\pL\p{Nd}_]' || regexp_escape(keyword) || '[^\pL\p{Nd}_]'"

KEYWORD_HITS = f"""
WITH hits AS (
    SELECT symbol, keyword, count(*) AS posts,
           count(*) FILTER (regexp_matches(' ' || text || ' ', {_WHOLE_WORD_PATTERN})) AS whole
    FROM ({LATEST_POSTS}) JOIN ({KEYWORDS}) ON contains(text, keyword) GROUP BY ALL)
SELECT symbol, keyword, coalesce(posts, 0) AS posts, coalesce(whole, 0) AS whole_word_posts,
       whole / posts AS whole_word_share
FROM ({KEYWORDS}) LEFT JOIN hits USING (symbol, keyword)
"""
