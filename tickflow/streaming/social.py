"""Streaming jobs over forum posts.

Posts are re-ingested hours or days later, so no watermark would be safe. These jobs keep their
state in time-partitioned tables and recompute only the periods affected by each batch.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from tickflow.concurrency import run_concurrently
from tickflow.functions.clock import MINUTE, floor_time
from tickflow.operators.candles import (
    TURNOVER_COLUMNS,
    summed_turnover,
    turnover_aggregates,
)
from tickflow.operators.social import (
    MENTION_WINDOW,
    REACTION_MINUTES,
    minute_mentions,
    moving_mention_counts,
    trading_after_posts,
)
from tickflow.operators.tagging import KeywordTagger
from tickflow.operators.trades import timestamped_trades
from tickflow.storage.store import Store
from tickflow.storage.workspace import cached
from tickflow.streaming.runner import DEFAULT_TRIGGER, Trigger, start_stream

_POST_VERSION_COLUMNS = ("post_id", "created_utc", "title", "selftext")
_REACTION_WINDOW = REACTION_MINUTES * MINUTE


def start_mention_counts(
    posts: DataFrame,
    markets: DataFrame,
    store: Store,
    checkpoint: str,
    trigger: Trigger = DEFAULT_TRIGGER,
) -> list[StreamingQuery]:
    """Count the distinct posts that mention each symbol over a one-hour sliding window."""
    tagger = KeywordTagger(markets)
    table = store.mention_counts

    def extract_mentions(batch: DataFrame) -> DataFrame:
        return minute_mentions(tagger.tag(batch))

    def write_batch(mentions: DataFrame, _: str) -> None:
        affected_periods = table.around(
            store.mentions.upsert(mentions), before=MENTION_WINDOW
        )
        window_mentions = store.mentions.read_periods(
            table.around(affected_periods, after=MENTION_WINDOW)
        )
        table.replace_periods(
            moving_mention_counts(window_mentions).filter(table.is_in(affected_periods))
        )

    return [
        start_stream(
            posts.select(*_POST_VERSION_COLUMNS),
            write_batch,
            checkpoint,
            trigger,
            prepare=extract_mentions,
        )
    ]


def start_post_trade_join(
    posts: DataFrame,
    trades: DataFrame,
    markets: DataFrame,
    store: Store,
    checkpoint: str,
    trigger: Trigger = DEFAULT_TRIGGER,
) -> list[StreamingQuery]:
    """Track trading activity in the five minutes after each mention of a symbol.

    A row-level stream-stream join would pair every post about a busy symbol with each of its
    trades, so trades are pre-aggregated by minute before the join. Either side may arrive first.
    """
    tagger = KeywordTagger(markets)
    table = store.post_reactions
    minute = floor_time("event_ts", MINUTE).alias("minute")
    trades_and_posts = (
        timestamped_trades(trades)
        .select("symbol", minute, "price", "quantity")
        .unionByName(
            posts.select(struct(*_POST_VERSION_COLUMNS).alias("post")),
            allowMissingColumns=True,
        )
    )

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        return batch.groupBy("symbol", "minute", "post").agg(*turnover_aggregates())

    def write_batch(batch: DataFrame, batch_name: str) -> None:
        is_post = col("post").isNotNull()
        turnover = batch.filter(~is_post).select("symbol", "minute", *TURNOVER_COLUMNS)
        with cached(
            minute_mentions(tagger.tag(batch.filter(is_post).select("post.*")))
        ) as mentions:
            post_periods, trade_periods = run_concurrently(
                store.spark,
                lambda: store.watched_mentions.upsert(mentions),
                lambda: store.turnover.accumulate(turnover, batch_name, _sum_by_minute),
            )
        affected_periods = {
            *post_periods,
            *table.around(trade_periods, before=_REACTION_WINDOW),
        }
        affected_mentions = store.watched_mentions.read_periods(affected_periods)
        window_turnover = store.turnover.read_periods(
            table.around(affected_periods, after=_REACTION_WINDOW)
        )
        table.replace_periods(trading_after_posts(affected_mentions, window_turnover))

    return [
        start_stream(
            trades_and_posts, write_batch, checkpoint, trigger, prepare=aggregate_batch
        )
    ]


def _sum_by_minute(turnover: DataFrame) -> DataFrame:
    return turnover.groupBy("symbol", "minute").agg(*summed_turnover())
