"""Hourly sentiment per symbol from the stream of forum posts, updated when posts are edited."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    struct,
    try_divide,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tickflow.functions.clock import HOUR, floor_time, from_seconds
from tickflow.operators.tagging import KeywordTagger
from tickflow.storage.store import Store
from tickflow.streaming.runner import DEFAULT_TRIGGER, Trigger, start_stream

_DIRECTIONAL_LABELS = ("bullish", "bearish")


def start_sentiment_job(
    posts: DataFrame,
    markets: DataFrame,
    predict: Callable[[DataFrame], DataFrame],
    store: Store,
    checkpoint: str,
    trigger: Trigger = DEFAULT_TRIGGER,
) -> list[StreamingQuery]:
    """Tag posts, score their sentiment with ``predict``, and re-aggregate the affected hours.

    The latest version of a post supersedes earlier ones, regardless of arrival order. It may also
    move the post to a different hour, so each batch looks up its post ids across all partitions.
    """
    tagger = KeywordTagger(markets)
    post_table = store.post_sentiments
    hourly_table = store.hourly_sentiment

    def score_posts(batch: DataFrame) -> DataFrame:
        tagged = tagger.tag(predict(batch).select(*batch.columns, "predicted"))
        hour_start = floor_time(from_seconds("created_utc"), HOUR)
        symbols = col("mentions.symbol")
        return _resolve_post_versions(
            tagged.withColumns({"hour_start": hour_start, "symbols": symbols})
        )

    def write_batch(batch: DataFrame, _: str) -> None:
        stored_versions = post_table.read().join(batch, "post_id", "semi")
        periods = post_table.periods_of(stored_versions.unionByName(batch))
        post_table.replace_periods(
            _resolve_post_versions(post_table.read_periods(periods).unionByName(batch))
        )
        # A symbol with no remaining posts in an hour keeps its row, with a count of zero.
        existing_keys = hourly_table.read_periods(periods).select(*hourly_table.key)
        mentions = _explode_mentions(post_table.read_periods(periods)).unionByName(
            existing_keys, allowMissingColumns=True
        )
        bullish, bearish = (
            count_if(col("predicted") == label) for label in _DIRECTIONAL_LABELS
        )
        net_sentiment = try_divide(bullish - bearish, count("post_id"))
        aggregates = count("post_id").alias("posts"), net_sentiment.alias(
            "net_sentiment"
        )
        hourly_table.replace_periods(
            mentions.groupBy(*hourly_table.key).agg(*aggregates)
        )

    post_versions = posts.select(
        "post_id", "ingested_at", "created_utc", "title", "selftext"
    )
    return [
        start_stream(
            post_versions, write_batch, checkpoint, trigger, prepare=score_posts
        )
    ]


def read_sentiments(store: Store) -> DataFrame:
    """Return each post's prediction per mentioned symbol, joined to the symbol's hourly summary."""
    join_key = struct(*store.hourly_sentiment.key).alias("hour")
    summaries = store.hourly_sentiment.read().select(join_key, "posts", "net_sentiment")
    mentions = _explode_mentions(store.post_sentiments.read()).select("*", join_key)
    return mentions.join(summaries, "hour").drop("hour")


def _resolve_post_versions(post_versions: DataFrame) -> DataFrame:
    """Return one row per post and hour, with ``symbols`` set only on the post's latest version."""
    latest = F.max(struct("ingested_at", "symbols", "predicted")).alias("last")
    key_columns = ["post_id", "hour_start"]
    latest_per_hour = (
        post_versions.groupBy(key_columns).agg(latest).select(*key_columns, "last.*")
    )
    is_latest = col("ingested_at") == F.max("ingested_at").over(
        Window.partitionBy("post_id")
    )
    return latest_per_hour.withColumn("symbols", when(is_latest, col("symbols")))


def _explode_mentions(posts: DataFrame) -> DataFrame:
    return posts.select(
        explode("symbols").alias("symbol"), "post_id", "predicted", "hour_start"
    )
