"""Reports on forum mentions of each symbol and the market activity that follows them."""

from pyspark.sql import DataFrame, SparkSession

from tickflow.models.sentiment import classify_posts, load_predictor
from tickflow.operators import social
from tickflow.operators.tagging import (
    KeywordTagger,
    current_mentions,
    keyword_hits,
    get_latest_posts,
)
from tickflow.plans.run import RunContext
from tickflow.sources.datasets import read_dataset, stream_dataset
from tickflow.storage.workspace import materialize
from tickflow.streaming.runner import AVAILABLE_NOW, await_all
from tickflow.streaming.sentiment import read_sentiments, start_sentiment_job
from tickflow.streaming.social import start_mention_counts, start_post_trade_join


def _read_mentions(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    posts = read_dataset(spark, data_dir, "social_posts")
    return current_mentions(posts, read_dataset(spark, data_dir, "markets"), *columns)


def tag_posts_whole_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each post with its symbols, distinguishing whole-word from substring matches."""
    return _read_mentions(spark, data_dir).drop("created_at")


def keyword_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the posts that match each keyword, and how many match it as a whole word."""
    posts = read_dataset(spark, data_dir, "social_posts")
    return keyword_hits(posts, read_dataset(spark, data_dir, "markets"))


def social_buzz_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate forum activity and traded volume by symbol and hour."""
    mentions = _read_mentions(
        spark, data_dir, "subreddit", "score", "num_comments", "upvote_ratio"
    )
    return social.hourly_social_activity(
        mentions, read_dataset(spark, data_dir, "trade_indicators")
    )


def symbol_co_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence counts and lift for symbols mentioned in the same post."""
    tagger = KeywordTagger(read_dataset(spark, data_dir, "markets"))
    posts = get_latest_posts(
        tagger.tag(read_dataset(spark, data_dir, "social_posts")), "mentions"
    )
    return social.co_mentions(materialize(social.symbol_sets(posts), "symbol-sets"))


def post_price_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each mentioned symbol's price change over the fifteen minutes after a post."""
    candles = read_dataset(spark, data_dir, "trade_indicators")
    return social.price_impact(_read_mentions(spark, data_dir), candles)


def stream_mention_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct posts per symbol over a sliding one-hour window of the post stream."""
    run = RunContext(spark, "mention-counts")
    posts = stream_dataset(spark, data_dir, "social_posts")
    markets = read_dataset(spark, data_dir, "markets")
    await_all(
        start_mention_counts(posts, markets, run.store, run.checkpoint, AVAILABLE_NOW)
    )
    return run.store.mention_counts.read()


def stream_post_trade_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the post and trade streams to aggregate trades in the five minutes after each mention."""
    run = RunContext(spark, "post-reactions")
    posts = stream_dataset(spark, data_dir, "social_posts")
    trades = stream_dataset(spark, data_dir, "trades")
    markets = read_dataset(spark, data_dir, "markets")
    await_all(
        start_post_trade_join(
            posts, trades, markets, run.store, run.checkpoint, AVAILABLE_NOW
        )
    )
    return run.store.post_reactions.read()


def posts_to_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the sentiment model, score the post stream, and aggregate by symbol and hour."""
    run = RunContext(spark, "sentiment-feed")
    markets = read_dataset(spark, data_dir, "markets")
    training_inputs = (
        read_dataset(spark, data_dir, name) for name in ("social_posts", "post_labels")
    )
    classify_posts(*training_inputs, run.path("model"))
    predict = load_predictor(spark, run.path("model"))
    posts = stream_dataset(spark, data_dir, "social_posts")
    await_all(
        start_sentiment_job(
            posts, markets, predict, run.store, run.checkpoint, AVAILABLE_NOW
        )
    )
    return read_sentiments(run.store)
