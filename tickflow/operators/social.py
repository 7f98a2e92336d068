"""Forum activity compared with prices and volumes. Inputs come from ``operators.tagging``."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    explode,
    posexplode,
    size,
)

from tickflow.functions.clock import (
    HOUR,
    MINUTE,
    SECOND,
    floor_time,
    from_millis,
    from_seconds,
    to_interval_string,
    shift,
)
from tickflow.functions.numbers import finite_or_null, zero_if_null, percent_change
from tickflow.operators.candles import summed_turnover, window_bounds
from tickflow.operators.prices import with_recent_close
from tickflow.series.blocks import with_trailing_aggregates
from tickflow.series.joins import as_of_join
from tickflow.storage.workspace import materialize

MENTION_WINDOW = HOUR

# Number of whole minutes after a post over which trading is measured.
REACTION_MINUTES = 5


def hourly_social_activity(mentions: DataFrame, candles: DataFrame) -> DataFrame:
    """Aggregate posts, engagement and volume for each symbol and hour with posts or candles."""
    engagement = mentions.groupBy(
        "symbol", floor_time("created_at", HOUR).alias("hour_start")
    ).agg(
        count("*").alias("posts"),
        count_distinct("subreddit").alias("forums"),
        F.sum("score").alias("total_score"),
        F.sum("num_comments").alias("total_comments"),
        avg(finite_or_null("upvote_ratio")).alias("mean_upvote_ratio"),
    )
    hourly_volume = candles.groupBy(
        "symbol", floor_time("window_start", HOUR).alias("hour_start")
    ).agg(F.sum(finite_or_null("volume")).alias("volume"))
    count_columns = ["posts", "forums", "total_score", "total_comments"]
    valid_engagement = engagement.filter(col("hour_start").isNotNull())
    return valid_engagement.join(
        hourly_volume, ["symbol", "hour_start"], "full"
    ).fillna(0, count_columns)


def symbol_sets(posts: DataFrame) -> DataFrame:
    """Count the ``posts`` for each distinct non-empty set of mentioned ``symbols``."""
    post_symbols = posts.select(col("mentions.symbol").alias("symbols")).filter(
        size("symbols") > 0
    )
    return post_symbols.groupBy("symbols").agg(count("*").alias("posts"))


def co_mentions(set_counts: DataFrame) -> DataFrame:
    """Return co-mentioned symbol pairs with their ``lift`` over independent mentions.

    Pairs are generated from distinct sets rather than posts, with one output row per pair. Large
    sets are distributed across tasks by member before being exploded into pairs.
    """
    members = set_counts.select(
        "symbols", "posts", posexplode("symbols").alias("index", "symbol_a")
    )
    remaining_symbols = F.slice("symbols", col("index") + 2, size("symbols"))
    pairs = (
        members.groupBy("symbol_a", remaining_symbols.alias("partners"))
        .agg(F.sum("posts").alias("posts"))
        .select("symbol_a", explode("partners").alias("symbol_b"), "posts")
        .groupBy("symbol_a", "symbol_b")
        .agg(F.sum("posts").alias("posts_both"))
    )
    symbol_totals = members.groupBy("symbol_a").agg(F.sum("posts").alias("posts_a"))
    total_posts = set_counts.agg(F.sum("posts")).scalar()
    expected_count = col("posts_a").cast("double") * col("posts_b") / total_posts
    return (
        pairs.join(symbol_totals, "symbol_a")
        .join(symbol_totals.toDF("symbol_b", "posts_b"), "symbol_b")
        .select("symbol_a", "symbol_b", "posts_both", "posts_a", "posts_b")
        .withColumn("lift", col("posts_both") / expected_count)
    )


def price_impact(
    mentions: DataFrame, candles: DataFrame, horizon: timedelta = 15 * MINUTE
) -> DataFrame:
    """Compare each mentioned symbol's price at post time with its price ``horizon`` later."""
    priced = mentions.select(
        "post_id", "symbol", floor_time("created_at", SECOND).alias("created_at")
    )
    for name, delay in (("price_before", timedelta()), ("price_after", horizon)):
        matched = with_recent_close(priced, candles, shift("created_at", delay))
        priced = matched.select(*priced.columns, col("match.close_price").alias(name))
    return priced.withColumn(
        "change_pct", percent_change("price_before", "price_after")
    )


def explain_anomalies(
    anomalies: DataFrame,
    mentions: DataFrame,
    metadata: DataFrame,
    lookback: timedelta = 30 * MINUTE,
) -> DataFrame:
    """Enrich anomalies with the post count over ``lookback`` and the as-of market cap rank."""
    post_counts = (
        mentions.filter(col("created_at").isNotNull())
        .groupBy("symbol", col("created_at").alias("detected_at"))
        .agg(count("*").alias("posts"))
    )
    events = anomalies.select("symbol", "detected_at", "anomaly_score")
    ranks = metadata.select("symbol", "polled_at", "market_cap_rank")
    events_with_rank = as_of_join(
        events, ranks, "symbol", "detected_at", from_millis("polled_at")
    ).select(*events.columns, "match.market_cap_rank")
    # Materialize so that counting the rows does not recompute candle scoring and post tagging.
    timeline = materialize(
        events_with_rank.unionByName(post_counts, allowMissingColumns=True),
        "anomaly-posts",
    )
    trailing_counts = with_trailing_aggregates(
        timeline,
        "symbol",
        "detected_at",
        lookback,
        {"posts_before": (F.sum, "posts")},
        include_current=False,
    )
    return trailing_counts.filter(col("posts").isNull()).select(
        *events.columns,
        zero_if_null("posts_before").alias("posts_before"),
        "market_cap_rank"
    )


def minute_mentions(tagged_posts: DataFrame) -> DataFrame:
    """Return distinct ``(post_id, post_minute, symbol)`` across all versions of tagged posts."""
    minute = floor_time(from_seconds("created_utc"), MINUTE).alias("post_minute")
    mentions = tagged_posts.select(
        "post_id", minute, explode("mentions.symbol").alias("symbol")
    )
    return mentions.filter(col("post_minute").isNotNull()).distinct()


def moving_mention_counts(
    mentions: DataFrame, slide: timedelta = 15 * MINUTE
) -> DataFrame:
    """Count distinct posts per symbol in one-hour sliding windows that start every ``slide``."""
    window = F.window(
        "post_minute", to_interval_string(MENTION_WINDOW), to_interval_string(slide)
    )
    post_counts = mentions.groupBy("symbol", window).agg(
        count_distinct("post_id").alias("posts")
    )
    return post_counts.withColumns(window_bounds()).drop("window")


def trading_after_posts(mentions: DataFrame, turnover: DataFrame) -> DataFrame:
    """Inner-join each mention to its symbol's turnover over the next ``REACTION_MINUTES``.

    Turnover is pre-aggregated per candidate post minute, so each mention matches at most one row,
    however many posts and trades a busy symbol has.
    """
    post_minutes = [
        shift("minute", -(offset + 1) * MINUTE) for offset in range(REACTION_MINUTES)
    ]
    reaction_turnover = (
        turnover.withColumn("post_minute", explode(array(*post_minutes)))
        .groupBy("post_minute", "symbol")
        .agg(*summed_turnover())
    )
    return mentions.join(reaction_turnover, ["post_minute", "symbol"])
