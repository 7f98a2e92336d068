"""Predict whether the close rises in five minutes, using logistic regression on all three feeds.

Features are point-in-time correct as of the candle's end: vendor metrics are available from their
poll time, and posts from their first ingestion time.
"""

import logging

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    avg,
    col,
    count,
    explode,
    greatest,
    lit,
    try_divide,
)

from tickflow.functions.clock import MINUTE, floor_time, from_millis, shift
from tickflow.functions.numbers import finite_or_null, zero_if_null, percent_change
from tickflow.models.evaluation import write_metrics, training_cutoff
from tickflow.operators.anomalies import HISTORY, score_blocks
from tickflow.operators.indicators import (
    time_ordered_window,
    simple_rsi,
    valid_closes,
    with_changes,
)
from tickflow.operators.tagging import KeywordTagger
from tickflow.schemas import CANDLE_KEY
from tickflow.series.blocks import BLOCK_COL, drop_overlap_rows
from tickflow.series.joins import as_of_join
from tickflow.storage.workspace import materialize

log = logging.getLogger(__name__)

HORIZON = 5 * MINUTE

_MOMENTUM_CANDLES = (1, 5, 15)
_ATTENTION_MINUTES = 30
_MAX_ITERATIONS = 200


def predict_directions(
    candles: DataFrame,
    metadata: DataFrame,
    posts: DataFrame,
    markets: DataFrame,
    output_dir: str,
) -> DataFrame:
    """Train on the earliest 80% of timestamps and predict each later candle's rise probability.

    ``rose`` is the actual outcome, or null if there is no candle exactly five minutes later. The
    model, its accuracy and the majority-class baseline are saved under a new ``output_dir``.
    """
    features = build_direction_features(
        candles, metadata, KeywordTagger(markets).tag(posts)
    )
    examples = materialize(features, "direction-examples").withColumns(
        {"features": array_to_vector("features"), "label": col("rose").cast("double")}
    )
    cutoff = training_cutoff(examples, "window_start")
    # Labels observed after the cutoff would leak the test period into training.
    train_df = examples.filter(shift("window_start", HORIZON) <= cutoff).dropna(
        subset="rose"
    )
    test_df = examples.filter(col("window_start") > cutoff)
    if train_df.isEmpty():
        return _select_predictions(test_df, lit(0.5))

    model = LogisticRegression(regParam=0.01, maxIter=_MAX_ITERATIONS, tol=1e-4).fit(
        train_df
    )
    if model.summary.totalIterations >= _MAX_ITERATIONS:
        log.warning(
            "the direction model has not converged after %d iterations", _MAX_ITERATIONS
        )
    model.save(f"{output_dir}/model")
    scored = LogisticRegressionModel.load(f"{output_dir}/model").transform(test_df)
    predictions = _select_predictions(scored, 1 - vector_to_array("probability")[0])
    positive_rate = avg(col("rose").cast("double"))
    metrics = {
        "rows": count("rose"),
        "accuracy": avg((col("predicted_rise") == col("rose")).cast("double")),
        "majority_accuracy": greatest(positive_rate, 1 - positive_rate),
    }
    write_metrics(predictions, metrics, output_dir)
    return predictions


def build_direction_features(
    candles: DataFrame, metadata: DataFrame, tagged_posts: DataFrame
) -> DataFrame:
    """Return one row per valid candle with its ``features`` and the label ``rose``."""
    vendor_metrics = metadata.select(
        "symbol",
        "polled_at",
        "market_cap_rank",
        col("price_change_percentage_1h_in_currency").alias("change_1h"),
        col("price_change_percentage_24h_in_currency").alias("change_24h"),
    )
    future_closes = valid_closes(candles).select(
        "symbol",
        shift("window_start", -HORIZON).alias("window_start"),
        col("close_price").alias("later_price"),
    )
    joined = (
        as_of_join(
            _compute_indicators(candles),
            vendor_metrics,
            "symbol",
            "window_end",
            from_millis("polled_at"),
        )
        .join(_count_recent_posts(tagged_posts), list(CANDLE_KEY), "left")
        .join(future_closes, list(CANDLE_KEY), "left")
    )
    signals = [
        *(col(f"change_{lag}") for lag in _MOMENTUM_CANDLES),
        col("above_vwap"),
        (col("rsi") - 50) / 50,
        col("zscore"),
        col("match.change_1h"),
        col("match.change_24h"),
        try_divide(lit(1), "match.market_cap_rank"),
        col("recent_posts"),
    ]
    # asinh leaves small values almost unchanged and compresses outliers from bad ticks.
    features = array(
        *(asinh(zero_if_null(finite_or_null(signal))) for signal in signals)
    )
    label = col("later_price") > col("close_price")
    return joined.select(
        "symbol", "window_start", features.alias("features"), label.alias("rose")
    )


def _compute_indicators(candles: DataFrame) -> DataFrame:
    """Compute momentum, RSI and the volume z-score in a single pass over the same blocks."""
    closes = valid_closes(candles, "window_end", "vwap", "volume")
    blocks = with_changes(
        closes.withColumn("volume", finite_or_null("volume")), HISTORY // MINUTE
    )
    indicators = {
        "rsi": simple_rsi(),
        "above_vwap": percent_change("vwap", "close_price"),
    }
    for lag in _MOMENTUM_CANDLES:
        lagged_close = F.lag("close_price", lag).over(time_ordered_window())
        indicators[f"change_{lag}"] = percent_change(lagged_close, "close_price")
    return drop_overlap_rows(score_blocks(blocks.withColumns(indicators))).drop(
        BLOCK_COL
    )


def _count_recent_posts(tagged_posts: DataFrame) -> DataFrame:
    """Count posts first ingested in the 30 minutes up to each candle's end, per symbol."""
    window_starts = [
        shift("minute", offset * MINUTE) for offset in range(_ATTENTION_MINUTES)
    ]
    return (
        tagged_posts.select(
            "post_id", "ingested_at", explode("mentions.symbol").alias("symbol")
        )
        .groupBy("post_id", "symbol")
        .agg(floor_time(from_millis(F.min("ingested_at")), MINUTE).alias("minute"))
        .groupBy("symbol", "minute")
        .count()
        .withColumn("window_start", explode(array(*window_starts)))
        .groupBy(*CANDLE_KEY)
        .agg(F.sum("count").alias("recent_posts"))
    )


def _select_predictions(scored: DataFrame, probability: Column) -> DataFrame:
    return scored.select(
        "symbol",
        "window_start",
        probability.alias("rise_probability"),
        (probability > 0.5).alias("predicted_rise"),
        "rose",
    )
