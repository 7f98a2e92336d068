"""Tests for model retraining: holdout metrics, data leakage, and edge-case or empty input."""

import math
import shutil
from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    floor,
    unix_millis,
    unix_seconds,
)

from tests.builders import (
    timestamp_at,
    make_candle,
    read_dataset_rows,
    make_df,
    market,
    millis_at,
    make_post,
    write_dataset,
)
from tests.comparison import assert_same_rows
from tickflow.models.direction import build_direction_features, predict_directions
from tickflow.models.normal_candles import score_recent_candles
from tickflow.models.regimes import cluster_regimes, label_regimes
from tickflow.models.sentiment import classify_posts
from tickflow.models.volume_forecast import forecast_volumes
from tickflow.operators.tagging import KeywordTagger, current_mentions
from tickflow.plans import models, social
from tickflow.schemas import CANDLE_SCHEMA, MARKET_SCHEMA, METADATA_SCHEMA, POST_SCHEMA
from tickflow.sources.datasets import read_dataset

PREDICTED_COLUMNS = {
    models.retrain_volume_forecast: "predicted",
    models.retrain_anomaly_model: "anomaly_score",
    models.post_sentiment_model: "predicted",
    models.cluster_trading_regimes: "regime",
    models.predict_price_direction: "rise_probability",
}
PARAMETRIZE_MODEL = pytest.mark.parametrize(
    "query", PREDICTED_COLUMNS, ids=lambda query: query.__name__
)


def _read_scores(spark, model_dir):
    return spark.read.json(f"{model_dir}/scores").first()


@PARAMETRIZE_MODEL
def test_edge_case_rows_get_non_null_finite_predictions(spark, odd_dir, query):
    values = query(spark, odd_dir).toArrow()[PREDICTED_COLUMNS[query]].to_pylist()
    assert values and None not in values
    assert all(math.isfinite(value) for value in values if isinstance(value, float))


@PARAMETRIZE_MODEL
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).count() == 0


def test_volume_forecast_beats_naive_baseline(spark, sample_dir, tmp_path):
    candles_df = read_dataset(spark, sample_dir, "trade_indicators")
    forecasts = forecast_volumes(candles_df, str(tmp_path)).toArrow().to_pandas()

    valid = (
        candles_df.toArrow()
        .to_pandas()
        .query("0 <= volume < inf")
        .sort_values("window_start")
    )
    valid["actual"] = np.log1p(valid["volume"])
    valid["naive"] = valid.groupby("symbol")["actual"].shift()
    times = valid["window_start"].unique()
    holdout = valid[valid["window_start"] > times[math.ceil(4 * len(times) / 5) - 1]]
    columns = ["symbol", "window_start", "actual", "naive"]
    assert_same_rows(forecasts[columns].values, holdout[columns].dropna().values)

    def compute_rmse(column: str) -> float:
        return math.sqrt(((forecasts[column] - forecasts["actual"]) ** 2).mean())

    assert compute_rmse("predicted") <= 0.9 * compute_rmse("naive")
    saved_scores = _read_scores(spark, tmp_path)
    assert saved_scores.rmse == pytest.approx(compute_rmse("predicted"))
    assert saved_scores.naive_rmse == pytest.approx(compute_rmse("naive"))


def test_volume_does_not_leak_into_current_or_earlier_forecasts(spark, tmp_path):
    def run_forecast(spike: float):
        volumes = [spike if minute == 95 else 1.0 + minute % 7 for minute in range(100)]
        candles_df = make_df(
            spark,
            CANDLE_SCHEMA,
            [make_candle(i, volume=volumes[i]) for i in range(100)],
        )
        forecasts_df = forecast_volumes(candles_df, f"{tmp_path}/{spike}")
        return forecasts_df.where(col("window_start") <= timestamp_at(minutes=95)).drop(
            "actual"
        )

    assert_same_rows(run_forecast(1.0), run_forecast(1e6))


def test_sentiment_model_trains_on_oldest_80_percent(spark, sample_dir, tmp_path):
    inputs = (
        read_dataset(spark, sample_dir, name)
        for name in ("social_posts", "post_labels")
    )
    scored = (
        classify_posts(*inputs, str(tmp_path))
        .toArrow()
        .to_pandas()
        .set_index("post_id")
    )

    post_versions = sorted(
        read_dataset_rows(sample_dir, "social_posts"),
        key=lambda row: row["ingested_at"],
    )
    created_at_by_id = {row["post_id"]: row["created_utc"] for row in post_versions}
    labelled_ids = {
        row["post_id"] for row in read_dataset_rows(sample_dir, "post_labels")
    } & set(created_at_by_id)
    sorted_ids = sorted(
        labelled_ids, key=lambda post_id: (created_at_by_id[post_id], post_id)
    )
    train_ids = sorted_ids[: math.ceil(4 * len(sorted_ids) / 5)]
    splits = dict.fromkeys(created_at_by_id, "unlabelled") | dict.fromkeys(
        sorted_ids, "test"
    )
    assert scored["split"].to_dict() == splits | dict.fromkeys(train_ids, "train")

    accuracy = scored.query("split == 'test'").eval("label == predicted").mean()
    assert accuracy >= 0.65
    assert _read_scores(spark, tmp_path).accuracy == pytest.approx(accuracy)


def test_holdout_labels_do_not_affect_sentiment_predictions(spark, odd_dir, tmp_path):
    scored_df = models.post_sentiment_model(spark, odd_dir)
    holdout_ids = {row.post_id for row in scored_df.where("split = 'test'").collect()}
    relabelled_rows = [
        row | {"sentiment": "unseen"} if row["post_id"] in holdout_ids else row
        for row in read_dataset_rows(odd_dir, "post_labels")
    ]
    relabelled_dir = shutil.copytree(odd_dir, tmp_path / "data")
    write_dataset(relabelled_dir, "post_labels", relabelled_rows)
    rescored_df = models.post_sentiment_model(spark, str(relabelled_dir))
    assert_same_rows(rescored_df.drop("label"), scored_df.drop("label"))


def test_regime_clusters_converge_and_beat_quadrant_baseline(
    spark, sample_dir, tmp_path
):
    regimes_df = cluster_regimes(
        read_dataset(spark, sample_dir, "trade_indicators"), str(tmp_path)
    )
    hourly = regimes_df.toArrow().to_pandas()
    features = hourly[["activity", "price_range"]]
    scaled = (features - features.mean()) / features.std(ddof=0)

    def compute_inertia(labels) -> float:
        return (
            ((scaled - scaled.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    centroids = scaled.groupby(hourly["regime"]).mean()
    nearest_centroid = (
        ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (nearest_centroid == hourly["regime"]).mean() >= 0.98
    assert compute_inertia(hourly["regime"]) <= compute_inertia(
        [scaled[column] > 0 for column in scaled]
    )
    assert_same_rows(
        label_regimes(regimes_df.drop("regime"), str(tmp_path)), regimes_df
    )


def test_flags_normal_volume_with_unusually_low_trade_count(spark, tmp_path):
    rng, rows = Random(1), []
    for minute in range(500):
        trade_count = round(rng.lognormvariate(3, 0.8)) + 1
        volume = trade_count * rng.uniform(0.8, 1.2)
        high = rng.uniform(1.01, 1.02)
        rows.append(
            make_candle(minute, trade_count=trade_count, volume=volume, high_price=high)
        )
    rows[450] |= {"trade_count": 10, "volume": 50.0}
    scored_df = score_recent_candles(make_df(spark, CANDLE_SCHEMA, rows), str(tmp_path))
    assert scored_df.count() == 100
    assert_same_rows(
        scored_df.where("is_anomaly").select("window_start"),
        [(timestamp_at(minutes=450),)],
    )


def test_direction_model_learns_trend_but_not_random_walk(spark, tmp_path):
    def evaluate_accuracy(name: str, closes: np.ndarray) -> float:
        candles_df = make_df(
            spark,
            CANDLE_SCHEMA,
            [make_candle(*args) for args in enumerate(closes.tolist())],
        )
        empty_feeds = make_df(spark, METADATA_SCHEMA, []), make_df(
            spark, POST_SCHEMA, []
        )
        markets_df = make_df(spark, MARKET_SCHEMA, [market("AAA", "ket")])
        predict_directions(candles_df, *empty_feeds, markets_df, f"{tmp_path}/{name}")
        return _read_scores(spark, tmp_path / name).accuracy

    assert evaluate_accuracy("waves", 100 + np.sin(np.arange(2000) / 30)) > 0.85
    assert (
        evaluate_accuracy(
            "walk", 100 + np.random.default_rng(1).normal(0, 0.1, 2000).cumsum()
        )
        < 0.65
    )


def _make_leading_signal_data(spark, feed: str) -> list:
    """Generate random half-hour price moves whose only leading signal is one poll or synthetic post."""
    rng, candles, polls, posts = Random(4), [], [], []
    for minute in range(0, 8000, 40):
        is_rising = rng.random() < 0.5
        price = rng.uniform(90, 110)
        candles += [
            make_candle(minute, price),
            make_candle(minute + 5, price + (1 if is_rising else -1)),
        ]
        price_change = {"price_change_percentage_1h_in_currency": float(is_rising)}
        if feed == "vendor":
            polls.append(
                {"symbol": "AAA", "polled_at": millis_at(60 * minute)} | price_change
            )
        elif is_rising:
            posts.append(make_post(str(minute), "ket", 60 * minute))
    markets_df = make_df(spark, MARKET_SCHEMA, [market("AAA", "ket")])
    feeds = (CANDLE_SCHEMA, candles), (METADATA_SCHEMA, polls), (POST_SCHEMA, posts)
    return [*(make_df(spark, *args) for args in feeds), markets_df]


@pytest.mark.parametrize("feed", ["vendor", "forum"])
def test_direction_model_learns_from_each_feed_without_lookahead(spark, tmp_path, feed):
    candles_df, polls_df, posts_df, markets_df = _make_leading_signal_data(spark, feed)
    predict_directions(candles_df, polls_df, posts_df, markets_df, str(tmp_path))
    assert _read_scores(spark, tmp_path).accuracy > 0.95

    cutoff_ms = millis_at(60 * 4006)
    tagger = KeywordTagger(markets_df)
    as_of_feeds = polls_df.where(col("polled_at") <= cutoff_ms), posts_df.where(
        col("ingested_at") < cutoff_ms
    )
    as_of_features_df, full_features_df = (
        build_direction_features(
            candles_df, input_polls_df, tagger.tag(input_posts_df)
        ).where(unix_millis("window_start") < cutoff_ms)
        for input_polls_df, input_posts_df in (as_of_feeds, (polls_df, posts_df))
    )
    assert_same_rows(as_of_features_df, full_features_df)


def test_streaming_sentiment_matches_saved_model_predictions(spark, sample_dir):
    posts_df, markets_df = (
        read_dataset(spark, sample_dir, name) for name in ("social_posts", "markets")
    )
    predictions_df = models.post_sentiment_model(spark, sample_dir)
    scored_df = current_mentions(posts_df, markets_df).join(predictions_df, "post_id")
    hourly_window = Window.partitionBy(
        "symbol", floor(unix_seconds("created_at") / 3600)
    )
    sentiment_score = expr("int(predicted = 'bullish') - int(predicted = 'bearish')")
    aggregates = count("*").over(hourly_window), avg(sentiment_score).over(
        hourly_window
    )
    expected_df = scored_df.select("symbol", "post_id", "predicted", *aggregates)
    assert_same_rows(
        social.posts_to_sentiment(spark, sample_dir).drop("hour_start"), expected_df
    )
