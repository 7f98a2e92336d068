"""Model retraining queries. Each saves its model to a new ``folder`` and returns scored rows."""

from pyspark.sql import DataFrame, SparkSession

from tickflow.models.direction import predict_directions
from tickflow.models.normal_candles import score_recent_candles
from tickflow.models.regimes import cluster_regimes
from tickflow.models.sentiment import classify_posts
from tickflow.models.volume_forecast import forecast_volumes
from tickflow.sources.datasets import read_dataset
from tickflow.storage.workspace import Workspace


def retrain_volume_forecast(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Forecast log volume one step ahead over the last 20% of the time range."""
    candles = read_dataset(spark, data_dir, "trade_indicators")
    return forecast_volumes(candles, folder or Workspace(spark, "volume-forecast").root)


def retrain_anomaly_model(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Score recent candles against their symbol's baseline volume, trade count and range."""
    candles = read_dataset(spark, data_dir, "trade_indicators")
    return score_recent_candles(
        candles, folder or Workspace(spark, "normal-candles").root
    )


def post_sentiment_model(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Train on the labelled posts and classify every post as bullish, bearish or neutral."""
    return classify_posts(
        read_dataset(spark, data_dir, "social_posts"),
        read_dataset(spark, data_dir, "post_labels"),
        folder or Workspace(spark, "sentiment").root,
    )


def cluster_trading_regimes(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Cluster each symbol-hour into one of four regimes by activity and price range."""
    candles = read_dataset(spark, data_dir, "trade_indicators")
    return cluster_regimes(candles, folder or Workspace(spark, "regimes").root)


def predict_price_direction(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Predict the probability of a higher close five minutes after each recent candle."""
    return predict_directions(
        read_dataset(spark, data_dir, "trade_indicators"),
        read_dataset(spark, data_dir, "market_metadata"),
        read_dataset(spark, data_dir, "social_posts"),
        read_dataset(spark, data_dir, "markets"),
        folder or Workspace(spark, "direction").root,
    )
