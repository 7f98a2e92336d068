"""Detect anomalous candles with a per-symbol Gaussian over volume, trade count and price range.

The anomaly score is the Mahalanobis distance. Unlike the volume z-score, it also detects unusual
combinations, such as high volume from very few trades. The model is a table of means and
covariances from one aggregation, so fitting and scoring scale like a group-by and a join.
"""

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    log,
    log1p,
    sqrt,
    struct,
)

from tickflow.functions.numbers import is_positive
from tickflow.models.evaluation import write_metrics, training_cutoff

# The 99.9th percentile of the Mahalanobis distance for a three-dimensional Gaussian.
DISTANCE_THRESHOLD = 4.033

_MIN_CANDLES = 30
_DIMENSIONS = range(3)

# Added to each variance so that constant features (e.g. for a pegged coin) can still be scored.
_RIDGE = 0.01


def score_recent_candles(candles: DataFrame, output_dir: str) -> DataFrame:
    """Fit on the earliest 80% of timestamps, save under a new ``output_dir`` and score the rest."""
    is_training = col("window_start") <= training_cutoff(
        _with_features(candles), "window_start"
    )
    fit_candle_profiles(candles.filter(is_training)).write.parquet(
        f"{output_dir}/model"
    )
    model = candles.sparkSession.read.parquet(f"{output_dir}/model")
    scored = score_candles(candles.filter(~is_training), model)
    anomaly_rate = avg(col("is_anomaly").cast("double"))
    write_metrics(
        scored, {"rows": count("*"), "flagged_share": anomaly_rate}, output_dir
    )
    return scored


def fit_candle_profiles(candles: DataFrame) -> DataFrame:
    """Fit a ``profile`` per symbol with enough candles, plus a pooled one under a null symbol."""
    features = col("features")
    profile = struct(
        *(avg(features[i]).alias(f"mean{i}") for i in _DIMENSIONS),
        *(
            covar_pop(features[i], features[j]).alias(f"covariance{i}{j}")
            for i, j in combinations_with_replacement(_DIMENSIONS, 2)
        ),
    )
    profiles = (
        _with_features(candles)
        .rollup("symbol")
        .agg(count("*").alias("candles"), profile.alias("profile"))
    )
    return profiles.filter((col("candles") >= _MIN_CANDLES) | col("symbol").isNull())


def score_candles(candles: DataFrame, model: DataFrame) -> DataFrame:
    """Score valid candles against their symbol's profile, falling back to the pooled profile."""
    pooled_profile = model.filter(col("symbol").isNull()).select("profile").scalar()
    return (
        _with_features(candles)
        .join(model, "symbol", "left")
        .withColumn("profile", coalesce("profile", pooled_profile))
        .select(
            "symbol",
            "window_start",
            "volume",
            "trade_count",
            "price_range",
            _mahalanobis_distance(col("features"), col("profile")).alias(
                "anomaly_score"
            ),
        )
        .withColumn("is_anomaly", col("anomaly_score") > DISTANCE_THRESHOLD)
    )


def _with_features(candles: DataFrame) -> DataFrame:
    has_positive_prices = is_positive("low_price") & is_positive("high_price")
    valid_candles = candles.filter(
        is_positive("volume")
        & (col("trade_count") > 0)
        & has_positive_prices
        & (col("high_price") >= col("low_price"))
    )
    basis_points = 10_000 * col("price_range")
    features = array(log("volume"), log("trade_count"), log1p(basis_points))
    with_range = valid_candles.withColumn(
        "price_range", log("high_price") - log("low_price")
    )
    return with_range.withColumn("features", features)


def _mahalanobis_distance(features: Column, profile: Column) -> Column:
    """Compute the Mahalanobis distance, inverting the 3 x 3 covariance matrix using cofactors."""
    centered = [features[i] - profile[f"mean{i}"] for i in _DIMENSIONS]

    def covariance(i: int, j: int) -> Column:
        i, j = sorted((i % 3, j % 3))
        return profile[f"covariance{i}{j}"] + (_RIDGE if i == j else 0.0)

    def cofactor(i: int, j: int) -> Column:
        diagonal_product = covariance(i + 1, j + 1) * covariance(i + 2, j + 2)
        return diagonal_product - covariance(i + 1, j + 2) * covariance(i + 2, j + 1)

    determinant = sum(covariance(0, j) * cofactor(0, j) for j in _DIMENSIONS)
    quadratic_form = sum(
        (1 if i == j else 2) * centered[i] * centered[j] * cofactor(i, j)
        for i, j in combinations_with_replacement(_DIMENSIONS, 2)
    )
    return sqrt(F.abs(quadratic_form / determinant))
