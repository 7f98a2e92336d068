"""Detect candles whose volume is far above their symbol's recent history."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    isnan,
    stddev_samp,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from tickflow.functions.clock import (
    MICROSECOND,
    MINUTE,
    duration_micros,
    shift,
    utc_hour,
)
from tickflow.functions.numbers import is_finite, is_non_negative
from tickflow.series import ranks
from tickflow.series.blocks import (
    BLOCK_COL,
    block_window,
    drop_overlap_rows,
    with_lookback,
)
from tickflow.series.breaks import find_range_breaks
from tickflow.series.joins import MATCH_COL, lookback_join

# A volume is anomalous if its z-score over the trailing HISTORY window exceeds THRESHOLD.
THRESHOLD = 3.0
HISTORY = 30 * MINUTE

COOLDOWN = 30 * MINUTE

# For volumes recomputed as sums of doubles, a standard deviation up to this fraction of the mean
# is floating-point error.
ROUNDING_TOLERANCE = 1e-9

# Scales a median absolute deviation to the standard deviation of a normal distribution.
_MAD_TO_SD = 1.4826


def volume_scores(
    candles: DataFrame, history: timedelta = HISTORY, noise: float = 0
) -> DataFrame:
    """Compute each finite volume's z-score against its symbol's volumes in ``[t - history, t)``.

    Adds ``history_count``, ``mean_volume``, ``sd_volume`` and ``zscore``. Minutes without a candle
    are skipped, not zero-filled. The z-score is null if the window has fewer than two volumes or
    zero variance. If ``noise`` is set, it is also null when the standard deviation is at most that
    fraction of the mean.
    """
    with_overlap = with_lookback(
        candles.filter(is_finite("volume")), "window_start", history
    )
    scored = drop_overlap_rows(score_blocks(with_overlap, history)).drop(BLOCK_COL)
    exceeds_noise = col("sd_volume") > noise * col("mean_volume")
    return (
        scored.withColumn("zscore", when(exceeds_noise, col("zscore")))
        if noise
        else scored
    )


def score_blocks(candle_blocks: DataFrame, history: timedelta = HISTORY) -> DataFrame:
    """Add the ``volume_scores`` columns to candle blocks that already include lookback rows."""
    history_window = _trailing_window("window_start", history)
    statistics = {
        "history_count": count("volume").over(history_window),
        "mean_volume": avg("volume").over(history_window),
        "sd_volume": stddev_samp("volume").over(history_window),
    }
    zscore = try_divide(col("volume") - col("mean_volume"), "sd_volume")
    return candle_blocks.withColumns(statistics).withColumn("zscore", zscore)


def _trailing_window(time_col: str, duration: timedelta) -> WindowSpec:
    return block_window("symbol", unix_micros(time_col)).rangeBetween(
        -duration_micros(duration), -1
    )


def detection_time() -> Column:
    """Return the end of the candle's minute, which is when an anomaly can be detected."""
    return shift("window_start", MINUTE)


def find_volume_anomalies(
    candles: DataFrame, threshold: float = THRESHOLD, noise: float = 0
) -> DataFrame:
    """Return candles whose volume z-score exceeds ``threshold``. Volume drops are not flagged."""
    series = candles.select("symbol", "window_start", "close_price", "volume")
    scored = volume_scores(series, noise=noise)
    return scored.filter((col("zscore") > threshold) & ~isnan("zscore")).select(
        detection_time().alias("detected_at"),
        "symbol",
        col("zscore").alias("anomaly_score"),
        "close_price",
        "volume",
    )


def raise_alerts(anomalies: DataFrame, cooldown: timedelta = COOLDOWN) -> DataFrame:
    """Return the anomalies that occur at least ``cooldown`` after their symbol's previous alert.

    ``held_back`` counts the anomalies each alert suppressed. They do not extend its cooldown.
    """
    # Negate the timestamps so that a trailing window covers the anomalies after each row.
    with_time_keys = anomalies.select(
        "symbol", "detected_at", "anomaly_score"
    ).withColumns(
        {
            "clock": unix_micros("detected_at"),
            "mirrored": timestamp_micros(-unix_micros("detected_at")),
        }
    )
    cooldown_window = _trailing_window("mirrored", cooldown - MICROSECOND)
    with_counts = drop_overlap_rows(
        with_lookback(with_time_keys, "mirrored", cooldown).withColumn(
            "held_back", count("*").over(cooldown_window)
        )
    ).drop(BLOCK_COL, "mirrored")
    alerts = find_range_breaks(
        with_counts, "symbol", "detected_at", "clock", duration_micros(cooldown)
    )
    return alerts.select("symbol", "detected_at", "anomaly_score", "held_back")


def extend_alerts(
    sent_alerts: DataFrame, anomalies: DataFrame, cooldown: timedelta
) -> DataFrame:
    """Combine the sent alerts with new alerts for anomalies outside their cooldowns.

    ``held_back`` is recomputed by attributing each anomaly to the latest preceding alert. Alerts
    that match no anomaly are dropped.
    """
    alert_cols = ["symbol", "detected_at", "anomaly_score"]

    def join_latest_alert(alerts: DataFrame) -> DataFrame:
        join_inputs = anomalies.select(alert_cols), alerts.select(alert_cols)
        return lookback_join(
            *join_inputs, "symbol", "detected_at", "detected_at", cooldown - MICROSECOND
        )

    new_alerts = raise_alerts(
        join_latest_alert(sent_alerts).filter(col(MATCH_COL).isNull()), cooldown
    )
    is_suppressed = col("detected_at") > col(f"{MATCH_COL}.detected_at")
    by_alert = join_latest_alert(sent_alerts.unionByName(new_alerts)).groupBy(
        "symbol", MATCH_COL
    )
    alerts = by_alert.agg(count_if(is_suppressed).alias("held_back"))
    return alerts.select("symbol", f"{MATCH_COL}.*", "held_back")


def hourly_baselines(candles: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Compute the median volume, MAD and alert threshold per symbol and UTC hour of day.

    Medians are robust to the spikes that the baseline is meant to detect. Each group holds at most
    60 candles per day of history.
    """
    keys = ["symbol", "hour_of_day"]
    hour = utc_hour("window_start")
    volumes = candles.filter(is_non_negative("volume")).withColumn("hour_of_day", hour)
    ranked_volumes = ranks.with_ranks(
        ranks.count_values(volumes, keys, "volume"), keys, "volume"
    )
    median_volume = ranks.median("volume", Window.partitionBy(*keys))
    deviations = ranked_volumes.withColumn("median_volume", median_volume).withColumn(
        "distance", F.abs(col("volume") - col("median_volume"))
    )
    return (
        ranks.with_ranks(deviations, keys, "distance")
        .groupBy(*keys)
        .agg(
            F.sum(ranks.FREQUENCY_COL).alias("candles"),
            F.max("median_volume").alias("median_volume"),
            ranks.median("distance").alias("mad_volume"),
        )
        .withColumn(
            "alert_volume",
            col("median_volume") + threshold * _MAD_TO_SD * col("mad_volume"),
        )
    )
