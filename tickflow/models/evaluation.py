"""Time-based train/test splitting and metrics output, shared by the retraining jobs."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from tickflow.functions.clock import DAY, floor_time
from tickflow.series.blocks import with_running_aggregates


def training_size(total: int) -> int:
    """Return the number of oldest items to train on: 80% of ``total``, rounded up."""
    return -(-4 * total // 5)


def training_cutoff(df: DataFrame, time_col: str) -> Column:
    """Return the last training timestamp as a literal: the 80th percentile of distinct values."""
    timestamps = df.select(time_col).distinct()
    ranked = with_running_aggregates(
        timestamps,
        [],
        time_col,
        [floor_time(time_col, DAY)],
        {"position": (F.sum, lit(1))},
    )
    cutoff_df = ranked.filter(col("position") == training_size(timestamps.count()))
    return timestamp_micros(
        lit(cutoff_df.agg(unix_micros(F.max(time_col))).first()[0] or 0)
    )


def write_metrics(
    df: DataFrame, metrics: Mapping[str, Column], output_dir: str
) -> None:
    """Compute metrics on the test set and write them as a single JSON line next to the model."""
    summary = df.agg(*(metric.alias(name) for name, metric in metrics.items()))
    summary.write.json(f"{output_dir}/scores")
