"""Streaming anomaly detection that handles late and revised candles.

State is kept in a volume history table rather than the streaming state store, so late candles are
never dropped and the result does not depend on micro-batch boundaries.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, lit, when
from pyspark.sql.streaming import StreamingQuery

from tickflow.functions.clock import EPOCH, MINUTE
from tickflow.operators.anomalies import HISTORY, THRESHOLD, find_volume_anomalies
from tickflow.operators.candles import newest_revisions
from tickflow.schemas import ANOMALY_SCHEMA, VOLUME_VERSION_SCHEMA
from tickflow.storage.store import Store
from tickflow.streaming.runner import DEFAULT_TRIGGER, Trigger, start_stream

# How long after its start time a candle can still affect an anomaly score.
_LOOKBACK = HISTORY + MINUTE


def start_anomaly_job(
    candles: DataFrame,
    store: Store,
    checkpoint: str,
    trigger: Trigger = DEFAULT_TRIGGER,
    threshold: float = THRESHOLD,
) -> list[StreamingQuery]:
    """Flag streamed candles whose volume z-score against recent history exceeds ``threshold``.

    Candle revisions are deduplicated by keeping the latest ``written_at``. If that column is
    missing, the last revision to arrive is used.
    """
    if "written_at" not in candles.columns:
        candles = candles.withColumn("written_at", current_timestamp())
    revisions = candles.filter(col("symbol").isNotNull()).select(*VOLUME_VERSION_SCHEMA)

    def write_batch(batch_df: DataFrame, _: str) -> None:
        recompute_anomalies(store, batch_df, threshold)

    return [
        start_stream(
            revisions, write_batch, checkpoint, trigger, prepare=newest_revisions
        )
    ]


def seed_anomalies(
    store: Store, candles: DataFrame, threshold: float = THRESHOLD
) -> None:
    """Backfill history and anomalies from stored candles. Any streamed revision takes precedence."""
    revisions = candles.withColumn("written_at", lit(EPOCH)).select(
        *VOLUME_VERSION_SCHEMA
    )
    recompute_anomalies(store, revisions, threshold)


def recompute_anomalies(
    store: Store, revisions: DataFrame, threshold: float = THRESHOLD, noise: float = 0
) -> list[datetime]:
    """Merge candle revisions into the volume history and rescore the affected periods.

    An anomaly that is no longer detected stays in the table marked as ``withdrawn``, so downstream
    consumers can see the retraction. Returns the rescored periods.
    """
    history = store.volume_history
    table = store.anomalies
    changed_periods = history.merge(
        revisions,
        lambda existing_df: newest_revisions(existing_df.unionByName(revisions)),
    )
    affected_periods = table.around(changed_periods, after=_LOOKBACK)
    history_df = history.read_periods(
        history.around(affected_periods, before=_LOOKBACK)
    )
    anomalies = find_volume_anomalies(history_df, threshold, noise).filter(
        table.is_in(affected_periods)
    )
    merged_df = (
        table.read_periods(affected_periods)
        .select(*table.key)
        .join(anomalies, list(table.key), "full")
    )
    table.replace_periods(
        merged_df.withColumn("withdrawn", col("anomaly_score").isNull())
    )
    return affected_periods


def read_anomalies(store: Store) -> DataFrame:
    """Return the stored anomalies that have not been withdrawn."""
    return store.anomalies.read().filter(~col("withdrawn")).select(*ANOMALY_SCHEMA)


def compare_anomalies(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Compare two table snapshots and label each anomaly ``kept``, ``added`` or ``withdrawn``."""
    key_cols = ["symbol", "detected_at"]
    status = (
        when(col("anomaly_score").isNull(), "withdrawn")
        .when(col("was_there"), "kept")
        .otherwise("added")
    )
    joined_df = before_df.select(*key_cols, lit(True).alias("was_there")).join(
        after_df, key_cols, "full"
    )
    return joined_df.select(*key_cols, status.alias("status"), "anomaly_score")
