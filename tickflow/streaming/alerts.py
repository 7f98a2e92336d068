"""Streaming pipeline from trade messages to published candles, anomalies and alerts."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import StreamingQuery

from tickflow.functions.clock import in_time_range
from tickflow.operators.anomalies import COOLDOWN, ROUNDING_TOLERANCE, raise_alerts
from tickflow.operators.candles import newest_revisions, decode_candle_updates
from tickflow.schemas import VOLUME_VERSION_SCHEMA
from tickflow.sources.topics import Topic
from tickflow.storage.store import Store
from tickflow.storage.workspace import cached
from tickflow.streaming.anomalies import recompute_anomalies
from tickflow.streaming.candles import CandleOutputs, start_candle_job
from tickflow.streaming.runner import (
    DEFAULT_TRIGGER,
    Trigger,
    start_stages,
    start_stream,
)
from tickflow.streaming.totals import IngestPolicy


def start_alert_chain(
    messages: DataFrame,
    topic: Topic,
    store: Store,
    checkpoint: str,
    trigger: Trigger = DEFAULT_TRIGGER,
) -> list[StreamingQuery]:
    """Publish updated candles to ``topic`` and maintain the anomalies and alerts derived from it.

    Late trades are never dropped, so these alerts can be withdrawn, unlike those in the
    ``send_alerts`` outbox.
    """
    outputs = CandleOutputs(store.candles, topic=topic, quarantine=store.bad_messages)

    def write_batch(revisions: DataFrame, _: str) -> None:
        recompute_alerts(
            store, min(recompute_anomalies(store, revisions, noise=ROUNDING_TOLERANCE))
        )

    def start_detection() -> list[StreamingQuery]:
        revisions = decode_candle_updates(topic.stream()).select(*VOLUME_VERSION_SCHEMA)
        alerts_checkpoint = f"{checkpoint}/alerts"
        return [
            start_stream(
                revisions,
                write_batch,
                alerts_checkpoint,
                trigger,
                prepare=newest_revisions,
            )
        ]

    return start_stages(
        trigger,
        lambda: start_candle_job(
            messages, outputs, checkpoint, trigger, IngestPolicy()
        ),
        start_detection,
    )


def recompute_alerts(
    store: Store, since: datetime, cooldown: timedelta = COOLDOWN
) -> None:
    """Recompute alerts from ``since`` onward. Anomalies before that time must be unchanged.

    Each symbol resumes from the alert whose cooldown was active at ``since``, if there is one.
    """
    table = store.standing_alerts
    key_cols = list(store.standing_alerts.key)
    first_period = table.around([since], before=cooldown)[0]
    periods = [
        start for start in store.anomalies.stored_periods() if start >= first_period
    ]
    existing_df = table.read_periods(periods)
    detected_at = col("detected_at")
    in_cooldown_df = existing_df.filter(
        ~col("withdrawn") & in_time_range(detected_at, since - cooldown, since)
    )
    candidates = (
        store.anomalies.read_periods(periods)
        .join(
            in_cooldown_df.select("symbol", detected_at.alias("last_alert")),
            "symbol",
            "left",
        )
        .filter(~col("withdrawn") & (detected_at >= coalesce("last_alert", lit(since))))
    )
    alerts = raise_alerts(candidates, cooldown).join(
        candidates.select(*key_cols, "volume"), key_cols
    )
    merged_df = (
        existing_df.filter(detected_at >= lit(since))
        .select(key_cols)
        .join(alerts, key_cols, "full")
    )
    with cached(
        merged_df.withColumn("withdrawn", col("held_back").isNull())
    ) as updates_df:
        table.upsert(updates_df)


def read_alerts(store: Store) -> DataFrame:
    """Return the pipeline's alerts that have not been withdrawn."""
    return store.standing_alerts.read().filter(~col("withdrawn")).drop("withdrawn")
