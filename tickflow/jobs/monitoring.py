"""Scheduled monitoring jobs: data quality checks, anomaly alerts and volume baselines."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tickflow.operators.anomalies import (
    COOLDOWN,
    extend_alerts,
    hourly_baselines,
    raise_alerts,
)
from tickflow.operators.quality import (
    candle_expectations,
    check_table,
    trade_expectations,
)
from tickflow.storage.store import Store
from tickflow.storage.workspace import cached, staged


def check_quality(
    store: Store, trades: DataFrame, candles: DataFrame, updates: DataFrame
) -> bool:
    """Run quality checks on the three tables, store the report, and return whether all passed."""
    report = (
        check_table("trades", trades, trade_expectations())
        .union(check_table("trade_indicators", candles, candle_expectations()))
        .union(check_table("candle_updates", updates, candle_expectations()))
    )
    store.quality_report.replace(report)
    return store.quality_report.read().filter(~col("passed")).isEmpty()


def send_alerts(
    store: Store, anomalies: DataFrame, cooldown: timedelta = COOLDOWN
) -> None:
    """Upsert alerts for the given anomalies into the outbox, keeping those already sent.

    A sent alert is final, even if its anomaly is withdrawn or an earlier one arrives, so no run
    sends a duplicate. An anomaly within an alert's cooldown is suppressed by that alert. Every
    other anomaly raises its own alert, however late it arrives.
    """
    outbox = store.alerts
    if not outbox.stored_periods():
        outbox.replace_periods(raise_alerts(anomalies, cooldown))
        return
    with staged(
        anomalies.select("symbol", "detected_at", "anomaly_score"), "anomalies"
    ) as staged_anomalies:
        sent_alerts = outbox.read_periods(
            outbox.around(outbox.periods_of(staged_anomalies), before=cooldown)
        )
        alerts = extend_alerts(sent_alerts, staged_anomalies, cooldown)
        with cached(
            alerts.join(sent_alerts, [*outbox.key, "held_back"], "left_anti")
        ) as changed_alerts:
            outbox.upsert(changed_alerts)


def send_new_alerts(store: Store, cooldown: timedelta = COOLDOWN) -> None:
    """Run ``send_alerts`` from the earliest anomaly partition changed since the last run.

    Progress is committed to the outbox only after alerts are written, so a failed run is
    reprocessed by the next one.
    """
    current_state = {
        "anomalies": store.anomalies.manifest().partitions,
        "cooldown": str(cooldown),
    }
    saved_state = store.alerts.manifest().note
    processed_partitions = (
        saved_state["anomalies"]
        if saved_state.get("cooldown") == current_state["cooldown"]
        else {}
    )
    if changed_periods := store.anomalies.periods_changed_since(processed_partitions):
        send_alerts(
            store, _read_active_anomalies(store, changed_periods[0], cooldown), cooldown
        )
        outbox_manifest = store.alerts.manifest()
        outbox_manifest.commit(outbox_manifest.partitions, current_state)


def refit_baselines(store: Store, candles: DataFrame) -> None:
    """Recompute the volume baselines from ``candles`` and overwrite the stored ones."""
    store.baselines.replace(hourly_baselines(candles))


def _read_active_anomalies(
    store: Store, since: datetime, cooldown: timedelta
) -> DataFrame:
    """Read non-withdrawn anomalies from ``since``, plus those of alerts still in cooldown then."""
    table = store.anomalies
    detected_at = col("detected_at")
    alerts_in_cooldown = store.alerts.read_range(since - cooldown, since)
    last_alerts = alerts_in_cooldown.groupBy("symbol").agg(
        F.max(detected_at).alias("last_alert")
    )
    first_period = table.around([since], before=cooldown)[0]
    recent_anomalies = table.read_periods(
        start for start in table.stored_periods() if start >= first_period
    )
    in_range = detected_at >= coalesce("last_alert", lit(since))
    return recent_anomalies.join(last_alerts, "symbol", "left").filter(
        ~col("withdrawn") & in_range
    )
