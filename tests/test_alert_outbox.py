"""Tests comparing the scheduled incremental alert job with a full scan of all anomalies."""

import random
from datetime import UTC, datetime

import pytest

from tests.comparison import assert_same_rows
from tickflow.functions.clock import MINUTE
from tickflow.jobs import monitoring
from tickflow.jobs.monitoring import send_alerts, send_new_alerts
from tickflow.schemas import to_ddl
from tickflow.storage.store import Store
from tickflow.streaming.anomalies import read_anomalies

START = datetime(2025, 3, 1, tzinfo=UTC)


def upsert_anomalies(
    store: Store, *detections: tuple[str, int], withdrawn: bool = False
) -> None:
    table = store.anomalies
    defaults = dict.fromkeys(table.schema) | {
        "anomaly_score": 4.0,
        "withdrawn": withdrawn,
    }
    rows = [
        defaults | {"symbol": symbol, "detected_at": START + minute * MINUTE}
        for symbol, minute in detections
    ]
    table.upsert(store.spark.createDataFrame(rows, to_ddl(table.schema)))


def test_incremental_outbox_matches_full_scan_with_late_and_withdrawn_anomalies(
    spark, store, tmp_path
):
    full_scan_store = Store(spark, str(tmp_path / "full"))

    def send_and_compare() -> None:
        send_new_alerts(store)
        send_alerts(full_scan_store, read_anomalies(store))
        assert_same_rows(store.alerts.read(), full_scan_store.alerts.read())

    random_detections = [
        ("C", minute) for minute in random.Random(1).sample(range(300), 25)
    ]
    upsert_anomalies(
        store,
        ("A", 110),
        ("A", 115),
        ("A", 200),
        ("B", 85),
        ("B", 100),
        *random_detections
    )
    send_and_compare()
    upsert_anomalies(store, ("A", 125), ("A", 140), ("B", 120), ("A", 190), ("A", 205))
    upsert_anomalies(store, ("A", 200), withdrawn=True)
    send_and_compare()


def test_incremental_run_processes_only_changes_and_retries_after_failure(
    store, monkeypatch
):
    symbols_per_call = []

    def record_and_fail(store, anomalies_df, cooldown) -> None:
        symbols_per_call.append(sorted(row.symbol for row in anomalies_df.collect()))
        raise OSError("made-up failure")

    upsert_anomalies(store, ("OLD", 10), ("COOLING", 290))
    send_new_alerts(store)
    monkeypatch.setattr(monitoring, "send_alerts", record_and_fail)
    send_new_alerts(store)
    upsert_anomalies(store, ("NEW", 310))
    for cooldown in (30 * MINUTE, 30 * MINUTE, 5 * MINUTE):
        with pytest.raises(OSError):
            send_new_alerts(store, cooldown)
    assert symbols_per_call == [
        ["COOLING", "NEW"],
        ["COOLING", "NEW"],
        ["COOLING", "NEW", "OLD"],
    ]
