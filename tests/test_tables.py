"""Tests for Parquet tables: idempotent writes, write failures, partition isolation and deletion."""

import time
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from tests.builders import (
    timestamp_at,
    make_candle,
    list_data_files,
    make_df,
    millis_at,
    make_trade,
    update,
)
from tests.comparison import assert_same_rows, collect_sorted_rows
from tickflow.functions.clock import DAY, HOUR, MINUTE, epoch_millis
from tickflow.jobs.monitoring import check_quality, send_alerts
from tickflow.jobs.retention import remove_expired
from tickflow.operators.trades import to_raw_trade_rows, timestamped_trades
from tickflow.plans.run import RunContext
from tickflow.schemas import (
    ANOMALY_SCHEMA,
    CANDLE_SCHEMA,
    CANDLE_UPDATE_SCHEMA,
    TRADE_SCHEMA,
)
from tickflow.storage import files, manifest
from tickflow.storage.store import Store
from tickflow.storage.workspace import Workspace, staged

PARAMETRIZE_PERIOD = pytest.mark.parametrize("period", [HOUR, DAY], ids=["hour", "day"])


def _read_close_prices(table) -> list[tuple]:
    return collect_sorted_rows(table.read().select("close_price"))


@PARAMETRIZE_PERIOD
def test_upsert_replaces_whole_rows_and_rewrites_only_affected_partitions(
    spark, tmp_path, period
):
    table = Store(spark, str(tmp_path), period).candles
    table.upsert(
        make_df(
            spark,
            CANDLE_SCHEMA,
            [make_candle(-1, 1.0), make_candle(0, 2.0), make_candle(1, 3.0)],
        )
    )
    unaffected_files = list_data_files(table.folder(timestamp_at(0) - period))
    updates_df = make_df(
        spark, CANDLE_SCHEMA, [make_candle(0, None), make_candle(0, 4.0, symbol="AAA ")]
    )
    for _ in range(2):
        assert table.upsert(updates_df) == [timestamp_at(0)]
        assert_same_rows(_read_close_prices(table), [(1.0,), (None,), (3.0,), (4.0,)])
    assert (
        unaffected_files
        and list_data_files(table.folder(timestamp_at(0) - period)) == unaffected_files
    )


def test_files_are_sorted_by_symbol_for_data_skipping(spark, store):
    rows = [
        make_candle(minute, symbol=symbol) for minute in (2, 0, 1) for symbol in "CAB"
    ]
    store.candles.upsert(make_df(spark, CANDLE_SCHEMA, rows))
    (file,) = list_data_files(store.root)
    assert "".join(pq.read_table(file)["symbol"].to_pylist()) == "AAABBBCCC"


def test_empty_upsert_writes_nothing(spark, store):
    store.candles.upsert(make_df(spark, CANDLE_SCHEMA, [make_candle(0)]))
    files_before = list_data_files(store.root)
    assert store.candles.upsert(make_df(spark, CANDLE_SCHEMA, [])) == []
    assert list_data_files(store.root) == files_before


def test_failed_write_leaves_table_unchanged(spark, store):
    store.candles.upsert(
        make_df(spark, CANDLE_SCHEMA, [make_candle(0, 1.0), make_candle(1, 2.0)])
    )
    updates_df = make_df(spark, CANDLE_SCHEMA, [make_candle(0, 5.0)]).repartition(2)
    error_col = raise_error("made-up fault").cast("double")
    with pytest.raises(PySparkException, match="made-up fault"):
        store.candles.upsert(updates_df.withColumn("vwap", error_col))
    assert _read_close_prices(store.candles) == [(1.0,), (2.0,)]
    store.candles.upsert(updates_df)
    assert _read_close_prices(store.candles) == [(2.0,), (5.0,)]


def test_failed_commit_is_not_visible_and_succeeds_on_retry(spark, store):
    store.candles.upsert(
        make_df(spark, CANDLE_SCHEMA, [make_candle(0, 1.0), make_candle(1, 2.0)])
    )
    updates_df = make_df(
        spark, CANDLE_SCHEMA, [make_candle(0, 5.0), make_candle(60, 6.0)]
    )
    with mock.patch.object(
        files, "publish_text", side_effect=OSError("made-up outage")
    ):
        with pytest.raises(OSError, match="made-up outage"):
            store.candles.upsert(updates_df)
    store.candles.upsert(make_df(spark, CANDLE_SCHEMA, [make_candle(120, 3.0)]))
    assert _read_close_prices(store.candles) == [(1.0,), (2.0,), (3.0,)]
    store.candles.upsert(updates_df)
    assert _read_close_prices(store.candles) == [(2.0,), (3.0,), (5.0,), (6.0,)]


def test_reads_have_snapshot_isolation(spark, store):
    snapshots = []
    for price in (1.0, 2.0, 3.0):
        store.candles.upsert(
            make_df(
                spark, CANDLE_SCHEMA, [make_candle(0, price), make_candle(60, price)]
            )
        )
        snapshots.append(store.candles.read().select("close_price"))
    assert [collect_sorted_rows(df) for df in snapshots] == [
        [(price,)] * 2 for price in (1.0, 2.0, 3.0)
    ]


def test_process_deletes_only_versions_it_wrote(spark, store, monkeypatch):
    def upsert_and_list_versions() -> set[Path]:
        store.candles.upsert(make_df(spark, CANDLE_SCHEMA, [make_candle(0)]))
        return set(Path(store.candles.folder(timestamp_at(0))).iterdir())

    other_process_versions = upsert_and_list_versions()
    monkeypatch.setattr(manifest, "_OWN_FILES", manifest._CommittedFileRegistry())
    monkeypatch.setattr(manifest, "READER_GRACE", 0 * MINUTE)
    assert (
        upsert_and_list_versions() & upsert_and_list_versions()
        == other_process_versions
    )
    expired_paths = manifest.find_expired_paths(
        spark, store.candles.path, time.time() + 1
    )
    assert {
        Path(path) for path in expired_paths if "version=" in path
    } == other_process_versions


def test_concurrent_writer_cannot_overwrite_commit(spark, store):
    stale_manifest = store.candles.manifest()
    store.candles.upsert(make_df(spark, CANDLE_SCHEMA, [make_candle(0)]))
    with pytest.raises(FileExistsError):
        stale_manifest.commit({})


def test_read_fails_when_partitions_exist_without_manifest(spark, store):
    make_df(spark, CANDLE_SCHEMA, [make_candle(0)]).write.parquet(
        store.candles.folder(timestamp_at(0))
    )
    with pytest.raises(ValueError, match="no manifest"):
        store.candles.read()


def test_read_range_prunes_partitions(spark, store):
    store.candles.upsert(
        make_df(
            spark,
            CANDLE_SCHEMA,
            [make_candle(minute) for minute in (-1, 0, 30, 59, 60)],
        )
    )
    result_df = store.candles.read_range(
        timestamp_at(minutes=30), timestamp_at(minutes=60)
    )
    assert_same_rows(
        result_df.select("window_start"),
        [(timestamp_at(minutes=30),), (timestamp_at(minutes=59),)],
    )
    assert {Path(file).parents[1].name for file in result_df.inputFiles()} == {
        "hour=2025-03-10T00"
    }


def test_neighbouring_partitions_cover_lookback_and_lookahead(store):
    periods = store.candles.around([timestamp_at(0)], before=61 * MINUTE, after=HOUR)
    assert periods == [timestamp_at(minutes=minute) for minute in (-120, -60, 0, 60)]


def test_store_rejects_mismatched_partition_granularity(spark, store):
    candles_df = make_df(spark, CANDLE_SCHEMA, [make_candle(0)])
    store.candles.upsert(candles_df)
    with pytest.raises(ValueError, match="not partitioned by day"):
        Store(spark, store.root, DAY).candles.upsert(candles_df)


def test_replace_supports_self_overwrite_and_empty_input(spark, store):
    table = store.last_writes
    table.replace(
        make_df(
            spark, table.schema, [("AAA", timestamp_at(0)), ("BBB", timestamp_at(1))]
        )
    )
    table.replace(table.read().filter("symbol = 'BBB'"))
    assert_same_rows(table.read(), [("BBB", timestamp_at(1))])
    table.replace(table.read().filter("symbol = 'AAA'"))
    assert table.read().isEmpty()


def test_compaction_preserves_rows_and_skips_open_partition(spark, store):
    table = store.raw_trades
    for delivery_id in ("first", "second", "second"):
        trades_df = make_df(
            spark,
            TRADE_SCHEMA,
            [make_trade(-2), make_trade(-1, symbol="BBB"), make_trade(5)],
        )
        table.append(to_raw_trade_rows(timestamped_trades(trades_df)), delivery_id)
    rows_before = collect_sorted_rows(table.read())
    open_day_files = list_data_files(table.folder(timestamp_at(0)))
    assert len(rows_before) == 6
    assert table.compact(millis_at(0)) == [timestamp_at(0) - DAY]
    assert table.compact(millis_at(0)) == []
    assert collect_sorted_rows(table.read()) == rows_before
    assert len(table.read_periods([timestamp_at(0) - DAY]).inputFiles()) == 1
    assert list_data_files(table.folder(timestamp_at(0))) == open_day_files


def test_sent_alerts_are_not_retracted_and_late_anomalies_are_counted(spark, store):
    def send_alerts_at(*minutes: int) -> None:
        send_alerts(
            store,
            make_df(
                spark,
                ANOMALY_SCHEMA,
                [(timestamp_at(minutes=m), "AAA", 4.0) for m in minutes],
            ),
        )

    send_alerts_at(0, 5)
    send_alerts_at(-5, 5, 29, 30)
    outbox_df = store.alerts.read().select("detected_at", "held_back")
    assert_same_rows(
        outbox_df,
        [
            (timestamp_at(minutes=-5), 0),
            (timestamp_at(0), 2),
            (timestamp_at(minutes=30), 0),
        ],
    )
    files_before = list_data_files(store.root)
    send_alerts_at(-5, 5, 29, 30)
    assert list_data_files(store.root) == files_before
    send_alerts_at(-190, -170, -5, -1, 0, 5, 10, 29, 30)
    suppressed_counts = {-190: 1, -5: 1, 0: 3, 30: 0}
    outbox_df = store.alerts.read().select("detected_at", "held_back")
    assert_same_rows(
        outbox_df,
        [
            (timestamp_at(minutes=minute), count)
            for minute, count in suppressed_counts.items()
        ],
    )


@pytest.mark.parametrize(("second_id", "passes"), [(2, True), (1, False)])
def test_check_quality_returns_whether_all_checks_passed(
    spark, store, second_id, passes
):
    trades_df = make_df(
        spark,
        TRADE_SCHEMA,
        [make_trade(0, trade_id=1), make_trade(1, trade_id=second_id)],
    )
    candles_df = make_df(spark, CANDLE_SCHEMA, [make_candle(0)])
    assert (
        check_quality(
            store, trades_df, candles_df, make_df(spark, CANDLE_UPDATE_SCHEMA, [])
        )
        is passes
    )
    assert store.quality_report.read().count() == 9


@PARAMETRIZE_PERIOD
def test_retention_removes_whole_days_and_is_idempotent(spark, period):
    context = RunContext(spark, "retention", period)
    table = context.store.candles
    now = timestamp_at(minutes=600) + 30 * DAY
    table.upsert(
        make_df(
            spark,
            CANDLE_SCHEMA,
            [make_candle(-90), make_candle(-1), make_candle(0), make_candle(700)],
        )
    )
    retained_files = list_data_files(table.folder(timestamp_at(0)))
    for expected in ([(2, 0, True), (2, 2, False)], [(2, 2, False)]):
        report_df = remove_expired(table, epoch_millis(now), 30 * DAY, context)
        assert_same_rows(
            report_df.select("rows_before", "rows_after", "dropped"), expected
        )
    assert list_data_files(table.folder(timestamp_at(0))) == retained_files


def test_deletion_outside_workspace_is_rejected(spark, store):
    store.candles.upsert(make_df(spark, CANDLE_SCHEMA, [make_candle(0)]))
    workspace = Workspace(spark, "retention")
    with pytest.raises(PermissionError):
        remove_expired(
            store.candles, epoch_millis(timestamp_at(0) + 99 * DAY), DAY, workspace
        )
    for path in (workspace.path("../other"), f"{workspace.root}-other"):
        with pytest.raises(PermissionError):
            workspace.remove(path)
    assert store.candles.read().count() == 1


def test_staged_files_are_written_to_checkpoint_dir_and_deleted_on_exit(spark):
    with staged(spark.range(3), "numbers") as staged_df:
        staged_files = [
            Path(file.removeprefix("file://")) for file in staged_df.inputFiles()
        ]
        assert staged_df.count() == 3
    assert all(
        file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        for file in staged_files
    )
    assert not any(file.exists() for file in staged_files)
