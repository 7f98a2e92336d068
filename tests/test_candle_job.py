"""Tests for the streaming candle job across micro-batches, restarts and failures."""

import re
from contextlib import contextmanager
from threading import Event
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    FileStreamSource,
    timestamp_at,
    crashing_after_delivery,
    list_data_files,
    make_df,
    make_messages,
    make_trade,
)
from tests.comparison import assert_same_rows, collect_sorted_rows
from tickflow.functions.clock import EPOCH, MILLISECOND, MINUTE
from tickflow.operators.candles import newest_revisions, decode_candle_updates
from tickflow.schemas import CANDLE_SCHEMA, CANDLE_PRICE_COLUMNS, MESSAGE_SCHEMA
from tickflow.sources import datasets
from tickflow.storage.tables import KeyedTable, TimePartitionedLog, TimePartitionedTable
from tickflow.streaming.candles import (
    WATERMARK_DELAY,
    CandleOutputs,
    start_candle_job,
    start_closed_rollup,
)
from tickflow.streaming.progress import ProgressLogger
from tickflow.streaming.runner import AVAILABLE_NOW, stop_all, await_all
from tickflow.streaming.totals import IngestPolicy, MinuteTotals


@pytest.fixture
def feed(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "messages", MESSAGE_SCHEMA)


@pytest.fixture
def outputs(store, topic):
    return CandleOutputs(
        store.candles,
        store.rollup,
        store.snapshot,
        topic,
        quarantine=store.bad_messages,
    )


@pytest.fixture
def run(feed, outputs, checkpoint):
    """Return a function that publishes trades or raw payloads and processes all available data."""
    sent_payloads = []

    def publish_and_run(*payloads, **policy_options) -> None:
        if payloads:
            feed.add(make_messages(payloads, first_offset=len(sent_payloads)))
            sent_payloads.extend(payloads)
        policy = IngestPolicy(WATERMARK_DELAY, **policy_options)
        await_all(
            start_candle_job(feed.stream(), outputs, checkpoint, AVAILABLE_NOW, policy)
        )

    return publish_and_run


def _read_trade_counts(store):
    return store.candles.read().select("window_start", "trade_count")


def test_outputs_are_consistent_after_restart(run, store, topic):
    # The string is a synthetic malformed message.
    run(
        make_trade(10, 1.0),
        make_trade(70, 2.0),
        make_trade(20, 7.0, symbol="BBB"),
        "broken",
    )
    run(make_trade(65, 3.0), make_trade(80, -1.0))
    candles_df = store.candles.read()
    assert_same_rows(
        candles_df.select("symbol", "open_price", "close_price", "trade_count"),
        [("AAA", 1.0, 1.0, 1), ("AAA", 3.0, 2.0, 2), ("BBB", 7.0, 7.0, 1)],
    )
    assert_same_rows(
        newest_revisions(decode_candle_updates(topic.read())).select(*CANDLE_SCHEMA),
        candles_df,
    )
    assert_same_rows(
        store.snapshot.read().select(*CANDLE_SCHEMA),
        candles_df.filter("close_price > 1"),
    )
    assert_same_rows(
        store.rollup.read().select("symbol", "trades"), [("AAA", 3), ("BBB", 1)]
    )
    rejected_df = store.bad_messages.read().select("reject_reason")
    assert_same_rows(rejected_df, [("unreadable",), ("bad_price",)])


def test_drops_late_trade_only_after_watermark_passes_its_window(run, store):
    run(make_trade(-3600), make_trade(59), make_trade(130))
    run(make_trade(119.999), make_trade(120))
    assert_same_rows(
        _read_trade_counts(store),
        [(timestamp_at(-3600), 1), (timestamp_at(0), 1), (timestamp_at(120), 2)],
    )


def test_logs_dropped_late_trades(run, caplog):
    run(make_trade(0), make_trade(500))
    assert "late" not in caplog.text
    run(make_trade(1), make_trade(2))
    assert "dropped 2 late trades" in caplog.text


def test_closed_rollup_warns_on_late_trades(spark, feed, store, checkpoint):
    listener = ProgressLogger()
    warning_logged = Event()
    spark.streams.addListener(listener)
    try:
        with mock.patch(
            "tickflow.streaming.progress.log.warning", lambda *_: warning_logged.set()
        ):
            for seconds in (500, 1):
                assert not warning_logged.is_set()
                feed.add(make_messages([make_trade(seconds)]))
                await_all(
                    start_closed_rollup(feed.stream(), store, checkpoint, AVAILABLE_NOW)
                )
            assert warning_logged.wait(timeout=30)
    finally:
        spark.streams.removeListener(listener)


def test_multi_batch_backlog_drops_no_trades_as_late(monkeypatch, feed, run, store):
    monkeypatch.setattr(datasets, "TASK_BYTES", 1)
    for batch in (
        [make_trade(9000)],
        [make_trade(0), make_trade(0, trade_time=-1)],
        [make_trade(1)],
    ):
        feed.add(make_messages(batch))
    run()
    assert store.candles.manifest().number == 3
    run(make_trade(2))
    assert_same_rows(
        _read_trade_counts(store),
        [(EPOCH - MINUTE, 1), (timestamp_at(0), 2), (timestamp_at(9000), 1)],
    )


def test_closed_rollup_emits_pre_epoch_bars(feed, store, checkpoint):
    feed.add(
        make_messages(
            [make_trade(0, trade_time=-1), make_trade(0, trade_time=0), make_trade(0)]
        )
    )
    await_all(start_closed_rollup(feed.stream(), store, checkpoint, AVAILABLE_NOW))
    closed_bars_df = store.closed_rollup.read().select("bucket", "trades")
    assert_same_rows(closed_bars_df, [(EPOCH - 5 * MINUTE, 1), (EPOCH, 1)])


def test_max_lead_quarantines_future_trades_without_advancing_watermark(run, store):
    run(
        make_trade(0),
        make_trade(10**6),
        make_trade(0, trade_time=2**62),
        max_lead=MINUTE,
    )
    run(make_trade(1), max_lead=MINUTE)
    assert_same_rows(_read_trade_counts(store), [(timestamp_at(0), 2)])
    rejected_df = store.bad_messages.read().select("reject_reason")
    assert_same_rows(rejected_df, [("ahead_of_time",), ("time_out_of_range",)])


def test_invalid_trade_does_not_advance_watermark(run, store):
    run(make_trade(10), make_trade(9000, price=0.0))
    run(make_trade(20))
    assert_same_rows(_read_trade_counts(store), [(timestamp_at(0), 2)])


def test_write_failure_stops_job_and_batch_is_replayed(run, store, topic):
    run(make_trade(10))
    with mock.patch.object(KeyedTable, "upsert", side_effect=OSError("made-up outage")):
        with pytest.raises(StreamingQueryException, match="made-up outage"):
            run(make_trade(20))
    assert_same_rows(_read_trade_counts(store), [(timestamp_at(0), 1)])
    run()
    assert_same_rows(_read_trade_counts(store), [(timestamp_at(0), 2)])
    assert topic.read().count() == 2


def test_replayed_or_empty_batch_leaves_outputs_unchanged(run, store, topic):
    def collect_outputs() -> list:
        return [
            collect_sorted_rows(sink.read())
            for sink in (store.candles, store.snapshot, topic)
        ]

    run(make_trade(0))
    with mock.patch(
        "tickflow.streaming.candles.roll_up", side_effect=OSError("made-up outage")
    ):
        with pytest.raises(StreamingQueryException, match="made-up outage"):
            run(make_trade(10), make_trade(500))
    outputs_before = collect_outputs()
    run()
    assert collect_outputs() == outputs_before
    files_before = list_data_files(store.root)
    run(make_trade(20))
    assert list_data_files(store.root) == files_before


def test_deduplicates_across_restarts(run, store):
    null_id_trade = make_trade(5, trade_id=None)
    run(make_trade(1), make_trade(1), null_id_trade, deduplicate=True)
    run(
        make_trade(1, event_time=None),
        make_trade(1, 2.0),
        null_id_trade,
        deduplicate=True,
    )
    assert_same_rows(_read_trade_counts(store), [(timestamp_at(0), 4)])


def test_handles_edge_case_messages_and_duplicates_across_batches(
    feed, store, checkpoint
):
    null_id_trade = make_trade(1, 4.0, trade_id=None)
    zero_qty_trade = make_trade(2, symbol="BBB", quantity=0.0)
    # The strings are synthetic malformed messages.
    invalid_payloads = [
        None,
        "",
        "broken",
        make_trade(3, symbol=None),
        make_trade(3, trade_time=None),
    ]
    mixed_batch = [
        make_trade(1, 2.0),
        make_trade(1, 2.0),
        null_id_trade,
        null_id_trade,
        zero_qty_trade,
        *invalid_payloads,
    ]
    same_id_trade = make_trade(1, 2.0, quantity=2.0)
    outputs = CandleOutputs(store.candles)
    policy = IngestPolicy(WATERMARK_DELAY, deduplicate=True)
    for batch in (
        [],
        invalid_payloads,
        mixed_batch,
        [],
        [zero_qty_trade, zero_qty_trade],
        [make_trade(1, 2.0), same_id_trade, null_id_trade],
    ):
        feed.add(make_messages(batch))
        await_all(
            start_candle_job(feed.stream(), outputs, checkpoint, AVAILABLE_NOW, policy)
        )
    assert_same_rows(
        store.candles.read().select(
            "symbol", *CANDLE_PRICE_COLUMNS, "volume", "trade_count", "vwap"
        ),
        [
            ("AAA", 4.0, 4.0, 2.0, 2.0, 6.0, 5, 3.0),
            ("BBB", 1.0, 1.0, 1.0, 1.0, 0.0, 1, None),
        ],
    )


def test_detects_changed_windows_without_count_or_join(spark, feed, checkpoint, capsys):
    emitted_batches = []

    def capture_batch(changed_df, _) -> None:
        changed_df.explain()
        emitted_batches.append(
            collect_sorted_rows(changed_df.select("window_start", "trade_count"))
        )

    with mock.patch.object(type(spark.range(0)), "count", return_value=1) as mock_count:
        for seconds in (0, 60, 61):
            feed.add(make_messages([make_trade(seconds)]))
            MinuteTotals(spark, checkpoint).start(
                feed.stream(), capture_batch, AVAILABLE_NOW
            )
    assert emitted_batches == [
        [(timestamp_at(0), 1)],
        [(timestamp_at(60), 1)],
        [(timestamp_at(60), 2)],
    ]
    assert not mock_count.called and not re.findall(r"\w+Join", capsys.readouterr().out)


def test_trade_with_id_is_shuffled_and_cached_without_aggregates(spark, checkpoint):
    messages = make_messages(
        [
            make_trade(1),
            make_trade(1),
            make_trade(2, trade_id=None),
            make_trade(3, trade_id=None),
        ]
    )
    batch_df = make_df(spark, MESSAGE_SCHEMA | {"written_at": "timestamp"}, messages)
    aggregated_df = MinuteTotals(
        spark, checkpoint, IngestPolicy(deduplicate=True)
    )._sum(batch_df)
    assert_same_rows(
        aggregated_df.select(
            "trade.price", "first.price", "last.price", "trade_count", "volume"
        ),
        [(1.0, None, None, None, None), (None, 1.0, 1.0, 2, 2.0)],
    )


def test_logged_late_trade_count_excludes_duplicates(run, caplog):
    null_id_trade = make_trade(2, trade_id=None)
    run(make_trade(500), deduplicate=True)
    run(make_trade(1), make_trade(1), null_id_trade, null_id_trade, deduplicate=True)
    assert "dropped 3 late trades" in caplog.text


@contextmanager
def _track_rows_read(spark, table_name):
    rows_read = spark.sparkContext.accumulator(0)
    original_read_periods = TimePartitionedTable.read_periods

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    def read_and_count(table, periods):
        df = original_read_periods(table, periods)
        return df.mapInArrow(count_rows, df.schema) if table.name == table_name else df

    with mock.patch.object(TimePartitionedTable, "read_periods", read_and_count):
        yield rows_read


def test_reads_deduplication_state_once_per_batch(spark, run, store):
    run(make_trade(1), make_trade(2), make_trade(3), deduplicate=True)
    with _track_rows_read(spark, "seen") as rows_read:
        run(make_trade(3), make_trade(4), deduplicate=True)
    assert_same_rows(_read_trade_counts(store), [(timestamp_at(0), 4)])
    assert rows_read.value == 3


def test_reads_stored_totals_once_per_batch(spark, run, checkpoint):
    run(
        make_trade(1),
        make_trade(2, symbol="BBB", trade_id=None),
        make_trade(61),
        deduplicate=True,
    )
    with _track_rows_read(spark, "totals") as rows_read:
        run(
            make_trade(1), make_trade(62), make_trade(63, symbol=None), deduplicate=True
        )
    totals_df = MinuteTotals(spark, checkpoint).table.read()
    assert_same_rows(
        totals_df.select("window_start", "symbol", "trade_count"),
        [
            (timestamp_at(0), "AAA", 1),
            (timestamp_at(0), "BBB", 1),
            (timestamp_at(60), "AAA", 2),
        ],
    )
    assert rows_read.value == 3


def test_counts_batch_exactly_once_after_totals_write_failure(run, store):
    original_replace_periods = KeyedTable.replace_periods

    def fail_totals_write(table, *args):
        if table.name == "totals":
            raise OSError("made-up outage")
        original_replace_periods(table, *args)

    run(make_trade(1), deduplicate=True)
    with mock.patch.object(KeyedTable, "replace_periods", fail_totals_write):
        with pytest.raises(StreamingQueryException, match="made-up outage"):
            run(
                make_trade(1),
                make_trade(2),
                make_trade(3, trade_id=None),
                deduplicate=True,
            )
    run(make_trade(2), make_trade(4), deduplicate=True)
    assert_same_rows(_read_trade_counts(store), [(timestamp_at(0), 4)])


def test_deduplicates_after_state_write_failure(run, store):
    run(make_trade(1), deduplicate=True)
    with mock.patch.object(
        TimePartitionedLog, "append", side_effect=OSError("made-up outage")
    ):
        with pytest.raises(StreamingQueryException, match="made-up outage"):
            run(make_trade(1), make_trade(2), deduplicate=True)
    run(make_trade(2), make_trade(3), deduplicate=True)
    assert_same_rows(_read_trade_counts(store), [(timestamp_at(0), 3)])


def test_live_job_skips_backlog_and_drops_late_trades(spark, store, topic, checkpoint):
    topic.publish(
        make_df(spark, MESSAGE_SCHEMA, make_messages([make_trade(10)])), "before"
    )
    stream_df = topic.stream_newest(f"{checkpoint}/bookmark")
    queries = start_candle_job(
        stream_df, CandleOutputs(store.candles), checkpoint, 50 * MILLISECOND
    )
    try:
        for offset, seconds in enumerate((70, 60, 200, 100), 1):
            topic.publish(
                make_df(
                    spark, MESSAGE_SCHEMA, make_messages([make_trade(seconds)], offset)
                ),
                str(offset),
            )
            queries[0].processAllAvailable()
        assert queries[0].isActive
    finally:
        stop_all(queries)
    assert_same_rows(
        _read_trade_counts(store), [(timestamp_at(60), 2), (timestamp_at(180), 1)]
    )


def test_appends_bar_exactly_once_after_watermark_passes(feed, store, checkpoint):
    def run_and_collect() -> list[tuple]:
        await_all(start_closed_rollup(feed.stream(), store, checkpoint, AVAILABLE_NOW))
        return collect_sorted_rows(
            store.closed_rollup.read().select("bucket", "trades", "avg_vwap")
        )

    feed.add(
        make_messages([make_trade(0, 1.0), make_trade(1, 1.0), make_trade(309.999)])
    )
    assert run_and_collect() == []
    feed.add(make_messages([make_trade(299, 4.0), make_trade(310)]))
    with crashing_after_delivery():
        run_and_collect()
    assert run_and_collect() == run_and_collect() == [(timestamp_at(0), 3, 2.5)]
