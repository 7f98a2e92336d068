"""Check that streaming jobs match their batch results after incremental runs and crash recovery."""

from collections.abc import Callable

import pytest
from pyspark.sql.functions import substring_index

from tests.builders import (
    FileStreamSource,
    timestamp_at,
    make_candle,
    crashing_after_delivery,
    list_data_files,
    read_dataset_rows,
    make_df,
    market,
    make_messages,
    make_post,
    make_trade,
    update,
)
from tests.comparison import assert_matches_sql, assert_same_rows, run_sql
from tickflow.functions.json_records import from_messages
from tickflow.operators.snapshots import snapshot_at
from tickflow.plans import (
    anomalies_sql,
    ingestion_sql,
    live_sql,
    serving_sql,
    social_sql,
)
from tickflow.plans.shared_sql import MERGED_CANDLES
from tickflow.plans.shared_sql import anomalies as anomalies_of
from tickflow.schemas import (
    CANDLE_SCHEMA,
    INDICATOR_INPUT_SCHEMA,
    METADATA_SCHEMA,
    PUSH_SCHEMA,
    TRADE_SCHEMA,
)
from tickflow.series.extent import get_max_timestamp
from tickflow.sources.datasets import DATASET_SCHEMAS, read_dataset
from tickflow.storage.store import Store
from tickflow.streaming import (
    activity,
    anomalies,
    candles,
    indicators,
    ingest,
    serving,
    social,
)
from tickflow.streaming.alerts import read_alerts, start_alert_chain
from tickflow.streaming.runner import AVAILABLE_NOW, await_all
from tickflow.streaming.sentiment import read_sentiments, start_sentiment_job
from tickflow.streaming.totals import IngestPolicy


@pytest.fixture
def markets(spark, odd_dir):
    return read_dataset(spark, odd_dir, "markets")


@pytest.fixture
def in_parts(spark, odd_dir, tmp_path, checkpoint):
    """Stream a dataset through a job in three runs; the second crashes and is replayed.

    Batches are not time-ordered unless ``split_by`` names a column to range-partition them on.
    """

    def run(
        name: str,
        start_job: Callable,
        *job_args,
        split_by: str | None = None,
        **options,
    ) -> None:
        source = FileStreamSource(spark, tmp_path / name, DATASET_SCHEMAS[name])
        rows = read_dataset_rows(odd_dir, name)
        batches = [rows[0::3], rows[1::3], rows[2::3]]
        if split_by:
            values = sorted({row[split_by] for row in rows})
            batch_by_value = {
                value: 3 * index // len(values) for index, value in enumerate(values)
            }
            batches = [
                [row for row in rows if batch_by_value[row[split_by]] == i]
                for i in range(3)
            ]

        def process_batch(batch: list[dict]) -> None:
            source.add(batch)
            await_all(
                start_job(
                    source.stream(), *job_args, checkpoint, AVAILABLE_NOW, **options
                )
            )

        process_batch(batches[0])
        with crashing_after_delivery():
            process_batch(batches[1])
        process_batch(batches[2])

    return run


def test_trade_ingest(in_parts, odd_dir, topic, store):
    in_parts("exchange_frames", ingest.start_trade_ingest, topic, store)
    published_df = from_messages(topic.read(), TRADE_SCHEMA).drop("msg_value")
    assert_matches_sql(published_df, odd_dir, ingestion_sql.PUBLISHED_TRADES)
    frame_count = run_sql(odd_dir, ingestion_sql.VALIDATED_FRAMES).num_rows
    assert published_df.count() + store.bad_frames.read().count() == frame_count


def test_metadata_ingest(in_parts, odd_dir, markets, topic, store):
    in_parts("market_polls", ingest.start_metadata_ingest, markets, topic, store)
    assert_matches_sql(store.metadata.read(), odd_dir, ingestion_sql.STORED_METADATA)
    assert_same_rows(
        from_messages(topic.read(), METADATA_SCHEMA).select(*METADATA_SCHEMA),
        store.metadata.read(),
    )


def test_post_ingest(in_parts, odd_dir, markets, topic):
    in_parts("social_posts", ingest.start_post_ingest, markets, topic)
    published_df = from_messages(
        topic.read(), {"post_id": "string", "selftext": "string"}
    )
    expected_sql = f"SELECT msg_key, post_id, NULL AS selftext FROM ({ingestion_sql.PUBLISHED_POSTS})"
    assert_matches_sql(published_df.drop("msg_value"), odd_dir, expected_sql)


def test_trade_archive(in_parts, odd_dir, store):
    in_parts("trade_messages", ingest.start_trade_archive, store)
    archived_df = (
        store.raw_trades.read().dropna(subset="ingested_at").drop("ingested_at")
    )
    assert_matches_sql(archived_df, odd_dir, ingestion_sql.STORED_TRADES)
    message_count = len(read_dataset_rows(odd_dir, "trade_messages"))
    assert (
        archived_df.count() + store.unarchived_messages.read().count() == message_count
    )


def test_frame_to_bar_pipeline(in_parts, odd_dir, topic, store):
    in_parts("exchange_frames", candles.start_frame_chain, topic, store)
    assert_matches_sql(store.rollup.read(), odd_dir, live_sql.BARS_FROM_FRAMES)


def test_deduplicated_trade_candles(in_parts, odd_dir, store):
    outputs = candles.CandleOutputs(store.candles)
    in_parts(
        "trade_messages",
        candles.start_candle_job,
        outputs,
        intake=IngestPolicy(deduplicate=True),
    )
    assert_matches_sql(
        store.candles.read(), odd_dir, live_sql.DEDUPLICATED_TRADE_CANDLES
    )


def test_sliding_vwap(in_parts, odd_dir, store):
    in_parts("trade_messages", candles.start_sliding_vwap, store)
    assert_matches_sql(store.sliding_vwap.read(), odd_dir, live_sql.SLIDING_VWAP)


def test_indicators(in_parts, odd_dir, store):
    in_parts("trade_messages", indicators.start_indicator_job, store)
    assert_matches_sql(store.indicators.read(), odd_dir, live_sql.LIVE_INDICATORS)


def test_indicators_resume_after_long_gap_without_reading_old_partitions(
    spark, tmp_path
):
    def recompute(store: Store, minutes: list[int]) -> None:
        rows = [
            make_candle(minute, 50.0 + minute % 7, volume=1.0 + minute % 5)
            for minute in minutes
        ]
        indicators.recompute_indicators(
            store, make_df(spark, INDICATOR_INPUT_SCHEMA, rows)
        )

    incremental = Store(spark, f"{tmp_path}/stepwise")
    batch = Store(spark, f"{tmp_path}/at_once")
    recompute(batch, [*range(100), 9000])
    recompute(incremental, list(range(100)))
    # Deliberately corrupt the first hour's partition so that reading it would fail.
    for file in list_data_files(incremental.indicators.folder(timestamp_at(0))):
        file.write_text("spoiled")
    recompute(incremental, [99, 9000])
    time_range = timestamp_at(minutes=60), timestamp_at(minutes=9001)
    assert_same_rows(
        incremental.indicators.read_range(*time_range),
        batch.indicators.read_range(*time_range),
    )


def test_backfill_reads_only_required_lookback(spark, tmp_path):
    def recompute(store: Store, minutes: range, price: float = 0) -> None:
        rows = [
            make_candle(minute, price or 50.0 + minute % 7, volume=1.0 + minute % 5)
            for minute in minutes
        ]
        indicators.recompute_indicators(
            store, make_df(spark, INDICATOR_INPUT_SCHEMA, rows)
        )

    corrupted = Store(spark, f"{tmp_path}/spoiled")
    intact = Store(spark, f"{tmp_path}/intact")
    recompute(intact, range(360, 361), 9.0)
    for store in (corrupted, intact):
        recompute(store, range(1, 900, 3))
    # Deliberately corrupt the first hour's partition so that reading it would fail.
    for file in list_data_files(corrupted.indicators.folder(timestamp_at(0))):
        file.write_text("spoiled")
    recompute(corrupted, range(360, 361), 9.0)
    time_range = timestamp_at(minutes=60), timestamp_at(minutes=900)
    assert_same_rows(
        corrupted.indicators.read_range(*time_range),
        intact.indicators.read_range(*time_range),
    )


def test_bursts(in_parts, odd_dir, store):
    in_parts("trade_messages", activity.start_burst_job, store)
    assert_matches_sql(activity.read_bursts(store), odd_dir, live_sql.TRADE_BURSTS)


def test_lag_monitor(in_parts, odd_dir, store):
    in_parts("trade_messages", activity.start_lag_monitor, store, split_by="msg_time")
    assert_matches_sql(store.topic_lag.read(), odd_dir, live_sql.EXACT_LAG_PERCENTILES)


def test_anomalies(in_parts, odd_dir, store):
    in_parts("trade_indicators", anomalies.start_anomaly_job, store)
    assert_matches_sql(
        anomalies.read_anomalies(store), odd_dir, anomalies_sql.VOLUME_ANOMALIES
    )


def test_anomalies_after_candle_updates(spark, in_parts, odd_dir, store):
    anomalies.seed_anomalies(store, read_dataset(spark, odd_dir, "trade_indicators"))
    in_parts("candle_updates", anomalies.start_anomaly_job, store)
    assert_matches_sql(
        anomalies.read_anomalies(store), odd_dir, anomalies_of(MERGED_CANDLES)
    )


def test_candle_update_retracts_anomaly_in_next_partition(
    spark, tmp_path, store, checkpoint
):
    source = FileStreamSource(spark, tmp_path / "candles", CANDLE_SCHEMA)
    for volumes, is_withdrawn in (
        ({-30: 1.0, -2: 2.0, 0: 50.0}, False),
        ({-30: 60.0}, True),
    ):
        source.add(
            make_candle(minute, volume=volume) for minute, volume in volumes.items()
        )
        await_all(
            anomalies.start_anomaly_job(
                source.stream(), store, checkpoint, AVAILABLE_NOW
            )
        )
        anomalies_df = store.anomalies.read().select("detected_at", "withdrawn")
        assert_same_rows(anomalies_df, [(timestamp_at(60), is_withdrawn)])


def test_snapshot(spark, in_parts, odd_dir, store):
    in_parts("candle_updates", serving.start_snapshot_job, store)
    as_of = get_max_timestamp(
        read_dataset(spark, odd_dir, "candle_updates"), "written_at"
    )
    assert_matches_sql(
        snapshot_at(store.snapshot.read(), as_of), odd_dir, serving_sql.SNAPSHOT
    )


def test_live_feed(in_parts, odd_dir, topic, store):
    in_parts("candle_updates", serving.start_live_feed, topic, store)
    pushes_df = serving.read_pushes(store)
    assert_matches_sql(pushes_df, odd_dir, serving_sql.FEED_PUSHES)
    assert pushes_df.exceptAll(
        from_messages(topic.read(), PUSH_SCHEMA).select(*PUSH_SCHEMA)
    ).isEmpty()
    offsets_df = topic.read().select("msg_partition", "msg_offset")
    assert offsets_df.distinct().count() == offsets_df.count()


def test_in_order_updates_are_pushed_exactly_once(in_parts, odd_dir, topic, store):
    in_parts(
        "candle_updates", serving.start_live_feed, topic, store, split_by="written_at"
    )
    pushes_df = from_messages(topic.read(), PUSH_SCHEMA).select(*PUSH_SCHEMA)
    assert_matches_sql(pushes_df, odd_dir, serving_sql.FEED_PUSHES)


def test_live_feed_handles_multi_hour_gaps(spark, tmp_path, topic, store, checkpoint):
    source = FileStreamSource(
        spark, tmp_path / "updates", DATASET_SCHEMAS["candle_updates"]
    )
    for written_at, minute in ((90, 1), (90_000, 1), (9000, 0), (30, 0)):
        source.add([update(written_at, minute)])
        await_all(
            serving.start_live_feed(
                source.stream(), topic, store, checkpoint, AVAILABLE_NOW
            )
        )
    for pushes_df in (
        serving.read_pushes(store),
        from_messages(topic.read(), PUSH_SCHEMA),
    ):
        assert_same_rows(
            pushes_df.select("written_at"), [(timestamp_at(30),), (timestamp_at(90),)]
        )


def test_alert_pipeline(in_parts, odd_dir, topic, store):
    in_parts("trade_messages", start_alert_chain, topic, store)
    assert_matches_sql(read_alerts(store), odd_dir, live_sql.STREAMED_ALERTS)


def test_late_trade_retracts_alert(spark, tmp_path, topic, store, checkpoint):
    source = FileStreamSource(
        spark, tmp_path / "messages", DATASET_SCHEMAS["trade_messages"]
    )
    steps = [
        ({-10: 1.0, -9: 2.0, -5: 50.0}, (timestamp_at(minutes=-4), 0)),
        ({5: 5000.0}, (timestamp_at(minutes=-4), 1)),
        ({-10: 59.0}, (timestamp_at(minutes=6), 0)),
    ]
    for volumes, expected_alert in steps:
        source.add(
            make_messages(
                make_trade(60 * minute, quantity=volumes[minute]) for minute in volumes
            )
        )
        await_all(
            start_alert_chain(source.stream(), topic, store, checkpoint, AVAILABLE_NOW)
        )
        assert_same_rows(
            read_alerts(store).select("detected_at", "held_back"), [expected_alert]
        )


def test_post_edit_updates_sentiment_symbols_and_hour(
    spark, tmp_path, store, checkpoint
):
    source = FileStreamSource(
        spark, tmp_path / "posts", DATASET_SCHEMAS["social_posts"]
    )
    markets_df = make_df(
        spark, DATASET_SCHEMAS["markets"], [market("KET", "ket"), market("BEE", "bee")]
    )

    def process_batch(*post_versions: dict) -> None:
        def classify_by_first_word(df):
            return df.withColumn("predicted", substring_index("title", " ", 1))

        source.add(post_versions)
        posts_df = source.stream()
        await_all(
            start_sentiment_job(
                posts_df,
                markets_df,
                classify_by_first_word,
                store,
                checkpoint,
                AVAILABLE_NOW,
            )
        )

    # These posts are synthetic.
    unedited_post = make_post("r", "neutral ket", 3700)
    process_batch(
        make_post("p", "bullish ket bee", 10),
        make_post("q", "bullish ket"),
        unedited_post,
    )
    with crashing_after_delivery():
        process_batch(
            make_post("p", "bearish ket", 3600),
            make_post("q", "gone", ingested_at=2**50),
        )
    process_batch(make_post("p", "neutral bee"))
    hourly_stats = timestamp_at(3600), 2, -0.5
    expected = [
        ("KET", "p", "bearish", *hourly_stats),
        ("KET", "r", "neutral", *hourly_stats),
    ]
    assert_same_rows(read_sentiments(store), expected)
    assert_same_rows(
        store.hourly_sentiment.read().filter("posts > 0"), [("KET", *hourly_stats)]
    )


def test_outages(in_parts, odd_dir, store):
    in_parts("candle_updates", serving.start_outage_monitor, store)
    assert_matches_sql(serving.read_outages(store), odd_dir, serving_sql.STALE_PERIODS)


def test_mention_counts(in_parts, odd_dir, markets, store):
    in_parts("social_posts", social.start_mention_counts, markets, store)
    assert_matches_sql(
        store.mention_counts.read(), odd_dir, social_sql.SLIDING_MENTION_COUNTS
    )


def test_post_trade_join_is_independent_of_arrival_order(
    spark, odd_dir, tmp_path, markets, store
):
    names = ("social_posts", "trades")
    sources = {
        name: FileStreamSource(spark, tmp_path / name, DATASET_SCHEMAS[name])
        for name in names
    }

    def process_batch(name: str, batch_index: int) -> None:
        sources[name].add(read_dataset_rows(odd_dir, name)[batch_index::2])
        streams = [source.stream() for source in sources.values()]
        checkpoint = str(tmp_path / "checkpoint")
        await_all(
            social.start_post_trade_join(
                *streams, markets, store, checkpoint, AVAILABLE_NOW
            )
        )

    process_batch("trades", 0)
    process_batch("social_posts", 0)
    with crashing_after_delivery():
        process_batch("trades", 1)
    process_batch("social_posts", 1)
    assert_matches_sql(
        store.post_reactions.read(), odd_dir, social_sql.TRADING_AFTER_POSTS
    )
