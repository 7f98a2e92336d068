"""Edge-case tests for each operator, using inputs small enough to verify by hand."""

import math

import pytest

from tests.builders import (
    timestamp_at,
    make_candle,
    make_df,
    market,
    make_trade,
    update,
)
from tests.comparison import assert_same_rows
from tickflow.functions.clock import MINUTE
from tickflow.operators import (
    anomalies,
    audit,
    flow,
    indicators,
    metadata,
    requests,
    snapshots,
)
from tickflow.operators.candles import build_candles
from tickflow.operators.rollups import roll_up, roll_up_intervals
from tickflow.operators.trades import timestamped_trades, deduplicate_trades
from tickflow.schemas import (
    ANOMALY_SCHEMA,
    CANDLE_SCHEMA,
    CANDLE_PRICE_COLUMNS,
    CANDLE_UPDATE_SCHEMA,
    FEED_TRANSITION_SCHEMA,
    MARKET_SCHEMA,
    REQUEST_SCHEMA,
    SNAPSHOT_SCHEMA,
    TRADE_SCHEMA,
    create_empty_df,
)
from tickflow.sources.datasets import read_dataset


@pytest.fixture
def trades(spark):
    return lambda *rows: timestamped_trades(make_df(spark, TRADE_SCHEMA, rows))


@pytest.fixture
def candles(spark):
    return lambda *rows: make_df(spark, CANDLE_SCHEMA, rows)


@pytest.fixture
def updates(spark):
    return lambda *rows: make_df(spark, CANDLE_UPDATE_SCHEMA, rows)


class TestCandles:
    def test_open_and_close_order_by_time_then_id_then_price(self, trades):
        rows = [
            make_trade(50, 4.0, trade_id=2),
            make_trade(50, 9.0, trade_id=1),
            make_trade(50, 5.0, trade_id=2),
        ]
        rows += [make_trade(10, 1.0, trade_id=-5), make_trade(10, 3.0, trade_id=None)]
        candles_df = build_candles(trades(*rows)).select(
            *CANDLE_PRICE_COLUMNS, "trade_count"
        )
        assert_same_rows(candles_df, [(3.0, 9.0, 1.0, 5.0, 5)])

    def test_trade_on_minute_boundary_starts_next_candle(self, trades):
        candles_df = build_candles(trades(make_trade(59.999), make_trade(60))).select(
            "window_start", "window_end"
        )
        assert_same_rows(
            candles_df,
            [
                (timestamp_at(0), timestamp_at(60)),
                (timestamp_at(60), timestamp_at(120)),
            ],
        )

    def test_vwap_is_quantity_weighted_and_null_for_zero_volume(self, trades):
        rows = [
            make_trade(0, 10.0, quantity=3.0),
            make_trade(1, 20.0),
            make_trade(60, quantity=0.0),
        ]
        candles_df = build_candles(trades(*rows)).select("volume", "vwap")
        assert_same_rows(candles_df, [(4.0, 12.5), (0.0, None)])

    def test_filters_out_invalid_trades(self, trades):
        bad_prices = [
            make_trade(0, price) for price in (None, 0.0, -1.0, math.nan, math.inf)
        ]
        bad_quantities = [
            make_trade(0, quantity=quantity)
            for quantity in (None, -1.0, math.nan, math.inf)
        ]
        bad_keys = [
            make_trade(0, symbol=None),
            make_trade(0, trade_time=None),
            make_trade(0, trade_time=2**62),
        ]
        assert build_candles(trades(*bad_prices, *bad_quantities, *bad_keys)).isEmpty()

    def test_rollup_matches_direct_aggregation_regardless_of_partitioning(
        self, spark, odd_dir
    ):
        trades_df = timestamped_trades(read_dataset(spark, odd_dir, "trades"))
        rollup_df = roll_up(build_candles(trades_df.repartition(16))).drop("avg_vwap")
        expected_df = build_candles(trades_df.coalesce(1), 5 * MINUTE).drop(
            "window_end", "vwap"
        )
        assert_same_rows(rollup_df, expected_df)

    def test_rollup_preserves_null_open_and_ignores_other_invalid_values(self, candles):
        bars_df = roll_up(
            candles(
                make_candle(0, None),
                make_candle(1, math.nan),
                make_candle(2, 2.0, volume=None),
            )
        )
        assert_same_rows(
            bars_df, [(timestamp_at(0), "AAA", None, 2.0, 2.0, 2.0, 2.0, 3, 2.0)]
        )

    def test_weeks_start_on_monday_and_only_vwap_is_weighted(self, candles):
        candles_df = candles(
            make_candle(-1, 5.0),
            make_candle(0, 1.0, volume=3.0),
            make_candle(3000, 3.0),
        )
        bars_df = roll_up_intervals(candles_df, ["1h", "1w"]).filter(
            "bar_interval = '1w'"
        )
        expected = [
            (timestamp_at(minutes=-7 * 1440), 5.0, 5.0),
            (timestamp_at(0), 2.0, 1.5),
        ]
        assert_same_rows(bars_df.select("bucket", "avg_vwap", "vwap"), expected)


class TestTrades:
    def test_deduplication_keeps_first_delivery_and_all_null_ids(self, trades):
        duplicates = [make_trade(5, 2.0, trade_id=1), make_trade(0, 3.0, trade_id=1)]
        others = [
            make_trade(0, trade_id=1, symbol="BBB"),
            *[make_trade(0, trade_id=None)] * 2,
        ]
        deduplicated_df = deduplicate_trades(trades(*duplicates, *others)).select(
            "symbol", "price", "copies"
        )
        assert_same_rows(
            deduplicated_df, [("AAA", 3.0, 2), ("BBB", 1.0, 1), *[("AAA", 1.0, 1)] * 2]
        )

    def test_duplicate_trades_are_distributed_across_value_bars(self, trades):
        bars_df = flow.build_value_bars(
            trades(*[make_trade(0, 40.0)] * 6, *[make_trade(1, 250.0)] * 2),
            bar_value=100,
        )
        assert_same_rows(
            bars_df.select("bar_number", "trade_count"),
            [(0, 3), (1, 2), (2, 2), (4, 1)],
        )

    def test_trailing_vwap_excludes_trades_in_same_millisecond(self, trades):
        rows = [
            make_trade(0, 1.0),
            make_trade(0, 3.0),
            make_trade(60, 5.0),
            make_trade(60.001, 7.0),
        ]
        vwap_df = flow.with_trailing_vwap(trades(*rows)).select(
            "price", "trailing_vwap"
        )
        assert_same_rows(vwap_df, [(1.0, None), (3.0, None), (5.0, 2.0), (7.0, 5.0)])

    def test_duplicates_conflict_only_when_values_differ(self, spark):
        retried = [
            make_trade(0, trade_id=1),
            make_trade(0, trade_id=1, event_time=None),
        ]
        changed = [
            make_trade(0, trade_id=2),
            make_trade(0, None, trade_id=2),
            make_trade(0, trade_id=3),
        ]
        duplicates_df = audit.find_duplicate_trades(
            make_df(spark, TRADE_SCHEMA, retried + changed)
        )
        assert_same_rows(
            duplicates_df.select("trade_id", "conflicting"), [(1, False), (2, True)]
        )


class TestIndicators:
    @pytest.mark.parametrize(
        "with_rsi", [indicators.with_rsi, indicators.with_wilder_rsi]
    )
    def test_rsi_starts_at_fourteenth_change_regardless_of_time_gaps(
        self, candles, with_rsi
    ):
        slopes = {"rising": 1, "flat": 0, "falling": -1}
        rows = [
            make_candle(day * 1440, 50.0 + slope * day, symbol=symbol)
            for symbol, slope in slopes.items()
            for day in range(15)
        ]
        rsi_df = (
            with_rsi(indicators.valid_closes(candles(*rows)))
            .select("symbol", "rsi")
            .dropna()
        )
        assert_same_rows(rsi_df, [("rising", 100.0), ("flat", 50.0), ("falling", 0.0)])

    def test_bollinger_bands_and_macd_are_exact_for_constant_prices(self, candles):
        closes_df = indicators.valid_closes(
            candles(*(make_candle(minute, 0.1) for minute in range(-9, 11)))
        )
        bands = indicators.with_bollinger_bands(closes_df).dropna().first()
        assert (bands.lower_band, bands.middle_band, bands.upper_band) == (
            0.1,
            0.1,
            0.1,
        )
        assert set(
            indicators.macd(closes_df).select("ema_26", "macd_signal").collect()
        ) == {(0.1, 0)}

    def test_forward_fills_short_gaps_but_not_outages(self, candles):
        filled_df = indicators.fill_gaps(
            candles(make_candle(-1, 1.0), make_candle(59, 2.0), make_candle(120, 3.0))
        )
        expected = [(True, 1.0, 59), (False, 1.0, 1), (False, 2.0, 1), (False, 3.0, 1)]
        assert_same_rows(filled_df.groupBy("filled", "close_price").count(), expected)


class TestAnomalies:
    def test_lookback_covers_preceding_thirty_minutes(self, candles):
        volumes = {-31: 99.0, -30: 1.0, -1: 3.0, 0: 10.0}
        candles_df = candles(
            *(make_candle(minute, volume=volume) for minute, volume in volumes.items())
        )
        anomalies_df = anomalies.find_volume_anomalies(candles_df).select(
            "detected_at", "anomaly_score"
        )
        assert_same_rows(anomalies_df, [(timestamp_at(60), 8 / math.sqrt(2))])

    def test_zscore_is_null_when_lookback_has_zero_variance(self, candles):
        baseline_rows = [make_candle(minute, volume=0.1) for minute in range(30)]
        scored_df = anomalies.volume_scores(
            candles(*baseline_rows, make_candle(30, volume=50.0))
        )
        assert scored_df.filter("zscore IS NOT NULL").isEmpty()

    def test_suppressed_anomaly_does_not_extend_cooldown(self, spark):
        rows = [
            (timestamp_at(minutes=minute), "AAA", 4.0)
            for minute in (-20, -5, 9, 10, 39, 41)
        ]
        alerts_df = anomalies.raise_alerts(make_df(spark, ANOMALY_SCHEMA, rows))
        expected = [
            (timestamp_at(minutes=-20), 2),
            (timestamp_at(minutes=10), 1),
            (timestamp_at(minutes=41), 0),
        ]
        assert_same_rows(alerts_df.select("detected_at", "held_back"), expected)


class TestSnapshots:
    def test_older_window_refreshes_ttl_without_overwriting_newer_window(
        self, spark, updates
    ):
        snapshot_df = snapshots.merge_snapshots(
            snapshots.updates_to_snapshots(updates(update(130, 2, 2.0)))
        )
        older_window_df = snapshots.updates_to_snapshots(updates(update(160, 1, 1.0)))
        merged_df = snapshots.merge_snapshots(snapshot_df.unionByName(older_window_df))
        assert_same_rows(
            merged_df.select("close_price", "refreshed_at"), [(2.0, timestamp_at(160))]
        )

    def test_lookup_expires_after_exactly_two_minutes(self, spark, updates):
        cases = [
            (10, "aaa", "ok"),
            (129.999, "AAA", "ok"),
            (130, "AAA", "no_data"),
            (9, "AAA", "no_data"),
            (10, "AAA ", "unsupported"),
            (10, "OFF", "unsupported"),
            (10, None, "unsupported"),
        ]
        request_rows = [
            (0, timestamp_at(seconds), "indicators", symbol)
            for seconds, symbol, _ in cases
        ]
        markets_df = make_df(
            spark, MARKET_SCHEMA, [market("AAA"), market("OFF", supported=False)]
        )
        updates_df = updates(update(10, 0), update(10, 0, symbol="OFF"))
        responses_df = requests.answer_lookups(
            make_df(spark, REQUEST_SCHEMA, request_rows), markets_df, updates_df
        )
        expected = [
            (symbol and symbol.upper(), status, 1.0 if status == "ok" else None)
            for _, symbol, status in cases
        ]
        assert_same_rows(
            responses_df.select("symbol", "status", "close_price"), expected
        )

    def test_pushes_only_when_snapshot_changes(self, spark, updates):
        updates_df = updates(
            update(70, 1, math.nan),
            update(80, 1, math.nan),
            update(90, 0),
            update(100, 1, None),
        )
        empty_state = create_empty_df(spark, FEED_TRANSITION_SCHEMA), create_empty_df(
            spark, SNAPSHOT_SCHEMA
        )
        timeline_df = snapshots.extend_timeline(
            *empty_state, snapshots.newest_writes(updates_df)
        )
        pushes_df = snapshots.feed_pushes(timeline_df)
        assert_same_rows(
            pushes_df.select("written_at"), [(timestamp_at(70),), (timestamp_at(100),)]
        )


def test_change_band_lower_bound_is_inclusive(spark):
    bands = [
        (-5.1, None, "red"),
        (-5.0, -5, "red"),
        (0.0, 0, "yellow"),
        (2.0, 2, "green"),
    ]
    bands += [(None, None, None), (math.nan, None, None)]
    changes_df = make_df(spark, {"price_change_pct_24h": "double"}, bands)
    assert_same_rows(metadata.with_change_band(changes_df), bands)
