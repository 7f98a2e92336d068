"""Tests for the API and dashboard queries over a store."""

import pytest

from tests.builders import timestamp_at, make_df, market, millis_at, update
from tests.comparison import assert_same_rows
from tickflow.schemas import CANDLE_UPDATE_SCHEMA, MARKET_SCHEMA, METADATA_SCHEMA
from tickflow.serving import Dashboard, MarketApi, register_views
from tickflow.storage.store import Store
from tickflow.streaming.anomalies import seed_anomalies
from tickflow.streaming.candles import CandleOutputs

NOW = timestamp_at(minutes=120)


@pytest.fixture(scope="module")
def filled(spark, tmp_path_factory) -> Store:
    """Build a store with two hours of rising AAA candles (two volume spikes) and one early BBB candle."""
    store = Store(spark, str(tmp_path_factory.mktemp("served")))
    volumes = {minute: 1.0 + minute % 2 for minute in range(120)} | {40: 3.2, 100: 50.0}
    rows = [
        update(60 * minute + 59, minute, 1.0 + minute, volume=volumes[minute])
        for minute in volumes
    ]
    updates_df = make_df(
        spark, CANDLE_UPDATE_SCHEMA, [*rows, update(59, 0, symbol="BBB")]
    )
    CandleOutputs(store.candles, store.rollup, store.snapshot).deliver(
        updates_df, "all"
    )
    seed_anomalies(store, updates_df)
    polls = [
        {"symbol": "AAA", "polled_at": millis_at(seconds), "market_cap_rank": rank}
        for seconds, rank in ((-60, 3), (60, 2), (9000, 1))
    ]
    store.metadata.append(make_df(spark, METADATA_SCHEMA, polls), "all")
    return store


@pytest.fixture
def api(spark, filled) -> MarketApi:
    return MarketApi(
        filled, make_df(spark, MARKET_SCHEMA, [market("AAA"), market("BBB")]), NOW
    )


@pytest.mark.parametrize(
    ("symbol", "answer"),
    [
        ("aaa", ("ok", 120.0)),
        ("BBB", ("no_data", None)),
        ("CCC", ("unsupported", None)),
    ],
)
def test_latest_candle_is_served_only_while_fresh(api, symbol, answer):
    assert_same_rows(
        api.latest_candle(symbol).select("status", "close_price"), [answer]
    )


def test_active_symbols_excludes_stale_symbols(api):
    assert_same_rows(api.active_symbols().select("symbol"), [("AAA",)])


def test_bars_cover_lookback_window(api):
    bars = api.bars("aaa", "15min", hours=1).select("open", "close").collect()
    assert bars == [(61, 75), (76, 90), (91, 105), (106, 120)]
    with pytest.raises(ValueError, match="7min"):
        api.bars("AAA", "7min")


def test_anomalies_are_filtered_by_score_and_age(api):
    assert api.anomalies("aaa").select("volume").collect() == [(50,)]
    assert api.anomalies("AAA", min_score=0).select("volume").collect() == [
        (50,),
        (3.2,),
    ]
    assert api.anomalies("AAA", hours=1, min_score=0).count() == 1


def test_dashboard_panels_filter_by_time_range(filled):
    dashboard = Dashboard(filled, timestamp_at(minutes=60), NOW, "AAA")
    assert_same_rows(dashboard.prices().select("direction"), [("up",)] * 12)
    assert dashboard.vwap().count() == 60
    assert_same_rows(dashboard.market().select("market_cap_rank"), [(2,)])
    assert_same_rows(
        dashboard.anomalies(), [(timestamp_at(minutes=101), "AAA", 95.37, 101.0, 50.0)]
    )


def test_charts_are_sorted_by_time_across_symbols_and_hours(filled):
    dashboard = Dashboard(filled, timestamp_at(0), NOW)
    for panel in (dashboard.prices(), dashboard.vwap(), *dashboard.charts()):
        rows = panel.select("time", "symbol").collect()
        assert rows == sorted(rows) and rows[1].symbol == "BBB"


def test_market_panel_shows_latest_poll_regardless_of_age(filled):
    dashboard = Dashboard(
        filled, timestamp_at(minutes=10_000), timestamp_at(minutes=10_060)
    )
    assert_same_rows(
        dashboard.market().select("symbol", "market_cap_rank"), [("AAA", 1)]
    )


def test_registered_views_are_queryable_with_sql(spark, filled):
    assert {"ohlcv_5min", "trade_indicators", "market_metadata"} <= set(
        register_views(filled)
    )
    anomalous_bars_sql = """
        SELECT bar.volume FROM anomalies JOIN ohlcv_5min bar USING (symbol)
        WHERE bucket = detected_at - INTERVAL 1 MINUTE
    """
    assert_same_rows(spark.sql(anomalous_bars_sql), [(9.2,), (56.0,)])
