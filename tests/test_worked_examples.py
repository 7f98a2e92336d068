"""Query tests on small synthetic inputs with hand-computed results: ties, nulls and edge cases."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    timestamp_at,
    make_candle,
    market,
    make_messages,
    millis_at,
    make_post,
    make_trade,
    update,
    write_dataset,
)
from tests.comparison import assert_same_rows
from tickflow.plans.catalog import QUERIES
from tickflow.sources.datasets import DATASET_SCHEMAS

MONDAY = date(2025, 3, 10)
SUNDAY = date(2025, 3, 9)
DAY_SECONDS = 86_400


@pytest.fixture
def ask(spark, tmp_path):
    """Return a function that runs a query over the given datasets, leaving all others empty."""

    def run_query(query: str, **datasets: list[dict]):
        for name in DATASET_SCHEMAS:
            write_dataset(tmp_path, name, datasets.get(name, []))
        return QUERIES[query](spark, str(tmp_path))

    return run_query


def record(seconds: float, symbol: str = "AAA", **fields) -> dict:
    return {
        "symbol": symbol,
        "coin_id": symbol.lower(),
        "polled_at": millis_at(seconds),
    } | fields


def make_candles(prices, symbol: str = "AAA", step: int = 1) -> list[dict]:
    return [
        make_candle(step * index, price, symbol=symbol)
        for index, price in enumerate(prices)
    ]


def test_cumulative_order_flow_resets_at_midnight(ask):
    trade_specs = [(-1, 1.0, False), (0, 2.0, False), (1, 6.0, True), (60, 5.0, None)]
    rows = [
        make_trade(time, quantity=size, buyer_market_maker=maker)
        for time, size, maker in trade_specs
    ]
    assert_same_rows(
        ask("order_flow", trades=rows).drop("symbol"),
        [
            (timestamp_at(-60), 1.0, 0.0, 0.0, 1.0, 1.0, 0.0),
            (timestamp_at(0), 2.0, 6.0, 0.0, 0.25, 2.0, 6.0),
            (timestamp_at(60), 0.0, 0.0, 5.0, None, 2.0, 6.0),
        ],
    )


def test_largest_trades_breaks_ties_by_time_and_id(ask):
    rows = [
        make_trade(5, 8.0, trade_id=99),
        make_trade(1, trade_id=None),
        make_trade(0, trade_id=50),
    ]
    rows += [make_trade(1, trade_id=trade_id) for trade_id in range(10)]
    rows += [make_trade(-1, quantity=0.0, trade_id=7)]
    expected_ids = [99, 50, None, *range(7)]
    expected = zip([MONDAY] * 10, range(1, 11), expected_ids, [0.4] + [0.05] * 9)
    result_df = ask("largest_trades", trades=rows).select(
        "day", "position", "trade_id", "day_share"
    )
    assert_same_rows(result_df, [*expected, (SUNDAY, 1, 7, None)])


def test_price_levels_round_down(ask):
    rows = [
        make_trade(0),
        make_trade(1, 1.0009, quantity=2.0),
        make_trade(2, 0.9999),
        make_trade(-1, quantity=0.0),
    ]
    assert_same_rows(
        ask("volume_profile", trades=rows).drop("symbol"),
        [
            (MONDAY, 0, 1.0, 2, 3.0, 0.75),
            (MONDAY, -1, math.exp(-0.001), 1, 1.0, 0.25),
            (SUNDAY, 0, 1.0, 1, 0.0, None),
        ],
    )


def test_tied_market_caps_have_same_rank(ask):
    caps = [(0, "A", 9.0), (1, "A", 2.0), (2, "A", None), (0, "B", 2.0), (0, "B", 2.0)]
    caps += [(3599, "C", 1.0), (3600, "C", 7.0)]
    rows = [record(time, symbol, market_cap=cap) for time, symbol, cap in caps]
    assert_same_rows(
        ask("market_cap_share", market_metadata=rows),
        [
            *((timestamp_at(0), symbol, 2.0, 5.0, 0.4, 1) for symbol in "AB"),
            (timestamp_at(0), "C", 1.0, 5.0, 0.2, 3),
            (timestamp_at(3600), "C", 7.0, 7.0, 1.0, 1),
        ],
    )


def test_metadata_versions_span_polling_gaps_and_compare_ranks_null_safely(ask):
    ranks = [(0, 1), (0, 1), (3, 1), (4, None), (5, None), (6, 1)]
    rows = [
        record(day * DAY_SECONDS, name="a", market_cap_rank=rank) for day, rank in ranks
    ]
    v1_start, v2_start, v3_start = (
        timestamp_at(day * DAY_SECONDS) for day in (0, 4, 6)
    )
    assert_same_rows(
        ask("metadata_history", market_metadata=rows).drop("symbol", "name"),
        [
            (v1_start, v2_start, 1, 2),
            (v2_start, v3_start, None, 2),
            (v3_start, None, 1, 1),
        ],
    )


def test_late_trade_is_dropped_when_window_end_equals_watermark(ask):
    arrivals = [(120, 120), (0, 149), (59, 150), (60, 150)]
    rows = [
        make_trade(time, quantity=3.0, ingestion_time=millis_at(arrival))
        for time, arrival in arrivals
    ]
    assert_same_rows(
        ask("watermark_loss", trades=rows).drop("symbol"),
        [
            (10, 4, 1, 3.0, 1),
            (60, 4, 1, 3.0, 1),
            (300, 4, 0, 0.0, 0),
            (3600, 4, 0, 0.0, 0),
        ],
    )


def test_candles_are_reconciled_only_for_minutes_with_valid_trades(ask):
    candles = [
        make_candle(0, symbol="A", volume=1 + 1e-10),
        make_candle(0, symbol="B", volume=None),
    ]
    candles += [
        make_candle(0, symbol="C", trade_count=2),
        make_candle(0, symbol="E"),
        make_candle(1, symbol="F"),
    ]
    trades = [make_trade(0, symbol=symbol) for symbol in "ABCD"] + [
        make_trade(60, -1.0)
    ]
    result_df = ask("reconcile_candles", trades=trades, trade_indicators=candles)
    statuses = ["match", "differs", "differs", "missing_candle", "no_trades"]
    assert_same_rows(result_df.select("symbol", "status"), zip("ABCDE", statuses))


def test_candle_regression_is_measured_against_max_prior_trade_count(ask):
    updates = [
        update(time, 0, trade_count=count)
        for time, count in enumerate([4, 5, 9, None, 7, 7])
    ]
    candles = [make_candle(0, trade_count=5)]
    result_df = ask(
        "candle_regressions", trade_indicators=candles, candle_updates=updates
    )
    assert_same_rows(
        result_df.select("written_at", "best_count", "lost_trades"),
        [(timestamp_at(0), 5, 1), (timestamp_at(4), 9, 2), (timestamp_at(5), 9, 2)],
    )


def test_market_overview_is_computed_as_of_latest_candle(ask):
    post_times = {
        "first": -DAY_SECONDS,
        "too old": -DAY_SECONDS - 1,
        "too new": 0,
        "edited": -5,
    }
    posts = [make_post(post_id, "market", time) for post_id, time in post_times.items()]
    result_df = ask(
        "market_overview",
        markets=[market("AAA", "ket"), market("BBB"), market("CCC", supported=False)],
        trade_indicators=[
            make_candle(-61),
            make_candle(-60, volume=2.0),
            make_candle(-1, 5.0, volume=math.nan),
        ],
        market_metadata=[record(0, market_cap_rank=4), record(1, market_cap_rank=1)],
        social_posts=[
            *posts,
            make_post("edited", "nothing", -5, ingested_at=millis_at(99)),
        ],
    )
    assert_same_rows(
        result_df, [("AAA", 5.0, 2.0, 4, None, 1), ("BBB", None, 0.0, None, None, 0)]
    )


def test_anomaly_context_is_point_in_time_correct(ask):
    result_df = ask(
        "anomaly_context",
        markets=[market("AAA", "ket")],
        trade_indicators=[
            make_candle(-lag, volume=volume)
            for lag, volume in enumerate([9.0, 1, 2, 3], 1)
        ],
        market_metadata=[record(0, market_cap_rank=4), record(1, market_cap_rank=1)],
        social_posts=[
            make_post(str(time), "ket", time) for time in (-1801, -1800, -1, 0)
        ],
    )
    assert_same_rows(result_df, [("AAA", timestamp_at(0), 7.0, 2, 4)])


def test_volume_baselines_aggregate_by_hour_of_day(ask):
    volumes = {0: 0.0, 59: 2.0, 1440: 4.0, 1441: 100.0, 5: -1.0, 60: 7.0}
    rows = [make_candle(minute, volume=volume) for minute, volume in volumes.items()]
    assert_same_rows(
        ask("retrain_volume_baselines", trade_indicators=rows).drop("symbol"),
        [(0, 4, 3.0, 2.0, 11.8956), (1, 1, 7.0, 0.0, 7.0)],
    )


def test_candle_quality_check_reports_each_violated_rule(ask):
    cases = [
        ({"volume": 0.0, "vwap": None}, []),
        ({"vwap": 1 + 1e-10}, []),
        ({"high_price": math.nan}, ["missing_value"]),
        ({"low_price": 0.0}, ["bad_price"]),
        ({"trade_count": 0}, ["bad_size"]),
        ({"high_price": 0.5}, ["price_order", "vwap_range"]),
        ({"window_end": timestamp_at(0)}, ["bad_window"]),
    ]
    rows = [
        make_candle(minute, **overrides) for minute, (overrides, _) in enumerate(cases)
    ]
    assert_same_rows(
        ask("quality_candles", trade_indicators=rows).drop("symbol"),
        [
            (timestamp_at(minutes=minute), rule)
            for minute, (_, rules) in enumerate(cases)
            for rule in rules
        ],
    )


def test_partition_hot_key_tie_resolves_to_smallest_key(ask):
    keys = ["B", "B", "A", "A", None]
    rows = [row | {"msg_key": key} for row, key in zip(make_messages([None] * 5), keys)]
    assert_same_rows(
        ask("topic_partition_load", trade_messages=rows), [(0, 5, 2, "A", 0.4)]
    )


def test_stale_buckets_are_flagged_when_outside_refresh_window(ask):
    volume_updates = [(-65, 2.0), (-60, 2.0), (-30, 1.0), (-5, 1.0)]
    result_df = ask(
        "stale_rollup_buckets",
        trade_indicators=[make_candle(minute) for minute in (-200, -65, -64, -60, -30)],
        candle_updates=[
            update(0, minute, volume=volume) for minute, volume in volume_updates
        ],
    )
    assert_same_rows(
        result_df.select(
            "bucket", "status", "stored_volume", "volume", "beyond_policy"
        ),
        [
            (timestamp_at(minutes=-65), "stale", 2.0, 3.0, True),
            (timestamp_at(minutes=-60), "stale", 1.0, 2.0, False),
            (timestamp_at(minutes=-5), "missing", None, 1.0, False),
        ],
    )


def test_lookup_hits_only_when_data_is_under_two_minutes_old(ask):
    lookups = [
        (-1, "AAA"),
        (0, "aaa"),
        (119, "AAA"),
        (120, "AAA"),
        (130, "AAA"),
        (0, "ZZZ"),
    ]
    requests = [
        {
            "request_id": request_id,
            "requested_at": timestamp_at(time),
            "route": "indicators",
            "symbol": symbol,
        }
        for request_id, (time, symbol) in enumerate(lookups)
    ]
    result_df = ask(
        "lookup_availability",
        api_requests=requests,
        markets=[market("AAA")],
        candle_updates=[update(0, 0)],
    )
    assert_same_rows(
        result_df,
        [("AAA", timestamp_at(-3600), 1, 0, 0.0), ("AAA", timestamp_at(0), 4, 2, 0.5)],
    )


def test_polls_are_counted_by_outcome(ask):
    responses = [
        (200, "[{}, {}]"),
        (200, "[{"),
        (429, "[{}]"),
        (500, None),
        (None, None),
    ]
    polls = [
        {
            "poll_id": poll_id,
            "polled_at": millis_at(0),
            "http_status": status,
            "response_body": body,
        }
        for poll_id, (status, body) in enumerate(responses)
    ]
    assert_same_rows(
        ask("vendor_poll_health", market_polls=polls),
        [(timestamp_at(0), 5, 1, 1, 1, 1, 1, 2)],
    )


def test_rejections_are_counted_by_first_failure_reason(ask):
    rows = [
        make_trade(0),
        make_trade(1, 0.0, quantity=-1.0),
        make_trade(2, math.nan),
        make_trade(3, None),
    ]
    result_df = ask("rejection_rates", trades=rows, trade_messages=make_messages(["{"]))
    assert_same_rows(
        result_df.drop("checked_rows"),
        [
            ("trades", timestamp_at(0), "bad_price", 2, 0.5),
            ("trades", timestamp_at(0), "missing_field", 1, 0.25),
            ("trade_messages", timestamp_at(0), "unreadable", 1, 1.0),
        ],
    )


def test_keyword_precision_is_share_of_whole_word_matches(ask):
    posts = [make_post(title, title) for title in ("market", "ket, market", "other")]
    assert_same_rows(
        ask(
            "keyword_precision",
            social_posts=posts,
            markets=[market("AAA", "ket", "bee")],
        ),
        [("AAA", "ket", 2, 1, 0.5), ("AAA", "bee", 0, 0, None)],
    )


def test_price_index_is_unaffected_by_new_constituents_and_supply_changes(ask):
    rows = make_candles([1.0, 2.0, 2.0, 2.0, 1e30, 2.0, 2.0, 4.0]) + [
        make_candle(1, 20.0, symbol="BBB")
    ]
    supplies = [
        (0, "AAA", 10.0),
        (30, "BBB", 9.0),
        (40, "BBB", 1.0),
        (300, "AAA", 30.0),
    ]
    polls = [
        record(time, symbol, circulating_supply=supply)
        for time, symbol, supply in supplies
    ]
    expected = [
        (0, None, 1000.0),
        (1, 20.0, 2000.0),
        *[(2, 40.0, 2000.0)] * 2,
        (2, 1e31, 5e32),
    ]
    expected += [(2, 40.0, 2000.0), (2, 80.0, 2000.0), (2, 140.0, 3500.0)]
    assert_same_rows(
        ask("market_price_index", trade_indicators=rows, market_metadata=polls),
        [
            (timestamp_at(minutes=minute), *values)
            for minute, values in enumerate(expected)
        ],
    )


@pytest.mark.parametrize(
    ("query", "measure", "expected"),
    [
        ("dedupe_trades", "sum(copies)", 5),
        ("notional_bars", "sum(trade_count)", 5),
        ("approx_notional_quantiles", "max(trades)", 5),
        ("trade_trailing_vwap", "count(*) * 10 + sum(prior_trades)", 51),
        ("trades_with_metadata", "count(*) * 10 + count(polled_at)", 54),
        ("watermark_loss", "max(trades)", 5),
    ],
)
def test_trade_time_in_nanoseconds_is_valid(ask, query, measure, expected):
    trade_times = [
        millis_at(0),
        millis_at(0) * 10**6,
        millis_at(0) * 10**6 + 60_000,
        2**63 - 1,
        -(2**62),
    ]
    result_df = ask(
        query,
        trades=[
            make_trade(index, trade_time=time) for index, time in enumerate(trade_times)
        ],
        market_metadata=[record(0)],
    )
    assert result_df.selectExpr(measure).first()[0] == expected
