"""Compare estimates with exact results, using groups large enough for the sketches to compress."""

import math

import pytest

from tests.comparison import collect_sorted_rows, run_sql
from tickflow.plans import live, live_sql, trading, trading_sql


@pytest.fixture(params=["large", "odd", "empty"])
def data_dir(request, data_root, odd_dir, empty_dir) -> str:
    return {"large": str(data_root / "sf0.1"), "odd": odd_dir, "empty": empty_dir}[
        request.param
    ]


def _assert_within_rank_error(
    estimate: float, sorted_values: list, percentile: int, rank_error: float
) -> None:
    count = len(sorted_values)
    quantile = percentile / 100
    rank_bounds = (
        math.floor((quantile - rank_error) * count),
        math.ceil((quantile + rank_error) * count) + 1,
    )
    lower_bound, upper_bound = (
        sorted_values[min(max(rank, 1), count) - 1] for rank in rank_bounds
    )
    assert lower_bound <= estimate <= upper_bound


def test_trade_size_percentile_rank_error_is_within_one_thousandth(spark, data_dir):
    exact = dict(collect_sorted_rows(run_sql(data_dir, trading_sql.SORTED_NOTIONALS)))
    approx_rows = collect_sorted_rows(
        trading.approx_notional_quantiles(spark, data_dir)
    )
    assert len(approx_rows) == 3 * len(exact)
    for symbol, percentile, trade_count, estimate in approx_rows:
        assert trade_count == len(exact[symbol])
        _assert_within_rank_error(estimate, exact[symbol], percentile, 0.001)


def test_lag_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    exact = {
        row[:2]: row[2]
        for row in collect_sorted_rows(run_sql(data_dir, live_sql.MESSAGE_LAGS))
    }
    approx_rows = collect_sorted_rows(live.approx_stream_lag(spark, data_dir))
    assert len(approx_rows) == 3 * len(exact)
    for partition, window_start, percentile, count, estimate in approx_rows:
        assert count == len(exact[partition, window_start])
        _assert_within_rank_error(
            estimate, exact[partition, window_start], percentile, 0.005
        )


def test_approx_distinct_trade_count_is_within_five_percent(spark, data_dir):
    exact = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(run_sql(data_dir, trading_sql.DISTINCT_TRADES))
    }
    approx_rows = collect_sorted_rows(trading.approx_distinct_trades(spark, data_dir))
    assert len(approx_rows) == len(exact)
    for symbol, day, row_count, estimate in approx_rows:
        expected_row_count, distinct_count = exact[symbol, day]
        assert row_count == expected_row_count
        assert abs(estimate - distinct_count) <= max(0.05 * distinct_count, 3)
