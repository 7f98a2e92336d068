"""Cluster scalability tests: physical query plans and tolerance of task failures."""

import re

import pytest
from pyspark.sql.functions import col, lit, rand, spark_partition_id, timestamp_seconds
from tickflow.operators import anomalies, indicators
from tickflow.plans.catalog import QUERIES
from tickflow.schemas import CANDLE_PRICE_COLUMNS

# Queries that run entirely as a single plan and need no Python on the executors.
JVM_ONLY_QUERIES = """
    decode_trades ohlcv_1min ohlcv_intervals rollup_hour_day_week fill_candle_gaps snapshot_lookup
    serve_ohlcv_requests volume_zscore rsi_14 rsi_wilder ema_macd bollinger_bands rolling_24h_ticker
    daily_running_vwap rsi_signal_returns daily_risk top_movers fit_market_beta order_flow
    largest_trades volume_profile notional_bars trade_trailing_vwap price_outlier_trades
    reconcile_candles ingestion_latency candle_regressions latest_metadata market_cap_share
    trades_with_metadata vendor_price_divergence stale_rollup_buckets rejection_rates
    backtest_rsi_strategies
""".split()


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(name: str) -> str:
        QUERIES[name](spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", JVM_ONLY_QUERIES)
def test_plan_has_no_cross_join_single_partition_or_python_udf(plan_of, name):
    assert not re.findall(
        "Cartesian|NestedLoop|SinglePartition|Python|Pandas", plan_of(name)
    )


def test_decode_trades_parses_full_message_once_without_shuffle(plan_of):
    plan = plan_of("decode_trades")
    assert plan.count("from_json(StructField(value") == 1 and "Exchange" not in plan


@pytest.mark.parametrize(
    "name", ["candles_in_range", "vwap_in_range", "recent_anomalies"]
)
def test_dashboard_time_filter_is_pushed_down_to_scan(plan_of, name):
    assert re.search(r"PushedFilters:.*GreaterThanOrEqual\(window_start", plan_of(name))


@pytest.mark.parametrize(
    "operator",
    [
        anomalies.volume_scores,
        indicators.with_rsi,
        indicators.macd,
        indicators.rolling_ticker,
    ],
    ids=lambda operator: operator.__name__,
)
def test_single_symbol_series_is_distributed_across_partitions(spark, operator):
    random_cols = (rand(1).alias(name) for name in (*CANDLE_PRICE_COLUMNS, "volume"))
    window_start = timestamp_seconds(60 * col("id")).alias("window_start")
    series_df = spark.range(200_000).select(
        lit("AAA").alias("symbol"), window_start, *random_cols
    )
    partition_ids = (
        operator(series_df).withColumn("task", spark_partition_id()).toArrow()["task"]
    )
    assert len(partition_ids) == 200_000
    assert partition_ids.to_pandas().value_counts(normalize=True).max() < 1 / 3
