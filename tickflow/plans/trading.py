"""Reports on the archived trades."""

from pyspark.sql import DataFrame, SparkSession

from tickflow.operators import flow, sketches
from tickflow.operators.trades import timestamped_trades, filter_valid_trades
from tickflow.plans.run import RunContext
from tickflow.sources.datasets import read_dataset


def _read_valid_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_trades(read_dataset(spark, data_dir, "trades"))


def _read_dated_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return timestamped_trades(read_dataset(spark, data_dir, "trades"))


def order_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute buyer- and seller-initiated volume per minute, with running daily totals."""
    return flow.minute_order_flow(_read_dated_trades(spark, data_dir))


def largest_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten trades by notional value for each symbol and day."""
    return flow.top_trades_by_day(_read_dated_trades(spark, data_dir))


def volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each symbol's daily volume by price level."""
    return flow.daily_volume_profile(_read_dated_trades(spark, data_dir))


def notional_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one bar per 20,000 of traded notional value instead of per time interval."""
    return flow.build_value_bars(_read_valid_trades(spark, data_dir))


def trade_trailing_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trade with the VWAP of the preceding minute."""
    return flow.with_trailing_vwap(_read_valid_trades(spark, data_dir))


def price_outlier_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bad ticks: trades priced more than 5% from the median of their time bucket."""
    return flow.find_price_outliers(_read_valid_trades(spark, data_dir))


def approx_notional_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of trade notional value, per symbol and overall."""
    return sketches.notional_quantiles(_read_valid_trades(spark, data_dir))


def approx_distinct_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one sketch per symbol and day, and estimate distinct trades from those alone."""
    table = RunContext(spark, "trade-sketches").store.trade_sketches
    table.replace_periods(
        sketches.daily_trade_sketches(read_dataset(spark, data_dir, "trades"))
    )
    return sketches.distinct_trade_counts(table.read())
