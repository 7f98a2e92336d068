"""Reports on the vendor's coin metadata."""

from pyspark.sql import DataFrame, SparkSession

from tickflow.operators import metadata
from tickflow.operators.indicators import valid_closes
from tickflow.operators.price_index import price_index
from tickflow.operators.trades import filter_valid_trades
from tickflow.plans.run import RunContext
from tickflow.sources.datasets import read_dataset


def _read_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "market_metadata")


def latest_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest record and colour band for the rank and 24-hour change panels."""
    return metadata.with_change_band(
        metadata.get_latest_metadata(_read_metadata(spark, data_dir))
    )


def market_cap_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's hourly share of the total market cap."""
    return metadata.hourly_cap_shares(_read_metadata(spark, data_dir))


def market_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a per-minute cap-weighted market index, chain-linked so new coins cause no jumps."""
    closes = valid_closes(read_dataset(spark, data_dir, "trade_indicators"))
    return price_index(closes, _read_metadata(spark, data_dir))


def metadata_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of each coin's name and rank."""
    table = RunContext(spark, "metadata-history").store.metadata_history
    table.replace(metadata.build_version_history(_read_metadata(spark, data_dir)))
    return table.read()


def trades_with_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each valid trade with the vendor metadata as of its trade time."""
    trades = filter_valid_trades(read_dataset(spark, data_dir, "trades"))
    return metadata.enrich_with_metadata(trades, _read_metadata(spark, data_dir))


def vendor_price_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vendor polls whose price differs from the exchange close by more than 1%."""
    candles = read_dataset(spark, data_dir, "trade_indicators")
    return metadata.find_price_divergences(_read_metadata(spark, data_dir), candles)
