"""Data-quality checks and profiles. Each scans a table once."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count_if,
    exists,
    explode,
    isnull,
    length,
    lit,
    try_divide,
    when,
)

from tickflow.functions.clock import MINUTE, floor_time, shift
from tickflow.functions.numbers import (
    finite_or_null,
    is_non_negative,
    is_positive,
    zero_if_null,
)
from tickflow.schemas import CANDLE_KEY, CANDLE_PRICE_COLUMNS
from tickflow.series.bitmaps import aggregate_bitmap, get_word_index

# Relative tolerance: rounding alone can push a weighted mean outside the range of its prices.
_RANGE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class TableExpectations:
    """A table's non-null columns, unique key and predicate for invalid rows (``insane``).

    ``counter`` names a sequential key column, which allows a much cheaper, bitmap-based
    uniqueness check.
    """

    required: Sequence[str]
    key: Sequence[str]
    insane: Column
    counter: str | None = None


def trade_expectations() -> TableExpectations:
    """Require a time, symbol, positive price, non-negative quantity and unique id per symbol."""
    return TableExpectations(
        required=("trade_time", "symbol", "price", "quantity"),
        key=("symbol", "trade_id"),
        insane=~is_positive("price") | ~is_non_negative("quantity"),
        counter="trade_id",
    )


def candle_expectations() -> TableExpectations:
    """Require unique candles per symbol and window, with prices within the low-high range."""
    bounded_columns = ("open_price", "close_price", "vwap")
    return TableExpectations(
        required=("window_start", "window_end", "symbol"),
        key=CANDLE_KEY,
        insane=_any(_outside_range(name, _RANGE_TOLERANCE) for name in bounded_columns),
    )


def check_table(
    table_name: str, df: DataFrame, expectations: TableExpectations
) -> DataFrame:
    """Report failure counts, one row per check: ``not_null``, ``unique_key``, ``sane_values``."""
    counter = expectations.counter
    group_keys = [
        get_word_index(name).alias(name) if name == counter else name
        for name in expectations.key
    ]
    group_counts = df.groupBy(group_keys).agg(
        F.count("*").alias("rows"),
        bit_count(aggregate_bitmap(counter or lit(0))).alias("keys"),
        count_if(_any(map(isnull, expectations.required))).alias("not_null"),
        count_if(expectations.insane).alias("sane_values"),
    )
    duplicate_count = when(
        ~_any(map(isnull, expectations.key)), col("rows") - col("keys")
    )
    failures = {
        "not_null": "not_null",
        "unique_key": duplicate_count,
        "sane_values": "sane_values",
    }
    totals = group_counts.agg(
        zero_if_null(F.sum("rows")).alias("checked_rows"),
        *(zero_if_null(F.sum(count)).alias(check) for check, count in failures.items()),
    )
    return totals.unpivot(
        "checked_rows", list(failures), "check_name", "failed_rows"
    ).select(
        lit(table_name).alias("table_name"),
        "check_name",
        "checked_rows",
        "failed_rows",
        (col("failed_rows") == 0).alias("passed"),
    )


def null_profile(table_name: str, df: DataFrame) -> DataFrame:
    """Return the count and fraction of nulls in each column of a table."""
    counts = df.agg(
        F.count("*").alias("total_rows"),
        *(count_if(isnull(column)).alias(column) for column in df.columns),
    )
    return counts.unpivot("total_rows", df.columns, "column_name", "null_rows").select(
        lit(table_name).alias("table_name"),
        "column_name",
        "total_rows",
        "null_rows",
        try_divide("null_rows", "total_rows").alias("null_share"),
    )


def find_candle_violations(candles: DataFrame) -> DataFrame:
    """Return one row per candle and violated rule. Non-finite numbers count as missing."""
    prices = [finite_or_null(name) for name in CANDLE_PRICE_COLUMNS]
    volume = finite_or_null("volume")
    rules = {
        "missing_value": [
            *map(isnull, [*prices, volume, "trade_count"]),
            finite_or_null("vwap").isNull() & (volume > 0),
        ],
        "bad_price": [price <= 0 for price in prices],
        "bad_size": [volume < 0, col("trade_count") < 1],
        "price_order": [
            finite_or_null("high_price") < finite_or_null("low_price"),
            _outside_range("open_price"),
            _outside_range("close_price"),
        ],
        "vwap_range": [_outside_range("vwap", _RANGE_TOLERANCE)],
        "bad_window": [
            col("window_start") != floor_time("window_start", MINUTE),
            col("window_end") != shift("window_start", MINUTE),
        ],
    }
    violated_rules = array(
        *(when(_any(conditions), name) for name, conditions in rules.items())
    )
    rule_results = candles.select(
        "symbol", "window_start", explode(violated_rules).alias("rule_name")
    )
    return rule_results.filter(col("rule_name").isNotNull())


def coverage(markets: DataFrame, feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return reference-data flags and per-feed row counts for every symbol in any input."""
    flags = {
        "listed": lit(True),
        "supported": col("supported"),
        "has_coin_id": col("coin_id").isNotNull(),
        "has_keywords": exists("keywords", lambda keyword: length(keyword) > 0),
    }
    occurrences = markets.select(
        "symbol", *(flag.alias(name) for name, flag in flags.items())
    )
    for name, feed in feeds.items():
        feed_symbols = feed.select("symbol", lit(True).alias(name))
        occurrences = occurrences.unionByName(feed_symbols, allowMissingColumns=True)
    return (
        occurrences.filter(col("symbol").isNotNull())
        .groupBy("symbol")
        .agg(
            *((count_if(name) > 0).alias(name) for name in flags),
            *(F.count(name).alias(name) for name in feeds),
        )
    )


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)


def _outside_range(name: str, tolerance: float = 0.0) -> Column:
    value = finite_or_null(name)
    low = finite_or_null("low_price")
    high = finite_or_null("high_price")
    return (low - value > tolerance * F.abs(low)) | (
        value - high > tolerance * F.abs(high)
    )
