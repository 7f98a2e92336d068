"""Reports on vendor coin metadata, and joins between that metadata and exchange data."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    first,
    lag,
    lead,
    lit,
    max_by,
    rank,
    row_number,
    struct,
    when,
)

from tickflow.functions.clock import (
    DAY,
    HOUR,
    floor_time,
    from_millis,
    to_sortable_timestamp,
)
from tickflow.functions.numbers import finite_or_null, is_positive, percent_change
from tickflow.operators.prices import with_recent_close
from tickflow.series.blocks import BLOCK_COL, block_window
from tickflow.series.joins import as_of_join
from tickflow.series.runs import merge_runs

# Colour bands for the 24-hour change as (lower bound in percent, colour). Changes below
# the first bound fall back to the first colour.
CHANGE_BANDS = ((-5, "red"), (0, "yellow"), (2, "green"))

_VERSIONED_COLUMNS = ("name", "market_cap_rank")


def get_latest_metadata(metadata: DataFrame) -> DataFrame:
    """Return price, rank and 24-hour change from each symbol's latest poll, preserving nulls."""
    return metadata.groupBy("symbol").agg(
        F.max("polled_at").alias("polled_at"),
        max_by("current_price", "polled_at").alias("current_price"),
        max_by("market_cap_rank", "polled_at").alias("market_cap_rank"),
        max_by("price_change_percentage_24h_in_currency", "polled_at").alias(
            "price_change_pct_24h"
        ),
    )


def with_change_band(records: DataFrame) -> DataFrame:
    """Add the ``band_floor`` and colour ``band`` of the 24-hour change."""
    change = finite_or_null("price_change_pct_24h")
    floor = coalesce(
        *(when(change >= bound, bound) for bound, _ in reversed(CHANGE_BANDS))
    )
    colour = coalesce(
        *(when(change >= bound, name) for bound, name in reversed(CHANGE_BANDS)),
        when(change.isNotNull(), CHANGE_BANDS[0][1]),
    )
    return records.withColumns({"band_floor": floor, "band": colour})


def hourly_cap_shares(metadata: DataFrame) -> DataFrame:
    """Compute each coin's hourly rank and share of the total polled market cap.

    Each hourly window partition holds one row per coin, regardless of polling frequency.
    """
    hour_start = floor_time(from_millis("polled_at"), HOUR).alias("hour_start")
    rank_window = Window.partitionBy("hour_start").orderBy(desc("market_cap"))
    hour_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total_cap = F.sum("market_cap").over(hour_window)
    return (
        metadata.filter(is_positive("market_cap"))
        .groupBy(hour_start, "symbol")
        .agg(max_by("market_cap", "polled_at").alias("market_cap"))
        .withColumns(
            {
                "total_market_cap": total_cap,
                "cap_share": col("market_cap") / total_cap,
                "position": rank().over(rank_window),
            }
        )
    )


def build_version_history(metadata: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of name and rank, each version valid until the next begins.

    Consecutive unchanged polls are merged into runs within each day. Only a day's first and last
    runs can cross a day boundary, so only those are merged across the symbol's full history.
    """
    polls = (
        metadata.select(
            "symbol", from_millis("polled_at").alias("valid_from"), *_VERSIONED_COLUMNS
        )
        .distinct()
        .withColumns({BLOCK_COL: floor_time("valid_from", DAY), "polls": lit(1)})
    )
    aggregates = [
        F.min("valid_from").alias("valid_from"),
        *(first(name).alias(name) for name in _VERSIONED_COLUMNS),
        F.sum("polls").alias("polls"),
    ]
    day_window = block_window("symbol", "valid_from")
    runs = merge_runs(
        polls, ["symbol", BLOCK_COL], "valid_from", _is_unchanged, aggregates
    ).withColumns(
        {
            "valid_to": lead("valid_from").over(day_window),
            "opens": row_number().over(day_window) == 1,
        }
    )

    is_boundary = col("opens") | col("valid_to").isNull()
    merged_runs = merge_runs(
        runs.filter(is_boundary),
        ["symbol"],
        "valid_from",
        lambda in_order: col("opens") & _is_unchanged(in_order),
        [*aggregates, max_by("valid_to", "valid_from").alias("valid_to")],
    )
    next_start = lead("valid_from").over(
        Window.partitionBy("symbol").orderBy("valid_from")
    )
    boundary_versions = merged_runs.withColumn(
        "valid_to", coalesce("valid_to", next_start)
    )
    columns = ["symbol", "valid_from", "valid_to", *_VERSIONED_COLUMNS, "polls"]
    return boundary_versions.select(columns).unionByName(
        runs.filter(~is_boundary).select(columns)
    )


def _is_unchanged(in_order: WindowSpec) -> Column:
    values = struct(*_VERSIONED_COLUMNS)
    return values.eqNullSafe(lag(values).over(in_order))


def enrich_with_metadata(trades: DataFrame, metadata: DataFrame) -> DataFrame:
    """Join each trade to the latest vendor record as of its trade time and add the record's age."""
    records = metadata.select("symbol", "polled_at", "market_cap_rank", "current_price")
    trade_columns = ["symbol", "trade_id", "trade_time", "price"]
    timestamps = to_sortable_timestamp("trade_time"), to_sortable_timestamp("polled_at")
    return as_of_join(
        trades.select(trade_columns), records, "symbol", *timestamps
    ).select(
        *trade_columns,
        "match.polled_at",
        "match.market_cap_rank",
        col("match.current_price").alias("vendor_price"),
        (col("trade_time") - col("match.polled_at")).alias("age_ms"),
    )


def find_price_divergences(
    metadata: DataFrame, candles: DataFrame, threshold_pct: float = 1.0
) -> DataFrame:
    """Return polls priced more than ``threshold_pct`` percent from the latest exchange close."""
    polls = (
        metadata.filter(is_positive("current_price"))
        .select("symbol", "polled_at", col("current_price").alias("vendor_price"))
        .distinct()
    )
    divergences = with_recent_close(polls, candles, from_millis("polled_at")).select(
        "symbol",
        "polled_at",
        "match.window_start",
        "vendor_price",
        "match.close_price",
        percent_change("match.close_price", "vendor_price").alias("divergence_pct"),
    )
    # Round so that floating-point error does not flag a divergence exactly at the threshold.
    return divergences.filter(F.abs(F.round("divergence_pct", 6)) > threshold_pct)
