"""Order flow, volume and price reports over valid trades.

Trades are pre-aggregated by symbol and time before any shuffle that co-locates them, so
high-volume symbols and heavily duplicated trades do not cause partition skew.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    row_number,
    sequence,
    try_divide,
    when,
)

from tickflow.functions.clock import (
    DAY,
    MILLISECOND,
    MINUTE,
    long_to_timestamp,
    floor_time,
    utc_day,
)
from tickflow.functions.numbers import ceil_div, floor_div, zero_if_null
from tickflow.operators.candles import ohlc_aggregates, turnover_aggregates, vwap
from tickflow.operators.indicators import day_to_date_window
from tickflow.operators.trades import notional
from tickflow.schemas import CANDLE_PRICE_COLUMNS
from tickflow.series import ranks
from tickflow.series.blocks import with_running_aggregates, with_trailing_aggregates
from tickflow.series.groups import (
    CUMULATIVE_COL,
    find_skewed_groups,
    with_cumulative_sum,
)
from tickflow.storage.workspace import materialize, staged

_TRADE_COLUMNS = ("symbol", "trade_id", "trade_time", "price")

# Price levels per unit of log price, which makes each about 0.1% wide.
_LEVELS_PER_UNIT = 1000


def minute_order_flow(trades: DataFrame) -> DataFrame:
    """Aggregate volume per symbol and minute by taker side, with day-to-date totals.

    When the buyer is the maker, the trade counts as sell volume.
    """
    is_maker = col("buyer_market_maker")
    sides = {
        "buy_volume": ~is_maker,
        "sell_volume": is_maker,
        "unknown_volume": is_maker.isNull(),
    }
    volumes = trades.groupBy(
        "symbol", floor_time("event_ts", MINUTE).alias("window_start")
    ).agg(
        *(
            zero_if_null(F.sum(when(is_side, col("quantity")))).alias(name)
            for name, is_side in sides.items()
        )
    )
    return volumes.withColumns(
        {
            "buy_share": try_divide(
                "buy_volume", col("buy_volume") + col("sell_volume")
            ),
            "day_buy_volume": F.sum("buy_volume").over(day_to_date_window()),
            "day_sell_volume": F.sum("sell_volume").over(day_to_date_window()),
        }
    )


def top_trades_by_day(trades: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` trades by notional per symbol and day, with their share of the total.

    Spark keeps only each task's top ``k`` rows per group before the shuffle.
    """
    keys = ["symbol", "day"]
    with_notional = trades.withColumns(
        {"day": utc_day("event_ts"), "notional_value": notional()}
    )
    output_columns = ["trade_id", "trade_time", "price", "quantity", "notional_value"]
    rank_window = Window.partitionBy(*keys).orderBy(
        desc("notional_value"), "trade_time", "trade_id", "price", "quantity"
    )
    totals = with_notional.groupBy(*keys).agg(
        F.sum("notional_value").alias("day_value")
    )
    share = try_divide("notional_value", "day_value").alias("day_share")
    return (
        with_notional.withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= k)
        .join(totals, keys)
        .select(*keys, "position", *output_columns, share)
    )


def daily_volume_profile(trades: DataFrame) -> DataFrame:
    """Aggregate each symbol's daily volume by logarithmic price level."""
    level = floor(_LEVELS_PER_UNIT * log("price")).alias("price_level")
    levels = trades.groupBy("symbol", utc_day("event_ts").alias("day"), level).agg(
        *turnover_aggregates()
    )
    day_volume = F.sum("volume").over(Window.partitionBy("symbol", "day"))
    return levels.select(
        "symbol",
        "day",
        "price_level",
        exp(col("price_level") / _LEVELS_PER_UNIT).alias("level_price"),
        "trade_count",
        "volume",
        try_divide("volume", day_volume).alias("volume_share"),
    )


def with_trailing_vwap(trades: DataFrame, lookback: timedelta = MINUTE) -> DataFrame:
    """Return each trade with the VWAP over the prior ``lookback``, excluding its own millisecond.

    Window frames run over one row per symbol and millisecond, so ``lookback`` bounds their size.
    """
    keys = ["trade_time", "symbol"]
    ticks = trades.groupBy(*keys).agg(*turnover_aggregates())
    aggregates = {
        "prior_trades": (F.sum, "trade_count"),
        "prior_volume": (F.sum, "volume"),
        "prior_value": (F.sum, "notional_value"),
    }
    # Treat milliseconds as microseconds so that every trade time fits in the timestamp range.
    scaled_ts = long_to_timestamp("trade_time")
    benchmarks = with_trailing_aggregates(
        ticks,
        "symbol",
        scaled_ts,
        lookback / 1000,
        aggregates,
        include_current=False,
        size=trades.count(),
    ).select(
        *keys,
        zero_if_null("prior_trades").alias("prior_trades"),
        try_divide("prior_value", "prior_volume").alias("trailing_vwap"),
    )
    ratio = try_divide("price", "trailing_vwap").alias("price_ratio")
    return (
        trades.select(*_TRADE_COLUMNS)
        .join(benchmarks, keys, "left")
        .select(*_TRADE_COLUMNS, "prior_trades", "trailing_vwap", ratio)
    )


def find_price_outliers(
    trades: DataFrame,
    tolerance: float = 0.05,
    bucket_width: timedelta = 5 * MINUTE,
    min_trades: int = 5,
) -> DataFrame:
    """Return trades priced more than ``tolerance`` from the median for their symbol and bucket.

    A bucket can contain an outlier only if its relative price range exceeds ``tolerance``, so
    medians are computed only for those buckets.
    """
    keys = ["bucket", "symbol"]
    bucket = floor_div("trade_time", bucket_width // MILLISECOND).alias("bucket")
    bucketed = trades.select(*_TRADE_COLUMNS, bucket)
    spreads = bucketed.groupBy(*keys).agg(
        count("*").alias("count"), (F.max("price") / F.min("price") - 1).alias("spread")
    )
    wide_buckets = spreads.filter(
        (col("count") >= min_trades) & (col("spread") > tolerance)
    )
    with (
        staged(wide_buckets, "wide-buckets") as wide_buckets,
        staged(
            bucketed.join(wide_buckets, keys, "semi"), "suspect-trades"
        ) as candidates,
    ):
        ranked = ranks.rank_values(candidates, keys, "price", sizes=wide_buckets)
        medians = ranked.groupBy(*keys).agg(ranks.median("price").alias("median_price"))
        deviation = try_divide("price", "median_price") - 1
        with staged(medians, "medians") as medians:
            outliers = candidates.join(medians, keys).filter(
                F.abs(deviation) > tolerance
            )
            result = outliers.select(
                *_TRADE_COLUMNS, "median_price", deviation.alias("deviation")
            )
            return materialize(result, "outliers")


def build_value_bars(
    trades: DataFrame, bar_value: int = 20_000, slot_width: timedelta = 5 * MINUTE
) -> DataFrame:
    """Build value (dollar) bars, assigning trades by prior cumulative notional // ``bar_value``.

    Notionals are floored to integers, so their sums are exact in any order. A trade's prior
    notional is the total of all earlier time slots plus a running sum within its own. Duplicate
    trades are collapsed into one row with a count, then allocated to bars arithmetically.
    """
    order_columns = ["trade_time", "trade_id", "price", "quantity"]
    keys = ["slot", "symbol"]
    row_value = col("value") * col("copies")
    bucketed = trades.withColumn(
        "slot", floor_div("trade_time", slot_width // MILLISECOND)
    )
    distinct_trades = (
        bucketed.groupBy(*keys, *order_columns)
        .agg(count("*").alias("copies"))
        .withColumn("value", floor(notional()))
    )
    aggregates = F.sum(floor(notional())).alias("earlier"), count("*").alias("count")
    slot_totals = materialize(bucketed.groupBy(*keys).agg(*aggregates), "slot-values")
    slot_offsets = with_running_aggregates(
        slot_totals.drop("count"),
        ["symbol"],
        "slot",
        [floor_div("slot", max(DAY // slot_width, 1))],
        {"earlier": (F.sum, "earlier")},
        include_current=False,
    )
    running_totals = with_cumulative_sum(
        distinct_trades,
        keys,
        order_columns,
        row_value,
        find_skewed_groups(slot_totals, keys),
    )
    trades_with_offsets = running_totals.join(slot_offsets, keys, "left").withColumn(
        "before", zero_if_null("earlier") + col(CUMULATIVE_COL) - row_value
    )
    copies_in_bar = col("share")
    return (
        _allocate_to_bars(trades_with_offsets, bar_value)
        .groupBy("bar_number", "symbol")
        .agg(
            F.min("trade_time").alias("first_time"),
            F.max("trade_time").alias("last_time"),
            *ohlc_aggregates(),
            F.sum(col("quantity") * copies_in_bar).alias("volume"),
            F.sum(copies_in_bar).alias("trade_count"),
            F.sum(notional() * copies_in_bar).alias("notional_value"),
        )
        .select(
            "symbol",
            "bar_number",
            "first_time",
            "last_time",
            *CANDLE_PRICE_COLUMNS,
            "volume",
            "trade_count",
            vwap().alias("vwap"),
        )
    )


def _allocate_to_bars(trades_with_offsets: DataFrame, bar_value: int) -> DataFrame:
    """Return one row per distinct trade and ``bar_number``; ``share`` counts its copies there."""
    offset = col("before")
    value = col("value")
    copies = col("copies")
    first_bar = floor_div(offset, bar_value)
    last_bar = floor_div(offset + (copies - 1) * value, bar_value)
    split_index = col("piece")
    # Copies worth less than bar_value span consecutive bars; otherwise each gets its own bar.
    assigned_bar = when(value < bar_value, first_bar + split_index).otherwise(
        floor_div(offset + split_index * value, bar_value)
    )

    def count_copies_before(bar_number: Column) -> Column:
        copies_needed = ceil_div(
            bar_number * bar_value - offset, greatest(value, lit(1))
        )
        return least(greatest(copies_needed, lit(0)), copies)

    current_bar = col("bar_number")
    copies_in_bar = when(first_bar == last_bar, copies).otherwise(
        count_copies_before(current_bar + 1) - count_copies_before(current_bar)
    )
    split_indices = sequence(lit(0), least(copies - 1, last_bar - first_bar))
    return (
        trades_with_offsets.withColumn("piece", explode(split_indices))
        .withColumn("bar_number", assigned_bar)
        .withColumn("share", copies_in_bar)
    )
