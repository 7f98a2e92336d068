"""A market-wide, cap-weighted price index, chain-linked from minute to minute.

A coin's value is carried forward through minutes with no trades or polls. To avoid a row per
minute, each gap is split into aligned ranges of 1, 2, 4... minutes (dyadic intervals), and each
minute sums the ranges containing it. Nothing is subtracted, so a bad price cannot corrupt later
sums.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    ceil,
    coalesce,
    col,
    count,
    exp,
    explode,
    flatten,
    inline,
    lit,
    log,
    log2,
    max_by,
    sequence,
    struct,
    transform,
    try_divide,
    when,
)

from tickflow.functions.clock import DAY, floor_time, to_sortable_timestamp
from tickflow.functions.numbers import floor_div, is_positive, zero_if_null
from tickflow.series.blocks import with_running_aggregates
from tickflow.storage.workspace import materialize, staged

START_LEVEL = 1000.0

_STEPS_PER_BLOCK = 2048


def price_index(closes: DataFrame, metadata: DataFrame) -> DataFrame:
    """Compute ``members``, ``market_value`` and ``index_level`` at each candle start time.

    Between consecutive start times, the level tracks the total value of the coins that had a price
    and a circulating supply at the earlier one, holding supplies fixed. New coins and supply
    changes therefore never move the level.
    """
    prices = closes.select("symbol", col("window_start").alias("time"), "close_price")
    polls = metadata.filter(is_positive("circulating_supply")).select(
        "symbol", to_sortable_timestamp("polled_at").alias("time"), "circulating_supply"
    )
    events = prices.unionByName(polls, allowMissingColumns=True)
    with staged(_assign_time_steps(events), "index-times") as times:
        steps = times.filter("is_start = 1").select(
            "step", col("time").alias("window_start")
        )
        step_count = steps.count()
        holdings = _build_holdings(events.join(times, "time"), step_count)
        ranges = holdings.select(inline(_holding_step_ranges())).groupBy(
            "width", "range"
        )
        sums = [
            F.sum(name).alias(name) for name in ("members", "was_worth", "market_value")
        ]

        widths = explode(
            array(*(lit(2**power) for power in range(step_count.bit_length() + 1)))
        )
        range_index = floor_div("step", col("width"))
        step_ranges = steps.withColumn("width", widths).withColumn("range", range_index)
        step_range_sums = step_ranges.join(
            ranges.agg(*sums), ["width", "range"], "left"
        )
        market_values = materialize(
            step_range_sums.groupBy("window_start").agg(*sums), "market-values"
        )

    growth_aggregate = {"growth": (F.sum, log(try_divide("market_value", "was_worth")))}
    chained = with_running_aggregates(
        market_values,
        [],
        "window_start",
        [floor_time("window_start", DAY)],
        growth_aggregate,
    )
    return chained.select(
        "window_start",
        zero_if_null("members").alias("members"),
        "market_value",
        (START_LEVEL * exp(zero_if_null("growth"))).alias("index_level"),
    )


def _assign_time_steps(events: DataFrame) -> DataFrame:
    """Assign each event time a ``step``: the index of the first candle start at or after it."""
    times = events.groupBy("time").agg(
        (count("close_price") > 0).cast("int").alias("is_start")
    )
    prior_start_count = {"step": (F.sum, "is_start")}
    day_blocks = [floor_time("time", DAY)]
    indexed = with_running_aggregates(
        times, [], "time", day_blocks, prior_start_count, include_current=False
    )
    return indexed.withColumn("step", zero_if_null("step"))


def _build_holdings(events: DataFrame, end_step: int) -> DataFrame:
    """Return a row per constituent at each of its event steps and at ``end_step``.

    Each row carries the price and supply in effect from the previous event step, ``since``.
    """
    end_rows = events.select("symbol").distinct().withColumn("step", lit(end_step))
    poll_time = when(col("circulating_supply").isNotNull(), col("time"))
    changes = (
        events.unionByName(end_rows, allowMissingColumns=True)
        .groupBy("step", "symbol")
        .agg(
            F.max("close_price").alias("close_price"),
            max_by("circulating_supply", poll_time).alias("circulating_supply"),
        )
    )

    def tag_with_step(name: str) -> Column:
        return when(col(name).isNotNull(), struct("step", col(name).alias("value")))

    latest_aggregates = {
        "price": (F.max, tag_with_step("close_price")),
        "supply": (F.max, tag_with_step("circulating_supply")),
        "since": (F.max, "step"),
    }
    blocks = [floor_div("step", _STEPS_PER_BLOCK)]
    holdings = with_running_aggregates(
        changes, ["symbol"], "step", blocks, latest_aggregates, include_current=False
    )
    return holdings.dropna(subset=["price", "supply"])


def _holding_step_ranges() -> Column:
    """Return the fewest aligned ranges covering the gap before a holding, plus one for its step."""
    supply = col("supply.value")
    price = col("price.value")
    step = col("step")

    def build_range(width: Column, range_index: Column, new_price: Column) -> Column:
        return struct(
            width.cast("bigint").alias("width"),
            range_index.alias("range"),
            lit(1).alias("members"),
            (supply * price).alias("was_worth"),
            (supply * new_price).alias("market_value"),
        )

    def build_boundary_ranges(power: Column) -> Column:
        width = F.pow(lit(2), power).cast("bigint")
        first = floor_div("since", width) + 1
        stop = floor_div(step, width)
        bounds = ((first, first), (stop, stop - 1))
        return array(
            *(
                when(
                    (first < stop) & (bound % 2 == 1), build_range(width, index, price)
                )
                for bound, index in bounds
            )
        )

    powers = sequence(lit(0), ceil(log2(step - col("since"))))
    current_range = build_range(lit(1), step, coalesce("close_price", price))
    return array_append(
        array_compact(flatten(transform(powers, build_boundary_ranges))), current_range
    )
