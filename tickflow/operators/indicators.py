"""Technical indicators over one-minute candles.

Indicators with row-based periods look back across gaps of any length and never reset. All
indicators are computed in partitions of one symbol and day, using ``tickflow.series``.
"""

from datetime import timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lag,
    lit,
    log,
    row_number,
    sequence,
    stddev_pop,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from tickflow.functions.clock import (
    DAY,
    HOUR,
    MICROSECOND,
    MINUTE,
    floor_time,
    duration_micros,
    shift,
)
from tickflow.functions.numbers import (
    is_finite,
    is_non_negative,
    is_positive,
    zero_if_null,
    percent_change,
)
from tickflow.schemas import CANDLE_PRICE_COLUMNS
from tickflow.series.blocks import (
    BLOCK_COL,
    block_window,
    drop_overlap_rows,
    with_trailing_aggregates,
    with_lookback,
    with_previous_rows,
)
from tickflow.series.breaks import find_range_breaks
from tickflow.series.smoothing import apply_exponential_smoothing

RSI_PERIOD = 14
OVERBOUGHT, OVERSOLD = 70, 30


def valid_closes(candles: DataFrame, *extra_columns: str) -> DataFrame:
    """Select symbol, time and close from candles with a finite, positive close price."""
    valid_candles = candles.filter(is_positive("close_price"))
    return valid_candles.select("symbol", "window_start", "close_price", *extra_columns)


def time_ordered_window() -> WindowSpec:
    """Return a window partitioned by symbol and block, in ascending time order."""
    return block_window("symbol", "window_start")


def _trailing_window(num_rows: int) -> WindowSpec:
    return time_ordered_window().rowsBetween(1 - num_rows, 0)


def with_changes(closes: DataFrame, lookback_rows: int) -> DataFrame:
    """Split into blocks overlapping by ``lookback_rows`` and add the close-to-close ``change``."""
    blocks = with_previous_rows(closes, "symbol", "window_start", lookback_rows)
    change = col("close_price") - lag("close_price").over(time_ordered_window())
    return blocks.withColumn("change", change)


def _gain_loss_columns() -> dict[str, Column]:
    change = col("change")
    return {"gain": greatest(change, lit(0.0)), "loss": greatest(-change, lit(0.0))}


def _relative_strength_index(gain: Column, loss: Column) -> Column:
    return coalesce(100 * try_divide(gain, gain + loss), lit(50.0))


def simple_rsi(period: int = RSI_PERIOD) -> Column:
    """Return the RSI as a window expression over the output of ``with_changes``."""
    gain, loss = (
        F.sum(delta).over(_trailing_window(period))
        for delta in _gain_loss_columns().values()
    )
    return when(
        count("change").over(_trailing_window(period)) == period,
        _relative_strength_index(gain, loss),
    )


def with_rsi(closes: DataFrame, period: int = RSI_PERIOD) -> DataFrame:
    """Add ``rsi``: gains as a percentage of gains plus losses over the last ``period`` changes.

    The RSI is 50 when the price is flat, and null until a symbol has ``period`` changes.
    """
    rsi_df = with_changes(closes, period).withColumn("rsi", simple_rsi(period))
    return drop_overlap_rows(rsi_df).drop("change", BLOCK_COL)


def with_wilder_rsi(closes: DataFrame, period: int = RSI_PERIOD) -> DataFrame:
    """Add ``rsi`` using Wilder's smoothing of gains and losses over the full history.

    The averages are seeded with the simple means of the first ``period`` changes.
    """
    # A block with fewer lookback rows than requested contains the full prior history, so
    # `change_count` is exact up to the period and always greater than the period after that.
    change_count = col("changes")
    numbered = with_changes(closes, period + 1).withColumn(
        "changes", row_number().over(time_ordered_window()) - 1
    )
    inputs = {
        name: when(change_count < period, 0.0)
        .when(change_count == period, F.sum(delta).over(time_ordered_window()) / period)
        .otherwise(delta / period)
        for name, delta in _gain_loss_columns().items()
    }
    series = {name: ((period - 1) / period, col(name)) for name in inputs}
    smoothed = apply_exponential_smoothing(
        drop_overlap_rows(numbered.withColumns(inputs)),
        "symbol",
        "window_start",
        series,
    )
    rsi = when(
        change_count >= period, _relative_strength_index(col("gain"), col("loss"))
    )
    return smoothed.select(*closes.columns, rsi.alias("rsi"))


def macd(
    closes: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9
) -> DataFrame:
    """Compute the fast and slow EMAs of the close, their difference ``macd`` and its signal line.

    Smoothing is applied to the residual (close minus EMA), which starts at zero and stays exactly
    zero on a flat series. An EMA of an EMA equals a weighted sum of the two single EMAs (by
    partial fractions), so the signal line needs no second pass.
    """
    if signal in (fast, slow):
        raise ValueError("the signal period must differ from the fast and the slow one")
    periods = {"fast": fast, "slow": slow, "signal": signal}
    decay = {name: (period - 1) / (period + 1) for name, period in periods.items()}
    series = {
        name: (rate, rate * zero_if_null("change")) for name, rate in decay.items()
    }
    residuals = apply_exponential_smoothing(
        drop_overlap_rows(with_changes(closes, 1)), "symbol", "window_start", series
    )

    def apply_signal_ema(name: str) -> Column:
        weight = decay[name] * (1 - decay["signal"]) / (decay[name] - decay["signal"])
        return weight * col(name) + (1 - weight) * col("signal")

    return residuals.select(
        "symbol",
        "window_start",
        (col("close_price") - col("fast")).alias(f"ema_{fast}"),
        (col("close_price") - col("slow")).alias(f"ema_{slow}"),
        (col("slow") - col("fast")).alias("macd"),
        (apply_signal_ema("slow") - apply_signal_ema("fast")).alias("macd_signal"),
    )


def with_bollinger_bands(
    closes: DataFrame, period: int = 20, num_std: float = 2
) -> DataFrame:
    """Add the ``period``-close moving average with bands at +/- ``num_std`` standard deviations."""
    window = _trailing_window(period)
    stddev = when(
        count("*").over(window) == period, stddev_pop("close_price").over(window)
    )
    blocks = with_previous_rows(closes, "symbol", "window_start", period - 1)
    rolling_stats = drop_overlap_rows(
        blocks.withColumns({"spread": stddev, "mean": avg("close_price").over(window)})
    )
    # Use the close on a flat series, since averaging equal values can introduce rounding error.
    middle_band = when(col("spread") == 0, col("close_price")).when(
        col("spread") > 0, col("mean")
    )
    return rolling_stats.select(
        *closes.columns,
        middle_band.alias("middle_band"),
        (middle_band + num_std * col("spread")).alias("upper_band"),
        (middle_band - num_std * col("spread")).alias("lower_band"),
    )


def rsi_signals(closes: DataFrame, period: int = RSI_PERIOD) -> DataFrame:
    """Return closes where the RSI crosses into overbought or oversold, with ``signal_name``."""
    rsi_df = with_changes(closes, period + 1).withColumn(
        "rsi", F.round(simple_rsi(period), 6)
    )
    rsi = col("rsi")
    prev_rsi = lag("rsi").over(time_ordered_window())
    signal_name = when(
        (rsi > OVERBOUGHT) & (prev_rsi <= OVERBOUGHT), "overbought"
    ).when((rsi < OVERSOLD) & (prev_rsi >= OVERSOLD), "oversold")
    labelled = drop_overlap_rows(rsi_df.withColumn("signal_name", signal_name))
    return labelled.filter(col("signal_name").isNotNull()).select(
        *closes.columns, "signal_name"
    )


def signal_returns(
    signals: DataFrame, closes: DataFrame, horizon: timedelta = 15 * MINUTE
) -> DataFrame:
    """Summarise forward returns at exactly ``horizon``, per symbol and signal type."""
    future_closes = closes.select(
        "symbol",
        shift("window_start", -horizon).alias("window_start"),
        col("close_price").alias("later_price"),
    )
    forward_return = col("later_price") / col("close_price") - 1
    return (
        signals.join(future_closes, ["symbol", "window_start"], "left")
        .groupBy("symbol", "signal_name")
        .agg(
            count("*").alias("signals"),
            count(forward_return).alias("measured"),
            count_if(forward_return > 0).alias("rises"),
            avg(forward_return).alias("mean_return"),
        )
    )


def detect_cusum_events(closes: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Detect events with a two-sided CUSUM filter on log returns that resets at ``threshold``.

    The positive sum, floored at zero, equals the log distance from the lowest close since the last
    reset, and the negative sum the distance from the highest. Events are therefore range breakouts.
    """
    log_prices = closes.withColumn("level", log("close_price"))
    breakouts = find_range_breaks(
        log_prices, "symbol", "window_start", "level", threshold
    )
    return breakouts.filter(is_finite("move")).select(
        "symbol",
        "window_start",
        when(col("move") > 0, "up").otherwise("down").alias("direction"),
        "close_price",
        F.abs("move").alias("shift_size"),
    )


def day_to_date_window() -> WindowSpec:
    """Return a per-symbol window from the start of the UTC day through the current row."""
    day_window = Window.partitionBy("symbol", floor_time("window_start", DAY))
    return day_window.orderBy("window_start").rowsBetween(Window.unboundedPreceding, 0)


def running_day_vwap(candles: DataFrame) -> DataFrame:
    """Compute day-to-date volume and VWAP at each candle."""
    weight = when(is_positive("volume") & is_positive("vwap"), col("volume"))
    running_totals = candles.select(
        "symbol",
        "window_start",
        F.sum(weight).over(day_to_date_window()).alias("volume"),
        F.sum(weight * col("vwap")).over(day_to_date_window()).alias("value"),
    )
    return running_totals.select(
        "symbol",
        "window_start",
        zero_if_null("volume").alias("day_volume"),
        try_divide("value", "volume").alias("day_vwap"),
    )


def rolling_ticker(candles: DataFrame) -> DataFrame:
    """Compute the rolling 24-hour high, low, volume and price change at each valid candle."""
    is_valid = reduce(
        and_, map(is_positive, CANDLE_PRICE_COLUMNS), is_non_negative("volume")
    )
    aggregates = {
        "high_24h": (F.max, "high_price"),
        "low_24h": (F.min, "low_price"),
        "volume_24h": (F.sum, "volume"),
        "candles": (F.sum, lit(1)),
    }
    earliest_open = {"earliest": (F.min, struct("window_start", "open_price"))}
    rolling_stats = with_trailing_aggregates(
        candles.filter(is_valid),
        "symbol",
        "window_start",
        DAY,
        aggregates | earliest_open,
        include_current=True,
    )
    change = percent_change("earliest.open_price", "close_price")
    return rolling_stats.select(
        "symbol", "window_start", *aggregates, change.alias("change_pct_24h")
    )


def fill_gaps(candles: DataFrame, max_gap: timedelta = HOUR) -> DataFrame:
    """Forward-fill missing minutes with the previous close and zero volume.

    Gaps longer than ``max_gap`` are treated as outages rather than inactivity and left unfilled.
    """
    blocks = with_lookback(valid_closes(candles, "volume"), "window_start", max_gap)
    prev_candle = lag(struct("window_start", "close_price")).over(time_ordered_window())
    lagged = drop_overlap_rows(blocks.withColumn("previous", prev_candle))

    candle_start = unix_micros("window_start")
    gap_start = unix_micros(
        floor_time("previous.window_start", MINUTE)
    ) + duration_micros(MINUTE)
    gap_end = unix_micros(floor_time(shift("window_start", -MICROSECOND), MINUTE))
    is_fillable = (gap_start <= gap_end) & (
        candle_start - unix_micros("previous.window_start") <= duration_micros(max_gap)
    )
    minutes = when(
        is_fillable,
        array_append(
            sequence(gap_start, gap_end, lit(duration_micros(MINUTE))), candle_start
        ),
    ).otherwise(array(candle_start))
    is_filled = col("minute") != candle_start
    close = when(is_filled, col("previous.close_price")).otherwise(col("close_price"))
    return lagged.withColumn("minute", explode(minutes)).select(
        "symbol",
        timestamp_micros("minute").alias("window_start"),
        close.alias("close_price"),
        when(is_filled, 0.0).otherwise(col("volume")).alias("volume"),
        is_filled.alias("filled"),
    )
