"""Price movement and risk metrics from one-minute candles."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    lag,
    log,
    max_by,
    min_by,
    row_number,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from tickflow.functions.clock import HOUR, MINUTE, floor_time, shift, utc_day
from tickflow.functions.numbers import ColumnOrName, is_positive, percent_change
from tickflow.operators.indicators import time_ordered_window, valid_closes
from tickflow.series.blocks import BLOCK_COL, drop_overlap_rows, with_lookback
from tickflow.series.joins import lookback_join

# A close older than this is too stale to use as the current price.
PRICE_MAX_AGE = 5 * MINUTE

RETURN_WIDTH = 5 * MINUTE
MIN_OBSERVATIONS = 20


def with_recent_close(
    df: DataFrame, candles: DataFrame, time_col: ColumnOrName
) -> DataFrame:
    """Add ``match``: the symbol's latest completed candle as of ``time_col``, unless stale."""
    closes = valid_closes(candles, "window_end")
    return lookback_join(df, closes, "symbol", time_col, "window_end", PRICE_MAX_AGE)


def _with_log_return(closes: DataFrame, step: timedelta) -> DataFrame:
    """Add the ``log_return`` since the previous close, if that was exactly ``step`` earlier."""
    is_consecutive = lag("window_start").over(time_ordered_window()) == shift(
        "window_start", -step
    )
    price_ratio = col("close_price") / lag("close_price").over(time_ordered_window())
    closes_with_overlap = with_lookback(closes, "window_start", step)
    return drop_overlap_rows(
        closes_with_overlap.withColumn(
            "log_return", when(is_consecutive, log(price_ratio))
        )
    )


def bucket_returns(closes: DataFrame, width: timedelta = RETURN_WIDTH) -> DataFrame:
    """Compute ``(symbol, bucket, log_return)`` from the last closes of consecutive buckets."""
    last_closes = (
        closes.groupBy("symbol", floor_time("window_start", width).alias("bucket"))
        .agg(max_by("close_price", "window_start").alias("close_price"))
        .withColumnRenamed("bucket", "window_start")
    )
    returns = _with_log_return(last_closes, width).filter(col("log_return").isNotNull())
    return returns.select("symbol", col("window_start").alias("bucket"), "log_return")


def risk_by_day(closes: DataFrame) -> DataFrame:
    """Compute realised volatility and maximum drawdown per symbol and UTC day."""
    peak = F.max("close_price").over(time_ordered_window())
    return (
        _with_log_return(closes, MINUTE)
        .withColumn("drawdown", 1 - col("close_price") / peak)
        .groupBy("symbol", BLOCK_COL)
        .agg(
            utc_day(BLOCK_COL).alias("day"),
            count("*").alias("candles"),
            count("log_return").alias("return_count"),
            sqrt(F.sum(col("log_return") * col("log_return"))).alias(
                "realized_volatility"
            ),
            F.max("drawdown").alias("max_drawdown"),
        )
        .drop(BLOCK_COL)
    )


def hourly_movers(candles: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` gainers and losers per hour, breaking ties by ascending symbol."""
    first_open = min_by("open_price", "window_start")
    last_close = max_by("close_price", "window_start")
    change = col("change_pct")
    rank_window = Window.partitionBy("hour_start", "side").orderBy(
        F.abs(change).desc(), "symbol"
    )
    return (
        candles.filter(is_positive("open_price") & is_positive("close_price"))
        .groupBy(floor_time("window_start", HOUR).alias("hour_start"), "symbol")
        .agg(percent_change(first_open, last_close).alias("change_pct"))
        .filter(change != 0)
        .withColumn("side", when(change > 0, "gainer").otherwise("loser"))
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top_n)
        .select("hour_start", "side", "position", "symbol", "change_pct")
    )


def market_betas(
    returns: DataFrame, min_observations: int = MIN_OBSERVATIONS
) -> DataFrame:
    """Fit an OLS regression of each symbol's returns on the mean return of all other symbols.

    The leave-one-out mean subtracts the symbol's return from the bucket total, which avoids a
    pairwise join. Decimal totals make the subtraction exact, so a flat market stays flat.
    """
    symbol_return = col("log_return")
    market_return = col("market_return")
    decimal_return = symbol_return.try_cast("decimal(27, 23)")
    totals = returns.groupBy("bucket").agg(
        F.sum(decimal_return).alias("total"), (count("*") - 1).alias("others")
    )
    observations = returns.join(totals.filter(col("others") > 0), "bucket").withColumn(
        "market_return", (col("total") - decimal_return).cast("double") / col("others")
    )
    beta = try_divide(covar_pop(symbol_return, market_return), var_pop(market_return))
    r_squared = try_divide(
        beta * covar_pop(symbol_return, market_return), var_pop(symbol_return)
    )
    fitted = observations.groupBy("symbol").agg(
        count("*").alias("observations"),
        (avg(symbol_return) - beta * avg(market_return)).alias("alpha"),
        beta.alias("beta"),
        when(F.min(symbol_return) < F.max(symbol_return), r_squared).alias("r_squared"),
        (F.min(market_return) < F.max(market_return)).alias("market_moves"),
    )
    is_valid_fit = (col("observations") >= min_observations) & col("market_moves")
    return fitted.filter(is_valid_fit).drop("market_moves")
