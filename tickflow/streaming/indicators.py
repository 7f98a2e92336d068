"""Streaming indicators: VWAP, RSI and volume z-score for every minute with trades."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc
from pyspark.sql.streaming import StreamingQuery

from tickflow.functions.clock import MINUTE
from tickflow.operators.anomalies import HISTORY, ROUNDING_TOLERANCE, volume_scores
from tickflow.operators.candles import totals_to_candles
from tickflow.operators.indicators import RSI_PERIOD, with_rsi
from tickflow.schemas import CANDLE_KEY, INDICATOR_INPUT_SCHEMA
from tickflow.storage.store import Store
from tickflow.storage.tables import KeyedTable
from tickflow.storage.workspace import cached, staged
from tickflow.streaming.runner import DEFAULT_TRIGGER, Trigger
from tickflow.streaming.totals import MinuteTotals

# A candle's indicators depend on at most this many preceding candles. The history table retains
# twice as many per symbol, so that revisions to recent candles still have a full lookback.
_LOOKBACK_ROWS = max(RSI_PERIOD, HISTORY // MINUTE)
_RETAINED_ROWS = 2 * _LOOKBACK_ROWS


def start_indicator_job(
    messages: DataFrame,
    store: Store,
    checkpoint: str,
    trigger: Trigger = DEFAULT_TRIGGER,
) -> list[StreamingQuery]:
    """Update the indicator table from the trade stream. Late trades are never dropped."""

    def write_batch(totals: DataFrame, _: str) -> None:
        with staged(
            totals_to_candles(totals).select(*INDICATOR_INPUT_SCHEMA), "candles"
        ) as candles:
            recompute_indicators(store, candles)

    return MinuteTotals(store.spark, checkpoint).start(messages, write_batch, trigger)


def recompute_indicators(store: Store, candles: DataFrame) -> None:
    """Upsert changed candles and recompute each symbol's indicators from its earliest change onward.

    Lookback rows come from a small history table of each symbol's latest candles, regardless of
    their age. The indicator table is read only when a change needs older rows, and then only as
    far back as that symbol requires.
    """
    changes = candles.groupBy("symbol").agg(F.min("window_start").alias("changed_from"))
    is_affected = col("window_start") >= col("changed_from")

    def apply_updates(existing_df: DataFrame) -> DataFrame:
        return existing_df.join(candles, list(CANDLE_KEY), "left_anti").unionByName(
            candles
        )

    history_df = recent_df = store.indicator_history.read()
    missing_lookback_df = (
        recent_df.join(changes, "symbol")
        .groupBy("symbol", "changed_from")
        .agg(count("*").alias("kept"), count_if(~is_affected).alias("earlier"))
        .filter((col("kept") == _RETAINED_ROWS) & (col("earlier") < _LOOKBACK_ROWS))
        .select("symbol", "changed_from")
    )
    if periods := _get_periods_with_lookback(store.indicators, missing_lookback_df):
        lookback_df = store.indicators.read_periods(periods).join(
            missing_lookback_df, "symbol", "semi"
        )
        other_symbols_df = recent_df.join(missing_lookback_df, "symbol", "anti")
        history_df = other_symbols_df.unionByName(
            lookback_df.select(*INDICATOR_INPUT_SCHEMA)
        )
    with cached(
        _compute_indicators(apply_updates(history_df).join(changes, "symbol")).filter(
            is_affected
        )
    ) as scored_df:
        store.indicators.upsert(scored_df)
    store.indicator_history.replace(
        _get_latest_rows(apply_updates(recent_df), _RETAINED_ROWS)
    )


def _get_periods_with_lookback(table: KeyedTable, changes: DataFrame) -> list[datetime]:
    """Return the periods from the earliest change onward, plus a lookback doubled until sufficient."""
    changed_periods = table.periods_of(
        changes.select(col("changed_from").alias(table.time))
    )
    if not changed_periods:
        return []
    stored_periods = table.stored_periods()
    first_index = sum(start < changed_periods[0] for start in stored_periods)
    lookback = 1
    while lookback < first_index:
        df = table.read_periods(stored_periods[first_index - lookback :]).join(
            changes, "symbol", "right"
        )
        preceding_count = count_if(col("window_start") < col("changed_from")).alias(
            "earlier"
        )
        if (
            df.groupBy("symbol")
            .agg(preceding_count)
            .filter(col("earlier") < _LOOKBACK_ROWS)
            .isEmpty()
        ):
            return stored_periods[first_index - lookback :]
        lookback *= 2
    return stored_periods


def _get_latest_rows(df: DataFrame, limit: int) -> DataFrame:
    """Return the latest ``limit`` rows per symbol. Spark applies the limit per task before the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy("symbol").orderBy(desc("window_start"))
    )
    return df.withColumn("age", row_number).filter(col("age") <= limit).drop("age")


def _compute_indicators(candles: DataFrame) -> DataFrame:
    return volume_scores(with_rsi(candles), noise=ROUNDING_TOLERANCE)
