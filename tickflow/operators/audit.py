"""Pipeline audits that detect lost, delayed or overwritten data."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    lit,
    struct,
    try_subtract,
    unix_micros,
    when,
)

from tickflow.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    floor_time,
    from_millis,
    duration_micros,
    to_sortable_timestamp,
    shift,
)
from tickflow.functions.numbers import ColumnOrName, finite_or_null, zero_if_null
from tickflow.operators.candles import turnover_aggregates
from tickflow.operators.rollups import roll_up
from tickflow.operators.trades import REJECT_REASON, filter_rejected
from tickflow.schemas import CANDLE_KEY, ROLLUP_SCHEMA
from tickflow.series import ranks
from tickflow.series.bitmaps import find_gaps
from tickflow.series.blocks import with_running_aggregates

# Relative tolerance for comparing floating-point sums, which depend on summation order.
_SUM_TOLERANCE = 1e-9


def find_id_gaps(trades: DataFrame) -> DataFrame:
    """Find the gaps in each symbol's trade ids, as exclusive ``lower`` and ``upper`` bounds."""
    return find_gaps(trades.select("symbol", "trade_id").dropna(), "symbol", "trade_id")


def missing_trade_ids(gaps: DataFrame, trades: DataFrame) -> DataFrame:
    """Return the missing id range and adjacent trade times for each gap from ``find_id_gaps``."""
    trade_id = col("trade_id")
    lower = col("lower")
    upper = col("upper")
    traded_at = from_millis("trade_time")
    return (
        gaps.withColumn("trade_id", explode(array(lower, upper)))
        .join(trades, ["symbol", "trade_id"])
        .groupBy(
            "symbol",
            (lower + 1).alias("first_missing_id"),
            (upper - 1).alias("last_missing_id"),
            try_subtract(upper - 1, lower).alias("missing_count"),
        )
        .agg(
            F.max(when(trade_id == lower, traded_at)).alias("time_before"),
            F.min(when(trade_id == upper, traded_at)).alias("time_after"),
        )
    )


def find_duplicate_trades(trades: DataFrame) -> DataFrame:
    """Find duplicate ``(symbol, trade_id)`` keys and flag those with conflicting values.

    Identical retries are harmless once deduplicated. ``conflicting`` duplicates should be
    investigated at the source.
    """
    value_cols = ("trade_time", "price", "quantity")
    conflict_checks = [
        (F.min(name) != F.max(name)) | count(name).between(1, count("*") - 1)
        for name in value_cols
    ]
    return (
        trades.dropna(subset=["symbol", "trade_id"])
        .groupBy("symbol", "trade_id")
        .agg(
            count("*").alias("deliveries"),
            try_subtract(F.max("ingestion_time"), F.min("ingestion_time")).alias(
                "spread_ms"
            ),
            reduce(or_, conflict_checks).eqNullSafe(True).alias("conflicting"),
        )
        .filter(col("deliveries") > 1)
    )


def hourly_rejections(
    feed: str, validated: DataFrame, time_col: ColumnOrName
) -> DataFrame:
    """Compute a feed's rejected row count and rejection rate by hour and reason."""
    hour_start = floor_time(time_col, HOUR).alias("hour_start")
    counts = validated.groupBy(hour_start, REJECT_REASON).agg(
        count("*").alias("rejected_rows")
    )
    total = F.sum("rejected_rows").over(Window.partitionBy("hour_start"))
    return filter_rejected(counts.withColumn("checked_rows", total)).select(
        lit(feed).alias("feed"),
        "*",
        (col("rejected_rows") / col("checked_rows")).alias("rejected_share"),
    )


def partition_loads(messages: DataFrame) -> DataFrame:
    """Compute the message count, distinct key count and hottest key's share per topic partition.

    All messages for a key go to one consumer, so key skew limits the gain from adding partitions.
    """
    per_key = messages.groupBy("msg_partition", "msg_key").agg(
        count("*").alias("messages")
    )
    hot_key = F.min(struct((-col("messages")).alias("fewer"), "msg_key"))
    return per_key.groupBy("msg_partition").agg(
        F.sum("messages").alias("messages"),
        count("msg_key").alias("distinct_keys"),
        hot_key["msg_key"].alias("busiest_key"),
        (F.max("messages") / F.sum("messages")).alias("busiest_share"),
    )


def find_outdated_bars(
    rollup: DataFrame, candles: DataFrame, refresh_start: datetime
) -> DataFrame:
    """Find rollup buckets that are ``missing`` or ``stale`` compared with the candles.

    The refresh policy does not cover buckets before ``refresh_start``. These are flagged as
    ``beyond_policy`` and can only be fixed by a rebuild.
    """
    join_keys = ["bucket", "symbol"]
    value_cols = [name for name in ROLLUP_SCHEMA if name not in join_keys]
    stored = rollup.select(*join_keys, struct(*value_cols).alias("stored"))

    def matches_stored(name: str) -> Column:
        actual = col("stored")[name]
        expected = col(name)
        is_close = F.abs(actual - finite_or_null(expected)) <= _SUM_TOLERANCE * F.abs(
            expected
        )
        return actual.eqNullSafe(expected) | is_close.eqNullSafe(True)

    status = when(col("stored").isNull(), "missing").when(
        ~reduce(and_, map(matches_stored, value_cols)), "stale"
    )
    joined = roll_up(candles).join(stored, join_keys, "left")
    return joined.filter(status.isNotNull()).select(
        *join_keys,
        status.alias("status"),
        col("stored.trades").alias("stored_trades"),
        "trades",
        col("stored.volume").alias("stored_volume"),
        "volume",
        (col("bucket") < lit(refresh_start)).alias("beyond_policy"),
    )


def hourly_latency(
    trades: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Compute exact exchange-to-collector latency percentiles per symbol and ingestion hour.

    Negative latency indicates clock skew.
    """
    keys = ["symbol", "hour_start"]
    latencies = trades.filter(
        col("symbol").isNotNull() & col("event_time").isNotNull()
    ).select(
        "symbol",
        floor_time(from_millis("ingestion_time"), HOUR).alias("hour_start"),
        try_subtract("ingestion_time", "event_time").alias("latency"),
    )
    negative_count = when(col("latency") < 0, col(ranks.FREQUENCY_COL)).otherwise(0)
    return (
        ranks.rank_values(latencies, keys, "latency")
        .groupBy(*keys)
        .agg(
            F.sum(ranks.FREQUENCY_COL).alias("trades"),
            F.sum(negative_count).alias("negative_trades"),
            *(
                ranks.percentile("latency", percent).alias(f"p{percent}_ms")
                for percent in percentiles
            ),
            F.max("latency").alias("max_ms"),
        )
    )


def late_trade_losses(
    trades: DataFrame,
    delays_seconds: Sequence[int] = (10, 60, 300, 3600),
    trigger_interval: timedelta = 30 * SECOND,
) -> DataFrame:
    """Count the valid trades per symbol that the candle job would drop at each watermark delay.

    Simulates one micro-batch per ``trigger_interval``. A batch's watermark is the maximum trade
    time of all earlier batches minus the delay. A trade is dropped if its one-minute window ends at
    or before the watermark.
    """
    batch = floor_time(to_sortable_timestamp("ingestion_time"), trigger_interval).alias(
        "batch"
    )
    traded_at = to_sortable_timestamp("trade_time")
    minute = floor_time(traded_at, MINUTE).alias("minute")
    batch_turnover = trades.groupBy(batch, minute, "symbol").agg(*turnover_aggregates())
    batches = trades.groupBy(batch).agg(F.max(traded_at).alias("newest"))
    max_event_times = with_running_aggregates(
        batches,
        [],
        "batch",
        [floor_time("batch", DAY)],
        {"newest": (F.max, "newest")},
        include_current=False,
    )
    lateness = unix_micros("newest") - unix_micros(shift("minute", MINUTE))
    is_dropped = lateness >= col("delay_seconds").cast("bigint") * duration_micros(
        SECOND
    )
    candles = (
        batch_turnover.join(max_event_times, "batch", "left")
        .withColumn("delay_seconds", explode(lit(list(delays_seconds))))
        .groupBy("symbol", "delay_seconds", "minute")
        .agg(
            F.sum("trade_count").alias("trades"),
            F.sum(when(is_dropped, col("trade_count"))).alias("lost"),
            F.sum(when(is_dropped, col("volume"))).alias("lost_volume"),
        )
    )
    return candles.groupBy("symbol", "delay_seconds").agg(
        F.sum("trades").alias("trades"),
        zero_if_null(F.sum("lost")).alias("lost_trades"),
        zero_if_null(F.sum("lost_volume")).alias("lost_volume"),
        count("lost").alias("affected_candles"),
    )


def find_trade_count_regressions(updates: DataFrame, candles: DataFrame) -> DataFrame:
    """Find updates with a lower trade count than the stored candle or an earlier update to it.

    These occur when the candle job loses its state partway through a minute.
    """
    is_valid = col("symbol").isNotNull() & col("trade_count").isNotNull()
    output_cols = ["symbol", "window_start", "written_at", "batch_id", "trade_count"]
    revisions = with_running_aggregates(
        updates.filter(is_valid).select(output_cols),
        CANDLE_KEY,
        "written_at",
        [floor_time("written_at", HOUR)],
        {"best_update": (F.max, "trade_count")},
        include_current=False,
    )
    stored = candles.filter(is_valid).select(
        *CANDLE_KEY, col("trade_count").alias("stored_count")
    )
    return (
        revisions.join(stored, list(CANDLE_KEY), "left")
        .select(
            *output_cols, greatest("best_update", "stored_count").alias("best_count")
        )
        .filter(col("trade_count") < col("best_count"))
        .withColumn("lost_trades", col("best_count") - col("trade_count"))
    )


def compare_with_trades(candles: DataFrame, trades: DataFrame) -> DataFrame:
    """Reconcile stored candles with valid trades for the minutes covered by the trade archive."""
    trade_totals = trades.groupBy(
        floor_time("event_ts", MINUTE).alias("window_start"), "symbol"
    ).agg(*turnover_aggregates())
    covered_minutes = trades.select(
        floor_time("event_ts", MINUTE).alias("window_start")
    ).distinct()
    stored = candles.join(covered_minutes, "window_start", "left_semi").select(
        *CANDLE_KEY,
        col("trade_count").alias("stored_count"),
        col("volume").alias("stored_volume"),
        lit(True).alias("is_stored"),
    )
    totals_match = (col("trade_count") == col("stored_count")) & (
        F.abs(col("volume") - col("stored_volume")) <= _SUM_TOLERANCE * col("volume")
    )
    status = (
        when(col("is_stored").isNull(), "missing_candle")
        .when(col("trade_count").isNull(), "no_trades")
        .when(totals_match, "match")
        .otherwise("differs")
    )
    return trade_totals.join(stored, list(CANDLE_KEY), "full").select(
        *CANDLE_KEY,
        zero_if_null("trade_count").alias("trade_count"),
        zero_if_null("volume").alias("volume"),
        "stored_count",
        "stored_volume",
        status.alias("status"),
    )
