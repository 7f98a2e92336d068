"""Latest-candle snapshots per symbol, with TTL-based expiry.

A symbol's current candle is the last written version of its latest window, so a correction to an
older window never replaces it. Any write refreshes the symbol's TTL.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, min_by, struct, unix_micros

from tickflow.functions.clock import (
    DAY,
    MINUTE,
    SECOND,
    floor_time,
    duration_micros,
    shift,
)
from tickflow.functions.numbers import ColumnOrName, as_column
from tickflow.schemas import (
    CANDLE_SCHEMA,
    CANDLE_VERSION_SCHEMA,
    FEED_TRANSITION_SCHEMA,
    SNAPSHOT_SCHEMA,
)
from tickflow.series.blocks import with_running_aggregates

# A snapshot expires this long after its symbol's last write.
TIME_TO_LIVE = 120 * SECOND

CANDLE_FIELDS = tuple(name for name in CANDLE_SCHEMA if name != "symbol")

_BLOCK_WIDTH = 15 * MINUTE


def _version() -> Column:
    """Pack a candle version into a struct that sorts from oldest to latest."""
    return struct(*CANDLE_VERSION_SCHEMA)


def is_live(
    refreshed_at: ColumnOrName, now: Column, ttl: timedelta = TIME_TO_LIVE
) -> Column:
    """Check whether a write is within its TTL. A write exactly ``ttl`` old has expired."""
    return as_column(refreshed_at) > shift(now, -ttl)


def updates_to_snapshots(updates: DataFrame) -> DataFrame:
    """Convert each update with a non-null symbol to a snapshot row."""
    valid_updates = updates.filter(col("symbol").isNotNull())
    return valid_updates.withColumn("refreshed_at", col("written_at")).select(
        *SNAPSHOT_SCHEMA
    )


def merge_snapshots(snapshots: DataFrame) -> DataFrame:
    """Merge to one snapshot per symbol. Row order and duplicates do not affect the result."""
    latest_aggregates = F.max(_version()).alias("current"), F.max("refreshed_at").alias(
        "refreshed_at"
    )
    return (
        snapshots.groupBy("symbol")
        .agg(*latest_aggregates)
        .select("symbol", "current.*", "refreshed_at")
    )


def snapshot_at(snapshot: DataFrame, now: datetime) -> DataFrame:
    """Return the stored snapshot with a ``live`` flag as of ``now``."""
    live = is_live("refreshed_at", lit(now)).alias("live")
    return snapshot.select("symbol", *CANDLE_FIELDS, "refreshed_at", live)


def snapshots_as_of(
    updates: DataFrame, query_times: DataFrame, time_col: str
) -> DataFrame:
    """Return the ``current`` candle and ``refreshed_at`` as of each symbol's query times.

    The query times are interleaved with the writes, so the result also includes the write times.
    """
    written_at = col("written_at")
    writes = updates.select(
        "symbol",
        written_at.alias(time_col),
        _version().alias("current"),
        written_at.alias("refreshed_at"),
    )
    latest_aggregates = {name: (F.max, name) for name in ("current", "refreshed_at")}
    timeline = (
        writes.unionByName(
            query_times.select("symbol", time_col), allowMissingColumns=True
        )
        .filter(col("symbol").isNotNull())
        .groupBy(time_col, "symbol")
        .agg(*(F.max(name).alias(name) for name in latest_aggregates))
    )
    return with_running_aggregates(
        timeline,
        ["symbol"],
        time_col,
        [floor_time(time_col, _BLOCK_WIDTH)],
        latest_aggregates,
    )


def newest_writes(updates: DataFrame) -> DataFrame:
    """Return the latest candle version per symbol and ``written_at``, as ``current``."""
    valid_updates = updates.filter(col("symbol").isNotNull())
    return valid_updates.groupBy("written_at", "symbol").agg(
        F.max(_version()).alias("current")
    )


def extend_timeline(
    timeline: DataFrame, snapshot: DataFrame, writes: DataFrame
) -> DataFrame:
    """Idempotently merge ``newest_writes`` into a timeline of ``FEED_TRANSITION_SCHEMA`` rows.

    ``timeline`` must hold all transitions since some point before the writes. Each symbol's initial
    state comes from its first transition, or from ``snapshot`` if it has none.
    """
    initial_states = timeline.groupBy("symbol").agg(
        min_by("before", "written_at").alias("carried")
    )
    fallback_states = snapshot.join(initial_states, "symbol", "anti").select(
        "symbol", _version()
    )
    grouped_writes = (
        timeline.select(*writes.columns).union(writes).groupBy("written_at", "symbol")
    )
    transitions = with_running_aggregates(
        grouped_writes.agg(F.max("current").alias("current")),
        ["symbol"],
        "written_at",
        [floor_time("written_at", _BLOCK_WIDTH)],
        {"before": (F.max, "current")},
        include_current=False,
    )
    latest_versions = {
        name: greatest("carried", "before", name) for name in ("before", "current")
    }
    joined = transitions.join(initial_states.union(fallback_states), "symbol", "left")
    return joined.withColumns(latest_versions).select(*FEED_TRANSITION_SCHEMA)


def feed_pushes(timeline: DataFrame) -> DataFrame:
    """Return one push for each transition that changes its symbol's current candle."""

    def extract_candle(version_col: str) -> Column:
        return struct(*(col(version_col)[name].alias(name) for name in CANDLE_FIELDS))

    changes = timeline.filter(
        ~extract_candle("current").eqNullSafe(extract_candle("before"))
    )
    return changes.select(
        "symbol", "written_at", *(f"current.{name}" for name in CANDLE_FIELDS)
    )


def past_outages(live_spans: DataFrame, ttl: timedelta = TIME_TO_LIVE) -> DataFrame:
    """Find the periods between a symbol's write spans during which its snapshot was expired."""
    spans_with_previous = with_running_aggregates(
        live_spans,
        ["symbol"],
        "first_at",
        [floor_time("first_at", DAY)],
        {"previous_at": (F.max, "last_at")},
        include_current=False,
    )
    expired_at = shift("previous_at", ttl)
    resumed_at = col("first_at")
    return spans_with_previous.filter(resumed_at > expired_at).select(
        *_outage_columns(expired_at, resumed_at, resumed_at)
    )


def current_outages(
    last_writes: DataFrame, now: datetime, ttl: timedelta = TIME_TO_LIVE
) -> DataFrame:
    """Return an open-ended outage for each symbol whose snapshot is expired at ``now``."""
    stale_symbols = last_writes.filter(~is_live("last_at", lit(now), ttl))
    null_end = lit(None).cast("timestamp")
    return stale_symbols.select(
        *_outage_columns(shift("last_at", ttl), null_end, lit(now))
    )


def _outage_columns(start: Column, end: Column, duration_end: Column) -> list[Column]:
    seconds = (unix_micros(duration_end) - unix_micros(start)) / duration_micros(SECOND)
    return [
        col("symbol"),
        start.alias("stale_from"),
        end.alias("stale_until"),
        seconds.alias("stale_seconds"),
    ]
