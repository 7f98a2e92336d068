"""Day-level retention. Expiry uses partition directory names; retained days are not rewritten.

The current time is in epoch milliseconds, since it may come from data outside the datetime range.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from tickflow.functions.clock import DAY, MILLISECOND, utc_day
from tickflow.functions.numbers import zero_if_null
from tickflow.storage.tables import TimePartitionedTable
from tickflow.storage.workspace import Workspace, materialize

# Retention periods for raw trades and one-minute candles.
TRADE_RETENTION = 7 * DAY
CANDLE_RETENTION = 30 * DAY


def expire_partitions(
    table: TimePartitionedTable,
    now_millis: int,
    retention: timedelta,
    workspace: Workspace | None = None,
) -> None:
    """Drop partitions for days ending at or before ``now - retention``. Later days stay intact.

    The library only deletes files it created in the same run, so directories are removed only for
    tables in ``workspace``. For other tables, ``find_expired_paths`` lists them for cleanup.
    """
    retention_start = now_millis - retention // MILLISECOND
    cutoff = retention_start - retention_start % (DAY // MILLISECOND)
    expired_periods = []
    if workspace:
        workspace.claim(table.path)
        expired_periods = table.periods_ended_by(cutoff)
    table.forget_before(cutoff)
    for period in expired_periods:
        workspace.remove(table.folder(period))


def remove_expired(
    table: TimePartitionedTable,
    now_millis: int,
    retention: timedelta,
    workspace: Workspace,
) -> DataFrame:
    """Delete expired days from a table in ``workspace``; return daily row counts before and after."""
    counts_before = materialize(count_rows_by_day(table, "rows_before"), "retention")
    expire_partitions(table, now_millis, retention, workspace)
    rows_after = col("rows_after")
    counts = counts_before.join(
        count_rows_by_day(table, "rows_after"), ["table_name", "day"], "left"
    )
    return counts.withColumns(
        {"rows_after": zero_if_null(rows_after), "dropped": rows_after.isNull()}
    )


def count_rows_by_day(table: TimePartitionedTable, count_col: str) -> DataFrame:
    """Return the row count per ``table_name`` and UTC ``day`` as ``count_col``."""
    keys = lit(table.name).alias("table_name"), utc_day(table.instant).alias("day")
    return table.read().groupBy(*keys).agg(count("*").alias(count_col))
