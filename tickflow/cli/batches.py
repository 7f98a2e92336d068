"""Batch commands run from a scheduler or shell. A command returns ``False`` to signal failure."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tickflow.functions.clock import DAY, epoch_millis
from tickflow.jobs import candles, monitoring, retention, upkeep
from tickflow.operators.anomalies import COOLDOWN
from tickflow.plans.catalog import MODELS, QUERIES
from tickflow.serving import register_views
from tickflow.storage.database import CandleDatabase
from tickflow.storage.manifest import find_expired_paths
from tickflow.storage.store import Store


def merge_updates(updates: DataFrame, store: Store, delivery: str) -> None:
    """Upsert staged candles into the candle table."""
    candles.merge_updates(store, updates, delivery)


def deliver_updates(updates: DataFrame, database: CandleDatabase) -> None:
    """Upsert staged candles into a relational database."""
    candles.deliver_updates(database, updates)


def backfill(trades: DataFrame, store: Store, delivery: str) -> None:
    """Rebuild candles from archived trades and upsert them."""
    candles.backfill(store, trades, delivery)


def refresh_rollup(
    store: Store,
    now: datetime | None = None,
    start_offset: timedelta = candles.REFRESH_START_OFFSET,
    end_offset: timedelta = candles.REFRESH_END_OFFSET,
) -> None:
    """Rebuild the recent buckets of the five-minute rollup. Run it every five minutes."""
    candles.refresh_rollup(store, now or datetime.now(UTC), start_offset, end_offset)


def rebuild_rollup(store: Store) -> None:
    """Rebuild the five-minute rollup from all stored candles."""
    candles.rebuild_rollup(store, store.candles.read())


def compact(store: Store, now: datetime | None = None, settle: timedelta = DAY) -> None:
    """Compact closed daily partitions of the append-only tables into fewer, sorted files."""
    for table in (store.raw_trades, store.metadata, store.closed_rollup):
        table.compact(epoch_millis((now or datetime.now(UTC)) - settle))


def expire(
    store: Store,
    now: datetime | None = None,
    keep_trades: timedelta = retention.TRADE_RETENTION,
    keep_candles: timedelta = retention.CANDLE_RETENTION,
) -> None:
    """Drop days older than the retention period from the trade and candle tables."""
    upkeep.maintain(
        store, epoch_millis(now or datetime.now(UTC)), keep_trades, keep_candles
    )


def list_unused(store: Store, now: datetime | None = None) -> None:
    """Print expired and superseded paths that no reader needs, for deletion by the storage layer."""
    for table in store.tables():
        for path in find_expired_paths(
            store.spark, table.path, (now or datetime.now(UTC)).timestamp()
        ):
            print(path)


def check_quality(trades: DataFrame, updates: DataFrame, store: Store) -> bool:
    """Run quality checks on trades and candles and save the report. Fails unless all checks pass."""
    passed = monitoring.check_quality(store, trades, store.candles.read(), updates)
    store.quality_report.read().show(truncate=False)
    return passed


def send_alerts(store: Store, cooldown: timedelta = COOLDOWN) -> None:
    """Write alerts to the outbox for anomalies stored since the last run."""
    monitoring.send_new_alerts(store, cooldown)


def refit_baselines(store: Store) -> None:
    """Refit each symbol's volume baseline by hour of day."""
    monitoring.refit_baselines(store, store.candles.read())


def retrain(spark: SparkSession, model: str, data: str, model_dir: str) -> None:
    """Retrain a model and save it with its metrics and scored rows."""
    MODELS[model](spark, data, model_dir).write.parquet(f"{model_dir}/scored")


def query(spark: SparkSession, name: str, data: str, output: str | None = None) -> None:
    """Run a built-in query over a directory of datasets."""
    _write_or_show(QUERIES[name](spark, data), output)


def sql(store: Store, statement: str, output: str | None = None) -> None:
    """Run a Spark SQL statement over the store, with each table's view named after its directory."""
    register_views(store)
    _write_or_show(store.spark.sql(statement), output)


def list_queries() -> None:
    """Print the name and summary of each built-in query."""
    for name, query_fn in QUERIES.items():
        print(f"{name:28}{query_fn.__doc__.splitlines()[0]}")


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(truncate=False)


COMMANDS = (
    merge_updates,
    deliver_updates,
    backfill,
    refresh_rollup,
    rebuild_rollup,
    compact,
    expire,
    list_unused,
    check_quality,
    send_alerts,
    refit_baselines,
    retrain,
    query,
    sql,
    list_queries,
)
