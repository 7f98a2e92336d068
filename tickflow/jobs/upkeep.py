"""Archive loading and retention for a long-lived store. The rollup is never expired."""

from datetime import timedelta

from pyspark.sql import DataFrame

from tickflow.concurrency import run_concurrently
from tickflow.jobs.retention import CANDLE_RETENTION, TRADE_RETENTION, expire_partitions
from tickflow.operators.rollups import roll_up
from tickflow.operators.trades import to_raw_trade_rows, timestamped_trades
from tickflow.storage.store import Store
from tickflow.storage.workspace import Workspace, cached


def load_archives(
    store: Store, trades: DataFrame, candles: DataFrame, load_id: str
) -> None:
    """Append valid trades and upsert candles and their rollup. Idempotent per ``load_id``."""

    def load_candles() -> None:
        with cached(
            roll_up(store.candles.read_periods(store.candles.upsert(candles)))
        ) as bars:
            store.rollup.upsert(bars)

    raw_trades = to_raw_trade_rows(timestamped_trades(trades))
    run_concurrently(
        store.spark, load_candles, lambda: store.raw_trades.append(raw_trades, load_id)
    )


def maintain(
    store: Store,
    now_millis: int,
    trade_retention: timedelta = TRADE_RETENTION,
    candle_retention: timedelta = CANDLE_RETENTION,
    workspace: Workspace | None = None,
) -> None:
    """Expire old trades and candles, also deleting their files if the store is in ``workspace``."""
    for table, retention in (
        (store.raw_trades, trade_retention),
        (store.candles, candle_retention),
    ):
        expire_partitions(table, now_millis, retention, workspace)
