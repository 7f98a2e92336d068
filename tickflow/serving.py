"""API and dashboard queries against a store. Each query reads only the partitions it needs."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, struct, upper

from tickflow.functions.clock import HOUR, MICROSECOND
from tickflow.operators import panels, requests
from tickflow.operators.candles import BAR_INTERVALS
from tickflow.operators.metadata import get_latest_metadata, with_change_band
from tickflow.operators.rollups import ROLLUP_WIDTH
from tickflow.operators.snapshots import CANDLE_FIELDS, is_live
from tickflow.schemas import ANOMALY_SCHEMA
from tickflow.storage.store import Store
from tickflow.streaming.activity import read_bursts
from tickflow.streaming.anomalies import read_anomalies
from tickflow.streaming.serving import read_outages

_TIME_SORT_COLUMNS = ("time", "symbol")


@dataclass(frozen=True)
class MarketApi:
    """Queries for the API endpoints, evaluated at ``now``. Symbols are case-insensitive."""

    store: Store
    markets: DataFrame
    now: datetime

    def latest_candle(self, symbol: str) -> DataFrame:
        """Return one row with a ``status`` and, if it is ``ok``, the symbol's latest candle.

        The other statuses are ``unsupported`` and ``no_data``.
        """
        request_df = self.store.spark.range(1).select(
            upper(lit(symbol)).alias("symbol")
        )
        enriched_df = (
            request_df.join(
                self.markets.select("symbol", "supported"), "symbol", "left"
            )
            .join(self.store.snapshot.read(), "symbol", "left")
            .withColumn("current", struct(*CANDLE_FIELDS))
        )
        return enriched_df.select(
            "symbol", *requests.lookup_response_columns(lit(self.now))
        )

    def active_symbols(self) -> DataFrame:
        """Return the supported symbols whose snapshot has not expired."""
        live = self.store.snapshot.read().filter(is_live("refreshed_at", lit(self.now)))
        supported = self.markets.filter("supported")
        return live.join(supported, "symbol", "left_semi").select(
            "symbol", "refreshed_at"
        )

    def bars(
        self,
        symbol: str,
        interval: str = requests.DEFAULT_CHART_INTERVAL,
        hours: int = requests.DEFAULT_CHART_HOURS,
    ) -> DataFrame:
        """Return the symbol's bars that started in the last ``hours`` hours, oldest first."""
        if interval not in requests.CHART_INTERVALS:
            raise ValueError(
                f"expected one of {requests.CHART_INTERVALS}, got {interval!r}"
            )
        start = self.now - hours * HOUR
        width = BAR_INTERVALS[interval]
        candles = self.store.candles.read_range(start, self.now + width)
        bars = panels.price_panel_from_candles(
            candles, start, self.now, symbol.upper(), width
        )
        return bars.orderBy("time")

    def anomalies(
        self,
        symbol: str,
        hours: int = requests.DEFAULT_ANOMALY_HOURS,
        min_score: float = requests.DEFAULT_MIN_SCORE,
    ) -> DataFrame:
        """Return the symbol's anomalies from the last ``hours`` hours, newest first.

        Only anomalies scoring at least ``min_score`` are included.
        """
        recent = _read_active_anomalies(self.store, self.now - hours * HOUR, self.now)
        condition = (col("symbol") == symbol.upper()) & (
            col("anomaly_score") >= min_score
        )
        return recent.filter(condition).orderBy(desc("detected_at"))


@dataclass(frozen=True)
class Dashboard:
    """Dashboard panel queries over ``[start, end)``, for one symbol or all symbols."""

    store: Store
    start: datetime
    end: datetime
    symbol: str | None = None

    def prices(self) -> DataFrame:
        """Return five-minute bars with volume and direction from the rollup, oldest first."""
        rollup = self.store.rollup.read_range(self.start, self.end)
        return panels.price_panel(rollup, self.start, self.end, self.symbol).orderBy(
            *_TIME_SORT_COLUMNS
        )

    def vwap(self) -> DataFrame:
        """Return one-minute volume-weighted average prices, oldest first."""
        candles = self.store.candles.read_range(self.start, self.end)
        return panels.vwap_panel(candles, self.start, self.end, self.symbol).orderBy(
            *_TIME_SORT_COLUMNS
        )

    def charts(self) -> tuple[DataFrame, DataFrame]:
        """Return ``prices`` and ``vwap`` from the same candle table version, for consistency."""
        candles = self.store.candles.read_range(self.start, self.end + ROLLUP_WIDTH)
        panel_args = candles, self.start, self.end, self.symbol
        prices = panels.price_panel_from_candles(*panel_args)
        vwap = panels.vwap_panel(*panel_args)
        return prices.orderBy(*_TIME_SORT_COLUMNS), vwap.orderBy(*_TIME_SORT_COLUMNS)

    def market(self) -> DataFrame:
        """Return rank and 24-hour change band from the latest poll before ``end``, of any age."""
        polls = self.store.metadata.read_until(self.end)
        return with_change_band(
            get_latest_metadata(panels.filter_by_symbol(polls, self.symbol))
        )

    def anomalies(self) -> DataFrame:
        """Return the latest anomalies for all symbols, through the range's last candle."""
        anomalies = _read_active_anomalies(
            self.store, self.start, self.end + MICROSECOND
        )
        return panels.anomaly_panel(anomalies, self.start)


def register_views(store: Store) -> list[str]:
    """Register each stored table's current contents as a temporary view and return the names.

    ``anomalies``, ``bursts`` and ``outages`` expose their jobs' results without internal state.
    """
    views = {table.name: table.read() for table in store.tables() if table.exists()}
    views |= {
        "anomalies": read_anomalies(store),
        "bursts": read_bursts(store),
        "outages": read_outages(store),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return sorted(views)


def _read_active_anomalies(store: Store, start: datetime, end: datetime) -> DataFrame:
    return (
        store.anomalies.read_range(start, end)
        .filter(~col("withdrawn"))
        .select(*ANOMALY_SCHEMA)
    )
