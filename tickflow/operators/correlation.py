"""Pairwise correlations between all symbols, computed by block matrix multiplication.

Symbols are hashed into groups and time is split into fixed intervals (slabs). Each pair of groups
forms a tile of the correlation matrix. A task streams a tile's slabs and merges their moments
incrementally. A tile is salted across tasks (the ``lane`` column) only when there are fewer tiles
than tasks, so at most one set of matrices per task is shuffled. Symbol pairs exist only as matrix
cells: a tile emits its top peers or connected components, never a row per pair. Every pair is
evaluated, so the result is exact.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    unix_micros,
    xxhash64,
)

from tickflow.functions.clock import DAY, floor_time
from tickflow.operators.components import connected_components, compute_star_edges
from tickflow.operators.moments import PairMoments
from tickflow.operators.prices import MIN_OBSERVATIONS
from tickflow.session import get_shuffle_partitions

# Round before ranking so that tiling-dependent floating-point error does not break ties.
_RANKED_DECIMALS = 12

_LANE = ("low", "high", "lane")


@dataclass(frozen=True)
class TilingConfig:
    """Tile and time slab sizes for each task. The defaults use a few megabytes per matrix."""

    symbols_per_group: int = 512
    slab: timedelta = 4 * DAY


def find_top_correlated_peers(
    returns: DataFrame, k: int = 5, tiling: TilingConfig = TilingConfig()
) -> DataFrame:
    """Return each symbol's top ``k`` peers by return correlation over shared time buckets."""

    def get_tile_top_peers(moments: PairMoments) -> pd.DataFrame:
        views = (
            [moments]
            if moments.rows == moments.columns
            else [moments, moments.transposed()]
        )
        return pd.concat(_top_k_per_row(view, k) for view in views)

    schema = "symbol string, peer string, shared_buckets bigint, correlation double"
    rounded_corr = F.round("correlation", _RANKED_DECIMALS)
    rank_window = Window.partitionBy("symbol").orderBy(rounded_corr.desc(), "peer")
    candidates = _map_tiles(returns, tiling, get_tile_top_peers, schema)
    ranked = candidates.withColumn("position", row_number().over(rank_window))
    return ranked.where(col("position") <= k).drop("position")


def find_correlated_groups(
    symbols: DataFrame,
    returns: DataFrame,
    threshold: float = 0.5,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Group strongly correlated symbols into connected components, labelled by minimum symbol."""
    edges = _map_tiles(
        returns,
        tiling,
        lambda tile: _find_spanning_edges(tile, threshold),
        "node string, root string",
    )
    roots = connected_components(edges).withColumnRenamed("node", "symbol")
    sizes = roots.groupBy(col("root").alias("group_symbol")).agg(
        count("*").alias("others")
    )
    return (
        symbols.join(roots, "symbol", "left")
        .withColumn("group_symbol", coalesce("root", "symbol"))
        .join(sizes, "group_symbol", "left")
        .select(
            "symbol",
            "group_symbol",
            (coalesce("others", lit(0)) + 1).alias("group_size"),
        )
    )


def _map_tiles(
    returns: DataFrame,
    tiling: TilingConfig,
    tile_func: Callable[[PairMoments], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Compute each tile's moments over the full time range and apply ``tile_func`` to them."""
    num_symbols = returns.agg(approx_count_distinct("symbol")).first()[0]
    num_groups = max(1, math.ceil(num_symbols / tiling.symbols_per_group))
    num_salts = max(
        1, get_shuffle_partitions(returns.sparkSession) // math.comb(num_groups + 1, 2)
    )

    def apply_to_tiles(tiles: Iterable[PairMoments]) -> Iterator[pd.DataFrame]:
        return (
            tile_func(moments) for moments in tiles if moments.rows and moments.columns
        )

    def process_full_tiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return apply_to_tiles(moments for _, moments in _lane_moments(batches))

    def compute_partial_moments(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for (low, high, _), moments in _lane_moments(batches):
            yield pd.DataFrame(
                [(low, high, moments.rows, moments.columns, moments.to_bytes())]
            )

    def merge_partial_moments(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        partials = (
            PairMoments.from_bytes(list(rows), list(columns), data)
            for batch in batches
            for rows, columns, data in zip(
                batch["rows"], batch["columns"], batch["data"]
            )
        )
        return apply_to_tiles([reduce(PairMoments.merged, partials)])

    point = struct(unix_micros("bucket").alias("bucket"), "log_return")
    series = (
        returns.groupBy("symbol", floor_time("bucket", tiling.slab).alias("slab"))
        .agg(collect_list(point).alias("points"))
        .withColumn("group", pmod(xxhash64("symbol"), lit(num_groups)))
        .withColumn("other", explode(sequence(lit(0), lit(num_groups - 1))))
        .select(
            least("group", "other").alias("low"),
            greatest("group", "other").alias("high"),
            pmod(xxhash64("slab"), lit(num_salts)).alias("lane"),
            unix_micros("slab").alias("slab"),
            "group",
            "symbol",
            "points.bucket",
            "points.log_return",
        )
        .repartition(get_shuffle_partitions(returns.sparkSession), *_LANE)
        .sortWithinPartitions(*_LANE, "slab")
    )
    if num_salts == 1:
        return series.mapInPandas(process_full_tiles, schema)
    partial_schema = "low bigint, high bigint, rows array<string>, columns array<string>, data binary"
    by_tile = series.mapInPandas(compute_partial_moments, partial_schema).groupBy(
        "low", "high"
    )
    return by_tile.applyInPandas(merge_partial_moments, schema)


def _lane_moments(
    batches: Iterator[pd.DataFrame],
) -> Iterator[tuple[tuple, PairMoments]]:
    """Yield moments per salted tile key from sorted batches, loading one slab at a time."""
    chunks = (
        chunk
        for batch in batches
        for chunk in batch.groupby([*_LANE, "slab"], sort=False)
    )
    for lane_key, lane_chunks in groupby(chunks, lambda chunk: chunk[0][:-1]):
        acc = PairMoments.empty()
        for _, slab_chunks in groupby(lane_chunks, lambda chunk: chunk[0]):
            slab = pd.concat(series for _, series in slab_chunks)
            matrices = (
                _pivot_returns(slab[slab["group"] == group]) for group in lane_key[:2]
            )
            acc = acc.merged(PairMoments.of(*matrices))
        yield lane_key, acc


def _pivot_returns(series: pd.DataFrame) -> pd.DataFrame:
    """Pivot returns to one column per symbol, indexed by bucket, with NaN for missing values."""
    if series.empty:
        return pd.DataFrame()
    buckets, row = np.unique(
        np.concatenate(series["bucket"].to_numpy()), return_inverse=True
    )
    column = np.repeat(np.arange(len(series)), series["bucket"].map(len))
    values = np.full((len(buckets), len(series)), np.nan)
    values[row, column] = np.concatenate(series["log_return"].to_numpy())
    return pd.DataFrame(values, index=buckets, columns=series["symbol"])


def _top_k_per_row(moments: PairMoments, k: int) -> pd.DataFrame:
    correlations = moments.correlations(MIN_OBSERVATIONS)
    # Columns are in symbol order and NaN sorts last, so a stable sort breaks ties by symbol.
    top_indices = np.argsort(
        -correlations.round(_RANKED_DECIMALS), axis=1, kind="stable"
    )[:, :k]
    row = np.repeat(np.arange(len(top_indices)), top_indices.shape[1])
    column = top_indices.ravel()
    peers = {
        "symbol": np.array(moments.rows, dtype=object)[row],
        "peer": np.array(moments.columns, dtype=object)[column],
        "shared_buckets": moments.counts[row, column].astype(np.int64),
        "correlation": correlations[row, column],
    }
    return pd.DataFrame(peers).dropna()


def _find_spanning_edges(moments: PairMoments, threshold: float) -> pd.DataFrame:
    """Reduce a tile's correlation graph to at most one edge per symbol, preserving connectivity."""
    symbols = np.array([*moments.rows, *moments.columns], dtype=object)
    row, column = np.nonzero(moments.correlations(MIN_OBSERVATIONS) >= threshold)
    node, root = compute_star_edges(
        symbols, np.stack([row, len(moments.rows) + column])
    )
    return pd.DataFrame({"node": node, "root": root})
