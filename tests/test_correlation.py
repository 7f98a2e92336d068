"""Tests for tiled correlations against pandas and connected components on edge-case graphs."""

from itertools import pairwise
from random import Random

import numpy as np
import pandas as pd
import pytest

from tests.builders import timestamp_at, make_df
from tests.comparison import assert_same_rows
from tickflow.functions.clock import HOUR
from tickflow.operators.components import connected_components
from tickflow.operators.correlation import (
    TilingConfig,
    find_top_correlated_peers,
    find_correlated_groups,
)

RETURN_SCHEMA = {"symbol": "string", "bucket": "timestamp", "log_return": "double"}
PARAMETRIZE_TILING = pytest.mark.parametrize(
    "tiling", [TilingConfig(), TilingConfig(4, 3 * HOUR)], ids=["one", "many"]
)


@pytest.fixture(scope="module")
def matrix() -> pd.DataFrame:
    """Build returns with missing values: three correlated groups, a constant and a sparse symbol."""
    rng = np.random.default_rng(1)
    factors = rng.normal(size=(3, 120))
    columns = {
        f"S{i:02}": factors[i % 3] + rng.normal(scale=0.4, size=120) for i in range(15)
    }
    returns_pdf = pd.DataFrame(columns | {"FLAT": 0.25}).mask(
        rng.random((120, 16)) < 0.2
    )
    return returns_pdf.assign(RARE=returns_pdf["S00"][:19])


@pytest.fixture(scope="module")
def returns(spark, matrix):
    cells = matrix.stack().dropna().items()
    return make_df(
        spark,
        RETURN_SCHEMA,
        [(symbol, timestamp_at(300 * step), value) for (step, symbol), value in cells],
    )


@PARAMETRIZE_TILING
def test_top_peers_match_pandas_pairwise_correlations(matrix, returns, tiling):
    correlations = matrix.corr(min_periods=20)
    not_null = matrix.notna()
    expected = [
        (symbol, peer, int((not_null[symbol] & not_null[peer]).sum()), correlation)
        for symbol in matrix
        for peer, correlation in correlations[symbol]
        .drop(symbol)
        .dropna()
        .nlargest(5)
        .items()
    ]
    assert_same_rows(find_top_correlated_peers(returns, tiling=tiling), expected)


@PARAMETRIZE_TILING
def test_top_peers_break_ties_by_symbol(spark, matrix, tiling):
    series = matrix["S00"].dropna()
    symbols = "ABCDEFGHIJ"
    scaled_rows = [
        (symbol, timestamp_at(300 * step), value * (1 + i / 7))
        for i, symbol in enumerate(symbols)
        for step, value in series.items()
    ]
    peers_df = find_top_correlated_peers(
        make_df(spark, RETURN_SCHEMA, scaled_rows), 2, tiling
    ).select("symbol", "peer")
    expected = [
        (symbol, peer) for symbol in symbols for peer in symbols.replace(symbol, "")[:2]
    ]
    assert_same_rows(peers_df, expected)


@PARAMETRIZE_TILING
def test_groups_symbols_that_share_a_factor(returns, tiling):
    groups_df = find_correlated_groups(
        returns.select("symbol").distinct(), returns, tiling=tiling
    )
    expected = [(f"S{i:02}", f"S{i % 3:02}", 5) for i in range(15)]
    assert_same_rows(groups_df, [*expected, ("FLAT", "FLAT", 1), ("RARE", "RARE", 1)])


@pytest.mark.parametrize("links_per_task", [20, 1000])
def test_connected_components_on_long_path_and_star_graphs(
    spark, monkeypatch, links_per_task
):
    monkeypatch.setattr("tickflow.operators.components.LINKS_PER_TASK", links_per_task)
    path_nodes = Random(1).sample(range(60), 60)
    edges = [
        *pairwise(path_nodes),
        *((200, leaf) for leaf in range(100, 200)),
        (7, 7),
        (500, 500),
    ]
    components_df = connected_components(
        make_df(spark, {"node": "int", "root": "int"}, edges)
    )
    expected = [(node, 0) for node in range(1, 60)] + [
        (node, 100) for node in range(101, 201)
    ]
    assert_same_rows(components_df, expected)
