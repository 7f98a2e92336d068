"""Tests for keyword tagging via the broadcast automaton and the join used for large dictionaries.

All posts are synthetic.
"""

import pytest
from pyspark.sql.functions import inline

from tests.builders import make_df, market, make_post
from tests.comparison import assert_same_rows
from tickflow.operators.social import co_mentions, symbol_sets
from tickflow.operators.tagging import (
    MAX_BROADCAST_BYTES,
    KeywordTagger,
    current_mentions,
)
from tickflow.schemas import MARKET_SCHEMA, POST_SCHEMA
from tickflow.sources.datasets import read_dataset

PARAMETRIZE_JOIN_STRATEGY = pytest.mark.parametrize(
    "limit", [MAX_BROADCAST_BYTES, 0], ids=["broadcast", "join"]
)


@pytest.fixture
def markets(spark):
    rows = [
        market("KET", "ket", "ket", "k.t", "", None),
        market("SUM", "été", "to the"),
    ]
    return make_df(spark, MARKET_SCHEMA, [*rows, market("BEE", "bee")])


@PARAMETRIZE_JOIN_STRATEGY
def test_keywords_match_as_literal_substrings(spark, markets, limit):
    cases = [
        ("$KET", None, ("KET", True, 1)),
        ("market", "ket/usd k.t", ("KET", True, 2)),
        ("ket_ 9ket", "éket", ("KET", False, 1)),
        ("\u0870ket", None, ("KET", False, 1)),
        ("🚀ÉTÉ🚀", "", ("SUM", True, 1)),
        ("up to", "the moon", ("SUM", True, 1)),
        ("long", "x" * 20_000 + "bee", ("BEE", False, 1)),
        ("kit", "ke t", None),
    ]
    posts_df = make_df(
        spark,
        POST_SCHEMA,
        [make_post("p", title, selftext=body) for title, body, _ in cases],
    )
    result_df = (
        KeywordTagger(markets, limit).tag(posts_df).select("title", inline("mentions"))
    )
    assert_same_rows(
        result_df, [(title, *mention) for title, _, mention in cases if mention]
    )


def test_broadcast_and_join_strategies_agree_on_edge_cases(spark, odd_dir):
    markets_df, posts_df = (
        read_dataset(spark, odd_dir, name) for name in ("markets", "social_posts")
    )
    assert_same_rows(
        KeywordTagger(markets_df, 0).tag(posts_df),
        KeywordTagger(markets_df).tag(posts_df),
    )


def test_current_mentions_uses_only_latest_post_version(spark, markets):
    post_versions = [
        make_post("p", "ket", ingested_at=1),
        *[make_post("p", "bee", ingested_at=2)] * 2,
    ]
    result_df = current_mentions(make_df(spark, POST_SCHEMA, post_versions), markets)
    assert_same_rows(result_df.select("post_id", "symbol"), [("p", "BEE")])


def test_lift_counts_only_posts_with_a_mention(spark, markets):
    titles = ["ket bee", "bee ket ket", "ket", "été", "nothing"]
    tagged_df = KeywordTagger(markets).tag(
        make_df(spark, POST_SCHEMA, [make_post(title, title) for title in titles])
    )
    assert_same_rows(
        co_mentions(symbol_sets(tagged_df)), [("BEE", "KET", 2, 2, 3, 2 * 4 / (2 * 3))]
    )
