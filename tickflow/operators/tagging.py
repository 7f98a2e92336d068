"""Tag forum posts with the symbols they mention.

A post mentions a symbol if its lowercased title and body contain one of the symbol's keywords as
a substring. A keyword dictionary within the size limit is broadcast as an Aho-Corasick automaton,
which scans each text once regardless of the keyword count. Larger dictionaries fall back to a join.
"""

from collections import defaultdict
from collections.abc import Iterator
from datetime import datetime

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    get,
    inline,
    lit,
    max_by,
    octet_length,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    try_divide,
)

from tickflow.functions.clock import from_seconds
from tickflow.schemas import TAGGED_POST_SCHEMA

MAX_BROADCAST_BYTES = 4 * 1024 * 1024

_MENTIONS_SCHEMA = (
    "array<struct<symbol: string, whole_word: boolean, matched_keywords: int>>"
)
_MENTION_FIELDS = {
    "symbol": pa.string(),
    "whole_word": pa.bool_(),
    "matched_keywords": pa.int32(),
}


def post_text() -> Column:
    """Concatenate a post's title and body, separated by a space."""
    return concat("title", lit(" "), coalesce("selftext", lit("")))


def keyword_dictionary(markets: DataFrame) -> DataFrame:
    """Return one ``(symbol, keyword)`` row for each distinct, non-empty keyword of a market."""
    exploded = markets.select(
        "symbol", explode(array_distinct("keywords")).alias("keyword")
    )
    return exploded.filter(F.length("keyword") > 0)


class KeywordTagger:
    """Tags posts using the keywords in ``markets``. Create it once and reuse it across batches."""

    def __init__(
        self, markets: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    ):
        self._dictionary = keyword_dictionary(markets)
        self._automaton = None
        entry_bytes = octet_length("symbol") + octet_length("keyword")
        total_bytes = self._dictionary.agg(F.sum(entry_bytes)).first()[0] or 0
        if 0 < total_bytes <= max_broadcast_bytes:
            automaton = _build_automaton(self._dictionary.collect())
            self._automaton = markets.sparkSession.sparkContext.broadcast(automaton)

    def tag(self, posts: DataFrame) -> DataFrame:
        """Replace ``selftext`` with ``mentions``: one struct per matched symbol, sorted by symbol.

        Each struct holds the ``symbol``, its ``matched_keywords`` count, and ``whole_word``, which
        is true if at least one match has no adjacent letter, digit or underscore.
        """
        if self._automaton is None:
            return self._tag_by_join(posts)
        automaton_bc = self._automaton

        @arrow_udf(_MENTIONS_SCHEMA)
        def find_mentions(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                mentions = [
                    _find_mentions(automaton_bc.value, text or "")
                    for text in texts.to_pylist()
                ]
                yield pa.array(mentions, pa.list_(pa.struct(_MENTION_FIELDS)))

        # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
        mentions_udf = find_mentions.asNondeterministic()
        return posts.withColumn("mentions", mentions_udf(post_text())).drop("selftext")

    def _tag_by_join(self, posts: DataFrame) -> DataFrame:
        """Tag posts by joining their character n-grams of each keyword length to the dictionary.

        Lowercasing and word boundary checks run in Python, as in the broadcast path, because the
        JVM may use a different Unicode version.
        """

        @arrow_udf("string")
        def to_lowercase(texts: pa.Array) -> pa.Array:
            return pa.array(
                [(text or "").lower() for text in texts.to_pylist()], pa.string()
            )

        @arrow_udf("boolean")
        def is_whole_word(neighbours: pa.Array) -> pa.Array:
            return pa.array(map(_are_separators, neighbours.to_pylist()), pa.bool_())

        keyword_lengths = self._dictionary.agg(
            collect_set(F.length("keyword"))
        ).first()[0]
        hashed_posts = posts.withColumn("_digest", sha2(post_text(), 256))
        texts = hashed_posts.select(
            "_digest", split(to_lowercase(post_text()), "").alias("characters")
        )

        start, length = col("start"), col("length")
        neighbours = concat_ws(
            "", get("characters", start - 1), get("characters", start + length)
        )
        ngrams = (
            texts.withColumn("start", explode(sequence(lit(0), size("characters") - 1)))
            .withColumn("length", explode(lit(keyword_lengths).cast("array<int>")))
            .filter(start + length <= size("characters"))
            .select(
                "_digest",
                array_join(F.slice("characters", start + 1, length), "").alias(
                    "keyword"
                ),
                neighbours.alias("neighbours"),
            )
            .distinct()
        )
        mention = struct(
            "symbol",
            bool_or("whole_word").alias("whole_word"),
            size(collect_set("keyword")).alias("matched_keywords"),
        )
        mentions_by_digest = (
            ngrams.join(self._dictionary.hint("merge"), "keyword")
            .withColumn("whole_word", is_whole_word("neighbours"))
            .groupBy("_digest", "symbol")
            .agg(mention.alias("mention"))
            .groupBy("_digest")
            .agg(sort_array(collect_list("mention")).alias("mentions"))
        )
        return (
            hashed_posts.drop("selftext")
            .join(mentions_by_digest, "_digest", "left")
            .withColumn(
                "mentions", coalesce("mentions", array().cast(_MENTIONS_SCHEMA))
            )
            .drop("_digest")
        )


def _build_automaton(dictionary: list[tuple[str, str]]) -> ahocorasick.Automaton:
    symbols_by_keyword = defaultdict(list)
    for symbol, keyword in dictionary:
        symbols_by_keyword[keyword].append(symbol)
    automaton = ahocorasick.Automaton()
    for keyword, symbols in symbols_by_keyword.items():
        automaton.add_word(keyword, (keyword, symbols))
    automaton.make_automaton()
    return automaton


def _are_separators(neighbours: str) -> bool:
    return not any(
        char.isalpha() or char.isdecimal() or char == "_" for char in neighbours
    )


def _find_mentions(
    automaton: ahocorasick.Automaton, text: str
) -> list[tuple[str, bool, int]]:
    text = text.lower()
    keywords_by_symbol = defaultdict(set)
    whole_word_symbols = set()
    for end_idx, (keyword, symbols) in automaton.iter(text):
        start_idx = end_idx + 1 - len(keyword)
        neighbours = (
            text[max(start_idx - 1, 0) : start_idx] + text[end_idx + 1 : end_idx + 2]
        )
        if _are_separators(neighbours):
            whole_word_symbols.update(symbols)
        for symbol in symbols:
            keywords_by_symbol[symbol].add(keyword)
    return sorted(
        (symbol, symbol in whole_word_symbols, len(keywords))
        for symbol, keywords in keywords_by_symbol.items()
    )


def explode_post_mentions(tagged_posts: DataFrame) -> DataFrame:
    """Return one row per post and mentioned ``symbol``, each listing all of the post's symbols."""
    epoch_seconds = col("created_utc").try_cast("bigint")
    records = tagged_posts.withColumns(
        {"symbols": col("mentions.symbol"), "created_utc": epoch_seconds}
    )
    return records.select(explode("symbols").alias("symbol"), *TAGGED_POST_SCHEMA)


def get_latest_posts(posts: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate by ``post_id``, taking ``columns`` from the most recently ingested version."""
    latest_values = (max_by(name, "ingested_at").alias(name) for name in columns)
    return posts.groupBy("post_id").agg(*latest_values)


def filter_created_between(
    posts: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Keep the latest version of each post if its creation time is in ``[start, end)``."""
    latest_versions = posts.groupBy("post_id").agg(
        F.max("ingested_at").alias("ingested_at")
    )
    created = col("created_utc")
    posts_in_range = posts.filter(
        (created >= start.timestamp()) & (created < end.timestamp())
    )
    return posts_in_range.join(latest_versions, ["post_id", "ingested_at"], "left_semi")


def current_mentions(posts: DataFrame, markets: DataFrame, *columns: str) -> DataFrame:
    """Return one row per post and symbol mentioned in its latest version, with ``created_at``.

    Posts are tagged before deduplication to keep their text out of the shuffle.
    """
    latest = get_latest_posts(
        KeywordTagger(markets).tag(posts), "mentions", "created_utc", *columns
    )
    created_at = from_seconds("created_utc").alias("created_at")
    return latest.select("post_id", inline("mentions"), created_at, *columns)


def keyword_hits(posts: DataFrame, markets: DataFrame) -> DataFrame:
    """Count the posts with substring and whole-word matches for each symbol and keyword.

    A low ``whole_word_share`` indicates a keyword that mostly produces false positives.
    """
    dictionary = keyword_dictionary(markets)
    keywords_as_symbols = dictionary.select(
        col("keyword").alias("symbol"), array("keyword").alias("keywords")
    )
    hits = (
        current_mentions(posts, keywords_as_symbols.distinct())
        .groupBy(col("symbol").alias("keyword"))
        .agg(
            count("*").alias("posts"), count_if("whole_word").alias("whole_word_posts")
        )
    )
    count_columns = ["posts", "whole_word_posts"]
    whole_word_share = try_divide("whole_word_posts", "posts").alias("whole_word_share")
    keyword_counts = dictionary.join(hits, "keyword", "left").fillna(0, count_columns)
    return keyword_counts.select("symbol", "keyword", *count_columns, whole_word_share)
