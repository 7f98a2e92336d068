"""Allow or block pages using a small set of host rules and an arbitrarily large URL blocklist.

URLs are matched against the blocklist in canonical form. A Bloom filter rules out most pages
map-side, so only possible matches are shuffled for an exact join with the blocklist.
"""

import string
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    translate,
    trim,
    try_url_decode,
    when,
)

from tickflow.llm.bloom import MAX_BLOCKS, BloomFilter
from tickflow.llm.corpus import digest, pack_rows, unpack_rows
from tickflow.llm.joins import lookup
from tickflow.llm.staging import ScratchTables, materialize_result

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"

# Tracking parameters identify the traffic source rather than the page.
_TRACKING_PARAM_PATTERN = (
    r"(?i)\A(?:utm_[a-z]+|fbclid|gclid|msclkid|mc_cid|mc_eid)(?:=|\z)"
)


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """Extract the authority (between the first ``://`` and the path), lowercasing ASCII letters."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path(url: Column) -> Column:
    """Extract the URL path, excluding the query and fragment."""
    return _extract_url_part(url, 2)


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Strips the scheme, user info, default port, ``www.``, fragment and tracking parameters. Decodes
    the path, resolves dot segments, drops empty segments and any index file, and sorts the query.
    """
    host = regexp_replace(
        url_host(url), r"(?s)\A(?:.*@)?(?:www\.)?|\.?(?::(?:80|443)?)?\z", ""
    )
    path = url_path(url)
    decoded = coalesce(try_url_decode(replace(path, lit("+"), lit("%2B"))), path)
    segments = split(regexp_replace(decoded, r"/index\.(?:html?|php)\z", ""), "/")

    def resolve_segment(acc: Column, segment: Column) -> Column:
        parent = regexp_replace(acc, r"/[^/]*+\z", "")
        resolved = when(segment.isin("", "."), acc).when(segment == "..", parent)
        return resolved.otherwise(concat_ws("/", acc, segment))

    query_params = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    base_url = concat(
        nullif(host, lit("")), aggregate(segments, lit(""), resolve_segment)
    )
    full_url = concat(base_url, lit("?"), array_join(sort_array(query_params), "&"))
    return regexp_replace(full_url, r"\?\z", "")


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Iterable[UrlRule] = (),
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``listed`` and ``verdict`` based on each page's ``url``.

    The longest matching rule takes precedence, and block rules win ties. If no rule matches, a
    page is blocked when its URL appears in the ``url`` column of ``blocklist``, where the scheme
    is optional. ``max_blocks`` caps the Bloom filter size and does not affect the result.

    URLs that are null or lack ``://`` get an empty host and path and are allowed. Null, empty and
    duplicate blocklist entries are ignored. Every row is classified by its full URL and retained,
    including duplicates. Existing columns with any of the five output names are overwritten.
    Either input may be empty.
    """
    entry = trim("url")
    entry_url = when(entry.rlike(r"\A[\w+.-]*://"), entry).otherwise(
        concat(lit("://"), entry)
    )
    packed = pack_rows(pages, canonical=canonical_url(col("url")))
    with ScratchTables(pages.sparkSession, "url-list") as scratch:
        entries = scratch.write(
            blocklist.select(canonical_url(entry_url).alias("canonical")).distinct()
        )
        probed = BloomFilter(entries, max_blocks=max_blocks).probe(
            packed, "canonical", "possible"
        )
        candidates = probed.filter("possible")
        hits = (
            candidates.groupBy("canonical")
            .count()
            .join(entries.hint("shuffle_hash"), "canonical")
        )
        hits = materialize_result(
            hits.select(digest("canonical").alias("address"), "count"), "url-hits"
        )

    keyed = candidates.select("row", digest("canonical").alias("address"))
    joined = lookup(keyed, hits, "address", "count", "left")
    bloom_negatives = probed.filter(~col("possible")).select(
        "row", lit(False).alias("listed")
    )
    flagged = bloom_negatives.union(joined.select("row", col("count").isNotNull()))
    url = col("row.url")
    parsed = flagged.withColumns({"host": url_host(url), "path": url_path(url)})
    with_rule = parsed.withColumn(
        "rule", _longest_matching_rule(rules, col("host"), col("path"))
    )
    return unpack_rows(
        with_rule,
        host=col("host"),
        path=col("path"),
        rule=col("rule.name"),
        verdict=coalesce("rule.verdict", when(col("listed"), BLOCK).otherwise(ALLOW)),
        listed=col("listed"),
    )


def _extract_url_part(url: Column, group_index: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group_index)


def _longest_matching_rule(
    rules: Iterable[UrlRule], host: Column, path: Column
) -> Column:
    def match_rule(rule: UrlRule) -> Column:
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        fields = lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")
        return when(is_match, struct(*fields))

    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    null_rule = lit(None).cast("struct<name: string, verdict: string>")
    return coalesce(*map(match_rule, sorted_rules), null_rule)
