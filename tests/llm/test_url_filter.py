"""Test URL filtering rules and blocklists on synthetic URLs."""

import pytest
from pyspark.sql.functions import col, format_string, lit, when

from tests.comparison import assert_same_rows
from tests.llm.corpora import with_conflicting_columns
from tickflow.llm.url_filter import ALLOW, BLOCK, UrlRule, canonical_url, classify_urls

RULES = [
    UrlRule(ALLOW, "org"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "b.com", "/"),
    UrlRule(BLOCK, "com", "/de"),
]


def make_urls_df(spark, urls):
    return spark.createDataFrame([(url,) for url in urls], "url string")


def test_normalizes_urls_to_canonical_form(spark):
    expected = {
        "HTTPS://user:x@WWW.Example.net.:443/a//b/../%7Ec/./index.html#top": "example.net/a/~c",
        "http://example.net/a+b/?z=1&utm_source=x&&a=2": "example.net/a+b?a=2&z=1",
        "http://example.net:8080/../100%?fbclid=1": "example.net:8080/100%",
        "http://m.example.net": "m.example.net",
        "file:///etc": None,
        "example.net/a": None,
        None: None,
    }
    actual = make_urls_df(spark, expected).select("url", canonical_url(col("url")))
    assert_same_rows(actual, expected.items())


def test_uses_longest_matching_rule_with_blocklist_fallback(spark):
    long_path = "/" + "x/" * 20_000
    expected = [
        (
            "http://A.Example.ORG/en/12?x",
            "a.example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        ("http://notexample.org/en/1", "notexample.org", "/en/1", "org/", ALLOW),
        ("http://example.org/listed", "example.org", "/listed", "org/", ALLOW),
        ("http://example.org?/en/1", "example.org", "", None, ALLOW),
        ("http://example.org:81/en/1", "example.org:81", "/en/1", None, ALLOW),
        ("http://b.com/de", "b.com", "/de", "com/de", BLOCK),
        ("http://É.net/DE#http://a.com/de", "É.net", "/DE", None, ALLOW),
        ("http://www.example.net/bad/#top", "www.example.net", "/bad/", None, BLOCK),
        ("http://www.example.net/bad/#top", "www.example.net", "/bad/", None, BLOCK),
        (f"http://example.net{long_path}", "example.net", long_path, None, ALLOW),
        *((url, "", "", None, ALLOW) for url in ("example.net/bad", "", None)),
    ]
    blocklist = [
        "example.net/bad",
        " https://example.net/bad ",
        "example.org/listed",
        "",
        None,
    ]
    pages = with_conflicting_columns(make_urls_df(spark, [row[0] for row in expected]))
    classified = classify_urls(
        pages.withColumn("host", lit(1)), make_urls_df(spark, blocklist), RULES
    )
    assert classified.columns == [
        *pages.columns,
        "host",
        "path",
        "rule",
        "verdict",
        "listed",
    ]
    assert_same_rows(
        classified.select("url", "host", "path", "rule", "verdict"), expected
    )


@pytest.mark.parametrize("max_blocks", [1, 1000])
def test_bloom_filter_false_positives_do_not_block_urls(
    spark, tiny_broadcasts, max_blocks
):
    page_id = when(col("id") < 6000, col("id")).otherwise(0)
    pages = spark.range(9000).withColumn(
        "url", format_string("http://example.net/%d", page_id)
    )
    classified = classify_urls(pages, pages.filter("id % 3 = 0"), max_blocks=max_blocks)
    assert classified.count() == 9000
    assert classified.filter((col("verdict") == BLOCK) != (page_id % 3 == 0)).isEmpty()


def test_handles_empty_input_and_empty_blocklist(spark):
    single_url_df = make_urls_df(spark, ["http://example.net/"])
    empty_df = make_urls_df(spark, [])
    assert classify_urls(empty_df, single_url_df).isEmpty()
    assert_same_rows(
        classify_urls(single_url_df, empty_df).select("verdict"), [(ALLOW,)]
    )
