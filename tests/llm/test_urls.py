"""Test URL rules, canonicalization, and exact blocklist matching with a Bloom prefilter."""

import pytest
from pyspark.sql import functions as F

from pricetide.frames import create_literal_df
from pricetide.llm.bloom import BlockedBloomFilter, BloomSize
from pricetide.llm.urls import ALLOW, BLOCK, UrlRule, canonical_url, classify_urls
from tests.llm.corpus import (
    to_row_multiset,
    extra_columns_preserved,
    with_extra_columns,
)
from tests.support import listed, physical_plan


def make_urls_df(spark, urls):
    return create_literal_df(spark, zip(urls), "url string").coalesce(2)


def test_canonicalizes_urls(spark):
    expected = {
        " HTTPS://me:pw@WWW.Site.example.:443/a/./b/../%63//?z=1&utm_x=2&a=%41#top\n": (
            "site.example/a/c?a=A&z=1"
        ),
        "site.example": "site.example/",
        "//site.example:8080/../A+b%zz?reference=1&ref=2": "site.example:8080/A+b%zz?reference=1",
        "http://site.example?gclid=1": "site.example/",
        "http:///path": None,
        "": None,
        None: None,
    }
    canonical_df = make_urls_df(spark, expected).withColumn(
        "form", canonical_url(F.col("url"))
    )
    assert dict(listed(canonical_df)) == expected


def test_longest_rule_overrides_blocklist_and_edge_cases_are_classified(spark):
    rules = [
        UrlRule(ALLOW, "org"),
        *(UrlRule(action, "a.org", "/es/") for action in (ALLOW, BLOCK)),
    ]
    long_path = "/a" * 100_000
    expected = [
        ("http://X.A.org/es/1?q#f", "x.a.org", "/es/1", "a.org/es/", BLOCK),
        ("http://xa.org/es/1", "xa.org", "/es/1", "org/", ALLOW),
        ("http://a.org/ES/", "a.org", "/ES/", "org/", ALLOW),
        ("http://org?x://y/", "org", "", None, ALLOW),
        ("http://É.net/\n", "É.net", "/\n", None, ALLOW),
        *[("http://www.bad.net/1/#x", "www.bad.net", "/1/", None, BLOCK)] * 2,
        ("http://bad.net/12", "bad.net", "/12", None, ALLOW),
        (f"ftp://h{long_path}", "h", long_path, None, ALLOW),
        *((url, "", "", None, ALLOW) for url in (None, "", "a.org/es/")),
    ]
    blocklist_df = make_urls_df(
        spark, ["xa.org/es/1", "https://BAD.net/1", "bad.net/1", None, ""]
    )
    preserved_columns = ["salt", "key_hash", "slices", "block"]
    overwritten_columns = ["Host", "listed", "rule", "verdict"]
    pages_df = with_extra_columns(
        make_urls_df(spark, [row[0] for row in expected]),
        preserved_columns + overwritten_columns,
    )
    result = classify_urls(pages_df, blocklist_df, rules).toArrow()
    actual = to_row_multiset(result, "url", "host", "path", "rule", "verdict")
    assert actual == {row: expected.count(row) for row in expected}
    assert extra_columns_preserved(result, preserved_columns)


def make_numbered_urls_df(spark, *range_args):
    return spark.range(*range_args).select(
        "id", F.format_string("http://h/%d", "id").alias("url")
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom = BlockedBloomFilter.of(
        make_numbered_urls_df(spark, 20_000), "url", BloomSize()
    )
    candidates_df = make_numbered_urls_df(spark, 70_000).where(
        bloom.might_contain(F.col("url"))
    )
    is_member = F.col("id") < 20_000
    true_positives, false_positives = candidates_df.agg(
        F.count_if(is_member), F.count_if(~is_member)
    ).first()
    assert true_positives == 20_000
    assert 0 < false_positives < 0.01 * 50_000


def test_join_removes_false_positives_from_saturated_bloom_filter(spark):
    size = BloomSize(max_bytes=64)
    classified_df = classify_urls(
        make_numbered_urls_df(spark, 3000),
        make_numbered_urls_df(spark, 0, 3000, 3),
        bloom_size=size,
    )
    assert "ShuffledHashJoin" in physical_plan(classified_df)
    assert to_row_multiset(classified_df.toArrow(), "id", "listed") == {
        (n, n % 3 == 0): 1 for n in range(3000)
    }


@pytest.mark.parametrize(("pages", "entries"), [(0, 2), (2, 0)])
def test_handles_empty_pages_or_blocklist(spark, pages, entries):
    classified_df = classify_urls(
        make_numbered_urls_df(spark, pages), make_numbered_urls_df(spark, entries)
    )
    assert listed(classified_df, "verdict") == [(ALLOW,)] * pages
