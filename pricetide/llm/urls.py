"""Allow or block pages by URL, using a small set of policy rules and a blocklist of any size."""

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.llm.bloom import BlockedBloomFilter, BloomSize
from pricetide.llm.columns import ascii_lower, text_column
from pricetide.operators.joins import salted_join
from pricetide.workspace import materialize_as_table

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_URL_PARTS = r"^(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?([^/?#]*)([^?#]*)\??([^#]*)"
_TRACKING_PARAMETER = r"(?i)^(?:utm_\w*|gclid|fbclid|msclkid|mc_[ce]id|ref)(?:=|$)"


class UrlRule(NamedTuple):
    """An allow or block rule for a `path` prefix on a host and all its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def _percent_decode(text: Column) -> Column:
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)


def _normalize_path(path: Column) -> Column:
    """Percent-decode the path, drop empty and `.` segments, and resolve `..` segments."""
    segments = F.filter(
        F.split(_percent_decode(path), "/"), lambda segment: ~segment.isin("", ".")
    )

    def resolve_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0)))
        return F.when(segment == "..", parent).otherwise(F.array_append(acc, segment))

    resolved = F.aggregate(segments, F.array().cast("array<string>"), resolve_segment)
    return F.array_join(
        F.when(F.array_contains(segments, ".."), resolved).otherwise(segments), "/"
    )


def canonical_url(url: Column) -> Column:
    """Canonicalize a URL to `host/path?query`, or return null if it has no host.

    Strips the scheme, user info, default ports, `www.`, fragment, tracking parameters and trailing
    slash. Lowercases the host, resolves percent escapes and dot segments, and sorts the parameters.
    """
    cleaned = F.trim(F.translate(url, "\t\r\n", ""))
    authority, path, query = (
        F.regexp_extract(cleaned, _URL_PARTS, group) for group in (1, 2, 3)
    )
    host_port = ascii_lower(F.substring_index(authority, "@", -1))
    host = F.regexp_replace(host_port, r"^www\.|\.?(?::(?:80|443)?)?$", "")
    params = F.filter(
        F.split(query, "&"), lambda param: ~param.rlike(f"^$|{_TRACKING_PARAMETER}")
    )
    normalized_query = F.array_join(
        F.sort_array(F.transform(params, _percent_decode)), "&"
    )
    normalized_url = F.concat(
        host, F.lit("/"), _normalize_path(path), F.lit("?"), normalized_query
    )
    return F.when(host != "", F.regexp_replace(normalized_url, r"\?\z", ""))


def _match_longest_rule(rules: Sequence[UrlRule], attribute: str) -> Column:
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK)
    )
    host, path = F.col("host"), F.col("path")
    cases = (
        F.when(rule.fits(host, path), getattr(rule, attribute)) for rule in sorted_rules
    )
    return F.coalesce(*cases, F.lit(None).cast("string"))


def _flag_blocklisted(
    pages: DataFrame, blocklist: DataFrame, bloom_size: BloomSize
) -> DataFrame:
    """Flag blocklisted pages, using a Bloom filter to shuffle only candidate matches."""
    key = "canonical_url"
    entries = blocklist.select(canonical_url(text_column("url")).alias(key)).distinct()
    entries = materialize_as_table(entries, "blocklist").dropna()
    bloom = BlockedBloomFilter.of(entries, key, bloom_size)
    is_candidate = F.col(key).isNotNull() & bloom.might_contain(F.col(key))
    lookup = entries.withColumn("listed", F.lit(True))
    joined = salted_join(
        pages.where(is_candidate), lookup, [key], "left", strategy="shuffle_hash"
    )
    all_pages = joined.unionByName(pages.where(~is_candidate), allowMissingColumns=True)
    return all_pages.withColumn("listed", F.col("listed").isNotNull())


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule] = (),
    bloom_size: BloomSize = BloomSize(),
) -> DataFrame:
    """Classify each page by `url`. The blocklist has one `url` per row, canonical or not.

    Adds the following columns, overwriting any with the same name:

    - `host` (after the first `://`, ASCII-lowercased) and `path`: both empty if there is no `://`
    - `canonical_url`, and `listed`: whether it has an exact match in the canonicalized blocklist
    - `rule`: the host and path of the longest matching rule, or null; block rules win ties
    - `verdict`: that rule's verdict, falling back to `block` if listed and `allow` otherwise

    Null or empty URLs are allowed in `pages` and ignored in `blocklist`. Duplicate pages are
    preserved and the blocklist is deduplicated. The Bloom filter size affects only shuffle volume.
    """
    url = text_column("url")
    parsed = pages.drop("listed").withColumns(
        {
            "host": ascii_lower(F.regexp_extract(url, _HOST_AND_PATH, 1)),
            "path": F.regexp_extract(url, _HOST_AND_PATH, 2),
            "canonical_url": canonical_url(url),
        }
    )
    blocklist_verdict = F.when(F.col("listed"), BLOCK).otherwise(ALLOW)
    return _flag_blocklisted(parsed, blocklist, bloom_size).withColumns(
        {
            "rule": _match_longest_rule(rules, "name"),
            "verdict": F.coalesce(
                _match_longest_rule(rules, "verdict"), blocklist_verdict
            ),
        }
    )
