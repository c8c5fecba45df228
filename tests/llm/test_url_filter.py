import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from laudaria.llm.urls.bloom import MAX_BYTES, BlockedBloomFilter
from laudaria.llm.urls.canonical import canonicalize_url
from laudaria.llm.urls.filtering import classify_urls, create_site_rules
from tests.llm.corpus import CONFLICTING_COLUMNS, sort_rows, collect_sorted_tuples

# All URLs and credentials in this module are synthetic test data.
RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de"),
    ("allow", "example.com", "/de"),
    ("allow", "a.example.com", ""),
]
HOSTS = [
    "net",
    "example.net",
    "A.Example.NET",
    "badexample.net",
    "a.example.com",
    "x.org",
    "net:80",
    "É.net",
    "",
]
PATHS = ["", "/", "/en", "/en/1?x=/de", "/EN/", "/dex#/en/", "?/en/", "/spam"]
URLS = [
    None,
    "",
    "example.net/en/",
    "a?b://example.net/\n",
    *(f"http://{h}{p}" for h, p in product(HOSTS, PATHS)),
]


def reference_verdict(url):
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].encode().lower().decode(), match[2]) if match else ("", "")
    matching_rules = [
        (len(site + prefix), verdict, site + prefix)
        for verdict, site, prefix in RULES
        if f".{host}".endswith(f".{site}") and path.startswith(prefix)
    ]
    _, verdict, rule = max(
        matching_rules,
        default=(0, "block" if (host, path) == ("x.org", "/spam") else "allow", None),
    )
    return host, path, rule, verdict


def make_pages_df(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string").withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit(1))
    )


@pytest.mark.parametrize("filter_bytes", [MAX_BYTES, 64])
def test_verdicts_match_reference_regardless_of_bloom_filter_saturation(
    spark, filter_bytes
):
    rows = [
        *enumerate(URLS),
        *enumerate(URLS),
        *((None, url) for url in URLS),
        (0, f"x://{'a.' * 20_000}net/"),
    ]
    blocked_urls = [
        None,
        "junk",
        "HTTPS://www.X.org/spam/#top",
        "http://example.net/en/1?x=/de",
    ]
    blocklist_df = make_pages_df(
        spark,
        list(enumerate(blocked_urls + [f"http://other.org/{n}" for n in range(2000)])),
    )
    rules = create_site_rules(
        spark,
        [
            *RULES,
            RULES[0],
            ("block", None, "/"),
            (None, "org", "/"),
            ("block", "", None),
        ],
    )
    classified_df = classify_urls(
        make_pages_df(spark, rows), rules, blocklist_df, filter_bytes
    )
    expected = sort_rows((page_id, *reference_verdict(url)) for page_id, url in rows)
    assert (
        collect_sorted_tuples(
            classified_df, "page_id", "host", "path", "rule", "verdict"
        )
        == expected
    )


def test_canonicalize_url(spark):
    expected = {
        "HTTP://user:pw@WWW.Example.com.:80/a/./b/../c//d/?utm_source=x&b=2&a=1#f": "example.com/a/c/d?a=1&b=2",
        "https://example.com": "example.com/",
        "https://example.com:8080/../%7ea%2f%c3%a9%?ref=x&": "example.com:8080/~a%2F%C3%A9%",
        "https://example.com/A#x?y=1": "example.com/A",
        "no scheme": None,
        None: None,
    }
    actual_df = make_pages_df(spark, list(enumerate(expected))).select(
        "url", canonicalize_url(F.col("url"))
    )
    assert dict(actual_df.collect()) == expected


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom = BlockedBloomFilter(spark.range(20_000), F.xxhash64("id"))
    probed_df = spark.range(120_000).select(
        "id", bloom.might_contain(F.array(F.xxhash64("id")))[0].alias("passed")
    )
    hits_by_membership = dict(
        probed_df.groupBy(F.col("id") < 20_000).agg(F.count_if("passed")).collect()
    )
    assert hits_by_membership[True] == 20_000 and hits_by_membership[False] < 300


def test_empty_tables(spark):
    empty_df = make_pages_df(spark, [])
    assert (
        classify_urls(empty_df, create_site_rules(spark, RULES), empty_df).collect()
        == []
    )
    classified_df = classify_urls(
        make_pages_df(spark, [(1, "http://a.net/")]),
        create_site_rules(spark, []),
        empty_df,
    )
    assert collect_sorted_tuples(classified_df, "rule", "listed", "verdict") == [
        (None, False, "allow")
    ]
