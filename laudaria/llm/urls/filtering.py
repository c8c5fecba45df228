"""Classify URLs against site-level rules and a page-level blocklist of any size.

Each URL is expanded into a few lookup keys. A Bloom filter built from the lookup table rules out
most URLs without a shuffle. Only the remaining candidates are hash-joined with the lookup table,
which removes the false positives.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laudaria.functions.nested import nested_literal, make_struct
from laudaria.llm.support.rows import save
from laudaria.llm.support.text import ascii_lower
from laudaria.llm.urls.bloom import MAX_BYTES, BlockedBloomFilter
from laudaria.llm.urls.canonical import canonicalize_url, extract_host, extract_path
from laudaria.plans.evaluation import collect_bounded, compute_once
from laudaria.plans.skew import look_up

ALLOW, BLOCK = "allow", "block"

_MAX_RULE_SHAPES = 10_000


def create_site_rules(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from (verdict, host, path) tuples."""
    return spark.createDataFrame(
        list(rules), "verdict string, host string, path string"
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocklist: DataFrame,
    max_filter_bytes: int = MAX_BYTES,
) -> DataFrame:
    """Classify each (page_id, url) row using `rules` (verdict, host, path) and `blocklist` (url).

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. The longest
    match wins; ties go to block over allow, then to the rule that sorts last. If no rule matches, a
    URL is blocked when its canonical form matches a blocklist entry's, and allowed otherwise.

    Returns page_id, url, `host`, `path`, `canonical_url`, `rule` (host and path, or null), `listed` and
    `verdict`. A null URL, or one without `://`, has an empty host and path and is allowed. Entries
    with no host or an unknown verdict are ignored. Duplicate rows are preserved.
    Extra columns are ignored regardless of their names, and empty input returns no rows.
    """
    lookup_df = save(_build_lookup_table(rules, blocklist), "url-list")
    bloom = BlockedBloomFilter(
        lookup_df, F.xxhash64("is_rule", "key"), max_filter_bytes
    )
    url = F.col("url")
    url_parts = {
        "host": extract_host(url),
        "path": extract_path(url),
        "canonical_url": canonicalize_url(url),
    }
    keyed = compute_once(
        compute_once(pages.select("page_id", url), url_parts),
        {"keys": _build_lookup_keys(lookup_df)},
    )
    bloom_hits = bloom.might_contain(
        F.transform("keys", lambda key: F.xxhash64(key["is_rule"], key["key"]))
    )
    probed = compute_once(keyed, {"passed": bloom_hits})

    page_cols = ["page_id", "url", *url_parts]
    is_candidate = F.array_contains("passed", True)
    candidates = probed.filter(is_candidate).select(
        *page_cols, F.filter("keys", lambda _, i: F.col("passed")[i]).alias("keys")
    )
    non_candidates = probed.filter(~is_candidate).select(
        *page_cols, F.lit(False).alias("listed")
    )
    classified = _verify_candidates(candidates, lookup_df).unionByName(
        non_candidates, allowMissingColumns=True
    )
    verdict = F.coalesce(
        "best.verdict", F.when(F.col("listed"), BLOCK).otherwise(ALLOW)
    )
    return classified.select(
        *page_cols, F.col("best.key").alias("rule"), "listed", verdict.alias("verdict")
    )


def _build_lookup_table(rules: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Return one row per (is_rule, key) with its verdict and, for rules, its shape (host labels, path length)."""
    host = ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    shape = make_struct(
        {"labels": F.size(F.split(host, r"\.")), "length": F.length(path)}
    )
    rule_entries = rules.filter(
        (host != "") & F.col("verdict").isin(ALLOW, BLOCK)
    ).select(
        F.lit(True).alias("is_rule"),
        F.concat(host, path).alias("key"),
        "verdict",
        shape.alias("shape"),
    )
    blocklist_entries = blocklist.filter(extract_host(F.col("url")) != "").select(
        F.lit(False), canonicalize_url(F.col("url")), F.lit(BLOCK), F.lit(None)
    )
    grouped = rule_entries.union(blocklist_entries).groupBy("is_rule", "key")
    return grouped.agg(F.max("verdict").alias("verdict"), F.max("shape").alias("shape"))


def _build_lookup_keys(lookup_df: DataFrame) -> Column:
    """Build a URL's lookup keys: its canonical form, plus its host suffix and path prefix per rule shape."""
    shapes_df = lookup_df.filter("is_rule").select("shape.*").distinct()
    shape_rows = [
        row.asDict()
        for row in sorted(
            collect_bounded(shapes_df, _MAX_RULE_SHAPES, "The list of rule shapes")
        )
    ]
    shapes = nested_literal(shape_rows, "array<struct<labels: int, length: int>>")

    def build_rule_key(shape: Column) -> Column:
        host_suffix = F.call_function(
            "substring_index", F.col("host"), F.lit("."), -shape["labels"]
        )
        return make_struct(
            {
                "is_rule": F.lit(True),
                "key": F.concat(host_suffix, F.left("path", shape["length"])),
            }
        )

    applicable_shapes = F.filter(
        shapes, lambda shape: shape["length"] <= F.length("path")
    )
    page_key = make_struct({"is_rule": F.lit(False), "key": F.col("canonical_url")})
    return F.concat(F.array(page_key), F.transform(applicable_shapes, build_rule_key))


def _verify_candidates(candidates: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Join candidate `keys` to the lookup table, replacing them with the `best` rule and a `listed` flag.

    Adaptive query execution handles the join skew when one rule matches much of the input. Duplicate
    rows are grouped only within their input partition, then expanded back to their original count.
    """
    page_cols = candidates.drop("keys").columns
    exploded = candidates.select(
        *page_cols, F.spark_partition_id().alias("origin"), F.posexplode("keys")
    )
    joined = look_up(
        exploded.select("*", "col.*").drop("col"),
        lookup_df.hint("shuffle_hash"),
        ["is_rule", "key"],
    )
    is_match = F.col("verdict").isNotNull()
    rule_priority = make_struct(
        {"length": F.length("key"), "verdict": F.col("verdict"), "key": F.col("key")}
    )
    aggregated = joined.groupBy(*page_cols, "origin").agg(
        F.max(F.when(is_match & F.col("is_rule"), rule_priority)).alias("best"),
        F.bool_or(is_match & ~F.col("is_rule")).alias("listed"),
        F.count_if(F.col("pos") == 0).cast("int").alias("copies"),
    )
    return aggregated.select(
        *page_cols,
        "best",
        F.explode(F.array_repeat("listed", "copies")).alias("listed"),
    )
