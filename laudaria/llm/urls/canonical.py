"""Column expressions for parsing and canonicalizing URLs."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from laudaria.llm.support.text import ascii_lower, matches

# Query parameters used only for referral and campaign tracking.
_TRACKING_PARAM_PATTERN = r"^(?i:utm_[^=]*|fbclid|gclid|msclkid|mc_cid|mc_eid|ref)(=|$)"
# Characters that are equivalent whether or not they are percent-encoded.
_UNRESERVED_CHARS = string.ascii_letters + string.digits + "-._~"


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased text from the first `://` up to `/`, `?` or `#`, or "" if absent."""
    return ascii_lower(_part(url, r"://([^/?#]*)"))


def extract_path(url: Column) -> Column:
    """Return the text after the host up to `?` or `#`, or "" if absent."""
    return _part(url, r"://[^/?#]*([^?#]*)")


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Removes the scheme, user info, default port, `www.`, fragment, tracking parameters, dot segments
    and trailing slash. Percent-encoding is normalized and query parameters are sorted.
    """
    host = F.regexp_replace(
        F.substring_index(extract_host(url), "@", -1), r"^www\.|\.?(:(80|443)?)?\z", ""
    )
    segments = F.filter(
        F.split(_normalize_percent_encoding(extract_path(url)), "/"),
        lambda seg: ~seg.isin("", "."),
    )
    resolved_segments = F.aggregate(
        segments,
        F.lit([]).cast("array<string>"),
        lambda acc, seg: F.when(seg != "..", F.array_append(acc, seg)).otherwise(
            F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0)))
        ),
    )
    query = _normalize_percent_encoding(_part(url, r"://[^?#]*\??([^#]*)"))
    params = F.array_sort(
        F.filter(
            matches(query, "[^&]+"), lambda param: ~param.rlike(_TRACKING_PARAM_PATTERN)
        )
    )
    base_url = F.concat(host, F.lit("/"), F.array_join(resolved_segments, "/"))
    return F.when(
        extract_host(url) != "",
        F.concat_ws("?", base_url, F.nullif(F.array_join(params, "&"), F.lit(""))),
    )


def _part(url: Column, pattern: str) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), pattern, 1)


def _normalize_percent_encoding(text: Column) -> Column:
    """Decode percent-encoded unreserved characters and uppercase the remaining escapes."""

    def normalize_token(token: Column) -> Column:
        decoded = F.char(F.conv(F.substring(token, 2, 2), 16, 10))
        normalized = F.when(
            F.lit(_UNRESERVED_CHARS).contains(decoded), decoded
        ).otherwise(F.upper(token))
        return F.when(
            token.startswith("%") & (F.length(token) == 3), normalized
        ).otherwise(token)

    return F.array_join(
        F.transform(matches(text, r"%\p{XDigit}{2}|%|[^%]+"), normalize_token), ""
    )
