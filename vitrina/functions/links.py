"""Links: canonical form, product key and resolution of relative references.

The canonical form follows the generic URI syntax: scheme, authority, path and query are
cut with one regular expression; the fragment and ';' parameters of the last path segment
never survive. Resolution of relative references follows RFC 3986 section 5.2.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Generic URI split: 1 scheme, 2 authority, 3 path, 4 query (fragment discarded).
URI_PATTERN = r"^(?:([A-Za-z][A-Za-z0-9+.\-]*):)?(?://([^/?#]*))?([^?#]*)(?:\?([^#]*))?"
# A numeric product id in the link path; the first occurrence wins.
PRODUCT_ID_PATTERN = r"/product/([0-9]+)/"
SCHEME_PATTERN = r"^[A-Za-z][A-Za-z0-9+.\-]*:"


def canonical_link(c: Column) -> Column:
    """scheme://authority+path[?query]; ';…' of the last segment and '#…' dropped."""
    scheme = F.regexp_extract(c, URI_PATTERN, 1)
    authority = F.regexp_extract(c, URI_PATTERN, 2)
    path = F.regexp_replace(F.regexp_extract(c, URI_PATTERN, 3), ";[^/]*$", "")
    query = F.regexp_extract(c, URI_PATTERN, 4)
    out = F.concat(
        scheme, F.lit("://"), authority, path,
        F.when(query != "", F.concat(F.lit("?"), query)).otherwise(F.lit("")),
    )
    return F.when(c.isNotNull(), out)


def link_id(c: Column, pattern: str = PRODUCT_ID_PATTERN) -> Column:
    """Digits of the first '/product/<digits>/' in the raw link, or null."""
    return F.nullif(F.regexp_extract(c, pattern, 1), F.lit(""))


def product_key(link: Column, canonical: Column | None = None) -> Column:
    """Numeric id of the link when it has one, else its canonical form."""
    return F.coalesce(link_id(link), canonical if canonical is not None else canonical_link(link))


def key_source(link: Column) -> Column:
    return F.when(link.isNull(), F.lit(None)).when(
        link_id(link).isNotNull(), F.lit("path_id")
    ).otherwise(F.lit("canonical"))


def _without_fragment(c: Column) -> Column:
    return F.regexp_replace(c, "#.*$", "")


def _remove_dot_segments(path: Column) -> Column:
    """RFC 3986 remove_dot_segments over a path column, as one higher-order expression."""
    segs = F.split(path, "/", -1)
    n = F.size(segs)
    idx = F.sequence(F.lit(1), n)
    pairs = F.arrays_zip(segs.alias("s"), idx.alias("i"))

    def step(acc, x):
        s = x["s"]
        last = x["i"] == n
        popped = F.when(F.size(acc) > 1, F.slice(acc, 1, F.size(acc) - 1)).otherwise(acc)
        return (
            F.when(s == ".", F.when(last, F.array_append(acc, F.lit(""))).otherwise(acc))
            .when(s == "..", F.when(last, F.array_append(popped, F.lit(""))).otherwise(popped))
            .otherwise(F.array_append(acc, s))
        )

    first = F.element_at(segs, 1)
    start = F.array(first)
    rest = F.filter(pairs, lambda x: x["i"] > 1)
    joined = F.array_join(F.aggregate(rest, start, step), "/")
    return F.when(path == "", path).otherwise(joined)


def resolve_link(href: Column, base: Column) -> Column:
    """Resolve ``href`` against the page address ``base`` (RFC 3986 reference resolution)."""
    b_scheme = F.regexp_extract(base, URI_PATTERN, 1)
    b_auth = F.regexp_extract(base, URI_PATTERN, 2)
    b_path = F.regexp_extract(base, URI_PATTERN, 3)
    b_query_part = F.regexp_extract(base, r"^[^?#]*(\?[^#]*)?", 1)
    origin = F.concat(b_scheme, F.lit("://"), b_auth)

    r_path = F.regexp_extract(href, r"^([^?#]*)", 1)
    r_tail = F.regexp_extract(href, r"^[^?#]*(.*)$", 1)
    merged_dir = F.when((b_auth != "") & (b_path == ""), F.lit("/")).otherwise(
        F.regexp_extract(b_path, r"^(.*/)?[^/]*$", 1)
    )
    relative = F.concat(origin, _remove_dot_segments(F.concat(merged_dir, r_path)), r_tail)
    return (
        F.when(href.isNull(), F.lit(None))
        .when(href == "", _without_fragment(base))
        .when(href.rlike(SCHEME_PATTERN), href)
        .when(href.startswith("//"), F.concat(b_scheme, F.lit(":"), href))
        .when(href.startswith("/"), F.concat(origin, _remove_dot_segments(r_path), r_tail))
        .when(href.startswith("?"), F.concat(origin, b_path, href))
        .when(href.startswith("#"), F.concat(origin, b_path, b_query_part, href))
        .otherwise(relative)
    )
