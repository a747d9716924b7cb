"""Resolution of web archive revisits: captures that only say "not modified".

A revisit stands for the latest earlier full response of the same page. Both are
matched by canonical URL in an as-of join, the validators (entity tag, or date of
last change) are checked, and the headers that a "not modified" answer may renew
replace those of the full response.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Headers that a "not modified" answer renews; all others describe the stored body.
RENEWED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")
# Query parameters that only track visitors.
TRACKING = r"(?:utm_[a-z]+|ref|fbclid|gclid|sessionid)"
SPAN_SECONDS = 86_400


def canonical_url(url: Column) -> Column:
    """One spelling for addresses that lead to the same page.

    Drops scheme, ``www.``, default port, fragment, tracking parameters and closing
    slashes; lower-cases the host and sorts the remaining parameters.
    """
    bare = F.regexp_replace(F.trim(url), r"#.*$", "")
    bare = F.regexp_replace(bare, r"^(?i)https?://(?:www\d*\.)?", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^[^/?]*", 0)), r":(?:80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*([^?]*)", 1), r"/+$", "")
    query = F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&")
    kept = F.array_sort(F.filter(query, lambda p: (p != "") & ~p.rlike(rf"^(?i){TRACKING}(?:=|$)")))
    return F.concat(host, path, F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise(""))


def _lowered(headers: Column) -> Column:
    """Header names in lower case; of names that then repeat, the last one counts."""
    pairs = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    last = F.filter(pairs, lambda e, i: ~F.exists(F.slice(pairs, i + 2, F.size(pairs)), lambda later: later["key"] == e["key"]))
    return F.map_from_entries(last)


def _tag(headers: Column) -> Column:
    return F.regexp_replace(headers["etag"], r"^\s*W/", "")


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Every revisit with the full response it stands for.

    ``captures`` has ``record_id`` (string), ``url``, ``captured_at`` (timestamp),
    ``kind`` (``response`` or ``revisit``), ``status`` (int), ``headers``
    (map of strings) and ``payload_digest``; other columns are ignored. A full
    response is a ``response`` with status 200.

    Returns one row per revisit: record_id, url_key, captured_at, outcome, refers_to,
    payload_digest, headers. ``outcome`` is ``resolved``; ``changed`` if the latest
    earlier response carries another validator; ``unchecked`` if the two have no
    validator in common, and ``missing`` without an earlier response. Only resolved
    revisits get a reference, its digest and merged headers. At the same instant a
    response comes before a revisit, and of several responses the largest record_id
    counts. Revisits without a URL or time are ``missing``.
    """
    rows = captures.select(
        canonical_url(F.col("url")).alias("url_key"),
        F.col("captured_at"),
        "record_id",
        (F.col("kind") == "revisit").alias("revisit"),
        _lowered(F.coalesce("headers", F.create_map().cast("map<string,string>"))).alias("headers"),
        "payload_digest",
        (F.col("status") == 200).alias("full"),
    ).where("revisit OR (full AND url_key IS NOT NULL AND captured_at IS NOT NULL)")
    # A revisit without URL or time is a page of its own: it finds nothing, and no task gets all of them.
    known = F.col("url_key").isNotNull() & F.col("captured_at").isNotNull()
    page = F.when(known, F.col("url_key")).otherwise(F.concat(F.lit("\0"), F.coalesce("record_id", F.lit(""))))
    span = F.when(known, F.floor(F.unix_timestamp("captured_at") / SPAN_SECONDS)).otherwise(0)
    rows = rows.withColumns({"page": page, "span": span}).drop("full")
    response = F.struct("captured_at", "record_id", "headers", "payload_digest")
    rows = rows.withColumn("response", F.when(~F.col("revisit"), response))

    # A busy page is split by day: each day starts with the last response of the days before.
    days = rows.groupBy("page", "span").agg(
        F.max_by("response", F.when(~F.col("revisit"), F.struct("captured_at", "record_id"))).alias("closing")
    )
    before = Window.partitionBy("page").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("page", "span", F.last("closing", ignorenulls=True).over(before).alias("opening"))
    within = Window.partitionBy("page", "span").orderBy("captured_at", "revisit", "record_id")
    latest = F.last("response", ignorenulls=True).over(within.rowsBetween(Window.unboundedPreceding, 0))
    joined = rows.withColumn("latest", latest).where("revisit").join(days, ["page", "span"], "left")
    joined = joined.withColumn("found", F.coalesce("latest", "opening"))

    own, old = F.col("headers"), F.col("found.headers")
    same_tag = _tag(own) == _tag(old)
    same_date = own["last-modified"] == old["last-modified"]
    outcome = (
        F.when(F.col("found").isNull(), "missing")
        .when(F.coalesce(same_tag, same_date).isNull(), "unchecked")
        .when(F.coalesce(same_tag, same_date), "resolved")
        .otherwise("changed")
    )
    renewed = F.map_filter(own, lambda name, _: name.isin(*RENEWED_HEADERS))
    stored = F.map_filter(old, lambda name, _: ~F.array_contains(F.map_keys(renewed), name))
    resolved = F.col("outcome") == "resolved"
    return joined.withColumn("outcome", outcome).select(
        "record_id",
        "url_key",
        "captured_at",
        "outcome",
        F.when(resolved, F.col("found.record_id")).alias("refers_to"),
        F.when(resolved, F.col("found.payload_digest")).alias("payload_digest"),
        F.when(resolved, F.map_concat(stored, renewed)).alias("headers"),
    )
