"""Crawl archives: records that only say "not modified", completed from the latest earlier full response.

A revisit record (HTTP 304) has no body. Its body is that of the latest full
response captured earlier under the same canonical URL, if the validators agree; its
headers are the stored ones, updated by those that the revisit may change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers of a 304 response that describe its own transfer and don't replace stored ones.
OWN_HEADERS = ["connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive", "proxy-authenticate",
               "proxy-authorization", "te", "trailer", "transfer-encoding", "upgrade"]


def canonical_url(url: Column) -> Column:
    """Scheme and host in lower case, without its scheme's default port, fragment, ``utm_`` parameters or a trailing slash."""
    start = F.lower(F.regexp_extract(url, r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)", 1))
    start = F.regexp_replace(start, r"^(http://.*):80$|^(https://.*):443$", "$1$2")
    rest = F.regexp_replace(F.regexp_replace(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*", ""), r"#.*$", "")
    rest = F.regexp_replace(F.regexp_replace(rest, r"(?<=[?&])utm_[^&]*(?:&|$)", ""), r"[?&]$", "")
    return F.concat(start, F.regexp_replace(rest, r"/$", ""))


def _lowered(headers: Column) -> Column:
    entries = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    # Of headers that differ only in case, the last counts.
    return F.aggregate(entries, F.create_map().cast("map<string,string>"), lambda found, e: F.map_concat(
        F.map_filter(found, lambda k, _: k != e["key"]), F.map_from_arrays(F.array(e["key"]), F.array(e["value"]))))


def resolve_revisits(records: DataFrame, bucket: str = "day") -> DataFrame:
    """One row per revisit record: ``record_id``, ``response_id``, ``outcome`` and merged ``headers``.

    ``records`` has ``record_id``, ``url``, ``captured_at``, ``status`` (304 marks a revisit, 200 a full response,
    others are ignored) and ``headers`` (names in any case). Outcomes:

    - ``resolved``: ETag, or without one Last-Modified, agrees (weak ETags compare by their value)
    - ``changed``: it differs; the body is not the revisit's, so ``response_id`` and ``headers`` are null
    - ``unvalidated``: one of both records has no validator; the response is given all the same
    - ``missing``: no earlier response, or a null URL or time

    Of responses captured at the same moment the one with the largest id counts. A response at
    the revisit's own moment is not earlier. One URL may hold a large share of all records: they are split by
    ``bucket`` of time, and only each bucket's last response is handed on to later ones.
    """
    known = records.select(
        "record_id", canonical_url(F.col("url")).alias("url"), "captured_at", F.date_trunc(bucket, "captured_at").alias("bucket"),
        (F.col("status") == 304).alias("revisit"), F.coalesce(_lowered(F.col("headers")), F.create_map().cast("map<string,string>")).alias("headers")
    ).where(F.col("status").isin(200, 304))
    usable = known.where(F.col("url").isNotNull() & F.col("captured_at").isNotNull())
    response = F.when(~F.col("revisit"), F.struct("record_id", "headers"))
    inside = Window.partitionBy("url", "bucket").orderBy("captured_at", F.desc("revisit"), "record_id").rowsBetween(Window.unboundedPreceding, -1)
    near = usable.withColumn("near", F.last(response, ignorenulls=True).over(inside)).where("revisit")

    latest = usable.where(~F.col("revisit")).groupBy("url", "bucket").agg(
        F.max_by(F.struct("record_id", "headers"), F.struct("captured_at", "record_id")).alias("response"))
    buckets = latest.unionByName(usable.where("revisit").select("url", "bucket").distinct(), allowMissingColumns=True)
    buckets = buckets.groupBy("url", "bucket").agg(F.first("response", ignorenulls=True).alias("response"))
    before = Window.partitionBy("url").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    earlier = buckets.select("url", "bucket", F.last("response", ignorenulls=True).over(before).alias("far"))

    found = near.join(earlier, ["url", "bucket"], "left").withColumn("full", F.coalesce("near", "far"))
    tag = lambda headers: F.regexp_replace(F.try_element_at(headers, F.lit("etag")), r"^W/", "")
    date = lambda headers: F.try_element_at(headers, F.lit("last-modified"))
    ours, theirs = F.col("headers"), F.col("full.headers")
    agrees = F.coalesce(tag(ours) == tag(theirs), date(ours) == date(theirs))
    outcome = (F.when(F.col("full").isNull(), "missing").when(agrees.isNull(), "unvalidated").when(agrees, "resolved").otherwise("changed"))
    changes = F.map_filter(ours, lambda name, _: ~name.isin(OWN_HEADERS))
    merged = F.map_concat(F.map_filter(theirs, lambda name, _: ~F.array_contains(F.map_keys(changes), name)), changes)
    given = F.col("outcome").isin("resolved", "unvalidated")
    done = found.withColumn("outcome", outcome).select(
        "record_id", F.when(given, F.col("full.record_id")).alias("response_id"), "outcome", F.when(given, merged).alias("headers"))
    lost = known.where(F.col("revisit") & (F.col("url").isNull() | F.col("captured_at").isNull())).select("record_id", F.lit("missing").alias("outcome"))
    return done.unionByName(lost, allowMissingColumns=True)
