"""Not-modified revisits in web captures, resolved to the full response that they stand for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers that describe the stored body; a not-modified reply does not change them.
BODY_HEADERS = ["content-encoding", "content-length", "content-range", "content-type", "transfer-encoding"]


def canonical_url(url: Column) -> Column:
    """One name for a page: no scheme, fragment or default port, the host in lower case, and a path of / if there is none."""
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), "#.*$", ""), "^(?i:https?)://", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, "^[^/?]*", 0)), ":(80|443)$", "")
    path = F.regexp_replace(bare, "^[^/?]*", "")
    return F.concat(host, F.when(path.startswith("/"), path).otherwise(F.concat(F.lit("/"), path)))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Each revisit with the latest strictly earlier full response of its canonical URL.

    captures: record_id (unique), url, captured_at, revisit (boolean), headers (map, names in lower case), body.
    Returns record_id, response_id, state, headers and body.  state is resolved; changed, if the entity tags differ or,
    without both tags, the modification dates do; or missing, if there is no earlier response.  Only resolved revisits have
    a body.  Tags compare weakly: W/"a" is "a".  Of responses at one time the greatest record_id counts.  A null url or time finds no response.

    Windows span one URL and day, and days are joined by their last response, so a busy URL is split over tasks.
    """
    at = F.unix_micros(F.col("captured_at").cast("timestamp"))
    keys = captures.select("record_id", "revisit", canonical_url(F.col("url")).alias("page"), at.alias("at")).filter("page is not null and at is not null")
    keys = keys.withColumn("day", F.floor(F.col("at") / 86_400_000_000)).withColumn("response", F.when(~F.col("revisit"), F.struct("at", "record_id")))
    same_day = Window.partitionBy("page", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    days_before = Window.partitionBy("page").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = keys.groupBy("page", "day").agg(F.max("response").alias("last")).withColumn("carried", F.max("last").over(days_before)).drop("last")
    found = (keys.withColumn("today", F.max("response").over(same_day)).filter("revisit").join(days, ["page", "day"])
             .select("record_id", F.coalesce("today", "carried")["record_id"].alias("response_id")))

    stored = captures.select(F.col("record_id").alias("response_id"), F.col("headers").alias("stored"), F.col("body"))
    both = captures.filter("revisit").select("record_id", "headers").join(found, "record_id", "left").join(stored, "response_id", "left")
    tag, stored_tag, date, stored_date = (F.try_element_at(m, F.lit(h)) for h in ("etag", "last-modified") for m in ("headers", "stored"))
    tag, stored_tag = (F.regexp_replace(t, "^W/", "") for t in (tag, stored_tag))
    same = F.coalesce(tag == stored_tag, date == stored_date, F.lit(True))
    state = F.when(F.col("response_id").isNull(), "missing").when(same, "resolved").otherwise("changed")
    sent = F.map_filter(F.coalesce("headers", F.create_map().cast("map<string,string>")), lambda name, _: ~name.isin(BODY_HEADERS))
    kept = F.map_filter(F.coalesce("stored", F.create_map().cast("map<string,string>")), lambda name, _: ~F.map_contains_key(sent, name))
    return both.withColumn("state", state).select(
        "record_id", "response_id", "state", F.when(F.col("state") == "resolved", F.map_concat(kept, sent)).otherwise(F.col("headers")).alias("headers"),
        F.when(F.col("state") == "resolved", F.col("body")).alias("body"))
