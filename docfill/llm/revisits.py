"""Resolving "not modified" answers in a web archive.

A crawler that revisits a page may get the answer 304, without a body. What the
page held then is the latest earlier full response for the same canonical URL.
That is an as-of join. It first runs on small rows without bodies, in slices of
each URL's history, so that one URL with very many captures is spread over
tasks; the response found is fetched in an ordinary join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docfill.session import materialize

#: Headers that a 304 answer may update in the stored response.
PERMITTED = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")


def canonical_url(url: Column) -> Column:
    """The URL without scheme, user, ``www.``, default port, fragment and
    tracking parameters; host in lower case, parameters sorted."""
    rest = F.regexp_replace(F.regexp_replace(F.trim(url), "#.*$", ""), r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(rest, r"^(?:[^/?@]*@)?([^/?]*)", 1)), r"^www\d*\.|:(80|443)$", "")
    path = F.regexp_extract(rest, r"^[^/?]*([^?]*)", 1)
    query = F.array_sort(F.filter(F.split(F.regexp_extract(rest, r"\?(.*)$", 1), "&"),
                                  lambda p: (p != "") & ~p.rlike(r"(?i)^(utm_\w+|gclid|fbclid)=")))
    return F.concat(host, F.when(path == "", "/").otherwise(path),
                    F.when(F.size(query) > 0, F.concat(F.lit("?"), F.array_join(query, "&"))).otherwise(""))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Give each revisit the response that it stands for.

    ``records`` has ``record_id`` (unique), ``url``, ``captured`` (timestamp),
    ``status``, ``headers`` (map with lower-case names) and ``body``. A row per
    record with status 304 returns: ``record_id``, ``url``, ``captured``,
    ``response_id``, ``outcome``, ``headers`` and ``body``. Outcomes:

    * ``resolved``: body and headers are those of the latest earlier record
      with status 200, with the permitted headers of the 304 answer put in;
    * ``changed``: that response has another ``etag`` or, if one of them lacks
      it, another ``last-modified``, so it is named but not used;
    * ``missing``: there is none, or the record has no URL or time.

    Of records captured at once, the one with the lower ``record_id`` is earlier.
    """
    key = canonical_url(F.col("url"))
    full = F.col("status") == 200
    events = (records.where(F.col("status").isin(200, 304) & F.col("url").isNotNull() & F.col("captured").isNotNull())
              .select(key.alias("page"), "captured", "record_id", full.alias("full"), F.struct(
                  F.col("record_id").alias("response_id"), _tag(F.col("headers")).alias("tag"),
                  F.col("headers")["last-modified"].alias("modified")).alias("validators")))
    parts = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sliced = materialize(events.repartitionByRange(parts, "page", "captured", "record_id")
                         .withColumn("slice", F.spark_partition_id()))
    response = F.when(F.col("full"), F.col("validators"))
    before = Window.partitionBy("page", "slice").orderBy("captured", "record_id").rowsBetween(
        Window.unboundedPreceding, -1)
    # the last response of each slice is carried on to the later slices of its URL
    carried = (sliced.groupBy("page", "slice").agg(
        F.max_by(response, F.when(F.col("full"), F.struct("captured", "record_id"))).alias("last"))
        .withColumn("carried", F.last("last", ignorenulls=True).over(
            Window.partitionBy("page").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)))
        .select("page", "slice", "carried"))
    found = (sliced.withColumn("found", F.last(response, ignorenulls=True).over(before)).where("not full")
             .join(carried, ["page", "slice"])
             .withColumn("found", F.coalesce("found", "carried")))
    own, its = F.col("validators"), F.col("found")
    same = F.coalesce(own["tag"] == its["tag"], own["modified"] == its["modified"], F.lit(True))
    links = found.select(F.col("record_id").alias("revisit_id"), its["response_id"].alias("response_id"),
                         same.alias("same"))
    revisits = records.where("status = 304").select("record_id", "url", "captured", F.col("headers").alias("sent"))
    stored = records.where("status = 200").select(
        F.col("record_id").alias("stored_id"), F.col("headers").alias("stored"), "body")
    joined = (revisits.join(links, F.col("record_id") == F.col("revisit_id"), "left")
              .join(stored, F.col("same") & (F.col("response_id") == F.col("stored_id")), "left"))
    return joined.select(
        "record_id", "url", "captured", "response_id",
        F.when(F.col("response_id").isNull(), "missing").when(F.col("same"), "resolved").otherwise("changed").alias("outcome"),
        F.when(F.col("stored_id").isNotNull(), _merged(F.col("stored"), F.col("sent"))).alias("headers"), "body")


def _tag(headers: Column) -> Column:
    """The entity tag, for weak comparison."""
    return F.regexp_replace(headers["etag"], "^W/", "")


def _merged(stored: Column, sent: Column) -> Column:
    none = F.expr("cast(map() as map<string,string>)")
    update = F.map_filter(F.coalesce(sent, none), lambda k, v: k.isin(*PERMITTED) & v.isNotNull())
    return F.map_concat(F.map_filter(F.coalesce(stored, none), lambda k, v: ~F.map_contains_key(update, k)), update)
