"""What the count and metadata services still owe: open requests, gaps and differences."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfpulse import config
from shelfpulse.functions import text
from shelfpulse.operators import catalog as cat
from shelfpulse.operators import packing, skew
from shelfpulse.session import cut_lineage


def open_requests(checked: DataFrame, catalog: DataFrame, prefix: str = config.COUNT_PREFIX) -> DataFrame:
    """Count requests without a usable reply, and catalog books that no request asked for.

    ``checked`` are validated replies with ``fetched_at``.  A request counts
    as failed only if it asks for a catalog book, alone or with others.
    """
    sent = cut_lineage(checked.groupBy("request_url").agg(
        F.count("*").alias("n_attempts"), F.bool_or(F.col("outcome") == "ok").alias("answered"),
        F.max(F.struct("fetched_at", "reply_id", "outcome"))["outcome"].alias("last_outcome")))
    wanted = catalog.select(text.request_url("query", prefix).alias("request_url"))
    asked = cut_lineage(packing.query_unpack(sent).join(wanted, "request_url", "left_semi"))
    failed = (sent.where(~F.col("answered"))
              .join(asked.select(F.col("pack_url").alias("request_url")), "request_url", "left_semi")
              .select("request_url", "n_attempts", "last_outcome"))
    missing = wanted.join(asked, "request_url", "left_anti").select(
        "request_url", F.lit(0).cast("bigint").alias("n_attempts"), F.lit("not_sent").alias("last_outcome"))
    return failed.unionByName(missing)


def left_out(editions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Queries of ``editions`` that no catalog row has, with their ISBNs and the step that drops them.

    ``editions`` are normalized metadata rows with their canonical query.  The
    steps that look at the query alone drop all its editions; the others are
    to blame only if no edition passes.
    """
    keys = editions.select("query").distinct()
    enough = cat.min_distinct_tokens(keys)
    kept = enough.select("query", F.lit(True).alias("_enough")).join(
        cat.doubled_phrase_filter(enough).select("query", F.lit(True).alias("_single")), "query", "left")
    complete = cat.complete_metadata_filter(editions).select("query").distinct().withColumn("_complete", F.lit(True))
    dropped_by = (F.when(F.col("_complete").isNull(), "complete_metadata_filter")
                  .when(F.col("_enough").isNull(), "min_distinct_tokens")
                  .when(F.col("_single").isNull(), "doubled_phrase_filter")
                  .otherwise("author_only_filter"))
    return (editions.groupBy("query").agg(F.array_sort(F.collect_set("isbn")).alias("isbns"))
            .join(catalog.select("query"), "query", "left_anti")
            .join(complete, "query", "left").join(kept, "query", "left")
            .select("query", dropped_by.alias("dropped_by"), "isbns"))


def reconciled(buckets: DataFrame, mentions: DataFrame) -> DataFrame:
    """The service's count of each (query, start_date, end_date) next to that of the post feed.

    A mention falls into every bucket of its book that spans its time.  The
    buckets of a book travel as one array, so the mentions of a popular book
    can be spread over many tasks.
    """
    service = cut_lineage(buckets.where("end_date IS NOT NULL").groupBy("query", "start_date", "end_date").agg(
        F.sum(F.coalesce("tweet_count", F.lit(0))).alias("service_count")))
    spans = service.groupBy("query").agg(F.collect_list(F.struct("start_date", "end_date")).alias("spans"))
    pairs = cut_lineage(mentions.select("query", "post_id", "created_at"))
    hit = F.filter("spans", lambda s: (s["start_date"] <= F.col("created_at")) & (F.col("created_at") < s["end_date"]))
    feed = (skew.split_join(pairs, spans, "query", "inner").select("query", F.inline(hit))
            .groupBy("query", "start_date", "end_date").agg(F.count("*").alias("feed_count")))
    found = service.join(feed, ["query", "start_date", "end_date"], "left").withColumn(
        "feed_count", F.coalesce("feed_count", F.lit(0)).cast("bigint"))
    return found.select("query", "start_date", "end_date", "service_count", "feed_count",
                        (F.col("feed_count") - F.col("service_count")).alias("difference"))
