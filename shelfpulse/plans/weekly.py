"""Jobs that keep state from week to week, and jobs that look after the services' replies.

Each takes ``(spark, base_dir)`` and an optional output folder, where it keeps
what later runs read.  Without one it starts afresh in a new folder under the
shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpulse import config, schemas
from shelfpulse.functions import text
from shelfpulse.operators import catalog as cat
from shelfpulse.operators import crawl, matching, ranking
from shelfpulse.operators import requests as req
from shelfpulse.plans import common
from shelfpulse.session import cut_lineage, new_work_dir, spread
from shelfpulse.sources import files, replies

log = logging.getLogger(__name__)


def run_day(run_id: str) -> dt.datetime:
    """Midnight UTC of the day a run id starts with."""
    return dt.datetime.strptime(run_id[:8], "%Y%m%d").replace(tzinfo=dt.timezone.utc)


def fetched_before(count_replies: DataFrame, end: dt.datetime) -> DataFrame:
    return count_replies.where(F.col("fetched_at") < F.lit(end).cast("timestamp"))


def weekly_run(metadata: DataFrame, count_replies: DataFrame, curated: DataFrame, out: str, run_id: str) -> None:
    """One week: add its metadata, publish the catalog, store totals, publish the ranking.

    Every step reads what the one before has stored under ``out``, and replaces
    only what belongs to this run.  Metadata newer than the run is not used,
    so a run carried out again gives the same rows, whatever came after it.
    """
    spark, as_of = metadata.sparkSession, run_day(run_id)
    earlier = [r for r in files.stored_runs(spark, f"{out}/catalog/history", "batch") if r < run_id]
    new = metadata.where((F.col("run_id") > max(earlier, default="")) & (F.col("run_id") <= run_id))
    files.write_partitions(new.select(*cat.META_COLUMNS), f"{out}/metadata_history", "run_id")
    history = spark.read.schema(schemas.BOOK_META).parquet(f"{out}/metadata_history").where(F.col("run_id") <= run_id)
    # Catalog rows carry the run_id of their edition, so its history has another key.
    catalog = files.publish_run(cat.build_catalog(spread(history)), f"{out}/catalog", run_id, "batch")

    totals = ranking.weekly_mentions(fetched_before(count_replies, as_of + config.WEEK), as_of)
    files.write_partitions(totals.withColumn("run_id", F.lit(run_id)), f"{out}/weekly_totals", "run_id")
    stored = (spark.read.schema("request_url string, total_count bigint, run_id string")
              .parquet(f"{out}/weekly_totals").where(F.col("run_id") == run_id))
    files.publish_run(ranking.rank_top_books(stored, catalog, curated), f"{out}/top_books", run_id)


def weekly_batch_runs(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                      runs: list[str] | None = None) -> DataFrame:
    """Carry out the weekly batch for each run in turn; return the published ranking history."""
    t = common.tables(spark, base_dir)
    out = (out_dir or new_work_dir(spark, "weekly-runs")).rstrip("/")
    fresh = cut_lineage(crawl.isbn_enrich(common.new_metadata(t), common.mined_isbns(t)))
    metadata = cat.snapshot_union(t.book_meta, fresh)
    for run_id in sorted(config.WEEKLY_RUNS if runs is None else runs):
        weekly_run(metadata, t.count_replies, t.earliest_editions, out, run_id)
    schema = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in schemas.TOP_BOOKS)}, run_id string"
    return spark.read.schema(schema).parquet(f"{out}/top_books/history").select("run_id", *ranking.RANK_COLUMNS)


def count_followup_job(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                       as_of: dt.datetime = config.AS_OF) -> DataFrame:
    """Find the week's count requests that failed or were never sent, for the next count run.

    Only replies fetched in the seven days from ``as_of`` on count.
    """
    t = common.tables(spark, base_dir)
    out = (out_dir or new_work_dir(spark, "count-followup")).rstrip("/")
    week = fetched_before(t.count_replies, as_of + config.WEEK).where(F.col("fetched_at") >= F.lit(as_of).cast("timestamp"))
    checked = replies.count_reply_validation(week, ("fetched_at",))
    req.open_requests(checked, common.book_catalog(t)).write.mode("overwrite").parquet(f"{out}/open_requests")
    found = spark.read.schema("request_url string, n_attempts bigint, last_outcome string").parquet(f"{out}/open_requests")
    for row in found.groupBy("last_outcome").count().orderBy("last_outcome").collect():
        log.warning("%d count requests are open: %s", row["count"], row["last_outcome"])
    return found


def catalog_gap_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Books that posts mention but the catalog leaves out, and the step that drops them.

    The ISBNs of those with incomplete metadata are written as new metadata requests.
    """
    t = common.tables(spark, base_dir)
    out = (out_dir or new_work_dir(spark, "catalog-gaps")).rstrip("/")
    gaps = cut_lineage(req.left_out(cut_lineage(common.editions(t)), common.book_catalog(t)))
    mentions = matching.mention_match(t.posts, gaps).groupBy("query").agg(F.count("*").alias("mentions"))
    found = cut_lineage(gaps.join(mentions, "query").select("query", "dropped_by", "isbns", "mentions"))
    incomplete = found.where(F.col("dropped_by") == "complete_metadata_filter")
    isbns = cut_lineage(incomplete.select(F.explode("isbns").alias("isbn")).distinct())
    crawl.isbn_batches(isbns).write.mode("overwrite").parquet(f"{out}/isbn_batches")
    return found


def feed_reconciliation_job(spark: SparkSession, base_dir: str, as_of: dt.datetime = config.AS_OF) -> DataFrame:
    """The count service's buckets of the week next to the post feed's counts for the same spans."""
    t = common.tables(spark, base_dir)
    catalog = cut_lineage(common.book_catalog(t))
    buckets = (ranking.week_buckets(spread(t.count_replies, common.ROWS_PER_TASK), as_of)
               .withColumn("query", text.query_of_url("request_url"))
               .join(catalog.select("query"), "query", "left_semi"))
    return req.reconciled(buckets, common.all_mentions(t, catalog))


def first_publication_years(spark: SparkSession, base_dir: str) -> DataFrame:
    """The earliest publication year known for each catalog book, from all its editions."""
    t = common.tables(spark, base_dir)
    return ranking.first_publication_years(common.editions(t), common.book_catalog(t), t.earliest_editions)
