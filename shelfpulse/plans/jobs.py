"""The scheduled jobs: weekly catalog and ranking, ingest, counts, speed layer.

Each job reads the input tables from ``base_dir``, writes what it owns under
``out_dir`` (a fresh folder under the shared checkpoint folder when not
given) and returns its main output read back.  Histories are partitioned by
``run_id`` and written with dynamic partition overwrite, so rerunning a run
replaces its part and never duplicates it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfpulse import config, schemas
from shelfpulse.functions import text
from shelfpulse.operators import catalog as cat
from shelfpulse.operators import crawl, live, matching, mentions, packing, ranking, reports
from shelfpulse.plans import common
from shelfpulse.session import cut_lineage, new_work_dir, spread
from shelfpulse.sources import files, replies

META_COLUMNS = cat.META_COLUMNS


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return (out_dir or new_work_dir(spark, name)).rstrip("/")


def job_catalog(t, crawl_id: str | None = None) -> DataFrame:
    """The catalog the weekly catalog job publishes: history plus enriched ISBNs."""
    mined = common.mined_isbns(t, crawl_id)
    fresh = crawl.isbn_enrich(common.new_metadata(t), mined)
    return cat.build_catalog(cat.snapshot_union(spread(t.book_meta), fresh))


def catalog_job(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                run_id: str = config.RUN_ID, crawl_id: str | None = None) -> DataFrame:
    """Weekly catalog job.

    Mines the ISBNs of the newest crawl (product table, gzip JSON lines),
    writes metadata request batches, appends the enriched books to the
    metadata history under ``run_id``, rebuilds and publishes the keyword
    catalog (latest and history) from all runs stored in ``out_dir``, and writes packed count requests.  With
    no ISBNs or no replies the catalog still comes from the stored history.
    """
    t = common.tables(spark, base_dir)
    out = _out(spark, out_dir, "catalog-job")
    crawl_id = crawl_id or crawl.latest_crawl_id(t.crawl_index)
    products = files.parquet_ctas(
        crawl.product_url_filter(crawl.crawl_index_scan(t.crawl_index, crawl_id)),
        files.table_name("product_pages", out), f"{out}/product_pages")
    files.json_gzip_export(crawl.isbn_extract(products).select(F.col("isbn").alias("ISBN")),
                           f"{out}/isbns")
    mined = cut_lineage(files.json_gzip_scan(spark, f"{out}/isbns", "ISBN string")
                        .select(F.col("ISBN").alias("isbn")).distinct())
    crawl.isbn_batches(mined).write.mode("overwrite").parquet(f"{out}/isbn_batches")
    fresh = crawl.isbn_enrich(common.new_metadata(t), mined)
    files.append_run(fresh.select(*META_COLUMNS[:-1]), f"{out}/metadata_history", run_id)
    history = spark.read.schema(schemas.BOOK_META).parquet(f"{out}/metadata_history")
    catalog = cut_lineage(cat.build_catalog(cat.snapshot_union(spread(t.book_meta), history)))
    files.publish_snapshot(catalog, f"{out}/catalog", run_id, fmt="parquet")
    packing.query_pack(catalog).write.mode("overwrite").parquet(f"{out}/count_requests")
    return spark.read.schema(schemas.CATALOG).parquet(f"{out}/catalog/latest")


def metadata_ingest_job(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                        run_id: str | None = None) -> DataFrame:
    """Validate the current run's metadata replies and add their books to history.

    Non-ok replies go to a quarantine table.  Only the new run is written:
    its books go to partition ``run_id`` of ``out_dir/metadata_history``
    with dynamic partition overwrite, so ingesting a run again replaces
    that run's rows and leaves the stored history untouched.  The result is
    the stored history plus the ingested runs.
    """
    t = common.tables(spark, base_dir)
    out = _out(spark, out_dir, "ingest-job")
    replies.quarantine(replies.meta_reply_validation(t.meta_replies, ("body",)), f"{out}/quarantine")
    fresh = common.new_metadata(t)
    if run_id is not None:
        fresh = fresh.withColumn("run_id", F.lit(run_id))
    history = f"{out}/metadata_history"
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        (fresh.select(*META_COLUMNS).write.mode("overwrite")
         .partitionBy("run_id").parquet(history))
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    ingested = spark.read.schema(schemas.BOOK_META).parquet(history).select(*META_COLUMNS)
    return t.book_meta.select(*META_COLUMNS).unionByName(ingested)


def count_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count catalog mentions per request URL and hour; store buckets and cursors."""
    t = common.tables(spark, base_dir)
    out = _out(spark, out_dir, "count-job")
    catalog = cut_lineage(common.book_catalog(t))
    buckets = (mentions.mention_buckets(matching.mention_match(t.posts, catalog))
               .select(text.request_url("query").alias("request_url"),
                       "start_date", "end_date", "tweet_count"))
    buckets.write.mode("overwrite").parquet(f"{out}/buckets")
    stored = spark.read.parquet(f"{out}/buckets")
    cursors = live.latest_bucket_per_query(stored.withColumn("reply_id", F.lit(None).cast("bigint")))
    cursors.write.mode("overwrite").parquet(f"{out}/cursors")
    files.csv_export(spark.read.parquet(f"{out}/cursors"), f"{out}/cursors_csv",
                     files.table_name("count_cursors", out), schemas.CURSORS_CSV)
    return stored


def ranking_job(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                run_id: str = config.RUN_ID, as_of: dt.datetime = config.AS_OF,
                catalog_out: str | None = None) -> DataFrame:
    """Weekly ranking job: validate replies, export cursors, publish the top 100.

    ``catalog_out`` is the output folder of ``catalog_job``, whose published
    catalog is then used; without it the catalog is built from the tables.
    """
    t = common.tables(spark, base_dir)
    out = _out(spark, out_dir, "ranking-job")
    replies.quarantine(replies.count_reply_validation(t.count_replies, ("body",)), f"{out}/quarantine")
    latest = live.latest_bucket_per_query(replies.count_reply_flatten(t.count_replies))
    files.csv_export(latest, f"{out}/cursors_csv", files.table_name("cursors", out),
                     schemas.CURSORS_CSV)
    if catalog_out:
        catalog = spark.read.schema(schemas.CATALOG).parquet(f"{catalog_out.rstrip('/')}/catalog/latest")
    else:
        catalog = cut_lineage(job_catalog(t))
    top = ranking.rank_top_books(ranking.weekly_mentions(t.count_replies, as_of), catalog,
                                 t.earliest_editions)
    files.publish_snapshot(top, f"{out}/top_books", run_id)
    return files.read_latest(spark, f"{out}/top_books", schemas.TOP_BOOKS)


def live_update_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Speed layer run: deltas since each cursor, re-ranked, update records written."""
    t = common.tables(spark, base_dir)
    out = _out(spark, out_dir, "live-job")
    catalog = cut_lineage(common.book_catalog(t))
    top = cut_lineage(common.weekly_top_books(t, catalog))
    deltas = cut_lineage(common.deltas(t, top, catalog))
    live.update_feed(top, deltas).write.mode("overwrite").parquet(f"{out}/updates")
    live.live_leaderboard(top, deltas).write.mode("overwrite").parquet(f"{out}/leaderboard")
    return spark.read.schema(schemas.TOP_BOOKS).parquet(f"{out}/leaderboard")


def dashboard_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Refresh the dashboard's data sets from the live top 100.

    Writes year, band and author totals, author pages, the snapshot summary
    and sample recent posts; returns one row per data set with its row count.
    """
    t = common.tables(spark, base_dir)
    out = _out(spark, out_dir, "dashboard-job")
    catalog = cut_lineage(common.book_catalog(t))
    top = cut_lineage(common.weekly_top_books(t, catalog))
    deltas = cut_lineage(common.deltas(t, top, catalog))
    board = cut_lineage(live.live_leaderboard(top, deltas))
    by_author = cut_lineage(reports.mentions_by_author(board))
    sample = cut_lineage(mentions.sample_queries(top))
    sets = {
        "leaderboard": board,
        "mentions_by_year": reports.mentions_by_year(top),
        "mentions_by_year_band": reports.mentions_by_year_band(top),
        "mentions_by_author": by_author,
        "author_pages": reports.author_pages(by_author),
        "snapshot_summary": reports.snapshot_summary(catalog),
        "recent_posts": mentions.recent_posts(sample, t.posts, t.users, catalog),
    }
    for name, df in sets.items():
        df.write.mode("overwrite").parquet(f"{out}/{name}")
    summary = None
    for name in sets:
        part = spark.read.parquet(f"{out}/{name}").agg(
            F.lit(name).alias("dataset"), F.count("*").alias("row_count"),
            F.lit(f"{out}/{name}").alias("path"))
        summary = part if summary is None else summary.unionByName(part)
    return summary
