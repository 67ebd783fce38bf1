"""Jobs rerun with the same run replace their output instead of adding to it."""

from pyspark.sql import functions as F

from shelfpulse.plans import common, jobs
from shelfpulse.sources import files
from shelfpulse import schemas


def test_catalog_keeps_the_books_of_earlier_runs(spark, tables_dir, scratch):
    out = f"{scratch}/a/out"
    first = jobs.catalog_job(spark, tables_dir, out_dir=out, run_id="20261212000000").select("query").collect()
    # A week in which nothing new was fetched, then the same week again.
    empty = common.tables(spark, tables_dir)
    weekly = f"{scratch}/tables"
    for name in schemas.TABLES:
        rows = getattr(empty, name)
        (rows.limit(0) if name == "meta_replies" else rows).write.parquet(f"{weekly}/{name}.parquet")
    for _ in range(2):
        later = jobs.catalog_job(spark, weekly, out_dir=out, run_id="20261219000000").select("query").collect()
        assert sorted(later) == sorted(first)


def test_ingest_rerun_replaces_run(spark, tables_dir, scratch):
    first = jobs.metadata_ingest_job(spark, tables_dir, out_dir=scratch).count()
    again = jobs.metadata_ingest_job(spark, tables_dir, out_dir=scratch)
    assert again.count() == first
    assert again.where(F.col("run_id") == "20261212030355").count() > 0


def test_ranking_rerun_keeps_one_history_part(spark, tables_dir, scratch):
    a = jobs.ranking_job(spark, tables_dir, out_dir=scratch).count()
    jobs.ranking_job(spark, tables_dir, out_dir=scratch)
    history = files.read_history(spark, f"{scratch}/top_books", schemas.TOP_BOOKS)
    assert history.count() == a
    assert [r["run_id"] for r in history.select("run_id").distinct().collect()] == ["20261212030355"]
