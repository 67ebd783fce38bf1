"""Sinks: written files read back equal, reruns replace instead of adding."""

import datetime as dt
import os

from pyspark.sql import functions as F

from shelfpulse import schemas
from shelfpulse.sources import files


def test_parquet_ctas_rerun_keeps_one_copy(spark, scratch):
    df = spark.createDataFrame([("u1", "f", 1, 2), ("u1", "f", 1, 2)], "url string, warc_filename string, "
                               "warc_record_offset bigint, warc_record_length bigint")
    files.parquet_ctas(df, "ctas_test", f"{scratch}/t")
    out = files.parquet_ctas(df, "ctas_test", f"{scratch}/t")
    assert out.count() == 2


def test_gzip_json_round_trip_keeps_zeros(spark, scratch):
    # ISBNs and the stray files are made up for the test.
    df = spark.createDataFrame([("0001234567",), ("0001234567",), ("1000000000",)], "ISBN string")
    files.json_gzip_export(df, f"{scratch}/j")
    with open(f"{scratch}/j/notes.txt", "w") as fh:
        fh.write('{"ISBN": "9999999999"}\n')
    with open(f"{scratch}/j/blank.json", "w") as fh:
        fh.write("\n\n")
    assert all(n.endswith(".gz") for n in os.listdir(f"{scratch}/j") if n.startswith("part-"))
    got = sorted(r["ISBN"] for r in files.json_gzip_scan(spark, f"{scratch}/j", "ISBN string").collect())
    assert got == ["0001234567", "0001234567", "1000000000"]


def test_csv_export_round_trips_microseconds(spark, scratch):
    t = dt.datetime(2026, 12, 12, 1, 30, 2, 123456)
    df = spark.createDataFrame([("u", t, t, 7)], "request_url string, start_date timestamp, "
                               "end_date timestamp, tweet_count bigint")
    out = files.csv_export(df, f"{scratch}/c", "cursor_test", schemas.CURSORS_CSV)
    out = files.csv_export(df, f"{scratch}/c", "cursor_test", schemas.CURSORS_CSV)
    rows = out.collect()
    assert len(rows) == 1 and rows[0]["start_date"] == t and rows[0]["tweet_count"] == 7
    with open([f"{scratch}/c/{n}" for n in os.listdir(f"{scratch}/c") if n.endswith(".csv")][0]) as fh:
        assert fh.readline().strip() == "start_date,end_date,request_url,tweet_count"


def test_publish_twice_replaces_run(spark, scratch):
    top = spark.createDataFrame([(1, "A", "x", 2000, 10, "(a)")], schemas.TOP_BOOKS)
    files.publish_snapshot(top, f"{scratch}/p", "r1")
    files.publish_snapshot(top, f"{scratch}/p", "r2")
    files.publish_snapshot(top, f"{scratch}/p", "r2")
    history = files.read_history(spark, f"{scratch}/p", schemas.TOP_BOOKS)
    assert sorted(r["run_id"] for r in history.collect()) == ["r1", "r2"]
    assert files.read_latest(spark, f"{scratch}/p", schemas.TOP_BOOKS).count() == 1


def test_column_snapshot_round_trip(spark, scratch):
    df = spark.createDataFrame([("0001", "T", 10, None), ("0002", "Löve", None, "b")],
                               "isbn string, title string, pages int, binding string")
    files.write_column_snapshot(df, f"{scratch}/s", label="isbn", rows_per_file=1)
    back = files.json_snapshot_scan(spark, f"{scratch}/s", df.columns)
    got = sorted((r["isbn"], r["title"], r["pages"], r["binding"]) for r in back.collect())
    assert got == [("0001", "T", "10", None), ("0002", "Löve", None, "b")]
    assert sorted(r["row_label"] for r in back.collect()) == ["0001", "0002"]


def test_column_snapshot_reads_pandas_shape(spark, scratch):
    os.makedirs(f"{scratch}/pd")
    with open(f"{scratch}/pd/a.json", "w") as fh:
        fh.write('{"isbn": {"0": "0001", "1": "0002"}, "pages": {"0": 12, "1": null}}')
    back = files.json_snapshot_scan(spark, f"{scratch}/pd", ["isbn", "pages"])
    assert sorted(map(tuple, back.collect())) == [("0", "0001", "12"), ("1", "0002", None)]


def test_catalog_snapshot_round_trip(spark, tables_dir):
    from shelfpulse.plans import catalog as pc
    cols = pc.SNAPSHOT_COLUMNS
    back = pc.json_snapshot_scan(spark, tables_dir)
    catalog = pc.book_catalog(spark, tables_dir).select(*[F.col(c).cast("string") for c in cols])
    assert [r["row_label"] == r["query"] for r in back.collect()] == [True] * back.count()
    assert sorted(map(tuple, back.select(*cols).collect()), key=repr) == \
        sorted(map(tuple, catalog.collect()), key=repr)
