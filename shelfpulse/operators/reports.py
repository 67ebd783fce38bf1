"""Dashboard aggregates over the (bounded) top-k lists."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfpulse import config


def mentions_by_year(top_books: DataFrame) -> DataFrame:
    """Sum of mentions per publication year."""
    return top_books.groupBy("year").agg(F.sum("mentions").cast("bigint").alias("mentions"))


def year_bands(spark, current_year: int, start: int = config.BAND_START,
               width: int = config.BAND_WIDTH, floor: int = config.BAND_FLOOR) -> DataFrame:
    """Band edges: floor, start, start + width, ... below current_year, current_year."""
    edges = [floor] + list(range(start, current_year, width)) + [current_year]
    rows = [(f"{lo} - {hi}", lo, hi) for lo, hi in zip(edges, edges[1:])]
    return spark.createDataFrame(rows, "band string, lo int, hi int")


def mentions_by_year_band(top_books: DataFrame, current_year: int = config.AS_OF.year,
                          start: int = config.BAND_START, width: int = config.BAND_WIDTH,
                          floor: int = config.BAND_FLOOR) -> DataFrame:
    """Sum of mentions per right-closed band ``(lo, hi]``; every band present.

    Each year's band is computed arithmetically, so the sum is an equi-join
    of a handful of rows rather than a range join.
    """
    spark = top_books.sparkSession
    bands = year_bands(spark, current_year, start, width, floor)
    y = F.col("year")
    lo = (F.when(y <= start, F.lit(floor))
          .otherwise(F.lit(start) + F.floor((y - start - 1) / width) * width)).cast("int")
    totals = (top_books.where((y > floor) & (y <= current_year))
              .groupBy(lo.alias("lo")).agg(F.sum("mentions").alias("m")))
    return (bands.join(totals, "lo", "left")
            .select("band", "lo", "hi", F.coalesce("m", F.lit(0)).cast("bigint").alias("mentions")))


def mentions_by_author(leaderboard: DataFrame) -> DataFrame:
    """Sum of mentions per author, numbered by mentions desc, then author."""
    sums = leaderboard.groupBy("author").agg(F.sum("mentions").cast("bigint").alias("mentions"))
    w = Window.orderBy(F.desc("mentions"), F.asc("author"))
    return sums.withColumn("position", F.row_number().over(w).cast("int"))


def author_pages(authors: DataFrame, per_page: int = config.AUTHORS_PER_PAGE) -> DataFrame:
    """Split the ranked authors into max(1, n // per_page) near-equal pages."""
    n = authors.count()
    pages = max(1, n // per_page)
    w = Window.orderBy("position")
    return authors.withColumn("page", F.ntile(pages).over(w).cast("int")).select(
        "author", "mentions", "position", "page")


def snapshot_summary(catalog: DataFrame, as_of: dt.datetime = config.AS_OF) -> DataFrame:
    """Books tracked and the seven days the snapshot covers."""
    return catalog.agg(F.count("*").cast("bigint").alias("num_books")).select(
        "num_books", F.lit(as_of - config.WEEK).cast("timestamp").alias("q_start"),
        F.lit(as_of).cast("timestamp").alias("q_end"))
