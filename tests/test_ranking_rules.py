"""Ranking rules on small hand-built rows."""

import datetime as dt

from shelfpulse.functions import text
from shelfpulse.operators import live, ranking, reports


def books(spark, rows):
    return spark.createDataFrame(rows, "query string, shortened_title string, author string, "
                                       "year int, mentions bigint")


def test_display_author_and_year(spark):
    df = spark.createDataFrame([("Woolf, Virginia", "1931-10-08"), ("King, Martin, Jr.", "1931"),
                                ("Homer", "n.d."), (" Ann Lee ", "c199"), ("X", " 99 ")],
                               "a string, d string")
    out = df.select(text.display_author("a").alias("a"), text.leading_year("d").alias("y")).collect()
    assert [(r["a"], r["y"]) for r in out] == [("Virginia Woolf", 1931), ("Martin King", 1931),
                                               ("Homer", None), ("Ann Lee", None), ("X", 99)]


def test_edition_dedup(spark):
    df = books(spark, [
        ("q1", "Jane Eyre", "Charlotte Bronte", 1847, 90),
        ("q2", "Jane Eyre", "Charlotte Brontë", 1847, 40),
        ("q3", "Jane Eyre", "C. Bronte", 1847, 30),
        ("q4", "Jane Eyre", "Currer Bell", 1847, 20),
        ("q5", "Collected Poems", "Sappho", 1900, 15),
        ("q6", "Collected Poems", "Catullus", 1900, 10),
    ])
    out = {r["query"]: r["mentions"] for r in ranking.edition_dedup(df).collect()}
    assert out == {"q1": 90, "q4": 20, "q5": 15}


def test_override_blocklist_cleanup(spark):
    df = books(spark, [
        ("a", "1984", "George Orwell", 2003, 5),
        ("b", "1984 (Signet)", "George Orwell", 2003, 4),
        ("c", "Poems", "Andrew Marvell", 1681, 3),
        ("d", "It", "Stephen King", 1986, 2),
        ("e", "It Ends", "Ann Lee", 2016, 1),
        ("f", "Tales", "Ann. HBO Lee", 2016, 1),
    ])
    out = (df.transform(ranking.year_override).transform(ranking.author_blocklist)
           .transform(ranking.title_cleanup))
    got = {r["query"]: (r["shortened_title"], r["year"]) for r in out.collect()}
    assert got == {"a": ("1984", 1949), "b": ("1984", 2003), "e": ("It Ends", 2016)}


def test_earliest_edition_join(spark):
    rows = spark.createDataFrame([
        ("q1", 7, "The-Waves", "The-Waves", "Woolf, Virginia", "2001"),
        ("q2", 3, "Beloved", "Beloved", "Toni Morrison", "n.d."),
    ], "query string, total_count bigint, title string, title_short string, authors string, "
       "date_published string")
    editions = spark.createDataFrame([
        ("The Waves", "Virginia Woolf", 1935), ("The Waves", "Virginia Woolf", 1931),
        ("The Waves", "Virginia Woolf", None), ("Beloved", "Someone Else", 1987)],
        "title string, author string, year int")
    out = ranking.earliest_edition_join(
        ranking.author_display_name(ranking.publication_year(rows)), editions)
    got = {r["query"]: r["year"] for r in out.collect()}
    assert got == {"q1": 1931, "q2": None}


def test_top_k_and_rank_ties(spark):
    df = books(spark, [("b", "B", "x y", 2000, 5), ("a", "A", "x z", 2000, 5), ("c", "C", "x w", 2000, 9)])
    out = ranking.rank_books(ranking.top_k_books(df, 2)).collect()
    assert [(r["rank"], r["query"]) for r in out] == [(1, "c"), (2, "a")]


def test_year_bands(spark):
    df = books(spark, [(str(i), "t", "a b", y, 1) for i, y in enumerate([1900, 1901, 1925, 2022, 2023])])
    out = reports.mentions_by_year_band(df, current_year=2022).orderBy("lo").collect()
    assert [(r["band"], r["mentions"]) for r in out] == [
        ("-10000 - 1900", 1), ("1900 - 1925", 2), ("1925 - 1950", 0), ("1950 - 1975", 0),
        ("1975 - 2000", 0), ("2000 - 2022", 1)]


def test_author_pages(spark):
    for n, sizes in [(14, [14]), (29, [29]), (30, [15, 15]), (47, [16, 16, 15])]:
        df = spark.createDataFrame([(f"a{i:03d}", 100 - i, i + 1) for i in range(n)],
                                   "author string, mentions bigint, position int")
        out = reports.author_pages(df).groupBy("page").count().orderBy("page").collect()
        assert [r["count"] for r in out] == sizes


def test_live_leaderboard_joins_on_query(spark):
    top = spark.createDataFrame([(1, "A", "x", 2000, 10, "A"), (2, "B", "y", 2000, 8, "B")],
                                "rank int, shortened_title string, author string, year int, "
                                "mentions bigint, query string")
    deltas = spark.createDataFrame([("B", dt.datetime(2026, 12, 12), 5),
                                    ("C", dt.datetime(2026, 12, 12), 99)],
                                   "query string, cursor timestamp, delta bigint")
    out = live.live_leaderboard(top, deltas).orderBy("rank").collect()
    assert [(r["rank"], r["query"], r["mentions"]) for r in out] == [(1, "B", 13), (2, "A", 10)]
    feed = live.update_feed(top, deltas).collect()
    assert [r["message"] for r in feed] == ["5 mentions of B by y since 2026-12-12 00:00:00."]
    rounds = live.refresh_rounds(top, deltas).where("round = 2").orderBy("rank").collect()
    assert [(r["query"], r["mentions"]) for r in rounds] == [("B", 13), ("A", 10)]
    first = live.refresh_rounds(top, deltas).where("round = 1").orderBy("rank").collect()
    assert [(r["query"], r["mentions"]) for r in first] == [("A", 10), ("B", 8)]


def test_update_message_is_utc_in_any_session_zone(spark):
    top = spark.createDataFrame([(1, "A", "x", 2000, 10, "A")],
                                "rank int, shortened_title string, author string, year int, "
                                "mentions bigint, query string")
    cursor = dt.datetime(2026, 12, 12, 1, 30, 2, tzinfo=dt.timezone.utc)
    deltas = spark.createDataFrame([("A", cursor, 5)], "query string, cursor timestamp, delta bigint")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        message = live.update_feed(top, deltas).first()["message"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert message == "5 mentions of A by x since 2026-12-12 01:30:02."
