"""Catalog rules on small hand-built metadata rows."""

import pytest

from shelfpulse import schemas
from shelfpulse.functions import text
from shelfpulse.operators import catalog as cat


def meta(spark, rows):
    """Metadata rows made up for the test (ISBNs are row numbers)."""
    full = []
    for i, r in enumerate(rows):
        title, authors = r[0], r[1]
        pages = r[2] if len(r) > 2 else 100
        date = r[3] if len(r) > 3 else "1990-01-01"
        run = r[4] if len(r) > 4 else "20261107030512"
        full.append((f"{i:010d}", title, authors, "P", pages, date, "img", "Paperback", run))
    return spark.createDataFrame(full, schemas.BOOK_META)


def queries(spark, rows):
    return {r["title"] + "|" + r["authors"]: r["query"]
            for r in cat.build_catalog(meta(spark, rows)).collect()}


def test_golden_keys(spark):
    got = queries(spark, [
        ("The Waves", ["Woolf, Virginia"]),
        ("Beloved: A Novel", ["Toni Morrison"]),
        ("Emma (Penguin Classics)", ["Austen, Jane"]),
        ("Dune <b>Messiah</b>", ["Frank Herbert"]),
        ("Les Misérables", ["Hugo, Victor"]),
        ("Charlotte's Web", ["White, E. B."]),
        ("Winnie the Pooh", ["A A Milne"]),
        ("The Lorax", ["Dr. Seuss"]),
    ])
    assert got == {
        "The Waves|Woolf, Virginia": "(virginia%20waves%20woolf)",
        "Beloved: A Novel|Toni Morrison": "(beloved%20morrison%20toni)",
        "Emma (Penguin Classics)|Austen, Jane": "(austen%20emma%20jane)",
        "Dune <b>Messiah</b>|Frank Herbert": "(dune%20frank%20herbert%20messiah)",
        "Les Misérables|Hugo, Victor": "(hugo%20les%20misérables%20victor)",
        "Charlotte's Web|White, E. B.": "(b%20charlotte%20e%20s%20web%20white)",
        "Winnie the Pooh|A A Milne": "(milne%20pooh%20winnie)",
        "The Lorax|Dr. Seuss": "(dr%20lorax%20seuss)",
    }


def test_dotted_initials_survive(spark):
    got = queries(spark, [("Winnie the Pooh", ["A. A. Milne"])])
    assert list(got.values()) == ["(a%20a%20milne%20pooh%20winnie)"]


@pytest.mark.parametrize("row", [
    ("The Lorax", ["Dr Seuss"]),            # two words left
    ("Iliad", ["Homer"]),                   # two words
    ("Taste of Home", ["Taste of Home"]),   # every word twice
    ("Poe", ["Poe, Edgar Allan"]),          # word set equals the author's
    ("Any", None),
    ("Any", []),
    ("Any", [" "]),
    ("Some Long Title", ["Ann Author"], None),
    ("Some Long Title", ["Ann Author"], 100, None),
])
def test_dropped(spark, row):
    assert queries(spark, [row]) == {}


def test_author_only_needs_exact_sets(spark):
    # Query words {poe, stories, edgar, allan} differ from the author words;
    # the key keeps the repeated 'poe'.
    got = queries(spark, [("Poe Stories", ["Poe, Edgar Allan"])])
    assert list(got.values()) == ["(allan%20edgar%20poe%20poe%20stories)"]


def test_same_key_keeps_oldest_then_lowest_isbn(spark):
    rows = meta(spark, [
        ("The Waves", ["Woolf, Virginia"], 100, "1931", "20261114030447"),
        ("Waves", ["Virginia Woolf"], 100, "1931", "20261107030512"),
        ("Waves", ["Virginia Woolf"], 100, "1931", "20261107030512"),
    ])
    out = cat.build_catalog(rows).collect()
    assert len(out) == 1
    assert out[0]["run_id"] == "20261107030512" and out[0]["isbn"] == "0000000001"


def test_nulls_sort_first_in_tie_break(spark):
    df = spark.createDataFrame([
        ("0000000001", "Alpha Beta Gamma", "Ann Lee", None, 10, "2000", "x", "b", "r1", "Alpha Beta Gamma", "(q)"),
        ("0000000001", "Alpha Beta Gamma", "Ann Lee", "Pub", 10, "2000", "x", "b", "r1", "Alpha Beta Gamma", "(q)"),
    ], schemas.CATALOG)
    out = cat.first_per_query(df).collect()
    assert out[0]["publisher"] is None


def test_author_list_clean_skips_null_elements(spark):
    rows = meta(spark, [("T", ["  Ann", None, "Lee, Jr. "]), ("U", [None]), ("V", [" "])])
    out = {r["title"]: r["authors"] for r in cat.author_list_clean(rows).collect()}
    assert out == {"T": "Ann Lee, Jr."}


def test_key_ignores_order_and_case(spark):
    a = queries(spark, [("The Waves", ["Woolf, Virginia"])])
    b = queries(spark, [("WAVES", ["virginia WOOLF"])])
    assert set(a.values()) == set(b.values())


def test_stop_word_pieces_only(spark):
    # 'the' inside a word stays, bracketed text goes; tabs and no-break spaces split.
    got = queries(spark, [("Theory\tof the (Big) Bang", ["Ann Lee"])])
    assert list(got.values()) == ["(ann%20bang%20lee%20of%20theory)"]


def test_catalog_merge_is_idempotent(spark):
    stored = cat.build_catalog(meta(spark, [("The Waves", ["Woolf, Virginia"])]))
    new = cat.build_catalog(meta(spark, [
        ("Waves", ["Virginia Woolf"], 100, "1931", "20261212030355"),
        ("Beloved", ["Toni Morrison"], 100, "1987", "20261212030355")]))
    once = cat.catalog_merge(stored, new)
    twice = cat.catalog_merge(once, new)
    rows = {r["query"]: r["run_id"] for r in twice.collect()}
    assert rows == {"(virginia%20waves%20woolf)": "20261107030512",
                    "(beloved%20morrison%20toni)": "20261212030355"}
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_keyword_query_is_made_once_a_row(spark):
    # A book made up for the test.
    books = spark.createDataFrame([("1", "Wild Sea: A Novel", ["Ann Lee"], None, 9, "2001", None, None, "r")], schemas.BOOK_META)
    catalog = cat.build_catalog(books)
    plan = catalog._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(text.ANGLE_SPAN) == 1  # the pattern stands only in what makes the query
    assert [r["query"] for r in catalog.collect()] == ["(ann%20lee%20sea%20wild)"]
