"""Stored API replies: flatten JSON bodies into rows and classify bad replies.

Bodies are parsed with ``from_json`` against declared schemas, so a value of
the wrong JSON type turns into NULL for that field alone instead of losing
the whole reply.  Each reply is parsed where it lies: no shuffle is needed
to flatten or validate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfpulse import schemas

BOOK_COLUMNS = ["isbn", "title", "authors", "publisher", "pages",
                "date_published", "image", "binding"]
LINE_BREAK = r"\r?\n"
#: Book fields with authors left open, so that only arrays of strings are taken.
OPEN_BODY = T.StructType([T.StructField("data", T.ArrayType(T.StructType(
    [T.StructField(f.name, T.VariantType() if f.name == "authors" else f.dataType)
     for f in schemas.BOOK_FIELDS])))])


def _json(value: Column) -> Column:
    """The text as a variant; NULL unless it is exactly one JSON value.

    The parser accepts text after a value, so the value is parsed as the first
    element of an array, and its own digest has to follow as the second.
    """
    digest = F.md5(value.cast("binary"))
    listed = F.try_parse_json(F.concat(F.lit("["), value, F.lit(',"'), digest, F.lit('"]')))
    return F.when(F.try_variant_get(listed, "$[1]", "string") == digest, F.try_variant_get(listed, "$[0]", "variant"))


def _authors(value: Column) -> Column:
    """An array of strings, or NULL for anything else."""
    kind = F.schema_of_variant(value)
    return F.when(kind.isin("ARRAY<STRING>", "ARRAY<VOID>"), F.try_variant_get(value, "$", "array<string>"))


# --- metadata replies -----------------------------------------------------

def metadata_flatten(meta_replies: DataFrame) -> DataFrame:
    """One row per book in the ``data`` array of each status-200 reply.

    ``pages`` is NULL unless the JSON value is an integer; ``authors`` is NULL
    when missing or not an array of strings.  A body that is not exactly one
    JSON value gives no rows.
    """
    # An outer explode, so that Spark adds no filter that parses each body again.
    books = F.when(_json(F.col("body")).isNotNull(), F.from_json("body", OPEN_BODY)["data"])
    return (meta_replies.where(F.col("status") == 200)
            .select("run_id", "reply_id", F.posexplode_outer(books).alias("_place", "b"))
            .where(F.col("_place").isNotNull())
            .select(*[(_authors(F.col("b.authors")) if c == "authors" else F.col("b")[c]).alias(c)
                      for c in BOOK_COLUMNS],
                    "run_id", "reply_id"))


def meta_reply_validation(meta_replies: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Classify each metadata reply: http_error, bad_json, no_data or ok.

    Also counts the ISBNs requested, the books returned and the books whose
    authors are missing or not an array of strings.  ``keep`` names input
    columns to carry along.
    """
    body = F.col("body")
    is_object = _json(body).isNotNull() & F.json_object_keys(body).isNotNull()
    parsed = F.from_json(body, OPEN_BODY)
    outcome = (F.when(F.col("status") != 200, "http_error")
               .when(body.isNull() | ~is_object, "bad_json")
               .when(parsed["data"].isNull(), "no_data")
               .otherwise("ok"))
    ok = outcome == "ok"
    n_books = F.when(ok, F.size(parsed["data"])).otherwise(0)
    bad_authors = F.size(F.filter(parsed["data"], lambda b: _authors(b["authors"]).isNull()))
    requested = F.regexp_extract("request_body", r"isbns=(.*)$", 1)
    n_requested = F.when(requested == "", 0).otherwise(
        F.size(F.split(requested, ",")))
    return meta_replies.select(
        "reply_id", "status", outcome.alias("outcome"),
        n_requested.cast("bigint").alias("n_requested"),
        n_books.cast("bigint").alias("n_books"),
        F.when(ok, bad_authors).otherwise(0).cast("bigint").alias("n_bad_authors"), *keep)


# --- post-count replies ---------------------------------------------------

def _reply_lines(body: Column) -> Column:
    return F.filter(F.split(body, LINE_BREAK), lambda l: l.rlike(r"\S"))


def reply_buckets(count_replies: DataFrame) -> DataFrame:
    """Each usable count reply with its buckets as one array (no explode).

    Lines that are blank, unparsable or without ``data`` contribute nothing.
    """
    lines = F.filter(_reply_lines(F.col("body")), lambda l: _json(l).isNotNull())
    parsed = F.transform(lines, lambda l: F.from_json(l, schemas.COUNT_REPLY_LINE)["data"])
    buckets = F.flatten(F.filter(parsed, lambda d: d.isNotNull()))
    typed = F.transform(buckets, lambda b: F.struct(
        b["start"].try_cast("timestamp").alias("start_date"),
        b["end"].try_cast("timestamp").alias("end_date"),
        b["tweet_count"].alias("tweet_count")))
    return (count_replies
            .where((F.col("status") == 200) & F.col("body").isNotNull())
            .select("reply_id", "request_url", "fetched_at",
                    typed.alias("buckets")))


def count_reply_flatten(count_replies: DataFrame) -> DataFrame:
    """One row per time bucket of every usable count reply."""
    return (reply_buckets(count_replies)
            .select("reply_id", "request_url", F.inline("buckets")))


def count_reply_validation(count_replies: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Classify each count reply: http_error, empty, bad_json, no_data or ok.

    ``keep`` names input columns to carry along.
    """
    lines = _reply_lines(F.coalesce(F.col("body"), F.lit("")))
    parsed = F.transform(lines, lambda l: F.from_json(l, schemas.COUNT_REPLY_LINE)["data"])
    bad_line = F.exists(lines, lambda l: _json(l).isNull())
    n_buckets = F.aggregate(parsed, F.lit(0).cast("bigint"),
                            lambda acc, d: acc + F.coalesce(F.size(d), F.lit(0)))
    has_data = F.exists(parsed, lambda d: d.isNotNull())
    outcome = (F.when(F.col("status") != 200, "http_error")
               .when(F.col("body").isNull() | (F.size(lines) == 0), "empty")
               .when(bad_line, "bad_json")
               .when(~has_data, "no_data")
               .otherwise("ok"))
    return count_replies.select(
        "reply_id", "request_url", "status", outcome.alias("outcome"),
        F.when(outcome == "ok", n_buckets).otherwise(0).cast("bigint").alias("n_buckets"), *keep)


def quarantine(checked: DataFrame, path: str) -> None:
    """Write the replies that a validation with their ``body`` found unusable."""
    checked.where(F.col("outcome") != "ok").write.mode("overwrite").parquet(path)
