"""Declared schemas of the input tables and of the stored intermediate tables."""

from __future__ import annotations

from pyspark.sql import types as T

CRAWL_INDEX = T.StructType([
    T.StructField("crawl", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("warc_filename", T.StringType()),
    T.StructField("warc_record_offset", T.LongType()),
    T.StructField("warc_record_length", T.LongType()),
])

BOOK_FIELDS = [
    T.StructField("isbn", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("authors", T.ArrayType(T.StringType())),
    T.StructField("publisher", T.StringType()),
    T.StructField("pages", T.IntegerType()),
    T.StructField("date_published", T.StringType()),
    T.StructField("image", T.StringType()),
    T.StructField("binding", T.StringType()),
]

BOOK_META = T.StructType(BOOK_FIELDS + [T.StructField("run_id", T.StringType())])

META_REPLIES = T.StructType([
    T.StructField("reply_id", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("request_body", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

COUNT_REPLIES = T.StructType([
    T.StructField("reply_id", T.LongType()),
    T.StructField("request_url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

POSTS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("author_id", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("is_retweet", T.BooleanType()),
    T.StructField("is_reply", T.BooleanType()),
    T.StructField("received_at", T.TimestampType()),
])

USERS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("seen_at", T.TimestampType()),
])

EARLIEST_EDITIONS = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("year", T.IntegerType()),
])

# Several labels can be given to a pair of a post and a book.
POST_LABELS = T.StructType([
    T.StructField("label_id", T.LongType()),
    T.StructField("post_id", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("isbn", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("authors", T.ArrayType(T.StringType())),
    T.StructField("about_book", T.BooleanType()),
    T.StructField("labeller", T.StringType()),
])

TABLES = {
    "crawl_index": CRAWL_INDEX,
    "book_meta": BOOK_META,
    "meta_replies": META_REPLIES,
    "count_replies": COUNT_REPLIES,
    "posts": POSTS,
    "users": USERS,
    "earliest_editions": EARLIEST_EDITIONS,
    "post_labels": POST_LABELS,
    "tag_posts": POSTS,
}

# One book object of a metadata reply; unknown keys are ignored, a value of
# the wrong JSON type becomes NULL for that field only.
META_REPLY_BODY = T.StructType([
    T.StructField("data", T.ArrayType(T.StructType(BOOK_FIELDS))),
])

# One line of a post-count reply.
COUNT_REPLY_LINE = T.StructType([
    T.StructField("data", T.ArrayType(T.StructType([
        T.StructField("start", T.StringType()),
        T.StructField("end", T.StringType()),
        T.StructField("tweet_count", T.LongType()),
    ]))),
])

CATALOG_COLUMNS = [
    "isbn", "title", "authors", "publisher", "pages", "date_published",
    "image", "binding", "run_id", "title_short", "query",
]

CATALOG = T.StructType([
    T.StructField("isbn", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("authors", T.StringType()),
    T.StructField("publisher", T.StringType()),
    T.StructField("pages", T.IntegerType()),
    T.StructField("date_published", T.StringType()),
    T.StructField("image", T.StringType()),
    T.StructField("binding", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("title_short", T.StringType()),
    T.StructField("query", T.StringType()),
])

TOP_BOOKS = T.StructType([
    T.StructField("rank", T.IntegerType()),
    T.StructField("shortened_title", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("mentions", T.LongType()),
    T.StructField("query", T.StringType()),
])

CURSORS_CSV = T.StructType([
    T.StructField("start_date", T.TimestampType()),
    T.StructField("end_date", T.TimestampType()),
    T.StructField("request_url", T.StringType()),
    T.StructField("tweet_count", T.LongType()),
])
