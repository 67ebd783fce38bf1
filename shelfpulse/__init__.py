"""shelfpulse: which books are people talking about this week?

A PySpark library that mines ISBNs from a web-crawl index, cleans book
metadata into a deduplicated catalog of keyword queries, matches those
queries against a post feed, and publishes a weekly top-100 ranking with
breakdowns by publication year and author.  A speed layer keeps the ranking
current from each book's batch cursor, in batch form or as Structured
Streaming jobs.

Every step is a ``DataFrame -> DataFrame`` function built from Spark's own
functions; ``shelfpulse.plans`` binds them to tables in a folder.
"""

__version__ = "0.1.0"
