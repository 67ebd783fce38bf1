"""Constants and defaults shared by the jobs.

Word lists, URL prefixes and limits are parameters of the operators; the
values here are the defaults the weekly jobs use.
"""

from __future__ import annotations

import datetime as _dt

# Stop words removed from title-plus-author text before it becomes a query.
STOP_WORDS = (
    "a an the dr mr mrs prof msgr rev rt sr jr phd lcsw esq"
).split()

# Authors whose name contains a match of any of these regular expressions are
# dropped from the ranking (case-sensitive, unanchored).
AUTHOR_BLOCKLIST = [
    "Disney", "Marvel", "Atlus", "Capcom", "EA DICE", ". HBO", "Aesop",
    "Gandhi", "Bruce Springsteen", "John Lennon", "Kobe Bryant",
    "George Lucas", "Muhammad Ali", "George Soros", "Albert Einstein",
    "John Paul II", "From Software", "Thich Nhat Hanh", "Martin Luther King",
    "Kansas", "Rich Little",
]

# Titles whose year is forced, whatever the metadata or curated list says.
YEAR_OVERRIDES = {"1984": 1949}

# Short titles removed from the ranking after parentheses are stripped.
DROPPED_TITLES = ["It"]

# Product pages of the book store in the crawl index.
STORE_PREFIX = "https://www.bookmarket.example/"

# Endpoint of the post-count service; a request URL is this plus a query.
COUNT_PREFIX = "https://api.socialposts.example/2/counts/recent?query="

# Separator of packed multi-book count requests.
PACK_SEPARATOR = "%20OR%20"

# Encoded length limit of one count request's query text.
PACK_LIMIT = 512

# ISBNs per metadata request payload.
META_BATCH_SIZE = 1000

# Batch time of the weekly ranking, and run stamp of the weekly catalog.
AS_OF = _dt.datetime(2026, 12, 12, 0, 0, tzinfo=_dt.timezone.utc)
RUN_ID = "20261212030355"
WEEKLY_RUNS = ["20261205030641", RUN_ID]
WEEK = _dt.timedelta(days=7)

TOP_K = 100
SAMPLE_N = 25
SAMPLE_SEED = "0"
RECENT_POSTS_N = 13
AUTHORS_PER_PAGE = 15
TOP_PACKS = 100

# Publication-year bands: everything up to the first edge, then fixed-width
# bands up to the current year.
BAND_FLOOR = -10000
BAND_START = 1900
BAND_WIDTH = 25

# Hourly mention buckets.
BUCKET_WIDTH = "1 hour"
