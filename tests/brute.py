"""Plain-Python versions of the book-ranking rules, row by row.

They are deliberately naive (loops, dicts, full scans) so that they can be
read against the rules and used to check the Spark operators on small data.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import re

import pandas as pd
import regex

STOP = set("a an the dr mr mrs prof msgr rev rt sr jr phd lcsw esq".split())
NON_WORD = regex.compile(r"[^\p{L}\p{N}_]+")
NON_WORD_CHAR = regex.compile(r"[^\p{L}\p{N}_]")
PREFIX = "https://api.socialposts.example/2/counts/recent?query="
BLOCK = ["Disney", "Marvel", "Atlus", "Capcom", "EA DICE", ". HBO", "Aesop", "Gandhi",
         "Bruce Springsteen", "John Lennon", "Kobe Bryant", "George Lucas", "Muhammad Ali",
         "George Soros", "Albert Einstein", "John Paul II", "From Software", "Thich Nhat Hanh",
         "Martin Luther King", "Kansas", "Rich Little"]
AS_OF = pd.Timestamp("2026-12-12", tz="UTC")


def words_of(title_short, authors):
    s = (title_short + " " + authors).lower()
    s = re.sub(r"\([^)]*\)", " ", s)
    s = re.sub(r"<[^>]*>", " ", s)
    out = []
    for piece in s.split():
        if piece in STOP:
            continue
        out.extend(w for w in NON_WORD.split(piece) if w)
    return out


def flatten_meta(replies: pd.DataFrame) -> list[dict]:
    rows = []
    for r in replies.itertuples():
        if r.status != 200 or r.body is None:
            continue
        try:
            body = json.loads(r.body)
        except ValueError:
            continue
        data = body.get("data") if isinstance(body, dict) else None
        if not isinstance(data, list):
            continue
        for b in data:
            a = b.get("authors")
            p = b.get("pages")
            rows.append(dict(
                isbn=b.get("isbn"), title=b.get("title"),
                authors=a if isinstance(a, list) else None,
                publisher=b.get("publisher"),
                pages=p if isinstance(p, int) and not isinstance(p, bool) else None,
                date_published=b.get("date_published"), image=b.get("image"),
                binding=b.get("binding"), run_id=r.run_id, reply_id=r.reply_id))
    return rows


def _key(v):
    return (0, "") if v is None else (1, v)


def catalog(meta_rows: list[dict]) -> dict[str, dict]:
    """query -> catalog row."""
    best = {}
    for m in meta_rows:
        if m["authors"] is None or m["title"] is None:
            continue
        authors = " ".join(a for a in list(m["authors"]) if a is not None).strip()
        if not authors:
            continue
        if m["pages"] is None or m["date_published"] is None:
            continue
        ts = m["title"].split(":", 1)[0]
        words = words_of(ts, authors)
        if len(set(words)) < 3:
            continue
        counts = {}
        for w in words:
            counts[w] = counts.get(w, 0) + 1
        if all(c == 2 for c in counts.values()):
            continue
        q = "(" + "%20".join(sorted(words)) + ")"
        row = dict(isbn=m["isbn"], title=m["title"], authors=authors, publisher=m["publisher"],
                   pages=m["pages"], date_published=m["date_published"], image=m["image"],
                   binding=m["binding"], run_id=m["run_id"], title_short=ts, query=q)
        order = tuple(_key(row[c]) for c in ["run_id", "isbn", "title", "authors", "publisher",
                                             "pages", "date_published", "image", "binding"])
        if q not in best or order < best[q][0]:
            best[q] = (order, row)
    out = {}
    for q, (_, row) in best.items():
        aw = set(row["authors"].lower().replace(",", "").replace(".", "").split(" "))
        if set(q[1:-1].split("%20")) == aw:
            continue
        out[q] = row
    return out


def bucket_lines(body):
    out = []
    for line in re.split(r"\r?\n", body):
        if not line.strip():
            continue
        try:
            j = json.loads(line)
        except ValueError:
            continue
        if isinstance(j, dict) and isinstance(j.get("data"), list):
            out.extend(j["data"])
    return out


def weekly_totals(count_replies: pd.DataFrame, as_of=AS_OF) -> dict[str, int]:
    lo, hi = as_of - pd.Timedelta(days=7), as_of
    best = {}
    for r in count_replies.itertuples():
        if r.status != 200 or r.body is None:
            continue
        bs = bucket_lines(r.body)
        if not bs:
            continue
        week = [b for b in bs if lo <= pd.Timestamp(b["start"]) < hi]
        key = (pd.Timestamp(r.fetched_at), r.reply_id)
        if r.request_url not in best or key > best[r.request_url][0]:
            best[r.request_url] = (key, week)
    return {u: sum(b["tweet_count"] or 0 for b in w) for u, (_, w) in best.items() if w}


def display_author(authors):
    parts = authors.split(", ")
    return (parts[1] + " " + parts[0] if len(parts) >= 2 else authors).strip()


def leading_year(d):
    try:
        return int(d[:4].strip())
    except ValueError:
        return None


def top_books(totals: dict[str, int], cat: dict[str, dict], editions: pd.DataFrame, k=100):
    curated = {}
    for e in editions.itertuples():
        if e.year is None or pd.isna(e.year):
            continue
        key = (NON_WORD_CHAR.sub(" ", e.title), e.author)
        curated[key] = min(curated.get(key, 10 ** 9), int(e.year))
    rows = []
    for url, total in totals.items():
        if not url.startswith(PREFIX):
            continue
        q = url[len(PREFIX):]
        if q not in cat:
            continue
        c = cat[q]
        author = display_author(c["authors"])
        year = curated.get((NON_WORD_CHAR.sub(" ", c["title_short"]), author),
                           leading_year(c["date_published"]))
        if year is None:
            continue
        title = c["title_short"]
        if title == "1984":
            year = 1949
        if any(re.search(p, author) for p in BLOCK):
            continue
        title = re.sub(r"\([^)]*\)", "", title).strip()
        if title == "It":
            continue
        rows.append(dict(query=q, shortened_title=title, author=author, year=year, mentions=total))
    rows.sort(key=lambda r: (-r["mentions"], r["query"]))
    seen, p1 = set(), []
    for r in rows:
        w = r["author"].split()
        key = (r["shortened_title"], w[0] if w else None)
        if key not in seen:
            seen.add(key)
            p1.append(r)
    seen, p2 = set(), []
    for r in p1:
        w = r["author"].split()
        sn = w[2] if len(w) > 2 else (w[1] if len(w) > 1 else None)
        key = (r["shortened_title"], sn)
        if key not in seen:
            seen.add(key)
            p2.append(r)
    top = p2[:k]
    for i, r in enumerate(top, 1):
        r["rank"] = i
    return top


def mentions(posts: pd.DataFrame, cat_queries) -> dict[tuple[str, str], pd.Timestamp]:
    books = [(q, set(q[1:-1].split("%20"))) for q in cat_queries]
    out = {}
    for p in posts.itertuples():
        pw = {w for w in NON_WORD.split(p.text.lower()) if w}
        for q, bw in books:
            if bw <= pw:
                key = (p.id, q)
                out[key] = min(out[key], p.created_at) if key in out else p.created_at
    return out


def md5_sample(queries, n=25, seed="0"):
    h = sorted((hashlib.md5((seed + q).encode()).hexdigest(), q) for q in set(queries))
    return [q for _, q in h[:n]]


def latest_buckets(count_replies: pd.DataFrame) -> dict[str, tuple]:
    best = {}
    for r in count_replies.itertuples():
        if r.status != 200 or r.body is None:
            continue
        for b in bucket_lines(r.body):
            key = (pd.Timestamp(b["start"]), pd.Timestamp(b["end"]), r.reply_id)
            if r.request_url not in best or key > best[r.request_url]:
                best[r.request_url] = key
    return best


def to_utc(ts) -> dt.datetime:
    return pd.Timestamp(ts).tz_convert("UTC").to_pydatetime()
