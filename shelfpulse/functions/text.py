"""Text rules as Spark column expressions.

Everything here composes built-in functions (regexp, split, higher-order
array functions), so it runs inside the JVM with no Python round trip.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfpulse import config

# A run of characters that are not Unicode letters, digits or '_'.
NON_WORD_RUN = r"[^\p{L}\p{N}_]+"
NON_WORD_CHAR = r"[^\p{L}\p{N}_]"

# White space as Python's str.isspace() sees it.
WS = (r"[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
      r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")

# Shortest parenthesised and angle-bracketed spans.
PAREN_SPAN = r"\([^)]*\)"
ANGLE_SPAN = r"<[^>]*>"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space (Unicode aware)."""
    return F.regexp_replace(col_(c), f"^{WS}+|{WS}+$", "")


def keyword_words(title_short: Column | str, authors: Column | str,
                  stop_words: list[str] | None = None) -> Column:
    """Words of the keyword query for a title and author string, in order.

    Lower-case ``title_short + ' ' + authors``; replace each shortest
    ``(...)`` and then each ``<...>`` with a space; split on white space and
    drop stop words; split what is left on non-word runs and drop empties.
    Stop words are removed before punctuation, so ``dr. seuss`` keeps ``dr``.
    """
    stops = list(config.STOP_WORDS if stop_words is None else stop_words)
    s = F.lower(F.concat(col_(title_short), F.lit(" "), col_(authors)))
    s = F.regexp_replace(s, PAREN_SPAN, " ")
    s = F.regexp_replace(s, ANGLE_SPAN, " ")
    pieces = F.split(s, f"{WS}+")
    kept = F.filter(pieces, lambda x: ~x.isin(stops))
    # Joined again, so that the text is split once and not word by word.
    return F.filter(F.split(F.array_join(kept, " "), NON_WORD_RUN), lambda x: x != "")


def render_query(words: Column) -> Column:
    """``(w1%20w2...)``: the URL form of a word list."""
    return F.concat(F.lit("("), F.array_join(words, "%20"), F.lit(")"))


def query_words(query: Column | str) -> Column:
    """Words of a rendered query, in stored order, repeats kept."""
    inner = F.regexp_extract(col_(query), r"^\((.*)\)$", 1)
    return F.filter(F.split(inner, "%20"), lambda x: x != "")


def canonical_key(query: Column | str) -> Column:
    """The order-free key: the query's words sorted by code point, repeats kept."""
    return render_query(F.array_sort(query_words(query)))


def author_word_set(authors: Column | str) -> Column:
    """Author words for the author-only test: commas and full stops deleted,
    split on single spaces (empty pieces count), as a sorted set."""
    cleaned = F.regexp_replace(F.lower(col_(authors)), "[,.]", "")
    return F.array_sort(F.array_distinct(F.split(cleaned, " ")))


def post_words(text: Column | str) -> Column:
    """Distinct words of a post: lower-cased, split on non-word runs."""
    words = F.split(F.lower(col_(text)), NON_WORD_RUN)
    return F.array_distinct(F.filter(words, lambda x: x != ""))


def short_title(title: Column | str) -> Column:
    """Text of a title before its first colon, untrimmed."""
    return F.substring_index(col_(title), ":", 1)


def title_key(title: Column | str) -> Column:
    """Each non-word character replaced by one space; case and spacing kept."""
    return F.regexp_replace(col_(title), NON_WORD_CHAR, " ")


def display_author(authors: Column | str) -> Column:
    """'Last, First' becomes 'First Last'; later comma parts are discarded."""
    parts = F.split(col_(authors), ", ")
    flipped = F.when(
        F.size(parts) >= 2,
        F.concat(F.get(parts, 1), F.lit(" "), F.get(parts, 0)),
    ).otherwise(col_(authors))
    return strip_ws(flipped)


def leading_year(date_published: Column | str) -> Column:
    """The first four characters of a date read as an integer, else NULL."""
    head = strip_ws(F.substring(col_(date_published), 1, 4))
    return F.when(head.rlike(r"^[+-]?[0-9]+$"), head.try_cast("int"))


def remove_parens(title: Column | str) -> Column:
    """Every shortest '(...)' removed, then white space stripped."""
    return strip_ws(F.regexp_replace(col_(title), PAREN_SPAN, ""))


def request_url(query: Column | str, prefix: str = config.COUNT_PREFIX) -> Column:
    return F.concat(F.lit(prefix), col_(query))


def query_of_url(url: Column | str, prefix: str = config.COUNT_PREFIX) -> Column:
    """The query after the count prefix, or NULL when the URL lacks it."""
    u = col_(url)
    return F.when(u.startswith(prefix), F.substring(u, len(prefix) + 1, 1 << 30))
