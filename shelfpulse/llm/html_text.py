"""Main text of web pages by two-pass block rules.

A page is cut into blocks, the text between block-level tags.  The first pass
judges each block alone by its share of stop words, its length and its share
of link text.  Short blocks give too little evidence, so the second pass hands
them the label of the nearest block that the first pass decided.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be by for from in is it of on or that the this to was with
au aux avec ce dans de des du elle en est et il la le les par pas pour que qui sur un une
auf als das dem den der die ein eine er es für im ist mit nicht sich sie und von zu
al como con del el esta los las lo más no para por se su una y
""".split())

BLOCK_TAGS = frozenset("""
address article aside blockquote body center dd details dialog div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section
summary table tbody tfoot thead title tr ul
""".split())
#: Tags between which white space separates words without ending the block.
SPACE_TAGS = frozenset(["br", "td", "th", "img"])
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that never hold article text.
SKIP_TAGS = frozenset("""
aside button dialog footer form head iframe menu nav noscript script select style svg template
textarea title
""".split())
#: Words in class, id or role that mark page furniture.
SKIP_NAMES = frozenset("""
ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments
consent contentinfo cookie cookies disclaimer disqus footer masthead menu nav navbar navigation
newsletter notice notices popup promo promoted promotion related replies share sharing sidebar
social sponsor sponsored subscribe toolbar widget
""".split())

#: Elements whose content is text up to their closing tag, whatever it looks like.
TEXT_TAGS = frozenset("script style textarea title".split())

LONG, SHORT = 30, 10  # words
STOP_HIGH, STOP_LOW = 0.25, 0.1
LINKS_HIGH = 0.5

GOOD, BAD = True, False


@dataclass
class Block:
    text: str
    link_chars: int
    in_article: bool
    skipped: bool
    heading: bool = False


#: A tag's name, and the rest of the tag with its quoted values.  Nothing is tried twice.
TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"'=]++|=\s*+(?:"[^"]*+"|'[^']*+')?|["'])*+)>""")
ATTRIBUTE = re.compile(r"""([^\s/=>"']++)\s*+(?:=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>"']++)))?""")


def tokens(html: str) -> Iterator[tuple[str, str, str]]:
    """The page as ("text", "", text), ("start", name, attributes) and ("end", name, "").

    Comments, declarations and marked sections are passed over.  A tag, comment
    or text element that never closes is searched for an end only once, so the
    time taken grows with the page.
    """
    at, missing = 0, set()

    def find(end: str, start: int) -> int:
        """The place of ``end``, or -1 without looking again once it was missing."""
        place = -1 if end in missing else html.find(end, start)
        if place < 0:
            missing.add(end)
        return place

    while at < len(html):
        opened = html.find("<", at)
        if opened < 0:
            opened = len(html)
        if opened > at:
            yield "text", "", html[at:opened]
        after = html[opened + 1:opened + 2]
        if after == "!" or after == "?":
            comment = html.startswith("<!--", opened)
            end = find("-->", opened + 2) if comment else -1
            at = end + 3 if end >= 0 else find(">", opened) + 1 or len(html)
        elif after == "/" or after.isascii() and after.isalpha():
            tag = TAG.match(html, opened) if find(">", opened) >= 0 else None
            if tag:
                at, name = tag.end(), tag[2].lower()
                if tag[1]:
                    yield "end", name, ""
                    continue
                yield "start", name, tag[3]
                if tag[3].endswith("/"):
                    yield "end", name, ""
                elif name in TEXT_TAGS and name not in missing:
                    closing = re.compile(rf"</{name}[\s/>]", re.IGNORECASE).search(html, at)
                    if closing:
                        at = closing.start()
                    else:
                        missing.add(name)
            else:
                at = find(">", opened) + 1 or len(html)  # a page that breaks off inside a tag
        else:
            if opened < len(html):
                yield "text", "", "<"
            at = opened + 1


class BlockParser:
    """Cuts a page into ``Block``s; ``skipped`` marks those inside page furniture."""

    def __init__(self, html: str) -> None:
        self.blocks: list[Block] = []
        self.parts: list[str] = []
        self.link_chars = self.links = self.articles = 0
        self.heading = False
        self.skip, self.depth = "", 0  # the furniture's outermost tag, and how often it is open
        for kind, name, value in tokens(html):
            if kind == "text":
                self.handle_data(unescape(value))
            elif kind == "start":
                self.handle_starttag(name, value)
            else:
                self.handle_endtag(name)
        self.flush()

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append(Block(text, self.link_chars, self.articles > 0, bool(self.skip), self.heading))
        self.parts, self.link_chars = [], 0

    def handle_starttag(self, tag: str, attributes: str) -> None:
        if tag in SPACE_TAGS:
            self.parts.append(" ")
        if tag in BLOCK_TAGS:
            self.flush()
            self.heading = tag in HEADINGS
        if self.skip == "p" and tag in BLOCK_TAGS:
            self.skip = ""  # a paragraph ends where the next block begins
        if self.skip in SKIP_TAGS and tag in ("article", "main", "body"):
            self.skip = ""  # the closing tag is missing
        if self.skip:
            self.depth += tag == self.skip
        elif tag not in VOID_TAGS and (
                tag in SKIP_TAGS or tag == "header" and not self.articles or self.named(tag, attributes)):
            self.flush()
            self.skip, self.depth = tag, 1
        elif tag in ("article", "main"):
            self.articles += 1
        elif tag == "a":
            self.links += 1

    @staticmethod
    def named(tag: str, attributes: str) -> bool:
        """Whether a class, id or role says that the element is page furniture."""
        used = {"article": ("class", "role"), "html": (), "body": (), "main": ()}.get(tag, ("class", "id", "role"))
        words = " ".join(unescape(a[2] or a[3] or a[4] or "") for a in ATTRIBUTE.finditer(attributes)
                         if a[1].lower() in used).lower()
        return bool(words) and not SKIP_NAMES.isdisjoint(re.split(r"[^a-z]+", words))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.flush()
            self.heading = False
        if self.skip:
            self.depth -= tag == self.skip
            if not self.depth:
                self.flush()
                self.skip = ""
        elif tag in ("article", "main"):
            self.articles = max(0, self.articles - 1)
        elif tag == "a":
            self.links = max(0, self.links - 1)

    def handle_data(self, data: str) -> None:
        self.parts.append(data)
        if self.links:
            self.link_chars += len(data)


def stop_share(words: list[str]) -> float:
    return sum(w.strip(".,;:!?\"'()") in STOP_WORDS for w in words) / len(words)


def classify(block: Block, known: bool) -> bool | None:
    """First pass: ``GOOD``, ``BAD``, or None if the block is too short to tell.

    ``known`` says whether the page is in a language with stop words.  If not,
    length and links decide alone.  Headings are often links, so links don't
    count against them.
    """
    words = block.text.lower().split()
    if block.skipped or block.link_chars > LINKS_HIGH * len(block.text) and not block.heading:
        return BAD
    stops = stop_share(words) if known else 1.0
    if len(words) >= SHORT and stops >= STOP_HIGH or len(words) >= LONG and stops >= STOP_LOW:
        return GOOD
    if len(words) >= LONG and not block.in_article:
        return BAD
    return None


def inherit(labels: list[bool | None]) -> list[bool]:
    """Second pass: undecided blocks take the nearest decided label; good wins ties."""
    def distances(order):
        last, out = None, {}
        for i in order:
            if labels[i] is not None:
                last = i
            out[i] = (abs(i - last), not labels[last]) if last is not None else (len(labels) + 1, True)
        return out
    ahead, behind = distances(range(len(labels))), distances(reversed(range(len(labels))))
    return [not min(ahead[i], behind[i])[1] for i in range(len(labels))]


def main_text(html: str | None) -> str:
    """The article's blocks joined by blank lines; empty for a null or empty page.

    Where a page marks its article (``article`` or ``main``), furniture inside
    and everything outside is left out, and undecided blocks take their label
    from blocks of the article alone.  If no block can be found good, as on a
    page of short lines, all that are not bad are kept.
    """
    if not html:
        return ""
    blocks = BlockParser(html).blocks
    if any(b.in_article and not b.skipped for b in blocks):
        blocks = [b for b in blocks if b.in_article and not b.skipped]
    long = [b.text.lower().split() for b in blocks if not b.skipped and len(b.text.split()) >= SHORT]
    known = not long or any(stop_share(words) >= STOP_LOW for words in long)
    labels = [classify(b, known) for b in blocks]
    if GOOD not in labels:
        return "\n\n".join(b.text for b, label in zip(blocks, labels) if label is None)
    return "\n\n".join(b.text for b, good in zip(blocks, inherit(labels)) if good)


def extract(html: Column) -> Column:
    """The main text of each page as a string column, never null."""
    @F.pandas_udf("string")
    def texts(pages: pd.Series) -> pd.Series:
        return pages.map(main_text, na_action=None)

    return texts(html)
