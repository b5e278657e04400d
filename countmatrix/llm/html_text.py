"""Main text of web pages by text density.

A streaming parser turns a page into lines, one per block of text, each with the
number of tags that it took.  The ratio of text to tags is smoothed over
neighbouring lines; the lines above a threshold set by the page's own spread are
content.  They only say where the article is: the element that holds them all is
then taken whole, with its short sections, lists of links and captions.

Elements that are never article text (menus, forms, scripts and so on) are left
out, by tag or by name.  A class, id or role names another part only as a whole:
"share-buttons" and "ad" do, "market-share" and "copyright-law" don't.  Such a name
doesn't count for a wrapper with more than half of the page's text, which may be
named after what it has beside the article.  If its name has no other words, it
must also hold the page's heading, its main element or all of its text: an
advertisement can be longer than the article.
"""

from __future__ import annotations

import os
import re
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countmatrix.sources.tables import read_table

# Elements without article text.
LEFT_OUT = frozenset("script style noscript template head title nav footer aside form button select textarea "
                     "input iframe svg canvas object audio video dialog menu".split())
# Words that name something other than the article.
OTHER_PARTS = frozenset("ad ads advert advertisement adverts banner sponsor sponsored promo cookie cookies consent notice "
                        "notices alert popup modal newsletter subscribe signup login nav navbar navigation menu breadcrumb "
                        "breadcrumbs sidebar aside widget footer header masthead comment comments disqus replies related "
                        "recommended share sharing social toolbar pagination pager copyright legal disclaimer".split())
# Words that say where or in what form such a part stands.
PLACES = frozenset("area article bar blog block bottom box button buttons col column container content count entry floating "
                   "form global group head heading icon icons inner item items left link links list main module outer page "
                   "panel post primary reader row secondary section site slot sticky text title top unit user wrap wrapper "
                   "right".split())
BLOCKS = frozenset("address article blockquote body center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 "
                   "h5 h6 header hr html li main ol p pre section summary table tbody td tfoot th thead tr ul".split())
HOLDERS = frozenset("article blockquote body center details div dl figure header html main ol section table tbody td "
                    "tfoot th thead tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())


# Elements that hold a whole page.
PAGE = frozenset(("", "html", "body"))


def names_other_part(name: str) -> bool:
    """Whether one class, id or role, such as "share-buttons", as a whole names something beside the article."""
    words = set(re.findall("[a-z]+", name))
    other = words & OTHER_PARTS
    if other == {"header"} and words & {"article", "blog", "entry", "post"}:
        return False
    return bool(other) and words <= OTHER_PARTS | PLACES


class Lines(HTMLParser):
    """Collects lines as [text parts, tags, containers]; a part is (text, in a link, innermost named element)."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, bool]] = []
        # Elements named as other than the article: the one around each, its text's size, and those now open.
        self.around, self.held, self.named = [0], [0], [0]
        # Whether each may be a wrapper of the article.
        self.wraps = [True]
        # Containers now open, and the tag of each container.
        self.holders: list[int] = [0]
        self.holder_tags = [""]
        self.lines: list[list] = []
        self.skipped = self.links = 0
        self.fresh()

    def fresh(self) -> None:
        self.line = [[], 0, tuple(self.holders)]
        self.lines.append(self.line)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
        if tag in VOID:
            self.line[1] += 1
            if tag == "hr":
                self.fresh()
            return
        if tag == "p" or tag == "li":
            self.close_sibling(tag)
        skip = tag in LEFT_OUT or (tag == "header" and not any(t == "article" for t, *_ in self.open))
        other = False
        if not skip and tag not in ("html", "body", "article", "main"):
            named = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).lower()
            words = set(re.findall("[a-z]+", named))
            other = any(map(names_other_part, named.split()))
        if other:
            self.wraps.append(not words <= OTHER_PARTS)
            self.around.append(self.named[-1])
            self.named.append(len(self.held))
            self.held.append(0)
        if tag in ("h1", "main"):
            self.wraps[self.named[-1]] = True
        self.open.append((tag, skip, other))
        self.skipped += skip
        self.links += tag == "a"
        if tag in HOLDERS:
            self.holders.append(len(self.holder_tags))
            self.holder_tags.append(tag)
        if tag in BLOCKS:
            self.fresh()
        self.line[1] += 1

    def close_sibling(self, tag: str) -> None:
        """An open paragraph or list item ends where the next begins."""
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                return self.end_from(at)
            if self.open[at][0] in HOLDERS:
                return None
        return None

    def end_from(self, at: int) -> None:
        for tag, skip, other in self.open[at:]:
            self.skipped -= skip
            if other:
                self.named.pop()
            self.links -= tag == "a"
            if tag in HOLDERS:
                self.holders.pop()
        del self.open[at:]

    def handle_endtag(self, tag: str) -> None:
        self.line[1] += 1
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                self.end_from(at)
                break
        if tag in BLOCKS:
            self.fresh()

    def handle_data(self, data: str) -> None:
        if not self.skipped:
            self.line[0].append((data, self.links > 0, self.named[-1]))
            self.held[self.named[-1]] += len(data.strip())

    def article_lines(self) -> list[tuple[str, int, int, tuple[int, ...]]]:
        """(text, tags, link characters, containers) of the lines with text, without elements named as something else."""
        held, wraps, total = self.held.copy(), self.wraps.copy(), sum(self.held)
        for i in range(len(held) - 1, 0, -1):
            held[self.around[i]] += held[i]
            wraps[self.around[i]] |= wraps[i] and 2 * held[i] > total
        kept = [True]
        for i in range(1, len(held)):
            kept.append(kept[self.around[i]] and 2 * held[i] > total and (wraps[i] or held[i] == total))
        lines = []
        for parts, tags, where in self.lines:
            parts = [p for p in parts if kept[p[2]]]
            text = " ".join("".join(p[0] for p in parts).split())
            if text:
                lines.append((text, tags, sum(len(p[0]) for p in parts if p[1]), where))
        return lines


def main_text(html: str | None, width: float = 1.0, spread: float = 0.5) -> str:
    """The article of one page: blocks in page order, joined by an empty line.

    White space inside a block becomes one space.  Null, empty and text-free
    pages give an empty string.  Unclosed elements end with their parent.
    """
    parser = Lines()
    parser.feed(html or "")
    parser.close()
    lines = parser.article_lines()
    if not lines:
        return ""
    size = np.array([len(x[0]) for x in lines], float)
    ratio = size / np.maximum(1, [x[1] for x in lines])
    reach = int(np.ceil(3 * width))
    bell = np.exp(-0.5 * (np.arange(-reach, reach + 1) / width) ** 2)
    weight = np.convolve(np.ones(len(lines)), bell)[reach:-reach]
    smooth = np.convolve(ratio, bell)[reach:-reach] / weight
    paths, tags = [x[3] for x in lines], parser.holder_tags
    in_article = np.array([any(tags[h] in ("article", "main") for h in p) for p in paths])
    in_links = np.array([x[2] for x in lines], float)
    chosen = (smooth >= min(spread * smooth.std(), smooth.max())) & (ratio >= min(ratio.max(), smooth.std()))
    chosen &= in_article | (in_links < 0.6 * size)
    if 2 * size[chosen & in_article].sum() > size[chosen].sum():
        chosen &= in_article
    if not chosen.any():
        return ""
    region = article_region([p for p, c in zip(paths, chosen, strict=True) if c], paths, size, tags)
    depth = len(region)
    if tags[region[-1]] not in PAGE:
        return "\n\n".join(x[0] for x in lines if x[3][:depth] == region)
    # The page itself holds the article: take its loose lines and those of its parts that have content.
    parts = {p[:depth + 1] for p, c in zip(paths, chosen, strict=True) if c}
    text_of: dict[tuple[int, ...], np.ndarray] = {}
    for p, n, linked in zip(paths, size, in_links, strict=True):
        text_of[p[:depth + 1]] = text_of.get(p[:depth + 1], np.zeros(2)) + (n, linked)
    kept = []
    for text, _, _, path in lines:
        part = path[:depth + 1]
        total, linked = text_of[part]
        if part in parts or part == region or (tags[part[-1]] in ("article", "main", "section") and linked < 0.6 * total):
            kept.append(text)
    return "\n\n".join(kept)


def article_region(content: list[tuple[int, ...]], paths: list[tuple[int, ...]], size: np.ndarray, tags: list[str]) -> tuple[int, ...]:
    """The path of the element that holds the article, given the containers of its content and of all lines.

    That is the article or main element around all content, if there is one.
    Otherwise it is the smallest element with all content, or one around that
    which it fills for more than half.
    """
    region = tuple(os.path.commonprefix(content))
    for wanted in ("article", "main"):
        for depth in range(len(region), 0, -1):
            if tags[region[depth - 1]] == wanted:
                return region[:depth]
    held = lambda around: sum(n for p, n in zip(paths, size, strict=True) if p[:len(around)] == around)
    while tags[region[-1]] not in PAGE and 2 * held(region) > held(region[:-1]):
        # Right below the page, only a section has more of the article beside it.
        if tags[region[-2]] in PAGE and tags[region[-1]] != "section":
            break
        region = region[:-1]
    return region


def extract_main_text(pages: DataFrame, html: str = "html", into: str = "text") -> DataFrame:
    """Add each page's main text as column ``into``; all other columns stay."""
    @F.pandas_udf("string")
    def extract(column: pd.Series) -> pd.Series:
        return column.map(main_text, na_action=None)

    return pages.withColumn(into, extract(F.col(html)))


def extract_pages_job(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
