"""The main text of a web page, found by scoring its element tree.

Paragraphs give points for their length and commas to the elements around
them; links take points away. The element with the most points is the
article. Menus, adverts, forms and the like are left out beforehand, unless
the article itself stands in one, as in a form around the whole page.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curveworks.llm.common import read_table
from curveworks.session import ship_package

#: Elements that never hold article text.
LEFT_OUT = frozenset("head title script style noscript template nav footer aside form button select textarea input "
                     "iframe object svg canvas audio video dialog menu".split())
#: Words in an element's class, id or role that mark it as no part of the article ...
OTHER = frozenset("ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion cookie "
                  "cookies consent gdpr notice alert newsletter subscribe subscription popup modal overlay sidebar side "
                  "rail widget menu nav navbar navigation breadcrumb breadcrumbs pagination pager footer header masthead "
                  "comment comments commentlist disqus respond replies reply share sharing social related recommended "
                  "complementary contentinfo search dialog toolbar login signup".split())
#: ... unless one of these stands beside them ...
OWN = frozenset("article content main body entry post story text".split())
#: ... and the name doesn't end in one of these, as post-comments does.
AFTER = frozenset("comment comments commentlist disqus respond replies footer share sharing social related recommended "
                  "newsletter subscribe sidebar nav navigation pagination".split())
#: Characters that make a paragraph. With less text outside, an article is looked for in what was left out.
PARAGRAPH = 80
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby "
                   "s samp small span strike strong sub sup time tt u var wbr td th".split())
PARAGRAPHS = frozenset("p pre blockquote li dd dt tr h1 h2 h3 h4 h5 h6 figcaption caption".split())
#: What an opening tag closes first, if it is open.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}, "body": {"head"}}
#: Elements beyond which no tag closes another by implication.
SCOPES = frozenset("ul ol dl table article section div main body html blockquote td th nav aside header footer form".split())

SPACE = re.compile(r"\s+")


class Page(HTMLParser):
    """The page's elements in order, and its text in blocks.

    ``tags``, ``parents``, ``ends`` and ``kinds`` describe element i: its name,
    its parent, the first element after it that is not within it, and its
    class. ``blocks``
    are (element, parts, characters within links). ``doubtful`` has the forms
    and the elements left out for their class, id or role, each with its
    characters outside links and whether an article or main heading is in it;
    those in ``kept`` are not left out.
    """

    def __init__(self, html: str, kept: frozenset = frozenset()):
        super().__init__(convert_charrefs=True)
        self.kept, self.doubtful, self.doubted, self.silent, self.leads = kept, {}, 0, 0, False
        self.tags, self.parents, self.ends, self.kinds, self.open = ["#page"], [0], [0], [""], [0]
        self.blocks: list[list] = []
        self.fresh, self.hidden, self.links, self.articles = True, 0, 0, 0
        self.feed(html)
        self.close()
        self.shut(1)
        self.ends[0] = len(self.tags)

    def other(self, tag: str, attributes: list) -> bool:
        """Whether an element is no part of an article."""
        return self.never(tag, attributes) or len(self.tags) not in self.kept and self.unlikely(tag, attributes)

    def never(self, tag: str, attributes: list) -> bool:
        """Whether an element can't hold an article, by its name or because it isn't shown."""
        if tag in LEFT_OUT and tag != "form" or tag == "header" and not self.articles:
            return True
        if not attributes or tag in ("html", "body", "article", "main"):
            return False
        found = dict(attributes)
        return "hidden" in found or found.get("aria-hidden") == "true" or "display:none" in (
            found.get("style") or "").replace(" ", "").lower()

    def unlikely(self, tag: str, attributes: list) -> bool:
        """Whether an element is a form or marked as no part of an article."""
        if tag == "form":
            return True
        if not attributes or tag in ("html", "body", "article", "main"):
            return False
        found = dict(attributes)
        names = re.sub(r"([a-z])([A-Z])", r"\1-\2", " ".join(found.get(k) or "" for k in ("class", "id", "role"))).lower().split()
        parts = [[w for w in re.split(r"[^a-z]+", name) if w] for name in names]
        words = {w for p in parts for w in p}
        return bool(words & OTHER) and (not words & OWN or any(p[-1] in AFTER and p[0] in OWN for p in parts if len(p) > 1))

    def handle_starttag(self, tag: str, attributes: list) -> None:
        if tag not in INLINE:
            self.fresh = True
            self.imply(CLOSES.get(tag, {"p"}) | {"p"})
        elif tag in CLOSES:
            self.imply(CLOSES[tag])
        if tag in VOID or tag in ("td", "th"):
            self.handle_data(" ")
        if tag in VOID:
            return
        left_out = bool(self.hidden) or self.other(tag, attributes)
        if left_out and not self.silent:
            if self.never(tag, attributes):
                self.silent = len(self.open)
            elif not self.hidden:
                self.doubted = len(self.tags)
                self.doubtful[self.doubted] = [0, False]
        if tag in ("article", "main", "h1") and not self.silent:
            if left_out:
                self.doubtful[self.doubted][1] = True
            else:
                self.leads = True
        self.open.append(len(self.tags))
        self.tags.append(tag)
        self.parents.append(self.open[-2])
        self.ends.append(0)
        self.kinds.append(dict(attributes).get("class") or "" if attributes else "")
        self.hidden += left_out
        self.links += tag == "a"
        self.articles += tag in ("article", "main")

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.fresh = True
        for depth in range(len(self.open) - 1, 0, -1):
            if self.tags[self.open[depth]] == tag:
                self.shut(depth)
                return
            if tag in INLINE and self.tags[self.open[depth]] in SCOPES:
                return

    def imply(self, closed: set) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.tags[self.open[depth]]
            if tag in closed:
                self.shut(depth)
                return
            if tag in SCOPES:
                return

    def shut(self, depth: int) -> None:
        """Close the open elements from ``depth`` on."""
        for element in self.open[depth:]:
            self.ends[element] = len(self.tags)
            self.links -= self.tags[element] == "a"
            self.articles -= self.tags[element] in ("article", "main")
        self.hidden = max(0, self.hidden - len(self.open[depth:]))
        del self.open[depth:]
        if depth <= self.silent:
            self.silent = 0

    def handle_data(self, data: str) -> None:
        if self.hidden and not self.silent and not self.links:
            self.doubtful[self.doubted][0] += len(data.strip())
        if self.hidden or self.fresh and data.isspace():
            return
        if self.fresh:
            holder = next(e for e in reversed(self.open) if self.tags[e] not in INLINE)
            self.blocks.append([holder, [], 0])
            self.fresh = False
        self.blocks[-1][1].append(data)
        if self.links:
            self.blocks[-1][2] += len(data.strip())


def whole_page(html: str) -> Page:
    """The page, with a doubtful element kept if it holds most of the text and
    the rest has no paragraph, or no article or main heading while it has one."""
    page = Page(html)
    while page.doubtful:
        element, (size, leads) = max(page.doubtful.items(), key=lambda item: item[1][0])
        outside = [len("".join(parts).strip()) - linked for _, parts, linked in page.blocks]
        most = size > PARAGRAPH and 2 * size > sum(outside) + sum(n for n, _ in page.doubtful.values())
        if not most or max(outside, default=0) > PARAGRAPH and (page.leads or not leads):
            break
        page = Page(html, page.kept | {element})
    return page


def main_text(html: str) -> str:
    """The article's blocks in page order, with an empty line between two."""
    page = whole_page(html)
    blocks = [(holder, SPACE.sub(" ", "".join(parts)).strip(), linked) for holder, parts, linked in page.blocks]
    blocks = [b for b in blocks if b[1]]
    points: dict[int, float] = {}
    sizes: dict[int, list[int]] = {}
    for holder, text, linked in blocks:
        worth = 1 + text.count(",") + min(len(text) / 100, 3)
        around = page.parents[holder] if page.tags[holder] in PARAGRAPHS else holder
        for element, part in ((around, 1.0), (page.parents[around], 0.5)):
            points[element] = points.get(element, 0) + worth * part
            size = sizes.setdefault(element, [0, 0])
            size[0] += len(text)
            size[1] += linked
    if not points:
        return ""
    scores = {e: p * (1 - min(1, sizes[e][1] / sizes[e][0])) for e, p in points.items()}
    best = max(scores, key=lambda e: (scores[e], -e))
    above = best
    while above and page.tags[above] not in ("article", "main"):
        above = page.parents[above]
    best = above or best  # an article is kept whole
    kept = {best}
    if best:
        kept |= {e for e, score in scores.items() if e and page.parents[e] == page.parents[best]
                 and score >= max(10, scores.get(best, 0) / 5)}
        # Further sections of the same kind belong to it, however short, unless links fill them.
        kept |= {e for e, (size, linked) in sizes.items() if e > min(kept) and page.parents[e] == page.parents[best]
                 and page.tags[e] == page.tags[best] and page.kinds[e] == page.kinds[best]
                 and (page.kinds[e] or page.tags[e] == "section") and linked < size / 4}
    spans = [(e, max(page.ends[e], e + 1)) for e in kept]

    def belongs(holder: int, text: str, linked: int) -> bool:
        if any(first <= holder < end for first, end in spans):
            return True
        beside = best and page.parents[holder] == page.parents[best]
        return bool(beside and linked < len(text) / 4 and (page.tags[holder] == "h1" or page.tags[holder] == "p"
                                                          and len(text) > 80))

    return "\n\n".join(text for holder, text, linked in blocks if belongs(holder, text, linked))


def extract_main_text(html: Column) -> Column:
    """A page's main text; empty for a null or empty page or one without text."""

    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    return F.pandas_udf(extract, "string")(F.coalesce(html, F.lit("")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, with its length in code points."""
    ship_package(spark)
    pages = read_table(spark, folder, "pages")
    texts = pages.select("page_id", "url", extract_main_text(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
