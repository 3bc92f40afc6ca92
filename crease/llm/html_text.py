"""Extract the main text of web pages.

The parser's events give the page's blocks in order, with the text and the tags
of each. Blocks with much text for their tags, smoothed over their neighbours,
cluster apart from menus and notices. The article, main or content element
around them is the content region, and all its own blocks are kept, short and
linked ones included. Without such an element, the region grows for as long as
what it gains isn't mostly links.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField

from crease.llm.arrays import map_texts

SMOOTHING_BLOCKS = 1.5
REGION_SHARE = 0.8
# An article beside the main one with less text of its own is a teaser.
ARTICLE_CHARS = 200

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strike "
             "strong sub sup time tt u var wbr br".split())
SKIPPED = set("script style noscript template head title nav footer aside form button select textarea iframe "
              "object svg canvas dialog menu".split())
# Of these, the ones that may turn out to be a wrapper around the article.
WRAPPERS = {"nav", "footer", "aside", "form", "button", "dialog", "menu"}
REGIONS = {"article", "main"}
# Elements of the text itself, and names that mark some of them as important.
PARAGRAPHS = set("p li dd dt td th pre blockquote h1 h2 h3 h4 h5 h6".split())
REMARK = re.compile(r"(?:alerts?|notices?)(?:[-_]\w+)*", re.I)
# Names, as a whole class, id or role, of elements that hold the content.
CONTENT = re.compile(r"(?:(?:main|page|post|entry|article|story|site|body)[-_]?)?content|(?:post|entry|article|story)[-_]?body"
                     r"|main|article|post|entry|story", re.I)
# The same for parts of the page that aren't content: one of these words, alone or
# with words for its place or form. "has-sidebar" or "icon-search" name something else.
PART = (r"(?:ads?|adverts?|advertisements?|sponsor(?:ed|s)?|promos?|banners?|cookies?|consent|gdpr|notices?|alerts?"
        r"|pop-?ups?|modals?|newsletters?|subscribe|comments?|disqus|replies|sidebars?|side-?bar|widgets?|menus?|nav|navbar"
        r"|navigation|breadcrumbs?|pagination|pager|footers?|site-?header|masthead|contentinfo|complementary|search|share"
        r"|sharing|social|related(?:-content)?|recommended|hidden|skip-?link)")
PLACE = (r"(?:site|page|main|global|top|bottom|left|right|primary|secondary|header|mobile|desktop|sticky|fixed|post|article"
         r"|entry|blog|user)")
FORM = (r"(?:area|bar|box|block|section|container|wrapper|wrap|inner|list|items?|links?|buttons?|icons?|form|posts|articles"
        r"|stories|text|title|message|overlay|slot|unit|top|bottom|left|right|primary|secondary|\d[\dx]*)")
FURNITURE = re.compile(rf"(?:{PLACE}[-_]+)*{PART}(?:[-_]+(?:{PART}|{FORM}))*", re.I)


def names_of(attrs: list) -> list[str]:
    """The classes, the id and the role of an element."""
    return [name for k, v in attrs if k in ("class", "id", "role") for name in (v or "").split()]


class Blocks(HTMLParser):
    """The blocks of a page: text, number of tags, characters in links, and the elements around each.

    Elements are numbered in order. Those in ``spared`` are read even if they look like furniture.
    """

    def __init__(self, spared: frozenset[int] = frozenset()):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int]] = []
        self.found: list[tuple[str, int, int, tuple[int, ...]]] = []
        self.text: list[str] = []
        self.tags = self.linked = self.number = self.links = 0
        self.skipping = 0
        self.spared = spared
        # Elements that hold the content, by tag or by name, and those around an article that was skipped.
        self.regions: set[int] = set()
        self.contents: set[int] = set()
        self.around_main: set[int] = set()
        self.around_article: set[int] = set()
        self.forms: set[int] = set()

    def flush(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.found.append((text, max(1, self.tags), self.linked, tuple(n for _, n in self.open)))
            self.tags = 0
        self.text, self.linked = [], 0

    def furniture(self, tag: str, attrs: list) -> bool:
        if tag in SKIPPED:
            return tag not in WRAPPERS or self.number not in self.spared
        if self.number in self.spared:
            return False
        if tag == "header":
            return not any(t in REGIONS for t, _ in self.open)
        if tag in REGIONS or tag in ("html", "body"):
            return False
        if any(k == "hidden" for k, _ in attrs):
            return True
        inside = tag in PARAGRAPHS and any(t in REGIONS for t, _ in self.open)
        return any(not (inside and REMARK.fullmatch(n)) for n in names_of(attrs) if FURNITURE.fullmatch(n))

    def handle_starttag(self, tag: str, attrs: list) -> None:
        self.tags += not self.skipping
        if tag in VOID:
            if not self.skipping and (tag == "br" or tag not in INLINE):
                self.text.append(" ")
            return
        if tag not in INLINE:
            if not self.skipping:
                self.flush()
            # These end an element of their own kind that was left open.
            if tag in ("p", "li", "tr", "td", "th", "dt", "dd", "option"):
                self.leave(tag, {"ul", "ol", "dl", "table", "div", "article", "section", "main", "body", "blockquote"})
        self.number += 1
        if tag in REGIONS and self.skipping:
            if not any(t in REGIONS for t, _ in self.open):
                (self.around_main if tag == "main" else self.around_article).update(n for _, n in self.open)
        elif tag in REGIONS:
            self.regions.add(self.number)
        elif tag not in INLINE and tag not in ("html", "body") and any(map(CONTENT.fullmatch, names_of(attrs))):
            self.contents.add(self.number)
        hidden = not self.skipping and self.furniture(tag, attrs)
        self.open.append((tag, self.number))
        if hidden:
            self.skipping = self.number
            if tag == "form":
                self.forms.add(self.number)
        self.links += tag == "a"

    def leave(self, tag: str, within: set[str] = frozenset()) -> None:
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                if self.skipping and self.skipping >= self.open[i][1]:
                    self.skipping = 0
                    if tag not in INLINE:
                        self.flush()
                        self.tags = 0
                self.links -= sum(t == "a" for t, _ in self.open[i:])
                del self.open[i:]
                return
            if self.open[i][0] in within:
                return

    def handle_endtag(self, tag: str) -> None:
        self.tags += not self.skipping
        if tag not in INLINE and not self.skipping:
            self.flush()
        self.leave(tag)

    def handle_data(self, data: str) -> None:
        if not self.skipping:
            self.text.append(data)
            if self.links:
                self.linked += len(data)


def content_blocks(ratios: np.ndarray) -> np.ndarray:
    """Which blocks have much text for their tags: smoothed ratios in two clusters, split half way."""
    reach = int(3 * SMOOTHING_BLOCKS)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / SMOOTHING_BLOCKS) ** 2)
    smooth = np.convolve(ratios, kernel)[reach: reach + len(ratios)]
    smooth /= np.convolve(np.ones(len(ratios)), kernel)[reach: reach + len(ratios)]
    cut = (smooth.min() + smooth.max()) / 2
    for _ in range(20):
        low, high = smooth[smooth < cut], smooth[smooth >= cut]
        if not len(low):
            break
        new = (low.mean() + high.mean()) / 2
        if abs(new - cut) < 1e-6:
            break
        cut = new
    return smooth >= cut


def read_blocks(html: str, spared: frozenset[int] = frozenset()) -> Blocks:
    """Parse a page."""
    parser = Blocks(spared)
    # A marked section is a comment in HTML, but not to the parser.
    parser.feed(html.replace("<![", "<! ["))
    parser.close()
    parser.skipping = 0
    parser.flush()
    return parser


def page_blocks(html: str) -> Blocks:
    """Parse a page without its furniture; what looks like furniture but wraps the article is read.

    Comments and teasers can be articles too. So an article in furniture counts
    only if there is none elsewhere, and if it has most of the text.
    """
    parser = read_blocks(html)
    if parser.around_main:
        parser = read_blocks(html, frozenset(parser.around_main))
    # Some sites wrap the whole page in a form.
    for wrappers in (parser.around_article, parser.forms):
        if wrappers and not parser.regions:
            more = read_blocks(html, parser.spared | wrappers)
            if sum(len(b[0]) for b in more.found) > 2 * sum(len(b[0]) for b in parser.found):
                return more
    return parser


def main_text(html: str) -> str:
    """The article of a page: its blocks joined by blank lines."""
    parser = page_blocks(html)
    found = parser.found
    if not found:
        return ""
    # Short blocks that are links, as in menus, don't tell where the content is.
    menu = [b[2] >= 0.9 * len(b[0]) and len(b[0]) < 80 for b in found]
    blocks = [b for b, m in zip(found, menu) if not m] or found
    sizes = np.array([len(b[0]) for b in blocks], float)
    chosen = content_blocks(sizes / np.array([b[1] for b in blocks]))
    # The innermost element around most of the chosen text.
    held: dict[int, float] = {}
    for block, size, there in zip(blocks, sizes, chosen):
        if there:
            for element in block[3]:
                held[element] = held.get(element, 0) + size
    enough = REGION_SHARE * sizes[chosen].sum()
    region = max((e for e, size in held.items() if size >= enough), default=0)
    around = next((b[3][:b[3].index(region) + 1] for b in blocks if region in b[3]), ())
    content = [e for e in around if e in parser.regions] or [e for e in around if e in parser.contents]
    region = min(content, default=region)
    if region in parser.regions:
        # Articles beside it belong to the page's text, too, unless they are mere teasers.
        place, beside = around[:around.index(region)], dict.fromkeys(parser.regions, 0)
        for text, _, linked, elements in found:
            if elements[:len(place)] == place and len(elements) > len(place) and elements[len(place)] in beside:
                beside[elements[len(place)]] += len(text) - linked
        articles = {region} | {e for e, size in beside.items() if size >= ARTICLE_CHARS}
        return "\n\n".join(b[0] for b in found if not articles.isdisjoint(b[3]))
    # A link by itself may be a heading; several in a row are a menu.
    runs = [m and (a or b) for a, m, b in zip([False, *menu], menu, [*menu[1:], False])]
    # Titles and leads may stand beside the region, but so may menus.
    for element in [*reversed([e for e in around if e < region]), 0]:
        gained = [(len(b[0]), r) for b, r in zip(found, runs) if region not in b[3] and (not element or element in b[3])]
        if region and 2 * sum(n for n, r in gained if r) > sum(n for n, _ in gained):
            break
        region = element
    inside = [not region or region in b[3] for b in found]
    if not content and not all(menu):
        inside = [i and not r for i, r in zip(inside, runs)]
    return "\n\n".join(b[0] for b, i in zip(found, inside) if i)


def extract_pages(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """``text`` and ``n_chars`` (code points) of every page; null, empty and text-free pages give an empty text.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles
    and comments are left out. White space in a block becomes one space.
    """
    fields = [StructField("text", StringType()), StructField("n_chars", LongType())]

    def start():
        def extract(columns):
            texts = [main_text(h) if h else "" for h in columns[0]]
            return range(len(texts)), [texts, list(map(len, texts))]

        return extract

    return map_texts(pages, [id_col, html_col], fields, start)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    keyed = pages.select(F.struct("page_id", "url").alias("page"), "html")
    return extract_pages(keyed, "page").select("page.page_id", "page.url", "text", "n_chars")
