"""Extract the main text of web pages with wrappers learned from pages of the same host.

Pages of a host share a template.  Each page is reduced to a small tree of its block elements,
in which equal siblings (paragraphs, list items) are one node, and the trees are aligned by
simple tree matching.  A text that nearly all pages have at the same node belongs to the
template; what varies from page to page fills a slot and may be content.

Menus, adverts and footers can vary too.  They are told by what their elements say about
themselves (tag, role, class and id), and left out with scripts, forms and comments.  Near
copies of a page count once, so what only they share is no template.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from html import unescape
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import run_dir
from tidemark.sources.tables import persist, read_table

#: Pages of a host that one wrapper is learned from; larger hosts get several.
WRAPPER_PAGES = 400
#: A text belongs to the template if so many different pages have it, and this share of them.
TEMPLATE_PAGES = 4
TEMPLATE_SHARE = 0.8
#: Pages that share so much of their text are near copies and count as one page.
COPY_SHARE = 0.8
#: Elements that are nested deeper share the node above them.
DEPTH = 100

# Elements that are never read, with all they hold.
SKIPPED = "script|style|noscript|template|svg|math|iframe|object|canvas|audio|video|select|textarea|button|title"
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({SKIPPED})\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)(?:>|\Z)|<[a-z/!?][^>]*(?:>|\Z)", re.I | re.S)
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An opening tag ends these elements if they are open in the same container.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th"),
        "tr": ("td", "th", "tr"), "tbody": ("td", "th", "tr", "thead", "tbody"), "tfoot": ("td", "th", "tr", "tbody")}
CONTAINERS = frozenset("article aside blockquote body div dl footer form header html main nav ol section table ul".split())
ASIDE_TAGS = frozenset("nav aside footer form menu dialog head".split())
NAMES = re.compile(r"\b(?:class|id|role|aria-label)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
HIDDEN = re.compile(r"\bhidden\b(?!\s*=\s*[\"']?false)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.I)
# Words that name something else than content.  A class or id says so if it begins with one,
# perhaps after its place: "sidebar-left" and "left-sidebar", but not "has-sidebar" or "content-sidebar-wrap".
PLACE = "(?:(?:site|page|main|left|right|top|bottom|primary|secondary|global|entry|post|article|blog)[-_])?"
ASIDE = (
    r"ads?|advert\w*|adsense|banner|sponsor\w*|promo\w*|menu|nav|navbar|navigation|breadcrumbs?|side-?bar|footer"
    r"|masthead|contentinfo|complementary|copyright|colophon|cookies?|consent|gdpr|notices?|alert|popup"
    r"|modal|overlay|newsletter|subscribe|signup|login|search|share|sharing|social|related|recommended"
    r"|pagination|pager|tags|toolbar|skip-link")
ASIDE_NAME = re.compile(rf"{PLACE}(?:{ASIDE})(?:[-_].*)?|(?:site|page)-header", re.I | re.S)
# A plain "header" is the site's, unless it lies in the main part.
HEAD_NAME = re.compile("header|top-?bar", re.I)
READERS_NAME = re.compile(rf"{PLACE}(?:comments?|disqus|repl(?:y|ies)|respond)(?:[-_].*)?", re.I | re.S)
# Articles carry tags of their topics in their classes; only comments are told by them.
COMMENT = re.compile("comment(?:[-_].*)?", re.I | re.S)
#: What :func:`read_page` notes of text that is never content; other numbers are named elements.
GONE = -1


class Node:
    """The block elements of one label below the same node."""

    __slots__ = ("label", "below")

    def __init__(self, label: str):
        self.label, self.below = label, {}

    def child(self, label: str) -> Node:
        return self.below.setdefault(label, Node(label))

    def shape(self) -> tuple:
        return self.label, tuple(c.shape() for c in self.below.values())

    def walk(self) -> list[Node]:
        return [self, *(n for c in self.below.values() for n in c.walk())]


def read_page(page: str) -> tuple[Node, list[tuple[Node, str, bool]], bool]:
    """The page's tree, its blocks of text that may be content, and whether it marks its main part.

    A block is its node, its text, and whether it lies in the main part.  Elements whose names
    tell of something else are left out, unless they hold most of the page's text.
    """
    root = Node("")
    # Open elements: tag, node of its block, innermost element with such a name, in the main part.
    stack = [("", root, 0, False)]
    open_tags: Counter = Counter()
    blocks, text, at, marked = [], [], 0, False
    around, sizes = [0], [0]  # for each named element the one around it, and the text in it

    def flush() -> None:
        if text:
            _, node, out, main = stack[-1]
            if out != GONE and (words := unescape("".join(text)).split()):
                blocks.append((node, " ".join(words), main, out))
                sizes[out] += len(blocks[-1][1])
            text.clear()

    def close(depth: int) -> None:
        if any(x[0] in BLOCKS for x in stack[depth:]):
            flush()
        open_tags.subtract(x[0] for x in stack[depth:])
        del stack[depth:]

    for m in TOKEN.finditer(page):
        if m.start() > at and stack[-1][2] != GONE:
            text.append(page[at : m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if m[2]:
            if open_tags[tag]:
                close(next(i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag))
            continue
        if tag in BLOCKS:
            ends = ENDS.get(tag, ()) + ("p",)
            for i in range(len(stack) - 1, 0, -1):
                if not any(open_tags[t] for t in ends) or stack[i][0] in CONTAINERS and stack[i][0] not in ends:
                    break
                if stack[i][0] in ends:
                    close(i)
            flush()
        elif tag == "br":
            text.append(" ")
        if tag in VOID or m[4].endswith("/") and tag not in BLOCKS:
            continue
        _, node, out, main = stack[-1]
        own = " ".join(x.strip("\"'") for x in NAMES.findall(m[4])) if m[4] else ""
        if tag in ("article", "main") or re.search(r"(?:^|\s)main(?:$|\s)", own) and "role" in m[4].lower():
            main = marked = True
        told = lambda name: own and tag not in ("html", "body", "main") and any(map(name.fullmatch, own.split()))
        inside = out
        if (out == GONE or tag in ASIDE_TAGS or tag == "header" and not main or m[4] and HIDDEN.search(m[4])
                or told(COMMENT if tag == "article" else READERS_NAME)):
            inside = GONE
        elif tag != "article" and (told(ASIDE_NAME) or not main and told(HEAD_NAME)):
            inside = len(sizes)
            around.append(out), sizes.append(0)
        if inside != out:
            flush()
        if tag in BLOCKS and len(stack) < DEPTH:
            node = node.child(re.sub(r"\d+", "0", f"{tag} {own}"))
        stack.append((tag, node, inside, main))
        open_tags[tag] += 1
    if at < len(page) and stack[-1][2] != GONE:
        text.append(page[at:])
    flush()
    for i in range(len(sizes) - 1, 0, -1):
        sizes[around[i]] += sizes[i]
    kept = [True]
    for i in range(1, len(sizes)):
        kept.append(kept[around[i]] and 2 * sizes[i] > sizes[0])
    return root, [block[:3] for block in blocks if kept[block[3]]], marked


@lru_cache(maxsize=4096)
def match(a: tuple, b: tuple) -> tuple[int, tuple[tuple[int, int], ...]]:
    """Simple tree matching of two shapes: the size of the largest match and its pairs of nodes.

    Nodes are numbered from the root down, left to right.  Matched nodes have equal labels,
    matched parents, and the same order.
    """
    if a[0] != b[0]:
        return 0, ()
    count = lambda t: 1 + sum(map(count, t[1]))
    # Only children whose label the other side has too can match.
    shared = {c[0] for c in a[1]} & {c[0] for c in b[1]}
    below = lambda t: [(n, c) for n, c in zip(accumulate(map(count, t[1]), initial=1), t[1]) if c[0] in shared]
    rows, columns = (below(a), below(b)) if shared else ([], [])
    best = [[0] * (len(columns) + 1) for _ in range(len(rows) + 1)]
    for i, (_, x) in enumerate(rows):
        for j, (_, y) in enumerate(columns):
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + (match(x, y)[0] if x[0] == y[0] else 0))
    pairs, i, j = [(0, 0)], len(rows), len(columns)
    while i and j:
        if best[i][j] == best[i - 1][j]:
            i -= 1
        elif best[i][j] == best[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs += [(p + rows[i][0], q + columns[j][0]) for p, q in match(rows[i][1], columns[j][1])[1]]
    return best[-1][-1] + 1, tuple(pairs)


def without_near_copies(pages: list[frozenset]) -> list[frozenset]:
    """One of each group of pages, given as places with their texts, that share most of their text."""
    size = lambda places: sum(len(text) for _, text in places)
    kept: list[tuple[frozenset, int]] = []
    for page in pages:
        own = size(page)
        if not any(size(page & other) >= COPY_SHARE * max(own, n) for other, n in kept):
            kept.append((page, own))
    return [page for page, _ in kept]


def extract(pages: list[str | None]) -> list[str]:
    """The main text of each of some pages of one host."""
    read = [read_page(p or "") for p in pages]
    shapes = [root.shape() for root, _, _ in read]
    # The most common tree is the one that all others are aligned to.
    model = max(sorted(c := Counter(shapes)), key=c.__getitem__) if shapes else None
    placed = []
    for (root, blocks, _), shape in zip(read, shapes):
        slot = dict(match(shape, model)[1])
        number = {id(n): i for i, n in enumerate(root.walk())}
        places = [(slot.get(number[id(n)], -1), text) for n, text, _ in blocks]
        placed.append(places)
    different = without_near_copies(list(dict.fromkeys(map(frozenset, placed))))
    pages_with = Counter(slot for own in different for slot in {s for s, _ in own})
    pages_of = Counter(place for own in different for place in own)
    template = {p for p, n in pages_of.items() if p[0] >= 0 and n >= max(TEMPLATE_PAGES, TEMPLATE_SHARE * pages_with[p[0]])}
    return [" ".join(text for (_, text, main), place in zip(blocks, places) if place not in template and (main or not marked))
            for (_, blocks, marked), places in zip(read, placed)]


def extract_main_text(df: DataFrame, key: str, url: str, html: str, *, wrapper_pages: int = WRAPPER_PAGES) -> DataFrame:
    """``key``, ``url``, ``text`` and ``n_chars`` for every page.

    Pages are gathered by host, and large hosts are dealt over several wrappers by a hash of
    the key.  Blocks of text are joined by one blank.  Pages without HTML, or with nothing but
    template, have an empty text; pages without a host share their wrappers.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col(f"`{url}`"), "^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    pages = df.select(host.alias("host"), F.col(f"`{key}`").alias("key"), F.col(f"`{url}`").alias("url"), F.col(f"`{html}`").alias("html"))
    large = persist(pages.groupBy("host").agg(F.ceil(F.count("*") / wrapper_pages).alias("parts")).where("parts > 1"),
                    f"{run_dir(df.sparkSession, 'extraction')}/hosts")
    dealt = pages.join(large, "host", "left").withColumn("part", F.pmod(F.xxhash64("key", "url"), F.coalesce("parts", F.lit(1))))

    def learned(group: pd.DataFrame) -> pd.DataFrame:
        texts = extract(group["html"].tolist())
        return pd.DataFrame({"key": group["key"], "url": group["url"], "text": texts, "n_chars": [len(t) for t in texts]})

    kind = df.schema[key].dataType.simpleString()
    out = dealt.groupBy("host", "part").applyInPandas(learned, f"key {kind}, url string, text string, n_chars long")
    return out.select(F.col("key").alias(key), F.col("url").alias(url), "text", "n_chars")


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_table(spark, folder, "pages"), "page_id", "url", "html")
