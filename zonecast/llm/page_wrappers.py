"""Main text of web pages by wrappers inferred per host.

Pages of one host come from few templates. A wrapper is a union-free regular
expression over their mark-up: a sequence of elements in which each may be
optional or repeated, with slots where text stands. It is inferred by aligning
one page after another with what is known so far: elements that only one side
has become optional, neighbours of the same kind become a repeated group, and
the text in each slot is added up. Wrappers align with each other in the same
way, so every task folds its own pages and only small wrappers are shuffled.

The element whose slots hold the host's articles is then located in each page,
and its text is taken block by block, without menus, forms, comments and the
like. Text that pages have in common stays: it may as well be a subheading.
"""

from __future__ import annotations

import html
import json
import re
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Comments, elements whose content is no mark-up, tags, and text. Quotes only count behind an equals sign, and
# what is left open at the end of a page ends there, so no place is read twice.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|iframe|title)\b[^>]*(?:>.*?(?:</\1\s*>|\Z)|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*(?:\"[^\"]*(?:\"|\Z)|'[^']*(?:'|\Z))?)*+)(?:>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)|([^<]+|<)",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>\"']+))", re.IGNORECASE)
_WORD = re.compile(r"[a-z]+")

INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span"
    " strike strong sub sup time tt u var wbr".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that never belong to an article, and words in class, id or role that say the same.
ASIDE = set("head nav footer aside form button select dialog menu svg object audio video".split())
ASIDE_WORDS = set(
    "ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments consent cookie"
    " cookies disqus footer form login masthead menu modal nav navbar navigation newsletter notice notices popup"
    " promo promotion recommended related replies respond search share sharing sidebar signup social sponsor"
    " sponsored subscribe toolbar widget".split()
)
CONTENT_WORDS = {"article", "main"}
# Elements that such words only describe, as in <body class="no-sidebar">.
NEVER_ASIDE = {"html", "body", "main", "article"}
# An element with such a word is no aside if it has this share of the host's text.
ARTICLE_SHARE = 0.75
# Elements nested deeper lie in the last one open, as browsers also limit depth.
MOST_DEPTH = 200
# A new element of the first kind ends an open one of the second.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
HOLDS = {"html", "article", "aside", "blockquote", "body", "dl", "div", "footer", "form", "header", "main", "nav", "ol", "section", "table", "td", "th", "ul"}


class Element:
    """An element of a page: its kind, whether it is beside the article, and its children and texts in order.

    ``named_aside`` marks those that only their class, id or role puts beside the article.
    """

    __slots__ = ("aside", "children", "kind", "named_aside", "tag")

    def __init__(self, tag: str, attributes: str) -> None:
        names = [a or b or c for _, a, b, c in _ATTRIBUTE.findall(attributes)] if attributes else []
        words = set(_WORD.findall(" ".join(names).lower()))
        self.tag, self.children = tag, []
        self.kind = ".".join([tag, *sorted(words)])
        self.aside = tag in ASIDE
        self.named_aside = not self.aside and tag not in NEVER_ASIDE and bool(words & ASIDE_WORDS)


def parse(page: str) -> Element:
    """A page as a tree; tags left open or closed twice are mended as browsers do."""
    root = Element("page", "")
    open_ = [root]
    counts: Counter[str] = Counter()
    too_deep: Counter[str] = Counter()
    for match in _TOKEN.finditer(page):
        text = match[5]
        if text is not None:
            open_[-1].children.append(html.unescape(text))
            continue
        if match[3] is None:
            continue
        tag = match[3].lower()
        if match[2]:
            if too_deep[tag]:
                too_deep[tag] -= 1
            elif counts[tag]:
                _close(open_, counts, max(i for i, e in enumerate(open_) if e.tag == tag))
            continue
        ends = ENDS.get(tag, set()) | (set() if tag in INLINE else {"p"})
        for i in range(len(open_) - 1, 0, -1) if any(counts[e] for e in ends) else ():
            if open_[i].tag in ends:
                _close(open_, counts, i)
                break
            if open_[i].tag in HOLDS:
                break
        element = Element(tag, match[4])
        open_[-1].children.append(element)
        if tag in VOID or match[4].endswith("/"):
            continue
        if len(open_) > MOST_DEPTH:
            too_deep[tag] += 1
        else:
            open_.append(element)
            counts[tag] += 1
    return root


def _close(open_: list[Element], counts: Counter[str], first: int) -> None:
    """End the open elements from one on."""
    counts.subtract(e.tag for e in open_[first:])
    del open_[first:]


def without_asides(element: Element, articles: set[str]) -> Element:
    """The element with all asides inside it marked, where those of the kinds in ``articles`` are none."""
    for child in element.children:
        if isinstance(child, Element):
            child.aside = child.aside or (child.named_aside and child.kind not in articles)
            without_asides(child, articles)
    return element


# A wrapper is [kind, optional, repeated, characters of text below, wrappers of the elements inside].
# The kinds of elements that are asides by name end in NAMED until the text of the whole host is known.
NAMED = "?"


def _same_kinds(nodes: list[list]) -> list[list]:
    """Neighbours of one kind aligned into a repeated group."""
    folded: list[list] = []
    for node in nodes:
        if folded and folded[-1][0] == node[0]:
            folded[-1] = align(folded[-1], node)
            folded[-1][2] = True
        else:
            folded.append(node)
    return folded


def align(a: list, b: list) -> list:
    """The wrapper that matches what ``a`` and ``b`` match, both of one kind."""
    matcher = SequenceMatcher(None, [n[0] for n in a[4]], [n[0] for n in b[4]], autojunk=False)
    inside: list[list] = []
    for op, a0, a1, b0, b1 in matcher.get_opcodes():
        if op == "equal":
            inside += [align(x, y) for x, y in zip(a[4][a0:a1], b[4][b0:b1], strict=True)]
        else:
            inside += [[n[0], True, *n[2:]] for n in a[4][a0:a1] + b[4][b0:b1]]
    return [a[0], a[1] or b[1], a[2] or b[2], a[3] + b[3], _same_kinds(inside)]


def page_wrapper(element: Element) -> list:
    """The wrapper of a single page: its block elements and asides by name, with the text outside other asides."""
    inside, size = [], 0
    for child in element.children:
        if isinstance(child, str):
            size += len(child.strip())
        elif not child.aside:
            below = page_wrapper(child)
            size += below[3]
            if child.tag not in INLINE or child.named_aside:
                inside.append(below)
    return [element.kind + NAMED * element.named_aside, False, False, size, _same_kinds(inside)]


def settled(wrapper: list) -> tuple[list, set[str]]:
    """A host's wrapper without asides by name, and the kinds of those that stay because they hold its article."""
    articles: set[str] = set()

    def settle(node: list, whole: int) -> list:
        if set(node[0].split(".")) & CONTENT_WORDS and 2 * node[3] > whole:
            whole = node[3]
        size, inside = node[3], []
        for child in node[4]:
            if child[0].endswith(NAMED):
                if child[3] < ARTICLE_SHARE * whole or not child[3]:
                    size -= child[3]
                    continue
                child = [child[0].removesuffix(NAMED), *child[1:]]
                articles.add(child[0])
            below = settle(child, whole)
            size -= child[3] - below[3]
            inside.append(below)
        return [*node[:3], size, _same_kinds(inside)]

    return settle(wrapper, wrapper[3]), articles


def content_path(wrapper: list) -> list[str]:
    """Kinds from the page down to the element with the article.

    An element that names itself an article or main part is taken, the one with
    most text if there are several. Otherwise the path follows the text as long
    as one element that holds others has nearly all of it.
    """
    named: list[tuple[int, list[str]]] = []

    def search(node: list, path: list[str]) -> None:
        for child in node[4]:
            if set(child[0].split(".")) & CONTENT_WORDS:
                named.append((child[3], [*path, child[0]]))
            search(child, [*path, child[0]])

    search(wrapper, [])
    if named:
        most = max(size for size, _ in named)
        # The innermost of nested elements that hold about the same text.
        return max((p for size, p in named if size >= 0.9 * most), key=len)
    path: list[str] = []
    while wrapper[4]:
        largest = max(wrapper[4], key=lambda n: n[3])
        if largest[0].split(".")[0] not in HOLDS or largest[2] or largest[3] <= 0.9 * wrapper[3]:
            break
        path.append(largest[0])
        wrapper = largest
    return path


def located(element: Element, path: list[str]) -> list[Element]:
    """The elements of a page at a wrapper's path."""
    if not path:
        return [element]
    below = (c for c in element.children if isinstance(c, Element) and not c.aside)
    return [e for c in below if c.kind == path[0] for e in located(c, path[1:])]


def text_blocks(page: Element, path: list[str]) -> list[str]:
    """Text blocks at the path, or at the page's own content path where it has no such element."""
    blocks: list[str] = []
    line: list[str] = []

    def end_block() -> None:
        if text := " ".join("".join(line).split()):
            blocks.append(text)
        line.clear()

    def take(element: Element) -> None:
        for child in element.children:
            if isinstance(child, str):
                line.append(child)
            elif child.tag == "br":
                line.append(" ")
            elif child.tag in INLINE and not child.aside:
                take(child)
            else:
                end_block()
                if not child.aside:
                    take(child)
                end_block()

    for element in located(page, path) or located(page, content_path(settled(page_wrapper(page))[0])) or [page]:
        take(element)
        end_block()
    return blocks


def host_wrappers(pages: DataFrame) -> DataFrame:
    """``host`` and ``wrapper``, a JSON text, from all pages with the columns ``host`` and ``html``."""
    schema = "host string, share int, wrapper string"

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, list] = {}
        for batch in batches:
            for host, html_text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                wrapper = page_wrapper(parse(html_text))
                found[host] = align(found[host], wrapper) if host in found else wrapper
        shares = pa.array([TaskContext.get().partitionId() % 64] * len(found), pa.int32())
        wrappers = pa.array([json.dumps(w) for w in found.values()], pa.string())
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), shares, wrappers], ["host", "share", "wrapper"])

    def merge(part: pa.Table) -> pa.Table:
        # Sorted, because the order of rows after a shuffle is not fixed.
        first, *rest = (json.loads(w) for w in sorted(part["wrapper"].to_pylist()))
        for wrapper in rest:
            first = align(first, wrapper)
        return part.slice(0, 1).select(["host", "share"]).append_column("wrapper", pa.array([json.dumps(first)]))

    parts = pages.where("html is not null").select("host", "html").mapInArrow(fold, schema)
    some = parts.groupBy("host", "share").applyInArrow(merge, schema)
    return some.groupBy("host").applyInArrow(merge, schema).drop("share")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every page with the columns ``page_id``, ``url`` and ``html``.

    Null or empty pages have an empty text. Pages without a url share one
    wrapper. Repeated rows each come back.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), "^[^:/?#]+://([^/?#]*)", 1))
    keyed = pages.select("page_id", "url", "html", host.alias("host"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str | None, tuple[list[str], set[str]]] = {None: ([], set())}
        for batch in batches:
            texts = []
            for page, wrapper in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                if wrapper not in known:
                    inferred, articles = settled(json.loads(wrapper))
                    known[wrapper] = content_path(inferred), articles
                path, articles = known[wrapper]
                texts.append("\n\n".join(text_blocks(without_asides(parse(page or ""), articles), path)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    joined = keyed.join(host_wrappers(keyed), "host", "left").select("page_id", "url", "html", "wrapper")
    return joined.mapInArrow(extract, f"page_id {dict(pages.dtypes)['page_id']}, url string, text string")
