"""Main text of web pages, by deducing the template that pages of a host share.

Pages of one host are compared in cohorts.  Tags whose occurrence vectors (how
often they occur in each page) are equal form an equivalence class.  The classes
of tags that occur once in every page, or of containers that do in most, are the
template's frame, so a few odd pages don't hide it; classes that occur several
times are nested in its slots, as list items are in a menu.  The frame shows where
the pages differ: the slot that holds the article is marked as such, or else is
the smallest container of the frame with most of the running text.  Inside such an
unmarked slot, a page's own article or main element goes first.

Pages are sorted by host and cut into cohorts as they stream by, so a task holds a
batch and a cohort, however large a host is; a page alone on its host is a cohort by
itself.  Time and memory grow with the length of a page, however malformed it is.

Defined cases: a null page is an empty page and has an empty text.  Unclosed
elements end with their parent.  A null URL counts as a host.  Rows may repeat.
Texts are never cut; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COHORT = 64

TAGS = re.compile(
    r"<!--.*?(?:-->|$)|<(script|style|noscript|template|textarea|svg|iframe|select)\b.*?(?:</\1\s*>|$)"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?>[^>=]+|=\s*(?:\"[^\"]*\"|'[^']*')?)*+)>|<[!?/][^>]*>"
    # A tag that never ends is text, with all that follows; so no part of a page is searched twice.
    r"|(?P<rest><[a-zA-Z!?/].*)",
    re.DOTALL | re.IGNORECASE,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
#: Elements that don't break a line of text.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike"
    " strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end when another of these begins, as authors rarely close them.
UNCLOSED = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
ASIDE = frozenset("head title nav header footer aside form button menu dialog".split())
ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|masthead|menu|modal"
    r"|nav\w*|newsletter|notices?|popup|promo\w*|related|replies|respond|share|sharing|sidebar|social|sponsor\w*|subscribe"
    r"|toolbar|widget|complementary|contentinfo)(?:$|[\s_-])",
    re.IGNORECASE,
)
#: Blocks inside the main text that are no part of it; other names there may well be an author's own.
INNER_ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|comments?|consent|cookies?|disqus|newsletter|popup|promo\w*|replies|respond|share|sharing"
    r"|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.IGNORECASE,
)
#: Elements that hold a title or running text, never dropped for their names.
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 hgroup blockquote pre table thead tbody tfoot tr td th dt dd figure".split()) | INLINE
#: Names that tell how a page is laid out, such as has-sidebar, not what an element is.
LAYOUT_NAMES = re.compile(r"(?<!\S)(?:has|no|with|without)[_-]\S*", re.IGNORECASE)
MAIN = frozenset(["article", "main"])
#: Elements that hold the main text whatever their names are.
NEVER_ASIDE = MAIN | {"html", "body"}
MAIN_NAMES = re.compile(r"(?:^|[\s_-])(?:article|main|content|post|entry|story)(?:$|[\s_-])", re.IGNORECASE)

#: Elements that lay out a page, and its root; others, as a lone paragraph, may occur once by chance.
CONTAINERS = frozenset(["", *"html body main article section div table tbody tr td center form".split()])


class Node:
    """An element: its mark (tag and names), where it stands, and its own text pieces."""

    __slots__ = ("aside", "children", "in_main", "mark", "name", "parent")

    def __init__(self, name: str, names: str, parent: Node | None):
        self.name, self.parent = name, parent
        self.mark = f"{name} {re.sub(r'[0-9]+', '0', names)}".strip()
        self.in_main = parent is not None and (parent.in_main or parent.name in MAIN)
        named = (INNER_ASIDE_NAMES if self.in_main else ASIDE_NAMES) if names and name not in NEVER_ASIDE | PROSE else None
        # A header inside an article holds the article's own title.
        self.aside = (name in ASIDE and not (name == "header" and self.in_main)) or bool(
            named and named.search(LAYOUT_NAMES.sub("", names))
        )
        self.children: list[Node | str] = []

    def lineage(self) -> Iterator[Node]:
        node: Node | None = self
        while node is not None:
            yield node
            node = node.parent


def parse(html: str | None) -> Node:
    """The elements of a page."""
    root = Node("", "", None)
    path, opened = [root], Counter()  # the elements open at this point, and how many of each name
    at = 0
    html = html or ""

    def close() -> None:
        opened[path.pop().name] -= 1

    for tag in TAGS.finditer(html):
        if tag["rest"]:
            break
        if tag.start() > at:
            path[-1].children.append(html[at : tag.start()])
        at = tag.end()
        if tag[3] is None:
            continue
        name = tag[3].lower()
        if tag[2]:
            if opened[name]:
                while path[-1].name != name:
                    close()
                close()
            continue
        if name not in INLINE:
            # A block ends inline elements left open, and blocks that it can't be part of.
            while len(path) > 1 and (path[-1].name in INLINE or path[-1].name == "p" or name in UNCLOSED.get(path[-1].name, ())):
                close()
        names = " ".join("".join(m) for m in NAMES.findall(tag[4])) if tag[4] else ""
        child = Node(name, names, path[-1])
        path[-1].children.append(child)
        if name not in VOID and not tag[4].endswith("/"):
            path.append(child)
            opened[name] += 1
    if at < len(html):
        path[-1].children.append(html[at:])
    uncover_main(root)
    return root


def uncover_main(root: Node) -> None:
    """Take elements around the page's only main element for no asides, whatever their names are."""
    nodes: list[Node] = []
    stack = [root]
    while stack:
        node = stack.pop()
        nodes.append(node)
        # Forms may hold a whole page; the other asides by tag never do.
        stack.extend(c for c in node.children if isinstance(c, Node) and (c.name not in ASIDE or c.name == "form"))
    mains = (
        [n for n in nodes if n.name == "main"]
        or [n for n in nodes if n.name == "article"]
        or [n for n in nodes if not n.aside and marked_main(n.mark)]
    )
    if len(mains) == 1:
        for node in mains[0].lineage():
            node.aside = False


def elements(root: Node) -> Iterator[Node]:
    """All elements outside of asides, in page order."""
    stack = [root]
    while stack:
        node = stack.pop()
        if not node.aside:
            yield node
            stack.extend(c for c in reversed(node.children) if isinstance(c, Node))


def outermost(nodes: list[Node], wanted: Callable[[Node], bool]) -> list[Node]:
    """Elements that are ``wanted``, in page order, without those inside of others."""
    out, stack = [], list(reversed(nodes))
    while stack:
        node = stack.pop()
        if node.aside:
            continue
        if wanted(node):
            out.append(node)
        else:
            stack.extend(c for c in reversed(node.children) if isinstance(c, Node))
    return out


def text_of(nodes: list[Node]) -> str:
    """Text of elements without asides: one line per block, single blanks inside."""
    lines: list[str] = []
    pieces: list[str] = []

    def end_line() -> None:
        if line := " ".join(unescape("".join(pieces)).split()):
            lines.append(line)
        pieces.clear()

    stack: list[Node | str | None] = list(reversed(nodes))
    while stack:
        item = stack.pop()
        if item is None:
            end_line()
        elif isinstance(item, str):
            pieces.append(item)
        elif item.name == "br":
            pieces.append(" ")
        elif not item.aside:
            if item.name not in INLINE:
                end_line()
                stack.append(None)
            stack.extend(reversed(item.children))
        elif item.name not in INLINE:
            end_line()
    end_line()
    return "\n".join(lines)


def equivalence_classes(pages: list[Node]) -> dict[tuple[int, ...], set[str]]:
    """Marks of elements by their occurrence vectors over the pages."""
    vectors: dict[str, list[int]] = defaultdict(lambda: [0] * len(pages))
    for i, page in enumerate(pages):
        for mark, n in Counter(node.mark for node in elements(page)).items():
            vectors[mark][i] = n
    classes = defaultdict(set)
    for mark, vector in vectors.items():
        classes[tuple(vector)].add(mark)
    return classes


def template_frame(pages: list[Node]) -> set[str]:
    """Marks that occur once in every page, and those of containers that do in most pages."""
    frame = set()
    for vector, marks in equivalence_classes(pages).items():
        once = vector.count(1)
        if once == len(pages):
            frame |= marks
        elif 2 * once > len(pages):
            frame |= {m for m in marks if m.split(" ")[0] in CONTAINERS}
    return frame


def marked_main(mark: str) -> bool:
    """Whether an element's tag or names say that it holds the main text."""
    name, _, names = mark.partition(" ")
    return name in MAIN or name not in ("html", "body") and bool(MAIN_NAMES.search(names))


def main_slot(pages: list[Node]) -> str | None:
    """The mark of the frame's element that holds the pages' main text."""
    frame = template_frame(pages)
    sizes: Counter[str] = Counter()
    order: dict[str, int] = {}
    for page in pages:
        for node in elements(page):
            if node.mark in frame:
                # Later elements of equal size lie deeper.
                order.setdefault(node.mark, len(order))
        held: Counter[Node] = Counter()
        for node in reversed(list(elements(page))):  # inner elements before outer ones
            held[node] += sum(len(c) for c in node.children if isinstance(c, str) and not c.isspace())
            sizes[node.mark] += held[node]
            if node.parent is not None:
                held[node.parent] += held[node]
    known = [m for m in order if m.split(" ")[0] in MAIN] or [m for m in order if marked_main(m)]
    if known:
        return max(known, key=lambda m: sizes[m])
    whole = max((sizes[m] for m in order), default=0)
    large = [m for m in order if 2 * sizes[m] > whole and m.split(" ")[0] in CONTAINERS]
    return min(large, key=lambda m: (sizes[m], -order[m]), default=None)


def main_texts(pages: list[str | None]) -> list[str]:
    """Main text of each page of a cohort."""
    roots = [parse(page) for page in pages]
    # Empty pages and plain texts say nothing about the template.
    slot = main_slot([root for root in roots if any(isinstance(c, Node) for c in root.children)])
    out = []
    for root in roots:
        found = outermost([root], lambda n: n.mark == slot)
        # Pages built otherwise than the rest have main elements of their own, or are taken whole.
        if not found or not marked_main(found[0].mark):
            found = outermost(found or [root], lambda n: n.name in MAIN) or found
        out.append(text_of(found or [root]))
    return out


def cohorts(batches: Iterator[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
    """Cut pages sorted by host into groups of one host, ``size`` pages at most."""
    held: pd.DataFrame | None = None  # pages of a host that the next batch may continue
    for batch in batches:
        rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
        held = None
        if rows.empty:
            continue
        last = rows["host"].iloc[-1]
        for host, group in rows.groupby("host", sort=False):
            for at in range(0, len(group), size):
                part = group.iloc[at : at + size]
                if host == last and len(part) < size:
                    held = part
                else:
                    yield part
    if held is not None:
        yield held


def extract_main_text(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", cohort: int = COHORT
) -> DataFrame:
    """``<id_col>, url, text, n_chars`` of every page."""
    url = F.col(f"`{url_col}`")
    host = F.lower(F.coalesce(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))
    rows = pages.select(
        host.alias("host"), F.col(f"`{id_col}`").cast("string").alias("id"), url.alias("url"), F.col(f"`{html_col}`").alias("html")
    )
    # Ranges of hosts and ids, so that a host of any size is spread over as many tasks as it needs.
    dealt = rows.repartitionByRange("host", "id", "url").sortWithinPartitions("host", "id", "url")

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in cohorts(batches, cohort):
            yield pd.DataFrame({"id": group["id"], "url": group["url"], "text": main_texts(group["html"].tolist())})

    texts = dealt.mapInPandas(extract, "id string, url string, text string")
    return texts.select(
        F.col("id").cast(pages.schema[id_col].dataType).alias(id_col), F.col("url").alias(url_col), "text", F.char_length("text").cast("long").alias("n_chars")
    )
