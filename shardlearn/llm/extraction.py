"""Main text of web pages by composite text density.

Every DOM node has a text density: its characters outside links for each tag
it holds.  A node's density sum adds up the densities of the blocks right
below it.  The node with the highest sum is the core of the article.  The
outermost article or main element around the core belongs to the article as a
whole; so does text beside it that is at least as dense as the sparsest node
between the core and the page body, or that holds a main heading or another
article.  On pages without such elements, everything counts that is not mostly
links.  Elements that say themselves that they are page furniture are left out
beforehand, unless the article is inside them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
#: Elements without article text.
FURNITURE = frozenset(
    "nav header footer aside button select option textarea script style noscript template "
    "iframe object svg canvas head title dialog menu".split()
)
#: Class, id and role names that mark page furniture.
FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments "
    "complementary contentinfo cookie cookies consent disqus footer gdpr header masthead menu modal nav "
    "navbar navigation newsletter notice popup promo promoted recommended related replies search share "
    "sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Names of visitors' comments, which can be longer than the article.
COMMENT_NAMES = frozenset("comment comments disqus replies".split())
#: Words that leave the meaning of a furniture name as it is, as in "site-footer" or "comment-list".
PLACES = frozenset(
    "site main global primary secondary top bottom left right mobile desktop area bar box buttons items "
    "links list posts section".split()
)
#: Start tags that end an open paragraph.
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr main menu nav ol p pre section table ul".split()
)
#: Elements that end an open element of their own kind.
SIBLINGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "tr": ("tr",),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "option": ("option",),
}
#: Elements that hold an article as a whole.
ARTICLES = frozenset(("article", "main"))
CONTAINERS = frozenset("ul ol dl table select article section div body main".split())


class Node:
    """An element with its children, which are nodes and strings."""

    __slots__ = ("tag", "parent", "children", "furniture", "names", "chars", "link_chars", "tags", "density", "total", "marked")

    def __init__(self, tag: str, parent: Node | None, furniture: bool = False):
        self.tag = tag
        self.parent = parent
        self.children: list[Node | str] = []
        self.furniture = furniture
        self.names: frozenset[str] = frozenset()  # furniture names, which can be wrong
        self.chars = self.link_chars = self.tags = 0
        self.density = self.total = 0.0
        self.marked = tag == "h1" or tag in ARTICLES  # or holds such an element


def _furniture_names(names: str) -> frozenset[str]:
    """The furniture names in a list of names; "has-sidebar" is none, "cookie-notice" is."""
    found: set[str] = set()
    for name in names.lower().split():
        words = set(re.findall("[a-z]+", name))
        if words <= FURNITURE_NAMES | PLACES:
            found |= words & FURNITURE_NAMES
    return frozenset(found)


class PageTree(HTMLParser):
    """Builds the tree of a page, closing elements that the page leaves open."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("html", None)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body"):
            return
        if tag in ENDS_PARAGRAPH:
            self._close(("p",))
        if tag in SIBLINGS:
            self._close(SIBLINGS[tag])
        node = Node(tag, self.at, tag in FURNITURE or "hidden" in {k for k, _ in attrs})
        node.names = _furniture_names(" ".join(v or "" for k, v in attrs if k in ("class", "id", "role")))
        self.at.children.append(node)
        if tag not in VOID:
            self.at = node

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag in ("svg", "path", "use", "circle", "rect"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        self._close((tag,), CONTAINERS - {tag} if tag in INLINE or tag == "p" else frozenset())

    def handle_data(self, data: str) -> None:
        self.at.children.append(data)

    def _close(self, tags: tuple[str, ...], limits: frozenset[str] = CONTAINERS) -> None:
        """Leave the innermost open element of these kinds, unless a container stands between."""
        node = self.at
        while node.parent is not None:
            if node.tag in tags:
                self.at = node.parent
                return
            if node.tag in limits:
                return
            node = node.parent


def _nodes(root: Node) -> list[Node]:
    """All nodes that are not furniture, parents first."""
    found = [root]
    for node in found:
        found += [x for x in node.children if isinstance(x, Node) and not x.furniture]
    return found


def _held(root: Node) -> dict[Node, tuple[int, int, bool]]:
    """Per node: characters outside links, those of them in article elements, and if a main element has any."""
    held: dict[Node, tuple[int, int, bool]] = {}
    for node in reversed(_nodes(root)):
        inner = [held[x] for x in node.children if isinstance(x, Node) and not x.furniture]
        chars = sum(len(x.strip()) for x in node.children if isinstance(x, str)) + sum(x[0] for x in inner)
        chars = 0 if node.tag == "a" else chars
        article = chars if node.tag == "article" else sum(x[1] for x in inner)
        held[node] = chars, article, chars > 0 and (node.tag == "main" or any(x[2] for x in inner))
    return held


def _drop_named(root: Node) -> None:
    """Make furniture of forms and of elements with furniture names, unless they hold the article.

    Comments hold it only if a main element is inside or the page has no other
    text.  Others hold it if a main element is inside, or most of the page's
    text outside links, or most of that in article elements.  The last does not
    count if these have under a quarter of the text, as with teasers.
    """
    named = [x for x in _nodes(root) if x.names or x.tag == "form"]
    comments = [x for x in named if x.names & COMMENT_NAMES]
    if comments:
        held = _held(root)
        for node in comments:
            node.furniture = not held[node][2]
        if not _held(root)[root][0]:
            for node in comments:
                node.furniture = False
    if len(named) > len(comments):
        held = _held(root)
        all_chars, all_article, _ = held[root]
        for node in named:
            if node in held and not node.names & COMMENT_NAMES:
                chars, article, main = held[node]
                most = 2 * chars > all_chars or (2 * article > all_article and 4 * all_article >= all_chars)
                node.furniture = not main and not most


def _weigh(nodes: list[Node]) -> None:
    for node in reversed(nodes):
        node.chars += sum(len(x.strip()) for x in node.children if isinstance(x, str))
        if node.tag == "a":
            node.link_chars = node.chars
        node.density = (node.chars - node.link_chars) / max(node.tags, 1)
        if node.parent is not None:
            node.parent.chars += node.chars
            node.parent.link_chars += node.link_chars
            node.parent.tags += node.tags + 1
            node.parent.marked |= node.marked
            if node.tag not in INLINE:
                node.parent.total += node.density


def _runs(parent: Node, core: Node) -> Iterator[list[Node | str]]:
    """The children that are not furniture: ``core`` and blocks alone, text and inline elements together."""
    run: list[Node | str] = []
    for child in parent.children:
        if isinstance(child, str) or (child.tag in INLINE and child is not core):
            if isinstance(child, str) or not child.furniture:
                run.append(child)
            continue
        if run:
            yield run
            run = []
        if not child.furniture:
            yield [child]
    if run:
        yield run


def _belongs(run: list[Node | str], threshold: float, whole: bool) -> bool:
    """Whether text beside the article is part of it; ``whole``: an element holds the article as a whole."""
    nodes = [x for x in run if isinstance(x, Node)]
    chars = sum(x.chars for x in nodes) + sum(len(x.strip()) for x in run if isinstance(x, str))
    links = sum(x.link_chars for x in nodes)
    tags = nodes[0].tags if len(run) == len(nodes) == 1 else sum(x.tags + 1 for x in nodes)
    if not chars:
        return False
    if (chars - links) / max(tags, 1) >= threshold:
        return True
    return 2 * links <= chars and (not whole or any(x.marked for x in nodes))


def _blocks(items: list[Node | str | None]) -> list[str]:
    """The texts of the blocks in some subtrees, in page order; None ends a block."""
    blocks, open_text = [], []

    def end() -> None:
        text = " ".join("".join(open_text).split())
        open_text.clear()
        if text:
            blocks.append(text)

    stack = items[::-1]
    while stack:
        item = stack.pop()
        if item is None:
            end()
        elif isinstance(item, str):
            open_text.append(item)
        elif not item.furniture:
            block = item.tag not in INLINE
            if block:
                end()
                stack.append(None)
            stack += reversed(item.children)
    end()
    return blocks


def main_text(html: str | None) -> str:
    """The article of a page: its blocks joined by one space, or an empty string."""
    tree = PageTree()
    tree.feed(html or "")
    tree.close()
    _drop_named(tree.root)
    nodes = _nodes(tree.root)
    _weigh(nodes)
    core = max(nodes, key=lambda x: x.total)
    if not core.total:
        core = tree.root
    path = [core]
    while path[-1].parent is not None:
        path.append(path[-1].parent)
    threshold = min(x.density for x in path)
    holders = [i for i, x in enumerate(path) if x.tag in ARTICLES]
    path = path[holders[-1] :] if holders else path
    before: list[Node | str | None] = []
    after: list[Node | str | None] = []
    for node, parent in zip(path, path[1:]):
        side: list[Node | str | None] = []
        earlier: list[Node | str | None] = []
        for run in _runs(parent, node):
            if run[0] is node:
                earlier, side = side, []
            elif _belongs(run, threshold, bool(holders)):
                side += [*run, None]
        before = earlier + before
        after += side
    return " ".join(_blocks([*before, path[0], None, *after]))


def extract_pages(pages: DataFrame, keys: tuple[str, ...] = ("page_id", "url"), html: str = "html") -> DataFrame:
    """The ``keys`` of every page and its main ``text``.

    Pages without text, and null or empty pages, give an empty string.
    Character references are decoded, white space within a block becomes one
    space, and nothing of the article is dropped or shortened.
    """
    kinds = dict(pages.dtypes)
    schema = ", ".join([*[f"`{key}` {kinds[key]}" for key in keys], "text string"])

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            result = batch.iloc[:, : len(keys)].copy()
            result["text"] = [main_text(x) for x in batch.iloc[:, len(keys)]]
            yield result

    return pages.select(*keys, html).mapInPandas(scan, schema)
