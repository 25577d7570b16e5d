"""The main text of web pages, found by where text is dense."""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_TOKEN = r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)({}*+)>|[^<]+|<"""
TOKEN = re.compile(_TOKEN.format(r"""(?:"[^"]*"|'[^']*'|[^>"'])"""), re.S)
#: The same, but a tag ends at the next bracket, even in quotes.
TOKEN_PAST_QUOTES = re.compile(_TOKEN.format("[^>]"), re.S)
TAG_START = re.compile(r"<(?:/?[a-zA-Z]|[!?])")
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
#: Elements whose content is not markup.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
    "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "td", "th", "time", "tt", "u", "var", "wbr",
}
#: Elements, and words in class, id or role, that mark parts around the article.
ASIDE = {"nav", "footer", "aside", "button", "select", "dialog", "svg", "object", "menu"} | RAW
ASIDE_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
    "cookie", "cookies", "disqus", "footer", "masthead", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "popup",
    "promo", "related", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe",
}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements that hold a piece of a text, and those that are only a part of one, never a whole article.
PROSE = {"p", "blockquote", "pre"} | HEADINGS
PARTS = PROSE | {"ul", "ol", "li", "dl", "dt", "dd", "table", "thead", "tbody", "tfoot", "tr", "figure", "figcaption", "caption", "run"}
#: A start of one of these ends an open element of the same set.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


@dataclass(slots=True, eq=False)
class Node:
    tag: str
    parent: "Node | None" = None
    hidden: bool = False
    #: Named like a part around the article, or a form.
    named: bool = False
    #: The nearest element, itself included, that isn't inline or is a table cell.
    holder: "Node | None" = None
    children: list = field(default_factory=list)
    block: bool = False
    chars: int = 0
    tags: int = 0
    link_chars: int = 0
    link_tags: int = 0
    heading_chars: int = 0
    density: float = 0.0


def _is_named_aside(tag: str, attributes: str) -> bool:
    return tag == "form" or any(w in ASIDE_NAMES for names in NAMES.findall(attributes) for w in re.split(r"[^a-z]+", names.lower()))


def parse(page: str) -> Node:
    """The tree of a page without elements that never hold the article. Unclosed elements end
    where their parent does or where the next block begins. From a tag whose quotes never close
    on, quotes don't count; what follows the last closing bracket is text. Takes time in
    proportion to the page, however malformed."""
    root = node = Node("body")
    root.holder = root
    at, token, unclosed = 0, TOKEN, Counter()

    def up_to(above: Node) -> Node:
        inner = node
        while inner is not above:
            unclosed[inner.tag] -= 1
            inner = inner.parent
        return above

    while at < len(page):
        m = token.match(page, at)
        if m[0] == "<" and TAG_START.match(page, at):
            if token is TOKEN:
                token = TOKEN_PAST_QUOTES
                continue
            if not node.hidden:
                node.children.append(page[at:])
            break
        at = m.end()
        tag = m[2] and m[2].lower()
        if not tag:
            if not node.hidden and m[0][:2] not in ("<!", "<?"):
                node.children.append(m[0])
            continue
        if tag in ("html", "head", "body"):  # a head has no text but in elements that are skipped
            continue
        if m[1]:
            if unclosed[tag]:
                above = node
                while above.tag != tag:
                    above = above.parent
                node = up_to(above.parent)
            continue
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        ended = ENDS.get(tag) or ({"p"} if tag not in INLINE else set())
        above = node.holder
        while above.parent and above.tag not in ended and (above.tag in INLINE or above.tag == "p"):
            above = above.parent.holder
        if above.parent and above.tag in ended:
            node = up_to(above.parent)
        hidden = node.hidden or tag in ASIDE or tag == "header" and node.tag != "article"
        new = Node(tag, node, hidden, not hidden and _is_named_aside(tag, m[3]))
        new.holder = new if tag not in INLINE or tag in ("td", "th") else node.holder
        if not new.hidden:
            node.children.append(new)
        if tag not in VOID and not m[3].endswith("/"):
            node = new
            unclosed[tag] += 1
    return root


def _nodes(root: Node) -> list[Node]:
    """All nodes, parents first."""
    nodes = [root]
    for node in nodes:
        nodes += [c for c in node.children if isinstance(c, Node)]
    return nodes


def _count(node: Node) -> None:
    """Set what `node` contains, from its text and its counted children."""
    node.chars = node.link_chars = node.link_tags = node.heading_chars = 0
    node.block = node.tag not in INLINE or node.tag in ("td", "th") or any(isinstance(c, Node) and c.block for c in node.children)
    node.tags = int(node.block or node.tag == "a")
    for c in node.children:
        if isinstance(c, str):
            node.chars += len(" ".join(c.split()))
        else:
            node.chars += c.chars
            node.tags += c.tags
            node.link_chars += c.link_chars
            node.link_tags += c.link_tags
            node.heading_chars += c.heading_chars
    if node.tag == "a":
        node.link_chars, node.link_tags = node.chars, node.link_tags + 1
    if node.tag in HEADINGS:
        node.heading_chars = node.chars


def _drop_named(root: Node) -> None:
    """Remove the elements named like parts around the article.

    Names also tell how a page is laid out ("has-sidebar"), and some pages are one form. So
    an element that holds over three quarters of the text outside links stays, unless it is
    a single short line.
    """
    nodes = _nodes(root)
    for node in reversed(nodes):
        _count(node)
    text = root.chars - root.link_chars
    for node in nodes:
        if node.named:
            own = node.chars - node.link_chars
            whole = 4 * own > 3 * text and (own > 300 or any(isinstance(c, Node) for c in node.children))
            node.hidden = not whole
    for node in nodes:
        node.children = [c for c in node.children if isinstance(c, str) or not c.hidden]


def _group_lines(node: Node) -> None:
    """Put text that stands between the blocks of `node` into blocks of its own."""
    grouped, run = [], None
    for c in node.children:
        if isinstance(c, Node) and c.block:
            grouped.append(c)
            run = None
        elif run:
            run.children.append(c)
        elif isinstance(c, Node) or c.strip():
            run = Node("run", node, children=[c])
            grouped.append(run)
    for c in grouped:
        if c.tag == "run":
            _count(c)
    node.children = grouped


def _density(nodes: list[Node], share: float) -> float:
    """Composite density of the text in `nodes`: characters per tag, lowered where links hold
    much of them. `share` is the part of the page's characters that stands in links."""
    chars, tags = sum(n.chars for n in nodes), max(1, sum(n.tags for n in nodes))
    links, link_tags = sum(n.link_chars for n in nodes), max(1, sum(n.link_tags for n in nodes))
    if not chars:
        return 0.0
    base = math.log(chars / max(1, chars - links) * links + share * chars + math.e)
    return chars / tags * max(0.0, math.log(chars * tags / (max(1, links) * link_tags))) / (math.log(base) + 1)


def _is_link_list(node: Node) -> bool:
    return node.link_tags > 1 and 3 * node.link_chars > 2 * node.chars


def _core(nodes: list[Node]) -> Node:
    """The element whose blocks have the largest sum of densities, or the article element
    around it or with most of its text."""

    def total(n: Node) -> float:
        inner = [c.density for c in n.children if isinstance(c, Node) and c.block]
        return sum(inner) if inner else n.density

    core = max((n for n in nodes if n is nodes[0] or n.block and n.tag not in PARTS), key=total)
    above, article = core, None
    while above:
        article = above if above.tag == "article" else article
        above = above.parent
    if article:
        return article
    for n in _nodes(core):
        if n.tag == "article" and 2 * (n.chars - n.link_chars) > core.chars - core.link_chars:
            return n
    return core


def main_node(root: Node) -> Node:
    """A tree of the parts of a page that hold the article, found by composite text density.

    The core is the element whose blocks have the largest sum of densities. Parts beside it
    or its parents belong to the article if they are at least half as dense (an article in
    several containers), are a title above it, or are paragraphs in a container they share.
    Boxes that are lists of links don't belong, in the core neither.
    """
    _drop_named(root)
    for node in reversed(_nodes(root)):
        _count(node)
        if any(isinstance(c, Node) and c.block for c in node.children):
            _group_lines(node)
            _count(node)
    nodes = _nodes(root)
    share = root.link_chars / max(1, root.chars)
    for n in nodes:
        n.density = _density([n], share)
    core = _core(nodes)
    if not any(isinstance(c, Node) and c.block for c in core.children) or _is_link_list(core):
        inner = [core]
    elif core is root:
        loose = [c for c in core.children if c.tag in PARTS and c.tag != "table" and not _is_link_list(c)]
        least = (_density(loose, share) if loose else core.density) / 2
        sure = set(loose)
        inner = [c for c in core.children if c in sure or c.density >= least and not _is_link_list(c)]
    else:
        inner = [c for c in core.children if c.tag in PARTS and c.tag != "table" or not _is_link_list(c)]

    least = _density(inner, share) / 2

    def belongs(part: Node, above: bool) -> bool:
        if not part.chars or _is_link_list(part):
            return False
        beside = part.tag in PROSE and part.parent is not root
        return beside or part.density >= least or above and part.heading_chars == part.chars > part.link_chars

    before, after, node = [], [], core
    while node.parent:
        beside = node.parent.children
        at = beside.index(node)
        before.append([c for c in beside[:at] if belongs(c, True)])
        after += [c for c in beside[at + 1 :] if belongs(c, False)]
        node = node.parent
    return Node("body", children=[c for part in reversed(before) for c in part] + inner + after)


def blocks(node: Node) -> list[str]:
    """Text of each block in page order, with white space as single spaces."""
    out, current, stack = [], [], [node]
    while stack:
        item = stack.pop()
        if isinstance(item, str):
            current.append(item)
        elif item is None or item.tag not in INLINE:
            out.append(" ".join(html.unescape("".join(current)).split()))
            current = []
        elif item.tag in ("br", "td", "th"):
            current.append(" ")
        if isinstance(item, Node):
            if item.tag not in INLINE:
                stack.append(None)
            stack += reversed(item.children)
    out.append(" ".join(html.unescape("".join(current)).split()))
    return [b for b in out if b]


def main_text(page: str | None) -> str:
    """The article of a page, one line for each block; empty if there is none."""
    return "\n".join(blocks(main_node(parse(page or ""))))


def extract_text(page: Column) -> Column:
    """Column of the main text of each page. Null and empty pages have an empty text."""
    return F.arrow_udf(lambda pages: pa.array([main_text(p.as_py()) for p in pages], pa.string()), "string")(page)
