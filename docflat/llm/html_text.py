"""Main text of web pages by composite text density.

Every element's density is its characters per tag, lowered by the share of
characters and tags that belong to links. Text-rich elements stand next to each
other under the element that holds the article, so the element whose children's
densities add up to the most is taken. Elements on the way from the body to it
set the threshold: the least dense of them shows how thin the text around the
article may be, and parts of the article that are thinner and mostly links go.

Menus, notices and the like are left out before, by tag or name. A name can also
stand on an element around the whole page, so one that holds most of the page's
text outside links stays.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Elements whose content is never page text.
HIDDEN = {"script", "style", "noscript", "template", "iframe", "svg", "canvas", "object", "textarea", "title"}
# Elements around an article: menus, headers, footers, sidebars, forms and dialogs.
SURROUNDING = {"nav", "footer", "aside", "button", "select", "dialog", "menu"}
# Words in an element's class or role that name such parts and adverts, notices and comments.
SURROUNDING_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|modal|newsletter|subscribe|"
    r"sidebar|menu|nav|navbar|navigation|breadcrumbs?|header|masthead|footer|comments?|replies|disqus|share|sharing|social|"
    r"related|recommended|widget|toolbar|pagination|contentinfo|complementary|search|login|signup)(?:$|[\s_-])",
    re.IGNORECASE,
)
# Names that say what a page has or lacks, or name the header of an article.
OTHER_WORDS = re.compile(r"\b(?:has|no|with|without)[_-][\w-]+|\b(?:article|entry|post|story|content)[_-]+header\b", re.IGNORECASE)
# Parts that can have more text than a short article; one around the page also holds its heading.
WORDY = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|cookies?|consent|notice|popup|modal|newsletter|subscribe|"
    r"comments?|replies|disqus|related|recommended)(?:$|[\s_-])",
    re.IGNORECASE,
)
# Elements that a page's head can hold; any other one begins the body.
IN_HEAD = {"base", "link", "meta", "title", "style", "script", "noscript", "template", "object", "bgsound", "basefont", "head", "html"}
# Elements without content or end tag.
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements inside a line of text; all others begin and end a block.
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
    "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "img", "wbr",
}
# An open element that ends when one of these starts.
ENDED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"},
    "option": {"option"},
    "p": {
        "address", "article", "aside", "blockquote", "div", "dl", "fieldset", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6",
        "header", "hr", "main", "nav", "ol", "p", "pre", "section", "table", "ul", "figure", "figcaption", "details",
    },
}
ENDS = {tag: [open_ for open_, ends in ENDED_BY.items() if tag in ends] for tag in set().union(*ENDED_BY.values())}
# Elements that an end tag inside them does not reach out of.
CLOSED_IN = {"td", "th", "table", "article", "body", "html"}

# A tag never reaches over the next < outside quotes, and nothing is tried twice, so broken pages cost no more than others.
TOKENS = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/<>]*+)((?:[^<>\"']++|\"[^\"]*+\"|'[^']*+')*+)>", re.DOTALL
)
ATTRIBUTES = re.compile(r"(?:^|\s)(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
# Elements of an article's own text; no name makes them a part around it.
TEXT = {"h1", "h2", "h3", "h4", "h5", "h6", "p", "pre", "blockquote", "li", "td", "th", "dt", "dd", "figure", "figcaption"}
# Further words in the id of a part around the article. Ids also hold the words of headings, so all of an id's words must be known.
PLACES = re.compile(r"(?:main|site|page|top|bottom|left|right|area|bar|box|block|list|links|section|container|wrapper|wrap|inner|outer|form|thread|\d+)")


@dataclass(slots=True)
class Node:
    """An element with its children in page order; texts are plain strings."""

    tag: str
    children: list = field(default_factory=list)
    chars: int = 0
    tags: int = 0
    link_chars: int = 0
    link_tags: int = 0
    density: float = 0.0
    around: bool = False  # left out unless it holds most of the page's text
    wordy: bool = False


def parse(page: str) -> tuple[Node, list[Node]]:
    """The page as a tree without hidden parts and menus, and its elements, parents first.

    End tags that are missing, doubled or crossed are read as browsers do in the
    common cases; an unfinished tag at the end of a page is text.
    """
    root = Node("html")
    stack, order, at = [root], [root], 0
    last = page.rfind(">") + 1  # no tag ends after it
    skipped: list[str] = []  # open elements inside a part that is left out
    opened: Counter[str] = Counter()
    in_head = False

    def add(text: str) -> None:
        if text and not skipped and not in_head:
            stack[-1].children.append(html.unescape(text))

    def leave(i: int) -> None:
        opened.subtract(node.tag for node in stack[i:])
        del stack[i:]

    found = TOKENS.search(page, 0, last)
    while found:
        add(page[at : found.start()])
        at = found.end()
        end, tag, attributes = found[1], (found[2] or "").lower(), found[3] or ""
        if in_head and tag and (tag == "head" if end else tag not in IN_HEAD):
            in_head = False
        if not tag:
            pass
        elif tag == "head":
            in_head = not end and not skipped and len(order) == 1
        elif skipped:
            if end and tag in skipped:
                while skipped.pop() != tag:
                    pass
            elif not end and tag not in EMPTY and not attributes.endswith("/"):
                if tag in ENDED_BY.get(skipped[-1], ()) and len(skipped) > 1:
                    skipped.pop()
                skipped.append(tag)
        elif end:
            for i in range(len(stack) - 1, 0, -1) if opened[tag] > 0 else ():
                if stack[i].tag == tag:
                    leave(i)
                    break
                if stack[i].tag in CLOSED_IN and tag not in CLOSED_IN:
                    break
        elif tag in HIDDEN or tag in SURROUNDING:
            if tag in HIDDEN:  # their content is not markup
                close = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(page, at)
                at = close.end() if close else len(page)
            else:
                stack[-1].children.append(Node("br"))
                skipped.append(tag)
        elif tag == "br" or tag in EMPTY:
            if tag not in INLINE:
                stack[-1].children.append(Node(tag))
        elif tag not in ("html", "body"):
            for i in range(len(stack) - 1, 0, -1) if any(opened[t] > 0 for t in ENDS.get(tag, ())) else ():
                if tag in ENDED_BY.get(stack[i].tag, ()):
                    leave(i)
                    break
                if stack[i].tag not in INLINE:
                    break
            names = attributes and _names(attributes if tag != "section" else re.sub(r"(?i)(?:^|\s)id\s*=", " name=", attributes))
            node = Node(tag, around=_surrounds(tag, names, stack), wordy=any(map(WORDY.search, names)))
            stack[-1].children.append(node)
            order.append(node)
            if not attributes.endswith("/"):
                stack.append(node)
                opened[tag] += 1
        found = TOKENS.search(page, at, last)
    add(page[at:].partition("<!--")[0])
    return root, order


def _names(attributes: str) -> list[str]:
    """An element's class and role, and an id that only names a part of a page, without words that name none."""
    found = {kind.lower(): a or b or c for kind, a, b, c in ATTRIBUTES.findall(attributes)}
    words = [w for w in re.split(r"[\s_-]+", found.get("id", "")) if w]
    if words and ("section" in found.get("class", "").split() or not all(SURROUNDING_WORDS.fullmatch(w) or PLACES.fullmatch(w.lower()) for w in words)):
        del found["id"]
    return [OTHER_WORDS.sub(" ", value) for value in found.values()]


def _surrounds(tag: str, names: list[str], stack: list[Node]) -> bool:
    """Whether an element is a part around the article by its names or place."""
    if tag in INLINE or tag in TEXT or tag in ("body", "html", "main", "article"):
        return False
    if tag == "header":  # a header in an article holds its heading
        return not any(node.tag in ("article", "main") for node in stack)
    return tag == "form" or any(map(SURROUNDING_WORDS.search, names))


def without_surrounding(root: Node, order: list[Node]) -> list[Node]:
    """Take the parts around the article out of a measured tree; returns the elements left, not measured."""
    if not any(node.around for node in order):
        return order
    heads = {id(n) for n in order if n.tag in ("h1", "main")}
    for node in reversed(order):  # elements that hold a heading
        if any(id(c) in heads for c in node.children):
            heads.add(id(node))
    most = (root.chars - root.link_chars) / 2
    stays = lambda n: not n.around or (n.chars - n.link_chars > most and (not n.wordy or id(n) in heads))
    left, waiting = [], [root]
    while waiting:
        node = waiting.pop()
        left.append(node)
        node.children = [c if isinstance(c, str) or stays(c) else Node("br") for c in node.children]
        waiting += [c for c in reversed(node.children) if not isinstance(c, str) and c.tag not in EMPTY]
    return left


def measure(order: list[Node]) -> None:
    """Fill in every element's counts and composite density, children first."""
    for node in reversed(order):
        node.chars = node.tags = node.link_chars = node.link_tags = 0
        node.density = 0.0
        for child in node.children:
            if isinstance(child, str):
                node.chars += len(child.strip())
            elif child.tag not in EMPTY:
                node.chars += child.chars
                node.tags += child.tags + 1
                node.link_chars += child.link_chars
                node.link_tags += child.link_tags + (child.tag == "a")
        if node.tag == "a":
            node.link_chars = node.chars
    body = order[0]
    share = body.link_chars / max(1, body.chars)
    for node in order:
        if node.chars:
            plain, links = max(1, node.chars - node.link_chars), max(1, node.link_chars)
            base = math.log(node.chars / plain * node.link_chars + share * node.chars + math.e)
            ratio = node.chars / links * max(1, node.tags) / max(1, node.link_tags)
            node.density = node.chars / max(1, node.tags) * math.log(max(ratio, 1.0) + 1) / base


def main_element(root: Node, order: list[Node]) -> tuple[Node, float]:
    """The element with the largest sum of its children's densities, and the threshold."""
    def total(node: Node) -> float:
        own = sum(len(c.strip()) for c in node.children if isinstance(c, str))
        return own + sum(c.density for c in node.children if not isinstance(c, str))

    above = {id(c): node for node in order for c in node.children if not isinstance(c, str)}
    best = max(order, key=total)
    # A paragraph is part of the article that holds it.
    while best is not root and (best.tag in INLINE or best.tag in ENDED_BY or re.fullmatch("h[1-6]|pre|blockquote", best.tag)):
        best = above[id(best)]
    threshold, node = best.density, best
    while node is not root:
        node = above[id(node)]
        threshold = min(threshold, node.density)
    return best, threshold


def extract(page: str) -> str:
    """The main text of a page: blocks in page order, joined by single blanks."""
    root, order = parse(page)
    measure(order)
    left = without_surrounding(root, order)
    if left is not order:
        order = left
        measure(order)
    if not root.chars:
        return ""
    article, threshold = main_element(root, order)
    pieces: list[str] = []
    waiting: list = [article]
    while waiting:
        item = waiting.pop()
        if isinstance(item, str):
            pieces.append(item)
            continue
        if item is not article and item.density < threshold and item.tag not in INLINE and 2 * item.link_chars > item.chars:
            continue
        edge = [] if item.tag in INLINE else [" "]
        waiting += [*edge, *reversed(item.children), *edge]
    return " ".join("".join(pieces).split())


def main_text(page: Column) -> Column:
    """A string column with the main text of each HTML page (null or no text: empty)."""

    @F.arrow_udf("string")
    def texts(pages: pa.Array) -> pa.Array:
        return pa.array((extract(p.as_py() or "") for p in pages), pa.string())

    return texts(page)


def with_main_text(df: DataFrame, html_col: str = "html") -> DataFrame:
    """Replace the HTML column by ``text``, the page's main text, and ``n_chars``, its length."""
    found = df.withColumn("text", main_text(F.col(html_col)))
    return found.withColumn("n_chars", F.char_length("text").cast("bigint")).drop(html_col)
