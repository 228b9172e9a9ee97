"""Main text of web pages by composite text density.

Every element gets a composite text density: characters per tag, weighted by how
little of the text is links compared with the page body. The element whose
children's densities add up to the most holds the main text. The smallest density
on the path from it up to the body is the threshold that text beside that path
must reach to belong to the article too. Elements that announce themselves as
page furniture (menus, adverts, forms, reader comments and the like, by tag,
role, class or id) never count.
"""

from __future__ import annotations

import math
import re
from html import unescape

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dryline.llm.text import text_function

#: A quote opens a value only right after "="; anywhere else it is a character like others.
VALUE = r"""\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+)?+"""
TAG = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][^\s/>]*)((?:[^>=]++|={VALUE})*+)>|<[!?/][^>]*>", re.S)
ATTRIBUTE = re.compile(rf"([^\s=/>]++)(?:\s*+=({VALUE}))?+")
INVISIBLE = re.compile(r"display\s*:\s*none", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements whose content is not markup: everything up to the end tag is theirs.
RAW = {"script", "style", "textarea", "title", "xmp"}
HEAD_CONTENT = {"base", "link", "meta", "noscript", "template"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
        "source", "track", "wbr"}
BLOCK = {"address", "article", "aside", "blockquote", "center", "dd", "details", "dialog",
         "dir", "div", "dl", "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2",
         "h3", "h4", "h5", "h6", "head", "header", "hgroup", "hr", "li", "main", "menu",
         "nav", "noscript", "ol", "p", "pre", "search", "section", "summary", "table", "tbody",
         "td", "template", "tfoot", "th", "thead", "tr", "ul"}
#: A start tag on the left ends an open element on the right, if no other container is between.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"},
          "th": {"td", "th"}, "tr": {"td", "th", "tr"}}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
DROP_TAGS = {"aside", "button", "dialog", "footer", "form", "head", "iframe", "menu", "nav",
             "noscript", "object", "search", "select", "svg", "template"}
DROP_ROLES = {"alert", "banner", "complementary", "contentinfo", "dialog", "form", "menu",
              "menubar", "navigation", "search", "toolbar"}
#: Words in a class or id that mark page furniture.
DROP_WORDS = {"ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner",
              "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie", "cookies",
              "disqus", "footer", "masthead", "menu", "modal", "nav", "navbar", "navigation",
              "newsletter", "notice", "pagination", "popup", "promo", "related", "replies",
              "respond", "share", "sidebar", "sponsor", "sponsored", "subscribe", "toolbar",
              "widget"}
#: Words beside them in the id of page furniture. An id with any other word is the name of a chapter, such as
#: "comments-in-python": ids are often made from headings.
PLACE_WORDS = {"area", "bar", "block", "body", "bottom", "box", "buttons", "container", "content", "form", "global",
               "inner", "left", "links", "list", "main", "outer", "overlay", "page", "panel", "posts", "primary",
               "reader", "right", "secondary", "section", "signup", "site", "slot", "social", "thread", "top",
               "unit", "user", "wrap", "wrapper"}
#: "has-sidebar" on a content element says what stands beside it, not what it is.
NOT_AFTER = {"has", "with", "no", "without"}


class Node:
    """A block element with the counts of its subtree."""

    __slots__ = ("tag", "parent", "children", "chars", "tags", "link_chars", "link_tags", "drop",
                 "article", "score")

    def __init__(self, tag: str, parent: Node | None, drop: bool = False, article: bool = False):
        self.tag, self.parent, self.drop, self.article = tag, parent, drop, article
        self.children: list[Node] = []
        self.chars = self.link_chars = self.link_tags = 0
        self.tags, self.score = 1, 0.0
        if parent is not None:
            parent.children.append(self)


def _attributes(raw: str) -> dict[str, str]:
    """The values by lower-case name; of repeated ones the first counts."""
    found: dict[str, str] = {}
    for name, value in ATTRIBUTE.findall(raw):
        value = value.strip()
        found.setdefault(name.lower(), value[1:-1] if value[:1] in ("'", '"') else value)
    return found


def _furniture(tag: str, attributes: dict[str, str], inside_article: bool) -> bool:
    if tag in DROP_TAGS or (tag == "header" and not inside_article):
        return True
    if not attributes:
        return False
    if "hidden" in attributes or INVISIBLE.search(attributes.get("style", "")):
        return True
    if attributes.get("role", "").lower() in DROP_ROLES:
        return True
    for name in ("class", "id"):
        words = [w.lower() for w in WORD.findall(attributes.get(name, ""))]
        if name == "id" and (tag in HEADINGS or not DROP_WORDS.union(PLACE_WORDS).issuperset(words)):
            continue
        if any(w in DROP_WORDS and (k == 0 or words[k - 1] not in NOT_AFTER) for k, w in enumerate(words)):
            return True
    return False


def parse(html: str) -> tuple[Node, list[tuple[str, Node]]]:
    """The tree of block elements, and the text blocks in page order with their elements.

    Unclosed and crossed tags are repaired as browsers do for block elements;
    inline tags only count towards the density.
    """
    root = node = Node("html", None)
    blocks: list[tuple[str, Node]] = []
    pieces: list[str] = []
    linked = 0
    in_link = False

    def flush() -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        pieces.clear()
        if text and not node.drop:
            # Text beside block elements is a block of its own with one tag.
            leaf = Node("#text", node)
            leaf.chars, leaf.link_chars = len(text), min(linked, len(text))
            blocks.append((text, leaf))
        linked = 0

    def text(raw: str) -> None:
        nonlocal linked
        if raw and not node.drop:
            value = unescape(raw) if "&" in raw else raw
            pieces.append(value)
            linked += len(value) if in_link else 0

    at = 0
    while match := TAG.search(html, at):
        text(html[at:match.start()])
        at = match.end()
        closing, tag, attributes = match[1], (match[2] or "").lower(), match[3]
        if not tag:
            continue
        if closing:
            if tag == "a":
                in_link = False
            target = node
            while target is not None and target.tag != tag:
                target = target.parent
            if target is not None and target.parent is not None:
                flush()
                node = target.parent
            elif tag == "p":
                flush()
            continue
        if tag in RAW:
            end = re.compile(f"</{tag}", re.I).search(html, at)
            at = end.start() if end else len(html)
            continue
        if tag in ("html", "body"):
            flush()
            node = root
            continue
        if node.tag == "head" and tag not in HEAD_CONTENT:
            node = root
        attributes = _attributes(attributes) if attributes else {}
        article = tag in ("article", "main") or attributes.get("itemprop") == "articleBody"
        drop = not article and _furniture(tag, attributes, _inside(node))
        if tag in BLOCK or (tag not in VOID and (drop or tag == node.tag)):
            flush()
            if tag in BLOCK and node.tag == "p":
                node = node.parent
            ends, other = CLOSES.get(tag, ()), node
            while other.tag in ends:
                other = other.parent
            node = other
            if tag not in VOID:
                node = Node(tag, node, drop or node.drop, article)
        else:
            if tag == "br":
                pieces.append(" ")
            if tag == "a":
                in_link = True
                node.link_tags += 1
            node.tags += 1
    # A "<" that starts no tag is text, and so is what follows the last tag.
    text(html[at:])
    flush()
    return root, blocks


def _inside(node: Node | None) -> bool:
    while node is not None:
        if node.article:
            return True
        node = node.parent
    return False


def _in_order(root: Node) -> list[Node]:
    """All nodes, parents first, without recursion (pages may nest very deeply)."""
    out, todo = [], [root]
    while todo:
        node = todo.pop()
        if not node.drop:
            out.append(node)
            todo.extend(reversed(node.children))
    return out


def main_text(html: str | None) -> str:
    """The article's text blocks joined by blank lines; empty if there is none."""
    if not html:
        return ""
    root, blocks = parse(html)
    if not blocks:
        return ""
    nodes = _in_order(root)
    for node in reversed(nodes):
        if node.parent is not None:
            for name in ("chars", "tags", "link_chars", "link_tags"):
                setattr(node.parent, name, getattr(node.parent, name) + getattr(node, name))
    link_share = root.link_chars / max(root.chars, 1)
    density = {}
    for node in nodes:
        c, lc = node.chars, max(node.link_chars, 1)
        if c:
            base = math.log(c / max(c - node.link_chars, 1) * node.link_chars + link_share * c + math.e)
            ratio = max(c / lc * node.tags / max(node.link_tags, 1), 1.0)
            density[node] = c / node.tags * math.log(ratio + 1e-9) / max(base, 1e-9)
        else:
            density[node] = 0.0
        if node.parent is not None:
            node.parent.score += density[node]
    for node in nodes:
        if all(child.tag == "#text" for child in node.children):
            node.score = 0.0  # a paragraph is content, not a container of it
    best = max(nodes, key=lambda n: n.score)
    path = [best]
    while path[-1].parent is not None:
        path.append(path[-1].parent)
    article = next((n for n in reversed(path) if n.article), None)
    if article is not None:
        chosen, beside, threshold = {article}, set(), 0.0
    else:
        chosen, beside = {best}, set(path[1:])
        threshold = min(density[n] for n in path)

    def belongs(node: Node) -> bool:
        while node is not None:
            if node in chosen:
                return True
            if node.parent in beside and node not in beside:
                return density[node] >= threshold
            node = node.parent
        return False

    return "\n\n".join(text for text, leaf in blocks if belongs(leaf))


def extract_main_text(pages: DataFrame, html_col: str = "html", out: str = "text") -> DataFrame:
    """Add ``out``: the main text of each page's whole HTML.

    A null, empty or text-free page gives an empty string. All other columns
    and repeated rows stay; an existing column named ``out`` is replaced.
    """
    extract = text_function(lambda pages: [main_text(html) for html in pages], "string")
    return pages.withColumn(out, extract(F.col(html_col)))
