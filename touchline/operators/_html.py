"""A small HTML tree for the page extractors, built with the standard library parser.

Only what the extractors need: elements with tag, attributes, children and
parent; implied end tags of table cells and rows; void elements; and text
that skips scripts, styles and comments (the parser never builds markup
found inside a script).  Entities are decoded by the parser.
"""

from __future__ import annotations

import re
from html import unescape
from html.parser import HTMLParser

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source",
        "track", "wbr"}
RAW_TEXT = {"script", "style"}
# An opening tag closes these open elements first (implied end tags), stopping at the listed boundaries.
IMPLIED_CLOSE = {
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"td", "th", "tr"}, {"table", "tbody", "thead", "tfoot"}),
    "tbody": ({"td", "th", "tr", "tbody", "thead", "tfoot"}, {"table"}),
    "thead": ({"td", "th", "tr", "tbody", "thead", "tfoot"}, {"table"}),
    "tfoot": ({"td", "th", "tr", "tbody", "thead", "tfoot"}, {"table"}),
    "li": ({"li"}, {"ul", "ol"}),
    "option": ({"option"}, {"select"}),
}


# Attributes of plain markup: quoted values without entities.
_ATTRIBUTE = re.compile(r'([a-zA-Z][a-zA-Z0-9-]*)(?:="([^"&]*)")?')


class Node:
    """An element.  ``page`` has all elements of its page in document order, so its descendants are a slice of it."""

    __slots__ = ("tag", "_attrs", "children", "parent", "page", "first", "end")

    def __init__(self, tag: str, attrs: dict[str, str] | str, parent: Node | None, page: list[Node]):
        self.tag = tag
        self._attrs = attrs
        self.children: list[Node | str] = []
        self.parent = parent
        self.page = page
        page.append(self)
        self.first = len(page)
        self.end: int | None = None

    @property
    def attrs(self) -> dict[str, str]:
        """Attributes by name; those of plain markup are read when first asked for."""
        if isinstance(self._attrs, str):
            self._attrs = {k.lower(): v for k, v in _ATTRIBUTE.findall(self._attrs)} if self._attrs else {}
        return self._attrs

    def has_class(self, *names: str) -> bool:
        value = self.attrs.get("class") or ""
        for name in names:
            if name not in value:
                return False
        return not names or set(names).issubset(value.split())

    def elements(self) -> list[Node]:
        """Descendant elements in document order."""
        return self.page[self.first:self.end]

    def find_all(self, tag: str | None = None, cls: tuple[str, ...] = (), pred=None):
        elements = self.elements()
        if tag is not None:
            elements = [el for el in elements if el.tag == tag]
        for el in elements:
            if (not cls or el.has_class(*cls)) and (pred is None or pred(el)):
                yield el

    def find(self, tag: str | None = None, cls: tuple[str, ...] = (), pred=None) -> Node | None:
        return next(self.find_all(tag, cls, pred), None)

    def child_elements(self, tag: str | None = None):
        return [c for c in self.children if isinstance(c, Node) and (tag is None or c.tag == tag)]

    def text(self) -> str:
        """All descendant text, scripts and styles left out."""
        out: list[str] = []
        stack: list[Node | str] = [self]
        while stack:
            item = stack.pop()
            if isinstance(item, str):
                out.append(item)
            elif item.tag not in RAW_TEXT:
                stack.extend(reversed(item.children))
        return "".join(out)

    def own_text(self) -> str:
        """Only the text directly inside this element."""
        return "".join(c for c in self.children if isinstance(c, str))

    def ancestors(self):
        node = self.parent
        while node is not None:
            yield node
            node = node.parent


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.page: list[Node] = []
        self.root = Node("#document", {}, None, self.page)
        self.stack = [self.root]

    def _close(self, at: int) -> None:
        """Close the open elements from place ``at`` on."""
        end = len(self.page)
        for node in self.stack[at:]:
            node.end = end
        del self.stack[at:]

    def _close_implied(self, tag: str) -> None:
        closes, boundaries = IMPLIED_CLOSE[tag]
        outermost = None  # a new row closes the open cell and the row around it
        for i in range(len(self.stack) - 1, 0, -1):
            t = self.stack[i].tag
            if t in boundaries:
                break
            if t in closes:
                outermost = i
        if outermost is not None:
            self._close(outermost)

    def open(self, tag: str, attrs: dict[str, str] | str, empty: bool) -> None:
        """Add an element, which stays open unless it is ``empty``."""
        if tag in IMPLIED_CLOSE:
            self._close_implied(tag)
        parent = self.stack[-1]
        node = Node(tag, attrs, parent, self.page)
        parent.children.append(node)
        if empty:
            node.end = node.first
        else:
            self.stack.append(node)

    def handle_starttag(self, tag, attrs):
        self.open(tag, {k: (v if v is not None else "") for k, v in attrs}, tag in VOID)

    def handle_startendtag(self, tag, attrs):
        self.open(tag, {k: (v if v is not None else "") for k, v in attrs}, True)

    def handle_endtag(self, tag):
        if self.stack[-1].tag == tag:
            self.stack.pop().end = len(self.page)
            return
        if tag in VOID:
            return
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                self._close(i)
                return
            if tag in ("tr", "td", "th") and self.stack[i].tag == "table":
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)


# Plain markup: quoted attributes without entities, simple comments, scripts without markup declarations.
# A tag is read together with the text after it.
_PLAIN = re.compile(
    r'<(?:([a-zA-Z][a-zA-Z0-9]*)((?: [a-zA-Z][a-zA-Z0-9-]*(?:="[^"&]*")?)*)|/([a-zA-Z][a-zA-Z0-9]*))>([^<]*)'
    r'|([^<]+)'
    r'|<!--(?!-?>)(?:[^-]|-(?!-))*-->'
    r'|<!(?:DOCTYPE|doctype) [a-zA-Z]+>')
_SCRIPT_END = {tag: re.compile(f"</{tag}", re.IGNORECASE) for tag in RAW_TEXT}
# Elements whose content is not ordinary markup.
_UNUSUAL = {"textarea", "xmp", "iframe", "noembed", "noframes", "noscript", "plaintext", "svg", "math"}


def _parse_plain(html: str) -> Node | None:
    """The tree of a page of plain markup, or None if the page holds anything else."""
    builder = _TreeBuilder()
    at, size, match = 0, len(html), _PLAIN.match
    while at < size:
        found = match(html, at)
        if found is None:
            return None
        at = found.end()
        start, attributes, end, after, text = found.groups()
        if start is not None:
            tag = start.lower()
            if tag in _UNUSUAL:
                return None
            builder.open(tag, attributes, tag in VOID)
            if tag == "title" and html[at:at + 8].lower() != "</title>":
                return None
            if tag in RAW_TEXT:
                inside = found.start(4)
                close = _SCRIPT_END[tag].search(html, inside)
                at = close.start() if close else size
                if html[at:at + len(tag) + 3].lower() != f"</{tag}>" or "<!--" in html[inside:at]:
                    return None
                after = html[inside:at]
                if after:
                    builder.handle_data(after)
                continue
        elif end is not None:
            builder.handle_endtag(end.lower())
        text = after or text
        if text:
            builder.handle_data(unescape(text) if "&" in text else text)
    return builder.root


def parse(html: str | None) -> Node:
    """The tree of a page.  Plain pages are read in one pass of a pattern, all others by the standard parser."""
    plain = _parse_plain(html) if html else None
    if plain is not None:
        return plain
    builder = _TreeBuilder()
    if html:
        builder.feed(html)
        builder.close()
    return builder.root
