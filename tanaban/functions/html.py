"""A lenient HTML tree for saved listing pages, built on the standard library's parser.

Spark has no HTML parser (its XPath functions need well-formed XML, and listing pages
leave `<img>` and other tags unclosed). This module is the per-page helper that runs
inside `mapInArrow` tasks: it parses one page into a small element tree and answers
"first element of class X inside Y" and "text content" questions. All field logic on
the extracted text stays in Spark expressions.

Tree rules: void elements never take children; an end tag closes the most recent open
element with that name and is ignored when there is none; entities are decoded in text
and attribute values; comments are not text, and neither are malformed declarations such
as `<![foo[`, which are read as comments.
"""

from __future__ import annotations

import re
from functools import lru_cache
from html import unescape
from html.parser import HTMLParser

VOID_ELEMENTS = frozenset(
    "area base basefont bgsound br col command embed frame hr image img input isindex "
    "keygen link menuitem meta nextid param source spacer track wbr".split()
)


@lru_cache(maxsize=4096)
def _names(text: str) -> frozenset[str]:
    return frozenset(text.split())


class Element:
    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag: str, attrs: dict):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []

    def has_class(self, name: str) -> bool:
        names = self.attrs.get("class")
        return bool(names) and name in _names(names)

    def iter(self):
        """Descendant elements in document order (not the element itself)."""
        stack = [n for n in reversed(self.children) if n.__class__ is Element]
        while stack:
            node = stack.pop()
            yield node
            if node.children:
                stack += [n for n in reversed(node.children) if n.__class__ is Element]

    def find(self, tag: str | None = None, cls: str | None = None, class_is: str | None = None):
        for node in self.iter():
            if tag is not None and node.tag != tag:
                continue
            if cls is not None and not node.has_class(cls):
                continue
            if class_is is not None and node.attrs.get("class") != class_is:
                continue
            return node
        return None

    def find_all(self, tag: str | None = None, cls: str | None = None) -> list:
        return [
            n
            for n in self.iter()
            if (tag is None or n.tag == tag) and (cls is None or n.has_class(cls))
        ]

    def text(self) -> str:
        """All descendant text, concatenated in document order."""
        out = []
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                out.append(node)
            else:
                stack.extend(reversed(node.children))
        return "".join(out)


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {})
        self.stack = [self.root]

    def handle_starttag(self, tag, attrs):
        node = Element(tag, dict(attrs))
        self.stack[-1].children.append(node)
        if tag not in VOID_ELEMENTS:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self.stack[-1].children.append(Element(tag, dict(attrs)))

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def parse_marked_section(self, i, report=1):
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:  # an unknown kind of section
            return self.parse_bogus_comment(i)

    def handle_data(self, data):
        self.stack[-1].children.append(data)


# What stands between < and > in a tag that can be read without what follows it.
_PLAIN_TAG = re.compile(
    r"""[a-z][a-z0-9]*(?:[ \t\r\n]+[a-z][a-z0-9_-]*(?:="[^"]*"|='[^']*'|=[\w./?&=#%:;,+-]+)?)*[ \t\r\n]*/?|/[a-z][a-z0-9]*""", re.I | re.A
)
# The same with attributes in double quotes only, which stand for themselves.
_QUOTED_TAG = re.compile(r"""([a-z][a-z0-9]*)((?:[ \t\r\n]+[a-z][a-z0-9_-]*="[^"&]*")+)[ \t\r\n]*(/?)""", re.I | re.A)
_QUOTED = re.compile(r"""([a-z][a-z0-9_-]*)="([^"]*)\"""", re.I | re.A)
# Other markup that is common on pages, with its ends; the standard parser reads it.
_OTHER = re.compile("!--|!|script|style", re.I)
_ENDS = {"!--": re.compile("-->"), "!": re.compile(">"), "script": re.compile(r"</script\s*>", re.I), "style": re.compile(r"</style\s*>", re.I)}


class _OneTag(HTMLParser):
    """Notes the tag it is fed."""

    found = None

    def handle_starttag(self, tag, attrs):
        self.found = (tag, dict(attrs), tag not in VOID_ELEMENTS)

    def handle_startendtag(self, tag, attrs):
        self.found = (tag, dict(attrs), False)

    def handle_endtag(self, tag):
        self.found = (tag, None, False)


@lru_cache(maxsize=4096)
def _plain_tag(inner: str):
    """(name, attributes or None for an end tag, whether it stays open); None if the tag isn't
    plain or changes how the text after it is read. Pages repeat few tags many times; links and
    images differ in their attributes only."""
    quoted = _QUOTED_TAG.fullmatch(inner)
    if quoted:
        name, attrs, slash = quoted.groups()
        bare = _plain_tag(f"{name} {slash}")
        return bare and (bare[0], {k.lower(): v for k, v in _QUOTED.findall(attrs)}, bare[2])
    if not _PLAIN_TAG.fullmatch(inner):
        return None
    one = _OneTag()
    one.feed(f"<{inner}>")
    return one.found if not one.rawdata and one.cdata_elem is None else None


def _end_of_markup(html: str, start: int) -> int:
    """Where the markup that starts at `start` probably ends, or the end of the page."""
    name = _OTHER.match(html, start + 1)
    end = _ENDS[name[0].lower()].search(html, start) if name else None
    return end.end() if end else len(html)


def parse(html: str) -> Element:
    """The page as a tree, as the standard parser reads it.

    The page is cut at each <. Plain tags and the text behind them are taken in one step each; all
    other markup goes through the standard parser, which keeps what it cannot finish yet and then
    reads on."""
    builder = _Builder()
    stack = builder.stack
    children = builder.root.children
    text, *pieces = html.split("<")
    if text:
        children.append(unescape(text) if "&" in text else text)
    end = len(text)  # of the piece
    done = 0  # markup before this place is read, even if it holds a <
    for piece in pieces:
        start, end = end, end + 1 + len(piece)
        if start < done:
            text = html[done:end]
        else:
            inner, closed, text = piece.partition(">")
            if not closed:  # an attribute may hold a <
                done = html.find(">", start) + 1
                inner = html[start + 1 : done - 1] if done else "<"
            tag = _plain_tag(inner)
            if tag is None:
                done = _end_of_markup(html, start)
                builder.feed(html[start:done])
                if builder.rawdata or builder.cdata_elem is not None:
                    builder.feed(html[done:])
                    break
                children = stack[-1].children
                text = html[done:end]
            else:
                name, attrs, stays_open = tag
                if attrs is None:
                    if stack[-1].tag == name and len(stack) > 1:
                        stack.pop()
                    else:
                        builder.handle_endtag(name)
                    children = stack[-1].children
                else:
                    node = Element(name, attrs)
                    children.append(node)
                    if stays_open:
                        stack.append(node)
                        children = node.children
                if not closed:
                    text = ""
        if text:
            children.append(unescape(text) if "&" in text else text)
    builder.close()
    return builder.root


def text_of(node) -> str | None:
    return None if node is None else node.text()


def attr_of(node, name: str) -> str | None:
    return None if node is None else node.attrs.get(name)
