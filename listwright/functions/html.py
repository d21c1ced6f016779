"""Lenient HTML tree builder and path helpers (runs inside pandas tasks).

Stored pages are tag soup: unclosed paragraphs, scripts holding markup,
comments, entities and truncated documents. The builder uses the standard
library tokenizer and applies the usual recovery rules: void elements never
get children, a block start closes an open paragraph, list items and table
cells close their open siblings, an end tag closes up to its matching open
element (a stray end tag is ignored) and ``<x/>`` closes at once. Entities
are decoded in text and attribute values; script, style and comment content
holds no text.

Selections are written as parent chains checked upward from each candidate
element, so results come out in document order without duplicates.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser
from urllib.parse import urljoin, urldefrag

VOID = frozenset("area base br col embed hr img input link meta param source track wbr "
                 "keygen".split())
RAW_TEXT = frozenset(["script", "style"])
CLOSES_P = frozenset(
    "address article aside blockquote details dialog dir div dl fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre "
    "section table ul li dd dt".split())
SCOPE_STOP = frozenset("table td th caption html body template button object marquee".split())
SIBLING_CLOSE = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}),
                 "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"}),
                 "tr": ({"tr", "td", "th"}, {"table", "tbody", "thead", "tfoot"}),
                 "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}


class Node:
    __slots__ = ("tag", "attrs", "children", "parent", "pos")

    def __init__(self, tag: str, attrs: dict, parent: "Node | None"):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent
        self.pos = 1  # position among the parent's children with this tag

    def get(self, name: str):
        return self.attrs.get(name)

    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def has_class_token(self, token: str) -> bool:
        return token in self.classes()

    def class_is(self, value: str) -> bool:
        return self.attrs.get("class") == value

    def text_nodes(self) -> list[str]:
        """Direct text nodes."""
        return [c for c in self.children if isinstance(c, str)]

    def all_text(self) -> list[str]:
        """Every text node in the subtree, document order."""
        return _ordered_text(self)

    def iter(self):
        """Elements of the subtree (self excluded) in document order."""
        stack = list(reversed([c for c in self.children if isinstance(c, Node)]))
        while stack:
            n = stack.pop()
            yield n
            stack.extend(reversed([c for c in n.children if isinstance(c, Node)]))


def _ordered_text(node: Node) -> list[str]:
    out: list[str] = []
    stack = list(reversed(node.children))
    while stack:
        c = stack.pop()
        if isinstance(c, str):
            out.append(c)
        else:
            stack.extend(reversed(c.children))
    return out


UNFINISHED = re.compile("<[a-zA-Z/!?]")


class _Builder(HTMLParser):
    """Tree builder. The stack positions of open elements are kept per tag
    and children are counted per (parent, tag), so closing rules compare the
    topmost positions of a few tags instead of scanning the stack, and a
    deeply nested or very wide page costs time in proportion to its size."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {}, None)
        self.stack = [self.root]
        self.open_at: dict[str, list[int]] = {}
        self.child_tags: dict[tuple[int, str], int] = {}
        self.text_open = False

    # -- tree helpers
    def _top(self, tags) -> int:
        """Stack position of the topmost open element among ``tags``, or 0."""
        best = 0
        for t in tags:
            at = self.open_at.get(t)
            if at and at[-1] > best:
                best = at[-1]
        return best

    def _cut(self, i: int) -> None:
        """Close every open element from stack position ``i`` up."""
        for n in reversed(self.stack[i:]):
            self.open_at[n.tag].pop()
        del self.stack[i:]

    def _pop_to(self, tag: str, stop=frozenset()) -> bool:
        """Close up to the topmost open ``tag`` unless a ``stop`` element
        is open above it."""
        i = self._top((tag,))
        if i == 0 or self._top(stop) > i:
            return False
        self._cut(i)
        return True

    def _append(self, tag: str, attrs) -> Node:
        parent = self.stack[-1]
        seen: dict = {}
        for k, v in attrs:
            if k not in seen:
                seen[k] = "" if v is None else v
        self.text_open = False
        node = Node(tag, seen, parent)
        key = (id(parent), tag)
        node.pos = self.child_tags.get(key, 0) + 1
        self.child_tags[key] = node.pos
        parent.children.append(node)
        return node

    # -- tokenizer callbacks
    def handle_starttag(self, tag, attrs):
        if tag in CLOSES_P:
            self._pop_to("p", SCOPE_STOP)
        if tag in SIBLING_CLOSE:
            closes, scope = SIBLING_CLOSE[tag]
            i = self._top(closes)
            if i and self._top(scope | SCOPE_STOP) <= i:
                self._cut(i)
        node = self._append(tag, attrs)
        if tag not in VOID:
            self.open_at.setdefault(tag, []).append(len(self.stack))
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        if tag in CLOSES_P:
            self._pop_to("p", SCOPE_STOP)
        self._append(tag, attrs)

    def handle_endtag(self, tag):
        if tag in VOID:
            return
        self._pop_to(tag)

    def handle_data(self, data):
        """Text that no element or comment interrupts is one node."""
        if not data or self.stack[-1].tag in RAW_TEXT:
            return
        children = self.stack[-1].children
        if self.text_open and children and isinstance(children[-1], str):
            children[-1] += data
        else:
            children.append(data)
        self.text_open = True

    def handle_comment(self, data):
        self.text_open = False

    handle_decl = handle_pi = unknown_decl = handle_comment

    def parse_marked_section(self, i, report=1):
        """Sections of an unknown kind, ``<![kind[...``, are comments up to the next ``>``."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            self.text_open = False
            return self.rawdata.find(">", i) + 1 or -1

    def finish(self):
        """End the page. A tag or comment that the page breaks off in is left out."""
        if UNFINISHED.match(self.rawdata):
            self.rawdata = ""
        self.close()


def parse(html: str | None) -> Node:
    """Parse a page into a tree, however malformed its markup is."""
    b = _Builder()
    if html:
        b.feed(html)
        b.finish()
    return b.root


# ------------------------------------------------------------------ selection

def step(tag: str, cls: str | None = None, token: str | None = None,
         pos: int | None = None):
    """One path step: tag name ('*' for any), optional exact class, class
    token or position among same-tag siblings."""
    def ok(n: Node) -> bool:
        if tag != "*" and n.tag != tag:
            return False
        if cls is not None and not n.class_is(cls):
            return False
        if token is not None and not n.has_class_token(token):
            return False
        if pos is not None and n.pos != pos:
            return False
        return True
    return ok


def select(root: Node, steps: list, anchored: Node | None = None) -> list[Node]:
    """Elements matching the child-step chain ``steps`` (top to bottom).

    Without ``anchored`` the first step may sit anywhere (``//a/b/c``);
    with it, the first step must be a child of ``anchored`` (``./a/b/c``).
    """
    base = anchored if anchored is not None else root
    out = []
    last = steps[-1]
    for n in base.iter():
        if not last(n):
            continue
        cur, good = n, True
        for s in reversed(steps[:-1]):
            cur = cur.parent
            if cur is None or not isinstance(cur, Node) or cur.tag == "#document" or not s(cur):
                good = False
                break
        if not good:
            continue
        if anchored is not None and cur.parent is not anchored:
            continue
        out.append(n)
    return out


def first(items: list):
    return items[0] if items else None


def attr_values(nodes: list[Node], name: str) -> list[str]:
    return [n.attrs[name] for n in nodes if name in n.attrs]


def direct_texts(nodes: list[Node]) -> list[str]:
    return [t for n in nodes for t in n.text_nodes()]


def deep_texts(nodes: list[Node]) -> list[str]:
    return [t for n in nodes for t in _ordered_text(n)]


def find_all(root: Node, tag: str) -> list[Node]:
    return [n for n in root.iter() if n.tag == tag]


def resolve(base: str | None, ref: str) -> str:
    """Standard relative-reference resolution (absolute refs stay)."""
    try:
        return urljoin(base or "", ref)
    except ValueError:
        return ref


def drop_fragment(url: str) -> str:
    try:
        return urldefrag(url)[0]
    except ValueError:
        return url
