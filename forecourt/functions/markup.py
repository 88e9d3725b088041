"""Lenient parsing of HTML into a list of nodes, the only extraction step with no built-in Spark function.

The parser follows browser error-recovery rules for unclosed, unmatched, implied and misnested tags, inconsistent
quoting and case, entities, misplaced table content, and markup inside scripts and comments. Nesting depth is
unlimited, and no step traverses a node's ancestor chain.
"""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from html.entities import html5
from operator import attrgetter
from typing import NamedTuple

TEXT, COMMENT = "#text", "#comment"
HTML_WHITESPACE = " \t\n\f"

# Element categories from the HTML standard.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = (
    "script",
    "style",
    "title",
    "textarea",
    "xmp",
    "iframe",
    "noembed",
    "noframes",
    "template",
)
_HEAD_TAGS = frozenset("html head base link meta script style title template".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_FORMATTING_TAGS = frozenset(
    "a b big code em font i nobr s small strike strong tt u".split()
)
_BLOCK_TAGS = _HEADING_TAGS | frozenset(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form header hgroup hr li main menu nav ol p pre search section summary table ul".split()
)
_TABLE_SECTION_TAGS = ("tbody", "thead", "tfoot")
_TABLE_PARENTS = {"td": ("tr",), "th": ("tr",), "tr": _TABLE_SECTION_TAGS} | {
    name: ("table",) for name in (*_TABLE_SECTION_TAGS, "caption", "colgroup")
}
_TABLE_STRUCTURE_TAGS = frozenset(("table", "tr", *_TABLE_SECTION_TAGS))
_TABLE_CONTENT_TAGS = frozenset(
    (*_TABLE_PARENTS, "col", "script", "style", "template", COMMENT)
)
_SCOPE_TAGS = frozenset("html table caption td th object marquee".split())
_SPECIAL_TAGS = (
    _BLOCK_TAGS | _SCOPE_TAGS | {"body", "button", "select", *_TABLE_PARENTS}
)
_LIST_ITEM_SCOPE_TAGS = _SPECIAL_TAGS - {"address", "div", "p"}
# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_RULES = {
    "li": ({"li"}, _LIST_ITEM_SCOPE_TAGS),
    "dd": ({"dd", "dt"}, _LIST_ITEM_SCOPE_TAGS),
    "dt": ({"dd", "dt"}, _LIST_ITEM_SCOPE_TAGS),
    "option": ({"option"}, _SPECIAL_TAGS),
    "button": ({"button"}, _SCOPE_TAGS),
    "table": ({"table"}, _SCOPE_TAGS),
}
_DOCUMENT_TAGS = frozenset(("html", "head", "body"))
# Start tags that may need special handling. Block tags also need it while a paragraph is open.
_TAGS_WITH_RULES = (
    _DOCUMENT_TAGS | _HEADING_TAGS | {"a", *_IMPLIED_END_RULES, *_TABLE_PARENTS}
)

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_TAG_BODY = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+))*+"""
_RAW_ELEMENT = "|".join(
    rf"{name}(?=[\s/>]){_TAG_BODY}>(?:[^<]++|<(?!/{name}[\s/>]))*+"
    for name in _RAW_TEXT_TAGS
)
_FLAGS = re.ASCII | re.DOTALL | re.IGNORECASE
_MARKUP = re.compile(
    rf"(<(?:/[a-z]{_TAG_BODY}>?|{_RAW_ELEMENT}|[a-z]{_TAG_BODY}>?|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?))",
    _FLAGS,
)
_TAG = re.compile(rf"<(/?)([a-z][^\s/>]*+)({_TAG_BODY})>(.*)", _FLAGS)
_INVALID_TAG = re.compile(r"</?[a-z>]", _FLAGS)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?""", _FLAGS
)
_ENTITY = re.compile(r"&(?:#0*([0-9]+)|#x0*([0-9a-f]+)|[a-z][a-z0-9]*);?", _FLAGS)


@dataclass(slots=True, eq=False)
class Node:
    """An element, text or comment node. ``name`` is the lowercase tag name, ``TEXT`` or ``COMMENT``.

    For a text node, ``parts`` holds its indices into the text segments from ``split_page``. For an element, ``parts``
    holds its children and ``rank`` orders it in the open element stack; both are only used during tree construction.
    """

    parent: Node | None
    name: str
    attributes: dict[str, str]
    text: str = ""
    parts: list = field(default_factory=list)
    rank: int = 0

    def matches(self, name: str, css_class: str) -> bool:
        """Return whether this node has the given tag name and exact class attribute."""
        return self.name == name and self.attributes.get("class") == css_class


class Tag(NamedTuple):
    """A parsed markup token. ``raw_text`` is the content of a raw text element, such as a script."""

    name: str
    is_end: bool = False
    is_self_closing: bool = False
    attributes: tuple[tuple[str, str], ...] = ()
    raw_text: str = ""


def parse_pages(pages: Iterable[str | None]) -> Iterator[list[Node]]:
    """Parse each page into nodes in document order. Any input is accepted, and null is treated as an empty page."""
    return map(make_page_parser(), pages)


def make_page_parser() -> Callable[[str | None], list[Node]]:
    """Return a single-page version of ``parse_pages``. It caches parsed tags, which repeat across a site's pages."""
    read_tag_cached = lru_cache(maxsize=1024)(read_tag)

    def parse(page: str | None) -> list[Node]:
        tokens, texts = split_page(page)
        return build_tree(map(read_tag_cached, tokens), texts)

    return parse


def split_page(page: str | None) -> tuple[list[str], list[str]]:
    """Split a page into markup tokens and the text segments before, between and after them."""
    source = (
        (page or "")
        .removeprefix(_BYTE_ORDER_MARK)
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    segments = _MARKUP.split(source)
    return segments[1::2], segments[::2]


def read_tag(markup: str) -> Tag:
    """Parse a markup token from ``split_page``. Doctypes and similar declarations are treated as comments."""
    match = _TAG.match(markup)
    if match is None:
        # Treat '</>' and truncated tags as a nameless end tag, which is a no-op.
        return Tag("", is_end=True) if _INVALID_TAG.match(markup) else Tag(COMMENT)
    slash = match[1]
    name = match[2].lower()
    body = match[3]
    raw_text = match[4]
    attributes: dict[str, str] = {}
    for key, double_quoted, single_quoted, unquoted in _ATTRIBUTE.findall(body):
        value = double_quoted or single_quoted or unquoted
        attributes.setdefault(
            key.lower(),
            _ENTITY.sub(_decode_attribute_entity, value) if "&" in value else value,
        )
    if name in ("title", "textarea"):
        raw_text = decode_text(raw_text)
    return Tag(
        name, bool(slash), body.endswith("/"), tuple(attributes.items()), raw_text
    )


def build_tree(tags: Iterable[Tag], texts: Sequence[str]) -> list[Node]:
    """Build the tree for a page tokenized by ``split_page`` and return its nodes in document order."""
    tree = _TreeBuilder()
    tree.add_text(texts[0], 0)
    for index, (name, is_end, is_self_closing, attributes, raw_text) in enumerate(
        tags, 1
    ):
        # Fast path: most tags and text need no error recovery and are inserted directly.
        stack = tree.open
        top = stack.top
        allow_fast_path = (
            tree.in_body
            and not tree.interrupted
            and top.name not in _TABLE_STRUCTURE_TAGS
        )
        if is_end:
            if allow_fast_path and name == top.name and name not in _DOCUMENT_TAGS:
                stack.pop()
            else:
                tree.end(name)
        elif name == COMMENT:
            tree.add(Node(top, COMMENT, {}))
        elif (
            not allow_fast_path
            or is_self_closing
            or raw_text
            or name in _TAGS_WITH_RULES
            or (name in _BLOCK_TAGS and "p" in stack)
        ):
            tree.start(name, dict(attributes), is_self_closing)
            if raw_text:
                tree.add(Node(tree.open.top, TEXT, {}, raw_text))
        else:
            top.parts.append(node := Node(top, name, dict(attributes), "", []))
            if name not in _VOID_TAGS:
                stack.push(node)
                if texts[index]:
                    node.parts.append(
                        Node(node, TEXT, {}, decode_text(texts[index]), [index])
                    )
                continue
        if texts[index]:
            tree.add_text(texts[index], index)
    return tree.finish()


def find_enclosing_elements(
    nodes: list[Node], name: str, css_class: str
) -> dict[Node, Node]:
    """Map each node to its nearest ancestor-or-self with the given tag and class attribute, if it has one."""
    nearest: dict[Node, Node] = {}
    for node in nodes:
        if node.matches(name, css_class):
            nearest[node] = node
        elif node.parent in nearest:
            nearest[node] = nearest[node.parent]
    return nearest


def decode_text(text: str) -> str:
    """Decode the HTML entities in ``text``."""
    return _ENTITY.sub(_decode_entity, text) if "&" in text else text


def _decode_entity(entity: re.Match[str]) -> str:
    digits = entity[1] or entity[2]
    if digits and len(digits) > 7:
        return "\ufffd"
    # ``unescape`` drops control characters, which a browser keeps.
    return unescape(f"&#{entity[1]};" if entity[1] else entity[0]) or chr(
        int(digits, 10 if entity[1] else 16)
    )


def _decode_attribute_entity(entity: re.Match[str]) -> str:
    """Decode like ``_decode_entity``, but preserve query parameters such as '&copy=1' and '&region'."""
    name = entity[0][1:]
    is_parameter = not name.endswith(";") and entity.string.startswith(
        "=", entity.end()
    )
    return (
        _decode_entity(entity)
        if name[0] == "#" or (name in html5 and not is_parameter)
        else entity[0]
    )


class _OpenElementStack:
    """The stack of open elements. Ranks are indexed by tag name so that lookups never scan the stack."""

    def __init__(self, root: Node) -> None:
        self.nodes, self.top = [root], root
        self._ranks: dict[str, list[int]] = defaultdict(list, {root.name: [root.rank]})

    def __contains__(self, name: str) -> bool:
        return bool(self._ranks.get(name))

    def push(self, node: Node) -> None:
        node.rank, self.top = self.top.rank + 1, node
        self.nodes.append(node)
        self._ranks[node.name].append(node.rank)

    def pop(self) -> Node:
        node = self.nodes.pop()
        self._ranks[node.name].pop()
        self.top = self.nodes[-1]
        return node

    def find(self, names: Iterable[str], scope_tags: Iterable[str]) -> int:
        """Return the index of the innermost match, or 0 if there is none or any of ``scope_tags`` is open inside it."""
        rank = self._innermost(names)
        if rank == 0 or (rank < self.top.rank and rank < self._innermost(scope_tags)):
            return 0
        return bisect_left(self.nodes, rank, key=attrgetter("rank"))

    def replace(self, start: int, stop: int, nodes: list[Node]) -> None:
        """Replace the slice ``start:stop`` with ``nodes``, which must not be longer than the slice."""
        ranks = [old.rank for old in self.nodes[start:stop]]
        for old in self.nodes[start:stop]:
            del self._ranks[old.name][bisect_left(self._ranks[old.name], old.rank)]
        for node, rank in zip(nodes, ranks):
            node.rank = rank
            insort(self._ranks[node.name], rank)
        self.nodes[start:stop] = nodes
        self.top = self.nodes[-1]

    def _innermost(self, names: Iterable[str]) -> int:
        return max(
            (ranks[-1] for ranks in map(self._ranks.get, names) if ranks), default=0
        )


class _TreeBuilder:
    """Incremental builder for a page's node tree."""

    def __init__(self) -> None:
        self.root = Node(None, "html", {})
        self.open = _OpenElementStack(self.root)
        self.in_body = False
        # Formatting elements implicitly closed by another tag, to be reopened around the next content.
        self.interrupted: list[Node] = []
        self._push("head", {})

    def finish(self) -> list[Node]:
        nodes, stack = [], [self.root]
        while stack:
            nodes.append(node := stack.pop())
            if node.name != TEXT:
                stack += reversed(node.parts)
                node.parts.clear()
        return nodes

    def add(self, node: Node, is_blank: bool = False) -> Node:
        """Append a node to its parent. Misplaced table content is inserted before the table (foster parenting)."""
        end_offset = 0
        if (
            node.parent.name in _TABLE_STRUCTURE_TAGS
            and node.name not in _TABLE_CONTENT_TAGS
            and not is_blank
        ):
            node.parent, end_offset = (
                self.open.nodes[self.open.find(("table",), ())].parent,
                1,
            )
        siblings = node.parent.parts
        index = len(siblings) - end_offset
        if (
            node.name == TEXT
            and index
            and (previous := siblings[index - 1]).name == TEXT
        ):
            previous.text += node.text
            previous.parts += node.parts
        else:
            siblings.insert(index, node)
        return node

    def add_text(self, text: str, index: int) -> None:
        if not self.in_body:
            text = text.lstrip(HTML_WHITESPACE)
            if not text:
                return
            self._enter_body({})
        if self.interrupted:
            self._resume_formatting()
        self.add(
            Node(self.open.top, TEXT, {}, decode_text(text), [index]),
            not text.strip(HTML_WHITESPACE),
        )

    def start(
        self, name: str, attributes: dict[str, str], self_closing: bool = False
    ) -> None:
        if not self.in_body and name not in _HEAD_TAGS:
            self._enter_body(attributes if name == "body" else {})
        if name in _IMPLIED_END_RULES:
            self._close(*_IMPLIED_END_RULES[name])
        if name in _BLOCK_TAGS:
            if "p" in self.open:
                self._close(("p",), _SCOPE_TAGS)
            if name in _HEADING_TAGS and self.open.top.name in _HEADING_TAGS:
                self.open.pop()
        elif name in _TABLE_PARENTS:
            if "table" not in self.open:
                return
            self._return_to(_TABLE_PARENTS[name])
        elif name in _DOCUMENT_TAGS:
            if name == "html":
                self.root.attributes = attributes | self.root.attributes
            return
        else:
            if name == "a":
                self.end("a")
            if self.interrupted:
                self._resume_formatting()
        is_foreign = self_closing and any(
            name == other or other in self.open for other in ("svg", "math")
        )
        self._push(name, attributes, name in _VOID_TAGS or is_foreign)

    def end(self, name: str) -> None:
        if name in _DOCUMENT_TAGS:
            return
        if self.interrupted and (
            pending := [node for node in self.interrupted if node.name == name]
        ):
            self.interrupted.remove(pending[-1])
        elif name == self.open.top.name:
            self.open.pop()
        elif name in _HEADING_TAGS:
            self._close(_HEADING_TAGS, _SCOPE_TAGS)
        elif name not in self.open:
            if name in ("p", "br") and self.in_body:
                self._push(name, {}, True)
        elif name == "table" or name in _TABLE_PARENTS:
            self._close((name,), ("table",))
            self.interrupted.clear()
        elif name == "li":
            self._close((name,), _SCOPE_TAGS | {"ul", "ol"})
        elif name in _FORMATTING_TAGS:
            self._end_formatting(name)
        else:
            self._close(
                (name,), _SCOPE_TAGS if name in _SPECIAL_TAGS else _SPECIAL_TAGS
            )

    def _push(
        self, name: str, attributes: dict[str, str], is_empty: bool = False
    ) -> None:
        node = self.add(Node(self.open.top, name, attributes))
        if not is_empty:
            self.open.push(node)

    def _close(self, names: Iterable[str], scope_tags: Iterable[str]) -> None:
        """Close the innermost matching element in scope, along with its open descendants."""
        index = self.open.find(names, scope_tags)
        target = self.open.nodes[index]
        while index and (node := self.open.pop()) is not target:
            if (
                node.name in _FORMATTING_TAGS
                and sum(other.name == node.name for other in self.interrupted) < 3
            ):
                self.interrupted.insert(0, node)

    def _end_formatting(self, name: str) -> None:
        """Close a misnested formatting element, following the HTML adoption agency algorithm.

        A block still open inside the element is moved after it, and a copy of the element wraps the block's content.
        As in the standard, this applies to at most eight blocks, each keeping up to three other formatting elements.
        """
        stack = self.open.nodes
        for _ in range(8):
            if not (start := self.open.find((name,), _SCOPE_TAGS)):
                return
            if not (
                stop := next(
                    (
                        i
                        for i in range(start, len(stack))
                        if stack[i].name in _SPECIAL_TAGS
                    ),
                    0,
                )
            ):
                return self._close((name,), _SCOPE_TAGS)
            block, parents = stack[stop], [stack[start - 1]]
            block.parent.parts.pop()
            for ancestor in stack[max(start + 1, stop - 3) : stop]:
                if ancestor.name in _FORMATTING_TAGS:
                    parents.append(
                        self.add(Node(parents[-1], ancestor.name, ancestor.attributes))
                    )
            wrapper = Node(block, name, stack[start].attributes, parts=block.parts)
            for child in wrapper.parts:
                child.parent = wrapper
            block.parent, block.parts = parents[-1], [wrapper]
            self.open.replace(start, stop + 1, [*parents[1:], self.add(block), wrapper])

    def _return_to(self, parent_tags: tuple[str, ...]) -> None:
        """Unwind the stack to one of ``parent_tags`` in the innermost table, opening it if the page omitted it."""
        if not (index := self.open.find(parent_tags, ("table",))):
            self.start(parent_tags[0], {})
        while index and len(self.open.nodes) > index + 1:
            self.open.pop()
        self.interrupted.clear()

    def _enter_body(self, attributes: dict[str, str]) -> None:
        self.in_body, self.open = True, _OpenElementStack(self.root)
        self._push("body", attributes)

    def _resume_formatting(self) -> None:
        for node in self.interrupted:
            self._push(node.name, node.attributes)
        self.interrupted.clear()
