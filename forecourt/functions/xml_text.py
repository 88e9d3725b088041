"""Serialization of parsed HTML to the well-formed XML that Spark's ``xpath`` requires."""

import re
from collections.abc import Callable, Collection
from functools import lru_cache
from hashlib import sha256

from forecourt.functions.markup import COMMENT, TEXT, Node

# Limits enforced by Java's XML parser.
_MAX_NAME_LENGTH = 1000
_MAX_ATTRIBUTES = 10_000

_NAME_UNSAFE = re.compile(r"[^a-z0-9_.\-]|^[^a-z_]|^x(?=mlns)|_(?=x[0-9]{4,6}_)")
_VALUE_UNSAFE = re.compile(
    '[&<>"\x01-\x1f\x7f-\x9f\u2028\ufffe\uffff\U00010000-\U0010ffff]'
)
# Quotes, tabs and line feeds need no escaping outside attribute values.
_TEXT_UNSAFE = re.compile(
    "[&<>\x01-\x08\x0b-\x1f\x7f-\x9f\u2028\ufffe\uffff\U00010000-\U0010ffff]"
)
_LITERAL = r"""(?:'[^']*'|"[^"]*")"""
_CLASS_STEP = re.compile(
    r"""//(?:\w+|\*)\[(?:@class *= *|contains\(@class *, *)(['"])([\w \-]+)\1\)?\](?=/)"""
)
# Child, descendant or attribute steps whose predicates contain no paths, other axes or id()/lang() lookups.
_PREDICATE = r"\[(?:self::|(?!\.\.|\b(?:id|lang) *\()[\w @=!<>(),.*+\-])*+\]"
_DOWNWARD_STEPS = re.compile(
    rf"(?://?(?:(?:text|node)\(\)|\*|@?\w[\w\-]*)(?:{_PREDICATE})*)+"
)


def xml_name(name: str) -> str:
    """Convert an HTML name to an XML name, escaping invalid or reserved characters as ``_xHHHH_`` like SQL/XML."""
    escaped = _NAME_UNSAFE.sub(lambda found: f"_x{ord(found[0]):04X}_", name)
    return (
        escaped
        if len(escaped) < _MAX_NAME_LENGTH
        else f"_{sha256(name.encode()).hexdigest()}"
    )


def xml_selector(path: str) -> str:
    """Escape XPath names such as ``o:p`` and ``xlink:href`` to match ``make_xml_writer``. HTML has no namespaces."""
    return re.sub(
        rf"({_LITERAL})|[\w.\-]+:[\w.\-]+|(?<=@)xmlns\b",
        lambda found: found[1] or xml_name(found[0]),
        path,
    )


def get_referenced_attributes(selectors: Collection[str]) -> set[str] | None:
    """Return the XML names of the attributes the selectors reference, or None if they can match any attribute."""
    paths = re.sub(_LITERAL, "", " ".join(map(xml_selector, selectors)))
    names = set(re.findall(r"(?:@|\battribute\s*::)\s*([\w.\-]++(?!\s*\()|)", paths))
    return None if "" in names else names


def class_scope(selector: str) -> str | None:
    """Return the class of the elements whose subtrees a selector is limited to, or None if it can reach any node."""
    first_step = _CLASS_STEP.match(selector)
    return (
        first_step[2]
        if first_step
        and _DOWNWARD_STEPS.fullmatch(
            re.sub(_LITERAL, "", selector[first_step.end() :])
        )
        else None
    )


def get_class_scopes(selectors: Collection[str]) -> list[str | None]:
    """Return the distinct ``class_scope`` values of the selectors, preserving order."""
    return list(dict.fromkeys(map(class_scope, selectors)))


def make_xml_writer(
    selectors: Collection[str],
) -> Callable[[list[Node]], tuple[list[str], str | None]]:
    """Create a function that serializes a page to one XML document per scope from ``get_class_scopes``.

    It writes only the referenced attributes, and also returns an error if an element has too many to write in full.
    """
    referenced_attrs = get_referenced_attributes(selectors)
    scopes = get_class_scopes(selectors)
    cached_xml_name = lru_cache(maxsize=1024)(xml_name)

    @lru_cache(maxsize=1024)
    def render_tags(name: str, *attributes: tuple[str, str]) -> tuple[str, str]:
        name = cached_xml_name(name)
        xml_attrs = [(cached_xml_name(key), value) for key, value in attributes]
        selected_attrs = (
            xml_attrs
            if referenced_attrs is None
            else [(key, value) for key, value in xml_attrs if key in referenced_attrs]
        )
        rendered_attrs = [
            f' {key}="{_VALUE_UNSAFE.sub(_escape, value)}"'
            for key, value in selected_attrs
        ]
        return f"<{name}{''.join(rendered_attrs[:_MAX_ATTRIBUTES])}>", f"</{name}>"

    def serialize_page(nodes: list[Node]) -> tuple[list[str], str | None]:
        return [_serialize_document(nodes, scope, render_tags) for scope in scopes], (
            _check_attribute_limit(nodes) if referenced_attrs is None else None
        )

    return serialize_page


def _serialize_document(
    nodes: list[Node], scope: str | None, render_tags: Callable[..., tuple[str, str]]
) -> str:
    """Serialize the subtrees whose class contains ``scope`` under a synthetic root, or the whole page if unscoped."""
    fragments, end = [], 0
    for index, node in enumerate(nodes):
        if index >= end and (
            scope is None
            or (node.attributes and scope in node.attributes.get("class", ""))
        ):
            end = _write_element(nodes, index, render_tags, fragments)
    xml = "".join(fragments if scope is None else ["<html>", *fragments, "</html>"])
    # Control characters are only allowed in XML 1.1.
    return f'<?xml version="1.1"?>{xml}' if "&#" in xml else xml


def _write_element(
    nodes: list[Node],
    start: int,
    render_tags: Callable[..., tuple[str, str]],
    fragments: list[str],
) -> int:
    """Append the XML for the element at ``start`` to ``fragments`` and return the index after its last descendant."""
    open_elements, end_tags = [], []
    for index in range(start, len(nodes)):
        node = nodes[index]
        while open_elements and open_elements[-1] is not node.parent:
            open_elements.pop()
            fragments.append(end_tags.pop())
            if not open_elements:
                return index
        if node.name == TEXT:
            fragments.append(_TEXT_UNSAFE.sub(_escape, node.text))
        elif node.name == COMMENT:
            fragments.append("<!---->")
        else:
            start_tag, end_tag = render_tags(node.name, *node.attributes.items())
            fragments.append(start_tag)
            open_elements.append(node)
            end_tags.append(end_tag)
    fragments += reversed(end_tags)
    return len(nodes)


def _check_attribute_limit(nodes: list[Node]) -> str | None:
    counts = [
        len(node.attributes) for node in nodes if len(node.attributes) > _MAX_ATTRIBUTES
    ]
    return (
        f"an element has {counts[-1]} attributes, of which XPath sees {_MAX_ATTRIBUTES}"
        if counts
        else None
    )


def _escape(found: re.Match[str]) -> str:
    return "\ufffd" if found[0] in "\ufffe\uffff" else f"&#{ord(found[0])};"
