"""Outlining one XML document (runs inside Spark tasks).

A well-formed document is walked depth-first in document order. An element at depth d
(root 0) gives an 'open' line ``<tag>`` at d, then the lines of its leading text at
d+1, then its children at d+1, then a 'close' line ``</tag>`` at d; empty elements give
both tags. Leading text is the character data before the first child (entities and
CDATA decoded, comments and processing instructions removed), stripped at both ends
and split at line breaks, inner lines kept as they are; blank text gives no line.
Attributes and text after a child are not part of the outline. Namespaced tags read
``{uri}local``.

The walk uses an explicit stack, so nesting depth is limited only by memory.
"""

from __future__ import annotations

import xml.etree.ElementTree as ET
from xml.parsers.expat import ErrorString

NULL = "null"
EMPTY = "empty"
MALFORMED = "malformed"


def _blank(doc: str | bytes) -> bool:
    if isinstance(doc, str):
        return not doc.strip()
    for bom, codec in ((b"\xef\xbb\xbf", "utf-8-sig"), (b"\xff\xfe", "utf-16"), (b"\xfe\xff", "utf-16")):
        if doc.startswith(bom):
            try:
                return not doc.decode(codec).strip()
            except UnicodeDecodeError:
                return False
    return not doc.strip()


def parsed(doc: str | bytes | None) -> ET.Element | tuple[str, str]:
    """The root of a well-formed document, else why there is none: reason and message."""
    if doc is None:
        return NULL, "document is NULL"
    if _blank(doc):
        return EMPTY, "document is empty"
    try:
        return ET.fromstring(doc)
    except ET.ParseError as exc:
        return MALFORMED, f"not well-formed XML: {ErrorString(exc.code)}"
    except (ValueError, LookupError, RecursionError) as exc:
        return MALFORMED, f"not readable as XML: {type(exc).__name__}"


def outline(doc: str | bytes | None) -> tuple[list[tuple[int, str, str]], str | None, str | None]:
    """(lines as (depth, kind, content), reason, message); reason is None when well formed."""
    root = parsed(doc)
    if isinstance(root, tuple):
        return [], *root
    lines: list[tuple[int, str, str]] = []
    stack: list[tuple[ET.Element, int, bool]] = [(root, 0, False)]
    while stack:
        elem, depth, closing = stack.pop()
        if closing:
            lines.append((depth, "close", f"</{elem.tag}>"))
            continue
        lines.append((depth, "open", f"<{elem.tag}>"))
        text = elem.text
        if text and text.strip():
            for line in text.strip().splitlines():
                lines.append((depth + 1, "text", line))
        stack.append((elem, depth, True))
        for child in reversed(list(elem)):
            stack.append((child, depth + 1, False))
    return lines, None, None
