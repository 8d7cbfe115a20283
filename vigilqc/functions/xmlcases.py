"""Reading the cases of one XML case update (runs inside Spark tasks).

Elements are matched by local name in any namespace, attributes by plain name. An
element's value is its leading text, stripped; blank text is no value.
"""

from __future__ import annotations

import xml.etree.ElementTree as ET

from vigilqc.functions.xmltree import parsed


def _named(parent: ET.Element, name: str) -> list[ET.Element]:
    return [child for child in parent if child.tag.rsplit("}", 1)[-1] == name]


def _text(elem: ET.Element | None) -> str | None:
    return (elem.text or "").strip() or None if elem is not None else None


def _first(parent: ET.Element | None, name: str) -> str | None:
    """The text of the first child of that name."""
    return _text(next(iter(_named(parent, name)), None)) if parent is not None else None


def case_updates(doc: str | bytes | None) -> list[dict]:
    """The cases of a well-formed case update in document order; other documents have none."""
    root = parsed(doc)
    if not isinstance(root, ET.Element) or root.tag.rsplit("}", 1)[-1] != "caseUpdate":
        return []
    header = next(iter(_named(root, "header")), None)
    return [{
        "case_no": number, "vendor": _first(header, "vendor"), "sent": _first(header, "sent"),
        "case_ref": case.get("id"), "patient_ref": _first(case, "patientRef"), "status": _first(case, "status"),
        "notes": [text for text in map(_text, _named(case, "note")) if text],
        "events": [{"type": e.get("type"), "code": _first(e, "code"), "at": _first(e, "at")} for e in _named(case, "event")],
    } for number, case in enumerate(_named(root, "case"), 1)]
