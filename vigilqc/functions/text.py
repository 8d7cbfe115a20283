"""Text blocks as lines, as a column expression.

``text_lines`` strips a text block of surrounding whitespace and splits it at line
breaks (CR LF, LF, CR, vertical tab, form feed, the separators 0x1C-0x1E, NEL, and the
Unicode line and paragraph separators), keeping inner lines as they are, blank ones
included. Blank text gives an empty array. It is the column form of how the XML outline
turns an element's leading text into lines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace stripped at the ends: Unicode White_Space plus 0x1C-0x1F.
_WS = r"[\p{IsWhite_Space}\x{1C}-\x{1F}]"
# Line breaks that end a line.
_BREAK = r"\r\n|[\n\x{0B}\x{0C}\r\x{1C}\x{1D}\x{1E}\x{85}\x{2028}\x{2029}]"


def text_lines(text: Column | str) -> Column:
    t = F.col(text) if isinstance(text, str) else text
    stripped = F.regexp_replace(t, f"^{_WS}+|{_WS}+$", "")
    return (F.when(t.isNull(), F.lit(None).cast("array<string>"))
            .when(stripped == F.lit(""), F.array().cast("array<string>"))
            .otherwise(F.split(stripped, _BREAK, -1)))
