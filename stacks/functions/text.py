"""Text helpers built from Spark's own string functions (all JVM side).

Payloads are trimmed of every Unicode white-space character, as Python's
``str.strip`` does; Spark's ``trim`` only strips spaces, so the character
class is spelled out.  The same class works in Java regular expressions and
in RE2, which the reference SQL of the tests uses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that Python's str.isspace() accepts: ASCII controls 9-13 and 28-31,
# space, NEL, no-break space, Ogham space, the U+2000 spaces, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic space.
WHITE_SPACE = (
    r"[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
TRIM_PATTERN = f"^{WHITE_SPACE}+|{WHITE_SPACE}+$"


def strip_text(c: Column) -> Column:
    """Trim Unicode white space from both ends."""
    return F.regexp_replace(c, TRIM_PATTERN, "")


def blank_to_null(c: Column) -> Column:
    """Trimmed text, or NULL when nothing is left."""
    s = strip_text(c)
    return F.when(F.length(s) > 0, s)


def like_pattern(text: str) -> str:
    """``%text%`` for a case-insensitive LIKE, keeping ``%`` and ``_`` as wildcards.

    A backslash escapes the next character in LIKE.  Before anything but
    ``%``, ``_`` or another backslash it only stands for that character, so it
    is dropped; a trailing lone backslash is dropped too.
    """
    out: list[str] = []
    i = 0
    while i < len(text):
        ch = text[i]
        if ch == "\\":
            nxt = text[i + 1] if i + 1 < len(text) else ""
            if nxt in ("%", "_", "\\"):
                out.append(ch + nxt)
            elif nxt:
                out.append(nxt)
            i += 2
            continue
        out.append(ch)
        i += 1
    return "%" + "".join(out).lower() + "%"


def python_strip(text: str | None) -> str | None:
    """The same trim for driver-side parameters."""
    return None if text is None else text.strip()
