"""Text expressions: exact vowel counts and line splitting, evaluated in the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The ten code points counted as vowels; no case folding, so U+0130 and accented letters stay out.
VOWELS = "aeiouAEIOU"

# Line boundaries: CRLF as one break, then LF, CR, VT, FF, FS, GS, RS, NEL, LINE SEPARATOR and
# PARAGRAPH SEPARATOR, the same set as Python's str.splitlines.
LINE_BREAK_PATTERN = "\r\n|[\n\r\u000b\u000c\u001c\u001d\u001e\u0085\u2028\u2029]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def vowel_count(text: Column | str) -> Column:
    """Number of characters of ``text`` that are one of the ten vowels; NULL stays NULL."""
    s = _col(text)
    return F.length(s) - F.length(F.translate(s, VOWELS, ""))


def line_array(text: Column | str) -> Column:
    """The lines of ``text`` without their breaks; a final break adds no empty line.

    An empty text has no lines and NULL gives NULL.
    """
    s = _col(text)
    parts = F.split(s, LINE_BREAK_PATTERN, -1)
    n = F.size(parts)
    return F.when(F.element_at(parts, -1) == F.lit(""), F.slice(parts, 1, n - 1)).otherwise(parts)
