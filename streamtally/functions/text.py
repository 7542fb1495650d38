"""Text expressions: Java-compatible splitting, UTF-8 repair, line cutting.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never send rows to Python.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Line breaks of a text file: CRLF is one break, then a lone CR or LF.
LINE_BREAK_REGEX = "\r\n|\r|\n"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_split(line: Column | str, delimiter: str = " ") -> Column:
    """Split like Java's ``String.split(delimiter)`` with a one-character delimiter.

    Inner and leading empty pieces stay, trailing empty pieces are dropped, a
    line made only of delimiters gives no pieces, and the empty line gives one
    empty piece.  Nothing is trimmed or case-folded otherwise.

    Spark's ``split`` keeps trailing empty pieces, so the delimiter is trimmed
    from the right first; a non-empty line that this empties has no pieces.
    """
    if len(delimiter) != 1:
        raise ValueError("java_split takes a single-character delimiter")
    line = _col(line)
    trimmed = F.rtrim(line, F.lit(delimiter))
    pieces = F.split(trimmed, re.escape(delimiter), -1)
    empty = F.array().cast("array<string>")
    return F.when((line != F.lit("")) & (trimmed == F.lit("")), empty).otherwise(pieces)


def decode_utf8(raw: Column | str) -> Column:
    """Decode bytes as UTF-8, each invalid sequence becoming U+FFFD; null stays null."""
    return F.make_valid_utf8(_col(raw).cast("string"))


def content_lines(text: Column | str) -> Column:
    """Cut a file's text into lines at LF, CRLF or a lone CR, as a text reader does.

    A final line break adds no line, an empty text has no lines, a blank line
    is a line, and a byte-order mark is an ordinary character.
    """
    text = _col(text)
    pieces = F.split(text, LINE_BREAK_REGEX, -1)
    ends_with_break = text.endswith("\n") | text.endswith("\r")
    n = F.size(pieces)
    empty = F.array().cast("array<string>")
    return (
        F.when(text == F.lit(""), empty)
        .when(ends_with_break, F.slice(pieces, 1, n - 1))
        .otherwise(pieces)
    )

