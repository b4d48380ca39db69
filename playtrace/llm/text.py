"""Column expressions shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The characters that Python's and most tools' ASCII white space covers.
BLANKS = " \t\n\x0b\f\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only. Plain ASCII text takes the faster built-in function."""
    return F.when(text.rlike(r"[^\x00-\x7F]"), F.translate(text, _UPPER, _LOWER)).otherwise(F.lower(text))


def word_line(text: Column) -> Column:
    """All words in lower case, each with one space before and one after it: `` a b ``.

    Words are runs of digits, letters and any characters beyond ASCII. A text
    without words gives a single space.
    """
    inner = F.regexp_replace(ascii_lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")
    return F.concat(F.lit(" "), F.ltrim(F.concat(F.rtrim(inner), F.lit(" "))))


def word_count(line: Column) -> Column:
    """Number of words in a :func:`word_line` or in a part of one that begins with a space."""
    return (F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) - 1).cast("long")


def sha256_hex(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)
