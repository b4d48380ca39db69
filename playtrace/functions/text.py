"""Column expressions for log text.

Everything here returns a ``Column`` built from Spark's own functions, so the
work stays inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of a line or field: code points 0x00-0x20
# (space, tab, carriage return and the other control characters). Spark's trim
# removes only spaces unless it is given the set of characters to strip.
_EDGE_CONTROL = "".join(chr(c) for c in range(0x21))


def trim_control(col: Column | str) -> Column:
    """Strip every leading and trailing character at or below U+0020.

    A character-set trim, not a regular expression: it stays cheap wherever the
    optimizer copies the expression (for example into a pushed-down filter).
    """
    return F.trim(F.col(col) if isinstance(col, str) else col, F.lit(_EDGE_CONTROL))


def split_parts(col: Column | str, separator: str) -> Column:
    """Raw split on a literal separator, every empty part kept."""
    c = F.col(col) if isinstance(col, str) else col
    return F.split(c, re.escape(separator))


def drop_trailing_empty(parts: Column | str, source: Column | str) -> Column:
    """Turn a raw split of ``source`` into log fields (see :func:`split_fields`).

    Reference ``parts`` as a projected column when it is used more than once, so
    the split itself runs once per row.
    """
    p = F.col(parts) if isinstance(parts, str) else parts
    src = F.col(source) if isinstance(source, str) else source
    # 1-based position, counted from the end, of the last non-empty part (0 if none).
    last_filled = F.array_position(F.transform(F.reverse(p), lambda x: x != F.lit("")), True)
    keep = F.when(last_filled == 0, F.lit(0)).otherwise(F.size(p) - last_filled + 1)
    # Most texts end in a filled part and need no search for the last one.
    return F.when(src == "", F.array(F.lit(""))).when(F.try_element_at(p, F.lit(-1)) != "", p).otherwise(F.slice(p, 1, keep))


def split_fields(col: Column | str, separator: str) -> Column:
    """Split on a literal separator the way log fields are split.

    Trailing empty fields are removed, while leading and inner empty fields stay;
    an empty string is one empty field. So ``a,,b,,,,`` gives ``[a, b]``,
    ``a,,b,,,`` gives ``[a, b, ","]`` and ``,,`` gives no field at all.
    """
    return drop_trailing_empty(split_parts(col, separator), col)


def last_field(col: Column | str, separator: str) -> Column:
    """Last field of :func:`split_fields`, or null when there is none."""
    return F.try_element_at(split_fields(col, separator), F.lit(-1))


def nullif_empty(col: Column) -> Column:
    return F.nullif(col, F.lit(""))


def digits_after(col: Column | str, key: str) -> Column:
    """The 7 to 12 digits following the first ``key=`` that has at least 7 digits."""
    c = F.col(col) if isinstance(col, str) else col
    return nullif_empty(F.regexp_extract(c, re.escape(key) + "=([0-9]{7,12})", 1))


def _part(t: Column, start: int, length: int) -> Column:
    # Null, not an error, for text that is not a number.
    return F.substring(t, start, length).try_cast("int")


def _carried_day(t: Column) -> Column:
    """The date of a ``yyyy-MM-dd`` prefix with out-of-range fields carried over."""
    return F.date_add(F.add_months(F.make_date(_part(t, 1, 4), F.lit(1), F.lit(1)), _part(t, 6, 2) - 1), _part(t, 9, 2) - 1)


def epoch_millis(ts_text: Column | str) -> Column:
    """Milliseconds since the epoch of a ``yyyy-MM-dd HH:mm:ss`` wall-clock time in UTC.

    Each field is added to January 1 of the year, so values beyond their range
    carry into the next unit (February 30 is March 1, month 13 is January of the
    next year). For real calendar times this is the ordinary conversion. The
    arithmetic is done on whole days and seconds and never consults a time zone.
    """
    t = F.col(ts_text) if isinstance(ts_text, str) else ts_text
    seconds = (
        F.unix_date(_carried_day(t)).cast("long") * 86400
        + _part(t, 12, 2).cast("long") * 3600
        + _part(t, 15, 2).cast("long") * 60
        + _part(t, 18, 2).cast("long")
    )
    return F.when(t.isNotNull(), seconds * 1000)


def is_calendar_time(ts_text: Column | str) -> Column:
    """True when a text of the form ``yyyy-MM-dd HH:mm:ss`` names a real calendar time."""
    t = F.col(ts_text) if isinstance(ts_text, str) else ts_text
    return t.try_cast("timestamp_ntz").isNotNull()


def utc_day(ts_ms: Column | str) -> Column:
    """The UTC date of a time in epoch milliseconds, whatever the session's time zone; null where no date can hold it."""
    c = F.col(ts_ms) if isinstance(ts_ms, str) else ts_ms
    return F.date_from_unix_date(F.floor(c / 86_400_000).try_cast("int"))
