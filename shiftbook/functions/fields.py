"""Fixed-width field access on line bytes.

Fields are cut from the bytes and only then read as text: Spark computes a
decoded line anew for every field that is cut from it. Digits are the same in
every charset, so they are not decoded at all. Text fields are decoded as
ISO-8859-1, which maps every byte to exactly one character; those that carry
national letters are mapped to their real charset afterwards (see
``charsets``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LF = bytearray(b"\n")
CR = bytearray(b"\r")


def strip_terminator(raw: Column) -> Column:
    """Drop one final LF, then one final CR, so LF, CRLF and no terminator read alike.

    Written as one substring with an arithmetic length, so the expression
    stays small wherever the optimizer inlines it (e.g. into pushed filters).
    """
    n = F.length(raw)
    lf = F.when(F.substring(raw, -1, 1) == F.lit(LF), 1).otherwise(0)
    cr = F.when(F.substring(raw, n - lf, 1) == F.lit(CR), 1).otherwise(0)
    return raw.substr(F.lit(1), n - lf - cr)


def latin1(content: Column) -> Column:
    """Bytes as text, one character per byte."""
    return F.decode(content, "ISO-8859-1")


def field(content: Column, offset: int, width: int) -> Column:
    """The text field at a 0-based byte offset of a line."""
    return latin1(F.substring(content, offset + 1, width))


def digits(content: Column, offset: int, width: int) -> Column:
    """A field of ASCII digits; other bytes may give malformed text, so check with ``digits_at`` before keeping it."""
    return F.substring(content, offset + 1, width).cast("string")


def digits_at(content: Column, spans: list[tuple[int, int]]) -> Column:
    """True when every (offset, width) span of the line is full of ASCII digits."""
    together = F.concat(*[F.substring(content, offset + 1, width) for offset, width in spans])
    return all_digits(together.cast("string"), sum(width for _, width in spans))


def all_digits(value: Column, width: int | None = None) -> Column:
    """True when the value is made of ASCII digits only (exactly ``width`` of them if given).

    Anchored with \\A and \\z: ``$`` would also match before a final line
    terminator, and legacy bytes such as 0x85 decode to one.
    """
    pattern = r"\A[0-9]+\z" if width is None else r"\A[0-9]{%d}\z" % width
    return value.rlike(pattern)


def to_int(value: Column) -> Column:
    """Integer value of digit text; null when it is not a number."""
    return value.try_cast("int")


def calendar_date(year: Column, month: Column, day: Column) -> Column:
    """The date of a four-digit year, month and day as text, or null when no such date exists."""
    # Year 0 is not a calendar year of this feed.
    return F.when(year != "0000", F.concat(year, F.lit("-"), month, F.lit("-"), day).try_cast("date"))


def space_count(text: Column) -> Column:
    """Number of space characters in the text."""
    return F.length(text) - F.length(F.regexp_replace(text, " ", ""))
