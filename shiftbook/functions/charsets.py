"""Legacy single-byte charsets as character maps for ``translate``.

A line decoded as ISO-8859-1 holds one character per byte (U+0000-U+00FF).
Re-reading that text in another single-byte charset is a per-character map of
the upper half, which ``translate`` applies inside the JVM. The maps are built
from Python's own codecs, so they follow the charset definitions exactly; a
byte the charset leaves undefined becomes U+FFFD.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F


@lru_cache(maxsize=None)
def byte_map(charset: str) -> tuple[str, str]:
    """(source, target) strings mapping ISO-8859-1 characters to ``charset`` characters."""
    source = []
    target = []
    for b in range(0x80, 0x100):
        decoded = bytes([b]).decode(charset, errors="replace")
        if decoded != chr(b):
            source.append(chr(b))
            target.append(decoded)
    return "".join(source), "".join(target)


def recode(latin1_text: Column, charset: str, also: dict[str, str] | None = None) -> Column:
    """Read ISO-8859-1-decoded bytes as text of ``charset``; ``also`` maps further (ASCII) characters on the way."""
    source, target = byte_map(charset)
    source, target = source + "".join(also or {}), target + "".join((also or {}).values())
    if not source:
        return latin1_text
    return F.translate(latin1_text, source, target)
