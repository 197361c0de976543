"""Decoding record bytes and formatting printed lines, all JVM-side.

``make_valid_utf8`` replaces each maximal ill-formed UTF-8 subpart with one
U+FFFD, so malformed payloads never fail a job and nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_text(col) -> Column:
    """Bytes decoded as UTF-8 with replacement; null stays null."""
    return F.make_valid_utf8(_c(col).cast("string"))


def is_wellformed_utf8(col) -> Column:
    """True when the bytes are null, empty or well-formed UTF-8."""
    c = _c(col)
    return c.isNull() | F.is_valid_utf8(c.cast("string"))


def printed_line(topic, message) -> Column:
    """``(topic,message)`` exactly as a tuple prints: no space, no escaping, null as ``null``."""
    return F.concat(
        F.lit("("), _c(topic), F.lit(","), F.coalesce(_c(message), F.lit("null")), F.lit(")")
    )
