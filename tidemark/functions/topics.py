"""Parsing of topic-list and reset-policy settings as typed by users."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SMALLEST = "smallest"
LARGEST = "largest"

# Leading or trailing white space, Unicode-aware, as str.strip() sees it.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def topic_set(col) -> Column:
    """A comma-separated setting as an array of distinct names.

    Items are trimmed of white space, empty items are dropped and repeats
    collapse; case is kept.  A null setting gives null, a blank one an empty array.
    """
    items = F.transform(F.split(_c(col), ","), lambda x: F.regexp_replace(x, _EDGE_SPACE, ""))
    return F.array_distinct(F.filter(items, lambda x: x != F.lit("")))


def parse_topics(text: str | None) -> list[str]:
    """Driver-side form of :func:`topic_set` for a single setting; an empty result is an error."""
    names: list[str] = []
    for item in (text or "").split(","):
        name = item.strip()
        if name and name not in names:
            names.append(name)
    if not names:
        raise ValueError(f"no topic names in {text!r}")
    return names


def reset_policy(col) -> Column:
    """The policy that applies: the setting lower-cased (not trimmed) if it is
    ``smallest`` or ``largest``, else null."""
    p = F.lower(_c(col))
    return F.when(p.isin(SMALLEST, LARGEST), p)
