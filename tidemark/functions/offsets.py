"""Column expressions for the start-position rule.

A consumer resumes at its saved position, clamped into the range the log
still holds.  An absent position starts at the earliest retained offset
(a new group reads the whole backlog); one below the earliest offset has
been overtaken by retention; one past the end is pulled back to the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING = "missing"
EXPIRED = "expired"
AHEAD = "ahead"
VALID = "valid"
ORPHAN = "orphan"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clamp_start(stored, earliest, latest) -> Column:
    """Start offset: ``stored`` clamped into ``[earliest, latest]``, earliest when null.

    Written as an explicit CASE so that a null saved position never slips
    through ``least``/``greatest`` (which skip nulls and would resume at the end).
    """
    s, e, l = _c(stored), _c(earliest), _c(latest)
    return F.when(s.isNull() | (s < e), e).when(s > l, l).otherwise(s)


def clamp_status(stored, earliest, latest) -> Column:
    """Which branch of :func:`clamp_start` applies: missing, expired, ahead or valid."""
    s, e, l = _c(stored), _c(earliest), _c(latest)
    return (
        F.when(s.isNull(), F.lit(MISSING))
        .when(s < e, F.lit(EXPIRED))
        .when(s > l, F.lit(AHEAD))
        .otherwise(F.lit(VALID))
    )
