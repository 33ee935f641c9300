"""Order-time text to calendar dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def order_date(text: Column | str) -> Column:
    """Date written in an ISO-8601 order time, read as a zoneless timestamp.

    A trailing ``Z`` or a ``+05:30`` / ``-05:00`` offset is dropped without shifting
    the wall-clock time, fractions of a second are dropped, and a space may stand
    for ``T``.  Casting to ``timestamp_ntz`` (not ``timestamp``) keeps the result
    independent of the session time zone.  With ANSI mode on, text that is not a
    timestamp fails the job instead of turning into null.
    """
    col = F.col(text) if isinstance(text, str) else text
    return col.cast("timestamp_ntz").cast("date")


def order_date_or_null(text: Column | str) -> Column:
    """Like ``order_date``, but text that is not a timestamp gives a null date."""
    col = F.col(text) if isinstance(text, str) else text
    return col.try_cast("timestamp_ntz").cast("date")


def calendar_date(ts: Column | str) -> Column:
    """Calendar date of a zoneless timestamp."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return col.cast("date")
