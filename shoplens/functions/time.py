"""Event-time parsing and calendar fields.

Raw event times are text such as ``2019-10-01 09:30:00 UTC``.  A trailing
`` UTC`` is dropped, ``/`` is accepted as the date separator, and what is left
must be a calendar-valid ``YYYY-MM-DD HH:MM:SS``; anything else becomes NULL
(the row is later dropped).  Times are kept as ``timestamp_ntz`` so that no
session time zone can shift them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ZONE_SUFFIX = " UTC"


def normalized_event_time(raw: Column | str) -> Column:
    """The raw text with a trailing `` UTC`` removed and ``/`` read as ``-``."""
    col = F.col(raw) if isinstance(raw, str) else raw
    bare = F.when(col.endswith(_ZONE_SUFFIX), col.substr(F.lit(1), F.length(col) - len(_ZONE_SUFFIX))).otherwise(col)
    return F.translate(bare, "/", "-")


def parse_event_time(raw: Column | str) -> Column:
    """Parse raw event-time text to ``timestamp_ntz``; invalid text gives NULL.

    The text is cast leniently and then required to equal the canonical
    ``YYYY-MM-DD HH:MM:SS`` rendering of the parsed value.  That round trip
    accepts exactly the calendar-valid times of that shape: partial dates
    (``2019-10``), other separators, padding, line breaks and impossible
    dates (``2019-02-30``) all fail it, without a regular expression.
    """
    text = normalized_event_time(raw)
    ts = text.try_cast("timestamp_ntz")
    return F.when(ts.cast("string") == text, ts)


def calendar_fields(ts: Column | str) -> dict[str, Column]:
    """Date, ``YYYY-MM`` month, ``YYYY-MM-DD`` day and hour of a ``timestamp_ntz``.

    All four are derived without a time zone: the date is a plain cast of the
    zone-less timestamp and the strings are cut from its ISO form.
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    day = col.cast("date").cast("string")
    return {
        "event_date": col.cast("date"),
        "event_month": F.substring(day, 1, 7),
        "event_day": day,
        "event_hour": F.hour(col).cast("int"),
    }
