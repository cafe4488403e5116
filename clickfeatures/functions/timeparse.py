"""Parsing of the log's event-time text into UTC timestamps.

Accepted: ``YYYY-MM-DD HH:MM:SS`` with an optional fraction of up to six
digits, separated by a space or ``T``, optionally followed by ``Z`` or a
``+HH:MM`` / ``-HH:MM`` offset. Text without a zone is UTC. Anything else
(empty text, ``N/A``, day-first dates, month 13, year 0, ...) reads as null,
never as an error. The result does not depend on the session time zone,
because a zone is always made explicit before the cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of a readable event time; validity of the calendar fields is left to the cast.
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$"


def parse_event_time(text: Column | str) -> Column:
    """UTC timestamp of an event-time text, or null when it is not a time."""
    text = F.col(text) if isinstance(text, str) else text
    # Make the zone explicit: 'Z' becomes +00:00, no zone means UTC.
    with_zone = (
        F.when(text.rlike(r"Z$"), F.concat(F.regexp_replace(text, "Z$", ""), F.lit("+00:00")))
        .when(text.rlike(r"[+-]\d{2}:\d{2}$"), text)
        .otherwise(F.concat(text, F.lit("+00:00")))
    )
    readable = text.rlike(EVENT_TIME_PATTERN) & (F.substring(text, 1, 4) != F.lit("0000"))
    return F.when(readable, with_zone.try_cast("timestamp"))


def time_reject_reason(text: Column | str) -> Column:
    """'missing' for null text, 'unreadable' for text that is no time, else null."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.isNull(), F.lit("missing")).when(
        parse_event_time(text).isNull(), F.lit("unreadable")
    )
