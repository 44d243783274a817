"""Wall-clock parsing of exported event-time text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layout: date, 'T' or one space, clock with 0-6 fraction digits, then
# an optional 'Z' or +HH:MM / -HH:MM zone suffix that is dropped, not applied.
TIMESTAMP_PATTERN = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)(?:Z|[+-]\d{2}:\d{2})?\z"


def parse_timestamp(text: Column | str) -> Column:
    """Parse event-time text to ``timestamp_ntz``, keeping the wall clock.

    The zone suffix is dropped without shifting the clock, so
    ``2024-11-03T14:05:09+03:00`` reads as 2024-11-03 14:05:09.  Any other
    layout, surrounding spaces, and impossible dates or times (month 13,
    30 February, hour 24, year 0000) give NULL.
    """
    text = F.col(text) if isinstance(text, str) else text
    date = F.regexp_extract(text, TIMESTAMP_PATTERN, 1)
    clock = F.regexp_extract(text, TIMESTAMP_PATTERN, 2)
    well_formed = text.rlike(TIMESTAMP_PATTERN) & ~date.startswith("0000")
    return F.when(well_formed, F.concat(date, F.lit("T"), clock).try_cast("timestamp_ntz"))


def transaction_hour(ts: Column | str) -> Column:
    """Hour of day, 0-23, of a wall-clock timestamp."""
    return F.hour(ts)


def is_weekend(ts: Column | str) -> Column:
    """1 on Saturday or Sunday, 0 on Monday to Friday, NULL for NULL.

    ``weekday`` numbers Monday 0 to Sunday 6; ``dayofweek`` starts on Sunday.
    """
    return (F.weekday(ts) >= 5).cast("int")
