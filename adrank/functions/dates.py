"""Date expressions.

Event dates arrive as text. A date is valid when it is year-month-day text:
a four-digit year from 0001, a month and a day of one or two digits, dash-separated,
with nothing else around it, naming a real calendar date. ``2024-5-7`` and
``2024-05-07`` are the same day; ``2024-05-32``, ``2024/05/07`` and ``n/a``
are invalid. Parsing never raises: an invalid date becomes null.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from adrank.schemas import RUN_HOUR

# Shape of valid date text; the cast below, much faster than a parser with a pattern, then rejects impossible dates.
DATE_TEXT = r"^(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def parse_event_date(text: Column | str) -> Column:
    """Parse year-month-day text to a date, or null when it is not valid."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(DATE_TEXT), text.try_cast("date"))


def to_date_column(value: dt.date | str | Column | None) -> Column:
    """A date literal from a Python date, ISO text or a column; None is today."""
    if value is None:
        return F.current_date()
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def days_before(as_of: dt.date | str | Column | None, days: int) -> Column:
    """``as_of`` minus a whole number of days."""
    return F.date_sub(to_date_column(as_of), days)


def run_instant(date: Column | str, hour: int = RUN_HOUR) -> Column:
    """The moment the daily run for ``date`` starts: ``hour``:00 on the next day.

    Rows of a date logged at or after this instant arrive too late for the
    run that loads the date.
    """
    date = F.col(date) if isinstance(date, str) else date
    return F.date_add(date, 1).cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.lit(hour)
    )


def format_date(date: Column | str) -> Column:
    """A date as ISO text, ``yyyy-MM-dd``."""
    date = F.col(date) if isinstance(date, str) else date
    return F.date_format(date, "yyyy-MM-dd")
