"""Column expressions for event times, refs, commit counts and sensor dates.

Event times arrive as ISO text such as ``2015-01-05T13:04:59Z``. Loads select
an hour by comparing that text with the interval bounds, byte for byte, so a
``+00:00`` or ``.000Z`` suffix sorts before ``Z``; the stored time is the first
19 characters, never shifted by a zone.
"""

from __future__ import annotations

import string
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Branch prefix removed, wherever it occurs, from push refs.
HEADS_PREFIX = "refs/heads/"

# Day-month-year at the start of a sensor timestamp: one- or two-digit day and
# month, four-digit year, '-' separators; anything after it is ignored.
DAY_FIRST_PATTERN = r"^(\d{1,2})-(\d{1,2})-(\d{4})"


def ntz(moment: datetime) -> Column:
    """A wall-clock ``timestamp_ntz`` literal, independent of any time zone.

    ``F.lit`` of a Python datetime makes a zoned timestamp, which shifts when
    the session zone differs from the Python process's zone.
    """
    return F.lit(moment.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def iso_text(moment: datetime) -> str:
    """Interval bound as the loads compare it: ``YYYY-MM-DDTHH:MM:SSZ``."""
    return moment.strftime("%Y-%m-%dT%H:%M:%SZ")


def format_time(moment: Column, unit: str = "second") -> Column:
    """A ``timestamp_ntz`` as ISO text: ``YYYY-MM-DDTHH:MM:SSZ`` (``second``) or ``YYYY-MM-DD`` (``day``).

    Built from the value's own text rather than ``date_format``, which passes
    the value through the session time zone.
    """
    text = moment.cast("string")
    if unit == "day":
        return F.substring(text, 1, 10)
    return F.concat(F.substring(text, 1, 10), F.lit("T"), F.substring(text, 12, 8), F.lit("Z"))


INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


def to_int(value: Column, what: str) -> Column:
    """``value`` as ``int``; a value outside the 32-bit range fails the job.

    The marts keep 32-bit counts. Without ANSI mode a narrowing cast would
    wrap silently, so the range is checked explicitly whatever the setting.
    """
    return F.when(value.isNull() | value.between(INT_MIN, INT_MAX), value.cast("int")).otherwise(
        F.raise_error(F.lit(f"{what} does not fit in a 32-bit integer")).cast("int"))


def lower_ascii(text: Column) -> Column:
    """``text`` with A to Z lower-cased and every other letter as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def monday_of(moment: Column) -> Column:
    """The Monday on or before a date or time."""
    return F.date_trunc("week", moment).cast("date")


def event_time(text: Column) -> Column:
    """Event time from ISO text: the first 19 characters as ``timestamp_ntz``, or NULL if unreadable."""
    return F.substring(text, 1, 19).try_cast("timestamp_ntz")


def text_in_interval(text: Column, start: str, end: str) -> Column:
    """Half-open ``[start, end)`` on the raw text; pushes down to Parquet."""
    return (text >= F.lit(start)) & (text < F.lit(end))


def hour_of_text(text: Column) -> Column:
    """The hour named by the first 13 characters (``YYYY-MM-DDTHH``), or NULL."""
    return F.concat(F.substring(text, 1, 13), F.lit(":00:00")).try_cast("timestamp_ntz")


def hour_bucket_of_text(text: Column) -> Column:
    """The hourly load interval ``[h, h + 1 hour)`` whose text bounds hold ``text``.

    A time exactly on the hour with a suffix that sorts before ``Z`` (such as
    ``+00:00`` or ``.000Z``) belongs to the previous hour's interval.
    """
    own_hour = hour_of_text(text)
    hour_start_text = F.concat(F.substring(text, 1, 13), F.lit(":00:00Z"))
    return F.when(text >= hour_start_text, own_hour).otherwise(
        own_hour - F.expr("INTERVAL 1 HOUR"))


def clean_ref(ref: Column) -> Column:
    """Every ``refs/heads/`` removed; a missing ref becomes the empty string."""
    return F.replace(F.coalesce(ref, F.lit("")), F.lit(HEADS_PREFIX), F.lit(""))


def commit_count(commits: Column) -> Column:
    """Number of commits listed in the document, 0 when the list is missing.

    Pass a single narrow leaf of the commit structs (the boolean
    ``payload.commits.distinct``): the array length is the same, and Parquet
    then reads one bit per commit instead of every field. ``F.size`` is
    avoided on purpose: it returns -1 or NULL for a NULL array depending on
    the ANSI setting.
    """
    return F.coalesce(F.array_size(commits), F.lit(0))


def day_first_date(text: Column) -> Column:
    """Date written day-month-year at the start of ``text``; NULL if none is there."""
    day = F.regexp_extract(text, DAY_FIRST_PATTERN, 1)
    month = F.regexp_extract(text, DAY_FIRST_PATTERN, 2)
    year = F.regexp_extract(text, DAY_FIRST_PATTERN, 3)
    return F.when(
        text.rlike(DAY_FIRST_PATTERN),
        F.try_to_date(F.concat_ws("-", year, month, day), "yyyy-M-d"),
    )
