"""Date and time parsing of export text. Failures give null, never an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT, StudyConfig


def parse_record_date(text: Column, cfg: StudyConfig = DEFAULT) -> Column:
    """Record dates are ISO year-month-day text; anything else gives null.

    Surrounding blanks are ignored and the month and day may have one digit, as a C-style
    ``strptime`` reads them; US order, slashes and words give null. Only text shaped like a date
    reaches the parser, so free text costs no parse attempt.
    """
    t = F.trim(text)
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"), F.try_to_date(t, cfg.record_date_format))


# Call dates are month/day/year with a four-digit or a two-digit (20yy) year; call times are a
# 24-hour clock or a 12-hour clock with AM/PM.
_CALL_DATE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}|[0-9]{2})$"
_CLOCK = r"^([0-9]{1,2}):([0-9]{2})( [AaPp][Mm])?$"


def _call_date_parts(text: Column) -> tuple[Column, Column, Column]:
    """(year, month, day) of a call date, all null unless the text has the call-date shape."""
    parts = F.split(F.regexp_extract(text, _CALL_DATE, 0), "/")
    month, day, year = (F.get(parts, F.lit(i)) for i in range(3))
    century = F.when(F.length(year) == 2, F.lit(2000)).otherwise(F.lit(0))
    return year.try_cast("int") + century, month.try_cast("int"), day.try_cast("int")


def _clock(text: Column) -> tuple[Column, Column]:
    """(hour 0-23, minute) of a call time; null unless the text has one of the clock shapes."""
    clock = F.regexp_extract(text, _CLOCK, 0)
    hour = F.substring_index(clock, ":", 1).try_cast("int")
    after = F.substring_index(clock, ":", -1)
    minute, half = F.substring(after, 1, 2).try_cast("int"), F.upper(F.substring(after, 3, 3))
    afternoon = F.when(half == " PM", F.lit(12)).otherwise(F.lit(0))
    return F.when(half == "", hour).when(hour.between(1, 12), hour % 12 + afternoon), minute


def parse_call_date(text: Column, cfg: StudyConfig = DEFAULT) -> Column:
    """Diary call date in month/day/year with a four- or two-digit (20yy) year; else null."""
    y, m, d = _call_date_parts(text)
    return F.try_make_timestamp_ntz(y, m, d, F.lit(0), F.lit(0), F.lit(0)).cast("date")


def parse_call_datetime(date_text: Column, time_text: Column, cfg: StudyConfig = DEFAULT) -> Column:
    """Call time to the minute as ``timestamp_ntz``; null if either part fails to parse.

    The parts are read with patterns and assembled without a time zone, so the result is the
    wall-clock time of the export whatever the session time zone is; impossible dates and times
    (February 30th, 25:00) give null. Matching the shape first keeps the date-time parser off
    the text that cannot be a date, which keeps the step cheap on dirty exports.
    """
    y, m, d = _call_date_parts(date_text)
    hour, minute = _clock(time_text)
    return F.try_make_timestamp_ntz(y, m, d, hour, minute, F.lit(0))
