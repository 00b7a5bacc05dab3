"""Time expressions: parsing, combining, formatting and calendar features.

Wall-clock times are kept as TIMESTAMP_NTZ so that results never depend on
the session time zone; conversions between zones name both zones explicitly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hours of day (0-23) counted as rush hour: 08:00-09:59 and 15:00-19:59, every day of the week.
RUSH_HOURS = (8, 9, 15, 16, 17, 18, 19)

# Formats tried, in order, for sensor reading times.
SENSOR_TIME_FORMATS = ("M/d/yyyy HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ss")

# Clock time written as H:mm or HH:mm, hour 0-23 and minute 00-59.
CLOCK_TIME_PATTERN = r"^([01]?[0-9]|2[0-3]):([0-5][0-9])\z"

EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def combine_date_time(date_col="crash_date", time_col="crash_time") -> Column:
    """A date at an ``H:mm`` clock time, as TIMESTAMP_NTZ.

    A NULL time gives midnight of the date; text that is not a valid clock
    time (``24:00``, ``7:5``, ``noon``) gives NULL.
    """
    d, t = _col(date_col), _col(time_col)
    valid = t.rlike(CLOCK_TIME_PATTERN)
    hours = F.regexp_extract(t, CLOCK_TIME_PATTERN, 1).cast("int")
    minutes = F.regexp_extract(t, CLOCK_TIME_PATTERN, 2).cast("int")
    at_time = F.try_make_timestamp_ntz(F.year(d), F.month(d), F.dayofmonth(d), hours, minutes, F.lit(0))
    return (F.when(d.isNull(), F.lit(None).cast("timestamp_ntz"))
            .when(t.isNull(), d.cast("timestamp_ntz"))
            .when(valid, at_time))


def micros(c) -> Column:
    """Microseconds from 1970 to a wall-clock time, whatever the session time zone."""
    return F.timestamp_diff("MICROSECOND", F.expr(EPOCH_NTZ), _col(c))


def rush_hour_flag(ts, hours: Sequence[int] = RUSH_HOURS) -> Column:
    """1 when the hour of ``ts`` is a rush hour, else 0 (also for NULL)."""
    return F.when(F.hour(_col(ts)).isin(list(hours)), 1).otherwise(0).cast("int")


def parse_timestamp(c, formats: Sequence[str] = SENSOR_TIME_FORMATS) -> Column:
    """Parse text with the first format that fits, as a TIMESTAMP_NTZ wall clock.

    Empty or unparsable text gives NULL.  The NTZ parse is only attempted on
    text the lenient parser accepts, so bad input never raises under ANSI
    mode, and the result does not depend on the session time zone.
    """
    text = _col(c)
    attempts = [F.when(F.try_to_timestamp(text, F.lit(fmt)).isNotNull(), F.to_timestamp_ntz(text, F.lit(fmt)))
                for fmt in formats]
    return F.coalesce(*attempts) if len(attempts) > 1 else attempts[0]


def format_date(c, pattern: str = "MM-dd-yyyy") -> Column:
    """Format a date as text, by default two-digit month, day, four-digit year."""
    return F.date_format(_col(c), pattern)


def epoch_to_utc(c) -> Column:
    """Epoch seconds to the UTC wall clock, independent of the session zone."""
    return F.expr(EPOCH_NTZ) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), _col(c).cast("decimal(18,6)"))


def utc_to_local(c, zone: str = "America/New_York") -> Column:
    """A UTC wall clock (TIMESTAMP_NTZ) to the wall clock of ``zone``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), _col(c))


def epoch_to_local(c, zone: str = "America/New_York") -> Column:
    """Epoch seconds to the wall clock of ``zone``."""
    return utc_to_local(epoch_to_utc(c), zone)


def hour_start(c) -> Column:
    """The start of a wall clock's hour, as TIMESTAMP_NTZ.

    Minutes and seconds are subtracted; ``date_trunc`` would go through the
    session time zone and move hours that its clock changes skip.
    """
    t = _col(c).cast("timestamp_ntz")
    return t - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(t), F.extract(F.lit("SECOND"), t))


def month_start(year_col, month_col) -> Column:
    return F.make_timestamp_ntz(_col(year_col), _col(month_col), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
