"""Column expressions that read the occurrence and report times of a record.

The portal sends the day and the clock time separately: ``date_occ`` as
``yyyy-MM-ddT00:00:00.000`` and ``time_occ`` as ``HHmm`` whose leading zeros may
be missing. The two are joined and read as a clock time without a time zone,
so the stored value does not change with the session or cluster time zone.
Text that is not exactly a real day and minute gives NULL in every ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The joined day and time as they must read: yyyy-MM-dd HHmm.
OCCURRENCE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{4}\z"

# A reported day after the suffix is cut: yyyy-MM-dd.
DAY_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def pad_time(time_occ: Column) -> Column:
    """Clock text left-padded with '0' to four characters, or cut to four."""
    return F.lpad(time_occ.cast("string"), 4, "0")


def strip_time_suffix(day_text: Column) -> Column:
    """Day text up to its first capital 'T' (all of it when there is none)."""
    return F.substring_index(day_text, "T", 1)


def occurrence_text(date_occ: Column, time_occ: Column) -> Column:
    """The day and the padded clock time joined by one space."""
    return F.concat_ws(" ", strip_time_suffix(date_occ), pad_time(time_occ))


def occurrence_timestamp(date_occ: Column, time_occ: Column) -> Column:
    """Occurrence as TIMESTAMP_NTZ, or NULL when the text is not a real minute.

    One regular expression checks the layout; the checked text is then cast
    as 'yyyy-MM-dd HH:mm:00', which rejects impossible days, hours and minutes.
    """
    text = occurrence_text(date_occ, time_occ)
    iso = F.concat(F.substring(text, 1, 13), F.lit(":"), F.substring(text, 14, 2), F.lit(":00"))
    return F.when(text.rlike(OCCURRENCE_SHAPE), iso.try_cast("timestamp_ntz"))


def report_day(date_rptd: Column) -> Column:
    """Reported day: date_rptd up to its first 'T' read exactly as yyyy-MM-dd."""
    text = strip_time_suffix(date_rptd)
    return F.when(text.rlike(DAY_SHAPE), text.try_cast("date"))


def delay_days(date_rptd: Column, occurred: Column) -> Column:
    """Whole days from the occurrence day to the reported day (may be negative)."""
    return F.datediff(report_day(date_rptd), F.to_date(occurred))


def clock_micros(ts: Column) -> Column:
    """Microseconds since 1970 of a TIMESTAMP_NTZ, from its clock fields.

    Day number, hours, minutes and seconds of a clock time do not depend on a
    time zone, so neither does the result (a zoned cast would merge or swap
    clock times around daylight-saving changes).
    """
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
    seconds = F.hour(ts) * 3600 + F.minute(ts) * 60
    fraction = (F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("long")
    return days * 86_400_000_000 + seconds.cast("long") * 1_000_000 + fraction


def hours_between(later: Column, earlier: Column) -> Column:
    """Hours from one clock time to another, as a double, independent of time zones."""
    return (clock_micros(later) - clock_micros(earlier)) / F.lit(3_600_000_000.0)
