"""Date and time expressions: parsing the raw text formats, epoch conversions, zones and day offsets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import DateType


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_date(col, fmt: str) -> Column:
    """Parse text with ``fmt``; malformed text gives null instead of failing the job."""
    return F.try_to_timestamp(_c(col), F.lit(fmt)).cast("date")


def parse_bar_date(col) -> Column:
    """Bar dates such as ``7-Mar-16``: day, English month abbreviation, two-digit year in 2000-2099."""
    return parse_date(col, "d-MMM-yy")


def parse_compact_date(col) -> Column:
    """A ``yyyyMMdd`` date; anything but exactly eight digits forming a real date gives null."""
    c = _c(col)
    return F.when(c.rlike(r"^[0-9]{8}$"), parse_date(c, "yyyyMMdd"))


def parse_day_prefix(col) -> Column:
    """A ``yyyy-MM-dd`` date, ignoring a trailing time such as `` 00:00:00``."""
    return parse_date(F.substring(_c(col), 1, 10), "yyyy-MM-dd")


def parse_day(col) -> Column:
    """A ``yyyy-MM-dd`` date that a time may follow; any other text gives null."""
    return F.when(_c(col).rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}($|[ T])"), parse_day_prefix(col))


def dates_as_text(df: DataFrame) -> DataFrame:
    """Every date column of ``df`` as ``yyyy-MM-dd HH:mm:ss`` text. No time zone plays a part."""
    dates = [f.name for f in df.schema.fields if isinstance(f.dataType, DateType)]
    return df.withColumns({c: F.concat(F.col(c).cast("string"), F.lit(" 00:00:00")) for c in dates})


def epoch_to_timestamp(col) -> Column:
    """Epoch seconds to a timestamp (an instant)."""
    return F.timestamp_seconds(_c(col))


def epoch_to_utc_day(col) -> Column:
    """Epoch seconds to the UTC calendar date, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(_c(col) / F.lit(86400)).cast("int"))


def epoch_to_utc_midnight(col) -> Column:
    """Epoch seconds to midnight UTC of that day, as epoch seconds."""
    return F.floor(_c(col) / F.lit(86400)) * F.lit(86400)


def epoch_to_utc_wallclock(col) -> Column:
    """Epoch seconds to the UTC wall-clock time as ``timestamp_ntz``, computed without any zone lookup."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=_c(col).cast("bigint"))


def epoch_wallclock_in_zone(col, zone: str) -> Column:
    """Wall-clock time of epoch seconds in ``zone``; the session time zone plays no part."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), epoch_to_utc_wallclock(col))


def format_epoch_in_zone(col, zone: str, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Render epoch seconds as wall-clock text in ``zone``."""
    return F.date_format(epoch_wallclock_in_zone(col, zone), fmt)


def epoch_date_in_zone(col, zone: str) -> Column:
    """The calendar date of epoch seconds in ``zone``."""
    return epoch_wallclock_in_zone(col, zone).cast("date")


def day_and_offset(seconds) -> tuple[Column, Column]:
    """Day number from 1 and seconds into that day; exactly 86,400 is still day 1."""
    s = _c(seconds)
    day = F.greatest(F.ceil(s / F.lit(86400.0)), F.lit(1)).cast("int")
    return day, s - F.lit(86400.0) * (day - F.lit(1))


def week_start(col) -> Column:
    """Monday of the week of a date."""
    return F.date_trunc("week", _c(col)).cast("date")
