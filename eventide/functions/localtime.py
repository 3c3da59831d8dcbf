"""Local-time helpers with an explicit UTC offset.

Every expression here depends only on the instant and the given offset, never
on ``spark.sql.session.timeZone``, so results are the same on any cluster.
The logs of this domain are written in UTC+8.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_OFFSET = "+08:00"
LOCAL_OFFSET_SECONDS = 8 * 3600
SECONDS_PER_DAY = 86400

# Text layouts of local times found in the logs.
DASH_FORMAT = "yyyy-MM-dd HH:mm:ss"
SLASH_FORMAT = "yyyy/MM/dd HH:mm:ss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_local(text: Column | str, fmt: str = DASH_FORMAT,
                offset: str = LOCAL_OFFSET) -> Column:
    """Read local wall-clock text as an instant; null if it does not fit ``fmt`` exactly.

    Impossible dates (February 30) and trailing text give null.
    """
    return F.try_to_timestamp(F.concat(_col(text), F.lit(" " + offset)),
                              F.lit(fmt + " XXX"))


def parse_local_any(text: Column | str, formats=(DASH_FORMAT, SLASH_FORMAT),
                    offset: str = LOCAL_OFFSET) -> Column:
    """The first of ``formats`` that reads the text, else null."""
    return F.coalesce(*[parse_local(text, f, offset) for f in formats])


def local_seconds(ts: Column | str, offset_seconds: int = LOCAL_OFFSET_SECONDS) -> Column:
    """Seconds since the epoch of the local wall clock."""
    return F.unix_seconds(_col(ts)) + F.lit(offset_seconds)


def local_date(ts: Column | str, offset_seconds: int = LOCAL_OFFSET_SECONDS) -> Column:
    """Local calendar date of an instant."""
    days = F.floor(local_seconds(ts, offset_seconds) / SECONDS_PER_DAY).cast("int")
    return F.date_from_unix_date(days)


def local_hour_label(ts: Column | str, offset_seconds: int = LOCAL_OFFSET_SECONDS,
                     hours_back: int = 0) -> Column:
    """``yyyy-MM-dd HH`` of the local hour, optionally ``hours_back`` hours earlier."""
    secs = local_seconds(ts, offset_seconds) - F.lit(3600 * hours_back)
    day = F.date_from_unix_date(F.floor(secs / SECONDS_PER_DAY).cast("int"))
    hour = F.floor(F.pmod(secs, F.lit(SECONDS_PER_DAY)) / 3600).cast("int")
    return F.concat(day.cast("string"), F.lit(" "), F.lpad(hour.cast("string"), 2, "0"))


def seconds_to_local_midnight(ts: Column | str,
                              offset_seconds: int = LOCAL_OFFSET_SECONDS) -> Column:
    """Whole seconds from the instant to the next local midnight (1 to 86400)."""
    secs = local_seconds(ts, offset_seconds)
    return (F.lit(SECONDS_PER_DAY) - F.pmod(secs, F.lit(SECONDS_PER_DAY))).cast("bigint")


def local_day_start(day: Column | str, offset_seconds: int = LOCAL_OFFSET_SECONDS) -> Column:
    """The instant a local date begins."""
    secs = F.unix_date(_col(day)).cast("bigint") * SECONDS_PER_DAY - F.lit(offset_seconds)
    return F.timestamp_seconds(secs)


def epoch_ms_to_ts(ms: Column | str) -> Column:
    """Epoch milliseconds to an instant."""
    return F.timestamp_millis(_col(ms))


def epoch_millis(millis: Column) -> Column:
    """The instant of epoch milliseconds; null outside the years 1 to 9999."""
    known = millis.between(-62_135_596_800_000, 253_402_300_799_999)
    return F.when(known, F.timestamp_millis(millis))
